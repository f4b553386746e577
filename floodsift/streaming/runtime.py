"""Helpers for starting streaming queries with a ``foreachBatch`` or Parquet sink."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from floodsift.session import get_core_count, is_local, session_settings


def format_batch_name(batch_id: int) -> str:
    """Return a micro-batch's name in output tables, zero-padded so that names sort in batch ID order."""
    return f"{batch_id:010d}"


def _create_stream_writer(
    stream: DataFrame, checkpoint: str, interval_seconds: float
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(
        processingTime=f"{round(interval_seconds * 1000)} milliseconds"
    )


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], object],
    interval_seconds: float,
) -> StreamingQuery:
    """Start a query that calls ``handle`` on each micro-batch. An interrupted batch is reprocessed on restart."""
    return (
        _create_stream_writer(stream, checkpoint, interval_seconds)
        .foreachBatch(handle)
        .start()
    )


def reading_once(
    handle: Callable[[DataFrame, int], object],
) -> Callable[[DataFrame, int], None]:
    """Cache each batch for a handler that scans it several times. Lost partitions are re-read from the source."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handle(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return wrapper


def stateful_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that applies the Spark settings for starting a watermarked aggregation.

    Sessions are merged within each input partition before the shuffle, so a flood reaches its state partition
    as a few rows. Each state partition writes files in every batch, so local mode uses only one per core.
    """
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(get_core_count(spark))
    return session_settings(spark, settings)


def append_to_table(
    stream: DataFrame, checkpoint: str, path: str, interval_seconds: float
) -> StreamingQuery:
    """Append a watermarked aggregation's final rows to a Parquet table, exactly once."""
    with stateful_settings(stream.sparkSession):
        return (
            _create_stream_writer(stream, checkpoint, interval_seconds)
            .format("parquet")
            .start(path)
        )
