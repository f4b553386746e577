"""Watermark tracking and late-packet counts for packet streams.

A row with a null ``seq`` is a heartbeat rather than a packet. It only advances event time, which lets a sensor
on an idle link close its sessions and windows. In a replay, a heartbeat at ``END_OF_STREAM`` closes them all.
"""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from floodsift.functions.times import seconds_to_micros
from floodsift.sources.storage import (
    exists,
    list_names,
    write_atomically,
    read_json_document,
    write_json_document,
)
from floodsift.streaming.runtime import format_batch_name, for_each_batch

log = logging.getLogger(__name__)

DEFAULT_WAIT_SECONDS = 15 * 60
END_OF_STREAM = "TIMESTAMP '9999-01-01 00:00:00Z'"

_MIN_TIMESTAMP_US = -(2**62)


@dataclass(frozen=True)
class ArrivalStats:
    """Cumulative packet counts. A packet older than the watermark (``horizon_us``) counts as late."""

    packets: int = 0
    late_packets: int = 0
    horizon_us: int = _MIN_TIMESTAMP_US
    undated_packets: int = 0


class ArrivalLog:
    """Arrival stats, stored as one JSON document per micro-batch.

    Spark's own late-row metric counts partial aggregates, not packets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wait_seconds: float = DEFAULT_WAIT_SECONDS,
    ):
        self.spark = spark
        self.folder = f"{folder}/arrivals"
        self.wait_us = seconds_to_micros(wait_seconds)

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/batch={format_batch_name(batch_id)}"

    def after(self, batch_id: int) -> ArrivalStats:
        """Return the cumulative stats up to and including a batch."""
        if batch_id < 0:
            return ArrivalStats()
        return ArrivalStats(
            **read_json_document(
                self.spark, f"{self._batch_folder(batch_id)}/arrivals.json"
            )
        )

    def latest(self) -> ArrivalStats:
        """Return the cumulative stats for all recorded batches."""
        return self.after(
            max(map(int, list_names(self.spark, self.folder, "batch=")), default=-1)
        )

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record a batch's counts, measuring lateness against the previous watermark, then advance the watermark."""
        if exists(self.spark, self._batch_folder(batch_id)):
            return
        previous = self.after(batch_id - 1)
        totals = ArrivalStats(
            *batch_df.selectExpr(
                f"{previous.packets} + count(seq)",
                f"{previous.late_packets} + count(if(unix_micros(ts) < {previous.horizon_us}, seq, NULL))",
                f"greatest({previous.horizon_us}, unix_micros(max(ts)) - {self.wait_us})",
                f"{previous.undated_packets} + count(if(ts IS NULL, seq, NULL))",
            ).first()
        )
        late = totals.late_packets - previous.late_packets
        undated = totals.undated_packets - previous.undated_packets
        if late or undated:
            log.warning(
                "Batch %d: %d packets came too late and %d have no credible time",
                batch_id,
                late,
                undated,
            )
        write_atomically(
            self.spark,
            self._batch_folder(batch_id),
            lambda staging: write_json_document(
                self.spark, f"{staging}/arrivals.json", asdict(totals)
            ),
        )


def start_arrival_log(
    packets: DataFrame, output: str, wait_seconds: float, interval_seconds: float
) -> StreamingQuery:
    """Start a query that counts total and late packets alongside a watermarked query on the same stream."""
    arrival_log = ArrivalLog(packets.sparkSession, output, wait_seconds)
    event_times = packets.select("seq", "ts")
    return for_each_batch(
        event_times,
        f"{output}/checkpoints/arrivals",
        arrival_log.record,
        interval_seconds,
    )


def with_packet_watermark(packets: DataFrame, wait_seconds: float) -> DataFrame:
    """Add a watermark to normalized packets. Heartbeats get a null protocol to keep them out of real sessions."""
    masked_packets = packets.withColumn("protocol", expr("nvl2(seq, protocol, NULL)"))
    return masked_packets.withWatermark(
        "ts", f"{seconds_to_micros(wait_seconds)} microseconds"
    )


def nullify_future_timestamps(stream: DataFrame, wait_seconds: float) -> DataFrame:
    """Set ``ts`` to null if it is more than ``wait_seconds`` in the future.

    Such a timestamp would irreversibly advance the watermark and make all subsequent packets late.
    """
    max_allowed_ts = f"timestamp_micros(unix_micros(current_timestamp()) + {seconds_to_micros(wait_seconds)})"
    return stream.withColumn("ts", expr(f"if(ts <= {max_allowed_ts}, ts, NULL)"))
