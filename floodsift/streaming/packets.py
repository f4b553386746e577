"""Streaming jobs over packet records. Each writes its tables and checkpoints under ``output``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import session_window
from pyspark.sql.streaming import StreamingQuery

from floodsift.functions.sql import to_aliased_columns
from floodsift.functions.times import seconds_to_micros
from floodsift.operators.conversations import (
    HASHED_CONVERSATION_KEY,
    key_by_conversation,
)
from floodsift.operators.flows import (
    FLOW_TIMEOUT_SECONDS,
    PACKET_AGGREGATES,
    to_oriented_sessions,
)
from floodsift.operators.packets import normalize_packets
from floodsift.operators.rates import DEFAULT_WINDOWS, SlidingWindows, window_metrics
from floodsift.operators.subnets import MonitoredNetworks
from floodsift.sinks.batch_table import UniqueTable
from floodsift.sinks.flow_table import FlowTable
from floodsift.streaming.arrivals import (
    DEFAULT_WAIT_SECONDS,
    start_arrival_log,
    with_packet_watermark,
)
from floodsift.streaming.runtime import (
    append_to_table,
    format_batch_name,
    for_each_batch,
    reading_once,
)


def _drop_heartbeats(packets: DataFrame) -> DataFrame:
    return normalize_packets(packets.filter("seq IS NOT NULL"))


def start_packet_ingest(
    packets: DataFrame, output: str, interval_seconds: float = 0
) -> list[StreamingQuery]:
    """Fill in defaults and append packets to the ``packets`` table, deduplicated on ``seq``.

    Duplicates are detected against the target table. This avoids both a watermark, which would
    drop late packets, and unbounded streaming state.
    """
    table = UniqueTable(packets.sparkSession, f"{output}/packets", ["seq"])

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.add(batch_df.distinct())

    return [
        for_each_batch(
            _drop_heartbeats(packets),
            f"{output}/checkpoints/packets",
            ingest_batch,
            interval_seconds,
        )
    ]


def start_flow_features(
    packets: DataFrame,
    monitored: MonitoredNetworks,
    output: str,
    interval_seconds: float = 0,
) -> list[StreamingQuery]:
    """Incrementally update the ``flows`` table with the running features of every flow."""
    table = FlowTable(packets.sparkSession, f"{output}/flows", monitored)

    @reading_once
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(format_batch_name(batch_id), batch_df)

    return [
        for_each_batch(
            _drop_heartbeats(packets),
            f"{output}/checkpoints/flows",
            merge_batch,
            interval_seconds,
        )
    ]


def _start_with_late_count(
    packets: DataFrame,
    results: DataFrame,
    output: str,
    table: str,
    wait_seconds: float,
    interval_seconds: float,
) -> list[StreamingQuery]:
    return [
        append_to_table(
            results,
            f"{output}/checkpoints/{table}",
            f"{output}/{table}",
            interval_seconds,
        ),
        start_arrival_log(packets, output, wait_seconds, interval_seconds),
    ]


def start_flow_sessions(
    packets: DataFrame,
    output: str,
    timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
    interval_seconds: float = 0,
) -> list[StreamingQuery]:
    """Append each session to the ``sessions`` table once the watermark closes it, then evict its state."""
    totals = (
        key_by_conversation(
            with_packet_watermark(normalize_packets(packets), wait_seconds)
        )
        .groupBy(
            *HASHED_CONVERSATION_KEY,
            session_window("ts", f"{seconds_to_micros(timeout_seconds)} microseconds"),
        )
        .agg(*to_aliased_columns(**PACKET_AGGREGATES))
    )
    sessions = to_oriented_sessions(totals.filter("packet_count > 0"))
    return _start_with_late_count(
        packets, sessions, output, "sessions", wait_seconds, interval_seconds
    )


def start_window_metrics(
    packets: DataFrame,
    output: str,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
    interval_seconds: float = 0,
) -> list[StreamingQuery]:
    """Append each sliding window's rates, SYN ratio and source entropy to the ``windows`` table."""
    metrics = window_metrics(
        with_packet_watermark(normalize_packets(packets), wait_seconds), windows
    ).drop("source_count")
    return _start_with_late_count(
        packets, metrics, output, "windows", wait_seconds, interval_seconds
    )
