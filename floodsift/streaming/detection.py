"""End-to-end detection pipeline from a packet stream to traffic records, alerts and audit log entries.

``session_window`` is unsuitable here. The features need the gaps between packets in arrival order,
and a late packet can merge two sessions whose packets arrived interleaved, so an aggregate would have
to hold every packet of a flood in one state row. Open sessions are stored as summaries in a table instead.
Each batch upserts only the conversations that have new packets or a session to close.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floodsift.functions.times import seconds_to_micros
from floodsift.operators.conversations import (
    HASHED_CONVERSATION_KEY,
    key_by_conversation,
)
from floodsift.operators.flows import FLOW_TIMEOUT_SECONDS, with_session_numbers
from floodsift.operators.monitoring import Detector, to_live_records
from floodsift.operators.packets import normalize_packets
from floodsift.operators.slices import CUMULATIVE_ROWS_FRAME, over
from floodsift.operators.summaries import (
    IS_SINGLE_SELF_LOOP_REPLY,
    PARTIAL_SUMMARY_ORDER,
    summarize_bursts,
    merge_summaries,
    to_flow_statistics,
    with_sessions,
)
from floodsift.session import run_concurrently
from floodsift.sinks.audit_log import AuditLog
from floodsift.sinks.batch_table import KeyedTable
from floodsift.sinks.traffic_store import TrafficStore
from floodsift.sources.storage import materialize
from floodsift.streaming.arrivals import DEFAULT_WAIT_SECONDS, ArrivalLog, ArrivalStats
from floodsift.streaming.runtime import format_batch_name, for_each_batch, reading_once


def merge_partial_sessions(
    summaries: DataFrame, timeout_us: int, watermark_us: int
) -> DataFrame:
    """Merge partial summaries where safe, and flag expired sessions with ``is_closed``.

    Closed sessions are merged fully. An open session may still merge with another, so its summaries are
    combined only where no other session's packets arrived in between, and never past a reply that may or
    may not start the session.
    """
    arrival_window = over(HASHED_CONVERSATION_KEY, PARTIAL_SUMMARY_ORDER)
    cumulative_window = over(
        HASHED_CONVERSATION_KEY,
        f"{PARTIAL_SUMMARY_ORDER}, place",
        CUMULATIVE_ROWS_FRAME,
    )
    session_end = f"max(end_us) {over([*HASHED_CONVERSATION_KEY, 'session'])}"
    parts = (
        with_session_numbers(summaries, HASHED_CONVERSATION_KEY, timeout_us)
        .selectExpr("*", f"{session_end} < {watermark_us - timeout_us} AS is_closed")
        .selectExpr(
            "*",
            f"row_number() {arrival_window} AS place",
            f"session != lag(session) {arrival_window} OR lag({IS_SINGLE_SELF_LOOP_REPLY}) {arrival_window} AS begins_part",
        )
        .selectExpr(
            "* EXCEPT (place)",
            f"if(is_closed, session, count_if(begins_part) {cumulative_window}) AS part",
        )
    )
    return merge_summaries(parts, ["is_closed", "part"]).drop("part")


class StreamMonitor:
    """Runs detection on consecutive micro-batches. Every step is idempotent, so batches are safe to retry."""

    def __init__(
        self,
        spark: SparkSession,
        detector: Detector,
        output: str,
        timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
        wait_seconds: float = DEFAULT_WAIT_SECONDS,
    ):
        self.spark = spark
        self.detector = detector
        self.timeout_us = seconds_to_micros(timeout_seconds)
        self.arrivals = ArrivalLog(spark, output, wait_seconds)
        self.sessions = KeyedTable(
            spark,
            f"{output}/session_state",
            HASHED_CONVERSATION_KEY,
            retired="is_closed",
        )
        self.store = TrafficStore(spark, output)
        self.audit_log = AuditLog(spark, f"{output}/audit")

    def _open_sessions(
        self, packets: DataFrame, previous: ArrivalStats, current: ArrivalStats
    ) -> DataFrame:
        """Load the open sessions of conversations that have new packets or may expire as the watermark advances."""
        min_end_us = previous.horizon_us - self.timeout_us
        max_end_us = current.horizon_us - self.timeout_us - 1
        expiring = self.sessions.with_superseded().filter(
            f"end_us >= {min_end_us} AND end_us <= {max_end_us} AND NOT is_closed"
        )
        affected_keys = (
            key_by_conversation(packets)
            .select("conversation_hash")
            .union(expiring.select("conversation_hash"))
        )
        return materialize(
            self.sessions.current(among=affected_keys)
            .filter("NOT is_closed")
            .drop("is_closed")
        )

    def _settled(self, packets: DataFrame, batch_id: int) -> DataFrame:
        previous = self.arrivals.after(batch_id - 1)
        current = self.arrivals.after(batch_id)
        on_time_packets = packets.filter(
            f"seq IS NOT NULL AND unix_micros(ts) >= {previous.horizon_us}"
        )
        open_sessions = (
            self._open_sessions(on_time_packets, previous, current)
            if batch_id
            else None
        )
        summaries = summarize_bursts(
            with_sessions(on_time_packets, self.timeout_us, open_sessions)
        )
        if batch_id:
            summaries = summaries.unionByName(open_sessions)
        return merge_partial_sessions(summaries, self.timeout_us, current.horizon_us)

    def _close_sessions(self, packets: DataFrame, batch_id: int) -> DataFrame:
        self.arrivals.record(packets, batch_id)
        if format_batch_name(batch_id) not in self.sessions.labels():
            self.sessions.upsert(
                format_batch_name(batch_id), self._settled(packets, batch_id)
            )
        is_newly_closed = f"is_closed AND end_us >= {self.arrivals.after(batch_id - 1).horizon_us - self.timeout_us}"
        return to_flow_statistics(self.sessions.last_written().filter(is_newly_closed))

    def handle(self, packets: DataFrame, batch_id: int) -> None:
        """Classify, store and log the sessions closed by this batch of normalized packets."""
        analyzed_flows = materialize(
            self.detector.analyze_flows(self._close_sessions(packets, batch_id))
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.store.add_records(to_live_records(analyzed_flows)),
                lambda: self.audit_log.append(
                    analyzed_flows, format_batch_name(batch_id)
                ),
            ],
        )


def start_detection(
    packets: DataFrame,
    detector: Detector,
    output: str,
    timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
    interval_seconds: float = 0,
) -> list[StreamingQuery]:
    """Monitor a packet stream, writing ``records``, ``alerts`` and ``audit`` under ``output``."""
    monitor = StreamMonitor(
        packets.sparkSession, detector, output, timeout_seconds, wait_seconds
    )
    checkpoint = f"{output}/checkpoints/detection"
    return [
        for_each_batch(
            normalize_packets(packets),
            checkpoint,
            reading_once(monitor.handle),
            interval_seconds,
        )
    ]
