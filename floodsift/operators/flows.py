"""Build flows and sessions with grouped aggregations, so flood traffic is combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from floodsift.functions.sql import to_aliased_columns
from floodsift.functions.times import floor_to_multiple, seconds_to_micros
from floodsift.operators.conversations import (
    CONVERSATION_KEY,
    FLAG_COUNTS,
    FLOW_ID,
    HASHED_CONVERSATION_KEY,
    IS_SELF_LOOP,
    ORIENTED_KEY,
    key_by_conversation,
)
from floodsift.operators.slices import PRECEDING_ROWS_FRAME, CUMULATIVE_ROWS_FRAME, over
from floodsift.schemas import FLOW_KEY

FLOW_TIMEOUT_SECONDS = 120

FLOW_COLUMNS = (
    *FLOW_KEY,
    "flow_id",
    "start_ts",
    "end_ts",
    "duration_us",
    "packet_count",
    "fwd_packets",
    "bwd_packets",
    "total_bytes",
    "fwd_header_bytes",
    "bwd_header_bytes",
    *FLAG_COUNTS,
    "init_win_fwd",
    "init_win_bwd",
)

# Aggregates over any subset of a conversation's packets, followed by the expressions that merge partial results.
PACKET_AGGREGATES = {
    "first_seq": "min(seq)",
    "source_is_a": "min_by(from_a != is_reply, seq)",
    "start_us": "min(ts_us)",
    "end_us": "max(ts_us)",
    "packet_count": "count(seq)",
    "a_packets": "count_if(from_a)",
    "total_bytes": "sum(length)",
}
_MERGE_AGGREGATES = {
    "source_is_a": "min_by(source_is_a, first_seq)",
    "start_us": "min(start_us)",
    "end_us": "max(end_us)",
    "packet_count": "sum(packet_count)",
    "a_packets": "sum(a_packets)",
    "total_bytes": "sum(total_bytes)",
}

# In a self-loop from_a is always false, so source_is_a means that the first packet was a reply.
_LOOP_OPENED_BY_REPLY = f"(source_is_a AND {IS_SELF_LOOP})"

FLOW_TIMES = (
    "timestamp_micros(start_us) AS start_ts",
    "timestamp_micros(end_us) AS end_ts",
    "end_us - start_us AS duration_us",
)


def _backward_total_expr(total: str, side_a_total: str, first_packet_value: str) -> str:
    return f"CASE WHEN {_LOOP_OPENED_BY_REPLY} THEN {first_packet_value} WHEN source_is_a THEN {total} - {side_a_total} ELSE {side_a_total} END"


_COUNT_EXPRS = (
    "packet_count",
    f"packet_count - {_backward_total_expr('packet_count', 'a_packets', '1')} AS fwd_packets",
    f"{_backward_total_expr('packet_count', 'a_packets', '1')} AS bwd_packets",
    "total_bytes",
)


def _get_self_loop_second_windows(keyed_df: DataFrame) -> DataFrame:
    """Return the second TCP window size of each self-loop.

    This is the initial forward window if the first packet is a reply that has a window size.
    Each task shuffles at most two rows per conversation.
    """
    return (
        keyed_df.filter(
            f"{IS_SELF_LOOP} AND protocol = 'TCP' AND tcp_window IS NOT NULL"
        )
        .selectExpr(
            *CONVERSATION_KEY,
            "tcp_window AS second_window",
            f"row_number() {over(CONVERSATION_KEY, 'seq')} AS place",
        )
        .filter("place = 2")
    )


def assemble_flows(packets: DataFrame) -> DataFrame:
    """Aggregate normalized packets into oriented flows with timestamps, totals, flag counts and initial TCP windows."""
    keyed_df = key_by_conversation(packets)
    totals_df = keyed_df.groupBy(*CONVERSATION_KEY).agg(
        *to_aliased_columns(
            **PACKET_AGGREGATES,
            **FLAG_COUNTS,
            header_bytes="sum(header_length)",
            a_header_bytes="sum(if(from_a, header_length, 0))",
            opening_header="min_by(header_length, seq)",
            opening_window="min_by(tcp_window, seq)",
            a_window="min_by(tcp_window, if(from_a AND tcp_window IS NOT NULL, seq, NULL))",
            b_window="min_by(tcp_window, if(NOT from_a AND tcp_window IS NOT NULL, seq, NULL))",
        )
    )
    bwd_header_expr = _backward_total_expr(
        "header_bytes", "a_header_bytes", "opening_header"
    )
    return totals_df.join(
        _get_self_loop_second_windows(keyed_df), list(CONVERSATION_KEY), "left"
    ).selectExpr(
        *ORIENTED_KEY,
        f"{FLOW_ID} AS flow_id",
        *FLOW_TIMES,
        *_COUNT_EXPRS,
        f"header_bytes - {bwd_header_expr} AS fwd_header_bytes",
        f"{bwd_header_expr} AS bwd_header_bytes",
        *FLAG_COUNTS,
        f"""coalesce(CASE WHEN {_LOOP_OPENED_BY_REPLY} THEN nvl2(opening_window, second_window, b_window)
                          WHEN source_is_a THEN a_window ELSE b_window END, -1) AS init_win_fwd""",
        f"""coalesce(CASE WHEN {_LOOP_OPENED_BY_REPLY} THEN opening_window
                          WHEN source_is_a THEN b_window ELSE a_window END, -1) AS init_win_bwd""",
    )


def with_session_numbers(
    intervals: DataFrame, keys: Sequence[str], max_gap_us: int
) -> DataFrame:
    """Add a ``session`` number to each [``start_us``, ``end_us``] interval.

    A gap longer than ``max_gap_us`` starts a new session.
    """
    return intervals.selectExpr(
        "*",
        f"start_us - max(end_us) {over(keys, 'start_us', PRECEDING_ROWS_FRAME)} > {max_gap_us} AS after_pause",
    ).selectExpr(
        "* EXCEPT (after_pause)",
        f"count_if(after_pause) {over(keys, 'start_us', CUMULATIVE_ROWS_FRAME)} AS session",
    )


def to_oriented_sessions(totals_df: DataFrame) -> DataFrame:
    """Convert ``PACKET_AGGREGATES`` results to oriented session rows."""
    return totals_df.selectExpr(*ORIENTED_KEY, *FLOW_TIMES, *_COUNT_EXPRS)


def time_bucket_expr(time_us: str, timeout_us: int) -> str:
    """Return a SQL expression for the start of a timeout-sized time bucket.

    A conversation's packets within one bucket always belong to the same session.
    """
    return floor_to_multiple(time_us, timeout_us + 1)


def sessionize_time_buckets(keyed_df: DataFrame, timeout_us: int) -> DataFrame:
    """Compute ``PACKET_AGGREGATES`` and the ``session`` number per conversation and time bucket (``stretch``).

    The window functions process at most one row per bucket, regardless of packet volume.
    """
    grouped_packets = keyed_df.groupBy(
        *HASHED_CONVERSATION_KEY,
        *to_aliased_columns(stretch=time_bucket_expr("ts_us", timeout_us)),
    )
    return with_session_numbers(
        grouped_packets.agg(*to_aliased_columns(**PACKET_AGGREGATES)),
        HASHED_CONVERSATION_KEY,
        timeout_us,
    )


def flow_sessions(
    packets: DataFrame, timeout_seconds: float = FLOW_TIMEOUT_SECONDS
) -> DataFrame:
    """Split conversations into sessions at idle gaps longer than the timeout, orienting each session independently."""
    buckets_df = sessionize_time_buckets(
        key_by_conversation(packets), seconds_to_micros(timeout_seconds)
    )
    return to_oriented_sessions(
        buckets_df.groupBy(*HASHED_CONVERSATION_KEY, "session").agg(
            *to_aliased_columns(**_MERGE_AGGREGATES)
        )
    )


def aggregate_flow_totals(packets: DataFrame) -> DataFrame:
    """Compute only the endpoints, timestamps, packet counts and bytes of each flow, in a single aggregation."""
    return to_oriented_sessions(
        key_by_conversation(packets)
        .groupBy(*CONVERSATION_KEY)
        .agg(*to_aliased_columns(**PACKET_AGGREGATES))
    )
