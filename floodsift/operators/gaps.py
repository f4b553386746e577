"""Per-packet metrics that depend on arrival order."""

from pyspark.sql import DataFrame

from floodsift.functions.sql import to_aliased_columns
from floodsift.functions.times import seconds_to_micros
from floodsift.operators.conversations import (
    FLOW_ID,
    HASHED_CONVERSATION_KEY,
    IS_SELF_LOOP,
    ORIENTED_KEY,
    key_by_conversation,
    inter_arrival_time_expr,
)
from floodsift.operators.flows import FLOW_TIMEOUT_SECONDS
from floodsift.operators.slices import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_ROWS_FRAME,
    over,
    slice_by_number,
    estimate_sort_partitions,
)

_SLICE_KEY = (*HASHED_CONVERSATION_KEY, "slice")


def _compute_slice_carryover(sliced_df: DataFrame, num_partitions: int) -> DataFrame:
    """Compute the orientation, packet count and last timestamps that each flow slice inherits from earlier slices."""
    preceding_window = over(HASHED_CONVERSATION_KEY, "slice", PRECEDING_ROWS_FRAME)
    return (
        sliced_df.groupBy(*_SLICE_KEY)
        .agg(
            *to_aliased_columns(
                packets="count(*)",
                begun_by_a="min_by(from_a != is_reply, seq)",
                last_us="max_by(ts_us, seq)",
                last_a_us="max_by(ts_us, if(from_a, seq, NULL))",
                last_b_us="max_by(ts_us, if(from_a, NULL, seq))",
            )
        )
        .repartition(num_partitions, *HASHED_CONVERSATION_KEY)
        .selectExpr(
            *_SLICE_KEY,
            f"first(begun_by_a) {over(HASHED_CONVERSATION_KEY, 'slice', CUMULATIVE_ROWS_FRAME)} AS source_is_a",
            f"coalesce(sum(packets) {preceding_window}, 0) AS carried_packets",
            f"last(last_us) {preceding_window} AS carried_us",
            f"last(last_a_us, true) {preceding_window} AS carried_a_us",
            f"last(last_b_us, true) {preceding_window} AS carried_b_us",
        )
        .repartition(num_partitions, *_SLICE_KEY)
    )


def packet_gaps(packets: DataFrame) -> DataFrame:
    """Return each packet's flow ID, direction, and inter-arrival times within its flow and within its direction."""
    num_partitions = estimate_sort_partitions(packets)
    keyed_df = key_by_conversation(packets).select(
        *HASHED_CONVERSATION_KEY, "from_a", "is_reply", "seq", "ts_us"
    )
    sliced_df = slice_by_number(keyed_df, "seq", num_partitions).repartition(
        num_partitions, *_SLICE_KEY
    )
    preceding_window = over(_SLICE_KEY, "seq", PRECEDING_ROWS_FRAME)
    windowed_df = sliced_df.selectExpr(
        "*",
        f"row_number() {over(_SLICE_KEY, 'seq')} AS place_in_slice",
        f"last(ts_us) {preceding_window} AS last_us",
        f"last(if(from_a, ts_us, NULL), true) {preceding_window} AS last_a_us",
        f"last(if(from_a, NULL, ts_us), true) {preceding_window} AS last_b_us",
    )
    joined_df = windowed_df.join(
        _compute_slice_carryover(sliced_df, num_partitions).hint("merge"),
        list(_SLICE_KEY),
    ).selectExpr(
        "*",
        "carried_packets + place_in_slice AS place",
        "coalesce(last_us, carried_us) AS previous_us",
        "if(from_a, coalesce(last_a_us, carried_a_us), coalesce(last_b_us, carried_b_us)) AS same_side_us",
        f"source_is_a AND {IS_SELF_LOOP} AS loop_opened_by_reply",
    )
    return joined_df.selectExpr(
        *ORIENTED_KEY,
        "seq",
        "timestamp_micros(ts_us) AS ts",
        "if(loop_opened_by_reply, place > 1, from_a = source_is_a) AS is_forward",
        f"{inter_arrival_time_expr('ts_us', 'previous_us')} AS flow_iat_us",
        f"if(loop_opened_by_reply AND place = 2, NULL, {inter_arrival_time_expr('ts_us', 'same_side_us')}) AS direction_iat_us",
    ).selectExpr(
        "seq",
        "ts",
        f"{FLOW_ID} AS flow_id",
        "is_forward",
        "flow_iat_us",
        "direction_iat_us",
    )


def late_packets(
    packets: DataFrame, timeout_seconds: float = FLOW_TIMEOUT_SECONDS
) -> DataFrame:
    """Return out-of-order packets, whose timestamp is earlier than the maximum seen before they arrived."""
    num_partitions = estimate_sort_partitions(packets)
    sliced_df = slice_by_number(packets.select("seq", "ts"), "seq", num_partitions)
    prior_slices_window = over([], "slice", PRECEDING_ROWS_FRAME)
    prior_packets_window = over(["slice"], "seq", PRECEDING_ROWS_FRAME)
    carryover_df = (
        sliced_df.groupBy("slice")
        .agg(*to_aliased_columns(ts="max(ts)", seq="max(seq)"))
        .selectExpr(
            "slice",
            f"max(ts) {prior_slices_window} AS carried_clock",
            f"max(seq) {prior_slices_window} AS carried_seq",
        )
    )
    return (
        sliced_df.repartition(num_partitions, "slice")
        .selectExpr(
            "*",
            f"max(ts) {prior_packets_window} AS clock",
            f"max(seq) {prior_packets_window} AS previous_seq",
        )
        .join(carryover_df, "slice")
        .selectExpr(
            "*",
            "unix_micros(greatest(clock, carried_clock)) - unix_micros(ts) AS delay_us",
        )
        .filter("delay_us > 0 AND seq > coalesce(previous_seq, carried_seq)")
        .selectExpr(
            "seq",
            "ts",
            "delay_us",
            f"delay_us > {seconds_to_micros(timeout_seconds)} AS beyond_timeout",
        )
    )
