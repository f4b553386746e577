"""Fixed-size, mergeable summaries of a flow's packets.

Inter-arrival times depend on arrival order, which would force one task to sort an entire flood.
Instead, a conversation is split into *chunks* of consecutive packets, and each chunk is aggregated into
one *partial summary*. A summary records the first and last packet timestamps on each side, so the gaps
between chunks (the ``bridge`` columns) can be reconstructed exactly. The same merge combines the slices
of a table, the captures of a flow table and the micro-batches of a stream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from floodsift.functions.sql import to_aliased_columns
from floodsift.operators.conversations import (
    FLAG_COUNTS,
    FLOW_ID,
    HASHED_CONVERSATION_KEY,
    IS_SELF_LOOP,
    ORIENTED_KEY,
    key_by_conversation,
    inter_arrival_time_expr,
)
from floodsift.operators.flows import FLOW_TIMES, time_bucket_expr, with_session_numbers
from floodsift.operators.joins import Lookup
from floodsift.operators.slices import (
    PRECEDING_ROWS_FRAME,
    over,
    slice_by_number,
    slice_hot_keys,
)

# Two chunks tie on seq only if a packet was delivered twice; a self-loop's opening packet then sorts first.
PARTIAL_SUMMARY_ORDER = "first_seq, last_seq, a_packets DESC, b_packets"

IS_SINGLE_SELF_LOOP_REPLY = (
    f"(opened_by_reply AND a_packets + b_packets = 1 AND {IS_SELF_LOOP})"
)

_SIDES = {"a": "from_a", "b": "NOT from_a"}

# Maps each summary metric to (expression that aggregates packets, expression that merges consecutive summaries).
_OVERALL_AGGREGATES = {
    "opened_by_a": ("min_by(from_a, seq)", "min_by(opened_by_a, place)"),
    "opened_by_reply": ("min_by(is_reply, seq)", "min_by(opened_by_reply, place)"),
    "first_seq": ("min(seq)", "min(first_seq)"),
    "last_seq": ("max(seq)", "max(last_seq)"),
    "first_us": ("min_by(ts_us, seq)", "min_by(first_us, place)"),
    "last_us": ("max_by(ts_us, seq)", "max_by(last_us, place)"),
    "start_us": ("min(ts_us)", "min(start_us)"),
    "end_us": ("max(ts_us)", "max(end_us)"),
    "gap_sum": ("coalesce(sum(flow_gap), 0)", "sum(gap_sum + coalesce(bridge, 0))"),
    **{name: (count_expr, f"sum({name})") for name, count_expr in FLAG_COUNTS.items()},
}

# Per-side metrics in the same format. ``@`` is a placeholder for the side, and ``mine`` for its packet predicate.
_PER_SIDE_AGGREGATES = {
    "packets": ("count_if(mine)", "sum(@_packets)"),
    "bytes": ("sum(if(mine, length, 0))", "sum(@_bytes)"),
    "header_bytes": ("sum(if(mine, header_length, 0))", "sum(@_header_bytes)"),
    "min_length": ("min(if(mine, length, NULL))", "min(@_min_length)"),
    "window": (
        "min_by(tcp_window, if(mine AND tcp_window IS NOT NULL, seq, NULL))",
        "min_by(@_window, nvl2(@_window, place, NULL))",
    ),
    "first_us": (
        "min_by(ts_us, if(mine, seq, NULL))",
        "min_by(@_first_us, nvl2(@_first_us, place, NULL))",
    ),
    "last_us": (
        "max_by(ts_us, if(mine, seq, NULL))",
        "max_by(@_last_us, nvl2(@_last_us, place, NULL))",
    ),
    "gap_sum": ("coalesce(sum(@_gap), 0)", "sum(@_gap_sum + coalesce(@_bridge, 0))"),
    "gap_max": ("coalesce(max(@_gap), 0)", "max(greatest(@_gap_max, @_bridge))"),
    # Sum of squared deviations from the mean gap. Unlike a raw sum of squares, it is numerically stable for a constant-rate flood.
    "gap_scatter": (
        "coalesce(var_pop(@_gap) * (count_if(mine) - 1), 0)",
        """sum(@_gap_scatter + coalesce((@_packets - 1) * @_mean_offset * @_mean_offset, 0)
                             + coalesce(@_bridge_offset * @_bridge_offset, 0))""",
    ),
}

_SUMMARY_AGGREGATES = _OVERALL_AGGREGATES | {
    f"{side}_{name}": tuple(
        template.replace("@", side).replace("mine", condition) for template in templates
    )
    for side, condition in _SIDES.items()
    for name, templates in _PER_SIDE_AGGREGATES.items()
}

SUMMARY_COLUMNS = (*HASHED_CONVERSATION_KEY, *_SUMMARY_AGGREGATES)


def _expand_for_both_sides(*templates: str) -> list[str]:
    return [template.replace("@", side) for side in _SIDES for template in templates]


def build_partial_summaries(
    keyed_df: DataFrame, chunk_cols: Sequence[str], flow_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate packets into one partial summary per chunk.

    ``flow_cols`` splits a conversation into flows, and ``chunk_cols`` splits a flow into chunks.
    In a self-loop the first packet gets its own chunk, because it may turn out to be the flow's opening
    reply and therefore its only backward packet.
    """
    keys = [*HASHED_CONVERSATION_KEY, *flow_cols, *chunk_cols]
    preceding_window = over(keys, "seq", PRECEDING_ROWS_FRAME)
    numbered_df = keyed_df.selectExpr(
        "*",
        f"count(*) {preceding_window} + 1 AS place",
        f"last(ts_us) {preceding_window} AS previous_us",
        *(
            f"last(if({condition}, ts_us, NULL), true) {preceding_window} AS {side}_previous_us"
            for side, condition in _SIDES.items()
        ),
    )
    is_same_chunk = f"(place > 2 OR NOT {IS_SELF_LOOP})"
    gaps_df = numbered_df.selectExpr(
        "*",
        f"place = 1 AND {IS_SELF_LOOP} AS stands_alone",
        f"double(if({is_same_chunk}, {inter_arrival_time_expr('ts_us', 'previous_us')}, NULL)) AS flow_gap",
        *(
            f"double(if({condition} AND {is_same_chunk}, {inter_arrival_time_expr('ts_us', f'{side}_previous_us')}, NULL)) AS {side}_gap"
            for side, condition in _SIDES.items()
        ),
    )
    agg_exprs = {
        name: partial_expr for name, (partial_expr, _) in _SUMMARY_AGGREGATES.items()
    }
    return (
        gaps_df.groupBy(*keys, "stands_alone")
        .agg(*to_aliased_columns(**agg_exprs))
        .drop(*chunk_cols, "stands_alone")
    )


def summarize_slices(packets_df: DataFrame) -> DataFrame:
    """Summarize normalized packets per conversation, or per arrival-order slice for hot conversations."""
    return build_partial_summaries(
        slice_hot_keys(key_by_conversation(packets_df), "conversation_hash", "seq"),
        ["slice"],
    )


def summarize_bursts(sessionized_df: DataFrame) -> DataFrame:
    """Summarize like :func:`summarize_slices`, but also start a new chunk whenever ``session`` changes.

    Each chunk then belongs to one session, even if later packets extend or merge sessions. A late
    packet from the same session does not start a new chunk, so a flood has about one chunk per slice.
    """
    arrival_window = over([*HASHED_CONVERSATION_KEY, "slice"], "seq")
    flagged_df = sessionized_df.selectExpr(
        "*", f"session != lag(session) {arrival_window} AS jumps"
    )
    bursts_df = flagged_df.selectExpr("*", f"count_if(jumps) {arrival_window} AS burst")
    return build_partial_summaries(bursts_df, ["slice", "burst"])


def merge_summaries(
    summaries_df: DataFrame, flow_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge partial summaries into one summary per flow, grouping by the conversation key and ``flow_cols``.

    The result can be merged again. A self-loop's packets are all on side b, except that a summary matching
    ``IS_SINGLE_SELF_LOOP_REPLY`` moves to side a for as long as it is the flow's first chunk.
    """
    keys = [*HASHED_CONVERSATION_KEY, *flow_cols]
    preceding_window = over(keys, PARTIAL_SUMMARY_ORDER, PRECEDING_ROWS_FRAME)
    flow_window = over(keys)
    numbered_df = summaries_df.selectExpr(
        "*",
        f"count(*) {preceding_window} + 1 AS place",
        f"last({IS_SINGLE_SELF_LOOP_REPLY}) {preceding_window} AS follows_lone_reply",
        f"last(last_us) {preceding_window} AS previous_us",
        *_expand_for_both_sides(
            f"last(@_last_us, true) {preceding_window} AS @_previous_us"
        ),
    ).selectExpr(
        "*",
        f"{IS_SINGLE_SELF_LOOP_REPLY} AND (place = 1) != (a_packets = 1) AS turns",
        f"{inter_arrival_time_expr('first_us', 'previous_us')} AS bridge",
    )
    boundary_gaps_df = numbered_df.selectExpr(
        *keys,
        *_OVERALL_AGGREGATES,
        *(
            f"if(turns, {other_side}_{metric}, {side}_{metric}) AS {side}_{metric}"
            for side, other_side in ("ab", "ba")
            for metric in _PER_SIDE_AGGREGATES
        ),
        "place",
        "bridge",
        f"if({IS_SELF_LOOP}, NULL, {inter_arrival_time_expr('a_first_us', 'a_previous_us')}) AS a_bridge",
        f"""CASE WHEN NOT {IS_SELF_LOOP} THEN {inter_arrival_time_expr("b_first_us", "b_previous_us")}
                 WHEN place > 2 OR NOT follows_lone_reply THEN bridge END AS b_bridge""",
    )
    mean_gap_expr = f"try_divide(sum(@_gap_sum + coalesce(@_bridge, 0)) {flow_window}, sum(@_packets) {flow_window} - 1)"
    centered_df = boundary_gaps_df.selectExpr(
        "*", *_expand_for_both_sides(f"{mean_gap_expr} AS @_mean_gap")
    ).selectExpr(
        "*",
        *_expand_for_both_sides(
            "try_divide(@_gap_sum, greatest(@_packets - 1, 0)) - @_mean_gap AS @_mean_offset",
            "@_bridge - @_mean_gap AS @_bridge_offset",
        ),
    )
    agg_exprs = {
        name: merge_expr for name, (_, merge_expr) in _SUMMARY_AGGREGATES.items()
    }
    return centered_df.groupBy(*keys).agg(*to_aliased_columns(**agg_exprs))


def to_flow_statistics(merged_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert merged summaries to flow statistics: the assembled flow columns plus the inputs for its features."""

    def build_directional_exprs(
        metric: str, alias_template: str, default: int = 0
    ) -> list[str]:
        return [
            f"coalesce(if(source_is_a, {side}_{metric}, {other_side}_{metric}), {default}) AS {alias_template.format(direction)}"
            for direction, (side, other_side) in {"fwd": "ab", "bwd": "ba"}.items()
        ]

    directional_metrics = (
        "packets",
        "bytes",
        "header_bytes",
        "min_length",
        "gap_sum",
        "gap_max",
        "gap_scatter",
    )
    return merged_df.selectExpr(
        "*", f"opened_by_a != opened_by_reply AND NOT {IS_SELF_LOOP} AS source_is_a"
    ).selectExpr(
        *ORIENTED_KEY,
        f"{FLOW_ID} AS flow_id",
        *FLOW_TIMES,
        "first_seq",
        "a_packets + b_packets AS packet_count",
        "a_bytes + b_bytes AS total_bytes",
        "least(a_min_length, b_min_length) AS min_length",
        "gap_sum AS flow_gap_sum",
        *FLAG_COUNTS,
        *build_directional_exprs("window", "init_win_{}", -1),
        *(
            expr
            for metric in directional_metrics
            for expr in build_directional_exprs(metric, "{}_" + metric)
        ),
        *passthrough_cols,
    )


def compute_flow_statistics(packets_df: DataFrame) -> DataFrame:
    """Compute flow statistics from normalized packets."""
    return to_flow_statistics(merge_summaries(summarize_slices(packets_df)))


def with_sessions(
    packets_df: DataFrame, timeout_us: int, prior_summaries_df: DataFrame | None = None
) -> DataFrame:
    """Key normalized packets by conversation, and add their ``session`` and arrival-order ``slice``.

    ``prior_summaries_df`` holds full or partial summaries of sessions that these packets may continue.
    Slicing happens before the join, because computing the slice boundaries would otherwise also run the join.
    """
    bucketed_df = key_by_conversation(packets_df).selectExpr(
        "*", f"{time_bucket_expr('ts_us', timeout_us)} AS stretch"
    )
    join_keys = [*HASHED_CONVERSATION_KEY, "stretch"]
    intervals_df = bucketed_df.groupBy(*join_keys).agg(
        *to_aliased_columns(start_us="min(ts_us)", end_us="max(ts_us)")
    )
    if prior_summaries_df is not None:
        intervals_df = intervals_df.unionByName(
            prior_summaries_df.select(*HASHED_CONVERSATION_KEY, "start_us", "end_us"),
            allowMissingColumns=True,
        )
    sessions_df = with_session_numbers(
        intervals_df, HASHED_CONVERSATION_KEY, timeout_us
    )
    session_lookup = Lookup(
        sessions_df.filter("session > 0 AND stretch IS NOT NULL").select(
            *join_keys, "session"
        )
    )
    sliced_df = slice_by_number(bucketed_df, "seq")
    return session_lookup.join(
        sliced_df, join_keys, spread_by="seq", how="left"
    ).fillna({"session": 0})


def summarize_sessions(sessionized_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_sessions` into one merged summary per conversation and ``session``."""
    return merge_summaries(
        build_partial_summaries(sessionized_df, ["slice"], ["session"]), ["session"]
    )
