"""Single-pass, fixed-size summaries built on Spark's sketch aggregates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from floodsift.errors import UnusableInput
from floodsift.functions.sql import constant_array, literal, to_aliased_columns

# Merge sketches in two stages so that no single task receives a sketch from every task of a large scan.
SKETCH_MERGE_BUCKETS = 256

# A KLL sketch of size k has a normalized rank error of about 1/k, so this leaves a wide margin.
_SKETCH_SIZE_TIMES_ERROR = 6
_MAX_SKETCH_SIZE = 65_535
MIN_RANK_ERROR = _SKETCH_SIZE_TIMES_ERROR / _MAX_SKETCH_SIZE


def _group_by_merge_bucket(
    rows: DataFrame, value_expr: str, keys: Sequence[str] = ()
) -> GroupedData:
    values_df = rows.selectExpr(*keys, f"{value_expr} AS value").filter(
        "value IS NOT NULL"
    )
    return values_df.selectExpr(
        "*", f"spark_partition_id() % {SKETCH_MERGE_BUCKETS} AS merger"
    ).groupBy(*keys, "merger")


def estimate_quantiles(
    rows: DataFrame,
    value_expr: str,
    probabilities: Sequence[float],
    rank_error: float,
    keys: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Return each group's non-null count (``total``) and approximate ``quantiles``.

    ``rank_error`` is the allowed normalized rank error. Groups with only null values are omitted.
    """
    if not MIN_RANK_ERROR <= rank_error < 0.5:
        raise UnusableInput(
            f"The rank error must be at least {MIN_RANK_ERROR:.5f} and below 0.5."
        )
    sketch_size = round(_SKETCH_SIZE_TIMES_ERROR / rank_error)
    quantiles_expr = f"kll_sketch_get_quantile_{kind}(sketch, {constant_array(probabilities, 'DOUBLE')})"
    return (
        _group_by_merge_bucket(rows, f"{kind}({value_expr})", keys)
        .agg(
            *to_aliased_columns(
                sketch=f"kll_sketch_agg_{kind}(value, {sketch_size})", total="count(*)"
            )
        )
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                sketch=f"kll_merge_agg_{kind}(sketch, {sketch_size})",
                total="sum(total)",
            )
        )
        .filter("total > 0")
        .selectExpr(*keys, "total", f"{quantiles_expr} AS quantiles")
    )


def even_cuts(rows: DataFrame, position: str, parts: int) -> list[int]:
    """Return boundaries that split a BIGINT column into ranges with roughly equal row counts.

    A value frequent enough to fill a range appears more than once.
    """
    probabilities = [i / parts for i in range(1, parts)]
    result = estimate_quantiles(
        rows, position, probabilities, max(0.25 / parts, MIN_RANK_ERROR), kind="bigint"
    ).first()
    return result.quantiles if result else []


def find_frequent_values(
    rows: DataFrame, value_expr: str, share: float, error: float
) -> DataFrame:
    """Return ``(value, estimate, total)`` for every value with a relative frequency of at least ``share``.

    Estimates never undercount, and overcount by at most ``error`` times the total.
    """
    if not 0 < error <= share / 2:
        raise UnusableInput("The error must be above 0 and at most half of the share.")
    max_items_tracked = math.ceil(4 / error)
    top_k = math.ceil(1 / (share - error))
    return (
        _group_by_merge_bucket(rows, value_expr)
        .agg(
            *to_aliased_columns(
                sketch=f"approx_top_k_accumulate(value, {max_items_tracked})",
                total="count(*)",
            )
        )
        .groupBy(*to_aliased_columns(has_rows="total > 0"))
        .agg(
            *to_aliased_columns(
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
                total="sum(total)",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimate)",
            "total",
        )
        .filter(f"estimate / total >= {literal(float(share))}")
    )
