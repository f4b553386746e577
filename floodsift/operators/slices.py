"""Ordered window computations over groups that are too large for one task.

Rows are range-partitioned into slices along the sort order. The window runs within each
``(group, slice)``, and only one aggregate row per slice is combined across the whole group.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from floodsift.functions.sql import literal, to_aliased_columns, is_in
from floodsift.operators.joins import Lookup
from floodsift.operators.sketches import even_cuts, find_frequent_values
from floodsift.session import get_core_count, get_split_count
from floodsift.sources.storage import materialize

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
CUMULATIVE_RANGE_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

SORTED_ROWS_PER_TASK = 400_000


def over(keys: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} {'ORDER BY ' + order if order else ''} {frame})"


def estimate_sort_partitions(df: DataFrame) -> int:
    """Return the number of partitions needed to bound the rows sorted per task.

    Spark sizes tasks by compressed bytes, and highly compressible rows need many times that in a sort.
    """
    return max(
        math.ceil(df.count() / SORTED_ROWS_PER_TASK), get_core_count(df.sparkSession)
    )


def slice_by_number(df: DataFrame, position: str, min_tasks: int = 1) -> DataFrame:
    """Add a ``slice`` that increases with a BIGINT column. Requires one scan of that column and no shuffle.

    The order of rows with the same position must not matter, as with duplicates. Positions too frequent
    for one slice are salted across dedicated slices, and a checkpoint keeps that assignment stable. There
    are several slices per task, using the shuffle task count or ``min_tasks``, whichever is larger.
    """
    parts = get_split_count(df.sparkSession, min_tasks)
    boundary_counts = Counter(even_cuts(df, position, parts))
    splits = [-math.inf, *sorted(set(map(float, boundary_counts or [0]))), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=position, outputCol="bucket"
    ).transform(df)
    hot_values = [boundary for boundary, count in boundary_counts.items() if count > 1]
    if not hot_values:
        return bucketed_df.selectExpr("* EXCEPT (bucket)", "int(bucket) AS slice")
    # Bucketizer compares doubles, which cannot distinguish large adjacent integers, so each hot value starts its own range.
    range_expr = f"bigint(bucket) + size(filter({literal(hot_values)}, cut -> cut <= {position}))"
    salt_expr = f"if({is_in(position, hot_values)}, monotonically_increasing_id() % {parts}, {parts})"
    return materialize(
        bucketed_df.selectExpr(
            "* EXCEPT (bucket)", f"({range_expr}) * {parts + 1} + {salt_expr} AS slice"
        )
    )


def slice_hot_keys(df: DataFrame, key: str, position: str) -> DataFrame:
    """Apply :func:`slice_by_number` to hot keys detected by a sketch, and assign all other keys to slice 0.

    The two sketches run sequentially. If run concurrently, both would read the source of an unpopulated cache.
    """
    parts = get_split_count(df.sparkSession)
    hot_keys = [
        row.value
        for row in find_frequent_values(
            df, key, share=1 / parts, error=0.5 / parts
        ).collect()
    ]
    if not hot_keys:
        return df.withColumn("slice", lit(0))
    return slice_by_number(df, position).withColumn(
        "slice", F.expr(f"if({is_in(key, hot_keys)}, slice, 0)")
    )


def slice_by_order(df: DataFrame, *order: str) -> DataFrame:
    """Add a ``slice`` that increases with any sort order. The checkpoint keeps the sampled range bounds stable."""
    partitioned_df = df.repartitionByRange(*map(F.expr, order))
    return materialize(partitioned_df.selectExpr("*", "spark_partition_id() AS slice"))


def build_range_predicates(df: DataFrame, column: str, parts: int) -> list[str]:
    """Build deterministic predicates that split a BIGINT column into contiguous, equal-width ranges."""
    min_value, max_value = df.selectExpr(
        f"coalesce(min({column}), 0)", f"coalesce(max({column}), 0)"
    ).first()
    width = (max_value - min_value) // parts + 1
    starts = range(min_value, min_value + parts * width, width)
    return [f"{column} >= {start} AND {column} < {start + width}" for start in starts]


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    metrics: dict[str, str],
    position: str | None = None,
) -> DataFrame:
    """Sum each metric over the preceding slices. Slices that share a hot ``position`` also include each other."""
    grouped = sliced_df.groupBy(*keys, "slice")
    sum_exprs = {name: f"sum({expr})" for name, expr in metrics.items()}
    if position:
        totals_df = grouped.agg(
            *to_aliased_columns(**sum_exprs, last_position=f"max({position})")
        )
        cumulative_window = over(keys, "last_position", CUMULATIVE_RANGE_FRAME)
        offset_exprs = (
            f"sum({name}) {cumulative_window} - coalesce({name}, 0) AS {name}_before"
            for name in metrics
        )
        return totals_df.selectExpr(*keys, "slice", *offset_exprs)
    totals_df = grouped.agg(*to_aliased_columns(**sum_exprs))
    preceding_window = over(keys, "slice", PRECEDING_ROWS_FRAME)
    return totals_df.selectExpr(
        *keys,
        "slice",
        *(
            f"coalesce(sum({name}) {preceding_window}, 0) AS {name}_before"
            for name in metrics
        ),
    )


def with_running_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    with_ties: bool = False,
    **metrics: str,
) -> DataFrame:
    """Add a per-group running total for each named metric, including the current row.

    ``with_ties`` also includes all rows at the same position. In that case ``order`` must be the column
    used for slicing, and neither it nor the keys may be null.
    """
    slice_keys = [*keys, "slice"]
    cumulative_window = over(
        slice_keys,
        order,
        CUMULATIVE_RANGE_FRAME if with_ties else CUMULATIVE_ROWS_FRAME,
    )
    local_totals_df = sliced_df.selectExpr(
        "*",
        *(
            f"sum({expr}) {cumulative_window} AS {name}_within"
            for name, expr in metrics.items()
        ),
    )
    offsets_df = _compute_slice_offsets(
        sliced_df, keys, metrics, order if with_ties else None
    )
    if with_ties:
        offset_lookup = Lookup(
            offsets_df.filter(" OR ".join(f"{name}_before != 0" for name in metrics))
        )
        joined_df = offset_lookup.join(
            local_totals_df, slice_keys, spread_by=order, how="left"
        )
    else:
        joined_df = local_totals_df.join(offsets_df, slice_keys)
    return joined_df.selectExpr(
        *sliced_df.columns,
        *(f"coalesce({name}_before, 0) + {name}_within AS {name}" for name in metrics),
    )


def first_rows(
    df: DataFrame, keys: Sequence[str], order: str, slice_expr: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``row_no``.

    ``slice_expr`` must be non-decreasing along the sort order. Slices that start past the limit
    are pruned before sorting.
    """
    sliced_df = df.selectExpr("*", f"{slice_expr} AS slice")
    offset_lookup = Lookup(
        _compute_slice_offsets(sliced_df, keys, {"row_no": "1"}).filter(
            f"row_no_before < {limit}"
        )
    )
    return (
        sliced_df.join(offset_lookup.hinted(), [*keys, "slice"])
        .selectExpr(
            *df.columns,
            f"row_no_before + row_number() {over([*keys, 'slice'], order)} AS row_no",
        )
        .filter(f"row_no <= {limit}")
    )


def with_surrogate_ids(df: DataFrame, key: Sequence[str], after: int) -> DataFrame:
    """Prepend a unique ``id`` column with values greater than ``after``. IDs are deterministic and nearly contiguous."""
    num_buckets = get_split_count(df.sparkSession)
    key_sql = ", ".join(key)
    return df.selectExpr(
        "*", f"pmod(xxhash64({key_sql}), {num_buckets}) AS lane"
    ).selectExpr(
        f"{after + 1}L + lane + {num_buckets}L * (row_number() {over(['lane'], key_sql)} - 1) AS id",
        *df.columns,
    )
