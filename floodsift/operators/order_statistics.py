"""Exact medians and other order statistics, without sorting or collecting a group's values.

The first scan builds a histogram per group to locate the bin containing each requested rank. Later
scans split only those bins into 65,536 sub-bins until the value is resolved. Only histograms are
shuffled. Two or three scans are typical, and the 53-bit precision of a DOUBLE limits it to five.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from floodsift.functions.sql import to_aliased_columns
from floodsift.operators.joins import collect_at_most
from floodsift.operators.slices import over
from floodsift.sources.tables import create_local_dataframe

MAX_REQUESTED_RANKS = 500_000
BINS = 65_536

# Monotonic log-scale bins with a relative width of 1.6%. The offset works because ln of a DOUBLE exceeds -750.
RELATIVE_BIN = "if(value = 0, 0, floor(signum(value) * (ln(abs(value)) + 750) * 64))"
UNIT_INTERVAL_BIN = f"floor(value * {BINS})"

_BIN_AGGREGATES = {"size": "count(*)", "low": "min(value)", "high": "max(value)"}
_BIN_CONTAINS_RANK = "wanted > below AND wanted <= below + size"


@dataclass
class GroupOrderStatistics:
    """A group's count, minimum, maximum and values at the requested 1-based ranks."""

    count: int
    least: float
    greatest: float
    values: dict[int, float] = field(default_factory=dict)

    @property
    def median(self) -> float:
        lower = self.values[(self.count + 1) // 2]
        upper = self.values[self.count // 2 + 1]
        return lower if lower == upper else lower / 2 + upper / 2


def _build_initial_bins(
    df: DataFrame, ranks_expr: str, initial_bin_expr: str
) -> DataFrame:
    group_window = over(["grp"])
    return (
        df.groupBy("grp", *to_aliased_columns(bin=initial_bin_expr))
        .agg(*to_aliased_columns(**_BIN_AGGREGATES))
        .selectExpr(
            "*",
            f"sum(size) {over(['grp'], 'bin')} - size AS below",
            f"sum(size) {group_window} AS total",
            f"min(low) {group_window} AS least",
            f"max(high) {group_window} AS greatest",
        )
        .selectExpr("*", f"explode(array_distinct({ranks_expr})) AS wanted")
        .filter(_BIN_CONTAINS_RANK)
    )


def _refine_bins(df: DataFrame, unresolved_bins: list[Row]) -> DataFrame:
    bounds_df = create_local_dataframe(
        df.sparkSession,
        [
            (row.grp, row.wanted, row.below, row.low, row.high)
            for row in unresolved_bins
        ],
        f"grp {df.schema['grp'].dataType.simpleString()}, wanted BIGINT, skipped BIGINT, start DOUBLE, stop DOUBLE",
    )
    return (
        df.join(broadcast(bounds_df), "grp")
        .filter("value >= start AND value <= stop")
        .groupBy(
            "grp",
            "wanted",
            "skipped",
            *to_aliased_columns(
                bin=f"floor((value - start) / (stop - start) * {BINS})"
            ),
        )
        .agg(*to_aliased_columns(**_BIN_AGGREGATES))
        .selectExpr(
            "*", f"skipped + sum(size) {over(['grp', 'wanted'], 'bin')} - size AS below"
        )
        .filter(_BIN_CONTAINS_RANK)
    )


def compute_order_statistics(
    df: DataFrame,
    ranks_expr: str,
    initial_bin_expr: str = RELATIVE_BIN,
    values_of: Callable[[set], DataFrame] | None = None,
) -> dict[Hashable, GroupOrderStatistics]:
    """Compute each group's values at the given ranks from ``(grp, value)`` rows. Values must be finite.

    ``ranks_expr`` is a SQL array expression in terms of ``total``, the group's row count. ``grp`` should
    have low cardinality, such as columns, classes or days. ``values_of`` is an optional callback that
    returns the rows for a subset of groups more cheaply than rescanning ``df``.
    """
    bins = collect_at_most(
        _build_initial_bins(df, ranks_expr, initial_bin_expr),
        MAX_REQUESTED_RANKS,
        "order statistics to find",
    )
    stats_by_group = {
        row.grp: GroupOrderStatistics(row.total, row.least, row.greatest)
        for row in bins
    }
    while True:
        unresolved_bins = []
        for row in bins:
            if row.low == row.high or row.wanted == row.below + 1:
                stats_by_group[row.grp].values[row.wanted] = row.low
            elif row.wanted == row.below + row.size:
                stats_by_group[row.grp].values[row.wanted] = row.high
            else:
                unresolved_bins.append(row)
        if not unresolved_bins:
            return stats_by_group
        remaining_df = (
            values_of({row.grp for row in unresolved_bins}) if values_of else df
        )
        bins = _refine_bins(remaining_df, unresolved_bins).collect()


def medians(
    df: DataFrame, values_of: Callable[[set], DataFrame] | None = None
) -> dict[Hashable, GroupOrderStatistics]:
    """Compute the count, minimum, maximum and exact median of each group."""
    return compute_order_statistics(
        df, "array((total + 1) div 2, total div 2 + 1)", values_of=values_of
    )
