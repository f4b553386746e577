"""Pairwise Pearson correlation, computed over the rows where both columns are finite.

Spark ML's ``Correlation`` does not support pairwise deletion of missing values, and a thousand ``corr``
aggregates are slow. Instead, each task computes per-pair moments with a few matrix products, and Spark merges them.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floodsift.functions.sql import literal, to_aliased_columns
from floodsift.operators.quality import as_double
from floodsift.operators.slices import over
from floodsift.sources.tables import create_local_dataframe

_MOMENTS = ("n", "mean_a", "mean_b", "scatter_a", "scatter_b", "co_scatter")
_SHIFT_SAMPLE_ROWS = 100

# A difference smaller than this fraction of its operands is unreliable due to catastrophic cancellation.
_MIN_RELIABLE_RATIO = 1e-6


def _make_partition_moments_fn(width: int):
    """Build a ``mapInArrow`` function for per-partition moments. Uses closures so executors do not need this package."""
    a, b = np.triu_indices(width, k=1)

    def compute_moment_matrices(values, is_finite, center):
        """Return moment matrices where entry (i, j) describes column i over the rows where i and j are both finite."""
        centered = np.where(is_finite, values - center[:, None], 0.0)
        mask = is_finite.astype(float)
        n = mask @ mask.T
        total = centered @ mask.T
        sum_squares = centered**2 @ mask.T
        mean = total / np.maximum(n, 1)
        return (
            n,
            mean + center[:, None],
            sum_squares - total * mean,
            centered @ centered.T - total * mean.T,
            sum_squares,
        )

    def compute_batch_moments(batch):
        """Compute ``_MOMENTS`` for every pair. Pairs far from the shared center are recomputed to preserve precision."""
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        center = np.array(
            [
                np.median(row[mask]) if mask.any() else 0.0
                for row, mask in zip(values, is_finite)
            ]
        )
        n, mean, scatter, co_scatter, sum_squares = compute_moment_matrices(
            values, is_finite, center
        )
        is_unstable = scatter < _MIN_RELIABLE_RATIO * sum_squares
        for pair in np.argwhere(np.triu(is_unstable | is_unstable.T, k=1)):
            pair_values = values[pair][:, is_finite[pair].all(axis=0)]
            block = np.ix_(pair, pair)
            _, mean[block], scatter[block], co_scatter[block], _ = (
                compute_moment_matrices(
                    pair_values, np.isfinite(pair_values), pair_values[:, 0]
                )
            )
        return np.stack(
            [
                n[a, b],
                mean[a, b],
                mean[b, a],
                scatter[a, b],
                scatter[b, a],
                co_scatter[a, b],
            ]
        )

    def merge_moments(old, new):
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        (old_n, old_means, old_scatters), (new_n, new_means, new_scatters) = (
            np.split(m, [1, 3]) for m in (old, new)
        )
        new_weight = new_n / np.maximum(old_n + new_n, 1)
        delta_a, delta_b = deltas = new_means - old_means
        between_scatters = (
            old_n * new_weight * np.stack([delta_a**2, delta_b**2, delta_a * delta_b])
        )
        return np.vstack(
            [
                old_n + new_n,
                old_means + deltas * new_weight,
                old_scatters + new_scatters + between_scatters,
            ]
        )

    def reduce_partition(batches):
        moments = np.zeros((len(_MOMENTS), a.size))
        for batch in batches:
            moments = merge_moments(moments, compute_batch_moments(batch))
        yield pa.record_batch([a, b, *moments], ["a", "b", *_MOMENTS])

    return reduce_partition


def _shift_toward_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Subtract from each column its sampled value closest to zero, improving precision without changing correlations."""
    sample_rows = df.selectExpr(*map(as_double, columns)).take(_SHIFT_SAMPLE_ROWS)
    shifted_exprs = {}
    for index, name in enumerate(columns):
        finite_values = [
            row[index]
            for row in sample_rows
            if row[index] is not None and math.isfinite(row[index])
        ]
        shifted_exprs[name] = (
            f"{as_double(name)} - {literal(min(finite_values, key=abs, default=0.0))}"
        )
    return df.select(*to_aliased_columns(**shifted_exprs))


def find_correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.95
) -> DataFrame:
    """Return the column pairs whose absolute correlation is at least ``threshold``."""
    if len(columns) < 2:
        return create_local_dataframe(
            df.sparkSession,
            [],
            "feature_a STRING, feature_b STRING, correlation DOUBLE, pair_rows LONG",
        )
    schema = "a BIGINT, b BIGINT, " + ", ".join(f"{name} DOUBLE" for name in _MOMENTS)

    def merged_scatter_expr(scatter_col: str, x: str, y: str) -> str:
        return f"sum({scatter_col}) + sum(n * step_{x} * step_{y}) - sum(n * step_{x}) * sum(n * step_{y}) / sum(n)"

    denominator = f"sqrt({merged_scatter_expr('scatter_a', 'a', 'a')}) * sqrt({merged_scatter_expr('scatter_b', 'b', 'b')})"
    return (
        _shift_toward_zero(df, columns)
        .mapInArrow(_make_partition_moments_fn(len(columns)), schema)
        .filter("n > 0")
        .selectExpr(
            "*",
            *(f"mean_{x} - min(mean_{x}) {over(['a', 'b'])} AS step_{x}" for x in "ab"),
        )
        .groupBy("a", "b")
        .agg(
            *to_aliased_columns(
                correlation=f"try_divide({merged_scatter_expr('co_scatter', 'a', 'b')}, {denominator})",
                pair_rows="bigint(sum(n))",
            )
        )
        .filter(
            f"abs(correlation) >= {literal(float(threshold))} AND NOT isnan(correlation)"
        )
        .selectExpr(
            f"{literal(list(columns))}[a] AS feature_a",
            f"{literal(list(columns))}[b] AS feature_b",
            "greatest(-1D, least(1D, correlation)) AS correlation",
            "pair_rows",
        )
    )
