"""Deterministic random splits and samples based on row keys and a seed.

Random values are derived from a hash, so task retries produce the same results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from floodsift.errors import UnusableInput
from floodsift.functions.sql import literal
from floodsift.operators.order_statistics import (
    UNIT_INTERVAL_BIN,
    compute_order_statistics,
)
from floodsift.operators.slices import first_rows, with_running_totals
from floodsift.session import get_split_count

DEFAULT_SEED = 42


def uniform_random_expr(key_cols: Sequence[str], seed: int, salt: str) -> str:
    """Build an expression for a uniform DOUBLE in [0, 1). Different salts give independent values."""
    return f"(shiftrightunsigned(xxhash64({literal(salt)}, {seed}L, {', '.join(key_cols)}), 11) / {2**53}D)"


def _compute_stratified_splits(
    df: DataFrame, random_expr: str, cumulative_fractions: Sequence[float]
) -> tuple[str, list[int]]:
    """Return an expression for each row's zero-based split index, and the size of each split.

    Each class is split at the exact order statistics of its random values, which gives exact split
    sizes without sorting or shuffling the rows.
    """
    ranks = ", ".join(
        f"greatest(floor(total * {literal(fraction)} + 0.5D), 1)"
        for fraction in cumulative_fractions
    )
    random_df = df.selectExpr("label AS grp", f"{random_expr} AS value")
    stats_by_label = compute_order_statistics(
        random_df, f"array({ranks})", UNIT_INTERVAL_BIN
    )
    sizes = [0] * (len(cumulative_fractions) + 1)
    cases = []
    for label, stats in stats_by_label.items():
        end_ranks = [
            int(stats.count * fraction + 0.5) for fraction in cumulative_fractions
        ]
        split_expr = " + ".join(
            f"int({random_expr} > {literal(stats.values[end] if end else -1.0)})"
            for end in end_ranks
        )
        cases.append(f"WHEN label <=> {literal(label)} THEN {split_expr}")
        for split_index, (start, end) in enumerate(
            zip([0, *end_ranks], [*end_ranks, stats.count], strict=True)
        ):
            sizes[split_index] += end - start
    return (f"CASE {' '.join(cases)} END" if cases else "0"), sizes


def stratified_split(
    df: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``), preserving class proportions in both sets."""
    if not 0 < test_fraction < 1:
        raise UnusableInput(
            "The test share must lie between 0 and 1, or one side would be empty."
        )
    split_expr, (test_count, train_count) = _compute_stratified_splits(
        df, uniform_random_expr(["row_id"], seed, "split"), [test_fraction]
    )
    if not test_count or not train_count:
        raise UnusableInput(
            f"One side of the split would be empty: {train_count} training and {test_count} test rows."
        )
    return df.selectExpr("*", f"if({split_expr} = 0, 'test', 'train') AS split")


def stratified_folds(
    df: DataFrame, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a one-based ``fold`` column, distributing each class evenly across the folds."""
    if folds < 2:
        raise UnusableInput("There must be at least two folds.")
    fold_expr, _ = _compute_stratified_splits(
        df,
        uniform_random_expr(["row_id"], seed, "folds"),
        [i / folds for i in range(1, folds)],
    )
    return df.selectExpr("*", f"{fold_expr} + 1 AS fold")


def sample_and_shuffle(
    df: DataFrame,
    key_cols: Sequence[str],
    rows_per_class: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to ``rows_per_class`` rows per label without replacement, and number them in random order."""
    num_slices = get_split_count(df.sparkSession)
    sample_expr, shuffle_expr = (
        uniform_random_expr(key_cols, seed, salt) for salt in ("sample", "shuffle")
    )
    sampled_df = first_rows(
        df,
        ["label"],
        ", ".join([sample_expr, *key_cols]),
        f"floor({sample_expr} * {num_slices})",
        rows_per_class,
    )
    sliced_df = sampled_df.selectExpr(
        *df.columns, f"floor({shuffle_expr} * {num_slices}) AS slice"
    )
    return with_running_totals(
        sliced_df, [], ", ".join([shuffle_expr, *key_cols]), shuffle_position="1"
    ).drop("slice")
