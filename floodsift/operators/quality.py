"""Data quality checks and deduplication for a labeled numeric dataset.

Columns are unpivoted to long format, as ``(place, value)``, so that one small aggregation handles any
number of columns in a single scan.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from floodsift.errors import UnusableInput, require_columns
from floodsift.functions.numbers import finite_or, is_finite
from floodsift.functions.sql import constant_array, to_aliased_columns, quote_identifier
from floodsift.operators.order_statistics import medians
from floodsift.operators.sketches import estimate_quantiles
from floodsift.sources.tables import create_local_dataframe

NON_FEATURE_COLUMNS = (
    "row_id",
    "label",
    "attack_type",
    "file_path",
    "line_no",
    "imputed",
    "shuffle_position",
)

MIN_ROWS_PER_CLASS = 5


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the feature column names of a labeled dataset, in schema order."""
    return [name for name in df.columns if name not in NON_FEATURE_COLUMNS]


def as_double(column: str) -> str:
    """Return SQL that casts a feature column to DOUBLE; non-numeric text becomes null."""
    return f"try_cast({quote_identifier(column)} AS DOUBLE)"


def feature_vector_expr(columns: Sequence[str]) -> str:
    """Return SQL that combines the columns into an array of DOUBLE."""
    return f"cast(array({', '.join(map(as_double, columns))}) AS ARRAY<DOUBLE>)"


def _normalize_double_expr(value_expr: str) -> str:
    """Return SQL that normalizes NaN to null and negative zero to zero."""
    return f"(nanvl({value_expr}, NULL) + 0D)"


@dataclass(frozen=True)
class ColumnProfile:
    """A column's missing (null or NaN), infinite and finite counts, with the min, max and median of its finite values."""

    missing: int
    infinite: int
    finite: int = 0
    least: float | None = None
    greatest: float | None = None
    median: float | None = None

    @property
    def gaps(self) -> int:
        return self.missing + self.infinite

    @property
    def is_constant(self) -> bool:
        return self.finite > 0 and self.least == self.greatest


def profile_values(df: DataFrame, value_exprs: Sequence[str]) -> list[ColumnProfile]:
    """Compute the exact profile of each DOUBLE expression.

    Missing and infinite values are counted in the same scan, as separate groups.
    """
    num_exprs = len(value_exprs)

    def unpivot_values(indices: Iterable[int]) -> DataFrame:
        indices = sorted(indices)
        array_expr = f"cast(array({', '.join(value_exprs[index] for index in indices)}) AS ARRAY<DOUBLE>)"
        group_offset = f"if({is_finite('item')}, 0, if(abs(item) = double('inf'), {num_exprs}, {2 * num_exprs}))"
        return df.selectExpr(f"posexplode({array_expr}) AS (index, item)").selectExpr(
            f"{constant_array(indices, 'INT')}[index] + {group_offset} AS grp",
            f"{finite_or('item', 0.0)} AS value",
        )

    stats_by_group = medians(unpivot_values(range(num_exprs)), unpivot_values)
    profiles = []
    for index in range(num_exprs):
        finite, infinite, missing = (
            stats_by_group.get(index + offset)
            for offset in (0, num_exprs, 2 * num_exprs)
        )
        finite_stats = (
            (finite.count, finite.least, finite.greatest, finite.median)
            if finite
            else ()
        )
        profiles.append(
            ColumnProfile(
                missing.count if missing else 0,
                infinite.count if infinite else 0,
                *finite_stats,
            )
        )
    return profiles


def profile_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnProfile]:
    """Compute the exact profile of each column."""
    require_columns(df, columns, "features")
    return dict(
        zip(columns, profile_values(df, list(map(as_double, columns))), strict=True)
    )


def estimate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Return each column's exact count of finite values and their approximate median (0 if there are none)."""
    values_df = df.selectExpr(
        f"posexplode({feature_vector_expr(columns)}) AS (place, value)"
    ).filter(is_finite("value"))
    return (
        create_local_dataframe(
            df.sparkSession, enumerate(columns), "place INT, feature STRING"
        )
        .join(
            estimate_quantiles(values_df, "value", [0.5], rank_error, ["place"]),
            "place",
            "left",
        )
        .selectExpr(
            "feature",
            "coalesce(total, 0) AS finite_count",
            "coalesce(quantiles[0], 0) AS median_estimate",
        )
    )


def _compute_column_signatures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash the ``(row_id, value)`` pairs of each column that has at least two distinct finite values."""
    finite_expr = finite_or("value", None)
    return (
        df.selectExpr(
            "row_id", f"posexplode({feature_vector_expr(columns)}) AS (place, value)"
        )
        .groupBy("place")
        .agg(
            *to_aliased_columns(
                varies=f"min({finite_expr}) < max({finite_expr})",
                signature=f"bit_xor(xxhash64(row_id, {_normalize_double_expr('value')}))",
            )
        )
        .filter("varies")
    )


def find_non_constant_columns(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, str | None]:
    """Map each non-constant column to the first earlier column that it duplicates, or to None.

    Hashes can collide, so columns with matching signatures are verified by rescanning only those columns.
    """
    columns_by_signature = defaultdict(list)
    duplicate_of = {}
    for row in sorted(_compute_column_signatures(df, columns).collect()):
        columns_by_signature[row.signature].append(columns[row.place])
        duplicate_of[columns[row.place]] = None
    groups = list(columns_by_signature.values())
    while pairs := [
        (candidate, group[0]) for group in groups for candidate in group[1:]
    ]:
        equality_exprs = (
            f"bool_and({_normalize_double_expr(quote_identifier(a))} <=> {_normalize_double_expr(quote_identifier(b))})"
            for a, b in pairs
        )
        duplicate_of |= {
            candidate: original
            for (candidate, original), is_equal in zip(
                pairs, df.selectExpr(*equality_exprs).first()
            )
            if is_equal
        }
        groups = [
            [name for name in group[1:] if duplicate_of[name] is None]
            for group in groups
        ]
    return duplicate_of


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate by label and features, treating NaN as null.

    Each output row has its group's lowest ``row_id`` and the group's row count in ``copies``.
    """
    columns = get_feature_columns(df)
    features_expr = f"array({', '.join(f'nanvl({quote_identifier(name)}, NULL)' for name in columns)})"
    return (
        df.groupBy("label", *to_aliased_columns(features=features_expr))
        .agg(*to_aliased_columns(row_id="min(row_id)", copies="count(*)"))
        .selectExpr(
            "* EXCEPT (features)",
            *(
                f"get(features, {index}) AS {quote_identifier(name)}"
                for index, name in enumerate(columns)
            ),
        )
    )


def find_duplicate_groups(df: DataFrame) -> DataFrame:
    """Return ``(row_id, label, copies)`` for each distinct combination of label and features."""
    return deduplicate_with_counts(df).select("row_id", "label", "copies")


def compute_class_balance(groups_df: DataFrame) -> DataFrame:
    """Compute each label's row count and share, with and without duplicates, from :func:`find_duplicate_groups`."""
    return (
        groups_df.groupBy("label")
        .agg(*to_aliased_columns(row_count="sum(copies)", distinct_rows="count(*)"))
        .selectExpr(
            "label",
            "row_count",
            "row_count / sum(row_count) OVER () AS share",
            "distinct_rows",
            "distinct_rows / sum(distinct_rows) OVER () AS distinct_share",
            "row_count - distinct_rows AS duplicate_rows",
        )
    )


def build_balance_report(groups_df: DataFrame) -> dict:
    """Return the class balance and overall totals as a dict."""
    classes = [
        row.asDict()
        for row in compute_class_balance(groups_df).orderBy("label").collect()
    ]
    totals = {
        name: sum(row[name] for row in classes)
        for name in ("row_count", "distinct_rows", "duplicate_rows")
    }
    return totals | {"classes": classes}


def dataset_guards(df: DataFrame) -> DataFrame:
    """Run the six data quality checks that a dataset must pass before training."""
    require_columns(df, ["label"], "the label column")
    row_counts_df = find_duplicate_groups(df).select(
        *to_aliased_columns(
            null_labels="sum(if(label IS NULL, copies, 0))",
            non_binary_labels="sum(if(label NOT IN (0, 1), copies, 0))",
            benign_rows="sum(if(label = 0, copies, 0))",
            ddos_rows="sum(if(label = 1, copies, 0))",
            distinct_rows="count(*)",
        )
    )
    non_constant_count_df = _compute_column_signatures(
        df, get_feature_columns(df)
    ).selectExpr("'varying_features'", "count(*)")
    return (
        row_counts_df.unpivot([], row_counts_df.columns, "check_name", "observed")
        .union(non_constant_count_df)
        .fillna(0)
        .selectExpr(
            "*",
            f"""CASE WHEN check_name IN ('null_labels', 'non_binary_labels') THEN observed = 0
                     WHEN check_name IN ('benign_rows', 'ddos_rows') THEN observed >= {MIN_ROWS_PER_CLASS}
                     ELSE observed >= 1 END AS passed""",
        )
    )


def validate_training_dataset(df: DataFrame) -> None:
    """Raise ``UnusableInput`` listing the failed quality checks, if there are any."""
    failures = [
        f"{row.check_name} is {row.observed}"
        for row in dataset_guards(df).collect()
        if not row.passed
    ]
    if failures:
        raise UnusableInput(
            f"The dataset is not fit for training: {'; '.join(failures)}."
        )
