"""Jobs that validate, clean and split the labeled dataset."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from floodsift.functions.numbers import is_finite
from floodsift.functions.sql import quote_identifier
from floodsift.learning.preprocessor import Preprocessor
from floodsift.operators import correlation, quality, sampling
from floodsift.operators.quality import get_feature_columns, feature_vector_expr
from floodsift.operators.sampling import DEFAULT_SEED
from floodsift.session import run_concurrently
from floodsift.sources.storage import (
    materialize,
    resolve_output_folder,
    write_atomically,
    write_json_document,
)
from floodsift.sources.tables import (
    create_local_dataframe,
    read_labeled_flows,
    table_path,
)

# Default SQL predicate for the holdout set. These rows are excluded from fitting but still scored.
DEFAULT_HOLDOUT_PREDICATE = "row_id % 5 = 0"


def dataset_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the dataset has valid labels, enough rows per class and non-constant features."""
    return quality.dataset_guards(read_labeled_flows(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each class's row count and share before and after deduplication, which can change the majority class."""
    return quality.compute_class_balance(
        quality.find_duplicate_groups(read_labeled_flows(spark, data_dir))
    )


def feature_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature: missing and infinite counts, range, exact median, and whether it is empty or constant."""
    df = read_labeled_flows(spark, data_dir)
    profiles = quality.profile_columns(df, get_feature_columns(df))
    return create_local_dataframe(
        spark,
        [
            (name, *astuple(profile), not profile.finite, profile.is_constant)
            for name, profile in profiles.items()
        ],
        """feature STRING, missing_count BIGINT, infinite_count BIGINT, finite_count BIGINT,
           min_value DOUBLE, max_value DOUBLE, median_value DOUBLE, is_empty BOOLEAN, is_constant BOOLEAN""",
    )


def approx_feature_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each feature's median in a single scan, within a relative rank error of ``rank_error``."""
    df = read_labeled_flows(spark, data_dir)
    return quality.estimate_medians(df, get_feature_columns(df), rank_error)


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the features that are exact duplicates of an earlier column."""
    df = read_labeled_flows(spark, data_dir)
    duplicate_of = quality.find_non_constant_columns(df, get_feature_columns(df))
    return create_local_dataframe(
        spark,
        [pair for pair in duplicate_of.items() if pair[1]],
        "feature STRING, duplicate_of STRING",
    )


def correlated_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Report highly correlated feature pairs, excluding exact duplicate columns."""
    df = read_labeled_flows(spark, data_dir)
    duplicate_of = quality.find_non_constant_columns(df, get_feature_columns(df))
    return correlation.find_correlated_pairs(
        df, [name for name, original in duplicate_of.items() if not original], threshold
    )


def deduplicate_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated dataset and a class balance report, and return each retained row's occurrence count."""
    df = read_labeled_flows(spark, data_dir)
    duplicate_groups = materialize(quality.find_duplicate_groups(df))
    output_dir = resolve_output_folder(spark, output, "distinct")
    deduplicated = df.join(duplicate_groups, "row_id", "left_semi")
    run_concurrently(
        spark,
        [
            lambda: write_atomically(
                spark,
                table_path(output_dir, "labeled_flows"),
                deduplicated.write.parquet,
            ),
            lambda: write_json_document(
                spark,
                f"{output_dir}/report.json",
                quality.build_balance_report(duplicate_groups),
            ),
        ],
    )
    return duplicate_groups


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each null, NaN and infinity with its feature's exact median."""
    df = read_labeled_flows(spark, data_dir)
    columns = get_feature_columns(df)
    filled_count_expr = f"size(filter({feature_vector_expr(columns)}, item -> {is_finite('item')} IS NOT TRUE)) AS filled_count"
    return Preprocessor.fit_keeping_all(df, columns).apply(
        df, "row_id", "label", filled_count_expr
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the rows into training and test sets, preserving class proportions."""
    return sampling.stratified_split(
        read_labeled_flows(spark, data_dir).select("row_id", "label"), test_share, seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign the rows to disjoint folds, preserving class proportions."""
    return sampling.stratified_folds(
        read_labeled_flows(spark, data_dir).select("row_id", "label"), folds, seed
    )


def fit_preprocessor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out: str = DEFAULT_HOLDOUT_PREDICATE,
) -> DataFrame:
    """Fit the preprocessor (features to drop, medians to impute) on the training rows only, and save it."""
    df = read_labeled_flows(spark, data_dir)
    preprocessor = Preprocessor.fit(
        df.filter(f"NOT ({held_out})"), get_feature_columns(df)
    )
    preprocessor.save(
        spark,
        f"{resolve_output_folder(spark, output, 'preprocessor')}/preprocessor.json",
    )
    return create_local_dataframe(
        spark,
        [
            (
                name,
                preprocessor.dropped.get(name, "kept"),
                missing_count,
                preprocessor.medians.get(name),
            )
            for name, missing_count in preprocessor.gaps.items()
        ],
        "feature STRING, status STRING, train_gaps BIGINT, train_median DOUBLE",
    )


def apply_preprocessor(
    spark: SparkSession, data_dir: str, held_out: str = DEFAULT_HOLDOUT_PREDICATE
) -> DataFrame:
    """Fit the preprocessor on the training rows and apply it to all rows. Dropped features are returned as null."""
    df = read_labeled_flows(spark, data_dir)
    columns = get_feature_columns(df)
    preprocessor = Preprocessor.fit(df.filter(f"NOT ({held_out})"), columns)
    feature_exprs = (
        (
            quote_identifier(name)
            if name in preprocessor.medians
            else f"double(NULL) AS {quote_identifier(name)}"
        )
        for name in columns
    )
    cleaned = preprocessor.apply(df, "row_id", "label", f"{held_out} AS held_out")
    return cleaned.selectExpr("row_id", "label", "held_out", *feature_exprs)
