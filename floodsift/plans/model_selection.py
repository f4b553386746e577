"""Feature and model selection jobs, with increasingly strict safeguards against test set leakage."""

from pyspark.sql import DataFrame, SparkSession

from floodsift.learning.bundle import Bundle
from floodsift.learning.comparison import (
    Comparison,
    Contestants,
    CrossValidation,
    compare_to_baseline,
)
from floodsift.learning.preprocessor import Preprocessor
from floodsift.learning.selection import (
    FeatureRanking,
    get_candidate_features,
    screen_features,
)
from floodsift.learning.trainer import DEFAULT_MAX_DEPTH, Trainer
from floodsift.operators import quality
from floodsift.operators.correlation import find_correlated_pairs
from floodsift.operators.evaluation import CONFUSION_CELLS, METRICS
from floodsift.operators.sampling import (
    DEFAULT_SEED,
    stratified_folds,
    stratified_split,
)
from floodsift.session import run_concurrently
from floodsift.sources.storage import (
    materialize,
    resolve_output_folder,
    write_atomically,
    write_json_document,
)
from floodsift.sources.tables import read_labeled_flows

_TEST_METRIC_COLUMNS = (*CONFUSION_CELLS, "accuracy", "precision", "recall", "f1")
_CV_METRIC_COLUMNS = ("fold_f1", "cv_mean_f1", "cv_std_f1", "is_winner")


class _Holdout:
    """A single train/test split, imputed with full-dataset medians, and a trainer for its training set."""

    def __init__(self, df: DataFrame, test_share: float, seed: int, max_depth: int):
        self.columns = quality.get_feature_columns(df)
        self.preprocessor, split_df = run_concurrently(
            df.sparkSession,
            [
                lambda: Preprocessor.fit_keeping_all(df, self.columns),
                lambda: stratified_split(df, test_share, seed),
            ],
        )
        self.filled = self.preprocessor.apply(split_df, "row_id", "split")
        self.test = split_df.filter("split = 'test'")
        self.trainer = Trainer(
            split_df.filter("split = 'train'"),
            self.preprocessor,
            seed=seed,
            max_depth=max_depth,
        )


def _write_report(report_df: DataFrame, path: str) -> None:
    write_atomically(report_df.sparkSession, path, report_df.coalesce(1).write.parquet)


def save_comparison(
    spark: SparkSession, folder: str, comparison: Comparison, table: DataFrame
) -> None:
    """Write the metrics table with speed ranks to ``comparison`` and save the best model to ``best_model``."""
    best = comparison.best
    ranked_df = table.join(comparison.speed_ranks(spark), ["feature_set", "model"])
    run_concurrently(
        spark,
        [
            lambda: _write_report(ranked_df, f"{folder}/comparison"),
            lambda: best.bundle.save(spark, f"{folder}/best_model", **best.summary()),
        ],
    )


def select_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Drop constant and duplicate features, rank the rest on the training set, and write the ranking and audit."""
    flows_df = read_labeled_flows(spark, data_dir)
    folder = resolve_output_folder(spark, output, "selection")
    holdout = _Holdout(flows_df, test_share, seed, max_depth)
    statuses = screen_features(holdout.filled, holdout.columns)

    def write_audit() -> None:
        report = quality.build_balance_report(
            quality.find_duplicate_groups(flows_df)
        ) | {"gaps": holdout.preprocessor.gaps}
        write_json_document(spark, f"{folder}/audit.json", report)
        pairs_df = find_correlated_pairs(
            holdout.filled, get_candidate_features(statuses)
        )
        write_atomically(spark, f"{folder}/correlated_pairs", pairs_df.write.parquet)

    ranking, _ = run_concurrently(
        spark, [lambda: FeatureRanking.learn(holdout.trainer, statuses), write_audit]
    )
    ranking.save(spark, f"{folder}/ranking")
    return ranking.table(spark)


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranking: str | None = None,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Train three classifier types on two feature sets, compare them on the test set, and save the best.

    ``ranking`` is the path to the ranking folder written by ``select_features``. If omitted, a ranking is computed.
    """
    folder = resolve_output_folder(spark, output, "comparison")
    saved_ranking = FeatureRanking.load(spark, ranking) if ranking else None
    holdout = _Holdout(read_labeled_flows(spark, data_dir), test_share, seed, max_depth)
    statuses = (
        saved_ranking.statuses
        if saved_ranking
        else screen_features(holdout.filled, holdout.columns)
    )

    def compute_and_save_ranking() -> FeatureRanking:
        FeatureRanking.learn(holdout.trainer, statuses).save(spark, f"{folder}/ranking")
        return FeatureRanking.load(spark, f"{folder}/ranking")

    models = Contestants.on_candidates_and_top(
        holdout.trainer, statuses, lambda: saved_ranking or compute_and_save_ranking()
    )
    comparison = models.measure(holdout.test)
    metrics_df = comparison.table(spark).drop("fpr", "fnr")
    save_comparison(spark, folder, comparison, metrics_df)
    return metrics_df


def validate_on_distinct_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline_f1: float = 0.9998,
    baseline_recall: float = 0.9997,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Compare the models to a baseline on deduplicated data, selecting features on the training set only.

    Duplicates shared by the training and test sets inflate every model's metrics. This job measures that effect.
    """
    deduplicated_df = materialize(
        quality.deduplicate_with_counts(read_labeled_flows(spark, data_dir))
    )
    holdout = _Holdout(deduplicated_df.drop("copies"), test_share, seed, max_depth)
    statuses = screen_features(
        holdout.filled.filter("split = 'train'"), holdout.columns
    )
    comparison = Contestants.on_candidates_and_top(holdout.trainer, statuses).measure(
        holdout.test
    )
    distinct_count, duplicate_count = deduplicated_df.selectExpr(
        "count(*)", "sum(copies - 1)"
    ).first()
    metrics_df = comparison.table(spark).selectExpr(
        "feature_set",
        "model",
        "feature_count",
        f"{distinct_count}L AS distinct_rows",
        f"{duplicate_count}L AS duplicates_removed",
        *_TEST_METRIC_COLUMNS,
        "predict_seconds",
        "is_best",
    )
    report_df = compare_to_baseline(metrics_df, baseline_f1, baseline_recall)
    folder = resolve_output_folder(spark, output, "validation")
    run_concurrently(
        spark,
        [
            lambda: comparison.ranking.save(spark, f"{folder}/ranking"),
            lambda: save_comparison(spark, folder, comparison, report_df),
        ],
    )
    return report_df


def cross_validated_selection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folds: int = 5,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Select a model by cross-validation, fitting every step per fold, then refit it, test it once and export it."""
    flows_df = read_labeled_flows(spark, data_dir)
    folder = resolve_output_folder(spark, output, "cross-validation")
    quality.validate_training_dataset(flows_df)
    deduplicated_df = materialize(
        quality.deduplicate_with_counts(flows_df).drop("copies")
    )
    split_df = stratified_split(deduplicated_df, test_share, seed)
    train_df = stratified_folds(split_df.filter("split = 'train'"), folds, seed)
    test_df = split_df.filter("split = 'test'")
    validation = CrossValidation.run(
        train_df, test_df, quality.get_feature_columns(flows_df), folds, seed, max_depth
    )
    metrics_df = validation.table(spark)

    def export_best_model() -> None:
        bundle, summary = validation.winner()
        bundle.save(spark, f"{folder}/best_model", **summary)
        Bundle.load(spark, f"{folder}/best_model").verify(test_df)

    run_concurrently(
        spark,
        [
            export_best_model,
            lambda: _write_report(
                metrics_df.select("feature_set", "model", *_CV_METRIC_COLUMNS),
                f"{folder}/cross_validation",
            ),
            lambda: _write_report(
                metrics_df.drop(*_CV_METRIC_COLUMNS), f"{folder}/comparison"
            ),
            lambda: validation.final.ranking.save(spark, f"{folder}/ranking"),
        ],
    )
    return metrics_df.selectExpr(
        "feature_set",
        "model",
        "train_rows + test_rows AS distinct_rows",
        *_CV_METRIC_COLUMNS,
        *CONFUSION_CELLS,
        *METRICS,
    )
