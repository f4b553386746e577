"""End-to-end jobs that train models from raw CSV exports and score raw exports with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from floodsift.errors import UnusableInput
from floodsift.functions.numbers import is_finite, parse_number
from floodsift.functions.sql import literal, is_in, quote_identifier
from floodsift.learning.bundle import Bundle
from floodsift.learning.comparison import Contestants
from floodsift.learning.preprocessor import Preprocessor
from floodsift.learning.trainer import DEFAULT_MAX_DEPTH, Trainer, get_class_labels
from floodsift.operators.quality import get_feature_columns, deduplicate_with_counts
from floodsift.operators.raw_csv import with_cells, with_labels
from floodsift.operators.raw_dataset import CleanDataset
from floodsift.operators.sampling import DEFAULT_SEED, stratified_split
from floodsift.plans.dataset import DEFAULT_HOLDOUT_PREDICATE
from floodsift.plans.model_selection import save_comparison
from floodsift.plans.monitoring import analyze_packets
from floodsift.plans.raw_exports import open_exports, profile_raw_files
from floodsift.plans.training import train_and_save
from floodsift.schemas import FLOW_KEY, MODEL_FEATURE_NAMES, MODEL_FEATURES, column_name
from floodsift.session import run_concurrently
from floodsift.sources.storage import (
    materialize,
    resolve_output_folder,
    write_atomically,
)
from floodsift.sources.tables import read_labeled_flows, table_path

MIN_ROWS_PER_ATTACK_TYPE = 5


def score_raw_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Score every export row, labeled or not, using a saved bundle's full feature set, and write the results.

    If ``bundle`` is omitted, a random forest is first trained on the data folder's ``labeled_flows`` and saved.
    """
    folder = resolve_output_folder(spark, output, "scores")
    if not bundle:
        train_df = read_labeled_flows(spark, data_dir).filter(
            f"NOT ({DEFAULT_HOLDOUT_PREDICATE})"
        )
        train_and_save(train_df, "forest", folder, max_depth=max_depth)
    model = Bundle.load(spark, bundle or f"{folder}/forest")

    feature_names_expr = literal(model.features)
    normalized_names_expr = (
        "transform(column_names, name -> translate(lower(name), ' /', '__'))"
    )
    indices_expr = f"transform({feature_names_expr}, feature -> int(array_position({normalized_names_expr}, feature)) - 1)"
    lines_df = (
        open_exports(spark, data_dir).body_lines(places=indices_expr).filter("is_row")
    )
    parsed_df = with_labels(with_cells(lines_df)).selectExpr(
        "file_path",
        "line_no",
        "nvl2(label_place, label, NULL) AS label",
        f"transform(transform(places, place -> get(cells, place)), cell -> {parse_number('cell')}) AS numbers",
    )
    vectors_df = parsed_df.selectExpr(
        "* EXCEPT (numbers)",
        f"{model.preprocessor.fill('numbers', model.features)} AS feature_values",
        f"filter({feature_names_expr}, (feature, place) -> {is_finite('numbers[place]')} IS NOT TRUE) AS filled_features",
    )
    scored_df = model.predict(vectors_df, values="feature_values")
    write_atomically(spark, f"{folder}/scored", scored_df.write.parquet)
    return spark.read.schema(scored_df.schema).parquet(f"{folder}/scored")


def train_attack_types_from_raw(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out: str = "line_no % 5 = 0",
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Clean the exports, train and save a random forest that predicts attack type, and score the held-out rows."""
    folder = resolve_output_folder(spark, output, "attack-types")
    flows_df = CleanDataset(open_exports(spark, data_dir)).with_gaps()
    train_df = flows_df.filter(f"NOT ({held_out})")
    features = get_feature_columns(flows_df)
    classes = get_class_labels(train_df, "attack_type", MIN_ROWS_PER_ATTACK_TYPE)
    if not classes:
        raise UnusableInput(
            f"No attack type has {MIN_ROWS_PER_ATTACK_TYPE} training rows."
        )
    preprocessor = Preprocessor.fit(train_df, features, drop_constant=False)
    cleaned_df = preprocessor.apply(
        flows_df, *(name for name in flows_df.columns if name not in features)
    )
    write_atomically(
        spark, table_path(folder, "labeled_flows"), cleaned_df.write.parquet
    )

    filtered_train_df = train_df.filter(is_in("attack_type", classes))
    model = Trainer(
        filtered_train_df, preprocessor, "attack_type", classes, max_depth=max_depth
    ).fit("forest")
    model.save(spark, f"{folder}/forest")
    predictions_df = model.predict_type(flows_df.filter(held_out))
    return predictions_df.select(
        "file_path", "line_no", "attack_type", "predicted_type", "confidence"
    )


def _build_deduplicated_dataset(
    spark: SparkSession, exports: str, folder: str
) -> DataFrame:
    dataset = CleanDataset(open_exports(spark, exports))
    cleaned_df = dataset.write(folder)
    column_by_feature = {feature.name: feature.column for feature in dataset.kept}
    if missing_features := [
        name for name in MODEL_FEATURE_NAMES if name not in column_by_feature
    ]:
        raise UnusableInput(
            f"The exports lack model features: {', '.join(missing_features)}."
        )
    feature_exprs = (
        f"{quote_identifier(column_by_feature[name])} AS {column_name(name)}"
        for name in MODEL_FEATURE_NAMES
    )
    return materialize(
        deduplicate_with_counts(cleaned_df).selectExpr(
            "row_id", "label", *feature_exprs
        )
    )


def deploy_validation_winner(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    exports: str | None = None,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Profile and clean the exports, compare three classifiers, publish the best one and classify the flows with it.

    ``exports`` is a directory tree of CSV files and defaults to the data folder. The best model is written to
    ``best_model``, which the monitoring jobs accept as their ``model``. The deployed tree is not modified.
    """
    folder, exports = (
        resolve_output_folder(spark, output, "deployment"),
        exports or data_dir,
    )
    _, deduplicated_df = run_concurrently(
        spark,
        [
            lambda: profile_raw_files(spark, exports, f"{folder}/profile"),
            lambda: _build_deduplicated_dataset(spark, exports, f"{folder}/dataset"),
        ],
    )
    split_df = stratified_split(deduplicated_df, test_share, seed)
    train_df = split_df.filter("split = 'train'")
    trainer = Trainer(
        train_df,
        Preprocessor.fit_keeping_all(train_df, MODEL_FEATURES),
        seed=seed,
        max_depth=max_depth,
    )
    comparison = Contestants.on_features(trainer, "model", MODEL_FEATURES).measure(
        split_df.filter("split = 'test'")
    )
    save_comparison(spark, folder, comparison, comparison.table(spark))

    best_summary = comparison.best.summary()
    return analyze_packets(spark, data_dir, model=f"{folder}/best_model").selectExpr(
        *FLOW_KEY,
        f"{best_summary['train_rows'] + best_summary['test_rows']}L AS distinct_rows",
        f"{literal(best_summary['model'])} AS model",
        f"{literal(best_summary['f1'])} AS test_f1",
        "prediction",
        "risk_level",
        "confidence",
    )
