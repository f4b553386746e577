"""Jobs that train individual models and run inference with them."""

from pyspark.sql import DataFrame, SparkSession

from floodsift.functions.numbers import is_finite
from floodsift.functions.sql import literal
from floodsift.learning.bundle import Bundle
from floodsift.learning.deployment import build_node_table
from floodsift.learning.preprocessor import Preprocessor
from floodsift.learning.trainer import (
    DEFAULT_BOOSTED_DEPTH,
    DEFAULT_MAX_DEPTH,
    Trainer,
    get_class_labels,
)
from floodsift.learning.windows import (
    HOLDOUT_CONDITION,
    WindowModel,
    build_labeled_windows,
)
from floodsift.operators.quality import get_feature_columns, deduplicate_with_counts
from floodsift.operators.rates import SlidingWindows, compute_target_window_metrics
from floodsift.operators.requests import parse_feature_payloads
from floodsift.operators.scoring import prediction_exprs
from floodsift.plans.dataset import DEFAULT_HOLDOUT_PREDICATE
from floodsift.plans.flows import normalize_packets
from floodsift.plans.monitoring import analyze_packets
from floodsift.schemas import FLOW_KEY, MODEL_FEATURE_NAMES, MODEL_FEATURES
from floodsift.session import run_concurrently
from floodsift.sources.storage import (
    materialize,
    resolve_output_folder,
    write_atomically,
)
from floodsift.sources.tables import (
    create_local_dataframe,
    read_labeled_flows,
    read_table,
    table_path,
)


def _build_model_feature_trainer(
    train_df: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH
) -> Trainer:
    return Trainer(
        train_df,
        Preprocessor.fit_keeping_all(train_df, MODEL_FEATURES),
        max_depth=max_depth,
    )


def _save_bundle(spark: SparkSession, bundle: Bundle, output: str | None) -> str:
    path = f"{resolve_output_folder(spark, output, 'model')}/{bundle.metadata['model']}"
    bundle.save(spark, path)
    return path


def train_and_save(
    train_df: DataFrame, kind: str, output: str | None, **options
) -> Bundle:
    """Preprocess the features, fit a model of type ``kind``, and save it in a subfolder named after that type."""
    bundle = Trainer(
        train_df, Preprocessor.fit(train_df, get_feature_columns(train_df)), **options
    ).fit(kind)
    _save_bundle(train_df.sparkSession, bundle, output)
    return bundle


def _predict_held_out(
    df: DataFrame, kind: str, output: str | None, held_out: str, max_depth: int
) -> DataFrame:
    bundle = train_and_save(
        df.filter(f"NOT ({held_out})"), kind, output, max_depth=max_depth
    )
    return bundle.predict(df.filter(held_out)).select(
        "row_id", "label", "predicted_label", "p_ddos"
    )


def train_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out: str = DEFAULT_HOLDOUT_PREDICATE,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Train and save a decision tree (the deployed model type), then score the holdout set."""
    return _predict_held_out(
        read_labeled_flows(spark, data_dir), "tree", output, held_out, max_depth
    )


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out: str = DEFAULT_HOLDOUT_PREDICATE,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Train and save a random forest of 100 trees, then score the holdout set."""
    return _predict_held_out(
        read_labeled_flows(spark, data_dir), "forest", output, held_out, max_depth
    )


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out: str = DEFAULT_HOLDOUT_PREDICATE,
    max_depth: int = DEFAULT_BOOSTED_DEPTH,
) -> DataFrame:
    """Train and save gradient-boosted trees, then score the holdout set."""
    return _predict_held_out(
        read_labeled_flows(spark, data_dir), "boosted", output, held_out, max_depth
    )


def train_attack_type_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out: str = DEFAULT_HOLDOUT_PREDICATE,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Train and save a multiclass random forest (benign plus each flood type), then classify the holdout set."""
    flows_df = read_labeled_flows(spark, data_dir)
    train_df = flows_df.filter(f"NOT ({held_out})")
    classes = get_class_labels(train_df, "attack_type")
    bundle = train_and_save(
        train_df,
        "forest",
        output,
        target="attack_type",
        classes=classes,
        max_depth=max_depth,
    )
    return bundle.predict_type(flows_df.filter(held_out)).select(
        "row_id", "attack_type", "predicted_type", "confidence"
    )


def fit_logistic_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a standardized, L2-regularized logistic regression; return its scaling parameters and weights."""
    bundle = _build_model_feature_trainer(read_labeled_flows(spark, data_dir)).fit(
        "logistic"
    )
    _save_bundle(spark, bundle, output)
    model = bundle.model
    return create_local_dataframe(
        spark,
        [
            ("intercept", None, None, model.intercept),
            *zip(bundle.features, model.means, model.scales, model.weights),
        ],
        "term STRING, feature_mean DOUBLE, feature_scale DOUBLE, weight DOUBLE",
    )


def run_bundle_inference(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Train and save a random forest, then reload the bundle and score all payloads, including incomplete ones."""
    path = _save_bundle(
        spark,
        _build_model_feature_trainer(
            read_labeled_flows(spark, data_dir), max_depth
        ).fit("forest"),
        output,
    )
    return score_requests_with_bundle(spark, data_dir, path)


def score_requests_with_bundle(
    spark: SparkSession, data_dir: str, bundle: str
) -> DataFrame:
    """Score feature requests whose body is a JSON object with a saved bundle, using its medians for imputation."""
    needs_imputation = f"{is_finite('numbers[place]')} IS NOT TRUE"
    payloads_df = parse_feature_payloads(
        read_table(spark, data_dir, "api_requests")
    ).filter("payload IS NOT NULL")
    features_df = payloads_df.selectExpr(
        "request_id",
        f"filter({literal(MODEL_FEATURE_NAMES)}, (name, place) -> {needs_imputation}) AS filled_features",
        *(f"numbers[{index}] AS {name}" for index, name in enumerate(MODEL_FEATURES)),
    )
    return Bundle.load(spark, bundle).predict(features_df).drop(*MODEL_FEATURES)


def retrain_and_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Train a candidate random forest and compare it with the deployed tree on packet flows, without deploying it."""

    def train_candidate() -> Bundle:
        deduplicated_df = materialize(
            deduplicate_with_counts(read_labeled_flows(spark, data_dir)).select(
                "label", *MODEL_FEATURES
            )
        )
        return Bundle.load(
            spark,
            _save_bundle(
                spark,
                _build_model_feature_trainer(deduplicated_df, max_depth).fit("forest"),
                output,
            ),
        )

    candidate, analyzed_df = run_concurrently(
        spark, [train_candidate, lambda: analyze_packets(spark, data_dir)]
    )
    candidate.require_features(
        [name for name in analyzed_df.columns if name in MODEL_FEATURES]
    )
    flows_df = analyzed_df.selectExpr(
        *FLOW_KEY, *MODEL_FEATURES, "label", "prediction AS deployed_prediction"
    )
    return candidate.predict(flows_df).selectExpr(
        *FLOW_KEY,
        *prediction_exprs("predicted_label"),
        "greatest(p_normal, p_ddos) AS confidence",
        "deployed_prediction",
        "predicted_label != label AS changed",
    )


def export_model_nodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Train a tree and a forest on the model features and write them as a deployable ``model_nodes`` table."""
    trainer = _build_model_feature_trainer(
        read_labeled_flows(spark, data_dir), max_depth
    )
    folder = resolve_output_folder(spark, output, "model")
    train_actions = [
        lambda kind=kind: _save_bundle(spark, trainer.fit(kind), folder)
        for kind in ("tree", "forest")
    ]
    write_atomically(
        spark,
        table_path(folder, "model_nodes"),
        build_node_table(spark, *run_concurrently(spark, train_actions)).write.parquet,
    )
    return read_table(spark, folder, "model_nodes")


def train_window_flood_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seconds: float = 10,
    slide_seconds: float = 5,
    held_out: str = HOLDOUT_CONDITION,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Train and save ``window_model`` on the logged flood types, then classify each target's sliding windows.

    To evaluate the model, compare ``predicted_type`` with ``logged_type`` on ``held_out`` windows only.
    """
    windows = SlidingWindows(seconds, slide_seconds)
    periods_df = read_table(spark, data_dir, "attack_periods")
    labeled_df = build_labeled_windows(
        normalize_packets(spark, data_dir), periods_df, windows
    )
    labeled_df = materialize(labeled_df.selectExpr("*", f"{held_out} AS held_out"))
    model = WindowModel.fit(labeled_df.filter("NOT held_out"), windows, max_depth)
    model.save(spark, f"{resolve_output_folder(spark, output, 'model')}/window_model")
    return model.classify(labeled_df)


def classify_windows(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Classify each target's sliding windows with a saved window model, scanning the packets once."""
    window_model = WindowModel.load(spark, model)
    return window_model.classify(
        compute_target_window_metrics(
            normalize_packets(spark, data_dir), window_model.windows
        )
    )
