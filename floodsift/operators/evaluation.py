"""Classifier evaluation on labeled data. Label 1 (attack) is the positive class."""

from pyspark.sql import DataFrame

from floodsift.functions.numbers import safe_divide
from floodsift.functions.sql import to_aliased_columns
from floodsift.operators.scoring import Trees, count_rows_per_split
from floodsift.operators.slices import CUMULATIVE_ROWS_FRAME, over
from floodsift.schemas import MODEL_FEATURES
from floodsift.sources.tables import create_local_dataframe

# Each cell of the confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

METRICS = {
    "accuracy": safe_divide("tp + tn", "tp + tn + fp + fn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "fpr": safe_divide("fp", "fp + tn"),
    "fnr": safe_divide("fn", "fn + tp"),
}

RECOMMENDED_IMPORTANCE = 0.01
ROC_STEPS = 10_000


def compute_classification_metrics(
    predictions: DataFrame, *group_cols: str, weight: str = "1"
) -> DataFrame:
    """Compute the confusion matrix and ``METRICS`` from ``label`` and ``predicted_label``. Division by zero gives 0."""
    confusion_exprs = {
        cell: f"coalesce(sum(if(label = {label} AND predicted_label = {predicted}, {weight}, 0)), 0)"
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    }
    return (
        predictions.groupBy(*group_cols)
        .agg(*to_aliased_columns(**confusion_exprs))
        .select("*", *to_aliased_columns(**METRICS))
    )


def compute_roc_curve(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC curve and AUC for ``p_ddos``. The window functions process at most ``ROC_STEPS`` + 1 rows."""
    cumulative_window = over([], "score DESC", CUMULATIVE_ROWS_FRAME)
    return (
        scored_df.groupBy(
            *to_aliased_columns(score=f"int(floor(p_ddos * {ROC_STEPS} + 0.5D))")
        )
        .agg(
            *to_aliased_columns(
                attacks="count_if(label = 1)", benign="count_if(label = 0)"
            )
        )
        .selectExpr(
            "*",
            f"sum(attacks) {cumulative_window} AS tp",
            f"sum(benign) {cumulative_window} AS fp",
            "sum(attacks) OVER () AS all_attacks",
            "sum(benign) OVER () AS all_benign",
        )
        .selectExpr(
            "score",
            "tp",
            "fp",
            f"{safe_divide('tp', 'all_attacks')} AS tpr",
            f"{safe_divide('fp', 'all_benign')} AS fpr",
            "try_divide(sum(benign * (tp - attacks / 2)) OVER (), double(all_attacks) * all_benign) AS auc",
        )
    )


def rank_importances(importances: DataFrame) -> DataFrame:
    """Add each feature's rank, cumulative ``importance`` and recommendation flag, breaking ties by ``place``."""
    rank_window = over([], "importance DESC, place", CUMULATIVE_ROWS_FRAME)
    return importances.selectExpr(
        "* EXCEPT (place)",
        f"nvl2(importance, row_number() {rank_window}, NULL) AS importance_rank",
        f"nvl2(importance, sum(importance) {rank_window}, NULL) AS cumulative_importance",
        f"(importance >= {RECOMMENDED_IMPORTANCE}D) IS TRUE AS recommended",
    )


def forest_importance(labeled_df: DataFrame, forest: Trees) -> DataFrame:
    """Rank the model features by the forest's mean decrease in Gini impurity on the labeled data.

    Split gain is computed from a squared difference, so it is exactly 0, with no floating-point
    error, when both child nodes have the same attack rate. Importances are rounded so that
    summation order cannot affect ties.
    """
    attack_rate_diff = (
        "try_divide(left_attacks, left_rows) - try_divide(right_attacks, right_rows)"
    )
    gain = f"try_divide(2D * left_rows * right_rows, left_rows + right_rows) * pow({attack_rate_diff}, 2)"
    normalized_gains_df = (
        count_rows_per_split(labeled_df, forest)
        .selectExpr("tree_no", "feature_no AS place", f"{gain} AS gain")
        .selectExpr(
            "place", f"try_divide(gain, sum(gain) {over(['tree_no'])}) AS share"
        )
    )
    all_features_df = create_local_dataframe(
        labeled_df.sparkSession,
        enumerate(MODEL_FEATURES, 1),
        "place INT, feature STRING",
    )
    return rank_importances(
        normalized_gains_df.unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            *to_aliased_columns(feature="max(feature)", share="coalesce(sum(share), 0)")
        )
        .selectExpr(
            "place",
            "feature",
            "round(coalesce(try_divide(share, sum(share) OVER ()), 0), 14) AS importance",
        )
    )
