"""Jobs that score the labeled dataset with the stored tree and forest and evaluate both models."""

from pyspark.sql import DataFrame, SparkSession

from floodsift.operators import evaluation, scoring
from floodsift.operators.quality import deduplicate_with_counts
from floodsift.operators.scoring import Trees
from floodsift.plans.monitoring import deployed_tree
from floodsift.schemas import MODEL_FEATURES
from floodsift.sources.tables import (
    create_local_dataframe,
    read_labeled_flows,
    read_model_nodes,
    table_path,
)


def stored_forest(spark: SparkSession, data_dir: str) -> Trees:
    """Load the stored forest from a data folder."""
    return Trees.stored_forest(
        read_model_nodes(spark, table_path(data_dir, "model_nodes"))
    )


def score_with_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every feature vector with the deployed tree."""
    scored_df = scoring.score_with_tree(
        read_labeled_flows(spark, data_dir), deployed_tree(spark, data_dir)
    )
    return scored_df.select(
        "row_id", "leaf_id", "predicted_label", "prediction", "risk_level", "confidence"
    )


def score_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every feature vector with the stored forest."""
    scored_df = scoring.score_with_forest(
        read_labeled_flows(spark, data_dir), stored_forest(spark, data_dir)
    )
    return scored_df.select(
        "row_id", "p_ddos", "predicted_label", "prediction", "risk_level", "confidence"
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tree and forest with and without duplicate rows. Each distinct row is scored once."""
    deduplicated_df = deduplicate_with_counts(read_labeled_flows(spark, data_dir))
    tree_scores_df = scoring.score_with_tree(
        deduplicated_df, deployed_tree(spark, data_dir)
    )
    combined_scores_df = scoring.score_with_forest(
        tree_scores_df.selectExpr(
            *MODEL_FEATURES, "label", "copies", "predicted_label AS tree_label"
        ),
        stored_forest(spark, data_dir),
    )
    predictions_df = combined_scores_df.selectExpr(
        "label",
        "copies",
        "stack(2, 'tree', tree_label, 'forest', predicted_label) AS (model, predicted_label)",
    ).selectExpr(
        "* EXCEPT (copies)",
        "stack(2, 'all', copies, 'distinct', 1L) AS (row_set, weight)",
    )
    group_keys_df = create_local_dataframe(
        spark,
        [
            (model, row_set)
            for model in ("tree", "forest")
            for row_set in ("all", "distinct")
        ],
        "model STRING, row_set STRING",
    )
    evaluation_df = predictions_df.unionByName(group_keys_df, allowMissingColumns=True)
    return evaluation.compute_classification_metrics(
        evaluation_df, "model", "row_set", weight="weight"
    )


def stored_model_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored forest's ROC curve and AUC to show the trade-off between missed attacks and false positives."""
    flows_df = read_labeled_flows(spark, data_dir)
    return evaluation.compute_roc_curve(
        scoring.score_with_forest(flows_df, stored_forest(spark, data_dir))
    )


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance, based on how well the stored forest's splits separate the current labeled data."""
    return evaluation.forest_importance(
        read_labeled_flows(spark, data_dir), stored_forest(spark, data_dir)
    )
