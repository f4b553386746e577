"""Load trained models for inference and export them to the node table used by the detector."""

from pyspark.sql import DataFrame, Row, SparkSession

from floodsift.errors import UnusableInput
from floodsift.learning.bundle import Bundle
from floodsift.operators.joins import collect_at_most
from floodsift.operators.monitoring import Detector
from floodsift.operators.scoring import MAX_MODEL_NODES, Classifier, Trees
from floodsift.operators.subnets import MonitoredNetworks
from floodsift.schemas import MODEL_FEATURES, TABLE_SCHEMAS
from floodsift.session import run_concurrently
from floodsift.sources.storage import read_json_document
from floodsift.sources.tables import (
    create_local_dataframe,
    read_files,
    read_model_nodes,
)


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the deployed tree from a node table, or any saved bundle that uses only ``MODEL_FEATURES``."""
    if not Bundle.is_saved_at(spark, path):
        return Trees.deployed_tree(read_model_nodes(spark, path))
    bundle = Bundle.load(spark, path)
    if unknown := [name for name in bundle.features if name not in MODEL_FEATURES]:
        raise UnusableInput(
            f"The model at {path} needs features that flows do not have: {', '.join(unknown)}."
        )
    return bundle


def load_detector(spark: SparkSession, model_path: str, subnet_path: str) -> Detector:
    """Build a detector from a saved classifier and the monitored networks in a subnet settings table."""
    subnets_df = read_files(spark, subnet_path, "monitored_subnets")
    loaders = [
        lambda: load_classifier(spark, model_path),
        lambda: MonitoredNetworks.from_settings(subnets_df),
    ]
    return Detector(*run_concurrently(spark, loaders))


def _read_saved_nodes(spark: SparkSession, bundle_path: str) -> DataFrame:
    if read_json_document(spark, f"{bundle_path}/manifest.json")["features"] != list(
        MODEL_FEATURES
    ):
        raise UnusableInput(
            f"The bundle at {bundle_path} was not trained on exactly the model features."
        )
    return spark.read.parquet(f"{bundle_path}/model/data")


def build_node_table(
    spark: SparkSession, tree_bundle_path: str, forest_bundle_path: str
) -> DataFrame:
    """Build a ``model_nodes`` table from a saved tree (tree 0) and a saved forest (trees 1 and up)."""
    tree_df = _read_saved_nodes(spark, tree_bundle_path).selectExpr("0 AS tree_no", "*")
    forest_df = _read_saved_nodes(spark, forest_bundle_path).selectExpr(
        "treeID + 1 AS tree_no", "nodeData.*"
    )
    saved_nodes = collect_at_most(
        tree_df.unionByName(forest_df), MAX_MODEL_NODES, "tree nodes"
    )
    nodes = sorted(saved_nodes, key=lambda node: (node.tree_no, node.id))
    node_ids = {
        (node.tree_no, node.id): node_id for node_id, node in enumerate(nodes, 1)
    }
    depths: dict[int, int] = {}

    def convert_node(node: Row) -> tuple:
        """Convert a node to a table row. Spark numbers parents before children, so its depth is already known."""
        node_id = node_ids[node.tree_no, node.id]
        depth = depths.get(node_id, 0)
        weights = [round(weight) for weight in node.impurityStats]
        if node.leftChild < 0:
            return node_id, node.tree_no, depth, 0, 0.0, node_id, node_id, *weights
        child_ids = [
            node_ids[node.tree_no, child] for child in (node.leftChild, node.rightChild)
        ]
        depths.update(dict.fromkeys(child_ids, depth + 1))
        split = node.split.featureIndex + 1, node.split.leftCategoriesOrThreshold[0]
        return node_id, node.tree_no, depth, *split, *child_ids, *weights

    return create_local_dataframe(
        spark, map(convert_node, nodes), TABLE_SCHEMAS["model_nodes"]
    )
