"""Score feature vectors with decision trees loaded from a node table."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from floodsift.errors import UnusableInput, require_columns
from floodsift.functions.numbers import finite_or
from floodsift.functions.sql import constant_array, literal, to_aliased_columns
from floodsift.schemas import MODEL_FEATURES

# The model is serialized to every executor, at about 50 bytes per node.
MAX_MODEL_NODES = 4_000_000

# Trees within these limits are inlined as nested conditionals; the generated method stays small enough for the JVM to compile.
MAX_INLINE_NODES = 200
MAX_INLINE_DEPTH = 32

MODEL_INPUTS = tuple(finite_or(name, 0.0) for name in MODEL_FEATURES)

_LEAF_TYPES = {"leaf_id": "BIGINT", "label": "INT", "confidence": "DOUBLE"}


def prediction_exprs(label_expr: str) -> tuple[str, str]:
    """Build the ``prediction`` and ``risk_level`` expressions. Labels other than 0 or 1 map to unknown."""
    return (
        f"CASE {label_expr} WHEN 0 THEN 'Normal' WHEN 1 THEN 'DDoS' ELSE 'Unknown' END AS prediction",
        f"CASE {label_expr} WHEN 0 THEN 'LOW' WHEN 1 THEN 'HIGH' ELSE 'UNKNOWN' END AS risk_level",
    )


class Classifier(Protocol):
    """Interface for deployable models."""

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_label``, ``prediction``, ``risk_level`` and ``confidence`` to rows of model features."""


@dataclass(frozen=True)
class Trees:
    """Decision trees as parallel arrays with one entry per node; ``left`` and ``right`` hold child indices."""

    node_id: np.ndarray
    tree_no: np.ndarray
    depth: np.ndarray
    feature_no: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    normal: np.ndarray
    ddos: np.ndarray

    @classmethod
    def deployed_tree(cls, nodes_df: DataFrame) -> "Trees":
        """Load the deployed tree (tree 0) from a node table."""
        return cls._load(nodes_df.filter("tree_no = 0"), "deployed tree")

    @classmethod
    def stored_forest(cls, nodes_df: DataFrame) -> "Trees":
        """Load the forest (all trees except tree 0) from a node table."""
        return cls._load(nodes_df.filter("tree_no > 0"), "stored forest")

    @classmethod
    def _load(cls, nodes_df: DataFrame, model_name: str) -> "Trees":
        table = nodes_df.limit(MAX_MODEL_NODES + 1).toArrow().sort_by("node_id")
        if table.num_rows == 0:
            raise UnusableInput(f"The model table holds no {model_name}.")
        if table.num_rows > MAX_MODEL_NODES:
            raise UnusableInput(
                f"The {model_name} has more than {MAX_MODEL_NODES:,} nodes."
            )
        columns = {name: table[name].to_numpy() for name in table.column_names}
        unknown_features = np.setdiff1d(
            columns["feature_no"], np.arange(len(MODEL_FEATURES) + 1)
        )
        if unknown_features.size:
            raise UnusableInput(
                f"The {model_name} tests features {unknown_features.tolist()}, but there are {len(MODEL_FEATURES)}."
            )
        return cls(
            node_id=columns["node_id"],
            tree_no=columns["tree_no"],
            depth=columns["node_depth"],
            feature_no=columns["feature_no"],
            threshold=columns["threshold"],
            left=np.searchsorted(columns["node_id"], columns["left_id"]),
            right=np.searchsorted(columns["node_id"], columns["right_id"]),
            normal=columns["normal_count"],
            ddos=columns["ddos_count"],
        )

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depth == 0)

    @property
    def weight(self) -> np.ndarray:
        return self.normal.astype(float) + self.ddos

    def classify(self, df: DataFrame) -> DataFrame:
        """Score rows with a single tree, implementing :class:`Classifier`."""
        return score_with_tree(df, self).drop("leaf_id")

    def router(self) -> Callable[[list[pa.Array]], Iterator[tuple[int, np.ndarray]]]:
        """Return a function that traverses every tree for a batch, yielding each node with its row indices.

        The closure captures only plain arrays, so executors need only NumPy to run it.
        """
        roots = self.roots
        feature_no = self.feature_no
        threshold = self.threshold
        left = self.left
        right = self.right

        def traverse(features):
            values = [feature.to_numpy() for feature in features]
            all_indices = np.arange(len(values[0]))
            stack = [(root, all_indices) for root in roots]
            while stack:
                node, row_indices = stack.pop()
                yield node, row_indices
                if feature_no[node] and row_indices.size:
                    left_mask = (
                        values[feature_no[node] - 1].take(row_indices)
                        <= threshold[node]
                    )
                    stack += [
                        (left[node], row_indices.compress(left_mask)),
                        (right[node], row_indices.compress(~left_mask)),
                    ]

        return traverse


def _compute_leaf_predictions(tree: Trees) -> dict[str, np.ndarray]:
    return {
        "leaf_id": tree.node_id,
        "label": (tree.ddos > tree.normal).astype(np.int32),
        "confidence": np.maximum(tree.normal, tree.ddos) / tree.weight,
    }


def _with_inlined_leaf(df: DataFrame, tree: Trees) -> DataFrame:
    """Add a ``leaf`` struct by evaluating the tree as nested SQL conditionals.

    The ``explode`` stops Spark from copying the whole tree into a downstream filter on the prediction.
    """

    def build_subtree_expr(node: int) -> str:
        if not tree.feature_no[node]:
            return str(node)
        condition = f"input_{tree.feature_no[node]} <= {literal(tree.threshold[node])}"
        return f"if({condition}, {build_subtree_expr(tree.left[node])}, {build_subtree_expr(tree.right[node])})"

    inputs = {
        f"input_{feature_no}": expr for feature_no, expr in enumerate(MODEL_INPUTS, 1)
    }
    leaf_exprs = (
        f"{constant_array(values.tolist(), _LEAF_TYPES[name])}[reached] AS {name}"
        for name, values in _compute_leaf_predictions(tree).items()
    )
    return (
        df.select("*", *to_aliased_columns(**inputs))
        .selectExpr(
            f"* EXCEPT ({', '.join(inputs)})",
            f"explode(array({build_subtree_expr(tree.roots[0])})) AS reached",
        )
        .selectExpr("* EXCEPT (reached)", f"struct({', '.join(leaf_exprs)}) AS leaf")
    )


def _predict_leaf_with_udf(tree: Trees) -> Column:
    traverse = tree.router()
    predictions = _compute_leaf_predictions(tree)

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _LEAF_TYPES.items())
    )
    def predict_leaf(*features: pa.Array) -> pa.Array:
        leaf_indices = np.zeros(len(features[0]), dtype=np.int64)
        for node, row_indices in traverse(features):
            leaf_indices[row_indices] = node
        return pa.StructArray.from_arrays(
            [values[leaf_indices] for values in predictions.values()], list(predictions)
        )

    return predict_leaf(*map(F.expr, MODEL_INPUTS))


def score_with_tree(df: DataFrame, tree: Trees) -> DataFrame:
    """Add ``leaf_id``, ``predicted_label``, ``prediction``, ``risk_level`` and ``confidence``.

    Null and non-finite features are treated as 0. A leaf with tied class counts predicts Normal.
    """
    require_columns(df, MODEL_FEATURES, "model features")
    can_inline = (
        tree.node_id.size <= MAX_INLINE_NODES and tree.depth.max() <= MAX_INLINE_DEPTH
    )
    scored_df = (
        _with_inlined_leaf(df, tree)
        if can_inline
        else df.withColumn("leaf", _predict_leaf_with_udf(tree))
    )
    return scored_df.selectExpr(
        "* EXCEPT (leaf)",
        "leaf.leaf_id",
        "leaf.label AS predicted_label",
        *prediction_exprs("leaf.label"),
        "leaf.confidence",
    )


def score_with_forest(df: DataFrame, forest: Trees) -> DataFrame:
    """Add ``p_ddos``, the mean attack probability across trees, and the prediction columns derived from it."""
    require_columns(df, MODEL_FEATURES, "model features")
    traverse = forest.router()
    is_leaf = forest.feature_no == 0
    tree_count = forest.roots.size
    attack_probability = forest.ddos / forest.weight

    @arrow_udf("DOUBLE")
    def predict_proba(*features: pa.Array) -> pa.Array:
        probability_sum = np.zeros(len(features[0]))
        for node, row_indices in traverse(features):
            if is_leaf[node]:
                probability_sum[row_indices] += attack_probability[node]
        return pa.array(probability_sum / tree_count)

    return df.withColumn(
        "p_ddos", predict_proba(*map(F.expr, MODEL_INPUTS))
    ).selectExpr(
        "*",
        "int(p_ddos > 0.5) AS predicted_label",
        *prediction_exprs("int(p_ddos > 0.5)"),
        "if(p_ddos > 0.5, p_ddos, 1 - p_ddos) AS confidence",
    )


def count_rows_per_split(labeled_df: DataFrame, trees: Trees) -> DataFrame:
    """Count the total rows and attack rows routed to the left and right child of each split node."""
    require_columns(
        labeled_df, [*MODEL_FEATURES, "label"], "model features or the label"
    )
    traverse = trees.router()
    node_count = trees.node_id.size
    split_nodes = np.flatnonzero(trees.feature_no)
    split_keys = {
        name: getattr(trees, name)[split_nodes]
        for name in ("tree_no", "feature_no", "node_id")
    }
    left = trees.left[split_nodes]
    right = trees.right[split_nodes]

    def count_partition(batches):
        row_counts, attack_counts = np.zeros((2, node_count), dtype=np.int64)
        for batch in batches:
            is_attack = batch["label"].to_numpy() == 1
            for node, row_indices in traverse(batch.columns[:-1]):
                row_counts[node] += row_indices.size
                attack_counts[node] += np.count_nonzero(is_attack.take(row_indices))
        left_counts = {
            "left_rows": row_counts[left],
            "left_attacks": attack_counts[left],
        }
        yield pa.record_batch(
            split_keys
            | left_counts
            | {"right_rows": row_counts[right], "right_attacks": attack_counts[right]}
        )

    count_cols = ("left_rows", "left_attacks", "right_rows", "right_attacks")
    schema = "tree_no INT, feature_no INT, node_id BIGINT, " + ", ".join(
        f"{name} BIGINT" for name in count_cols
    )
    return (
        labeled_df.selectExpr(*MODEL_INPUTS, "label")
        .toDF(*MODEL_FEATURES, "label")
        .mapInArrow(count_partition, schema)
        .groupBy(*split_keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
