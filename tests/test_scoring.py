"""Test stored-model scoring and evaluation against a row-by-row reference tree traversal."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest

from floodsift.errors import UnusableInput
from floodsift.operators.scoring import score_with_tree
from floodsift.plans import scoring
from floodsift.plans.monitoring import deployed_tree
from floodsift.schemas import MODEL_FEATURES
from floodsift.sources.tables import read_labeled_flows
from tests.support.awkward import random_tree
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain_dataset import duplicate_groups, compute_metrics
from tests.support.plain_flows import ReferenceModel
from tests.support.tables import read_rows, write_tables


@cache
def scored_rows(data_dir: str) -> list[dict]:
    model = ReferenceModel(data_dir)
    return [
        {
            "row_id": row["row_id"],
            "label": row["label"],
            "tree": model.verdict(row)["label"],
            "p_ddos": model.p_ddos(row),
        }
        for row in read_rows(data_dir, "labeled_flows")
    ]


def expected_tree_predictions(data_dir: str) -> list[dict]:
    model = ReferenceModel(data_dir)
    predictions = [
        model.verdict(row) | {"row_id": row["row_id"]}
        for row in read_rows(data_dir, "labeled_flows")
    ]
    return [
        {"predicted_label": prediction.pop("label")} | prediction
        for prediction in predictions
    ]


def test_score_with_tree(spark, data_dir):
    assert_rows_equal(
        scoring.score_with_tree(spark, data_dir), expected_tree_predictions(data_dir)
    )


@pytest.mark.parametrize(
    ("depth", "spine_only"),
    [(0, False), (8, False), (11, False), (24, True), (400, True)],
)
def test_scores_trees_of_varying_depth_and_shape(
    spark, awkward, tmp_path, depth, spine_only
):
    nodes = random_tree(random.Random(depth), 0, depth, spine_only)
    data_dir = write_tables(
        tmp_path, model_nodes=nodes, labeled_flows=read_rows(awkward, "labeled_flows")
    )
    assert_rows_equal(
        scoring.score_with_tree(spark, data_dir), expected_tree_predictions(data_dir)
    )


def test_score_with_forest(spark, data_dir):
    expected = []
    for row in scored_rows(data_dir):
        label = int(row["p_ddos"] > 0.5)
        expected.append(
            {
                "row_id": row["row_id"],
                "p_ddos": row["p_ddos"],
                "confidence": abs(1 - label - row["p_ddos"]),
            }
            | {
                "predicted_label": label,
                "prediction": ("Normal", "DDoS")[label],
                "risk_level": ("LOW", "HIGH")[label],
            }
        )
    assert_rows_equal(scoring.score_with_forest(spark, data_dir), expected)


def test_evaluate_stored_models(spark, data_dir):
    distinct_ids = {
        group["row_id"]
        for group in duplicate_groups(read_rows(data_dir, "labeled_flows"))
    }
    rows = [row | {"forest": int(row["p_ddos"] > 0.5)} for row in scored_rows(data_dir)]
    expected = [
        {"model": model, "row_set": row_set}
        | compute_metrics((row["label"], row[model]) for row in subset)
        for model in ("tree", "forest")
        for row_set, subset in {
            "all": rows,
            "distinct": [row for row in rows if row["row_id"] in distinct_ids],
        }.items()
    ]
    assert_rows_equal(scoring.evaluate_stored_models(spark, data_dir), expected)


def test_stored_model_roc(spark, data_dir):
    benign_scores, attack_scores = (
        [
            math.floor(row["p_ddos"] * 10_000 + 0.5)
            for row in scored_rows(data_dir)
            if row["label"] == label
        ]
        for label in (0, 1)
    )
    auc = sum((a > b) + (a == b) / 2 for a in attack_scores for b in benign_scores) / (
        len(attack_scores) * len(benign_scores)
    )
    expected = []
    for threshold in {*attack_scores, *benign_scores}:
        tp, fp = (
            sum(score >= threshold for score in scores)
            for scores in (attack_scores, benign_scores)
        )
        expected.append(
            {
                "score": threshold,
                "tp": tp,
                "fp": fp,
                "tpr": tp / len(attack_scores),
                "fpr": fp / len(benign_scores),
                "auc": auc,
            }
        )
    assert_rows_equal(scoring.stored_model_roc(spark, data_dir), expected)


def test_forest_importance(spark, data_dir, as_if_large):
    model = ReferenceModel(data_dir)
    sample_counts = Counter()
    attack_counts = Counter()
    for row in read_rows(data_dir, "labeled_flows"):
        visited = [
            node["node_id"]
            for tree_no in model.forest
            for node in model.path(row, tree_no)
        ]
        sample_counts.update(visited)
        attack_counts.update(visited if row["label"] else [])
    impurity = Counter(
        {
            node: Fraction(2 * attack_counts[node] * (n - attack_counts[node]), n)
            for node, n in sample_counts.items()
        }
    )
    gains = defaultdict(Counter)
    for node in model.nodes.values():
        if node["feature_no"]:
            gain = (
                impurity[node["node_id"]]
                - impurity[node["left_id"]]
                - impurity[node["right_id"]]
            )
            gains[node["tree_no"]][MODEL_FEATURES[node["feature_no"] - 1]] += gain
    trees_with_gain = [tree for tree in gains.values() if tree.total() > 0]
    importances = {
        name: float(
            sum(tree[name] / tree.total() for tree in trees_with_gain)
            / len(trees_with_gain)
        )
        for name in MODEL_FEATURES
    }
    ranked = sorted(importances, key=lambda name: -importances[name])
    expected = [
        {
            "feature": name,
            "importance": importances[name],
            "importance_rank": rank,
            "recommended": importances[name] >= 0.01,
        }
        | {
            "cumulative_importance": sum(
                importances[feature] for feature in ranked[:rank]
            )
        }
        for rank, name in enumerate(ranked, 1)
    ]
    assert_rows_equal(scoring.forest_importance(spark, data_dir), expected)


def test_single_class_has_zero_importance_and_null_auc(spark, awkward, tmp_path):
    attacks = [row for row in read_rows(awkward, "labeled_flows") if row["label"]]
    data_dir = write_tables(
        tmp_path, labeled_flows=attacks, model_nodes=read_rows(awkward, "model_nodes")
    )
    ranking = sorted(
        collect_rows(scoring.forest_importance(spark, data_dir)),
        key=lambda row: row["importance_rank"],
    )
    assert [(row["feature"], row["importance"]) for row in ranking] == [
        (name, 0) for name in MODEL_FEATURES
    ]
    assert {
        (row["auc"], row["fpr"])
        for row in collect_rows(scoring.stored_model_roc(spark, data_dir))
    } == {(None, 0)}


def test_error_lists_all_missing_features(spark, awkward):
    incomplete_df = read_labeled_flows(spark, awkward).drop("inbound", "fwd_iat_std")
    with pytest.raises(UnusableInput, match="model features: inbound, fwd_iat_std"):
        score_with_tree(incomplete_df, deployed_tree(spark, awkward))


@pytest.mark.parametrize(
    ("change", "message"),
    [({"tree_no": 1}, "no deployed tree"), ({"feature_no": 21}, r"\[21\]")],
)
def test_rejects_invalid_model(spark, tmp_path, change, message):
    nodes = [node | change for node in random_tree(random.Random(1), 0, 1)]
    with pytest.raises(UnusableInput, match=message):
        deployed_tree(spark, write_tables(tmp_path, model_nodes=nodes))
