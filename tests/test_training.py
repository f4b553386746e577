"""Test model training and prediction quality on held-out data."""

import statistics

import numpy as np
import pytest
from pyspark.sql import DataFrame

from floodsift.errors import UnusableInput
from floodsift.learning.bundle import Bundle
from floodsift.learning.preprocessor import Preprocessor
from floodsift.learning.trainer import Trainer
from floodsift.plans import scoring, training
from floodsift.schemas import FLOW_KEY, MODEL_FEATURE_NAMES, MODEL_FEATURES
from floodsift.sources.tables import read_labeled_flows
from tests.support import plain_requests
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain_dataset import filled, compute_metrics
from tests.support.plain_flows import ReferenceModel, analyzed, is_finite, load_packets
from tests.support.tables import read_rows, write_tables


@pytest.mark.parametrize(
    ("job", "kind", "least_f1"),
    [
        (training.train_decision_tree, "tree", 0.90),
        (training.train_random_forest, "forest", 0.93),
        (training.train_boosted_trees, "boosted", 0.92),
    ],
)
def test_held_out_quality_and_reload(spark, typical, tmp_path, job, kind, least_f1):
    predictions = collect_rows(job(spark, typical, str(tmp_path)))
    held_out_labels = {
        row["row_id"]: row["label"]
        for row in read_rows(typical, "labeled_flows")
        if row["row_id"] % 5 == 0
    }
    assert {row["row_id"]: row["label"] for row in predictions} == held_out_labels
    assert all(
        0 <= row["p_ddos"] <= 1 and row["predicted_label"] == (row["p_ddos"] > 0.5)
        for row in predictions
    )
    assert (
        compute_metrics((row["label"], row["predicted_label"]) for row in predictions)[
            "f1"
        ]
        >= least_f1
    )
    reloaded_predictions_df = Bundle.load(spark, f"{tmp_path}/{kind}").predict(
        read_labeled_flows(spark, typical).filter("row_id % 5 = 0")
    )
    assert_rows_equal(reloaded_predictions_df.select(*predictions[0]), predictions)


def test_model_depends_only_on_training_features_and_labels(spark, awkward, tmp_path):
    modified_rows = [
        row
        | {"attack_type": "other"}
        | (
            {"row_id": row["row_id"] + 50_000}
            if row["row_id"] % 5
            else {"label": 1 - row["label"]}
        )
        for row in reversed(read_rows(awkward, "labeled_flows"))
    ]
    baseline = collect_rows(training.train_random_forest(spark, awkward).drop("label"))
    assert_rows_equal(
        training.train_random_forest(
            spark, write_tables(tmp_path, labeled_flows=modified_rows)
        ).drop("label"),
        baseline,
    )


@pytest.fixture(scope="module")
def one_repeated_attack(spark) -> DataFrame:
    feature_exprs = (
        f"if(id < 200, 5000D, double(pmod(xxhash64(id, {n}), 1000))) AS x{n}"
        for n in range(3)
    )
    return spark.range(400).selectExpr("int(id < 200) AS label", *feature_exprs)


def fit(df: DataFrame, kind: str, **options) -> Bundle:
    return Trainer(df, Preprocessor.fit(df, df.columns[1:]), **options).fit(kind)


@pytest.mark.parametrize(
    ("kind", "least_chance"), [("tree", 1), ("forest", 0.99), ("boosted", 0.9)]
)
def test_learns_attack_from_identical_flows(one_repeated_attack, kind, least_chance):
    for row in fit(one_repeated_attack, kind).predict(one_repeated_attack).collect():
        assert row.p_ddos >= least_chance if row.label else row.p_ddos < 0.1


def test_max_depth_is_enforced_and_model_is_independent_of_parallelism(
    spark, monkeypatch
):
    noise_df = spark.range(9_000).selectExpr(
        "int(pmod(xxhash64(id), 2)) AS label", "double(id) AS x", "id % 97D AS y"
    )
    assert (
        max(
            tree.depth
            for tree in fit(noise_df.limit(500), "boosted", max_depth=6).model.trees
        )
        == 6
    )
    forests = []
    for cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        forests.append(
            fit(noise_df, "forest", max_depth=2).model.toDebugString.partition("\n")[2]
        )
    assert forests[0] == forests[1]
    with pytest.raises(UnusableInput, match="max_depth"):
        fit(noise_df, "tree", max_depth=31)


def test_single_class_model_always_predicts_that_class(spark, tmp_path):
    rows = [
        {"row_id": row_id, "x": float(row_id), "attack_type": "BENIGN", "label": 0}
        for row_id in range(20)
    ]
    data_dir = write_tables(tmp_path, labeled_flows=rows)
    assert {
        row["p_ddos"]
        for row in collect_rows(training.train_decision_tree(spark, data_dir))
    } == {0}
    assert {
        row["predicted_type"]
        for row in collect_rows(training.train_attack_type_classifier(spark, data_dir))
    } == {"BENIGN"}


def test_attack_type_classifier(spark, typical, tmp_path):
    predictions = collect_rows(
        training.train_attack_type_classifier(spark, typical, str(tmp_path))
    )
    classes = Bundle.load(spark, f"{tmp_path}/forest").classes
    assert all(
        row["predicted_type"] in classes and 0 < row["confidence"] <= 1
        for row in predictions
    )
    labeled_rows = [row for row in predictions if row["attack_type"]]
    f1_scores = [
        compute_metrics(
            (row["attack_type"] == attack_type, row["predicted_type"] == attack_type)
            for row in labeled_rows
        )["f1"]
        for attack_type in classes
    ]
    assert len(labeled_rows) < len(predictions) and statistics.fmean(f1_scores) >= 0.88


def test_logistic_weights_minimize_regularized_loss(spark, data_dir):
    rows = filled(read_rows(data_dir, "labeled_flows"))
    features = np.array([[row[name] for name in MODEL_FEATURES] for row in rows])
    labels = np.array([row["label"] for row in rows])
    means = features.mean(axis=0)
    scales = np.where(features.std(axis=0) > 0, features.std(axis=0), 1)
    design_matrix = np.column_stack([(features - means) / scales, np.ones(len(rows))])
    penalty_mask = np.array([1.0] * 20 + [0.0])

    def objective(weights):
        margins = design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + np.sum(penalty_mask * weights**2) / 2
        )

    reference_weights = np.zeros(21)
    for _ in range(200):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ reference_weights))
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + np.diag(penalty_mask)
        reference_weights -= (
            np.linalg.solve(
                hessian,
                design_matrix.T @ (probabilities - labels)
                + penalty_mask * reference_weights,
            )
            / 2
        )

    terms = {
        row["term"]: row
        for row in collect_rows(training.fit_logistic_weights(spark, data_dir))
    }
    assert [terms[name]["feature_mean"] for name in MODEL_FEATURES] == pytest.approx(
        means, rel=1e-9
    )
    assert [terms[name]["feature_scale"] for name in MODEL_FEATURES] == pytest.approx(
        scales, rel=1e-9
    )
    assert objective(
        np.array([terms[name]["weight"] for name in [*MODEL_FEATURES, "intercept"]])
    ) <= 1.002 * objective(reference_weights)


def test_bundle_scores_every_json_object(spark, typical):
    predictions = {
        row["request_id"]: row
        for row in collect_rows(training.run_bundle_inference(spark, typical))
    }
    requests = [
        row
        for row in plain_requests.load_requests(typical, "predict", "analyze")
        if row["payload"] is not None
    ]
    assert len(predictions) == len(requests)
    model, agreements = ReferenceModel(typical), []
    for request in requests:
        prediction, raw_features = predictions[
            request["request_id"]
        ], plain_requests.extract_features(request["payload"])
        feature_values = [
            plain_requests.coerce_number(raw_features.get(name))
            for name in MODEL_FEATURE_NAMES
        ]
        assert prediction["filled_features"] == [
            name
            for name, x in zip(MODEL_FEATURE_NAMES, feature_values)
            if not is_finite(x)
        ]
        assert prediction["p_normal"] + prediction["p_ddos"] == pytest.approx(1)
        if not prediction["filled_features"]:
            agreements.append(
                prediction["predicted_label"]
                == (model.p_ddos(dict(zip(MODEL_FEATURES, feature_values))) > 0.5)
            )
    assert statistics.fmean(agreements) >= 0.9


def test_retrained_model_scores_alongside_deployed_model(spark, typical):
    predictions = {
        tuple(row[name] for name in FLOW_KEY): row
        for row in collect_rows(training.retrain_and_monitor(spark, typical))
    }
    flows = analyzed(typical, load_packets(typical))
    model = ReferenceModel(typical)
    agreements = []
    assert len(predictions) == len(flows)
    for flow in flows:
        prediction = predictions[tuple(flow[name] for name in FLOW_KEY)]
        assert (
            prediction["deployed_prediction"] == flow["prediction"]
            and 0.5 <= prediction["confidence"] <= 1
        )
        assert prediction["changed"] == (prediction["prediction"] != flow["prediction"])
        agreements.append(
            (prediction["prediction"] == "DDoS") == (model.p_ddos(flow) > 0.5)
        )
    assert statistics.fmean(agreements) >= 0.9


def test_exported_nodes_match_trained_model_predictions(spark, awkward, tmp_path):
    data_dir = write_tables(
        tmp_path, labeled_flows=filled(read_rows(awkward, "labeled_flows"))
    )
    assert (
        training.export_model_nodes(spark, data_dir, data_dir)
        .filter("node_depth = 0")
        .count()
        == 101
    )
    tree_df, forest_df = (
        Bundle.load(spark, f"{data_dir}/{kind}").predict(
            read_labeled_flows(spark, data_dir)
        )
        for kind in ("tree", "forest")
    )
    tree_predictions = collect_rows(
        tree_df.selectExpr(
            "row_id", "predicted_label", "greatest(p_normal, p_ddos) AS confidence"
        )
    )
    assert_rows_equal(
        scoring.score_with_tree(spark, data_dir).select(*tree_predictions[0]),
        tree_predictions,
    )
    assert_rows_equal(
        scoring.score_with_forest(spark, data_dir).select("row_id", "p_ddos"),
        collect_rows(forest_df.select("row_id", "p_ddos")),
    )
    with pytest.raises(UnusableInput, match="expects the features"):
        Bundle.load(spark, f"{data_dir}/tree").require_features(sorted(MODEL_FEATURES))
