"""Tests for feature selection, model comparison and cross-validation."""

import random
import statistics
from functools import partial
from itertools import product

import pytest

from floodsift.errors import UnusableInput
from floodsift.learning.bundle import Bundle
from floodsift.learning.comparison import compare_to_baseline
from floodsift.plans import dataset, model_selection
from floodsift.sources.storage import read_json_document
from floodsift.sources.tables import create_local_dataframe
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain_dataset import (
    duplicate_groups,
    get_feature_names,
    filled,
    compute_metrics,
    map_canonical_columns,
)
from tests.support.tables import read_rows, write_tables

MODEL_CANDIDATES = [
    (features, model)
    for features in ("candidate", "top20")
    for model in ("logistic", "tree", "forest")
]


@pytest.fixture(scope="module")
def selection(spark, typical, tmp_path_factory) -> tuple[str, list[dict]]:
    output_dir = str(tmp_path_factory.mktemp("selection"))
    return output_dir, collect_rows(
        model_selection.select_features(spark, typical, output_dir)
    )


def assert_metrics_consistent(results: list[dict], total_rows: int) -> None:
    assert [(row["feature_set"], row["model"]) for row in results] == MODEL_CANDIDATES
    for row in results:
        pairs = (
            [(0, 0)] * row["tn"]
            + [(0, 1)] * row["fp"]
            + [(1, 0)] * row["fn"]
            + [(1, 1)] * row["tp"]
        )
        assert abs(len(pairs) - total_rows / 5) <= 1
        assert all(
            row[name] == pytest.approx(value)
            for name, value in compute_metrics(pairs).items()
            if name in row
        )


def test_select_features(spark, typical, selection):
    (output_dir, results), rows = selection, read_rows(typical, "labeled_flows")
    canonical_columns = map_canonical_columns(filled(rows))
    assert {row["feature"]: row["status"] for row in results} == {
        name: {None: "constant", name: "candidate"}.get(
            canonical_columns.get(name), "duplicate"
        )
        for name in get_feature_names(rows)
    }
    candidates = [row for row in results if row["status"] == "candidate"]
    ranked = sorted(
        candidates,
        key=lambda row: (
            -row["importance"],
            get_feature_names(rows).index(row["feature"]),
        ),
    )
    assert [row["importance_rank"] for row in ranked] == list(range(1, len(ranked) + 1))
    assert ranked[-1]["cumulative_importance"] == pytest.approx(1)
    assert all(row["in_top20"] == (row in ranked[:20]) for row in results)
    assert all(
        row["recommended"] == ((row["importance"] or 0) >= 0.01) for row in results
    )
    assert read_json_document(spark, f"{output_dir}/ranking/features.json")[
        "top20"
    ] == [row["feature"] for row in ranked[:20]]
    assert read_json_document(spark, f"{output_dir}/audit.json")[
        "duplicate_rows"
    ] == len(rows) - len(duplicate_groups(rows))
    assert spark.read.parquet(f"{output_dir}/correlated_pairs").count() > 0


def test_comparison_uses_saved_ranking_and_saves_best_model(
    spark, typical, selection, tmp_path
):
    results = collect_rows(
        model_selection.train_and_compare_models(
            spark, typical, str(tmp_path), f"{selection[0]}/ranking"
        )
    )
    assert_metrics_consistent(results, 2000)
    assert {row["train_rows"] + row["test_rows"] for row in results} == {2000}
    candidate_count = sum(row["status"] == "candidate" for row in selection[1])
    assert [row["feature_count"] for row in results] == [candidate_count] * 3 + [20] * 3
    best = max(
        results, key=lambda row: (row["f1"], row["recall"], -row["predict_seconds"])
    )
    assert [row for row in results if row["is_best"]] == [best]
    assert [row for row in results if row["best_recall"]] == [
        max(results, key=lambda row: row["recall"])
    ]
    assert (
        min(row["f1"] for row in results) >= 0.88
        and best["f1"] >= 0.93
        and results[-1]["f1"] >= 0.92
    )
    bundle = Bundle.load(spark, f"{tmp_path}/best_model")
    assert (bundle.metadata["f1"], len(bundle.features)) == (
        best["f1"],
        best["feature_count"],
    )
    for row, step in product(results, ("train", "predict")):
        row[f"{step}_time_rank"] = 1 + sum(
            other[f"{step}_seconds"] < row[f"{step}_seconds"] for other in results
        )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/comparison"), results)


def test_missing_ranking_raises_error(spark, typical, tmp_path):
    with pytest.raises(UnusableInput, match="no feature ranking"):
        model_selection.train_and_compare_models(spark, typical, ranking=str(tmp_path))


def test_validation_on_distinct_rows(spark, typical):
    results = collect_rows(model_selection.validate_on_distinct_rows(spark, typical))
    distinct_count = len(duplicate_groups(read_rows(typical, "labeled_flows")))
    assert_metrics_consistent(results, distinct_count)
    assert {(row["distinct_rows"], row["duplicates_removed"]) for row in results} == {
        (distinct_count, 2000 - distinct_count)
    }
    assert (
        min(row["f1"] for row in results) >= 0.85
        and max(row["f1"] for row in results) >= 0.92
    )


def test_compare_to_baseline_classifies_f1_change(spark):
    metrics_df = create_local_dataframe(
        spark,
        [(f1, 0.5) for f1 in (0.905, 0.895, 0.86, 0.84, 0.92)],
        "f1 DOUBLE, recall DOUBLE",
    )
    verdicts = [
        row["verdict"]
        for row in collect_rows(compare_to_baseline(metrics_df, 0.9, 0.75))
    ]
    assert verdicts == ["similar", "similar", "moderate", "significant", "significant"]


def test_cross_validated_selection(spark, typical, tmp_path):
    results = collect_rows(
        model_selection.cross_validated_selection(spark, typical, str(tmp_path))
    )
    distinct_count = len(duplicate_groups(read_rows(typical, "labeled_flows")))
    assert_metrics_consistent(results, distinct_count)
    for row in results:
        assert len(row["fold_f1"]) == 5 and row["distinct_rows"] == distinct_count
        assert row["cv_mean_f1"] == pytest.approx(
            statistics.fmean(row["fold_f1"]), abs=1e-6
        )
        assert row["cv_std_f1"] == pytest.approx(
            statistics.pstdev(row["fold_f1"]), abs=1e-6
        )
        assert min(row["cv_mean_f1"], row["f1"]) >= (0.91 if row["is_winner"] else 0.85)
    best = max(results, key=lambda row: row["cv_mean_f1"])
    assert [row for row in results if row["is_winner"]] == [best]
    bundle = Bundle.load(spark, f"{tmp_path}/best_model")
    assert (
        bundle.metadata["cv_mean_f1"] == best["cv_mean_f1"]
        and bundle.preprocessor.dropped
    )


@pytest.mark.parametrize(
    "job",
    [
        partial(model_selection.cross_validated_selection, folds=2),
        model_selection.validate_on_distinct_rows,
    ],
)
def test_selection_has_no_test_set_leakage(spark, tmp_path, job):
    rng = random.Random(3)
    rows = [
        {
            "row_id": n,
            "x": rng.gauss(n % 2, 1),
            "y": rng.random(),
            "z": 1.0,
            "label": n % 2,
        }
        for n in range(300)
    ]
    baseline_dir = write_tables(tmp_path / "honest", labeled_flows=rows)
    test_ids = {
        row.row_id
        for row in dataset.stratified_split(spark, baseline_dir)
        .filter("split = 'test'")
        .collect()
    }
    leaky_rows = [
        (
            row | dict.fromkeys("yz", 9.0 * row["label"])
            if row["row_id"] in test_ids
            else row
        )
        for row in rows
    ]
    selections = []
    for input_dir in baseline_dir, write_tables(
        tmp_path / "telling", labeled_flows=leaky_rows
    ):
        result_df = job(spark, input_dir, input_dir, max_depth=2)
        model_rows = collect_rows(
            result_df.select(
                *{"model", "feature_count", "fold_f1", "is_winner"}
                & {*result_df.columns}
            )
        )
        selections.append(
            (
                model_rows,
                read_json_document(spark, f"{input_dir}/ranking/features.json"),
            )
        )
    assert (
        selections[0] == selections[1]
        and selections[0][1]["statuses"]["z"] == "constant"
    )


def test_cross_validation_rejects_class_with_too_few_rows(spark, tmp_path):
    rows = [{"row_id": i, "x": float(i), "label": int(i > 2)} for i in range(30)]
    with pytest.raises(UnusableInput, match="benign_rows is 3"):
        model_selection.cross_validated_selection(
            spark, write_tables(tmp_path, labeled_flows=rows)
        )
