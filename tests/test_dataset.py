"""Test quality checks, cleaning and splitting of the labeled dataset against pure-Python references."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations

import pytest

from floodsift.errors import UnusableInput
from floodsift.learning.preprocessor import Preprocessor
from floodsift.plans import dataset
from floodsift.sources.storage import read_json_document
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain_dataset import (
    duplicate_groups,
    get_feature_names,
    filled,
    finite_values,
    map_canonical_columns,
)
from tests.support.plain_flows import is_finite, select_fields
from tests.support.tables import read_rows, write_tables


@pytest.fixture(scope="module")
def rows(data_dir) -> list[dict]:
    return read_rows(data_dir, "labeled_flows")


def test_feature_quality(spark, data_dir, rows):
    expected = []
    for name in get_feature_names(rows):
        values = finite_values(rows, name)
        inf_count = sum(row[name] in (math.inf, -math.inf) for row in rows)
        expected.append(
            {
                "feature": name,
                "missing_count": len(rows) - len(values) - inf_count,
                "infinite_count": inf_count,
            }
            | {
                "finite_count": len(values),
                "min_value": min(values, default=None),
                "max_value": max(values, default=None),
            }
            | {"median_value": statistics.median(values) if values else None}
            | {"is_empty": not values, "is_constant": len(set(values)) == 1}
        )
    assert collect_rows(dataset.feature_quality(spark, data_dir)) == expected


def test_approximate_medians_are_within_their_rank_error(spark, data_dir, rows):
    estimates = collect_rows(dataset.approx_feature_medians(spark, data_dir))
    assert sorted(row["feature"] for row in estimates) == sorted(
        get_feature_names(rows)
    )
    for row in estimates:
        values, estimate = finite_values(rows, row["feature"]), row["median_estimate"]
        assert row["finite_count"] == len(values)
        assert min(values, default=0) <= estimate <= max(values, default=0)
        assert (
            max(sum(x < estimate for x in values), sum(x > estimate for x in values))
            <= 0.501 * len(values) + 1
        )


def test_impute_medians(spark, data_dir, rows):
    features = get_feature_names(rows)
    expected = [
        select_fields(imputed, "row_id", "label", *features)
        | {"filled_count": sum(not is_finite(raw[name]) for name in features)}
        for raw, imputed in zip(rows, filled(rows))
    ]
    assert_rows_equal(dataset.impute_medians(spark, data_dir), expected)


def test_duplicate_columns(spark, data_dir, rows):
    expected = [
        {"feature": name, "duplicate_of": canonical}
        for name, canonical in map_canonical_columns(rows).items()
        if name != canonical
    ]
    assert expected
    assert_rows_equal(dataset.duplicate_columns(spark, data_dir), expected)


def test_duplicate_columns_requires_row_wise_equality(spark, tmp_path):
    input_rows = [
        {
            "row_id": n,
            "label": 0,
            "a": n,
            "rotated": (n + 1) % 9,
            "one_off": n or 0.5,
            "b": n,
        }
        for n in range(9)
    ]
    result_df = dataset.duplicate_columns(
        spark, write_tables(tmp_path, labeled_flows=input_rows)
    )
    assert collect_rows(result_df) == [{"feature": "b", "duplicate_of": "a"}]


def expected_pairs(rows: list[dict]) -> list[dict]:
    expected = []
    for a, b in combinations(
        [
            name
            for name, canonical in map_canonical_columns(rows).items()
            if name == canonical
        ],
        2,
    ):
        finite_rows = [row for row in rows if is_finite(row[a]) and is_finite(row[b])]
        xs, ys = (
            [row[name] - finite_rows[0][name] for row in finite_rows] for name in (a, b)
        )
        if (
            any(xs)
            and any(ys)
            and abs(correlation := statistics.correlation(xs, ys)) >= 0.95
        ):
            expected.append(
                {
                    "feature_a": a,
                    "feature_b": b,
                    "correlation": correlation,
                    "pair_rows": len(finite_rows),
                }
            )
    return expected


def test_correlated_pairs(spark, data_dir, rows):
    assert_rows_equal(dataset.correlated_pairs(spark, data_dir), expected_pairs(rows))


def test_correlations_merge_across_batches_and_tasks(
    spark, awkward, as_if_large, tmp_path
):
    spark.read.parquet(f"{awkward}/labeled_flows.parquet").repartition(7).write.parquet(
        f"{tmp_path}/labeled_flows.parquet"
    )
    assert_rows_equal(
        dataset.correlated_pairs(spark, str(tmp_path)),
        expected_pairs(read_rows(awkward, "labeled_flows")),
    )


def test_deduplicate_flows(spark, data_dir, rows, tmp_path):
    groups = duplicate_groups(rows)
    assert_rows_equal(dataset.deduplicate_flows(spark, data_dir, str(tmp_path)), groups)
    retained_ids = {group["row_id"] for group in groups}
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/labeled_flows.parquet"),
        [row for row in rows if row["row_id"] in retained_ids],
    )
    report = read_json_document(spark, f"{tmp_path}/report.json")
    assert (report["row_count"], report["distinct_rows"]) == (len(rows), len(groups))
    assert_rows_equal(
        dataset.deduplicate_flows(spark, str(tmp_path)),
        [group | {"copies": 1} for group in groups],
    )


def test_class_balance(spark, data_dir, rows):
    raw_counts, distinct_counts = (
        Counter(row["label"] for row in records)
        for records in (rows, duplicate_groups(rows))
    )
    expected = [
        {
            "label": label,
            "row_count": count,
            "share": count / len(rows),
            "duplicate_rows": count - distinct_counts[label],
        }
        | {
            "distinct_rows": distinct_counts[label],
            "distinct_share": distinct_counts[label] / distinct_counts.total(),
        }
        for label, count in raw_counts.items()
    ]
    assert_rows_equal(dataset.class_balance(spark, data_dir), expected)


def test_dataset_guards(spark, data_dir, rows):
    label_counts = Counter(row["label"] for row in rows)
    observed = {
        "null_labels": 0,
        "non_binary_labels": 0,
        "benign_rows": label_counts[0],
        "ddos_rows": label_counts[1],
    }
    observed |= {
        "distinct_rows": len(duplicate_groups(rows)),
        "varying_features": len(map_canonical_columns(rows)),
    }
    expected = [
        {"check_name": name, "observed": count, "passed": True}
        for name, count in observed.items()
    ]
    assert_rows_equal(dataset.dataset_guards(spark, data_dir), expected)


def test_failed_quality_checks_are_reported(spark, tmp_path):
    input_rows = [
        {"row_id": n, "x": 1.0, "label": label}
        for n, label in enumerate([None, 2, 0, 1, 1, 1, 1, 1])
    ]
    checks = collect_rows(
        dataset.dataset_guards(
            spark, write_tables(tmp_path / "bad", labeled_flows=input_rows)
        )
    )
    assert {row["check_name"] for row in checks if row["passed"]} == {
        "ddos_rows",
        "distinct_rows",
    }
    with pytest.raises(UnusableInput, match="Columns found: row_id, x"):
        dataset.dataset_guards(
            spark,
            write_tables(tmp_path / "bare", labeled_flows=[{"row_id": 1, "x": 1.0}]),
        )


def test_preprocessor_fits_on_training_rows_only(spark, data_dir, rows, tmp_path):
    train_rows = [row for row in rows if row["row_id"] % 5]
    features = get_feature_names(rows)
    expected_stats = []
    for name in features:
        values = finite_values(train_rows, name)
        status = (
            "all_missing"
            if not values
            else "constant" if len(set(values)) == 1 < len(values) else "kept"
        )
        median = statistics.median(values) if status == "kept" else None
        expected_stats.append(
            {
                "feature": name,
                "status": status,
                "train_gaps": len(train_rows) - len(values),
                "train_median": median,
            }
        )
    assert (
        collect_rows(dataset.fit_preprocessor(spark, data_dir, str(tmp_path)))
        == expected_stats
    )

    dropped = {
        row["feature"]: None for row in expected_stats if row["status"] != "kept"
    }
    cleaned = [
        select_fields(row, "row_id", "label", *features) | dropped
        for row in filled(rows, train_rows)
    ]
    assert_rows_equal(
        dataset.apply_preprocessor(spark, data_dir),
        [row | {"held_out": row["row_id"] % 5 == 0} for row in cleaned],
    )

    reloaded = Preprocessor.load(spark, f"{tmp_path}/preprocessor.json")
    raw_df = spark.sql(
        f"SELECT 'noise' AS {features[1]}, ' 2.5' AS {features[0]}, 1 AS unrelated"
    )
    medians = {
        row["feature"]: row["train_median"]
        for row in expected_stats
        if row["status"] == "kept"
    }
    assert list(collect_rows(reloaded.apply(raw_df))[0].items()) == list(
        (medians | {features[0]: 2.5}).items()
    )


def test_preprocessor_keeps_single_observation_feature_and_fails_if_none_remain(
    spark, tmp_path
):
    input_rows = [
        {"row_id": n, "label": 0, "flat": 3.0, "lone": 7.0 if n == 1 else None}
        for n in range(1, 5)
    ]
    data_dir = write_tables(tmp_path, labeled_flows=input_rows)
    assert [
        row["status"] for row in collect_rows(dataset.fit_preprocessor(spark, data_dir))
    ] == ["constant", "kept"]
    with pytest.raises(UnusableInput, match="No feature is left"):
        dataset.fit_preprocessor(spark, data_dir, held_out="row_id = 1")


@pytest.mark.parametrize(
    ("job", "column", "parts"),
    [
        ("stratified_split", "split", ["test"]),
        ("stratified_folds", "fold", range(1, 6)),
    ],
)
def test_stratification_is_exact_random_and_reproducible(
    spark, data_dir, rows, tmp_path, job, column, parts
):
    def get_assignments(input_dir: str, **options) -> dict:
        return {
            row["row_id"]: row[column]
            for row in collect_rows(getattr(dataset, job)(spark, input_dir, **options))
        }

    assignments = get_assignments(data_dir)
    assert assignments.keys() == {row["row_id"] for row in rows}
    median_id = statistics.median(assignments)
    for split in parts:
        split_rows = [row for row in rows if assignments[row["row_id"]] == split]
        for label, count in Counter(row["label"] for row in rows).items():
            assert abs(sum(row["label"] == label for row in split_rows) - count / 5) < 1
        assert abs(
            sum(row["row_id"] < median_id for row in split_rows) - len(split_rows) / 2
        ) < 2.5 * math.sqrt(len(split_rows))
    reordered_dir = write_tables(
        tmp_path, labeled_flows=random.Random(1).sample(rows, len(rows))
    )
    assert (
        get_assignments(reordered_dir)
        == assignments
        != get_assignments(data_dir, seed=43)
    )


def test_stratified_split_rejects_empty_split(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, labeled_flows=[{"row_id": n, "label": n} for n in (0, 1)]
    )
    with pytest.raises(UnusableInput, match="would be empty"):
        dataset.stratified_split(spark, data_dir)
