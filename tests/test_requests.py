"""Tests for validating, scoring and storing JSON requests, using Python's JSON parser as the reference."""

import pytest

from floodsift.plans import requests
from floodsift.schemas import RECORD_COLUMNS
from floodsift.sinks.batch_table import BatchTable
from floodsift.sinks.traffic_store import TrafficStore
from tests.support import plain_requests as plain
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.faults import InjectedFailure, fail_once
from tests.support.plain_flows import ReferenceModel, is_finite, select_fields

EXPECTED_ALERT_FIELDS = {
    "alert_type": "DDoS",
    "risk_level": "HIGH",
    "status": "NEW",
    "message": "DDoS traffic detected by ML classifier.",
}


def assert_stored(store: TrafficStore, outcomes: list[dict]) -> None:
    accepted = [row for row in outcomes if not row["reason"]]
    assert_rows_equal(
        store.records.read().select(*RECORD_COLUMNS),
        [select_fields(row, *RECORD_COLUMNS) for row in accepted],
    )
    assert len({row["id"] for row in collect_rows(store.records.read())}) == len(
        accepted
    )
    expected_alerts = [
        select_fields(row, "created_at", "source_ip", "destination_ip")
        | EXPECTED_ALERT_FIELDS
        for row in accepted
        if row["alert_created"]
    ]
    assert_rows_equal(store.alerts.read().drop("id"), expected_alerts)
    assert_rows_equal(
        store.quarantine.read().drop("body"),
        [
            select_fields(row, "request_id", "reason")
            for row in outcomes
            if row["reason"]
        ],
    )


def test_validate_feature_requests(spark, data_dir, tmp_path):
    expected = [
        row | plain.validate_features(row["payload"])
        for row in plain.load_requests(data_dir, "predict", "analyze")
    ]
    assert {row["reason"] for row in expected} == {
        None,
        "bad_json",
        "missing",
        "null",
        "not_numeric",
        "nan",
        "infinite",
    }
    result_df = requests.validate_feature_requests(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result_df,
        [
            select_fields(row, "request_id", *plain.validate_features(None))
            for row in expected
        ],
    )
    rejected = [
        select_fields(row, "request_id", "reason", "body")
        for row in expected
        if row["reason"]
    ]
    assert_rows_equal(TrafficStore(spark, str(tmp_path)).quarantine.read(), rejected)


def test_predict_requests(spark, data_dir):
    model, expected = ReferenceModel(data_dir), []
    for request in plain.load_requests(data_dir, "predict"):
        features = plain.validate_features(request["payload"])
        status = {
            "request_id": request["request_id"],
            "status": "error" if features["reason"] else "success",
        }
        expected.append(
            status
            | select_fields(features, "reason", "bad_features")
            | plain.predict_response(features, model)
        )
    assert_rows_equal(requests.predict_requests(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "outcomes_of"),
    [
        (requests.analyze_sample_requests, plain.sample_outcomes),
        (requests.ingest_traffic_posts, plain.post_outcomes),
    ],
)
def test_requests_are_stored_with_their_alerts(
    spark, data_dir, tmp_path, job, outcomes_of
):
    expected = outcomes_of(data_dir)
    assert_rows_equal(job(spark, data_dir, str(tmp_path)), expected)
    assert_stored(TrafficStore(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("table", ["records", "alerts", "quarantine"])
def test_retry_after_failure_stores_rows_exactly_once(
    spark, awkward, tmp_path, monkeypatch, table
):
    fail_once(
        monkeypatch,
        BatchTable,
        "append",
        when=lambda target, *_: target.path.endswith(table),
    )
    with pytest.raises(InjectedFailure):
        requests.ingest_traffic_posts(spark, awkward, str(tmp_path))
    requests.ingest_traffic_posts(spark, awkward, str(tmp_path))
    requests.analyze_sample_requests(spark, awkward, str(tmp_path))
    assert_stored(
        TrafficStore(spark, str(tmp_path)),
        plain.post_outcomes(awkward) + plain.sample_outcomes(awkward),
    )


def test_rule_fallback_scoring(spark, data_dir):
    model, expected = ReferenceModel(data_dir), []
    for request in plain.load_requests(data_dir, "analyze"):
        packet_count, duration = (
            plain.coerce_number((request["payload"] or {}).get(name))
            for name in ("packet_count", "flow_duration")
        )
        rate = (
            packet_count / duration
            if is_finite(packet_count) and is_finite(duration) and duration > 0
            else None
        )
        decided_by = "model"
        prediction = plain.predict_response(
            plain.validate_features(request["payload"]), model
        )["prediction"]
        if not prediction:
            decided_by, prediction = (
                ("none", "Unknown")
                if rate is None
                else ("rule", "DDoS" if rate >= 1000 else "Normal")
            )
        expected.append(
            {
                "request_id": request["request_id"],
                "decided_by": decided_by,
                "packets_per_s": rate,
                "prediction": prediction,
            }
            | {
                "risk_level": {"DDoS": "HIGH", "Normal": "LOW", "Unknown": "UNKNOWN"}[
                    prediction
                ]
            }
        )
    assert_rows_equal(requests.rule_fallback_scoring(spark, data_dir), expected)
