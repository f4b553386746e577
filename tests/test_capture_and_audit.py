"""Tests for end-to-end capture runs, audit logging, audit log replay and feature drift."""

import json
import statistics
from bisect import bisect_right
from datetime import UTC, datetime, timedelta

import pytest

from floodsift.plans import monitoring
from floodsift.plans.flows import decode_frames
from floodsift.schemas import FLOW_KEY, MODEL_FEATURE_NAMES, MODEL_FEATURES
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain_dataset import finite_values
from tests.support.plain_flows import (
    ReferenceModel,
    analyzed,
    load_frames,
    is_finite,
    select_fields,
)
from tests.support.plain_requests import parse_json_object
from tests.support.tables import read_rows, write_tables


def expected_counts(data_dir: str) -> dict:
    frames = read_rows(data_dir, "capture_frames")
    flows = analyzed(data_dir, load_frames(data_dir))
    inbound_count, attack_count = (
        sum(flow[name] for flow in flows) for name in ("inbound", "label")
    )
    return (
        {
            "packets_captured": len(frames),
            "packets_skipped": sum(frame["ip"] is None for frame in frames),
        }
        | dict.fromkeys(
            ["flows_detected", "flows_analyzed", "records_stored"], len(flows)
        )
        | dict.fromkeys(
            ["ddos_flows", "high_risk_flows", "alerts_created"], attack_count
        )
        | {"inbound_flows": inbound_count, "outbound_flows": len(flows) - inbound_count}
        | {"normal_flows": len(flows) - attack_count, "feature_errors": 0}
    )


def read_audit_lines(output_dir) -> list[str]:
    return [
        line
        for path in output_dir.glob("audit/lines-*/part-*")
        for line in path.read_text("utf-8").splitlines()
    ]


def test_capture_run_is_idempotent(spark, data_dir, tmp_path):
    expected = expected_counts(data_dir)
    for _ in range(2):
        assert_rows_equal(
            monitoring.live_capture_run(spark, data_dir, str(tmp_path)), [expected]
        )
        assert len(read_audit_lines(tmp_path)) == expected["flows_analyzed"]


def test_disabled_outputs_are_not_written(spark, awkward, tmp_path):
    result_df = monitoring.live_capture_run(
        spark, awkward, str(tmp_path), write_audit=False, store=False
    )
    assert_rows_equal(
        result_df,
        [expected_counts(awkward) | {"records_stored": 0, "alerts_created": 0}],
    )
    assert (
        monitoring.write_feature_audit_log(
            spark, awkward, str(tmp_path), enabled=False
        ).count()
        == 0
    )
    assert not list(tmp_path.iterdir())


def test_failed_audit_write_does_not_stop_the_run(spark, awkward, tmp_path, caplog):
    (tmp_path / "audit").write_text("a file where the log folder should be")
    assert_rows_equal(
        monitoring.live_capture_run(spark, awkward, str(tmp_path)),
        [expected_counts(awkward)],
    )
    assert "audit log could not be written" in caplog.text


def test_audit_log_records_features_and_predictions(spark, data_dir, tmp_path):
    audit_columns = (
        *FLOW_KEY,
        "flow_id",
        "packet_count",
        "prediction",
        "risk_level",
        "confidence",
        *MODEL_FEATURES,
    )
    expected = [
        select_fields(flow, *audit_columns)
        | {
            "audit_schema_version": "1",
            "source_type": "live",
            "flow_duration_s": flow["flow_duration"],
        }
        for flow in analyzed(data_dir, load_frames(data_dir))
    ]
    assert_rows_equal(
        monitoring.write_feature_audit_log(spark, data_dir, str(tmp_path)).drop(
            "capture_timestamp_utc"
        ),
        expected,
    )

    lines = read_audit_lines(tmp_path)
    for entry in map(json.loads, lines):
        assert len(entry) == 15 and tuple(entry["features"]) == MODEL_FEATURE_NAMES
        assert entry["capture_timestamp_utc"].endswith("+00:00")
        assert abs(
            datetime.now(UTC) - datetime.fromisoformat(entry["capture_timestamp_utc"])
        ) < timedelta(minutes=10)

    replay_dir = write_tables(
        tmp_path / "replay",
        audit_lines=[
            {"line_id": line_id, "line_text": line}
            for line_id, line in enumerate(lines)
        ],
        model_nodes=read_rows(data_dir, "model_nodes"),
    )
    assert {
        (row["status"], row["changed"])
        for row in collect_rows(monitoring.replay_audit_log(spark, replay_dir))
    } == {("ok", False)}


def test_audit_log_appends_across_runs(spark, awkward, tmp_path):
    first, second = (
        monitoring.write_feature_audit_log(spark, awkward, str(tmp_path)).count()
        for _ in range(2)
    )
    assert second == 2 * first


def extract_valid_features(entry: dict | None) -> dict | None:
    features = (entry or {}).get("features")
    if not isinstance(features, dict) or features.keys() != set(MODEL_FEATURE_NAMES):
        return None
    values = [features[name] for name in MODEL_FEATURE_NAMES]
    return (
        dict(zip(MODEL_FEATURES, values))
        if all(isinstance(x, float) and is_finite(x) for x in values)
        else None
    )


def test_replay_audit_log(spark, data_dir):
    model, expected = ReferenceModel(data_dir), []
    for line in read_rows(data_dir, "audit_lines"):
        entry = parse_json_object(line["line_text"])
        features = extract_valid_features(entry)
        logged_prediction = (entry or {}).get("prediction")
        logged_prediction = (
            logged_prediction if isinstance(logged_prediction, str) else None
        )
        scored = model.verdict(features) if features else {}
        expected.append(
            {
                "line_id": line["line_id"],
                "status": (
                    "unreadable"
                    if entry is None
                    else "ok" if features else "bad_features"
                ),
            }
            | {
                "logged_prediction": logged_prediction,
                "prediction": scored.get("prediction"),
                "confidence": scored.get("confidence"),
            }
            | {
                "changed": (
                    scored["prediction"] != logged_prediction
                    if scored and logged_prediction is not None
                    else None
                )
            }
        )
    assert_rows_equal(monitoring.replay_audit_log(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_live_feature_drift(spark, data_dir):
    vectors = [
        extract_valid_features(parse_json_object(line["line_text"]))
        for line in read_rows(data_dir, "audit_lines")
    ]
    labeled_rows = read_rows(data_dir, "labeled_flows")
    expected = []
    for name in MODEL_FEATURES:
        live, train = sorted(vector[name] for vector in vectors if vector), sorted(
            finite_values(labeled_rows, name)
        )
        ks_distance = max(
            abs(bisect_right(live, x) / len(live) - bisect_right(train, x) / len(train))
            for x in live + train
        )
        expected.append(
            {
                "feature": name,
                "live_count": len(live),
                "train_count": len(train),
                "ks_distance": ks_distance,
            }
            | {
                "live_mean": statistics.fmean(live),
                "train_mean": statistics.fmean(train),
            }
        )
    assert_rows_equal(monitoring.live_feature_drift(spark, data_dir), expected)


def test_decode_frames_logs_skipped_frame_count(spark, awkward, caplog):
    decode_frames(spark, awkward)
    assert (
        "Skipping {packets_skipped} of {packets_captured} frames".format(
            **expected_counts(awkward)
        )
        in caplog.text
    )
