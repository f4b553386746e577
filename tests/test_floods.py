"""Test the window classifier and detectors against known attack periods. All traffic is synthetic."""

import random
from collections import defaultdict
from datetime import UTC, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from floodsift.errors import UnusableInput
from floodsift.plans import monitoring, rates_sql, streams, training
from floodsift.sinks.batch_table import BatchTable
from floodsift.streaming import watch
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.faults import fail_once
from tests.support.plain_flows import MICROSECOND, analyzed, load_packets
from tests.support.tables import timestamp_at, make_packet, read_rows, write_tables

# Protocol, TCP flags and packet length for each flood type.
FLOOD_PROFILES = {
    "SYN Flood": ("TCP", "syn", 60),
    "UDP Flood": ("UDP", "", 1200),
    "HTTP Flood": ("TCP", "psh ack", 400),
}


def as_frame(row: dict) -> dict:
    flags = "".join(flag[0].upper() for flag in row["tcp_flags"] or ())
    layer = {"tcp": {"flags": flags}} if row["protocol"] == "TCP" else {"udp": {}}
    addresses = {"src": row["src_ip"], "dst": row["dst_ip"]}
    return {
        "frame_no": row["seq"],
        "ts": row["ts"],
        "wire_length": row["length"],
        "ip": addresses,
    } | layer


def write_synthetic_capture(output_dir, seed: int, seconds: int = 1_500) -> str:
    """Write a capture with benign traffic to five servers and a 30-second flood every 100 seconds."""
    rng = random.Random(seed)
    servers = [f"10.0.{seed}.{host}" for host in range(5)]
    events = []
    periods = []
    for _ in range(4 * seconds):
        traffic_type = rng.choice(
            [
                ("TCP", "syn"),
                ("TCP", "ack"),
                ("TCP", "ack"),
                ("TCP", "psh ack"),
                ("UDP", ""),
            ]
        )
        events.append(
            (
                rng.uniform(0, seconds),
                rng.randrange(30),
                rng.choice(servers),
                *traffic_type,
                rng.randrange(60, 1500),
            )
        )
    for period_id, start in enumerate(range(20, seconds - 30, 100)):
        traffic_type, target = list(FLOOD_PROFILES)[period_id % 3], rng.choice(servers)
        time_range = {
            "started_at": timestamp_at(start),
            "ended_at": timestamp_at(start + 30),
        }
        periods.append(
            {"period_id": period_id, "target_ip": target, "attack_type": traffic_type}
            | time_range
        )
        for _ in range(rng.randrange(200, 900)):
            events.append(
                (
                    start + rng.uniform(0, 30),
                    rng.randrange(250),
                    target,
                    *FLOOD_PROFILES[traffic_type],
                )
            )
    events.sort(key=lambda row: row[0] + rng.choice([0] * 20 + [200]))
    packets = [
        make_packet(
            seq,
            event_time,
            (f"7.7.7.{source}", 9),
            (target, 80),
            flags,
            protocol=protocol,
            length=length,
        )
        for seq, (event_time, source, target, protocol, flags, length) in enumerate(
            events
        )
    ]
    return write_tables(
        output_dir,
        packets=packets,
        capture_frames=list(map(as_frame, packets)),
        attack_periods=periods,
    )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> str:
    train_dir = write_synthetic_capture(tmp_path_factory.mktemp("seen"), seed=1)
    training.train_window_flood_classifier(spark, train_dir, train_dir)
    return f"{train_dir}/window_model"


@pytest.fixture(scope="module")
def unseen(tmp_path_factory) -> str:
    return write_synthetic_capture(tmp_path_factory.mktemp("unseen"), seed=2)


def test_saved_model_meets_per_class_recall_on_unseen_capture(spark, model, unseen):
    periods = run_sql(unseen, "FROM attack_periods")
    predictions_by_label = defaultdict(list)
    for row in collect_rows(training.classify_windows(spark, unseen, model)):
        start, end = row["window_start"], row["window_start"] + timedelta(seconds=10)
        target_periods = [
            period for period in periods if period["target_ip"] == row["dst_ip"]
        ]
        overlapping = [
            period
            for period in target_periods
            if period["started_at"] < end and start < period["ended_at"]
        ]
        predictions_by_label[
            overlapping[0]["attack_type"] if overlapping else "BENIGN"
        ].append(row["predicted_type"])
    assert predictions_by_label.keys() == {"BENIGN", *FLOOD_PROFILES}
    for label, predictions in predictions_by_label.items():
        assert predictions.count(label) >= (0.995 if label == "BENIGN" else 0.9) * len(
            predictions
        )


def test_restarted_stream_matches_batch_predictions_and_alerts(
    spark, model, unseen, tmp_path, monkeypatch
):
    expected = []
    for row in collect_rows(training.classify_windows(spark, unseen, model)):
        is_attack = row["predicted_type"] != "BENIGN"
        is_high_rate = row["packets_per_s"] >= 20
        if is_attack and row["confidence"] >= 0.9:
            expected.append(
                row
                | {
                    "risk_tier": "Critical" if is_high_rate else "High",
                    "alert_count": 1,
                }
            )
        else:
            expected.append(
                row
                | {
                    "risk_tier": "Medium" if is_attack or is_high_rate else "Low",
                    "alert_count": 0,
                }
            )
    assert {"Low", "High", "Critical"} <= {row["risk_tier"] for row in expected}

    options = {
        "output": str(tmp_path),
        "model": model,
        "wait_seconds": 300,
        "loaded_packets_per_s": 20,
    }
    fail_once(
        monkeypatch,
        BatchTable,
        "append",
        lambda table, *_: table.path.endswith("alerts") and table.batches(),
    )
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        streams.stream_flood_alerts(spark, unseen, **options)
    assert 0 < BatchTable(spark, f"{tmp_path}/windows").read().count() < len(expected)
    assert_rows_equal(streams.stream_flood_alerts(spark, unseen, **options), expected)


def test_flood_watcher_raises_alerts_for_closed_windows(spark, model, unseen, tmp_path):
    input_dir = write_tables(
        tmp_path / "inbox", capture_frames=read_rows(unseen, "capture_frames")
    )
    queries = watch.flood_alerts(
        spark, input_dir, model, str(tmp_path), wait_seconds=300, interval_seconds=0
    )
    watch.await_queries(spark, queries, once=True)
    alerts_df = (
        spark.read.parquet(f"{tmp_path}/flood_alerts")
        .select("flood_type", "status")
        .distinct()
    )
    assert dict(alerts_df.collect()) == dict.fromkeys(FLOOD_PROFILES, "NEW")


def test_missing_model_or_short_capture_raises_error(spark, tmp_path):
    with pytest.raises(UnusableInput, match="no saved model"):
        watch.flood_alerts(
            spark, str(tmp_path), str(tmp_path / "model"), str(tmp_path / "output")
        )
    with pytest.raises(UnusableInput, match="longer capture"):
        training.train_window_flood_classifier(
            spark,
            write_synthetic_capture(tmp_path, seed=3, seconds=60),
            held_out="true",
        )


def get_alarms_by_detector(
    data_dir: str, packets: list[dict]
) -> dict[str, list[tuple]]:
    """Return each detector's alarms as (timestamp, packet indices) tuples."""
    indices_by_flow = defaultdict(list)
    indices_by_minute = defaultdict(set)
    for index, row in enumerate(packets):
        endpoints = frozenset(
            [(row["src_ip"], row["src_port"]), (row["dst_ip"], row["dst_port"])]
        )
        indices_by_flow[endpoints, row["protocol"]].append(index)
        indices_by_minute[
            row["dst_ip"], row["ts"].replace(second=0, microsecond=0)
        ].add(index)
    alarms = {"flow_model": [], "rate_anomaly": []}
    for flow in filter(
        lambda flow: flow["label"], analyzed(data_dir, packets, timeout_seconds=120)
    ):
        endpoints = frozenset(
            [
                (flow["source_ip"], flow["source_port"]),
                (flow["destination_ip"], flow["destination_port"]),
            ]
        )
        indices = {
            i
            for i in indices_by_flow[endpoints, flow["protocol"]]
            if flow["start_ts"] <= packets[i]["ts"] <= flow["end_ts"]
        }
        alarms["flow_model"].append((flow["end_ts"] + timedelta(seconds=120), indices))
    for row in run_sql(data_dir, rates_sql.RATE_ANOMALIES):
        minute = row["minute_start"]
        alarms["rate_anomaly"].append(
            (minute + timedelta(minutes=1), indices_by_minute[row["dst_ip"], minute])
        )
    return alarms


def test_backtest(spark, data_dir):
    packets = load_packets(data_dir)
    periods = run_sql(data_dir, "FROM attack_periods")
    expected = []
    for detector, alarms in get_alarms_by_detector(data_dir, packets).items():
        attack_indices = set()
        for period in periods:
            start, end = (
                period[name].astimezone(UTC).replace(tzinfo=None)
                for name in ("started_at", "ended_at")
            )
            target = period["target_ip"]
            period_indices = {
                i
                for i, row in enumerate(packets)
                if row["dst_ip"] == target and start <= row["ts"] < end
            }
            matches = [
                (raised_at, indices & period_indices)
                for raised_at, indices in alarms
                if indices & period_indices
            ]
            delays = [(raised_at - start) // MICROSECOND for raised_at, _ in matches]
            metrics = (
                len(period_indices),
                sum(len(indices) for _, indices in matches),
                len(matches),
                min(delays, default=None),
            )
            expected.append(
                (detector, period["period_id"], period["attack_type"], *metrics)
            )
            attack_indices |= period_indices
        expected.append(
            (
                detector,
                None,
                None,
                None,
                None,
                sum(not indices & attack_indices for _, indices in alarms),
                None,
            )
        )
    result_df = monitoring.backtest_detectors(spark, data_dir)
    assert_rows_equal(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )
