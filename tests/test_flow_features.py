"""Test flow features and predictions against a per-packet reference implementation and known values."""

import json

import pytest

from floodsift.errors import UnusableInput
from floodsift.operators.monitoring import MONITORING_COLUMNS
from floodsift.operators.packets import normalize_packets
from floodsift.plans import flows, monitoring
from floodsift.schemas import FLOW_KEY, MODEL_FEATURES
from floodsift.sources.tables import read_files
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain_flows import (
    analyzed,
    compute_snapshot_features,
    load_networks,
    select_fields,
    load_packets,
)
from tests.support.tables import timestamp_at, make_packet, read_rows, write_tables

SERVER = ("10.0.0.1", 443)


def client_endpoint(port: int) -> tuple:
    return "192.168.1.50", port


@pytest.fixture(scope="module")
def known_flows(spark, tmp_path_factory) -> dict[int, dict]:
    """Return the features of hand-crafted flows, keyed by client port."""
    udp = {"protocol": "UDP", "header_length": 28}
    packet_specs = [
        (0.00, client_endpoint(1), SERVER, "syn", {"length": 64, "tcp_window": 65535}),
        (
            0.02,
            SERVER,
            client_endpoint(1),
            "syn ack",
            {"length": 64, "tcp_window": 28960},
        ),
        (
            0.05,
            client_endpoint(1),
            SERVER,
            "ack psh",
            {"length": 512, "tcp_window": 100},
        ),
        (0.10, SERVER, client_endpoint(1), "ack", {"length": 1420, "tcp_window": 200}),
        *(
            (step / 100, client_endpoint(2), SERVER, "syn", {"length": 60})
            for step in range(10)
        ),
        (5, client_endpoint(3), SERVER, "", udp | {"length": 75}),
        *(
            (7, *endpoints, "", udp)
            for endpoints in [
                (client_endpoint(4), SERVER),
                (SERVER, client_endpoint(4)),
                (SERVER, client_endpoint(4)),
            ]
        ),
        (8, SERVER, client_endpoint(5), "syn ack", {"tcp_window": 0}),
        (9, client_endpoint(5), SERVER, "ack", {"tcp_window": 0}),
        (8, SERVER, client_endpoint(6), "syn ack", {}),
        *(
            (seconds, client_endpoint(7), SERVER, "ack psh", {})
            for seconds in (10, 14, 11, 13)
        ),
        *(
            (10_000.000001 * step, client_endpoint(8), SERVER, "syn", {})
            for step in range(2000)
        ),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("known"),
        packets=[
            make_packet(seq, *args, **fields)
            for seq, (*args, fields) in enumerate(packet_specs)
        ],
        monitored_subnets=[{"setting_id": 1, "subnet_list": "10.0.0.0/8"}],
    )
    return {
        row["source_port"]: row
        for row in collect_rows(flows.flow_features(spark, data_dir))
    }


@pytest.mark.parametrize(
    ("port", "expected"),
    [
        (
            1,
            {
                "inbound": 1,
                "total_backward_packets": 2,
                "bwd_packets_s": 20,
                "bwd_iat_mean": 80_000,
            },
        ),
        (
            1,
            {
                "init_win_bytes_forward": 65535,
                "init_win_bytes_backward": 28960,
                "fwd_packet_length_mean": 288,
            },
        ),
        (
            2,
            {
                "bwd_iat_max": 0,
                "down_up_ratio": 0,
                "init_win_bytes_backward": -1,
                "fwd_iat_mean": 10_000,
            },
        ),
        (
            3,
            {
                "min_packet_length": 75,
                "flow_iat_mean": 0,
                "fwd_iat_std": 0,
                "init_win_bytes_forward": -1,
            },
        ),
        (
            4,
            {
                "bwd_packets_s": 0,
                "down_up_ratio": 2,
                "ack_flag_count": 0,
                "bwd_header_length": 56,
            },
        ),
        (
            5,
            {
                "init_win_bytes_forward": 0,
                "init_win_bytes_backward": 0,
                "total_backward_packets": 1,
            },
        ),
        (
            6,
            {
                "fwd_packet_length_min": 0,
                "down_up_ratio": 0,
                "total_backward_packets": 1,
            },
        ),
        (7, {"fwd_iat_mean": 2_000_000, "total_backward_packets": 0}),
        (8, {"fwd_iat_std": 0, "fwd_iat_mean": 10_000_000_001}),
    ],
    ids=[
        "handshake",
        "first windows are kept",
        "unanswered flood",
        "single packet",
        "no duration",
        "reply seen first, zero windows",
        "only a reply",
        "late packet",
        "steady gaps across slices have no deviation",
    ],
)
def test_known_flow(known_flows, port, expected):
    assert select_fields(known_flows[port], *expected) == expected


def test_flow_features(spark, data_dir):
    expected = [
        select_fields(flow, *FLOW_KEY, *MODEL_FEATURES)
        for flow in analyzed(data_dir, load_packets(data_dir))
    ]
    assert_rows_equal(flows.flow_features(spark, data_dir), expected)


def test_monitoring_records(spark, data_dir):
    expected = [
        select_fields(flow, *MONITORING_COLUMNS)
        for flow in analyzed(data_dir, load_packets(data_dir))
    ]
    assert_rows_equal(monitoring.analyze_packets(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_session_monitoring_records(spark, data_dir):
    sessions = analyzed(data_dir, load_packets(data_dir), timeout_seconds=120)
    expected = [
        select_fields(session, "start_ts", *MONITORING_COLUMNS) for session in sessions
    ]
    assert_rows_equal(monitoring.analyze_sessions(spark, data_dir), expected)


def test_snapshot_features(spark, data_dir):
    networks, expected = load_networks(data_dir), []
    for row in read_rows(data_dir, "flow_snapshots"):
        array_fields = {
            name: [x for x in row[name] or [] if x is not None]
            for name in row
            if name.endswith(("_us", "lengths"))
        }
        defaults = {
            f"total_{direction}_packets": len(
                array_fields[f"{direction}_packet_lengths"]
            )
            for direction in ("fwd", "bwd")
        }
        non_null_fields = {
            name: value for name, value in row.items() if value is not None
        }
        snapshot = (
            dict.fromkeys(row, 0)
            | defaults
            | {"dst_ip": "192.168.1.1"}
            | non_null_fields
            | array_fields
        )
        expected.append(
            {"snapshot_id": row["snapshot_id"]}
            | compute_snapshot_features(snapshot, networks)
        )
    assert_rows_equal(flows.snapshot_features(spark, data_dir), expected)


def test_json_packets_treat_missing_fields_as_null(spark, tmp_path):
    minimal_packet = {"seq": 1, "ts": "2025-03-02T23:30:00.000001Z"}
    packet_with_nulls = minimal_packet | {
        "src_ip": None,
        "length": None,
        "tcp_flags": {"syn": None},
        "tcp_window": None,
    }
    (tmp_path / "packets.json").write_text(
        "\n".join(map(json.dumps, [minimal_packet, packet_with_nulls]))
    )
    first, second = collect_rows(
        normalize_packets(read_files(spark, str(tmp_path), "packets", "json"))
    )
    assert first == second
    assert select_fields(first, "ts", "src_ip", "length", "syn") == {
        "ts": timestamp_at(1e-6),
        "src_ip": "0.0.0.0",
        "length": 64,
        "syn": False,
    }


def test_missing_model_raises_error(spark, awkward, tmp_path):
    with pytest.raises(UnusableInput, match="no stored model"):
        monitoring.analyze_packet_files(
            spark,
            f"{awkward}/packets.parquet",
            str(tmp_path / "absent"),
            f"{awkward}/monitored_subnets.parquet",
        )
