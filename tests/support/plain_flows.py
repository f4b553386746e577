"""Row-by-row reference implementations of flow assembly, subnet matching, feature extraction and model scoring."""

import ipaddress
import math
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

from floodsift.plans.flows_sql import DECODED_FRAMES, NORMALIZED_PACKETS
from floodsift.schemas import FLOW_KEY, MODEL_FEATURES
from tests.support.compare import run_sql
from tests.support.tables import read_rows

MICROSECOND = timedelta(microseconds=1)


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def parse_network(entry: str):
    try:
        return None if "%" in entry else ipaddress.ip_network(entry, strict=False)
    except ValueError:
        return None


def parse_address(text: str):
    text = "127.0.0.1" if text.strip().lower() == "localhost" else text.strip()
    try:
        return None if "%" in text else ipaddress.ip_address(text)
    except ValueError:
        return None


def load_networks(data_dir: str) -> set:
    subnet_lists = (
        row["subnet_list"] or "" for row in read_rows(data_dir, "monitored_subnets")
    )
    return {
        parse_network(entry.strip())
        for text in subnet_lists
        for entry in text.split(",")
    } - {None}


def find_containing_networks(text: str, networks: set) -> set:
    address = parse_address(text)
    return (
        set()
        if address is None
        else {network for network in networks if address in network}
    )


class ReferenceModel:
    """Pure-Python scorer for the decision trees in the ``model_nodes`` table."""

    def __init__(self, data_dir: str):
        self.nodes = {
            node["node_id"]: node for node in read_rows(data_dir, "model_nodes")
        }
        self.roots = {
            node["tree_no"]: node
            for node in self.nodes.values()
            if node["node_depth"] == 0
        }
        self.forest = [tree_no for tree_no in self.roots if tree_no]

    def path(self, features: dict, tree_no: int) -> list[dict]:
        path = [self.roots[tree_no]]
        while (node := path[-1])["feature_no"]:
            value = features[MODEL_FEATURES[node["feature_no"] - 1]]
            child_key = (
                "left_id"
                if (value if is_finite(value) else 0) <= node["threshold"]
                else "right_id"
            )
            path.append(self.nodes[node[child_key]])
        return path

    def verdict(self, features: dict) -> dict:
        leaf = self.path(features, 0)[-1]
        class_counts = leaf["normal_count"], leaf["ddos_count"]
        label = int(class_counts[1] > class_counts[0])
        return {
            "leaf_id": leaf["node_id"],
            "label": label,
            "prediction": ("Normal", "DDoS")[label],
            "risk_level": ("LOW", "HIGH")[label],
            "confidence": class_counts[label] / sum(class_counts),
        }

    def p_ddos(self, features: dict) -> float:
        leaves = (self.path(features, tree_no)[-1] for tree_no in self.forest)
        return statistics.fmean(
            leaf["ddos_count"] / (leaf["ddos_count"] + leaf["normal_count"])
            for leaf in leaves
        )


def _safe_statistic(statistic, values) -> float:
    return statistic(values) if values and not any(map(math.isnan, values)) else 0


def _mean(values) -> float:
    return _safe_statistic(lambda items: sum(items) / len(items), values)


def compute_snapshot_features(flow: dict, networks: set) -> dict:
    """Compute the model features for a flow that has every snapshot field populated."""
    forward_lengths = flow["fwd_packet_lengths"]
    all_lengths = flow["fwd_packet_lengths"] + flow["bwd_packet_lengths"]
    backward_count = flow["total_bwd_packets"]
    forward_count = flow["total_fwd_packets"]
    duration_seconds = flow["duration_seconds"]
    forward_iats = flow["fwd_iats_us"]
    features = {
        "min_packet_length": _safe_statistic(min, all_lengths),
        "inbound": int(bool(find_containing_networks(flow["dst_ip"], networks))),
        "fwd_packet_length_min": _safe_statistic(min, forward_lengths),
        **dict.fromkeys(
            ["fwd_packet_length_mean", "avg_fwd_segment_size"], _mean(forward_lengths)
        ),
        **dict.fromkeys(
            ["average_packet_size", "packet_length_mean"], _mean(all_lengths)
        ),
        **{
            f"{scope}_iat_mean": _mean(flow[f"{scope}_iats_us"])
            for scope in ("fwd", "bwd", "flow")
        },
        "bwd_iat_max": _safe_statistic(max, flow["bwd_iats_us"]),
        "fwd_iat_std": (
            statistics.pstdev(forward_iats)
            if forward_iats and all(map(is_finite, forward_iats))
            else 0
        ),
        "total_backward_packets": backward_count,
        "bwd_packets_s": (
            backward_count / duration_seconds if duration_seconds > 0 else 0
        ),
        "down_up_ratio": backward_count / forward_count if forward_count > 0 else 0,
        "init_win_bytes_forward": flow["init_win_bytes_fwd"],
        "init_win_bytes_backward": flow["init_win_bytes_bwd"],
        **select_fields(flow, "bwd_header_length", "urg_flag_count", "ack_flag_count"),
    }
    return {
        name: features[name] if is_finite(features[name]) else 0
        for name in MODEL_FEATURES
    }


def _ends(packet: dict) -> tuple:
    return (packet["src_ip"], packet["src_port"]), (
        packet["dst_ip"],
        packet["dst_port"],
    )


def _inter_arrival_times(packets: list[dict]) -> list[int]:
    return [
        max((current["ts"] - previous["ts"]) // MICROSECOND, 0)
        for previous, current in pairwise(packets)
    ]


def _build_flow(packets: list[dict]) -> dict:
    packets = sorted(packets, key=lambda packet: packet["seq"])
    first = packets[0]
    is_syn_ack = first["protocol"] == "TCP" and first["syn"] and first["ack"]
    source, destination = reversed(_ends(first)) if is_syn_ack else _ends(first)
    packets_by_direction = {"fwd": [], "bwd": []}
    for index, packet in enumerate(packets):
        packets_by_direction[
            "bwd" if _ends(packet)[0] != source or (is_syn_ack and not index) else "fwd"
        ].append(packet)
    timestamps = [packet["ts"] for packet in packets]
    flow = dict(
        zip(
            FLOW_KEY,
            (source[0], destination[0], source[1], destination[1], first["protocol"]),
        )
    ) | {
        "flow_id": "{}:{}-{}:{}-{}".format(*source, *destination, first["protocol"]),
        "dst_ip": destination[0],
        "start_ts": min(timestamps),
        "end_ts": max(timestamps),
        "flow_duration_us": (max(timestamps) - min(timestamps)) // MICROSECOND,
        **dict.fromkeys(
            ["duration_seconds", "flow_duration"],
            (max(timestamps) - min(timestamps)).total_seconds(),
        ),
        "packet_count": len(packets),
        "total_bytes": sum(packet["length"] for packet in packets),
        "flow_iats_us": _inter_arrival_times(packets),
        "bwd_header_length": sum(
            packet["header_length"] for packet in packets_by_direction["bwd"]
        ),
        **{
            f"{flag}_flag_count": sum(packet[flag] for packet in packets)
            for flag in ("urg", "ack")
        },
    }
    for direction, direction_packets in packets_by_direction.items():
        tcp_windows = [
            packet["tcp_window"]
            for packet in direction_packets
            if packet["tcp_window"] is not None
        ]
        flow[f"{direction}_packet_lengths"], flow[f"{direction}_iats_us"] = [
            packet["length"] for packet in direction_packets
        ], _inter_arrival_times(direction_packets)
        flow[f"total_{direction}_packets"], flow[f"init_win_bytes_{direction}"] = (
            len(direction_packets),
            [*tcp_windows, -1][0],
        )
    return flow


def build_flows(packets: list[dict], timeout_seconds: float = math.inf) -> list[dict]:
    sessions_by_key = defaultdict(list)
    for packet in sorted(packets, key=lambda packet: packet["ts"]):
        sessions = sessions_by_key[frozenset(_ends(packet)), packet["protocol"]]
        if (
            not sessions
            or (packet["ts"] - sessions[-1][-1]["ts"]).total_seconds() > timeout_seconds
        ):
            sessions.append([])
        sessions[-1].append(packet)
    return [
        _build_flow(session)
        for sessions in sessions_by_key.values()
        for session in sessions
    ]


def load_packets(data_dir: str) -> list[dict]:
    return run_sql(data_dir, NORMALIZED_PACKETS)


def load_frames(data_dir: str) -> list[dict]:
    return run_sql(data_dir, f"SELECT frame_no AS seq, * FROM ({DECODED_FRAMES})")


def analyzed(
    data_dir: str, packets: list[dict], timeout_seconds: float = math.inf
) -> list[dict]:
    """Build flows from packets and add their features and the deployed tree's prediction."""
    networks = load_networks(data_dir)
    model = ReferenceModel(data_dir)
    flows_with_features = [
        flow | compute_snapshot_features(flow, networks)
        for flow in build_flows(packets, timeout_seconds)
    ]
    return [flow | model.verdict(flow) for flow in flows_with_features]
