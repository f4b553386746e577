"""Compute the 20 model features from aggregated flow statistics or array-based flow snapshots."""

from pyspark.sql import DataFrame

from floodsift.functions.numbers import finite_or, is_finite, safe_divide
from floodsift.functions.sql import literal
from floodsift.operators.subnets import MonitoredNetworks
from floodsift.schemas import MODEL_FEATURES

# Fallback destination IP for snapshots with a null dst_ip.
DEFAULT_SNAPSHOT_DESTINATION = "192.168.1.1"

ALL_FEATURES_FINITE = (
    "coalesce(" + " AND ".join(map(is_finite, MODEL_FEATURES)) + ", false)"
)

_FLOW_FEATURE_EXPRS = {
    "min_packet_length": "min_length",
    "inbound": "inbound",
    "fwd_packet_length_min": "fwd_min_length",
    "fwd_packet_length_mean": safe_divide("fwd_bytes", "fwd_packets"),
    "avg_fwd_segment_size": safe_divide("fwd_bytes", "fwd_packets"),
    "average_packet_size": safe_divide("total_bytes", "packet_count"),
    "bwd_iat_max": "bwd_gap_max",
    "bwd_packets_s": safe_divide("bwd_packets", "duration_us / 1e6"),
    "packet_length_mean": safe_divide("total_bytes", "packet_count"),
    "bwd_header_length": "bwd_header_bytes",
    "urg_flag_count": "urg_count",
    "total_backward_packets": "bwd_packets",
    "fwd_iat_std": f"sqrt({safe_divide('fwd_gap_scatter', 'fwd_packets - 1')})",
    "down_up_ratio": safe_divide("bwd_packets", "fwd_packets"),
    "fwd_iat_mean": safe_divide("fwd_gap_sum", "fwd_packets - 1"),
    "flow_iat_mean": safe_divide("flow_gap_sum", "packet_count - 1"),
    "ack_flag_count": "ack_count",
    "init_win_bytes_forward": "init_win_fwd",
    "bwd_iat_mean": safe_divide("bwd_gap_sum", "bwd_packets - 1"),
    "init_win_bytes_backward": "init_win_bwd",
}


def with_features(flow_stats: DataFrame, networks: MonitoredNetworks) -> DataFrame:
    """Add the model features to flow statistics. Empty aggregates and division by zero give 0."""
    return flow_stats.selectExpr(
        "*", f"{networks.inbound('destination_ip')} AS inbound"
    ).selectExpr(
        "* EXCEPT (inbound)",
        *(f"double({_FLOW_FEATURE_EXPRS[name]}) AS {name}" for name in MODEL_FEATURES),
    )


def _array_mean_expr(array_col: str, element_expr: str = "item") -> str:
    return f"try_divide(aggregate({array_col}, 0D, (total, item) -> total + {element_expr}), size({array_col}))"


def compute_snapshot_features(
    snapshots: DataFrame, networks: MonitoredNetworks
) -> DataFrame:
    """Compute the model features from snapshots with arrays of packet lengths and inter-arrival times.

    Missing values, including TCP window sizes, and non-finite results default to 0.
    """
    array_cols = (
        "fwd_packet_lengths",
        "bwd_packet_lengths",
        "fwd_iats_us",
        "bwd_iats_us",
        "flow_iats_us",
    )
    destination = f"coalesce(dst_ip, {literal(DEFAULT_SNAPSHOT_DESTINATION)})"
    cleaned_df = snapshots.selectExpr(
        f"* EXCEPT ({', '.join(array_cols)})",
        *(f"coalesce(array_compact({name}), array()) AS {name}" for name in array_cols),
    ).selectExpr(
        "*",
        f"{networks.inbound(destination)} AS inbound",
        "concat(fwd_packet_lengths, bwd_packet_lengths) AS lengths",
        "coalesce(total_fwd_packets, size(fwd_packet_lengths)) AS fwd_packets",
        "coalesce(total_bwd_packets, size(bwd_packet_lengths)) AS bwd_packets",
        f"{_array_mean_expr('lengths')} AS mean_length",
        f"{_array_mean_expr('fwd_packet_lengths')} AS mean_fwd_length",
        f"{_array_mean_expr('fwd_iats_us')} AS mean_fwd_gap",
    )
    feature_exprs = {
        "min_packet_length": "array_min(lengths)",
        "inbound": "inbound",
        "fwd_packet_length_min": "array_min(fwd_packet_lengths)",
        "fwd_packet_length_mean": "mean_fwd_length",
        "avg_fwd_segment_size": "mean_fwd_length",
        "average_packet_size": "mean_length",
        "bwd_iat_max": "array_max(bwd_iats_us)",
        "bwd_packets_s": safe_divide("bwd_packets", "duration_seconds"),
        "packet_length_mean": "mean_length",
        "bwd_header_length": "bwd_header_length",
        "urg_flag_count": "urg_flag_count",
        "total_backward_packets": "bwd_packets",
        "fwd_iat_std": f"sqrt({_array_mean_expr('fwd_iats_us', '(item - mean_fwd_gap) * (item - mean_fwd_gap)')})",
        "down_up_ratio": safe_divide("bwd_packets", "fwd_packets"),
        "fwd_iat_mean": "mean_fwd_gap",
        "flow_iat_mean": _array_mean_expr("flow_iats_us"),
        "ack_flag_count": "ack_flag_count",
        "init_win_bytes_forward": "init_win_bytes_fwd",
        "bwd_iat_mean": _array_mean_expr("bwd_iats_us"),
        "init_win_bytes_backward": "init_win_bytes_bwd",
    }
    raw_features_df = cleaned_df.selectExpr(
        "snapshot_id",
        *(f"double({feature_exprs[name]}) AS {name}" for name in MODEL_FEATURES),
    )
    return raw_features_df.selectExpr(
        "snapshot_id", *(f"{finite_or(name, 0.0)} AS {name}" for name in MODEL_FEATURES)
    )
