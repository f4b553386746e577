"""Table schemas and the feature and column names shared by the model and the service."""

# Classifier input features in model order, named as they appear in JSON payloads and audit logs.
MODEL_FEATURE_NAMES = (
    "Min Packet Length",
    "Inbound",
    "Fwd Packet Length Min",
    "Fwd Packet Length Mean",
    "Avg Fwd Segment Size",
    "Average Packet Size",
    "Bwd IAT Max",
    "Bwd Packets/s",
    "Packet Length Mean",
    "Bwd Header Length",
    "URG Flag Count",
    "Total Backward Packets",
    "Fwd IAT Std",
    "Down/Up Ratio",
    "Fwd IAT Mean",
    "Flow IAT Mean",
    "ACK Flag Count",
    "Init_Win_bytes_forward",
    "Bwd IAT Mean",
    "Init_Win_bytes_backward",
)


def column_name(feature_name: str) -> str:
    """Convert a feature name to its column name: lowercase, with spaces and slashes replaced by ``_``."""
    return feature_name.lower().replace(" ", "_").replace("/", "_")


MODEL_FEATURES = tuple(column_name(name) for name in MODEL_FEATURE_NAMES)

TCP_FLAGS = ("ack", "urg", "syn", "fin", "rst", "psh")

FLOW_KEY = (
    "source_ip",
    "destination_ip",
    "source_port",
    "destination_port",
    "protocol",
)

RECORD_COLUMNS = (
    "created_at",
    *FLOW_KEY,
    "flow_duration",
    "packet_count",
    "prediction",
    "risk_level",
    "confidence",
    "source_type",
)

ALERT_COLUMNS = (
    "created_at",
    "alert_type",
    "risk_level",
    "message",
    "source_ip",
    "destination_ip",
    "status",
)

TABLE_SCHEMAS = {
    "packets": """
        seq BIGINT, ts TIMESTAMP, src_ip STRING, dst_ip STRING, src_port INT, dst_port INT,
        protocol STRING, length INT, header_length INT,
        tcp_flags STRUCT<ack: BOOLEAN, urg: BOOLEAN, syn: BOOLEAN, fin: BOOLEAN, rst: BOOLEAN, psh: BOOLEAN>,
        tcp_window INT""",
    "capture_frames": """
        frame_no BIGINT, ts TIMESTAMP, ether_type STRING, wire_length INT,
        ip STRUCT<src: STRING, dst: STRING, ihl: INT>,
        tcp STRUCT<sport: INT, dport: INT, dataofs: INT, flags: STRING, window_size: INT>,
        udp STRUCT<sport: INT, dport: INT>, icmp_type INT""",
    "flow_snapshots": """
        snapshot_id BIGINT, dst_ip STRING, fwd_packet_lengths ARRAY<INT>, bwd_packet_lengths ARRAY<INT>,
        fwd_iats_us ARRAY<DOUBLE>, bwd_iats_us ARRAY<DOUBLE>, flow_iats_us ARRAY<DOUBLE>,
        total_fwd_packets INT, total_bwd_packets INT, duration_seconds DOUBLE, bwd_header_length INT,
        urg_flag_count INT, ack_flag_count INT, init_win_bytes_fwd INT, init_win_bytes_bwd INT""",
    "flow_csv_lines": "file_path STRING, line_no BIGINT, line_bytes BINARY",
    "api_requests": "request_id BIGINT, received_at TIMESTAMP, endpoint STRING, body STRING",
    "audit_lines": "line_id BIGINT, line_text STRING",
    "traffic_records": """
        id BIGINT, created_at TIMESTAMP, source_ip STRING, destination_ip STRING, source_port INT,
        destination_port INT, protocol STRING, flow_duration DOUBLE, packet_count INT, prediction STRING,
        risk_level STRING, confidence DOUBLE, source_type STRING""",
    "alerts": """
        id BIGINT, created_at TIMESTAMP, alert_type STRING, risk_level STRING, message STRING,
        source_ip STRING, destination_ip STRING, status STRING""",
    "alert_updates": "update_id BIGINT, alert_id BIGINT, requested_at TIMESTAMP, status STRING",
    "attack_periods": """
        period_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, target_ip STRING, attack_type STRING""",
    "monitored_subnets": "setting_id BIGINT, subnet_list STRING",
    "model_nodes": """
        node_id BIGINT, tree_no INT, node_depth INT, feature_no INT, threshold DOUBLE,
        left_id BIGINT, right_id BIGINT, normal_count BIGINT, ddos_count BIGINT""",
}
