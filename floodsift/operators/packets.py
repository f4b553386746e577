"""Build normalized packet records from structured input or captured frames."""

from pyspark.sql import DataFrame

from floodsift.functions.sql import literal
from floodsift.schemas import TCP_FLAGS

# Default values for missing packet fields.
PACKET_DEFAULTS = {
    "src_ip": "0.0.0.0",
    "dst_ip": "0.0.0.0",
    "src_port": 0,
    "dst_port": 0,
    "protocol": "TCP",
    "length": 64,
    "header_length": 40,
}

_MIN_HEADER_WORDS = 5
_UDP_AND_ICMP_HEADER_BYTES = 8


def normalize_packets(packets: DataFrame) -> DataFrame:
    """Fill nulls with defaults and flatten the TCP flags into columns. Only ``tcp_window`` can remain null."""
    return packets.selectExpr(
        "seq",
        "ts",
        *(
            f"coalesce({name}, {literal(default)}) AS {name}"
            for name, default in PACKET_DEFAULTS.items()
        ),
        *(f"coalesce(tcp_flags.{flag}, false) AS {flag}" for flag in TCP_FLAGS),
        "tcp_window",
    )


def decode_frames(frames: DataFrame, with_heartbeats: bool = False) -> DataFrame:
    """Decode each IPv4 frame into a packet record. Protocol precedence is TCP, then UDP, then ICMP."""
    return frames.filter(
        f"ip IS NOT NULL OR ({with_heartbeats} AND frame_no IS NULL)"
    ).selectExpr(
        "frame_no",
        "ts",
        f"coalesce(ip.src, {literal(PACKET_DEFAULTS['src_ip'])}) AS src_ip",
        f"coalesce(ip.dst, {literal(PACKET_DEFAULTS['dst_ip'])}) AS dst_ip",
        "coalesce(nvl2(tcp, tcp.sport, udp.sport), 0) AS src_port",
        "coalesce(nvl2(tcp, tcp.dport, udp.dport), 0) AS dst_port",
        """CASE WHEN tcp IS NOT NULL THEN 'TCP' WHEN udp IS NOT NULL THEN 'UDP'
                WHEN icmp_type IS NOT NULL THEN 'ICMP' ELSE 'OTHER' END AS protocol""",
        "wire_length AS length",
        f"""4 * coalesce(ip.ihl, {_MIN_HEADER_WORDS}) + CASE protocol
                WHEN 'TCP' THEN 4 * coalesce(tcp.dataofs, {_MIN_HEADER_WORDS})
                WHEN 'OTHER' THEN 0 ELSE {_UDP_AND_ICMP_HEADER_BYTES} END AS header_length""",
        *(
            f"coalesce(contains(tcp.flags, '{flag[0].upper()}'), false) AS {flag}"
            for flag in TCP_FLAGS
        ),
        "tcp.window_size AS tcp_window",
    )


def frames_to_packets(frames: DataFrame, with_heartbeats: bool = False) -> DataFrame:
    """Decode frames into the normalized packet schema, using the frame number as the arrival order."""
    return decode_frames(frames, with_heartbeats).withColumnRenamed("frame_no", "seq")


def count_frames(frames: DataFrame) -> DataFrame:
    """Return one row with the total frame count and the number of frames skipped during decoding."""
    return frames.selectExpr(
        "count(*) AS packets_captured", "count_if(ip IS NULL) AS packets_skipped"
    )
