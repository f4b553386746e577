"""Bidirectional flow keys and the rule for identifying a flow's source.

A conversation is identified by a protocol and two endpoints, ``a`` and ``b``, in sort order. Its source is
the sender of the first packet to arrive, unless that packet is a TCP SYN-ACK, which means the receiver
initiated the connection. In a self-loop (identical endpoints), only an initial SYN-ACK counts as backward.
"""

from pyspark.sql import DataFrame

from floodsift.schemas import TCP_FLAGS

CONVERSATION_KEY = ("a_ip", "a_port", "b_ip", "b_port", "protocol")

# Lead with a hash: sorts use a cheap prefix comparison on the first column, and IP addresses often share a prefix.
HASHED_CONVERSATION_KEY = ("conversation_hash", *CONVERSATION_KEY)

IS_SELF_LOOP = "(a_port = b_port AND a_ip = b_ip)"

# Requires a boolean ``source_is_a`` column.
ORIENTED_KEY = (
    "if(source_is_a, a_ip, b_ip) AS source_ip",
    "if(source_is_a, b_ip, a_ip) AS destination_ip",
    "if(source_is_a, a_port, b_port) AS source_port",
    "if(source_is_a, b_port, a_port) AS destination_port",
    "protocol",
)

FLOW_ID = "concat(source_ip, ':', source_port, '-', destination_ip, ':', destination_port, '-', protocol)"

FLAG_COUNTS = {
    f"{flag}_count": f"sum(getbit(flag_bits, {bit}))"
    for bit, flag in enumerate(TCP_FLAGS)
}


def key_by_conversation(packets: DataFrame) -> DataFrame:
    """Key normalized packets by conversation, packing TCP flags into a bitmask to reduce shuffle size."""
    with_direction = packets.selectExpr(
        "*", "src_ip < dst_ip OR (src_ip = dst_ip AND src_port < dst_port) AS from_a"
    )
    keyed = with_direction.selectExpr(
        "if(from_a, src_ip, dst_ip) AS a_ip",
        "if(from_a, src_port, dst_port) AS a_port",
        "if(from_a, dst_ip, src_ip) AS b_ip",
        "if(from_a, dst_port, src_port) AS b_port",
        "protocol",
        "from_a",
        "protocol = 'TCP' AND syn AND ack AS is_reply",
        "seq",
        "ts",
        "unix_micros(ts) AS ts_us",
        "length",
        "header_length",
        "tcp_window",
        " + ".join(f"if({flag}, {1 << bit}, 0)" for bit, flag in enumerate(TCP_FLAGS))
        + " AS flag_bits",
    )
    return keyed.selectExpr(
        f"xxhash64({', '.join(CONVERSATION_KEY)}) AS conversation_hash", "*"
    )


def inter_arrival_time_expr(current_us: str, previous_us: str) -> str:
    """Return SQL for the inter-arrival time: 0 for out-of-order timestamps, null if there is no previous packet."""
    return f"if({current_us} < {previous_us}, 0L, {current_us} - {previous_us})"
