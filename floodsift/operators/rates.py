"""Packet statistics over time windows. All inputs are normalized packets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, window

from floodsift.functions.sql import literal, to_aliased_columns
from floodsift.functions.times import (
    MICROS_PER_MINUTE,
    seconds_to_micros,
    minute_start_us,
)
from floodsift.operators.sketches import find_frequent_values
from floodsift.operators.slices import over

WINDOW_METRICS = (
    "packets_per_s",
    "bytes_per_s",
    "mean_packet_size",
    "syn_ack_ratio",
    "entropy_bits",
)

# Maps each share column to a SQL predicate; the share is the fraction of a window's packets that match it.
WINDOW_TRAFFIC_SHARES = {
    "syn_share": "protocol = 'TCP' AND syn AND NOT ack",
    "push_share": "protocol = 'TCP' AND psh",
    "udp_share": "protocol = 'UDP'",
    "icmp_share": "protocol = 'ICMP'",
}

# 2^13 HyperLogLog registers give a relative standard error of 1.15%; small groups are counted almost exactly.
_DISTINCT_SKETCH_BITS = 13


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned sliding windows with an inclusive start and an exclusive end."""

    length_seconds: float = 10
    slide_seconds: float = 5

    def column(self) -> Column:
        length, slide = (
            f"{seconds_to_micros(seconds)} microseconds"
            for seconds in (self.length_seconds, self.slide_seconds)
        )
        return window("ts", length, slide)

    def rates(self) -> tuple[str, ...]:
        """Return SQL that derives rates and mean packet size from a window's ``packet_count`` and ``byte_count``."""
        return (
            f"packet_count / {literal(float(self.length_seconds))} AS packets_per_s",
            f"byte_count / {literal(float(self.length_seconds))} AS bytes_per_s",
            "byte_count / packet_count AS mean_packet_size",
        )


DEFAULT_WINDOWS = SlidingWindows()


def compute_traffic_rates(
    packets: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute packet and byte counts, per-second rates and mean packet size for each window."""
    return (
        packets.groupBy(windows.column())
        .agg(*to_aliased_columns(packet_count="count(*)", byte_count="sum(length)"))
        .selectExpr(
            "window.start AS window_start",
            "packet_count",
            "byte_count",
            *windows.rates(),
        )
    )


def compute_syn_ack_ratio(
    packets: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the SYN-to-ACK ratio per window and destination.

    A SYN flood raises the ratio because it opens connections without completing the handshake.
    """
    return (
        packets.filter("protocol = 'TCP'")
        .select(windows.column().start.alias("window_start"), "dst_ip", "syn", "ack")
        .groupBy("window_start", "dst_ip")
        .agg(
            *to_aliased_columns(
                tcp_packets="count(*)",
                syn_count="count_if(syn)",
                ack_count="count_if(ack)",
            )
        )
        .selectExpr("*", "try_divide(syn_count, ack_count) AS syn_ack_ratio")
    )


def window_metrics(
    packets: DataFrame,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    group_keys: Sequence[str] = (),
    **share_conditions: str,
) -> DataFrame:
    """Compute ``packet_count``, ``source_count`` and the ``WINDOW_METRICS`` per window and ``group_keys``.

    Each entry in ``share_conditions`` adds a column with the fraction of packets that match it.
    Supports batch input and watermarked streams, where rows with a null ``seq`` are heartbeats and
    do not contribute to the metrics.
    """
    per_source_df = packets.groupBy(windows.column(), *group_keys, "src_ip").agg(
        *to_aliased_columns(
            packets="count(seq)",
            bytes="sum(nvl2(seq, length, 0))",
            syns="count_if(protocol = 'TCP' AND syn)",
            acks="count_if(protocol = 'TCP' AND ack)",
            **{
                name: f"count_if({condition})"
                for name, condition in share_conditions.items()
            },
        )
    )
    per_window_df = (
        per_source_df.filter("packets > 0")
        .groupBy("window", *group_keys)
        .agg(
            *to_aliased_columns(
                packet_count="sum(packets)",
                source_count="count(*)",
                byte_count="sum(bytes)",
                syn_ack_ratio="try_divide(sum(syns), sum(acks))",
                concentration="sum(packets * log2(packets))",
                **{name: f"sum({name}) / sum(packets)" for name in share_conditions},
            )
        )
    )
    return per_window_df.selectExpr(
        "window.start AS window_start",
        *group_keys,
        "packet_count",
        "source_count",
        *windows.rates(),
        "syn_ack_ratio",
        "if(source_count = 1, 0D, log2(packet_count) - concentration / packet_count) AS entropy_bits",
        *share_conditions,
    )


def compute_target_window_metrics(
    packets: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the window metrics and ``WINDOW_TRAFFIC_SHARES`` per window and ``dst_ip``."""
    return window_metrics(packets, windows, ["dst_ip"], **WINDOW_TRAFFIC_SHARES)


def detect_rate_anomalies(
    packets: DataFrame,
    baseline_minutes: int = 15,
    min_packets: int = 20,
    threshold_factor: float = 5,
) -> DataFrame:
    """Find the minutes in which a destination's packet count exceeds ``threshold_factor`` times its trailing mean.

    The first ``baseline_minutes`` of the input have no complete baseline and are never flagged.
    """
    lookback_us = baseline_minutes * MICROS_PER_MINUTE
    baseline_window = over(
        ["dst_ip"], "minute", f"RANGE BETWEEN {lookback_us} PRECEDING AND 1 PRECEDING"
    )
    first_minute = packets.selectExpr(minute_start_us("min(ts)")).scalar()
    return (
        packets.groupBy("dst_ip", *to_aliased_columns(minute=minute_start_us("ts")))
        .agg(
            *to_aliased_columns(
                packet_count="count(*)", source_count="count(DISTINCT src_ip)"
            )
        )
        .selectExpr(
            "*", f"coalesce(sum(packet_count) {baseline_window}, 0) AS recent_packets"
        )
        .filter(
            f"packet_count >= {min_packets} AND packet_count * {baseline_minutes} > {threshold_factor} * recent_packets"
        )
        .filter(col("minute") - lookback_us >= first_minute)
        .selectExpr(
            "dst_ip",
            "timestamp_micros(minute) AS minute_start",
            "packet_count",
            f"recent_packets / {baseline_minutes} AS baseline",
            "source_count",
        )
    )


def estimate_distinct_sources(packets: DataFrame) -> DataFrame:
    """Count packets and estimate distinct sources per destination and minute, using at most 8 KB per group.

    Each HyperLogLog sketch is unioned with itself before estimation. This forces the register-only
    estimator, so the estimate is unaffected by packet order or duplicates.
    """
    return (
        packets.groupBy(
            "dst_ip",
            *to_aliased_columns(
                minute_start=f"timestamp_micros({minute_start_us('ts')})"
            ),
        )
        .agg(
            *to_aliased_columns(
                packet_count="count(*)",
                sources=f"hll_sketch_agg(xxhash64(src_ip), {_DISTINCT_SKETCH_BITS})",
            )
        )
        .selectExpr(
            "* EXCEPT (sources)",
            "hll_sketch_estimate(hll_union(sources, sources)) AS source_estimate",
        )
    )


def find_heavy_hitter_sources(
    packets: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find the sources that send at least ``min_share`` of all packets, in one scan with bounded memory."""
    return find_frequent_values(packets, "src_ip", min_share, max_error).toDF(
        "src_ip", "packet_estimate", "total_packets"
    )
