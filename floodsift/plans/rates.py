"""Jobs that compute packet rates and flood indicators over time."""

from pyspark.sql import DataFrame, SparkSession

from floodsift.operators import rates
from floodsift.operators.rates import SlidingWindows
from floodsift.plans.flows import normalize_packets


def traffic_rates(
    spark: SparkSession, data_dir: str, seconds: float = 10, slide_seconds: float = 5
) -> DataFrame:
    """Compute packets per second, bytes per second and mean packet size over sliding windows."""
    return rates.compute_traffic_rates(
        normalize_packets(spark, data_dir), SlidingWindows(seconds, slide_seconds)
    )


def syn_ack_ratio(
    spark: SparkSession, data_dir: str, seconds: float = 10, slide_seconds: float = 5
) -> DataFrame:
    """Compute the SYN-to-ACK ratio per destination and sliding window. A high ratio indicates a SYN flood."""
    return rates.compute_syn_ack_ratio(
        normalize_packets(spark, data_dir), SlidingWindows(seconds, slide_seconds)
    )


def source_entropy(
    spark: SparkSession, data_dir: str, seconds: float = 10, slide_seconds: float = 5
) -> DataFrame:
    """Compute source IP entropy per sliding window: high for a botnet, low for a single-source flood."""
    metrics_df = rates.window_metrics(
        normalize_packets(spark, data_dir), SlidingWindows(seconds, slide_seconds)
    )
    return metrics_df.select(
        "window_start", "packet_count", "source_count", "entropy_bits"
    )


def rate_anomalies(
    spark: SparkSession,
    data_dir: str,
    baseline_minutes: int = 15,
    min_packets: int = 20,
    factor: float = 5,
) -> DataFrame:
    """Detect the minutes in which a destination's packet rate exceeds ``factor`` times its rolling baseline."""
    return rates.detect_rate_anomalies(
        normalize_packets(spark, data_dir), baseline_minutes, min_packets, factor
    )


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct source count per destination and minute. Scales to millions of spoofed addresses."""
    return rates.estimate_distinct_sources(normalize_packets(spark, data_dir))


def approx_heavy_sources(
    spark: SparkSession, data_dir: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find heavy-hitter sources by share of all packets, without an exact count for every address."""
    return rates.find_heavy_hitter_sources(
        normalize_packets(spark, data_dir), share, error
    )
