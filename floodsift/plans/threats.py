"""Threat analysis jobs: top attack sources, incidents, campaigns and risk tiers."""

from pyspark.sql import DataFrame, SparkSession

from floodsift.operators import threats
from floodsift.sinks.traffic_store import read_service_table


def top_attack_sources(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top attack sources by volume for each attacked destination."""
    return threats.find_top_attack_sources(
        read_service_table(spark, data_dir, "traffic_records"), top
    )


def attack_incidents(
    spark: SparkSession, data_dir: str, pause_seconds: float = 600
) -> DataFrame:
    """Group bursts of per-flow alerts into one incident per target and attack."""
    return threats.group_alerts_into_incidents(
        read_service_table(spark, data_dir, "alerts"), pause_seconds
    )


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attackers and targets connected by shared addresses into campaigns, to identify botnets."""
    return threats.find_attack_campaigns(
        read_service_table(spark, data_dir, "traffic_records")
    )


def risk_tiers(
    spark: SparkSession,
    data_dir: str,
    look_back_seconds: float = 60,
    loaded_packets: int = 60_000,
    confirmed_confidence: float = threats.CONFIRMED_CONFIDENCE,
) -> DataFrame:
    """Assign each record a risk tier (Low, Medium, High or Critical) from its prediction and the load on its target."""
    records_df = read_service_table(spark, data_dir, "traffic_records")
    return threats.assign_risk_tiers(
        records_df, look_back_seconds, loaded_packets, confirmed_confidence
    )
