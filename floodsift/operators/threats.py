"""Threat analysis of flagged flows: top attack sources, incidents, campaigns and risk tiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from floodsift.functions.sql import literal, to_aliased_columns, is_in
from floodsift.functions.times import (
    floor_to_multiple,
    seconds_to_micros,
    minute_start_us,
)
from floodsift.operators.alerts import IS_ATTACK
from floodsift.operators.components import connected_components
from floodsift.operators.flows import with_session_numbers
from floodsift.operators.joins import Lookup
from floodsift.operators.slices import over, slice_by_number, with_running_totals
from floodsift.sources.storage import materialize

CONFIRMED_CONFIDENCE = 0.9
ALERT_TIERS = ("High", "Critical")


def find_top_attack_sources(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N attack sources per destination by packet count. Each task shuffles only its local top N."""
    source_totals = (
        records.filter(IS_ATTACK)
        .groupBy("destination_ip", "source_ip")
        .agg(
            *to_aliased_columns(
                flow_count="count(*)",
                packet_total="coalesce(sum(packet_count), 0)",
                last_seen="max(created_at)",
            )
        )
    )
    destination_totals = (
        records.filter(IS_ATTACK)
        .groupBy("destination_ip")
        .agg(*to_aliased_columns(all_packets="sum(packet_count)"))
    )
    rank_window = over(
        ["destination_ip"], "packet_total DESC, flow_count DESC, source_ip"
    )
    return (
        source_totals.selectExpr("*", f"row_number() {rank_window} AS source_rank")
        .filter(f"source_rank <= {top_n}")
        .join(destination_totals, "destination_ip")
        .selectExpr(
            "destination_ip",
            "source_ip",
            "source_rank",
            "flow_count",
            "packet_total",
            "coalesce(try_divide(packet_total, all_packets), 0) AS packet_share",
            "last_seen",
        )
    )


def group_alerts_into_incidents(
    alerts: DataFrame, max_gap_seconds: float = 600
) -> DataFrame:
    """Sessionize each target's alerts into incidents; a gap over ``max_gap_seconds`` starts a new one.

    Alerts are pre-aggregated by minute and gap-sized time bucket, so the window over a target's history
    processes only one or two rows per minute regardless of alert volume.
    """
    max_gap_us = seconds_to_micros(max_gap_seconds)
    incident_key = ["destination_ip", "session"]
    bucketed_alerts = alerts.filter("destination_ip IS NOT NULL").selectExpr(
        "destination_ip",
        "source_ip",
        "unix_micros(created_at) AS at_us",
        f"{minute_start_us('created_at')} AS minute",
        f"{floor_to_multiple('at_us', max_gap_us + 1)} AS stretch",
    )
    bucket_stats = bucketed_alerts.groupBy("destination_ip", "minute", "stretch").agg(
        *to_aliased_columns(
            alerts="count(*)", start_us="min(at_us)", end_us="max(at_us)"
        )
    )
    sessionized = materialize(
        with_session_numbers(bucket_stats, ["destination_ip"], max_gap_us)
    )
    incidents = (
        sessionized.selectExpr(
            "*", f"sum(alerts) {over([*incident_key, 'minute'])} AS minute_alerts"
        )
        .groupBy(*incident_key)
        .agg(
            *to_aliased_columns(
                started_at="timestamp_micros(min(start_us))",
                ended_at="timestamp_micros(max(end_us))",
                alert_count="sum(alerts)",
                peak_alerts_per_minute="max(minute_alerts)",
            )
        )
    )
    bucket_sources = (
        bucketed_alerts.filter("source_ip IS NOT NULL")
        .select("destination_ip", "stretch", "source_ip")
        .distinct()
    )
    source_counts = (
        Lookup(sessionized.select(*incident_key, "stretch").distinct())
        .join(bucket_sources, ["destination_ip", "stretch"], spread_by="source_ip")
        .groupBy(*incident_key)
        .agg(*to_aliased_columns(sources="count(DISTINCT source_ip)"))
    )
    return incidents.join(source_counts, incident_key, "left").selectExpr(
        "destination_ip",
        "started_at",
        "ended_at",
        "alert_count",
        "coalesce(sources, 0) AS source_count",
        "peak_alerts_per_minute",
    )


def find_attack_campaigns(records: DataFrame) -> DataFrame:
    """Assign each address in an attack record to a campaign: its connected component in the attack graph."""
    edges = materialize(
        records.filter(IS_ATTACK)
        .selectExpr("source_ip AS tail", "destination_ip AS head")
        .distinct()
    )
    roles = (
        edges.selectExpr("stack(2, tail, true, head, false) AS (member, sends)")
        .groupBy("member")
        .agg(
            *to_aliased_columns(
                is_source="bool_or(sends)", is_target="bool_or(NOT sends)"
            )
        )
    )
    members = connected_components(edges)
    campaigns = (
        members.join(roles, "member")
        .groupBy("component")
        .agg(
            *to_aliased_columns(
                campaign="min(member)",
                campaign_sources="count_if(is_source)",
                campaign_targets="count_if(is_target)",
            )
        )
    )
    return (
        Lookup(campaigns)
        .join(members, ["component"], spread_by="member")
        .selectExpr(
            "member AS address", "campaign", "campaign_sources", "campaign_targets"
        )
    )


def compute_load_deltas(
    records: DataFrame, lookback_us: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Emit signed packet deltas as each record enters and leaves its target's lookback window, in even time slices.

    Only the entry row (``arrives``) has the ``carried`` columns set. Records with a null target or timestamp are dropped.
    """
    time_expr = "unix_micros(created_at)"
    packets_expr = "bigint(coalesce(packet_count, 0))"
    deltas_expr = f"stack(2, {time_expr}, {packets_expr}, true, {time_expr} + {lookback_us}, -{packets_expr}, false) AS (at_us, packets, arrives)"
    deltas = (
        records.filter("destination_ip IS NOT NULL AND created_at IS NOT NULL")
        .selectExpr("destination_ip", deltas_expr, *carried)
        .withColumns({name: when(col("arrives"), col(name)) for name in carried})
    )
    return slice_by_number(deltas, "at_us")


def risk_tier(is_attack: str, is_high_load: str, confirmed_confidence: float) -> str:
    """Build the SQL expression for a row's risk tier. Requires a ``confidence`` column."""
    is_confirmed = f"{is_attack} AND confidence >= {literal(confirmed_confidence)} AND NOT isnan(confidence)"
    return f"""CASE WHEN {is_confirmed} THEN if({is_high_load}, 'Critical', 'High')
                    WHEN {is_attack} OR {is_high_load} THEN 'Medium'
                    ELSE 'Low' END"""


def assign_risk_tiers(
    records: DataFrame,
    lookback_seconds: float = 60,
    packet_threshold: int = 60_000,
    confirmed_confidence: float = CONFIRMED_CONFIDENCE,
) -> DataFrame:
    """Assign each record a risk tier from its classification, its confidence and its target's rolling packet count."""
    classified = records.selectExpr(
        "* EXCEPT (confidence)",
        f"{IS_ATTACK} AS is_attack",
        f"if({IS_ATTACK}, confidence, NULL) AS confidence",
    )
    deltas = compute_load_deltas(
        classified,
        seconds_to_micros(lookback_seconds),
        carried=["id", "is_attack", "confidence"],
    )
    loads = with_running_totals(
        deltas, ["destination_ip"], "at_us", with_ties=True, target_packets="packets"
    )
    return loads.filter("arrives").selectExpr(
        "id",
        "target_packets",
        f"{risk_tier('is_attack', f'target_packets >= {packet_threshold}', confirmed_confidence)} AS risk_tier",
        f"{is_in('risk_tier', ALERT_TIERS)} AS needs_alert",
    )
