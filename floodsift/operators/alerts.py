"""Create alerts and track their status updates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from floodsift.functions.sql import literal, to_aliased_columns, is_in
from floodsift.functions.text import trim_whitespace
from floodsift.functions.times import floor_to_multiple, seconds_to_micros, to_utc_ntz
from floodsift.operators.joins import Lookup
from floodsift.operators.order_statistics import medians
from floodsift.operators.slices import PRECEDING_ROWS_FRAME, over, slice_by_order
from floodsift.schemas import ALERT_COLUMNS
from floodsift.sources.storage import materialize
from floodsift.sources.tables import create_local_dataframe

# Alert statuses, and the constant column values for alerts raised by the classifier.
STATUSES = ("NEW", "ACKNOWLEDGED", "RESOLVED")
ACTIVE_STATUSES = ("NEW", "ACKNOWLEDGED")
NEW_ALERT_DEFAULTS = {
    "alert_type": "DDoS",
    "risk_level": "HIGH",
    "message": "DDoS traffic detected by ML classifier.",
    "status": "NEW",
}

IS_ATTACK = "(upper(prediction) = 'DDOS')"
NEEDS_ALERT = f"({IS_ATTACK} OR upper(risk_level) = 'HIGH')"

_NORMALIZED_STATUS = (
    f"if({is_in('status', STATUSES)}, status, upper({trim_whitespace('status')}))"
)


def create_alerts(records: DataFrame) -> DataFrame:
    """Create one alert per traffic record classified as an attack or as high risk."""
    columns = (
        (
            f"{literal(NEW_ALERT_DEFAULTS[name])} AS {name}"
            if name in NEW_ALERT_DEFAULTS
            else name
        )
        for name in ALERT_COLUMNS
    )
    return records.filter(NEEDS_ALERT).selectExpr("id AS record_id", *columns)


def find_missing_alerts(
    records: DataFrame, alerts: DataFrame, within_seconds: float = 2
) -> DataFrame:
    """Return the alerts to raise for records not followed within ``within_seconds`` by an alert for the same IPs.

    Timestamps are bucketed by the tolerance. Only the last alert in a record's bucket and the first in the
    next need to be checked, so each record joins to one aggregated row rather than to individual alerts.
    """
    tolerance_us = seconds_to_micros(within_seconds)
    bucket_expr = floor_to_multiple("unix_micros(created_at)", tolerance_us + 1)
    join_keys = ["source_ip", "destination_ip", "tick"]
    alerts_by_bucket = (
        alerts.selectExpr(
            "*",
            f"stack(2, true, {bucket_expr}, false, {bucket_expr} - {tolerance_us + 1}) AS (is_own, tick)",
        )
        .groupBy(*join_keys)
        .agg(
            *to_aliased_columns(
                last_here="max(if(is_own, created_at, NULL))",
                first_next="min(if(is_own, NULL, created_at))",
            )
        )
    )
    expected_alerts = create_alerts(records)
    match_condition = f"last_here >= created_at OR unix_micros(first_next) - unix_micros(created_at) <= {tolerance_us}"
    return (
        Lookup(alerts_by_bucket)
        .join(
            expected_alerts.selectExpr("*", f"{bucket_expr} AS tick"),
            join_keys,
            spread_by="record_id",
            how="left",
        )
        .filter(f"({match_condition}) IS NOT TRUE")
        .select(*expected_alerts.columns)
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Trim and uppercase each status, and return the updates whose status is valid."""
    normalized = updates.selectExpr(
        "update_id", "alert_id", "requested_at", f"{_NORMALIZED_STATUS} AS status"
    )
    return normalized.filter(is_in("status", STATUSES))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per alert ``id`` as ``winner``, breaking ties by highest ``update_id``."""
    return (
        filter_valid_updates(updates)
        .groupBy(*to_aliased_columns(id="alert_id"))
        .agg(*to_aliased_columns(winner="max(struct(requested_at, update_id, status))"))
    )


def current_alerts(alerts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each alert with its current status, ``last_update_id`` and ``updated_at``."""
    return alerts.join(get_latest_updates(updates), "id", "left").selectExpr(
        "* EXCEPT (status, winner)",
        "coalesce(winner.status, status) AS status",
        "winner.update_id AS last_update_id",
        "winner.requested_at AS updated_at",
    )


def rejected_updates(alerts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct updates that cannot be applied, each with its first rejection reason."""
    unknown_alert_ids = (
        updates.select("alert_id")
        .distinct()
        .join(
            alerts.selectExpr("id AS alert_id", "true AS is_known"), "alert_id", "left"
        )
        .filter("is_known IS NULL")
        .selectExpr("alert_id", "true AS is_unknown")
    )
    return (
        Lookup(unknown_alert_ids)
        .join(updates, ["alert_id"], spread_by="update_id", how="left")
        .selectExpr(
            "update_id",
            "alert_id",
            "status",
            f"""CASE WHEN status IS NULL THEN 'missing_status'
                     WHEN NOT {is_in(_NORMALIZED_STATUS, STATUSES)} THEN 'invalid_status'
                     WHEN is_unknown THEN 'unknown_alert' END AS reason""",
        )
        .filter("reason IS NOT NULL")
        .distinct()
    )


def summarize_active_backlog(alerts: DataFrame) -> DataFrame:
    """Summarize currently unresolved alerts per destination IP: counts by status and creation time range."""
    return (
        alerts.filter(is_in("status", ACTIVE_STATUSES))
        .groupBy("destination_ip")
        .agg(
            *to_aliased_columns(
                new_count="count_if(status = 'NEW')",
                acknowledged_count="count_if(status = 'ACKNOWLEDGED')",
                oldest_created_at="min(created_at)",
                newest_created_at="max(created_at)",
            )
        )
    )


_EVENT_ORDER = ("is_update", "valid_from", "update_id")


def _get_slice_boundary_periods(changes: DataFrame) -> DataFrame:
    """Return each slice's continuation flag, prior period count and next period start, for existing alerts only."""
    slices = changes.groupBy("alert_id", "slice").agg(
        *to_aliased_columns(
            changes="count(*)",
            has_alert="bool_or(NOT is_update)",
            first_status="max(if(place = 1, status, NULL))",
            last_status="max_by(status, place)",
            first_from="max(if(place = 1, valid_from, NULL))",
            second_from="max(if(place = 2, valid_from, NULL))",
        )
    )
    preceding_window, following_window = (
        over(["alert_id"], order, PRECEDING_ROWS_FRAME)
        for order in ("slice", "slice DESC")
    )
    return (
        slices.selectExpr(
            "*", f"first_status <=> last(last_status) {preceding_window} AS continues"
        )
        .selectExpr(
            "alert_id",
            "slice",
            "continues",
            f"has_alert OR bool_or(has_alert) {preceding_window} AS is_stored",
            f"coalesce(sum(changes - int(continues)) {preceding_window}, 0) AS periods_before",
            f"last(if(continues, second_from, first_from), true) {following_window} AS next_slice_from",
        )
        .filter("is_stored")
    )


def build_status_history(alerts: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each alert's status history as numbered periods (SCD Type 2), skipping updates that repeat the status."""
    creation_events = alerts.selectExpr(
        "id AS alert_id",
        "status",
        "bigint(NULL) AS update_id",
        "created_at AS valid_from",
    )
    update_events = filter_valid_updates(updates).withColumnRenamed(
        "requested_at", "valid_from"
    )
    events = creation_events.unionByName(update_events.distinct()).selectExpr(
        "*", "update_id IS NOT NULL AS is_update"
    )
    event_window = over(["alert_id", "slice"], ", ".join(_EVENT_ORDER))
    changes = (
        slice_by_order(events, "alert_id", *_EVENT_ORDER)
        .selectExpr("*", f"lag(status) {event_window} AS previous_status")
        .filter("NOT status <=> previous_status")
        .selectExpr(
            "*",
            f"row_number() {event_window} AS place",
            f"lead(valid_from) {event_window} AS next_from",
        )
    )
    return (
        changes.join(_get_slice_boundary_periods(changes), ["alert_id", "slice"])
        .filter("place > 1 OR NOT continues")
        .selectExpr(
            "alert_id",
            "int(periods_before + place - 1 - int(continues)) AS period_no",
            "status",
            "update_id",
            "valid_from",
            "coalesce(next_from, next_slice_from) AS valid_to",
        )
    )


def compute_response_times(alerts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return total, acknowledged and resolved alert counts and exact median response times per UTC creation date."""
    responses = (
        filter_valid_updates(updates)
        .groupBy(*to_aliased_columns(id="alert_id"))
        .agg(
            *to_aliased_columns(
                acknowledged_at="min(if(status = 'ACKNOWLEDGED', requested_at, NULL))",
                resolved_at="min(if(status = 'RESOLVED', requested_at, NULL))",
            )
        )
    )
    durations = (
        alerts.join(responses, "id", "left")
        .selectExpr(
            "created_at",
            "posexplode(array(created_at, acknowledged_at, resolved_at)) AS (step, reached_at)",
        )
        .filter("reached_at IS NOT NULL")
        .selectExpr(
            f"3 * unix_date(date({to_utc_ntz('created_at')})) + step AS grp",
            "greatest(unix_micros(reached_at) - unix_micros(created_at), 0) / 1e6 AS value",
        )
    )
    stats_by_group = medians(materialize(durations))
    daily_rows = []
    for day in sorted({group // 3 for group in stats_by_group}):
        creation_stats, *response_stats = (
            stats_by_group.get(3 * day + step) for step in range(3)
        )
        counts = [stats.count if stats else 0 for stats in response_stats]
        median_seconds = [stats.median if stats else None for stats in response_stats]
        daily_rows.append(
            (
                date(1970, 1, 1) + timedelta(day),
                creation_stats.count,
                *counts,
                *median_seconds,
            )
        )
    return create_local_dataframe(
        alerts.sparkSession,
        daily_rows,
        """alert_date DATE, alert_count BIGINT, acknowledged_count BIGINT, resolved_count BIGINT,
           median_ack_seconds DOUBLE, median_resolve_seconds DOUBLE""",
    )
