"""Streaming jobs for the service: request ingestion, alert status updates and dashboard counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floodsift.functions.sql import to_aliased_columns, is_in
from floodsift.operators.alerts import ACTIVE_STATUSES, get_latest_updates
from floodsift.operators.dashboard import (
    SUMMARY_COLUMNS,
    TRAFFIC_COUNTS,
    sum_partial_counts,
)
from floodsift.operators.requests import process_flow_requests
from floodsift.operators.scoring import Classifier
from floodsift.sinks.alert_book import AlertStore
from floodsift.sinks.batch_table import BatchTable, KeyedTable
from floodsift.sinks.traffic_store import TrafficStore
from floodsift.sources.storage import materialize
from floodsift.streaming.runtime import format_batch_name, for_each_batch

DASHBOARD_REFRESH_SECONDS = 10


def start_request_ingest(
    requests: DataFrame, model: Classifier, output: str, interval_seconds: float = 0
) -> list[StreamingQuery]:
    """Ingest posted and sample flows into the ``records``, ``alerts`` and ``quarantine`` tables.

    The store deduplicates on request ID, so a redelivered request counts once, however late it arrives.
    """
    store = TrafficStore(requests.sparkSession, output)

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.add_request_outcomes(materialize(process_flow_requests(batch_df, model)))

    return [
        for_each_batch(
            requests, f"{output}/checkpoints/requests", ingest_batch, interval_seconds
        )
    ]


def start_alert_status(
    alerts: DataFrame, updates: DataFrame, output: str, interval_seconds: float = 0
) -> list[StreamingQuery]:
    """Merge a stream of status updates, which may be late or duplicated, into a copy of the stored alerts."""
    store = AlertStore(alerts.sparkSession, output)
    store.open_with(alerts)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge(format_batch_name(batch_id), batch_df)

    return [
        for_each_batch(
            updates, f"{output}/checkpoints/alert_status", merge_batch, interval_seconds
        )
    ]


class IncrementalSummary:
    """Dashboard counts, updated incrementally by each micro-batch instead of being recomputed.

    Only the alerts referenced in a batch are looked up. An update that arrives before its alert is
    buffered in that alert's state row.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.published = BatchTable(
            spark,
            f"{output}/summary",
            ", ".join(f"{n} BIGINT" for n in SUMMARY_COLUMNS),
        )
        self.alert_states = KeyedTable(spark, f"{output}/alert_states", ["id"])

    def latest(self) -> DataFrame:
        """Return the latest published counts, or zeros if none have been published."""
        return sum_partial_counts(self.published.read(*self.published.batches()[-1:]))

    def _changed_alerts(self, events: DataFrame) -> DataFrame:
        new_alerts = events.filter("kind = 'alert'").selectExpr(
            "id", "status AS stored_status", "false AS is_active"
        )
        alert_rows = new_alerts.unionByName(
            get_latest_updates(events.filter("kind = 'update'")),
            allowMissingColumns=True,
        )
        if self.alert_states.labels():
            alert_rows = alert_rows.unionByName(
                self.alert_states.current(among=alert_rows.select("id"))
            )
        status = "coalesce(winner.status, stored_status)"
        return (
            alert_rows.groupBy("id")
            .agg(
                *to_aliased_columns(
                    stored_status="max(stored_status)",
                    winner="max(winner)",
                    was_active="max(is_active) IS TRUE",
                )
            )
            .selectExpr(
                "*",
                f"stored_status IS NOT NULL AND {is_in(status, ACTIVE_STATUSES)} AS is_active",
            )
        )

    def handle(self, events: DataFrame, batch_id: int) -> None:
        """Publish the counts before upserting alert states, so that a retried batch still sees the previous states."""
        batch_name = format_batch_name(batch_id)
        if batch_name in self.alert_states.labels():
            return
        changed_alerts = materialize(self._changed_alerts(events))
        traffic_delta = events.filter("kind = 'record'").select(
            *to_aliased_columns(**TRAFFIC_COUNTS)
        )
        alert_delta = changed_alerts.select(
            *to_aliased_columns(
                active_alerts="count_if(is_active) - count_if(was_active)"
            )
        )
        self.published.append(
            batch_name, sum_partial_counts(self.latest(), traffic_delta, alert_delta)
        )
        self.alert_states.upsert(batch_name, changed_alerts.drop("was_active"))


def start_dashboard_summary(
    records: DataFrame,
    alerts: DataFrame,
    updates: DataFrame,
    output: str,
    interval_seconds: float = DASHBOARD_REFRESH_SECONDS,
) -> list[StreamingQuery]:
    """Publish the five dashboard counts to the ``summary`` table on every trigger that has new data."""
    events = (
        records.selectExpr("'record' AS kind", "prediction", "risk_level")
        .unionByName(
            alerts.selectExpr("'alert' AS kind", "id", "status"),
            allowMissingColumns=True,
        )
        .unionByName(
            updates.selectExpr("'update' AS kind", "*"), allowMissingColumns=True
        )
    )
    summary = IncrementalSummary(records.sparkSession, output)
    return [
        for_each_batch(
            events, f"{output}/checkpoints/summary", summary.handle, interval_seconds
        )
    ]
