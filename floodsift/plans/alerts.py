"""Alert lifecycle jobs: status updates, backlog, history and backfills."""

from pyspark.sql import DataFrame, SparkSession

from floodsift.operators import alerts
from floodsift.operators.slices import with_surrogate_ids
from floodsift.sinks.alert_book import AlertStore
from floodsift.sinks.traffic_store import read_service_table
from floodsift.sources.storage import (
    materialize,
    resolve_output_folder,
    write_atomically,
)
from floodsift.sources.tables import table_path


def load_alerts_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the stored alerts and the requested status updates."""
    return read_service_table(spark, data_dir, "alerts"), read_service_table(
        spark, data_dir, "alert_updates"
    )


def apply_alert_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge status updates into the alert store, saving rejected updates separately."""
    store = AlertStore(spark, resolve_output_folder(spark, output, "alerts"))
    store.apply(*load_alerts_and_updates(spark, data_dir))
    return store.alerts.current().drop("updated_at")


def rejected_alert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the status updates that cannot be applied, each with its rejection reason."""
    return alerts.rejected_updates(*load_alerts_and_updates(spark, data_dir))


def active_alert_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each target's unresolved alerts after applying all status updates."""
    return alerts.summarize_active_backlog(
        alerts.current_alerts(*load_alerts_and_updates(spark, data_dir))
    )


def alert_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each alert's status history as a sequence of validity periods (SCD Type 2)."""
    return alerts.build_status_history(*load_alerts_and_updates(spark, data_dir))


def alert_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of acknowledged and resolved alerts, and the median time to each status."""
    return alerts.compute_response_times(*load_alerts_and_updates(spark, data_dir))


def repair_missing_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    within_seconds: float = 2,
) -> DataFrame:
    """Backfill alerts for attack records that have none, and write them together with the stored alerts."""
    records, stored_alerts = (
        read_service_table(spark, data_dir, table)
        for table in ("traffic_records", "alerts")
    )
    missing_alerts = materialize(
        alerts.find_missing_alerts(records, stored_alerts, within_seconds)
    )
    max_id = stored_alerts.selectExpr("coalesce(max(id), 0)").first()[0]
    all_alerts = stored_alerts.unionByName(
        with_surrogate_ids(missing_alerts, ["record_id"], max_id).drop("record_id")
    )
    write_atomically(
        spark,
        table_path(resolve_output_folder(spark, output, "alerts"), "alerts"),
        all_alerts.write.parquet,
    )
    return missing_alerts
