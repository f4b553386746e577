"""Dashboard jobs (counts, feeds, searches and exports) that read a data folder or a store written by the service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from floodsift.operators import dashboard
from floodsift.operators.alerts import current_alerts
from floodsift.operators.dashboard import (
    DEFAULT_FEED_LENGTH,
    NO_FILTER,
    SOURCE_CLASS,
    AlertSearch,
    TrafficSearch,
)
from floodsift.operators.requests import process_flow_requests
from floodsift.operators.slices import build_range_predicates
from floodsift.plans.alerts import load_alerts_and_updates
from floodsift.plans.monitoring import resolve_classifier
from floodsift.schemas import ALERT_COLUMNS
from floodsift.sinks.traffic_store import (
    TrafficStore,
    is_traffic_store,
    read_service_table,
)
from floodsift.sources.storage import (
    materialize,
    resolve_output_folder,
    write_atomically,
)
from floodsift.sources.tables import read_table

# Default searches: (term, prediction, risk, source class) for traffic;
# (term, status, risk) for alerts.
SAVED_TRAFFIC_SEARCHES = (
    ("10.0.0.2", "DDOS", "HIGH", "live"),
    ("Udp", "ALL", "ALL", "sample"),
    ("77", "NORMAL", "ALL", "ALL"),
)
SAVED_ALERT_SEARCHES = (
    ("10.0.0.2", "NEW", "HIGH"),
    ("DÉBIT", "ALL", "ALL"),
    ("7%", "ALL", "ALL"),
)


def _load_current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_alerts(*load_alerts_and_updates(spark, data_dir)).select(
        "id", *ALERT_COLUMNS
    )


def ingest_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    update_runs: int = 2,
    limit: int = DEFAULT_FEED_LENGTH,
    model: str | None = None,
) -> DataFrame:
    """Ingest requests and status updates into the store at ``output`` and return its summary and feeds.

    A new store is seeded with the records and alerts in ``data_dir``. The other dashboard jobs can then read the store.
    """
    store = TrafficStore(spark, resolve_output_folder(spark, output, "store"))
    if not store.records.batches():
        store.open_with(
            read_table(spark, data_dir, "traffic_records"),
            read_table(spark, data_dir, "alerts"),
        )
    requests, updates = (
        read_table(spark, data_dir, table)
        for table in ("api_requests", "alert_updates")
    )
    store.add_request_outcomes(
        materialize(
            process_flow_requests(requests, resolve_classifier(spark, data_dir, model))
        )
    )
    for batch_predicate in build_range_predicates(updates, "update_id", update_runs):
        store.add_updates(updates.filter(batch_predicate))
    return dashboard.build_panels(store.records.read(), store.current_alerts(), limit)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five summary counts over the stored records and alerts.

    Status updates are treated as pending in a data folder and as applied in a traffic store.
    """
    alerts = (
        _load_current_alerts(spark, data_dir)
        if is_traffic_store(spark, data_dir)
        else read_table(spark, data_dir, "alerts")
    )
    return dashboard.summary(
        read_service_table(spark, data_dir, "traffic_records"), alerts
    )


def recent_traffic(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_FEED_LENGTH
) -> DataFrame:
    """List the latest traffic records for the history feed."""
    return dashboard.get_latest_rows(
        read_service_table(spark, data_dir, "traffic_records"), limit
    )


def recent_alerts(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_FEED_LENGTH
) -> DataFrame:
    """List the latest alerts, with their current status, for the alert feed."""
    return dashboard.get_recent_alerts(*load_alerts_and_updates(spark, data_dir), limit)


def traffic_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records by prediction, risk level and source class for the charts."""
    return dashboard.compute_traffic_breakdowns(
        read_service_table(spark, data_dir, "traffic_records")
    )


def search_traffic(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[Sequence[str]] = SAVED_TRAFFIC_SEARCHES,
) -> DataFrame:
    """Search the full traffic history by text, prediction, risk level and source class."""
    records = read_service_table(spark, data_dir, "traffic_records")
    matches = dashboard.search(
        records, [TrafficSearch(*criteria) for criteria in searches]
    )
    return matches.selectExpr("*", f"{SOURCE_CLASS} AS source_class")


def search_alerts(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[Sequence[str]] = SAVED_ALERT_SEARCHES,
) -> DataFrame:
    """Search all alerts by text, current status and risk level."""
    return dashboard.search(
        _load_current_alerts(spark, data_dir),
        [AlertSearch(*criteria) for criteria in searches],
    )


def traffic_history_pages(
    spark: SparkSession,
    data_dir: str,
    term: str = "tcp",
    prediction: str = "NORMAL",
    risk: str = NO_FILTER,
    source_class: str = NO_FILTER,
    page_size: int = 10,
) -> DataFrame:
    """Filter the latest 50 records and paginate the matches."""
    records = read_service_table(spark, data_dir, "traffic_records")
    return dashboard.paginate_history(
        records, TrafficSearch(term, prediction, risk, source_class), page_size
    )


def threat_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attacks by weekday and hour of day."""
    return dashboard.threat_heatmap(
        read_service_table(spark, data_dir, "traffic_records")
    )


def _export_json_lines(df: DataFrame, output: str | None, name: str) -> DataFrame:
    spark = df.sparkSession
    json_lines = dashboard.to_json_lines(df)
    write_atomically(
        spark,
        f"{resolve_output_folder(spark, output, 'export')}/{name}",
        json_lines.select("json_text").write.text,
    )
    return json_lines


def export_traffic_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the traffic history as JSON lines in the service's record format."""
    return _export_json_lines(
        read_service_table(spark, data_dir, "traffic_records"), output, "traffic"
    )


def export_alerts_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the alerts, with their current status, as JSON lines in the service's alert format."""
    return _export_json_lines(_load_current_alerts(spark, data_dir), output, "alerts")
