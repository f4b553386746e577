"""Persistent storage for the service's traffic records, alerts, status updates and rejected input."""

from pyspark.sql import DataFrame, SparkSession

from floodsift.functions.sql import to_aliased_columns
from floodsift.operators.alerts import current_alerts, create_alerts, rejected_updates
from floodsift.operators.slices import with_surrogate_ids
from floodsift.schemas import ALERT_COLUMNS, RECORD_COLUMNS, TABLE_SCHEMAS
from floodsift.session import run_concurrently
from floodsift.sinks.alert_book import REJECTION_SCHEMA
from floodsift.sinks.batch_table import BatchTable, UniqueTable
from floodsift.sources.storage import exists
from floodsift.sources.tables import read_table, table_path

# Deduplication key that identifies a record's source: a request ID or a flow's first packet.
ORIGIN_COLUMNS = ("origin_no", "origin", "created_at")

_RECORD_SCHEMA = (
    TABLE_SCHEMAS["traffic_records"].replace("packet_count INT", "packet_count BIGINT")
    + ", origin_no BIGINT, origin STRING"
)
_QUARANTINE_SCHEMA = "request_id BIGINT, reason STRING, body STRING"

# The system that supplied the historical data may keep assigning IDs, so new IDs start well above its range.
_ID_GAP = 1 << 40


class TrafficStore:
    """The tables ``records``, ``alerts``, ``alert_updates``, ``quarantine`` and ``rejected_updates`` in one folder.

    Writes are idempotent. Each alert batch is derived from a committed record batch, so alerts
    missed because of an interruption are backfilled by the next call. An alert has the same ID
    as its record.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.records = UniqueTable(
            spark,
            f"{folder}/records",
            ORIGIN_COLUMNS,
            _RECORD_SCHEMA,
            dated_by="created_at",
        )
        self.alerts = BatchTable(spark, f"{folder}/alerts", TABLE_SCHEMAS["alerts"])
        self.quarantine = UniqueTable(
            spark, f"{folder}/quarantine", ["request_id"], _QUARANTINE_SCHEMA
        )
        self.updates = UniqueTable(
            spark,
            f"{folder}/alert_updates",
            ["update_id"],
            TABLE_SCHEMAS["alert_updates"],
        )
        self.rejected_updates = UniqueTable(
            spark, f"{folder}/rejected_updates", ["update_id"], REJECTION_SCHEMA
        )

    def open_with(self, records_df: DataFrame, alerts_df: DataFrame) -> None:
        """Seed the store with historical records and alerts, preserving their IDs, unless it already has records."""
        if self.records.batches():
            return
        max_id = (
            records_df.select("id")
            .union(alerts_df.select("id"))
            .selectExpr("greatest(max(id), 0)")
            .first()[0]
        )
        batch_name = f"{0:010d}_{max_id + _ID_GAP}_0_-1"
        # Write alerts first, or a failure between the two writes would trigger new alerts for historical records.
        self.alerts.append(batch_name, alerts_df)
        history_df = records_df.selectExpr(
            "*", "bigint(NULL) AS origin_no", "'history' AS origin"
        )
        self.records.append(
            batch_name,
            history_df.withColumn(
                "packet_count", history_df["packet_count"].cast("bigint")
            ),
        )

    def _next_batch(self) -> tuple[int, int]:
        """Return the next batch number and its ID offset (the highest ID so far). Both are part of the batch name."""
        batches = self.records.batches()
        if not batches:
            return 0, 0
        batch_no, id_offset = map(int, batches[-1].split("_")[:2])
        return (
            batch_no + 1,
            self.records.read(batches[-1])
            .selectExpr(f"greatest(max(id), {id_offset})")
            .first()[0],
        )

    def add_records(self, records_df: DataFrame) -> None:
        """Store new records with surrogate IDs and create their alerts."""
        batch_no, id_offset = self._next_batch()
        column_exprs = (
            f"bigint({name}) AS {name}" if name == "packet_count" else name
            for name in RECORD_COLUMNS
        )
        self.records.add(
            records_df.selectExpr(*column_exprs, "origin_no", "origin"),
            name=f"{batch_no:010d}_{id_offset}",
            complete=lambda new_records_df: with_surrogate_ids(
                new_records_df, ORIGIN_COLUMNS, id_offset
            ),
        )
        for batch_name in sorted(
            set(self.records.batches()) - set(self.alerts.batches())
        ):
            alerts_df = create_alerts(self.records.read(batch_name))
            self.alerts.append(
                batch_name, alerts_df.selectExpr("record_id AS id", *ALERT_COLUMNS)
            )

    def add_rejections(self, outcomes: DataFrame) -> None:
        """Quarantine requests that have a rejection ``reason``, along with their bodies."""
        self.quarantine.add(
            outcomes.filter("reason IS NOT NULL").select("request_id", "reason", "body")
        )

    def add_request_outcomes(self, outcomes: DataFrame) -> None:
        """Store accepted requests and quarantine rejected ones. ``outcomes`` is evaluated more than once."""
        accepted_df = outcomes.filter("reason IS NULL").selectExpr(
            "*", "request_id AS origin_no", "'request' AS origin"
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.add_records(accepted_df),
                lambda: self.add_rejections(outcomes),
            ],
        )

    def add_updates(self, updates_df: DataFrame) -> None:
        """Deduplicate and store status updates, permanently rejecting those that cannot be applied."""
        self.rejected_updates.add(rejected_updates(self.alerts.read(), updates_df))
        self.updates.add(
            updates_df.distinct().join(
                self.rejected_updates.read(), "update_id", "left_anti"
            )
        )

    def current_alerts(self) -> DataFrame:
        """Return every stored alert with its current status."""
        return current_alerts(self.alerts.read(), self.updates.read())

    def records_with_alert_counts(self) -> DataFrame:
        """Return every stored record with its alert count."""
        alert_counts_df = (
            self.alerts.read()
            .groupBy("id")
            .agg(*to_aliased_columns(alert_count="count(*)"))
        )
        return (
            self.records.read()
            .join(alert_counts_df, "id", "left")
            .fillna({"alert_count": 0})
        )


def is_traffic_store(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder is a :class:`TrafficStore` rather than a data folder with historical records."""
    return exists(spark, f"{folder}/records") and not exists(
        spark, table_path(folder, "traffic_records")
    )


def read_service_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``traffic_records``, ``alerts`` or ``alert_updates`` from a data folder or a traffic store."""
    if not is_traffic_store(spark, folder):
        return read_table(spark, folder, table_name)
    store = TrafficStore(spark, folder)
    table = {
        "traffic_records": store.records,
        "alerts": store.alerts,
        "alert_updates": store.updates,
    }[table_name]
    return table.read().drop("origin_no", "origin")
