"""Storage for alerts, their current status, and rejected status updates."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from floodsift.operators.alerts import (
    current_alerts,
    rejected_updates,
    get_latest_updates,
)
from floodsift.session import run_concurrently
from floodsift.sinks.batch_table import KeyedTable, UniqueTable
from floodsift.sources.storage import materialize

REJECTION_SCHEMA = "update_id BIGINT, alert_id BIGINT, status STRING, reason STRING"


class AlertStore:
    """A store for the ``alerts`` and ``rejected_updates`` tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.alerts = KeyedTable(spark, f"{folder}/alerts", ["id"])
        self.rejected = UniqueTable(
            spark, f"{folder}/rejected_updates", ["update_id"], REJECTION_SCHEMA
        )

    def open_with(self, alerts_df: DataFrame) -> None:
        """Insert the alerts that are not already in the store."""
        new_alerts_df = alerts_df.selectExpr(
            "*", "bigint(NULL) AS last_update_id", "timestamp(NULL) AS updated_at"
        )
        if self.alerts.labels():
            new_alerts_df = materialize(
                new_alerts_df.join(self.alerts.with_superseded(), "id", "left_anti")
            )
            if new_alerts_df.isEmpty():
                return
        self.alerts.upsert("opening", new_alerts_df)

    def apply(self, alerts_df: DataFrame, updates_df: DataFrame) -> None:
        """Insert new alerts and merge the updates. For a new store, both happen in a single write."""
        if self.alerts.labels():
            self.open_with(alerts_df)
            self.merge(uuid.uuid4().hex, updates_df)
        else:
            write_alerts = partial(
                self.alerts.upsert, "opening", current_alerts(alerts_df, updates_df)
            )
            run_concurrently(
                alerts_df.sparkSession,
                [write_alerts, partial(self.reject, alerts_df, updates_df)],
            )

    def reject(self, alerts_df: DataFrame, updates_df: DataFrame) -> None:
        """Store the updates that cannot be applied to the given alerts, skipping duplicates."""
        self.rejected.add(rejected_updates(alerts_df, updates_df))

    def merge(self, label: str, updates_df: DataFrame) -> None:
        """Apply a batch of updates, upserting only alerts whose latest update is newer than the last one applied."""
        if label in self.alerts.labels():
            return
        matched_alerts_df = materialize(
            self.alerts.current(among=updates_df.selectExpr("alert_id AS id"))
        )
        self.reject(matched_alerts_df, updates_df)
        changed_df = (
            matched_alerts_df.join(get_latest_updates(updates_df), "id")
            .filter(
                "updated_at IS NULL OR (winner.requested_at, winner.update_id) > (updated_at, last_update_id)"
            )
            .selectExpr(
                "* EXCEPT (status, last_update_id, updated_at, winner)",
                "winner.status",
                "winner.update_id AS last_update_id",
                "winner.requested_at AS updated_at",
            )
        )
        self.alerts.upsert(label, changed_df)
