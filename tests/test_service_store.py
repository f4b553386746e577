"""End-to-end tests of the persistent store, from request ingestion to dashboard queries."""

from pathlib import Path

import pytest

from floodsift.plans import alerts, alerts_sql, dashboard, dashboard_sql, threats
from floodsift.schemas import RECORD_COLUMNS
from floodsift.sinks.batch_table import BatchTable
from floodsift.sinks.traffic_store import TrafficStore
from tests.support import plain_requests
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.faults import InjectedFailure, fail_once
from tests.support.plain_flows import select_fields
from tests.support.tables import read_rows, write_tables

FIRST_ADDED_ID = 10**15
FEED_COLUMNS = ("created_at", "source_ip", "destination_ip", "risk_level")


def write_history_with_requests(data_dir: str, output_dir: Path) -> str:
    """Write the history plus accepted requests, with IDs in request order, and return the data directory."""
    outcomes = plain_requests.post_outcomes(data_dir) + plain_requests.sample_outcomes(
        data_dir
    )
    new_records = [
        row | {"id": FIRST_ADDED_ID + row["request_id"]}
        for row in outcomes
        if not row["reason"]
    ]
    new_alerts = [
        select_fields(row, "id", *FEED_COLUMNS)
        | {"risk_level": "HIGH", "status": "NEW"}
        for row in new_records
        if row["alert_created"]
    ]
    return write_tables(
        output_dir,
        traffic_records=read_rows(data_dir, "traffic_records")
        + [select_fields(row, "id", *RECORD_COLUMNS) for row in new_records],
        alerts=read_rows(data_dir, "alerts") + new_alerts,
        alert_updates=read_rows(data_dir, "alert_updates"),
    )


def expected_panels(data_dir: str, limit: int) -> list[dict]:
    panels = [
        {"panel": "summary", "position": 1}
        | run_sql(data_dir, dashboard_sql.CURRENT_SUMMARY)[0]
    ]
    feeds = {
        "traffic": ("FROM traffic_records", "prediction"),
        "alerts": (alerts_sql.CURRENT_ALERTS, "status"),
    }
    for panel, (sql, extra_column) in feeds.items():
        latest_rows = run_sql(
            data_dir, f"FROM ({sql}) ORDER BY created_at DESC, id DESC LIMIT {limit}"
        )
        for position, row in enumerate(latest_rows, 1):
            is_added = row["id"] > FIRST_ADDED_ID // 2
            origin = {
                "added": is_added,
                "origin_id": row["id"] - is_added * FIRST_ADDED_ID,
            }
            panels.append(
                {"panel": panel, "position": position}
                | origin
                | select_fields(row, *FEED_COLUMNS, extra_column)
            )
    null_defaults = {column: None for row in panels for column in row}
    return [null_defaults | row for row in panels]


def test_dashboard_ingest_recovers_from_failure_and_is_idempotent(
    spark, data_dir, tmp_path, monkeypatch
):
    store_dir = str(tmp_path / "store")
    expected_dir = write_history_with_requests(data_dir, tmp_path / "expected")
    fail_once(
        monkeypatch,
        BatchTable,
        "append",
        lambda table, *_: table.path.endswith("/alerts") and table.batches(),
    )
    with pytest.raises(InjectedFailure):
        dashboard.ingest_to_dashboard(spark, data_dir, store_dir)
    for update_runs, limit in [(2, 50), (1, 5_000)]:
        panels_df = dashboard.ingest_to_dashboard(
            spark, data_dir, store_dir, update_runs, limit
        )
        assert_rows_equal(panels_df, expected_panels(expected_dir, limit))

    assert_rows_equal(
        TrafficStore(spark, store_dir).rejected_updates.read(),
        run_sql(data_dir, alerts_sql.REJECTED_UPDATES),
    )
    assert_rows_equal(
        dashboard.dashboard_summary(spark, store_dir),
        run_sql(expected_dir, dashboard_sql.CURRENT_SUMMARY),
    )
    for job in (
        dashboard.traffic_breakdowns,
        alerts.active_alert_backlog,
        threats.top_attack_sources,
    ):
        assert_rows_equal(job(spark, store_dir), collect_rows(job(spark, expected_dir)))


def test_incremental_run_preserves_prior_updates_and_adds_new_alerts(
    spark, awkward, tmp_path
):
    all_alerts = read_rows(awkward, "alerts")
    updates = read_rows(awkward, "alert_updates")
    initial_alert_ids = {row["id"] for row in all_alerts[::2]}
    initial_updates = [
        row
        for row in updates
        if row["alert_id"] in initial_alert_ids and row["update_id"] % 2
    ]
    runs = [
        (all_alerts[::2], initial_updates),
        (all_alerts, [row for row in updates if row not in initial_updates]),
    ]
    for run_index, (run_alerts, run_updates) in enumerate(runs):
        data_dir = write_tables(
            tmp_path / str(run_index), alerts=run_alerts, alert_updates=run_updates
        )
        merged_df = alerts.apply_alert_updates(spark, data_dir, str(tmp_path / "book"))
    assert_rows_equal(merged_df, run_sql(awkward, alerts_sql.CURRENT_ALERTS))
