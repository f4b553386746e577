"""Tests for dashboard, alert and threat job behavior not covered by the reference SQL comparisons."""

import json
import random
from collections import defaultdict

import pytest

from floodsift.errors import UnusableInput
from floodsift.plans import alerts, alerts_sql, dashboard, threats
from floodsift.sinks.alert_book import AlertStore
from floodsift.sources import storage
from floodsift.sources.tables import read_table
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.faults import InjectedFailure, fail_once
from tests.support.tables import timestamp_at, read_rows, write_tables


@pytest.mark.parametrize(("limit", "length"), [(-3, 1), (7, 7), (9999, 500)])
def test_feed_limit_is_clamped(spark, awkward, limit, length):
    records = sorted(
        read_rows(awkward, "traffic_records"),
        key=lambda row: (row["created_at"], row["id"]),
        reverse=True,
    )
    expected = [
        record | {"position": position}
        for position, record in enumerate(records[:length], 1)
    ]
    assert_rows_equal(dashboard.recent_traffic(spark, awkward, limit), expected)


@pytest.mark.parametrize("limit", ["50", 2.5, True, None])
@pytest.mark.parametrize("job", [dashboard.recent_traffic, dashboard.recent_alerts])
def test_feed_limit_must_be_an_integer(spark, awkward, job, limit):
    with pytest.raises(UnusableInput, match="integer"):
        job(spark, awkward, limit)


def test_search_terms_are_literal(spark, awkward):
    match_counts_df = (
        dashboard.search_traffic(
            spark, awkward, [[""], ["."], ["_"], ["' OR ''='"], ['"']]
        )
        .groupBy("search_no")
        .count()
    )
    records = read_rows(awkward, "traffic_records")
    texts = [
        f"{row['source_ip']} {row['destination_ip']} {row['protocol']}"
        for row in records
    ]
    assert dict(match_counts_df.collect()) == {
        1: len(records),
        2: sum("." in text for text in texts),
        5: sum('"' in text for text in texts),
    }


def test_json_export_round_trips_records(spark, data_dir, tmp_path):
    exported = {
        row["id"]: row
        for row in collect_rows(
            dashboard.export_traffic_json(spark, data_dir, str(tmp_path))
        )
    }
    for record in read_rows(data_dir, "traffic_records"):
        row, timestamp = (
            exported[record["id"]],
            record.pop("created_at").replace(tzinfo=None).isoformat(),
        )
        assert row["timestamp_text"] == timestamp
        assert json.dumps(json.loads(row["json_text"])) == json.dumps(
            {"id": record["id"], "timestamp": timestamp} | record
        )
    output_lines = [
        line
        for path in tmp_path.glob("traffic/part-*")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert sorted(output_lines) == sorted(row["json_text"] for row in exported.values())


def test_alert_export_shows_the_current_status(spark, data_dir):
    exported = {
        row["id"]: json.loads(row["json_text"])
        for row in collect_rows(dashboard.export_alerts_json(spark, data_dir))
    }
    current = run_sql(
        data_dir,
        f"SELECT * EXCLUDE (last_update_id) FROM ({alerts_sql.CURRENT_ALERTS})",
    )
    assert exported == {
        alert["id"]: {"timestamp": alert.pop("created_at").isoformat()} | alert
        for alert in current
    }


def test_alert_merge_is_atomic_and_idempotent(spark, awkward, tmp_path, monkeypatch):
    expected = collect_rows(alerts.apply_alert_updates(spark, awkward, str(tmp_path)))
    fail_once(
        monkeypatch,
        storage,
        "rename",
        lambda _spark, _source, target: "/alerts/" in target,
    )
    with pytest.raises(InjectedFailure):
        alerts.apply_alert_updates(spark, awkward, str(tmp_path))
    store = AlertStore(spark, str(tmp_path))
    assert_rows_equal(store.alerts.current().drop("updated_at"), expected)
    assert_rows_equal(
        alerts.apply_alert_updates(spark, awkward, str(tmp_path)), expected
    )
    assert_rows_equal(
        store.rejected.read(), run_sql(awkward, alerts_sql.REJECTED_UPDATES)
    )


def test_repair_missing_alerts_is_idempotent(spark, awkward, tmp_path):
    created_count = alerts.repair_missing_alerts(spark, awkward, str(tmp_path)).count()
    original = read_rows(awkward, "alerts")
    repaired = collect_rows(read_table(spark, str(tmp_path), "alerts"))
    assert (
        len({row["id"] for row in repaired})
        == len(original) + created_count
        > len(original)
    )
    assert all(row in repaired for row in original)
    write_tables(tmp_path, traffic_records=read_rows(awkward, "traffic_records"))
    assert alerts.repair_missing_alerts(spark, str(tmp_path)).count() == 0


def test_attack_incidents_with_sub_minute_session_gap(spark, tmp_path):
    alert_rows = [
        {"created_at": timestamp_at(second), "destination_ip": "x"}
        for second in (0, 7, 14, 22, 55, 62, 63, 64)
    ]
    incidents = collect_rows(
        threats.attack_incidents(
            spark, write_tables(tmp_path, alerts=alert_rows), pause_seconds=7
        )
    )
    assert sorted(
        (row["started_at"], row["alert_count"], row["peak_alerts_per_minute"])
        for row in incidents
    ) == [
        (timestamp_at(0), 3, 3),
        (timestamp_at(22), 1, 1),
        (timestamp_at(55), 4, 3),
    ]


def expected_campaigns(data_dir: str) -> list[dict]:
    attacks = [
        row
        for row in read_rows(data_dir, "traffic_records")
        if row["prediction"].lower() == "ddos"
    ]
    sources, targets = (
        {row[column] for row in attacks} for column in ("source_ip", "destination_ip")
    )
    adjacency, expected = defaultdict(set), []
    for row in attacks:
        adjacency[row["source_ip"]].add(row["destination_ip"])
        adjacency[row["destination_ip"]].add(row["source_ip"])
    while adjacency:
        component, frontier = set(), {next(iter(adjacency))}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for address in frontier for neighbor in adjacency.pop(address)
            } - component
        counts = {
            "campaign_sources": len(component & sources),
            "campaign_targets": len(component & targets),
        }
        expected += [
            {"address": address, "campaign": min(component)} | counts
            for address in component
        ]
    return expected


def test_attack_campaigns(spark, data_dir):
    assert_rows_equal(
        threats.attack_campaigns(spark, data_dir), expected_campaigns(data_dir)
    )


def test_attack_campaigns_with_long_chain_star_and_self_loop(
    spark, tmp_path, as_if_large
):
    rng = random.Random(5)
    edges = [
        rng.sample([f"chain {i:03d}", f"chain {i + 1:03d}"], 2) for i in range(150)
    ]
    edges += [(f"bot {bot_id}", "victim") for bot_id in range(300)] + [
        ("alone", "alone")
    ]
    records = [
        {"source_ip": source, "destination_ip": target, "prediction": "DDoS"}
        for source, target in edges
    ]
    data_dir = write_tables(tmp_path, traffic_records=records)
    assert_rows_equal(
        threats.attack_campaigns(spark, data_dir), expected_campaigns(data_dir)
    )
