"""CLI tests, run in-process with the shared test SparkSession."""

import json
import os
import shutil
import time

import pytest

from floodsift import cli
from floodsift.plans import alerts_sql, dashboard_sql
from floodsift.sinks.alert_book import AlertStore
from floodsift.sinks.traffic_store import TrafficStore
from floodsift.streaming.arrivals import ArrivalLog
from floodsift.streaming.service import IncrementalSummary
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.tables import timestamp_at, make_packet, read_rows, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)


def write_json_lines(path, rows: list[dict]) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(
            json.dumps(row, default=lambda ts: ts.isoformat()) + "\n" for row in rows
        )
    )


def run_watch_once(*args) -> None:
    assert (
        cli.main(["watch", *map(str, args), "--interval-seconds", "0", "--once"]) == 0
    )


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(cli.JOBS) + len(
        cli.WATCHERS
    )


def test_run_passes_options_and_saves_the_result(spark, awkward, tmp_path):
    assert (
        cli.main(
            [
                "run",
                "recent_traffic",
                awkward,
                "--limit",
                "3",
                "--save",
                str(tmp_path / "feed"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "feed")).count() == 3


def test_run_accepts_json_lines_input(tmp_path, capsys):
    write_json_lines(
        tmp_path / "packets.json",
        [make_packet(1, 0, ("1.1.1.1", 1), ("2.2.2.2", 2), "syn ack")],
    )
    assert cli.main(["run", "assemble_flows", str(tmp_path)]) == 0
    assert "2.2.2.2:2-1.1.1.1:1-TCP" in capsys.readouterr().out


def test_run_fails_on_missing_input_or_existing_output(awkward, tmp_path, capsys):
    assert cli.main(["run", "assemble_flows", str(tmp_path)]) == 1
    assert "no packets table" in capsys.readouterr().err
    assert [
        cli.main(["run", "export_traffic_json", awkward, "--output", str(tmp_path)])
        for _ in range(2)
    ] == [0, 1]
    assert "never overwritten" in capsys.readouterr().err


def test_watch_emits_flow_only_after_heartbeat(spark, awkward, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    static_paths = [
        f"{awkward}/{table}.parquet" for table in ("model_nodes", "monitored_subnets")
    ]
    packets = [
        make_packet(seq, seq, ("1.1.1.1", 1), ("2.2.2.2", 2)) for seq in range(3)
    ]
    heartbeat = {"ts": make_packet(0, 2000, ("", 0), ("", 0))["ts"]}
    for name, rows, expected in [("first", packets, []), ("second", [heartbeat], [3])]:
        write_json_lines(input_dir / f"{name}.json", rows)
        run_watch_once(
            "detect_and_alert",
            input_dir,
            *static_paths,
            output_dir,
            "--file-format",
            "json",
        )
        assert [
            row["packet_count"]
            for row in collect_rows(TrafficStore(spark, str(output_dir)).records.read())
        ] == expected


@pytest.mark.parametrize(
    ("job", "table"), [("detect_and_alert", "records"), ("flow_sessions", "sessions")]
)
def test_far_future_packet_does_not_corrupt_watermark(
    spark, awkward, tmp_path, caplog, job, table
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    endpoints = (("1.1.1.1", 1), ("2.2.2.2", 2))
    static_paths = [
        f"{awkward}/{name}.parquet"
        for name in ("model_nodes", "monitored_subnets")
        if table == "records"
    ]
    batches = [make_packet(1, 0, *endpoints), make_packet(2, 10**10, *endpoints)], [
        make_packet(3, 1, *endpoints),
        {"ts": timestamp_at(2000)},
    ]
    for index, rows in enumerate(batches):
        write_json_lines(input_dir / f"{index}.json", rows)
        os.utime(input_dir / f"{index}.json", (0, time.time() - 10 + index))
    run_watch_once(
        job,
        input_dir,
        *static_paths,
        output_dir,
        "--file-format",
        "json",
        "--max-batch-bytes",
        1,
    )
    assert [
        row.packet_count
        for row in spark.read.parquet(f"{output_dir}/{table}").collect()
    ] == [2]
    assert (
        ArrivalLog(spark, str(output_dir)).after(0).packets == 2
        and "1 have no credible time" in caplog.text
    )


def test_backfill_and_live_stream_cannot_share_output_dir(tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    write_json_lines(
        input_dir / "packets.json", [make_packet(1, 0, ("1.1.1.1", 1), ("2.2.2.2", 2))]
    )
    backfill = [
        "run",
        "stream_packet_ingest",
        str(input_dir),
        "--batches",
        "1",
        "--output",
    ]
    live = [
        "watch",
        "packet_ingest",
        "--once",
        "--interval-seconds",
        "0",
        "--file-format",
        "json",
        str(input_dir),
    ]
    for message, commands in {
        "holds a backfill": (backfill, live),
        "belongs to a live stream": (live, backfill),
    }.items():
        assert [
            cli.main([*command, str(tmp_path / message[:5])]) for command in commands
        ] == [0, 1]
        assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "table", "written", "key"),
    [
        ("packet_ingest", "packets", "packets", "seq"),
        ("request_ingest", "api_requests", "records", "origin_no"),
    ],
)
def test_ingest_deduplicates_across_batches(
    spark, awkward, tmp_path, job, table, written, key
):
    input_dir = tmp_path / "inbox"
    model_args = [f"{awkward}/model_nodes.parquet"] * (table == "api_requests")
    rows = read_rows(awkward, table)
    for name, batch_rows in {"first": rows[::2], "second": rows}.items():
        write_tables(input_dir / name, **{table: batch_rows})
        run_watch_once(job, input_dir, *model_args, tmp_path / "output")
    stored_df = spark.read.parquet(f"{tmp_path}/output/{written}")
    assert (
        stored_df.select("batch").distinct().count() == 2
        and stored_df.select(key).distinct().count() == stored_df.count()
    )


def test_late_arriving_updates_do_not_overwrite_newer_status(spark, awkward, tmp_path):
    updates = sorted(
        read_rows(awkward, "alert_updates"), key=lambda row: row["requested_at"]
    )
    for name, batch_rows in {
        "newer": updates[len(updates) // 2 :],
        "older": updates[: len(updates) // 2 + 9],
    }.items():
        write_tables(tmp_path / "inbox" / name, alert_updates=batch_rows)
        run_watch_once(
            "alert_status",
            f"{awkward}/alerts.parquet",
            tmp_path / "inbox",
            tmp_path / "output",
        )
    expected = run_sql(awkward, alerts_sql.CURRENT_STATUSES)
    assert_rows_equal(
        AlertStore(spark, f"{tmp_path}/output").alerts.current().select(*expected[0]),
        expected,
    )


@pytest.mark.parametrize(
    ("job", "inputs", "written"),
    [
        ("packet_ingest", ["packets"], "packets"),
        ("flow_features", ["packets", "monitored_subnets"], "flows"),
        ("flow_sessions", ["packets"], "sessions"),
        ("window_metrics", ["packets"], "windows"),
        ("request_ingest", ["api_requests", "model_nodes"], "records"),
        ("alert_status", ["alerts", "alert_updates"], "rejected_updates"),
        (
            "dashboard_summary",
            ["traffic_records", "alerts", "alert_updates"],
            "summary",
        ),
    ],
)
def test_each_watcher_writes_its_output_table(
    spark, awkward, tmp_path, job, inputs, written
):
    for table in inputs:
        (tmp_path / table).mkdir()
        shutil.copy(f"{awkward}/{table}.parquet", tmp_path / table)
    run_watch_once(job, *(tmp_path / table for table in inputs), tmp_path / "output")
    assert spark.read.parquet(f"{tmp_path}/output/{written}").count() > 0
    if job == "dashboard_summary":
        assert_rows_equal(
            IncrementalSummary(spark, f"{tmp_path}/output").latest(),
            run_sql(awkward, dashboard_sql.CURRENT_SUMMARY),
        )
