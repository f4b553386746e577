"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from floodsift.operators.flows import FLOW_COLUMNS
from floodsift.plans import (
    alerts_sql,
    dashboard_sql,
    flows,
    flows_sql,
    rates_sql,
    streams,
)
from floodsift.schemas import FLOW_KEY, MODEL_FEATURES, RECORD_COLUMNS
from floodsift.sinks.alert_book import AlertStore
from floodsift.sinks.audit_log import AuditLog
from floodsift.sinks.batch_table import BatchTable, KeyedTable, UniqueTable
from floodsift.sinks.flow_table import FlowTable
from floodsift.sinks.traffic_store import TrafficStore
from floodsift.streaming.arrivals import ArrivalLog
from floodsift.streaming.replay import TableReplay
from tests.support import plain_requests
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.faults import InjectedFailure, fail_once
from tests.support.plain_flows import analyzed, select_fields, load_packets
from tests.support.tables import make_packet, read_rows, write_tables


@pytest.fixture
def interrupted(spark, monkeypatch, tmp_path):
    """Return a runner that fails a job just before its second write to a table, then restarts it."""

    def run_with_restart(job, data_dir: str, table: str, batches: int = 4):
        fail_once(
            monkeypatch,
            BatchTable,
            "append",
            lambda target, *_: target.path.endswith(table) and target.batches(),
        )
        with pytest.raises(
            (StreamingQueryException, InjectedFailure), match="stopped for the test"
        ):
            job(spark, data_dir, str(tmp_path), batches)
        return job(spark, data_dir, str(tmp_path), batches)

    return run_with_restart


def test_packet_ingest_resumes(awkward, interrupted):
    result_df = interrupted(streams.stream_packet_ingest, awkward, "packets")
    assert_rows_equal(result_df, run_sql(awkward, flows_sql.DISTINCT_PACKETS))


def test_flow_features_resume(data_dir, interrupted, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_SETS", 1)
    expected = [
        select_fields(flow, *FLOW_KEY, "packet_count", *MODEL_FEATURES)
        for flow in analyzed(data_dir, load_packets(data_dir))
    ]
    assert_rows_equal(
        interrupted(streams.stream_flow_features, data_dir, "flows"), expected
    )


def test_flow_table_resumes_and_skips_already_merged_capture(
    spark, awkward, interrupted, tmp_path
):
    interrupted(flows.merge_flow_table, awkward, "flows")
    table = FlowTable(spark, f"{tmp_path}/flows")
    table.merge(table.merged_captures()[1], flows.normalize_packets(spark, awkward))
    assert len(table.merged_captures()) == 4
    assert_rows_equal(
        table.read().select(*FLOW_COLUMNS), run_sql(awkward, flows_sql.ASSEMBLED_FLOWS)
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (streams.stream_flow_sessions, "sessions", flows_sql.FLOW_SESSIONS),
        (streams.stream_window_metrics, "windows", rates_sql.WINDOW_METRICS),
    ],
    ids=["sessions", "windows"],
)
def test_watermarked_jobs_emit_while_running_and_resume(
    spark, awkward, tmp_path, monkeypatch, job, table, sql
):
    expected = run_sql(awkward, sql)
    fail_once(
        monkeypatch, TableReplay, "deliver", lambda _, batch_number: batch_number == 3
    )
    with pytest.raises(InjectedFailure):
        job(spark, awkward, str(tmp_path), 5)
    assert 0 < spark.read.parquet(f"{tmp_path}/{table}").count() < len(expected)
    assert_rows_equal(job(spark, awkward, str(tmp_path), 5), expected)
    totals = ArrivalLog(spark, str(tmp_path)).latest()
    assert (totals.packets, totals.late_packets) == (len(load_packets(awkward)), 0)


def assert_sessions_stored(spark, result_df, data_dir: str, output_dir) -> None:
    sessions = analyzed(data_dir, load_packets(data_dir), timeout_seconds=120)
    result_columns = (
        *FLOW_KEY,
        "start_ts",
        "end_ts",
        "flow_duration",
        "packet_count",
        "prediction",
        "risk_level",
        "confidence",
    )
    assert_rows_equal(
        result_df,
        [
            select_fields(row, *result_columns)
            | {"source_type": "live", "alert_count": row["label"]}
            for row in sessions
        ],
    )
    audit_columns = (*FLOW_KEY, "packet_count", *MODEL_FEATURES)
    assert_rows_equal(
        AuditLog(spark, f"{output_dir}/audit").read().select(*audit_columns),
        [select_fields(row, *audit_columns) for row in sessions],
    )


def test_detection_resumes_after_failure_between_record_and_alert_writes(
    spark, data_dir, interrupted, tmp_path
):
    assert_sessions_stored(
        spark,
        interrupted(streams.stream_detect_and_alert, data_dir, "alerts"),
        data_dir,
        tmp_path,
    )


@pytest.mark.parametrize(
    "server", [("10.0.0.20", 80), ("1.1.1.1", 1)], ids=["two endpoints", "loop"]
)
def test_late_packet_merges_interleaved_sessions(spark, awkward, tmp_path, server):
    endpoints = [("1.1.1.1", 1), server]
    event_times = [200, 0, 201, 3, 205, 4, 207, 9, 210, 600, 100, 211]
    packets = [
        make_packet(
            seq, ts, *endpoints[:: 1 if seq % 3 else -1], "syn ack", tcp_window=seq
        )
        for seq, ts in enumerate(event_times)
    ]
    config_tables = {
        name: read_rows(awkward, name) for name in ("model_nodes", "monitored_subnets")
    }
    data_dir = write_tables(tmp_path / "data", packets=packets, **config_tables)
    result_df = streams.stream_detect_and_alert(spark, data_dir, str(tmp_path))
    assert sorted(row["packet_count"] for row in collect_rows(result_df)) == [1, 11]
    assert_sessions_stored(spark, result_df, data_dir, tmp_path)


def test_closing_long_session_avoids_anti_join_with_stored_records(
    spark, awkward, tmp_path, monkeypatch, capsys
):
    long_flow_packets = [
        make_packet(2 * step, 100 * step, ("1.1.1.1", 1), ("2.2.2.2", 2))
        for step in range(30)
    ]
    short_flow_packets = [
        make_packet(
            2 * step + 1, 100 * step, (None, step), ("2.2.2.2", None), protocol=None
        )
        for step in range(30)
    ]
    config_tables = {
        name: read_rows(awkward, name) for name in ("model_nodes", "monitored_subnets")
    }
    data_dir = write_tables(
        tmp_path / "data",
        packets=long_flow_packets + short_flow_packets + short_flow_packets[::7],
        **config_tables,
    )

    def explain_and_append(table: UniqueTable, name: str, df: DataFrame) -> None:
        df.explain()
        BatchTable.append(table, name, df)

    monkeypatch.setattr(UniqueTable, "append", explain_and_append)
    result_df = streams.stream_detect_and_alert(
        spark, data_dir, str(tmp_path), batches=2
    )
    assert_sessions_stored(spark, result_df, data_dir, tmp_path)
    plans = capsys.readouterr().out
    assert (plans.count("Physical Plan"), plans.count("LeftAnti")) == (2, 0)


def test_small_batch_does_not_rewrite_idle_sessions(spark, awkward, tmp_path):
    idle_packets = [
        make_packet(seq, 0, ("1.1.1.1", seq), ("2.2.2.2", 2)) for seq in range(500)
    ]
    active_packets = [
        make_packet(seq, 5, ("1.1.1.1", 7), ("2.2.2.2", 2)) for seq in (5_000, 9_000)
    ]
    config_tables = {
        name: read_rows(awkward, name) for name in ("model_nodes", "monitored_subnets")
    }
    data_dir = write_tables(
        tmp_path / "data", packets=idle_packets + active_packets, **config_tables
    )
    assert_sessions_stored(
        spark,
        streams.stream_detect_and_alert(spark, data_dir, str(tmp_path)),
        data_dir,
        tmp_path,
    )
    state = BatchTable(spark, f"{tmp_path}/session_state")
    assert [state.read(name).count() for name in state.batches()] == [500, 1, 500]


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_flow_sessions,
        streams.stream_detect_and_alert,
        partial(streams.stream_window_metrics, seconds=5),
    ],
)
@pytest.mark.parametrize(("wait_seconds", "late"), [(60, 2), (None, 0)])
def test_packets_behind_watermark_are_reported_as_late(
    spark, awkward, tmp_path, job, wait_seconds, late
):
    packets = [
        make_packet(seq, ts, ("1.1.1.1", 1), ("2.2.2.2", 2))
        for seq, ts in enumerate([0, 9000, 9001, 9002, 1, 2])
    ]
    config_tables = {
        name: read_rows(awkward, name) for name in ("model_nodes", "monitored_subnets")
    }
    result_df = job(
        spark,
        write_tables(tmp_path / "data", packets=packets, **config_tables),
        str(tmp_path),
        wait_seconds=wait_seconds,
    )
    assert ArrivalLog(spark, str(tmp_path)).latest().late_packets == late
    assert (
        sum(row["packet_count"] for row in collect_rows(result_df))
        == len(packets) - late
    )


def test_request_ingest_resumes(spark, data_dir, interrupted, tmp_path):
    outcomes = plain_requests.post_outcomes(data_dir) + plain_requests.sample_outcomes(
        data_dir
    )
    expected = [
        select_fields(row, "request_id", *RECORD_COLUMNS)
        | {"alert_count": int(row["alert_created"])}
        for row in outcomes
        if not row["reason"]
    ]
    assert_rows_equal(
        interrupted(streams.stream_request_ingest, data_dir, "alerts"), expected
    )
    quarantined_df = TrafficStore(spark, str(tmp_path)).quarantine.read().drop("body")
    assert_rows_equal(
        quarantined_df,
        [
            select_fields(row, "request_id", "reason")
            for row in outcomes
            if row["reason"]
        ],
    )


def test_alert_status_resumes(spark, awkward, interrupted, tmp_path):
    assert_rows_equal(
        interrupted(streams.stream_alert_status, awkward, "alerts"),
        run_sql(awkward, alerts_sql.CURRENT_STATUSES),
    )
    assert_rows_equal(
        AlertStore(spark, str(tmp_path)).rejected.read(),
        run_sql(awkward, alerts_sql.REJECTED_UPDATES),
    )


@pytest.mark.parametrize("table", ["summary", "alert_states"])
def test_dashboard_summary_resumes(awkward, interrupted, table):
    assert_rows_equal(
        interrupted(streams.stream_dashboard_summary, awkward, table),
        run_sql(awkward, dashboard_sql.CURRENT_SUMMARY),
    )
