"""Tests that operators for large, skewed tables return exact results and distribute hot keys across partitions."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, spark_partition_id, udf

from floodsift.operators import slices
from floodsift.operators.gaps import late_packets, packet_gaps
from floodsift.operators.joins import Lookup
from floodsift.operators.order_statistics import medians
from floodsift.operators.slices import (
    slice_by_number,
    with_surrogate_ids,
    with_running_totals,
)
from floodsift.operators.summaries import (
    summarize_bursts,
    compute_flow_statistics,
    summarize_slices,
    with_sessions,
)
from floodsift.operators.threats import compute_load_deltas, assign_risk_tiers
from floodsift.plans import (
    alerts,
    dashboard,
    flows,
    flows_sql,
    monitoring,
    rates,
    requests,
    streams,
    threats,
    threats_sql,
)
from floodsift.schemas import FLOW_KEY, MODEL_FEATURES, TCP_FLAGS
from floodsift.session import session_settings, get_split_count
from floodsift.sinks import batch_table
from floodsift.sinks.batch_table import KeyedTable, UniqueTable
from floodsift.sources.storage import materialize
from floodsift.sources.tables import create_local_dataframe, read_table
from floodsift.streaming.runtime import reading_once
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.plain_flows import analyzed, select_fields, load_packets
from tests.support.tables import timestamp_at, make_packet, read_rows, write_tables


def physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        monitoring.analyze_packets,
        flows.subnet_traffic,
        rates.rate_anomalies,
        requests.predict_requests,
        dashboard.dashboard_summary,
        alerts.alert_status_history,
        threats.top_attack_sources,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_joins_or_python_udfs(
    spark, awkward, as_if_large, capsys, job
):
    plan = physical_plan(job(spark, awkward), capsys)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoop", "EvalPython", "MapIn")
    )


def test_scan_prunes_unused_columns(spark, awkward, capsys):
    assert "ReadSchema: struct<ts:timestamp,length:int>" in physical_plan(
        rates.traffic_rates(spark, awkward), capsys
    )


def test_million_packet_flow_is_split_into_small_slices(spark):
    packets_df = spark.range(1_000_000).selectExpr(
        "id * id AS seq",
        "timestamp_micros(id * 5 + id % 2) AS ts",
        *(
            "'1.1.1.1' AS src_ip",
            "'2.2.2.2' AS dst_ip",
            "1 AS src_port",
            "2 AS dst_port",
            "'TCP' AS protocol",
        ),
        *("60 AS length", "40 AS header_length", "int(id) AS tcp_window"),
        *(f"false AS {flag}" for flag in TCP_FLAGS),
    )
    assert summarize_slices(packets_df).selectExpr("max(a_packets)").first()[0] < 50_000
    (flow,) = collect_rows(compute_flow_statistics(packets_df))
    gaps = [6, 4] * 499_999 + [6]
    assert (flow["fwd_packets"], flow["fwd_gap_sum"], flow["init_win_fwd"]) == (
        1_000_000,
        sum(gaps),
        0,
    )
    assert flow["fwd_gap_scatter"] == pytest.approx(
        statistics.pvariance(gaps) * len(gaps), rel=1e-12
    )


@pytest.mark.parametrize("operator", [packet_gaps, late_packets])
def test_sort_parallelism_scales_with_packet_count(spark, monkeypatch, operator):
    monkeypatch.setattr(slices, "SORTED_ROWS_PER_TASK", 1000, raising=False)
    packets_df = spark.range(60_000).selectExpr(
        "id AS seq",
        "timestamp_micros(60000 - id) AS ts",
        *(
            "'1.1.1.1' AS src_ip",
            "'2.2.2.2' AS dst_ip",
            "1 AS src_port",
            "2 AS dst_port",
            "'TCP' AS protocol",
        ),
        *(
            "60 AS length",
            "40 AS header_length",
            "0 AS tcp_window",
            *(f"false AS {flag}" for flag in TCP_FLAGS),
        ),
    )
    partition_counts_df = (
        operator(materialize(packets_df)).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 60_000 - (operator is late_packets)
    assert max(partition_sizes) < 5000


def test_only_hot_flows_are_sliced(spark, typical):
    summaries_df = summarize_slices(
        flows.normalize_packets(spark, typical).filter("src_ip != dst_ip")
    )
    flow_counts = (
        summaries_df.groupBy("conversation_hash")
        .agg(count("*"), expr("sum(a_packets + b_packets)"))
        .collect()
    )
    hot_key_threshold = sum(packet_count for *_, packet_count in flow_counts) / (
        2 * get_split_count(spark)
    )
    assert (
        min(
            packet_count
            for _, slice_count, packet_count in flow_counts
            if slice_count > 1
        )
        >= hot_key_threshold
    )


def test_batch_is_cached_before_computing_slice_boundaries(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    read_counts = []
    original_even_cuts = slices.even_cuts
    monkeypatch.setattr(
        slices,
        "even_cuts",
        lambda *args: read_counts.append(rows_read.value) or original_even_cuts(*args),
    )
    counting_key_udf = udf(lambda seq: rows_read.add(1) or seq % 2, "BIGINT")
    batch_df = spark.range(1000).select(
        col("id").alias("seq"), counting_key_udf("id").alias("key")
    )
    reading_once(
        lambda cached_df, _: slices.slice_hot_keys(cached_df, "key", "seq").collect()
    )(batch_df, 0)
    assert (read_counts, rows_read.value) == ([1000], 1000)


def test_batches_without_hot_flows_skip_slice_boundary_computation(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(slices, "even_cuts", None)
    port_count = 8 * get_split_count(spark)
    # The gap in seq leaves the second of the three batches empty.
    seq_numbers = [*range(2 * port_count), *range(8 * port_count, 10 * port_count)]
    packets = [
        make_packet(
            seq,
            seq * 37 % 200,
            (None, seq % port_count),
            ("10.0.0.20", None),
            protocol=None,
        )
        for seq in seq_numbers
    ]
    config_tables = {
        name: read_rows(awkward, name) for name in ("model_nodes", "monitored_subnets")
    }
    data_dir = write_tables(tmp_path, packets=packets + packets[::7], **config_tables)
    columns = (*FLOW_KEY, "packet_count", *MODEL_FEATURES)
    expected = [
        select_fields(flow, *columns)
        for flow in analyzed(data_dir, load_packets(data_dir))
    ]
    assert_rows_equal(streams.stream_flow_features(spark, data_dir), expected)


@pytest.mark.parametrize("first_seq", [0, 2**62])
def test_heavily_duplicated_packets_are_distributed_across_slices(
    spark, awkward, tmp_path, first_seq
):
    host, peer = ("10.0.0.20", 80), ("2.2.2.2", 2)
    packets = [
        make_packet(
            first_seq + i,
            i * 37 % 200,
            host,
            peer if i % 2 else host,
            "syn ack",
            tcp_window=i,
        )
        for i in range(200)
    ]
    config_tables = {
        name: read_rows(awkward, name) for name in ("model_nodes", "monitored_subnets")
    }
    data_dir = write_tables(
        tmp_path, packets=packets + [packets[0], packets[11]] * 200, **config_tables
    )
    seq_counts_df = (
        slice_by_number(flows.normalize_packets(spark, data_dir), "seq")
        .groupBy("slice", "seq")
        .count()
    )
    assert max(row["count"] for row in seq_counts_df.collect()) < 20
    if first_seq == 0:
        assert (
            max(row[1] for row in seq_counts_df.groupBy("slice").sum("count").collect())
            < 40
        )
    assert_rows_equal(
        flows.packet_gaps(spark, data_dir), run_sql(data_dir, flows_sql.PACKET_GAPS)
    )
    assert_rows_equal(
        flows.late_packets(spark, data_dir), run_sql(data_dir, flows_sql.LATE_PACKETS)
    )
    expected = [
        select_fields(flow, *FLOW_KEY, *MODEL_FEATURES)
        for flow in analyzed(data_dir, load_packets(data_dir))
    ]
    assert_rows_equal(flows.flow_features(spark, data_dir), expected)


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "if(id % 2 = 0, 7, id % 5000) AS key"
    )
    joined_df = Lookup(spark.range(4000).selectExpr("id AS key", "-id AS found")).join(
        skewed_df, ["key"], "id", "left"
    )
    partition_counts_df = (
        joined_df.selectExpr("*", "spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 0.3 * 90_000
    assert (
        joined_df.filter("found <=> if(key < 4000, -key, NULL)").count()
        == joined_df.count()
        == 90_000
    )


def test_iterative_checkpointed_joins_do_not_stall_planner(spark):
    df = spark.range(1, numPartitions=1)
    for _ in range(20):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert df.collect() == [(0,)]


def test_running_totals_accumulate_across_slices(spark):
    sliced_df = slice_by_number(
        spark.range(3000).selectExpr("id", "id % 3 = 0 AS key"), "id"
    )
    totals = collect_rows(with_running_totals(sliced_df, ["key"], "id", place="1"))
    assert all(
        row["place"]
        == (row["id"] // 3 + 1 if row["key"] else row["id"] - row["id"] // 3)
        for row in totals
    )


def test_medians_are_exact_for_clustered_and_extreme_values(spark):
    rng = random.Random(11)
    groups = {
        "neighbouring doubles": [1 + step * 2**-52 for step in range(5000)]
        + [1.01, 1.0000001],
        "huge": [rng.uniform(1.7e308, 1.79e308) for _ in range(1000)],
        "tiny": [5e-324 * rng.randrange(-50, 9000) for _ in range(1001)],
        "negative": [-rng.expovariate(1) for _ in range(3000)],
        "two far apart": [-1e300, 1e-300],
    }
    df = create_local_dataframe(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        "grp STRING, value DOUBLE",
    )
    for name, stats in medians(df).items():
        lower = statistics.median_low(groups[name])
        upper = statistics.median_high(groups[name])
        assert sorted(set(stats.values.values())) == sorted({lower, upper})
        assert lower <= stats.median <= upper


def test_surrogate_ids_are_unique_and_nearly_contiguous(spark):
    ids = [
        row["id"]
        for row in collect_rows(
            with_surrogate_ids(spark.range(20_000).toDF("key"), ["key"], after=100)
        )
    ]
    assert len(set(ids)) == 20_000 and 100 < min(ids) and max(ids) < 25_000


def test_deduplicated_table_drops_late_redelivery(spark, tmp_path):
    table = UniqueTable(spark, str(tmp_path), ["id"])
    for ids in [range(-5, 0), range(5), (), range(4, 9), (-3, 20)]:
        table.add(
            create_local_dataframe(spark, [(row_id,) for row_id in ids], "id BIGINT")
        )
    assert sorted(row["id"] for row in collect_rows(table.read())) == [
        *range(-5, 9),
        20,
    ]


def test_deduplicated_table_skips_older_batches_without_missing_duplicates(
    spark, tmp_path, monkeypatch
):
    def add_batch(table: UniqueTable, *keys: tuple) -> None:
        table.add(
            create_local_dataframe(spark, keys, "id BIGINT, at BIGINT").selectExpr(
                "id", "timestamp_micros(at) AS at"
            )
        )

    table, reopened_table = (
        UniqueTable(spark, str(tmp_path), ["id", "at"], dated_by="at") for _ in range(2)
    )
    with monkeypatch.context() as patch:
        patch.setattr(table, "read", None)
        add_batch(table, (1, 10), (9, 20))
        add_batch(table)
        add_batch(table, (1, 21), (9, 30), (5, None))
    add_batch(table, (9, 20), (2, 40))
    add_batch(table, (5, None))
    add_batch(reopened_table, (9, 30), (3, 50))
    expected = [
        (1, 10),
        (9, 20),
        (1, 21),
        (9, 30),
        (5, None),
        (2, 40),
        (5, None),
        (3, 50),
    ]
    assert Counter(
        reopened_table.read().selectExpr("id", "unix_micros(at)").collect()
    ) == Counter(expected)


def test_upsert_table_is_fully_compacted_only_after_large_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"], retired="id = 99")
    expected = {}
    for step, ids in enumerate(
        [range(100), [1], [1, 100], [2], [3], range(60), [4], [5]]
    ):
        table.upsert(
            f"step/{step}-",
            create_local_dataframe(
                spark, [(row_id, step) for row_id in ids], "id BIGINT, step INT"
            ),
        )
        expected |= dict.fromkeys(ids, step)
        assert dict(table.current().filter("id != 99").collect()) | {99: 0} == expected
    assert table.labels() == [f"step/{step}-" for step in range(8)]
    assert [table.versions.read(name).count() for name in table.versions.batches()] == [
        100,
        1,
        2,
        3,
        1,
        60,
        100,
        1,
    ]


def test_key_lookup_prunes_scan_and_reuses_cached_listing(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(
        "all",
        spark.range(1_000_000, numPartitions=1).selectExpr("xxhash64(id) AS key", "id"),
    )
    monkeypatch.setattr(batch_table, "list_names", None)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.current(
            among=spark.range(3).selectExpr("xxhash64(id) AS key")
        )
        assert sorted(row.id for row in matched_df.collect()) == [0, 1, 2]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 100_000


def test_risk_tiers_distribute_hot_target_with_subsecond_timestamps(spark, as_if_large):
    records_df = spark.range(90_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id)) AS destination_ip",
        "timestamp_micros(if(id % 3 = 0, id * 1000, id * 9999991)) AS created_at",
        *("1 AS packet_count", "'DDoS' AS prediction", "1D AS confidence"),
    )
    partition_counts_df = (
        compute_load_deltas(records_df, 60_000_000)
        .groupBy(expr("pmod(hash(destination_ip, slice), 8)"))
        .count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert max(partition_sizes) < 2 * statistics.median(partition_sizes)
    assert (
        assign_risk_tiers(records_df)
        .filter("target_packets = if(id % 3 = 0, least(id / 3 + 1, 20000), 1)")
        .count()
        == 90_000
    )


def test_risk_tiers_plan_has_single_shuffle_and_no_timestamp_join(
    spark, typical, capsys
):
    plan = physical_plan(threats.risk_tiers(spark, typical), capsys)
    assert (plan.count(") Exchange"), plan.count(") Sort"), plan.count(") Window")) == (
        1,
        1,
        1,
    )
    assert not any("created_at" in line for line in plan.splitlines() if "keys" in line)


@pytest.mark.parametrize("large", [False, True], ids=["small", "as if large"])
def test_risk_tiers_handle_timestamp_skew_nulls_and_duplicates(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(5)
    # Synthetic records: a third share one timestamp, and any field may be null or an edge-case value.
    records = [
        {
            "id": i if i % 50 else None,
            "created_at": (
                timestamp_at(100)
                if i % 3 == 0
                else timestamp_at(rng.randrange(300)) if i % 40 else None
            ),
            "destination_ip": rng.choice(["hot"] * 6 + ["", None, str(i % 9)]),
            "packet_count": (
                rng.choice([None, 0, -7, 1, 400]) if i % 400 else 2_000_000_000
            ),
            "prediction": rng.choice(["DDoS", "ddos", " DDoS", "Normal", None]),
            "confidence": rng.choice([0.9, 0.89, float("nan"), None]),
        }
        for i in range(1500)
    ]
    records += records[::11]
    valid_records = [
        row
        for row in records
        if row["destination_ip"] is not None and row["created_at"]
    ]
    data_dir = write_tables(tmp_path / "all", traffic_records=records)
    expected = run_sql(
        write_tables(tmp_path / "placed", traffic_records=valid_records),
        threats_sql.RISK_TIERS,
    )
    assert_rows_equal(threats.risk_tiers(spark, data_dir), expected)
    slice_counts_df = (
        compute_load_deltas(read_table(spark, data_dir, "traffic_records"), 60_000_000)
        .groupBy("slice")
        .count()
    )
    assert max(row["count"] for row in slice_counts_df.collect()) < len(records) / 6


def test_late_packets_in_open_session_do_not_fragment_bursts(spark):
    packets_df = spark.range(50_000).selectExpr(
        "id AS seq",
        "timestamp_seconds(if(id < 1000, id, if(id % 2 = 0, 1000, 300))) AS ts",
        *(
            "'1.1.1.1' AS src_ip",
            "'2.2.2.2' AS dst_ip",
            "1 AS src_port",
            "2 AS dst_port",
            "'TCP' AS protocol",
        ),
        *(
            "60 AS length",
            "40 AS header_length",
            "0 AS tcp_window",
            *(f"false AS {flag}" for flag in TCP_FLAGS),
        ),
    )
    sessionized_df = with_sessions(
        packets_df.filter("seq >= 1000"),
        120_000_000,
        summarize_slices(packets_df.filter("seq < 1000")),
    )
    assert summarize_bursts(sessionized_df).count() <= get_split_count(spark)


def test_slice_boundary_computation_does_not_run_session_join(
    spark, awkward, as_if_large, capsys, monkeypatch
):
    captured_dfs = []
    original_even_cuts = slices.even_cuts
    monkeypatch.setattr(
        slices,
        "even_cuts",
        lambda df, *args: captured_dfs.append(df) or original_even_cuts(df, *args),
    )
    bursts_df = summarize_bursts(
        with_sessions(flows.normalize_packets(spark, awkward), 120_000_000)
    )
    assert ["Join" in physical_plan(df, capsys) for df in captured_dfs] == [False]
    assert bursts_df.selectExpr("sum(a_packets + b_packets)").first()[0] == len(
        load_packets(awkward)
    )
