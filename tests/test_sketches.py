"""Test that approximate packet statistics stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from floodsift.operators.rates import (
    estimate_distinct_sources,
    find_heavy_hitter_sources,
)
from floodsift.plans import rates
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain_flows import load_packets


def test_distinct_sources(spark, data_dir):
    sources_by_window = defaultdict(list)
    for packet in load_packets(data_dir):
        sources_by_window[
            packet["dst_ip"], packet["ts"].replace(second=0, microsecond=0)
        ].append(packet["src_ip"])
    estimates = collect_rows(rates.approx_distinct_sources(spark, data_dir))
    assert len(estimates) == len(sources_by_window)
    for row in estimates:
        sources = sources_by_window[
            row["dst_ip"], row["minute_start"].replace(tzinfo=None)
        ]
        assert row["packet_count"] == len(sources) and row["source_estimate"] >= 1
        assert row["source_estimate"] == pytest.approx(
            len(set(sources)), rel=0.05, abs=2
        )


def test_repeated_spoofed_sources_do_not_change_distinct_estimate(spark):
    def make_flood(repeats: int):
        return spark.range(0, 200_000 * repeats, 1, repeats).selectExpr(
            "'victim' AS dst_ip",
            "string(id * 7919 % 200000) AS src_ip",
            "timestamp_seconds(60 * length(src_ip)) AS ts",
        )

    baseline = collect_rows(estimate_distinct_sources(make_flood(1)))
    assert all(
        row["source_estimate"] == pytest.approx(row["packet_count"], rel=0.05)
        for row in baseline
    )
    assert_rows_equal(
        estimate_distinct_sources(make_flood(3)),
        [row | {"packet_count": 3 * row["packet_count"]} for row in baseline],
    )


def assert_heavy_sources(reported: list[dict], counts: Counter) -> None:
    total = counts.total()
    assert {source for source, count in counts.items() if count >= 0.005 * total} <= {
        row["src_ip"] for row in reported
    }
    for row in reported:
        assert row["total_packets"] == total and counts[row["src_ip"]] >= 0.004 * total
        assert abs(row["packet_estimate"] - counts[row["src_ip"]]) <= 0.001 * total


def test_heavy_hitter_sources(spark, data_dir):
    counts = Counter(packet["src_ip"] for packet in load_packets(data_dir))
    assert_heavy_sources(
        collect_rows(rates.approx_heavy_sources(spark, data_dir)), counts
    )


def test_finds_heavy_hitters_at_threshold_among_spoofed_sources(spark):
    packets_df = spark.range(0, 400_000, 1, 16).selectExpr(
        """CASE WHEN id % 200 < 30 THEN concat('exactly heavy ', id % 200)
                WHEN id % 200 = 30 AND id < 319000 THEN 'just too light'
                ELSE string(id) END AS src_ip"""
    )
    assert_heavy_sources(
        collect_rows(find_heavy_hitter_sources(packets_df)),
        Counter(row["src_ip"] for row in collect_rows(packets_df)),
    )
