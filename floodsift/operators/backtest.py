"""Backtest detectors by comparing packets and alarms with the attack periods logged by operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from floodsift.functions.sql import literal, to_aliased_columns
from floodsift.functions.times import MICROS_PER_MINUTE, minute_start_us
from floodsift.operators.conversations import CONVERSATION_KEY
from floodsift.operators.features import with_features
from floodsift.operators.joins import Lookup
from floodsift.operators.monitoring import Detector
from floodsift.operators.rates import detect_rate_anomalies
from floodsift.operators.summaries import (
    to_flow_statistics,
    summarize_sessions,
    with_sessions,
)
from floodsift.session import run_concurrently
from floodsift.sources.storage import materialize

_SESSION_KEY = (*CONVERSATION_KEY, "session")
_TARGET_MINUTE_KEY = ("dst_ip", "minute")


def join_packets_to_periods(packets: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per packet and matching attack period, adding ``minute``, ``period_id`` and ``attack_type``.

    The range join is bucketed by minute: periods are first joined to the minutes in which their target had
    traffic, so each packet is compared only with the periods that overlap its minute.
    """
    bucketed_packets = packets.selectExpr("*", f"{minute_start_us('ts')} AS minute")
    periods_by_minute = (
        Lookup(periods.withColumnRenamed("target_ip", "dst_ip"), stored=True)
        .join(
            bucketed_packets.select(*_TARGET_MINUTE_KEY).distinct(),
            ["dst_ip"],
            spread_by="minute",
        )
        .filter(
            f"minute < unix_micros(ended_at) AND minute + {MICROS_PER_MINUTE} > unix_micros(started_at)"
        )
    )
    candidates = Lookup(periods_by_minute).join(
        bucketed_packets, _TARGET_MINUTE_KEY, spread_by="seq"
    )
    return candidates.filter("ts >= started_at AND ts < ended_at").drop(
        "started_at", "ended_at"
    )


def _evaluate_detector(
    detector_name: str,
    alarms: DataFrame,
    join_keys: Sequence[str],
    covered_counts: DataFrame,
    periods: DataFrame,
) -> DataFrame:
    """Compute one detector's metrics per attack period.

    ``alarms`` holds ``join_keys`` and ``raised_us`` for each alarm. Unmatched alarms get a null ``period_id``.
    """
    counts_by_key = covered_counts.groupBy("period_id", *join_keys).agg(
        *to_aliased_columns(packets="sum(packets)")
    )
    totals = (
        counts_by_key.join(alarms, list(join_keys), "full")
        .groupBy("period_id")
        .agg(
            *to_aliased_columns(
                covered="sum(packets)",
                caught="sum(nvl2(raised_us, packets, 0))",
                alarms="count(raised_us)",
                first_us="min(raised_us)",
            )
        )
    )
    logged_periods = periods.selectExpr(
        "period_id", "attack_type", "unix_micros(started_at) AS started_us"
    )
    null_period = periods.sparkSession.sql(
        "SELECT bigint(NULL), string(NULL), bigint(NULL)"
    )
    return (
        totals.unionByName(logged_periods.union(null_period), allowMissingColumns=True)
        .groupBy(*to_aliased_columns(detector=literal(detector_name)), "period_id")
        .agg(
            *to_aliased_columns(
                attack_type="max(attack_type)",
                covered_packets="nvl2(period_id, coalesce(max(covered), 0), NULL)",
                caught_packets="nvl2(period_id, coalesce(max(caught), 0), NULL)",
                alarm_count="coalesce(max(alarms), 0)",
                delay_us="max(first_us) - max(started_us)",
            )
        )
    )


def backtest_detectors(
    packets: DataFrame, periods: DataFrame, detector: Detector, timeout_us: int
) -> DataFrame:
    """Return covered and detected packet counts, alarm count and time to first alarm per detector and period.

    The flow model raises an alarm when a DDoS session times out, and the rate rule when an anomalous
    minute ends. Each detector's row with a null ``period_id`` counts its false positives.
    """
    sessionized = with_sessions(packets, timeout_us)

    def count_covered_packets() -> DataFrame:
        packets_with_dst = sessionized.selectExpr(
            *_SESSION_KEY, "seq", "ts", "if(from_a, b_ip, a_ip) AS dst_ip"
        )
        grouped = join_packets_to_periods(packets_with_dst, periods).groupBy(
            "period_id", *_SESSION_KEY, *_TARGET_MINUTE_KEY
        )
        return materialize(grouped.agg(*to_aliased_columns(packets="count(*)")))

    covered_counts, summaries = run_concurrently(
        packets.sparkSession,
        [count_covered_packets, lambda: summarize_sessions(sessionized)],
    )
    sessions = to_flow_statistics(
        summaries, *(name for name in _SESSION_KEY if name != "protocol")
    )
    flow_alarms = (
        detector.model.classify(with_features(sessions, detector.monitored))
        .filter("predicted_label = 1")
        .selectExpr(*_SESSION_KEY, f"unix_micros(end_ts) + {timeout_us} AS raised_us")
    )
    rate_alarms = detect_rate_anomalies(packets).selectExpr(
        "dst_ip",
        "unix_micros(minute_start) AS minute",
        f"unix_micros(minute_start) + {MICROS_PER_MINUTE} AS raised_us",
    )
    return _evaluate_detector(
        "flow_model", flow_alarms, _SESSION_KEY, covered_counts, periods
    ).union(
        _evaluate_detector(
            "rate_anomaly", rate_alarms, _TARGET_MINUTE_KEY, covered_counts, periods
        )
    )
