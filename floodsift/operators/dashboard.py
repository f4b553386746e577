"""Summary metrics, feeds and search queries for the monitoring dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    desc,
    explode,
    lit,
    lower,
    row_number,
    when,
)

from floodsift.errors import UnusableInput
from floodsift.functions.numbers import is_finite, safe_divide
from floodsift.functions.sql import literal, to_aliased_columns, is_in
from floodsift.functions.text import contains_any
from floodsift.functions.times import format_iso_timestamp, to_utc_ntz
from floodsift.operators.alerts import ACTIVE_STATUSES, IS_ATTACK, current_alerts
from floodsift.schemas import ALERT_COLUMNS
from floodsift.sources.tables import create_local_dataframe

DEFAULT_FEED_LENGTH = 50
MAX_FEED_LENGTH = 500
NO_FILTER = "ALL"

# Keywords that classify a source_type as live or sample traffic. Live takes precedence.
LIVE_KEYWORDS = ("live", "wifi", "wi-fi")
SAMPLE_KEYWORDS = ("sample", "dataset", "test", "benchmark")

SOURCE_CLASS = f"""CASE WHEN {contains_any("source_type", LIVE_KEYWORDS)} THEN 'live'
                        WHEN {contains_any("source_type", SAMPLE_KEYWORDS)} THEN 'sample'
                        ELSE 'unlabeled' END"""

# The summary counts use exact string matching, unlike the alert rule.
TRAFFIC_COUNTS = {
    "total_traffic": "count(*)",
    "normal_count": "count_if(prediction = 'Normal')",
    "ddos_count": "count_if(prediction = 'DDoS')",
    "high_risk_count": "count_if(risk_level = 'HIGH')",
}
SUMMARY_COLUMNS = (*TRAFFIC_COUNTS, "active_alerts")

_NEWEST_FIRST = "OVER (ORDER BY created_at DESC, id DESC)"


def sum_partial_counts(*partial_dfs: DataFrame) -> DataFrame:
    """Sum partial counts into one summary row. Each input may have a subset of the columns."""
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_dfs
    )
    return unioned_df.select(
        *to_aliased_columns(
            **{name: f"coalesce(sum({name}), 0)" for name in SUMMARY_COLUMNS}
        )
    )


def summary(records: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the five summary counts with a single scan of each table."""
    active_count_df = alerts.select(
        *to_aliased_columns(
            active_alerts=f"count_if({is_in('status', ACTIVE_STATUSES)})"
        )
    )
    return sum_partial_counts(
        records.select(*to_aliased_columns(**TRAFFIC_COUNTS)), active_count_df
    )


def get_latest_rows(df: DataFrame, limit: int = DEFAULT_FEED_LENGTH) -> DataFrame:
    """Return the latest rows with a 1-based ``position``. ``limit`` is clamped to [1, ``MAX_FEED_LENGTH``]."""
    if isinstance(limit, bool) or not isinstance(limit, int):
        raise UnusableInput(f"The limit must be an integer, not {limit!r}.")
    latest_df = df.orderBy(desc("created_at"), desc("id")).limit(
        min(max(limit, 1), MAX_FEED_LENGTH)
    )
    return latest_df.selectExpr(
        "id", f"row_number() {_NEWEST_FIRST} AS position", "* EXCEPT (id)"
    )


def build_panels(
    records: DataFrame, alerts: DataFrame, limit: int = DEFAULT_FEED_LENGTH
) -> DataFrame:
    """Union a store's traffic feed, alert feed and summary, labeled by ``panel``.

    Rows created by a request are flagged as ``added``, use the request ID as ``origin_id``, and sort first on ties.
    """
    request_ids_df = records.filter("origin = 'request'").selectExpr(
        "id", "origin_no AS request_id"
    )
    newest_first = [desc(name) for name in ("created_at", "added", "origin_id")]

    def build_feed(panel: str, df: DataFrame, display_col: str) -> DataFrame:
        flagged_df = df.selectExpr(
            "*",
            "request_id IS NOT NULL AS added",
            "coalesce(request_id, id) AS origin_id",
        )
        return (
            flagged_df.orderBy(*newest_first)
            .limit(limit)
            .select(
                lit(panel).alias("panel"),
                row_number().over(Window.orderBy(*newest_first)).alias("position"),
                *(
                    "added",
                    "origin_id",
                    "created_at",
                    "source_ip",
                    "destination_ip",
                    "risk_level",
                    display_col,
                ),
            )
        )

    panel_dfs = [
        build_feed(
            "traffic",
            records.selectExpr(
                "*", "if(origin = 'request', origin_no, NULL) AS request_id"
            ),
            "prediction",
        ),
        build_feed("alerts", alerts.join(request_ids_df, "id", "left"), "status"),
        summary(records, alerts).selectExpr("'summary' AS panel", "1 AS position", "*"),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panel_dfs
    )


def get_recent_alerts(
    alerts: DataFrame, updates: DataFrame, limit: int = DEFAULT_FEED_LENGTH
) -> DataFrame:
    """Return the latest alerts with their current status, aggregating only the updates for those alerts."""
    latest_alerts_df = get_latest_rows(alerts, limit)
    matched_updates_df = updates.join(
        broadcast(latest_alerts_df.selectExpr("id AS alert_id")),
        "alert_id",
        "left_semi",
    )
    return current_alerts(latest_alerts_df, matched_updates_df).select(
        "id", "position", *ALERT_COLUMNS
    )


def _passes(term: str, search_cols: Sequence[str], filters: dict[str, str]) -> Column:
    lowercase_term = lower(lit(term))
    matches_term = reduce(
        or_,
        (
            F.expr(f"lower(string({name}))").contains(lowercase_term)
            for name in search_cols
        ),
    )
    return reduce(
        and_,
        (
            F.expr(expr) == value
            for expr, value in filters.items()
            if value != NO_FILTER
        ),
        matches_term,
    )


@dataclass(frozen=True)
class TrafficSearch:
    """A case-insensitive substring search over traffic records. Set a filter to ``ALL`` to disable it."""

    term: str = ""
    prediction: str = NO_FILTER
    risk: str = NO_FILTER
    source_class: str = NO_FILTER

    def condition(self) -> Column:
        return _passes(
            self.term,
            ["id", "source_ip", "destination_ip", "protocol"],
            {
                "upper(prediction)": self.prediction,
                "upper(risk_level)": self.risk,
                SOURCE_CLASS: self.source_class,
            },
        )


@dataclass(frozen=True)
class AlertSearch:
    """A case-insensitive substring search over alerts. Set a filter to ``ALL`` to disable it."""

    term: str = ""
    status: str = NO_FILTER
    risk: str = NO_FILTER

    def condition(self) -> Column:
        return _passes(
            self.term,
            ["id", "message", "source_ip", "destination_ip"],
            {"upper(status)": self.status, "upper(risk_level)": self.risk},
        )


def search(df: DataFrame, searches: Sequence[TrafficSearch | AlertSearch]) -> DataFrame:
    """Run multiple searches in a single scan, returning one row per match with a 1-based ``search_no``."""
    matches = array(
        *(
            when(query.condition(), search_no)
            for search_no, query in enumerate(searches, 1)
        )
    )
    return df.select(explode(matches).alias("search_no"), "*").filter(
        "search_no IS NOT NULL"
    )


def paginate_history(
    records: DataFrame, query: TrafficSearch, page_size: int = 10
) -> DataFrame:
    """Paginate the history table. As in the dashboard, only the latest ``DEFAULT_FEED_LENGTH`` records are searched."""
    if page_size < 1:
        raise UnusableInput("A page must hold at least one record.")
    return (
        get_latest_rows(records)
        .filter(query.condition())
        .selectExpr(
            "*",
            f"row_number() {_NEWEST_FIRST} - 1 AS before",
            "count(*) OVER () AS matches",
        )
        .selectExpr(
            "id",
            "created_at",
            f"int(before div {page_size} + 1) AS page_no",
            f"int(before % {page_size} + 1) AS position_on_page",
            f"int(ceil(matches / {page_size})) AS total_pages",
        )
    )


def compute_traffic_breakdowns(records: DataFrame) -> DataFrame:
    """Count records by prediction, by risk level and by source class."""
    default_buckets_df = create_local_dataframe(
        records.sparkSession,
        [("risk", level, 0) for level in ("HIGH", "MEDIUM", "LOW")]
        + [
            ("source", source_class, 0)
            for source_class in ("live", "sample", "unlabeled")
        ],
        "dimension STRING, bucket STRING, record_count BIGINT",
    )
    return (
        records.groupBy("prediction", "risk_level", "source_type")
        .agg(*to_aliased_columns(record_count="count(*)"))
        .selectExpr(
            f"""stack(3,
                'prediction', CASE upper(prediction) WHEN 'DDOS' THEN 'DDoS' WHEN 'NORMAL' THEN 'Normal' END,
                'risk', coalesce(nullif(upper(risk_level), ''), 'LOW'),
                'source', {SOURCE_CLASS}) AS (dimension, bucket)""",
            "record_count",
        )
        .filter("bucket IS NOT NULL")
        .unionByName(default_buckets_df)
        .groupBy("dimension", "bucket")
        .agg(*to_aliased_columns(record_count="sum(record_count)"))
    )


def threat_heatmap(records: DataFrame) -> DataFrame:
    """Count records, attacks and distinct attack targets for each of the 168 UTC hours of the week."""
    hour_grid_df = create_local_dataframe(
        records.sparkSession,
        [(day, hour, 0, 0) for day in range(1, 8) for hour in range(24)],
        "weekday INT, hour_of_day INT, records BIGINT, attacks BIGINT",
    )
    utc_ts = to_utc_ntz("created_at")
    time_cols = to_aliased_columns(
        weekday=f"weekday({utc_ts}) + 1", hour_of_day=f"hour({utc_ts})"
    )
    return (
        records.groupBy(
            *time_cols,
            *to_aliased_columns(target=f"if({IS_ATTACK}, destination_ip, NULL)"),
        )
        .agg(*to_aliased_columns(records="count(*)", attacks=f"count_if({IS_ATTACK})"))
        .unionByName(hour_grid_df, allowMissingColumns=True)
        .groupBy("weekday", "hour_of_day")
        .agg(
            *to_aliased_columns(
                record_count="sum(records)",
                ddos_count="sum(attacks)",
                ddos_share=safe_divide("sum(attacks)", "sum(records)"),
                target_count="count(target)",
            )
        )
    )


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each record or alert as one ASCII line in the service's JSON format.

    Null fields are included. The quotes that Spark puts around NaN and infinite values are stripped.
    """
    struct_fields = ", ".join(
        "timestamp_text AS timestamp" if name == "created_at" else name
        for name in df.columns
    )
    json_expr = f"to_json(struct({struct_fields}), map('ignoreNullFields', 'false', 'writeNonAsciiCharacterAsCodePoint', 'true'))"
    if double_cols := [name for name, dtype in df.dtypes if dtype == "double"]:
        non_finite_pattern = literal(
            f'(,"(?:{"|".join(double_cols)})":)"(NaN|-?Infinity)"'
        )
        has_non_finite = " OR ".join(f"NOT {is_finite(name)}" for name in double_cols)
        json_expr = f"if({has_non_finite}, regexp_replace({json_expr}, {non_finite_pattern}, '$1$2'), {json_expr})"
    formatted_df = df.selectExpr(
        "*", f"{format_iso_timestamp('created_at')} AS timestamp_text"
    )
    return formatted_df.selectExpr("id", "timestamp_text", f"{json_expr} AS json_text")
