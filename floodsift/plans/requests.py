"""Jobs that validate, score and store logged JSON requests."""

from pyspark.sql import DataFrame, SparkSession

from floodsift.operators import requests
from floodsift.operators.alerts import NEEDS_ALERT
from floodsift.plans.monitoring import resolve_classifier
from floodsift.sinks.traffic_store import TrafficStore
from floodsift.sources.storage import materialize, resolve_output_folder
from floodsift.sources.tables import read_table

_BODY_IF_REJECTED = "if(reason IS NULL, NULL, body) AS body"


def validate_feature_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each payload's 20 feature values or its first validation error, and quarantine rejected requests."""
    validated_df = requests.validate_features(
        read_table(spark, data_dir, "api_requests")
    )
    outcomes = materialize(
        validated_df.selectExpr(
            "* EXCEPT (received_at, payload, body)", _BODY_IF_REJECTED
        )
    )
    TrafficStore(
        spark, resolve_output_folder(spark, output, "requests")
    ).add_rejections(outcomes)
    return outcomes.drop("body")


def predict_requests(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Score each prediction request, or return the reason it could not be scored."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return requests.predict_requests(
        requests_df, resolve_classifier(spark, data_dir, model)
    )


def _store_outcomes(outcomes: DataFrame, output: str | None) -> DataFrame:
    spark = outcomes.sparkSession
    outcomes = materialize(outcomes.selectExpr("* EXCEPT (body)", _BODY_IF_REJECTED))
    TrafficStore(
        spark, resolve_output_folder(spark, output, "requests")
    ).add_request_outcomes(outcomes)
    return outcomes.selectExpr(
        "* EXCEPT (body)", f"{NEEDS_ALERT} IS TRUE AS alert_created"
    )


def analyze_sample_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Validate and classify submitted sample flows, store them, and create an alert for each attack."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return _store_outcomes(
        requests.process_sample_requests(
            requests_df, resolve_classifier(spark, data_dir, model)
        ),
        output,
    )


def ingest_traffic_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate flows posted by monitors, store them as live traffic, and create alerts."""
    return _store_outcomes(
        requests.process_post_requests(read_table(spark, data_dir, "api_requests")),
        output,
    )


def rule_fallback_scoring(
    spark: SparkSession,
    data_dir: str,
    flood_packets_per_s: float = 1000,
    model: str | None = None,
) -> DataFrame:
    """Fall back to a packet rate threshold for sample flows that the model cannot score."""
    requests_df = read_table(spark, data_dir, "api_requests")
    return requests.score_with_rule_fallback(
        requests_df, resolve_classifier(spark, data_dir, model), flood_packets_per_s
    )
