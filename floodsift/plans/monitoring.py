"""Jobs that classify captured traffic and audit the model's inputs and predictions.

``model`` is the path to a saved bundle or node table that overrides the data folder's deployed tree.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from floodsift.functions.times import seconds_to_micros
from floodsift.learning.deployment import load_classifier, load_detector
from floodsift.operators import audit, backtest
from floodsift.operators.flows import FLOW_TIMEOUT_SECONDS
from floodsift.operators.joins import repartition_small_input
from floodsift.operators.monitoring import (
    MONITORING_COLUMNS,
    Detector,
    to_live_records,
    count_flow_outcomes,
)
from floodsift.operators.packets import (
    count_frames,
    frames_to_packets,
    normalize_packets,
)
from floodsift.operators.scoring import Classifier, Trees
from floodsift.operators.summaries import (
    compute_flow_statistics,
    to_flow_statistics,
    summarize_sessions,
    with_sessions,
)
from floodsift.session import run_concurrently
from floodsift.sinks.audit_log import AuditLog
from floodsift.sinks.traffic_store import TrafficStore
from floodsift.sources.storage import materialize, resolve_output_folder
from floodsift.sources.tables import (
    create_local_dataframe,
    read_files,
    read_labeled_flows,
    read_model_nodes,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)


def detector_of(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> Detector:
    """Load a detector for the data folder's monitored subnets, using ``model`` or the deployed tree."""
    return load_detector(
        spark,
        model or table_path(data_dir, "model_nodes"),
        table_path(data_dir, "monitored_subnets"),
    )


def resolve_classifier(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> Classifier:
    """Load the classifier at ``model``, defaulting to the data folder's deployed tree."""
    return load_classifier(spark, model or table_path(data_dir, "model_nodes"))


def deployed_tree(spark: SparkSession, data_dir: str) -> Trees:
    """Load the deployed decision tree from a data folder."""
    return Trees.deployed_tree(
        read_model_nodes(spark, table_path(data_dir, "model_nodes"))
    )


def analyze_packet_files(
    spark: SparkSession,
    packet_path: str,
    model_path: str,
    subnet_path: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Classify the flows in Parquet or JSON Lines packet files, using explicit model and subnet paths."""
    packets_df = normalize_packets(
        read_files(spark, packet_path, "packets", file_format)
    )
    detector, flows_df = run_concurrently(
        spark,
        [
            lambda: load_detector(spark, model_path, subnet_path),
            lambda: compute_flow_statistics(packets_df),
        ],
    )
    return detector.analyze_flows(flows_df).select(*MONITORING_COLUMNS)


def analyze_packets(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Aggregate packets into one monitoring record per flow: 20 features, prediction, confidence and risk level."""
    packet_path, nodes_path, subnet_path = (
        table_path(data_dir, name)
        for name in ("packets", "model_nodes", "monitored_subnets")
    )
    return analyze_packet_files(spark, packet_path, model or nodes_path, subnet_path)


def analyze_sessions(
    spark: SparkSession,
    data_dir: str,
    timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
    model: str | None = None,
) -> DataFrame:
    """Build one monitoring record per session, so that idle gaps do not dilute a flood's features."""
    sessionized_df = with_sessions(
        normalize_packets(read_table(spark, data_dir, "packets")),
        seconds_to_micros(timeout_seconds),
    )
    analyzed_df = detector_of(spark, data_dir, model).analyze_flows(
        to_flow_statistics(summarize_sessions(sessionized_df))
    )
    return analyzed_df.select("start_ts", *MONITORING_COLUMNS)


def backtest_detectors(
    spark: SparkSession,
    data_dir: str,
    timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
    model: str | None = None,
) -> DataFrame:
    """Backtest the flow model and the rate rule on logged attacks, reporting detections, latency and false positives."""
    packets_df, periods_df = (
        read_table(spark, data_dir, name) for name in ("packets", "attack_periods")
    )
    detector = detector_of(spark, data_dir, model)
    return backtest.backtest_detectors(
        normalize_packets(packets_df),
        periods_df,
        detector,
        seconds_to_micros(timeout_seconds),
    )


def _try_append_audit_log(audit_log: AuditLog, flows: DataFrame, name: str) -> None:
    try:
        audit_log.append(flows, name)
    except (OSError, Py4JJavaError, PySparkException):
        log.exception("The audit log could not be written; the run goes on without it")


def live_capture_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    write_audit: bool = True,
    store: bool = True,
    model: str | None = None,
) -> DataFrame:
    """Classify captured flows, log and store them, create alerts, and return summary counts."""
    detector = detector_of(spark, data_dir, model)
    frames_df = read_table(spark, data_dir, "capture_frames")
    analyzed_df = materialize(detector.analyze_packets(frames_to_packets(frames_df)))
    frame_counts, flow_counts = run_concurrently(
        spark, [count_frames(frames_df).first, count_flow_outcomes(analyzed_df).first]
    )
    counts = frame_counts.asDict() | flow_counts.asDict()
    capture_name = counts.pop("fingerprint")

    folder = resolve_output_folder(spark, output, "capture")
    audit_log = AuditLog(spark, f"{folder}/audit", write_audit)
    traffic_store = TrafficStore(spark, folder)
    valid_df = analyzed_df.filter("is_sound")
    write_tasks = [lambda: _try_append_audit_log(audit_log, valid_df, capture_name)]
    if store:
        write_tasks.append(lambda: traffic_store.add_records(to_live_records(valid_df)))
    run_concurrently(spark, write_tasks)

    counts |= {
        "records_stored": traffic_store.records.read().count(),
        "alerts_created": traffic_store.alerts.read().count(),
    }
    return create_local_dataframe(
        spark, [counts.values()], ", ".join(f"{name} BIGINT" for name in counts)
    )


def write_feature_audit_log(
    spark: SparkSession, data_dir: str, output: str | None = None, enabled: bool = True
) -> DataFrame:
    """Append each valid captured flow's features and prediction to the JSON Lines audit log, and return the log."""
    audit_log = AuditLog(
        spark, f"{resolve_output_folder(spark, output, 'capture')}/audit", enabled
    )
    packets_df = frames_to_packets(read_table(spark, data_dir, "capture_frames"))
    audit_log.append(
        detector_of(spark, data_dir).analyze_packets(packets_df).filter("is_sound")
    )
    return audit_log.read()


def replay_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore audit log entries with the deployed model to find which predictions would change."""
    audit_lines_df = repartition_small_input(read_table(spark, data_dir, "audit_lines"))
    return audit.replay_audit_log(audit_lines_df, deployed_tree(spark, data_dir))


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature drift between the audited live flows and the training data."""
    audit_lines_df = repartition_small_input(read_table(spark, data_dir, "audit_lines"))
    return audit.live_feature_drift(audit_lines_df, read_labeled_flows(spark, data_dir))
