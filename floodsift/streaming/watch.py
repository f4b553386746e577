"""Entry points that run the streaming jobs on folders of incoming Parquet or JSON Lines files.

A backlog is processed in batches of ``max_batch_bytes``, oldest file first, so packet files must be
written in arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floodsift.errors import UnusableInput
from floodsift.learning.deployment import load_classifier, load_detector
from floodsift.learning.windows import WindowModel
from floodsift.operators.flows import FLOW_TIMEOUT_SECONDS
from floodsift.operators.rates import SlidingWindows
from floodsift.operators.subnets import MonitoredNetworks
from floodsift.sources.tables import read_files, stream_files
from floodsift.streaming import detection, floods, packets, service
from floodsift.streaming.arrivals import DEFAULT_WAIT_SECONDS, nullify_future_timestamps
from floodsift.streaming.replay import has_replay_output
from floodsift.streaming.service import DASHBOARD_REFRESH_SECONDS

Queries = list[StreamingQuery]

DEFAULT_INTERVAL_SECONDS = 10
DEFAULT_BATCH_BYTES = 8 << 30


def _read_input_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    output: str,
    file_format: str,
    limit: int,
) -> DataFrame:
    if has_replay_output(spark, output):
        raise UnusableInput(
            f"{output} holds a backfill, whose stream has ended; watch into another output."
        )
    return stream_files(spark, folder, table, file_format, limit)


def packet_ingest(
    spark: SparkSession,
    packet_folder: str,
    output: str,
    file_format: str = "parquet",
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Queries:
    """Ingest incoming packets into a table exactly once."""
    stream = _read_input_stream(
        spark, packet_folder, "packets", output, file_format, max_batch_bytes
    )
    return packets.start_packet_ingest(stream, output, interval_seconds)


def flow_features(
    spark: SparkSession,
    packet_folder: str,
    subnet_path: str,
    output: str,
    file_format: str = "parquet",
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Queries:
    """Incrementally update a table of flows and their features."""
    monitored = MonitoredNetworks.from_settings(
        read_files(spark, subnet_path, "monitored_subnets")
    )
    stream = _read_input_stream(
        spark, packet_folder, "packets", output, file_format, max_batch_bytes
    )
    return packets.start_flow_features(stream, monitored, output, interval_seconds)


def flow_sessions(
    spark: SparkSession,
    packet_folder: str,
    output: str,
    file_format: str = "parquet",
    timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Queries:
    """Append each flow to a table once its idle timeout expires."""
    stream = _read_input_stream(
        spark, packet_folder, "packets", output, file_format, max_batch_bytes
    )
    sanitized = nullify_future_timestamps(stream, wait_seconds)
    return packets.start_flow_sessions(
        sanitized, output, timeout_seconds, wait_seconds, interval_seconds
    )


def window_metrics(
    spark: SparkSession,
    packet_folder: str,
    output: str,
    file_format: str = "parquet",
    seconds: float = 10,
    slide_seconds: float = 5,
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Queries:
    """Append the rates, SYN ratio and source entropy of each closed window to a table."""
    stream = _read_input_stream(
        spark, packet_folder, "packets", output, file_format, max_batch_bytes
    )
    sanitized = nullify_future_timestamps(stream, wait_seconds)
    windows = SlidingWindows(seconds, slide_seconds)
    return packets.start_window_metrics(
        sanitized, output, windows, wait_seconds, interval_seconds
    )


def flood_alerts(
    spark: SparkSession,
    frame_folder: str,
    model_path: str,
    output: str,
    file_format: str = "parquet",
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
    loaded_packets_per_s: float = floods.HIGH_LOAD_PACKETS_PER_S,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Queries:
    """Classify each target's closed windows with a saved window model, assign risk tiers and alert on high risk."""
    model = WindowModel.load(spark, model_path)
    stream = _read_input_stream(
        spark, frame_folder, "capture_frames", output, file_format, max_batch_bytes
    )
    sanitized = nullify_future_timestamps(stream, wait_seconds)
    return floods.start_flood_alerts(
        sanitized, model, output, wait_seconds, loaded_packets_per_s, interval_seconds
    )


def detect_and_alert(
    spark: SparkSession,
    packet_folder: str,
    model_path: str,
    subnet_path: str,
    output: str,
    file_format: str = "parquet",
    timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Queries:
    """Classify each flow once its idle timeout expires, and write its record, audit log entry and any alert."""
    detector = load_detector(spark, model_path, subnet_path)
    stream = _read_input_stream(
        spark, packet_folder, "packets", output, file_format, max_batch_bytes
    )
    sanitized = nullify_future_timestamps(stream, wait_seconds)
    return detection.start_detection(
        sanitized, detector, output, timeout_seconds, wait_seconds, interval_seconds
    )


def request_ingest(
    spark: SparkSession,
    request_folder: str,
    model_path: str,
    output: str,
    file_format: str = "parquet",
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Queries:
    """Ingest posted and sample flows, write their alerts and quarantine invalid requests."""
    model = load_classifier(spark, model_path)
    stream = _read_input_stream(
        spark, request_folder, "api_requests", output, file_format, max_batch_bytes
    )
    return service.start_request_ingest(stream, model, output, interval_seconds)


def alert_status(
    spark: SparkSession,
    alert_path: str,
    update_folder: str,
    output: str,
    file_format: str = "parquet",
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Queries:
    """Merge incoming status updates into a copy of the stored alerts."""
    updates = _read_input_stream(
        spark, update_folder, "alert_updates", output, file_format, max_batch_bytes
    )
    return service.start_alert_status(
        read_files(spark, alert_path, "alerts"), updates, output, interval_seconds
    )


def dashboard_summary(
    spark: SparkSession,
    record_folder: str,
    alert_folder: str,
    update_folder: str,
    output: str,
    file_format: str = "parquet",
    interval_seconds: float = DASHBOARD_REFRESH_SECONDS,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> Queries:
    """Publish the five dashboard counts as records, alerts and status updates arrive."""
    folders = {
        "traffic_records": record_folder,
        "alerts": alert_folder,
        "alert_updates": update_folder,
    }
    streams = (
        _read_input_stream(spark, path, name, output, file_format, max_batch_bytes)
        for name, path in folders.items()
    )
    return service.start_dashboard_summary(*streams, output, interval_seconds)


def await_queries(spark: SparkSession, queries: Queries, once: bool = False) -> None:
    """Block until any query terminates or, with ``once``, all available data is processed, then stop the queries."""
    try:
        if once:
            for query in queries:
                query.processAllAvailable()
        else:
            spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()
