"""Jobs that replay stored tables through each streaming query to completion and return the final table.

``batches`` is the number of batches each table is split into; it does not affect the result.
``wait_seconds`` is the watermark delay. By default, it is long enough that no stored packet is dropped as late.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from floodsift.learning.bundle import Bundle
from floodsift.learning.windows import WindowModel
from floodsift.operators.flows import FLOW_TIMEOUT_SECONDS
from floodsift.operators.rates import SlidingWindows
from floodsift.plans.flows import load_monitored_networks
from floodsift.plans.monitoring import resolve_classifier, detector_of
from floodsift.plans.training import train_window_flood_classifier
from floodsift.schemas import FLOW_KEY, MODEL_FEATURES, RECORD_COLUMNS
from floodsift.session import run_concurrently
from floodsift.sinks.alert_book import AlertStore
from floodsift.sinks.batch_table import BatchTable
from floodsift.sinks.flow_table import FlowTable
from floodsift.sinks.traffic_store import TrafficStore
from floodsift.sources.storage import resolve_output_folder
from floodsift.sources.tables import read_table
from floodsift.streaming import detection, floods, packets, service
from floodsift.streaming.arrivals import ArrivalLog
from floodsift.streaming.replay import (
    DEFAULT_DELIVERIES,
    PacketReplay,
    TableReplay,
    run_replays,
)

log = logging.getLogger(__name__)


def _resolve_watermark_delay(replay: PacketReplay, wait_seconds: float | None) -> float:
    return replay.sufficient_wait_seconds() if wait_seconds is None else wait_seconds


def _report_late_packets(spark: SparkSession, folder: str) -> None:
    totals = ArrivalLog(spark, folder).latest()
    level = logging.WARNING if totals.late_packets else logging.INFO
    log.log(
        level,
        "%d of %d packets came later than the wait allows",
        totals.late_packets,
        totals.packets,
    )


def stream_packet_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Ingest a packet stream into a table exactly once, filling in defaults and deduplicating redelivered packets."""
    folder = resolve_output_folder(spark, output, "stream")
    replay = PacketReplay(spark, data_dir, folder, batches)
    run_replays(packets.start_packet_ingest(replay.stream(), folder), replay)
    return BatchTable(spark, f"{folder}/packets").read()


def stream_flow_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally update each flow's features from a packet stream."""
    folder = resolve_output_folder(spark, output, "stream")
    replay = PacketReplay(spark, data_dir, folder, batches)
    run_replays(
        packets.start_flow_features(
            replay.stream(), load_monitored_networks(spark, data_dir), folder
        ),
        replay,
    )
    return (
        FlowTable(spark, f"{folder}/flows")
        .read()
        .select(*FLOW_KEY, "packet_count", *MODEL_FEATURES)
    )


def stream_flow_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
    wait_seconds: float | None = None,
) -> DataFrame:
    """Sessionize a packet stream, emitting each flow once it has been idle for longer than the timeout."""
    folder = resolve_output_folder(spark, output, "stream")
    replay = PacketReplay(spark, data_dir, folder, batches)
    run_replays(
        packets.start_flow_sessions(
            replay.stream(),
            folder,
            timeout_seconds,
            _resolve_watermark_delay(replay, wait_seconds),
        ),
        replay,
    )
    _report_late_packets(spark, folder)
    return spark.read.parquet(f"{folder}/sessions")


def stream_window_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    seconds: float = 10,
    slide_seconds: float = 5,
    wait_seconds: float | None = None,
) -> DataFrame:
    """Emit packet rate, byte rate, SYN-to-ACK ratio and source entropy per sliding window of a packet stream."""
    folder = resolve_output_folder(spark, output, "stream")
    replay = PacketReplay(spark, data_dir, folder, batches)
    windows = SlidingWindows(seconds, slide_seconds)
    run_replays(
        packets.start_window_metrics(
            replay.stream(),
            folder,
            windows,
            _resolve_watermark_delay(replay, wait_seconds),
        ),
        replay,
    )
    _report_late_packets(spark, folder)
    return spark.read.parquet(f"{folder}/windows")


def stream_detect_and_alert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    timeout_seconds: float = FLOW_TIMEOUT_SECONDS,
    wait_seconds: float | None = None,
    model: str | None = None,
) -> DataFrame:
    """Monitor a packet stream: close idle flows, classify and store them, log features and create alerts."""
    folder = resolve_output_folder(spark, output, "stream")
    detector = detector_of(spark, data_dir, model)
    replay = PacketReplay(spark, data_dir, folder, batches)
    wait_seconds = _resolve_watermark_delay(replay, wait_seconds)
    run_replays(
        detection.start_detection(
            replay.stream(), detector, folder, timeout_seconds, wait_seconds
        ),
        replay,
    )
    _report_late_packets(spark, folder)
    records_df = TrafficStore(spark, folder).records_with_alert_counts()
    return records_df.selectExpr(
        *FLOW_KEY,
        "timestamp_micros(unix_micros(created_at) - bigint(rint(flow_duration * 1e6))) AS start_ts",
        "created_at AS end_ts",
        *(name for name in RECORD_COLUMNS if name not in ("created_at", *FLOW_KEY)),
        "alert_count",
    )


def stream_flood_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    wait_seconds: float | None = None,
    loaded_packets_per_s: float = floods.HIGH_LOAD_PACKETS_PER_S,
    model: str | None = None,
) -> DataFrame:
    """Assign an attack type and risk tier per target and window of a frame stream, store them, and create alerts.

    If ``model`` is omitted, the output folder's saved model is used. If there is none, one is first trained
    on all of the data folder's ``packets`` and ``attack_periods``.
    """
    folder = resolve_output_folder(spark, output, "stream")
    if not model and not Bundle.is_saved_at(spark, f"{folder}/window_model"):
        train_window_flood_classifier(spark, data_dir, folder, held_out="false")
    window_model = WindowModel.load(spark, model or f"{folder}/window_model")
    replay = PacketReplay(spark, data_dir, folder, batches, "capture_frames")
    wait_seconds = _resolve_watermark_delay(replay, wait_seconds)
    run_replays(
        floods.start_flood_alerts(
            replay.stream(), window_model, folder, wait_seconds, loaded_packets_per_s
        ),
        replay,
    )
    _report_late_packets(spark, folder)
    return floods.FloodMonitor(spark, folder).windows_with_alert_counts()


def stream_request_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
    model: str | None = None,
) -> DataFrame:
    """Stream posted and sample flows into one traffic table, creating alerts and quarantining rejected requests."""
    folder = resolve_output_folder(spark, output, "stream")
    replay = TableReplay(spark, data_dir, "api_requests", folder, batches)
    run_replays(
        service.start_request_ingest(
            replay.stream(), resolve_classifier(spark, data_dir, model), folder
        ),
        replay,
    )
    record_exprs = (
        f"int({name}) AS {name}" if name == "packet_count" else name
        for name in RECORD_COLUMNS
    )
    records_df = TrafficStore(spark, folder).records_with_alert_counts()
    return records_df.selectExpr(
        "origin_no AS request_id", *record_exprs, "alert_count"
    )


def stream_alert_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Apply a stream of status updates to alerts, handling late and duplicate updates."""
    folder = resolve_output_folder(spark, output, "stream")
    replay = TableReplay(spark, data_dir, "alert_updates", folder, batches)
    run_replays(
        service.start_alert_status(
            read_table(spark, data_dir, "alerts"), replay.stream(), folder
        ),
        replay,
    )
    return (
        AlertStore(spark, folder)
        .alerts.current()
        .select("id", "status", "last_update_id", "updated_at")
    )


def stream_dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally update the dashboard's five counts from streams of records, alerts and status updates."""
    folder = resolve_output_folder(spark, output, "stream")
    table_names = ("traffic_records", "alerts", "alert_updates")
    replays = run_concurrently(
        spark,
        [
            partial(TableReplay, spark, data_dir, name, folder, batches)
            for name in table_names
        ],
    )
    streams = (replay.stream() for replay in replays)
    run_replays(
        service.start_dashboard_summary(*streams, folder, interval_seconds=0), *replays
    )
    return service.IncrementalSummary(spark, folder).latest()
