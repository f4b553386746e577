"""Windowed flood detection: classify windows of captured frames, assign risk tiers and alert on high-risk windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floodsift.functions.sql import literal, to_aliased_columns, is_in
from floodsift.learning.windows import WINDOW_KEY, WindowModel
from floodsift.operators.packets import frames_to_packets
from floodsift.operators.rates import compute_target_window_metrics
from floodsift.operators.raw_csv import BENIGN_LABEL
from floodsift.operators.threats import ALERT_TIERS, CONFIRMED_CONFIDENCE, risk_tier
from floodsift.sinks.batch_table import BatchTable
from floodsift.sources.storage import materialize
from floodsift.streaming.arrivals import (
    DEFAULT_WAIT_SECONDS,
    start_arrival_log,
    with_packet_watermark,
)
from floodsift.streaming.runtime import (
    format_batch_name,
    for_each_batch,
    stateful_settings,
)

HIGH_LOAD_PACKETS_PER_S = 1000


class FloodMonitor:
    """Manages the ``windows`` and ``flood_alerts`` tables. A batch's alerts are derived from its stored windows."""

    def __init__(self, spark: SparkSession, output: str):
        self.windows, self.alerts = (
            BatchTable(spark, f"{output}/{name}")
            for name in ("windows", "flood_alerts")
        )

    def store(self, scored_windows: DataFrame, batch_id: int) -> None:
        """Idempotently append a batch of closed windows and its alerts."""
        batch_name = format_batch_name(batch_id)
        self.windows.append(batch_name, scored_windows)
        high_risk = self.windows.read(batch_name).filter(
            is_in("risk_tier", ALERT_TIERS)
        )
        new_alerts = high_risk.selectExpr(
            *WINDOW_KEY, "predicted_type AS flood_type", "risk_tier", "'NEW' AS status"
        )
        self.alerts.append(batch_name, new_alerts)

    def windows_with_alert_counts(self) -> DataFrame:
        """Return every stored window with its alert count."""
        counts = (
            self.alerts.read()
            .groupBy(*WINDOW_KEY)
            .agg(*to_aliased_columns(alert_count="count(*)"))
        )
        return (
            self.windows.read()
            .join(counts, list(WINDOW_KEY), "left")
            .fillna({"alert_count": 0})
        )


def start_flood_alerts(
    frames: DataFrame,
    model: WindowModel,
    output: str,
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
    loaded_packets_per_s: float = HIGH_LOAD_PACKETS_PER_S,
    interval_seconds: float = 0,
) -> list[StreamingQuery]:
    """Store the metrics, predicted type and risk tier of each target's windows as they close.

    The model is not trained on the stream.
    """
    spark = frames.sparkSession
    monitor = FloodMonitor(frames.sparkSession, output)
    packets = frames_to_packets(frames, with_heartbeats=True)
    is_flood = f"predicted_type != {literal(BENIGN_LABEL)}"
    is_high_load = f"packets_per_s >= {loaded_packets_per_s}"
    tier = risk_tier(is_flood, is_high_load, CONFIRMED_CONFIDENCE)

    def process_batch(closed_windows: DataFrame, batch_id: int) -> None:
        # Spark commits window state only if the batch is computed, so materialize it even if it is already stored.
        monitor.store(
            model.classify(materialize(closed_windows)).selectExpr(
                "*", f"{tier} AS risk_tier"
            ),
            batch_id,
        )

    metrics = compute_target_window_metrics(
        with_packet_watermark(packets, wait_seconds), model.windows
    )
    with stateful_settings(spark):
        query = for_each_batch(
            metrics, f"{output}/checkpoints/floods", process_batch, interval_seconds
        )
    return [query, start_arrival_log(packets, output, wait_seconds, interval_seconds)]
