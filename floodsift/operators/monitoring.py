"""Convert flows to monitoring records: feature extraction, classification and per-run counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from floodsift.operators.features import ALL_FEATURES_FINITE, with_features
from floodsift.operators.scoring import Classifier
from floodsift.operators.subnets import MonitoredNetworks
from floodsift.operators.summaries import compute_flow_statistics
from floodsift.schemas import FLOW_KEY, MODEL_FEATURES

MONITORING_COLUMNS = (
    *FLOW_KEY,
    "flow_id",
    "end_ts",
    "packet_count",
    "flow_duration",
    "flow_duration_us",
    "label",
    "prediction",
    "risk_level",
    "confidence",
    *MODEL_FEATURES,
)


@dataclass(frozen=True)
class Detector:
    """A deployed model and the networks it monitors."""

    model: Classifier
    monitored: MonitoredNetworks

    def analyze_flows(self, flow_stats: DataFrame) -> DataFrame:
        """Classify each flow, returning ``MONITORING_COLUMNS`` plus ``start_ts``, ``first_seq`` and ``is_sound``.

        ``is_sound`` is true if all features are finite. Otherwise the prediction should be discarded.
        """
        scored_df = self.model.classify(with_features(flow_stats, self.monitored))
        return scored_df.selectExpr(
            "*",
            "duration_us / 1e6 AS flow_duration",
            "duration_us AS flow_duration_us",
            "predicted_label AS label",
        ).selectExpr(
            *MONITORING_COLUMNS,
            "start_ts",
            "first_seq",
            f"{ALL_FEATURES_FINITE} AS is_sound",
        )

    def analyze_packets(self, packets: DataFrame) -> DataFrame:
        """Aggregate normalized packets into flows and classify them with ``analyze_flows``."""
        return self.analyze_flows(compute_flow_statistics(packets))


def to_live_records(analyzed_df: DataFrame) -> DataFrame:
    """Convert analyzed flows to traffic records, using the last packet's timestamp so replays are deterministic."""
    return analyzed_df.selectExpr(
        "first_seq AS origin_no",
        "flow_id AS origin",
        "end_ts AS created_at",
        *FLOW_KEY,
        "flow_duration",
        "packet_count",
        "prediction",
        "risk_level",
        "confidence",
        "'live' AS source_type",
    )


def count_flow_outcomes(analyzed_df: DataFrame) -> DataFrame:
    """Return one row of flow counts by outcome, with a ``fingerprint`` hash that identifies the set of flows."""
    return analyzed_df.selectExpr(
        "count(*) AS flows_detected",
        "count_if(is_sound) AS flows_analyzed",
        "count_if(NOT is_sound) AS feature_errors",
        "count_if(is_sound AND inbound = 1) AS inbound_flows",
        "count_if(is_sound AND inbound = 0) AS outbound_flows",
        "count_if(is_sound AND prediction = 'Normal') AS normal_flows",
        "count_if(is_sound AND prediction = 'DDoS') AS ddos_flows",
        "count_if(is_sound AND risk_level = 'HIGH') AS high_risk_flows",
        "hex(coalesce(bit_xor(xxhash64(flow_id, first_seq, end_ts, packet_count)), 0)) AS fingerprint",
    )
