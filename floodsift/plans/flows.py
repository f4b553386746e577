"""Jobs for packet processing, flow assembly, feature extraction and monitored networks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from floodsift.operators import features, flows, gaps, packets, subnets
from floodsift.operators.flows import FLOW_COLUMNS, FLOW_TIMEOUT_SECONDS
from floodsift.operators.slices import build_range_predicates
from floodsift.operators.subnets import MonitoredNetworks
from floodsift.operators.summaries import compute_flow_statistics
from floodsift.schemas import FLOW_KEY, MODEL_FEATURES
from floodsift.session import run_concurrently
from floodsift.sinks.flow_table import FlowTable
from floodsift.sinks.traffic_store import read_service_table
from floodsift.sources.storage import resolve_output_folder
from floodsift.sources.tables import read_table

log = logging.getLogger(__name__)


def load_monitored_networks(spark: SparkSession, data_dir: str) -> MonitoredNetworks:
    """Load the valid networks from the subnet settings in ``data_dir``."""
    return MonitoredNetworks.from_settings(
        read_table(spark, data_dir, "monitored_subnets")
    )


def normalize_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing packet fields with their default values."""
    return packets.normalize_packets(read_table(spark, data_dir, "packets"))


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode captured frames into packet records, and log how many are skipped for lacking an IPv4 layer."""
    frames = read_table(spark, data_dir, "capture_frames")
    captured_count, skipped_count = packets.count_frames(frames).first()
    log.log(
        logging.WARNING if skipped_count else logging.INFO,
        "Skipping %d of %d frames: no IPv4 layer",
        skipped_count,
        captured_count,
    )
    return packets.decode_frames(frames)


def assemble_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group packets into oriented bidirectional flows with timestamps, totals, flags and initial TCP window sizes."""
    return flows.assemble_flows(normalize_packets(spark, data_dir))


def packet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each packet's flow ID, direction and inter-arrival time, based on arrival order."""
    return gaps.packet_gaps(normalize_packets(spark, data_dir))


def late_packets(
    spark: SparkSession, data_dir: str, timeout_seconds: float = FLOW_TIMEOUT_SECONDS
) -> DataFrame:
    """List packets that arrive out of event-time order; their delays indicate the watermark delay a stream needs."""
    return gaps.late_packets(normalize_packets(spark, data_dir), timeout_seconds)


def flow_sessions(
    spark: SparkSession, data_dir: str, timeout_seconds: float = FLOW_TIMEOUT_SECONDS
) -> DataFrame:
    """Sessionize each conversation, starting a new session after any gap longer than the flow timeout."""
    return flows.flow_sessions(normalize_packets(spark, data_dir), timeout_seconds)


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20 model features of every flow."""
    normalized_packets = normalize_packets(spark, data_dir)
    statistics, networks = run_concurrently(
        spark,
        [
            lambda: compute_flow_statistics(normalized_packets),
            lambda: load_monitored_networks(spark, data_dir),
        ],
    )
    return features.with_features(statistics, networks).select(
        *FLOW_KEY, *MODEL_FEATURES
    )


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20 model features from flow snapshots with arrays of packet lengths and inter-arrival times."""
    snapshots = read_table(spark, data_dir, "flow_snapshots")
    return features.compute_snapshot_features(
        snapshots, load_monitored_networks(spark, data_dir)
    )


def parse_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the subnet settings into IPv4 and IPv6 ranges, flagging invalid entries."""
    return subnets.parse_subnets(read_table(spark, data_dir, "monitored_subnets"))


def inbound_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each destination address in the stored traffic belongs to a monitored network."""
    records = read_service_table(spark, data_dir, "traffic_records")
    return subnets.classify_destination_addresses(
        records, load_monitored_networks(spark, data_dir)
    )


def subnet_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inbound and outbound flows, packets and bytes for each monitored network."""
    totals = flows.aggregate_flow_totals(normalize_packets(spark, data_dir))
    return subnets.aggregate_subnet_traffic(
        totals, load_monitored_networks(spark, data_dir)
    )


def merge_flow_table(
    spark: SparkSession, data_dir: str, output: str | None = None, captures: int = 3
) -> DataFrame:
    """Incrementally merge captures, each an equal range of ``seq``, into a persistent flow table.

    The ranges depend only on the packets, so a rerun into the same folder resumes where it stopped.
    """
    normalized_packets = normalize_packets(spark, data_dir)
    table = FlowTable(
        spark, f"{resolve_output_folder(spark, output, 'flow-table')}/flows"
    )
    for capture_predicate in build_range_predicates(
        normalized_packets, "seq", captures
    ):
        table.merge(capture_predicate, normalized_packets.filter(capture_predicate))
    return table.read().select(*FLOW_COLUMNS)
