"""A persistent flow table, updated incrementally from packet captures."""

from pyspark.sql import DataFrame, SparkSession

from floodsift.operators.conversations import (
    HASHED_CONVERSATION_KEY,
    key_by_conversation,
)
from floodsift.operators.features import with_features
from floodsift.operators.subnets import MonitoredNetworks
from floodsift.operators.summaries import (
    SUMMARY_COLUMNS,
    merge_summaries,
    to_flow_statistics,
    summarize_slices,
)
from floodsift.schemas import MODEL_FEATURES
from floodsift.sinks.batch_table import KeyedTable


class FlowTable:
    """A table with one summary row per flow, so that earlier packets never need reprocessing."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        monitored_networks: MonitoredNetworks | None = None,
    ):
        """If ``monitored_networks`` is given, written rows also include the model features."""
        self.table = KeyedTable(spark, path, HASHED_CONVERSATION_KEY)
        self.monitored = monitored_networks

    def merged_captures(self) -> list[str]:
        """Return the names of the merged captures, oldest first."""
        return self.table.labels()

    def merge(self, capture_name: str, packets_df: DataFrame) -> None:
        """Merge normalized packets that arrived after those of all earlier captures.

        Only flows with new packets are upserted. Merging the same capture again is a no-op.
        """
        previous_captures = self.merged_captures()
        if capture_name in previous_captures:
            return
        summaries_df = summarize_slices(packets_df)
        if previous_captures:
            existing_df = self.table.current(
                among=key_by_conversation(packets_df).select("conversation_hash")
            )
            summaries_df = summaries_df.unionByName(
                existing_df.select(*SUMMARY_COLUMNS)
            )
        flows_df = merge_summaries(summaries_df)
        if self.monitored:
            statistics_df = to_flow_statistics(
                flows_df, f"struct({', '.join(SUMMARY_COLUMNS)}) AS summary"
            )
            flows_df = with_features(statistics_df, self.monitored).select(
                "summary.*", *MODEL_FEATURES
            )
        self.table.upsert(capture_name, flows_df)

    def read(self) -> DataFrame:
        """Return the current statistics for each flow, along with any stored model features."""
        current_df = self.table.current()
        return to_flow_statistics(
            current_df, *(name for name in current_df.columns if name in MODEL_FEATURES)
        )
