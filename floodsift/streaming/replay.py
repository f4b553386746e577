"""Replay every row of a stored table through a streaming job, for backfills or test runs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floodsift.errors import UnusableInput
from floodsift.operators.slices import build_range_predicates
from floodsift.session import run_concurrently
from floodsift.sources.storage import exists, make_folder, write_atomically, rename
from floodsift.sources.tables import read_table, stream_files
from floodsift.streaming.arrivals import DEFAULT_WAIT_SECONDS, END_OF_STREAM

DEFAULT_DELIVERIES = 3

# A batch may come from only a few of the table's files; small row groups let all cores read it in parallel.
_ROWS_PER_SPLIT = 100_000


def has_replay_output(spark: SparkSession, folder: str) -> bool:
    """Return whether a replay has written to the folder."""
    return exists(spark, f"{folder}/replay")


class TableReplay:
    """Range-partitions a table on its first column into batches, delivered to an inbox folder one at a time.

    The range boundaries depend only on the table, so a replay into the same folder resumes where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        folder: str,
        num_batches: int,
    ):
        if exists(spark, f"{folder}/checkpoints") and not has_replay_output(
            spark, folder
        ):
            raise UnusableInput(
                f"{folder} belongs to a live stream, which a replay would end; choose another output."
            )
        self.spark = spark
        self.table = table
        self.folder = f"{folder}/replay/{table}"
        self.rows = read_table(spark, data_dir, table)
        self.conditions = build_range_predicates(
            self.rows, self.rows.columns[0], num_batches
        )
        make_folder(spark, f"{self.folder}/inbox")
        run_concurrently(
            spark, [partial(self._prepare, number) for number in range(num_batches)]
        )

    def _delivery(self, number: int) -> DataFrame:
        return self.rows.filter(self.conditions[number])

    def _prepare(self, number: int) -> None:
        if not any(
            exists(self.spark, f"{self.folder}/{subfolder}/{number}")
            for subfolder in ("outbox", "inbox")
        ):
            writer = self._delivery(number).write.option(
                "parquet.block.row.count.limit", _ROWS_PER_SPLIT
            )
            write_atomically(
                self.spark, f"{self.folder}/outbox/{number}", writer.parquet
            )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the rows delivered to the inbox."""
        return stream_files(self.spark, f"{self.folder}/inbox", self.table)

    def deliver(self, number: int) -> None:
        """Atomically move a batch's files into the inbox."""
        if not exists(self.spark, f"{self.folder}/inbox/{number}"):
            rename(
                self.spark,
                f"{self.folder}/outbox/{number}",
                f"{self.folder}/inbox/{number}",
            )


class PacketReplay(TableReplay):
    """Replays packets or frames in arrival order. The last batch includes an end-of-stream heartbeat."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        num_batches: int,
        table: str = "packets",
    ):
        super().__init__(spark, data_dir, table, folder, num_batches)

    def _delivery(self, number: int) -> DataFrame:
        packets = super()._delivery(number)
        if number < len(self.conditions) - 1:
            return packets
        return packets.unionByName(
            self.spark.sql(f"SELECT {END_OF_STREAM} AS ts"), allowMissingColumns=True
        )

    def sufficient_wait_seconds(self) -> float:
        """Return the default watermark delay, increased if needed so that no packet is dropped as late."""
        bound_exprs = (
            f"{agg}(if({predicate}, unix_seconds(ts), NULL))"
            for predicate in self.conditions
            for agg in ("min", "max")
        )
        bounds = [
            bound
            for bound in self.rows.selectExpr(*bound_exprs).first()
            if bound is not None
        ]
        min_times, max_times = bounds[0::2], bounds[1::2]
        delays = (
            max(max_times[:number]) - min_times[number] + 2
            for number in range(1, len(min_times))
        )
        return max([DEFAULT_WAIT_SECONDS, *delays])


def run_replays(queries: Sequence[StreamingQuery], *replays: TableReplay) -> None:
    """Deliver each batch and wait for the queries to process it. Stop the queries after the last batch."""
    try:
        for number in range(len(replays[0].conditions)):
            for replay in replays:
                replay.deliver(number)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
