"""Parquet tables written in atomic batches, so that an interrupted job can be safely rerun."""

import math
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floodsift.functions.sql import literal
from floodsift.operators.joins import Lookup
from floodsift.operators.slices import over
from floodsift.session import run_concurrently
from floodsift.sources.storage import exists, list_names, write_atomically


class BatchTable:
    """An append-only table with one ``batch=<name>`` folder per write.

    Only one writer at a time is supported: it lists the folder once, then tracks new batches in memory.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ):
        """If ``schema`` is omitted, it is inferred from the files, so reading requires at least one batch."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._known_to_writer: list[str] | None = None

    def _folder(self, name: str) -> str:
        return f"{self.path}/batch={name}"

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        return list(
            self._known_to_writer or list_names(self.spark, self.path, "batch=")
        )

    def has(self, name: str) -> bool:
        """Return whether the named batch has been committed."""
        return exists(self.spark, self._folder(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append a batch, unless an earlier attempt already committed it."""
        self.schema = self.schema or df.schema
        if not self.has(name):
            existing_batches = self.batches()
            write_atomically(self.spark, self._folder(name), df.write.parquet)
            self._known_to_writer = sorted([*existing_batches, name])

    def read(self, *names: str) -> DataFrame:
        """Read the named batches, or all batches if no names are given."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*map(self._folder, names or self.batches()))


class UniqueTable(BatchTable):
    """A batch table that deduplicates by key across batches, including replayed and late-arriving rows.

    The first key column is numeric and generally increasing, and each batch name ends with its min and
    max. Incoming rows are checked only against batches with an overlapping range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        dated_by: str | None = None,
    ):
        """With ``dated_by``, a timestamp key column, a writer also prunes its own batches that predate all new rows."""
        super().__init__(spark, path, schema)
        self.key, self.dated_by = list(key), dated_by
        self._latest_us: dict[str, int] = {}

    def _touched_batches(self, low: int, high: int, earliest_us: int) -> list[str]:
        recent_batches = (
            name
            for name in self.batches()
            if self._latest_us.get(name, math.inf) >= earliest_us
        )
        key_ranges = {
            name: [int(bound) for bound in name.split("_")[-2:]]
            for name in recent_batches
        }
        return [
            name
            for name, (min_key, max_key) in key_ranges.items()
            if min_key <= high and low <= max_key
        ]

    def add(
        self,
        df: DataFrame,
        name: str = "",
        complete: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows with new keys. ``df`` must already be distinct; ``complete`` may add columns before the write."""
        leading_key = self.key[0]
        time_us_expr = f"unix_micros({self.dated_by})" if self.dated_by else "0"
        low, high, earliest_us, latest_us = df.selectExpr(
            f"coalesce(min({leading_key}), 0)",
            f"coalesce(max({leading_key}), -1)",
            f"coalesce(min({time_us_expr}), 0)",
            f"coalesce(max({time_us_expr}), 0)",
        ).first()
        if overlapping_batches := self._touched_batches(low, high, earliest_us):
            existing_df = self.read(*overlapping_batches).filter(
                f"{leading_key} >= {low} AND {leading_key} <= {high}"
            )
            df = df.join(existing_df.select(*self.key), self.key, "left_anti").select(
                *df.columns
            )
        batch_name = f"{name or uuid.uuid4().hex}_{low}_{high}"
        if not self.has(batch_name):
            self.append(batch_name, complete(df) if complete else df)
            self._latest_us[batch_name] = latest_us


class KeyedTable:
    """A merge-on-read table updated by key through labeled upserts. The first key column must be numeric.

    An upsert writes only the changed rows, sorted by key, and readers keep the latest version of each key.
    Beyond ``MAX_CHANGE_SETS``, an upsert also compacts the most recent batches, stopping at one much larger
    than all later ones combined. A large table is therefore fully rewritten only once the changes reach half
    its size, at which point ``retired`` rows are dropped. Batches replaced by compaction are no longer read.
    """

    MAX_CHANGE_SETS = 15
    MAX_LISTED_KEYS = 256

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], retired: str = "false"
    ):
        self.versions = BatchTable(spark, path)
        self.key = list(key)
        self.retired = retired

    def labels(self) -> list[str]:
        """Return the labels of all committed upserts, oldest first."""
        return [unquote(name.split("-", 2)[2]) for name in self.versions.batches()]

    @staticmethod
    def _writes_in(name: str) -> range:
        """Return the range of version numbers that a batch covers."""
        version, kind, _ = name.split("-", 2)
        return range(
            int({"whole": 0, "changes": version}.get(kind, kind.removeprefix("since"))),
            int(version) + 1,
        )

    def _live_versions(self) -> list[str]:
        live = []
        for name in reversed(self.versions.batches()):
            if not live or self._writes_in(name).stop <= self._writes_in(live[0]).start:
                live.insert(0, name)
        return live

    def _newest(
        self, version_dfs: list[DataFrame], among: Lookup | None = None
    ) -> DataFrame:
        numbered_dfs = (
            df.selectExpr("*", f"{index} AS version")
            for index, df in enumerate(version_dfs)
        )
        union_df = reduce(DataFrame.unionByName, numbered_dfs)
        if among:
            union_df = union_df.filter(self._page_filter(among)).join(
                among.hinted(), among.rows.columns, "left_semi"
            )
        if len(version_dfs) > 1:
            union_df = union_df.selectExpr(
                "*", f"max(version) {over(self.key)} AS newest"
            ).filter("version = newest")
        return union_df.select(*version_dfs[0].columns)

    def _page_filter(self, among: Lookup) -> str:
        """Build a pushdown predicate on the key values or their range, so Parquet can skip non-matching pages."""
        leading_key = self.key[0]
        if among.count <= self.MAX_LISTED_KEYS:
            return (
                " OR ".join(
                    f"{leading_key} = {literal(row[leading_key])}"
                    for row in among.rows.collect()
                )
                or "false"
            )
        low, high = among.rows.selectExpr(
            f"min({leading_key})", f"max({leading_key})"
        ).first()
        return f"{leading_key} >= {low} AND {leading_key} <= {high}"

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally semi-joined on the key columns in ``among``."""
        version_dfs = [self.versions.read(name) for name in self._live_versions()]
        return self._newest(
            version_dfs, None if among is None else Lookup(among.distinct())
        )

    def with_superseded(self) -> DataFrame:
        """Return current rows and uncompacted superseded rows. This is a plain scan, so filters are pushed down."""
        return self.versions.read(*self._live_versions())

    def last_written(self) -> DataFrame:
        """Return the rows of the latest upsert, including those from any batches it compacted."""
        return self.versions.read(self.versions.batches()[-1])

    def _worth_absorbing(self, live: list[str]) -> list[str]:
        row_counts = run_concurrently(
            self.versions.spark, [self.versions.read(name).count for name in live]
        )
        start = len(live) - 1
        while start and row_counts[start - 1] <= 2 * sum(row_counts[start:]):
            start -= 1
        return live[start:]

    def upsert(self, label: str, changed: DataFrame) -> None:
        """Insert or replace rows. The rows and the label are committed atomically."""
        live = self._live_versions()
        if len(live) <= self.MAX_CHANGE_SETS:
            self._write("changes" if live else "whole", label, changed)
            return
        to_compact = self._worth_absorbing(live)
        version_dfs = [self.versions.read(name) for name in to_compact]
        if to_compact == live:
            self._write(
                "whole",
                label,
                self._newest(
                    [self._newest(version_dfs).filter(f"NOT ({self.retired})"), changed]
                ),
            )
        else:
            self._write(
                f"since{self._writes_in(to_compact[0]).start}",
                label,
                self._newest([*version_dfs, changed]),
            )

    def _write(self, kind: str, label: str, df: DataFrame) -> None:
        batch_names = self.versions.batches()
        version = self._writes_in(batch_names[-1]).stop if batch_names else 0
        self.versions.append(
            f"{version:010d}-{kind}-{quote(label, safe='')}",
            df.sortWithinPartitions(self.key[0]),
        )
