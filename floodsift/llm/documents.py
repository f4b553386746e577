"""Shared helpers and input conventions for document operators.

* Null text is treated as empty, text is never truncated, and empty input produces an empty result.
* Only ``doc_id`` and ``text`` are read. Other columns may contain nulls and have any name.
* Operators that evaluate each text independently process every row, regardless of its ID.
* Operators that compare or split documents require unique IDs. They call
  :func:`deduplicate_by_id`, which logs a warning if it drops any rows.
"""

import logging
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floodsift.errors import UnusableInput, require_columns
from floodsift.llm.words import BATCH_BYTES, iter_batch_slices
from floodsift.operators.joins import Lookup
from floodsift.session import session_settings
from floodsift.shipping import ship_package
from floodsift.sources.storage import materialize

_RESERVED_COLUMNS = ("doc_id", "text")

log = logging.getLogger(__name__)


def require(condition: bool, message: str) -> None:
    """Raise ``UnusableInput`` with ``message`` if ``condition`` is false."""
    if not condition:
        raise UnusableInput(message)


def _rename_extra_columns(docs: DataFrame) -> DataFrame:
    require_columns(docs, _RESERVED_COLUMNS, "document columns")
    reserved_by_index = {docs.columns.index(name): name for name in _RESERVED_COLUMNS}
    return docs.toDF(
        *(
            reserved_by_index.get(index, f"extra_{index}")
            for index in range(len(docs.columns))
        )
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing invalid UTF-8 sequences with U+FFFD."""
    return _rename_extra_columns(docs).select(
        col("doc_id").cast("bigint"), _valid_utf8_text().alias("text")
    )


def select_content_bytes(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, content)``, where ``content`` is the raw bytes of the text."""
    return _rename_extra_columns(docs).selectExpr(
        "bigint(doc_id)", "binary(coalesce(string(text), '')) AS content"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per ID, choosing the text that sorts last."""
    df = _rename_extra_columns(docs)
    num_dropped = (
        df.groupBy("doc_id")
        .count()
        .selectExpr("sum(if(doc_id IS NULL, count, count - 1))")
        .first()[0]
    )
    if not num_dropped:
        return docs
    log.warning(
        "Rows left out because their doc_id is null or repeats another row's: %d",
        num_dropped,
    )
    max_row = max_by(struct(*df.columns), struct("text", to_json(struct(*df.columns))))
    deduplicated = (
        df.where("doc_id IS NOT NULL").groupBy("doc_id").agg(max_row.alias("row"))
    )
    return checkpoint_and_release(deduplicated.select("row.*")).toDF(*docs.columns)


def filter_by_text(docs: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, preserving all columns. Does not shuffle."""
    return (
        _rename_extra_columns(docs)
        .where(predicate(_valid_utf8_text()))
        .toDF(*docs.columns)
    )


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_ids`` on ``doc_id``, preserving all columns. Small ID sets are broadcast."""
    ids = Lookup(
        checkpoint_and_release(excluded_ids.selectExpr("doc_id AS dropped_id")),
        stored=True,
    )
    return (
        _rename_extra_columns(docs)
        .join(ids.hinted(), expr("doc_id = dropped_id"), "left_anti")
        .toDF(*docs.columns)
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark clean up its upstream shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df.select("*"))


def run_in_passes(num_passes: int, build_pass: Callable[[int], DataFrame]) -> DataFrame:
    """Checkpoint each pass in turn and union the results, so only one pass's shuffle files are on disk at a time."""
    return reduce(
        DataFrame.union,
        (
            checkpoint_and_release(build_pass(pass_idx))
            for pass_idx in range(num_passes)
        ),
    )


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the size of a column in bytes, including a small per-row overhead."""
    return df.selectExpr(f"sum(octet_length({column}) + 16L)").first()[0] or 0


def estimate_group_count(df: DataFrame, column: str, group_bytes: int) -> int:
    """Estimate the number of groups needed for each to hold about ``group_bytes`` of ``column``."""
    return total_bytes(df, column) // group_bytes + 1


def make_table_builder(schema: str) -> Callable[..., pa.Table]:
    """Return an executor-side function that builds an Arrow table with ``schema`` from columns (empty if none)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda *columns: (
        pa.table(list(columns), schema=arrow_schema)
        if columns
        else arrow_schema.empty_table()
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], tuple],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``transform`` to Arrow batches containing about ``batch_bytes`` of ``text`` each."""
    ship_package(df.sparkSession)
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], batch_bytes):
                yield from build_table(*transform(batch[batch_slice])).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    dfs: list[DataFrame], keys: list[str], transform: Callable[..., tuple], schema: str
) -> DataFrame:
    """Apply ``transform`` to each group of one DataFrame or cogroup of two. The caller must bound group sizes."""
    ship_package(dfs[0].sparkSession)
    build_table = make_table_builder(schema)
    # Re-alias the columns to avoid ambiguous references when one DataFrame derives from the other.
    grouped = [df.toDF(*df.columns).groupBy(*keys) for df in dfs]
    if len(grouped) == 1:
        return grouped[0].applyInArrow(
            lambda group: build_table(*transform(group)), schema
        )
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(lambda left, right: build_table(*transform(left, right)), schema)
    )
