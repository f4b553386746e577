"""Multi-pattern search over documents, broadcasting one block of patterns at a time."""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

from floodsift.llm.documents import map_batches, require, checkpoint_and_release

BLOCK_BYTES = 16 << 20


class Index(Protocol):
    """A search index built from one block of patterns."""

    def search(self, batch: pa.RecordBatch) -> tuple:
        """Search a batch of ``doc_id`` and ``text`` rows and return the matches as a tuple of columns."""


def _split_into_blocks(df: DataFrame, depth: int = 0) -> Iterator[DataFrame]:
    """Recursively hash-partition the patterns until each block's measured size is within ``BLOCK_BYTES``."""
    total_bytes, distinct_count = df.selectExpr(
        "sum(octet_length(text) + 16L)", "count(DISTINCT xxhash64(*))"
    ).first()
    if (total_bytes or 0) <= BLOCK_BYTES:
        yield df
        return
    require(
        distinct_count > 1,
        f"A text to search for may have at most {BLOCK_BYTES:,} bytes.",
    )
    num_blocks = 5 * total_bytes // (4 * BLOCK_BYTES) + 1
    bucketed_df = df.selectExpr(
        "*", f"pmod(xxhash64({depth}, *), {num_blocks}) AS block"
    )
    for block_id in range(num_blocks):
        yield from _split_into_blocks(
            bucketed_df.filter(f"block = {block_id}").drop("block"), depth + 1
        )


def search_in_blocks(
    docs_df: DataFrame,
    patterns_df: DataFrame,
    build_index: Callable[[pa.Table], Index],
    schema: str,
) -> DataFrame:
    """Return the matches of all patterns in ``patterns_df``, whose rows should be distinct.

    Each block requires one scan of the documents, and only one block is held in memory at a time.
    """
    *earlier_blocks, last_block = _split_into_blocks(
        checkpoint_and_release(patterns_df)
    )
    sc = docs_df.sparkSession.sparkContext

    def find_matches(broadcast_index) -> DataFrame:
        return map_batches(
            docs_df, lambda batch: broadcast_index.value.search(batch), schema
        )

    match_dfs = []
    for block in earlier_blocks:
        broadcast_index = sc.broadcast(build_index(block.toArrow()))
        match_dfs.append(checkpoint_and_release(find_matches(broadcast_index)))
        broadcast_index.destroy()
    return reduce(
        DataFrame.union,
        match_dfs,
        find_matches(sc.broadcast(build_index(last_block.toArrow()))),
    )
