"""Exact token counts for texts of any length, using overlapping chunks.

Long texts are split into overlapping chunks, which separate tasks encode with offsets. Tokens near a chunk's
edge may be wrong, so adjacent chunks are merged at a stable token boundary present in both:

* The left chunk is correct up to that boundary. It is correct from its previous merge point, and the
  boundary is further from its end than the tokenizer's lookahead.
* The right chunk is correct from that boundary on. Token merges never cross a boundary, and the scan for the
  next one has no lookbehind, so the preceding text has no effect.

If two adjacent chunks share no such boundary, for example inside a very long word, the document is retried
with a larger overlap. In the worst case, this terminates once the whole document fits in one chunk.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, octet_length

from floodsift.functions.sql import to_aliased_columns
from floodsift.llm.documents import (
    map_batches,
    deduplicate_by_id,
    require,
    checkpoint_and_release,
    texts,
)
from floodsift.llm.tokenizer import Boundaries, BroadcastTokenizer
from floodsift.operators.joins import Lookup, repartition_small_input

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128

_GROWTH_FACTOR = 8
_OVERLAP_BOUNDARIES_TYPE = "MAP<STRUCT<offset: BIGINT, next_id: BIGINT>, BIGINT>"


def _single_chunk_counts(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    def count_batch_tokens(batch: pa.RecordBatch) -> tuple:
        return (
            batch["doc_id"],
            batch["n_bytes"],
            tokenizer.open().ids(batch["text"]).value_lengths(),
        )

    return map_batches(
        docs, count_batch_tokens, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    ).selectExpr("*", "1L AS n_chunks")


def _split_into_chunks(docs: DataFrame, stride: int, overlap: int) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> tuple:
        chunks = [
            (
                row["doc_id"],
                row["n_bytes"],
                chunk_index,
                row["text"][start : start + stride + overlap],
            )
            for row in batch.to_pylist()
            for chunk_index, start in enumerate(
                range(0, max(len(row["text"]) - overlap, 1), stride)
            )
        ]
        return tuple(zip(*chunks))

    schema = "doc_id BIGINT, n_bytes BIGINT, number INT, text STRING"
    return map_batches(docs, split_batch, schema).repartition("doc_id", "number")


def _find_overlap_boundaries(
    boundaries: Boundaries, start: int, overlap: int, margin: int
) -> list[tuple]:
    """Return ``((offset in overlap, next token id), preceding token count)`` for each stable boundary in an overlap."""
    offsets = boundaries.offsets - start
    stable_indices = np.flatnonzero((offsets >= margin) & (offsets <= overlap - margin))
    keys = zip(
        offsets[stable_indices].tolist(), boundaries.next_ids[stable_indices].tolist()
    )
    return list(
        dict(zip(keys, boundaries.tokens_before[stable_indices].tolist())).items()
    )


def _encode_chunks(
    chunks: DataFrame, tokenizer: BroadcastTokenizer, stride: int, overlap: int
) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> tuple:
        encoder = tokenizer.open()
        boundaries = [encoder.boundaries(text) for text in batch["text"].to_pylist()]
        heads, tails = (
            [
                _find_overlap_boundaries(chunk, start, overlap, encoder.reach)
                for chunk in boundaries
            ]
            for start in (0, stride)
        )
        return (
            batch["doc_id"],
            batch["n_bytes"],
            batch["number"],
            [chunk.n_tokens for chunk in boundaries],
            heads,
            tails,
        )

    schema = f"doc_id BIGINT, n_bytes BIGINT, number INT, n_tokens BIGINT, head {_OVERLAP_BOUNDARIES_TYPE}, tail {_OVERLAP_BOUNDARIES_TYPE}"
    return checkpoint_and_release(map_batches(chunks, encode_batch, schema))


def _merge_chunk_counts(encoded_chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document, giving null if any adjacent chunks have no merge point.

    Each chunk contributes its tokens before the merge point, minus the next chunk's tokens before that point.
    """
    next_chunks = encoded_chunks.selectExpr(
        "doc_id", "number - 1 AS number", "head AS next_head"
    )
    chunk_pairs = encoded_chunks.join(
        next_chunks, ["doc_id", "number"], "left"
    ).withColumn(
        "splice",
        expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
    )
    partial_counts = chunk_pairs.withColumn(
        "share",
        expr("if(next_head IS NULL, n_tokens, tail[splice] - next_head[splice])"),
    )
    return partial_counts.groupBy("doc_id", "n_bytes").agg(
        *to_aliased_columns(
            n_tokens="if(count(share) = count(*), sum(share), NULL)",
            n_chunks="count(*)",
        )
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Count tokens per document, returning ``doc_id, n_bytes, n_tokens`` and the number of chunks (``n_chunks``).

    The count matches tokenizing the full text without BOS/EOS tokens; null and empty texts have zero
    tokens. The tokenizer's split pattern must not use lookbehind. ``deduplicate_by_id`` runs first.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    require(
        0 < overlap_chars <= chunk_chars,
        "overlap_chars must be positive and at most chunk_chars.",
    )
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    rows = repartition_small_input(texts(deduplicate_by_id(docs))).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )
    count_dfs = [
        _single_chunk_counts(rows.filter(f"n_bytes <= {chunk_chars}"), tokenizer)
    ]
    pending_docs = rows.filter(f"n_bytes > {chunk_chars}")
    overlap = overlap_chars
    while True:
        stride = max(chunk_chars, overlap)
        merged_counts = checkpoint_and_release(
            _merge_chunk_counts(
                _encode_chunks(
                    _split_into_chunks(pending_docs, stride, overlap),
                    tokenizer,
                    stride,
                    overlap,
                )
            )
        )
        count_dfs.append(merged_counts.filter("n_tokens IS NOT NULL"))
        failed_ids = Lookup(
            merged_counts.filter("n_tokens IS NULL").select("doc_id"), stored=True
        )
        if not failed_ids.count:
            return reduce(DataFrame.unionByName, count_dfs)
        pending_docs = rows.join(failed_ids.hinted(), "doc_id")
        overlap = overlap * _GROWTH_FACTOR
