"""Pack tokenized documents into fixed-size sequences using first-fit decreasing.

A document is split only if it exceeds the sequence length. Chunks are hash-partitioned into groups
that are packed independently, so no task processes more than a few megabytes of text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    crc32,
    expr,
    sort_array,
    struct,
)

from floodsift.llm.arrays import lengths_to_bounds, concat_ranges, to_list_array
from floodsift.llm.documents import (
    estimate_group_count,
    map_groups,
    map_batches,
    deduplicate_by_id,
    require,
    texts,
)
from floodsift.llm.tokenizer import BroadcastTokenizer
from floodsift.operators.joins import repartition_small_input

SEQUENCE_LENGTH = 2048
END_ID = 1
GROUP_BYTES = 2 << 20

_ID_TYPE = np.dtype("<u4")
_SEQUENCES_PER_GROUP = 1 << 32


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin it fits in and return the bin indices and offsets.

    Bins are the leaves of a tournament tree whose nodes store the maximum free space in their subtree,
    so finding and updating a bin are both O(log n).
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _pieces(
    df: DataFrame, tokenizer: BroadcastTokenizer, sequence_length: int, end_id: int
) -> DataFrame:
    def tokenize_and_chunk(batch: pa.RecordBatch) -> tuple:
        encoded = tokenizer.open().ids(batch["text"])
        text_tokens = encoded.value_lengths().to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(text_tokens), end_id
        ).astype(_ID_TYPE)
        counts = text_tokens // sequence_length + 1
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        doc_tokens = np.repeat(text_tokens + 1, counts)
        starts = concat_ranges(0, counts) * sequence_length
        lengths = np.minimum(doc_tokens - starts, sequence_length)
        byte_bounds = (lengths_to_bounds(lengths) * _ID_TYPE.itemsize).astype(np.int32)
        packed = pa.Array.from_buffers(
            pa.binary(),
            len(lengths),
            [None, pa.py_buffer(byte_bounds), pa.py_buffer(ids)],
        )
        return doc_ids, starts, lengths, doc_tokens, packed

    return map_batches(
        df,
        tokenize_and_chunk,
        "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per packed chunk: ``doc_id, start, length, ids_crc32, doc_tokens, ids, sequence_id, offset``.

    ``end_id`` is appended to each document's tokens, so a null or empty text produces one token.
    ``start`` is the chunk's token offset in its document. ``ids`` holds little-endian 32-bit integers;
    if ``with_ids`` is false, only the layout is shuffled and returned. Ties on length are broken by id
    and start, so the layout depends only on the documents and the seed. Input goes through
    ``deduplicate_by_id``. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    require(
        sequence_length > 0 and group_bytes > 0,
        "sequence_length and group_bytes must be positive.",
    )
    texts_df = texts(deduplicate_by_id(docs))
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    num_groups = estimate_group_count(texts_df, "text", group_bytes)
    chunks_df = _pieces(
        repartition_small_input(texts_df), tokenizer, sequence_length, end_id
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *(["ids"] if with_ids else []),
    )

    def pack_group(group: pa.Table) -> tuple:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = first_fit(group["length"].to_pylist(), sequence_length)
        sequence_ids = group["group"].to_numpy() * _SEQUENCES_PER_GROUP + bins
        return *group.drop_columns("group").columns, sequence_ids, offsets

    # Only a document's last chunk can share a sequence, so its full-length chunks may go to other groups.
    bucketed_df = chunks_df.withColumn(
        "group", expr(f"pmod(xxhash64({seed}L, doc_id, start), {num_groups})")
    )
    return map_groups(
        [bucketed_df],
        ["group"],
        pack_group,
        f"{chunks_df.schema.toDDL()}, sequence_id BIGINT, offset BIGINT",
    )


def assemble_sequences(
    chunks_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build training rows from packed chunks: ``sequence_id``, padded ``input_ids``, ``doc_ids`` and ``lengths``."""

    @arrow_udf("ARRAY<INT>")
    def concat_and_pad(parts: pa.Array) -> pa.Array:
        ids = np.full((len(parts), sequence_length), pad_id, np.int32)
        for row, packed in zip(ids, parts.to_pylist()):
            tokens = np.frombuffer(b"".join(packed), _ID_TYPE)
            row[: len(tokens)] = tokens
        return to_list_array(np.arange(len(ids) + 1) * sequence_length, ids.ravel())

    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id", concat_and_pad("parts.ids"), "parts.doc_id", "parts.length"
        )
        .toDF("sequence_id", "input_ids", "doc_ids", "lengths")
    )
