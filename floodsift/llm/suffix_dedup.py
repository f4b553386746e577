"""Exact substring deduplication: remove every fixed-length byte window that also occurs in an earlier document.

The corpus is too large for one suffix array, so windows are sharded to colocate identical ones:

1. A window's anchor is its minimizer (the shorter substring with the lowest hash), so equal windows share an anchor.
2. A window whose anchor occurs in no other document cannot be a duplicate and is not shuffled. The rest are
   sharded by the earliest document containing their anchor, so a copied passage is shuffled as one fragment.
3. Shards are grouped into bins, and each bin's suffix array and LCP array identify its exact duplicates.

A skewed shard, such as one for boilerplate on every page, is split by document. Each partition is deduplicated
locally, and only the remaining windows repeat the three steps, with the full window as the anchor.
"""

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floodsift.functions.sql import to_aliased_columns
from floodsift.llm.arrays import (
    lengths_to_bounds,
    ngram_hashes,
    find_list_indices,
    run_bounds,
    batch_slices,
    find_true_runs,
    window_starts,
    winnow,
)
from floodsift.llm.documents import (
    select_content_bytes,
    estimate_group_count,
    map_groups,
    deduplicate_by_id,
    require,
    checkpoint_and_release,
)
from floodsift.llm.exchange import EarliestHolders, Holders, KeyExchange
from floodsift.llm.spans import remove_ranges
from floodsift.llm.suffix_array import common_prefix_lengths, build_suffix_array
from floodsift.operators.joins import Lookup

WINDOW_BYTES = 50
SHARD_BYTES = 512 << 10

_BLOCK_BYTES = 4 << 10
_HASH_BATCH_BYTES = 48 << 10
_MIN_DOCUMENTS_PER_PART = 8


class _Fragments:
    """Rows of ``doc_id, start, content`` with their content concatenated into one buffer."""

    def __init__(self, rows: pa.Table):
        contents = rows["content"].to_pylist()
        self._content = b"".join(contents)
        self._doc_ids = rows["doc_id"].to_numpy()
        self._starts = rows["start"].to_numpy()
        self.data = np.frombuffer(self._content, np.uint8)
        self.bounds = lengths_to_bounds([len(content) for content in contents])

    def locate(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map buffer positions to document ids and offsets within those documents."""
        row_indices = find_list_indices(self.bounds, places)
        return (
            self._doc_ids[row_indices],
            self._starts[row_indices] + places - self.bounds[row_indices],
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the buffer slice for each ``[start, end)`` range."""
        return [
            self._content[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def anchored_runs(self, window: int, anchor: int) -> tuple[np.ndarray, ...]:
        """Return the anchor hash, start position and window count of each run of windows sharing an anchor."""
        runs = []
        for batch_slice in batch_slices(np.diff(self.bounds), _HASH_BATCH_BYTES):
            bounds = self.bounds[batch_slice.start : batch_slice.stop + 1]
            hashes = ngram_hashes(self.data[bounds[0] : bounds[-1]], anchor)
            starts = window_starts(bounds - bounds[0], window)
            keys = hashes[winnow(hashes, window - anchor + 1)[starts]]
            run_offsets = run_bounds(keys, starts - np.arange(len(starts)))
            runs.append(
                (
                    keys[run_offsets[:-1]],
                    starts[run_offsets[:-1]] + bounds[0],
                    np.diff(run_offsets),
                )
            )
        return tuple(map(np.concatenate, zip(*runs)))


def _find_anchors(rows: pa.Table, window: int, anchor: int) -> Holders:
    fragments = _Fragments(rows)
    keys, positions, _ = fragments.anchored_runs(window, anchor)
    doc_ids, offsets = fragments.locate(positions)
    return Holders(keys, doc_ids, offsets // _BLOCK_BYTES)


def _extract_shared_fragments(
    rows: pa.Table, earliest: EarliestHolders, window: int, anchor: int
) -> tuple:
    fragments = _Fragments(rows)
    keys, positions, counts = fragments.anchored_runs(window, anchor)
    shared, sources = earliest.find(keys)
    positions = positions[shared]
    window_offsets = lengths_to_bounds(counts[shared])
    bounds = run_bounds(
        sources.doc_ids, sources.positions, positions - window_offsets[:-1]
    )
    starts = positions[bounds[:-1]]
    shards = sources.take(bounds[:-1])
    ends = starts + np.diff(window_offsets[bounds]) + window - 1
    return (
        shards.doc_ids,
        shards.positions,
        *fragments.locate(starts),
        fragments.cut(starts, ends),
    )


def _routed(fragments: DataFrame, window: int, anchor: int) -> DataFrame:
    """Extract candidate duplicates from the fragments and assign each a ``shard`` key."""
    exchange = KeyExchange(fragments, "content", "doc_id, start")
    anchor_sources = exchange.ask(partial(_find_anchors, window=window, anchor=anchor))
    schema = "holder BIGINT, block INT, doc_id BIGINT, start BIGINT, content BINARY"
    candidates = exchange.use(
        anchor_sources,
        partial(_extract_shared_fragments, window=window, anchor=anchor),
        schema,
    )
    return checkpoint_and_release(
        candidates.selectExpr(
            "xxhash64(holder, block) AS shard", "doc_id", "start", "content"
        )
    )


def _assign_bins(
    sharded_fragments: DataFrame, shard_bytes: int, salt: int
) -> DataFrame:
    """Assign each fragment a ``bin``, and set ``is_split`` if its shard is salted across multiple bins."""
    partition_count_expr = f"least(ceil(sum(size) / {shard_bytes}), count(*) DIV {_MIN_DOCUMENTS_PER_PART})"
    doc_sizes = sharded_fragments.groupBy("shard", "doc_id").agg(
        *to_aliased_columns(size="sum(length(content))")
    )
    skewed_shards = Lookup(
        checkpoint_and_release(
            doc_sizes.groupBy("shard")
            .agg(*to_aliased_columns(parts=partition_count_expr))
            .filter("parts > 1")
        ),
        stored=True,
    )
    partition_expr = f"pmod(xxhash64({salt}, doc_id), coalesce(parts, 1))"
    return sharded_fragments.join(skewed_shards.hinted(), "shard", "left").selectExpr(
        f"pmod(xxhash64(shard, {partition_expr}), {estimate_group_count(sharded_fragments, 'content', shard_bytes)}) AS bin",
        "parts IS NOT NULL AS is_split",
        "* EXCEPT (shard, parts)",
    )


def _find_repeats_in_bin(rows: pa.Table, window: int) -> tuple:
    """Return duplicate ranges with null content, followed by unresolved ranges from split shards with their content."""
    fragments = _Fragments(rows)
    lengths = np.diff(fragments.bounds)
    is_window_start = np.zeros(len(fragments.data), bool)
    is_window_start[window_starts(fragments.bounds, window)] = True
    suffixes = build_suffix_array(fragments.data, window)
    suffixes = suffixes[is_window_start[suffixes]]
    is_group_start = common_prefix_lengths(fragments.data, suffixes, window) < window
    doc_ids = np.repeat(rows["doc_id"].to_numpy(), lengths)[suffixes]
    is_duplicate = np.zeros_like(is_window_start)
    is_duplicate[suffixes] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    is_unresolved = (
        is_window_start
        & ~is_duplicate
        & np.repeat(rows["is_split"].to_numpy(), lengths)
    )

    starts, ends = map(
        np.concatenate, zip(find_true_runs(is_duplicate), find_true_runs(is_unresolved))
    )
    ends += window - 1
    n_duplicates = np.count_nonzero(is_duplicate[starts])
    range_doc_ids, offsets = fragments.locate(starts)
    unresolved_content = fragments.cut(starts[n_duplicates:], ends[n_duplicates:])
    return (
        range_doc_ids,
        offsets,
        offsets + ends - starts,
        [None] * n_duplicates + unresolved_content,
    )


def _find_repeated_ranges(rows: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    blocks_expr = f"""inline(transform(sequence(0L, length(content) - {window}, {_BLOCK_BYTES}),
        at -> struct(at AS start, substring(content, at + 1, {_BLOCK_BYTES + window - 1}) AS content)))"""
    fragments = rows.filter(f"length(content) >= {window}").selectExpr(
        "doc_id", blocks_expr
    )
    duplicate_dfs = []
    for iteration in count():
        binned = _assign_bins(
            _routed(fragments, window, anchor=window if iteration else window // 2),
            shard_bytes,
            salt=iteration,
        )
        schema = "doc_id BIGINT, start BIGINT, end BIGINT, content BINARY"
        ranges = checkpoint_and_release(
            map_groups(
                [binned], ["bin"], partial(_find_repeats_in_bin, window=window), schema
            )
        )
        duplicate_dfs.append(ranges.filter("content IS NULL"))
        fragments = ranges.filter("content IS NOT NULL").drop("end")
        if fragments.isEmpty():
            return reduce(DataFrame.union, duplicate_dfs)


def remove_repeated_bytes(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return one row per document with ``doc_id, n_bytes``, the removed ``spans`` and the remaining bytes (``kept``).

    A byte is removed if it is in a window of ``window_bytes`` that also occurs in the input text of a document
    with a smaller id, so ties cannot occur and a text is never deduplicated against itself. A span may end inside a
    multibyte character. Null texts are treated as empty, and short texts are unchanged. ``deduplicate_by_id`` runs first.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    require(
        window_bytes > 1 and shard_bytes > 0,
        "window_bytes must be at least 2 and shard_bytes positive.",
    )
    rows = select_content_bytes(deduplicate_by_id(docs))
    deduplicated = remove_ranges(
        rows, "content", _find_repeated_ranges(rows, window_bytes, shard_bytes)
    )
    return deduplicated.selectExpr(
        "doc_id", "bigint(length(content)) AS n_bytes", "spans", "kept"
    )
