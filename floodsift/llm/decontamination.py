"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, every match contains
at least one unchanged segment. Segments are looked up by hash, and the words around each hit are verified
with bit-parallel edit distance. Documents are never shuffled.
"""

import logging
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from floodsift.errors import require_columns
from floodsift.llm.alignment import find_best_match
from floodsift.llm.arrays import KeyIndex, ngram_hashes
from floodsift.llm.blocks import search_in_blocks
from floodsift.llm.documents import deduplicate_by_id, require, texts, exclude_ids
from floodsift.llm.words import TokenizedTexts

MAX_EDIT_SHARE = 0.2
MIN_ITEM_WORDS = 8

_MATCH_SCHEMA = (
    "doc_id BIGINT, item_id BIGINT, item_words INT, edits INT, start BIGINT, end BIGINT"
)

log = logging.getLogger(__name__)


class _PieceIndex:
    """Hash indexes over the segments of a block of benchmark items, one per segment length."""

    def __init__(self, items: pa.Table, max_edit_share: float, min_item_words: int):
        words = TokenizedTexts(items["text"])
        self._item_ids = items["item_id"].to_pylist()
        self._hashes = words.hashes
        self._bounds = words.bounds
        self._lengths = np.diff(words.bounds)
        self._budgets = (self._lengths * max_edit_share + 1e-9).astype(np.int64)
        self._budgets[self._lengths < min_item_words] = 0
        if num_empty := np.count_nonzero(self._lengths == 0):
            log.warning(
                "Benchmark items left out because they have no words: %d", num_empty
            )
        segments_by_length = defaultdict(list)
        for item_idx in np.flatnonzero(self._lengths).tolist():
            num_segments = self._budgets[item_idx] + 1
            for start, end in pairwise(
                (
                    np.arange(num_segments + 1)
                    * self._lengths[item_idx]
                    // num_segments
                ).tolist()
            ):
                segments_by_length[end - start].append((item_idx, start))
        self._indexes = {}
        for length, segments in segments_by_length.items():
            item_indices, starts = np.array(segments).T
            keys = ngram_hashes(words.hashes, length)[
                words.bounds[item_indices] + starts
            ]
            self._indexes[length] = KeyIndex(keys), item_indices, starts

    def _windows(self, words: TokenizedTexts) -> list[list[int]]:
        """Return candidate windows as ``(text index, item index, start word, end word)``, merging overlaps."""
        windows = []
        for length, (index, item_indices, starts) in self._indexes.items():
            positions, segments = index.hits(ngram_hashes(words.hashes, length))
            text_idx = words.text_of(positions)
            item_idx = item_indices[segments]
            origin = positions - starts[segments]
            start = np.maximum(origin - self._budgets[item_idx], words.bounds[text_idx])
            end = np.minimum(
                origin + self._lengths[item_idx] + self._budgets[item_idx],
                words.bounds[text_idx + 1],
            )
            windows += np.column_stack([text_idx, item_idx, start, end]).tolist()
        merged = []
        for window in sorted(windows):
            if merged and merged[-1][:2] == window[:2] and window[2] <= merged[-1][3]:
                merged[-1][3] = max(merged[-1][3], window[3])
            else:
                merged.append(window)
        return merged

    def search(self, batch: pa.RecordBatch) -> tuple:
        """Return the best match for each item in each text, as a tuple of columns."""
        words = TokenizedTexts(batch["text"])
        doc_ids = batch["doc_id"].to_pylist()
        best_matches = {}
        for text_idx, item_idx, window_start, window_end in self._windows(words):
            pattern = self._hashes[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            edits, start, stop = find_best_match(
                pattern, words.hashes[window_start:window_end].tolist()
            )
            if edits <= self._budgets[item_idx]:
                match = (edits, *words.span(window_start + start, window_start + stop))
                best_matches[text_idx, item_idx] = min(
                    best_matches.get((text_idx, item_idx), match), match
                )
        matches = [
            (
                doc_ids[text_idx],
                self._item_ids[item_idx],
                self._lengths[item_idx],
                *match,
            )
            for (text_idx, item_idx), match in best_matches.items()
        ]
        return tuple(zip(*matches))


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    max_edit_share: float = MAX_EDIT_SHARE,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Return ``doc_id, item_id, item_words, edits, start, end`` for each item found in each row of ``docs``.

    Case and punctuation are ignored. An item matches a span if their word-level edit distance is at most
    ``max_edit_share`` times the item's word count. The span with the fewest edits is reported as character
    offsets, with ties broken by earliest position. Items shorter than ``min_item_words`` must match exactly.
    Null and empty texts never match. Null items and items with no words are skipped and counted in a warning.
    Items are deduplicated, but duplicate document rows each produce their own matches.
    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    require(
        0 <= max_edit_share < 1 and min_item_words > 0,
        "max_edit_share must be below 1, min_item_words above 0.",
    )
    require_columns(items, ("item_id", "text"), "benchmark columns")
    distinct_items = (
        texts(items.select(col("item_id").alias("doc_id"), "text"))
        .toDF("item_id", "text")
        .distinct()
    )
    return search_in_blocks(
        texts(docs),
        distinct_items,
        lambda block: _PieceIndex(block, max_edit_share, min_item_words),
        _MATCH_SCHEMA,
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Apply ``deduplicate_by_id`` and drop rows matched by :func:`find_benchmark_items`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, find_benchmark_items(docs, items, **options).select("doc_id").distinct()
    )
