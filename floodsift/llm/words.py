"""Finding and hashing the words of many texts at once, inside a task."""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from floodsift.llm.arrays import (
    lengths_to_bounds,
    mix64,
    find_list_indices,
    batch_slices,
    find_true_runs,
)

ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]+"
NON_SPACE = r"\S+"
BATCH_BYTES = 1 << 20

_SENTENCE_TERMINATORS = ".!?\n。！？"
_BETWEEN, _IN_WORD, _STOP = range(3)
_HASH_BASE = 0x9E3779B97F4A7C15
_MIN_STEM_CHARS = 3
_BLOCK_CHARS = 1 << 16
_BLOCK_END = re.compile("[ \n]")


def iter_batch_slices(
    texts: pa.Array | pa.ChunkedArray, budget: int = BATCH_BYTES
) -> Iterator[slice]:
    """Slices of about ``budget`` bytes of text, which bound a task's working memory."""
    return batch_slices(pc.binary_length(texts).to_numpy() + 16, budget)


@cache
def _build_char_class_table(word_pattern: str) -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, _BETWEEN, np.uint8)
    kinds[[ord(stop) for stop in _SENTENCE_TERMINATORS]] = _STOP
    alphabet = (
        np.arange(len(kinds), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for run in regex.finditer(word_pattern, alphabet):
        kinds[run.start() : run.end()] = _IN_WORD
    return kinds


def _compute_hash_powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


_BLOCK_POWERS = _compute_hash_powers(2 * _BLOCK_CHARS)


def _tokenize_block(
    block: str, offset: int, kinds: np.ndarray, ending_chars: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Words and stems get polynomial hashes: a difference of two running sums, divided by the first power."""
    chars = np.frombuffer(block.encode("utf-32-le"), "<u4").astype(np.int64)
    kind = kinds[chars]
    starts, ends = find_true_runs(kind == _IN_WORD)
    rising, falling = (
        _BLOCK_POWERS
        if len(block) <= 2 * _BLOCK_CHARS
        else _compute_hash_powers(len(block))
    )
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum((chars.view(np.uint64) + 1) * rising[: len(block)], out=sums[1:])

    def hashes(first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((sums[end] - sums[first]) * falling[first])

    long_enough = {
        length: ends - starts >= _MIN_STEM_CHARS + length for length in ending_chars
    }
    stem_starts = np.concatenate(
        [starts[:0], *(starts[words] for words in long_enough.values())]
    )
    stem_ends = np.concatenate(
        [ends[:0], *(ends[words] - length for length, words in long_enough.items())]
    )
    places = starts, ends, np.flatnonzero(kind == _STOP), stem_starts
    return (
        hashes(starts, ends),
        ~hashes(stem_starts, stem_ends),
        *(place + offset for place in places),
    )


def _iter_blocks(joined: str) -> Iterator[tuple[str, int]]:
    start = 0
    while start < len(joined):
        end = _BLOCK_END.search(
            joined, min(start + _BLOCK_CHARS, len(joined) - 1)
        ).end()
        yield joined[start:end], start
        start = end


class TokenizedTexts:
    """The lower-cased words of some texts, numbered end to end.

    ``hashes`` has 64 bits for each word, and ``bounds`` says which words belong to which text. For each
    length in ``ending_chars``, ``stem_hashes`` has every word without an ending that long, if three
    characters are left; ``stemmed`` names the words.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_pattern: str = ALPHANUMERIC,
        ending_chars: Sequence[int] = (),
    ):
        lowered = pc.utf8_lower(texts).to_pylist()
        kinds = _build_char_class_table(word_pattern)
        scans = zip(
            *(
                _tokenize_block(*block, kinds, ending_chars)
                for block in _iter_blocks("\n".join(lowered) + "\n")
            )
        )
        self.hashes, self.stem_hashes, self._starts, self._ends, self._stops, stems = (
            map(np.concatenate, scans)
        )
        self._text_starts = lengths_to_bounds([len(text) + 1 for text in lowered])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.stemmed = np.searchsorted(self._starts, stems)

    def of_text(self, text: int) -> np.ndarray:
        """The hashes of one text's words."""
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    def text_of(self, words: np.ndarray | int) -> np.ndarray:
        """The text that holds each of these words."""
        return find_list_indices(self.bounds, words)

    def span(
        self, first: np.ndarray | int, end: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The characters of their text, counted from 0, that the words from ``first`` up to ``end`` take."""
        origin = self._text_starts[self.text_of(first)]
        return self._starts[first] - origin, self._ends[end - 1] - origin

    def sentence_bounds(self) -> np.ndarray:
        """Which words form a sentence. One ends at a full stop, ``!``, ``?`` or the end of a line."""
        return np.unique(
            np.concatenate([[0], np.searchsorted(self._starts, self._stops)])
        )
