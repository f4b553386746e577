"""Task-local helpers for word shingles, MinHash signatures and pairwise set intersection sizes."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

from floodsift.llm.arrays import (
    lengths_to_bounds,
    ngram_hashes,
    odd_multipliers,
    run_bounds,
    window_starts,
)
from floodsift.llm.words import NON_SPACE, TokenizedTexts

_TOKEN_BATCH_SIZE = 4096


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds and hashes of each text's ``width``-word shingles. A shorter text produces one shingle."""
    words = TokenizedTexts(texts, NON_SPACE)
    lengths = np.diff(words.bounds)
    padding = np.maximum(width - lengths, 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 1)
    hashes = ngram_hashes(padded, width)[
        window_starts(lengths_to_bounds(lengths + padding), width)
    ]
    return lengths_to_bounds(lengths + padding - width + 1), hashes


def compute_digests(bounds: np.ndarray, hashes: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest per text. Texts with the same word sequence have the same digest."""
    return [
        hashlib.blake2b(hashes[start:end], digest_size=16).digest()
        for start, end in pairwise(bounds.tolist())
    ]


def min_hashes(
    bounds: np.ndarray, hashes: np.ndarray, num_hashes: int, seed: int
) -> np.ndarray:
    """Return ``num_hashes`` MinHash values per text. Two texts' collision probability is their Jaccard similarity."""
    hashes32 = (hashes >> 32).astype(np.uint32)
    permuted = np.empty(len(hashes), np.uint32)
    minima = [
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), bounds[:-1]
        )
        for multiplier in odd_multipliers(num_hashes, seed).astype(np.uint32)
    ]
    return np.column_stack(minima).view(np.int32)


def distinct_tokens(
    set_ids: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (set id, token) pairs and return them sorted by token."""
    order = np.lexsort([set_ids, tokens])
    order = order[run_bounds(tokens[order], set_ids[order])[:-1]]
    return set_ids[order], tokens[order]


def count_intersections(
    num_sets: int, set_ids: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Count the distinct tokens shared by each pair of sets. ``set_ids`` gives each token's set, in order."""
    set_ids, tokens = distinct_tokens(set_ids, tokens)
    token_freqs = np.diff(run_bounds(tokens))
    shared_freqs = token_freqs[token_freqs > 1]
    rows = set_ids[np.repeat(token_freqs > 1, token_freqs)]
    columns = np.repeat(np.arange(len(shared_freqs)), shared_freqs)
    sizes = np.zeros((num_sets, num_sets))
    for start in range(0, len(shared_freqs), _TOKEN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _TOKEN_BATCH_SIZE]))
        incidence = np.zeros(
            (num_sets, min(_TOKEN_BATCH_SIZE, len(shared_freqs) - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        sizes += incidence @ incidence.T
    np.fill_diagonal(sizes, np.bincount(set_ids, minlength=num_sets))
    return sizes
