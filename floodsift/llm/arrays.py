"""NumPy helpers for ragged arrays (many short lists stored in one flat array), used within Spark tasks.

``bounds`` always refers to the n + 1 offsets that delimit n such lists.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic, pseudorandom odd 64-bit integers."""
    return (
        mix64(mix64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed % 2**64))
        | 1
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_list_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of ``width`` items that fits within a single list."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any range. Ranges may be overlapping, empty or out of bounds."""
    starts, ends = np.clip(starts, 0, size), np.clip(np.maximum(starts, ends), 0, size)
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


_LEVEL_MULTIPLIERS = odd_multipliers(64)


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of ``width`` consecutive values."""
    multipliers = iter(_LEVEL_MULTIPLIERS)
    uint64_values = values.astype(np.uint64, copy=False)
    return mix64(
        _sliding_reduce(
            uint64_values, width, lambda left, right: left * next(multipliers) + right
        )
    )


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` hashes, comparing the high 32 bits.

    Identical windows select the same relative position.
    """
    packed = (hashes & 0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    return (_sliding_reduce(packed, width, np.minimum) & 0xFFFFFFFF).view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable ascending sort indices of unsigned 64-bit hashes, and the sorted hashes.

    Each index is packed into the low bits of its hash, as a plain sort is several times faster than an argsort.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return order, sorted_hashes
    correction = np.argsort(sorted_hashes, kind="stable")
    return order[correction], sorted_hashes[correction]


class KeyIndex:
    """An inverted index from well-mixed 64-bit keys, which may repeat, to their positions in ``keys``."""

    def __init__(self, keys: np.ndarray):
        self._places = np.argsort(keys)
        self._keys = keys[self._places]
        self._mask = (1 << min(len(keys).bit_length() + 6, 24)) - 1
        self._possible = np.zeros(self._mask + 1, bool)
        self._possible[keys & self._mask] = True

    def hits(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``probes`` and in ``keys`` of all matching pairs, in probe order."""
        candidates = np.flatnonzero(
            self._possible[(probes & self._mask).view(np.int64)]
        )
        starts = np.searchsorted(self._keys, probes[candidates], side="left")
        counts = np.searchsorted(self._keys, probes[candidates], side="right") - starts
        return (
            np.repeat(candidates, counts),
            self._places[concat_ranges(starts, counts)],
        )


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``target_size`` by less than the size of its last item."""
    bounds = run_bounds(lengths_to_bounds(sizes)[:-1] // target_size).tolist()
    return map(slice, bounds, bounds[1:])


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from bounds and flat values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_blobs(bounds: np.ndarray, values: np.ndarray) -> list[bytes]:
    """Serialize numeric lists to binary values, which Spark copies in bulk instead of element by element.

    Bytes are grouped into planes (all first bytes, then all second bytes) so that unused high bytes compress well.
    """
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.copy()
    return [
        byte_planes[:, start:end].copy().tobytes()
        for start, end in pairwise(bounds.tolist())
    ]


def from_blobs(blobs: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`to_blobs` into bounds and values."""
    width = np.dtype(dtype).itemsize
    chunks = [
        np.frombuffer(blob, np.uint8).reshape(width, -1)
        for blob in [b"", *blobs.to_pylist()]
    ]
    values = np.column_stack(list(np.concatenate(chunks, axis=1))).ravel().view(dtype)
    return np.cumsum([chunk.shape[1] for chunk in chunks]), values


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in an Arrow list array."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()
