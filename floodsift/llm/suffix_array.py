"""Suffix array construction for a single shard, using the two-stage sort of Itoh and Tanaka (SPIRE 1999).

Suffixes are ordered by their first ``depth`` bytes, with the data zero-padded at the end.
"""

import numpy as np

from floodsift.llm.arrays import lengths_to_bounds, concat_ranges, run_bounds

_ALPHABET_SIZE = 256
_COMPARISON_BATCH_SIZE = 1 << 14


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the first ``depth`` bytes of each suffix as sortable strings in an overlapping strided view."""
    return np.ndarray(
        len(data), f"S{depth}", np.append(data, np.zeros(depth, np.uint8)), strides=(1,)
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Only suffixes smaller than their successor are sorted directly; they fill the end of their first byte's
    bucket. The rest are placed by induced sorting: a left-to-right scan of the buckets inserts each suffix
    when its successor is visited.
    """
    order = np.empty(len(data), np.int64)
    if not len(data):
        return order
    runs = run_bounds(data)
    run_bytes = data[runs[:-1]]
    run_lengths = np.diff(runs)
    s_type_suffixes = np.flatnonzero(
        np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    )
    bucket_bounds = lengths_to_bounds(np.bincount(data, minlength=_ALPHABET_SIZE))
    s_type_counts = np.bincount(data[s_type_suffixes], minlength=_ALPHABET_SIZE)
    order[concat_ranges(bucket_bounds[1:] - s_type_counts, s_type_counts)] = (
        s_type_suffixes[np.argsort(_prefixes(data, depth)[s_type_suffixes])]
    )

    write_offsets = bucket_bounds[:-1].copy()
    run_length_at = np.repeat(run_lengths, run_lengths)

    def append_to_buckets(suffixes: np.ndarray) -> None:
        counts = np.bincount(data[suffixes], minlength=_ALPHABET_SIZE)
        order[concat_ranges(write_offsets, counts)] = suffixes[
            np.argsort(data[suffixes], kind="stable")
        ]
        write_offsets[:] += counts

    append_to_buckets(np.array([len(data) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        # Earlier buckets already induced the ends of this byte's runs. Scan all runs backwards in lockstep.
        run_ends = order[bucket_bounds[byte] : write_offsets[byte]]
        steps = concat_ranges(0, run_length_at[run_ends])
        run_positions = np.repeat(run_ends, run_length_at[run_ends]) - steps
        order[bucket_bounds[byte] : bucket_bounds[byte] + len(steps)] = run_positions[
            np.argsort(steps, kind="stable")
        ]
        predecessors = order[bucket_bounds[byte] : bucket_bounds[byte + 1]] - 1
        append_to_buckets(
            predecessors[(predecessors >= 0) & (data[predecessors] > byte)]
        )
    return order


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous one, capped at ``depth`` bytes."""
    prefixes = _prefixes(data, depth)
    lengths = np.zeros(len(suffixes), np.int32)
    for start in range(1, len(suffixes), _COMPARISON_BATCH_SIZE):
        batch = (
            prefixes[suffixes[start - 1 : start + _COMPARISON_BATCH_SIZE]]
            .view(np.uint8)
            .reshape(-1, depth)
        )
        is_mismatch = batch[1:] != batch[:-1]
        first_mismatch = is_mismatch.argmax(axis=1)
        lengths[start : start + len(first_mismatch)] = np.where(
            is_mismatch[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            depth,
        )
    return lengths
