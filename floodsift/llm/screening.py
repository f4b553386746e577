"""Task-local filters that drop candidate sites with coincidental seed matches before their text is shuffled.

A passage shares several seeds with one other document, and each seed has the same holder (the earliest document
containing it) in both. An excerpt's seeds therefore count only if that other document has seeds with the same pair
of holders: the seeds' holder and the site's source. These pairs are used as shuffle keys, so a frequent pair costs
no more than a rare one.
"""

import numpy as np
import pyarrow as pa

from floodsift.llm.arrays import (
    lengths_to_bounds,
    flatten_list_array,
    mix64,
    find_list_indices,
    concat_ranges,
    run_bounds,
)

_NO_DOC_ID = np.iinfo(np.int64).max


def _pair_keys(first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
    return mix64(mix64(~first_ids.view(np.uint64)) + second_ids.view(np.uint64))


class Screen:
    """Base filter that maps each candidate site to its excerpt's runs of seeds with the same holder."""

    def __init__(self, segments: pa.Table, min_seeds: int):
        site_lists = segments["sites"].combine_chunks()
        self._min_seeds = min_seeds
        self.rows = site_lists.value_parent_indices().to_numpy()
        self.sites = site_lists.flatten()
        self._doc_ids = segments["doc_id"].to_numpy()[self.rows]
        self._source_ids = self.sites.field("source_id").to_numpy()
        run_rows, n_seeds = flatten_list_array(segments["n_seeds"])
        bounds = lengths_to_bounds(n_seeds)
        offsets = (
            bounds[run_bounds(run_rows)[:-1]] - segments["seeds_before"].to_numpy()
        )[self.rows]
        starts, ends = (
            offsets + self.sites.field(name).to_numpy()
            for name in ("first_seed", "end_seed")
        )
        first_run = find_list_indices(bounds, starts)
        counts = bounds.searchsorted(ends) - first_run
        runs = concat_ranges(first_run, counts)
        self._site = np.repeat(np.arange(len(counts)), counts)
        self._holders = flatten_list_array(segments["holders"])[1][runs]
        self._n_seeds = np.minimum(bounds[runs + 1], ends[self._site]) - np.maximum(
            bounds[runs], starts[self._site]
        )

    def _enough(self, run_mask: np.ndarray) -> np.ndarray:
        """Return a mask of sites with at least ``min_seeds`` seeds in the selected runs."""
        return (
            np.bincount(self._site[run_mask], self._n_seeds[run_mask], len(self.rows))
            >= self._min_seeds
        )


class SourceScreen(Screen):
    """Keeps the sites that may share a passage with their source."""

    def __init__(self, segments: pa.Table, min_seeds: int):
        super().__init__(segments, min_seeds)
        source_ids = self._source_ids[self._site]
        self._is_own = self._holders == source_ids
        self._asked = np.flatnonzero(
            (self._holders < source_ids) & ~self._enough(self._is_own)[self._site]
        )

    def offers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and ids to aggregate. A source with another holder's seeds has the minimum id for that pair."""
        site_indices = self._site[self._asked]
        lookup_keys = _pair_keys(
            self._source_ids[site_indices], self._holders[self._asked]
        )
        index_keys = _pair_keys(self._doc_ids, self._source_ids)
        return np.append(lookup_keys, index_keys), np.append(
            self._doc_ids[site_indices], self._doc_ids
        )

    def kept(self, min_ids: np.ndarray) -> np.ndarray:
        """Return a mask of sites to keep, given the minimum id for each key from ``offers``."""
        in_source = self._is_own.copy()
        in_source[self._asked] = (
            min_ids[: len(self._asked)] <= self._source_ids[self._site[self._asked]]
        )
        return self._enough(in_source)


class RelativeScreen(Screen):
    """Keeps open sites that may share a passage with an earlier site of the same source, plus those earlier sites."""

    def __init__(self, segments: pa.Table, min_seeds: int):
        super().__init__(segments, min_seeds)
        self._is_open = (
            segments["is_open"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
        )

    def offers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and ids to aggregate. Each pair is also emitted bit-inverted to find its latest open site."""
        keys = _pair_keys(self._source_ids[self._site], self._holders)
        doc_ids = self._doc_ids[self._site]
        return np.append(keys, ~keys), np.append(
            doc_ids, np.where(self._is_open[self._site], ~doc_ids, _NO_DOC_ID)
        )

    def kept(self, min_ids: np.ndarray) -> np.ndarray:
        """Return a mask of sites to keep, given the minimum id for each key from ``offers``."""
        (earliest, inverted_latest), doc_ids = (
            np.split(min_ids, 2),
            self._doc_ids[self._site],
        )
        return self._is_open & self._enough(earliest < doc_ids) | self._enough(
            ~inverted_latest > doc_ids
        )
