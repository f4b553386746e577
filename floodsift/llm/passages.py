"""Matching rules and task-local candidate search for repeated passages."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np

from floodsift.llm.arrays import (
    KeyIndex,
    lengths_to_bounds,
    coverage_mask,
    ngram_hashes,
    mix64,
    concat_ranges,
    run_bounds,
    sort_hashes,
    window_starts,
)
from floodsift.llm.chaining import (
    Match,
    Passage,
    aligned_passages,
    can_rule_out_passages,
)
from floodsift.llm.documents import require
from floodsift.llm.words import TokenizedTexts

_EPSILON = 1e-9
_DEPTH_GROWTH = 64
_BATCH_WORDS = 1 << 18
_MANY_MATCHES_THRESHOLD = 16

# An alignment extends past an edit only if this many matching words follow to outweigh its penalty.
_END_WORDS = 3


@dataclass(frozen=True)
class PassageRules:
    """Thresholds that define a repeated passage and determine the seeding parameters."""

    min_words: int = 50
    min_identity: float = 0.8

    def __post_init__(self):
        require(
            self.min_words > 0 and 0 < self.min_identity <= 1,
            "min_words must be above 0, min_identity in (0, 1].",
        )

    @property
    def seed_words(self) -> int:
        """Length of the exact match guaranteed in every passage, since n edits leave at most n + 1 runs."""
        unchanged = self.min_words * self.min_identity
        return max(ceil(unchanged / (self.min_words - unchanged + 1) - _EPSILON), 1)

    @property
    def min_seeds(self) -> int:
        """Minimum number of seeds that a passage shares with its source."""
        return ceil(
            self.min_words * self._density(self.seed_words)
            - self.seed_words
            + 1
            - _EPSILON
        )

    def _density(self, width: int) -> float:
        return max(1 - width * (1 - self.min_identity), 0)

    def reach(
        self, text_ids: np.ndarray, positions: np.ndarray, width: int
    ) -> np.ndarray:
        """For each shared n-gram, return the index of the last one that could be in the same passage.

        Input must be sorted by text and position. An edit changes at most ``width`` n-grams, so a passage
        retains a known fraction of them (Ukkonen, 1992).
        """
        density = self._density(width)
        surplus = np.arange(len(positions)) - density * positions
        surplus -= text_ids * (len(positions) + positions.max(initial=0) + width + 1.0)
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
        # The 0.01 tolerance avoids dropping an n-gram because of rounding error in large sums.
        return (
            np.searchsorted(
                -suffix_max, width * (1 - density) + 0.01 - surplus, side="right"
            )
            - 1
        )


def find_uncovered_seeds(is_covered: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of seeds with at least one word not covered by a known passage."""
    uncovered_cumsum = lengths_to_bounds(~is_covered)
    return np.flatnonzero(uncovered_cumsum[width:] > uncovered_cumsum[:-width])


def _overlaps_mask(
    mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    prefix_sums = lengths_to_bounds(mask)
    return prefix_sums[ends] > prefix_sums[starts]


def _family_ngram_hashes(
    words: np.ndarray, bounds: np.ndarray, families: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return n-gram hashes, salted so they only match within a family, and the n-gram count per text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    ngrams = ngram_hashes(words, width)[window_starts(bounds, width)]
    return ngrams ^ np.repeat(mix64(families.astype(np.uint64)), counts), counts


def find_repeat_candidates(
    texts: TokenizedTexts,
    sources: TokenizedTexts,
    source_indices: np.ndarray,
    rules: PassageRules,
) -> np.ndarray:
    """Return the indices of texts that share enough n-grams with their source across a passage-length span."""
    width = min(_END_WORDS, rules.seed_words)
    ngrams, counts = _family_ngram_hashes(
        texts.hashes, texts.bounds, source_indices, width
    )
    source_ngrams = np.sort(
        _family_ngram_hashes(
            sources.hashes, sources.bounds, np.arange(len(sources.bounds) - 1), width
        )[0]
    )
    positions = KeyIndex(source_ngrams[run_bounds(source_ngrams)[:-1]]).hits(ngrams)[0]
    text_ids = np.repeat(np.arange(len(counts)), counts)[positions]
    return np.unique(
        text_ids[
            positions[rules.reach(text_ids, positions, width)] + width - positions
            >= rules.min_words
        ]
    )


class Source:
    """A reference text for alignment, with an index of its seed positions."""

    def __init__(self, words: np.ndarray, rules: PassageRules):
        self._words, self._rules = words.tolist(), rules
        self._vocabulary, self._terms = np.unique(words, return_inverse=True)
        self._places, self._seeds = sort_hashes(ngram_hashes(words, rules.seed_words))

    def _among(self, terms: np.ndarray, other_terms: np.ndarray) -> np.ndarray:
        """Return a mask of the vocabulary indices in ``terms`` that also occur in ``other_terms``."""
        is_used = np.zeros(len(self._vocabulary) + 1, bool)
        is_used[other_terms] = True
        return is_used[terms]

    def _possible(
        self,
        is_shared: np.ndarray,
        min_length: float,
        target_mask: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a mask of spans of at least ``min_length`` words with enough shared words for a passage."""
        positions = is_shared.nonzero()[0]
        start, end = (
            (int(positions[0]), int(positions[-1]) + 1) if len(positions) else (0, 0)
        )
        # Fast path for near-duplicates, where one span contains all the others.
        if len(positions) >= self._rules.min_identity * (end - start):
            is_candidate = np.zeros(len(is_shared), bool)
            is_candidate[start:end] = end - start >= min_length - _EPSILON and (
                target_mask is None or target_mask[start:end].any()
            )
            return is_candidate
        ends = positions[self._rules.reach(np.zeros_like(positions), positions, 1)] + 1
        is_valid = ends - positions >= min_length - _EPSILON
        if target_mask is not None:
            is_valid &= _overlaps_mask(target_mask, positions, ends)
        return coverage_mask(len(is_shared), positions[is_valid], ends[is_valid])

    def passages(
        self, text: np.ndarray, target_mask: np.ndarray | None = None
    ) -> Iterator[Passage]:
        """Yield the text's repeated passages, skipping spans that cannot overlap ``target_mask`` if it is given.

        Each seed is first matched to its earliest occurrence in the source. Uncovered seeds are retried against
        more occurrences each round until none remain, so a periodic text is not matched on every diagonal.
        """
        rules, width = self._rules, self._rules.seed_words
        terms = self._vocabulary.searchsorted(text)
        is_shared = self._vocabulary.take(terms, mode="clip") == text
        terms[~is_shared] = len(self._vocabulary)
        text_mask = self._possible(is_shared, rules.min_words, target_mask)
        if not text_mask.any():
            return
        is_repeated = self._among(self._terms, terms[text_mask])
        source_mask = self._possible(is_repeated, rules.min_words * rules.min_identity)
        if not source_mask.any():
            return
        seeds = ngram_hashes(text, width)
        first_hit = self._seeds.searchsorted(seeds)
        counts = self._seeds.searchsorted(seeds, side="right") - first_hit
        is_shared = self._among(terms, self._terms[source_mask])
        counts *= self._possible(is_shared, rules.min_words, target_mask)[: len(counts)]
        align = partial(aligned_passages, text.tolist(), self._words, outcomes={})
        is_covered, depth = np.zeros(len(text), bool), 0
        while (
            counts[pending := find_uncovered_seeds(is_covered, width)].max(initial=0)
            > depth
        ):
            depth = max(_DEPTH_GROWTH * depth, 1)
            capped_counts = np.minimum(counts[pending], depth)
            starts = np.repeat(pending, capped_counts)
            diagonals = (
                self._places[concat_ranges(first_hit[pending], capped_counts)] - starts
            )
            order = np.argsort(diagonals, kind="stable")
            order = order[source_mask[starts + diagonals][order]]
            starts = starts[order]
            diagonals = diagonals[order]
            runs = run_bounds(diagonals, starts - np.arange(len(starts)))
            fields = (
                starts[runs[:-1]],
                (starts + diagonals)[runs[:-1]],
                np.diff(runs) + width - 1,
            )
            if len(runs) > _MANY_MATCHES_THRESHOLD and can_rule_out_passages(
                terms, self._terms, np.array(fields), rules.min_words
            ):
                continue
            matches = list(map(Match, *(field.tolist() for field in fields)))
            for passage in align(matches, rules.min_words, rules.min_identity):
                if not is_covered[passage.start : passage.end].all():
                    is_covered[passage.start : passage.end] = True
                    yield passage


def _find_repeated_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the positions of n-grams that occur more than once, sorted by n-gram and then position."""
    order, sorted_ngrams = sort_hashes(ngrams)
    counts = np.diff(run_bounds(sorted_ngrams))
    return order[np.repeat(counts > 1, counts)]


class Excerpts:
    """An index of short texts for finding earlier excerpts in the same family that share a passage.

    Excerpts must be sorted by family, earliest first. A passage starts and ends with a few unchanged words,
    too far apart for one frequent line to contain both. Candidates are looked up by the rarer end, so a
    shared line alone never produces a candidate pair.
    """

    def __init__(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        families: np.ndarray,
        rules: PassageRules,
    ):
        self._words = words
        self._bounds = bounds
        self._rules = rules
        self._width = min(_END_WORDS, rules.seed_words)
        ngrams, counts = _family_ngram_hashes(words, bounds, families, self._width)
        self._gram_bounds = lengths_to_bounds(counts)
        order = _find_repeated_ngrams(ngrams)
        runs = run_bounds(ngrams[order])
        text_ids = np.repeat(np.arange(len(families), dtype=np.int32), counts)
        self._holders = text_ids[order]
        self._first = np.zeros_like(text_ids)
        self._earlier = np.zeros_like(text_ids)
        self._first[order] = run_starts = np.repeat(runs[:-1], np.diff(runs))
        text_runs = run_bounds(run_starts, self._holders)
        self._earlier[order] = (
            np.repeat(text_runs[:-1], np.diff(text_runs)) - run_starts
        )
        shared = np.flatnonzero(self._earlier)
        self._starts, self._ends = (
            shared[mask] for mask in self._possible_ends(text_ids[shared], shared)
        )
        self.hopeful = np.unique(text_ids[self._starts])

    def _possible_ends(
        self, text_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the shared n-grams that can start a passage and those that can end one."""
        nearest = np.searchsorted(
            positions, positions + self._rules.min_words - self._width
        )
        furthest = self._rules.reach(text_ids, positions, self._width)
        return nearest <= furthest, coverage_mask(len(positions), nearest, furthest + 1)

    def words(self, number: int) -> np.ndarray:
        """Return the words of the excerpt at index ``number``."""
        return self._words[self._bounds[number] : self._bounds[number + 1]]

    def _probes(self, number: int) -> np.ndarray:
        """Select the least frequent set of n-grams that includes the start or end of every candidate passage."""
        excerpt_bounds = self._gram_bounds[number : number + 2]
        starts, ends = (
            positions[slice(*positions.searchsorted(excerpt_bounds))]
            for positions in (self._starts, self._ends)
        )
        first_end = np.append(
            ends.searchsorted(starts + self._rules.min_words - self._width), len(ends)
        )
        split = np.argmin(
            lengths_to_bounds(self._earlier[starts])
            - lengths_to_bounds(self._earlier[ends])[first_end]
        )
        probes = np.append(starts[:split], ends[first_end[split] :])
        return probes[np.unique(self._first[probes], return_index=True)[1]]

    def _holding(
        self, candidates: np.ndarray, ngrams: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a boolean matrix of which candidate excerpts (rows) contain which n-grams (columns)."""
        lengths = self._bounds[candidates + 1] - self._bounds[candidates]
        candidate_ngrams = ngram_hashes(
            self._words[concat_ranges(self._bounds[candidates], lengths)], width
        )
        distinct, columns = np.unique(ngrams, return_inverse=True)
        positions, entries = KeyIndex(distinct).hits(candidate_ngrams)
        incidence = np.zeros((len(candidates), len(distinct)), bool)
        incidence[
            np.repeat(np.arange(len(candidates)), lengths)[positions], entries
        ] = True
        return incidence[:, columns]

    def relatives(self, number: int, target_mask: np.ndarray) -> Iterator[int]:
        """Yield earlier excerpts that may share a passage with a seed overlapping ``target_mask``.

        Excerpts are yielded earliest first. Iteration stops once the caller has cleared the mask.
        """
        rules = self._rules
        words = self.words(number)
        probes = self._probes(number)
        has_probe = np.zeros(number, bool)
        has_probe[
            self._holders[concat_ranges(self._first[probes], self._earlier[probes])]
        ] = True
        max_batch_size = _BATCH_WORDS // len(words) + 1
        pending = np.flatnonzero(has_probe)
        batch_size = min(_DEPTH_GROWTH, max_batch_size)
        while len(pending):
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = min(2 * batch_size, max_batch_size)
            for width in range(self._width, 0, -1):
                if not len(candidates):
                    break
                rows, positions = np.nonzero(
                    self._holding(candidates, ngram_hashes(words, width), width)
                )
                ends = positions[rules.reach(rows, positions, width)] + width
                candidates = candidates[
                    np.unique(
                        rows[
                            (ends - positions >= rules.min_words)
                            & _overlaps_mask(target_mask, positions, ends)
                        ]
                    )
                ]
            if len(candidates):
                has_seed = self._holding(
                    candidates, ngram_hashes(words, rules.seed_words), rules.seed_words
                )
                for candidate in candidates[
                    has_seed[
                        :, find_uncovered_seeds(~target_mask, rules.seed_words)
                    ].any(axis=1)
                ].tolist():
                    yield candidate
                    if not target_mask.any():
                        return
