"""Chaining the exact matches between two texts, and aligning the chains, inside a task."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from floodsift.llm.alignment import edit_distance, extension

GAP_COST = 0.25

# An alignment neither bridges nor runs on through a stretch that needs more edits than this.
_MAX_CONSECUTIVE_EDITS = 8

_MATCH_BATCH_SIZE = 4096


class Match(NamedTuple):
    """``length`` equal words, from ``start`` in the text and from ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        """The word after the match in the text."""
        return self.start + self.length

    @property
    def source_end(self) -> int:
        """The word after the match in the source."""
        return self.source_start + self.length


class Passage(NamedTuple):
    """An aligned range of words in a text and in its source."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """The share of the longer side that needs no edit."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


def score_chains(matches: Sequence[Match]) -> list[tuple[float, int]]:
    """For matches in order of ``start``: the score of the best chain that ends in each, and its predecessor or -1.

    A chain gains the words that it matches and pays for those that it skips in either text. That cost is
    a sum of one term from each neighbour, so the best predecessor is a prefix maximum over the source,
    kept in a Fenwick tree that holds the matches which have ended in the text.
    """
    ends = [
        (start + length, source_start + length)
        for start, source_start, length in matches
    ]
    source_ends = sorted({source_end for _, source_end in ends})
    tree = [(0.0, -1)] * (len(source_ends) + 1)
    waiting = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    scores = []
    for start, source_start, length in matches:
        while ends[waiting[-1]][0] <= start:
            number = waiting.pop()
            end, source_end = ends[number]
            offer = scores[number][0] + GAP_COST * (end + source_end), number
            node = bisect_right(source_ends, source_end)
            while node < len(tree) and tree[node] < offer:
                tree[node] = offer
                node += node & -node
        best = tree[0]
        node = bisect_right(source_ends, source_start)
        while node:
            if tree[node] > best:
                best = tree[node]
            node -= node & -node
        gain = best[0] - GAP_COST * (start + source_start)
        scores.append((length + gain, best[1]) if gain > 0 else (length, -1))
    return scores


def _extract_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Disjoint chains that use every match, best first."""
    scores, used = score_chains(matches), set()
    for number in sorted(range(len(matches)), key=lambda number: -scores[number][0]):
        chain = []
        while number >= 0 and number not in used:
            used.add(number)
            chain.append(matches[number])
            number = scores[number][1]
        if chain:
            yield chain[::-1]


def _count_gap_edits(
    text: Sequence, source: Sequence, left: Match, right: Match
) -> int:
    """The edits between two matches, or any number that is too large to bridge if theirs is."""
    theirs = source[left.source_end : right.source_start]
    own = text[left.end : right.start]
    at_least = max(abs(len(theirs) - len(own)), len(set(own).difference(theirs)))
    if at_least > _MAX_CONSECUTIVE_EDITS or at_least == max(len(theirs), len(own)):
        return at_least
    return edit_distance(theirs, own)


def _extend_chain(
    extend: Callable, chain: list[Match], edits: int, patience: int
) -> Passage:
    first, last = chain[0], chain[-1]
    back, source_back, edits_before = extend(
        (first.start, first.source_start), -1, patience
    )
    on, source_on, edits_after = extend((last.end, last.source_end), 1, patience)
    in_source = first.source_start - source_back, last.source_end + source_on
    return Passage(
        first.start - back,
        last.end + on,
        *in_source,
        edits_before + edits + edits_after,
    )


def _exact_extension_lengths(
    text: np.ndarray, source: np.ndarray, at: np.ndarray, step: int, most: int
) -> np.ndarray:
    """How many equal words follow each pair of places. It is ``most`` if an extension could go on through an edit."""
    here, there, ahead = *at[:, :, None], step * np.arange(most + 1)
    is_equal = text[here + ahead] == source[there + ahead]
    is_equal[:, most] = False
    taken = is_equal.argmin(axis=1)
    nearby = step * (taken[:, None] + np.arange(_MAX_CONSECUTIVE_EDITS + 1))
    goes_on = (
        text[here + nearby][:, :, None] == source[there + nearby][:, None, :]
    ).any(axis=(1, 2))
    return np.where(goes_on, most, taken)


def can_rule_out_passages(
    text: np.ndarray, source: np.ndarray, matches: np.ndarray, min_words: int
) -> bool:
    """Whether it is certain that the matches, one row per field, give no passage. Words are numbers from 0.

    That is so if each lies in a short run of equal words which no edit can extend or bridge to another. Texts that
    repeat one word have such a match on every diagonal.
    """
    starts, lengths = matches[:2], matches[2]
    if lengths.max(initial=0) >= min_words:
        return False
    ends = starts + lengths
    order = np.argsort(starts[0])
    margin = min_words + _MAX_CONSECUTIVE_EDITS + 1
    last_in_source = np.maximum.accumulate(np.append(starts[1, order], -1)[::-1])[::-1]
    is_followed = last_in_source[starts[0, order].searchsorted(ends[0])] >= ends[1]
    edge = np.full(margin, -1)
    padded = np.concatenate([edge, text, edge]), np.concatenate(
        [edge - 1, source, edge - 1]
    )
    for first in range(0, len(lengths), _MATCH_BATCH_SIZE):
        part = slice(first, first + _MATCH_BATCH_SIZE)
        back = _exact_extension_lengths(
            *padded, starts[:, part] + margin - 1, -1, min_words
        )
        on = _exact_extension_lengths(*padded, ends[:, part] + margin, 1, min_words)
        if (
            (back + lengths[part] + on >= min_words) | is_followed[part] & (on > 0)
        ).any():
            return False
    return True


def aligned_passages(
    text: Sequence,
    source: Sequence,
    matches: Sequence[Match],
    min_words: int,
    min_identity: float,
    outcomes: dict | None = None,
) -> Iterator[Passage]:
    """Align each chain through its gaps and past its ends. One that falls short is split at its worst gap.

    Only chains inside reported passages are skipped. The parts of a split chain share its ends, so each
    extension is worked out once. Calls for one pair of texts may share the ``outcomes`` of their extensions.
    """
    outcomes = {} if outcomes is None else outcomes
    reported = bytearray(len(text))
    extend = cache(partial(extension, text, source, outcomes=outcomes))

    def is_reported(chain: list[Match]) -> bool:
        return reported.find(0, chain[0].start, chain[-1].end) < 0

    def passage_of(chain: list[Match], edits: int) -> Passage | None:
        for patience in _MAX_CONSECUTIVE_EDITS, 0:
            passage = _extend_chain(extend, chain, edits, patience)
            length = passage.end - passage.start
            if length < min_words:
                return None
            if passage.identity >= min_identity:
                reported[passage.start : passage.end] = b"\1" * length
                return passage
        return None

    for whole in _extract_chains(sorted(matches)):
        if is_reported(whole):
            continue
        pending = [
            (whole, [_count_gap_edits(text, source, *pair) for pair in pairwise(whole)])
        ]
        while pending:
            chain, gaps = pending.pop()
            if is_reported(chain):
                continue
            worst = max(gaps, default=0)
            if worst <= _MAX_CONSECUTIVE_EDITS and (
                passage := passage_of(chain, sum(gaps))
            ):
                yield passage
            elif gaps:
                cut = gaps.index(worst)
                pending += [
                    (chain[cut + 1 :], gaps[cut + 1 :]),
                    (chain[: cut + 1], gaps[:cut]),
                ]
