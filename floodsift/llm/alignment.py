"""Aligning two short sequences of word hashes, inside a task."""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from operator import add, sub
from typing import NamedTuple

_EDIT_COST = 2
_MAX_CACHED_FRONTS = 20_000


class LocalAlignment(NamedTuple):
    """The words of a text, from ``start`` up to ``end``, that fit a pattern, and how many of them match."""

    score: int
    matches: int
    start: int
    end: int


def _prefix_edit_distances(
    pattern: Sequence, text: Sequence, anchored: bool
) -> Iterator[int]:
    """The pattern's edit distance to each prefix of the text, or unless anchored to its best suffix.

    This is Myers' bit-parallel algorithm (JACM 1999): one integer holds the rises of a column of the
    edit table and another its falls.
    """
    places = defaultdict(int)
    for place, symbol in enumerate(pattern):
        places[symbol] |= 1 << place
    distance = len(pattern)
    everything = (1 << distance) - 1
    last = 1 << distance
    rises, falls = everything, 0
    yield distance
    for symbol in text:
        equal = places.get(symbol, 0)
        same_as_diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        gains = (falls | ~(same_as_diagonal | rises)) << 1 | anchored
        losses = (rises & same_as_diagonal) << 1
        distance += bool(gains & last) - bool(losses & last)
        rises = (losses | ~(same_as_diagonal | gains)) & everything
        falls = gains & same_as_diagonal & everything
        yield distance


def edit_distance(first: Sequence, second: Sequence) -> int:
    """The fewest insertions, deletions and replacements that turn one sequence into the other."""
    return deque(_prefix_edit_distances(first, second, anchored=True), maxlen=1)[0]


def find_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int, int]:
    """``(distance, start, end)`` of the part of the text nearest to the pattern: the first, then the shortest."""
    distances = list(_prefix_edit_distances(pattern, text, anchored=False))
    least = min(distances)
    end = distances.index(least)
    length = list(
        _prefix_edit_distances(pattern[::-1], text[:end][::-1], anchored=True)
    ).index(least)
    return least, end - length, end


def _slice_in_direction(words: Sequence, at: int, step: int, count: int) -> Sequence:
    return words[at : at + count] if step > 0 else words[max(at - count, 0) : at]


def extension(
    first: Sequence,
    second: Sequence,
    at: tuple[int, int],
    step: int,
    patience: int,
    outcomes: dict | None = None,
) -> tuple[int, int, int]:
    """``(words of first, words of second, edits)`` that best continue an alignment from two places.

    ``step`` is 1 to go forward and -1 to go back. A match scores 1 and an edit costs 2. For each number
    of edits, only the furthest point of each diagonal is kept, until all lag the best by ``patience`` edits.

    Extensions along one alignment soon have the same front, and so the same end. Those of one pair of texts
    may share ``outcomes``, so that a periodic text is not walked to its end from every match.
    """
    outcomes = {} if outcomes is None else outcomes
    passed = []
    first_room, second_room = (
        (len(first) - at[0], len(second) - at[1]) if step > 0 else at
    )
    first_at, second_at = at if step > 0 else (at[0] - 1, at[1] - 1)
    taken, limit = 0, min(first_room, second_room)
    while (
        taken < limit
        and first[first_at + step * taken] == second[second_at + step * taken]
    ):
        taken += 1
    best_score, best = taken, (taken, taken, 0)
    here = at[0] + step * taken
    there = at[1] + step * taken
    # With no equal words within ``patience`` edits of the first difference, no diagonal can gain.
    if set(_slice_in_direction(first, here, step, patience + 1)).isdisjoint(
        _slice_in_direction(second, there, step, patience + 1)
    ):
        return best
    if (state := (step, patience, here, there)) in outcomes:
        return tuple(map(add, best, outcomes[state]))
    passed.append((state, best))
    front, edits = {0: (taken, taken)}, 0
    while front:
        if edits > patience and best[2] == edits - 1:
            here = at[0] + step * best[0]
            there = at[1] + step * best[1]
            lead, shift = best_score + _EDIT_COST * edits, best[1] - best[0]
            points = [
                (diagonal - shift, point[0] - best[0], point[1] - lead)
                for diagonal, point in front.items()
            ]
            state = step, patience, here, there, *points
            if state in outcomes:
                best = tuple(map(add, best, outcomes[state]))
                break
            passed.append((state, best))
        following, cost = {}, _EDIT_COST * edits
        reached = following.get
        for diagonal, (taken, matches) in front.items():
            limit = (
                first_room
                if diagonal < second_room - first_room
                else second_room - diagonal
            )
            if taken > limit:
                continue
            while (
                taken < limit
                and first[first_at + step * taken]
                == second[second_at + step * (taken + diagonal)]
            ):
                taken, matches = taken + 1, matches + 1
            score = matches - cost
            if score > best_score:
                best_score, best = score, (taken, taken + diagonal, edits)
            if best_score - score < _EDIT_COST * patience:
                skipping = (taken + 1, matches)
                staying = (taken, matches)
                if reached(diagonal - 1, ()) < skipping:
                    following[diagonal - 1] = skipping
                if reached(diagonal, ()) < skipping:
                    following[diagonal] = skipping
                if reached(diagonal + 1, ()) < staying:
                    following[diagonal + 1] = staying
        front, edits = following, edits + 1
    if len(outcomes) > _MAX_CACHED_FRONTS:
        outcomes.clear()
    for state, so_far in passed:
        outcomes[state] = tuple(map(sub, best, so_far))
    return best


def banded_alignment(
    pattern: Sequence, text: Sequence, lowest: int, highest: int
) -> LocalAlignment:
    """The best local alignment (Smith-Waterman) on the diagonals ``text place - pattern place`` of a band.

    A match scores 2 and an edit costs 1.
    """
    best = LocalAlignment(0, 0, 0, 0)
    cells = {}
    for row, symbol in enumerate(pattern):
        above, cells = cells, {}
        for place in range(max(row + lowest, 0), min(row + highest + 1, len(text))):
            empty = (0, 0, place)
            score, matches, start = above.get(place - 1, empty)
            if text[place] == symbol:
                score, matches = score + 2, matches + 1
            else:
                gaps = above.get(place, empty), cells.get(place - 1, empty)
                score, matches, start = max((score, matches, start), *gaps)
                score -= 1
            if score > 0:
                cells[place] = score, matches, start
            if score > best.score:
                best = LocalAlignment(score, matches, start, place + 1)
    return best
