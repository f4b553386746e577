"""The algorithms that run inside tasks agree with their textbook forms."""

import math
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodsift.llm import alignment, chaining
from floodsift.llm.arrays import (
    KeyIndex,
    lengths_to_bounds,
    from_blobs,
    ngram_hashes,
    mix64,
    sort_hashes,
    to_blobs,
    winnow,
)
from floodsift.llm.lattice import Lattice, Vocabulary
from floodsift.llm.packing import first_fit
from floodsift.llm.shingles import count_intersections
from floodsift.llm.suffix_array import common_prefix_lengths, build_suffix_array
from floodsift.llm.words import TokenizedTexts
from tests.llm.corpus import edit_distance_last_row, random_text

DETERMINISTIC_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
SEQUENCES = st.lists(st.integers(0, 3), max_size=70)


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text("aAbé É.\n-😀7", max_size=30), max_size=4))
def test_words_are_found_and_hashed_alike(texts):
    found = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [
        (row, *match.span())
        for row, text in enumerate(texts)
        for match in re.finditer(r"\w+", text)
    ]
    numbers = np.arange(len(found.hashes))
    assert (
        list(zip(found.text_of(numbers), *found.span(numbers, numbers + 1))) == expected
    )
    spelled = [texts[row][start:end].lower() for row, start, end in expected]
    assert (
        len(set(zip(spelled, found.hashes)))
        == len(set(spelled))
        == len(set(found.hashes))
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text("abé", min_size=1, max_size=7), max_size=12))
def test_stems_are_words_without_their_endings(spelled):
    found = TokenizedTexts(pa.array([" ".join(spelled)]), ending_chars=(1, 3))
    stems = [
        (place, word[:-cut])
        for cut in (1, 3)
        for place, word in enumerate(spelled)
        if len(word[:-cut]) >= 3
    ]
    assert found.stemmed.tolist() == [place for place, _ in stems]
    kinds = {(stem, key) for (_, stem), key in zip(stems, found.stem_hashes)}
    assert len(kinds) == len(dict(kinds)) == len(set(found.stem_hashes))


def test_a_word_hashes_alike_anywhere_in_a_long_text():
    giant = "y" * 200_000
    found = TokenizedTexts(
        pa.array([f"same {giant} {random_text(random.Random(0), 30_000)} same {giant}"])
    ).hashes
    assert found[:2].tolist() == found[-2:].tolist()


@DETERMINISTIC_SETTINGS
@given(SEQUENCES, st.integers(1, 9), st.integers(1, 6))
def test_grams_and_winnowing(values, width, window):
    hashes = ngram_hashes(np.array(values, np.uint8), width)
    grams = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        len(set(zip(grams, hashes, strict=True))) == len(set(grams)) == len(set(hashes))
    )
    least = [
        start + hashes[start : start + window].argmin()
        for start in range(len(hashes) - window + 1)
    ]
    assert winnow(hashes, window).tolist() == least


@DETERMINISTIC_SETTINGS
@given(SEQUENCES, SEQUENCES)
def test_index_gives_every_hit(keys, probes):
    hits = KeyIndex(mix64(np.array(keys, np.uint64))).hits(
        mix64(np.array(probes, np.uint64))
    )
    assert sorted(zip(*hits)) == [
        (i, j)
        for i, probe in enumerate(probes)
        for j, key in enumerate(keys)
        if key == probe
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), max_size=70))
def test_hashes_are_sorted_stably_even_if_only_their_lowest_bits_differ(values):
    order, ordered = sort_hashes(np.array(values, np.uint64))
    assert list(zip(ordered.tolist(), order.tolist())) == sorted(
        zip(values, range(len(values)))
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=9), max_size=5))
def test_blobs_give_back_their_lists(lists):
    blobs = to_blobs(
        lengths_to_bounds(list(map(len, lists))),
        np.array([item for part in lists for item in part], np.int64),
    )
    bounds, values = from_blobs(pa.chunked_array([blobs], pa.binary()), np.int64)
    assert [values[start:end].tolist() for start, end in pairwise(bounds)] == lists


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120),
    st.sampled_from([1, 3, 8, 200]),
)
def test_two_stage_sort(values, depth):
    data = np.array(values, np.uint8)
    order = build_suffix_array(data, depth)
    prefixes = [
        bytes(values[start : start + depth]).ljust(depth, b"\0") for start in order
    ]
    assert sorted(order) == list(range(len(values))) and prefixes == sorted(prefixes)
    assert common_prefix_lengths(data, order, depth)[1:].tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


@DETERMINISTIC_SETTINGS
@given(SEQUENCES, SEQUENCES)
def test_bit_parallel_distances(pattern, text):
    assert (
        alignment.edit_distance(pattern, text)
        == edit_distance_last_row(pattern, text, anchored=True)[-1]
    )
    distance, start, end = alignment.find_best_match(pattern, text)
    assert (
        distance
        == min(edit_distance_last_row(pattern, text, anchored=False))
        == edit_distance_last_row(pattern, text[start:end], True)[-1]
    )


@DETERMINISTIC_SETTINGS
@given(SEQUENCES, SEQUENCES)
def test_an_extension_needs_no_more_edits_than_it_says(first, second):
    taken, given_words, edits = forward = alignment.extension(
        first, second, (0, 0), 1, 4
    )
    assert (
        edit_distance_last_row(first[:taken], second[:given_words], anchored=True)[-1]
        <= edits
    )
    assert (
        alignment.extension(first[::-1], second[::-1], (len(first), len(second)), -1, 4)
        == forward
    )
    assert alignment.extension(first, second, (0, 0), 1, 0) == (
        *[len(commonprefix([first, second]))] * 2,
        0,
    )


@DETERMINISTIC_SETTINGS
@given(SEQUENCES, SEQUENCES)
def test_a_band_as_wide_as_the_table_is_smith_waterman(pattern, text):
    row, best = [0] * (len(text) + 1), 0
    for symbol in pattern:
        above, row = row, [0]
        for place, other in enumerate(text):
            row.append(
                max(
                    0,
                    above[place] + (2 if symbol == other else -1),
                    above[place + 1] - 1,
                    row[-1] - 1,
                )
            )
        best = max(best, *row)
    assert (
        alignment.banded_alignment(pattern, text, -len(pattern), len(text)).score
        == best
    )


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.builds(
            chaining.Match, st.integers(0, 90), st.integers(0, 90), st.integers(1, 12)
        ),
        max_size=25,
    )
)
def test_fenwick_chaining_is_the_quadratic_recurrence(matches):
    matches, best = sorted(matches), []
    for match in matches:
        gains = (
            score
            - chaining.GAP_COST
            * (match.start - earlier.end + match.source_start - earlier.source_end)
            for earlier, score in zip(matches, best)
            if earlier.end <= match.start and earlier.source_end <= match.source_start
        )
        best.append(match.length + max([0, *gains]))
    assert [score for score, _ in chaining.score_chains(matches)] == best


def test_a_rejected_chain_does_not_keep_another_from_being_extended_through_edits():
    text = list(range(56))
    source = [*text[:30], *range(100, 140), *text[:30], -1, *text[31:]]
    matches = [chaining.Match(0, 0, 30), chaining.Match(5, 75, 20)]
    assert list(chaining.aligned_passages(text, source, matches, 50, 0.8)) == [
        (0, 56, 70, 126, 1)
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(1, 20), max_size=60))
def test_the_tournament_tree_finds_the_first_bin_with_room(lengths):
    used, expected = [0] * len(lengths), []
    for length in lengths:
        chosen = next(
            number for number, taken in enumerate(used) if taken + length <= 20
        )
        expected.append((chosen, used[chosen]))
        used[chosen] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_intersections_of_sets_with_many_tokens():
    rng = random.Random(1)
    sets = [rng.choices(range(12_000), k=size) for size in (9_000, 0, 14_000, 5)]
    sizes = count_intersections(
        4, np.repeat(np.arange(4), list(map(len, sets))), np.concatenate(sets)
    )
    assert sizes.tolist() == [
        [len(set(first) & set(second)) for second in sets] for first in sets
    ]


def segmentations(spelling: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not spelling:
        return [[]]
    starts = [
        (number, piece)
        for number, piece in enumerate(pieces)
        if piece and spelling.startswith(piece)
    ]
    return [
        [number, *rest]
        for number, piece in starts
        for rest in segmentations(spelling[len(piece) :], pieces)
    ]


def test_the_lattice_sums_over_every_segmentation():
    vocabulary = Vocabulary(
        {
            "▁a": -1.0,
            "a": -2.0,
            "ab": -1.5,
            "bab": -2.5,
            "é": -3.0,
            "▁": -2.0,
            "z": -6.0,
        }
    )
    spelled = ["abab", "a", "éaba", "q"]
    counts = np.array([3, 1, 2, 5])
    likelihoods = []
    uses = np.zeros(len(vocabulary.pieces))
    for word, count in zip(spelled, counts):
        ways = segmentations(f" {word}".encode(), vocabulary.pieces)
        chances = [math.exp(vocabulary.scores[way].sum()) for way in ways]
        likelihoods.append(math.log(sum(chances)))
        for way, chance in zip(ways, chances):
            np.add.at(uses, way, count * chance / sum(chances))
    lattice = Lattice(pa.array(spelled), vocabulary)
    assert lattice.log_likelihoods(vocabulary.scores) == pytest.approx(likelihoods)
    assert lattice.expected_counts(vocabulary.scores, counts) == pytest.approx(uses)


def test_a_huge_word_is_the_product_of_its_stretches():
    vocabulary = Vocabulary(
        {"a": -2.0, "ab": -1.5, "bab": -2.5, "▁": -2.0, "語": -3.0, "z": -6.0}
    )
    scores = vocabulary.scores
    space = vocabulary.pieces.index(b" ")
    repeats = 200_000
    once, often = (
        Lattice(pa.array(["abab語" * times]), vocabulary) for times in (1, repeats)
    )
    per_repeat = once.log_likelihoods(scores) - scores[space]
    assert often.log_likelihoods(scores) == pytest.approx(
        scores[space] + repeats * per_repeat
    )
    expected = once.expected_counts(scores, np.array([repeats]))
    expected[space] = 1
    assert often.expected_counts(scores, np.array([1])) == pytest.approx(expected)
