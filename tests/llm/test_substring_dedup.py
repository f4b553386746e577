import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from floodsift.llm import chaining, documents, jobs, substring_dedup
from floodsift.llm.alignment import extension
from floodsift.llm.chaining import Match, aligned_passages
from floodsift.llm.passages import PassageRules, Source
from floodsift.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    edit_distance_last_row,
    apply_random_edits,
    random_text,
    table,
    with_edge_case_rows,
    words,
    tokenize_words,
)


def test_finds_near_duplicates_of_frequent_passage(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(substring_dedup, "EXCERPT_BYTES_PER_GROUP", 10_000)
    rng = random.Random(14)
    passage = random_text(rng, 100)
    texts = {
        doc_id: f"{random_text(rng, 70)} {apply_random_edits(rng, passage, doc_id % 8)} {random_text(rng, 70)}"
        for doc_id in range(100)
    }
    unrelated_texts = {doc_id: random_text(rng, 300) for doc_id in range(500, 550)}
    matches = find_repeated_passages(table(spark, texts | unrelated_texts)).collect()
    assert sorted(row.doc_id for row in matches if row.source_doc_id == 0) == list(
        range(1, 100)
    )
    for row in matches:
        doc_tokens = tokenize_words(texts[row["doc_id"]][row["start"] : row["end"]])
        source_tokens = tokenize_words(
            texts[row["source_doc_id"]][row["source_start"] : row["source_end"]]
        )
        identity = 1 - edit_distance_last_row(doc_tokens, source_tokens, anchored=True)[
            -1
        ] / max(len(doc_tokens), len(source_tokens))
        assert (
            (85 if row["source_doc_id"] == 0 else 50)
            <= len(doc_tokens)
            == row["n_words"]
            <= 112
        )
        assert identity >= row["identity"] >= 0.8


def test_finds_passage_when_all_seeds_occur_in_earlier_fragments(spark):
    rng = random.Random(15)
    passage = words(rng, 50)
    segments = [passage[:49], passage[1:], passage, passage]
    texts = {
        doc_id: " ".join([*words(rng, 30), *segment, *words(rng, 30)])
        for doc_id, segment in enumerate(segments)
    }
    matches = find_repeated_passages(table(spark, texts)).collect()
    assert [(row.doc_id, row.source_doc_id, row.n_words) for row in matches] == [
        (3, 2, 50)
    ]


def replace_words(passage: list[str], positions) -> list[str]:
    """Return a copy of the passage with the words at ``positions`` replaced by placeholders."""
    return [f"x{pos}" if pos in positions else word for pos, word in enumerate(passage)]


def test_recall_matches_reference_edit_distance_down_to_min_identity(spark):
    rng = random.Random(17)
    texts = {}
    expected = set()
    edit_positions = [range(3, 57, step) for step in (5, 6, 8, 10)]
    edit_positions += [
        rng.sample(range(4, 56), num_edits)
        for num_edits in (6, 9, 12)
        for _ in range(40)
    ] + [range(0, 60, 3)]
    for pair_index, positions in enumerate(edit_positions):
        passage = words(rng, 60)
        edited_passage = replace_words(passage, positions)
        for doc_id, segment in enumerate([passage, edited_passage], 2 * pair_index):
            texts[doc_id] = " ".join([*words(rng, 30), *segment, *words(rng, 30)])
        if edit_distance_last_row(edited_passage, passage, anchored=True)[-1] <= 12:
            expected.add((2 * pair_index + 1, 2 * pair_index))
    assert len(expected) == len(edit_positions) - 1
    assert {
        (row.doc_id, row.source_doc_id)
        for row in find_repeated_passages(table(spark, texts)).collect()
    } == expected


@pytest.mark.parametrize("block_bytes", [None, 6_000])
def test_finds_near_duplicates_despite_earlier_fragments(
    spark, monkeypatch, block_bytes
):
    if block_bytes:
        monkeypatch.setattr(substring_dedup, "EXCERPT_BYTES_PER_BLOCK", block_bytes)
    rng = random.Random(18)
    short_passage = words(rng, 60)
    long_passage = words(rng, 300)
    embedded_passage = words(rng, 60)
    segments = [short_passage[:45], short_passage[15:]] * 20 + [
        long_passage[i : i + 30] for i in range(0, 300, 20)
    ]
    segments += [
        short_passage,
        replace_words(short_passage, [30]),
        long_passage,
        replace_words(long_passage, range(4, 296, 8)),
    ]
    segments += [
        [
            *embedded_passage[:45],
            *words(rng, 70),
            *embedded_passage[15:],
            *words(rng, 70),
            *embedded_passage,
        ],
        replace_words(embedded_passage, [30]),
    ]
    texts = {
        doc_id: " ".join([*words(rng, 30), *segment, *words(rng, 30)])
        for doc_id, segment in enumerate(segments)
    }
    matches = (
        find_repeated_passages(table(spark, texts))
        .select("doc_id", "source_doc_id", "n_words")
        .collect()
    )
    assert sorted(matches) == [(56, 55, 60), (58, 57, 300), (60, 59, 60)]


def test_keeps_first_occurrence_of_word_appended_to_repeated_passage(spark):
    passage = words(random.Random(19), 61)
    texts = dict(enumerate(map(" ".join, [passage[:60], passage, passage])))
    deduplicated = {
        doc_id: row["text"]
        for doc_id, row in collect_by_doc_id(
            remove_repeated_passages(table(spark, texts))
        ).items()
    }
    assert deduplicated == {0: texts[0], 1: f" {passage[60]}", 2: ""}


def test_removes_repeated_passages_from_long_periodic_and_edge_case_texts(spark):
    rng = random.Random(16)
    long_text = random_text(rng, 100_000)
    first_passage = random_text(rng, 60)
    second_passage = random_text(rng, 60)
    corpus = [
        long_text,
        f"{first_passage} {second_passage}",
        f"New: {second_passage}; more {first_passage.upper()}!",
        f"{long_text}.",
    ]
    corpus += ["ha " * 3_000, "ha " * 900]
    rows, texts = with_edge_case_rows(dict(enumerate(corpus)))
    deduplicated = {
        doc_id: row["text"]
        for doc_id, row in collect_by_doc_id(
            remove_repeated_passages(table(spark, rows))
        ).items()
    }
    assert deduplicated == texts | {2: "New: ; more !", 3: ".", 5: " "}


def test_job_flags_all_documents_with_exact_duplicate_passages(spark, typical):
    seen_hashes, expected = set(), set()
    for doc in (
        pq.read_table(f"{typical}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        tokens = tokenize_words(doc["text"])
        window_hashes = {
            hash(tuple(tokens[i : i + 50])) for i in range(len(tokens) - 49)
        }
        expected |= {doc["doc_id"]} if window_hashes & seen_hashes else set()
        seen_hashes |= window_hashes
    matches = jobs.fuzzy_repeated_passages(spark, typical).collect()
    assert (
        {row.doc_id for row in matches if row.identity == 1}
        <= expected
        <= {row.doc_id for row in matches}
    )


def test_multi_pass_matches_single_pass_with_bounded_shuffle_size(spark, monkeypatch):
    rng = random.Random(20)
    lines = [" ".join(words(rng, 15)) for _ in range(200)]
    passage = words(rng, 60)
    segments = [
        passage[:45],
        passage[15:],
        passage,
        replace_words(passage, [30]),
        replace_words(passage, [30]),
    ]
    pages = [
        " ".join(f"{line} {random_text(rng, 25)}" for line in rng.sample(lines, 20))
        for _ in range(200)
    ]
    texts = dict(enumerate([*lines, *map(" ".join, segments), *pages]))
    single_pass_rows = sorted(find_repeated_passages(table(spark, texts)).collect())
    assert {(row.doc_id, row.source_doc_id) for row in single_pass_rows} == {
        (203, 202),
        (204, 203),
    }
    jvm_context = spark.sparkContext._jsc.sc()
    original_materialize = documents.materialize
    shuffle_sizes = []

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def spy_materialize(df):
        bytes_before = get_shuffle_write_bytes()
        materialized_df = original_materialize(df)
        shuffle_sizes.append(get_shuffle_write_bytes() - bytes_before)
        return materialized_df

    monkeypatch.setattr(documents, "materialize", spy_materialize)
    monkeypatch.setattr(substring_dedup, "MIN_PASS_BYTES", 1, raising=False)
    assert (
        sorted(find_repeated_passages(table(spark, texts)).collect())
        == single_pass_rows
    )
    assert 1 < max(shuffle_sizes) / sum(map(len, texts.values())) < 2


def test_skips_excerpts_for_phrases_without_common_source_document(spark, monkeypatch):
    rng = random.Random(22)
    phrases = [random_text(rng, 5) for _ in range(3 * 13)]
    passage = random_text(rng, 60)
    # Any two of these synthetic pages share at most one phrase.
    phrase_triples = [
        (i, 13 + j, 26 + (i + j) % 13) for i in range(13) for j in range(13)
    ]
    pages = [
        f" x{page_index} ".join(phrases[i] for i in triple)
        for page_index, triple in enumerate(phrase_triples)
    ]
    pages = [
        f"{page} y{page_index} {random_text(rng, 50)}"
        for page_index, page in enumerate(pages)
    ]
    texts = dict(enumerate([passage, passage, *phrases, *pages]))
    original_with_excerpts = substring_dedup._with_excerpts
    excerpt_pairs = []

    def spy_with_excerpts(spans_df):
        excerpt_pairs.extend(
            original_with_excerpts(spans_df).select("doc_id", "source_id").collect()
        )
        return original_with_excerpts(spans_df)

    monkeypatch.setattr(substring_dedup, "_with_excerpts", spy_with_excerpts)
    assert find_repeated_passages(table(spark, texts)).select(
        "doc_id", "source_doc_id"
    ).collect() == [(1, 0)]
    assert excerpt_pairs == [(1, 0)]


@pytest.mark.parametrize("rules", [PassageRules(), PassageRules(20, 0.9)])
def test_prefiltering_does_not_change_results(spark, monkeypatch, rules):
    rng = random.Random(23)
    base_passages = [words(rng, 90) for _ in range(12)]

    def sample_edited_fragment() -> str:
        start = rng.randrange(30)
        fragment = rng.choice(base_passages)[
            start : start + rng.choice([5, 8, 12, 20, 40, 60])
        ]
        return apply_random_edits(
            rng, " ".join(fragment), rng.randrange(len(fragment) // 5)
        )

    texts = {
        doc_id: f" {random_text(rng, 3)} ".join(
            sample_edited_fragment() for _ in range(3)
        )
        for doc_id in range(-100, 100)
    }
    prefiltered_rows = sorted(
        find_repeated_passages(table(spark, texts), rules).collect()
    )

    def bypass_prefilter(spans_df, *_):
        excerpts_df = substring_dedup._with_excerpts(
            spans_df.select("doc_id", "stretch_start", "stretch", "sites")
        )
        return excerpts_df.drop("first_seed", "end_seed")

    monkeypatch.setattr(substring_dedup, "_screened", bypass_prefilter)
    assert len(prefiltered_rows) > 30
    assert (
        sorted(find_repeated_passages(table(spark, texts), rules).collect())
        == prefiltered_rows
    )


def test_skips_extension_for_short_runs_of_repeated_word(monkeypatch):
    extension_calls = []
    monkeypatch.setattr(
        chaining,
        "extension",
        lambda *args, outcomes: extension_calls.append(args) or extension(*args),
    )
    text, source = (
        np.repeat(np.array(tokens, np.uint64), num_repeats)
        for tokens, num_repeats in [([1, 2, 3], 300), ([4, 2], 49)]
    )
    assert not list(Source(source, PassageRules()).passages(text))
    assert not extension_calls


def test_pruned_matches_yield_no_passages():
    rng, pruned_flags = random.Random(24), []
    for _ in range(3000):
        text, source = (
            [word for _ in range(4) for word in [rng.randrange(6)] * rng.randint(1, 16)]
            for _ in range(2)
        )
        start_pairs = [
            (i, j) for i in range(len(text) - 2) for j in range(len(source) - 2)
        ]
        matches = [
            Match(*starts, 3)
            for starts in start_pairs
            if text[starts[0] : starts[0] + 3] == source[starts[1] : starts[1] + 3]
        ]
        if matches := rng.sample(matches, min(len(matches), 3)):
            pruned_flags.append(
                chaining.can_rule_out_passages(
                    np.array(text), np.array(source), np.array(matches).T, 12
                )
            )
            assert not (
                pruned_flags[-1]
                and list(aligned_passages(text, source, matches, 12, 0.5))
            )
    assert 100 < sum(pruned_flags) < len(pruned_flags) - 100


def make_periodic_pair(periods: int) -> tuple[list[int], list[int]]:
    """Build two periodic texts with 25% mismatched words: too many for a passage, too few to stop an extension."""
    return [
        -word if word % 12 in (5, 7, 11) else word for word in range(24)
    ] * periods, [*range(24)] * periods


def test_alignment_scales_subquadratically_on_periodic_text():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    def count_reads(periods: int) -> int:
        text, source = map(ReadCountingList, make_periodic_pair(periods))
        assert not list(
            aligned_passages(
                text, source, [Match(i, i, 5) for i in range(0, len(text), 12)], 50, 0.9
            )
        )
        return text.reads

    assert count_reads(80) < 6 * count_reads(20)


def test_shared_cache_does_not_change_extension_results():
    rng, (text, source), cache = random.Random(21), make_periodic_pair(12), {}
    text, source = (
        [word for word in tokens if rng.random() > 0.02] for tokens in (text, source)
    )
    for _ in range(1500):
        args = (
            text,
            source,
            (rng.randrange(len(text)), rng.randrange(len(source))),
            rng.choice([1, -1]),
            8,
        )
        assert extension(*args, cache) == extension(*args)
    assert cache


def test_empty_input(spark):
    assert not find_repeated_passages(table(spark, [])).collect()
