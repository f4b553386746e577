import random
from itertools import combinations

from floodsift.llm import chosen_paths, jaccard_join
from floodsift.llm.jaccard_join import JaccardJoin
from tests.llm.corpus import (
    apply_random_edits,
    random_text,
    table,
    with_edge_case_rows,
    words,
)
from tests.support.compare import assert_rows_equal


def brute_force_links(
    texts: dict[int, str], threshold: float = 0.8
) -> dict[tuple, float]:
    tokens_by_id = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for doc_id, tokens in tokens_by_id.items()
    }
    similarities = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def brute_force_classes(texts: dict[int, str]) -> list[dict]:
    clusters, link_counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for pair in brute_force_links(texts):
        merged = clusters[pair[0]] | clusters[pair[1]]
        clusters |= dict.fromkeys(merged, merged)
        link_counts |= {doc_id: link_counts[doc_id] + 1 for doc_id in pair}
    return [
        {
            "doc_id": doc_id,
            "class_id": min(clusters[doc_id]),
            "n_links": link_counts[doc_id],
        }
        for doc_id in texts
    ]


def test_matches_brute_force_on_edit_chains_duplicates_long_texts_and_edge_cases(spark):
    rng = random.Random(3)
    edit_chain = [random_text(rng, 200)]
    long_text = random_text(rng, 60_000)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    extra_texts = [
        long_text,
        apply_random_edits(rng, long_text, 300),
        edit_chain[3],
        edit_chain[3].upper(),
        "two words",
        "Two  words",
        "two words more",
    ]
    corpus = edit_chain + extra_texts + [random_text(rng, 40) for _ in range(30)]
    rows, texts = with_edge_case_rows(dict(enumerate(rng.sample(corpus, len(corpus)))))

    join = JaccardJoin(table(spark, rows))
    assert_rows_equal(join.classes_with_link_counts(), brute_force_classes(texts))
    representatives = {
        row.representative_id: texts[row.representative_id]
        for row in join.membership().collect()
    }
    expected_links = brute_force_links(representatives)
    assert sorted(join.pairs().collect()) == [
        (*pair, similarity) for pair, similarity in expected_links.items()
    ]


def test_handles_skew_from_large_cluster_and_frequent_passage(spark, as_if_large):
    rng = random.Random(4)
    original = random_text(rng, 120)
    passage = random_text(rng, 50)
    near_duplicates = [
        apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(90)
    ]
    texts = dict(
        enumerate(
            near_duplicates + [f"{passage} {random_text(rng, 60)}" for _ in range(180)]
        )
    )
    join = JaccardJoin(table(spark, texts), leaf_size=12)
    expected = brute_force_classes(texts)
    assert_rows_equal(join.classes_with_link_counts(), expected)
    assert dict(join.classes().collect()) == {
        row["doc_id"]: row["class_id"] for row in expected
    }


def test_counts_clique_and_neighbor_links_once(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MAX_PLAIN_BLOCKS", 2)
    rng = random.Random(6)
    originals = [random_text(rng, 150), random_text(rng, 300)]
    near_duplicates = [
        apply_random_edits(rng, text, rng.choice([1, 1, 1, 2, 3, 6]))
        for text in originals
        for _ in range(70)
    ]
    rows, texts = with_edge_case_rows(
        dict(enumerate(near_duplicates + rng.choices(near_duplicates, k=30)))
    )
    assert_rows_equal(
        JaccardJoin(table(spark, rows), leaf_size=12).classes_with_link_counts(),
        brute_force_classes(texts),
    )


def test_counts_links_in_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(tile, threshold):
        raise AssertionError("A tile was searched.")

    monkeypatch.setattr(jaccard_join, "_screen", fail_if_called)
    rng = random.Random(7)
    page = random_text(rng, 400)
    texts = {doc_id: f"{page} visitor{doc_id}" for doc_id in range(6_000)}
    link_counts_df = JaccardJoin(table(spark, texts)).classes_with_link_counts()
    assert sorted(link_counts_df.collect()) == [
        (doc_id, 0, len(texts) - 1) for doc_id in texts
    ]


def test_meets_target_recall_at_exact_threshold(spark):
    rng, texts = random.Random(5), {}
    for pair_index in range(400):
        tokens = words(rng, 54)
        texts |= {
            2 * pair_index: " ".join(tokens),
            2 * pair_index + 1: " ".join(tokens[:44]),
        }
    pairs = JaccardJoin(table(spark, texts), target_recall=0.95).pairs().collect()
    assert {row.similarity for row in pairs} == {0.8} and len(pairs) >= 0.95 * 400


def test_estimated_recall_decreases_with_depth_and_increases_with_runs():
    assert chosen_paths.estimate_recall(0.8, []) == 0
    assert (
        chosen_paths.estimate_recall(0.8, [9] * 4)
        < chosen_paths.estimate_recall(0.8, [2] * 4)
        < chosen_paths.estimate_recall(0.8, [2] * 9)
        < 1
    )


def test_empty_input(spark):
    assert not JaccardJoin(table(spark, [])).classes_with_link_counts().collect()
