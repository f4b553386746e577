import random
from pathlib import Path

from floodsift.llm import jobs
from floodsift.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from floodsift.sources.tables import create_local_dataframe
from tests.llm.corpus import random_text, table, with_edge_case_rows

# Made-up insults.
INSULTS = ("grumblewit", "fopdoodle", "quockerwodger")


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id BIGINT, toxic INT")


def test_model_trained_on_noisy_document_labels_locates_toxic_sentences(
    spark, tmp_path
):
    rng, texts, toxic_sentences = random.Random(19), {}, {}
    for doc_id in range(500):
        sentences = [random_text(rng, 8) for _ in range(rng.randint(1, 12))]
        if doc_id % 4 == 0:
            toxic_sentences[doc_id] = (
                f"{random_text(rng, 3)} {rng.choice(INSULTS)} {random_text(rng, 3)}"
            )
            sentences.insert(rng.randint(0, len(sentences)), toxic_sentences[doc_id])
        texts[doc_id] = ". ".join(sentences)
    labels = [
        (doc_id, int((doc_id in toxic_sentences) != (doc_id % 67 == 1)))
        for doc_id in range(400)
    ]
    long_text = ". ".join(random_text(rng, 4) for _ in range(50_000))
    texts, toxic_sentences = texts | {
        600: long_text,
        601: f"{long_text}!\nYou FOPDOODLE",
    }, toxic_sentences | {601: "You FOPDOODLE"}
    rows, _ = with_edge_case_rows(texts)

    docs_df = table(spark, rows)
    model = train_toxicity_model(
        docs_df,
        make_labels_df(spark, labels + [(4, 0), (None, 1), (450, None), (9_999, 1)]),
    )
    model.save(spark, f"{tmp_path}/model.json")
    scored_rows = score_toxicity(
        docs_df, ToxicityModel.load(spark, f"{tmp_path}/model.json")
    ).collect()

    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.doc_id not in (None, *range(400))
    ]
    flagged_sentences = {
        row.doc_id: [texts[row.doc_id][span.start : span.end] for span in row.sentences]
        for row in held_out_rows
    }
    expected = {
        doc_id: [sentence]
        for doc_id, sentence in toxic_sentences.items()
        if doc_id >= 400
    }
    assert {
        row.doc_id: flagged_sentences[row.doc_id]
        for row in held_out_rows
        if row.score >= 0.5
    } == expected
    assert {row.score for row in held_out_rows if row.doc_id < 0} == {
        min(row.score for row in scored_rows)
    }


def test_flags_unseen_inflections_but_not_longer_words_with_same_prefix(spark):
    rng, stem = random.Random(22), INSULTS[1]
    texts = {doc_id: random_text(rng, 30) for doc_id in range(300)}
    toxic_ids = range(0, 300, 5)
    texts |= {
        doc_id: f"{texts[doc_id]} {stem}{''.join(rng.choices('abcdefghijkl', k=2))}"
        for doc_id in toxic_ids
    }
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id in toxic_ids)) for doc_id in texts]
    )
    model = train_toxicity_model(table(spark, texts), labels_df)
    unseen_df = table(spark, {1: f"{stem}s", 2: f"{stem}ry", 3: f"{stem}borough"})
    assert {
        row.doc_id
        for row in score_toxicity(unseen_df, model).collect()
        if row.score >= 0.5
    } == {1, 2}


def test_toxicity_scores_held_out_accuracy(spark, typical):
    larger_data_dir = str(Path(typical).with_name("sf0.1"))
    held_out_df = (
        jobs.toxicity_scores(spark, larger_data_dir)
        .filter("held_out")
        .join(jobs.read(spark, larger_data_dir, "labels"), "doc_id")
    )
    toxic_count, false_negatives, false_positives = held_out_df.selectExpr(
        "sum(toxic)", "count_if(predicted < toxic)", "count_if(predicted > toxic)"
    ).first()
    assert (
        toxic_count > 50
        and false_negatives <= 0.2 * toxic_count
        and false_positives <= 1
    )


def test_scores_are_zero_without_training_examples_of_both_classes(spark):
    docs_df = table(spark, {1: INSULTS[0], 2: None})
    model = train_toxicity_model(docs_df, make_labels_df(spark, [(1, 1)]))
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [0, 0]
    empty_df = table(spark, [])
    assert not score_toxicity(
        empty_df, train_toxicity_model(empty_df, make_labels_df(spark, []))
    ).collect()
