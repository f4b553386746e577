import json
import math
import random
import re
import zlib
from functools import cache

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from floodsift.errors import UnusableInput
from floodsift.llm import jobs, jobs_sql, language_model
from floodsift.llm.language_model import score_documents
from floodsift.llm.lattice import Vocabulary
from tests.llm.corpus import collect_by_doc_id, random_text, table, with_edge_case_rows
from tests.support.compare import assert_rows_equal


def test_scores_match_forward_algorithm_with_fixed_vocabulary(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(language_model, "FREQUENT_WORD_BYTES", 2_000)
    vocabulary = Vocabulary(
        {
            "▁ka": -1.0,
            "ka": -2.0,
            "lo": -2.0,
            "alo": -3.0,
            "▁": -1.5,
            "</s>": -4.0,
            "z": -7.0,
        }
    )
    piece_scores = dict(zip(vocabulary.pieces, vocabulary.scores))

    @cache
    def log_probability(word: bytes) -> float:
        forward_scores = [0.0]
        for end in range(1, len(word) + 1):
            piece_starts = range(max(end - 3, 0), end)
            forward_scores.append(
                np.logaddexp.reduce(
                    [
                        forward_scores[start]
                        + piece_scores.get(word[start:end], -math.inf)
                        for start in piece_starts
                    ]
                )
            )
        return forward_scores[-1]

    rng = random.Random(17)
    corpus = [
        "KAlo\x0bÉ\xa0x",
        "ka" * 4_000,
        random_text(rng, 3_000),
        "lo ka " * 200_000,
    ]
    rows, texts = with_edge_case_rows(dict(enumerate(corpus)))
    scores_by_id = collect_by_doc_id(
        score_documents(table(spark, rows), vocabulary, em_steps=0)
    )
    assert scores_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        expected = (
            sum(log_probability(b" " + word) for word in tokens) + piece_scores[b""]
        ) / math.log(10)
        assert (
            scores_by_id[doc_id]["score"] == pytest.approx(expected)
            and scores_by_id[doc_id]["n_tokens"] == len(tokens) + 1
        )


def test_vocabulary_loads_scores_from_unigram_file(tmp_path):
    # Synthetic vocabulary in the unigram tokenizer file format, where special tokens have a score of 0.
    pieces = {"▁ka": -1.0, "lo": -2.5, "z": -9.0}
    path = tmp_path / "unigram.json"
    path.write_text(
        json.dumps(
            {"model": {"type": "Unigram", "vocab": [("<unk>", 0.0), *pieces.items()]}}
        )
    )
    actual = Vocabulary.from_file(str(path))
    expected = Vocabulary(pieces)
    assert actual.pieces == expected.pieces and actual.scores == pytest.approx(
        expected.scores
    )
    with pytest.raises(UnusableInput, match="has no scores"):
        Vocabulary.from_file(jobs.TOKENIZER)


def test_training_improves_held_out_score_without_data_leakage(spark):
    rng = random.Random(18)
    vocabulary = Vocabulary.from_file(jobs.PIECE_VOCABULARY)
    texts = {doc_id: random_text(rng, 300) for doc_id in range(-1, 100)}

    def score_held_out_doc(docs: dict, em_steps: int) -> float:
        return collect_by_doc_id(
            score_documents(table(spark, docs), vocabulary, col("doc_id") < 0, em_steps)
        )[-1]["score"]

    fitted_score = score_held_out_doc(texts, 1)
    assert score_held_out_doc(texts, 0) < 1.5 * fitted_score < 0
    assert score_held_out_doc(texts | {-2: "unseen " * 10_000}, 1) == pytest.approx(
        fitted_score, rel=1e-12
    )


def test_job_matches_reference_sql(spark, typical, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORD_BYTES", 200_000)
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(f"{typical}/documents.parquet").create_view("documents")
        relation = connection.sql(jobs_sql.WORD_UNIGRAM_SCORES)
        expected = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
    assert_rows_equal(
        jobs.language_model_scores(spark, typical).drop("score"), expected
    )


def test_empty_training_set(spark):
    vocabulary = Vocabulary({"a": -1.0})
    assert not score_documents(table(spark, []), vocabulary).collect()
    row = score_documents(
        table(spark, {1: "a b"}), vocabulary, held_out=lit(True)
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0,
    ) and -20 < row.score < 0
