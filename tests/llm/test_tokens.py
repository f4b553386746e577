"""Test token counts and sequence packing against reference tokenizer encodings of the full texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from floodsift.errors import UnusableInput
from floodsift.llm import jobs
from floodsift.llm.packing import assemble_sequences, pack_documents
from floodsift.llm.token_counts import count_tokens
from floodsift.llm.tokenizer import ByteLevelEncoder, read_tokenizer_file
from tests.llm.corpus import collect_by_doc_id, random_text, table, with_edge_case_rows

FRAGMENTS = [
    *" \n\t\r\xa0 \x1c\x85.!'é😀7中",
    "  ",
    "'ll",
    "'s",
    "<|endoftext|>",
    "<|",
    "the",
    " and",
    "Word",
    "123",
]


def load_reference_encoder(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def random_fragment_texts(
    rng: random.Random, count: int, fragment_limit: int
) -> list[str]:
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def test_per_word_encoding_matches_reference_token_ids():
    rng = random.Random(9)
    encode = load_reference_encoder(jobs.TOKENIZER)
    encoder = ByteLevelEncoder(read_tokenizer_file(jobs.TOKENIZER))
    for texts in (
        random_fragment_texts(rng, 3_000, 25),
        [""],
        random_fragment_texts(rng, 3_000, 25),
    ):
        assert encoder.ids(pa.array(texts)).to_pylist() == list(map(encode, texts))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_token_counts_match_full_text_encoding(spark, name):
    rng = random.Random(10)
    encode = load_reference_encoder(name)
    without_boundaries = [
        f"{random_text(rng, 60)} {'ab' * 150} {random_text(rng, 300)}",
        "a" * 1_501,
        " " * 1_000 + "x",
    ]
    rows, texts = with_edge_case_rows(
        dict(
            enumerate(
                [
                    random_text(rng, 20_000),
                    *without_boundaries,
                    *random_fragment_texts(rng, 60, 900),
                ]
            )
        )
    )
    counts = collect_by_doc_id(
        count_tokens(table(spark, rows), name, chunk_chars=101, overlap_chars=80)
    )
    expected = {
        doc_id: (len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row["n_bytes"], row["n_tokens"]) for doc_id, row in counts.items()
    } == expected
    assert (
        counts[0]["n_chunks"] > 1_000
        and 1 < counts[1]["n_chunks"] < 6
        and counts[2]["n_chunks"] == 1
    )


def test_packing_round_trips_every_document(spark):
    rng = random.Random(11)
    encode = load_reference_encoder(jobs.TOKENIZER)
    cases = [random_text(rng, rng.randrange(25)) for _ in range(300)] + [
        random_text(rng, 5_000),
        " the" * 63,
        " the" * 64,
    ]
    rows, texts = with_edge_case_rows(dict(enumerate(cases)))
    options = {"sequence_length": 64, "group_bytes": 20_000}
    packed_df = pack_documents(table(spark, rows), jobs.TOKENIZER, **options)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=-1).collect()
    }

    restored = defaultdict(list)
    segments = sorted(packed_df.drop("ids").collect())
    for segment in segments:
        ids = sequences[segment.sequence_id].input_ids[
            segment.offset : segment.offset + segment.length
        ]
        assert segment.start == len(
            restored[segment.doc_id]
        ) and segment.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        restored[segment.doc_id] += ids
    assert restored == {doc_id: [*encode(text), 1] for doc_id, text in texts.items()}
    assert all(
        segment.doc_tokens == len(restored[segment.doc_id]) for segment in segments
    )
    assert all(
        row.input_ids[sum(row.lengths) :] == [-1] * (64 - sum(row.lengths))
        for row in sequences.values()
    )

    reordered_df = pack_documents(
        table(spark, rows[::-1]).repartition(3),
        jobs.TOKENIZER,
        with_ids=False,
        **options,
    )
    assert sorted(reordered_df.collect()) == segments


def test_count_and_packing_jobs_match_reference_with_low_padding(spark, typical):
    encode = load_reference_encoder(jobs.TOKENIZER)
    docs = pq.read_table(f"{typical}/documents.parquet").to_pylist()
    expected = {doc["doc_id"]: len(encode(doc["text"])) for doc in docs}
    counts = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in jobs.token_counts(spark, typical).collect()
    }
    assert counts == {
        doc_id: (count, count > 512) for doc_id, count in expected.items()
    }
    layout_df = jobs.packing_layout(spark, typical)
    token_count, sequence_count = layout_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert (
        token_count == sum(expected.values()) + len(docs) > 0.98 * 2048 * sequence_count
    )


def test_empty_input_returns_no_rows_and_missing_tokenizer_raises(spark):
    assert not count_tokens(table(spark, []), jobs.TOKENIZER).collect()
    assert not pack_documents(table(spark, []), jobs.TOKENIZER).collect()
    with pytest.raises(UnusableInput, match="no tokenizer"):
        count_tokens(table(spark, []), "absent.json")
