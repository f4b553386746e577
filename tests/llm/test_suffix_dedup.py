import hashlib
import random
import re

import pyarrow.parquet as pq

from floodsift.llm import jobs, suffix_dedup
from floodsift.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    collect_by_doc_id,
    apply_random_edits,
    random_text,
    table,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows_equal


def brute_force_dedup(texts: dict[int, str], window: int) -> dict[int, dict]:
    seen, rows = set(), {}
    for doc_id in sorted(texts):
        content = texts[doc_id].encode()
        windows = [
            content[offset : offset + window]
            for offset in range(len(content) - window + 1)
        ]
        removed = bytearray(len(content))
        for offset, window_bytes in enumerate(windows):
            if window_bytes in seen:
                removed[offset : offset + window] = b"\1" * window
        seen.update(windows)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removed)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removed) if not is_removed
        )
        rows[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(content),
            "spans": spans,
            "kept": kept_bytes,
        }
    return rows


def test_matches_brute_force_on_long_periodic_and_edge_case_texts(spark):
    rng = random.Random(12)
    long_text = random_text(rng, 20_000)
    line = random_text(rng, 30)
    window_text = "".join(rng.choices("abcdef", k=50))
    cases = [
        long_text,
        apply_random_edits(rng, long_text, 900),
        f"{line} {line}",
        "a" * 9_000,
        "a" * 50,
        "a" * 49,
        "ab" * 3_000,
        "ba" * 40,
    ]
    cases += [
        window_text[:25],
        window_text[25:],
        window_text,
        window_text[1:],
        f"{window_text}{window_text}",
        f"é{line}é",
        f"è{line}è",
    ]
    rows, texts = with_edge_case_rows(dict(enumerate(cases)))
    assert collect_by_doc_id(
        remove_repeated_bytes(table(spark, rows))
    ) == brute_force_dedup(texts, 50)


def test_skew_from_shared_line_is_split_and_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    anchors = []
    original_routed = suffix_dedup._routed

    def routed_spy(fragments, window, anchor):
        anchors.append(anchor)
        return original_routed(fragments, window, anchor)

    monkeypatch.setattr(suffix_dedup, "_routed", routed_spy)
    rng = random.Random(13)
    line = random_text(rng, 12)
    texts = {
        doc_id: f"{random_text(rng, 6)} {line} {random_text(rng, 6)}"
        for doc_id in rng.sample(range(10**6), 600)
    }
    assert collect_by_doc_id(
        remove_repeated_bytes(table(spark, texts), 20, shard_bytes=6_000)
    ) == brute_force_dedup(texts, 20)
    assert anchors[:2] == [10, 20]


def test_repeated_byte_report_matches_brute_force(spark, typical):
    docs = pq.read_table(f"{typical}/documents.parquet").to_pylist()
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in brute_force_dedup(
            {doc["doc_id"]: doc["text"] for doc in docs}, 50
        ).items()
    ]
    assert_rows_equal(jobs.repeated_byte_report(spark, typical), expected)


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_bytes(table(spark, [])).collect()
