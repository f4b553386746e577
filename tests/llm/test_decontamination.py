import random

import pytest

from floodsift.llm import blocks
from floodsift.llm.decontamination import drop_contaminated, find_benchmark_items
from floodsift.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    edit_distance_last_row,
    apply_random_edits,
    random_text,
    table,
    with_edge_case_rows,
    tokenize_words,
)


def make_items_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("block_bytes", [blocks.BLOCK_BYTES, 1_200])
def test_matches_agree_with_reference_edit_distance(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    rng = random.Random(6)
    items = dict(
        enumerate(
            [random_text(rng, num_words) for num_words in (8, 9, 14, 25, 40, 70)]
            + ["ka " * 12]
        )
    )
    corpus = [
        f"{random_text(rng, rng.choice([0, 20]))} {apply_random_edits(rng, item, num_edits)} {random_text(rng, rng.choice([0, 20]))}"
        for item in items.values()
        for num_edits in range(len(item.split()) // 3 + 2)
    ]
    item_tokens = items[4].split()
    corpus += [
        items[3].upper().replace(" ", ",\n"),
        " ".join(item_tokens[:20]),
        " ".join(item_tokens[20:]),
        "ka " * 500,
    ]
    rows, _ = with_edge_case_rows(dict(enumerate(corpus)))
    edge_case_items = [(0, items[0]), (90, None), (91, "")]
    items[92] = "ka ka"

    matches = find_benchmark_items(
        table(spark, rows), make_items_df(spark, [*items.items(), *edge_case_items])
    ).collect()
    distances = (
        (
            doc_id,
            item_id,
            min(
                edit_distance_last_row(
                    tokenize_words(item), tokenize_words(text), anchored=False
                )
            ),
        )
        for doc_id, text in rows
        for item_id, item in items.items()
    )
    expected = [
        match for match in distances if match[2] <= len(items[match[1]].split()) // 5
    ]
    assert sorted(
        ((row.doc_id, row.item_id, row.edits) for row in matches), key=repr
    ) == sorted(expected, key=repr)
    for row in matches:
        span = tokenize_words(corpus[row.doc_id or 0][row.start : row.end])
        assert (
            edit_distance_last_row(
                tokenize_words(items[row.item_id]), span, anchored=True
            )[-1]
            == row.edits
        )


def test_returns_first_tied_match_at_end_of_long_text(spark):
    rng = random.Random(7)
    prefix = random_text(rng, 300_000)
    item = random_text(rng, 20)
    matches_df = find_benchmark_items(
        table(spark, {1: f"{prefix} {item}. {item}"}),
        make_items_df(spark, [(None, item)]),
    )
    assert matches_df.collect() == [
        (1, None, 20, 0, len(prefix) + 1, len(prefix) + 1 + len(item))
    ]


def test_matches_short_items_exactly_and_logs_count_of_items_without_words(
    spark, caplog
):
    # The benchmark items and documents are synthetic.
    items_df = make_items_df(
        spark,
        [
            (1, "ka lo mi ne su ta ri"),
            (2, "甲乙丙丁戊己庚辛壬癸"),
            (3, "?!"),
            (4, None),
        ],
    )
    docs_df = table(
        spark,
        {
            1: "Po: KA lo mi, ne su ta ri.",
            2: "ka lo mi ze su ta ri",
            3: "问：甲乙丙丁戊己庚辛壬癸。",
        },
    )
    assert sorted(find_benchmark_items(docs_df, items_df).collect()) == [
        (1, 1, 7, 0, 4, 25),
        (3, 2, 1, 0, 2, 12),
    ]
    assert "they have no words: 2" in caplog.text
    assert [row.doc_id for row in drop_contaminated(docs_df, items_df).collect()] == [2]


def test_empty_input(spark):
    text = random_text(random.Random(8), 20)
    assert not find_benchmark_items(
        table(spark, []), make_items_df(spark, [(1, text)])
    ).collect()
    assert not find_benchmark_items(
        table(spark, {1: text}), make_items_df(spark, [])
    ).collect()
