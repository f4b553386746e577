import random

import pytest

import corpus_pipeline
from floodsift.sources.tables import create_local_dataframe
from tests.llm.corpus import apply_random_edits, random_text, table, with_edge_case_rows

RNG = random.Random(22)
ITEM = random_text(RNG, 30)
LONG = random_text(RNG, 50_000)
CLEAN_DOCS = {doc_id: random_text(RNG, 120) for doc_id in range(60)}
# A made-up insult stands in for real toxic content.
TOXIC_DOCS = {
    doc_id: f"{random_text(RNG, 40)}. You grumblewit. {random_text(RNG, 40)}"
    for doc_id in range(100, 120)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: apply_random_edits(RNG, CLEAN_DOCS[2], 1),
    202: f"{random_text(RNG, 50)} {apply_random_edits(RNG, ITEM, 3)}",
    203: LONG,
}
ROWS, _ = with_edge_case_rows(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS]
        if doc_id % 3
    ]
    table(spark, ROWS).toDF(*table(spark, []).columns[:-1], "lang").write.parquet(
        f"{path}/documents.parquet"
    )
    create_local_dataframe(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{path}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(1, ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_drop_only_expected_docs_and_rerun_skips_completed_stages(
    spark, folder, tmp_path, monkeypatch
):
    packed_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    input_rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    dropped_ids_by_stage = {
        "1-toxicity": set(TOXIC_DOCS),
        "2-exact_dedup": {200, -4, None},
        "3-near_dedup": {201, -3},
        "4-decontamination": {202},
    }
    for stage, dropped_ids in dropped_ids_by_stage.items():
        output_rows = spark.read.parquet(f"{tmp_path}/{stage}").collect()
        assert (
            set(output_rows) <= set(input_rows)
            and {row.doc_id for row in input_rows} - {row.doc_id for row in output_rows}
            == dropped_ids
        )
        input_rows = output_rows
    assert sorted(
        row.doc_id for row in packed_df.filter("start = 0").collect()
    ) == sorted(row.doc_id for row in input_rows)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, folder, str(tmp_path)).count() == packed_df.count()
    )


@pytest.mark.parametrize(
    "rows", [[], [(4, None), (4, None)]], ids=["no rows", "a repeated null text"]
)
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input_and_duplicate_null_texts(spark, folder, name, rows):
    docs_df = table(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    assert {row.doc_id for row in result_df.collect()} == dict(rows).keys()
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
