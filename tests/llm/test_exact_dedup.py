import re

import pytest
from pyspark.sql.functions import length

from floodsift.llm import jobs, jobs_sql
from floodsift.llm.exact_dedup import find_exact_duplicates, md5_bytes
from tests.llm.corpus import table, with_edge_case_rows
from tests.support.compare import assert_rows_equal, run_sql

ROWS, TEXTS = with_edge_case_rows(
    dict(enumerate(["Ab", "ab", "cd", "ÉB", "éb", "Éb", "ab", "ef"] + ["hot"] * 300))
)


def expected_groups(select_keep_id, normalize) -> list[dict]:
    groups = {
        doc_id: [
            other_id
            for other_id in TEXTS
            if normalize(TEXTS[other_id]) == normalize(text)
        ]
        for doc_id, text in TEXTS.items()
    }
    return [
        {
            "doc_id": doc_id,
            "keep_id": select_keep_id(group),
            "group_size": len(group),
            "kept": doc_id == select_keep_id(group),
        }
        for doc_id, group in groups.items()
    ]


def test_handles_edge_case_rows_and_logs_warning(spark, caplog):
    assert_rows_equal(
        find_exact_duplicates(table(spark, ROWS)), expected_groups(min, str)
    )
    assert "repeats another row's: 4" in caplog.text


@pytest.mark.parametrize("content_hash", [md5_bytes, length], ids=["md5", "colliding"])
def test_groups_by_content_bytes_regardless_of_hash_collisions(
    spark, as_if_large, content_hash
):
    result_df = find_exact_duplicates(
        table(spark, TEXTS),
        "largest",
        ignore_ascii_case=True,
        content_hash=content_hash,
    )
    assert_rows_equal(
        result_df, expected_groups(max, lambda text: text.encode().lower())
    )


def test_uses_no_python_udfs_with_salting_and_hash_collisions(
    spark, as_if_large, monkeypatch
):
    docs_df = table(spark, TEXTS)
    checkpointed_dfs = []
    original_checkpoint = type(docs_df).checkpoint

    def spy_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs_df), "checkpoint", spy_checkpoint)
    result_df = find_exact_duplicates(
        docs_df, ignore_ascii_case=True, content_hash=length
    )
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*checkpointed_dfs, result_df]
    )
    assert "salt" in plans and not re.search("Python|Pandas|Arrow", plans)


def test_invalid_utf8_bytes_stay_distinct(spark):
    docs_df = spark.sql(
        "SELECT col1 AS doc_id, string(col2) AS text FROM VALUES (1, x'41ff'), (2, x'61fe'), (3, x'61ff')"
    )
    assert sorted(
        find_exact_duplicates(docs_df, ignore_ascii_case=True)
        .select("doc_id", "keep_id")
        .collect()
    ) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_job_matches_reference_sql(spark, typical):
    assert_rows_equal(
        jobs.exact_duplicate_groups(spark, typical),
        run_sql(typical, jobs_sql.EXACT_DUPLICATE_GROUPS),
    )


def test_empty_input(spark):
    assert not find_exact_duplicates(table(spark, [])).collect()
