import random

import pyarrow.parquet as pq

from floodsift import cli
from floodsift.llm import jobs
from floodsift.llm.__main__ import JOBS
from floodsift.llm.license_templates import TEMPLATE_SCHEMA, common_templates
from floodsift.llm.licenses import scan_licenses
from floodsift.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    collect_by_doc_id,
    apply_random_edits,
    random_text,
    table,
    with_edge_case_rows,
    tokenize_words,
)


def test_identifies_each_builtin_template_uniquely(spark):
    rng = random.Random(20)
    templates = common_templates(spark).collect()
    texts = dict(
        enumerate(
            f"{random_text(rng, 30)}\n{template.text}\n{random_text(rng, 30)}"
            for template in templates
        )
    )
    matches_by_id = collect_by_doc_id(scan_licenses(table(spark, texts)))
    for doc_id, template in enumerate(templates):
        row = matches_by_id[doc_id]
        assert (row["license"], row["kind"], row["coverage"]) == (
            template.license,
            template.kind,
            1,
        )
        assert tokenize_words(
            texts[doc_id][row["start"] : row["end"]]
        ) == tokenize_words(template.text)


def test_coverage_of_edited_partial_and_repeated_licenses_with_edge_case_rows(spark):
    rng = random.Random(21)
    license_text = random_text(rng, 200)
    tokens = license_text.split()
    corpus = [
        license_text,
        apply_random_edits(rng, license_text, 15),
        " ".join(tokens[:170]),
        " ".join(tokens[:100]),
        " ".join([*tokens[:100], random_text(rng, 20), *tokens[100:]]),
        " ".join(rng.sample(tokens, 200)),
        f"{license_text} {random_text(rng, 300_000)} {license_text}",
    ]
    template_rows = [
        ("b", "text", 0.8, license_text),
        *[("a", "text", 0.8, license_text)] * 2,
    ]
    template_rows += [("c", "text", 0.8, None), ("d", "tag", 1, "ka")]
    rows, _ = with_edge_case_rows(dict(enumerate(corpus)))
    matches = scan_licenses(
        table(spark, rows),
        create_local_dataframe(spark, template_rows, TEMPLATE_SCHEMA),
    ).collect()
    coverages = {
        doc_id: [row.coverage for row in matches if row.doc_id == doc_id]
        for doc_id, *_ in matches
    }
    assert {row.license for row in matches} == {"a"}
    assert 0.9 < coverages.pop(1)[0] < 1
    assert coverages == {None: [1], 0: [1, 1], 2: [0.85], 4: [1], 6: [1, 1]}


def test_job_matches_substring_search(spark, typical):
    phrases = {
        "MIT": "under the MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    docs = pq.read_table(f"{typical}/documents.parquet").to_pylist()
    expected = {
        (doc["doc_id"], name)
        for doc in docs
        for name, phrase in phrases.items()
        if phrase in doc["text"]
    }
    assert {
        (row.doc_id, row.license)
        for row in jobs.license_matches(spark, typical).collect()
    } == expected


def test_cli_runs_job_and_saves_output(spark, typical, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    assert (
        cli.main(
            ["run", "license_matches", typical, "--save", f"{tmp_path}/found"], JOBS, {}
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/found").count() > 0 and len(JOBS) == 10


def test_empty_input(spark):
    assert not scan_licenses(table(spark, [])).collect()
    empty_templates_df = create_local_dataframe(spark, [], TEMPLATE_SCHEMA)
    assert not scan_licenses(
        table(spark, {1: "All rights reserved"}), empty_templates_df
    ).collect()
