"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from floodsift.sources.tables import create_local_dataframe

SYLLABLES = "ka lo mi ne su ta ri po va ze dé ün chi bra sto ña".split()

# Column names the operators use internally, plus one that differs from ``text`` only in case.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "kept",
    "hash",
    "content",
    "group",
    "start",
    "count",
    "class_id",
    "extra_2",
    "TEXT",
)


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    tokens = text.split()
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(tokens)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        tokens[pos : pos + num_deleted] = [f"x{rng.randrange(10**6)}"] * num_inserted
    return " ".join(tokens)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def table(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from a dict or (id, text) pairs, with extra columns to expose name collisions."""
    pairs = rows.items() if isinstance(rows, dict) else rows
    extra_columns = (
        f"if(doc_id % 2 = 0, doc_id, NULL) AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
    )
    return create_local_dataframe(
        spark, pairs, "doc_id BIGINT, text STRING"
    ).selectExpr("*", *extra_columns)


def with_edge_case_rows(texts: dict[int, str]) -> tuple[list[tuple], dict[int, str]]:
    """Return the rows with nulls, blanks and duplicates added, and the expected text per id after deduplication."""
    edge_cases = {-5: None, -4: "", -3: " \n\t ", -2: "?", 2**62: "É😀\x00"}
    first_id = next(iter(texts))
    rows = [
        *texts.items(),
        *edge_cases.items(),
        (first_id, texts[first_id]),
        (first_id, ""),
        (first_id, None),
        (None, texts[first_id]),
    ]
    return rows, texts | {doc_id: text or "" for doc_id, text in edge_cases.items()}


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def edit_distance_last_row(pattern, text, anchored: bool) -> list[int]:
    """Return the last row of the standard dynamic programming matrix for Levenshtein distance."""
    row = list(range(len(text) + 1)) if anchored else [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row
