"""Exact deduplication using only built-in expressions: group by a 128-bit hash, then compare the bytes.

Only hashes are shuffled for the full corpus. Texts with duplicate hashes are compared by grouping on
their raw bytes, so partial aggregation limits each task to shuffling one copy of each distinct text.
"""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    encode,
    expr,
    is_valid_utf8,
    length,
    lit,
    lower,
    md5,
    octet_length,
    translate,
    unhex,
    when,
)

from floodsift.llm.documents import (
    select_content_bytes,
    deduplicate_by_id,
    require,
    checkpoint_and_release,
    exclude_ids,
)
from floodsift.operators.joins import Lookup

Digest = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(content: Column) -> Column:
    """Return the binary MD5 digest (the default hash). Forgeable collisions are one reason to also compare bytes."""
    return unhex(md5(content))


def _lower_ascii(content: Column) -> Column:
    """Lowercase only the bytes A-Z. Uses Latin-1 to map each byte to a character, with a fast path for ASCII."""
    text = content.cast("string")
    is_ascii = (length(text) == octet_length(text)) & is_valid_utf8(text)
    translated = translate(
        decode(content, "ISO-8859-1"), string.ascii_uppercase, string.ascii_lowercase
    )
    return when(is_ascii, lower(text).cast("binary")).otherwise(
        encode(translated, "ISO-8859-1")
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    ignore_ascii_case: bool = False,
    digests: Mapping[str, Digest] | None = None,
    content_hash: Digest = md5_bytes,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` per document, followed by any ``digests`` of the compared bytes.

    Each duplicate group keeps the document with the ``smallest`` or ``largest`` ID, so there are no ties. Null
    and empty texts compare equal. ``deduplicate_by_id`` is applied first, so duplicate rows count once.
    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    require(
        keep in _KEEP_AGGREGATES, f"keep must be one of {', '.join(_KEEP_AGGREGATES)}."
    )
    digests = dict(digests or {})
    contents = select_content_bytes(deduplicate_by_id(docs))
    if ignore_ascii_case:
        contents = contents.withColumn("content", _lower_ascii(col("content")))
    digest_cols = [
        digest(col("content")).alias(f"digest_{name}")
        for name, digest in digests.items()
    ]
    hashed = checkpoint_and_release(
        contents.select(
            "doc_id", content_hash(col("content")).alias("hash"), *digest_cols
        )
    )

    def join_contents(hashes: Lookup) -> DataFrame:
        matching_docs = Lookup(
            hashes.join(hashed.select("doc_id", "hash"), ["hash"], "doc_id")
        )
        return contents.join(matching_docs.hinted(), "doc_id")

    def find_duplicate_hashes(df: DataFrame) -> Lookup:
        return Lookup(df.groupBy("hash").count().filter("count > 1").select("hash"))

    aggregates = _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"), count("*").alias(
        "group_size"
    )
    groups = checkpoint_and_release(
        join_contents(find_duplicate_hashes(hashed))
        .groupBy("hash", "content")
        .agg(*aggregates)
    )
    collisions = find_duplicate_hashes(groups)
    groups_by_hash = Lookup(
        groups.drop("content").join(collisions.hinted(), "hash", "left_anti")
    )
    labeled = groups_by_hash.join(hashed, ["hash"], "doc_id", "left")
    if collisions.count:
        groups_by_content = Lookup(groups.join(collisions.hinted(), "hash"))
        resolved_collisions = groups_by_content.join(
            join_contents(collisions), ["hash", "content"], "doc_id"
        )
        labeled = labeled.join(resolved_collisions, "doc_id", "left_anti").unionByName(
            hashed.join(
                resolved_collisions.select("doc_id", "keep_id", "group_size"), "doc_id"
            )
        )
    return labeled.select(
        "doc_id",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        expr("coalesce(keep_id = doc_id, true) AS kept"),
        *(col(f"digest_{name}").alias(name) for name in digests),
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, find_exact_duplicates(docs, **options).filter("NOT kept"))
