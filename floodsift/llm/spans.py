"""Cutting ranges out of texts, in built-in expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from floodsift.functions.sql import to_aliased_columns


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    in_order = "PARTITION BY doc_id ORDER BY start, end"
    reached = (
        f"max(end) OVER ({in_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        ranges.selectExpr(
            "doc_id", "start", "end", f"coalesce(start > {reached}, true) AS opens"
        )
        .withColumn("span", expr(f"count_if(opens) OVER ({in_order})"))
        .groupBy("doc_id", "span")
        .agg(*to_aliased_columns(start="bigint(min(start))", end="bigint(max(end))"))
        .groupBy("doc_id")
        .agg(*to_aliased_columns(spans="sort_array(collect_list(struct(start, end)))"))
    )


def remove_ranges(rows: DataFrame, column: str, ranges: DataFrame) -> DataFrame:
    """Add ``spans``, each document's ``(start, end)`` ranges merged, and ``kept``, the column without them.

    Ranges count from 0, in the characters of a string column or the bytes of a binary one.
    """
    gaps = f"""zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length({column}))),
        (since, until) -> string(substring({column}, since + 1, until - since)))"""
    return (
        rows.join(_merge_ranges(ranges), "doc_id", "left")
        .withColumn("spans", expr("coalesce(spans, array())"))
        .withColumn(
            "kept", expr(f"array_join({gaps}, '')").cast(rows.schema[column].dataType)
        )
    )
