"""Data profiling of raw CSV exports before they are used for training."""

from pyspark.sql import DataFrame

from floodsift.functions.numbers import is_integer_text, is_missing_text, parse_number
from floodsift.functions.sql import to_aliased_columns
from floodsift.functions.text import contains_any, readable_size, trim_whitespace
from floodsift.operators.joins import Lookup
from floodsift.operators.raw_csv import (
    RawExports,
    last_matching_column_expr,
    with_cells,
)
from floodsift.operators.slices import over, slice_by_order, with_running_totals
from floodsift.sources.storage import materialize

# Column name keywords used to detect likely label and identifier columns.
LABEL_KEYWORDS = ("label", "attack", "class")
IDENTIFIER_KEYWORDS = (
    "flow id",
    "source ip",
    "destination ip",
    "timestamp",
    "source port",
    "destination port",
    "unnamed: 0",
    "index",
    "simultaneous interactions",
)

PREVIEW_ROWS = 3

_LIKELY_LABEL = {"likely_label_place": last_matching_column_expr(LABEL_KEYWORDS)}
_LABEL_CELL = "get(cells, likely_label_place)"
_RAW_LABEL = f"if({is_missing_text(_LABEL_CELL)}, NULL, {trim_whitespace(_LABEL_CELL)})"
_IS_BENIGN = contains_any("raw_label", ["benign"])

# Integer strings shorter than this cannot overflow a DOUBLE, so they do not need to be parsed.
_MAX_SAFE_FINITE_DIGITS = 300


def profile_raw_columns(exports: RawExports) -> DataFrame:
    """Count missing, finite, infinite and text cells per file and column, and infer each column's type."""
    kind_expr = f"""CASE
        WHEN {is_integer_text("cell")} AND octet_length(cell) < {_MAX_SAFE_FINITE_DIGITS} THEN 'integer'
        WHEN {is_missing_text("cell")} THEN 'missing'
        WHEN abs({parse_number("cell")}) < double('inf') THEN if({is_integer_text("cell")}, 'integer', 'fraction')
        WHEN abs({parse_number("cell")}) = double('inf') THEN if({is_integer_text("cell")}, 'overflow', 'infinite')
        ELSE 'text' END"""
    kind_counts_df = (
        with_cells(exports.body_lines().filter("is_row"))
        .selectExpr("file_path", "posexplode_outer(cells) AS (place, cell)")
        .groupBy("file_path", "place", *to_aliased_columns(kind=kind_expr))
        .count()
    )
    names_df = exports.files.rows.selectExpr(
        "file_path", "posexplode(column_names) AS (place, column_name)"
    )

    def cell_count_expr(*kinds: str) -> str:
        return f"sum(if(kind IN ({', '.join(map(repr, kinds))}), count, 0))"

    return (
        kind_counts_df.unionByName(names_df, allowMissingColumns=True)
        .groupBy("file_path", *to_aliased_columns(position="place + 1"))
        .agg(
            *to_aliased_columns(
                column_name="max(column_name)",
                missing_cells=cell_count_expr("missing"),
                finite_cells=cell_count_expr("integer", "fraction"),
                infinite_cells=cell_count_expr("overflow", "infinite"),
                text_cells=cell_count_expr("text"),
                inferred_type=f"""CASE
                    WHEN {cell_count_expr("text")} > 0 THEN 'text'
                    WHEN {cell_count_expr("integer", "fraction", "overflow", "infinite")} = 0 THEN 'empty'
                    WHEN {cell_count_expr("missing", "fraction", "infinite")} = 0 THEN 'integer'
                    ELSE 'float' END""",
            )
        )
        .selectExpr(
            "*", "text_cells > 0 AND finite_cells + infinite_cells = 0 AS never_numeric"
        )
    )


def compute_label_distribution(exports: RawExports) -> DataFrame:
    """Count rows per raw label, in each file and overall. A noisy label column may have unbounded cardinality."""
    labeled_df = with_cells(
        exports.body_lines(**_LIKELY_LABEL).filter(
            "likely_label_place IS NOT NULL AND is_row"
        )
    )
    counts_df = materialize(
        labeled_df.groupBy("file_path", *to_aliased_columns(raw_label=_RAW_LABEL)).agg(
            *to_aliased_columns(file_rows="count(*)")
        )
    )
    per_file_df = counts_df.filter("raw_label IS NOT NULL")
    totals_df = per_file_df.groupBy("raw_label").agg(
        *to_aliased_columns(total_rows="sum(file_rows)")
    )
    by_frequency_df = slice_by_order(totals_df, "-total_rows", "raw_label")
    ranked_df = with_running_totals(
        by_frequency_df, [], "total_rows DESC, raw_label", overall_rank="1"
    )
    return (
        Lookup(ranked_df)
        .join(per_file_df, ["raw_label"], spread_by="file_path")
        .selectExpr(
            "file_path",
            "raw_label",
            "file_rows",
            "total_rows",
            "int(overall_rank) AS overall_rank",
            f"{_IS_BENIGN} AS is_benign",
        )
    )


class ExportProfile:
    """Per-file and overall profiles. Each line is split once, and only a compact per-line summary is materialized."""

    def __init__(self, exports: RawExports):
        self.exports = exports
        self.facts = materialize(
            with_cells(exports.body_lines(**_LIKELY_LABEL)).selectExpr(
                "file_path",
                "line_no",
                "is_row",
                f"if(is_row, size(filter(cells, cell -> {is_missing_text('cell')})), 0) AS missing",
                "if(is_row, unhex(sha2(to_json(cells), 256)), NULL) AS digest",
                f"if(is_row, {_RAW_LABEL}, NULL) AS raw_label",
            )
        )
        self.headers = exports.files.rows.selectExpr(
            "file_path",
            "size_bytes",
            "column_names",
            f"filter(column_names, name -> {contains_any('name', LABEL_KEYWORDS)}) AS label_candidates",
            f"filter(column_names, name -> {contains_any('name', IDENTIFIER_KEYWORDS)}) AS identifier_candidates",
        )

    def files(self) -> DataFrame:
        """Return each file's size, header, row counts, missing cells, duplicates, and label and identifier candidates."""
        agg_exprs = {
            "row_count": "count_if(is_row)",
            "skipped_lines": "count_if(NOT is_row)",
            "missing_cells": "sum(missing)",
            "duplicate_rows": "count_if(is_row) - count(DISTINCT digest)",
        }
        counts_df = self.facts.groupBy("file_path").agg(
            *to_aliased_columns(**agg_exprs)
        )
        return self.headers.join(counts_df, "file_path", "left").selectExpr(
            "file_path",
            "size_bytes",
            "column_names",
            *(f"coalesce({name}, 0) AS {name}" for name in agg_exprs),
            "label_candidates",
            "identifier_candidates",
        )

    def previews(self) -> DataFrame:
        """Return the first ``PREVIEW_ROWS`` data rows of each file as ``first_rows``."""
        first_lines_df = (
            self.facts.filter("is_row")
            .selectExpr(
                "file_path",
                "line_no",
                f"row_number() {over(['file_path'], 'line_no')} AS row_no",
            )
            .filter(f"row_no <= {PREVIEW_ROWS}")
        )
        preview_df = with_cells(
            self.exports.body_lines().join(
                Lookup(first_lines_df).hinted(), ["file_path", "line_no"]
            )
        )
        return preview_df.groupBy("file_path").agg(
            *to_aliased_columns(
                first_rows="sort_array(collect_list(struct(row_no, cells))).cells"
            )
        )

    def columns(self) -> DataFrame:
        """Return each file's ``columns``, with their inferred types and missing cell counts."""
        columns_expr = "sort_array(collect_list(struct(position, column_name, inferred_type, missing_cells)))"
        return (
            profile_raw_columns(self.exports)
            .groupBy("file_path")
            .agg(*to_aliased_columns(columns=columns_expr))
        )

    def summary(self) -> DataFrame:
        """Return ``(finding, name, count)`` across all files: files per candidate column and rows per label."""
        candidate_dfs = (
            self.headers.selectExpr(
                f"'{kind}_candidate' AS finding", f"explode({kind}_candidates) AS name"
            )
            for kind in ("label", "identifier")
        )
        findings_df = self.facts.filter("raw_label IS NOT NULL").selectExpr(
            f"if({_IS_BENIGN}, 'benign_label', 'attack_type') AS finding",
            "raw_label AS name",
        )
        for candidate_df in candidate_dfs:
            findings_df = findings_df.unionByName(candidate_df)
        return findings_df.groupBy("finding", "name").count()


def build_file_reports(
    files_df: DataFrame, details_df: DataFrame, listing_df: DataFrame | None = None
) -> DataFrame:
    """Build human-readable file reports. A listed file that produced no lines is reported with an ``error``."""
    reports_df = files_df.join(details_df, "file_path", "left")
    if listing_df is not None:
        unreadable_df = listing_df.join(files_df, "file_path", "left_anti").selectExpr(
            "file_path",
            "listed_bytes AS size_bytes",
            "'The file could not be read.' AS error",
        )
        reports_df = reports_df.unionByName(unreadable_df, allowMissingColumns=True)
    return reports_df.selectExpr("*", f"{readable_size('size_bytes')} AS readable_size")
