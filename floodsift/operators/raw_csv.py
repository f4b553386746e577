"""Line-level parsing of CSV exports whose headers and encodings differ between files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from floodsift.functions.sql import to_aliased_columns
from floodsift.functions.text import contains_any, split_csv_line, trim_whitespace
from floodsift.operators.joins import Lookup, repartition_small_input
from floodsift.operators.slices import first_rows, slice_by_order, with_running_totals

log = logging.getLogger(__name__)

BENIGN_LABEL = "BENIGN"

_LINES_PER_SLICE = 65_536
_MAX_FILES_IN_WARNING = 20


def _decode_line_expr(line_bytes: str) -> str:
    return f"if(is_utf8, string({line_bytes}), decode({line_bytes}, 'ISO-8859-1'))"


def last_matching_column_expr(keywords: Sequence[str]) -> str:
    """Return SQL for the zero-based index of a file's last column whose name contains a keyword, or null."""
    return f"array_max(transform(column_names, (name, place) -> if({contains_any('name', keywords)}, place, NULL)))"


def _describe_files(lines: DataFrame) -> DataFrame:
    non_empty_line_no = "if(length(line_bytes) > 0, line_no, NULL)"
    prior_occurrences = "size(filter(slice(names, 1, place), other -> other = name))"
    unique_name = f"concat_ws('.', name, string(nullif({prior_occurrences}, 0)))"
    return (
        lines.groupBy("file_path")
        .agg(
            *to_aliased_columns(
                size_bytes="coalesce(sum(length(line_bytes) + 1), 0)",
                is_utf8="bool_and(is_valid_utf8(string(line_bytes)))",
                header_line_no=f"min({non_empty_line_no})",
                last_line_no="max(line_no)",
                header=f"min_by(line_bytes, {non_empty_line_no})",
            )
        )
        .selectExpr(
            "* EXCEPT (header)",
            f"coalesce(transform({split_csv_line(_decode_line_expr('header'))}, name -> {trim_whitespace('name')}), array()) AS names",
        )
        .selectExpr(
            "* EXCEPT (names)",
            f"transform(names, (name, place) -> {unique_name}) AS column_names",
            "size(names) AS width",
        )
        .selectExpr("*", f"{last_matching_column_expr(['label'])} AS label_place")
    )


class RawExports:
    """A table of ``(file_path, line_no, line_bytes)`` with per-file metadata.

    A file is decoded as UTF-8 if all of it is valid UTF-8, otherwise as Latin-1. Its first non-empty line
    is the header. Column names are trimmed, and duplicates are suffixed with ``.1``, ``.2`` and so on.
    """

    def __init__(self, lines: DataFrame):
        self.lines = repartition_small_input(lines)
        self.files = Lookup(_describe_files(lines))

    def body_lines(self, **file_exprs: str) -> DataFrame:
        """Return each non-empty decoded ``line`` after the header, with file metadata and any ``file_exprs`` columns.

        ``is_row`` is false for a line with more cells than the header. A comma count serves as a fast
        path, so most lines do not need to be split.
        """
        files = (
            Lookup(
                self.files.rows.select("*", *to_aliased_columns(**file_exprs)),
                stored=True,
            )
            if file_exprs
            else self.files
        )
        comma_count_check = (
            "octet_length(line) - octet_length(replace(line, ',')) < width"
        )
        return (
            files.join(self.lines, ["file_path"], spread_by="line_no")
            .filter("line_no > header_line_no AND length(line_bytes) > 0")
            .selectExpr(
                "file_path",
                "line_no",
                "width",
                "label_place",
                *file_exprs,
                f"{_decode_line_expr('line_bytes')} AS line",
            )
            .selectExpr(
                "*",
                f"{comma_count_check} OR size({split_csv_line('line')}) <= width AS is_row",
            )
        )

    def labeled_lines(self, **file_exprs: str) -> DataFrame:
        """Return the unsplit data rows of the files that have a label column."""
        return self.body_lines(**file_exprs).filter(
            "label_place IS NOT NULL AND is_row"
        )

    def with_row_ids(self, df: DataFrame) -> DataFrame:
        """Add a ``row_id`` that numbers the lines after each header across all files, regardless of partitioning."""
        files_df = self.files.rows.selectExpr(
            "file_path", "last_line_no", "last_line_no - header_line_no AS lines"
        )
        cumulative_df = with_running_totals(
            slice_by_order(files_df, "file_path"), [], "file_path", last_row_id="lines"
        )
        offsets = Lookup(
            cumulative_df.selectExpr("file_path", "last_row_id - last_line_no AS shift")
        )
        return offsets.join(df, ["file_path"], "line_no").selectExpr(
            "line_no + shift AS row_id", *df.columns
        )

    def warn_about_unlabeled_files(self) -> int:
        """Log a warning about files that lack a label column, and return their count."""
        unlabeled_df = self.files.rows.filter("label_place IS NULL").select("file_path")
        paths = [
            row.file_path
            for row in unlabeled_df.orderBy("file_path").take(_MAX_FILES_IN_WARNING)
        ]
        count = (
            len(paths) if len(paths) < _MAX_FILES_IN_WARNING else unlabeled_df.count()
        )
        if paths:
            log.warning(
                "Skipping %d files without a label column, among them: %s",
                count,
                ", ".join(paths),
            )
        return count


def with_cells(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with a ``cells`` array, padded with empty strings to the header's width."""
    return lines.selectExpr(
        "* EXCEPT (line)", f"{split_csv_line('line')} AS given"
    ).selectExpr(
        "* EXCEPT (given)",
        "if(size(given) < width, concat(given, array_repeat('', width - size(given))), given) AS cells",
    )


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``raw_label`` and the binary ``label``. Any non-benign label, including a blank one, counts as an attack."""
    return df.selectExpr(
        "*", f"nullif({trim_whitespace('get(cells, label_place)')}, '') AS raw_label"
    ).selectExpr("*", f"if(upper(raw_label) = '{BENIGN_LABEL}', 0, 1) AS label")


def take_first_rows_per_file(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each file, numbered in ``row_no``."""
    return first_rows(
        df, ["file_path"], "line_no", f"line_no div {_LINES_PER_SLICE}", limit
    )
