"""Tests for reading, profiling and cleaning CSV exports, using Python's ``csv`` module as the reference."""

import csv
import json
import math
import statistics
from collections import Counter, defaultdict
from dataclasses import dataclass
from pathlib import Path

import pytest

from floodsift.errors import UnusableInput
from floodsift.operators.raw_dataset import IDENTIFIER_COLUMNS, CleanDataset
from floodsift.operators.raw_profile import IDENTIFIER_KEYWORDS, LABEL_KEYWORDS
from floodsift.plans import dataset, raw_exports
from floodsift.session import session_settings
from floodsift.sources.csv_tree import read_csv_lines
from floodsift.sources.storage import read_json_document
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain_flows import is_finite, select_fields
from tests.support.plain_requests import is_integer_text, parse_number
from tests.support.tables import read_rows, write_tables


@dataclass
class CsvExport:
    path: str
    size_bytes: int
    names: list[str]
    rows: dict[int, list[str]]
    skipped: int

    def names_with(self, *keywords: str) -> list[str]:
        return [
            name
            for name in self.names
            if any(keyword in name.lower() for keyword in keywords)
        ]

    def column(self, name: str) -> list[str]:
        return [cells[self.names.index(name)] for cells in self.rows.values()]


def lines_by_file(data_dir: str) -> dict[str, dict[int, bytes]]:
    files = defaultdict(dict)
    for row in sorted(
        read_rows(data_dir, "flow_csv_lines"), key=lambda row: row["line_no"]
    ):
        files[row["file_path"]][row["line_no"]] = row["line_bytes"]
    return files


def load_exports(data_dir: str) -> list[CsvExport]:
    exports = []
    for path, lines in lines_by_file(data_dir).items():
        try:
            decoded_lines = {
                line_no: line.decode() for line_no, line in lines.items() if line
            }
        except UnicodeDecodeError:
            decoded_lines = {
                line_no: line.decode("latin-1")
                for line_no, line in lines.items()
                if line
            }
        parsed = {
            line_no: next(csv.reader([text])) for line_no, text in decoded_lines.items()
        }
        header = [name.strip() for name in parsed.pop(min(parsed))] if parsed else []
        names = [
            f"{name}.{prior_count}" if (prior_count := header[:i].count(name)) else name
            for i, name in enumerate(header)
        ]
        rows = {
            n: cells + [""] * (len(names) - len(cells))
            for n, cells in parsed.items()
            if len(cells) <= len(names)
        }
        exports.append(
            CsvExport(
                path,
                sum(len(line) + 1 for line in lines.values()),
                names,
                rows,
                len(parsed) - len(rows),
            )
        )
    return exports


def is_missing(cell: str) -> bool:
    return cell.strip().lower() in ("", "nan")


def labeled_rows(exports: list[CsvExport]) -> list[dict]:
    rows = []
    for export in exports:
        for label_column in export.names_with("label")[-1:]:
            for (line_no, cells), label in zip(
                export.rows.items(), map(str.strip, export.column(label_column))
            ):
                numbers = {
                    name: parse_number(cell)
                    for name, cell in zip(export.names, cells)
                    if name != label_column
                }
                rows.append(
                    {
                        "file_path": export.path,
                        "line_no": line_no,
                        "cells": cells,
                        "numbers": numbers,
                    }
                    | {
                        "raw_label": label or None,
                        "label": int(label.upper() != "BENIGN"),
                    }
                )
    return rows


def feature_medians(
    exports: list[CsvExport], rows: list[dict]
) -> dict[str, float | None]:
    names = {
        name
        for export in exports
        for label_column in export.names_with("label")[-1:]
        for name in export.names
        if name != label_column
    }
    finite_values = {
        name: list(filter(is_finite, (row["numbers"].get(name) for row in rows)))
        for name in names
    }
    return {
        name: statistics.median(values) if values else None
        for name, values in finite_values.items()
        if name not in IDENTIFIER_COLUMNS
    }


def long_form(exports: list[CsvExport]) -> list[dict]:
    rows = labeled_rows(exports)
    fill_values = {
        name: median
        for name, median in feature_medians(exports, rows).items()
        if median is not None
    }
    return [
        select_fields(row, "file_path", "line_no", "label")
        | {
            "feature": name,
            "imputed": (is_imputed := not is_finite(row["numbers"].get(name))),
        }
        | {"feature_value": median if is_imputed else row["numbers"][name]}
        for row in rows
        for name, median in fill_values.items()
    ]


def read_json_rows(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in directory.glob("part-*")
        for line in path.read_bytes().splitlines()
    ]


@pytest.fixture(scope="module")
def exports(data_dir) -> list[CsvExport]:
    return load_exports(data_dir)


def test_read_raw_csv(spark, data_dir, exports, caplog):
    expected = [
        select_fields(row, "file_path", "line_no", "cells", "raw_label", "label")
        for row in labeled_rows(exports)
    ]
    assert_rows_equal(raw_exports.read_raw_csv(spark, data_dir), expected)
    assert all(
        export.path in caplog.text
        for export in exports
        if not export.names_with("label")
    )


@pytest.mark.parametrize("limit", [7, 2000])
def test_raw_file_heads(spark, data_dir, exports, limit):
    expected = [
        {"file_path": export.path, "row_no": row_no, "line_no": line_no, "cells": cells}
        for export in exports
        for row_no, (line_no, cells) in zip(range(1, limit + 1), export.rows.items())
    ]
    assert_rows_equal(raw_exports.raw_file_heads(spark, data_dir, limit), expected)


def test_raw_column_profile(spark, data_dir, exports):
    expected = []
    for export in exports:
        for position, name in enumerate(export.names, 1):
            cells = export.column(name)
            numbers = [parse_number(cell) for cell in cells if not is_missing(cell)]
            finite_count = sum(map(is_finite, numbers))
            infinite_count = sum(x in (math.inf, -math.inf) for x in numbers)
            text_count = len(numbers) - finite_count - infinite_count
            inferred_type = (
                "empty"
                if not numbers
                else (
                    "text"
                    if text_count
                    else "integer" if all(map(is_integer_text, cells)) else "float"
                )
            )
            expected.append(
                {
                    "file_path": export.path,
                    "position": position,
                    "column_name": name,
                    "inferred_type": inferred_type,
                }
                | {
                    "missing_cells": len(cells) - len(numbers),
                    "finite_cells": finite_count,
                    "infinite_cells": infinite_count,
                }
                | {
                    "text_cells": text_count,
                    "never_numeric": text_count > 0 and text_count == len(numbers),
                }
            )
    assert_rows_equal(raw_exports.raw_column_profile(spark, data_dir), expected)


def label_counts(exports: list[CsvExport]) -> Counter:
    columns = (
        (export.path, export.column(name))
        for export in exports
        for name in export.names_with(*LABEL_KEYWORDS)[-1:]
    )
    return Counter(
        (path, cell.strip())
        for path, cells in columns
        for cell in cells
        if not is_missing(cell)
    )


@pytest.mark.usefixtures("as_if_large")
def test_raw_label_distribution(spark, data_dir, exports):
    counts = label_counts(exports)
    totals = Counter(label for _, label in counts.elements())
    ranked = sorted(totals, key=lambda label: (-totals[label], label))
    expected = [
        {
            "file_path": path,
            "raw_label": label,
            "file_rows": count,
            "total_rows": totals[label],
        }
        | {
            "overall_rank": ranked.index(label) + 1,
            "is_benign": "benign" in label.lower(),
        }
        for (path, label), count in counts.items()
    ]
    assert_rows_equal(raw_exports.raw_label_distribution(spark, data_dir), expected)


def test_profile_raw_files(spark, data_dir, exports, tmp_path):
    expected = [
        {
            "file_path": export.path,
            "size_bytes": export.size_bytes,
            "column_names": export.names,
        }
        | {"row_count": len(export.rows), "skipped_lines": export.skipped}
        | {
            "missing_cells": sum(
                is_missing(cell) for cells in export.rows.values() for cell in cells
            )
        }
        | {
            "duplicate_rows": len(export.rows)
            - len(set(map(tuple, export.rows.values())))
        }
        | {
            "label_candidates": export.names_with(*LABEL_KEYWORDS),
            "identifier_candidates": export.names_with(*IDENTIFIER_KEYWORDS),
        }
        for export in exports
    ]
    assert_rows_equal(
        raw_exports.profile_raw_files(spark, data_dir, str(tmp_path)), expected
    )

    reports = {
        report["file_path"]: report for report in read_json_rows(tmp_path / "files")
    }
    for export in exports:
        size_by_unit = {
            unit: export.size_bytes / 1024**power
            for power, unit in enumerate(["B", "KB", "MB", "GB"])
        }
        expected_size = next(
            f"{size:.2f} {unit}" for unit, size in size_by_unit.items() if size < 1024
        )
        assert reports[export.path]["readable_size"] == expected_size
        assert (
            reports[export.path].get("first_rows", []) == list(export.rows.values())[:3]
        )
    attack_types = {
        row["name"]: row["count"]
        for row in read_json_rows(tmp_path / "summary")
        if row["finding"] == "attack_type"
    }
    assert attack_types == Counter(
        label
        for _, label in label_counts(exports).elements()
        if "benign" not in label.lower()
    )


def test_preprocessing_output_and_report(spark, data_dir, exports, tmp_path):
    cells = long_form(exports)
    rows = labeled_rows(exports)
    assert_rows_equal(
        raw_exports.preprocess_raw_dataset(spark, data_dir, str(tmp_path)), cells
    )

    medians = feature_medians(exports, rows)
    class_counts = Counter(row["label"] for row in rows)
    report = {
        "files_found": len(exports),
        "files_without_label": sum(
            not export.names_with("label") for export in exports
        ),
        "rows_read": sum(len(export.rows) for export in exports),
        "lines_skipped": sum(export.skipped for export in exports),
        "rows_retained": len(rows),
        "benign_rows": class_counts[0],
        "ddos_rows": class_counts[1],
        "feature_count": sum(median is not None for median in medians.values()),
        "empty_features": sorted(
            name for name, median in medians.items() if median is None
        ),
        "infinities_handled": sum(
            row["numbers"].get(name) in (math.inf, -math.inf)
            for row in rows
            for name in medians
        ),
        "gaps_filled": sum(cell["imputed"] for cell in cells),
        "raw_labels": sorted({row["raw_label"] for row in rows} - {None}),
    }
    assert (
        collect_rows(raw_exports.preprocess_report(spark, data_dir))
        == read_json_rows(tmp_path / "report")
        == [report]
    )
    assert all(
        row["passed"]
        for row in collect_rows(dataset.dataset_guards(spark, str(tmp_path)))
    )


@pytest.mark.usefixtures("as_if_large")
def test_preprocessing_without_broadcasts(spark, awkward):
    assert_rows_equal(
        raw_exports.preprocess_raw_dataset(spark, awkward),
        long_form(load_exports(awkward)),
    )


def test_sample_is_capped_shuffled_and_imputed_with_sample_medians(
    spark, data_dir, exports, tmp_path
):
    per_file, per_class = 40, 25
    head_keys = {
        (export.path, line_no)
        for export in exports
        for line_no in list(export.rows)[:per_file]
    }
    eligible = {
        key: row
        for row in labeled_rows(exports)
        if (key := (row["file_path"], row["line_no"])) in head_keys
    }
    sample = collect_rows(
        raw_exports.sample_raw_dataset(
            spark, data_dir, str(tmp_path), per_file, per_class
        )
    )
    source_rows = [eligible[row["file_path"], row["line_no"]] for row in sample]
    class_counts = Counter(row["label"] for row in eligible.values())
    classes = [
        {
            "label": label,
            "rows_seen": class_counts[label],
            "rows_kept": min(class_counts[label], per_class),
        }
        for label in (0, 1)
    ]
    assert [row["label"] for row in sample] == [row["label"] for row in source_rows]
    assert Counter(row["label"] for row in sample) == {
        row["label"]: row["rows_kept"] for row in classes
    }
    assert sorted(row["shuffle_position"] for row in sample) == list(
        range(1, len({id(row) for row in source_rows}) + 1)
    )
    assert read_json_document(spark, f"{tmp_path}/report.json") == {"classes": classes}

    feature = "Size" if "Size" in feature_medians(exports, source_rows) else "Inbound"
    median = feature_medians(exports, source_rows)[feature]
    expected = [
        {
            "shuffle_position": sample_row["shuffle_position"],
            feature.lower(): value if is_finite(value) else median,
        }
        for sample_row, value in zip(
            sample, (row["numbers"].get(feature) for row in source_rows)
        )
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/labeled_flows.parquet").select(*expected[0]),
        expected,
    )


def test_sample_is_uniform_and_ignores_row_order(spark, tmp_path):
    lines = [
        {
            "file_path": path,
            "line_no": line_no,
            "line_bytes": b"x,Label" if line_no == 0 else b"1,BENIGN",
        }
        for path, row_count in {"large.csv": 3000, "small.csv": 1000}.items()
        for line_no in range(row_count + 1)
    ]
    input_dirs = [
        write_tables(tmp_path / str(step), flow_csv_lines=lines[::step])
        for step in (1, -1)
    ]
    sample = collect_rows(
        raw_exports.sample_raw_dataset(spark, input_dirs[0], per_class=1000)
    )
    small_file_positions = [
        row["shuffle_position"] for row in sample if row["file_path"] == "small.csv"
    ]
    assert abs(len(small_file_positions) - 250) < 50
    assert (
        abs(
            sum(position <= 500 for position in small_file_positions)
            - len(small_file_positions) / 2
        )
        < 30
    )
    assert_rows_equal(
        raw_exports.sample_raw_dataset(spark, input_dirs[1], per_class=1000), sample
    )


@pytest.fixture
def csv_tree(awkward, tmp_path) -> Path:
    for path, lines in lines_by_file(awkward).items():
        target = tmp_path / "raw exports" / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(
            b"".join(
                line + (b"\r\n" if "/" in path else b"\n") for line in lines.values()
            )
        )
    (tmp_path / "raw exports" / "notes.txt").write_text("no export")
    return tmp_path / "raw exports"


def test_line_numbers_are_stable_when_split_size_changes(spark, awkward, csv_tree):
    expected = [
        {"file_path": path, "line_no": line_no, "line_bytes": line}
        for path, lines in lines_by_file(awkward).items()
        for line_no, line in enumerate(lines.values(), 1)
    ]
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_csv_lines(spark, str(csv_tree))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "170",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_rows_equal(lines_df, expected)


def test_reads_hidden_and_empty_files(spark, tmp_path):
    paths = ["a.csv", "_b.csv", ".c.CSV", "_day2/d.csv", "day=3/e [1] {x},*%20+.csv"]
    for path in [*paths, "empty.csv"]:
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_text(
            "x,Label\n,BENIGN\n1.5,BENIGN\n" * (path in paths)
        )
    profiles = collect_rows(
        raw_exports.profile_raw_files(
            spark, str(tmp_path / "in"), str(tmp_path / "profile")
        )
    )
    assert {row["file_path"]: row["row_count"] for row in profiles} == dict.fromkeys(
        paths, 2
    ) | {"empty.csv": 0}
    reports = {
        row["file_path"]: row for row in read_json_rows(tmp_path / "profile" / "files")
    }
    expected_column = {
        "position": 1,
        "column_name": "x",
        "inferred_type": "float",
        "missing_cells": 1,
    }
    assert reports["_b.csv"]["columns"][0] == expected_column


def test_row_ids_and_attack_types_are_independent_of_partitioning(
    spark, awkward, tmp_path
):
    spark.read.parquet(f"{awkward}/flow_csv_lines.parquet").repartition(
        5
    ).write.parquet(f"{tmp_path}/flow_csv_lines.parquet")
    tables = (
        CleanDataset(raw_exports.open_exports(spark, path)).table()
        for path in (awkward, str(tmp_path))
    )
    original, repartitioned = (
        sorted(df.select("file_path", "line_no", "attack_type", "row_id").collect())
        for df in tables
    )
    assert original == repartitioned and [row.row_id for row in original] == sorted(
        {row.row_id for row in original}
    )
    labels = {
        (row["raw_label"] or "nan").upper()
        for row in labeled_rows(load_exports(awkward))
    }
    assert {row.attack_type or "NAN" for row in original} == labels


def test_profile_reports_unreadable_file(spark, awkward, csv_tree, tmp_path):
    # A mismatched checksum file makes Hadoop fail to read the corresponding CSV.
    (csv_tree / ".typed.csv.crc").write_bytes(b"crc\0" + (512).to_bytes(4) + b"\0" * 4)
    profiles = collect_rows(
        raw_exports.profile_raw_files(spark, str(csv_tree), str(tmp_path / "profile"))
    )
    assert {row["file_path"] for row in profiles} == lines_by_file(awkward).keys() - {
        "typed.csv"
    }
    assert [
        row["file_path"]
        for row in read_json_rows(tmp_path / "profile" / "files")
        if "error" in row
    ] == ["typed.csv"]


@pytest.mark.parametrize(
    ("content", "message"),
    [(None, "no CSV file"), ("a,Label\n", "no labeled data row")],
)
def test_preprocessing_rejects_empty_input(spark, tmp_path, content, message):
    if content:
        (tmp_path / "only.csv").write_text(content)
    with pytest.raises(UnusableInput, match=message):
        raw_exports.preprocess_raw_dataset(spark, str(tmp_path))
