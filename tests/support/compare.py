"""Helpers for comparing results as multisets of rows."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the session time zone."""
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        cursor = connection.execute(sql)
        return [
            dict(zip([column[0] for column in cursor.description], row))
            for row in cursor.fetchall()
        ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return _normalize_value(actual) == _normalize_value(expected)


def assert_rows_equal(df: DataFrame, expected: list[dict]) -> None:
    """Assert that ``df`` has exactly the expected columns and rows, ignoring row order and float rounding error."""
    actual = collect_rows(df)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    float_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    exact_columns = [name for name in df.columns if name not in float_columns]

    def sort_key(row: dict) -> tuple:
        return [repr(_normalize_value(row[name])) for name in exact_columns], [
            f"{row[name] or 0:.6e}" for name in float_columns
        ]

    for expected_row in expected[:1]:
        assert set(df.columns) == set(
            expected_row
        ), f"columns {df.columns}, expected {list(expected_row)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"(actual, expected) {differences} in {actual_row}"
