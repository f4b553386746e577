"""Helpers for reading and writing Parquet tables without Spark."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floodsift.schemas import TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 2, 23, 30, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START_TIME`` (a Sunday at 23:30 UTC)."""
    return START_TIME + timedelta(seconds=seconds)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each list of rows to ``<name>.parquet`` in ``data_dir``. Missing fields are written as null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        if name == "labeled_flows":
            column_types = {
                "row_id": pa.int64(),
                "label": pa.int32(),
                "attack_type": pa.string(),
            }
            schema = pa.schema(
                [(column, column_types.get(column, pa.float64())) for column in rows[0]]
            )
        else:
            schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_packet(
    seq: int,
    seconds: float,
    sender: tuple,
    receiver: tuple,
    flags: str = "",
    **overrides,
) -> dict:
    """Build a TCP packet row between two ``(address, port)`` endpoints; ``flags`` is space-separated, e.g. ``"syn ack"``."""
    return {
        "seq": seq,
        "ts": timestamp_at(seconds),
        "src_ip": sender[0],
        "src_port": sender[1],
        "dst_ip": receiver[0],
        "dst_port": receiver[1],
        "protocol": "TCP",
        "tcp_flags": dict.fromkeys(flags.split(), True) or None,
    } | overrides
