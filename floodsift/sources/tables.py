"""Readers that load the input tables with their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floodsift.errors import UnusableInput
from floodsift.schemas import TABLE_SCHEMAS
from floodsift.sources.storage import exists

FILE_FORMATS = ("parquet", "json")


def table_path(data_dir: str, table: str) -> str:
    """Return a table's Parquet path under ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _configure_reader(reader, table: str, file_format: str):
    if file_format not in FILE_FORMATS:
        raise UnusableInput(
            f"Unknown file format {file_format!r}; choose from {', '.join(FILE_FORMATS)}."
        )
    return (
        reader.format(file_format)
        .schema(TABLE_SCHEMAS[table])
        .options(recursiveFileLookup=True, mode="FAILFAST")
    )


def read_files(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet or JSON Lines files with the table's declared schema. Missing fields are read as null."""
    if not exists(spark, path):
        raise UnusableInput(f"There is no {table} table at {path}.")
    return _configure_reader(spark.read, table, file_format).load(path)


def stream_files(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str = "parquet",
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a table's files as they arrive anywhere under a folder. A backlog is processed oldest file first."""
    rate_limit_options = (
        {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    )
    return (
        _configure_reader(spark.readStream, table, file_format)
        .options(**rate_limit_options)
        .load(folder)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a declared table from ``<table>.parquet`` under ``data_dir``, falling back to ``<table>.json``."""
    json_path = f"{data_dir.rstrip('/')}/{table}.json"
    if not exists(spark, table_path(data_dir, table)) and exists(spark, json_path):
        return read_files(spark, json_path, table, "json")
    return read_files(spark, table_path(data_dir, table), table)


def read_labeled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training table. The schema is inferred because feature columns differ between datasets."""
    return spark.read.parquet(table_path(data_dir, "labeled_flows"))


def read_model_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved classifier's node table."""
    if not exists(spark, path):
        raise UnusableInput(f"There is no stored model at {path}.")
    return read_files(spark, path, "model_nodes")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as one per feature, without using Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
