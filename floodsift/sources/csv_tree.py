"""Read a directory tree of CSV files as numbered lines of raw bytes.

Spark's CSV reader assumes one header and one encoding per read. Exports differ in both, so they are
read as text lines in parallel splits and then parsed per file.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from floodsift.errors import UnusableInput
from floodsift.functions.sql import to_aliased_columns
from floodsift.operators.joins import Lookup
from floodsift.operators.slices import over
from floodsift.session import get_split_count
from floodsift.shipping import ship_package
from floodsift.sources.storage import (
    absolute_path,
    copy_file,
    exists,
    make_folder,
    materialize,
    resolve_output_folder,
    resolved,
    walk_files,
)
from floodsift.sources.tables import create_local_dataframe

_HIDDEN_PREFIXES = ("_", ".")

# Spark reports scanned file paths as percent-encoded URIs.
_SCANNED_PATH_SQL = "url_decode(replace(regexp_replace(file_uri, '^[^:/]+:(//[^/]*)?', ''), '+', '%2B'))"

log = logging.getLogger(__name__)


def _get_csv_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    if not exists(spark, folder):
        raise UnusableInput(f"The folder {folder} does not exist.")
    return {
        path: size
        for path, size in walk_files(spark, folder)
        if path.lower().endswith(".csv")
    }


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_path, listed_bytes)`` for each CSV file without opening it."""
    return create_local_dataframe(
        spark,
        _get_csv_sizes(spark, folder).items(),
        "file_path STRING, listed_bytes BIGINT",
    )


def _copy_files_on_executor(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Copy each file under a unique name, so that a retried task never overwrites a completed copy."""
    for batch in batches:
        for file in batch.to_pylist():
            name, error = f"{uuid.uuid4().hex}.txt", ""
            try:
                fs.copy_files(
                    *(
                        quote(uri, safe="%/:@")
                        for uri in (file["uri"], f"{folder_uri}/{name}")
                    )
                )
            except (OSError, pa.ArrowException) as exc:
                error = repr(exc)
            yield pa.record_batch(
                {"file_path": [file["file_path"]], "name": [name], "error": [error]}
            )


def _resolve_readable_paths(
    spark: SparkSession, folder: str, file_paths: list[str]
) -> dict[str, str]:
    """Map each file to a readable path. Spark skips hidden file names, so executors stage copies of those files."""
    locations = {path: f"{folder.rstrip('/')}/{path}" for path in file_paths}
    hidden_paths = [
        path
        for path in file_paths
        if path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)
    ]
    if not hidden_paths:
        return locations
    staging_dir = resolve_output_folder(spark, None, "export")
    make_folder(spark, staging_dir)
    ship_package(spark)
    uris = [(path, resolved(spark, locations[path])) for path in hidden_paths]
    files_df = create_local_dataframe(
        spark, uris, "file_path STRING, uri STRING"
    ).repartition(min(len(uris), get_split_count(spark)))
    stage_files = partial(
        _copy_files_on_executor, folder_uri=resolved(spark, staging_dir)
    )
    for path, name, error in files_df.mapInArrow(
        stage_files, "file_path STRING, name STRING, error STRING"
    ).collect():
        if error:
            log.warning(
                "Tasks could not copy %s, so it is streamed through this process: %s",
                path,
                error,
            )
            name = f"streamed-{name}"
            copy_file(spark, locations[path], f"{staging_dir}/{name}")
        locations[path] = f"{staging_dir}/{name}"
    return locations


def _scan_text_files(
    spark: SparkSession, locations: list[str], skip_unreadable: bool
) -> DataFrame:
    reader = spark.read.options(
        recursiveFileLookup=True,
        ignoreCorruptFiles=skip_unreadable,
        ignoreMissingFiles=skip_unreadable,
    )
    return reader.text(
        [re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", location) for location in locations]
    ).selectExpr(
        "_metadata.file_path AS file_uri",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "binary(value) AS line_bytes",
    )


def read_csv_lines(
    spark: SparkSession, folder: str, skip_unreadable: bool = False
) -> DataFrame:
    """Return ``(file_path, line_no, line_bytes)`` for every CSV line. An empty file yields line 0 with null bytes.

    Split boundaries depend on the number of executors, so the files are scanned once and materialized.
    Per-split line counts then give each split's starting line number without shuffling the lines.
    """
    file_sizes = _get_csv_sizes(spark, folder)
    locations = _resolve_readable_paths(
        spark, folder, [path for path, size in file_sizes.items() if size]
    )
    scanned_paths = [
        (path, absolute_path(spark, location)) for path, location in locations.items()
    ]
    lines_df = materialize(
        _scan_text_files(spark, list(locations.values()), skip_unreadable)
    )
    split_key = ["file_uri", "split_start"]
    split_offsets = Lookup(
        lines_df.groupBy(*split_key)
        .agg(*to_aliased_columns(lines="count(*)", last_read="max(read_order)"))
        .selectExpr(
            *split_key,
            f"sum(lines) {over(['file_uri'], 'split_start')} - last_read AS shift",
        )
        .selectExpr("*", f"{_SCANNED_PATH_SQL} AS scanned_path")
        .join(
            create_local_dataframe(
                spark, scanned_paths, "file_path STRING, scanned_path STRING"
            ),
            "scanned_path",
        )
    )
    if not skip_unreadable and (
        unread_count := len(scanned_paths)
        - split_offsets.rows.select("file_path").distinct().count()
    ):
        raise UnusableInput(
            f"{unread_count} of the {len(scanned_paths)} CSV files under {folder} gave no lines."
        )
    empty_file_rows = [(path, 0, None) for path, size in file_sizes.items() if not size]
    return (
        lines_df.join(split_offsets.hinted(), split_key)
        .selectExpr("file_path", "read_order + shift AS line_no", "line_bytes")
        .union(
            create_local_dataframe(
                spark,
                empty_file_rows,
                "file_path STRING, line_no BIGINT, line_bytes BINARY",
            )
        )
    )
