"""Utilities for the cluster's shared file system. None of them overwrite or delete user files."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from floodsift.errors import UnusableInput
from floodsift.session import is_local

_ABSURD_SIZE = 10**100


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="floodsift-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise UnusableInput(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = _local_scratch().name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, chosen: str | None, purpose: str) -> str:
    """Return ``chosen`` if given, otherwise a unique path under the shared folder."""
    return (
        chosen.rstrip("/")
        if chosen
        else f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss.

    A checkpoint inherits its plan's size estimate, and joins multiply these estimates. In a loop the estimate
    soon has millions of digits and planning stalls, so an oversized one is reset by rebuilding the DataFrame
    from the checkpointed RDD.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    checkpointed = rows.checkpoint()
    if (
        checkpointed._jdf.queryExecution().analyzed().stats().sizeInBytes()
        < _ABSURD_SIZE
    ):
        return checkpointed
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed._jdf.rdd(), checkpointed._jdf.schema()
        ),
        spark,
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with scheme and host, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def resolved(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount table and return its encoded URI in the underlying store."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.resolvePath(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted entry names that start with ``prefix``, with it stripped. Empty if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the whole listing in one JVM call, since a streaming table may have thousands of batches.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths).strip("{}")
    names = (path.rpartition("/")[2] for path in listing.split(","))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def walk_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield each file's relative path and size, including hidden files that Spark's readers skip."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    stack = [("", hadoop_path)]
    while stack:
        prefix, hadoop_path = stack.pop()
        for status in fs.listStatus(hadoop_path):
            path = status.getPath()
            if status.isDirectory():
                stack.append((f"{prefix}{path.getName()}/", path))
            else:
                yield prefix + path.getName(), status.getLen()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to ``target``, which must not exist."""
    copy_args = False, False, spark.sparkContext._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        *copy_args,
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to ``target``, which must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"Cannot publish {target}; is another job writing there?")


def write_atomically(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a hidden staging folder, then rename it so that readers never see partial output."""
    if exists(spark, target):
        raise FileExistsError(
            f"{target} exists; earlier results are never overwritten, so choose another output."
        )
    staging = f"{target.rsplit('/', 1)[0]}/_staging-{uuid.uuid4().hex}"
    write(staging)
    rename(spark, staging, target)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small payload to a new file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, such as a report or model metadata, to a new file."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json_document(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by :func:`write_json_document`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise UnusableInput(f"{path} does not exist.")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
