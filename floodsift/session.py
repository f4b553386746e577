"""Spark session creation, configuration and parallelism helpers."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A monitor micro-batch generates more classes than Spark's codegen cache holds by default, and generated
# methods over 8,000 bytes, which wide rows can produce, are never JIT-compiled.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_SPLITS_PER_TASK = 4

# The sketches used to find split boundaries and hot keys cannot resolve fractions below 1 / _MAX_SPLITS.
_MAX_SPLITS = 16_384


def build_session(
    app_name: str = "floodsift", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a Spark session for the CLI. The library itself works with any session, in any time zone."""
    builder = SparkSession.builder.appName(app_name).config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently, based on Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_split_count(spark: SparkSession, min_tasks: int = 1) -> int:
    """Return the split count for a group containing every row: a capped multiple of the shuffle task count."""
    task_count = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        get_core_count(spark),
        min_tasks,
    )
    return min(_SPLITS_PER_TASK * task_count, _MAX_SPLITS)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(thread_targets), 1)) as pool:
        return [
            future.result()
            for future in [pool.submit(action) for action in thread_targets]
        ]
