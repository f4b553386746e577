"""Distribute this package to executors so that Python workers can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from floodsift.sources.storage import resolve_output_folder, qualify_path, write_bytes

_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all current and future executors, once per application."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parent
    # A package imported from an archive was submitted with --py-files, so the executors already have it.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = f"{resolve_output_folder(spark, None, package_dir.name)}.zip"
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        context.addPyFile(qualify_path(spark, zip_path))
    _shipped_contexts.add(context)
