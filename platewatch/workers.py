"""Distribute this library to Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from platewatch.session import new_scratch_path
from platewatch.sources import files

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on local or remote Python workers, once per SparkContext."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).resolve().parent
        # If the library was imported from an archive, `--py-files` has already distributed it to the workers.
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for source in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            zip_path = f"{new_scratch_path(spark, 'code')}/{package_dir.name}-{files.generate_unique_name()}.zip"
            files.write_bytes(spark, zip_path, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)
