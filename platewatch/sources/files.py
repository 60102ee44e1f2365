"""Helpers for small files, such as manifests, on any Hadoop-compatible file system. None of them delete files."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name() -> str:
    """Return a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def sanitize_name(text: object) -> str:
    """Make an ID or tag safe for use in names by replacing non-alphanumeric and non-ASCII characters with `_`."""
    return re.sub(r"\W", "_", str(text), flags=re.ASCII)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory and default file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def rename_new(spark: SparkSession, written: str, path: str) -> None:
    """Rename a newly written file to its final path, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, written)[1], target_path
    ):
        raise FileExistsError(path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write bytes to a new file."""
    temp_path = f"{path.rpartition('/')[0]}/.{generate_unique_name()}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))
    rename_new(spark, temp_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write UTF-8 text to a new file."""
    write_bytes(spark, path, text.encode())
