"""Write sorted rows to a sharded dataset with an atomic commit, and read it back.

Rows are range-partitioned by key, with boundaries that depend only on the data. A task writes each file under a
temporary name and then renames it to include its digest, so retried and speculative tasks are idempotent and cannot
corrupt each other's output. The dataset is committed when its manifest is renamed into place; readers ignore any file
that the manifest does not list.

Tasks access the folder through `pyarrow.fs`, so Spark and pyarrow must both resolve it from the same URI.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from platewatch.functions.choices import collection_literal
from platewatch.llm.batches import Columns, map_batches
from platewatch.sources import files

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "name string, shard int, part int, n_records bigint, n_bytes bigint, sha256 string"
)

MAX_SHARDS = 50_000
KEYS_PER_SHARD = 32


class ManifestEntry(NamedTuple):
    """Metadata for one data file. Reading the files in (`shard`, `part`) order yields the rows in key order."""

    name: str
    shard: int
    part: int
    n_records: int
    n_bytes: int
    sha256: str


def range_shard_id(
    sizes_df: DataFrame, key_col: str, size_col: str, shard_bytes: int, min_shards: int
) -> Column:
    """Return a shard id that range-partitions the integer `key_col` into shards of about `shard_bytes`, nulls first.

    Spark's built-in range partitioning samples randomly. Here the boundaries come from a hash-based sample of about
    `KEYS_PER_SHARD` keys per shard, weighted by `size_col` in `sizes_df`, so they are stable across runs and sessions.
    """
    weight = col(size_col) + 1
    total_weight = sizes_df.agg(F.sum(weight)).first()[0] or 1
    num_shards = min(max(min_shards, -(-total_weight // shard_bytes)), MAX_SHARDS)
    sample_interval = max(1, total_weight // (num_shards * KEYS_PER_SHARD))
    sampled_df = sizes_df.filter(
        col(key_col).isNotNull()
        & (pmod(xxhash64(key_col), lit(sample_interval)) < weight)
    )
    sample = (
        sampled_df.groupBy(key_col)
        .agg(F.sum(greatest(weight, lit(sample_interval))))
        .toArrow()
        .sort_by(key_col)
    )
    keys, weights = (column.to_numpy() for column in sample.columns)
    shard_ids = (
        (np.cumsum(weights) - weights) / max(weights.sum(), 1) * num_shards
    ).astype(int)
    boundaries = keys[1:][np.diff(shard_ids) > 0].tolist()

    boundary_array = collection_literal(boundaries, "array<bigint>")
    steps = [2**power for power in range(len(boundaries).bit_length())][::-1]

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= col(key_col), index + step
        ).otherwise(index)

    return aggregate(
        collection_literal(steps, "array<int>"), lit(0), binary_search_step
    )


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class ShardWriter:
    """Rolling writer for the part files of a single shard."""

    def __init__(self, folder: str, shard: int, suffix: str) -> None:
        self.shard, self.written = shard, []
        self._system, self._folder = _resolve_filesystem(folder)
        self._suffix, self._stream = suffix, None
        self._start_over()

    def _start_over(self) -> None:
        self.file_bytes, self._records, self._digest = 0, 0, hashlib.sha256()
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.tmp"

    def write(self, content: bytes | memoryview, records: int = 0) -> None:
        """Append to the current file."""
        if self._stream is None:
            self._system.create_dir(self._folder)
            self._stream = self._system.open_output_stream(
                self._draft, compression=None, buffer_size=2**20
            )
        self.file_bytes += self._stream.write(content)
        self._records += records
        self._digest.update(content)

    def roll(self) -> None:
        """Close the current file, if one is open, and move it to its final name."""
        if self._stream is None:
            return
        self._stream.close()
        part = len(self.written)
        digest = self._digest.hexdigest()
        name = f"part-{self.shard:05d}-{part:05d}-{digest[:16]}{self._suffix}"
        if self._system.get_file_info(f"{self._folder}/{name}").is_file:
            self._system.delete_file(self._draft)
        else:
            self._system.move(self._draft, f"{self._folder}/{name}")
        self.written.append(
            ManifestEntry(
                name, self.shard, part, self._records, self.file_bytes, digest
            )
        )
        self._stream = None
        self._start_over()


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def iter_shard_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, sizes = np.unique(
                batch["shard"].to_numpy(), return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts.tolist(), sizes.tolist())

    return groupby(
        iter_shard_slices(), lambda shard_slice: shard_slice["shard"][0].as_py()
    )


def require_uncommitted(spark: SparkSession, folder: str) -> None:
    """Raise FileExistsError if the folder already contains a committed dataset."""
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already has a manifest")


def write_shards(
    df: DataFrame,
    sort_cols: Iterable[str],
    folder: str,
    suffix: str,
    write_shard: Callable[[ShardWriter, Iterator[pa.RecordBatch]], None],
) -> DataFrame:
    """Call `write_shard` on each `shard`'s rows, sorted by `sort_cols`, then commit and return the manifest."""
    spark = df.sparkSession
    folder = files.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, shard_batches in _group_by_shard(batches):
            writer = ShardWriter(folder, shard, suffix)
            write_shard(writer, shard_batches)
            writer.roll()
            yield list(zip(*writer.written))

    manifest_df = map_batches(
        df.repartition("shard").sortWithinPartitions("shard", *sort_cols),
        write_partition,
        MANIFEST_SCHEMA,
    )
    staging_path = f"{folder}/.{MANIFEST}-{files.generate_unique_name()}"
    manifest_df.write.json(staging_path)
    files.rename_new(spark, staging_path, f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset's `ManifestEntry` rows. Raises FileNotFoundError if the dataset was never committed."""
    if not files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileNotFoundError(f"{folder} has no manifest")
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder}/{MANIFEST}", mode="FAILFAST"
    )


def read_shards(
    spark: SparkSession,
    folder: str,
    parse: Callable[[bytes], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Read every file listed in the manifest using `parse`. A missing file or checksum mismatch fails the job.

    Each task loads one file into memory at a time, and file size is bounded by the writer's roll size.
    """
    folder = files.qualify_path(spark, folder)
    manifest_df = read_manifest(spark, folder).select("name", "sha256")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem, path = _resolve_filesystem(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{path}/{entry['name']}") as stream:
                content = stream.read()
            if hashlib.sha256(content).hexdigest() != entry["sha256"]:
                raise ValueError(
                    f"{entry['name']} does not have the digest that its manifest gives"
                )
            yield from parse(content)

    return map_batches(
        manifest_df.repartition(max(1, min(manifest_df.count(), MAX_SHARDS))),
        read_partition,
        schema,
    )
