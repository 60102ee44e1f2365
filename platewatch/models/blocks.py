"""Labelled feature vectors stored as NumPy blocks on the executors, for training that makes many passes."""

from __future__ import annotations

import gc
import io
import pickle
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, unwrap_udt

from platewatch import rules
from platewatch.sources import files
from platewatch.workers import ship_library

# Metadata key on `features` for the one-hot width of each categorical feature. The one-hot columns follow the
# numeric features, in the same order as the counts.
LEVEL_COUNTS = "level_counts"

# `features` may also be a struct of raw numeric and categorical values. This metadata key then lists the levels of
# all categorical features.
LEVELS = "levels"

# Rows are densified in slices of about this many cells, so that each slice fits in the CPU cache.
SLICE_CELLS = 2**18

# Above this many partitions, partial sums are first combined on the executors with `treeReduce`.
MAX_DIRECT_SUMS = 64

# Blocks are already pickled, so the executors do not need to serialize them again.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True)
class SparseVectors:
    """Vectors of equal `width` in CSR format. Row r's nonzero entries run from `offsets[r]` to `offsets[r + 1]`."""

    width: int
    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> SparseVectors:
        """Convert unwrapped MLlib vectors, dense or sparse, using the smallest lossless dtypes."""
        lengths = vectors.field("values").value_lengths().to_numpy()
        width = int(
            np.maximum(lengths, vectors.field("size").fill_null(0).to_numpy()).max(
                initial=0
            )
        )
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        indices = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        is_sparse = np.repeat(vectors.field("type").to_numpy() == 0, lengths)
        indices[is_sparse] = vectors.field("indices").flatten().to_numpy()
        values = vectors.field("values").flatten().to_numpy()
        nonzero = np.flatnonzero(values)
        return cls._compact(
            width, np.searchsorted(nonzero, offsets), indices[nonzero], values[nonzero]
        )

    @classmethod
    def of_fields(
        cls, levels: Sequence[pa.Array], features: pa.StructArray
    ) -> SparseVectors:
        """Convert a struct of numeric fields followed by categorical fields, one-hot encoded using `levels`."""
        fields = features.flatten()
        width = num_numeric = len(fields) - len(levels)
        values, indices = (
            np.empty((len(fields), len(features)), dtype)
            for dtype in (np.float64, np.int32)
        )
        for i, field in enumerate(fields[:num_numeric]):
            values[i], indices[i] = field.to_numpy(zero_copy_only=False), i
        if np.isnan(values[:num_numeric]).any():
            raise ValueError("numeric features must be neither null nor NaN")
        for i, field_levels in enumerate(levels, num_numeric):
            level_index = pc.index_in(fields[i], field_levels).fill_null(-1).to_numpy()
            values[i], indices[i], width = (
                level_index >= 0,
                width + level_index,
                width + len(field_levels),
            )
        nonzero = values.T != 0
        return cls._compact(
            width,
            np.append(0, np.cumsum(nonzero.sum(axis=1))),
            indices.T[nonzero],
            values.T[nonzero],
        )

    @classmethod
    def _compact(
        cls, width: int, offsets: np.ndarray, indices: np.ndarray, values: np.ndarray
    ) -> SparseVectors:
        with np.errstate(over="ignore"):
            downcast = values.astype(np.float32)
        values = downcast if np.array_equal(downcast, values) else values
        return cls(width, offsets, indices.astype(np.min_scalar_type(width)), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def dense(
        self, mean: np.ndarray, scale: np.ndarray, dtype: type
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield consecutive row slices, each with its dense matrix of `(value - mean) * scale`."""
        flat_indices = self.rows() * self.width + self.indices
        scaled = (
            (self.values - mean.take(self.indices)) * scale.take(self.indices)
        ).astype(dtype)
        scaled_zeros = (-mean * scale).astype(dtype)
        step = max(1, SLICE_CELLS // len(mean))
        for start in range(0, len(self), step):
            stop = min(start + step, len(self))
            entries = slice(self.offsets[start], self.offsets[stop])
            matrix = np.tile(scaled_zeros, stop - start)
            matrix[flat_indices[entries] - start * self.width] = scaled[entries]
            yield slice(start, stop), matrix.reshape(-1, self.width)


def get_categorical_levels(df: DataFrame) -> list[list[str]] | None:
    """Return the levels of each categorical feature if `features` is a struct, or None if it is a vector."""
    metadata = df.schema["features"].metadata
    if LEVELS not in metadata:
        return None
    levels = iter(metadata[LEVELS])
    return [list(islice(levels, count)) for count in metadata[LEVEL_COUNTS]]


def get_vector_reader(
    df: DataFrame,
) -> tuple[Column, Callable[[pa.StructArray], SparseVectors]]:
    """Return `features` as an Arrow-compatible column, and a function that converts a batch to `SparseVectors`."""
    levels = get_categorical_levels(df)
    if levels is None:
        return unwrap_udt("features"), SparseVectors.of
    return col("features"), partial(
        SparseVectors.of_fields, [pa.array(values, pa.string()) for values in levels]
    )


@dataclass(frozen=True)
class Block:
    """A batch of training rows. `lots` holds a seeded hash of each row's id."""

    vectors: SparseVectors
    labels: np.ndarray
    lots: np.ndarray

    @classmethod
    def of(
        cls,
        batch: pa.RecordBatch,
        read_vectors: Callable[[pa.StructArray], SparseVectors],
    ) -> Block:
        """Build a block from an Arrow batch of features, labels and row hashes."""
        vectors, labels, hashes = batch.columns
        return cls(
            read_vectors(vectors),
            labels.to_numpy().astype(np.uint8),
            hashes.to_numpy().astype(np.uint32),
        )


def to_blocks(df: DataFrame, transform: Callable[[Block], Any] | None = None) -> RDD:
    """Return an RDD with one `Block` per Arrow batch, applying `transform` to each block if given."""
    features, read_vectors = get_vector_reader(df)

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            Block.of(batch, read_vectors) for batch in batches if batch.num_rows
        ):
            yield pa.record_batch(
                {"block": [pickle.dumps(transform(block) if transform else block)]}
            )

    ship_library(df.sparkSession)
    projected_df = df.select(
        features.alias("vectors"),
        "label",
        F.hash(lit(rules.SEED), "inspection_id").alias("lot"),
    )
    return projected_df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


@contextmanager
def kept(blocks: RDD) -> Iterator[RDD]:
    """Persist the blocks on the executors during training and unpersist them on exit."""
    try:
        yield blocks.persist(CACHE_STORAGE_LEVEL)
    finally:
        blocks.unpersist()


@cache
def _freeze_gc(loaded_modules: int) -> None:
    """Exclude existing objects from garbage collection.

    Workers run the collector after every task, and traversing all loaded modules would take longer than a short pass.
    """
    gc.freeze()


def _apply_to_block(measure: Callable[[Any], Sequence], block: Any) -> Sequence:
    _freeze_gc(len(sys.modules))
    return measure(block)


def _add(left: Sequence, right: Sequence) -> list:
    return [a + b for a, b in zip(left, right)]


def sum_over_blocks(blocks: RDD, measure: Callable[[Any], Sequence]) -> Sequence:
    """Apply `measure` to every block and sum the resulting numbers or arrays element-wise, in a single pass."""
    partials = blocks.map(partial(_apply_to_block, measure))
    return (
        partials.reduce(_add)
        if blocks.getNumPartitions() <= MAX_DIRECT_SUMS
        else partials.treeReduce(_add)
    )


def _count_and_sum_features(block: Block) -> tuple[int, np.ndarray]:
    vectors = block.vectors
    return len(vectors), np.bincount(vectors.indices, vectors.values, vectors.width)


def means(blocks: RDD) -> np.ndarray:
    """Compute the mean of each feature."""
    num_rows, feature_sums = sum_over_blocks(blocks, _count_and_sum_features)
    return feature_sums / num_rows


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


class ArrayModel(ABC):
    """Base class for fitted models that are backed by NumPy arrays and score rows in batches."""

    @abstractmethod
    def chances(self, vectors: SparseVectors) -> np.ndarray:
        """Return each row's probability of label 1."""

    @abstractmethod
    def arrays(self) -> dict[str, np.ndarray]:
        """Return the arrays needed to save and restore the model."""

    @classmethod
    @abstractmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> Self:
        """Restore a model from the output of `arrays`."""

    def probability(self, df: DataFrame) -> Column:
        """Return a column with the probability of label 1, computed from the `features` column of `df`."""
        features, read_vectors = get_vector_reader(df)

        def predict_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(self.chances(read_vectors(vectors)), pa.float64())

        ship_library(df.sparkSession)
        return arrow_udf(predict_batch, "double")(features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model's arrays to a new file."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **self.arrays())
        files.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at `path`."""
        return cls.from_arrays(dict(np.load(io.BytesIO(files.read_bytes(spark, path)))))
