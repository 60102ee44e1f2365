"""Run vectorized functions over Arrow batches in Spark tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewatch.llm.arrays import get_offsets, iter_chunk_bounds
from platewatch.workers import ship_library

# Intermediate arrays use a few dozen times the slice size, regardless of partition size. A single value is never split.
SLICE_SIZE = 2 * 2**20
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to the executors and cap Arrow batches at about one slice, unless a size is already set.

    With Spark's defaults a batch of text is tens of megabytes, and each task holds several copies off-heap.
    """
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, SLICE_SIZE * 15 // 16)


def sanitize_text(column: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column)), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, based on `name`, that does not collide with any column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy during a task, and release unused memory on exit.

    Python workers are reused across tasks, so each allocator would otherwise retain its peak memory between stages.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `func` to a non-null string or list column.

    Only `input_col` is serialized to Python. `func` receives a slice of it and returns one array per output column,
    with one value per row.
    """
    _configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            for values in batches:
                for start, stop in iter_chunk_bounds(get_offsets(values), slice_size):
                    yield _to_record_batch(
                        func(values[start:stop]), arrow_schema
                    ).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not inline it into later filters and evaluate it twice.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = unique_column_name(df, "_computed")
    output_cols = {name: col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, udf(input_col))
        .withColumns(output_cols)
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. `func` yields the columns of each output batch."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _release_memory_on_exit():
            yield from (
                _to_record_batch(columns, arrow_schema) for columns in func(batches)
            )

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, size_col: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to row slices sized by the string or list column `size_col`. It may return any number of rows."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, stop in iter_chunk_bounds(
                get_offsets(batch[size_col]), SLICE_SIZE
            ):
                yield func(batch[start:stop])

    return map_batches(df, process_slices, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func`, which may return any number of rows. The caller must bound the group size."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        with _release_memory_on_exit():
            return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(process_group, schema)
