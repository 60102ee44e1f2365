"""General-purpose DataFrame helpers: deduplication, unions and single evaluation of expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    max_by,
    min_by,
    row_number,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from platewatch.functions.choices import collection_literal

# Session config key and default for the maximum number of levels, fields or segments turned into columns or models.
MAX_SCHEMA_VALUES = "spark.platewatch.maxSchemaValues"
DEFAULT_MAX_SCHEMA_VALUES = 250_000


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols)).alias("_chosen"), *extra_aggs
    )
    return aggregated_df.select(
        *keys, "_chosen.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Keep the row with the lowest `order_by` per key, with any `extra_aggs` computed over all of the key's rows.

    Each task shuffles one row per key regardless of the number of duplicates. Supports streaming.
    """
    return _deduplicate_by_key(df, keys, lambda row: min_by(row, order_by), extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Keep the row with the highest `order_by` per key. Rows with a null `order_by` are never selected."""
    return _deduplicate_by_key(df, keys, lambda row: max_by(row, order_by), extra_aggs)


def latest_version(
    df: DataFrame, key: str, columns: Iterable[str | Column] | None = None
) -> DataFrame:
    """Keep the row with the highest `load_id` per key, projecting to `columns`, if given, before the shuffle.

    Spark also applies the `row_number` limit map-side, so each task shuffles one row per key regardless of
    the number of duplicates.
    """
    projected_df = df if columns is None else df.select(key, "load_id", *columns)
    version_rank = row_number().over(Window.partitionBy(key).orderBy(desc("load_id")))
    return (
        projected_df.withColumn("_age", version_rank)
        .filter(col("_age") == 1)
        .drop("_age", "load_id")
    )


def next_load_id(df: DataFrame) -> int:
    """Return the highest `load_id` plus one, or 1 for an empty table."""
    return (df.agg(F.max("load_id")).first()[0] or 0) + 1


def exclude_known_keys(df: DataFrame, known_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `known_df`. Known keys are deduplicated before the shuffle."""
    return df.join(known_df.select(key).distinct(), key, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is computed once per row.

    The optimiser inlines a regular column's expression into every filter that references it, but cannot
    inline the output of a generator.
    """
    return df.withColumn(name, explode(array(expression)))


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect values that each become a column or a model, raising if they exceed the session's `MAX_SCHEMA_VALUES`."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_SCHEMA_VALUES, str(DEFAULT_MAX_SCHEMA_VALUES))
    )
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"more than {max_rows} {description}; raise {MAX_SCHEMA_VALUES} if that is intended"
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model coefficients, that can be read without Python workers."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(collection_literal(records, ArrayType(row_type)))
    )
