"""Hot key detection and skew-aware joins and aggregations.

Hot keys are estimated from a bounded number of sampled rows or hash buckets. The estimate only affects how
work is distributed across tasks, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from platewatch import rules
from platewatch.functions.choices import collection_literal
from platewatch.session import materialize, get_shuffle_partitions

# Spark config key and default for the minimum number of rows per slice.
MIN_SLICE_ROWS = "spark.platewatch.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

SLICES_PER_TASK = 4
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 50
BUCKETS_PER_SLICE = 8

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_HASHED_ROW = 64


def sample_for_skew(table: DataFrame) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SLICE` rows per slice, or return None if the table is a single slice.

    A slice is a fraction of an evenly sized shuffle partition. The slice count is capped at `MAX_SLICES`,
    which bounds both the sample size and the number of hot keys.
    """
    spark = table.sparkSession
    row_count = table.count()
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(DEFAULT_MIN_SLICE_ROWS)))
    num_slices = min(
        row_count // min_slice_rows,
        SLICES_PER_TASK * get_shuffle_partitions(spark),
        MAX_SLICES,
    )
    if num_slices < 2:
        return None
    return table.sample(
        fraction=min(1.0, num_slices * SAMPLES_PER_SLICE / row_count), seed=rules.SEED
    )


def find_hot_keys(table: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that fills at least one slice to the number of slices it needs."""
    sample_df = sample_for_skew(table.select(xxhash64(*keys).alias("key_hash")))
    if sample_df is None:
        return {}
    hot_keys_df = (
        sample_df.groupBy("key_hash").count().filter(col("count") >= SAMPLES_PER_SLICE)
    )
    return {
        key_hash: count // SAMPLES_PER_SLICE + 1
        for key_hash, count in hot_keys_df.collect()
    }


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into two DataFrames with disjoint keys: non-skewed keys and hot keys.

    The first is repartitioned by `keys`, so it can be exploded and grouped by any superset of `keys` without
    another shuffle. The second keeps its input partitioning, so partial aggregation reduces it before the
    shuffle. A key is hot if its hash bucket is larger than one slice; fewer than `MAX_SLICES` buckets can be.

    This costs an extra scan of the key columns, and of the full rows if any key is hot. Materialise expensive
    inputs first.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_slices = min(SLICES_PER_TASK * num_partitions, MAX_SLICES)
    bucket = pmod(F.hash(*keys), lit(BUCKETS_PER_SLICE * num_slices))
    bucket_counts = df.groupBy(bucket.alias("_bucket")).count()
    hot_buckets = broadcast(
        bucket_counts.filter(
            col("count") * num_slices > bucket_counts.agg(F.sum("count")).scalar()
        ).select("_bucket")
    )
    # With plain equality, Spark would add a null filter to the semi join only and compute the bucket counts twice.
    is_hot = bucket.eqNullSafe(col("_bucket"))
    # Sorted keys compress better in the shuffle.
    non_skewed_df = df.join(hot_buckets, is_hot, "left_anti").sortWithinPartitions(
        *keys
    )
    # Each task holds both the partial and final aggregation hash tables, so double the partition count.
    return non_skewed_df.repartition(2 * num_partitions, *keys), df.join(
        hot_buckets, is_hot, "left_semi"
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    measure: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with one row per key, salting the fact table's hot keys.

    Adaptive query execution cannot split a skewed join whose lookup side was just aggregated on the join key,
    which is the usual case here. Only lookup rows with hot keys are replicated. The salt is a hash of the fact
    row's values and input partition ID, so it spreads even duplicate rows and is stable across task retries.

    `measure` is an optional DataFrame to sample for hot keys instead of `facts`. It should have a similar key
    distribution and be cheaper to scan, such as the source table.
    """
    hot_keys = find_hot_keys(facts if measure is None else measure, keys)
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    key_hash = xxhash64(*(col(key).cast(facts.schema[key].dataType) for key in keys))
    salt_counts = map_from_arrays(
        collection_literal(list(hot_keys), "array<bigint>"),
        collection_literal(list(hot_keys.values()), "array<int>"),
    )
    num_salts = when(key_hash.isin(*hot_keys), salt_counts[key_hash]).otherwise(1)
    row_hash = F.hash(
        spark_partition_id(),
        *(name for name, dtype in facts.dtypes if "map<" not in dtype),
    )
    salted_facts = facts.withColumn(
        "_salt", when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated hash table size is at most `MAX_BROADCAST_BYTES`.

    The estimate assumes numeric, string and binary columns.
    """
    byte_lengths = (
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    (estimated_bytes,) = df.agg(
        F.sum(sum(byte_lengths, lit(BYTES_PER_HASHED_ROW + 8 * len(df.columns))))
    ).first()
    return (estimated_bytes or 0) <= MAX_BROADCAST_BYTES


def join_measured(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    measure: DataFrame | None = None,
) -> DataFrame:
    """Materialise the lookup table and broadcast join it if it is small enough, otherwise use `join_lookup`."""
    materialized_lookup = materialize(lookup)
    if _fits_broadcast(materialized_lookup):
        return facts.join(broadcast(materialized_lookup), list(keys), how)
    return join_lookup(facts, materialized_lookup, keys, how, measure)


def distinct_keys(df: DataFrame, *key: str) -> DataFrame:
    """Return the distinct keys, with a broadcast hint if they fit within the broadcast size limit."""
    keys_df = materialize(df.select(*key).distinct())
    return broadcast(keys_df) if _fits_broadcast(keys_df) else keys_df


def semi_join_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in `keys_df`, avoiding a shuffle of the table if they can be broadcast."""
    return table.join(distinct_keys(keys_df, key), key, "left_semi")
