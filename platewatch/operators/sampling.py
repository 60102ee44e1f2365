"""Deterministic samples, splits and folds.

Randomness comes from a seeded hash of each row's key, so results do not depend on row order, partitioning
or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    left,
    lit,
    md5,
    row_number,
    try_divide,
    when,
)

from platewatch import rules
from platewatch.functions.choices import first_match
from platewatch.operators.ranking import with_preceding_sums, top_n_ranked
from platewatch.session import get_shuffle_partitions

# Percentage of rows assigned to each split.
SPLIT_SHARES = {"train": 70, "validation": 15, "test": 15}

BUCKETS_PER_TASK = 8


def sampling_hash(keys: Sequence[str], seed: int = rules.SEED) -> Column:
    """Return a row's sampling hash: the MD5 hex digest of `<seed>:<key>|<key>...`."""
    return md5(concat(lit(f"{seed}:"), concat_ws("|", *keys)))


def sample_rows(
    df: DataFrame, keys: Sequence[str], n: int, seed: int = rules.SEED
) -> DataFrame:
    """Return up to `n` rows with the lowest sampling hash, with their `rank`."""
    return top_n_ranked(
        df.withColumn("_draw", sampling_hash(keys, seed)), ["_draw", *keys], n
    ).drop("_draw")


def _assign_hash_buckets(
    df: DataFrame, strata: Sequence[str], key: str, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their hash (`_draw`) and `_bucket`, and a DataFrame of per-bucket statistics.

    The statistics are the bucket's row `_count`, its row offset (`_before`) and its stratum's `_size`.

    A window per stratum would run as one task per class. Hashes are uniform, so their leading digits give
    balanced buckets that can be ranked in parallel and offset by the sizes of the preceding buckets. The bucket
    count scales with the number of tasks, not the number of rows.
    """
    prefix_length = ceil(
        log(BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), 16)
    )
    hashed_df = df.withColumn("_draw", sampling_hash([key], seed)).withColumn(
        "_bucket", left("_draw", lit(prefix_length))
    )
    counts_df = hashed_df.groupBy(*strata, "_bucket").agg(count("*").alias("_count"))
    sizes_df = counts_df.withColumn(
        "_size", F.sum("_count").over(Window.partitionBy(*strata))
    )
    return hashed_df, with_preceding_sums(
        sizes_df, strata, ["_bucket"], {"_before": col("_count")}
    )


def _with_stratum_rank(
    df: DataFrame, strata: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Add each row's 1-based `_rank` by sampling hash within its stratum, and the stratum's `_size`."""
    bucket_keys, (hashed_df, bucket_stats_df) = [
        *strata,
        "_bucket",
    ], _assign_hash_buckets(df, strata, key, seed)
    ranked_df = hashed_df.withColumn(
        "_rank",
        row_number().over(Window.partitionBy(*bucket_keys).orderBy("_draw", key)),
    )
    return ranked_df.join(bucket_stats_df, bucket_keys).select(
        *df.columns, (col("_before") + col("_rank")).alias("_rank"), "_size"
    )


def with_stratified_split(
    df: DataFrame,
    strata: Sequence[str],
    shares: Mapping[str, int] = SPLIT_SHARES,
    key: str = "inspection_id",
    seed: int = rules.SEED,
) -> DataFrame:
    """Add a `split` column that divides every stratum exactly by the percentages in `shares`.

    Only buckets that span a split boundary are shuffled and ranked. Strata are assumed to be a small number of
    classes, so their bucket statistics are broadcast.
    """
    if sum(shares.values()) != 100:
        raise ValueError("the shares must add up to 100")

    def get_split_for_rank(rank: Column) -> Column:
        upper_bounds = zip(shares, accumulate(shares.values()))
        return first_match(
            (100 * rank <= upper_bound * col("_size"), name)
            for name, upper_bound in upper_bounds
        )

    bucket_keys, (hashed_df, bucket_stats_df) = [
        *strata,
        "_bucket",
    ], _assign_hash_buckets(df, strata, key, seed)
    joined_df = hashed_df.join(broadcast(bucket_stats_df), bucket_keys)
    bucket_offset = col("_before")
    is_single_split = get_split_for_rank(bucket_offset + 1) == get_split_for_rank(
        bucket_offset + col("_count")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_draw", key)
    )
    single_split_df = joined_df.filter(is_single_split).select(
        *df.columns, "_size", (bucket_offset + 1).alias("_rank")
    )
    boundary_df = joined_df.filter(~is_single_split).select(
        *df.columns, "_size", bucket_offset + rank_in_bucket
    )
    return (
        single_split_df.union(boundary_df)
        .withColumn("split", get_split_for_rank(col("_rank")))
        .drop("_rank", "_size")
    )


def with_stratified_fold(
    df: DataFrame,
    strata: Sequence[str],
    num_folds: int = 5,
    key: str = "inspection_id",
    seed: int = rules.SEED,
) -> DataFrame:
    """Add a 0-based `fold`, assigned round-robin so that fold sizes within a stratum differ by at most one row."""
    fold = ((col("_rank") - 1) % num_folds).cast("int")
    return (
        _with_stratum_rank(df, strata, key, seed)
        .withColumn("fold", fold)
        .drop("_rank", "_size")
    )


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split") == split_name)


def count_classes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        df.agg(count_if(col(label_col) == 0), count_if(col(label_col) == 1)).first()
    )


def balanced_weight(label: Column, num_negatives: int, num_positives: int) -> Column:
    """Return a class weight that gives both classes the same total: total rows / (2 * rows in the class)."""
    return try_divide(
        lit(num_negatives + num_positives),
        when(label == 1, 2 * num_positives).otherwise(2 * num_negatives),
    )


def positive_weight(label: Column, num_negatives: int, num_positives: int) -> Column:
    """Return a balancing class weight of 1 for negatives and `num_negatives / num_positives` for positives."""
    return when(
        label == 1, try_divide(lit(num_negatives), lit(num_positives))
    ).otherwise(1.0)


def split_with_weights(
    df: DataFrame, label_col: str, seed: int = rules.SEED
) -> DataFrame:
    """Split stratified by a 0/1 label, and add `balanced_weight` and `boost_weight` to the training rows."""
    train_class_counts = [
        class_count * SPLIT_SHARES["train"] // 100
        for class_count in count_classes(df, label_col)
    ]
    is_train = col("split") == "train"
    return with_stratified_split(df, [label_col], seed=seed).withColumns(
        {
            "balanced_weight": when(
                is_train, balanced_weight(col(label_col), *train_class_counts)
            ),
            "boost_weight": when(
                is_train, positive_weight(col(label_col), *train_class_counts)
            ),
        }
    )
