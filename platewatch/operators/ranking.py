"""Exact global ranks, running totals and quantiles that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from platewatch.functions.choices import collection_literal
from platewatch.functions.numbers import zero_if_null
from platewatch.session import materialize

SLICE_COLUMN = "_slice"

# Number of low bits in which `monotonically_increasing_id` stores a row's index within its partition.
_ROW_BITS = 33

SortOrder = Sequence[Column | str]


def top_n_ranked(
    df: DataFrame, order_by: SortOrder, n: int, output_col: str = "rank"
) -> DataFrame:
    """Return the first `n` rows by `order_by`, ranked from 1. Each task keeps only its local top `n`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(output_col), "*")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, ranked from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, data_type: str = "bigint"
) -> DataFrame:
    """Add a global row number starting at 1. `order_by` must not produce ties.

    Rows are numbered within range partitions, then offset by the sizes of the preceding partitions. The
    partitions are materialised because Spark would sample different range boundaries on each recomputation.
    """
    local_row_number = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1) + 1
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {SLICE_COLUMN: spark_partition_id(), output_col: local_row_number}
        )
    )
    partition_sizes = dict(partitioned_df.groupBy(SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    global_row_number = (
        col(output_col)
        + collection_literal(list(offsets), "array<bigint>")[col(SLICE_COLUMN)]
    )
    return partitioned_df.withColumn(
        output_col, global_row_number.cast(data_type)
    ).drop(SLICE_COLUMN)


def with_preceding_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a running total over the group's preceding rows for each entry in `sums`. Each group must fit in one task."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: zero_if_null(F.sum(value).over(window)) for name, value in sums.items()}
    )


def add_slice_offsets(
    local_sums_df: DataFrame,
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Offset per-slice running totals by the totals of the group's preceding slices in `sliced_df`.

    The slice number is null for groups that are not split. The broadcast totals have one row per slice of a
    split group; callers bound both the slices and the split groups by the number of tasks.
    """
    slice_keys = [*group_cols, SLICE_COLUMN]
    offset_cols = {name: f"_carried_{name}" for name in sums}
    split_groups_df = sliced_df.filter(col(SLICE_COLUMN).isNotNull())
    totals_df = split_groups_df.groupBy(*slice_keys).agg(
        *(F.sum(value).alias(offset_cols[name]) for name, value in sums.items())
    )
    offsets_df = with_preceding_sums(
        totals_df,
        group_cols,
        [SLICE_COLUMN],
        {name: col(name) for name in offset_cols.values()},
    )
    return (
        local_sums_df.join(broadcast(offsets_df), slice_keys, "left")
        .withColumns(
            {name: col(name) + zero_if_null(offset_cols[name]) for name in sums}
        )
        .select(*local_sums_df.columns)
    )


def partition_by_range(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition rows into numbered slices of similar size, materialised to keep the boundaries stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_global_preceding_sums(
    partitioned_df: DataFrame,
    order_by: SortOrder,
    sums: Mapping[str, Column],
    series_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running total over all preceding rows for each entry in `sums`, given the output of `partition_by_range`.

    `series_cols` identify a small, fixed number of series, such as one per measure. For running totals per
    data key, use a `Timeline`.
    """
    local_sums_df = with_preceding_sums(
        partitioned_df, [*series_cols, SLICE_COLUMN], order_by, sums
    )
    return add_slice_offsets(local_sums_df, partitioned_df, series_cols, sums).drop(
        SLICE_COLUMN
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    series_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the `size`, `mean` and named quantiles of the non-null values for each of a small number of series.

    Quantile q of n sorted values lies at zero-based position q(n - 1), interpolated linearly. The position
    is computed with integer arithmetic. Unlike `percentile`, no task holds all distinct values.
    """
    value = col(value_col)
    frequency = col("count")
    count_below = col("below")
    size = col("size")
    histogram_df = partition_by_range(
        df.filter(value.isNotNull()).groupBy(*series_cols, value_col).count(),
        [*series_cols, value_col],
    )
    cumulative_df = with_global_preceding_sums(
        histogram_df, [value_col], {"below": frequency}, series_cols
    )
    sizes_df = histogram_df.groupBy(*series_cols).agg(F.sum(frequency).alias("size"))
    with_size_df = (
        cumulative_df.join(broadcast(sizes_df), list(series_cols))
        if series_cols
        else cumulative_df.withColumn("size", sizes_df.scalar())
    )

    def value_at(position: Column) -> Column:
        return F.max(
            when(
                (count_below <= position) & (position < count_below + frequency),
                value.cast("double"),
            )
        )

    def quantile(q: Fraction) -> Column:
        scaled_position = (size - 1) * q.numerator
        position = call_function("div", scaled_position, lit(q.denominator))
        weight = F.max(scaled_position % q.denominator) / q.denominator
        lower = value_at(position)
        upper = value_at(position + 1)
        return when((weight == 0) | (lower == upper), lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return with_size_df.groupBy(*series_cols).agg(
        F.sum(frequency).alias("size"),
        (F.sum(value.cast("double") * frequency) / F.sum(frequency)).alias("mean"),
        *(quantile(q).alias(name) for name, q in quantiles.items()),
    )
