"""Skew-aware window functions over each key's history.

A standard window sorts all rows of a key in one task. Here, the history of a hot key is range-partitioned
into slices that are processed in parallel, exchanging only boundary rows and running-sum offsets.
Keys that fit in one task are not split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from platewatch.functions.choices import collection_literal
from platewatch.operators.ranking import (
    SLICE_COLUMN,
    add_slice_offsets,
    with_preceding_sums,
)
from platewatch.operators.skew import SAMPLES_PER_SLICE, sample_for_skew

VISIT_ORDER = ("inspection_date", "inspection_id")


def _slice_number(df: DataFrame, key: str, order: Sequence[str]) -> Column | None:
    """Build a slice number expression that is non-decreasing within each hot key and null for other keys.

    Return None if there are no hot keys.
    """
    sort_cols = [xxhash64(key).alias("key_hash"), *order]
    sample_df = sample_for_skew(df.filter(col(key).isNotNull()).select(*sort_cols))
    if sample_df is None:
        return None
    row_number = F.row_number().over(Window.partitionBy("key_hash").orderBy(*order))
    boundaries_df = sample_df.withColumn("nth", row_number).filter(
        col("nth") % SAMPLES_PER_SLICE == 0
    )
    boundaries = sorted(
        boundaries_df.collect(), key=lambda row: (row.key_hash, row.nth)
    )
    if not boundaries:
        return None

    boundary_array = collection_literal(
        [row.asDict() for row in boundaries], ArrayType(sample_df.schema)
    )
    step_sizes = lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        is_after_boundary = try_element_at(boundary_array, index + step) < struct(
            *sort_cols
        )
        return when(is_after_boundary, index + step).otherwise(index)

    is_hot = xxhash64(key).isin(*{row.key_hash for row in boundaries})
    return when(is_hot, aggregate(step_sizes, lit(0), binary_search_step))


@dataclass(frozen=True)
class Timeline:
    """Skew-aware window specification. Keys must be non-null, and `order` must be unique within each key."""

    key: str
    order: Sequence[str]
    slice_number: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order: Sequence[str] = VISIT_ORDER
    ) -> Timeline:
        """Build a timeline by sampling `df` for hot keys. It can be reused for any DataFrame derived from `df`."""
        return cls(key, order, _slice_number(df, key, order))

    def annotate(
        self,
        df: DataFrame,
        neighbours: Mapping[str, tuple[str, int]] | None = None,
        prior_sums: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add lag, lead and running-sum columns over each key's history.

        `neighbours` maps an output column name to (column, offset): -1 reads the previous row and 1 the next.
        `prior_sums` maps an output column name to an expression summed over all preceding rows (0 for the first row).
        """
        neighbours, prior_sums = neighbours or {}, prior_sums or {}

        def apply_window(source_df: DataFrame, *partition_cols: str) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            neighbour_cols = {
                name: lead(column, offset).over(window)
                for name, (column, offset) in neighbours.items()
            }
            unpadded_df = (
                source_df.withColumns(neighbour_cols)
                .filter(~col("_borrowed"))
                .drop("_borrowed")
            )
            return with_preceding_sums(
                unpadded_df, partition_cols, self.order, prior_sums
            )

        flagged_df = df.withColumn("_borrowed", lit(False))
        if self.slice_number is None:
            return apply_window(flagged_df, self.key)

        sliced_df = flagged_df.withColumn(SLICE_COLUMN, self.slice_number)
        max_offset = max((abs(offset) for _, offset in neighbours.values()), default=0)
        padded_df = (
            sliced_df.unionByName(self._borrowed_rows(sliced_df, max_offset))
            if max_offset
            else sliced_df
        )
        annotated_df = apply_window(padded_df, self.key, SLICE_COLUMN)
        if prior_sums:
            annotated_df = add_slice_offsets(
                annotated_df, sliced_df, [self.key], prior_sums
            )
        return annotated_df.drop(SLICE_COLUMN)

    def _borrowed_rows(self, sliced_df: DataFrame, max_offset: int) -> DataFrame:
        """Replicate each slice's boundary rows to every other slice within `max_offset` rows.

        A slice has at most `2 * max_offset` boundary rows, so a per-key window over them is cheap.
        """
        slice_window = Window.partitionBy(self.key, SLICE_COLUMN).orderBy(*self.order)
        is_boundary = (
            lag(SLICE_COLUMN, max_offset).over(slice_window).isNull()
            | lead(SLICE_COLUMN, max_offset).over(slice_window).isNull()
        )
        boundary_df = (
            sliced_df.filter(col(SLICE_COLUMN).isNotNull())
            .withColumn("_borrowed", is_boundary)
            .filter("_borrowed")
        )
        neighbour_window = (
            Window.partitionBy(self.key)
            .orderBy(*self.order)
            .rowsBetween(-max_offset, max_offset)
        )
        target_slices = array_except(
            collect_set(SLICE_COLUMN).over(neighbour_window), array(SLICE_COLUMN)
        )
        return (
            boundary_df.withColumn("_borrowers", target_slices)
            .withColumn(SLICE_COLUMN, explode("_borrowers"))
            .drop("_borrowers")
        )
