"""Co-occurrence analysis of violation codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    map_from_entries,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
)

from platewatch.functions.codes import format_code_label
from platewatch.functions.numbers import zero_if_null
from platewatch.operators.rows import collect_bounded
from platewatch.operators.violations import explode_violation_codes, top_codes

PAIR_COUNT = "co_occurrence_count"


def count_code_pairs(
    inspections: DataFrame, allowed_codes: DataFrame | None = None
) -> DataFrame:
    """Count the inspections that cite each pair `code_a < code_b`, optionally restricted to `allowed_codes`.

    Pairs are generated from the distinct codes across all of an inspection's rows, so their number is bounded
    by the codes in use regardless of duplicate ids. They are pre-aggregated in the task that generates them.
    """
    citations = explode_violation_codes(inspections, "inspection_id")
    if allowed_codes is not None:
        citations = citations.join(allowed_codes, "code", "left_semi")
    code_sets = citations.groupBy("inspection_id").agg(
        sort_array(collect_set("code")).alias("codes")
    )
    exploded = code_sets.select("codes", posexplode("codes").alias("index", "code_a"))
    pairs = exploded.select(
        "code_a",
        explode(F.slice("codes", col("index") + 2, size("codes"))).alias("code_b"),
    )
    return pairs.groupBy("code_a", "code_b").agg(F.count("*").alias(PAIR_COUNT))


def top_code_pairs(
    inspections: DataFrame,
    counts: DataFrame,
    code_lookup: DataFrame,
    n: int = 10,
    all_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return the pairs among the top `n` codes by `counts`, with a description and label for each code.

    Callers that already count all pairs for these inspections can pass `all_pairs` to reuse that shuffle.
    """
    top_n_codes = broadcast(top_codes(counts, n).select("code"))
    if all_pairs is None:
        pairs = count_code_pairs(inspections, top_n_codes)
    else:
        pairs = all_pairs.join(top_n_codes.toDF("code_a"), "code_a").join(
            top_n_codes.toDF("code_b"), "code_b"
        )
    for suffix in "ab":
        code = f"code_{suffix}"
        description = f"description_{suffix}"
        enriched = pairs.join(
            code_lookup.withColumnsRenamed({"code": code, "description": description}),
            code,
            "left",
        )
        pairs = enriched.withColumn(
            f"{code}_label", format_code_label(col(code), col(description))
        )
    label_cols = ("description_a", "description_b", "code_a_label", "code_b_label")
    return pairs.select("code_a", "code_b", PAIR_COUNT, *label_cols)


def heatmap_axis(top_pairs: DataFrame) -> DataFrame:
    """Return each code in the top pairs with its `label`, `position` in label order and `partners` count map."""
    symmetric_pairs = array(
        struct(
            col("code_a").alias("code"),
            col("code_a_label").alias("label"),
            col("code_b").alias("other"),
        ),
        struct(
            col("code_b").alias("code"),
            col("code_b_label").alias("label"),
            col("code_a").alias("other"),
        ),
    )
    return (
        top_pairs.select(inline(symmetric_pairs), PAIR_COUNT)
        .groupBy("code", "label")
        .agg(
            map_from_entries(collect_list(struct("other", PAIR_COUNT))).alias(
                "partners"
            )
        )
        .withColumn(
            "position",
            row_number().over(Window.orderBy(asc_nulls_last("label"), "code")),
        )
    )


def heatmap_cells(top_pairs: DataFrame, halve: bool = False) -> DataFrame:
    """Return the symmetric co-occurrence matrix, one row per cell. `halve` splits each count across its two cells."""
    axis_entries = collect_list(struct("code", "label", "position")).over(
        Window.partitionBy()
    )
    cells = (
        heatmap_axis(top_pairs)
        .withColumn("axis", axis_entries)
        .withColumn("column", explode("axis"))
    )
    count = zero_if_null(try_element_at("partners", col("column.code")))
    return cells.select(
        col("code").alias("row_code"),
        col("column.code").alias("column_code"),
        col("label").alias("row_label"),
        col("column.label").alias("column_label"),
        col("position").alias("row_position"),
        col("column.position").alias("column_position"),
        (count / 2 if halve else count).alias(PAIR_COUNT),
    )


def heatmap_matrix(cells: DataFrame) -> DataFrame:
    """Pivot heatmap cells into a square matrix in axis order, with one column per code."""
    axis = collect_bounded(
        cells.select("row_position", "row_code").distinct(), "codes on the axis"
    )
    grouped = cells.groupBy("row_position", "row_code", "row_label")
    matrix = grouped.pivot("column_code", [code for _, code in sorted(axis)]).agg(
        F.max(PAIR_COUNT)
    )
    return matrix.orderBy("row_position")
