"""Facility counts and violation density per ZIP code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_union,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    when,
)

from platewatch.functions.documents import distinct_json_strings, parse_json_object
from platewatch.functions.numbers import zero_if_null, rounded_ratio
from platewatch.operators.ranking import top_n_per_group
from platewatch.operators.violations import (
    ALL_SELECTION,
    COUNT_COLUMN,
    selection_counts,
)

GEOJSON_SCHEMA = "features array<struct<properties: struct<zip: variant>>>"


def count_facilities_per_zip(inspections: DataFrame) -> DataFrame:
    """Return the exact distinct count of business names per ZIP. Spark partitions the work by ZIP and name."""
    return inspections.groupBy("zip").agg(
        count_distinct("dba_name").alias("num_facilities")
    )


def compute_facility_counts(
    inspections: DataFrame, error: float | None = None
) -> DataFrame:
    """Count rows and distinct business names per ZIP and overall, using HyperLogLog if a relative `error` is given."""
    facility_count = (
        count_distinct("dba_name")
        if error is None
        else approx_count_distinct("dba_name", error)
    )
    agg_exprs = (count("*").alias("row_count"), facility_count.alias("num_facilities"))
    zip_counts = (
        inspections.groupBy("zip")
        .agg(*agg_exprs)
        .select(lit("zip").alias("level"), "*")
    )
    return zip_counts.union(
        inspections.agg(*agg_exprs).select(lit(ALL_SELECTION), lit(""), "*")
    )


def extract_geojson_zips(geojson_files: DataFrame) -> DataFrame:
    """Extract the distinct ZIPs from GeoJSON features, ignoring files that are not valid JSON."""
    zips = parse_json_object(col("content"), GEOJSON_SCHEMA)["features"]["properties"][
        "zip"
    ]
    return geojson_files.select(
        explode(distinct_json_strings(zips)).alias("zip")
    ).distinct()


def _select_density_metrics(counts: DataFrame, *leading_cols: str) -> DataFrame:
    total_violations = col(COUNT_COLUMN)
    num_facilities = col("num_facilities")
    return counts.select(
        *leading_cols,
        zero_if_null(total_violations).alias("total_violations"),
        zero_if_null(when(total_violations > 0, num_facilities)).alias(
            "num_facilities"
        ),
        zero_if_null(rounded_ratio(total_violations, num_facilities, 2)).alias(
            "violations_per_facility"
        ),
    )


def compute_zip_density(inspections: DataFrame, map_zips: DataFrame) -> DataFrame:
    """Compute total and per-facility violations for every selection and every ZIP in either input.

    The map needs a value for each area, so ZIPs without violations are zero-filled. The output has one row per
    ZIP and selection in use, regardless of the number of inspections.
    """
    counts = selection_counts(inspections, "zip")
    selections = counts.filter(col(COUNT_COLUMN) > 0).agg(
        array_union(collect_set("selection"), array(lit(ALL_SELECTION)))
    )
    zip_selection_grid = (
        count_facilities_per_zip(inspections)
        .join(map_zips.withColumn("on_map", lit(True)), "zip", "full")
        .fillna({"on_map": False})
        .withColumn("selections", selections.scalar())
        .withColumn("selection", explode("selections"))
    )
    return _select_density_metrics(
        zip_selection_grid.join(counts, ["selection", "zip"], "left"),
        "selection",
        "zip",
        "on_map",
    )


def get_top_zips(inspections: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` ZIPs with the most violations for each selection, with their violations per facility."""
    ranked_df = top_n_per_group(
        selection_counts(inspections, "zip"),
        ["selection"],
        [desc(COUNT_COLUMN), "zip"],
        n,
    )
    return _select_density_metrics(
        ranked_df.join(count_facilities_per_zip(inspections), "zip"),
        "selection",
        "rank",
        "zip",
    )
