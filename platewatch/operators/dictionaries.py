"""Mapping tables from distinct raw values to cleaned values, used to review the cleaning rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from platewatch import rules
from platewatch.functions import categories, text
from platewatch.functions.similarity import find_closest_word
from platewatch.operators.rows import with_column_evaluated_once


def _count_by_value(raw: DataFrame, column: str) -> DataFrame:
    return (
        raw.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("records"))
    )


def build_city_mapping(
    raw: DataFrame,
    vocabulary: Sequence[str] = rules.CITY_VOCABULARY,
    threshold: float = rules.CITY_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Map each raw city to its canonical name and its similarity to the closest known city."""
    normalized = categories.normalize_city(col("city"))
    matched = with_column_evaluated_once(
        _count_by_value(raw, "city"), "best", find_closest_word(normalized, vocabulary)
    )
    return matched.select(
        col("city").alias("raw_city"),
        when(col("best.similarity") >= threshold, col("best.word"))
        .otherwise(normalized)
        .alias("city"),
        "best.similarity",
        "records",
    )


def build_facility_mapping(
    raw: DataFrame, keywords: text.KeywordRules = rules.FACILITY_KEYWORDS
) -> DataFrame:
    """Map each raw facility type to its category."""
    category = categories.facility_category(col("normalized"), keywords)
    return (
        _count_by_value(raw, "facility_type")
        .withColumn("normalized", text.normalize(col("facility_type")))
        .select("facility_type", category.alias("facility_category"), "records")
    )


def build_inspection_type_mapping(raw: DataFrame) -> DataFrame:
    """Map each raw inspection type to its family and its complaint and re-inspection flags."""
    raw_type = col("inspection_type")
    normalized = col("normalized")
    return (
        _count_by_value(raw, "inspection_type")
        .withColumns(
            {"key": text.match_key(raw_type), "normalized": text.normalize(raw_type)}
        )
        .select(
            "inspection_type",
            categories.classify_inspection_type(col("key")).alias("family"),
            categories.is_complaint_based(normalized).alias("is_complaint_based"),
            categories.is_complaint(normalized).alias("is_complaint"),
            categories.is_reinspection(normalized).alias("is_reinspection"),
            "records",
        )
    )
