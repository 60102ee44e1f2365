"""Queries that clean raw records and show the effect of individual cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewatch import schemas
from platewatch.functions.codes import header_codes
from platewatch.jobs.clean import clean_table
from platewatch.operators import cleaning, dictionaries
from platewatch.sources.inputs import read_raw_records, read_table
from platewatch.sources.warehouse import Warehouse


def clean_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-column table of validated, deduplicated and normalised inspections."""
    return clean_table(
        read_raw_records(spark, data_dir), Warehouse.scratch(spark, "clean")
    )


def clean_inspections_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean inspections strictly: strip punctuation, map types to families, keep ZIP digits and range-check coordinates."""
    leading_cols = ("inspection_id", "dba_name", "facility_type", "facility_category")
    remaining_cols = (
        name for name in schemas.RETAINED_FIELDS if name not in leading_cols
    )
    cleaned_df = cleaning.clean_records(
        read_raw_records(spark, data_dir), cleaning.STRICT
    )
    return cleaned_df.select(*leading_cols, *remaining_cols, "violation_codes")


def clean_inspections_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean inspections with the legacy rules, flagging rows where the header parser extracts different codes."""
    return cleaning.compare_code_parsers(read_raw_records(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, dropped and output row counts for each of the seven cleaning rules."""
    return cleaning.cleaning_funnel(read_raw_records(spark, data_dir))


def canonicalize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw city spelling to its canonical name."""
    return dictionaries.build_city_mapping(
        read_table(spark, data_dir, "raw_inspections")
    )


def categorize_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-text facility type to its category."""
    return dictionaries.build_facility_mapping(
        read_table(spark, data_dir, "raw_inspections")
    )


def classify_inspection_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-text inspection type to its family and its complaint and re-inspection flags."""
    return dictionaries.build_inspection_type_mapping(
        read_table(spark, data_dir, "raw_inspections")
    )


def parse_violation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the violation codes, their count and the 13 flags from every raw record, including invalid ones."""
    codes = header_codes(col("violations")).alias("violation_codes")
    return cleaning.with_violation_features(
        read_table(spark, data_dir, "raw_inspections").select("record_no", codes)
    )
