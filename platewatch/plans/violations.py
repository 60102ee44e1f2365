"""Violation analytics queries over the stored inspections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs import views
from platewatch.jobs.exports import export_slice
from platewatch.operators import cooccurrence, tiers, violations, zip_codes
from platewatch.operators.violations import COUNT_COLUMN
from platewatch.sources.inputs import read_bucket_folder, read_table
from platewatch.sources.warehouse import Warehouse


def _read_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_inspections")


def _read_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "violation_code_sheet")


def top_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most cited violation codes with their descriptions."""
    return violations.top_violations(
        _read_inspections(spark, data_dir), _read_code_lookup(spark, data_dir)
    )


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per code and add each code's dashboard label."""
    counts_df = violations.code_counts(_read_inspections(spark, data_dir))
    return violations.with_label(
        counts_df, _read_code_lookup(spark, data_dir), "Unknown"
    )


def violations_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per code and facility category, with code labels."""
    return violations.with_label(
        violations.category_counts(_read_inspections(spark, data_dir)),
        _read_code_lookup(spark, data_dir),
    )


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by facility category, per code and overall."""
    counts_df = violations.selection_counts(
        _read_inspections(spark, data_dir), "facility_category"
    )
    return counts_df.select("selection", "facility_category", COUNT_COLUMN)


def top_category_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility category with the most violations, per code and overall."""
    return violations.get_top_category(_read_inspections(spark, data_dir))


def violations_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per code and ZIP."""
    return violations.code_counts(_read_inspections(spark, data_dir), "zip")


def violations_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per code, business name, ZIP and facility category."""
    return violations.code_counts(
        _read_inspections(spark, data_dir), *violations.BUSINESS_KEY
    )


def facility_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per code and site, with coordinates and code labels."""
    counts_df = violations.site_counts(_read_inspections(spark, data_dir))
    labelled_df = violations.with_label(
        counts_df, _read_code_lookup(spark, data_dir), "Unknown"
    )
    return labelled_df.select(
        *violations.SITE_KEY, "code", "description", "code_description", COUNT_COLUMN
    )


def top_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 sites with the most violations, per code and overall."""
    return violations.get_top_sites(_read_inspections(spark, data_dir))


def monthly_violation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by calendar month, per code and overall."""
    return violations.compute_monthly_trends(
        _read_inspections(spark, data_dir), _read_code_lookup(spark, data_dir)
    )


def code_failure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's high-risk rate and failure rate, and flag critical codes."""
    return violations.compute_failure_stats(_read_inspections(spark, data_dir))


def handwashing_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspections with a handwashing violation, grouped by inspection result."""
    return violations.count_handwashing_by_result(_read_inspections(spark, data_dir))


def violation_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inspections in which each pair of codes co-occurs."""
    return cooccurrence.count_code_pairs(_read_inspections(spark, data_dir))


def top_violation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts among the ten most cited codes, with descriptions and labels for both codes."""
    inspections_df = _read_inspections(spark, data_dir)
    return cooccurrence.top_code_pairs(
        inspections_df,
        violations.code_counts(inspections_df),
        _read_code_lookup(spark, data_dir),
    )


def cooccurrence_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric co-occurrence matrix of the ten most cited codes, one row per cell."""
    return cooccurrence.heatmap_cells(top_violation_pairs(spark, data_dir))


def zip_violation_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and per-facility violations for every ZIP in the inspections or GeoJSON, per code and overall."""
    geojson_zips_df = zip_codes.extract_geojson_zips(
        read_bucket_folder(spark, data_dir, "maps")
    )
    return zip_codes.compute_zip_density(
        _read_inspections(spark, data_dir), geojson_zips_df
    )


def top_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five ZIPs with the most violations, per code and overall."""
    return zip_codes.get_top_zips(_read_inspections(spark, data_dir))


def facilities_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of businesses, per ZIP and overall."""
    return zip_codes.compute_facility_counts(_read_inspections(spark, data_dir))


def approx_facilities_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of businesses, per ZIP and overall, to about 1% without shuffling their names."""
    return zip_codes.compute_facility_counts(
        _read_inspections(spark, data_dir), error=0.01
    )


def violation_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inspection with its business's total violation count and tertile (low, medium or high)."""
    return tiers.inspection_tiers(_read_inspections(spark, data_dir))


def approx_tier_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the violation count thresholds between tiers, overall and per facility category."""
    return tiers.estimate_cuts(_read_inspections(spark, data_dir))


def build_violation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the code lookup table from CSV, create the nine views and return one summary row per view."""
    warehouse = Warehouse.scratch(spark, "views")
    code_lookup_df = views.load_code_sheet(
        views.export_code_sheet(_read_code_lookup(spark, data_dir), warehouse),
        warehouse,
    )
    return views.summarize_views(
        spark, views.create_views(_read_inspections(spark, data_dir), code_lookup_df)
    )


def export_inspection_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 2024 restaurant inspections that cite code 38 to CSV and return the rows read back from the export."""
    date_range = (date(2024, 1, 1), date(2024, 12, 31))
    filtered_df = violations.filter_inspections(
        _read_inspections(spark, data_dir), *date_range, category="restaurant", code=38
    )
    return export_slice(filtered_df, Warehouse.scratch(spark, "export"))
