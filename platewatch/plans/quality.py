"""Data quality checks for tables, daily runs and stored reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platewatch import schemas
from platewatch.jobs.exports import export_csv
from platewatch.operators import monitoring, quality, report_checks
from platewatch.operators.manifests import audit_manifests
from platewatch.operators.rows import union_all
from platewatch.sources.inputs import read_bucket_folder, read_table
from platewatch.sources.warehouse import Warehouse

PROFILED_TABLES = ("raw_inspections", "inspection_events", "restaurant_profile")
TABLE_KEYS = {
    "raw_inspections": "inspection_id",
    "stored_inspections": "inspection_id",
    "inspection_events": "inspection_id",
    "restaurant_profile": "place_id",
}
CATEGORICAL_COLUMNS = {
    "stored_inspections": ("facility_category", "inspection_type", "results", "risk"),
    "restaurant_profile": ("business_status", "price_level"),
}
FILE_KEYS = {
    "raw_inspections": ("run_id", "chunk_offset"),
    "stored_inspections": ("load_id",),
}


def _union_table_audits(audits: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in audits.items()
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and nulls of every column in the raw and modelling tables."""
    return _union_table_audits(
        {
            name: quality.null_profile(read_table(spark, data_dir, name))
            for name in PROFILED_TABLES
        }
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw and stored tables, and report whether their rows are identical or conflicting."""
    audits = {
        name: quality.repeated_keys(read_table(spark, data_dir, name), key)
        for name, key in TABLE_KEYS.items()
    }
    return _union_table_audits(audits)


def repeated_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all profile rows with a duplicate `place_id` for side-by-side comparison."""
    return quality.rows_sharing_a_key(
        read_table(spark, data_dir, "restaurant_profile"), "place_id"
    )


def uncontested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records conservatively, dropping IDs with conflicting versions rather than choosing one."""
    records_df = read_table(spark, data_dir, "raw_inspections").select(
        *schemas.RETAINED_FIELDS
    )
    return quality.uncontested_rows(records_df, "inspection_id")


def cardinality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much normalization reduces the cardinality of each raw text column."""
    return quality.cardinality_audit(read_table(spark, data_dir, "raw_inspections"))


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of each value in the main categorical columns."""
    return union_all(
        quality.value_distribution(read_table(spark, data_dir, name), columns)
        for name, columns in CATEGORICAL_COLUMNS.items()
    )


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's manifest against the chunks actually written."""
    manifests_df = read_table(spark, data_dir, "batch_manifests")
    return audit_manifests(read_table(spark, data_dir, "raw_inspections"), manifests_df)


def chunk_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction dashboard's time series for the last 24 hours of metrics."""
    return monitoring.chunk_dashboard_metrics(
        read_table(spark, data_dir, "chunk_metrics")
    )


def run_stage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's stage durations and the stage to resume from."""
    return monitoring.run_status(read_table(spark, data_dir, "stage_events"))


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and last update time of each folder and inspection table."""
    folders_df = monitoring.folder_freshness(
        read_table(spark, data_dir, "bucket_files")
    )
    table_dfs = (
        monitoring.table_freshness(read_table(spark, data_dir, name), name, key)
        for name, key in FILE_KEYS.items()
    )
    return union_all([folders_df, *table_dfs])


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored risk report against its configuration, and export the results as CSV."""
    reports_df, configs_df = (
        read_bucket_folder(spark, data_dir, folder)
        for folder in ("reports", "report_configs")
    )
    results_df = report_checks.validate_reports(reports_df, configs_df)
    return export_csv(results_df, Warehouse.scratch(spark, "validate"), "report_checks")


def diff_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the two runs of each stored report."""
    return report_checks.diff_runs(read_bucket_folder(spark, data_dir, "reports"))
