"""Ingestion queries that extract, clean and load API pages into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from platewatch.jobs import clean, extract, load
from platewatch.jobs.ingest import ingest
from platewatch.operators.pages import summarize_page_lines
from platewatch.operators.rows import next_load_id
from platewatch.sources.inputs import read_bucket_folder, read_raw_records, read_table
from platewatch.sources.ndjson import split_lines
from platewatch.sources.warehouse import Warehouse


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's pages as committed chunks. Return the outcome of each page reached during pagination."""
    warehouse = Warehouse.scratch(spark, "extract")
    extract.extract_pages(read_table(spark, data_dir, "api_pages"), warehouse)
    return extract.read_page_status(warehouse).drop("run_date")


def convert_pages_to_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each successful page response as NDJSON. Return one row per line read back."""
    lines_df = extract.convert_pages(
        read_table(spark, data_dir, "api_pages"), Warehouse.scratch(spark, "convert")
    )
    return summarize_page_lines(lines_df)


def _clean_all_dates(data_dir: str, warehouse: Warehouse) -> DataFrame:
    manifests_df = read_table(warehouse.spark, data_dir, "batch_manifests")
    return clean.clean_batches(
        read_raw_records(warehouse.spark, data_dir), manifests_df, warehouse
    )


def clean_committed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and publish each run date's committed chunks. Return one published row per run date and inspection."""
    return _clean_all_dates(data_dir, Warehouse.scratch(spark, "clean")).select(
        "run_date",
        "inspection_id",
        "record_no",
        "dba_name",
        "city",
        "zip",
        "inspection_date",
        "results",
        "facility_category",
        "violation_codes",
        "violation_count",
    )


def load_inspections_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned batches into the existing inspections table. Return the full table with new rows flagged."""
    warehouse = Warehouse.scratch(spark, "load").start_from(
        data_dir, load.INSPECTIONS_TABLE
    )
    batches_df = _clean_all_dates(data_dir, warehouse)
    load_id = load.load_batches(warehouse)
    df = (
        warehouse.table(load.INSPECTIONS_TABLE)
        .read()
        .unionByName(batches_df.limit(0), allowMissingColumns=True)
    )
    return df.select(
        "inspection_id",
        "run_date",
        "dba_name",
        "zip",
        "inspection_date",
        "results",
        "violation_codes",
        "violations",
        "violation_count",
        col("load_id").eqNullSafe(load_id).alias("is_new"),
    )


def load_ndjson_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load NDJSON files with different schemas into one table. Return one row per loaded line."""
    lines_df = split_lines(read_bucket_folder(spark, data_dir, "clean_rows"))
    loaded_df = load.load_ndjson(lines_df, Warehouse.scratch(spark, "load-ndjson"))
    optional_dtypes = {"ward": "bigint", "follow_up": "boolean"}
    non_array_cols = {
        name for name, dtype in loaded_df.dtypes if not dtype.startswith("array")
    }
    optional_cols = (
        (col(name) if name in non_array_cols else lit(None)).try_cast(dtype).alias(name)
        for name, dtype in optional_dtypes.items()
    )
    return loaded_df.select(
        "file_name",
        "inspection_id",
        "dba_name",
        "zip",
        "inspection_date",
        "results",
        "violation_codes",
        *optional_cols,
    )


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, clean and load all runs. Return one row per newly inserted inspection."""
    warehouse = Warehouse.scratch(spark, "ingest").start_from(
        data_dir, load.INSPECTIONS_TABLE
    )
    table = warehouse.table(load.INSPECTIONS_TABLE)
    is_new = col("load_id") >= next_load_id(table.read())
    ingest(read_table(spark, data_dir, "api_pages"), warehouse)
    inserted_df = table.read().filter(is_new)
    return inserted_df.select(
        "inspection_id",
        "run_date",
        "dba_name",
        "address",
        "city",
        "zip",
        "inspection_date",
        "risk",
        "results",
        "facility_category",
        "violation_codes",
    )
