"""Readers for the input tables, each stored as `<data_dir>/<name>.parquet` and read with its declared schema."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, element_at, expr, split

from platewatch import schemas
from platewatch.sources import files


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records after validating that the files contain every source field.

    A declared schema alone would read a dropped field as null, and cleaning would then reject every record.
    """
    schemas.require_columns(
        spark.read.parquet(get_table_path(data_dir, "raw_inspections")),
        schemas.SOURCE_FIELDS,
    )
    return read_table(spark, data_dir, "raw_inspections")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = get_table_path(data_dir, table_name)
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        get_table_path(data_dir, f"{{{table_name}}}")
        if files.is_file(spark, path)
        else path
    )


def read_bucket_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Return the `file_name` and `content` of the text files in one folder of the `bucket_files` table."""
    return (
        read_table(spark, data_dir, "bucket_files")
        .filter(col("folder") == folder)
        .select("file_name", "content")
    )


def read_text_files(
    spark: SparkSession, input_dir: str, pattern: str = "*"
) -> DataFrame:
    """Recursively read a directory's non-empty text files into the schema of the `bucket_files` table."""
    files_df = spark.read.text(
        input_dir, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(
        col("_metadata.file_name"),
        element_at(split("_metadata.file_path", "/"), -2).alias("folder"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("content"),
    )


def validate_run_dates(run_dates: Iterable[str]) -> list[str]:
    """Return the sorted, distinct run dates. Raise a ValueError if any is not a valid yyyy-MM-dd date."""
    distinct_dates = sorted(set(run_dates))
    for run_date in distinct_dates:
        try:
            is_valid = date.fromisoformat(run_date).isoformat() == run_date
        except ValueError:
            is_valid = False
        if not is_valid:
            raise ValueError(
                f"run date {run_date!r} is not a date in the form yyyy-MM-dd"
            )
    return distinct_dates


def run_date_predicate(run_dates: Iterable[str]) -> Column:
    """Return a predicate on the given run dates that can be pushed down to the scan."""
    return col("run_date").isin(
        [expr(f"DATE '{run_date}'") for run_date in validate_run_dates(run_dates)]
    )


def filter_by_run_dates(df: DataFrame, run_dates: Iterable[str] | None) -> DataFrame:
    """Filter `df` to the given run dates, or return it unchanged if `run_dates` is None."""
    return df if run_dates is None else df.filter(run_date_predicate(run_dates))


def count_by_run_date(df: DataFrame, condition: Column | None = None) -> dict[str, int]:
    """Return the row count for each run date in `df`, counting only rows that match `condition` if given."""
    counts_df = df.groupBy("run_date").agg(
        F.count("*") if condition is None else count_if(condition)
    )
    return {
        run_date.isoformat(): count for run_date, count in sorted(counts_df.collect())
    }
