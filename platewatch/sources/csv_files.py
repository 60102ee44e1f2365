"""Read and write quoted CSV with a header row, using options that round-trip values exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_csv
from pyspark.sql.types import StructType

from platewatch.functions.text import split_non_empty_lines
from platewatch.sources import files

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An unquoted empty field is always read as null. Setting a different null marker preserves `""` as an empty string.
_UNUSED_NULL_MARKER = "<no value in this CSV field>"


def write_csv(df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new directory, in parallel."""
    df.write.options(header=True, **CSV_OPTIONS).partitionBy(*partition_by).csv(
        output_dir
    )


def write_single_csv_file(
    df: DataFrame, output_dir: str, file_name: str, sort_col: str
) -> None:
    """Write a bounded-size report as a single named file in a new directory, sorting by and then dropping `sort_col`."""
    write_csv(
        df.repartition(1).sortWithinPartitions(sort_col).drop(sort_col), output_dir
    )
    (part_file,) = files.list_names(df.sparkSession, output_dir)
    files.rename_new(
        df.sparkSession, f"{output_dir}/{part_file}", f"{output_dir}/{file_name}"
    )


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV with a header row, failing on any record that does not match the schema."""
    options = {
        "header": True,
        "multiLine": True,
        "nullValue": _UNUSED_NULL_MARKER,
        "mode": "FAILFAST",
        **CSV_OPTIONS,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def split_record_lines(content: Column) -> Column:
    """Split CSV text into its non-empty lines, excluding the header."""
    return F.filter(split_non_empty_lines(content), lambda _, index: index > 0)


def parse_record(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a CSV line by position into a struct of strings. Empty and missing fields are null."""
    return from_csv(
        line, ", ".join(f"{name} string" for name in field_names), CSV_OPTIONS
    )
