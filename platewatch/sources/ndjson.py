"""Newline-delimited JSON: file-level validation, schema inference and typed parsing."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    current_timestamp,
    explode,
    from_json,
    regexp_replace,
    schema_of_variant_agg,
    split,
    when,
)
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from platewatch.functions.choices import first_match
from platewatch.functions.dates import parse_iso_date
from platewatch.functions.documents import STRICT_JSON_OPTIONS, is_json_object
from platewatch.functions.text import is_blank
from platewatch.operators.rows import collect_bounded, with_column_evaluated_once
from platewatch.operators.skew import distinct_keys
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Inferred types that are preserved as column types. Other or mixed types are stored as JSON strings.
_SCALAR_TYPES = ("BIGINT", "DOUBLE", "BOOLEAN", "STRING")
_SUPPORTED_TYPES = (*_SCALAR_TYPES, *(f"ARRAY<{name}>" for name in _SCALAR_TYPES))


def scan_lines(
    spark: SparkSession, paths: Sequence[str], **options: str | bool
) -> DataFrame:
    """Read files into one row per `line`, with the full path as `file_name`. Large files are split across tasks."""
    lines_df = spark.read.options(**options).text(list(paths), recursiveFileLookup=True)
    return lines_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line")
    )


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file's `content` into one row per `line`, keeping its `file_name`."""
    return files_df.select("file_name", explode(split("content", "\n")).alias("line"))


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add an `is_sound` column indicating whether `line` is a single valid JSON object (null for blank lines)."""
    return lines_df.withColumn(
        "is_sound", when(~is_blank(col("line")), is_json_object(col("line")))
    )


def find_invalid_files(validated_df: DataFrame) -> DataFrame:
    """Return the `file_name` and `reason` for each file that is entirely blank or contains a malformed line."""
    file_status_df = validated_df.groupBy("file_name").agg(
        bool_and("is_sound").alias("sound")
    )
    reason = first_match(
        [(col("sound").isNull(), "empty"), (~col("sound"), "malformed")]
    )
    return file_status_df.select("file_name", reason.alias("reason")).dropna()


def skip_invalid_files(validated_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the non-blank lines of valid files, and log invalid files to the `skipped_files` table."""
    invalid_files_df = warehouse.table("skipped_files").append(
        find_invalid_files(validated_df).withColumn("at", current_timestamp())
    )
    non_blank_df = validated_df.filter(col("is_sound").isNotNull()).drop("is_sound")
    skipped_count = invalid_files_df.count()
    if not skipped_count:
        return non_blank_df
    log.warning("%d files are skipped; see the table skipped_files", skipped_count)
    return non_blank_df.join(
        distinct_keys(invalid_files_df, "file_name"), "file_name", "left_anti"
    )


def infer_extra_fields(
    lines_df: DataFrame, declared_fields: Sequence[str]
) -> dict[str, str]:
    """Return the inferred SQL type of each undeclared top-level field found in any line."""
    parsed_df = lines_df.select(
        from_json("line", "map<string, variant>", STRICT_JSON_OPTIONS).alias("fields")
    )
    extra_fields_df = parsed_df.select(explode("fields").alias("name", "value")).filter(
        ~col("name").isin(*declared_fields)
    )
    inferred_type = regexp_replace(
        schema_of_variant_agg("value"), r"DECIMAL\(\d+,\d+\)", "DOUBLE"
    )
    return dict(
        collect_bounded(extra_fields_df.groupBy("name").agg(inferred_type), "fields")
    )


def resolve_column_type(
    inferred_type: str, existing_type: DataType | None = None
) -> DataType:
    """Return the narrowest type compatible with both the inferred type and the existing column type."""
    new_type = inferred_type if inferred_type in _SUPPORTED_TYPES else "STRING"
    old_type = (
        new_type if existing_type is None else existing_type.simpleString().upper()
    )
    if (
        new_type == old_type
        or inferred_type == "VOID"
        or (inferred_type == "ARRAY<VOID>" and old_type.startswith("ARRAY"))
    ):
        return DataType.fromDDL(old_type)
    widened_types = {
        type_name.replace("BIGINT", "DOUBLE") for type_name in (old_type, new_type)
    }
    return DataType.fromDDL(
        widened_types.pop() if len(widened_types) == 1 else "STRING"
    )


def column_names(
    fields: Iterable[str], existing_columns: Sequence[str]
) -> dict[str, str]:
    """Map JSON fields to column names. In a collision, existing columns take precedence, then lowercase spellings.

    Spark column names are case-insensitive. A field that differs from another name only by case, or is named
    `file_name`, is therefore suffixed with a checksum of its name, which is stable across loads.
    """
    canonical_names = {name.lower(): name for name in existing_columns} | {
        "file_name": None
    }
    field_to_column = {}
    for field in sorted(fields, key=lambda name: (name.lower(), name.swapcase())):
        is_canonical = canonical_names.setdefault(field.lower(), field) == field
        field_to_column[field] = (
            field if is_canonical else f"{field}_{zlib.crc32(field.encode()):08x}"
        )
    return field_to_column


def parse_lines(lines_df: DataFrame, columns: Mapping[str, StructField]) -> DataFrame:
    """Parse JSON lines into the given typed columns, keeping `file_name`. Missing and mistyped values are null."""
    is_date = {
        field: column.dataType == DateType() for field, column in columns.items()
    }
    read_types = {
        field: StringType() if is_date[field] else column.dataType
        for field, column in columns.items()
    }
    record = from_json(
        "line",
        StructType(
            [StructField(*name_and_type) for name_and_type in read_types.items()]
        ),
        STRICT_JSON_OPTIONS,
    )
    renamed_record = record.cast(
        StructType(
            [
                StructField(columns[field].name, data_type)
                for field, data_type in read_types.items()
            ]
        )
    )

    def extract_field(field: str) -> Column:
        value = col("record")[columns[field].name]
        return (parse_iso_date(value) if is_date[field] else value).alias(
            columns[field].name
        )

    return with_column_evaluated_once(lines_df, "record", renamed_record).select(
        "file_name", *map(extract_field, columns)
    )
