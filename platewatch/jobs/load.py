"""Load published batches and NDJSON files into warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from platewatch import schemas
from platewatch.jobs.clean import batch_manifests, read_batches
from platewatch.jobs.stage_log import logged_stage
from platewatch.operators.rows import (
    first_per_key,
    next_load_id,
    union_all,
    exclude_known_keys,
)
from platewatch.operators.skew import distinct_keys, semi_join_keys
from platewatch.sources import ndjson
from platewatch.sources.inputs import run_date_predicate
from platewatch.sources.warehouse import Warehouse

INSPECTIONS_TABLE = "stored_inspections"


def load_batches(
    warehouse: Warehouse,
    run_dates: Iterable[str] | None = None,
    replace: bool = True,
    full_reload: bool = False,
    stamps: Mapping[str, int] | None = None,
) -> int | None:
    """Load the cleaned batches for the given dates (all if None) into the inspections table in a single commit.

    With `replace`, each non-empty batch overwrites its date partition, which also clears any partial load.
    IDs that remain in the table are skipped, and IDs duplicated across batches are taken from the earliest batch.
    `full_reload` truncates the table first. Returns the `load_id` of the new rows, or None if no batch has data.
    """
    table = (
        warehouse.table(INSPECTIONS_TABLE)
        .create(schemas.TABLE_SCHEMAS[INSPECTIONS_TABLE])
        .partitioned_by("run_date")
    )
    manifests = batch_manifests(warehouse, run_dates)
    if full_reload:
        table.truncate()
    with logged_stage(warehouse, "load") as stage_stats:
        for manifest in manifests:
            stage_stats[manifest["date"]] = {
                "files": len(manifest["files"]),
                "stamp": (stamps or {}).get(manifest["date"]),
            }
        non_empty_dates = [
            manifest["date"] for manifest in manifests if manifest["files"]
        ]
        if not non_empty_dates:
            return None

        batches = read_batches(warehouse, manifests, without=["record_no"])
        retained_df = (
            table.read().filter(~run_date_predicate(non_empty_dates))
            if replace
            else table.read()
        )
        existing_df = semi_join_keys(retained_df, batches, "inspection_id")
        load_id = next_load_id(retained_df)
        new_df = exclude_known_keys(
            first_per_key(batches, ["inspection_id"], "run_date"),
            existing_df,
            "inspection_id",
        )
        output_df = new_df.withColumn("load_id", lit(load_id).cast("bigint"))
        if replace:
            table.replace_partitions(output_df, non_empty_dates)
        else:
            table.append(output_df)
        return load_id


def _widen_column(field: StructField, target_type: DataType) -> Column:
    column = col("`" + field.name.replace("`", "``") + "`")
    return (
        to_json(column)
        if isinstance(field.dataType, ArrayType) and target_type == StringType()
        else column.cast(target_type)
    )


def load_ndjson(
    lines: DataFrame, warehouse: Warehouse, table_name: str = "inspection_rows"
) -> DataFrame:
    """Append the lines of files that have not been loaded yet, and return the full table.

    The schema evolves: new fields become nullable columns. If later values do not fit such a column, the table is
    rewritten once with a wider type (integers to doubles, anything else to JSON strings). Empty and malformed files
    are skipped entirely and reported.
    """
    table = warehouse.table(table_name).create(
        f"file_name string, {schemas.CLEAN_ROW_SCHEMA}"
    )
    existing_df = table.read()
    base_schema = StructType.fromDDL(schemas.CLEAN_ROW_SCHEMA)
    new_lines = lines.join(
        distinct_keys(existing_df, "file_name"), "file_name", "left_anti"
    )
    valid_lines = ndjson.skip_invalid_files(ndjson.validate_lines(new_lines), warehouse)

    inferred_fields = ndjson.infer_extra_fields(valid_lines, base_schema.names)
    existing_fields = {field.name: field for field in existing_df.schema}
    target_fields = {field.name: field for field in base_schema}
    widened_cols = {}
    for field, col_name in ndjson.column_names(
        inferred_fields, existing_df.columns
    ).items():
        existing_type = (
            existing_fields[col_name].dataType if col_name in existing_fields else None
        )
        target_fields[field] = StructField(
            col_name, ndjson.resolve_column_type(inferred_fields[field], existing_type)
        )
        if existing_type not in (None, target_fields[field].dataType):
            widened_cols[col_name] = _widen_column(
                existing_fields[col_name], target_fields[field].dataType
            )
    new_df = ndjson.parse_lines(valid_lines, target_fields)
    if widened_cols:
        table.replace(union_all([existing_df.withColumns(widened_cols), new_df]))
    else:
        table.append(new_df)
    return table.read()
