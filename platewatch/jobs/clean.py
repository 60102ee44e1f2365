"""Clean committed raw chunks and publish one batch per run date."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from platewatch.jobs.stage_log import logged_stage
from platewatch.operators.cleaning import (
    CLEANED_COLUMNS,
    STANDARD,
    RuleSet,
    clean_records,
)
from platewatch.operators.manifests import committed_records, missing_chunks
from platewatch.operators.rows import union_all
from platewatch.sources import files
from platewatch.sources.inputs import (
    validate_run_dates,
    count_by_run_date,
    filter_by_run_dates,
)
from platewatch.sources.warehouse import Output, Warehouse

log = logging.getLogger(__name__)


def clean_table(
    raw_df: DataFrame, warehouse: Warehouse, rule_set: RuleSet = STANDARD
) -> DataFrame:
    """Clean all records as one batch, overwrite `cleaned_inspections` and log the dropped row counts."""
    drop_metrics = Observation()
    cleaned_df = clean_records(raw_df, rule_set, drops=drop_metrics).select(
        *CLEANED_COLUMNS
    )
    written_df = warehouse.table("cleaned_inspections").replace(cleaned_df)
    log.info("rows per cleaning rule: %s", drop_metrics.get)
    return written_df


def _get_batch_output(warehouse: Warehouse, file_format: str, run_date: str) -> Output:
    return warehouse.output(f"cleaned/{file_format}/batches/{run_date}")


def _publish_batches(
    df: DataFrame, warehouse: Warehouse, file_format: str, run_dates: list[str]
) -> dict[str, int]:
    """Write all dates in one partitioned write, then commit a manifest per date, including dates with no rows.

    Returns the file count per date.
    """
    output_dir = warehouse.output(f"cleaned/{file_format}").new_folder()
    writer = df.withColumn("batch", col("run_date")).write.partitionBy("batch")
    writer.format(file_format).option("ignoreNullFields", False).save(output_dir)
    schema = df.schema.toNullable().toDDL()
    file_counts = {}
    for run_date in run_dates:
        partition_dir = f"{output_dir}/batch={run_date}"
        paths = [
            f"{partition_dir}/{name}"
            for name in files.list_names(warehouse.spark, partition_dir)
        ]
        manifest = {
            "date": run_date,
            "files": paths,
            "schema": schema,
            "upload_complete": True,
        }
        _get_batch_output(warehouse, file_format, run_date).commit(manifest)
        file_counts[run_date] = len(paths)
    return file_counts


def clean_batches(
    raw_df: DataFrame,
    manifests_df: DataFrame,
    warehouse: Warehouse,
    run_dates: Iterable[str] | None = None,
    rule_set: RuleSet = STANDARD,
    stamps: Mapping[str, int] | None = None,
) -> DataFrame:
    """Clean the committed records for each run date (default: all) and publish them as Parquet and NDJSON.

    A rerun overwrites only the given dates. Chunks listed in a manifest but missing from the raw data are appended
    to `missing_chunks`. `stamps` are stored with each date's completion event. Returns the published rows.
    """
    target_dates = (
        list(count_by_run_date(raw_df))
        if run_dates is None
        else validate_run_dates(run_dates)
    )
    records_df = filter_by_run_dates(raw_df, target_dates)
    drop_metrics = Observation()
    cleaned_df = clean_records(
        committed_records(records_df, manifests_df),
        rule_set,
        ["run_date"],
        drop_metrics,
    )
    if not target_dates:
        return cleaned_df

    with logged_stage(warehouse, "clean") as stage_metadata:
        missing_df = warehouse.table("missing_chunks").append(
            missing_chunks(records_df, filter_by_run_dates(manifests_df, target_dates))
        )
        missing_counts = count_by_run_date(missing_df)
        parquet_file_counts = _publish_batches(
            cleaned_df, warehouse, "parquet", target_dates
        )
        published_df = read_batches(warehouse, batch_manifests(warehouse, target_dates))
        json_file_counts = _publish_batches(
            published_df, warehouse, "json", target_dates
        )
        log.info(
            "rows per cleaning rule: %s; missing chunks per date: %s",
            drop_metrics.get,
            missing_counts,
        )
        for run_date in target_dates:
            stage_metadata[run_date] = {
                "parquet_files": parquet_file_counts[run_date],
                "json_files": json_file_counts[run_date],
                "missing_chunks": missing_counts.get(run_date, 0),
                "stamp": (stamps or {}).get(run_date),
            }
    return published_df


def batch_manifests(
    warehouse: Warehouse,
    run_dates: Iterable[str] | None = None,
    file_format: str = "parquet",
) -> list[dict[str, Any]]:
    """Read the manifests for the given run dates (default: all), skipping missing, malformed or incomplete ones."""
    if run_dates is None:
        run_dates = files.list_names(
            warehouse.spark, _get_batch_output(warehouse, file_format, "").path
        )
    complete_manifests = []
    for run_date in validate_run_dates(run_dates):
        try:
            manifest = _get_batch_output(warehouse, file_format, run_date).manifest()
        except (FileNotFoundError, ValueError):
            manifest = {}
        if manifest.get("upload_complete") is True:
            complete_manifests.append(manifest)
        else:
            log.warning(
                "the %s batch of %s has no complete manifest", file_format, run_date
            )
    return complete_manifests


def read_batches(
    warehouse: Warehouse,
    manifests: list[dict[str, Any]],
    file_format: str = "parquet",
    without: Iterable[str] = (),
) -> DataFrame:
    """Read the files listed in one or more manifests, merging schemas and dropping the columns in `without`."""
    paths_by_schema = defaultdict(list)
    for manifest in manifests:
        paths_by_schema[manifest["schema"]] += manifest["files"]
    dfs = (
        warehouse.spark.read.load(paths, file_format, schema)
        for schema, paths in paths_by_schema.items()
    )
    return union_all(df.drop(*without) for df in dfs)
