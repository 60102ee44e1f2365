"""Reader for raw chunks landed by an external extractor as `<root>/<date>/offset_<n>.json` with a `_manifest.json`."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    posexplode,
    regexp_extract,
    split,
    struct,
    unix_date,
)

from platewatch import schemas
from platewatch.functions.documents import STRICT_JSON_OPTIONS
from platewatch.operators.rows import create_small_df, with_column_evaluated_once
from platewatch.sources import files, ndjson
from platewatch.sources.inputs import validate_run_dates
from platewatch.sources.warehouse import Warehouse

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CHUNK_FILE_PATTERN = r"offset_([0-9]{1,18})\.json"


def _parse_manifest_chunks(manifest_json: str) -> set[str]:
    try:
        manifest = json.loads(manifest_json)
        file_names = manifest["files"] if manifest["upload_complete"] is True else []
        return {
            name
            for name in file_names
            if isinstance(name, str) and re.fullmatch(_CHUNK_FILE_PATTERN, name)
        }
    except (ValueError, KeyError, TypeError):
        return set()


def read_chunk_folders(
    root: str, warehouse: Warehouse, run_dates: Iterable[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the raw records and manifests for `run_dates` (all dates if None) as input for the cleaning job.

    Each date is one run. Only chunks listed in a complete manifest are read. Empty or malformed chunks are
    skipped entirely and logged in the warehouse. Spark's readers ignore file names that start with an
    underscore, so the manifests (one per date) are read directly on the driver.
    """
    spark = warehouse.spark
    if run_dates is None:
        run_dates = (
            name
            for name in files.list_names(spark, root)
            if re.fullmatch(_DATE_PATTERN, name)
        )
    manifest_rows, chunk_paths = [], []
    for run_date in validate_run_dates(run_dates):
        if files.exists(spark, f"{root}/{run_date}/_manifest.json"):
            manifest_json = files.read_text(spark, f"{root}/{run_date}/_manifest.json")
            chunk_names = _parse_manifest_chunks(manifest_json).intersection(
                files.list_names(spark, f"{root}/{run_date}")
            )
            manifest_rows.append((run_date, manifest_json))
            chunk_paths += [f"{root}/{run_date}/{name}" for name in sorted(chunk_names)]

    # A chunk holds a single page of records, so it is safe to read with wholetext, which lets us number its lines.
    lines_df = spark.read.text(chunk_paths, wholetext=True).select(
        col("_metadata.file_path").alias("file_name"),
        posexplode(split("value", "\n")).alias("index", "line"),
    )
    record = from_json("line", schemas.SOURCE_RECORD_SCHEMA, STRICT_JSON_OPTIONS)
    offset = (
        regexp_extract("file_name", f"{_CHUNK_FILE_PATTERN}$", 1)
        .cast("bigint")
        .alias("chunk_offset")
    )
    valid_lines_df = ndjson.skip_invalid_files(
        ndjson.validate_lines(lines_df), warehouse
    )
    records_df = with_column_evaluated_once(valid_lines_df, "record", record).select(
        struct(offset, "index").alias("record_no"),
        regexp_extract("file_name", f"({_DATE_PATTERN})/[^/]+$", 1)
        .cast("date")
        .alias("run_date"),
        offset,
        "record.*",
    )
    run_id = unix_date("run_date").cast("bigint")
    manifests_df = create_small_df(
        spark, manifest_rows, "run_date date, manifest string"
    )
    return records_df.withColumn("run_id", run_id), manifests_df.withColumn(
        "run_id", run_id
    )
