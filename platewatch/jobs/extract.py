"""Extract fetched pages into committed NDJSON chunks."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, struct

from platewatch import schemas
from platewatch.functions.documents import count_json_objects
from platewatch.jobs.stage_log import logged_stage
from platewatch.operators import pages
from platewatch.operators.manifests import manifest_text
from platewatch.operators.rows import last_per_key, create_small_df
from platewatch.operators.skew import join_lookup, distinct_keys, semi_join_keys
from platewatch.session import materialize
from platewatch.sources import files, ndjson
from platewatch.sources.inputs import count_by_run_date, filter_by_run_dates
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MANIFESTS_TABLE = "run_manifests"
MANIFEST_SCHEMA = f"{schemas.TABLE_SCHEMAS['batch_manifests']}, next_offset bigint, upload_complete boolean, folder string"
METRICS_TABLE = "page_metrics"
LANDINGS_TABLE = "landings"
LANDING_SCHEMA = "run_date date, folder string"
ATTEMPT_KEY = ["run_id", "page_offset", "attempt"]


def _write_page_lines(responses: DataFrame, folder: str) -> None:
    pages.pages_to_ndjson(responses).write.partitionBy("run_date").text(folder)


def _land_records(
    attempts: DataFrame,
    attempt_keys: DataFrame,
    warehouse: Warehouse,
    batch: int | None = None,
) -> str:
    """Write the records for `attempt_keys` to a new folder and register its date partitions in the landings table."""
    folder = warehouse.output("landing").new_folder()
    _write_page_lines(
        attempts.join(
            distinct_keys(attempt_keys.toDF(*ATTEMPT_KEY), *ATTEMPT_KEY),
            ATTEMPT_KEY,
            "left_semi",
        ),
        folder,
    )
    partitions = (
        (name.removeprefix("run_date="), f"{folder}/{name}")
        for name in files.list_names(warehouse.spark, folder)
    )
    warehouse.table(LANDINGS_TABLE).append(
        create_small_df(warehouse.spark, partitions, LANDING_SCHEMA), batch
    )
    return folder


def _metrics(visited_pages: DataFrame) -> DataFrame:
    """Map visited pages to the `chunk_metrics` columns so that the monitors can read them."""
    is_failed = col("outcome") == "failed"
    return visited_pages.select(
        "run_id",
        col("page_offset").alias("chunk_offset"),
        "rows_extracted",
        lit(0).cast("bigint").alias("rows_dropped"),
        col("seconds").alias("chunk_duration_seconds"),
        (col("attempts") > 1).alias("delay_applied"),
        (is_failed & ~col("answered")).alias("fetch_skipped"),
        (is_failed & col("answered")).alias("write_skipped"),
        current_timestamp().alias("logged_at"),
        "run_date",
        "outcome",
        "attempts",
    )


def _build_manifests(stop_offsets: DataFrame, folder: str) -> DataFrame:
    manifest_col = manifest_text(
        col("run_date"), col("next_offset"), col("upload_complete")
    )
    manifests = stop_offsets.withColumns(
        {
            "written_at": current_timestamp(),
            "manifest": manifest_col,
            "folder": lit(folder),
        }
    )
    return manifests.drop("start", "capped")


def extract_pages(
    attempts: DataFrame,
    warehouse: Warehouse,
    run_dates: Iterable[str] | None = None,
    max_offset: int = 0,
) -> None:
    """Paginate through every incomplete run for the given dates (all if None) and land its records.

    Each run resumes from its last offset and advances by at most `max_offset` records (0 for no limit).
    The run manifests are written last. The batch number stays the same until then, so a retry after a crash
    overwrites the failed job's records and metrics, and nothing is landed or counted twice.
    """
    attempts = filter_by_run_dates(attempts, run_dates)
    with logged_stage(warehouse, "extract") as stage_stats:
        incomplete_runs = materialize(
            pages.find_incomplete_runs(attempts, run_manifests(warehouse))
        )
        if incomplete_runs.isEmpty():
            return
        attempts = semi_join_keys(attempts, incomplete_runs, "run_id")
        outcomes = materialize(pages.page_outcomes(attempts))
        stop_offsets = materialize(
            pages.find_stop_offsets(outcomes, incomplete_runs, max_offset)
        )
        batch = warehouse.table(MANIFESTS_TABLE).version()
        page_metrics = warehouse.table(METRICS_TABLE).append(
            _metrics(pages.get_visited_pages(outcomes, stop_offsets)), batch
        )
        has_landed = col("outcome") == "landed"
        attempt_keys = page_metrics.filter(has_landed).select(
            "run_id", "chunk_offset", "attempts"
        )
        folder = _land_records(attempts, attempt_keys, warehouse, batch)
        warehouse.table(MANIFESTS_TABLE).append(_build_manifests(stop_offsets, folder))
        stage_stats.update(
            {
                run_date: {"chunks": chunk_count}
                for run_date, chunk_count in count_by_run_date(
                    page_metrics, has_landed
                ).items()
            }
        )


def run_manifests(warehouse: Warehouse) -> DataFrame:
    """Return the latest manifest for each run, including the `next_offset` to resume from."""
    manifests = warehouse.table(MANIFESTS_TABLE).create(MANIFEST_SCHEMA).read()
    return last_per_key(
        manifests, ["run_id"], struct("next_offset", "upload_complete", "written_at")
    )


def read_page_status(warehouse: Warehouse) -> DataFrame:
    """Return each visited page with its latest outcome and whether its run is complete."""
    page_metrics = (
        warehouse.table(METRICS_TABLE)
        .create(f"{schemas.TABLE_SCHEMAS['chunk_metrics']}, {pages.PAGINATION_SCHEMA}")
        .read()
    )
    output_cols = (
        "run_id",
        col("chunk_offset").alias("page_offset"),
        "outcome",
        "attempts",
        "rows_extracted",
        "run_date",
    )
    sort_key = struct(col("outcome") != "failed", "logged_at")
    latest = last_per_key(
        page_metrics.select(*output_cols, "logged_at"),
        ["run_id", "page_offset"],
        sort_key,
    )
    runs = run_manifests(warehouse).select("run_id", "upload_complete", "next_offset")
    joined = join_lookup(
        latest.drop("logged_at"), runs, ["run_id"], "inner", measure=page_metrics
    )
    return joined.filter(col("page_offset") <= col("next_offset")).drop("next_offset")


def read_landed_records(warehouse: Warehouse, run_dates: Collection[str]) -> DataFrame:
    """Parse and materialize the landed records of the given dates for cleaning. Invalid files are skipped entirely.

    `record_no` is a struct that orders records by run, page and position. Unreadable data is omitted;
    use `find_missing_pages` to detect it.
    """
    spark = warehouse.spark
    landings = filter_by_run_dates(
        warehouse.table(LANDINGS_TABLE).create(LANDING_SCHEMA).read(), run_dates
    ).collect()
    paths = [
        landing.folder for landing in landings if files.exists(spark, landing.folder)
    ]
    lines = ndjson.validate_lines(
        ndjson.scan_lines(spark, paths, ignoreCorruptFiles=True)
    )
    records = pages.parse_page_lines(lines).select(
        struct("run_id", "page_offset", "position").alias("record_no"),
        "run_id",
        "run_date",
        col("page_offset").alias("chunk_offset"),
        *schemas.SOURCE_FIELDS,
        "file_name",
        "is_sound",
    )
    return ndjson.skip_invalid_files(materialize(records), warehouse)


def find_missing_pages(expected_pages: DataFrame, records: DataFrame) -> DataFrame:
    """Return the expected pages for which no valid file contains the full record count."""
    join_keys = ["run_id", "page_offset", "rows_extracted"]
    actual_counts = (
        records.groupBy("file_name", "run_id", "chunk_offset")
        .count()
        .drop("file_name")
        .toDF(*join_keys)
    )
    return materialize(expected_pages.join(actual_counts, join_keys, "left_anti"))


def recover_missing_pages(
    attempts: DataFrame, missing_pages: DataFrame, warehouse: Warehouse
) -> None:
    """Re-land missing pages from their original responses, if those are still present in `attempts`."""
    _land_records(
        attempts, missing_pages.select("run_id", "page_offset", "attempts"), warehouse
    )


def convert_pages(attempts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the records of all successful responses as NDJSON partitioned by run date, and return the written lines.

    Responses whose body is not a JSON array of objects are recorded in the `unconverted_pages` table.
    """
    responses = attempts.filter(col("http_status") == pages.OK)
    is_malformed = count_json_objects(col("body")).isNull()
    malformed_pages = warehouse.table("unconverted_pages").replace(
        responses.filter(is_malformed).select(*ATTEMPT_KEY, "run_date")
    )
    log.info(
        "%d bodies could not be converted; see the table unconverted_pages",
        malformed_pages.count(),
    )
    with warehouse.output("converted_pages").publishing() as folder:
        _write_page_lines(
            responses.join(malformed_pages, ATTEMPT_KEY, "left_anti"), folder
        )
    return ndjson.scan_lines(warehouse.spark, [folder])
