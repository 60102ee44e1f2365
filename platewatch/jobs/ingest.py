"""Daily ingestion pipeline from source pages to the inspections table."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platewatch.jobs import extract
from platewatch.jobs.clean import clean_batches
from platewatch.jobs.load import load_batches
from platewatch.jobs.stage_log import get_latest_completions
from platewatch.session import materialize
from platewatch.sources.inputs import (
    validate_run_dates,
    count_by_run_date,
    filter_by_run_dates,
)
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _get_pending_dates(
    warehouse: Warehouse, stage: str, stamps: dict[str, int]
) -> list[str]:
    completions = get_latest_completions(warehouse, stage, stamps)
    return [
        run_date
        for run_date, stamp in stamps.items()
        if completions.get(run_date, {}).get("stamp") != stamp
    ]


def _read_records_with_recovery(
    attempts: DataFrame,
    committed_pages: DataFrame,
    warehouse: Warehouse,
    run_dates: list[str],
) -> tuple[DataFrame, dict[str, int]]:
    """Recover any missing pages, then return the landed records and the count of pages still missing per date."""
    records = extract.read_landed_records(warehouse, run_dates)
    missing_pages = extract.find_missing_pages(
        filter_by_run_dates(committed_pages, run_dates), records
    )
    if missing_pages.isEmpty():
        return records, {}
    extract.recover_missing_pages(attempts, missing_pages, warehouse)
    records = extract.read_landed_records(warehouse, run_dates)
    return records, count_by_run_date(
        extract.find_missing_pages(missing_pages, records)
    )


def ingest(
    attempts: DataFrame,
    warehouse: Warehouse,
    run_dates: Iterable[str] | None = None,
    max_offset: int = 0,
    accept_gaps: bool = False,
) -> list[str]:
    """Extract, clean and load the runs for the given dates (all if None), inserting only new inspections.

    A date's *stamp* is its committed chunk count, a high-water mark that increases whenever another of its runs
    completes. Each stage logs the stamp it processed, so a restart skips dates that are committed and up to date,
    while late-arriving runs are still cleaned and loaded.

    Committed pages whose landed file is corrupt or missing are recovered from `attempts`. Returns the dates that
    still have missing pages. Unless `accept_gaps` is set, those dates are skipped and retried on the next run.
    """
    validated_dates = None if run_dates is None else validate_run_dates(run_dates)
    extract.extract_pages(attempts, warehouse, validated_dates, max_offset)
    is_committed = col("upload_complete") & (col("outcome") == "landed")
    committed_pages = materialize(
        filter_by_run_dates(
            extract.read_page_status(warehouse).filter(is_committed), validated_dates
        )
    )
    stamps = count_by_run_date(committed_pages)
    missing_counts = {}

    if dates_to_clean := _get_pending_dates(warehouse, "clean", stamps):
        records, missing_counts = _read_records_with_recovery(
            attempts, committed_pages, warehouse, dates_to_clean
        )
        for run_date, page_count in missing_counts.items():
            log.error(
                "%d committed pages of %s are lost and cannot be landed again",
                page_count,
                run_date,
            )
            if not accept_gaps:
                dates_to_clean.remove(run_date)
                del stamps[run_date]
        clean_batches(
            records,
            extract.run_manifests(warehouse),
            warehouse,
            dates_to_clean,
            stamps=stamps,
        )
    if dates_to_load := _get_pending_dates(warehouse, "load", stamps):
        load_batches(warehouse, dates_to_load, replace=False, stamps=stamps)
    return list(missing_counts)
