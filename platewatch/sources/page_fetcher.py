"""Fetch a run's pages from a source with limit/offset pagination, in parallel on the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from platewatch.operators.pages import MAX_ATTEMPTS, OK, PAGE_SIZE, page_outcomes
from platewatch.operators.rows import union_all
from platewatch.session import new_scratch_path, get_shuffle_partitions
from platewatch.sources.inputs import validate_run_dates

# Takes an offset and a limit, and returns the HTTP status and the body. May raise OSError.
FetchFn = Callable[[int, int], tuple[int, str]]


def fetch_run(
    spark: SparkSession,
    fetch_fn: FetchFn,
    run_id: int,
    run_date: str,
    start_offset: int = 0,
    max_offset: int = 0,
    first_wave: int = 8,
    retry_seconds: float = 2.0,
) -> DataFrame:
    """Fetch a run's pages and return one row per attempt, in the `api_pages` schema that extraction reads.

    The page count is unknown, so pages are fetched in batches that start at `first_wave` pages and double in
    size. Fetching stops once a batch contains a page without records or `max_offset` records have been
    requested (0 means no limit). Each page is tried up to five times with exponential backoff. Each batch is
    written to storage before its outcomes are checked, so recomputation does not refetch pages.
    """
    validate_run_dates([run_date])

    def fetch_with_retries(
        offset: int,
    ) -> Iterator[tuple[int, int, int | None, str | None]]:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempt > 1:
                time.sleep(retry_seconds * 2 ** (attempt - 2))
            try:
                status, body = fetch_fn(offset, PAGE_SIZE)
            except OSError:
                status, body = None, None
            yield offset, attempt, status, body
            if status == OK:
                return

    def fetch_pages(offset_pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in offset_pdfs:
            for offset in pdf["id"].tolist():
                yield pd.DataFrame(
                    fetch_with_retries(offset),
                    columns=["page_offset", "attempt", "http_status", "body"],
                )

    scratch_dir = new_scratch_path(spark, "fetch")
    stop_offset = start_offset + max_offset if max_offset else float("inf")
    batch_dfs = []
    batch_start = start_offset
    pages_per_batch = first_wave
    while batch_start < stop_offset:
        batch_end = min(batch_start + pages_per_batch * PAGE_SIZE, stop_offset)
        offsets_df = spark.range(
            batch_start,
            batch_end,
            PAGE_SIZE,
            min(pages_per_batch, get_shuffle_partitions(spark)),
        )
        offsets_df.mapInPandas(
            fetch_pages, "page_offset bigint, attempt int, http_status int, body string"
        ).select(
            lit(run_id).cast("bigint").alias("run_id"),
            lit(run_date).cast("date").alias("run_date"),
            "page_offset",
            "attempt",
            current_timestamp().alias("fetched_at"),
            "http_status",
            "body",
        ).write.parquet(
            f"{scratch_dir}/{batch_start}"
        )
        batch_dfs.append(spark.read.parquet(f"{scratch_dir}/{batch_start}"))
        if not page_outcomes(batch_dfs[-1]).where(col("outcome") != "landed").isEmpty():
            break
        batch_start = batch_end
        pages_per_batch = 2 * pages_per_batch
    return union_all(batch_dfs)
