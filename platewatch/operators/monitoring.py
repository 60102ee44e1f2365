"""Monitoring for the daily runs: chunk metrics, stage messages and data freshness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from platewatch.functions.choices import first_match, to_flag
from platewatch.functions.dates import utc_midnight
from platewatch.functions.numbers import plain_decimal
from platewatch.operators.ranking import with_global_row_number
from platewatch.operators.rows import first_per_key
from platewatch.operators.skew import join_lookup

# Pipeline stages in execution order, mapped to the event each emits on completion.
STAGE_EVENTS = {
    "extract": "extractor_completed",
    "clean": "cleaner_completed",
    "load": "loader_parquet_completed",
}

MESSAGE_KEY = ["run_id", "event"]


def chunk_dashboard_metrics(
    metrics: DataFrame,
    lookback: timedelta = timedelta(hours=24),
    end: datetime | None = None,
) -> DataFrame:
    """Return the chunk attempts in a time range, with each offset's `position` on the dashboard axis.

    Both bounds are inclusive. `end` defaults to the timestamp of the latest metric.
    """
    logged_at = col("logged_at")
    # Use a literal for the end of the range so the scan can skip older files.
    end_time = (
        lit(end)
        if end
        else timestamp_micros(
            lit(metrics.agg(unix_micros(F.max(logged_at))).first()[0])
        )
    )
    start_time = timestamp_micros(
        unix_micros(end_time) - lookback // timedelta(microseconds=1)
    )
    recent_df = metrics.filter(logged_at.between(start_time, end_time))
    positions_df = with_global_row_number(
        recent_df.select("chunk_offset").distinct(), ["chunk_offset"], "position", "int"
    )
    return join_lookup(recent_df, positions_df, ["chunk_offset"], "inner").select(
        "run_id",
        "chunk_offset",
        "logged_at",
        "position",
        col("chunk_offset").cast("string").alias("offset_label"),
        to_flag(col("fetch_skipped")).alias("fetch_failure_flag"),
        to_flag(col("write_skipped")).alias("write_failure_flag"),
        "rows_extracted",
        "rows_dropped",
        "chunk_duration_seconds",
    )


def hourly_chunk_health(metrics: DataFrame) -> DataFrame:
    """Aggregate chunk attempts, failures, delays, row counts and durations by UTC hour. Supports streaming."""
    hourly_df = metrics.groupBy(window("logged_at", "1 hour").alias("hour")).agg(
        count("*").alias("chunks"),
        count_if("fetch_skipped").alias("fetch_failures"),
        count_if("write_skipped").alias("write_failures"),
        count_if("delay_applied").alias("delayed_chunks"),
        F.sum("rows_extracted").alias("rows_extracted"),
        F.sum("rows_dropped").alias("rows_dropped"),
        avg("chunk_duration_seconds").alias("mean_seconds"),
        F.max("chunk_duration_seconds").alias("max_seconds"),
    )
    return hourly_df.select(
        col("hour.start").alias("hour_start"), *hourly_df.columns[1:]
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the first message per run and event, replacing null strings with empty ones. Supports streaming."""
    string_columns = ["event", "origin", "run_date", "duration"]
    filled_df = messages.select(
        "run_id", "event_no", *string_columns, "received_at"
    ).fillna("", string_columns)
    return first_per_key(filled_df, MESSAGE_KEY, "event_no").withColumn(
        "duration_logged", col("duration") != ""
    )


def run_status(messages: DataFrame) -> DataFrame:
    """Return each run's stage durations in seconds, the stage to resume from and its duplicate message count."""
    projected_df = messages.select(*MESSAGE_KEY, "event_no", "duration").fillna(
        "", ["event"]
    )
    deduplicated_df = first_per_key(
        projected_df, MESSAGE_KEY, "event_no", count("*").alias("sent")
    )

    def is_stage_event(stage: str) -> Column:
        return col("event") == STAGE_EVENTS[stage]

    stages = list(STAGE_EVENTS)
    transitions = [
        (bool_or(is_stage_event(stage)), next_stage)
        for stage, next_stage in zip(stages, [*stages[1:], "done"])
    ]
    seconds = plain_decimal(col("duration"))
    return deduplicated_df.groupBy("run_id").agg(
        *(
            F.max(when(is_stage_event(stage), seconds)).alias(f"{stage}_seconds")
            for stage in stages
        ),
        first_match(reversed(transitions), stages[0]).alias("next_stage"),
        F.sum(col("sent") - 1).alias("ignored_messages"),
    )


def folder_freshness(text_files: DataFrame) -> DataFrame:
    """Return the file count and latest modification time of each folder."""
    folders_df = text_files.groupBy(col("folder").alias("dataset")).agg(
        count("*").alias("file_count"),
        lit(None).cast("bigint").alias("row_count"),
        F.max("modified_at").alias("last_updated"),
    )
    return folders_df.select(lit("folder").alias("kind"), "*")


def table_freshness(
    df: DataFrame, table_name: str, file_key: Sequence[str]
) -> DataFrame:
    """Return one row with a table's file count (distinct `file_key` values), row count and latest run date."""
    return df.agg(
        lit("table").alias("kind"),
        lit(table_name).alias("dataset"),
        count_distinct(*file_key).alias("file_count"),
        count("*").alias("row_count"),
        utc_midnight(F.max("run_date")).alias("last_updated"),
    )
