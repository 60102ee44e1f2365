"""Streaming queries that feed the dashboards.

None uses a watermark, because late rows must always be counted. The aggregations keep one state row per hour,
or per ZIP and code. The event log needs no state store because it deduplicates against its target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, left, lit, regexp_replace, xxhash64
from pyspark.sql.streaming import StreamingQuery

from platewatch.operators.monitoring import deduplicate_messages, hourly_chunk_health
from platewatch.operators.rows import union_all
from platewatch.operators.violations import code_counts
from platewatch.session import cached
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming import sinks

CHUNK_HEALTH_TABLE = "chunk_health"
ZIP_COUNTS_TABLE = "violations_by_zip"
EVENT_LOG_TABLE = "stage_event_log"
DURATION_LOG_TABLE = "stage_durations"

# Group consecutive run IDs so that a batch of recent messages touches few partitions.
RUN_PARTITION_EXPR = "pmod(run_id div 10000, 1024)"


def start_chunk_health_stream(
    metrics_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the table of hourly extraction metrics."""
    return sinks.write_aggregate_stream(
        hourly_chunk_health(metrics_df),
        warehouse.table(CHUNK_HEALTH_TABLE),
        trigger_interval,
    )


def start_zip_counts_stream(
    inspections_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the table of violation counts per ZIP and code."""
    return sinks.write_aggregate_stream(
        code_counts(inspections_df, "zip"),
        warehouse.table(ZIP_COUNTS_TABLE),
        trigger_interval,
    )


def _select_logged_durations(deduped_df: DataFrame) -> DataFrame:
    return deduped_df.filter("duration_logged").select(
        "origin", "run_id", "run_date", "event", "duration"
    )


def start_stage_events_stream(
    messages_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that stores the first message per run and event, and logs durations in a subdirectory per origin.

    Each micro-batch reads and rewrites only the partitions that its run IDs fall in.
    """
    sanitized_origin = left(regexp_replace("origin", r"\W", "_"), lit(100))
    origin_subfolder = concat(sanitized_origin, lit("-"), F.hex(xxhash64("origin")))
    schema_df = deduplicate_messages(messages_df)
    event_log = (
        warehouse.table(EVENT_LOG_TABLE)
        .create(schema_df.schema)
        .partitioned_by(RUN_PARTITION_EXPR)
    )
    duration_log = warehouse.table(DURATION_LOG_TABLE, origin_subfolder).create(
        _select_logged_durations(schema_df).schema
    )
    duration_log.partitioned_by(RUN_PARTITION_EXPR)

    def upsert_batch(batch_df: DataFrame) -> None:
        if partitions := event_log.partitions_of(batch_df):
            with cached(
                deduplicate_messages(union_all([event_log.read(partitions), batch_df]))
            ) as deduped_df:
                event_log.replace_partitions(deduped_df, partitions)
                duration_log.replace_partitions(
                    _select_logged_durations(deduped_df), partitions
                )

    return sinks.start(messages_df, event_log, "append", upsert_batch, trigger_interval)
