"""Streaming jobs that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.sources.inputs import read_table, stream_table
from platewatch.sources.warehouse import Warehouse
from platewatch.streaming import monitors
from platewatch.streaming.ingest import ingest_records
from platewatch.streaming.sinks import create_aggregation_session


def stream_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the raw record stream, returning one row per inspection that was not already stored."""
    target_table = Warehouse.scratch(spark, "stream").table("ingested_inspections")
    existing_df = read_table(spark, data_dir, "stored_inspections")
    ingest_records(
        stream_table(spark, data_dir, "raw_inspections"), existing_df, target_table
    ).awaitTermination()
    return target_table.read().select(
        "inspection_id",
        "record_no",
        "run_date",
        "dba_name",
        "city",
        "zip",
        "inspection_date",
        "results",
        "facility_category",
        "violation_codes",
    )


def stream_stage_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stage event stream, keeping the first message per run and event."""
    warehouse = Warehouse.scratch(spark, "stream")
    monitors.start_stage_events_stream(
        stream_table(spark, data_dir, "stage_events"), warehouse
    ).awaitTermination()
    return warehouse.table(monitors.EVENT_LOG_TABLE).read()


def stream_chunk_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the chunk metrics stream into hourly extraction statistics."""
    warehouse = Warehouse.scratch(spark, "stream")
    metrics_stream = stream_table(
        create_aggregation_session(spark), data_dir, "chunk_metrics"
    )
    monitors.start_chunk_health_stream(metrics_stream, warehouse).awaitTermination()
    return warehouse.table(monitors.CHUNK_HEALTH_TABLE).read()


def stream_violations_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of loaded inspections into violation counts per ZIP and violation code."""
    warehouse = Warehouse.scratch(spark, "stream")
    inspections_stream = stream_table(
        create_aggregation_session(spark), data_dir, "stored_inspections"
    )
    monitors.start_zip_counts_stream(inspections_stream, warehouse).awaitTermination()
    return warehouse.table(monitors.ZIP_COUNTS_TABLE).read()
