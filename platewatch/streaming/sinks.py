"""Streaming sinks that write to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platewatch.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from platewatch.sources.warehouse import Table

AGGREGATE_SHUFFLE_PARTITIONS = 16


def create_aggregation_session(
    spark: SparkSession, max_partitions: int = AGGREGATE_SHUFFLE_PARTITIONS
) -> SparkSession:
    """Clone the session with capped shuffle partitions, for reading streams passed to `write_aggregate_stream`.

    A query's shuffle partition count is fixed when it starts, and each partition commits a state file in every
    micro-batch. Rows are partially aggregated before the shuffle, so a few partitions suffice at any input size.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        SHUFFLE_PARTITIONS_KEY, min(get_shuffle_partitions(spark), max_partitions)
    )
    return session


def start(
    stream_df: DataFrame,
    table: Table,
    output_mode: str,
    write_batch: Callable[[DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch` and checkpoints under the table's path.

    With a `trigger_interval` such as '1 minute' the query runs indefinitely; otherwise it stops after processing
    all available data. The last batch is replayed after a failure, so `write_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.path}/checkpoint"
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    ).start()


def write_aggregate_stream(
    agg_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write a low-cardinality streaming aggregate to a table, atomically replacing its contents each micro-batch."""
    return start(
        agg_df, table.create(agg_df.schema), "complete", table.replace, trigger_interval
    )
