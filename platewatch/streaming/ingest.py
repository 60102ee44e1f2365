"""Streaming ingestion that cleans, deduplicates and upserts raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from platewatch.operators.cleaning import standardize_records, filter_valid_records
from platewatch.operators.rows import first_per_key, create_small_df, union_all
from platewatch.session import cached
from platewatch.sources.warehouse import Table
from platewatch.streaming import sinks

KEY_COLUMN = "inspection_id"

# Valid IDs have seven digits, so each partition holds at most 100,000 of them.
ID_PARTITION_EXPR = f"left({KEY_COLUMN}, 2)"


def ingest_records(
    raw_df: DataFrame,
    stored_df: DataFrame,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean and upsert into `table` the valid record with the lowest `record_no` for each ID not in `stored_df`.

    Records are deduplicated against the target table, so there is no state store to grow with the data and no
    watermark to drop late records. Each micro-batch reads only the partitions that its IDs fall in, and
    rewrites only those that receive a new ID or a lower `record_no`.
    """
    valid_df = filter_valid_records(raw_df, ["record_no", "run_date"])
    table.create(
        standardize_records(
            create_small_df(table.spark, [], valid_df.schema.toDDL())
        ).schema
    ).partitioned_by(ID_PARTITION_EXPR)

    def select_upserts(deduped_df: DataFrame) -> DataFrame:
        partitions = table.partitions_of(deduped_df)
        in_batch_range = col(KEY_COLUMN).between(
            *deduped_df.agg(F.min(KEY_COLUMN), F.max(KEY_COLUMN)).first()
        ) & expr(ID_PARTITION_EXPR).isin(partitions)
        # IDs from `stored_df` get a null `record_no`, so they always take precedence over incoming records.
        existing_key_dfs = [
            table.read(partitions).select(KEY_COLUMN, "record_no"),
            stored_df.select(KEY_COLUMN).filter(in_batch_range).distinct(),
        ]
        is_duplicate = (col(KEY_COLUMN) == col("held_id")) & ~(
            col("record_no") < col("held_no")
        ).eqNullSafe(True)
        return deduped_df.join(
            union_all(existing_key_dfs).toDF("held_id", "held_no"),
            is_duplicate,
            "left_anti",
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(
            first_per_key(batch_df, [KEY_COLUMN], "record_no")
        ) as deduped_df, cached(select_upserts(deduped_df)) as upserts_df:
            if partitions := table.partitions_of(upserts_df):
                unchanged_df = table.read(partitions).join(
                    upserts_df.select(KEY_COLUMN), KEY_COLUMN, "left_anti"
                )
                table.replace_partitions(
                    standardize_records(upserts_df).unionByName(unchanged_df),
                    partitions,
                )

    return sinks.start(valid_df, table, "append", upsert_batch, trigger_interval)
