"""Manifests of landed runs: `{"date": ..., "files": ["offset_0.json", ...], "upload_complete": true}`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    sequence,
    struct,
    to_json,
    transform,
    when,
)

from platewatch.functions.choices import first_match
from platewatch.functions.documents import distinct_json_strings, parse_json_object
from platewatch.functions.numbers import zero_if_null
from platewatch.operators.pages import PAGE_SIZE
from platewatch.operators.rows import union_all, with_column_evaluated_once

CHUNK_KEY = ["run_id", "file_name"]


def chunk_name(offset: Column) -> Column:
    """Return the file name that a manifest uses for the chunk at `offset`."""
    return concat(lit("offset_"), offset.cast("string"), lit(".json"))


def manifest_text(run_date: Column, next_offset: Column, is_complete: Column) -> Column:
    """Build the manifest JSON for a run whose chunks have landed up to, but not including, `next_offset`."""
    offsets = array_remove(
        sequence(lit(0).cast("bigint"), next_offset, lit(PAGE_SIZE)), next_offset
    )
    file_names = transform(offsets, chunk_name)
    return to_json(
        struct(
            run_date.alias("date"),
            file_names.alias("files"),
            is_complete.alias("upload_complete"),
        )
    )


def read_manifests(manifests: DataFrame) -> DataFrame:
    """Parse each run's manifest into a `status` ('complete', 'incomplete' or 'unparsable') and distinct `files`."""
    parse_expr = parse_json_object(
        col("manifest"), "files array<variant>, upload_complete boolean"
    )
    parsed = col("parsed")
    status = first_match(
        [(parsed.isNull(), "unparsable"), (parsed["upload_complete"], "complete")],
        "incomplete",
    )
    return with_column_evaluated_once(manifests, "parsed", parse_expr).select(
        "run_id",
        "run_date",
        status.alias("status"),
        distinct_json_strings(parsed["files"]).alias("files"),
    )


def committed_chunks(manifests: DataFrame) -> DataFrame:
    """Return the `run_id`, `run_date` and `file_name` of every chunk listed in a complete manifest."""
    complete_manifests = read_manifests(manifests).filter(col("status") == "complete")
    return complete_manifests.select(
        "run_id", "run_date", explode("files").alias("file_name")
    )


def committed_records(raw: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return records from committed chunks, excluding runs with a missing, unparsable or incomplete manifest."""
    with_file_name = raw.withColumn("file_name", chunk_name(col("chunk_offset")))
    return with_file_name.join(
        committed_chunks(manifests), CHUNK_KEY, "left_semi"
    ).drop("file_name")


def _count_records_per_chunk(raw: DataFrame) -> DataFrame:
    counts = raw.groupBy("run_id", "chunk_offset").agg(count("*").alias("records"))
    return counts.select(
        "run_id", chunk_name(col("chunk_offset")).alias("file_name"), "records"
    )


def missing_chunks(raw: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return committed chunks that have no records in `raw`."""
    return committed_chunks(manifests).join(
        _count_records_per_chunk(raw), CHUNK_KEY, "left_anti"
    )


def audit_manifests(raw: DataFrame, manifests: DataFrame) -> DataFrame:
    """Reconcile listed and landed chunks per run, with the manifest status and committed/uncommitted record counts."""
    listed_chunks = read_manifests(manifests).select(
        "run_id", "status", explode_outer("files").alias("file_name")
    )
    chunks = (
        union_all([listed_chunks, _count_records_per_chunk(raw)])
        .groupBy(*CHUNK_KEY)
        .agg(F.max("status").alias("listed_as"), F.max("records").alias("records"))
    )
    is_listed = col("listed_as").isNotNull() & col("file_name").isNotNull()
    has_landed = col("records").isNotNull()
    is_committed = col("listed_as").eqNullSafe("complete")
    return chunks.groupBy("run_id").agg(
        coalesce(F.max("listed_as"), lit("missing")).alias("status"),
        count_if(is_listed).alias("listed_files"),
        count_if(has_landed).alias("landed_files"),
        count_if(is_listed & ~has_landed).alias("missing_files"),
        count_if(has_landed & ~is_listed).alias("unlisted_files"),
        zero_if_null(F.sum(when(is_committed, col("records")))).alias(
            "committed_records"
        ),
        zero_if_null(F.sum(when(~is_committed, col("records")))).alias("held_records"),
    )
