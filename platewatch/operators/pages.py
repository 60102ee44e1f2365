"""Source feed pagination: page outcomes, run progress and conversion of records to and from NDJSON."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    concat,
    count,
    from_json,
    left,
    length,
    lit,
    map_values,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    substring_index,
    to_json,
    unix_micros,
    when,
)

from platewatch import schemas
from platewatch.functions.choices import first_match
from platewatch.functions.documents import (
    STRICT_JSON_OPTIONS,
    count_json_objects,
    json_array_elements,
)
from platewatch.functions.numbers import zero_if_null
from platewatch.operators.rows import union_all, with_column_evaluated_once
from platewatch.operators.skew import join_lookup

PAGE_SIZE = 1000
MAX_ATTEMPTS = 5
OK = 200

PAGINATION_SCHEMA = "run_date date, outcome string, attempts int"

# Lineage field appended to every output line. It lets many pages share a file, so the file count scales
# with the number of tasks rather than the number of pages. If the record already has a field with this
# name, underscores are appended until the name is unique.
ORIGIN_FIELD = "_page"
ORIGIN_SCHEMA = "struct<run_id: bigint, run_date: date, page_offset: bigint, attempt: int, position: int>"


def page_outcomes(attempts: DataFrame) -> DataFrame:
    """Classify each attempted page as 'landed' (has records), 'end' (end of its run) or 'failed'.

    A page's response is its first successful attempt within `MAX_ATTEMPTS`. Response bodies are evaluated
    map-side and are never shuffled. Offsets that are not a multiple of `PAGE_SIZE` are ignored.
    """
    is_successful = (col("http_status") == OK) & col("attempt").between(1, MAX_ATTEMPTS)
    response = when(
        is_successful,
        struct("attempt", count_json_objects(col("body")).alias("records"), "run_date"),
    )
    responses_df = attempts.filter(col("page_offset") % PAGE_SIZE == 0).withColumn(
        "answer", response
    )
    pages_df = responses_df.groupBy("run_id", "page_offset").agg(
        F.min("answer").alias("answer"),
        count("*").alias("tries"),
        F.min("run_date").alias("first_date"),
        (
            (unix_micros(F.max("fetched_at")) - unix_micros(F.min("fetched_at"))) / 1e6
        ).alias("seconds"),
    )
    record_count = col("answer.records")
    return pages_df.select(
        "run_id",
        "page_offset",
        coalesce("answer.run_date", "first_date").alias("run_date"),
        first_match(
            [(record_count > 0, "landed"), (record_count == 0, "end")], "failed"
        ).alias("outcome"),
        coalesce("answer.attempt", "tries").cast("int").alias("attempts"),
        zero_if_null(record_count).cast("bigint").alias("rows_extracted"),
        col("answer").isNotNull().alias("answered"),
        "seconds",
    )


def find_incomplete_runs(attempts: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the runs not marked complete in `progress`, each with the `start` offset to resume from."""
    return (
        attempts.groupBy("run_id")
        .agg(F.min("run_date").alias("run_date"))
        .join(
            progress.select("run_id", "next_offset", "upload_complete"),
            "run_id",
            "left",
        )
        .filter(~col("upload_complete").eqNullSafe(True))
        .select("run_id", "run_date", zero_if_null("next_offset").alias("start"))
    )


def find_stop_offsets(
    pages: DataFrame, runs: DataFrame, max_offset: int = 0
) -> DataFrame:
    """Return each run with the `next_offset` where pagination stops and whether the run is complete.

    Pagination stops at the first page that has not landed, or after `max_offset` records rounded up to whole
    pages (0 means no limit). That page is found without sorting the run: the candidates are the start page
    and every page following a landed one, and the lowest candidate that has not landed is selected.
    """
    if max_offset < 0:
        raise ValueError("max_offset must not be negative")
    offset = col("page_offset")
    outcome = col("outcome")
    attempted_df = join_lookup(
        pages.select("run_id", "page_offset", "outcome"), runs, ["run_id"], "inner"
    )
    remaining_df = attempted_df.filter(offset >= col("start"))
    next_pages_df = (
        remaining_df.filter(outcome == "landed")
        .withColumn("page_offset", offset + PAGE_SIZE)
        .drop("outcome")
    )
    stops_df = (
        union_all(
            [remaining_df, next_pages_df, runs.withColumn("page_offset", col("start"))]
        )
        .groupBy(*runs.columns, "page_offset")
        .agg(coalesce(F.max(outcome), lit("failed")).alias("outcome"))
        .filter(outcome != "landed")
        .groupBy(*runs.columns)
        .agg(
            F.min(offset).alias("stop"),
            min_by(outcome == "end", offset).alias("at_end"),
        )
    )
    offset_limit = col("start") + ceil(max_offset / PAGE_SIZE) * PAGE_SIZE
    is_capped = (offset_limit <= col("stop")) if max_offset else lit(False)
    return stops_df.select(
        *runs.columns,
        when(is_capped, offset_limit).otherwise(col("stop")).alias("next_offset"),
        is_capped.alias("capped"),
        (col("at_end") & ~is_capped).alias("upload_complete"),
    )


def get_visited_pages(pages: DataFrame, stop_offsets: DataFrame) -> DataFrame:
    """Return the pages each run consumed, plus its stop page (even if never attempted) unless the run was capped."""
    offset = col("page_offset")
    bounded_df = join_lookup(
        pages,
        stop_offsets.select("run_id", "start", "next_offset"),
        ["run_id"],
        "inner",
    )
    consumed_df = bounded_df.filter(
        (offset >= col("start")) & (offset < col("next_offset"))
    )
    stop_pages_df = (
        stop_offsets.filter(~col("capped"))
        .select("run_id", "run_date", col("next_offset").alias("page_offset"))
        .join(pages.drop("run_date"), ["run_id", "page_offset"], "left")
        .fillna(
            {
                "outcome": "failed",
                "attempts": 0,
                "rows_extracted": 0,
                "answered": False,
                "seconds": 0.0,
            }
        )
    )
    return consumed_df.select(*pages.columns).unionByName(stop_pages_df)


def pages_to_ndjson(responses: DataFrame) -> DataFrame:
    """Explode bodies that are JSON arrays of objects into a `run_date` and NDJSON `line` per record, keeping all fields."""
    page_columns = ["run_id", "run_date", "page_offset", "attempt"]
    records_df = responses.select(
        *page_columns,
        posexplode(json_array_elements(col("body"))).alias("index", "record"),
    )
    record = col("record")
    json_prefix = when(record == "{}", "{").otherwise(
        concat(left(record, length(record) - 1), lit(","))
    )
    origin = to_json(struct(*page_columns, (col("index") + 1).alias("position")))
    longest_conflict = array_max(
        regexp_extract_all(record, lit(f'"({ORIGIN_FIELD}_*)"'))
    )
    field_name = coalesce(concat(longest_conflict, lit("_")), lit(ORIGIN_FIELD))
    return records_df.select(
        "run_date",
        concat(json_prefix, lit('"'), field_name, lit('":'), origin, lit("}")).alias(
            "line"
        ),
    )


def parse_page_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into its origin columns and source fields. Missing fields are null."""
    origin = from_json(
        concat(lit("{"), substring_index("line", "{", -1)),
        ORIGIN_SCHEMA,
        STRICT_JSON_OPTIONS,
    )
    record = from_json("line", schemas.SOURCE_RECORD_SCHEMA, STRICT_JSON_OPTIONS)
    parsed_df = with_column_evaluated_once(
        with_column_evaluated_once(lines, "origin", origin), "record", record
    )
    return parsed_df.select(
        *lines.columns,
        "origin.*",
        *(f"record.{name}" for name in schemas.SOURCE_FIELDS),
    )


def summarize_page_lines(lines: DataFrame) -> DataFrame:
    """Return each line's origin, main fields and count of non-null record fields."""
    values = map_values(from_json("line", "map<string, string>", STRICT_JSON_OPTIONS))
    field_count = (size(array_compact(values)) - 1).alias("field_count")
    output_columns = (
        "run_id",
        "page_offset",
        "attempt",
        "position",
        "inspection_id",
        "dba_name",
        "violations",
    )
    return parse_page_lines(lines).select(*output_columns, field_count)
