"""Requests for the place and review lookup services, and their stored responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    lower,
    posexplode,
    to_json,
    when,
)

from platewatch import rules, schemas
from platewatch.functions.documents import parse_json_object, parse_string_list
from platewatch.operators.ranking import top_n_ranked, with_global_row_number
from platewatch.operators.rows import with_column_evaluated_once
from platewatch.operators.sampling import sample_rows
from platewatch.sources.csv_files import parse_record, split_record_lines

BUSINESS_KEY = ("dba_name", "address", "zip", "state")
REQUEST_COLUMNS = ("request_no", "dba_name", "zip")
BATCH_SIZE = 1000
OK, RATE_LIMITED = 200, 429


def build_master_list(
    inspections: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """The distinct restaurants in order, with the `batch_number` and `search_text` for their lookup."""
    restaurants = (
        inspections.filter(lower("facility_type") == "restaurant")
        .select(*BUSINESS_KEY)
        .distinct()
    )
    return with_global_row_number(restaurants, BUSINESS_KEY, "position").withColumns(
        {
            "batch_number": call_function("div", col("position") - 1, lit(batch_size)),
            "search_text": concat_ws(" ", "dba_name", "zip"),
        }
    )


def sample_businesses(
    inspections: DataFrame, n: int = 500, seed: int = rules.SEED
) -> DataFrame:
    """A repeatable sample of distinct businesses. How often one was inspected does not affect its chance."""
    return sample_rows(
        inspections.select(*BUSINESS_KEY).distinct(), BUSINESS_KEY, n, seed
    )


def _parse_responses(responses: DataFrame, service: str, schema: str) -> DataFrame:
    asked = responses.filter(col("service") == service)
    return with_column_evaluated_once(
        asked, "answer", parse_json_object(col("response"), schema)
    ).filter("answer IS NOT NULL")


def extract_place_matches(responses: DataFrame) -> DataFrame:
    """Per place request, its first result if that is a restaurant, or nulls if it found nothing.

    Requests that were rate-limited, came back broken or found another kind of place give no row.
    """
    served = responses.filter(~col("http_status").eqNullSafe(RATE_LIMITED))
    found = (
        (col("answer.status") == "OK") & (array_size("answer.results") > 0)
    ).eqNullSafe(True)
    return (
        _parse_responses(served, "places", schemas.PLACE_RESPONSE_SCHEMA)
        .withColumn("place", when(found, get("answer.results", 0)))
        .filter(~found | array_contains("place.types", "restaurant"))
        .select(*REQUEST_COLUMNS, "place.*")
        .withColumnsRenamed({"name": "matched_name", "formatted_address": "address"})
    )


def extract_review_matches(responses: DataFrame) -> DataFrame:
    """Per successful review request that found something, its first business with its category titles."""
    return (
        _parse_responses(
            responses.filter(col("http_status") == OK),
            "reviews",
            schemas.REVIEW_RESPONSE_SCHEMA,
        )
        .filter(array_size("answer.businesses") > 0)
        .withColumn("business", get("answer.businesses", 0))
        .select(*REQUEST_COLUMNS, "business.*")
        .withColumnsRenamed({"id": "business_id", "name": "matched_name"})
        .withColumn("categories", coalesce(array_compact("categories.title"), array()))
    )


def top_review_categories(matches: DataFrame, n: int = 20) -> DataFrame:
    """The most common category titles of review matches, and how many titles there are."""
    titles = matches.select(explode("categories").alias("category"))
    counts = titles.groupBy("category").agg(count("*").alias("match_count"))
    # Counting on `match_count` keeps both uses of the counts alike, so that they share one shuffle.
    distinct = counts.agg(count_if(col("match_count") > 0)).scalar()
    return top_n_ranked(counts, [desc("match_count"), "category"], n).withColumn(
        "distinct_categories", distinct
    )


def to_checkpoint_rows(matches: DataFrame) -> DataFrame:
    """Place matches in the layout of a CSV checkpoint, with their types as a bracketed list."""
    return matches.withColumn("types", to_json(array_compact("types"))).select(
        *schemas.CHECKPOINT_COLUMNS
    )


def read_checkpoints(text_files: DataFrame) -> DataFrame:
    """The records of all CSV checkpoints with their `file_name` and `record_no`. Broken type lists are empty."""
    lines = text_files.filter(col("file_name").endswith(".csv")).select(
        "file_name",
        posexplode(split_record_lines(col("content"))).alias("index", "line"),
    )
    records = with_column_evaluated_once(
        lines, "record", parse_record(col("line"), schemas.CHECKPOINT_COLUMNS)
    )
    return records.select(
        "file_name", (col("index") + 1).alias("record_no"), "record.*"
    ).withColumns(
        {
            "rating": col("rating").try_cast("double"),
            "price_level": col("price_level").try_cast("double").try_cast("int"),
            "user_ratings_total": col("user_ratings_total")
            .try_cast("double")
            .try_cast("bigint"),
            "types": parse_string_list(col("types")),
        }
    )
