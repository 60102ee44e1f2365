"""Inspection events: the modelling view of inspections, linked to places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower, size

from platewatch.functions.categories import VENUE_FLAGS
from platewatch.functions.choices import to_flag
from platewatch.functions.codes import contains_any_code, non_null_codes
from platewatch.functions.numbers import rounded_ratio
from platewatch.operators.rows import (
    collect_bounded,
    latest_version,
    exclude_known_keys,
)
from platewatch.operators.skew import join_lookup, distinct_keys, semi_join_keys
from platewatch.operators.violations import compute_failure_stats
from platewatch.session import materialize

EVENT_FIELDS = (
    "place_id",
    "inspection_date",
    "inspection_type",
    "result",
    "violation_codes",
    "num_violations",
    "has_critical_violation",
    "risk",
)
PROFILE_FIELDS = (
    "dba_name",
    "rating",
    "price_level",
    "user_ratings_total",
    "business_status",
    "zip",
    *VENUE_FLAGS,
)


def has_failed() -> Column:
    """Return the event label: 1 if the result is exactly 'fail', else 0."""
    return to_flag(col("result") == "fail")


def labelled_events(events: DataFrame) -> DataFrame:
    """Return the id and `fail` label of the latest version of each event."""
    return latest_version(events, "inspection_id", [has_failed().alias("fail")])


def critical_codes(inspections: DataFrame) -> list[int]:
    """Return the sorted codes that are cited frequently and mostly in failed inspections."""
    critical_codes = (
        compute_failure_stats(inspections).filter("is_critical").select("code")
    )
    return sorted(row.code for row in collect_bounded(critical_codes, "critical codes"))


def build_new_events(
    inspections: DataFrame, events: DataFrame, critical_codes: Sequence[int]
) -> DataFrame:
    """Build an event with a null `place_id` from the latest version of each inspection that has no event yet."""
    source_cols = [
        "inspection_date",
        "inspection_type",
        "results",
        "violation_codes",
        "risk",
    ]
    new_inspections = exclude_known_keys(
        latest_version(inspections, "inspection_id", source_cols),
        events,
        "inspection_id",
    )
    codes = col("violation_codes")
    derived_cols = {
        "place_id": lit(None).cast("string"),
        "result": col("results"),
        "num_violations": size(codes).cast("bigint"),
        "has_critical_violation": contains_any_code(codes, critical_codes) == 1,
    }
    compacted = new_inspections.withColumn("violation_codes", non_null_codes(codes))
    return compacted.withColumns(derived_cols).select("inspection_id", *EVENT_FIELDS)


def backfill_places(
    events: DataFrame, inspections: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return all event rows, filling in missing `place_id` values where possible and flagging them as `backfilled`.

    Inspections match profiles on name, address and ZIP, case-insensitively. Ties resolve to the smallest place id.
    """
    join_keys = ["name", "street", "zip"]

    def select_join_keys(df: DataFrame, id_col: str) -> DataFrame:
        return df.select(
            id_col,
            lower("dba_name").alias("name"),
            lower("address").alias("street"),
            "zip",
        )

    places = (
        select_join_keys(profiles, "place_id")
        .groupBy(*join_keys)
        .agg(F.min("place_id").alias("match"))
    )
    locations = select_join_keys(inspections, "inspection_id")
    unmatched_events = events.filter(col("place_id").isNull())
    candidates = join_lookup(
        semi_join_keys(locations, unmatched_events, "inspection_id"),
        places,
        join_keys,
        "inner",
        measure=locations,
    )
    matches = candidates.groupBy("inspection_id").agg(F.min("match").alias("match"))
    place_id = col("place_id")
    matched_id = col("match")
    return (
        join_lookup(events, matches, ["inspection_id"])
        .withColumns(
            {
                "place_id": coalesce(place_id, matched_id),
                "backfilled": place_id.isNull() & matched_id.isNotNull(),
            }
        )
        .select(*events.columns, "backfilled")
    )


def training_data(events: DataFrame, profiles_with_flags: DataFrame) -> DataFrame:
    """Left join the latest version of each event that has a place to that place's profile and venue flags."""
    matched = latest_version(events, "inspection_id", EVENT_FIELDS).filter(
        col("place_id").isNotNull()
    )
    profiles = profiles_with_flags.select("place_id", *PROFILE_FIELDS)
    joined = join_lookup(
        matched,
        profiles,
        ["place_id"],
        measure=events.filter(col("place_id").isNotNull()),
    )
    return joined.select("inspection_id", *EVENT_FIELDS, *PROFILE_FIELDS)


def get_events_for_places(events: DataFrame, places: DataFrame) -> DataFrame:
    """Return the latest version of every event at the given places.

    A later version can move an event to another place, so first find the ids that were ever linked to these
    places, then shuffle only their rows to select the latest versions.
    """
    place_ids = distinct_keys(places, "place_id")
    candidates = semi_join_keys(
        events, events.join(place_ids, "place_id", "left_semi"), "inspection_id"
    )
    return latest_version(candidates, "inspection_id", EVENT_FIELDS).join(
        place_ids, "place_id", "left_semi"
    )


def join_places_with_events(places: DataFrame, place_events: DataFrame) -> DataFrame:
    """Return one row per event with its place's columns, plus a null-padded row for each place without events.

    A plain left join from places would be prone to skew, sending all of a place's events to one task.
    """
    materialized_events = materialize(place_events)
    matched = join_lookup(materialized_events, places, ["place_id"], "inner")
    return exclude_known_keys(places, materialized_events, "place_id").unionByName(
        matched, allowMissingColumns=True
    )


def summarize_event_coverage(events: DataFrame) -> DataFrame:
    """Return a single row counting all event rows, those with a place and those with a critical violation."""
    total = count("*")
    matched_count = count("place_id")
    return events.agg(
        total.alias("total_inspections"),
        matched_count.alias("inspections_with_place_id"),
        (total - matched_count).alias("inspections_missing_place_id"),
        count_if("has_critical_violation").alias("inspections_with_critical_violation"),
        rounded_ratio(matched_count, total, 3).alias("pct_with_place_id"),
    )
