"""Features derived from a place's prior inspections. Events are ordered by date, then by ID as a string."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnull,
    lit,
    median,
    try_divide,
)

from platewatch.functions.categories import VENUE_FLAGS, venue_flags
from platewatch.functions.choices import to_flag
from platewatch.functions.numbers import parse_digits
from platewatch.operators.events import has_failed
from platewatch.operators.rows import latest_version
from platewatch.operators.skew import join_lookup
from platewatch.operators.timeline import Timeline

HISTORY_FEATURES = (
    "total_prior_inspections",
    "prior_critical_violations",
    "prior_total_violations",
    "prior_failures",
    "avg_prior_violations_per_inspection",
    "fail_rate",
)
PLACE_FEATURES = (*VENUE_FLAGS, "zip")
RISK_FEATURES = (*HISTORY_FEATURES, *PLACE_FEATURES)

NEXT_OUTCOMES = {
    "future_fail": ("fail", 1),
    "future_has_critical_violation": ("critical", 1),
}


def filter_with_place_and_date(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null place and date, both of which are needed to order a place's history."""
    return df.filter(col("place_id").isNotNull() & col("inspection_date").isNotNull())


def _outcome_columns() -> list[Column | str]:
    critical = to_flag(col("has_critical_violation")).alias("critical")
    return [
        "place_id",
        "inspection_date",
        "num_violations",
        has_failed().alias("fail"),
        critical,
    ]


def with_history_features(
    inspections: DataFrame,
    timeline: Timeline,
    lag_lead_specs: Mapping[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Add history features from `fail`, `critical` and `num_violations`, and drop each place's first inspection."""
    sums = {
        "total_prior_inspections": lit(1),
        "prior_critical_violations": col("critical"),
        "prior_total_violations": col("num_violations"),
        "prior_failures": col("fail"),
    }
    prior_count = col("total_prior_inspections")
    averages = {
        "avg_prior_violations_per_inspection": try_divide(
            "prior_total_violations", prior_count
        ),
        "fail_rate": try_divide("prior_failures", prior_count),
    }
    return (
        timeline.annotate(inspections, lag_lead_specs, sums)
        .filter(prior_count > 0)
        .withColumns(averages)
    )


def _build_event_history(
    events: DataFrame, lag_lead_specs: Mapping[str, tuple[str, int]] | None = None
) -> DataFrame:
    inspections_df = filter_with_place_and_date(
        latest_version(events, "inspection_id", _outcome_columns())
    )
    return with_history_features(
        inspections_df, Timeline.of(events, "place_id"), lag_lead_specs
    )


def build_history_features(events: DataFrame) -> DataFrame:
    """Return the inspection number and history features of every event except each place's first."""
    inspection_number = (col("total_prior_inspections") + 1).alias("inspection_number")
    output_columns = ("inspection_id", "place_id", "inspection_date", "fail")
    return _build_event_history(events).select(
        *output_columns, inspection_number, *HISTORY_FEATURES
    )


def _with_place_features(
    history: DataFrame, profiles: DataFrame, events: DataFrame
) -> DataFrame:
    features = {**venue_flags(col("types")), "zip": parse_digits(col("zip"))}
    places_df = latest_version(
        profiles, "place_id", [value.alias(name) for name, value in features.items()]
    )
    return join_lookup(
        history, places_df, ["place_id"], measure=filter_with_place_and_date(events)
    ).fillna(0, list(PLACE_FEATURES))


def risk_training_set(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return risk features labelled with the next event's outcomes, for events that have a previous and a next event."""
    labelled_df = _build_event_history(events, NEXT_OUTCOMES).filter(
        col("future_fail").isNotNull()
    )
    features_df = _with_place_features(labelled_df, profiles, events)
    return features_df.select(
        "inspection_id", "place_id", *RISK_FEATURES, *NEXT_OUTCOMES
    )


def build_risk_inputs(current_events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return risk features for scoring, excluding each place's first event. Expects one version per event."""
    inspections_df = filter_with_place_and_date(
        current_events.select("inspection_id", *_outcome_columns())
    )
    history_df = with_history_features(
        inspections_df, Timeline.of(inspections_df, "place_id")
    )
    return _with_place_features(history_df, profiles, inspections_df).select(
        "inspection_id", "place_id", *RISK_FEATURES
    )


def compute_inspection_gaps(events: DataFrame) -> DataFrame:
    """Compute days since the place's previous event. First events are `imputed` with the median observed gap."""
    inspections_df = filter_with_place_and_date(
        latest_version(events, "inspection_id", ["place_id", "inspection_date"])
    )
    lagged_df = Timeline.of(events, "place_id").annotate(
        inspections_df, {"previous": ("inspection_date", -1)}
    )
    gaps_df = lagged_df.select(
        "inspection_id",
        "place_id",
        datediff("inspection_date", "previous").alias("days"),
    )
    # An exact median keeps one counter per distinct value, and the date range bounds the number of distinct gaps.
    days = coalesce(col("days").cast("double"), gaps_df.agg(median("days")).scalar())
    return gaps_df.select(
        "inspection_id",
        "place_id",
        days.alias("days_since_last"),
        isnull("days").alias("imputed"),
    )
