"""Queries that link inspections to places and build the modelling tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.categories import VENUE_FLAGS
from platewatch.jobs import modelling
from platewatch.jobs.exports import export_master_list
from platewatch.jobs.load import INSPECTIONS_TABLE
from platewatch.jobs.modelling import EVENTS_TABLE, PROFILES_TABLE
from platewatch.operators import events, lookups, profiles
from platewatch.session import materialize
from platewatch.sources.inputs import read_bucket_folder, read_table
from platewatch.sources.warehouse import Warehouse


def _create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    return Warehouse.scratch(spark, "modelling").start_from(data_dir, *tables)


def _read_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_responses")


def restaurant_master_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sorted list of distinct restaurants in lookup batches of 1,000."""
    return export_master_list(
        read_table(spark, data_dir, INSPECTIONS_TABLE),
        Warehouse.scratch(spark, "export"),
    )


def sample_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 500 businesses for review lookups."""
    return lookups.sample_businesses(read_table(spark, data_dir, INSPECTIONS_TABLE))


def flatten_place_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the matched restaurant from each stored place search response."""
    return lookups.extract_place_matches(_read_lookup_responses(spark, data_dir))


def flatten_review_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the matched business from each stored review search response."""
    return lookups.extract_review_matches(_read_lookup_responses(spark, data_dir))


def review_category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common categories among businesses matched by review searches."""
    return lookups.top_review_categories(flatten_review_matches(spark, data_dir))


def scan_lookup_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV checkpoints from previous lookups into a single typed DataFrame."""
    return lookups.read_checkpoints(read_bucket_folder(spark, data_dir, "checkpoints"))


def build_inspection_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an event for each stored inspection that has none, and return the appended events."""
    return modelling.build_events(
        _create_scratch_warehouse(spark, data_dir, INSPECTIONS_TABLE, EVENTS_TABLE)
    )


def enrich_restaurant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a classified profile for each newly matched place, and return the appended profiles."""
    return modelling.enrich_profiles(
        _read_lookup_responses(spark, data_dir),
        _create_scratch_warehouse(spark, data_dir, PROFILES_TABLE),
    )


def backfill_place_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing place IDs by matching on name, address and ZIP, and return the place ID of every event row."""
    backfilled_df = modelling.backfill_place_ids(
        _create_scratch_warehouse(
            spark, data_dir, INSPECTIONS_TABLE, EVENTS_TABLE, PROFILES_TABLE
        )
    )
    return backfilled_df.select("inspection_id", "load_id", "place_id", "backfilled")


def repair_profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore `types` arrays from the CSV checkpoints, and return the types of every profile row."""
    checkpoints = read_bucket_folder(spark, data_dir, "checkpoints")
    repaired_df = modelling.repair_profile_types(
        checkpoints, _create_scratch_warehouse(spark, data_dir, PROFILES_TABLE)
    )
    return repaired_df.select("place_id", "load_id", "types", "repaired")


def profile_venue_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flags for the six modelled venue types from each place's current profile."""
    profile_types_df = read_table(spark, data_dir, PROFILES_TABLE).select(
        "place_id", "load_id", "types"
    )
    return profiles.get_profiles_with_venue_flags(profile_types_df).select(
        "place_id", *VENUE_FLAGS
    )


def build_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training table of matched events joined to their profiles and venue flags."""
    return modelling.build_training_data(
        _create_scratch_warehouse(spark, data_dir, EVENTS_TABLE, PROFILES_TABLE)
    )


def refresh_modelling_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the events, profiles and training tables, and return the training table."""
    warehouse = _create_scratch_warehouse(
        spark, data_dir, INSPECTIONS_TABLE, EVENTS_TABLE, PROFILES_TABLE
    )
    return modelling.refresh_tables(
        _read_lookup_responses(spark, data_dir),
        read_bucket_folder(spark, data_dir, "checkpoints"),
        warehouse,
    )


def event_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events with a place ID and the events with a critical violation."""
    return events.summarize_event_coverage(read_table(spark, data_dir, EVENTS_TABLE))


def one_profile_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample one profile per business name."""
    return profiles.sample_profile_per_name(read_table(spark, data_dir, PROFILES_TABLE))


def sample_place_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join a deterministic sample of 30 open places to their events; places without events get one null-filled row."""
    places_df = materialize(
        profiles.sample_open_places(read_table(spark, data_dir, PROFILES_TABLE))
    )
    events_df = events.get_events_for_places(
        read_table(spark, data_dir, EVENTS_TABLE), places_df
    )
    event_details_df = events_df.select(
        "place_id", "inspection_id", "inspection_date", "result", "num_violations"
    )
    return events.join_places_with_events(places_df, event_details_df)
