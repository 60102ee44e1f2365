"""Idempotent jobs that keep the modelling tables up to date."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from platewatch import schemas
from platewatch.jobs.load import INSPECTIONS_TABLE
from platewatch.operators import events, lookups, profiles, quality
from platewatch.operators.matrix import MatrixEncoder
from platewatch.operators.rows import next_load_id
from platewatch.session import materialize
from platewatch.sources import files
from platewatch.sources.csv_files import write_csv
from platewatch.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

EVENTS_TABLE = "inspection_events"
PROFILES_TABLE = "restaurant_profile"
TRAINING_TABLE = "training_data"


def _get_or_create_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(name).create(schemas.TABLE_SCHEMAS[name])


def _append_load(table: Table, df: DataFrame) -> DataFrame:
    """Append rows under the table's next `load_id`, and return the written rows without that column."""
    load_id = lit(next_load_id(table.read())).cast("bigint")
    return table.append(df.withColumn("load_id", load_id)).drop("load_id")


def _log_coverage(warehouse: Warehouse, phase: str) -> None:
    log.info(
        "event coverage %s: %s",
        phase,
        events.summarize_event_coverage(
            _get_or_create_table(warehouse, EVENTS_TABLE).read()
        )
        .first()
        .asDict(),
    )


def build_events(warehouse: Warehouse) -> DataFrame:
    """Save the critical codes and append an event for each inspection that has none. Returns the new events."""
    inspections = warehouse.table(INSPECTIONS_TABLE).read()
    table = _get_or_create_table(warehouse, EVENTS_TABLE)
    critical_codes = events.critical_codes(inspections)
    with warehouse.output("critical_codes").publishing() as folder:
        files.write_text(
            warehouse.spark, f"{folder}/codes.json", json.dumps(critical_codes)
        )
    new_events = _append_load(
        table, events.build_new_events(inspections, table.read(), critical_codes)
    )
    _log_coverage(warehouse, "with the new events")
    return new_events


def enrich_profiles(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Save the place matches as CSV checkpoints and append a profile for each new place. Returns the new profiles."""
    matches = materialize(lookups.extract_place_matches(responses))
    with warehouse.output("lookup_checkpoints").publishing() as folder:
        write_csv(lookups.to_checkpoint_rows(matches), folder)
    null_counts = dict(
        quality.null_profile(matches).select("column_name", "null_count").collect()
    )
    duplicate_count = quality.repeated_keys(
        matches.select("place_id"), "place_id"
    ).count()
    log.info(
        "place matches have the null counts %s and %d repeated place ids",
        null_counts,
        duplicate_count,
    )

    table = _get_or_create_table(warehouse, PROFILES_TABLE)
    return _append_load(table, profiles.build_new_profiles(matches, table.read()))


def backfill_place_ids(warehouse: Warehouse) -> DataFrame:
    """Backfill missing event place IDs from matching profiles. Returns all events with a `backfilled` flag."""
    table = warehouse.table(EVENTS_TABLE)
    backfilled_df = events.backfill_places(
        table.read(),
        warehouse.table(INSPECTIONS_TABLE).read(),
        warehouse.table(PROFILES_TABLE).read(),
    )
    written_df = table.replace(backfilled_df, audit=["backfilled"])
    _log_coverage(warehouse, "after matching")
    return written_df


def repair_profile_types(
    checkpoint_files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Restore profile types from CSV checkpoints. Returns all profiles with a `repaired` flag."""
    table = warehouse.table(PROFILES_TABLE)
    repaired_df = profiles.repair_types(
        table.read(), lookups.read_checkpoints(checkpoint_files)
    )
    return table.replace(repaired_df, audit=["repaired"])


def build_training_data(warehouse: Warehouse) -> DataFrame:
    """Overwrite the `flagged_profiles` table and the training table. Returns the training data."""
    flagged_profiles = warehouse.table("flagged_profiles").replace(
        profiles.get_profiles_with_venue_flags(warehouse.table(PROFILES_TABLE).read())
    )
    return warehouse.table(TRAINING_TABLE).replace(
        events.training_data(warehouse.table(EVENTS_TABLE).read(), flagged_profiles)
    )


def refresh_tables(
    responses: DataFrame, checkpoint_files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Run the five modelling jobs in dependency order. Returns the training data.

    Each job commits independently and is idempotent, so an interrupted refresh can safely be rerun.
    """
    _log_coverage(warehouse, "before the refresh")
    build_events(warehouse)
    enrich_profiles(responses, warehouse)
    backfill_place_ids(warehouse)
    repair_profile_types(checkpoint_files, warehouse)
    return build_training_data(warehouse)


def build_feature_matrix(
    training_df: DataFrame, warehouse: Warehouse
) -> tuple[MatrixEncoder, DataFrame]:
    """Overwrite the classification matrix and save the fitted encoder's medians, category levels and feature order."""
    encoder = MatrixEncoder.fit(training_df)
    matrix = warehouse.table("classification_matrix").replace(
        encoder.transform(training_df)
    )
    warehouse.output("matrix_encoder").commit(asdict(encoder))
    return encoder, matrix
