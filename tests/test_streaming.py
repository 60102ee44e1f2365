"""Tests that streams match the batch result regardless of micro-batch boundaries, arrival order, restarts or replays."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platewatch.plans import streams_sql, violations_sql
from platewatch.session import get_checkpoint_dir
from platewatch.sources.inputs import read_table, stream_table
from platewatch.sources.warehouse import Table
from platewatch.streaming import monitors
from platewatch.streaming.ingest import ingest_records
from tests.made_up import make_raw_record
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a function that streams a table as three files in reverse order, crashing just after the second commits."""

    def stream_in_batches(table_name: str, start_query) -> None:
        input_dir = Path(tmp_path, "arrivals", f"{table_name}.parquet")
        input_dir.mkdir(parents=True)
        rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        batch_size = rows.num_rows // 3 + 1

        def process_available_files() -> None:
            start_query(
                stream_table(
                    spark, str(input_dir.parent), table_name, files_per_batch=1
                )
            ).awaitTermination()

        def commit_and_crash(table, manifest, original_commit=Table.commit):
            original_commit(table, manifest)
            raise RuntimeError("made-up crash")

        pq.write_table(rows.slice(2 * batch_size), input_dir / "a.parquet")
        process_available_files()
        pq.write_table(rows.slice(batch_size, batch_size), input_dir / "b.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(Table, "commit", commit_and_crash)
            process_available_files()
        pq.write_table(rows.slice(0, batch_size), input_dir / "c.parquet")
        process_available_files()

    return stream_in_batches


def test_incremental_ingest(spark, warehouse, awkward_dir, feed, tmp_path):
    table = warehouse.table("ingested")
    stored_df = read_table(spark, awkward_dir, "stored_inspections")
    feed("raw_inspections", lambda raw_df: ingest_records(raw_df, stored_df, table))

    landing_dir = tmp_path / "arrivals"
    shutil.copy(
        f"{awkward_dir}/raw_inspections.parquet",
        landing_dir / "raw_inspections.parquet" / "replay.parquet",
    )
    ingest_records(
        stream_table(spark, str(landing_dir), "raw_inspections"), stored_df, table
    ).awaitTermination()
    expected = run_sql(streams_sql.FIRST_VALID_RECORDS, awkward_dir)
    assert_same_rows(table.read().select(*expected.column_names).toArrow(), expected)


def test_micro_batch_rewrites_only_affected_id_partitions_and_cleans_up_scratch_files(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "raw_inspections.parquet"
    table = warehouse.table("ingested")
    input_dir.mkdir()

    def ingest_batch(name: str, *records: dict) -> set[str]:
        pq.write_table(
            make_arrow_table("raw_inspections", records), input_dir / f"{name}.parquet"
        )
        raw_df = stream_table(spark, str(tmp_path), "raw_inspections")
        ingest_records(
            raw_df, make_df(spark, "stored_inspections", []), table
        ).awaitTermination()
        return set(table.read().inputFiles())

    def list_scratch_files() -> set[Path]:
        return set(Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob("*"))

    scratch_before = list_scratch_files()
    files_before = ingest_batch(
        "history",
        *(
            make_raw_record(number, inspection_id=f"{number}00000")
            for number in range(10, 30)
        ),
    )
    late_records = make_raw_record(1, inspection_id="1500000"), make_raw_record(
        99, inspection_id="1600000"
    )
    files_after = ingest_batch("late", *late_records)
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (20, 1, 1)
    assert collect_sorted_tuples(table.read(["15", "16"]), "record_no") == [(1,), (16,)]
    assert list_scratch_files() <= scratch_before


def test_stage_event_log(warehouse, awkward_dir, feed):
    feed(
        "stage_events",
        lambda messages_df: monitors.start_stage_events_stream(messages_df, warehouse),
    )
    events_df, durations_df = (
        warehouse.table(name).read()
        for name in (monitors.EVENT_LOG_TABLE, monitors.DURATION_LOG_TABLE)
    )
    assert_same_rows(
        events_df.toArrow(), run_sql(streams_sql.FIRST_MESSAGES, awkward_dir)
    )
    assert collect_sorted_tuples(durations_df) == collect_sorted_tuples(
        events_df.filter("duration_logged"), *durations_df.columns
    )
    assert any("subfolder=cleaner" in path for path in durations_df.inputFiles())


def test_chunk_health(warehouse, awkward_dir, feed):
    feed(
        "chunk_metrics",
        lambda metrics_df: monitors.start_chunk_health_stream(metrics_df, warehouse),
    )
    hourly_df = warehouse.table(monitors.CHUNK_HEALTH_TABLE).read()
    assert_same_rows(
        hourly_df.toArrow(), run_sql(streams_sql.HOURLY_CHUNK_HEALTH, awkward_dir)
    )


def test_violations_by_zip(warehouse, awkward_dir, feed):
    feed(
        "stored_inspections",
        lambda inspections_df: monitors.start_zip_counts_stream(
            inspections_df, warehouse
        ),
    )
    counts_df = warehouse.table(monitors.ZIP_COUNTS_TABLE).read()
    assert_same_rows(
        counts_df.toArrow(), run_sql(violations_sql.MENTIONS_PER_ZIP, awkward_dir)
    )
