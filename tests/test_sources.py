"""Tests for warehouse tables, file I/O and the paginated source. All records and responses are synthetic."""

import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewatch import session
from platewatch.jobs import extract
from platewatch.operators.monitoring import folder_freshness
from platewatch.sources import csv_files, files, inputs
from platewatch.sources.page_fetcher import fetch_run
from tests.support import make_df, collect_sorted_tuples


def make_dated_df(spark, *rows):
    return make_df(
        spark,
        "run_date date, name string",
        [(date(2025, 1, day), name) for day, name in rows],
    )


def test_append_adds_nullable_columns_but_rejects_type_changes(spark, warehouse):
    table = warehouse.table("t").create("a int")
    assert collect_sorted_tuples(table.read()) == []
    table.append(make_df(spark, "a int", [(1,)]))
    table.append(make_df(spark, "b string, a int", [("x", 2)]))
    with pytest.raises(ValueError, match="column a is int"):
        table.append(make_df(spark, "a string", [("3",)]))
    assert collect_sorted_tuples(table.read()) == [(1, None), (2, "x")]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(4, numPartitions=4))
    with pytest.raises(PySparkException):
        table.replace(table.read().select((6 / (col("id") - 3)).alias("id")))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,), (3,)]


def test_run_date_partitions_are_overwritten_and_source_files_preserved(
    spark, warehouse, tmp_path
):
    source_path = str(tmp_path / "source")
    make_dated_df(spark, (1, "old"), (2, "old"), (3, "old")).write.partitionBy(
        "run_date"
    ).parquet(source_path)
    table = warehouse.table("t").start_from(source_path).partitioned_by("run_date")
    table.replace_partitions(
        make_dated_df(spark, (2, "first"), (3, "first")), ["2025-01-02", "2025-01-03"]
    )
    for name in ("second", "third"):
        table.replace_partitions(make_dated_df(spark, (3, name)), ["2025-01-03"])
    expected = [(1, "old"), (2, "first"), (3, "third")]
    assert collect_sorted_tuples(table.read(), F.day("run_date"), "name") == expected
    table.compact()
    assert collect_sorted_tuples(table.read(), F.day("run_date"), "name") == expected
    table.truncate()
    assert (
        table.read().count(),
        len(table.read().columns),
        spark.read.parquet(source_path).count(),
    ) == (0, 2, 3)


def test_output_is_published_only_on_success(warehouse):
    output = warehouse.output("export")
    with output.publishing() as published_dir:
        pass
    with pytest.raises(RuntimeError), output.publishing():
        raise RuntimeError("stopped")
    assert output.folder() == published_dir


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text(spark, f"{tmp_path}/note", "é😀")
    with pytest.raises(FileExistsError):
        files.write_text(spark, f"{tmp_path}/note", "other")
    assert files.read_text(spark, f"{tmp_path}/note") == "é😀"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#x",
        "null",
        "😀" * 9999,
    ]
    df = make_df(spark, "a string, b string", [(a, b) for a in values for b in values])
    csv_files.write_csv(df, f"{tmp_path}/out")
    assert collect_sorted_tuples(
        csv_files.read_csv(spark, f"{tmp_path}/out", df.schema)
    ) == collect_sorted_tuples(df)


def test_folder_freshness_audits_files_on_disk(spark, tmp_path):
    (tmp_path / "reports").mkdir()
    for name in ("a.csv", "b.csv", "c.txt"):
        (tmp_path / "reports" / name).write_text("x\ny\n")
    files_df = inputs.read_text_files(spark, str(tmp_path), "*.csv")
    assert collect_sorted_tuples(files_df, "file_name", "content") == [
        ("a.csv", "x\ny\n"),
        ("b.csv", "x\ny\n"),
    ]
    assert collect_sorted_tuples(
        folder_freshness(files_df), "dataset", "file_count"
    ) == [("reports", 2)]


@pytest.mark.parametrize(
    "text", ["2025-1-6", "20250106", "2025-02-30", "2025-01-06 ", "../x", ""]
)
def test_invalid_run_dates_are_rejected(text):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        inputs.validate_run_dates([text])


def test_raw_files_with_missing_columns_are_rejected(spark, tmp_path):
    make_df(spark, "raw_inspections", []).drop("zip", "aka_name").write.parquet(
        f"{tmp_path}/raw_inspections.parquet"
    )
    with pytest.raises(ValueError, match="aka_name, zip"):
        inputs.read_raw_records(spark, str(tmp_path))


def test_scratch_paths_are_under_configured_checkpoint_dir(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set(session.CHECKPOINT_DIR_KEY, str(tmp_path))
    assert session.new_scratch_path(new_session, "job").startswith(f"{tmp_path}/")


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_KEY):
        session.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_replace_partitions_preserves_other_partitions_and_adds_no_read_filter(
    spark, warehouse, capsys
):
    table = (
        warehouse.table("t")
        .create("run_date date, name string")
        .partitioned_by("run_date")
    )
    table.append(make_dated_df(spark, *((day, "old") for day in range(1, 21))))
    files_before = set(table.read().inputFiles())
    for name in ("first", "second"):
        table.replace_partitions(
            make_dated_df(spark, (3, name)), ["2025-01-03", "2025-01-04"]
        )
    expected = [
        (day, "second" if day == 3 else "old") for day in range(1, 21) if day != 4
    ]
    assert collect_sorted_tuples(table.read(), F.day("run_date"), "name") == expected
    files_after = set(table.read().inputFiles())
    assert (len(files_before - files_after), files_after - files_before) == (
        2,
        set(table.read(["2025-01-03"]).inputFiles()),
    )
    assert len(table.manifest()["parts"]) == 19
    table.read().explain()
    assert "NOT" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("max_offset", "pages", "complete"), [(0, 6, True), (1500, 2, False)]
)
def test_pages_are_fetched_in_batches_with_retries(
    spark, warehouse, tmp_path, max_offset, pages, complete
):
    def fetch_page(offset: int, limit: int) -> tuple[int, str]:
        attempt_marker = tmp_path / f"tried-{offset}"
        if offset == limit and not attempt_marker.exists():
            attempt_marker.touch()
            raise ConnectionError
        return 200, json.dumps(
            [{"inspection_id": str(offset)}] if offset < 5 * limit else []
        )

    attempts = fetch_run(
        spark,
        fetch_page,
        1,
        "2025-01-06",
        max_offset=max_offset,
        first_wave=2,
        retry_seconds=0,
    )
    extract.extract_pages(attempts, warehouse, max_offset=max_offset)
    page_statuses = collect_sorted_tuples(
        extract.read_page_status(warehouse),
        "page_offset",
        "attempts",
        "upload_complete",
    )
    assert page_statuses == [
        (1000 * page, 2 if page == 1 else 1, complete) for page in range(pages)
    ]
