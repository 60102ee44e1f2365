"""Test the extract, clean and load jobs: published outputs, crash recovery and idempotent reruns.

All records, pages and corrupt files are synthetic.
"""

import json
import logging
from pathlib import Path

import pytest

from platewatch.jobs import clean, extract, ingest, load
from platewatch.jobs.stage_log import get_latest_completions
from platewatch.operators.monitoring import STAGE_EVENTS, chunk_dashboard_metrics
from platewatch.operators.pages import summarize_page_lines
from platewatch.sources.chunk_folders import read_chunk_folders
from platewatch.sources.ndjson import scan_lines
from platewatch.sources.warehouse import Table
from tests.made_up import (
    DAY_1,
    DAY_2,
    manifest,
    make_api_page,
    make_raw_record,
    make_source_record,
    make_stored_row,
)
from tests.support import make_df, collect_sorted_tuples

FIRST, SECOND = str(DAY_1), str(DAY_2)
RUN_PAGES = [
    make_api_page(1, 0, ["1000001", "1000002"]),
    make_api_page(1, 1000, ["1000003"]),
    make_api_page(1, 2000, "[]"),
]
EXPECTED_IDS = [("1000001",), ("1000002",), ("1000003",)]


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def read_landed_ids(warehouse) -> list[tuple]:
    return collect_sorted_tuples(
        extract.read_landed_records(warehouse, [FIRST]), "inspection_id"
    )


def read_loaded_rows(warehouse, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(
        warehouse.table(load.INSPECTIONS_TABLE).read(), *columns
    )


def stop(*_, **__):
    raise RuntimeError("stopped")


def test_extraction_resumes_after_max_offset_and_failed_page(spark, warehouse):
    def run_extract(pages, **options) -> tuple:
        extract.extract_pages(
            make_df(spark, "api_pages", pages), warehouse, [FIRST], **options
        )
        (run,) = extract.run_manifests(warehouse).collect()
        return (
            run.next_offset,
            len(json.loads(run.manifest)["files"]),
            json.loads(run.manifest)["upload_complete"],
        )

    assert run_extract(
        [*RUN_PAGES, make_api_page(2, 0, "[]", day=DAY_2)], max_offset=1
    ) == (1000, 1, False)
    assert run_extract(
        [RUN_PAGES[0], make_api_page(1, 1000, "busy", status=503), RUN_PAGES[2]]
    ) == (1000, 1, False)
    assert run_extract(RUN_PAGES) == run_extract(RUN_PAGES) == (2000, 2, True)
    assert read_landed_ids(warehouse) == EXPECTED_IDS
    assert collect_sorted_tuples(extract.read_page_status(warehouse), "outcome") == [
        ("end",),
        ("landed",),
        ("landed",),
    ]
    dashboard_df = chunk_dashboard_metrics(
        warehouse.table(extract.METRICS_TABLE).read()
    )
    assert collect_sorted_tuples(
        dashboard_df, "chunk_offset", "fetch_failure_flag"
    ) == [(0, 0), (1000, 0), (1000, 1), (2000, 0)]


def test_extraction_retry_after_crash_does_not_duplicate_records(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(extract, "manifest_text", stop)
        extract.extract_pages(make_df(spark, "api_pages", RUN_PAGES), warehouse)
    extract.extract_pages(make_df(spark, "api_pages", RUN_PAGES), warehouse)
    assert read_landed_ids(warehouse) == EXPECTED_IDS
    metrics = warehouse.table(extract.METRICS_TABLE).read()
    assert collect_sorted_tuples(metrics, "chunk_offset", "rows_extracted") == [
        (0, 2),
        (1000, 1),
        (2000, 0),
    ]


# Each function takes the contents of a landed file and returns a truncated version.
CORRUPTIONS = {
    "cut in a line": lambda text: text[:-20],
    "cut after a line": lambda text: text.partition("\n")[0],
}


def corrupt_landed_files(warehouse, corrupt_fn, keep_checksums: bool = False) -> None:
    for path in Path(warehouse.root, "landing").rglob("part-*"):
        path.write_text(corrupt_fn(path.read_text()))
        if not keep_checksums:
            path.with_name(f".{path.name}.crc").unlink()


@pytest.mark.parametrize(
    ("damage", "keep_checksums"),
    [*((name, False) for name in CORRUPTIONS), ("cut in a line", True)],
)
def test_pages_in_corrupt_file_are_reextracted(
    spark, warehouse, damage, keep_checksums
):
    pages = make_df(spark, "api_pages", RUN_PAGES).coalesce(1)
    extract.extract_pages(pages, warehouse)
    corrupt_landed_files(warehouse, CORRUPTIONS[damage], keep_checksums)
    assert ingest.ingest(pages, warehouse) == []
    assert read_loaded_rows(warehouse, "inspection_id") == EXPECTED_IDS


def test_run_date_is_deferred_until_missing_pages_are_supplied(spark, warehouse):
    pages = make_df(spark, "api_pages", RUN_PAGES)
    extract.extract_pages(pages, warehouse)
    corrupt_landed_files(warehouse, CORRUPTIONS["cut in a line"])
    assert ingest.ingest(pages.filter("page_offset > 0"), warehouse) == [FIRST]
    assert (
        get_latest_completions(warehouse, "clean")
        == get_latest_completions(warehouse, "load")
        == {}
    )
    assert ingest.ingest(pages, warehouse) == []
    assert read_loaded_rows(warehouse, "inspection_id") == EXPECTED_IDS


def test_conversion_preserves_numeric_literals_and_avoids_metadata_field_collision(
    spark, warehouse
):
    record = r'{"_page":1,"_page_":{"n":-12},"x":[0.12345678901234567890123,1.50,-2E+400],"dba_name":"a\":1.50\\"}'
    lines = extract.convert_pages(
        make_df(spark, "api_pages", [make_api_page(7, 0, f"[{record}]")]), warehouse
    )
    assert lines.first().line.startswith(f'{record[:-1]},"_page__":')
    assert collect_sorted_tuples(
        summarize_page_lines(lines), "run_id", "dba_name", "field_count"
    ) == [(7, 'a":1.50\\', 4)]


def test_conversion_preserves_all_fields_and_reports_malformed_bodies(spark, warehouse):
    records = [
        {"a": {"b": [1, 2.5, None, "é\n😀"]}, "null": None, "big": 10**30, "": True},
        {},
    ]
    pages = make_df(
        spark,
        "api_pages",
        [
            make_api_page(1, 0, json.dumps(records, indent=2)),
            make_api_page(2, 0, "[{}, {"),
        ],
    )
    extract.convert_pages(pages, warehouse)
    lines = [
        json.loads(row.line)
        for row in extract.convert_pages(pages, warehouse).collect()
    ]
    assert [line.pop("_page")["position"] for line in lines] == [1, 2]
    assert lines == records
    assert collect_sorted_tuples(
        warehouse.table("unconverted_pages").read(), "run_id"
    ) == [(2,)]


def test_cleaning_logs_dropped_row_count_per_rule(spark, warehouse, caplog):
    cases = [
        {},
        {},
        {"city": None},
        {"violations": None, "results": "pass"},
        {"inspection_id": "1"},
    ]
    cases += [
        {"inspection_id": "1000002", "zip": "60614-1234"},
        {"inspection_id": "1000003", "latitude": "NaN"},
    ]
    raw_df = make_df(
        spark,
        "raw_inspections",
        [make_raw_record(index, **overrides) for index, overrides in enumerate(cases)],
    )
    with caplog.at_level(logging.INFO, "platewatch"):
        assert clean.clean_table(raw_df, warehouse).count() == 1
    assert list(caplog.records[-1].args.values()) == [1] * 7


@pytest.fixture
def two_batches(spark, warehouse):
    rows = [
        make_raw_record(1, violations=None),
        make_raw_record(2, run_id=2, run_date=DAY_2),
    ]
    rows.append(make_raw_record(3, run_id=2, run_date=DAY_2, inspection_id="1000002"))
    raw_df = make_df(spark, "raw_inspections", rows)
    manifests = make_df(
        spark, "batch_manifests", [manifest(1, 0, 1000), manifest(2, 0)]
    )
    clean.clean_batches(raw_df, manifests, warehouse)
    return raw_df, manifests


def test_batches_are_published_as_json_and_parquet_and_overwritten_by_date(
    warehouse, two_batches
):
    def read_published(file_format: str):
        return clean.read_batches(
            warehouse, clean.batch_manifests(warehouse, None, file_format), file_format
        )

    assert collect_sorted_tuples(read_published("json")) == collect_sorted_tuples(
        read_published("parquet")
    )
    (json_path,) = clean.batch_manifests(warehouse, [FIRST], "json")[0]["files"]
    assert json.loads(to_local_path(json_path).read_text())["violations"] is None
    event = get_latest_completions(warehouse, "clean")[FIRST]
    assert (event["parquet_files"], event["json_files"], event["missing_chunks"]) == (
        1,
        1,
        1,
    )

    raw_df, manifests = two_batches
    clean.clean_batches(raw_df, manifests.limit(0), warehouse, [SECOND])
    assert (
        collect_sorted_tuples(read_published("parquet"), "run_date")
        == collect_sorted_tuples(read_published("json"), "run_date")
        == [(DAY_1,)]
    )


def test_cleaning_only_processes_chunks_listed_in_complete_manifests(
    warehouse, two_batches, tmp_path
):
    def make_chunk(*record_overrides: dict) -> str:
        return "".join(
            json.dumps(make_source_record(**overrides)) + "\n"
            for overrides in record_overrides
        )

    amended_chunk = make_chunk(
        {"inspection_id": "3000001"},
        {"inspection_id": "3000001", "dba_name": "Amended"},
    )
    file_contents = {
        "2025-02-01/_manifest.json": manifest(0, 0, 1000, 3000)[-1],
        "2025-02-01/offset_0.json": amended_chunk,
        "2025-02-01/offset_1000.json": make_chunk({"inspection_id": "3000002"})
        + "{cut",
        "2025-02-01/offset_2000.json": make_chunk({"inspection_id": "3000003"}),
        "2025-02-02/_manifest.json": manifest(0, 0, complete=False)[-1],
        "2025-02-02/offset_0.json": make_chunk({"inspection_id": "3000004"}),
        "2025-02-03/_manifest.json": "[",
        "2025-02-04/offset_0.json": make_chunk({"inspection_id": "3000005"}),
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    cleaned_df = clean.clean_batches(
        *read_chunk_folders(str(tmp_path), warehouse), warehouse
    )
    assert collect_sorted_tuples(cleaned_df, "inspection_id", "dba_name") == [
        ("3000001", "amended")
    ]
    assert collect_sorted_tuples(warehouse.table("skipped_files").read(), "reason") == [
        ("malformed",)
    ]
    assert (
        get_latest_completions(warehouse, "clean")["2025-02-01"]["missing_chunks"] == 2
    )
    load.load_batches(warehouse)
    assert read_loaded_rows(warehouse, "inspection_id") == [
        *EXPECTED_IDS[:2],
        ("3000001",),
    ]


def test_load_clears_partial_load_and_is_idempotent(spark, warehouse, two_batches):
    existing_rows = [
        make_stored_row("1000002"),
        make_stored_row("half-done", run_date=DAY_1, load_id=2),
    ]
    warehouse.table(load.INSPECTIONS_TABLE).replace(
        make_df(spark, load.INSPECTIONS_TABLE, existing_rows)
    )
    load.load_batches(warehouse)
    first_load_rows = read_loaded_rows(warehouse)
    assert read_loaded_rows(warehouse, "inspection_id", "violation_count") == [
        ("1000001", 0),
        ("1000002", None),
    ]
    load.load_batches(warehouse)
    assert read_loaded_rows(warehouse) == first_load_rows

    warehouse.output(f"cleaned/parquet/batches/{FIRST}").commit(
        {"upload_complete": False}
    )
    load.load_batches(warehouse, full_reload=True)
    assert read_loaded_rows(warehouse, "inspection_id", "run_date") == [
        ("1000001", DAY_2),
        ("1000002", DAY_2),
    ]


def test_ndjson_load_evolves_schema_and_loads_each_file_once(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()

    def write_and_load(**file_contents: str):
        for name, text in file_contents.items():
            (input_dir / f"{name}.json").write_text(text)
        return load.load_ndjson(scan_lines(spark, [str(input_dir)]), warehouse)

    write_and_load(
        a='{"inspection_id": "1"}\n',
        broken='{"inspection_id": "2"}\n{"insp',
        blank="\n",
    )
    assert collect_sorted_tuples(warehouse.table("skipped_files").read(), "reason") == [
        ("empty",),
        ("malformed",),
    ]
    df = write_and_load(
        b='{"inspection_id": "3", "ward": 4, "a.b": 0.5, "at": {"x": 1}, "ZIP": "x", "tags": ["t"]}'
    )
    assert df.dtypes[7:11] == [
        ("a.b", "double"),
        ("at", "string"),
        ("tags", "array<string>"),
        ("ward", "bigint"),
    ]
    assert collect_sorted_tuples(df, "inspection_id", "ward", "at") == [
        ("1", None, None),
        ("3", 4, '{"x":1}'),
    ]

    df = write_and_load(
        c='{"inspection_id": "4", "ward": 1.5, "Ward": 7, "ZIP": "y", "zip": "z", "tags": true}'
    )
    upper_zip, upper_ward = df.columns[11:]
    assert (upper_zip[:4], upper_ward[:5]) == ("ZIP_", "Ward_")
    assert collect_sorted_tuples(
        df, "inspection_id", "ward", upper_ward, "zip", upper_zip, "tags"
    )[1:] == [
        ("3", 4.0, None, None, "x", '["t"]'),
        ("4", 1.5, 7, "z", "y", "true"),
    ]


@pytest.mark.parametrize("stage", ["clean_batches", "load_batches"])
def test_ingest_resumes_from_failed_stage(spark, warehouse, monkeypatch, stage):
    pages = make_df(spark, "api_pages", RUN_PAGES)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ingest, stage, stop)
        ingest.ingest(pages, warehouse)
    ingest.ingest(pages, warehouse)
    monkeypatch.setattr(Table, "append", stop)
    ingest.ingest(pages, warehouse)

    assert read_loaded_rows(warehouse, "inspection_id") == EXPECTED_IDS
    events = spark.read.json(f"{warehouse.root}/stage_log", recursiveFileLookup=True)
    assert collect_sorted_tuples(events, "event", "run_date") == sorted(
        (event, FIRST) for event in STAGE_EVENTS.values()
    )


def test_late_completing_run_is_still_loaded(spark, warehouse):
    late_pages = [
        make_api_page(2, 0, ["1000001", "1000004"]),
        make_api_page(2, 1000, "[]"),
    ]
    ingest.ingest(make_df(spark, "api_pages", [*RUN_PAGES, late_pages[0]]), warehouse)
    assert read_loaded_rows(warehouse, "inspection_id") == EXPECTED_IDS
    ingest.ingest(make_df(spark, "api_pages", [*RUN_PAGES, *late_pages]), warehouse)
    assert read_loaded_rows(warehouse, "inspection_id") == [*EXPECTED_IDS, ("1000004",)]
