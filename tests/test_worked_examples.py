"""Test queries on small synthetic datasets against expected results calculated by hand, independently of the SQL."""

import json
from datetime import date

import pytest

from platewatch.plans import enrichment, quality, scores, violations
from tests.made_up import (
    DAY_1,
    NAN,
    NOON,
    manifest,
    make_raw_record,
    make_stored_row,
    write_tables,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_tuples(
        query(spark, write_tables(tmp_path, tables))
    )


def make_inspection_row(
    place_id: str | None,
    day: int,
    violation_count: int | None,
    probability: float,
    failed: bool | None,
) -> tuple:
    return (
        f"{place_id}-{day}",
        place_id,
        date(2017, 1, day),
        violation_count,
        probability,
        probability,
        probability,
        None,
        failed,
    )


def test_equal_violation_totals_share_a_tier(run):
    totals = zip("abcdef", (1, 2, 2, 2, 5, 9))
    rows = [
        make_stored_row(name, dba_name=name, violation_codes=[1] * total)
        for name, total in totals
    ]
    rows += [
        make_stored_row("a", dba_name="a", load_id=0, violation_codes=[1] * 50),
        make_stored_row("g", dba_name="f"),
    ]
    expected_low = [
        ("a", "a", 1, "low"),
        ("b", "b", 2, "low"),
        ("c", "c", 2, "low"),
        ("d", "d", 2, "low"),
    ]
    expected_high = [
        ("e", "e", 5, "high"),
        ("f", "f", 9, "high"),
        ("g", "f", 9, "high"),
    ]
    assert (
        run(violations.violation_tiers, stored_inspections=rows)
        == expected_low + expected_high
    )


def test_zip_density_includes_businesses_without_violations_and_empty_map_areas(run):
    codes_by_business = {"a": [7, 7, None], "b": None, "c": []}
    rows = [
        make_stored_row(name, zip="1", dba_name=name, violation_codes=codes)
        for name, codes in codes_by_business.items()
    ]
    zip_geojson = json.dumps(
        {
            "features": [
                {"properties": {"zip": zip_code}} for zip_code in ("1", "1", "3")
            ]
        }
    )
    tables = {
        "stored_inspections": [
            *rows,
            make_stored_row("d", zip="2", violation_codes=[9]),
        ]
    }
    assert run(
        violations.zip_violation_density,
        bucket_files=[("m.json", "maps", NOON, zip_geojson)],
        **tables,
    ) == [
        ("7", "1", True, 2, 3, 0.67),
        ("7", "2", False, 0, 0, 0.0),
        ("7", "3", True, 0, 0, 0.0),
        ("9", "1", True, 0, 0, 0.0),
        ("9", "2", False, 1, 1, 1.0),
        ("9", "3", True, 0, 0, 0.0),
        ("all", "1", True, 2, 3, 0.67),
        ("all", "2", False, 1, 1, 1.0),
        ("all", "3", True, 0, 0, 0.0),
    ]


def test_report_diff_detects_reordered_and_removed_rows(run):
    reports = {
        "s_run1": "h\na\n",
        "s_run2": "h\na\n",
        "r_run1": "h\na\nb\nc",
        "r_run2": "h\na\nc\n\nb",
    }
    reports |= {"t_run1": "h\na\na\nb", "t_run2": "h\nx\na", "alone_run1": "h\na"}
    files = [
        (f"{name}.csv", "reports", NOON, content) for name, content in reports.items()
    ]
    assert run(quality.diff_report_runs, bucket_files=files) == [
        ("r", False, 3, 3, 2, 2, 0, 0),
        ("s", True, 1, 1, 0, None, 0, 0),
        ("t", False, 3, 2, 2, 1, 2, 1),
    ]


def test_manifest_audit_reconciles_manifests_with_ingested_chunks(run):
    chunks = [(1, 0), (1, 0), (1, 2000), (2, 0), (3, 0)]
    raw_records = [
        make_raw_record(index, run_id=run_id, chunk_offset=offset)
        for index, (run_id, offset) in enumerate(chunks)
    ]
    manifests = [
        manifest(1, 0, 0, 1000),
        manifest(2, 0, complete=False),
        (4, DAY_1, NOON, "{"),
    ]
    assert run(
        quality.manifest_audit, raw_inspections=raw_records, batch_manifests=manifests
    ) == [
        (1, "complete", 2, 2, 1, 1, 2, 1),
        (2, "incomplete", 1, 1, 0, 0, 0, 1),
        (3, "missing", 0, 1, 0, 1, 0, 1),
        (4, "unparsable", 0, 0, 0, 0, 0, 0),
    ]


def test_stage_status_uses_first_event_per_stage_and_tolerates_missing_events(run):
    messages = [
        (1, "extractor_completed", "1.5"),
        (1, "extractor_completed", "9"),
        (1, None, ""),
        (1, "", ""),
    ]
    messages += [
        (2, "loader_parquet_completed", "3"),
        (3, "cleaner_completed", "1e3"),
        (4, "Cleaner_completed", "2"),
    ]
    columns = ("run_id", "event", "duration")
    events = [
        {"event_no": event_no, "received_at": NOON, **dict(zip(columns, row))}
        for event_no, row in enumerate(messages)
    ]
    assert run(quality.run_stage_status, stage_events=events) == [
        (1, 1.5, None, None, "clean", 2),
        (2, None, None, 3.0, "done", 0),
        (3, None, None, None, "load", 0),
        (4, None, None, None, "extract", 0),
    ]


def test_backfill_fills_only_null_place_ids_with_min_matching_id(run):
    stored_rows = [
        make_stored_row("1", dba_name="CAFE"),
        make_stored_row("2", dba_name="cafe"),
        make_stored_row("3", dba_name="cafe "),
    ]
    profiles = [
        {
            "place_id": place_id,
            "load_id": 1,
            "dba_name": "Cafe",
            "address": "X",
            "zip": "x",
        }
        for place_id in "aB"
    ]
    inspection_place_ids = [("1", None), ("1", None), ("2", "z"), ("3", None)]
    events = [
        {"inspection_id": inspection_id, "load_id": 1, "place_id": place_id}
        for inspection_id, place_id in inspection_place_ids
    ]
    tables = {
        "stored_inspections": stored_rows,
        "restaurant_profile": profiles,
        "inspection_events": events,
    }
    expected = [
        ("1", 1, "B", True),
        ("1", 1, "B", True),
        ("2", 1, "z", False),
        ("3", 1, None, False),
    ]
    assert run(enrichment.backfill_place_ids, **tables) == expected


def test_histogram_assigns_boundary_score_to_upper_bin(run):
    rows = [
        make_inspection_row("p", day, 0, probability, None)
        for day, probability in enumerate([0.0, 0.029, 0.03, 0.45, 0.9, NAN], 1)
    ]
    bins = run(scores.score_histogram, score_log=rows)
    assert {bin_number: count for bin_number, _, _, count in bins if count} == {
        1: 2,
        2: 1,
        16: 1,
        30: 1,
    }
    assert (len(bins), *bins[15][1:3]) == pytest.approx((30, 0.45, 0.48))


INSPECTION_ROWS = [
    make_inspection_row("p", 1, 4, NAN, True),
    make_inspection_row("p", 3, None, 0.1, False),
    make_inspection_row("p", 7, 2, 0.9, True),
    make_inspection_row("p", 8, 3, 0.8, True),
    make_inspection_row("p", 18, None, 0.5, False),
    make_inspection_row(None, 9, 9, 0.9, True),
]


def test_error_analysis_intervals_include_unscored_inspections(run):
    assert run(scores.error_analysis, score_log=INSPECTION_ROWS) == [
        ("FP", 1, None, 10.0, 11.0),
        ("TP", 2, 2.5, 2.5, 5.5),
    ]


def test_risk_group_profile_summarizes_prior_inspections(run):
    stats = {
        row[:2]: row[2:]
        for row in run(scores.risk_group_profile, score_log=INSPECTION_ROWS)
    }
    assert len(stats) == 10
    assert stats["low", "fail_rate"] == (1, 1, 1, 1, 1, 1, 1)
    assert stats["high", "prior_total_violations"] == (2, 5, 4, 4.5, 5, 5.5, 6)
    assert stats["high", "fail_rate"] == pytest.approx(
        (2, 7 / 12, 1 / 2, 13 / 24, 7 / 12, 5 / 8, 2 / 3)
    )
