"""Test approximate aggregates against exact values, plus options and outputs the predefined queries do not cover."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from platewatch import rules
from platewatch.jobs import exports, modelling
from platewatch.jobs.load import INSPECTIONS_TABLE
from platewatch.operators import (
    cooccurrence,
    decisions,
    lookups,
    monitoring,
    report_checks,
    violations,
)
from platewatch.plans import shared_sql, violations_sql
from platewatch.plans import violations as violation_queries
from platewatch.plans.enrichment_sql import REFRESHED_TRAINING_DATA
from platewatch.sources import files
from platewatch.sources.inputs import read_bucket_folder, read_table, read_text_files
from tests.made_up import NOON, to_csv_text, make_stored_row
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    get_sample_dir,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir) -> str:
    return {
        "sample": get_sample_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_approx_facility_counts_are_close_to_exact_counts(spark, data_dir):
    exact_rows = run_sql(violations_sql.FACILITIES_PER_ZIP, data_dir).to_pylist()
    exact = {(row["level"], row["zip"]): row for row in exact_rows}
    estimates = violation_queries.approx_facilities_per_zip(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for level, zip_code, row_count, facility_count in estimates:
        assert row_count == exact[level, zip_code]["row_count"]
        assert facility_count == pytest.approx(
            exact[level, zip_code]["num_facilities"], rel=0.05, abs=2
        )


def test_approx_tier_cutoffs_are_observed_totals_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT facility_category, dba_name, len({shared_sql.NON_NULL_CODES}) AS n FROM {shared_sql.CURRENT_INSPECTIONS}"
    totals_by_group = {("all", ""): Counter()}
    for row in run_sql(sql, data_dir).to_pylist():
        for group in (("all", ""), ("category", row["facility_category"])):
            totals_by_group.setdefault(group, Counter())[row["dba_name"]] += row["n"]

    estimates = violation_queries.approx_tier_cuts(spark, data_dir).collect()
    assert len(estimates) == len(totals_by_group)
    for level, category, n, *cutoffs in estimates:
        totals = sorted(totals_by_group[level, category].values())
        assert n == len(totals)
        for quantile, cutoff in zip((1 / 3, 2 / 3), cutoffs):
            assert cutoff in (totals or [None])
            assert sum(total < cutoff for total in totals) <= (quantile + 0.01) * n + 1
            assert sum(total <= cutoff for total in totals) >= (quantile - 0.01) * n - 1


def test_heatmap_pivots_halved_counts_into_square_matrix(spark):
    rows = [
        make_stored_row("1", violation_codes=[3, 3, 10]),
        make_stored_row("2", violation_codes=[10, 3, 64]),
    ]
    inspections = make_df(spark, INSPECTIONS_TABLE, rows)
    code_lookup = make_df(spark, "violation_code_sheet", [(3, "c"), (10, "j")])
    pairs = cooccurrence.top_code_pairs(
        inspections, violations.code_counts(inspections), code_lookup
    )
    matrix = cooccurrence.heatmap_matrix(cooccurrence.heatmap_cells(pairs, halve=True))
    assert matrix.columns[3:] == ["10", "3", "64"]
    assert [row[2:] for row in matrix.collect()] == [
        ("10 - j", 0, 1, 0.5),
        ("3 - c", 1, 0, 0.5),
        (None, 0.5, 0.5, 0),
    ]


def test_inspection_filters_are_optional_and_pushed_down(spark, awkward_dir, capsys):
    inspections = read_table(spark, awkward_dir, INSPECTIONS_TABLE)
    rows = inspections.collect()
    assert violations.filter_inspections(inspections).count() == len(rows)
    filtered_df = violations.filter_inspections(inspections, code=7)
    assert filtered_df.count() == sum(7 in (row.violation_codes or []) for row in rows)

    violations.filter_inspections(
        inspections, last_date=date(2024, 1, 1), category="school"
    ).explain("formatted")
    (pushed_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert "LessThanOrEqual(inspection_date,2024-01-01)" in pushed_filters
    assert "EqualTo(facility_category,school)" in pushed_filters


def test_handwashing_codes_are_configurable(spark):
    inspections = make_df(
        spark,
        INSPECTIONS_TABLE,
        [make_stored_row("1", violation_codes=codes) for codes in ([5, 33], [7], None)],
    )
    for codes, flagged_count in (
        (rules.HANDWASHING_CODES, 1),
        (rules.WIDE_HANDWASHING_CODES, 2),
    ):
        assert collect_sorted_tuples(
            violations.count_handwashing_by_result(inspections, codes)
        ) == [("x", 3, flagged_count, 1)]


def test_recommendations_join_profiles_by_place_id_or_name(spark):
    schema = "inspection_id string, place_id string, dba_name string, decision string, num_violations bigint"
    decisions_df = make_df(
        spark, schema, [(place_id, place_id, "chain", "pass", 0) for place_id in "ab"]
    )
    branches = [
        {"place_id": place_id, "load_id": 1, "dba_name": "chain", "address": place_id}
        for place_id in "ab"
    ]
    profiles = make_df(spark, modelling.PROFILES_TABLE, branches)
    assert collect_sorted_tuples(
        decisions.rank_recommendations(decisions_df, profiles), "rank", "address"
    ) == [(1, "a"), (2, "b")]
    assert collect_sorted_tuples(
        decisions.rank_recommendations(decisions_df, profiles, True), "address"
    ) in ([("a",)] * 2, [("b",)] * 2)


def test_lookup_batches_are_read_by_index(spark, warehouse):
    inspections = make_df(
        spark,
        INSPECTIONS_TABLE,
        [make_stored_row("1", dba_name=name) for name in "edcbaa"],
    )
    exports.export_master_list(inspections, warehouse, batch_size=2)
    batches = [
        [row.dba_name for row in exports.read_lookup_batch(warehouse, n).collect()]
        for n in range(3)
    ]
    assert batches == [["a", "b"], ["c", "d"], ["e"]]
    with pytest.raises(IndexError):
        exports.read_lookup_batch(warehouse, 3)


def test_dashboard_time_range_is_inclusive(spark, awkward_dir):
    hour = timedelta(hours=1)
    dashboard_df = monitoring.chunk_dashboard_metrics(
        read_table(spark, awkward_dir, "chunk_metrics"), hour, NOON - hour
    )
    assert dashboard_df.select("logged_at").distinct().count() == 3


def test_inspector_reports_are_validated_against_configured_inspector_and_month(spark):
    header = (
        "inspection_date",
        "inspector_id",
        "zip",
        "dba_name",
        "predicted_failure_probability",
    )
    cases = {
        "right": ("2024-03-09", "7"),
        "late": ("2024-04-01", "7"),
        "other": ("2024-03-09", "8"),
    }
    config = json.dumps({"top_n": 1, "inspector_id": "7", "month_year_tag": "2024_03"})
    schema = "file_name string, content string"
    reports = [
        (f"{name}.csv", to_csv_text(header, (*values, 1, "a", 0.5)))
        for name, values in cases.items()
    ]
    configs = [(f"{name}.json", config) for name in cases]
    results = report_checks.validate_reports(
        make_df(spark, schema, reports), make_df(spark, schema, configs)
    )
    assert results.count() == 18
    assert collect_sorted_tuples(results.filter("NOT passed")) == [
        (name, "inspector_month_match", False) for name in ("late", "other")
    ]


def test_all_columns_of_wide_report_are_parsed(spark):
    header = (
        *(f"extra, {index}" for index in range(17)),
        "zip",
        "dba_name",
        "predicted_failure_probability",
    )
    content = to_csv_text(header, (*range(17), 1, "a", 0.5), (*range(17), 1, "b", 0.5))
    schema = "file_name string, content string"
    reports = make_df(spark, schema, [("t.csv", content)])
    configs = make_df(spark, schema, [("t.json", '{"top_n": 2}')])
    assert (
        collect_sorted_tuples(
            report_checks.validate_reports(reports, configs), "passed"
        )
        == [(True,)] * 6
    )


def test_refresh_is_idempotent_after_interrupted_run(spark, warehouse, awkward_dir):
    warehouse.start_from(
        awkward_dir, INSPECTIONS_TABLE, modelling.EVENTS_TABLE, modelling.PROFILES_TABLE
    )
    responses = read_table(spark, awkward_dir, "lookup_responses")
    modelling.build_events(warehouse)
    modelling.enrich_profiles(responses, warehouse)

    snapshots = []
    for _ in range(2):
        training_df = modelling.refresh_tables(
            responses, read_bucket_folder(spark, awkward_dir, "checkpoints"), warehouse
        )
        assert_same_rows(
            training_df.toArrow(), run_sql(REFRESHED_TRAINING_DATA, awkward_dir)
        )
        snapshots.append(
            [
                warehouse.table(name).read().toArrow()
                for name in (modelling.EVENTS_TABLE, modelling.PROFILES_TABLE)
            ]
        )
    for before, after in zip(*snapshots):
        assert_same_rows(after, before)

    assert 38 in json.loads(
        files.read_text(
            spark, f"{warehouse.output('critical_codes').folder()}/codes.json"
        )
    )
    checkpoints_df = lookups.read_checkpoints(
        read_text_files(spark, warehouse.output("lookup_checkpoints").folder())
    )
    columns = ("place_id", "address", "rating")
    assert collect_sorted_tuples(checkpoints_df, *columns) == collect_sorted_tuples(
        lookups.extract_place_matches(responses), *columns
    )
