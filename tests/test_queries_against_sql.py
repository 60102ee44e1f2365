"""Tests that every exact query returns the same rows as its reference SQL."""

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.statements import REFERENCE_SQL
from tests.support import (
    assert_same_rows,
    large_table_settings,
    run_sql,
    get_sample_dir,
)

parametrize_all_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def run_selected_queries(request, spark, data_dir: str) -> dict[object, Future]:
    """Map each query used by a selected test to a future of its DataFrame and collected Arrow table.

    Small queries spend most of their time waiting, so they run concurrently.
    """

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df, result_df.toArrow()

    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in (item.callspec.params["query"] for item in dependent_tests)
        }


@pytest.fixture(scope="module")
def on_samples(request, spark):
    return run_selected_queries(request, spark, get_sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    with large_table_settings(spark):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_odd_samples(request, spark):
    if not os.path.isdir(get_sample_dir("odd")):
        pytest.skip("the sample tables with nulls and repeated rows are optional")
    return run_selected_queries(request, spark, get_sample_dir("odd"))


@pytest.fixture(scope="module")
def on_no_rows(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@parametrize_all_queries
def test_matches_sql_on_sample_tables(query, on_samples, capsys):
    result_df, actual = on_samples[query].result()
    assert_same_rows(actual, run_sql(REFERENCE_SQL[query], get_sample_dir("sf0.01")))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [name for name in SLOW_OPERATORS if name in plan]


@parametrize_all_queries
def test_matches_sql_on_edge_cases_with_hot_keys(query, on_awkward_rows, awkward_dir):
    _, actual = on_awkward_rows[query].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(REFERENCE_SQL[query], awkward_dir))


@pytest.mark.slow
@parametrize_all_queries
def test_matches_sql_on_samples_with_nulls_and_duplicates(query, on_odd_samples):
    _, actual = on_odd_samples[query].result()
    assert_same_rows(actual, run_sql(REFERENCE_SQL[query], get_sample_dir("odd")))


@parametrize_all_queries
def test_matches_sql_on_empty_tables(query, on_no_rows, empty_dir):
    _, actual = on_no_rows[query].result()
    assert_same_rows(actual, run_sql(REFERENCE_SQL[query], empty_dir))
