"""Tests that counts and audits limit shuffle volume without changing their results."""

import pytest
from pyspark.sql.functions import col, concat, desc, lit, sequence, when

from platewatch.jobs import views
from platewatch.jobs.load import INSPECTIONS_TABLE
from platewatch.operators import cooccurrence, skew, violations
from platewatch.operators.ranking import top_n_per_group
from platewatch.session import get_shuffle_partitions
from tests.made_up import NAN, make_stored_row
from tests.support import assert_same_rows, make_df, collect_sorted_tuples

NUM_ROWS = 10_000


@pytest.fixture
def inspections(spark, tmp_path):
    """Synthetic inspections with five codes each. One hot site has a fifth of the rows; all other sites have two rows."""
    site = when(col("id") % 5 == 0, -1).otherwise(col("id") % (NUM_ROWS // 2))
    df = spark.range(NUM_ROWS, numPartitions=4).select(
        col("id").cast("string").alias("inspection_id"),
        *(concat(lit(name), site).alias(name) for name in ("dba_name", "address")),
        *((site / 7).alias(name) for name in ("latitude", "longitude")),
        *(lit("x").alias(name) for name in ("zip", "facility_category")),
        sequence(col("id") % 7, col("id") % 7 + 4).alias("violation_codes"),
    )
    df.write.parquet(str(tmp_path / INSPECTIONS_TABLE))
    return spark.read.parquet(str(tmp_path / INSPECTIONS_TABLE))


@pytest.fixture(params=[0, 3000], ids=["as hot keys", "as ordinary keys"])
def odd_inspections(spark, request):
    """Duplicated rows with edge-case keys and code arrays, either alone or with enough filler rows to make them rare."""
    key_overrides = [
        {name: value} for name in ("dba_name", "address", "zip") for value in (None, "")
    ]
    key_overrides += [{"latitude": value} for value in (None, NAN, 0.0, -0.0)]
    code_arrays = (None, [], [None], [3, None, 3], [-1, 0, 3, 2**62])
    edge_case_rows = [
        make_stored_row(key, violation_codes=codes, **overrides)
        for key in ("1", None)
        for overrides in key_overrides
        for codes in code_arrays
    ]
    filler_rows = [
        make_stored_row(str(n), dba_name=str(n), violation_codes=[n % 12, n % 5])
        for n in range(request.param)
    ]
    return make_df(spark, INSPECTIONS_TABLE, edge_case_rows * 2 + filler_rows)


@pytest.fixture
def sheet(spark):
    return make_df(spark, views.CODE_SHEET_TABLE, [(3, "c"), (10, "j")])


def sum_shuffle_metric(df, metric: str = "shuffleRecordsWritten") -> int:
    """Run a query and sum a metric over the shuffles of its final plan."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize("name", ["violation_by_facility", "violation_by_facility_map"])
def test_facility_views_shuffle_inspections_instead_of_exploded_codes(
    spark, inspections, sheet, name
):
    views.create_views(inspections, sheet)
    assert 0 < sum_shuffle_metric(spark.table(name)) < NUM_ROWS


@pytest.mark.parametrize("hot_name", ["chain", None])
def test_split_by_hot_keys_separates_hot_rows(inspections, hot_name):
    df = inspections.withColumn(
        "dba_name", when(col("latitude") < 0, hot_name).otherwise(col("dba_name"))
    )
    regular_df, hot_df = skew.split_by_hot_keys(df, ["dba_name"])
    assert collect_sorted_tuples(regular_df.union(hot_df)) == collect_sorted_tuples(df)
    assert regular_df.filter(col("latitude") < 0).isEmpty()
    assert regular_df.count() > 0.75 * NUM_ROWS


@pytest.mark.parametrize(
    "by", [violations.SITE_KEY, violations.BUSINESS_KEY], ids=["site", "business"]
)
def test_facility_counts_match_plain_counts_on_edge_cases(
    odd_inspections, as_if_large, by
):
    expected = violations.code_counts(odd_inspections, *by)
    assert_same_rows(
        violations.facility_counts(odd_inspections, *by).toArrow(), expected.toArrow()
    )


def test_code_pair_views_shuffle_inspections_once(spark, inspections, sheet):
    views.create_views(inspections, sheet)
    summary_df = views.summarize_views(
        spark, ["violation_correlation_view", "violation_cooccurrence_labeled_top10"]
    )
    assert NUM_ROWS <= sum_shuffle_metric(summary_df) < 1.1 * NUM_ROWS


@pytest.mark.parametrize("n", [2, 10])
def test_top_code_pairs_are_unchanged_with_precomputed_pair_counts(
    odd_inspections, sheet, n
):
    args = (odd_inspections, violations.code_counts(odd_inspections), sheet, n)
    actual = cooccurrence.top_code_pairs(
        *args, all_pairs=cooccurrence.count_code_pairs(odd_inspections)
    ).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, cooccurrence.top_code_pairs(*args).toArrow())


def test_top_sites_shuffle_inspections_once_and_reread_only_bucket_sizes(
    spark, inspections
):
    records_written = sum_shuffle_metric(violations.get_top_sites(inspections, n=3))
    records_read = sum_shuffle_metric(
        violations.get_top_sites(inspections, n=3), "recordsRead"
    )
    num_buckets = (
        skew.BUCKETS_PER_SLICE * skew.SLICES_PER_TASK * get_shuffle_partitions(spark)
    )
    assert 0 < records_written < NUM_ROWS
    assert (
        records_read - records_written
        <= num_buckets * inspections.rdd.getNumPartitions()
    )


def test_top_sites_match_ranked_plain_counts_on_edge_cases(
    odd_inspections, as_if_large
):
    counts_df = violations.selection_counts(odd_inspections, *violations.SITE_KEY)
    expected = top_n_per_group(
        counts_df,
        ["selection"],
        [desc(violations.COUNT_COLUMN), *violations.SITE_KEY],
        40,
    )
    ranked_df = violations.get_top_sites(odd_inspections)
    assert_same_rows(ranked_df.toArrow(), expected.select(*ranked_df.columns).toArrow())


# SQL expressions for two synthetic rows and the expected number of distinct versions. The invalid UTF-8 is deliberate.
ROW_PAIRS = [
    ("'a', string(NULL)", "string(NULL), 'a'", 2),
    ("'ab', 'c'", "'a', 'bc'", 2),
    ("string(NULL)", "''", 2),
    ("string(NULL)", "'null'", 2),
    ("string(NULL)", "string(NULL)", 1),
    ("string(X'FE')", "string(X'FF')", 2),
    ("repeat('a', 5000) || 'b'", "repeat('a', 5000) || 'c'", 2),
    ("double('0.0'), double('NaN')", "double('-0.0'), double('NaN')", 1),
    ("0.3D", "0.30000000000000004D", 2),
    ("DATE '2024-01-01', true, 1", "DATE '2024-01-02', true, 1", 2),
    ("array(1L, 2L)", "array(2L, 1L)", 2),
    ("array(1L, NULL)", "array(1L)", 2),
    ("CAST(array() AS array<bigint>)", "CAST(NULL AS array<bigint>)", 2),
    ("array('a, b')", "array('a', 'b')", 2),
    ("array(string(X'FE'))", "array(string(X'FF'))", 2),
    ("timestamp_micros(1)", "timestamp_micros(2)", 2),
    ("array(double('0.0'))", "array(double('-0.0'))", 1),
]
