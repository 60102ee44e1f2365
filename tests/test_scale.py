"""Tests that skew-handling operators return exact results and distribute hot keys across tasks."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc_nulls_last,
    lead,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from platewatch.operators import ranking, sampling, skew
from platewatch.operators.rows import MAX_SCHEMA_VALUES, collect_bounded, latest_version
from platewatch.operators.timeline import Timeline
from platewatch.plans import features, violations
from platewatch.session import materialize
from tests.support import make_df, get_sample_dir, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame in which half of the rows share a single hot key and date."""
    is_hot = col("id") % 2 == 0
    return spark.range(6000, numPartitions=16).select(
        when(is_hot, "hot").otherwise((col("id") % 701).cast("string")).alias("key"),
        date_from_unix_date(when(is_hot, 0).otherwise(col("id") % 5).cast("int")).alias(
            "inspection_date"
        ),
        col("id").cast("string").alias("inspection_id"),
        nullif(col("id") % 7, lit(3)).alias("value"),
    )


def get_largest_task_share(df) -> float:
    collected = df.withColumn("task", spark_partition_id()).toArrow()
    return np.bincount(collected["task"]).max() / collected.num_rows


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "keep_one_in", [1, 150], ids=["full slices", "slices shorter than the reach"]
)
def test_sliced_timeline_matches_plain_window(skewed, as_if_large, keep_one_in):
    timeline = Timeline.of(skewed, "key")
    assert timeline.slice_number is not None
    df = skewed.filter(F.hash("inspection_id") % keep_one_in == 0)
    offset_specs = {
        "back_3": ("value", -3),
        "back_1": ("inspection_id", -1),
        "ahead_2": ("inspection_id", 2),
    }

    window = Window.partitionBy("key").orderBy("inspection_date", "inspection_id")
    expected = df.withColumns(
        {name: lead(*spec).over(window) for name, spec in offset_specs.items()}
    )
    expected = expected.withColumn(
        "before", F.sum(zeroifnull("value")).over(window) - zeroifnull("value")
    )
    assert collect_sorted_tuples(
        timeline.annotate(df, offset_specs, {"before": col("value")})
    ) == collect_sorted_tuples(expected)


def test_timeline_distributes_hot_key_across_tasks(skewed, as_if_large):
    assert (
        get_largest_task_share(
            Timeline.of(skewed, "key").annotate(skewed, {"previous": ("value", -1)})
        )
        < 0.3
    )


def test_small_table_is_not_sliced(skewed):
    assert Timeline.of(skewed, "key").slice_number is None
    assert skew.find_hot_keys(skewed, ["key"]) == {}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_distributes_identical_rows(
    spark, skewed, as_if_large, how
):
    fact_df = skewed.select(nullif("key", lit("5")).alias("key"))
    lookup_df = skewed.filter(col("key") != "7").groupBy("key").count().hint("merge")
    joined_df = skew.join_lookup(fact_df, lookup_df, ["key"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        fact_df.join(lookup_df, "key", how)
    )
    assert (
        get_largest_task_share(joined_df)
        < 0.3
        < get_largest_task_share(fact_df.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_key_from_single_input_partition(
    skewed, as_if_large
):
    lookup_df = skewed.groupBy("key").count().hint("merge")
    assert (
        get_largest_task_share(
            skew.join_lookup(materialize(skewed.coalesce(1)), lookup_df, ["key"])
        )
        < 0.3
    )


def test_distinct_keys_are_broadcast_only_below_size_limit(skewed, monkeypatch, capsys):
    for max_bytes, expect_broadcast in ((100_000, True), (1000, False)):
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_bytes)
        skew.distinct_keys(skewed, "key").explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == expect_broadcast


def test_global_row_number_matches_unpartitioned_window(skewed, as_if_large):
    order = [desc_nulls_last("value"), "inspection_id"]
    numbered_df = ranking.with_global_row_number(skewed, order, "position")
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(
        skewed.withColumn("position", row_number().over(Window.orderBy(*order)))
    )
    assert get_largest_task_share(numbered_df) < 0.2


def test_exact_quantiles_match_numpy(spark, as_if_large):
    rng = Random(5)
    series = {
        "one": [4.5],
        "ties": rng.choices([1.0, 2.0, 9.0], k=40),
        "many": [rng.random() for _ in range(998)],
    }
    df = make_df(
        spark,
        "name string, x double",
        [(name, x) for name, xs in series.items() for x in [*xs, None]],
    )
    probabilities = {f"q{i}": Fraction(i, 6) for i in range(7)}
    actual = collect_sorted_tuples(
        ranking.exact_quantiles(df, "x", probabilities, ["name"])
    )
    assert len(actual) == len(series)
    for name, count, mean, *quantiles in actual:
        assert (count, mean) == pytest.approx(
            (len(series[name]), np.mean(series[name]))
        )
        assert quantiles == pytest.approx(
            np.quantile(series[name], np.arange(7) / 6).tolist()
        )


def test_sampling_depends_on_seed_but_not_on_partitioning(skewed):
    def collect_folds_and_sample(df, seed):
        folds_df = sampling.with_stratified_fold(df, ["inspection_date"], seed=seed)
        return collect_sorted_tuples(folds_df), collect_sorted_tuples(
            sampling.sample_rows(df, ["inspection_id"], 9, seed)
        )

    assert (
        collect_folds_and_sample(skewed.repartition(1), 1)
        == collect_folds_and_sample(skewed.repartition(7), 1)
        != collect_folds_and_sample(skewed, 2)
    )


def test_collect_bounded_raises_above_configured_limit(spark):
    new_session = spark.newSession()
    new_session.conf.set(MAX_SCHEMA_VALUES, 5)
    with pytest.raises(
        ValueError, match=f"more than 5 things; raise {MAX_SCHEMA_VALUES}"
    ):
        collect_bounded(new_session.range(6), "things")
    new_session.conf.set(MAX_SCHEMA_VALUES, 6)
    assert len(collect_bounded(new_session.range(6), "things")) == 6


def test_latest_version_deduplicates_before_shuffle(skewed, capsys):
    plan = get_final_plan(
        latest_version(skewed.withColumnRenamed("value", "load_id"), "key"), capsys
    )
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_sliced_timeline_scans_table_once(spark, as_if_large, capsys):
    for query in (features.business_lag_features, features.place_history_features):
        assert (
            get_final_plan(query(spark, get_sample_dir("sf0.01")), capsys).count(
                "FileScan"
            )
            == 1
        )


def test_top_violations_reads_only_violation_codes_column(spark, capsys):
    plan = get_final_plan(
        violations.top_violations(spark, get_sample_dir("sf0.001")), capsys
    )
    assert "ReadSchema: struct<violation_codes:array<bigint>>" in plan
    assert "TakeOrderedAndProject" in plan
