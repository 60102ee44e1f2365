"""Tests that training makes a bounded number of passes over compact rows and is independent of partitioning."""

from contextlib import contextmanager
from dataclasses import replace
from hashlib import md5
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml import classification
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64

from platewatch.models import boosting, classifiers, forest, risk
from platewatch.models.blocks import to_blocks, kept
from platewatch.models.classifiers import Boosting, Examples, Forest, Logistic
from platewatch.models.levels import OneHotLevelEncoder
from platewatch.models.perceptron import Perceptron
from platewatch.models.trees import BinnedRows, Bins, Growth, Splits, Tree
from platewatch.operators.place_history import RISK_FEATURES
from platewatch.operators.sampling import with_stratified_split
from platewatch.session import materialize
from tests.support import compute_roc_auc


@contextmanager
def at_most_jobs(spark, most: int):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) <= most


def chances(classifier, df) -> list[float]:
    return [
        probability
        for _, probability in sorted(
            classifier.score(df, "p").select("inspection_id", "p").collect()
        )
    ]


@pytest.fixture(scope="module")
def visits(spark):
    """Synthetic rows whose label depends on a categorical feature, a small numeric one and one with a large offset."""
    small, far, area, random_draw = (
        pmod(xxhash64("id", lit(size)), lit(size)) for size in (10, 200, 12, 100)
    )
    positive_pct = (
        5
        + 3 * small
        + when(far > 90, 40).otherwise(0)
        + when(area.isin(3, 7), 20).otherwise(0)
    )
    base_columns = {
        "inspection_id": col("id").cast("string"),
        "label": (random_draw < positive_pct).cast("int"),
    }
    feature_columns = {
        "small": small,
        "far": far * 1000 + 10**9,
        "area": when(area > 0, area.cast("string")),
    }
    df = spark.range(4000, numPartitions=4).withColumns(base_columns | feature_columns)
    return materialize(OneHotLevelEncoder.fit(df, list(feature_columns)).transform(df))


def test_perceptron_gradient_matches_finite_difference(visits):
    with kept(to_blocks(visits)) as blocks:
        network = Perceptron.untrained(blocks, (8, 4))
        step = np.random.default_rng(0).normal(0, 0.005, len(network.weights))
        loss_plus, loss_minus = (
            replace(network, weights=network.weights + delta).mean_slope(blocks)[0]
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            network.mean_slope(blocks)[1] @ step, rel=1e-2
        )


def test_boosting_matches_mllib_without_a_job_per_level_on_small_table(spark, visits):
    training_data = Examples.of(visits)
    with at_most_jobs(spark, 4):
        fitted = Boosting(trees=6, depth=3).fit(training_data)
    mllib_params = {
        "maxIter": 6,
        "maxDepth": 3,
        "minInstancesPerNode": 20,
        "weightCol": "weight",
    }
    expected = training_data.fit(classification.GBTClassifier(**mllib_params))
    assert chances(fitted, visits) == pytest.approx(chances(expected, visits), abs=1e-8)
    assert np.allclose(
        fitted.model.featureImportances, np.array(expected.model.featureImportances)
    )


def test_multi_task_boosting_matches_single_task(visits, monkeypatch):
    learner = Boosting(trees=5, depth=3, row_share=0.8, feature_share=0.8)
    training_data = Examples.of(visits)
    single_task_fit = learner.fit(training_data)
    monkeypatch.setattr(classifiers, "MAX_ROWS_PER_TASK", 1500)
    monkeypatch.setattr(boosting, "LINEAGE_TREES", 3)
    assert chances(learner.fit(training_data), visits) == chances(
        single_task_fit, visits
    )


def test_fitting_learning_rates_in_shared_passes_matches_separate_fits(
    spark, visits, monkeypatch
):
    learner = Boosting(trees=3, depth=2)
    training_data = Examples.of(visits)
    rates = (0.01, 0.1, 0.5)
    separate_fits = [replace(learner, rate=rate).fit(training_data) for rate in rates]
    monkeypatch.setattr(classifiers, "MAX_ROWS_PER_TASK", 2000)
    with at_most_jobs(spark, 3 * 2 + 2):
        fits_by_rate = learner.fit_rates(training_data, rates)
    assert [chances(fits_by_rate[rate], visits) for rate in rates] == [
        chances(fitted, visits) for fitted in separate_fits
    ]


def test_forest_matches_mllib_auc_for_any_partitioning_and_saves_compactly(
    visits, warehouse, monkeypatch
):
    training_data = Examples.of(visits.where("id < 3000"))
    test_df = visits.where("id >= 3000")
    fitted = Forest().fit(training_data)
    mllib_params = {
        "numTrees": 100,
        "maxDepth": 30,
        "minInstancesPerNode": 50,
        "weightCol": "weight",
        "seed": 1,
    }
    expected = training_data.fit(classification.RandomForestClassifier(**mllib_params))
    scores = (
        expected.score(fitted.score(test_df, "own"), "mllib")
        .select("label", "own", "mllib")
        .toPandas()
    )
    assert compute_roc_auc(scores, "own") > compute_roc_auc(scores, "mllib") - 0.01
    assert (scores.own - scores.mllib).abs().mean() < 0.03
    assert (
        sum(array.nbytes for array in fitted.model.arrays().values())
        < 25 * fitted.model.totalNumNodes
    )

    monkeypatch.setattr(classifiers, "ROWS_PER_TASK", 1000)
    classifiers.save_bundle(
        warehouse.output("model"), {"forest": Forest().fit(training_data)}
    )
    assert chances(
        classifiers.load_bundle(warehouse.output("model"))[0]["forest"], test_df
    ) == chances(fitted, test_df)


@pytest.mark.parametrize("balanced", [True, False])
def test_logistic_newton_converges_in_few_passes_and_matches_wide_feature_solver(
    spark, visits, monkeypatch, balanced
):
    df = visits.drop("features")
    df = OneHotLevelEncoder.fit(df, ["small", "area"]).transform(df)
    training_data = Examples.of(df)
    with at_most_jobs(spark, 12):
        fitted = Logistic(balanced).fit(training_data)
    monkeypatch.setattr(classifiers, "MAX_NEWTON_FEATURES", 0)
    assert chances(fitted, df) == pytest.approx(
        chances(Logistic(balanced).fit(training_data), df), abs=1e-5
    )


def test_large_boosting_fits_use_spare_cores_and_respect_task_row_limit(spark, visits):
    task_counts = [
        Examples(visits, class_size, class_size).boosting_tasks()
        for class_size in (125_000, 300_000, 10**9)
    ]
    assert task_counts == [
        1,
        np.clip(spark.sparkContext.defaultParallelism, 3, 9),
        8000,
    ]


def make_random_binned_rows(
    level_counts: list[int], num_rows: int
) -> tuple[Bins, BinnedRows]:
    """Return bins and random binned rows with a 32-bin numeric feature, a constant, six flags and the categoricals."""
    bins = Bins([np.arange(31.0), np.arange(0.0), *[np.arange(1.0)] * 6], level_counts)
    rng = np.random.default_rng(0)
    codes = rng.integers(bins.sizes[:, None], size=(len(bins.sizes), num_rows)).astype(
        bins.code.dtype
    )
    labels = rng.integers(2, size=num_rows, dtype=np.uint8)
    sampling_keys = rng.integers(2**32, size=num_rows, dtype=np.uint32)
    return bins, BinnedRows(codes, labels, sampling_keys)


def test_forest_routes_rows_one_step_per_level_and_drops_rows_in_final_leaves():
    (bins, block), rng = make_random_binned_rows([3], 1001), np.random.default_rng(0)
    tree = Tree.leaf()
    nodes = np.zeros(1, int)
    assignment = forest._assign_to_roots(1, block)[1][0]
    sampled_rows = np.flatnonzero(np.unpackbits(assignment.bits))
    for level in range(6):
        parents = nodes[level > 2 :]
        num_splits = len(parents)
        splits = Splits(
            parents,
            rng.choice(np.flatnonzero(bins.span), num_splits),
            np.ones(num_splits),
            np.zeros((num_splits, 2)),
        )
        open_children = np.arange(int(level > 1), 2 * num_splits)
        assignment = assignment.after(
            forest._FrontierSplits.of(nodes, splits, open_children), bins, block.codes
        )
        nodes = len(tree.split) + open_children
        tree = tree.grown(splits)
        leaves = bins.leaves(tree.split, block.codes, sampled_rows)
        is_open = np.isin(leaves, nodes)
        assert np.array_equal(
            np.flatnonzero(np.unpackbits(assignment.bits)), sampled_rows[is_open]
        )
        assert np.array_equal(nodes[assignment.slots], leaves[is_open])
    assert 0 < len(assignment.slots) < len(sampled_rows)


@pytest.mark.parametrize("levels", [70, 300])
def test_boosting_histograms_of_packed_columns_match_per_column_counts(levels):
    (bins, block), all_rows = make_random_binned_rows(
        [3, 0, levels], 70_000
    ), np.arange(70_000)
    margins = boosting._PartitionMargins.start(
        boosting.Course(Growth(bins, (1.0, 1.0), 3, 1), 1, [0.1], 1.0, 1.0), block
    )
    assert len(margins.rows.codes) == 3

    for split, nodes in (
        ([0], [0]),
        ([bins.starts[3] + 1, 17, bins.starts[8] + 2, 0, 0, 0, 0], [4, 6]),
    ):
        (histogram,) = margins.histograms([(np.array(split), np.array(nodes))])
        leaves = bins.leaves(np.array(split), block.codes, all_rows)
        for label, slot in np.ndindex(2, len(nodes)):
            bin_indices = (
                block.codes[:, (leaves == nodes[slot]) & (block.labels == label)]
                + bins.starts[:, None]
            )
            counts = np.bincount(bin_indices.ravel(), minlength=len(bins.code))
            assert np.array_equal(
                histogram[:, label, slot], [counts, counts / boosting.FIXED_POINT_UNIT]
            )


def test_concurrent_fits_share_available_cores(spark, visits):
    training_data = Examples(visits, 300_000, 300_000)
    cores = spark.sparkContext.defaultParallelism
    assert (
        classifiers.run_concurrently(spark, [training_data.boosting_tasks] * 5)
        == [np.clip(np.ceil(cores / 5), 3, 9)] * 5
    )
    assert training_data.boosting_tasks() == np.clip(cores, 3, 9)


@pytest.mark.parametrize(("levels", "is_swept"), [(70, True), (3000, False)])
def test_forest_counts_categorical_levels_in_one_pass_unless_they_outnumber_rows(
    levels, is_swept
):
    (bins, block), rng = make_random_binned_rows(
        [3, 0, 1, levels], 2000
    ), np.random.default_rng(1)
    frontier = forest._Frontier(
        np.arange(20), forest._sample_features(rng, 20, bins.width, 9)
    )
    slots = rng.integers(20, size=2000)
    sample_counts = rng.integers(1, 4, size=2000, dtype=np.int32)
    bootstrap = forest._BootstrapRows(
        np.arange(2000), slots, block.labels, sample_counts
    )
    assert set(
        forest._count_dense_categoricals(bins, frontier, block.codes, bootstrap)[1][
            frontier.features >= 12
        ]
    ) == {is_swept}

    (base_bins, sizes, starts), counts = frontier.cells(bins), forest._build_histogram(
        bins, frontier, block.codes, bootstrap
    )
    code = (
        block.codes[bins.column[base_bins[slots]], bootstrap.rows[:, None]].astype(int)
        - bins.code[base_bins[slots]]
    )
    cells = (
        2 * (starts[slots] + code * ((0 < code) & (code < sizes[slots])))
        + block.labels[:, None]
    )
    assert np.array_equal(
        counts, np.bincount(cells.ravel(), np.repeat(sample_counts, 9), len(counts))
    )


def test_exact_stratified_split_keeps_most_rows_in_their_partition(visits):
    input_df = materialize(
        visits.select("inspection_id", "label", spark_partition_id().alias("origin"))
    )
    result = (
        materialize(with_stratified_split(input_df, ["label"]))
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    hashes_by_label = result.inspection_id.map(
        lambda key: md5(f"42:{key}".encode()).hexdigest()
    ).groupby(result.label)
    rank = 100 * hashes_by_label.rank()
    size = hashes_by_label.transform("size")
    assert list(result.split) == list(
        np.select(
            [rank <= 70 * size, rank <= 85 * size], ["train", "validation"], "test"
        )
    )
    assert (result.task == result.origin).mean() > 0.9


def test_risk_class_counts_do_not_read_feature_vectors(visits):
    columns = dict.fromkeys(RISK_FEATURES, col("small")) | {"future_fail": col("label")}
    class_counts = (
        risk.build_risk_examples(visits.withColumns(columns)).groupBy("label").count()
    )
    assert (
        "ReadSchema: struct<label:int>"
        in class_counts._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(class_counts.collect()) == sorted(
        visits.groupBy("label").count().collect()
    )


@pytest.mark.parametrize(
    "learner", [Logistic(), Forest(trees=3, depth=4), Boosting(trees=3)]
)
def test_deferred_batch_encoding_gives_same_model_as_per_row_vectors(visits, learner):
    df = visits.drop("features").withColumn("empty", lit(None).cast("string"))
    encoder = OneHotLevelEncoder.fit(
        df.where("area <> '5'"), ["empty", "small", "area", "far"]
    ).without_baselines()
    vector_df = encoder.transform(df)
    deferred_df = encoder.transform(df, deferred=True)
    assert "UDF" not in deferred_df._jdf.queryExecution().executedPlan().toString()
    assert chances(learner.fit(Examples.of(deferred_df)), deferred_df) == chances(
        learner.fit(Examples.of(vector_df)), vector_df
    )
