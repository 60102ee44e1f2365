"""Tests for fitted models: held-out quality, agreement with exact solutions where they exist, and no label leakage.

Most tests train small ensembles, which exercise the same code paths as large ones.
"""

import csv
from dataclasses import replace
from hashlib import md5
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64
from platewatch.models import classifiers
from platewatch.models.classifiers import (
    Boosting,
    Examples,
    Forest,
    Logistic,
    feature_vector,
)
from platewatch.models.risk import RiskModel, RiskSettings, cross_validate
from platewatch.operators.sampling import (
    filter_split,
    sample_rows,
    with_stratified_split,
)
from platewatch.plans import features, features_sql, models
from platewatch.plans.enrichment_sql import PLACE_COHORT
from platewatch.plans.shared_sql import stratified_split_sql as split_in_sql
from platewatch.session import SHUFFLE_PARTITIONS_KEY, materialize
from platewatch.sources.inputs import read_table
from tests.support import (
    compute_roc_auc,
    run_sql,
    get_sample_dir,
    collect_sorted_tuples,
)

FAST_BOOSTING = Boosting(trees=5, depth=3)
FAST_RISK_SETTINGS = RiskSettings(
    Logistic(iterations=20), Forest(trees=5, depth=4), FAST_BOOSTING
)


def held_out(scored_df, baseline_df) -> pd.DataFrame:
    return filter_split(scored_df, "test").join(baseline_df, "inspection_id").toPandas()


def flip_test_labels(df):
    return df.withColumn(
        "label", when(col("split") == "test", 1 - col("label")).otherwise(col("label"))
    )


def fit_logistic_newton(matrix: pd.DataFrame, y: np.ndarray) -> np.ndarray:
    """Fit a class-balanced, L2-regularised logistic regression and return its coefficients, with the intercept last."""
    x = np.column_stack([matrix, np.ones(len(y))]).astype(float)
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * matrix.shape[1] + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + penalty,
            x.T @ (weights * (p - y)) + penalty @ beta,
        )
    return beta


def assert_report_matches_scores(
    report_df, scored: pd.DataFrame, group_cols: list[str]
) -> None:
    """Assert that each group's fail-class metrics and ROC AUC match those recomputed from its scored rows."""
    fail_metrics = (
        report_df.where("row_name = 'fail' AND support > 0")
        .toPandas()
        .set_index(group_cols)
    )
    assert len(fail_metrics) == scored.groupby(group_cols).ngroups
    for group, rows in scored.groupby(group_cols):
        metrics = fail_metrics.loc[group]
        predicted = rows.score >= rows.threshold
        assert (metrics.support, metrics.predicted_fail) == (
            rows.label.sum(),
            rows.label[predicted].sum(),
        )
        assert metrics.accuracy == pytest.approx((predicted == rows.label).mean())
        assert metrics.roc_auc == pytest.approx(compute_roc_auc(rows, "score"))


def read_report(path: str) -> list[dict]:
    with Path(path.removeprefix("file:")).open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic examples whose label depends on two of three features and their interaction."""
    a, b, noise, random_draw = (
        pmod(xxhash64("id", lit(salt)), lit(10)) for salt in range(4)
    )
    label = (random_draw < when((a > 4) & (b > 4), 9).when(a > 4, 4).otherwise(1)).cast(
        "int"
    )
    columns = {
        "inspection_id": col("id").cast("string"),
        "label": label,
        "features": feature_vector([a, b, noise]),
    }
    return materialize(
        with_stratified_split(
            spark.range(3000).withColumns(columns).drop("id"), ["label"]
        )
    )


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "awkward"])
def test_odds_ratios_match_newton_reference(spark, awkward_dir, name):
    data_dir = awkward_dir if name == "awkward" else get_sample_dir(name)
    cells = run_sql(features_sql.FEATURE_MATRIX_CELLS, data_dir).to_pandas()
    split_sql = split_in_sql(
        f"(SELECT DISTINCT inspection_id, fail FROM ({features_sql.FEATURE_MATRIX_CELLS}))",
        "fail",
    )
    train = run_sql(f"FROM {split_sql} WHERE split = 'train'", data_dir).to_pandas()
    matrix = (
        cells.pivot(index="inspection_id", columns="feature", values="value")
        .fillna(0)
        .loc[train.inspection_id]
    )

    expected = dict(
        zip(
            matrix.columns,
            np.exp(fit_logistic_newton(matrix - matrix.mean(), train.fail.to_numpy())),
        )
    )
    assert dict(models.fit_fail_logistic(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-4
    )


@pytest.mark.parametrize(
    "learner",
    [Logistic(), Forest(), Boosting()],
    ids=lambda learner: type(learner).__name__,
)
def test_predicts_base_rate_when_a_class_is_missing(planted, learner):
    for train_df, base_rate in (
        (planted.where("label = 1"), 1.0),
        (planted.where("label = 0"), 0.0),
        (planted.limit(0), 0.0),
    ):
        assert set(
            collect_sorted_tuples(
                learner.fit(Examples.of(train_df)).score(planted, "p"), "p"
            )
        ) == {(base_rate,)}


@pytest.mark.parametrize(
    "learner",
    [FAST_RISK_SETTINGS.logistic, FAST_RISK_SETTINGS.forest],
    ids=["logistic", "forest"],
)
def test_scoring_works_in_session_with_observed_metrics(planted, learner):
    planted.observe(Observation(), count("*")).collect()
    assert (
        learner.fit(Examples.of(planted)).score(planted, "p").where("p > 0").count()
        == planted.count()
    )


def test_multi_task_fit_is_independent_of_partitioning_and_session(spark):
    learner = replace(FAST_BOOSTING, row_share=0.8, feature_share=0.8)
    label = F.hash("id") % 9 + col("id") % 7 > 3

    def fit_and_score(num_partitions: int) -> list[tuple]:
        new_session = spark.newSession()
        new_session.conf.set(SHUFFLE_PARTITIONS_KEY, num_partitions)
        feature_columns = [col("id") % modulus for modulus in (7, 11, 13, 17, 19)]
        columns = {
            "inspection_id": col("id").cast("string"),
            "label": label.cast("int"),
        }
        df = new_session.range(35_000, numPartitions=num_partitions).withColumns(
            {**columns, "features": feature_vector(feature_columns)}
        )
        return collect_sorted_tuples(
            learner.fit(Examples.of(df)).score(df.where("id < 500"), "p"), "id", "p"
        )

    assert 3 * classifiers.ROWS_PER_TASK < 35_000
    assert fit_and_score(2) == fit_and_score(7)


def test_truncated_ensemble_matches_fit_with_fewer_trees(planted):
    training_data = Examples.of(planted)
    learner = Boosting(trees=3, depth=1)
    truncated = replace(learner, trees=6).fit(training_data).first_trees(3)
    assert collect_sorted_tuples(
        truncated.score(planted, "p"), "p"
    ) == collect_sorted_tuples(learner.fit(training_data).score(planted, "p"), "p")


def test_boosting_grows_and_splits_every_requested_tree(planted):
    model = Boosting(trees=120, depth=1).fit(Examples.of(planted)).model
    assert (model.getNumTrees, model.totalNumNodes) == (120, 360)


def test_downsampling_keeps_minority_class(planted):
    imbalanced_df = planted.withColumn(
        "label", (col("inspection_id").cast("int") < 100).cast("int")
    )
    sample = Examples.of(imbalanced_df).sampled(1000)
    assert (sample.positives, sample.negatives) == (100, pytest.approx(900, rel=0.1))


@pytest.mark.parametrize(("kind", "settings"), [(RiskModel, (FAST_RISK_SETTINGS,))])
def test_model_ignores_test_labels_and_round_trips_through_save(
    planted, warehouse, kind, settings
):
    kind.fit(flip_test_labels(planted), *settings).save(warehouse.output("model"))
    fitted_models = kind.fit(planted, *settings), kind.load(warehouse.output("model"))
    fresh_scores, reloaded_scores = (
        collect_sorted_tuples(model.score(planted).drop("features"))
        for model in fitted_models
    )
    assert fresh_scores == reloaded_scores


def test_cross_validation_tests_every_row_once(spark):
    examples_df = materialize(
        features.build_risk_training_set(spark, get_sample_dir("sf0.01"))
    )
    *folds, summary = sorted(
        cross_validate(examples_df, 3, FAST_RISK_SETTINGS).collect()
    )
    assert [row.fold for row in folds] == ["0", "1", "2"]
    assert (summary.test_rows, summary.positives) == (
        examples_df.count(),
        examples_df.where("future_fail = 1").count(),
    )
    assert np.ptp([row.positives for row in folds]) <= 1
    assert summary.f1 == pytest.approx(
        np.mean([2 * row.tp / (2 * row.tp + row.fp + row.fn) for row in folds])
    )
    assert summary.balanced_accuracy > 0.5
