"""Test the model queries end to end on synthetic data with nulls, duplicates and an injected signal."""

from dataclasses import replace

import numpy as np
import pytest

from platewatch.models.classifiers import Boosting, Classifier, Forest
from platewatch.plans import models
from platewatch.plans.catalog import discover_queries
from platewatch.plans.features_sql import (
    LAG_FEATURES,
    FEATURE_MATRIX_CELLS,
    NEXT_LABELS,
    RISK_TRAINING_SET,
)
from platewatch.plans.shared_sql import CURRENT_INSPECTIONS, stratified_split_sql
from platewatch.plans.violations_sql import VIOLATION_TIERS
from tests.support import compute_roc_auc, assert_same_rows, run_sql

MODEL_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ == models.__name__
]
RESTAURANT_FILTER = "facility_category = 'restaurant'"


def build_study_labels_sql(label: str, where: str = "true", segment: str = "''") -> str:
    return f"""(
        SELECT inspection_id, {segment} AS segment, {label} AS label
        FROM ({LAG_FEATURES}) JOIN ({NEXT_LABELS}) USING (inspection_id) JOIN ({VIOLATION_TIERS}) USING (inspection_id)
        WHERE {label} IS NOT NULL AND {where})"""


# Maps each scoring query to reference SQL for the rows it must score.
SCORED_ROWS = {
    models.train_decision_model: f"(SELECT DISTINCT inspection_id, '' AS segment, fail AS label FROM ({FEATURE_MATRIX_CELLS}))",
    models.train_risk_model: f"(SELECT inspection_id, '' AS segment, future_fail AS label FROM ({RISK_TRAINING_SET}))",
    models.forest_next_code_38: build_study_labels_sql("has_violation_38_next"),
    models.boosted_next_violation: build_study_labels_sql("has_any_violation_next"),
    models.neural_next_violation: build_study_labels_sql(
        "has_any_violation_next", RESTAURANT_FILTER
    ),
    models.logistic_next_violation: build_study_labels_sql(
        "has_any_violation_next", RESTAURANT_FILTER
    ),
    models.category_segment_models: build_study_labels_sql(
        "has_critical_violation_next", segment="facility_category"
    ),
    models.tier_segment_models: build_study_labels_sql(
        "has_critical_violation_next", RESTAURANT_FILTER, "tier"
    ),
}


def by_name(query) -> str:
    return query.__name__


@pytest.fixture(autouse=True)
def short_ensembles(monkeypatch):
    """Train 1/25 of the trees, which is enough to learn the injected signal. `test_model_quality` trains them all."""

    def with_fewer_trees(fit):
        return lambda self, examples: fit(
            replace(self, trees=self.trees // 25), examples
        )

    for learner_cls in (Boosting, Forest):
        monkeypatch.setattr(learner_cls, "fit", with_fewer_trees(learner_cls.fit))
    monkeypatch.setattr(
        Classifier,
        "first_trees",
        lambda self, n, original=Classifier.first_trees: original(self, n // 25),
    )


@pytest.mark.parametrize("query", SCORED_ROWS, ids=by_name)
def test_split_matches_reference_and_holdout_auc_exceeds_threshold(
    spark, learnable_dir, query, request
):
    scored_df = query(spark, learnable_dir)
    actual = scored_df.withColumnsRenamed(
        {"fail": "label", "future_fail": "label", "score": "probability"}
    ).toArrow()
    expected = run_sql(
        f"FROM {stratified_split_sql(SCORED_ROWS[query], 'segment, label')}",
        learnable_dir,
    )
    common_columns = [
        name for name in expected.column_names if name in actual.column_names
    ]
    assert_same_rows(actual.select(common_columns), expected.select(common_columns))

    scored_pdf = actual.to_pandas()
    assert scored_pdf.probability.between(0, 1).all()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    if query is models.train_risk_model:
        assert compute_roc_auc(test_pdf, "vote") > 0.8
        assert compute_roc_auc(test_pdf, "probability") > 0.5
        request.applymarker(
            pytest.mark.xfail(
                reason="specialists balance their own route's classes and reach 0.75"
            )
        )
    assert compute_roc_auc(test_pdf, "probability") > 0.8


@pytest.mark.parametrize(
    "query",
    [models.cross_validate_risk_model, models.cross_validate_next_critical],
    ids=by_name,
)
def test_cross_validation_learns_signal_in_every_fold(spark, learnable_dir, query):
    folds = query(spark, learnable_dir).toPandas()
    assert sorted(folds.fold) == [*"01234", "mean"]
    assert (folds.balanced_accuracy > 0.6).all()


def test_each_tier_is_cross_validated_on_all_of_its_rows(spark, learnable_dir):
    folds = models.cross_validate_tier_models(spark, learnable_dir)
    select_clause = (
        "SELECT segment, count(*) AS test_rows, sum(label)::BIGINT AS positives"
    )
    expected = run_sql(
        f"{select_clause} FROM {SCORED_ROWS[models.tier_segment_models]} GROUP BY ALL",
        learnable_dir,
    )
    means = folds.where("fold = 'mean'")
    assert_same_rows(means.select(*expected.column_names).toArrow(), expected)
    assert folds.count() == 6 * expected.num_rows
    assert means.orderBy("test_rows", ascending=False).first().balanced_accuracy > 0.8


def test_each_study_is_evaluated_on_its_own_test_split(spark, learnable_dir):
    report = models.evaluate_next_violation_studies(spark, learnable_dir).toPandas()
    assert set(report.groupby(["study", "segment", "split"]).size()) == {4}
    assert report.study.nunique() == 6
    for study, metrics in report[
        (report.split == "test") & (report.row_name == "1")
    ].groupby("study"):
        split_sql = stratified_split_sql(
            SCORED_ROWS[getattr(models, study)], "segment, label"
        )
        positives = run_sql(
            f"FROM {split_sql} WHERE split = 'test' AND label = 1", learnable_dir
        )
        assert metrics.support.sum() == positives.num_rows
        assert metrics.roc_auc[metrics.support.idxmax()] > 0.8


def test_every_restaurant_inspection_is_labelled_or_forecast_by_best_model(
    spark, learnable_dir
):
    scored = models.forecast_handwashing_violations(spark, learnable_dir).toArrow()
    has_handwashing_sql = (
        "list_has_any(coalesce(violation_codes, []), [5, 9, 10, 33, 34, 36, 61])::INT"
    )
    labels_sql = f"""
        SELECT inspection_id, label FROM ({LAG_FEATURES}) JOIN ({NEXT_LABELS}) USING (inspection_id)
        LEFT JOIN (SELECT inspection_id AS next_inspection_id, {has_handwashing_sql} AS label FROM {CURRENT_INSPECTIONS})
        USING (next_inspection_id) WHERE {RESTAURANT_FILTER}"""
    assert_same_rows(
        scored.select(["inspection_id", "label"]), run_sql(labels_sql, learnable_dir)
    )
    pdf = scored.to_pandas()
    assert set("f1_" + pdf.algorithm) == {pdf.filter(like="f1_").iloc[0].idxmax()}
    assert ((pdf.split == "forecast") == pdf.label.isna()).all() and (
        pdf.label.isna() == pdf["rank"].notna()
    ).all()


def test_grid_search_flags_best_hyperparameters(spark, learnable_dir):
    grid = models.grid_search_boosted(spark, learnable_dir).toPandas()
    ranked = grid.sort_values(
        ["mean_f1", "trees", "depth", "rate"], ascending=[False, True, True, True]
    )
    assert list(ranked.is_best) == [True] + [False] * 17
    assert np.allclose(grid.mean_f1, grid.filter(like="f1_fold").mean(axis=1))
    assert grid.mean_f1.max() > 0.8


def test_importance_and_attribution_rank_signal_feature_first(spark, learnable_dir):
    importance = models.feature_importance(spark, learnable_dir).where(
        "model = 'boosted' AND rank = 1"
    )
    assert importance.first().feature == "num_violations"

    attributions = models.feature_attribution(spark, learnable_dir).toPandas()
    assert set(attributions.feature[attributions.feature_rank == 1]) == {
        "num_violations"
    }
    totals = attributions.groupby(
        ["inspection_id", "score", "base_value"], as_index=False
    ).contribution.sum()
    assert np.allclose(totals.contribution, totals.score - totals.base_value)


def test_reports_include_all_sampled_rows(spark, learnable_dir):
    sample_sql = f"SELECT DISTINCT inspection_id FROM ({FEATURE_MATRIX_CELLS}) ORDER BY md5('42:' || inspection_id) LIMIT 100"
    decisions = models.decision_report(spark, learnable_dir)
    assert_same_rows(
        decisions.select("inspection_id").toArrow(), run_sql(sample_sql, learnable_dir)
    )
    non_null_columns = [
        "rating",
        "price_level",
        "violation_codes",
        "critical_viol",
        "num_violations",
    ]
    assert decisions.dropna(subset=non_null_columns).count() == 100
    assert sorted(
        row.rank for row in models.risk_report(spark, learnable_dir).collect()
    ) == list(range(1, 31))


@pytest.mark.parametrize("query", MODEL_QUERIES, ids=by_name)
def test_model_queries_handle_empty_tables(spark, empty_dir, query):
    fixed_row_counts = {
        "cross_validate_risk_model": 6,
        "cross_validate_next_critical": 6,
        "grid_search_boosted": 18,
    }
    fixed_row_counts |= {"evaluate_decision_model": 16, "evaluate_risk_model": 48}
    assert len(query(spark, empty_dir).collect()) == fixed_row_counts.get(
        query.__name__, 0
    )
