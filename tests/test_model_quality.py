"""Check each model's test ROC AUC against a baseline, using production hyperparameters and the largest sample."""

import pytest
from pyspark.sql.functions import zeroifnull

from platewatch.operators.sampling import filter_split
from platewatch.plans import enrichment, features, models
from tests.support import compute_roc_auc, get_sample_dir

pytestmark = pytest.mark.slow

VIOLATION_COUNT = features.business_lag_features, "violation_count"

# Per model: the score column, the single-feature baseline (query, column), and how far ROC AUC may fall below the
# baseline for segments with at least 5,000 and at least 1,000 test rows, respectively.
QUALITY_BOUNDS = {
    models.train_decision_model: (
        "score",
        (enrichment.build_training_data, "num_violations"),
        0,
        0.03,
    ),
    models.train_risk_model: (
        "vote",
        (features.build_risk_training_set, "fail_rate"),
        0,
        0.03,
    ),
    models.forest_next_code_38: ("probability", VIOLATION_COUNT, 0.07, 0.1),
    models.boosted_next_violation: ("probability", VIOLATION_COUNT, 0, 0.03),
    models.neural_next_violation: ("probability", VIOLATION_COUNT, 0.02, 0.07),
    models.category_segment_models: ("probability", VIOLATION_COUNT, 0, 0.03),
    models.tier_segment_models: ("probability", VIOLATION_COUNT, 0, 0.03),
    models.forecast_handwashing_violations: ("probability", VIOLATION_COUNT, 0, 0.05),
}


@pytest.mark.parametrize("query", QUALITY_BOUNDS, ids=lambda query: query.__name__)
def test_holdout_auc_meets_baseline_within_tolerance(spark, query):
    score_col, (baseline_query, baseline_col), tolerance, small_sample_tolerance = (
        QUALITY_BOUNDS[query]
    )
    baseline_df = baseline_query(spark, get_sample_dir("sf0.1")).select(
        "inspection_id", zeroifnull(baseline_col).alias("baseline")
    )
    scored_df = query(spark, get_sample_dir("sf0.1")).withColumnsRenamed(
        {"fail": "label", "future_fail": "label"}
    )
    test_pdf = (
        filter_split(scored_df, "test").join(baseline_df, "inspection_id").toPandas()
    )
    segments = test_pdf.groupby(test_pdf.get("segment", lambda _: "all"))
    large_segments = {segment: rows for segment, rows in segments if len(rows) >= 1000}
    assert large_segments
    for segment, rows in large_segments.items():
        auc = compute_roc_auc(rows, score_col)
        baseline_auc = compute_roc_auc(rows, "baseline")
        print(
            f"{query.__name__}, {segment}: {auc:.3f} against {baseline_auc:.3f} on {len(rows)} rows"
        )
        assert auc > baseline_auc - (
            tolerance if len(rows) >= 5000 else small_sample_tolerance
        )
