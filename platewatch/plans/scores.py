"""Recommendation and model evaluation queries over the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewatch.functions.scores import recommend_outcome
from platewatch.operators import decisions, evaluation
from platewatch.operators.decisions import (
    THREE_MODEL_COLUMNS,
    TWO_MODEL_COLUMNS,
    with_ensemble_score,
    labelled_ensemble_scores,
)
from platewatch.operators.profiles import get_open_places
from platewatch.sources.inputs import read_table


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _add_decision(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "decision", recommend_outcome(col("score"), col("p_second"))
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-model ensemble's F1 at each threshold from 0.30 to 0.69 and flag the best threshold."""
    return evaluation.sweep_thresholds(
        labelled_ensemble_scores(_read_score_log(spark, data_dir), TWO_MODEL_COLUMNS)
    )


def tiered_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored inspection one of three recommendations, rank by severity and join business details."""
    decisions_df = _add_decision(
        with_ensemble_score(_read_score_log(spark, data_dir), TWO_MODEL_COLUMNS)
    )
    output_columns = ("num_violations", "score", "decision")
    profiles_df = read_table(spark, data_dir, "restaurant_profile")
    ranked_df = decisions.rank_recommendations(
        decisions_df.select("inspection_id", "place_id", *output_columns), profiles_df
    )
    return ranked_df.select(
        "rank", "inspection_id", *decisions.BUSINESS_DETAILS, *output_columns
    )


def rank_places_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank open places by their highest three-model ensemble score, with unscored places last."""
    places_df = get_open_places(read_table(spark, data_dir, "restaurant_profile"))
    ranked_df = decisions.rank_places(
        places_df,
        with_ensemble_score(_read_score_log(spark, data_dir), THREE_MODEL_COLUMNS),
    )
    return ranked_df.select(
        "rank",
        *places_df.columns,
        "predicted_failure_probability",
        "risk_zone",
        "scoring_status",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-model ensemble's confusion matrix with per-class and averaged metrics."""
    return evaluation.classification_report(
        labelled_ensemble_scores(_read_score_log(spark, data_dir), THREE_MODEL_COLUMNS)
    )


def stage_confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices and metrics for the two-model ensemble and the second-stage model.

    The second stage is evaluated only on inspections that the ensemble predicts will fail.
    """
    return decisions.stage_metrics(
        labelled_ensemble_scores(_read_score_log(spark, data_dir), TWO_MODEL_COLUMNS),
        "p_second",
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-model ensemble's exact ROC curve, precision-recall curve and ROC AUC."""
    return evaluation.roc_pr_curves(
        labelled_ensemble_scores(_read_score_log(spark, data_dir), TWO_MODEL_COLUMNS)
    )


def tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and actual pass and fail rates of each recommendation tier."""
    return decisions.count_outcomes_by_tier(
        _add_decision(
            labelled_ensemble_scores(
                _read_score_log(spark, data_dir), TWO_MODEL_COLUMNS
            )
        )
    )


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean violations and days between inspections for the boosted model's TP, FP, TN and FN predictions."""
    return decisions.error_analysis(_read_score_log(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of three-model ensemble scores with 30 equal-width bins."""
    return evaluation.score_histogram(
        with_ensemble_score(_read_score_log(spark, data_dir), THREE_MODEL_COLUMNS)
    )


def risk_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of inspection history features for the high-risk and low-risk groups."""
    return decisions.risk_group_profile(_read_score_log(spark, data_dir))
