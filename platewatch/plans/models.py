"""Queries for model training, explanation and inference. Each query fits the models it needs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewatch import rules
from platewatch.jobs import assessment, forecast, reports, training
from platewatch.jobs.load import INSPECTIONS_TABLE
from platewatch.jobs.modelling import EVENTS_TABLE, PROFILES_TABLE
from platewatch.models import explain, next_violation, risk
from platewatch.models.classifiers import Examples, Forest, Logistic, run_concurrently
from platewatch.models.decision import VOTE_BOOSTING, DecisionModel, decision_examples
from platewatch.operators.business_history import (
    NEXT_LABELS,
    labelled_by,
    labelled_lag_features,
    lag_features_before,
    lag_features_with_labels,
)
from platewatch.operators.matrix import MatrixEncoder
from platewatch.operators.place_history import risk_training_set
from platewatch.operators.sampling import filter_split
from platewatch.operators.skew import join_lookup
from platewatch.operators.tiers import business_tiers
from platewatch.plans.shared import training_table
from platewatch.session import materialize_as_parquet
from platewatch.sources.inputs import read_table
from platewatch.sources.warehouse import Warehouse

INSPECTOR_ID = "1"


def _build_encoded_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, MatrixEncoder]:
    training_df = training_table(spark, data_dir)
    encoder = MatrixEncoder.fit(training_df)
    return decision_examples(training_df, encoder), encoder


def _read_events_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, EVENTS_TABLE), read_table(
        spark, data_dir, PROFILES_TABLE
    )


@dataclass(frozen=True)
class _Studies:
    """Next-violation experiments on a set of inspections. `labelled` returns their lag features with a given label."""

    inspections: DataFrame
    labelled: Callable[[str], DataFrame]

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> _Studies:
        inspections_df = read_table(spark, data_dir, INSPECTIONS_TABLE)
        return cls(inspections_df, partial(labelled_lag_features, inspections_df))

    def sharing_features(self) -> _Studies:
        features_df = materialize_as_parquet(
            lag_features_with_labels(self.inspections, NEXT_LABELS)
        )
        return _Studies(self.inspections, partial(labelled_by, features_df))

    def restaurants(self, label: str) -> DataFrame:
        return self.labelled(label).filter(col("facility_category") == "restaurant")

    def restaurants_by_tier(self) -> DataFrame:
        labelled_df = self.restaurants("has_critical_violation_next")
        tiers_df = business_tiers(self.inspections)
        return join_lookup(
            labelled_df, tiers_df, ["dba_name"], measure=self.inspections
        ).withColumnRenamed("tier", "segment")

    def forest(self) -> DataFrame:
        labelled_df = self.labelled("has_violation_38_next")
        return next_violation.predict_with_trees(
            labelled_df, Forest(), next_violation.RECENT_FEATURES
        )

    def boosted(self) -> DataFrame:
        return next_violation.predict_with_trees(
            self.labelled("has_any_violation_next")
        )

    def neural(self) -> DataFrame:
        return next_violation.predict_with_network(
            self.restaurants("has_any_violation_next")
        )

    def logistic(self) -> DataFrame:
        return next_violation.predict_with_logistic(
            self.restaurants("has_any_violation_next")
        )

    def per_category(self) -> DataFrame:
        labelled_df = self.labelled("has_critical_violation_next")
        return next_violation.predict_per_segment(
            labelled_df.withColumn("segment", col("facility_category"))
        )

    def per_tier(self) -> DataFrame:
        return next_violation.predict_per_segment(self.restaurants_by_tier())


def train_decision_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the two-stage decision model, then score every inspection with the saved model."""
    scored_df = training.train_decision_model(
        training_table(spark, data_dir), Warehouse.scratch(spark, "decision")
    )
    return scored_df.withColumnRenamed("label", "fail")


def evaluate_decision_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both stages of the decision model on held-out data."""
    warehouse = Warehouse.scratch(spark, "decision")
    model, examples_df = training.fit_decision_model(
        training_table(spark, data_dir), warehouse
    )
    return assessment.assess_decision_model(model, examples_df, warehouse)


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inspector report that recommends an outcome for 100 sampled inspections."""
    warehouse = Warehouse.scratch(spark, "decision")
    training_df = training_table(spark, data_dir)
    training.fit_decision_model(training_df, warehouse)
    report = reports.build_decision_report(
        training_df,
        read_table(spark, data_dir, PROFILES_TABLE),
        warehouse,
        INSPECTOR_ID,
        100,
    )
    return report.rows.withColumn("rank", col("rank").cast("int"))


def fit_fail_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression for inspection failure and return each feature's odds ratio."""
    examples_df, encoder = _build_encoded_examples(spark, data_dir)
    return explain.odds_ratios(
        spark,
        Logistic().fit(Examples.of(filter_split(examples_df, "train"))),
        encoder.features,
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features for each component of the decision model."""
    return explain.feature_importance(
        spark, DecisionModel.fit(*_build_encoded_examples(spark, data_dir))
    )


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's Shapley values per test inspection, with each feature's mean absolute value."""
    examples_df, encoder = _build_encoded_examples(spark, data_dir)
    train_df = filter_split(examples_df, "train")
    model = VOTE_BOOSTING.fit(Examples.of(train_df))
    shapley_df = explain.shapley_contributions(
        model, filter_split(examples_df, "test"), train_df, encoder.features
    )
    return explain.with_feature_summary(shapley_df)


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the next-inspection failure model, then score the full training set with the saved model."""
    training_df = risk_training_set(*_read_events_and_profiles(spark, data_dir))
    scored_df = training.train_risk_model(training_df, Warehouse.scratch(spark, "risk"))
    return scored_df.select(
        "inspection_id",
        "split",
        col("label").alias("future_fail"),
        "vote",
        "route",
        "probability",
    )


def evaluate_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the risk model's voting ensemble and specialist models, per route and overall."""
    training_df = risk_training_set(*_read_events_and_profiles(spark, data_dir))
    return assessment.assess_risk_model(
        *training.fit_risk_model(training_df, Warehouse.scratch(spark, "risk"))
    )


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inspector report that ranks 30 sampled operational places by failure risk."""
    warehouse = Warehouse.scratch(spark, "risk")
    input_dfs = _read_events_and_profiles(spark, data_dir)
    training.fit_risk_model(risk_training_set(*input_dfs), warehouse)
    report = reports.build_risk_report(
        *input_dfs, warehouse, INSPECTOR_ID, f"{date.today():%Y_%m}"
    )
    return report.rows.withColumn("rank", col("rank").cast("int"))


def cross_validate_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the risk model with five-fold cross-validation."""
    return risk.cross_validate(
        risk_training_set(*_read_events_and_profiles(spark, data_dir))
    )


def forest_next_code_38(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a business's next inspection cites code 38, using a random forest."""
    return _Studies.of(spark, data_dir).forest()


def boosted_next_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a business's next inspection cites any flagged violation, using boosted trees."""
    return _Studies.of(spark, data_dir).boosted()


def neural_next_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a restaurant's next inspection cites any flagged violation, using a neural network."""
    return _Studies.of(spark, data_dir).neural()


def logistic_next_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a restaurant's next inspection cites any flagged violation, using the logistic baseline."""
    return _Studies.of(spark, data_dir).logistic()


def forecast_handwashing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each restaurant's next-inspection handwashing violation probability with the best of three models."""
    features_df = lag_features_before(
        read_table(spark, data_dir, INSPECTIONS_TABLE), rules.HANDWASHING_CODES
    )
    restaurants_df = features_df.filter(col("facility_category") == "restaurant")
    return forecast.promote_and_forecast(
        restaurants_df, Warehouse.scratch(spark, "forecast"), "handwashing"
    )


def grid_search_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 18 boosting configurations for the next-violation model by cross-validated F1, flagging the best."""
    labelled_df = _Studies.of(spark, data_dir).labelled("has_any_violation_next")
    return training.tune_boosting(labelled_df, Warehouse.scratch(spark, "tuning"))


def cross_validate_next_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of boosted trees predicting critical violations at a restaurant's next inspection."""
    return next_violation.cross_validate(
        _Studies.of(spark, data_dir).restaurants("has_critical_violation_next")
    )


def category_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict critical violations at the next inspection, using one model per facility category."""
    return _Studies.of(spark, data_dir).per_category()


def tier_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict restaurants' next critical violations with one model per violation tier. Tiers leak future inspections."""
    return _Studies.of(spark, data_dir).per_tier()


def cross_validate_tier_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the model for each restaurant violation tier."""
    return next_violation.cross_validate_per_segment(
        _Studies.of(spark, data_dir).restaurants_by_tier()
    )


def evaluate_next_violation_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each next-violation experiment's confusion matrix, per-class metrics and ROC AUC on held-out data."""
    studies = _Studies.of(spark, data_dir).sharing_features()
    predict_fns = {
        boosted_next_violation: studies.boosted,
        forest_next_code_38: studies.forest,
        neural_next_violation: studies.neural,
        logistic_next_violation: studies.logistic,
        category_segment_models: studies.per_category,
        tier_segment_models: studies.per_tier,
    }
    prediction_dfs = run_concurrently(spark, predict_fns.values())
    return assessment.assess_studies(
        {query.__name__: df for query, df in zip(predict_fns, prediction_dfs)}
    )
