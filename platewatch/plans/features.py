"""Queries that build model features, labels and dataset splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs.load import INSPECTIONS_TABLE
from platewatch.jobs.modelling import EVENTS_TABLE, PROFILES_TABLE, build_feature_matrix
from platewatch.operators import business_history, features, place_history, sampling
from platewatch.operators.events import labelled_events
from platewatch.operators.matrix import nonzero_cells
from platewatch.operators.place_history import RISK_FEATURES
from platewatch.plans.shared import training_table
from platewatch.session import materialize
from platewatch.sources.inputs import read_table
from platewatch.sources.warehouse import Warehouse


def place_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative features for each event from prior inspections at the same place."""
    return place_history.build_history_features(
        read_table(spark, data_dir, EVENTS_TABLE)
    )


def inspection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since each place's previous inspection, imputing the median for first inspections."""
    return place_history.compute_inspection_gaps(
        read_table(spark, data_dir, EVENTS_TABLE)
    )


def build_risk_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 13 risk features for each event, labelled with the outcomes of the place's next inspection."""
    return place_history.risk_training_set(
        read_table(spark, data_dir, EVENTS_TABLE),
        read_table(spark, data_dir, PROFILES_TABLE),
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each risk feature with both next-inspection labels."""
    targets = {
        "corr_future_fail": "future_fail",
        "corr_future_critical": "future_has_critical_violation",
    }
    return features.correlations(
        build_risk_training_set(spark, data_dir), RISK_FEATURES, targets
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the risk features in all splits using the training split's mean and standard deviation."""
    split_df = materialize(
        sampling.with_stratified_split(
            materialize(build_risk_training_set(spark, data_dir)), ["future_fail"]
        )
    )
    scaled_df = features.standardize(
        split_df, sampling.filter_split(split_df, "train"), RISK_FEATURES
    )
    return scaled_df.select("inspection_id", "split", *RISK_FEATURES)


def business_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag features from each business's two previous inspections, plus day gaps, season and type flags."""
    return business_history.lag_features(read_table(spark, data_dir, INSPECTIONS_TABLE))


def next_violation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each inspection with the violations cited at the business's next inspection."""
    return business_history.next_labels(read_table(spark, data_dir, INSPECTIONS_TABLE))


def zip_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each inspection's ZIP code as its rate of flagged violations at the next inspection."""
    return business_history.zip_target_rate(
        read_table(spark, data_dir, INSPECTIONS_TABLE)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split events 70/15/15, stratified by class, and add class weights to the training rows."""
    return sampling.split_with_weights(
        materialize(labelled_events(read_table(spark, data_dir, EVENTS_TABLE))), "fail"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to five folds, stratified by class."""
    return sampling.with_stratified_fold(
        labelled_events(read_table(spark, data_dir, EVENTS_TABLE)), ["fail"]
    )


def build_classification_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the imputed, encoded and pruned feature matrix. Return one row per inspection and non-zero feature."""
    encoder, matrix_df = build_feature_matrix(
        training_table(spark, data_dir), Warehouse.scratch(spark, "matrix")
    )
    return nonzero_cells(matrix_df, encoder.features)
