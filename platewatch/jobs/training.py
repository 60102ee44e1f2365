"""Training jobs: fit a model, save it, and score with the saved copy."""

from __future__ import annotations

import logging
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from platewatch.models.classifiers import Boosting
from platewatch.models.decision import (
    VOTE_BOOSTING,
    DecisionModel,
    decision_examples,
    second_stage_split,
)
from platewatch.models.next_violation import GRID, grid_search, study_examples
from platewatch.models.risk import RiskModel, RiskSettings, build_risk_examples
from platewatch.operators.evaluation import metrics
from platewatch.operators.matrix import MatrixEncoder
from platewatch.operators.rows import union_all
from platewatch.operators.sampling import filter_split, with_stratified_split
from platewatch.session import materialize_as_parquet
from platewatch.sources.warehouse import Output, Warehouse

log = logging.getLogger(__name__)

DECISION_MODEL = "decision_model"
RISK_MODEL = "risk_model"

Model = TypeVar("Model", DecisionModel, RiskModel)


def _compute_holdout_metrics(
    scored_df: DataFrame, score_col: str, threshold: float = 0.5
) -> DataFrame:
    holdout_df = scored_df.filter(
        (col("split") != "train") & col(score_col).isNotNull()
    )
    metrics_df = metrics(
        holdout_df.withColumn("score", col(score_col)), threshold, ["split"]
    )
    return metrics_df.select(
        lit(score_col).alias("score"), lit(threshold).alias("threshold"), "*"
    )


def _report_metrics(
    warehouse: Warehouse, model_name: str, *metrics_dfs: DataFrame
) -> None:
    """Save and log one row of metrics per score column and holdout split."""
    for row in (
        warehouse.table(f"{model_name}_metrics")
        .replace(union_all(metrics_dfs))
        .collect()
    ):
        log.info("%s: %s", model_name, row.asDict())


def _reload_and_verify(
    fitted_model: Model, output: Output, examples: DataFrame
) -> Model:
    """Reload a saved model. Raises RuntimeError if its test-split scores differ from the fitted model's."""
    reloaded_model = type(fitted_model).load(output)
    expected_df, actual_df = (
        model.score(filter_split(examples, "test")).drop("features")
        for model in (fitted_model, reloaded_model)
    )
    if not expected_df.exceptAll(actual_df).isEmpty():
        raise RuntimeError(
            f"the model saved at {output.path} scores differently from the one that was fitted"
        )
    return reloaded_model


def fit_decision_model(
    training_df: DataFrame, warehouse: Warehouse, boosting: Boosting = VOTE_BOOSTING
) -> tuple[DecisionModel, DataFrame]:
    """Fit and save the decision model. Returns the model and the examples with their split assignments."""
    encoder = MatrixEncoder.fit(training_df)
    examples = decision_examples(training_df, encoder)
    model = DecisionModel.fit(examples, encoder, boosting)
    model.save(warehouse.output(DECISION_MODEL))
    return model, examples


def train_decision_model(
    training_df: DataFrame, warehouse: Warehouse, boosting: Boosting = VOTE_BOOSTING
) -> DataFrame:
    """Fit and save the decision model, score every inspection, and report holdout metrics for both stages."""
    fitted_model, examples = fit_decision_model(training_df, warehouse, boosting)
    model = _reload_and_verify(fitted_model, warehouse.output(DECISION_MODEL), examples)
    scored_df = warehouse.table("decision_scores").replace(
        model.score(examples).drop("features")
    )
    second_stage_df = second_stage_split(scored_df, model.threshold).unionByName(
        filter_split(scored_df, "test")
    )
    stage_metrics = (
        _compute_holdout_metrics(scored_df, "score", model.threshold),
        _compute_holdout_metrics(second_stage_df, "second_score"),
    )
    _report_metrics(warehouse, DECISION_MODEL, *stage_metrics)
    return scored_df


def fit_risk_model(
    training_df: DataFrame,
    warehouse: Warehouse,
    settings: RiskSettings = RiskSettings(),
) -> tuple[RiskModel, DataFrame]:
    """Fit and save the risk model. Returns the model and the examples with their split assignments."""
    examples = materialize_as_parquet(
        with_stratified_split(build_risk_examples(training_df), ["label"])
    )
    model = RiskModel.fit(examples, settings)
    model.save(warehouse.output(RISK_MODEL))
    return model, examples


def train_risk_model(
    training_df: DataFrame,
    warehouse: Warehouse,
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Fit and save the risk model, score every row of the training data, and report test metrics."""
    fitted_model, examples = fit_risk_model(training_df, warehouse, settings)
    model = _reload_and_verify(fitted_model, warehouse.output(RISK_MODEL), examples)
    scored_df = warehouse.table("risk_scores").replace(
        model.score(examples).drop("features")
    )
    test_df = filter_split(scored_df, "test")
    _report_metrics(
        warehouse,
        RISK_MODEL,
        _compute_holdout_metrics(test_df, "vote"),
        _compute_holdout_metrics(test_df, "probability"),
    )
    return scored_df


def tune_boosting(
    labelled_df: DataFrame, warehouse: Warehouse, grid: tuple[Boosting, ...] = GRID
) -> DataFrame:
    """Cross-validate boosting hyperparameters on the train split, refit the best model and report holdout metrics."""
    examples = study_examples(labelled_df)
    cv_results, best_model = grid_search(filter_split(examples, "train"), grid)
    _report_metrics(
        warehouse,
        "tuned_boosting",
        _compute_holdout_metrics(
            best_model.score(examples, "probability"), "probability"
        ),
    )
    return cv_results
