"""Model-agnostic stratified k-fold cross-validation."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from platewatch.models.classifiers import run_concurrently
from platewatch.operators.evaluation import CONFUSION_COLUMNS, METRICS, metrics
from platewatch.operators.rows import union_all
from platewatch.operators.sampling import with_stratified_fold
from platewatch.session import materialize_as_parquet, materialize

FOLD_SCHEMA = ", ".join(
    [
        "fold string",
        *(f"{name} bigint" for name in ("test_rows", "positives", *CONFUSION_COLUMNS)),
        *(f"{name} double" for name in METRICS),
    ]
)

# Takes the training and holdout DataFrames, and returns the holdout with a `score` column.
FitAndScore = Callable[[DataFrame, DataFrame], DataFrame]


def cross_validation(
    df: DataFrame, fit_and_score: FitAndScore, num_folds: int = 5
) -> DataFrame:
    """Return out-of-fold metrics for each fold, plus a 'mean' row with summed counts and averaged metrics."""
    folds_df = materialize_as_parquet(with_stratified_fold(df, ["label"], num_folds))

    def evaluate_fold(fold: int) -> DataFrame:
        scored_df = fit_and_score(
            folds_df.filter(col("fold") != fold), folds_df.filter(col("fold") == fold)
        )
        return materialize(metrics(scored_df).withColumn("fold", lit(str(fold))))

    metrics_df = union_all(
        run_concurrently(
            df.sparkSession, (partial(evaluate_fold, fold) for fold in range(num_folds))
        )
    )
    mean_df = metrics_df.agg(
        lit("mean").alias("fold"),
        *(F.sum(column).alias(column) for column in CONFUSION_COLUMNS),
        *(avg(metric).alias(metric) for metric in METRICS),
    )
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    count_cols = ((tp + fp + fn + tn).alias("test_rows"), (tp + fn).alias("positives"))
    return metrics_df.unionByName(mean_df).select(
        "fold", *count_cols, *CONFUSION_COLUMNS, *METRICS
    )
