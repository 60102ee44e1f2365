"""Binary classification metrics. Inputs have a 0/1 `label` and a `score` column; label 1 is the positive class."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    rint,
    row_number,
    struct,
    try_divide,
    when,
)

from platewatch.functions.choices import collection_literal, first_match
from platewatch.functions.numbers import zero_if_null, ratio_or_zero
from platewatch.operators.ranking import partition_by_range, with_global_preceding_sums
from platewatch.operators.rows import create_small_df, union_all

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision", "recall", "f1", "balanced_accuracy")
CLASS_NAMES = ("pass", "fail")
THRESHOLD_PERCENTS = range(30, 70)

# Scores within this tolerance below a bin edge are treated as being on the edge.
EDGE_TOLERANCE = 1e-12


def confusion_outcome(threshold: Column | float = 0.5) -> Column:
    """Classify each row as 'tp', 'fp', 'fn' or 'tn'. Scores at or above the threshold predict label 1."""
    predicted = col("score") >= threshold
    actual = col("label") == 1
    return first_match(
        [(predicted & actual, "tp"), (predicted, "fp"), (actual, "fn")], "tn"
    )


def confusion_counts(
    scored: DataFrame, threshold: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the four confusion matrix counts, overall or grouped by the `by` columns."""
    outcome = confusion_outcome(threshold)
    return scored.groupBy(*by).agg(
        *(count_if(outcome == name).alias(name) for name in CONFUSION_COLUMNS)
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def metrics(
    scored: DataFrame, threshold: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and the derived `METRICS`. Ratios with a zero denominator are 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return confusion_counts(scored, threshold, by).withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            **_class_metrics(tp, fp, fn),
            "balanced_accuracy": (
                ratio_or_zero(tp, tp + fn) + ratio_or_zero(tn, tn + fp)
            )
            / 2,
        }
    )


def _report_columns(class_names: Sequence[str]) -> list[Column]:
    """Build columns that expand confusion counts into four report rows, given the names of labels 0 and 1."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    pass_support = tn + fp
    fail_support = fn + tp
    total = tn + fp + fn + tp
    pass_metrics = _class_metrics(tn, fn, fp)
    fail_metrics = _class_metrics(tp, fp, fn)

    def build_row(
        name: str,
        predicted_pass: Column,
        predicted_fail: Column,
        row_metrics: dict[str, Column],
    ) -> Column:
        return struct(
            lit(name).alias("row_name"),
            (predicted_pass + predicted_fail).alias("support"),
            predicted_pass.alias(f"predicted_{class_names[0]}"),
            predicted_fail.alias(f"predicted_{class_names[1]}"),
            *(value.alias(metric) for metric, value in row_metrics.items()),
        )

    macro = {
        name: (pass_metrics[name] + fail_metrics[name]) / 2 for name in pass_metrics
    }
    weighted = {
        name: ratio_or_zero(
            pass_metrics[name] * pass_support + fail_metrics[name] * fail_support, total
        )
        for name in pass_metrics
    }
    report_rows = array(
        build_row(class_names[0], tn, fp, pass_metrics),
        build_row(class_names[1], fn, tp, fail_metrics),
        build_row("macro", tn + fn, fp + tp, macro),
        build_row("weighted", tn + fn, fp + tp, weighted),
    )
    return [inline(report_rows), ratio_or_zero(tp + tn, total).alias("accuracy")]


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return counts and metrics for the 'pass' and 'fail' classes, plus 'macro' and support-'weighted' averages."""
    return confusion_counts(scored, threshold).select(*_report_columns(CLASS_NAMES))


def _class_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def sweep_thresholds(
    scored: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute confusion counts and F1 per percent threshold. `is_best` flags the lowest one with the highest F1.

    Rows are aggregated once, into buckets by score rounded down to a whole percent. All later steps operate
    on at most 101 buckets.
    """
    rounded_pct = rint(col("score") * 100).cast("int")
    floor_pct = (
        when(col("score") >= rounded_pct / 100, rounded_pct)
        .otherwise(rounded_pct - 1)
        .alias("reached")
    )
    buckets = (
        scored.groupBy(floor_pct)
        .agg(*_class_counts())
        .agg(collect_list(struct("*")).alias("levels"))
    )
    threshold_pct = col("threshold_pct")

    def count_rows(count_field: str, predicted: bool) -> Column:
        matching_buckets = F.filter(
            "levels", lambda bucket: (bucket["reached"] >= threshold_pct) == predicted
        )
        return aggregate(
            matching_buckets,
            lit(0).cast("bigint"),
            lambda acc, bucket: acc + bucket[count_field],
        )

    counts = (
        count_rows("positives", True),
        count_rows("negatives", True),
        count_rows("positives", False),
        count_rows("negatives", False),
    )
    return (
        buckets.withColumn(
            "threshold_pct", explode(collection_literal(list(percents), "array<int>"))
        )
        .select(
            threshold_pct,
            *(count.alias(name) for count, name in zip(counts, CONFUSION_COLUMNS)),
        )
        .withColumn("f1", _class_metrics(col("tp"), col("fp"), col("fn"))["f1"])
        .withColumn(
            "is_best", row_number().over(Window.orderBy(desc("f1"), threshold_pct)) == 1
        )
    )


def _cumulative_counts_by_score(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return class counts per distinct score, with cumulative class and score counts over all higher scores."""
    score_desc = [desc("score")]
    score_counts = partition_by_range(
        scored.groupBy(*by, "score").agg(*_class_counts()), [*by, *score_desc]
    )
    sum_cols = {
        "scores_above": lit(1),
        "positives_above": col("positives"),
        "negatives_above": col("negatives"),
    }
    return with_global_preceding_sums(score_counts, score_desc, sum_cols, by)


def _compute_auc(cumulative_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    u_statistic = F.sum(
        col("negatives") * (col("positives_above") + col("positives") / 2)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    auc = try_divide(u_statistic, positives.cast("double") * negatives)
    return cumulative_counts.groupBy(*by).agg(positives, negatives, auc.alias("area"))


def grouped_classification_reports(
    scored: DataFrame,
    by: Sequence[str],
    class_names: Sequence[str] = CLASS_NAMES,
    required_groups: Iterable[Sequence[str]] = (),
) -> DataFrame:
    """Return a classification report of the 0/1 `prediction` and the score's `roc_auc` for each of a few groups.

    `by` must name non-null string columns. Groups in `required_groups` are reported even if they have no rows.
    """
    observed = confusion_counts(scored.withColumn("score", col("prediction")), by=by)
    expected = create_small_df(
        scored.sparkSession, required_groups, ", ".join(f"{name} string" for name in by)
    )
    counts = (
        union_all([observed, expected])
        .groupBy(*by)
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in CONFUSION_COLUMNS))
    )
    with_auc = counts.join(
        _compute_auc(_cumulative_counts_by_score(scored, by), by), list(by), "left"
    )
    return with_auc.select(
        *by, *_report_columns(class_names), col("area").alias("roc_auc")
    )


def roc_auc(scored: DataFrame) -> float | None:
    """Return the exact ROC AUC, counting ties as half, or None if either class is missing."""
    return _compute_auc(_cumulative_counts_by_score(scored)).first().area


def roc_pr_curves(scored: DataFrame) -> DataFrame:
    """Return one ROC and precision-recall point per distinct score, highest first, with the ROC AUC."""
    cumulative_counts = _cumulative_counts_by_score(scored)
    positives, negatives, auc = (
        lit(value).cast("double") for value in _compute_auc(cumulative_counts).first()
    )
    tp = col("positives_above") + col("positives")
    fp = col("negatives_above") + col("negatives")
    return cumulative_counts.select(
        (col("scores_above") + 1).alias("point"),
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, positives).alias("recall"),
        try_divide(fp, negatives).alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
        auc.alias("roc_auc"),
    )


def score_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Count rows in equal-width bins between the minimum and maximum score. The last bin includes the maximum."""
    min_score, max_score = scored.agg(F.min("score"), F.max("score")).first()
    all_bins = scored.sparkSession.range(
        1, 1 if min_score is None else bins + 1, numPartitions=1
    ).toDF("bin")
    if min_score == max_score:
        min_score = (min_score or 0.0) - 0.5
        max_score = (max_score or 0.0) + 0.5
    width = (max_score - min_score) / bins
    score_bin = least(
        floor((col("score") - min_score + EDGE_TOLERANCE) / width) + 1, lit(bins)
    )
    binned = union_all([scored.select(score_bin.alias("bin"), "score"), all_bins])
    bin_number = col("bin")
    return (
        binned.withColumn("bin", bin_number.cast("int"))
        .groupBy("bin")
        .agg(
            (min_score + (bin_number - 1) * width).alias("lower_edge"),
            when(bin_number == bins, max_score)
            .otherwise(min_score + bin_number * width)
            .alias("upper_edge"),
            F.count("score").alias("inspections"),
        )
    )
