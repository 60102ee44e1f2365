"""Expressions that convert model probabilities to ensemble scores, recommendations and risk zones."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from platewatch import rules
from platewatch.functions.choices import all_of, first_match

UNSCORED_ZONE = "Not Enough History to Score"


def soft_vote(*probability_cols: str) -> Column:
    """Average the named probability columns. Return null if any is null, NaN or outside [0, 1]."""
    columns = [col(name) for name in probability_cols]
    return when(
        all_of(column.between(0, 1) for column in columns),
        reduce(add, columns) / len(columns),
    )


def recommend_outcome(
    score: Column, second_stage_score: Column, threshold: float = rules.REPORT_THRESHOLD
) -> Column:
    """Map two-stage model scores to a recommendation.

    Scores below the threshold are 'pass'. The rest are 'confident_fail' if the second-stage score is in [0.5, 1],
    and 'conditional_pass' otherwise.
    """
    cases = [
        (score < threshold, "pass"),
        (second_stage_score.between(0.5, 1), "confident_fail"),
    ]
    return first_match(cases, "conditional_pass")


def severity_rank(recommendation: Column) -> Column:
    """Return the severity rank of a recommendation, where 1 is the least severe."""
    return array_position(lit(list(rules.DECISIONS)), recommendation).cast("int")


def risk_columns(probability: Column) -> dict[str, Column]:
    """Derive the risk report columns from a probability. The risk zone uses the unrounded value."""
    zones = [
        (probability >= 0.75, "high"),
        (probability >= 0.5, "medium"),
        (probability.isNotNull(), "low"),
    ]
    return {
        "predicted_failure_probability": F.round(probability, 2),
        "risk_zone": first_match(zones, UNSCORED_ZONE),
        "scoring_status": when(probability.isNull(), "Not enough history").otherwise(
            "Scored"
        ),
    }
