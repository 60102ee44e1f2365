"""Score-based recommendations and risk rankings, and their evaluation against actual outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    inline,
    lit,
    struct,
    upper,
)

from platewatch import rules
from platewatch.functions import scores
from platewatch.functions.choices import first_match, to_flag
from platewatch.functions.numbers import zero_if_null, ratio_or_zero, rounded_ratio
from platewatch.operators.evaluation import metrics, confusion_outcome
from platewatch.operators.place_history import (
    HISTORY_FEATURES,
    filter_with_place_and_date,
    with_history_features,
)
from platewatch.operators.profiles import sample_profile_per_name
from platewatch.operators.ranking import (
    exact_quantiles,
    top_n_ranked,
    with_global_row_number,
)
from platewatch.operators.rows import latest_version
from platewatch.operators.skew import join_lookup
from platewatch.operators.timeline import Timeline

TWO_MODEL_COLUMNS = ("p_logistic", "p_boosted")
THREE_MODEL_COLUMNS = ("p_logistic", "p_forest", "p_boosted")
BUSINESS_DETAILS = ("matched_name", "address", "zip")
BOX_PLOT_QUANTILES = {
    name: Fraction(quartile, 4)
    for quartile, name in enumerate(("minimum", "q1", "median", "q3", "maximum"))
}


def with_ensemble_score(score_log: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Add the mean model probability as `score`, keeping only rows where every probability is valid."""
    return score_log.withColumn("score", scores.soft_vote(*model_cols)).filter(
        col("score").isNotNull()
    )


def labelled_ensemble_scores(
    score_log: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Return ensemble scores for rows with a known outcome, adding that outcome as `label`."""
    labelled = score_log.filter(col("failed").isNotNull())
    return with_ensemble_score(labelled, model_cols).withColumn(
        "label", col("failed").cast("int")
    )


def rank_recommendations(
    recommendations: DataFrame, profiles: DataFrame, by_name: bool = False
) -> DataFrame:
    """Add business details and a `rank`: most severe `decision` first, then most violations, then by id.

    Details are joined on `place_id`. Use `by_name` for rows that only have a `dba_name`; a chain then gets
    the details of one of its branches.
    """
    join_key = "dba_name" if by_name else "place_id"
    details = (
        sample_profile_per_name(profiles)
        if by_name
        else latest_version(profiles, join_key, BUSINESS_DETAILS)
    )
    enriched = join_lookup(
        recommendations, details.select(join_key, *BUSINESS_DETAILS), [join_key]
    )
    order = [
        scores.severity_rank(col("decision")).desc(),
        desc_nulls_last("num_violations"),
        "inspection_id",
    ]
    return with_global_row_number(enriched.drop(join_key), order, "rank")


def rank_places(
    places: DataFrame, scored: DataFrame, top_n: int | None = None
) -> DataFrame:
    """Rank places by the risk of their maximum `score`, optionally keeping the `top_n`. Unscored places rank last."""
    max_scores = scored.groupBy("place_id").agg(
        F.max("score").alias("score"), count("*").alias("scored_inspections")
    )
    output_cols = {
        **scores.risk_columns(col("score")),
        "scored_inspections": zero_if_null("scored_inspections"),
    }
    place_risks = (
        places.join(max_scores, "place_id", "left")
        .withColumns(output_cols)
        .drop("score")
    )
    order = [desc_nulls_last("predicted_failure_probability"), "place_id"]
    return (
        with_global_row_number(place_risks, order, "rank")
        if top_n is None
        else top_n_ranked(place_risks, order, top_n)
    )


def count_outcomes_by_tier(recommendations: DataFrame) -> DataFrame:
    """Return the row count and actual pass/fail shares (from `label`) for each of the three decision tiers."""
    has_failed = col("label") == 1

    def build_tier_row(position: int, name: str) -> Column:
        in_tier = col("decision") == name
        tier_size = count_if(in_tier)
        failures = count_if(in_tier & has_failed)
        return struct(
            lit(position).alias("position"),
            lit(name).alias("decision"),
            tier_size.alias("inspections"),
            ratio_or_zero(tier_size, count("*")).alias("tier_share"),
            ratio_or_zero(tier_size - failures, tier_size).alias("actual_pass_share"),
            ratio_or_zero(failures, tier_size).alias("actual_fail_share"),
            ratio_or_zero(failures, count_if(has_failed)).alias("share_of_failures"),
        )

    tier_rows = array(
        *(
            build_tier_row(position, name)
            for position, name in enumerate(rules.DECISIONS, start=1)
        )
    )
    return recommendations.agg(tier_rows.alias("lines")).select(inline("lines"))


def stage_metrics(
    scored: DataFrame, second_score_col: str, threshold: float = rules.REPORT_THRESHOLD
) -> DataFrame:
    """Compute metrics for the 'vote' stage at the threshold, and for the 'second_stage' on its predicted failures."""
    flagged = scored.filter(
        (col("score") >= threshold) & col(second_score_col).between(0, 1)
    )
    vote_metrics = metrics(scored, threshold).select(lit("vote").alias("stage"), "*")
    return vote_metrics.union(
        metrics(flagged.withColumn("score", col(second_score_col))).select(
            lit("second_stage"), "*"
        )
    )


def error_analysis(
    score_log: DataFrame, model_cols: Sequence[str] = ("p_boosted",)
) -> DataFrame:
    """Compute mean violations and mean days since the two previous inspections, per confusion matrix outcome."""
    lag_specs = {"lag1": ("inspection_date", -1), "lag2": ("inspection_date", -2)}
    with_lags = Timeline.of(score_log, "place_id").annotate(
        filter_with_place_and_date(score_log), lag_specs
    )
    labelled = labelled_ensemble_scores(
        with_lags.filter(col("lag2").isNotNull()), model_cols
    )
    measures = {
        "mean_violations": col("num_violations"),
        **{
            f"mean_days_since_{lag}": datediff("inspection_date", lag)
            for lag in lag_specs
        },
    }
    return labelled.groupBy(upper(confusion_outcome()).alias("outcome")).agg(
        count("*").alias("inspections"),
        *(
            rounded_ratio(F.sum(value), count(value), 2).alias(name)
            for name, value in measures.items()
        ),
    )


def risk_group_profile(
    score_log: DataFrame, high_threshold: float = 0.75, low_threshold: float = 0.4
) -> DataFrame:
    """Compute the mean and exact box plot quantiles of each history feature for high- and low-risk inspections."""
    # The score log does not record which violations were critical, so that feature is excluded.
    features = [
        name for name in HISTORY_FEATURES if name != "prior_critical_violations"
    ]
    inspections = filter_with_place_and_date(score_log).withColumns(
        {"fail": to_flag(col("failed")), "critical": lit(0)}
    )
    history = with_ensemble_score(
        with_history_features(inspections, Timeline.of(score_log, "place_id")),
        THREE_MODEL_COLUMNS,
    )
    risk_group = first_match(
        [(col("score") > high_threshold, "high"), (col("score") < low_threshold, "low")]
    )
    grouped = history.withColumn("risk_group", risk_group).filter(
        col("risk_group").isNotNull()
    )
    feature_values = grouped.unpivot("risk_group", features, "feature", "value")
    stats = exact_quantiles(
        feature_values, "value", BOX_PLOT_QUANTILES, ["risk_group", "feature"]
    )
    return stats.withColumnRenamed("size", "inspections")
