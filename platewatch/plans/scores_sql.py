"""DuckDB reference SQL for the score log queries."""

from platewatch.plans.features_sql import PLACE_WINDOWS
from platewatch.plans.shared_sql import CURRENT_PROFILES, rounded_ratio_sql, ratio


def _are_valid_probabilities(*columns: str) -> str:
    """Build a predicate that checks that every column is between 0 and 1 and is not NaN.

    The explicit NaN check is needed because Parquet statistics ignore NaN, so DuckDB may
    optimize away a range filter that would reject it.
    """
    return " AND ".join(
        f"{column} BETWEEN 0 AND 1 AND NOT isnan({column})" for column in columns
    )


_TWO_MODEL_ENSEMBLE = f"""(
    SELECT *, (p_logistic + p_boosted) / 2 AS score,
           CASE WHEN score < 0.25 THEN 'pass' WHEN p_second >= 0.5 AND {_are_valid_probabilities("p_second")} THEN 'confident_fail'
                ELSE 'conditional_pass' END AS decision
    FROM score_log WHERE {_are_valid_probabilities("p_logistic", "p_boosted")})"""

_LABELLED_SCORES = f"(FROM {_TWO_MODEL_ENSEMBLE} WHERE failed IS NOT NULL)"
_DATED_SCORES = (
    "FROM score_log WHERE place_id IS NOT NULL AND inspection_date IS NOT NULL"
)


def _score_three_model_ensemble(source: str = "score_log") -> str:
    return f"""(
        SELECT *, (p_logistic + p_forest + p_boosted) / 3 AS score FROM {source}
        WHERE {_are_valid_probabilities("p_logistic", "p_forest", "p_boosted")})"""


F1_PER_THRESHOLD = f"""
    SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
    FROM (SELECT pct::INT AS threshold_pct,
                 count(*) FILTER (score >= pct / 100 AND failed) AS tp,
                 count(*) FILTER (score >= pct / 100 AND NOT failed) AS fp,
                 count(*) FILTER (score < pct / 100 AND failed) AS fn,
                 count(*) FILTER (score < pct / 100 AND NOT failed) AS tn, {ratio("2 * tp", "2 * tp + fp + fn")} AS f1
          FROM range(30, 70) AS thresholds(pct) LEFT JOIN {_LABELLED_SCORES} ON true GROUP BY pct)"""

RANKED_DECISIONS = f"""
    SELECT row_number() OVER (ORDER BY list_position(['confident_fail', 'conditional_pass', 'pass'], decision),
                                       num_violations DESC NULLS LAST, inspection_id) AS rank,
           inspection_id, matched_name, address, zip, num_violations, score, decision
    FROM {_TWO_MODEL_ENSEMBLE} LEFT JOIN {CURRENT_PROFILES} USING (place_id)"""

RANKED_PLACES = f"""
    SELECT row_number() OVER (ORDER BY shown DESC NULLS LAST, place_id) AS rank, place_id, dba_name, address, zip,
           shown AS predicted_failure_probability,
           CASE WHEN highest IS NULL THEN 'Not Enough History to Score' WHEN highest >= 0.75 THEN 'high'
                WHEN highest >= 0.5 THEN 'medium' ELSE 'low' END AS risk_zone,
           if(highest IS NULL, 'Not enough history', 'Scored') AS scoring_status
    FROM {CURRENT_PROFILES} LEFT JOIN (
        SELECT place_id, max(score) AS highest, floor(max(score) * 100 + 0.5) / 100 AS shown
        FROM {_score_three_model_ensemble()} GROUP BY place_id) USING (place_id)
    WHERE business_status = 'OPERATIONAL'"""

_REPORT_TOTALS = (
    "sum(support)::BIGINT, sum(predicted_pass)::BIGINT, sum(predicted_fail)::BIGINT"
)

CLASSIFICATION_REPORT = f"""
    WITH judged AS (SELECT failed, score >= 0.5 AS predicted FROM {_score_three_model_ensemble()} WHERE failed IS NOT NULL),
    classes AS (
        SELECT row_name, count(*) FILTER (failed = kind) AS support,
               count(*) FILTER (failed = kind AND NOT predicted) AS predicted_pass,
               count(*) FILTER (failed = kind AND predicted) AS predicted_fail,
               coalesce(avg((failed = kind)::INT) FILTER (predicted = kind), 0) AS precision,
               coalesce(avg((predicted = kind)::INT) FILTER (failed = kind), 0) AS recall,
               {ratio('2 * "precision" * recall', '"precision" + recall')} AS f1,
               coalesce(avg((predicted = failed)::INT), 0) AS accuracy
        FROM (VALUES ('pass', false), ('fail', true)) AS kinds(row_name, kind) LEFT JOIN judged ON true
        GROUP BY row_name)
    FROM classes
    UNION ALL SELECT 'macro', {_REPORT_TOTALS}, avg("precision"), avg(recall), avg(f1), max(accuracy) FROM classes
    UNION ALL SELECT 'weighted', {_REPORT_TOTALS}, {ratio('sum("precision" * support)', "sum(support)")},
                     {ratio("sum(recall * support)", "sum(support)")}, {ratio("sum(f1 * support)", "sum(support)")},
                     max(accuracy) FROM classes"""

STAGE_METRICS = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) FILTER (predicted AND failed) AS tp,
               count(*) FILTER (predicted AND NOT failed) AS fp, count(*) FILTER (NOT predicted AND failed) AS fn,
               count(*) FILTER (NOT predicted AND NOT failed) AS tn, {ratio("tp + tn", "count(*)")} AS accuracy,
               {ratio("tp", "tp + fp")} AS precision, {ratio("tp", "tp + fn")} AS recall,
               {ratio("2 * tp", "2 * tp + fp + fn")} AS f1, (recall + {ratio("tn", "tn + fp")}) / 2 AS balanced_accuracy
        FROM (SELECT failed, {prediction_expr} AS predicted FROM {_LABELLED_SCORES} WHERE {stage_filter})"""
    for stage, stage_filter, prediction_expr in (
        ("vote", "true", "score >= 0.25"),
        (
            "second_stage",
            f"score >= 0.25 AND {_are_valid_probabilities('p_second')}",
            "p_second >= 0.5",
        ),
    )
)

# ROC AUC is computed from the rank sum of the failed inspections (Mann-Whitney U), independently of the curve.
CURVE_POINTS = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS midrank
        FROM {_LABELLED_SCORES}),
    totals AS (
        SELECT count(*) FILTER (failed) AS p, count(*) FILTER (NOT failed) AS n,
               (sum(midrank) FILTER (failed) - p * (p + 1) / 2) / nullif(p * n, 0) AS roc_auc
        FROM ranked),
    points AS (
        SELECT DISTINCT dense_rank() OVER down AS point, score AS threshold,
               count(*) FILTER (failed) OVER down AS tp, count(*) FILTER (NOT failed) OVER down AS fp
        FROM ranked WINDOW down AS (ORDER BY score DESC))
    SELECT points.*, tp / nullif(p, 0) AS recall, fp / nullif(n, 0) AS false_positive_rate,
           tp / (tp + fp) AS precision, roc_auc
    FROM points, totals"""

TIER_OUTCOMES = f"""
    SELECT place AS position, decision, n AS inspections, {ratio("n", "sum(n) OVER ()")} AS tier_share,
           {ratio("n - failures", "n")} AS actual_pass_share, {ratio("failures", "n")} AS actual_fail_share,
           {ratio("failures", "sum(failures) OVER ()")} AS share_of_failures
    FROM (SELECT place, decision, count(failed) AS n, count(*) FILTER (failed) AS failures
          FROM (VALUES (1, 'pass'), (2, 'conditional_pass'), (3, 'confident_fail')) AS tiers(place, decision)
          LEFT JOIN {_LABELLED_SCORES} USING (decision) GROUP BY ALL)"""

MEANS_PER_OUTCOME = f"""
    SELECT if((p_boosted >= 0.5) = failed, 'T', 'F') || if(p_boosted >= 0.5, 'P', 'N') AS outcome,
           count(*) AS inspections, {rounded_ratio_sql("sum(num_violations)", "count(num_violations)", 2)} AS mean_violations,
           {rounded_ratio_sql("sum(gap_1)", "count(*)", 2)} AS mean_days_since_lag1,
           {rounded_ratio_sql("sum(gap_2)", "count(*)", 2)} AS mean_days_since_lag2
    FROM (SELECT *, inspection_date - lag(inspection_date) OVER visits AS gap_1,
                 inspection_date - lag(inspection_date, 2) OVER visits AS gap_2 {_DATED_SCORES} {PLACE_WINDOWS})
    WHERE gap_2 IS NOT NULL AND failed IS NOT NULL AND {_are_valid_probabilities("p_boosted")} GROUP BY outcome"""

SCORE_HISTOGRAM = f"""
    WITH scores AS (SELECT score FROM {_score_three_model_ensemble()}),
    span AS (
        SELECT if(min(score) = max(score), 0.5, 0) AS pad, min(score) - pad AS low, max(score) + pad AS high
        FROM scores HAVING count(*) > 0),
    bins AS (
        SELECT i::INT AS bin, low + (i - 1) * (high - low) / 30 AS lower_edge, low + i * (high - low) / 30 AS upper_edge
        FROM span, range(1, 31) AS numbers(i))
    SELECT bins.*, count(score) AS inspections
    FROM bins LEFT JOIN scores ON score >= lower_edge - 1e-12 AND (score < upper_edge - 1e-12 OR bin = 30)
    GROUP BY ALL"""

RISK_GROUP_METRICS = f"""
    WITH history AS (
        SELECT p_logistic, p_forest, p_boosted, count(*) OVER earlier::DOUBLE AS total_prior_inspections,
               sum(coalesce(num_violations, 0)) OVER earlier::DOUBLE AS prior_total_violations,
               count(*) FILTER (failed) OVER earlier::DOUBLE AS prior_failures,
               avg(coalesce(num_violations, 0)) OVER earlier AS avg_prior_violations_per_inspection,
               avg(coalesce(failed, false)::INT) OVER earlier AS fail_rate
        {_DATED_SCORES} {PLACE_WINDOWS}),
    grouped AS (
        SELECT * EXCLUDE (p_logistic, p_forest, p_boosted, score), if(score > 0.75, 'high', 'low') AS risk_group
        FROM {_score_three_model_ensemble("history")} WHERE total_prior_inspections > 0 AND (score > 0.75 OR score < 0.4))
    SELECT risk_group, feature, count(*) AS inspections, avg(value) AS mean, min(value) AS minimum,
           quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
           max(value) AS maximum
    FROM grouped UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (risk_group)))) GROUP BY ALL"""
