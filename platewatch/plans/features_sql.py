"""DuckDB SQL equivalents of the feature queries."""

from platewatch.functions.categories import VENUE_FLAGS as FLAG_NAMES
from platewatch.operators.business_history import COUNTED_VALUES, TEXT_VALUES
from platewatch.operators.place_history import HISTORY_FEATURES, RISK_FEATURES
from platewatch.plans.enrichment_sql import TRAINING_DATA, VENUE_FLAGS
from platewatch.plans.shared_sql import (
    CURRENT_EVENTS,
    CURRENT_INSPECTIONS,
    CURRENT_PROFILES,
    NON_NULL_CODES,
    WHITESPACE_CHARS,
    stratified_split_sql,
)

PLACE_WINDOWS = """
    WINDOW visits AS (PARTITION BY place_id ORDER BY inspection_date, inspection_id),
           earlier AS (visits ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

_FAIL_LABEL = "coalesce(result = 'fail', false)::INT"
_ZIP_NUMBER = (
    "CASE WHEN regexp_full_match(zip, '[0-9]+') THEN try_cast(zip AS DOUBLE) END"
)

_HISTORY = f"""(
    SELECT inspection_id, place_id, inspection_date, fail, row_number() OVER visits AS inspection_number,
           count(*) OVER earlier AS total_prior_inspections,
           sum(critical) OVER earlier::BIGINT AS prior_critical_violations,
           sum(violations) OVER earlier::BIGINT AS prior_total_violations,
           sum(fail) OVER earlier::BIGINT AS prior_failures,
           avg(violations) OVER earlier AS avg_prior_violations_per_inspection, avg(fail) OVER earlier AS fail_rate,
           lead(fail) OVER visits AS future_fail, lead(critical) OVER visits AS future_has_critical_violation,
           inspection_date - lag(inspection_date) OVER visits AS gap
    FROM (SELECT *, {_FAIL_LABEL} AS fail, coalesce(has_critical_violation, false)::INT AS critical,
                 coalesce(num_violations, 0) AS violations
          FROM {CURRENT_EVENTS} WHERE place_id IS NOT NULL AND inspection_date IS NOT NULL)
    {PLACE_WINDOWS})"""

PLACE_HISTORY = f"""
    SELECT * EXCLUDE (future_fail, future_has_critical_violation, gap) FROM {_HISTORY} WHERE inspection_number > 1"""

INSPECTION_GAPS = f"""
    SELECT inspection_id, place_id, coalesce(gap, median(gap) OVER ())::DOUBLE AS days_since_last,
           gap IS NULL AS imputed
    FROM {_HISTORY}"""

RISK_TRAINING_SET = f"""
    SELECT inspection_id, place_id, {", ".join(HISTORY_FEATURES)}, {VENUE_FLAGS}, coalesce({_ZIP_NUMBER}, 0) AS zip,
           future_fail, future_has_critical_violation
    FROM {_HISTORY} LEFT JOIN {CURRENT_PROFILES} USING (place_id)
    WHERE inspection_number > 1 AND future_fail IS NOT NULL"""

FEATURE_CORRELATIONS = f"WITH examples AS MATERIALIZED ({RISK_TRAINING_SET}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, nullif(corr({name}, future_fail), 'NaN') AS corr_future_fail,
               nullif(corr({name}, future_has_critical_violation), 'NaN') AS corr_future_critical FROM examples"""
    for name in RISK_FEATURES
)

_OVER_TRAIN_SPLIT = "FILTER (split = 'train') OVER ()"
_SCALED_FEATURES = ", ".join(
    f"({name} - avg({name}) {_OVER_TRAIN_SPLIT}) / coalesce(nullif(stddev_pop({name}) {_OVER_TRAIN_SPLIT}, 0), 1) AS {name}"
    for name in RISK_FEATURES
)

STANDARDIZED_FEATURES = f"""
    SELECT inspection_id, split, {_SCALED_FEATURES} FROM {stratified_split_sql(f"({RISK_TRAINING_SET})", "future_fail")}"""

_BUSINESS_INSPECTIONS = f"""
    FROM (SELECT *, {NON_NULL_CODES} AS codes, len(codes)::INT AS violation_count,
                 list_contains(codes, 7)::INT AS has_violation_7, list_contains(codes, 38)::INT AS has_violation_38,
                 list_has_any(codes, [1, 2])::INT AS has_supervision_violation
          FROM {CURRENT_INSPECTIONS} WHERE inspection_date IS NOT NULL)
    WINDOW visits AS (PARTITION BY dba_name ORDER BY inspection_date, inspection_id)"""


def _with_lags(columns: tuple[str, ...]) -> str:
    return ", ".join(
        [
            *columns,
            *(
                f"lag({col}, {n}) OVER visits AS {col}_lag{n}"
                for n in (1, 2)
                for col in columns
            ),
        ]
    )


LAG_FEATURES = f"""
    SELECT inspection_id, dba_name, {_with_lags(TEXT_VALUES)}, {_with_lags(COUNTED_VALUES)},
           (inspection_date - lag(inspection_date) OVER visits)::INT AS days_since_lag1,
           (inspection_date - lag(inspection_date, 2) OVER visits)::INT AS days_since_lag2,
           violation_count - violation_count_lag1 AS violation_count_diff, month(inspection_date)::INT AS month,
           ['winter', 'spring', 'summer', 'fall'][month(inspection_date) % 12 // 3 + 1] AS season,
           contains(lower(inspection_type), 'complaint')::INT AS is_complaint,
           regexp_matches(lower(inspection_type), 'reinspection|re inspection|re-inspection')::INT AS is_reinspection
    {_BUSINESS_INSPECTIONS} QUALIFY row_number() OVER visits > 2"""

_LABELS = f"""(
    SELECT inspection_id, dba_name, zip, lead(inspection_id) OVER visits AS next_inspection_id,
           list_contains(lead(codes) OVER visits, 38)::INT AS has_violation_38_next,
           list_has_any(lead(codes) OVER visits, [1, 2, 3, 4, 6, 7, 38])::INT AS has_common_violation_next,
           list_has_any(lead(codes) OVER visits,
                        [1, 2, 3, 4, 6, 7, 38, 47] || range(11, 15) || range(18, 29) || range(49, 53))::INT
               AS has_any_violation_next,
           list_has_any(lead(codes) OVER visits, range(1, 25))::INT AS has_critical_violation_next
    {_BUSINESS_INSPECTIONS})"""

NEXT_LABELS = f"SELECT * EXCLUDE (zip) FROM {_LABELS}"

ZIP_RATES = f"""
    SELECT inspection_id, zip, has_any_violation_next,
           count(has_any_violation_next) OVER (PARTITION BY zip) AS labelled_rows,
           avg(has_any_violation_next) OVER (PARTITION BY zip) AS zip_violation_rate
    FROM {_LABELS}"""

_LABELLED_EVENTS = (
    f"(SELECT inspection_id, {_FAIL_LABEL} AS fail FROM {CURRENT_EVENTS})"
)

WEIGHTED_SPLIT = f"""
    SELECT inspection_id, fail, split, CASE WHEN split = 'train' THEN n / (2 * alike) END AS balanced_weight,
           CASE WHEN split = 'train' THEN if(fail = 1, (n - alike) / alike, 1) END AS boost_weight
    FROM (SELECT *, count(*) OVER (PARTITION BY split) AS n, count(*) OVER (PARTITION BY split, fail) AS alike
          FROM {stratified_split_sql(_LABELLED_EVENTS, "fail")})"""

FOLDS = f"""
    SELECT *, ((row_number() OVER (PARTITION BY fail ORDER BY md5('42:' || inspection_id)) - 1) % 5)::INT AS fold
    FROM {_LABELLED_EVENTS}"""

FEATURE_MATRIX_CELLS = f"""
    WITH filled AS (
        SELECT * REPLACE (coalesce(rating, median(rating) OVER ()) AS rating,
                          coalesce(price_level, median(price_level) OVER ()) AS price_level,
                          coalesce(user_ratings_total, median(user_ratings_total) OVER ()) AS user_ratings_total,
                          {_ZIP_NUMBER} AS zip),
               inspection_type IN ('complaint', 'complaint re inspection', 'short form complaint')
                   AS is_complaint_based
        FROM (SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating, nullif(price_level, -1) AS price_level)
              FROM ({TRAINING_DATA}))),
    kept AS MATERIALIZED (SELECT *, {_FAIL_LABEL} AS fail FROM filled WHERE business_status = 'OPERATIONAL'),
    numbers AS (
        SELECT inspection_id, fail,
               COLUMNS(['rating', 'price_level', 'user_ratings_total', 'num_violations', 'has_critical_violation',
                        'zip', 'is_complaint_based', {", ".join(map(repr, FLAG_NAMES))}])::DOUBLE
        FROM kept),
    levels AS (
        FROM (SELECT inspection_id, fail, inspection_type, risk FROM kept)
             UNPIVOT (level FOR name IN (inspection_type, risk))
        QUALIFY level > min(level) OVER (PARTITION BY name)),
    cells AS (
        SELECT inspection_id, feature, value, fail
        FROM numbers UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (inspection_id, fail)))) WHERE value <> 0
        UNION ALL
        SELECT inspection_id, rtrim(regexp_replace(lower(name || '_' || level), '[()_{WHITESPACE_CHARS}-]+', '_', 'g'), '_'),
               1, fail
        FROM levels)
    SELECT * FROM cells WHERE feature IN (
        SELECT feature FROM cells GROUP BY feature
        HAVING min(value) < max(value) OR count(*) < (SELECT count(*) FROM kept))"""
