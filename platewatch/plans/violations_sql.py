"""DuckDB reference SQL for the violation queries."""

from platewatch.plans.shared_sql import (
    CURRENT_INSPECTIONS,
    NON_NULL_CODES,
    rounded_ratio_sql,
    try_parse_json_sql,
)

_MENTIONS = f"(SELECT *, unnest({NON_NULL_CODES}) AS code FROM stored_inspections)"
_MENTIONS_WITH_SELECTION = (
    f"(SELECT *, unnest([code::VARCHAR, 'all']) AS selection FROM {_MENTIONS})"
)
_SITE_KEY = "dba_name, address, latitude, longitude"
_CODE_LOOKUP_JOIN = "LEFT JOIN violation_code_sheet USING (code)"
_LABEL = "code || ' - ' || description"
_LABEL_OR_UNKNOWN = "code || ' - ' || coalesce(description, 'Unknown')"
_FACILITY_COUNTS = "(SELECT zip, count(DISTINCT dba_name) AS names FROM stored_inspections GROUP BY zip)"


def _counts(group_columns: str, source: str = _MENTIONS) -> str:
    return f"(SELECT {group_columns}, count(*) AS violation_count FROM {source} GROUP BY ALL)"


_RANKED_CODES = f"""(
    SELECT row_number() OVER (ORDER BY violation_count DESC, code)::INT AS rank, * FROM {_counts("code")})"""

TOP_VIOLATIONS = f"""
    SELECT rank, code, description, violation_count, {_LABEL} AS code_description
    FROM {_RANKED_CODES} {_CODE_LOOKUP_JOIN} WHERE rank <= 20"""

MENTIONS_PER_CODE = f"SELECT *, {_LABEL_OR_UNKNOWN} AS code_description FROM {_counts('code')} {_CODE_LOOKUP_JOIN}"

MENTIONS_PER_CATEGORY = f"""
    SELECT *, {_LABEL} AS code_description FROM {_counts("code, facility_category")} {_CODE_LOOKUP_JOIN}"""

CATEGORY_TOTALS = (
    f"SELECT * FROM {_counts('selection, facility_category', _MENTIONS_WITH_SELECTION)}"
)

TOP_CATEGORIES = f"""
    SELECT *, sum(violation_count) OVER (PARTITION BY selection)::BIGINT AS total_count FROM ({CATEGORY_TOTALS})
    QUALIFY row_number() OVER (PARTITION BY selection ORDER BY violation_count DESC, facility_category) = 1"""

MENTIONS_PER_ZIP = f"SELECT * FROM {_counts('zip, code')}"

MENTIONS_PER_BUSINESS = (
    f"SELECT * FROM {_counts('dba_name, zip, facility_category, code')}"
)

MENTIONS_PER_SITE = f"""
    SELECT {_SITE_KEY}, code, description, {_LABEL_OR_UNKNOWN} AS code_description, violation_count
    FROM {_counts(f"{_SITE_KEY}, code")} {_CODE_LOOKUP_JOIN}"""

TOP_SITES = f"""
    SELECT selection, row_number() OVER (PARTITION BY selection ORDER BY violation_count DESC, {_SITE_KEY})::INT AS rank,
           {_SITE_KEY}, violation_count
    FROM {_counts(f"selection, {_SITE_KEY}", _MENTIONS_WITH_SELECTION)} QUALIFY rank <= 40"""

MONTHLY_MENTIONS = f"""
    SELECT date_trunc('month', inspection_date)::DATE AS month, selection,
           CASE WHEN selection = 'all' THEN 'All violations' ELSE {_LABEL_OR_UNKNOWN} END AS code_description,
           count(*) AS violation_count
    FROM {_MENTIONS_WITH_SELECTION} {_CODE_LOOKUP_JOIN} WHERE inspection_date IS NOT NULL GROUP BY ALL"""

FAILURE_STATS = f"""
    SELECT *, {rounded_ratio_sql("high_risk_count", "code_count", 3)} AS pct_high_risk,
           {rounded_ratio_sql("fail_count", "code_count", 3)} AS pct_fail, code_count >= 100 AND pct_fail >= 0.7 AS is_critical
    FROM (SELECT code, count(*) AS code_count, count(*) FILTER (contains(lower(risk), 'high')) AS high_risk_count,
                 count(*) FILTER (lower(results) = 'fail') AS fail_count
          FROM {_MENTIONS} GROUP BY code)"""

HANDWASHING_PER_RESULT = """
    SELECT *, row_number() OVER (ORDER BY handwashing_count DESC, results)::INT AS rank
    FROM (SELECT results, count(*) AS inspections,
                 count(*) FILTER (list_has_any(violation_codes, [5, 9, 10, 33, 34, 36, 61])) AS handwashing_count
          FROM stored_inspections GROUP BY results)"""

CODE_PAIRS = f"""
    WITH cited AS (SELECT DISTINCT inspection_id, code FROM {_MENTIONS})
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS co_occurrence_count
    FROM cited AS a JOIN cited AS b ON a.inspection_id = b.inspection_id AND a.code < b.code GROUP BY ALL"""

TOP_CODE_PAIRS = f"""
    WITH leaders AS (SELECT code, description, {_LABEL} AS label FROM {_RANKED_CODES} {_CODE_LOOKUP_JOIN} WHERE rank <= 10)
    SELECT pairs.*, a.description AS description_a, b.description AS description_b,
           a.label AS code_a_label, b.label AS code_b_label
    FROM ({CODE_PAIRS}) AS pairs JOIN leaders AS a ON code_a = a.code JOIN leaders AS b ON code_b = b.code"""

HEATMAP_CELLS = f"""
    WITH top_pairs AS ({TOP_CODE_PAIRS}),
    axis AS (
        SELECT *, row_number() OVER (ORDER BY label NULLS LAST, code)::INT AS place
        FROM (SELECT code_a AS code, code_a_label AS label FROM top_pairs
              UNION SELECT code_b, code_b_label FROM top_pairs))
    SELECT r.code AS row_code, c.code AS column_code, r.label AS row_label, c.label AS column_label,
           r.place AS row_position, c.place AS column_position, coalesce(co_occurrence_count, 0) AS co_occurrence_count
    FROM axis AS r JOIN axis AS c ON true
    LEFT JOIN top_pairs ON code_a = least(r.code, c.code) AND code_b = greatest(r.code, c.code)"""

ZIP_DENSITY = f"""
    WITH counts AS {_counts("selection, zip", _MENTIONS_WITH_SELECTION)},
    drawn AS (
        SELECT DISTINCT item ->> '$' AS zip
        FROM (SELECT unnest(json_extract({try_parse_json_sql("content", "OBJECT")}, '$.features[*].properties.zip')) AS item
              FROM bucket_files WHERE folder = 'maps')
        WHERE json_type(item) = 'VARCHAR'),
    cells AS (
        FROM (SELECT selection FROM counts UNION SELECT 'all'), (SELECT zip FROM stored_inspections UNION FROM drawn))
    SELECT selection, zip, zip IN (FROM drawn) AS on_map, coalesce(violation_count, 0) AS total_violations,
           CASE WHEN violation_count > 0 THEN names ELSE 0 END AS num_facilities,
           coalesce({rounded_ratio_sql("violation_count", "names", 2)}, 0) AS violations_per_facility
    FROM cells LEFT JOIN counts USING (selection, zip) LEFT JOIN {_FACILITY_COUNTS} USING (zip)"""

TOP_ZIPS = f"""
    SELECT selection, row_number() OVER (PARTITION BY selection ORDER BY violation_count DESC, zip)::INT AS rank, zip,
           violation_count AS total_violations, names AS num_facilities,
           {rounded_ratio_sql("violation_count", "names", 2)} AS violations_per_facility
    FROM {_counts("selection, zip", _MENTIONS_WITH_SELECTION)} JOIN {_FACILITY_COUNTS} USING (zip) QUALIFY rank <= 5"""

FACILITIES_PER_ZIP = """
    SELECT CASE WHEN grouping(zip) = 1 THEN 'all' ELSE 'zip' END AS level, coalesce(zip, '') AS zip,
           count(*) AS row_count, count(DISTINCT dba_name) AS num_facilities
    FROM stored_inspections GROUP BY ROLLUP (stored_inspections.zip)"""

# No value falls between adjacent sorted totals, so using the lower one gives the same tiers as an interpolated quantile.
VIOLATION_TIERS = f"""
    WITH totals AS (
        SELECT dba_name, sum(len({NON_NULL_CODES}))::BIGINT AS total FROM {CURRENT_INSPECTIONS} GROUP BY dba_name),
    cuts AS (SELECT list(total ORDER BY total) AS ordered, count(*) AS n FROM totals)
    SELECT inspection_id, dba_name, total AS total_violation_count,
           CASE WHEN total <= ordered[(n - 1) // 3 + 1] THEN 'low'
                WHEN total <= ordered[2 * (n - 1) // 3 + 1] THEN 'medium' ELSE 'high' END AS tier
    FROM {CURRENT_INSPECTIONS} JOIN totals USING (dba_name), cuts"""

_VIEWS = {
    "violation_code_count": (MENTIONS_PER_CODE, "violation_count"),
    "violation_code_count_description": (MENTIONS_PER_CODE, "violation_count"),
    "violation_code_by_facility_category": (MENTIONS_PER_CATEGORY, "violation_count"),
    "violation_facility_labeled": (MENTIONS_PER_CATEGORY, "violation_count"),
    "violation_by_zip": (MENTIONS_PER_ZIP, "violation_count"),
    "violation_by_facility": (MENTIONS_PER_BUSINESS, "violation_count"),
    "violation_by_facility_map": (MENTIONS_PER_SITE, "violation_count"),
    "violation_correlation_view": (CODE_PAIRS, "co_occurrence_count"),
    "violation_cooccurrence_labeled_top10": (TOP_CODE_PAIRS, "co_occurrence_count"),
}

VIEW_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{view_name}' AS view_name, count(*) AS row_count, coalesce(sum({count_column}), 0)::BIGINT AS total,
               coalesce(max({count_column}), 0) AS largest FROM ({view_sql})"""
    for view_name, (view_sql, count_column) in _VIEWS.items()
)

FILTERED_INSPECTIONS = """
    SELECT inspection_id, dba_name, address, zip, inspection_date, results,
           len([1 FOR code IN violation_codes IF code = 38])::INT AS mentions
    FROM stored_inspections
    WHERE year(inspection_date) = 2024 AND facility_category = 'restaurant' AND list_contains(violation_codes, 38)"""
