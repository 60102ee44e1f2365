"""DuckDB SQL reference implementations of the cleaning queries."""

from __future__ import annotations

from itertools import combinations

from platewatch import rules, schemas
from platewatch.functions.codes import FLAG_CODES
from platewatch.plans.shared_sql import (
    DECIMAL_PATTERN,
    WHITESPACE_CHARS,
    classify_by_keywords_sql,
    format_literals,
    normalize_sql,
    normalize_strict_sql,
    trim_sql,
)

_HAS_REQUIRED_FIELDS = " AND ".join(
    f"{name} IS NOT NULL" for name in schemas.RETAINED_FIELDS if name != "violations"
)
_HAS_VIOLATIONS_OR_PASSED = (
    "(violations IS NOT NULL OR results IN ('Pass', 'Pass w/ Conditions'))"
)
_IS_VALID_ID = "regexp_full_match(inspection_id, '[0-9]{7}')"
_IS_VALID_ZIP = f"length({trim_sql('zip')}) <= 5"
_HAS_VALID_COORDINATES = f"regexp_full_match(latitude, {DECIMAL_PATTERN}) AND regexp_full_match(longitude, {DECIMAL_PATTERN})"
_VALID_RISKS = "('risk 1 high', 'risk 2 medium', 'risk 3 low')"
_PARSED_DATE = "try_cast(regexp_extract(inspection_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS inspection_date"
_ROUNDED_COORDINATES = ", ".join(
    f"round(try_cast({name} AS DECIMAL(38, 25)), 5)::DOUBLE AS {name}"
    for name in ("latitude", "longitude")
)
_VIOLATION_FLAGS = ", ".join(
    f"list_has_any(violation_codes, [{format_literals(codes)}])::INT AS {name}"
    for name, codes in FLAG_CODES.items()
)
_HEADER_CODES = rf"""
    [regexp_extract(piece, '^[0-9]+')::BIGINT
     FOR piece IN [{trim_sql("part")} FOR part IN string_split(coalesce(violations, ''), '|')]
     IF regexp_matches(piece, '^[0-9]{{1,9}}(\.|$)')]"""


def _extract_standalone_numbers(text_expr: str) -> str:
    tokens = f"regexp_split_to_array({text_expr}, '[{WHITESPACE_CHARS}]')[:-2]"
    return f"[word::BIGINT FOR word IN {tokens} IF regexp_full_match(word, '[0-9]{{1,2}}')]"


def _classify_inspection_family(type_expr: str) -> str:
    return classify_by_keywords_sql(
        type_expr, rules.INSPECTION_FAMILY_KEYWORDS, f"replace({type_expr}, ' ', '_')"
    )


def _fuzzy_match_cities(relation: str) -> str:
    normalized_city = trim_sql(r"regexp_replace(lower(city), '[\n\t/-]', ' ', 'g')")
    return f"""(
        WITH RECURSIVE spellings AS (
            SELECT city AS raw_city, {normalized_city} AS name, count(*) AS records FROM {relation}
            WHERE city IS NOT NULL GROUP BY ALL),
        stretches AS (
            SELECT DISTINCT name, word, word AS a, name AS b, 0::BIGINT AS matched
            FROM spellings, unnest(['chicago', 'berwyn']) AS vocabulary(word)
            UNION ALL
            SELECT name, word,
                   unnest([left(a, instr(a, block) - 1), substr(a, instr(a, block) + length(block))]),
                   unnest([left(b, instr(b, block) - 1), substr(b, instr(b, block) + length(block))]),
                   unnest([length(block), 0])
            FROM (SELECT *, list_filter(
                      flatten([[substr(a, i, n) FOR i IN range(1, length(a) - n + 2)]
                               FOR n IN range(length(a), 0, -1)]),
                      lambda piece: contains(b, piece))[1] AS block FROM stretches)
            WHERE block IS NOT NULL),
        ratios AS (
            SELECT name, word, 2 * sum(matched) / (length(name) + length(word)) AS similarity
            FROM stretches GROUP BY name, word)
        SELECT raw_city, CASE WHEN max(similarity) >= 0.8 THEN arg_max(word, similarity) ELSE name END AS city,
               max(similarity) AS similarity, records
        FROM spellings JOIN ratios USING (name) GROUP BY raw_city, name, records)"""


def deduplicate_records_sql(relation: str, key: str = "inspection_id") -> str:
    """Build a subquery that selects the latest complete record for each key."""
    return f"""(
        SELECT * FROM {relation} WHERE {_HAS_REQUIRED_FIELDS} AND {_HAS_VIOLATIONS_OR_PASSED}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY inspection_date DESC, record_no DESC) = 1)"""


def clean_records_sql(relation: str, key: str = "inspection_id") -> str:
    """Build a subquery that deduplicates by key, validates and returns the cleaned columns, `record_no` and `run_date`."""
    return f"""(
        WITH valid AS (SELECT * FROM {deduplicate_records_sql(relation, key)} WHERE {_IS_VALID_ID} AND {_IS_VALID_ZIP} AND {_HAS_VALID_COORDINATES})
        SELECT * EXCLUDE (violation_codes),
               {classify_by_keywords_sql("facility_type", rules.FACILITY_KEYWORDS, "'unknown'")} AS facility_category,
               violation_codes, len(violation_codes) AS violation_count, {_VIOLATION_FLAGS}
        FROM (
            SELECT record_no, run_date, inspection_id, {normalize_sql("dba_name")} AS dba_name,
                   {normalize_sql("facility_type")} AS facility_type,
                   CASE WHEN trim({normalize_strict_sql("risk")}) IN {_VALID_RISKS} THEN split_part(trim({normalize_strict_sql("risk")}), ' ', 3)
                        ELSE {normalize_sql("risk")} END AS risk,
                   {normalize_sql("address")} AS address, cities.city, {normalize_sql("state")} AS state,
                   lpad({trim_sql("zip")}, 5, '0') AS zip, {_PARSED_DATE},
                   CASE WHEN trim({normalize_strict_sql("inspection_type")}) = 'license reinspection' THEN 'license'
                        ELSE {normalize_sql("inspection_type")} END AS inspection_type,
                   CASE WHEN trim({normalize_strict_sql("results")}) = 'pass w conditions' THEN 'pass_w_conditions'
                        ELSE {normalize_sql("results")} END AS results,
                   {normalize_sql("violations")} AS violations, {_ROUNDED_COORDINATES}, {_HEADER_CODES} AS violation_codes
            FROM valid JOIN {_fuzzy_match_cities("valid")} AS cities ON valid.city = raw_city))"""


CLEANED_INSPECTIONS = f"SELECT * EXCLUDE (record_no, run_date) FROM {clean_records_sql('raw_inspections')}"

_CITY_SUBSEQUENCES = sorted(
    {
        "%".join(letters)
        for size in range(1, 8)
        for letters in combinations("chicago", size)
    }
)

STRICTLY_CLEANED_INSPECTIONS = f"""
    WITH stripped AS (
        SELECT inspection_id, {", ".join(f"{normalize_strict_sql(name)} AS {name}" for name in schemas.TEXT_FIELDS)},
               regexp_replace(zip, '[^0-9]', '', 'g') AS digits, {_PARSED_DATE}, {_ROUNDED_COORDINATES}
        FROM {deduplicate_records_sql("raw_inspections")}
        WHERE {_IS_VALID_ID} AND {_HAS_VALID_COORDINATES}
          AND abs(try_cast(latitude AS DOUBLE)) <= 90 AND abs(try_cast(longitude AS DOUBLE)) <= 180)
    SELECT inspection_id, dba_name, facility_type,
           {classify_by_keywords_sql("facility_type", rules.STRICT_FACILITY_KEYWORDS, "'unknown'")} AS facility_category,
           CASE WHEN risk IN {_VALID_RISKS} THEN split_part(risk, ' ', 3) ELSE risk END AS risk, address,
           CASE WHEN city = 'chicagochicago' OR 7 * (7 + length(city)) <= 10 * list_max(
                    [length(letters) + 1 FOR letters IN [{format_literals(_CITY_SUBSEQUENCES)}]
                     IF city LIKE '%' || letters || '%'])
                THEN 'chicago' ELSE city END AS city,
           state, lpad(digits, 5, '0') AS zip, inspection_date, {_classify_inspection_family("trim(inspection_type)")} AS inspection_type,
           replace(trim(results), ' ', '_') AS results, violations, latitude, longitude,
           coalesce({_extract_standalone_numbers("violations")}, []) AS violation_codes
    FROM stripped WHERE length(digits) <= 5"""

LITERALLY_CLEANED_INSPECTIONS = f"""
    WITH plain AS (
        SELECT inspection_id, {normalize_sql("risk")} AS risk, {normalize_sql("inspection_type")} AS inspection_type,
               {normalize_sql("results")} AS results, {_extract_standalone_numbers(normalize_sql("violations"))} AS violation_codes,
               {_HEADER_CODES} AS header_codes
        FROM {deduplicate_records_sql("raw_inspections")} WHERE {_IS_VALID_ID} AND {_IS_VALID_ZIP} AND {_HAS_VALID_COORDINATES})
    SELECT inspection_id, CASE WHEN risk IN {_VALID_RISKS} THEN split_part(risk, ' ', 3) ELSE risk END AS risk,
           replace(inspection_type, 'license reinspection', 'license') AS inspection_type,
           replace(results, 'pass w conditions', 'pass_w_conditions') AS results,
           violation_codes, len(violation_codes) AS violation_count, header_codes,
           coalesce(violation_codes, []) <> header_codes AS codes_differ
    FROM plain"""

ROWS_PER_CLEANING_RULE = f"""
    WITH after_1 AS (
        SELECT {", ".join(schemas.RETAINED_FIELDS)}, max(record_no) AS record_no FROM raw_inspections GROUP BY ALL),
    after_2 AS (FROM after_1 WHERE {_HAS_REQUIRED_FIELDS}),
    after_3 AS (FROM after_2 WHERE {_HAS_VIOLATIONS_OR_PASSED}),
    after_4 AS {deduplicate_records_sql("after_3")},
    after_5 AS (FROM after_4 WHERE {_IS_VALID_ID}),
    after_6 AS (FROM after_5 WHERE {_IS_VALID_ZIP}),
    after_7 AS (FROM after_6 WHERE {_HAS_VALID_COORDINATES}),
    sizes AS (SELECT [(SELECT count(*) FROM raw_inspections),
                      {", ".join(f"(SELECT count(*) FROM after_{step})" for step in range(1, 8))}] AS n)
    SELECT step::INT AS step,
           ['identical', 'missing_field', 'missing_violations', 'repeated_id', 'bad_id', 'bad_zip',
            'bad_coordinates'][step] AS rule,
           n[step] AS rows_in, n[step] - n[step + 1] AS rows_dropped, n[step + 1] AS rows_out
    FROM sizes, range(1, 8) AS steps(step)"""

CITY_SPELLINGS = f"SELECT * FROM {_fuzzy_match_cities('raw_inspections')}"

FACILITY_CATEGORIES = f"""
    SELECT facility_type, {classify_by_keywords_sql("plain", rules.FACILITY_KEYWORDS, "'unknown'")} AS facility_category, records
    FROM (SELECT facility_type, {normalize_sql("facility_type")} AS plain, count(*) AS records
          FROM raw_inspections WHERE facility_type IS NOT NULL GROUP BY ALL)"""

INSPECTION_FAMILIES = f"""
    SELECT inspection_type, {_classify_inspection_family("bare")} AS family,
           plain IN ('complaint', 'complaint re inspection', 'short form complaint') AS is_complaint_based,
           contains(plain, 'complaint') AS is_complaint, regexp_matches(plain, 're ?inspection') AS is_reinspection,
           records
    FROM (SELECT inspection_type, trim({normalize_strict_sql("inspection_type")}) AS bare, {normalize_sql("inspection_type")} AS plain,
                 count(*) AS records
          FROM raw_inspections WHERE inspection_type IS NOT NULL GROUP BY ALL)"""

VIOLATION_FEATURES = f"""
    SELECT *, len(violation_codes) AS violation_count, {_VIOLATION_FLAGS}
    FROM (SELECT record_no, {_HEADER_CODES} AS violation_codes FROM raw_inspections)"""
