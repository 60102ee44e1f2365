"""DuckDB SQL equivalents of the enrichment queries."""

from platewatch import rules
from platewatch.plans.shared_sql import (
    CURRENT_EVENTS,
    CURRENT_INSPECTIONS,
    CURRENT_PROFILES,
    NON_NULL_CODES,
    read_csv_records_sql,
    rounded_ratio_sql,
    try_parse_json_sql,
    latest_per_key_sql,
    trim_sql,
)
from platewatch.plans.violations_sql import FAILURE_STATS

VENUE_FLAGS = ", ".join(
    f"coalesce(list_contains(types, '{venue}'), false)::INT AS is_{venue}"
    for venue in rules.VENUE_TYPES
)

_BUSINESS_KEY = "dba_name, address, zip, state"
_PLACE_SAMPLING_HASH = "md5('42:' || place_id)"

MASTER_LIST = f"""
    SELECT *, row_number() OVER (ORDER BY {_BUSINESS_KEY}) AS position, (position - 1) // 1000 AS batch_number,
           dba_name || ' ' || zip AS search_text
    FROM (SELECT DISTINCT {_BUSINESS_KEY} FROM stored_inspections WHERE lower(facility_type) = 'restaurant')"""

BUSINESS_SAMPLE = f"""
    SELECT row_number() OVER (ORDER BY md5('42:' || concat_ws('|', {_BUSINESS_KEY})), {_BUSINESS_KEY})::INT AS rank, *
    FROM (SELECT DISTINCT {_BUSINESS_KEY} FROM stored_inspections) QUALIFY rank <= 500"""

_PARSED_RESPONSES = f"(SELECT *, {try_parse_json_sql('response', 'OBJECT')} AS answer FROM lookup_responses)"

PLACE_MATCHES = f"""
    SELECT request_no, dba_name, zip, place ->> 'place_id' AS place_id, place ->> 'name' AS matched_name,
           place ->> 'formatted_address' AS address, (place ->> 'rating')::DOUBLE AS rating,
           (place ->> 'price_level')::INT AS price_level,
           (place ->> 'user_ratings_total')::BIGINT AS user_ratings_total,
           place ->> 'business_status' AS business_status, (place -> 'types')::VARCHAR[] AS types
    FROM (SELECT *, CASE WHEN (answer ->> 'status') = 'OK' THEN answer -> '$.results[0]' END AS place
          FROM {_PARSED_RESPONSES} WHERE service = 'places' AND http_status IS DISTINCT FROM 429 AND answer IS NOT NULL)
    WHERE place IS NULL OR list_contains(types, 'restaurant')"""

REVIEW_MATCHES = f"""
    SELECT request_no, dba_name, zip, business ->> 'id' AS business_id, business ->> 'name' AS matched_name,
           (business ->> 'rating')::DOUBLE AS rating, business ->> 'price' AS price,
           (business ->> 'review_count')::BIGINT AS review_count,
           [title FOR title IN json_extract_string(business, '$.categories[*].title') IF title IS NOT NULL]
               AS categories
    FROM (SELECT *, answer -> '$.businesses[0]' AS business
          FROM {_PARSED_RESPONSES} WHERE service = 'reviews' AND http_status = 200)
    WHERE business IS NOT NULL"""

TOP_REVIEW_CATEGORIES = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank, category, count(*) AS match_count,
           count(*) OVER () AS distinct_categories
    FROM (SELECT unnest(categories) AS category FROM ({REVIEW_MATCHES})) GROUP BY category QUALIFY rank <= 20"""

_QUOTED_ITEM_PATTERN = """(?:''[^'']*''|"[^"]*")"""

CHECKPOINT_RECORDS = rf"""
    SELECT file_name, nth::INT AS record_no, f[1] AS dba_name, f[2] AS zip, f[3] AS matched_name,
           try_cast(f[4] AS DOUBLE) AS rating, try_cast(f[5] AS INT) AS price_level,
           try_cast(f[6] AS BIGINT) AS user_ratings_total, f[7] AS business_status, f[8] AS place_id, f[9] AS address,
           CASE WHEN regexp_full_match(f[10], '\s*\[\s*{_QUOTED_ITEM_PATTERN}(\s*,\s*{_QUOTED_ITEM_PATTERN})*\s*\]\s*')
                THEN [item[2:-2] FOR item IN regexp_extract_all(f[10], '{_QUOTED_ITEM_PATTERN}')] ELSE [] END AS types
    FROM (SELECT *, [nullif(field, '') FOR field IN fields] AS f FROM {read_csv_records_sql("checkpoints")})"""

NEW_EVENTS = f"""
    SELECT inspection_id, NULL::VARCHAR AS place_id, inspection_date, inspection_type, results AS result,
           {NON_NULL_CODES} AS violation_codes, len({NON_NULL_CODES}) AS num_violations,
           coalesce(list_has_any({NON_NULL_CODES}, (SELECT list(code) FROM ({FAILURE_STATS}) WHERE is_critical)), false)
               AS has_critical_violation,
           risk
    FROM {CURRENT_INSPECTIONS} ANTI JOIN inspection_events USING (inspection_id)"""

NEW_PROFILES = rf"""
    SELECT place_id, dba_name, matched_name, CASE WHEN len(pieces) >= 3 THEN {trim_sql("pieces[1]")} END AS address,
           coalesce([word FOR word IN regexp_extract_all(array_to_string(pieces[2:], ','), '[\pL\pM\p{{Nd}}_]+')
                     IF len(pieces) >= 3 AND regexp_full_match(word, '[0-9]{{5}}')][1], zip) AS zip,
           rating, price_level, user_ratings_total, business_status, types,
           CASE WHEN list_has_any(types, ['bar', 'liquor_store', 'night_club']) THEN 'bar/alcohol'
                WHEN list_has_any(types, ['meal_delivery', 'meal_takeaway']) THEN 'takeout'
                WHEN list_contains(types, 'bakery') THEN 'bakery' WHEN list_contains(types, 'cafe') THEN 'cafe'
                ELSE 'full_service' END AS category,
           CASE WHEN price_level IS NULL THEN 'unknown' WHEN price_level <= 1 THEN 'low'
                WHEN price_level = 2 THEN 'medium' ELSE 'high' END AS price_category,
           CASE WHEN user_ratings_total IS NULL THEN 'unknown' WHEN user_ratings_total <= 50 THEN 'low_popularity'
                WHEN user_ratings_total <= 200 THEN 'medium_popularity' ELSE 'high_popularity' END
               AS popularity_category
    FROM (SELECT *, string_split(address, ',') AS pieces FROM ({PLACE_MATCHES}) WHERE place_id IS NOT NULL
          QUALIFY request_no = min(request_no) OVER (PARTITION BY place_id))
    ANTI JOIN restaurant_profile USING (place_id)"""


def _backfill_place_ids(events: str, profiles: str) -> str:
    return f"""(
        SELECT e.* REPLACE (coalesce(e.place_id, found) AS place_id),
               e.place_id IS NULL AND found IS NOT NULL AS backfilled
        FROM {events} AS e LEFT JOIN (
            SELECT inspection_id, min(place_id) AS found FROM stored_inspections AS s JOIN {profiles} AS p
            ON lower(s.dba_name) = lower(p.dba_name) AND lower(s.address) = lower(p.address) AND s.zip = p.zip
            GROUP BY inspection_id) USING (inspection_id))"""


def _repair_profile_types(profiles: str) -> str:
    return f"""(
        SELECT p.* REPLACE (coalesce(fix.types, p.types) AS types), fix.types IS NOT NULL AS repaired
        FROM {profiles} AS p LEFT JOIN (
            FROM ({CHECKPOINT_RECORDS})
            QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY file_name, record_no) = 1
        ) AS fix USING (place_id))"""


def _build_training_sql(events: str, profiles: str) -> str:
    return f"""
        SELECT inspection_id, place_id, inspection_date, inspection_type, result, violation_codes, num_violations,
               has_critical_violation, risk, p.* EXCLUDE (place_id)
        FROM {latest_per_key_sql(events, "inspection_id")} LEFT JOIN (
            SELECT place_id, dba_name, rating, price_level, user_ratings_total, business_status, zip, {VENUE_FLAGS}
            FROM {latest_per_key_sql(profiles, "place_id")}) AS p USING (place_id)
        WHERE place_id IS NOT NULL"""


def _append_load(table: str, new_rows_sql: str) -> str:
    next_load_id_sql = f"(SELECT coalesce(max(load_id), 0) + 1 FROM {table})"
    return f"(FROM {table} UNION ALL BY NAME SELECT *, {next_load_id_sql} AS load_id FROM ({new_rows_sql}))"


BACKFILLED_EVENTS = f"""
    SELECT inspection_id, load_id, place_id, backfilled FROM {_backfill_place_ids("inspection_events", "restaurant_profile")}"""

REPAIRED_TYPES = f"SELECT place_id, load_id, types, repaired FROM {_repair_profile_types('restaurant_profile')}"

PROFILE_FLAGS = f"SELECT place_id, {VENUE_FLAGS} FROM {CURRENT_PROFILES}"

TRAINING_DATA = _build_training_sql("inspection_events", "restaurant_profile")

REFRESHED_TRAINING_DATA = f"""
    WITH all_events AS {_append_load("inspection_events", NEW_EVENTS)},
    all_profiles AS {_append_load("restaurant_profile", NEW_PROFILES)}
    {_build_training_sql(_backfill_place_ids("all_events", "all_profiles"), _repair_profile_types("all_profiles"))}"""

EVENT_COVERAGE = f"""
    SELECT count(*) AS total_inspections, count(place_id) AS inspections_with_place_id,
           count(*) FILTER (place_id IS NULL) AS inspections_missing_place_id,
           count(*) FILTER (has_critical_violation) AS inspections_with_critical_violation,
           {rounded_ratio_sql("count(place_id)", "count(*)", 3)} AS pct_with_place_id
    FROM inspection_events"""

PROFILE_PER_NAME = f"""
    SELECT dba_name, place_id, matched_name, address, zip, count(*) OVER (PARTITION BY dba_name) AS places
    FROM {CURRENT_PROFILES} WHERE dba_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dba_name ORDER BY {_PLACE_SAMPLING_HASH}) = 1"""

PLACE_COHORT = f"""
    SELECT place_id, dba_name, address, zip, inspection_id, inspection_date, result, num_violations
    FROM (FROM {CURRENT_PROFILES} WHERE business_status = 'OPERATIONAL' ORDER BY {_PLACE_SAMPLING_HASH} LIMIT 30)
    LEFT JOIN {CURRENT_EVENTS} USING (place_id)"""
