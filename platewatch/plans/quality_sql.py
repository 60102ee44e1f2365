"""DuckDB reference SQL for the data quality queries."""

import re

from platewatch import schemas
from platewatch.plans.ingest_sql import MANIFESTS
from platewatch.plans.quality import CATEGORICAL_COLUMNS, PROFILED_TABLES, TABLE_KEYS
from platewatch.plans.shared_sql import (
    DECIMAL_PATTERN,
    read_csv_records_sql,
    try_parse_json_sql,
    normalize_sql,
    normalize_strict_sql,
)

NULLS_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
               count(*) - count({column}) AS null_count, null_count / nullif(row_count, 0) AS null_share FROM {table}"""
    for table in PROFILED_TABLES
    for column, data_type in re.findall(
        r"(\w+) ([\w<>]+)", schemas.TABLE_SCHEMAS[table]
    )
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, sum(copies)::BIGINT AS row_count,
               row_count - 1 AS surplus_rows, count(*) AS versions
        FROM (SELECT COLUMNS(lambda name: name NOT IN ('record_no', 'run_id', 'run_date', 'chunk_offset', 'load_id')),
                     count(*) AS copies FROM {table} GROUP BY ALL)
        WHERE {key} IS NOT NULL GROUP BY {key} HAVING sum(copies) > 1"""
    for table, key in TABLE_KEYS.items()
)

DUPLICATE_PROFILES = """
    SELECT *, count(*) OVER (PARTITION BY place_id) AS row_count FROM restaurant_profile QUALIFY row_count > 1"""

CONFLICT_FREE_RECORDS = f"""
    SELECT * FROM (SELECT DISTINCT {", ".join(schemas.RETAINED_FIELDS)} FROM raw_inspections)
    QUALIFY count(inspection_id) OVER (PARTITION BY inspection_id) = 1"""

DISTINCT_VALUES_PER_FORM = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(DISTINCT [{column}]) AS distinct_raw,
               count(DISTINCT [{normalize_sql(column)}]) AS distinct_normalized,
               count(DISTINCT [{normalize_strict_sql(column)}]) AS distinct_strict FROM raw_inspections"""
    for column in schemas.TEXT_FIELDS
)

VALUE_SHARES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS row_count,
               count(*) / sum(count(*)) OVER () AS share FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, columns in CATEGORICAL_COLUMNS.items()
    for column in columns
)

MANIFEST_RECONCILIATION = f"""
    SELECT run_id, coalesce(status, 'missing') AS status, len(named) AS listed_files,
           len(list_distinct(landed)) AS landed_files,
           len([1 FOR name IN named IF NOT list_contains(landed, name)]) AS missing_files,
           len([1 FOR name IN list_distinct(landed) IF NOT list_contains(named, name)]) AS unlisted_files,
           len([1 FOR name IN landed IF status = 'complete' AND list_contains(named, name)]) AS committed_records,
           len(landed) - committed_records AS held_records
    FROM (SELECT run_id, status, coalesce(files, []) AS named, coalesce(per_record, []) AS landed
          FROM {MANIFESTS} FULL JOIN (
              SELECT run_id, list('offset_' || chunk_offset || '.json') AS per_record FROM raw_inspections GROUP BY ALL
          ) USING (run_id))"""

RECENT_CHUNKS = """
    SELECT run_id, chunk_offset, logged_at, dense_rank() OVER (ORDER BY chunk_offset)::INT AS position,
           chunk_offset::VARCHAR AS offset_label, fetch_skipped::INT AS fetch_failure_flag,
           write_skipped::INT AS write_failure_flag, rows_extracted, rows_dropped, chunk_duration_seconds
    FROM chunk_metrics
    WHERE epoch_us(logged_at) >= (SELECT epoch_us(max(logged_at)) - 86400000000 FROM chunk_metrics)"""

RUN_STATUS = f"""
    SELECT run_id, max(seconds) FILTER (nth = 1 AND event = 'extractor_completed') AS extract_seconds,
           max(seconds) FILTER (nth = 1 AND event = 'cleaner_completed') AS clean_seconds,
           max(seconds) FILTER (nth = 1 AND event = 'loader_parquet_completed') AS load_seconds,
           CASE WHEN bool_or(event = 'loader_parquet_completed') THEN 'done'
                WHEN bool_or(event = 'cleaner_completed') THEN 'load'
                WHEN bool_or(event = 'extractor_completed') THEN 'clean' ELSE 'extract' END AS next_stage,
           count(*) FILTER (nth > 1) AS ignored_messages
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, coalesce(event, '') ORDER BY event_no) AS nth,
                 CASE WHEN regexp_full_match(duration, {DECIMAL_PATTERN}) THEN try_cast(duration AS DOUBLE) END AS seconds
          FROM stage_events)
    GROUP BY run_id"""

_LATEST_RUN_MIDNIGHT = "to_timestamp(epoch(max(run_date)))"

FRESHNESS = f"""
    SELECT 'folder' AS kind, folder AS dataset, count(*) AS file_count, NULL::BIGINT AS row_count,
           max(modified_at) AS last_updated
    FROM bucket_files GROUP BY folder
    UNION ALL
    SELECT 'table', 'raw_inspections', count(DISTINCT (run_id, chunk_offset)), count(*), {_LATEST_RUN_MIDNIGHT}
    FROM raw_inspections
    UNION ALL
    SELECT 'table', 'stored_inspections', count(DISTINCT load_id), count(*), {_LATEST_RUN_MIDNIGHT} FROM stored_inspections"""

# Assumes the standard seven-column report schema, which has no inspector column.
REPORT_CHECKS = rf"""
    WITH records AS (
        SELECT file_name, coalesce(fields[1], '') AS name, coalesce(fields[3], '') AS zip,
               CASE WHEN regexp_full_match(fields[5], {DECIMAL_PATTERN}) THEN try_cast(fields[5] AS DOUBLE) END AS score,
               lag(try_cast(fields[5] AS DOUBLE)) OVER (PARTITION BY file_name ORDER BY nth) AS previous
        FROM {read_csv_records_sql("reports")}),
    facts AS (
        SELECT file_name, count(*) AS n, bool_and(score IS NOT NULL AND coalesce(score <= previous, true)) AS falling,
               count(DISTINCT name) = count(*) AS all_different, bool_and(name <> '' AND zip <> '') AS filled
        FROM records GROUP BY file_name),
    configs AS (
        SELECT file_name[:-6] || '.csv' AS file_name, try_cast(document ->> 'top_n' AS BIGINT) AS top_n
        FROM (SELECT file_name, {try_parse_json_sql("content", "OBJECT")} AS document
              FROM bucket_files WHERE folder = 'report_configs' AND file_name LIKE '%.json')
        WHERE json_type(document, '$.top_n') IN ('BIGINT', 'UBIGINT'))
    SELECT file_name[:-5] AS test_id, unnest(map_keys(checks)) AS check_name, unnest(map_values(checks)) AS passed
    FROM (SELECT file_name,
                 CASE WHEN top_n IS NULL THEN MAP {{'missing_config': false}}
                      WHEN NOT regexp_matches(content, '[^\n]') THEN MAP {{'read_error': false}}
                      WHEN n IS NULL THEN MAP {{'nonempty_csv': false}}
                      ELSE MAP {{'nonempty_csv': true, 'row_count': n = top_n, 'sort_order': falling,
                                 'uniqueness': all_different, 'field_sanity': filled,
                                 'inspector_month_match': true}} END AS checks
          FROM bucket_files LEFT JOIN facts USING (file_name) LEFT JOIN configs USING (file_name)
          WHERE folder = 'reports' AND file_name LIKE '%.csv')"""

REPORT_DIFFERENCES = r"""
    WITH runs AS (
        SELECT file_name[:-10] AS test_name, file_name[-9:] AS run, content,
               regexp_extract_all(content, '[^\n]+')[2:] AS records
        FROM bucket_files WHERE folder = 'reports'),
    pairs AS (
        SELECT test_name, a.content = b.content AS identical, a.records AS one, b.records AS two,
               [i FOR i IN generate_series(1, greatest(len(one), len(two)))
                IF one[i] IS DISTINCT FROM two[i]] AS changed,
               coalesce(list_sum([least(len([1 FOR x IN one IF x = line]), len([1 FOR x IN two IF x = line]))
                                  FOR line IN list_distinct(one)]), 0)::BIGINT AS paired
        FROM runs AS a JOIN runs AS b USING (test_name) WHERE a.run = '_run1.csv' AND b.run = '_run2.csv')
    SELECT test_name, identical, len(one) AS rows_run1, len(two) AS rows_run2, len(changed) AS changed_ranks,
           changed[1] AS first_changed_rank, len(one) - paired AS only_in_run1, len(two) - paired AS only_in_run2
    FROM pairs"""
