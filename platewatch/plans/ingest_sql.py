"""DuckDB SQL equivalents of the ingestion queries."""

from platewatch import schemas
from platewatch.plans.cleaning_sql import clean_records_sql
from platewatch.plans.shared_sql import WHITESPACE_CHARS, try_parse_json_sql

_PARSED_PAGES = f"""(
    SELECT * EXCLUDE (items),
           CASE WHEN len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0
                THEN items END AS records
    FROM (SELECT *, ({try_parse_json_sql("body", "ARRAY")})::JSON[] AS items FROM api_pages))"""

_PAGINATION = f"""(
    WITH RECURSIVE answers AS (
        SELECT * FROM {_PARSED_PAGES} WHERE http_status = 200 AND attempt BETWEEN 1 AND 5
        QUALIFY row_number() OVER (PARTITION BY run_id, page_offset ORDER BY attempt) = 1),
    reached AS (
        SELECT DISTINCT run_id, 0::BIGINT AS page_offset FROM api_pages
        UNION ALL
        SELECT run_id, page_offset + 1000 FROM reached JOIN answers USING (run_id, page_offset) WHERE len(records) > 0),
    tried AS (SELECT run_id, page_offset, count(*) AS tries FROM api_pages GROUP BY ALL)
    SELECT run_id, page_offset,
           CASE WHEN len(records) > 0 THEN 'landed' WHEN len(records) = 0 THEN 'end' ELSE 'failed' END AS outcome,
           coalesce(attempt, tries, 0)::INT AS attempts, coalesce(len(records), 0) AS rows_extracted,
           coalesce(bool_or(len(records) = 0) OVER (PARTITION BY run_id), false) AS upload_complete, run_date, records
    FROM reached LEFT JOIN answers USING (run_id, page_offset) LEFT JOIN tried USING (run_id, page_offset))"""

PAGINATED_PAGES = f"SELECT * EXCLUDE (run_date, records) FROM {_PAGINATION}"

CONVERTED_LINES = f"""
    SELECT run_id, page_offset, attempt, nth::INT AS position, record ->> 'inspection_id' AS inspection_id,
           record ->> 'dba_name' AS dba_name, record ->> 'violations' AS violations,
           len([1 FOR kind IN json_type(record, '$.*') IF kind <> 'NULL'])::INT AS field_count
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS nth
          FROM {_PARSED_PAGES} WHERE http_status = 200)"""

MANIFESTS = f"""(
    SELECT run_id,
           CASE WHEN document IS NULL THEN 'unparsable'
                WHEN (document -> 'upload_complete')::VARCHAR = 'true' THEN 'complete' ELSE 'incomplete' END AS status,
           list_distinct([item ->> '$' FOR item IN json_extract(document, '$.files[*]')
                          IF json_type(item) = 'VARCHAR']) AS files
    FROM (SELECT run_id, {try_parse_json_sql("manifest", "OBJECT")} AS document FROM batch_manifests))"""

_COMMITTED_RECORDS = f"""(
    SELECT raw_inspections.* FROM raw_inspections JOIN {MANIFESTS} USING (run_id)
    WHERE status = 'complete' AND list_contains(files, 'offset_' || chunk_offset || '.json'))"""

_BATCHES = clean_records_sql(_COMMITTED_RECORDS, "run_date, inspection_id")

CLEANED_BATCHES = f"""
    SELECT run_date, inspection_id, record_no, dba_name, city, zip, inspection_date, results, facility_category,
           violation_codes, violation_count
    FROM {_BATCHES}"""

_LOADED_COLUMNS = (
    "inspection_id, run_date, dba_name, zip, inspection_date, results, violation_codes"
)

LOADED_INSPECTIONS = f"""
    WITH batches AS {_BATCHES},
    staying AS (FROM stored_inspections WHERE run_date NOT IN (SELECT run_date FROM batches))
    SELECT {_LOADED_COLUMNS}, NULL::VARCHAR AS violations, NULL::BIGINT AS violation_count, false AS is_new
    FROM staying
    UNION ALL
    SELECT {_LOADED_COLUMNS}, violations, violation_count, true FROM batches ANTI JOIN staying USING (inspection_id)
    QUALIFY run_date = min(run_date) OVER (PARTITION BY inspection_id)"""

LOADED_NDJSON_ROWS = f"""
    WITH lines AS (
        SELECT file_name, {try_parse_json_sql("line", "OBJECT")} AS record
        FROM (SELECT file_name, unnest(string_split(content, chr(10))) AS line
              FROM bucket_files WHERE folder = 'clean_rows')
        WHERE regexp_matches(line, '[^{WHITESPACE_CHARS}]'))
    SELECT file_name, record ->> 'inspection_id' AS inspection_id, record ->> 'dba_name' AS dba_name,
           record ->> 'zip' AS zip,
           try_cast(regexp_extract(record ->> 'inspection_date', '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AS DATE)
               AS inspection_date,
           record ->> 'results' AS results, try_cast(record -> 'violation_codes' AS BIGINT[]) AS violation_codes,
           try_cast(record ->> 'ward' AS BIGINT) AS ward, try_cast(record ->> 'follow_up' AS BOOLEAN) AS follow_up
    FROM lines WHERE file_name NOT IN (SELECT file_name FROM lines WHERE record IS NULL)"""

_LANDED_RECORDS = f"""(
    SELECT row_number() OVER (ORDER BY run_id, page_offset, nth) AS record_no, run_date,
           {", ".join(f"record ->> '{name}' AS {name}" for name in schemas.SOURCE_FIELDS)}
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS nth
          FROM {_PAGINATION} WHERE upload_complete))"""

INGESTED_INSPECTIONS = f"""
    SELECT inspection_id, run_date, dba_name, address, city, zip, inspection_date, risk, results, facility_category,
           violation_codes
    FROM {clean_records_sql(_LANDED_RECORDS, "run_date, inspection_id")} ANTI JOIN stored_inspections USING (inspection_id)
    QUALIFY run_date = min(run_date) OVER (PARTITION BY inspection_id)"""
