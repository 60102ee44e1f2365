"""DuckDB reference SQL for the final output of the streaming jobs."""

from platewatch.plans.cleaning_sql import clean_records_sql

FIRST_VALID_RECORDS = f"""
    SELECT inspection_id, record_no, run_date, dba_name, city, zip, inspection_date, results, facility_category,
           violation_codes
    FROM {clean_records_sql("raw_inspections", "record_no")} ANTI JOIN stored_inspections USING (inspection_id)
    QUALIFY record_no = min(record_no) OVER (PARTITION BY inspection_id)"""

FIRST_MESSAGES = """
    SELECT run_id, coalesce(event, '') AS event, event_no, coalesce(origin, '') AS origin,
           coalesce(run_date, '') AS run_date, coalesce(duration, '') AS duration, received_at,
           coalesce(duration, '') <> '' AS duration_logged
    FROM stage_events QUALIFY event_no = min(event_no) OVER (PARTITION BY run_id, coalesce(event, ''))"""

HOURLY_CHUNK_HEALTH = """
    SELECT to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start, count(*) AS chunks,
           count(*) FILTER (fetch_skipped) AS fetch_failures, count(*) FILTER (write_skipped) AS write_failures,
           count(*) FILTER (delay_applied) AS delayed_chunks, sum(rows_extracted)::BIGINT AS rows_extracted,
           sum(rows_dropped)::BIGINT AS rows_dropped, avg(chunk_duration_seconds) AS mean_seconds,
           max(chunk_duration_seconds) AS max_seconds
    FROM chunk_metrics GROUP BY hour_start"""
