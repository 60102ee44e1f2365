"""Declared schemas of the input tables and of the documents inside them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Fields of an open-data feed record. All arrive as strings.
SOURCE_FIELDS = (
    "inspection_id",
    "dba_name",
    "aka_name",
    "license_",
    "facility_type",
    "risk",
    "address",
    "city",
    "state",
    "zip",
    "inspection_date",
    "inspection_type",
    "results",
    "violations",
    "latitude",
    "longitude",
    "location",
)
RETAINED_FIELDS = tuple(
    name for name in SOURCE_FIELDS if name not in ("aka_name", "license_", "location")
)
TEXT_FIELDS = tuple(
    name
    for name in RETAINED_FIELDS
    if name not in ("inspection_id", "zip", "inspection_date", "latitude", "longitude")
)

SOURCE_RECORD_SCHEMA = ", ".join(f"{name} string" for name in SOURCE_FIELDS)

TABLE_SCHEMAS = {
    "api_pages": """
        run_id bigint, run_date date, page_offset bigint, attempt int, fetched_at timestamp,
        http_status int, body string""",
    "raw_inspections": f"record_no bigint, run_id bigint, run_date date, chunk_offset bigint, {SOURCE_RECORD_SCHEMA}",
    "batch_manifests": "run_id bigint, run_date date, written_at timestamp, manifest string",
    "stored_inspections": """
        inspection_id string, load_id bigint, run_date date, dba_name string, facility_type string,
        facility_category string, risk string, address string, city string, state string, zip string,
        inspection_date date, inspection_type string, results string, latitude double, longitude double,
        violation_codes array<bigint>""",
    "violation_code_sheet": "code bigint, description string",
    "inspection_events": """
        inspection_id string, load_id bigint, place_id string, inspection_date date, inspection_type string,
        result string, violation_codes array<bigint>, num_violations bigint, has_critical_violation boolean,
        risk string""",
    "restaurant_profile": """
        place_id string, load_id bigint, dba_name string, matched_name string, address string, zip string,
        rating double, price_level int, user_ratings_total bigint, business_status string, types array<string>""",
    "lookup_responses": """
        request_no bigint, service string, dba_name string, zip string, http_status int, response string""",
    "score_log": """
        inspection_id string, place_id string, inspection_date date, num_violations bigint, p_logistic double,
        p_forest double, p_boosted double, p_second double, failed boolean""",
    "chunk_metrics": """
        run_id bigint, chunk_offset bigint, rows_extracted bigint, rows_dropped bigint,
        chunk_duration_seconds double, delay_applied boolean, fetch_skipped boolean, write_skipped boolean,
        logged_at timestamp""",
    "stage_events": """
        event_no bigint, run_id bigint, run_date string, event string, origin string, duration string,
        sent_at timestamp, received_at timestamp""",
    "bucket_files": "file_name string, folder string, modified_at timestamp, content string",
}

PLACE_RESPONSE_SCHEMA = """
    status string,
    results array<struct<
        place_id: string, name: string, formatted_address: string, rating: double, price_level: int,
        user_ratings_total: bigint, business_status: string, types: array<string>>>"""

REVIEW_RESPONSE_SCHEMA = """
    businesses array<struct<
        id: string, name: string, rating: double, price: string, review_count: bigint,
        categories: array<struct<title: string>>>>"""

# Fields common to all NDJSON files of cleaned inspections; later files may add more.
CLEAN_ROW_SCHEMA = """
    inspection_id string, dba_name string, zip string, inspection_date date, results string,
    violation_codes array<bigint>"""

# Columns of a lookup checkpoint and of a risk report, in file order.
CHECKPOINT_COLUMNS = (
    "dba_name",
    "zip",
    "matched_name",
    "rating",
    "price_level",
    "user_ratings_total",
    "business_status",
    "place_id",
    "address",
    "types",
)
RISK_REPORT_COLUMNS = (
    "dba_name",
    "address",
    "zip",
    "place_id",
    "predicted_failure_probability",
    "risk_zone",
    "scoring_status",
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any required `columns` that are missing from `df`."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"input lacks the columns: {', '.join(missing)}")
