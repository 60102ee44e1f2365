"""DuckDB SQL fragments shared by the reference query modules."""

from __future__ import annotations

from collections.abc import Iterable

from platewatch.functions.text import KeywordRules

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
DECIMAL_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?'"
NON_NULL_CODES = (
    "list_filter(coalesce(violation_codes, []), lambda code: code IS NOT NULL)"
)


def format_literals(values: Iterable[object]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(repr, values))


def latest_per_key_sql(table: str, key: str) -> str:
    """Build a subquery that deduplicates by key, keeping the row with the highest `load_id`."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY load_id DESC) = 1)"


def trim_sql(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalize_sql(expr: str) -> str:
    """Build an expression that normalizes text for storage.

    Lowercases and trims the text, then replaces newlines, tabs, slashes and hyphens with spaces.
    """
    return rf"regexp_replace({trim_sql(f'lower({expr})')}, '[\n\t/-]', ' ', 'g')"


def normalize_strict_sql(expr: str) -> str:
    """Build an expression that trims and lowercases text, removes punctuation and collapses whitespace."""
    cleaned_expr = rf"regexp_replace(lower({trim_sql(expr)}), '[^\p{{L}}\p{{M}}\p{{Nd}}_{WHITESPACE_CHARS}]', '', 'g')"
    return f"regexp_replace({cleaned_expr}, '[{WHITESPACE_CHARS}]+', ' ', 'g')"


def classify_by_keywords_sql(expr: str, rules: KeywordRules, default: str) -> str:
    """Build a CASE expression that returns the label of the first rule with a matching keyword, or `default`."""
    when_clauses = " ".join(
        f"WHEN regexp_matches({expr}, '{'|'.join(keywords)}') THEN '{label}'"
        for label, keywords in rules
    )
    return f"CASE {when_clauses} ELSE {default} END"


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build an expression that divides two counts and rounds half up to `scale` decimal places."""
    return f"((2 * {10**scale} * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)) / {10**scale}"


def ratio(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def try_parse_json_sql(expr: str, json_type: str) -> str:
    """Build an expression that parses JSON, returning null if it is invalid or not a `json_type` ('OBJECT' or 'ARRAY')."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = '{json_type}' THEN {expr}::JSON END END"


def stratified_split_sql(source: str, label: str) -> str:
    """Build a subquery that adds a 70/15/15 train/validation/test `split` column, stratified by `label`."""
    return f"""(
        SELECT * EXCLUDE (nth, n),
               CASE WHEN 100 * nth <= 70 * n THEN 'train' WHEN 100 * nth <= 85 * n THEN 'validation'
                    ELSE 'test' END AS split
        FROM (SELECT *, row_number() OVER (PARTITION BY {label} ORDER BY md5('42:' || inspection_id)) AS nth,
                     count(*) OVER (PARTITION BY {label}) AS n FROM {source}))"""


def read_csv_records_sql(folder: str) -> str:
    """Build a subquery that parses a folder's CSV files into `file_name`, `nth`, `line` and `fields` per record."""
    return rf"""(
        SELECT file_name, nth, line,
               [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
        FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS nth
              FROM (SELECT file_name, regexp_extract_all(content, '[^\n]+')[2:] AS lines
                    FROM bucket_files WHERE folder = '{folder}' AND file_name LIKE '%.csv')))"""


CURRENT_INSPECTIONS = latest_per_key_sql("stored_inspections", "inspection_id")
CURRENT_EVENTS = latest_per_key_sql("inspection_events", "inspection_id")
CURRENT_PROFILES = latest_per_key_sql("restaurant_profile", "place_id")
