"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    month,
    regexp_extract,
    timestamp_seconds,
    unix_date,
    when,
)

from platewatch.functions.choices import first_match

SECONDS_PER_DAY = 86_400
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
}


def leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd prefix as a date, or return null if it is missing or invalid."""
    return regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a string that is exactly a valid yyyy-MM-dd date, otherwise return null."""
    return when(length(text) == len("yyyy-MM-dd"), leading_date(text))


def utc_midnight(date_col: Column) -> Column:
    """Convert a date to its timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def season(date_col: Column) -> Column:
    """Return the meteorological season of a date."""
    return first_match(
        (month(date_col).isin(*months), name) for name, months in SEASON_MONTHS.items()
    )
