"""ZIP codes and the parts of a formatted address such as `1 Main St, Town, IL 60601, USA`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    length,
    lit,
    lpad,
    regexp_substr,
    substr,
    substring_index,
    when,
)

from platewatch.functions.text import trim

ZIP_LENGTH = 5


def pad_zip(code: Column) -> Column:
    """Zero-pad a ZIP code to five characters. Longer values become null because `lpad` would truncate them."""
    return when(length(code) <= ZIP_LENGTH, lpad(code, ZIP_LENGTH, "0"))


def _is_full_address(address: Column) -> Column:
    return address.like("%,%,%")


def address_street(address: Column) -> Column:
    """Extract the first comma-separated component of an address, or null if there are fewer than three."""
    return when(_is_full_address(address), trim(substring_index(address, ",", 1)))


def address_zip(address: Column, search_street: bool = False) -> Column:
    """Extract the first five-digit token from an address with at least three components, otherwise null.

    The street is skipped unless `search_street` is set, because house numbers can also have five digits.
    """
    search_text = address if search_street else substr(address, instr(address, ",") + 1)
    zip_pattern = r"(?<![\p{L}\p{M}\p{Nd}_])[0-9]{5}(?![\p{L}\p{M}\p{Nd}_])"
    return when(_is_full_address(address), regexp_substr(search_text, lit(zip_pattern)))
