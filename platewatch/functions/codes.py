"""Extraction of violation codes from free text, with flag and label helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    arrays_overlap,
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract_all,
)

from platewatch import rules
from platewatch.functions.choices import to_flag
from platewatch.functions.text import WHITESPACE_PATTERN

CODE_ARRAY_TYPE = "array<bigint>"

FLAG_CODES = {
    **{f"has_violation_{code}": (code,) for code in rules.COMMON_CODES},
    **{f"has_{group}_violation": codes for group, codes in rules.CODE_GROUPS.items()},
}


def code_array_literal(codes: Iterable[int]) -> Column:
    """Build an array literal of violation codes."""
    return expr(
        f"CAST(array({', '.join(str(int(code)) for code in codes)}) AS {CODE_ARRAY_TYPE})"
    )


def header_codes(findings: Column) -> Column:
    """The codes that head the findings in `37. RULE - Comments: ... | 47. RULE ...`; empty for null.

    Order and repeats are kept. Numbers inside comments are not codes.
    """
    header_pattern = (
        rf"\|{WHITESPACE_PATTERN}*+([0-9]{{1,9}})(?=\.|{WHITESPACE_PATTERN}*+(?:\||\z))"
    )
    matches = regexp_extract_all(concat(lit("|"), findings), lit(header_pattern), 1)
    return coalesce(matches.cast(CODE_ARRAY_TYPE), code_array_literal([]))


def free_standing_codes(findings: Column) -> Column:
    """Extract every one- or two-digit token that is followed by whitespace. Null input returns null.

    Intended for text without punctuation. On other text it misses `37.` and matches the 41 in `at 41 f`.
    """
    code_pattern = rf"(?:\A|{WHITESPACE_PATTERN})([0-9]{{1,2}})(?={WHITESPACE_PATTERN})"
    return regexp_extract_all(findings, lit(code_pattern), 1).cast(CODE_ARRAY_TYPE)


def non_null_codes(codes: Column) -> Column:
    """Remove null codes, preserving order and duplicates. Null input returns an empty array."""
    return coalesce(array_compact(codes), code_array_literal([]))


def contains_any_code(codes: Column, target_codes: Iterable[int]) -> Column:
    """Return 1 if the array contains any of `target_codes`, otherwise 0."""
    return to_flag(arrays_overlap(codes, code_array_literal(target_codes)))


def violation_flags(
    codes: Column, flag_names: Iterable[str] = tuple(FLAG_CODES)
) -> dict[str, Column]:
    """Return 0/1 flags for individual codes and code groups, keyed by column name."""
    return {name: contains_any_code(codes, FLAG_CODES[name]) for name in flag_names}


def format_code_label(
    code: Column, description: Column, default_description: str | None = None
) -> Column:
    """Format `<code> - <description>`. A null description yields null unless `default_description` is set."""
    return concat(
        code.cast("string"), lit(" - "), coalesce(description, lit(default_description))
    )
