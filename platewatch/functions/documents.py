"""Strict parsing of JSON documents and list literals stored in string columns.

Spark's JSON parser ignores content after the first value and returns partial results for malformed input. To
validate that a string is exactly one complete value, it is parsed as the first element of `[<text>,null]`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    from_json,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_QUOTED_STRING_PATTERN = r"""(?:'[^']*+'|"[^"]*+")"""

# Group 2 captures the next unquoted number with a fraction or exponent; group 1 captures the text before it.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)


def _parse_with_null_sentinel(text: Column, data_type: str) -> Column:
    return from_json(
        concat(lit("["), text, lit(",null]")),
        f"array<{data_type}>",
        STRICT_JSON_OPTIONS,
    )


def is_json_object(text: Column) -> Column:
    """Return true if the text is exactly one well-formed JSON object. The result is never null."""
    return to_json(_parse_with_null_sentinel(text, "struct<>")).eqNullSafe("[{},null]")


def parse_json_object(text: Column, schema: str | StructType) -> Column:
    """Parse a well-formed JSON object with the given schema, or return null for any other input."""
    return when(is_json_object(text), from_json(text, schema, STRICT_JSON_OPTIONS))


def count_json_objects(text: Column) -> Column:
    """Return the length of a well-formed JSON array containing only objects, or null for any other input."""
    structure_json = to_json(_parse_with_null_sentinel(text, "array<struct<>>"))
    return when(
        structure_json.rlike(r"\A\[\[[{},]*+\],null\]\z"),
        regexp_count(structure_json, lit(r"\{")),
    )


def json_array_elements(text: Column) -> Column:
    """Split a JSON array into single-line JSON strings, preserving numeric literals as written.

    Spark would round decimals to doubles, so they are quoted with a unique marker before parsing and restored after.
    """
    marker = uuid.uuid4().hex
    elements = from_json(
        regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{marker}$2"'),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return transform(
        elements, lambda element: regexp_replace(element, f'"{marker}([^"]*)"', "$1")
    )


def distinct_json_strings(variants: Column) -> Column:
    """Return the distinct string-typed values in an array of variants."""
    strings = F.filter(variants, lambda value: schema_of_variant(value) == "STRING")
    return array_distinct(transform(strings, lambda value: value.cast("string")))


def parse_string_list(text: Column) -> Column:
    """Parse a list literal such as `['bar', "cafe"]`. Null or malformed input returns an empty array."""
    is_list = text.rlike(
        rf"\A\s*+\[\s*+{_QUOTED_STRING_PATTERN}(?:\s*+,\s*+{_QUOTED_STRING_PATTERN})*+\s*+\]\s*+\z"
    )
    items = regexp_extract_all(text, lit(r"""(?s)(['"])(.*?)\1"""), 2)
    return when(is_list, items).otherwise(array().cast("array<string>"))
