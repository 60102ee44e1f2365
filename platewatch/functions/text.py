"""Text normalization. Whitespace, letters and digits follow their Unicode definitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    split,
    when,
)

from platewatch.functions.choices import first_match

# Characters with the Unicode White_Space property, and the equivalent regex.
_UNICODE_SPACE_CODE_POINTS = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "\t\n\v\f\r " + "".join(map(chr, _UNICODE_SPACE_CODE_POINTS))
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Word separators that are normalized to spaces.
SEPARATORS = "\n\t/-"

_DIGEST_LENGTH = 64

KeywordRules = Sequence[tuple[str, Sequence[str]]]


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in `trim` strips only spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only whitespace."""
    return ~text.rlike(f"[^{WHITESPACE_PATTERN}]")


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace every occurrence of each key with its value, in mapping order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def replace_separators(text: Column) -> Column:
    """Replace newlines, tabs, slashes and hyphens with spaces. Four `replace` calls are twice as fast as `translate`."""
    return replace_all(text, dict.fromkeys(SEPARATORS, " "))


def normalize(text: Column) -> Column:
    """Normalize text for storage: lowercase, trim, then replace separators with spaces. Other punctuation is kept."""
    return replace_separators(trim(lower(text)))


def strict_form(text: Column) -> Column:
    """Trim and lowercase the text, then remove punctuation and collapse whitespace to single spaces."""
    unpunctuated = regexp_replace(
        lower(trim(text)), rf"[^\p{{L}}\p{{M}}\p{{Nd}}_{WHITESPACE_PATTERN}]+", ""
    )
    return regexp_replace(unpunctuated, f"{WHITESPACE_PATTERN}+", " ")


def match_key(text: Column) -> Column:
    """Build a key for comparing spelling variants by applying `strict_form` and trimming the result."""
    return F.trim(strict_form(text))


def classify_by_keywords(
    text: Column, rules: KeywordRules, default: Column | str
) -> Column:
    """Return the label of the first rule with a keyword contained in the text, falling back to `default`."""
    cases = (
        (reduce(or_, map(text.contains, keywords)), label) for label, keywords in rules
    )
    return first_match(cases, default)


def hash_if_long(text: Column) -> Column:
    """Replace long text with its SHA-256 digest to reduce shuffle size when only equality matters.

    Unhashed values are shorter than a digest, so they cannot collide with hashed ones.
    """
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def split_non_empty_lines(content: Column) -> Column:
    """Split file content into an array of non-empty lines."""
    return array_remove(split(content, r"\r?\n"), "")
