"""String similarity between a column and a constant word, implemented as native Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_repeat,
    bit_count,
    coalesce,
    greatest,
    instr,
    least,
    lit,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from platewatch.functions.choices import collection_literal, evaluate_once

MAX_LCS_WORD_LENGTH = 62

_VOCABULARY_TYPE = "array<struct<word: string, blocks: array<struct<first: int, last: int, letters: string>>>>"


def _enumerate_substrings(word: str) -> list[dict]:
    """List every substring of `word` with its first and last index, longest first and then left to right."""
    spans = (
        (start, start + length)
        for length in range(len(word), 0, -1)
        for start in range(len(word) - length + 1)
    )
    return [
        {"first": start, "last": end - 1, "letters": word[start:end]}
        for start, end in spans
    ]


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _count_matching_chars(text: Column, word: Column, blocks: Column) -> Column:
    """Count Ratcliff-Obershelp matches: the longest common substring, then recursively those to its left and right.

    Each character of `word` tracks the span of `text` in which it can still match, or null once matched. Blocks
    are tried in order, and each match narrows the spans of the characters on both sides.
    """

    def match_block(spans: Column, block: Column) -> Column:
        first = block["first"]
        last = block["last"]
        substring = block["letters"]
        start = spans[first]["start"]
        end = spans[first]["end"]
        offset = instr(text.substr(start, end - start), substring)

        def narrow_span(span: Column, index: Column) -> Column:
            match_start = start + offset - 1
            left_span = _span(span["start"], least(span["end"], match_start))
            right_span = _span(
                greatest(span["start"], match_start + F.length(substring)), span["end"]
            )
            return when(
                span.isNotNull(),
                when(index < first, left_span).when(index > last, right_span),
            )

        return when(
            spans[last].isNotNull() & (offset > 0), transform(spans, narrow_span)
        ).otherwise(spans)

    initial_spans = array_repeat(_span(lit(1), F.length(text) + 1), F.length(word))
    spans = aggregate(
        blocks, initial_spans.cast("array<struct<start: int, end: int>>"), match_block
    )
    return F.length(word) - size(array_compact(spans))


def find_closest_word(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return the best vocabulary match as a struct of `similarity` and `word`.

    Similarity is the Ratcliff-Obershelp ratio: twice the number of matching characters divided by the total length.
    """
    candidates = collection_literal(
        [{"word": word, "blocks": _enumerate_substrings(word)} for word in vocabulary],
        _VOCABULARY_TYPE,
    )

    def score_candidate(value: Column, entry: Column) -> Column:
        word = entry["word"]
        ratio = try_divide(
            2 * _count_matching_chars(value, word, entry["blocks"]),
            F.length(word) + F.length(value),
        )
        return struct(ratio.alias("similarity"), word.alias("word"))

    return evaluate_once(
        text,
        lambda value: array_max(
            transform(candidates, lambda entry: score_candidate(value, entry))
        ),
    )


def fuzzy_correct(text: Column, vocabulary: Sequence[str], cutoff: float) -> Column:
    """Replace the text with the closest word if its similarity reaches `cutoff`. Exact matches skip the search."""
    corrected = evaluate_once(
        find_closest_word(text, vocabulary),
        lambda best: when(best["similarity"] >= cutoff, best["word"]),
    )
    return coalesce(when(~text.isin(*vocabulary), corrected), text)


def lcs_similarity(text: Column, word: str) -> Column:
    """Return twice the longest common subsequence (LCS) length divided by the total length of both strings.

    Uses the bit-vector recurrence of Crochemore et al. (2001), with one bit per character of `word`. The number
    of cleared bits is the LCS length.
    """
    if not 0 < len(word) <= MAX_LCS_WORD_LENGTH:
        raise ValueError(f"the word must have 1 to {MAX_LCS_WORD_LENGTH} characters")
    full_mask = lit(2 ** len(word) - 1).cast("bigint")
    char_masks = {
        char: sum(2**i for i, other in enumerate(word) if other == char)
        for char in word
    }
    mask_lookup = collection_literal(char_masks, "map<string, bigint>")

    def update_bits(bits: Column, char: Column) -> Column:
        matches = bits.bitwiseAND(coalesce(try_element_at(mask_lookup, char), lit(0)))
        return (bits + matches).bitwiseOR(bits - matches).bitwiseAND(full_mask)

    lcs_length = len(word) - bit_count(
        aggregate(split(text, ""), full_mask, update_bits)
    )
    return 2 * lcs_length / (len(word) + F.length(text))
