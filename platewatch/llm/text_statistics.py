"""Per-text counts and the derived ratios used as features by the quality rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, zeroifnull

from platewatch.llm import arrays
from platewatch.llm.batches import Columns, sanitize_text, with_arrow_columns

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_upper_words",
    "n_letterless_words",
    "n_exclamations",
)

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}

_IS_SYMBOL = np.isin(np.arange(0x100), list(SYMBOLS))


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each distinct pair as an integer code, assigned in order of first appearance."""
    return pd.factorize(first << 32 | second)[0]


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _repeated_ngram_mask(word_codes: np.ndarray) -> np.ndarray:
    """Flag the words covered by a repeated n-gram. Codes are specific to a text, so cross-text n-grams never repeat."""
    ngram_codes = word_codes
    for shift in range(1, REPEAT_WINDOW):
        ngram_codes = _factorize_pairs(ngram_codes[:-1], word_codes[shift:])
    is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
    mask = np.zeros(len(word_codes), bool)
    for shift in range(REPEAT_WINDOW):
        mask[shift : shift + len(ngram_codes)] |= is_repeated
    return mask


def _count_total_and_duplicate_lines(
    flat: np.ndarray, offsets: np.ndarray, words: arrays.TokenizedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    newlines = np.flatnonzero(flat == ord("\n"))
    starts = np.sort(np.append(offsets[:-1], newlines + 1))
    stops = np.sort(np.append(offsets[1:], newlines))
    has_word = np.searchsorted(words.positions, stops) > np.searchsorted(
        words.positions, starts
    )
    starts, stops = starts[has_word], stops[has_word]
    lines_and_gaps = arrays.to_binary_array(
        flat, np.append(np.column_stack([starts, stops]), len(flat))
    )
    line_offsets = np.searchsorted(starts, offsets)
    line_codes = _factorize_pairs(
        arrays.parent_indices(line_offsets),
        lines_and_gaps.dictionary_encode().indices.to_numpy()[::2],
    )
    return np.diff(line_offsets), arrays.count_per_item(
        ~_is_first_occurrence(line_codes), line_offsets
    )


def count_texts(texts: pa.Array) -> Columns:
    """Compute the `COUNT_COLUMNS` for each text."""
    flat, offsets = arrays.flatten_bytes(texts)
    words = arrays.split_words(flat, offsets, ~arrays.is_ascii_space(flat))
    distinct_words = words.distinct.cast(pa.large_string())
    word_codes = _factorize_pairs(arrays.parent_indices(words.offsets), words.ids)

    def sum_per_text(distinct_word_values: pa.Array) -> np.ndarray:
        return np.diff(
            arrays.sizes_to_offsets(
                distinct_word_values.to_numpy(zero_copy_only=False).take(words.ids)
            )[words.offsets]
        )

    n_lines, n_dup_lines = _count_total_and_duplicate_lines(flat, offsets, words)
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_text(pc.utf8_length(distinct_words)),
        "n_symbols": arrays.count_per_item(_IS_SYMBOL[flat], offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": arrays.count_per_item(
            _repeated_ngram_mask(word_codes), words.offsets
        ),
        "n_lines": n_lines,
        "n_distinct_words": arrays.count_per_item(
            _is_first_occurrence(word_codes), words.offsets
        ),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(distinct_words)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(distinct_words, r"\pL"))
        ),
        "n_exclamations": arrays.count_per_item(flat == ord("!"), offsets),
    }
    return [counts[name] for name in COUNT_COLUMNS]


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, computed over the full `text`. All counts are 0 for a null or blank text.

    Words are split on ASCII whitespace and compared exactly. `word_chars` counts their code points, `n_symbols` the
    `SYMBOLS` characters, `n_lines` the non-blank lines, `n_dup_lines` those that duplicate an earlier line, and
    `n_repeat_words` the words covered by any trigram that occurs more than once in the text.
    """
    return with_arrow_columns(
        documents,
        sanitize_text("text"),
        count_texts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )


def text_statistic_columns() -> dict[str, Column]:
    """Return the quality rule features as expressions over the counts. A ratio with a zero denominator is 0."""
    ratios = {
        name: zeroifnull(try_divide(numerator, denominator))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {**ratios, "n_words": col("n_words").cast("double")}
