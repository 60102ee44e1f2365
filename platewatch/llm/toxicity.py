"""Toxicity scoring based on fuzzy, context-aware lexicon matching.

Each word is matched against a trie of terms with a Levenshtein automaton. The context window around a match gives
the probability that it is abusive rather than quoted. Logistic regression maps the per-text aggregates to a score.
`fit_toxicity` learns extra terms in any language from labelled documents, identifies fuzzy matches that are ordinary
words, and fits the regression weights.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, log, zeroifnull

from platewatch.llm import arrays
from platewatch.llm.batches import (
    Columns,
    map_slices,
    sanitize_text,
    with_arrow_columns,
)
from platewatch.llm.characters import SPACE, UTF_32, to_code_points, fold_code_points
from platewatch.llm.lexicon import MAX_TERM_LENGTH, NO_TERM, LexiconTrie
from platewatch.llm.logistic import fit_logistic, sigmoid
from platewatch.llm.tables import filter_documents, sample_labelled_texts
from platewatch.session import materialize

# Common English insults, used as the seed lexicon before any training.
INSULTS = (
    "asshole bastard bitch cretin dickhead disgusting dumbass fucker idiot imbecile jackass loser moron "
    "motherfucker pathetic scum scumbag shithead slut stupid whore worthless"
).split()

# Context cues for direct address and for reported speech or negation, in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself u ur du dich dir tu toi vous eres usted".split()
)
REPORTED_SPEECH_WORDS = (
    "said says wrote writes called calling quoted quote word words term insult slur not never "
    "sagte schrieb nannte wort dit écrit mot dijo escribió llamó palabra"
).split()
QUOTATION_MARKS = '"“”„«»'

# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
    "*": "*",
}

# Baseline log-odds that a match is abusive, and the adjustment for each cue. Word cues decay with distance.
NEUTRAL_ODDS = 2.5
ADDRESSED_ODDS = 1.5
REPORTED_ODDS = -3.5
QUOTED_ODDS = -5.0
WINDOW_WORDS = 5
CUE_FADING = 0.8
LONGEST_QUOTATION = 400

MISSPELLING_WEIGHT = 0.8
FEATURES = ("constant", "listed_evidence", "learned_evidence", "density", "length")
DEFAULT_WEIGHTS = (-3.0, 3.0, 1.5, 3.0, 0.0)


class Term(NamedTuple):
    """A lexicon entry with its weights for exact and misspelt matches."""

    text: str
    weight: float = 1.0
    misspelt_weight: float = MISSPELLING_WEIGHT
    is_learned: bool = False


def _encode_words(words: Iterable[str]) -> pa.Array:
    return pa.array([word.encode(UTF_32) for word in words], pa.large_binary())


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set).to_numpy(zero_copy_only=False)


def _extract_normalized_words(
    code_points: np.ndarray, offsets: np.ndarray
) -> arrays.TokenizedWords:
    """Split texts into case-folded words, decoding leetspeak digits anywhere and symbols only between two letters."""
    letters = fold_code_points(code_points)
    leet_table = np.zeros(ord("A") + 1, np.uint8)
    leet_table[list(map(ord, LEETSPEAK_MAP))] = list(map(ord, LEETSPEAK_MAP.values()))
    positions = np.flatnonzero((code_points > SPACE) & (code_points < len(leet_table)))
    positions = positions[leet_table[code_points[positions]] > 0]
    is_enclosed = (letters[positions - 1] != SPACE) & (
        letters.take(positions + 1, mode="clip") != SPACE
    )
    is_enclosed &= ~np.isin(positions, offsets) & ~np.isin(positions + 1, offsets)
    positions = positions[(letters[positions] != SPACE) | is_enclosed]
    letters[positions] = leet_table[code_points[positions]]
    return arrays.split_words(letters, offsets, letters != SPACE)


def _is_quoted(
    code_points: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return whether each position is inside a single-line quotation of at most `LONGEST_QUOTATION` characters."""
    quote_positions = np.flatnonzero(
        np.isin(code_points, [ord(mark) for mark in QUOTATION_MARKS], kind="sort")
    )
    if not len(quote_positions):
        return np.zeros(len(positions), bool)
    line_bounds = np.union1d(offsets, np.flatnonzero(code_points == ord("\n")))
    line_end_idx = np.searchsorted(line_bounds, positions, "right")
    n_quotes_before = np.searchsorted(quote_positions, positions)
    is_open = (
        n_quotes_before
        - np.searchsorted(quote_positions, line_bounds[line_end_idx - 1])
    ) % 2 == 1
    closing_pos = np.append(quote_positions, len(code_points))[n_quotes_before]
    return (
        is_open
        & (closing_pos < line_bounds[line_end_idx])
        & (closing_pos - quote_positions[n_quotes_before - 1] <= LONGEST_QUOTATION)
    )


def _context_log_odds(
    words: arrays.TokenizedWords, match_indices: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each match's abuse log-odds adjustment from nearby cue words in the same text."""
    cue_log_odds = ADDRESSED_ODDS * _is_in(
        words.distinct, _encode_words(SECOND_PERSON_WORDS)
    )
    cue_log_odds += REPORTED_ODDS * _is_in(
        words.distinct, _encode_words(REPORTED_SPEECH_WORDS)
    )
    distances = np.array(
        [distance for distance in range(-WINDOW_WORDS, WINDOW_WORDS + 1) if distance]
    )
    window_indices = match_indices[:, None] + distances
    in_bounds = (window_indices >= words.offsets[text_indices, None]) & (
        window_indices < words.offsets[text_indices + 1, None]
    )
    return (
        cue_log_odds[words.ids.take(window_indices, mode="clip")] * in_bounds
    ) @ CUE_FADING ** (np.abs(distances) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of `ordinary` words that resemble misspelt terms, and the weights for `FEATURES`."""

    terms: tuple[Term, ...] = tuple(map(Term, INSULTS))
    ordinary: tuple[str, ...] = ()
    weights: tuple[float, ...] = DEFAULT_WEIGHTS

    @cached_property
    def _trie(self) -> LexiconTrie:
        return LexiconTrie([term.text for term in self.terms])

    @cached_property
    def _ordinary_words(self) -> pa.Array:
        return _encode_words(self.ordinary)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term index (or `NO_TERM`) and edit distance for each case-folded UTF-32 word."""
        word_bytes, offsets = arrays.flatten_bytes(words)
        term_ids, edit_distances = self._trie.match(
            word_bytes.view(np.uint32), offsets // 4
        )
        return (
            np.where(_is_in(words, self._ordinary_words), NO_TERM, term_ids),
            edit_distances,
        )

    def examine(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's `FEATURES` and its counts of total, misspelt and quoted (non-abusive) matches."""
        code_points, offsets = to_code_points(texts)
        words = _extract_normalized_words(code_points, offsets)
        term_ids, edit_distances = self.match(words.distinct)
        match_indices = np.flatnonzero((term_ids != NO_TERM).take(words.ids))
        text_indices = np.searchsorted(words.offsets, match_indices, "right") - 1
        is_quoted = _is_quoted(code_points, offsets, words.positions[match_indices])
        abuse_prob = sigmoid(
            NEUTRAL_ODDS
            + QUOTED_ODDS * is_quoted
            + _context_log_odds(words, match_indices, text_indices)
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values, len(texts))

        term_attributes = np.array([term[1:] for term in self.terms], float).reshape(
            -1, 3
        )
        exact_weight, misspelt_weight, is_learned = term_attributes[
            term_ids[words.ids[match_indices]]
        ].T
        is_misspelt = edit_distances[words.ids[match_indices]] > 0
        evidence = abuse_prob * np.where(is_misspelt, misspelt_weight, exact_weight)
        length_norm = 1 + np.diff(words.offsets) / 100
        features = [
            np.ones(len(texts)),
            np.log1p(sum_per_text(evidence * (1 - is_learned))),
            np.log1p(sum_per_text(evidence * is_learned)),
            np.log1p(sum_per_text(evidence) / length_norm),
            np.log(length_norm),
        ]
        counts = [
            sum_per_text(mask).astype(np.int64)
            for mask in (np.ones(len(match_indices)), is_misspelt, abuse_prob < 0.5)
        ]
        return np.column_stack(features), counts


def _count_word_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` texts that contain each `word`."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = _extract_normalized_words(*to_code_points(batch["text"]))
        vocab_size = len(words.distinct)
        text_indices, word_ids = np.divmod(
            pd.unique(arrays.parent_indices(words.offsets) * vocab_size + words.ids),
            max(vocab_size, 1),
        )
        is_toxic = batch["label"].to_numpy()[text_indices] == 1
        return (
            words.distinct,
            np.bincount(word_ids[is_toxic], minlength=vocab_size),
            np.bincount(word_ids[~is_toxic], minlength=vocab_size),
        )

    partial_counts = map_slices(
        sample, "text", count_batch, "word binary, toxic bigint, clean bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _learn_terms(
    word_counts: DataFrame, base_rate: float, min_llr: float, max_terms: int
) -> list[Term]:
    """Select words significantly associated with toxic texts, weighted by their excess toxic rate over `base_rate`."""
    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * log(toxic_rate / base_rate) + zeroifnull(
        clean * log((1 - toxic_rate) / (1 - base_rate))
    )
    weight = ((toxic + 2 * base_rate) / (toxic + clean + 2) - base_rate) / (
        1 - base_rate
    )
    is_term = (
        (toxic_rate >= (1 + base_rate) / 2)
        & (llr >= min_llr)
        & (length("word") <= 4 * MAX_TERM_LENGTH)
    )
    top_terms = (
        word_counts.where(is_term)
        .orderBy(llr.desc(), "word")
        .limit(max_terms)
        .select("word", weight)
    )
    return [
        Term(word.decode(UTF_32), term_weight, is_learned=True)
        for word, term_weight in top_terms.collect()
    ]


def _learn_misspellings(
    model: ToxicityModel, word_counts: DataFrame, base_rate: float, max_words: int
) -> ToxicityModel:
    """Allowlist fuzzy matches found mostly in clean texts, and estimate misspelling weights from the rest."""
    matched = with_arrow_columns(
        word_counts, col("word"), model.match, "term int, edits int"
    )
    fuzzy_matches = materialize(
        matched.where((col("term") != NO_TERM) & (col("edits") > 0))
    )
    is_ordinary = (col("clean") > 1) & (col("clean") > col("toxic"))
    ordinary_rows = (
        fuzzy_matches.where(is_ordinary)
        .orderBy(desc("clean"), "word")
        .limit(max_words)
        .select("word")
        .collect()
    )
    misspelling_counts = (
        fuzzy_matches.where(~is_ordinary)
        .groupBy("term")
        .agg(F.sum("toxic"), F.sum("clean"))
    )
    counts_by_term = {
        term_id: (toxic, clean)
        for term_id, toxic, clean in misspelling_counts.collect()
    }

    def reweight_term(term_id: int, term: Term) -> Term:
        toxic, clean = counts_by_term.get(term_id, (0, 0))
        excess_toxic = toxic - clean * base_rate / (1 - base_rate)
        weight_factor = max(0.0, excess_toxic + 3 * MISSPELLING_WEIGHT) / (
            toxic + clean + 3
        )
        return term._replace(misspelt_weight=term.weight * weight_factor)

    terms = tuple(
        reweight_term(term_id, term) for term_id, term in enumerate(model.terms)
    )
    return ToxicityModel(terms, tuple(word.decode(UTF_32) for (word,) in ordinary_rows))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    lexicon: Iterable[str] = INSULTS,
    max_fit_rows: int = 30_000,
    max_terms: int = 2_000,
    min_llr: float = 8.0,
) -> ToxicityModel:
    """Fit a toxicity model on up to `max_fit_rows` documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    `lexicon` terms must be single lower-case words. Up to `max_terms` extra terms are learned, each with a
    log-likelihood ratio of at least `min_llr` against the base rate. Texts are deduplicated and null labels ignored.
    If either class has no words, the result is the seed lexicon with the default weights.
    """
    seed_model = ToxicityModel(tuple(map(Term, dict.fromkeys(lexicon))))
    sample = materialize(
        sample_labelled_texts(documents, labels, "toxic", max_fit_rows)
    )
    word_counts = materialize(_count_word_document_frequencies(sample))
    toxic, clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return seed_model
    base_rate = toxic / (toxic + clean)
    seed_words = {term.text for term in seed_model.terms}
    learned_terms = [
        term
        for term in _learn_terms(word_counts, base_rate, min_llr, max_terms)
        if term.text not in seed_words
    ]
    model = _learn_misspellings(
        ToxicityModel((*seed_model.terms, *learned_terms)),
        word_counts,
        base_rate,
        50 * max_terms,
    )

    def extract_features(texts: pa.Array) -> Columns:
        return list(model.examine(texts)[0].T)

    features_df = with_arrow_columns(
        sample,
        col("text"),
        extract_features,
        ", ".join(f"{name} double" for name in FEATURES),
    )
    training_data = np.array(features_df.select("label", *FEATURES).collect())
    return replace(
        model,
        weights=fit_logistic(
            training_data[:, 1:], training_data[:, 0], DEFAULT_WEIGHTS, pull=1.0
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each full `text`, along with `n_matches`, `n_misspelt` and `n_quoted`.

    The score depends only on `text`, and null is treated as empty. Returns one row per input row, including
    duplicates, and overwrites existing columns with the same names. Does not shuffle.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        features, counts = broadcast_model.value.examine(texts)
        return sigmoid(features @ broadcast_model.value.weights), *counts

    schema = "score double, n_matches bigint, n_misspelt bigint, n_quoted bigint"
    return with_arrow_columns(documents, sanitize_text("text"), score_batch, schema)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose text scores below `threshold`, preserving the input schema."""
    return filter_documents(
        documents, lambda df: score_toxicity(df, model).where(col("score") < threshold)
    )
