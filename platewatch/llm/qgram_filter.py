"""Approximate matching of many passages against texts, using a q-gram filter.

By the q-gram lemma, a passage of m characters and an occurrence with k edits share at least m - q + 1 - kq q-grams,
on at most k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991). Shared q-grams are counted in overlapping diagonal
bands (Rasmussen, Stoye and Myers, 2006), and only bands that reach this threshold are aligned. The filter has no
false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from platewatch.llm import arrays
from platewatch.llm.characters import SPACE, to_code_points, fold_code_points

MAX_QGRAM_LENGTH = 8

_SHARED_GRAMS_AT_ONCE = 2**20
_BAND_BATCH_SIZE = 2**12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NULL_CODE_POINT = 0


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise texts to folded words, each followed by at most one space.

    Returns the code points, the per-text offsets, and each character's position in its original text.
    """
    code_points, offsets = to_code_points(texts)
    folded = fold_code_points(code_points)
    follows_word = np.concatenate([[False], folded != SPACE])
    in_word = follows_word[1:].copy()
    follows_word[offsets] = False
    source_indices = np.flatnonzero(in_word | follows_word[:-1])
    new_offsets = np.searchsorted(source_indices, offsets)
    return (
        folded[source_indices],
        new_offsets,
        source_indices - np.repeat(offsets[:-1], np.diff(new_offsets)),
    )


def _hash_qgrams(code_points: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only inflate counts, so they cannot cause false negatives."""
    hashes = np.zeros(max(len(code_points) - q + 1, 0), np.uint32)
    for shift in range(q):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes >> (32 - bits)


class _QGramIndex(NamedTuple):
    """Inverted index for one q-gram length: postings (`passages`, `places`) grouped by hash slot via `starts`."""

    q: int
    bits: int
    is_used: np.ndarray
    starts: np.ndarray
    passages: np.ndarray
    places: np.ndarray


class PassageMatches(NamedTuple):
    """Passage matches, each with its edit distance and its code point span in the original text."""

    texts: np.ndarray
    passages: np.ndarray
    edits: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


class PassageFinder:
    """Finds normalised passages within an edit distance of `max_edit_percent` percent of their length."""

    def __init__(self, passages: Sequence[str], max_edit_percent: int) -> None:
        self._points, self._offsets = to_code_points(pa.array(passages, pa.string()))
        self._lengths = np.diff(self._offsets)
        self._budgets = self._lengths * max_edit_percent // 100
        # Use the largest q that keeps the q-gram threshold at or above a tenth of the passage length.
        q_values = np.clip(
            (self._lengths + 1 - (self._lengths + 9) // 10) // (self._budgets + 1),
            1,
            MAX_QGRAM_LENGTH,
        )
        self._bounds = self._lengths - q_values + 1 - self._budgets * q_values
        self._stride = int(self._budgets.max()) + 1
        self._reach = int(self._lengths.max()) + 2 * self._stride
        self._indexes = [
            self._index(np.flatnonzero(q_values == q), q)
            for q in np.unique(q_values).tolist()
        ]

    def _index(self, passage_ids: np.ndarray, q: int) -> _QGramIndex:
        sizes = self._lengths[passage_ids] - q + 1
        bits = min(int(sizes.sum()).bit_length() + 5, 24)
        slots = _hash_qgrams(self._points, q, bits)[
            arrays.concat_ranges(self._offsets[passage_ids], sizes)
        ]
        order = np.argsort(slots)
        starts = np.zeros(2**bits + 1, np.int32)
        np.add.at(starts, slots + 1, np.int32(1))
        is_used = starts[1:] > 0
        positions = arrays.concat_ranges(np.zeros_like(sizes), sizes)[order]
        return _QGramIndex(
            q,
            bits,
            is_used,
            np.cumsum(starts, out=starts),
            np.repeat(passage_ids, sizes)[order],
            positions,
        )

    def _promising_bands(
        self, text: np.ndarray, index: _QGramIndex
    ) -> Iterator[np.ndarray]:
        """Yield the candidate bands that reach their passage's q-gram threshold.

        Each is encoded as passage << 32 | n, where band n covers diagonal strips n and n + 1.
        """
        slots = _hash_qgrams(text, index.q, index.bits)
        positions = np.flatnonzero(index.is_used.take(slots))
        positions = positions[text[positions] != _NULL_CODE_POINT]
        posting_starts = index.starts[slots[positions]]
        posting_counts = index.starts[slots[positions] + 1] - posting_starts
        for start, stop in arrays.iter_chunk_bounds(
            arrays.sizes_to_offsets(posting_counts), _SHARED_GRAMS_AT_ONCE
        ):
            chunk = slice(
                start, np.searchsorted(positions, positions[stop - 1] + self._reach)
            )
            postings = arrays.concat_ranges(
                posting_starts[chunk], posting_counts[chunk]
            )
            diagonals = (
                np.repeat(positions[chunk], posting_counts[chunk])
                - index.places[postings]
            )
            strips, counts = np.unique(
                index.passages[postings] << 32 | diagonals // self._stride,
                return_counts=True,
            )
            thresholds = self._bounds[strips >> 32]
            band_counts = counts + np.append(counts[1:] * (np.diff(strips) == 1), 0)
            yield np.union1d(
                strips[band_counts >= thresholds], strips[counts >= thresholds] - 1
            )

    def _align(self, text: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return (passage, edits, start, stop) rows for the bands whose best alignment is within the edit budget.

        The dynamic programming is vectorised across bands and processes one passage character per step. Each cell
        stores its edit distance times the band width, plus the starting diagonal of its path.
        """
        width = 2 * self._stride
        columns = np.arange(width, dtype=np.int32)
        passage_ids = bands >> 32
        band_starts = (bands & 0xFFFFFFFF) * self._stride
        windows = np.lib.stride_tricks.sliding_window_view(text, width)
        cells = np.tile(columns, (len(bands), 1))
        matches, row = [], 0
        while len(passage_ids):
            is_mismatch = (
                windows[band_starts + row]
                != self._points[self._offsets[passage_ids] + row, None]
            )
            next_cells = cells + is_mismatch * np.int32(width)
            np.minimum(next_cells[:, :-1], cells[:, 1:] + width, out=next_cells[:, :-1])
            cells = (
                np.minimum.accumulate(next_cells - columns * width, axis=1)
                + columns * width
            )
            row += 1
            edits, start_diagonals = np.divmod(cells.min(axis=1), width)
            within_budget = edits <= self._budgets[passage_ids]
            is_complete = self._lengths[passage_ids] == row
            if not (is_active := within_budget & ~is_complete).all():
                results = np.column_stack(
                    [
                        passage_ids,
                        edits,
                        band_starts + start_diagonals,
                        band_starts + cells.argmin(axis=1) + row,
                    ]
                )
                matches.append(results[within_budget & is_complete])
                passage_ids = passage_ids[is_active]
                band_starts = band_starts[is_active]
                cells = cells[is_active]
        return np.concatenate(matches)

    def find(self, texts: pa.Array) -> PassageMatches:
        """Return one match with the lowest edit distance for each matching (text, passage) pair."""
        code_points, offsets, source_positions = normalise(texts)
        # Pad between texts so that no band, and therefore no alignment, can span two of them.
        padding = 3 * self._stride
        sizes = np.diff(offsets)
        padded_starts = offsets[:-1] + padding * np.arange(len(sizes)) + 2 * self._reach
        text = np.full(
            len(code_points) + padding * len(sizes) + 4 * self._reach,
            _NULL_CODE_POINT,
            np.uint32,
        )
        for padded_start, start, size in zip(
            padded_starts.tolist(), offsets.tolist(), sizes.tolist()
        ):
            text[padded_start : padded_start + size] = code_points[start : start + size]

        def get_text_indices(matches: np.ndarray) -> np.ndarray:
            return np.searchsorted(padded_starts, matches[:, 3] - 1, "right") - 1

        best = np.empty((0, 4), np.int64)
        for bands in (
            bands
            for index in self._indexes
            for bands in self._promising_bands(text, index)
        ):
            for start in range(0, len(bands), _BAND_BATCH_SIZE):
                matches = np.concatenate(
                    [best, self._align(text, bands[start : start + _BAND_BATCH_SIZE])]
                )
                matches = matches[np.lexsort((matches[:, 2], matches[:, 1]))]
                best = matches[
                    np.unique(
                        get_text_indices(matches) << 32 | matches[:, 0],
                        return_index=True,
                    )[1]
                ]
        text_indices = get_text_indices(best)

        def to_source_positions(positions: np.ndarray) -> np.ndarray:
            return source_positions[
                offsets[text_indices]
                + np.clip(
                    positions - padded_starts[text_indices], 0, sizes[text_indices] - 1
                )
            ]

        return PassageMatches(
            text_indices,
            best[:, 0],
            best[:, 1],
            to_source_positions(best[:, 2]),
            to_source_positions(best[:, 3] - 1) + 1,
        )
