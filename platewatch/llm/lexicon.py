"""Fuzzy matching of words against a lexicon by edit distance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from platewatch.llm import arrays

MAX_EDITS = 2
# Automaton states are 32-bit masks with one bit per prefix of the word.
MAX_TERM_LENGTH = 31 - MAX_EDITS
NO_TERM = -1


def max_edits_for_length(length: int) -> int:
    """Return the maximum edit distance for a term of this length. Short terms get less, to avoid false positives."""
    return 0 if length < 5 else 1 if length < 9 else MAX_EDITS


@dataclass(slots=True)
class _TrieNode:
    """A trie node, with the index of the `term` ending here, if any, and the maximum edit `budget` in its subtree."""

    children: dict[int, _TrieNode] = field(default_factory=dict)
    term: int = NO_TERM
    budget: int = 0


class LexiconTrie:
    """A trie of terms, traversed with the Levenshtein automata of a whole batch of words at once.

    Each automaton uses bit-parallel simulation (Wu and Manber, 1992): bit i of its state for e edits is set if the
    path from the root is within e edits of the word's first i letters. An edit is an insertion, deletion, substitution
    or adjacent transposition. Automata with an empty state are pruned, so few reach the deeper nodes.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} letters")
        alphabet = {
            letter: letter_id
            for letter_id, letter in enumerate(sorted(set("".join(terms))), 1)
        }
        self._letter_numbers = np.zeros(
            max(map(ord, alphabet), default=0) + 2, np.int32
        )
        self._letter_numbers[list(map(ord, alphabet))] = list(alphabet.values())
        self._reachable_lengths = np.zeros(MAX_TERM_LENGTH + MAX_EDITS + 2, bool)
        self._root = _TrieNode()
        for term_id, term in enumerate(terms):
            node = self._root
            budget = max_edits_for_length(len(term))
            self._reachable_lengths[len(term) - budget : len(term) + budget + 1] = True
            for letter in term:
                node = node.children.setdefault(alphabet[letter], _TrieNode())
                node.budget = max(node.budget, budget)
            node.term = term_id
        self._n_letters = len(alphabet) + 1

    def match(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term within that term's edit budget (the first on ties) and its edit distance."""
        lengths = np.diff(offsets)
        term_ids = np.full(len(lengths), NO_TERM)
        distances = np.full(len(lengths), MAX_EDITS + 1)
        candidates = np.flatnonzero(self._reachable_lengths.take(lengths, mode="clip"))
        batch_size = max(1, 2**22 // self._n_letters)
        for start in range(0, len(candidates), batch_size):
            word_ids = candidates[start : start + batch_size]
            letters = self._letter_numbers.take(
                code_points[arrays.concat_ranges(offsets[word_ids], lengths[word_ids])],
                mode="clip",
            )
            term_ids[word_ids], distances[word_ids] = self._walk(
                letters, lengths[word_ids]
            )
        return term_ids, distances

    def _walk(
        self, letters: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_words = len(lengths)
        position_bits = (
            2 << arrays.concat_ranges(np.zeros(n_words, int), lengths)
        ).astype(np.uint32)
        letter_masks = np.zeros(self._n_letters * n_words, np.uint32)
        np.add.at(
            letter_masks,
            letters * n_words + np.repeat(np.arange(n_words), lengths),
            position_bits,
        )
        letter_masks = letter_masks.reshape(-1, n_words)
        accept_masks = (1 << lengths).astype(np.uint32)
        term_ids = np.full(n_words, NO_TERM)
        distances = np.full(n_words, MAX_EDITS + 1)

        def update_best_matches(
            term_id: int, word_ids: np.ndarray, states: np.ndarray
        ) -> None:
            is_accepting = (states & accept_masks[word_ids]) != 0
            is_match = is_accepting[-1]
            word_ids = word_ids[is_match]
            min_edits = is_accepting[:, is_match].argmax(axis=0)
            is_better = (min_edits < distances[word_ids]) | (
                (min_edits == distances[word_ids]) & (term_id < term_ids[word_ids])
            )
            term_ids[word_ids[is_better]], distances[word_ids[is_better]] = (
                term_id,
                min_edits[is_better],
            )

        initial_states = np.array(
            [[(2 << n_edits) - 1] for n_edits in range(MAX_EDITS + 1)], np.uint32
        )
        initial_automata = (
            np.arange(n_words),
            np.tile(initial_states, n_words),
            np.zeros((MAX_EDITS, n_words), np.uint32),
        )
        stack = [(*edge, 1, initial_automata) for edge in self._root.children.items()]
        while stack:
            letter, node, depth, (word_ids, states, transpositions) = stack.pop()
            match_mask = letter_masks[letter].take(word_ids)
            prev_states = states[: node.budget + 1]
            shifted = prev_states << 1
            next_states = shifted & match_mask
            next_states[1:] |= (
                prev_states[:-1]
                | shifted[:-1]
                | (transpositions[: node.budget] & (match_mask << 1))
            )
            for n_edits in range(node.budget):
                next_states[n_edits + 1] |= next_states[n_edits] << 1
            active = np.flatnonzero(next_states[-1] != 0)
            if not len(active):
                continue
            word_ids, next_states = word_ids[active], next_states.take(active, axis=1)
            if node.term != NO_TERM:
                update_best_matches(
                    node.term, word_ids, next_states[: max_edits_for_length(depth) + 1]
                )
            active_automata = (
                word_ids,
                next_states,
                (prev_states[:-1].take(active, axis=1) << 2) & match_mask[active],
            )
            stack += [
                (*edge, depth + 1, active_automata) for edge in node.children.items()
            ]
        return term_ids, distances
