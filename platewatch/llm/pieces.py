"""Split texts into pieces that tokenise the same with or without context, so each is tokenised only once."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable
from itertools import pairwise
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from platewatch.llm import arrays

MAX_CACHE_ENTRIES = 340_000
MAX_CACHED_PIECE_BYTES = 48

# Lead bytes of the multi-byte UTF-8 sequences that may encode whitespace.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_VISIBLE_LEAD_BYTE = (np.arange(0x100) > 0x20) & ~np.isin(
    np.arange(0x100), _SPACE_LEAD_BYTES
)

Value = TypeVar("Value")


class Pieces(NamedTuple):
    """Dictionary-encoded pieces of a batch of texts: `numbers` index into `distinct`, and `offsets` delimit texts."""

    numbers: np.ndarray
    distinct: list[bytes]
    offsets: np.ndarray


def _find_special_token_spans(
    flat: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    if not special_tokens:
        return []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    data = flat.tobytes()
    return [
        match.span()
        for start, stop in pairwise(offsets.tolist())
        for match in pattern.finditer(data, start, stop)
    ]


def split_pieces(texts: pa.Array, special_tokens: Collection[bytes]) -> Pieces:
    """Split texts wherever two adjacent bytes guarantee a byte-level pre-token boundary.

    Splits occur after an ASCII letter followed by an ASCII non-letter, and before the last whitespace character
    preceding a visible character (also after it, unless it is a plain space). Most pieces are a single pre-token.
    A special token is always one piece.
    """
    flat, offsets = arrays.flatten_bytes(texts)
    special_spans = _find_special_token_spans(flat, offsets, special_tokens)
    is_boundary = np.zeros(len(flat) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[[boundary for span in special_spans for boundary in span]] = True

    is_last_space = (
        arrays.is_ascii_space(flat[:-1])
        & _IS_VISIBLE_LEAD_BYTE[flat[1:]]
        & ~is_boundary[1:-1]
    )
    is_letter = ((flat | 0x20) >= ord("a")) & ((flat | 0x20) <= ord("z"))
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] |= (is_last_space & (flat[:-1] != 0x20)) | (
        is_letter[:-1] & ~is_letter[1:] & (flat[1:] < 0x80)
    )
    for start, stop in special_spans:
        is_boundary[start + 1 : stop] = False

    boundaries = np.flatnonzero(is_boundary)
    encoded = arrays.to_binary_array(flat, boundaries).dictionary_encode()
    return Pieces(
        encoded.indices.to_numpy(),
        arrays.to_list(encoded.dictionary),
        np.searchsorted(boundaries, offsets),
    )


class PieceCache(Generic[Value]):
    """Bounded cache of computed values for short pieces. The whole cache is cleared when it fills up."""

    def __init__(self, entries: int = MAX_CACHE_ENTRIES) -> None:
        self._entries = entries
        self._known: dict[bytes, Value] = {}

    def look_up(
        self, pieces: list[bytes], compute: Callable[[list[bytes]], Iterable[Value]]
    ) -> list[Value]:
        """Return the value for each piece, passing only the cache misses to `compute`."""
        values = list(map(self._known.get, pieces))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            miss_indices, compute([pieces[i] for i in miss_indices]), strict=True
        ):
            values[i] = value
        if len(self._known) + len(miss_indices) > self._entries:
            self._known.clear()
            miss_indices = range(min(len(pieces), self._entries))
        cacheable_indices = (
            i for i in miss_indices if len(pieces[i]) <= MAX_CACHED_PIECE_BYTES
        )
        self._known.update((pieces[i], values[i]) for i in cacheable_indices)
        return values


def assemble_ids(
    pieces: Pieces, packed_ids: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat token ids and per-text offsets, given the packed 32-bit ids of each distinct piece."""
    flat, offsets = arrays.flatten_bytes(
        pa.array(packed_ids, pa.large_binary()).take(pieces.numbers)
    )
    return flat.view(np.int32), offsets[pieces.offsets] // 4
