"""Helpers for ragged arrays: strings or lists stored as one flat array plus the start offset of each item."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in an Arrow array, followed by the final end offset."""
    if not len(values):
        return np.zeros(1, np.int64)
    arrow_type = values.type
    is_large = (
        pa.types.is_large_string(arrow_type)
        or pa.types.is_large_binary(arrow_type)
        or pa.types.is_large_list(arrow_type)
    )
    raw_offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return raw_offsets[values.offset :].astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive items with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_per_item(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true elements of `mask` within each item."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def iter_chunk_bounds(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) item indices for chunks of at most `max_elements`. An oversized item gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield start, stop
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all strings, and each string's offset within it."""
    offsets = get_offsets(values)
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and its offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from a flat array and its offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words: `ids` index the `distinct` vocabulary, and `offsets` delimit each text's words."""

    ids: np.ndarray
    distinct: pa.Array
    positions: np.ndarray
    offsets: np.ndarray


def split_words(
    flat: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> TokenizedWords:
    """Split texts into words: maximal runs of elements where `word_mask` is true, never crossing a text boundary."""
    prev_in_word = np.concatenate([[False], word_mask])
    prev_in_word[offsets] = False
    is_word_start = word_mask & ~prev_in_word[:-1]
    positions = np.flatnonzero(is_word_start)
    word_chars = flat[word_mask]
    encoded = to_binary_array(
        word_chars, np.append(np.flatnonzero(is_word_start[word_mask]), len(word_chars))
    ).dictionary_encode()
    return TokenizedWords(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        positions,
        np.searchsorted(positions, offsets),
    )


def is_ascii_space(flat: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space and the control characters from tab to carriage return."""
    return (flat == 0x20) | ((flat >= 0x09) & (flat <= 0x0D))
