"""Length-limited canonical Huffman coding of sequences split into independently decodable blocks."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from platewatch.llm import arrays

# A code plus its offset of up to seven bits within its first byte must fit in 32 bits.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` from symbol counts. Unused symbols get length 0.

    Uses package-merge (Larmore and Hirschberg, 1990). On equal counts, the smaller symbol never gets a shorter code.
    """
    used_symbols = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_symbols) > 2**max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot be coded in {max_bits} bits, of at most {MAX_CODE_BITS}"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaf_weights = counts[used_symbols].astype(np.int64)
    leaf_masks = []
    weights = leaf_weights[:0]
    for _ in range(max_bits):
        merged_weights = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged_weights, kind="stable")
        weights = merged_weights[order]
        leaf_masks.append(order < len(leaf_weights))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def compute_block_sizes(
    sizes: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into blocks, returning the symbol count of each block and the block offset of each sequence."""
    block_counts = -(-sizes // block_size)
    remaining = np.repeat(sizes, block_counts) - block_size * arrays.concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    return np.minimum(remaining, block_size), arrays.sizes_to_offsets(block_counts)


class EncodedSequences(NamedTuple):
    """Byte-aligned encoded sequences. `checkpoints` holds the bit offset of each block within its sequence."""

    data: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray
    block_offsets: np.ndarray


class CanonicalHuffmanCode:
    """A Huffman code fully defined by its `lengths`. Codes are assigned in ascending order of length, then symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._longest = max(int(lengths.max(initial=0)), 1)
        used_symbols = np.flatnonzero(lengths)
        self._ordered = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        self._shares = 1 << (self._longest - lengths[self._ordered].astype(np.int64))

    @cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered] = arrays.sizes_to_offsets(self._shares)[:-1].astype(
            np.uint64
        ) << (64 - self._longest)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each lookahead bit pattern to its first symbol, packed as `symbol << 5 | length`."""
        entries = (self._ordered << 5 | self.lengths[self._ordered]).astype(np.uint32)
        return np.resize(np.repeat(entries, self._shares), 2**self._longest)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray, block_size: int
    ) -> EncodedSequences:
        """Encode the sequences of `symbols` delimited by `offsets`, most significant bit first."""
        lengths = self.lengths.take(symbols)
        sizes = np.diff(offsets)
        if not lengths.all():
            raise ValueError("a symbol has no code")
        unpadded_offsets = arrays.sizes_to_offsets(lengths)
        byte_offsets = arrays.sizes_to_offsets(
            (np.diff(unpadded_offsets[offsets]) + 7) >> 3
        )
        positions = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[offsets[:-1]], sizes
        )

        # Write each code into a 64-bit window starting at its 32-bit word; the low half spills into the next word.
        windows = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(
            windows,
            positions >> 5,
            self._left_aligned_codes.take(symbols) >> (positions & 31).view(np.uint64),
        )
        words = windows >> 32
        words[1:] |= windows[:-1] & 0xFFFFFFFF

        block_sizes, block_offsets = compute_block_sizes(sizes, block_size)
        block_starts = positions[arrays.sizes_to_offsets(block_sizes)[:-1]]
        checkpoints = block_starts - 8 * np.repeat(
            byte_offsets[:-1], np.diff(block_offsets)
        )
        return EncodedSequences(
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
            block_offsets,
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks starting at the given bit offsets in `data`. Vectorised across blocks, one symbol per step."""
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(np.uint32)
        positions = checkpoints.astype(np.int64)
        n_steps = int(sizes.max(initial=0))
        entries = np.empty((n_steps, len(sizes)), np.uint32)
        for step in range(n_steps):
            lookahead = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            positions += (
                self._table.take(
                    lookahead >> (32 - self._longest), out=entries[step], mode="clip"
                )
                & 31
            )
        return entries.T[np.arange(n_steps) < sizes[:, None]] >> 5
