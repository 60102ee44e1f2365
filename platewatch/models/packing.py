"""Bit-packing of binned columns into shared bytes, so each pass over the rows moves and counts fewer codes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from platewatch.models.trees import Bins, SplitRouting

BITS_PER_BYTE = 8


class BitPacking:
    """Map each column to a packed column (`line`), a bit offset (`shift`) and a bit width (`bits`).

    A packed column uses at most `max_bits` bits, unless a single column needs more.
    """

    def __init__(self, bins: Bins, max_bits: int = BITS_PER_BYTE):
        self.sizes = bins.sizes
        self.bits = np.array([int(size - 1).bit_length() for size in bins.sizes])
        self.line, self.shift, used_bits = (
            np.zeros_like(self.bits),
            np.zeros_like(self.bits),
            [],
        )
        for column in np.argsort(-self.bits, kind="stable"):
            max_shift = min(max_bits, BITS_PER_BYTE) - self.bits[column]
            packed_column = next(
                (i for i, num_bits in enumerate(used_bits) if num_bits <= max_shift),
                len(used_bits),
            )
            if packed_column == len(used_bits):
                used_bits.append(0)
            self.line[column], self.shift[column] = (
                packed_column,
                used_bits[packed_column],
            )
            used_bits[packed_column] += int(self.bits[column])
        self.cells = [2**num_bits for num_bits in used_bits]
        fields = bins.code, bins.span, 2 ** self.bits[bins.column] - 1
        shifted = (
            (field << self.shift[bins.column]).astype(bins.code.dtype)
            for field in fields
        )
        self.routing = SplitRouting(self.line[bins.column], *shifted)

    def pack(self, codes: np.ndarray) -> np.ndarray:
        """Pack bin codes of shape (columns, rows) into shape (packed columns, rows)."""
        packed = np.zeros((len(self.cells), codes.shape[1]), codes.dtype)
        for column_codes, packed_column, shift in zip(
            codes, self.line, self.shift.tolist()
        ):
            packed[packed_column] |= column_codes << shift
        return packed

    def per_bin(self, histograms: Sequence[np.ndarray]) -> np.ndarray:
        """Convert each packed column's sums by packed code and group into sums by bin and group."""
        sums = []
        for size, packed_column, shift, bits in zip(
            self.sizes, self.line, self.shift.tolist(), self.bits.tolist()
        ):
            histogram = histograms[packed_column]
            if len(histogram) > 2**bits:
                histogram = (
                    histogram.reshape(-1, 2**bits, 2**shift, histogram.shape[1])
                    .sum(axis=0)
                    .sum(axis=1)
                )
            sums.append(histogram[:size])
        return np.concatenate(sums)
