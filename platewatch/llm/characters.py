"""Convert texts to code point arrays, with case folding and Unicode normalisation."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewatch.llm.arrays import flatten_bytes, sizes_to_offsets

UTF_32 = "utf-32-le"
SPACE = ord(" ")


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offset of each text."""
    concatenated = str(flatten_bytes(texts)[0].data, "utf-8")
    return np.frombuffer(concatenated.encode(UTF_32), np.uint32), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def _fold_char(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return SPACE
    folded = unicodedata.normalize("NFKC", character).casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


@cache
def _get_folding_table() -> np.ndarray:
    """Return the lazily populated folding table, where 0 marks a code point that has not been seen yet."""
    return np.zeros(sys.maxunicode + 1, np.uint32)


def fold_code_points(code_points: np.ndarray) -> np.ndarray:
    """Normalise and case-fold letters, marks and digits, and replace every other character with a space."""
    table = _get_folding_table()
    folded = table[code_points]
    if folded.all():
        return folded
    for code_point in np.unique(code_points[folded == 0]).tolist():
        table[code_point] = _fold_char(chr(code_point))
    return table[code_points]
