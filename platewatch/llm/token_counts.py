"""Exact token counts without materialising the tokens.

Most pre-tokens in ordinary text are vocabulary entries. However, an entry does not necessarily encode as a single
token, because a higher-priority merge may split it differently. Each entry is therefore checked once before the job
starts. Pre-tokens that match a verified entry count as one token, and only the rest go through BPE merging.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platewatch.llm import arrays
from platewatch.llm.batches import Columns, sanitize_text, with_arrow_columns
from platewatch.llm.pieces import PieceCache, split_pieces
from platewatch.llm.vocabulary import TokenizerFile, Vocabulary, pre_tokenize

CONTEXT_TOKENS = 1024


def find_self_encoding_tokens(vocabulary: Vocabulary) -> frozenset[bytes]:
    """Return the vocabulary entries that, in isolation, encode to exactly their own token id."""
    return frozenset(
        token
        for token, token_id in vocabulary.ids.items()
        if vocabulary.merge(token) == [token_id]
    )


class TokenCounter:
    """Counts tokens, skipping BPE merges for the entries returned by `find_self_encoding_tokens`."""

    def __init__(self, definition: str, self_encoding_tokens: frozenset[bytes]) -> None:
        self._vocabulary = Vocabulary(definition)
        self._whole = self_encoding_tokens
        self._counts: PieceCache[int] = PieceCache()

    def _count_piece(self, piece: bytes) -> int:
        if piece in self._vocabulary.special:
            return 1
        return sum(
            1 if pre_token in self._whole else len(self._vocabulary.merge(pre_token))
            for pre_token in pre_tokenize(piece)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces = split_pieces(texts, self._vocabulary.special)
        counts = np.array(
            self._counts.look_up(pieces.distinct, partial(map, self._count_piece)),
            np.int64,
        )
        return np.diff(arrays.sizes_to_offsets(counts[pieces.numbers])[pieces.offsets])


def count_tokens(
    documents: DataFrame, tokenizer_path: str | None = None, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and an `over_limit` flag, computed over the full `text`.

    A null text is treated as empty. A special token in the text counts as one token, and none are added. Returns one
    row per input row, including duplicates, and overwrites existing columns of the same name. Does not shuffle.
    """
    tokenizer_file = TokenizerFile(tokenizer_path)
    get_counter = tokenizer_file.on_workers(
        documents.sparkSession,
        TokenCounter,
        find_self_encoding_tokens(tokenizer_file.vocabulary),
    )

    def count_bytes_and_tokens(texts: pa.Array) -> Columns:
        return np.diff(arrays.get_offsets(texts)), get_counter().count(texts)

    counts_df = with_arrow_columns(
        documents,
        sanitize_text("text"),
        count_bytes_and_tokens,
        "n_bytes bigint, n_tokens bigint",
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
