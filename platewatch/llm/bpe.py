"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*, meaning that
their concatenated text encodes to the same two tokens (van Antwerpen and Neubeck, 2024). The encoder therefore never
applies merges. It picks the longest token compatible with the previous one and backtracks when there is none.

Output matches the `tokenizers` library without added special tokens; a special token string inside a text is
encoded as its special id. Each input row produces one output row, including duplicates. Other columns pass through,
and an output column overwrites an input column of the same name. No shuffle is required.
"""

from __future__ import annotations

from array import array
from functools import partial
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from platewatch.llm import arrays
from platewatch.llm.batches import (
    SLICE_SIZE,
    Columns,
    sanitize_text,
    with_arrow_columns,
)
from platewatch.llm.pieces import PieceCache, assemble_ids, split_pieces
from platewatch.llm.vocabulary import TokenizerFile, Vocabulary, pre_tokenize

# Size limit for the pair compatibility and piece caches. The full pair table has billions of cells, so it is filled lazily.
MAX_TABLE_ENTRIES = 170_000

# Token ids and decoded texts use several times the memory of the input text, in addition to the lookup tables.
_SLICE_SIZE = SLICE_SIZE // 2
_NO_TOKEN = -1


class BpeCodec:
    """BPE encoder and decoder, with the lookup tables for one vocabulary."""

    def __init__(self, definition: str) -> None:
        vocabulary = Vocabulary(definition)
        self._special = vocabulary.special
        self._merges = vocabulary.merges
        self._size = vocabulary.size
        texts = [b""] * (vocabulary.size + 1)
        for text, token in (vocabulary.ids | vocabulary.special).items():
            texts[token] = text
        # The Arrow array serves as the offset table: contiguous token bytes plus a start offset for each id.
        self._texts = pa.array(texts, pa.large_binary())
        self._lengths = [len(text) for text in texts]

        # Only tokens reachable through merges may be matched. Record the (rank, left, right) merge that produces each.
        self._births = {
            token: (-1, _NO_TOKEN, _NO_TOKEN) for token in vocabulary.byte_ids
        }
        for (left, right), (rank, token) in vocabulary.merges.items():
            if (
                left in self._births
                and right in self._births
                and self._stay_apart(left, right, rank)
            ):
                self._births[token] = rank, left, right
        reachable = {texts[token]: token for token in self._births}
        self._shorter = [_NO_TOKEN] * vocabulary.size
        self._matcher = ahocorasick.Automaton()
        for text, token in reachable.items():
            self._matcher.add_word(text.decode("latin-1"), (len(text) - 1, token))
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable),
                _NO_TOKEN,
            )
        self._matcher.make_automaton()
        self._compatible: dict[int, bool] = {}
        self._packed_ids: PieceCache[bytes] = PieceCache(MAX_TABLE_ENTRIES)

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary between two adjacent tokens.

        Undoes the merges of both tokens in reverse order, checking the pair at the boundary at each step.
        """
        while True:
            boundary_merge = self._merges.get((left, right))
            if boundary_merge and boundary_merge[0] < rank_limit:
                return False
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._births[left],
                self._births[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # On equal ranks the leftmost merge applies first, which here is the one crossing the boundary.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True

    def encode_pre_token(self, pre_token: bytes) -> list[int]:
        """Encode one pre-token. Runs in linear time because each position is backtracked from at most once."""
        size = len(pre_token)
        lengths = self._lengths
        prefix_tokens = self._shorter
        pair_cache = self._compatible
        longest_match = [_NO_TOKEN] * (size + 1)
        for last_index, (distance_to_start, token) in self._matcher.iter(
            pre_token.decode("latin-1")
        ):
            longest_match[last_index - distance_to_start] = token
        is_dead_end = bytearray(size + 1)
        tokens: list[int] = []
        position, token = 0, longest_match[0]
        while position < size:
            if token == _NO_TOKEN:
                is_dead_end[position] = True
                position -= lengths[tokens[-1]]
                token = prefix_tokens[tokens.pop()]
                continue
            end = position + lengths[token]
            is_valid = not is_dead_end[end]
            if is_valid and tokens:
                pair_key = tokens[-1] * self._size + token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    if len(pair_cache) >= MAX_TABLE_ENTRIES:
                        pair_cache.clear()
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = prefix_tokens[token]
        return tokens

    def _encode_piece(self, piece: bytes) -> bytes:
        if piece in self._special:
            return array("i", [self._special[piece]]).tobytes()
        return b"".join(
            [
                array("i", self.encode_pre_token(pre_token))
                for pre_token in pre_tokenize(piece)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces = split_pieces(texts, self._special)
        packed_ids = self._packed_ids.look_up(
            pieces.distinct, partial(map, self._encode_piece)
        )
        return arrays.to_list_array(*assemble_ids(pieces, packed_ids))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
        starts = arrays.get_offsets(id_lists)
        data, offsets = arrays.flatten_bytes(
            self._texts.take(np.where((ids >= 0) & (ids < self._size), ids, self._size))
        )
        binary_texts = arrays.to_binary_array(data, offsets[starts - starts[0]])
        try:
            return binary_texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    text.decode(errors="replace")
                    for text in arrays.to_list(binary_texts)
                ],
                pa.string(),
            )


def encode(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a `token_ids` column encoding the full `text`. Null or empty text yields an empty list."""
    get_codec = TokenizerFile(tokenizer_path).on_workers(
        documents.sparkSession, BpeCodec
    )
    return with_arrow_columns(
        documents,
        sanitize_text("text"),
        lambda texts: [get_codec().encode(texts)],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a `decoded` column with the text of `token_ids`, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = TokenizerFile(tokenizer_path).on_workers(
        encoded_df.sparkSession, BpeCodec
    )
    ids = coalesce(col("token_ids"), F.array())
    return with_arrow_columns(
        encoded_df,
        ids,
        lambda id_lists: [get_codec().decode(id_lists)],
        "decoded string",
    )


def round_trip(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute `decode(encode(documents))` in a single pass through the Python workers."""
    get_codec = TokenizerFile(tokenizer_path).on_workers(
        documents.sparkSession, BpeCodec
    )

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = get_codec().encode(texts)
        return ids, get_codec().decode(ids)

    schema = "token_ids array<int>, decoded string"
    return with_arrow_columns(
        documents, sanitize_text("text"), encode_and_decode, schema, _SLICE_SIZE
    )
