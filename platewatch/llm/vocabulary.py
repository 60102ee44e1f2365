"""Byte-level BPE vocabularies in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Generic, TypeVar

from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 * 2**20

Tool = TypeVar("Tool")

# The file maps each byte to one character: printable Latin-1 bytes to themselves, the rest sequentially from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
_BYTE_ALPHABET = "".join(
    map(
        chr,
        sorted(
            [*_PRINTABLE_BYTES, *_CODE_POINT_TO_BYTE],
            key=lambda code_point: _CODE_POINT_TO_BYTE.get(code_point, code_point),
        ),
    )
)

_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


def bytes_to_unicode(token: bytes) -> str:
    """Convert bytes to the byte-level string representation used by the tokenizer file and model."""
    return codecs.charmap_decode(token, "strict", _BYTE_ALPHABET)[0]


def _unicode_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def pre_tokenize(piece: bytes) -> list[bytes]:
    """Split text into pre-tokens, the spans within which BPE merges apply.

    Anything but a plain word goes to the library's pre-tokenizer, because its Unicode version defines what a letter is.
    """
    text = piece.decode()
    if text.removeprefix(" ").isalpha():
        return [piece]
    return [
        _unicode_to_bytes(pre_token)
        for pre_token, _ in _PRE_TOKENIZER.pre_tokenize_str(text)
    ]


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token.get(option)
            for token in definition.get("added_tokens", ())
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, prefix space, affixes or dropout"
        )


class Vocabulary:
    """A BPE vocabulary: token `ids`, `special` tokens that bypass merging, and `merges` as (left, right) -> (rank, id)."""

    def __init__(self, definition_json: str) -> None:
        definition = json.loads(definition_json)
        _check_supported(definition)
        added_tokens = {
            token["content"]: token["id"]
            for token in definition.get("added_tokens", ())
        }
        vocab = definition["model"]["vocab"]
        self.special = {
            content.encode(): token_id for content, token_id in added_tokens.items()
        }
        self.ids = {
            _unicode_to_bytes(token): token_id
            for token, token_id in vocab.items()
            if token not in added_tokens
        }
        self.size = max([*vocab.values(), *added_tokens.values()]) + 1
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(definition["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.byte_ids = [self.ids.get(bytes([byte])) for byte in range(0x100)]
        if None in self.byte_ids:
            raise ValueError("a byte-level vocabulary must have a token for every byte")

    def merge(self, pre_token: bytes) -> list[int]:
        """Encode a pre-token with standard BPE: apply the lowest-rank merge, leftmost first, until none applies."""
        merges, n_bytes = self.merges, len(pre_token)
        tokens: list[int | None] = [*map(self.byte_ids.__getitem__, pre_token), None]
        next_pos = list(range(1, n_bytes + 2))
        prev_pos = list(range(-1, n_bytes))
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(merges.get, zip(tokens, tokens[1:])))
            if merge
        ]
        heapify(heap)
        while heap:
            merge, pos = heappop(heap)
            right_pos = next_pos[pos]
            if merges.get((tokens[pos], tokens[right_pos])) is not merge:
                continue
            tokens[pos], tokens[right_pos] = merge[1], None
            new_right_pos = next_pos[pos] = next_pos[right_pos]
            prev_pos[new_right_pos] = pos
            if pos and (new_merge := merges.get((tokens[prev_pos[pos]], merge[1]))):
                heappush(heap, (new_merge, prev_pos[pos]))
            if new_merge := merges.get((merge[1], tokens[new_right_pos])):
                heappush(heap, (new_merge, pos))
        return [token for token in tokens if token is not None]


@dataclass(frozen=True)
class _LazyFactory(Generic[Tool]):
    """Broadcast wrapper that builds an object lazily. Workers cache it only while their tasks use the broadcast."""

    build: Callable[..., Tool]
    arguments: tuple

    @cached_property
    def tool(self) -> Tool:
        return self.build(*self.arguments)


class TokenizerFile:
    """A tokenizer file, by default `DEFAULT_FILE` in `$TOKENIZER_DIR`. It only needs to exist on the driver."""

    def __init__(self, path: str | None = None) -> None:
        file_path = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        if file_path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{file_path} is too large for a tokenizer file")
        self.definition = file_path.read_text(encoding="utf-8")
        _check_supported(json.loads(self.definition))

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary parsed from the file."""
        return Vocabulary(self.definition)

    def on_workers(
        self, spark: SparkSession, factory: Callable[..., Tool], *args: object
    ) -> Callable[[], Tool]:
        """Return a getter that tasks call for `factory(definition, *args)`, built once per Python worker and stage."""
        broadcast_factory = spark.sparkContext.broadcast(
            _LazyFactory(factory, (self.definition, *args))
        )
        return lambda: broadcast_factory.value.tool
