"""Token files for training: token ids sorted by `doc_id` and Huffman-coded using corpus-wide frequencies.

Each file is self-contained. Integers are little-endian, and the sections appear in this order:

| Section | Type | Contents |
|---|---|---|
| header | 8 bytes, 5 x int64 | `MAGIC`; tokens in earlier files; documents; blocks; tokens per block; vocabulary size |
| documents | 3 x int64 each | `doc_id`, token count, encoded size in bytes |
| checkpoints | int64 per block | bit offset of the block within its document's encoded data |
| code lengths | uint8 per token id | length of the id's canonical Huffman code; 0 if the id is unused |
| validity | uint8 per document | 0 if its `doc_id` is null |
| data | bytes | each document's encoded tokens, padded to a byte boundary |

The checkpoints let any block be decoded independently. See `shards` for range partitioning and the commit protocol.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from platewatch.llm import arrays, shards
from platewatch.llm.batches import (
    SLICE_SIZE,
    Columns,
    map_batches,
    map_slices,
    sanitize_text,
)
from platewatch.llm.huffman import (
    CanonicalHuffmanCode,
    compute_block_sizes,
    compute_code_lengths,
)
from platewatch.llm.pieces import PieceCache, assemble_ids, split_pieces
from platewatch.llm.vocabulary import TokenizerFile, pre_tokenize, bytes_to_unicode
from platewatch.session import materialize

MAGIC = b"PWTOKS01"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_HEADER = struct.Struct("<8s5q")
_BYTES_PER_DOCUMENT, _BYTES_PER_BLOCK = 25, 8


@dataclass(frozen=True)
class TokenFileSettings:
    """Storage settings for token files.

    `max_code_bits` limits the Huffman code length, which bounds the size of the decoding table. A file holds at most
    `file_bytes` of document data, or a single oversized document. Shards hold about `shard_tokens` tokens each, or
    fewer if needed to reach `min_shards`.
    """

    max_code_bits: int = 18
    block_tokens: int = 256
    file_bytes: int = 64 * 2**20
    shard_tokens: int = 2**30
    min_shards: int = 32


class LibraryEncoder:
    """Encoder backed by the `tokenizers` library, with a cache so each distinct piece is tokenized only once."""

    def __init__(self, definition_json: str) -> None:
        tokenizer = Tokenizer.from_str(definition_json)
        self._tokenize = tokenizer.model.tokenize
        self._special = {
            token.content.encode(): token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._packed_ids: PieceCache[bytes] = PieceCache()

    def _encode_piece(self, piece: bytes) -> bytes:
        if piece in self._special:
            return array("i", [self._special[piece]]).tobytes()
        return array(
            "i",
            [
                token.id
                for pre_token in pre_tokenize(piece)
                for token in self._tokenize(bytes_to_unicode(pre_token))
            ],
        ).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        pieces = split_pieces(texts, self._special)
        return assemble_ids(
            pieces,
            self._packed_ids.look_up(pieces.distinct, partial(map, self._encode_piece)),
        )


def _tokenize_documents(
    documents: DataFrame, tokenizer_file: TokenizerFile, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    get_encoder = tokenizer_file.on_workers(documents.sparkSession, LibraryEncoder)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = get_encoder().encode(batch["text"])
        ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        return (
            batch["doc_id"],
            np.diff(offsets),
            arrays.to_binary_array(ids_with_eos, offsets),
        )

    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    return map_slices(
        texts, "text", tokenize_batch, "doc_id bigint, n_tokens bigint, ids binary"
    )


def _count_token_ids(
    tokens: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return the corpus-wide frequency of each token id. Each task pre-aggregates to one row per distinct id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for ids in (
            arrays.flatten_bytes(batch["ids"])[0].view(id_dtype) for batch in batches
        ):
            for start in range(0, len(ids), SLICE_SIZE):
                counts += np.bincount(
                    ids[start : start + SLICE_SIZE], minlength=vocab_size
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(tokens.select("ids"), count_partition, "id int, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _write_file(
    writer: shards.ShardWriter,
    batches: list[pa.RecordBatch],
    start_offset: int,
    code_lengths: np.ndarray,
    block_tokens: int,
) -> int:
    """Write encoded documents to a single file and return the global token offset of the next file."""
    doc_ids = pa.chunked_array([batch["doc_id"] for batch in batches])
    n_tokens = np.concatenate([batch["n_tokens"].to_numpy() for batch in batches])
    n_bytes = np.concatenate(
        [np.diff(arrays.get_offsets(batch["data"])) for batch in batches]
    )
    checkpoints = np.concatenate(
        [batch["checkpoints"].flatten().to_numpy() for batch in batches]
    )
    writer.write(
        _HEADER.pack(
            MAGIC,
            start_offset,
            len(doc_ids),
            len(checkpoints),
            block_tokens,
            len(code_lengths),
        ),
        len(doc_ids),
    )
    writer.write(
        np.column_stack([doc_ids.fill_null(0).to_numpy(), n_tokens, n_bytes])
        .astype("<i8")
        .tobytes()
    )
    writer.write(checkpoints.astype("<i8").tobytes())
    writer.write(code_lengths.tobytes())
    writer.write(doc_ids.is_valid().to_numpy().tobytes())
    for batch in batches:
        writer.write(arrays.flatten_bytes(batch["data"])[0].data)
    writer.roll()
    return start_offset + int(n_tokens.sum())


def _group_batches_by_file(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Greedily pack consecutive encoded documents into groups that each fit in one file."""
    pending, remaining_bytes = [], file_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = arrays.get_offsets(
                batch["data"]
            ) + _BYTES_PER_BLOCK * arrays.get_offsets(batch["checkpoints"])
            cumulative_bytes += (
                _BYTES_PER_DOCUMENT * np.arange(len(cumulative_bytes))
                - cumulative_bytes[0]
            )
            n_rows = max(
                int(np.searchsorted(cumulative_bytes, remaining_bytes, "right")) - 1,
                0 if pending else 1,
            )
            pending = [*pending, batch[:n_rows]]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows]
            batch = batch[n_rows:]
            if batch.num_rows:
                yield pending
                pending, remaining_bytes = [], file_bytes
    yield pending


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    settings: TokenFileSettings = TokenFileSettings(),
) -> DataFrame:
    """Tokenize each row's full `text`, append `eos_id`, write the ids in `doc_id` order and return the manifest.

    Texts are tokenized once, and only the compressed data is shuffled. Other columns are ignored. A null or empty
    text yields just `eos_id`. Every row is written: null `doc_id`s sort first, and duplicate `doc_id`s are ordered by
    their encoded bytes. Fails if `output_dir` already has a manifest; a directory from an interrupted run can be reused.
    """
    shards.require_uncommitted(documents.sparkSession, output_dir)
    tokenizer_file = TokenizerFile(tokenizer_path)
    vocab_size = max(tokenizer_file.vocabulary.size, eos_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    tokens = materialize(
        _tokenize_documents(documents, tokenizer_file, eos_id, id_dtype)
    )
    codec = CanonicalHuffmanCode(
        compute_code_lengths(
            _count_token_ids(tokens, vocab_size, id_dtype), settings.max_code_bits
        )
    )

    doc_sizes = materialize(tokens.drop("ids"))
    shard_id = shards.range_shard_id(
        doc_sizes, "doc_id", "n_tokens", settings.shard_tokens, settings.min_shards
    )
    tokens_per_shard = dict(
        sorted(doc_sizes.groupBy(shard_id.alias("shard")).sum("n_tokens").collect())
    )
    shard_offsets = dict(
        zip(tokens_per_shard, accumulate(tokens_per_shard.values(), initial=0))
    )

    def compress_batch(batch: pa.RecordBatch) -> Columns:
        id_bytes, offsets = arrays.flatten_bytes(batch["ids"])
        packed = codec.encode(
            id_bytes.view(id_dtype), offsets // id_dtype.itemsize, settings.block_tokens
        )
        checkpoints = arrays.to_list_array(packed.checkpoints, packed.block_offsets)
        return (
            batch["doc_id"],
            batch["n_tokens"],
            checkpoints,
            arrays.to_binary_array(packed.data, packed.byte_offsets),
        )

    def write_shard(
        writer: shards.ShardWriter, batches: Iterator[pa.RecordBatch]
    ) -> None:
        start_offset = shard_offsets[writer.shard]
        for file_batches in _group_batches_by_file(batches, settings.file_bytes):
            start_offset = _write_file(
                writer, file_batches, start_offset, codec.lengths, settings.block_tokens
            )

    schema = "doc_id bigint, n_tokens bigint, checkpoints array<bigint>, data binary"
    compressed = map_slices(tokens, "ids", compress_batch, schema).withColumn(
        "shard", shard_id
    )
    return shards.write_shards(
        compressed, ["doc_id", "data", "n_tokens"], output_dir, ".tok", write_shard
    )


def parse_token_file(content: bytes) -> Iterator[Columns]:
    """Yield a file's documents as `DOCUMENT_SCHEMA` columns, decoding a bounded number of blocks at a time."""
    magic, start_offset, n_documents, n_blocks, block_tokens, vocab_size = (
        _HEADER.unpack_from(content)
    )
    if magic != MAGIC:
        raise ValueError("this is not a token file")
    section_ends = accumulate(
        [
            _HEADER.size,
            3 * 8 * n_documents,
            _BYTES_PER_BLOCK * n_blocks,
            vocab_size,
            n_documents,
        ]
    )
    _, doc_entries, checkpoints, code_lengths, has_id, data = np.split(
        np.frombuffer(content, np.uint8), list(section_ends)
    )
    doc_ids, n_tokens, n_bytes = doc_entries.view("<i8").reshape(-1, 3).T
    token_offsets = arrays.sizes_to_offsets(n_tokens)
    byte_offsets = arrays.sizes_to_offsets(n_bytes)
    block_sizes, block_offsets = compute_block_sizes(n_tokens, block_tokens)
    bit_offsets = checkpoints.view("<i8") + 8 * np.repeat(
        byte_offsets[:-1], np.diff(block_offsets)
    )
    codec = CanonicalHuffmanCode(code_lengths)
    for start, stop in arrays.iter_chunk_bounds(
        block_offsets, max(1, SLICE_SIZE // block_tokens)
    ):
        blocks = slice(block_offsets[start], block_offsets[stop])
        start_byte = byte_offsets[start]
        ids = codec.decode(
            data[start_byte : byte_offsets[stop]],
            bit_offsets[blocks] - 8 * start_byte,
            block_sizes[blocks],
        )
        yield (
            pa.array(doc_ids[start:stop].copy(), mask=has_id[start:stop] == 0),
            start_offset + token_offsets[start:stop],
            n_tokens[start:stop],
            arrays.to_binary_array(
                ids.astype("<u4", copy=False),
                token_offsets[start : stop + 1] - token_offsets[start],
            ),
        )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
    return shards.read_shards(spark, input_dir, parse_token_file, DOCUMENT_SCHEMA)
