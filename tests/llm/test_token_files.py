"""Test that Huffman codes are optimal and decodable from any checkpoint, and that token files round-trip."""

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest

from platewatch.llm import arrays, queries
from platewatch.llm.huffman import (
    CanonicalHuffmanCode,
    compute_block_sizes,
    compute_code_lengths,
)
from platewatch.llm.token_files import (
    TokenFileSettings,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    library_ids,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import make_df, get_sample_dir, collect_sorted_tuples


@pytest.mark.parametrize("max_bits", [3, 4, 5])
@pytest.mark.parametrize(
    "counts",
    [[1, 1, 2, 3, 5, 80], [4, 4, 4, 4, 4], [1, 10, 100, 1000, 10**4, 10**5], [3, 9]],
)
def test_length_limited_codes_are_optimal(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    min_cost = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits)
    assert (lengths[0], lengths[1:] @ counts, (0.5 ** lengths[1:]).sum()) == (
        0,
        min_cost,
        1,
    )
    assert lengths.max() <= max_bits


def test_code_lengths_with_zero_one_or_too_many_symbols():
    assert compute_code_lengths(np.array([0, 7, 0]), 4).tolist() == [0, 1, 0]
    assert compute_code_lengths(np.array([0, 0]), 4).tolist() == [0, 0]
    with pytest.raises(ValueError, match="5 symbols"):
        compute_code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    packed = CanonicalHuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.array([0, 1, 2, 3]), np.array([0, 4]), 3
    )
    assert (
        "".join(map(str, np.unpackbits(packed.data)))
        == "10" + "0" + "110" + "111" + "0000000"
    )
    assert packed.checkpoints.tolist() == [0, 6]


@pytest.mark.parametrize("max_bits", [6, 24])
def test_blocks_decode_independently(max_bits):
    rng = np.random.default_rng(1)
    sizes = np.array([0, 1, 7, 8, 0, 300, 14])
    symbols = rng.integers(0, 40, sizes.sum())
    code = CanonicalHuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    packed = code.encode(symbols, arrays.sizes_to_offsets(sizes), 7)
    block_sizes, _ = compute_block_sizes(sizes, 7)
    bit_offsets = packed.checkpoints + 8 * np.repeat(
        packed.byte_offsets[:-1], np.diff(packed.block_offsets)
    )
    order = rng.permutation(len(bit_offsets))
    blocks = np.split(symbols, np.cumsum(block_sizes))
    decoded = code.decode(packed.data, bit_offsets[order], block_sizes[order])
    assert decoded.tolist() == np.concatenate([blocks[i] for i in order]).tolist()


def test_edge_case_rows_round_trip_in_order_regardless_of_partitioning(spark, tmp_path):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        (50, "twice"),
        (50, "twice"),
    ]
    rows += [(10**15 + i, generate_text(i, 300)) for i in range(40)]
    docs_df = add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", reversed(rows)), "ids", "shard"
    )
    settings = TokenFileSettings(block_tokens=64, file_bytes=4000, min_shards=100)
    manifests = [
        collect_sorted_tuples(
            write_token_files(
                docs_df.repartition(num_partitions),
                str(tmp_path / f"in {num_partitions}"),
                70_000,
                settings=settings,
            )
        )
        for num_partitions in (1, 2)
    ]
    assert manifests[0] == manifests[1]
    assert (
        len({shard for _, shard, *_ in manifests[0]})
        > 1
        < max(part for _, _, part, *_ in manifests[0])
    )
    assert not list(Path(tmp_path).rglob("*.tmp"))

    expected_ids = [[*library_ids(text), 70_000] for _, text in rows]
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path / "in 2")).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, expected_ids[:-1]), initial=0)
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows
    ] == expected_ids


def test_query_matches_reference_tokenizer_on_sample_data(spark):
    expected, start = [], 0
    for row in sorted(
        read_sample_rows("documents", "sf0.001"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*library_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        collect_sorted_tuples(
            queries.stored_token_ids(spark, get_sample_dir("sf0.001"))
        )
        == expected
    )
