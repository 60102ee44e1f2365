"""Hashed word shingle sets, and lower bounds on the number of shingles unique to each set."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from platewatch.llm import arrays
from platewatch.llm.batches import (
    Columns,
    map_groups,
    map_slices,
    sanitize_text,
    with_arrow_columns,
)

SET_IDENTITY_COLUMNS = ("n_shingles", "set_key", "set_check")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLE_OWNERS = 0


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, and the per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `width` words yields a
    single shingle of all its words, and a text with no words yields none.
    """
    flat, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    words = arrays.split_words(flat, offsets, ~arrays.is_ascii_space(flat))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, arrays.to_list(words.distinct)), np.uint64
    )

    # Zero-pad each text so that windows never cross into the next one and short texts still fill a window.
    n_words = np.diff(words.offsets)
    padded_offsets = arrays.sizes_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[words.ids]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes += padded[shift : shift + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(29)

    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    hashes = window_hashes[arrays.concat_ranges(padded_offsets[:-1], n_windows)].view(
        np.int64
    )
    offsets = arrays.sizes_to_offsets(n_windows)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _compute_set_identities(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each set's size and the two 64-bit halves of its 128-bit digest."""
    digests = b"".join(
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in pairwise(offsets.tolist())
    )
    set_keys, set_checks = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return np.diff(offsets), set_keys, set_checks


def with_set_identity(
    documents: DataFrame, width: int, shingles: bool = False
) -> DataFrame:
    """Add the `SET_IDENTITY_COLUMNS`, which fingerprint each shingle set, and optionally the `shingles` array."""

    def compute_columns(texts: pa.Array) -> Columns:
        sets = compute_shingle_sets(texts, width)
        return (
            [*_compute_set_identities(*sets), arrays.to_list_array(*sets)]
            if shingles
            else _compute_set_identities(*sets)
        )

    schema = (
        ", ".join(f"{name} bigint" for name in SET_IDENTITY_COLUMNS)
        + ", shingles array<bigint>" * shingles
    )
    return with_arrow_columns(documents, sanitize_text("text"), compute_columns, schema)


def _find_sole_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and, for each, the key of the only set containing it or `_MULTIPLE_OWNERS`."""
    codes, distinct_shingles = pd.factorize(shingles)
    sole_owners = np.empty(len(distinct_shingles), np.int64)
    sole_owners[codes] = owners
    sole_owners[codes[sole_owners[codes] != owners]] = _MULTIPLE_OWNERS
    return distinct_shingles, sole_owners


def _pack_by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Columns:
    """Pack values into one row of arrays per bucket, which is far cheaper to shuffle than one row per element."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    sorted_buckets = buckets[order]
    bucket_starts = np.flatnonzero(np.diff(sorted_buckets, prepend=-1))
    return [
        sorted_buckets[bucket_starts],
        *(
            arrays.to_list_array(column[order], np.append(bucket_starts, len(order)))
            for column in columns
        ),
    ]


def _unpack_columns(group: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(group[name]).to_numpy() for name in names]


def unique_shingle_lower_bounds(
    documents: DataFrame, width: int, total_shingles: int, bucket_size: int
) -> DataFrame:
    """Return, per `set_key`, a lower bound `n_private` on the number of its shingles that occur in no other set.

    Only shingles with a non-negative hash are counted, and only 32 bits are compared within a bucket. Both shortcuts
    can only lower the count, so filtering on it causes no false negatives. Shingles are deduplicated within each
    slice before the shuffle.
    """
    num_buckets = total_shingles // (2 * bucket_size) + 1

    def build_postings(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = compute_shingle_sets(batch["text"], width)
        sizes, set_keys, _ = _compute_set_identities(hashes, offsets)
        is_sampled = hashes >= 0
        distinct_shingles, owners = _find_sole_owners(
            hashes[is_sampled], np.repeat(set_keys, sizes)[is_sampled]
        )
        return _pack_by_bucket(
            (distinct_shingles >> 32) % num_buckets,
            distinct_shingles.astype(np.int32),
            owners,
        )

    def count_unique_shingles(group: pa.Table) -> Columns:
        _, owners = _find_sole_owners(*_unpack_columns(group, "shingles", "owners"))
        set_keys, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return _pack_by_bucket(
            set_keys % num_buckets, set_keys, counts.astype(np.int32)
        )

    def sum_partial_counts(group: pa.Table) -> Columns:
        owners, counts = _unpack_columns(group, "owners", "counts")
        codes, set_keys = pd.factorize(owners)
        return set_keys, np.bincount(codes, counts).astype(np.int64)

    texts_df = documents.select(sanitize_text("text").alias("text"))
    postings_df = map_slices(
        texts_df,
        "text",
        build_postings,
        "bucket bigint, shingles array<int>, owners array<bigint>",
    )
    partial_counts_df = map_groups(
        postings_df,
        "bucket",
        count_unique_shingles,
        "bucket bigint, owners array<bigint>, counts array<int>",
    )
    return map_groups(
        partial_counts_df,
        "bucket",
        sum_partial_counts,
        "set_key bigint, n_private bigint",
    )
