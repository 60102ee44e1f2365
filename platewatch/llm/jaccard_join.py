"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join is size-aware (Deng, Tao and Li, 2018):

1. Identical shingle sets are deduplicated, and sets with too many unique shingles to match are pruned.
2. Shingles are sorted by ascending frequency. Similar sets must overlap in their *prefixes* (prefix filtering).
3. Small sets enumerate the fixed-size subsets of their prefix and join on those subsets. Large sets probe an
   inverted index with their prefix. The size boundary between the two minimizes the estimated cost.
4. Candidates are verified by computing exact overlaps.

The index references *blocks* of similar sets rather than individual sets, and each task compares one block pair. A
large near-duplicate cluster is therefore spread over tasks of bounded size, and its pairs are never materialized as
rows. Its closest members skip pairwise comparison altogether: see `_build_clique_forest` when link counts are
needed, and `_build_star_forest` when only the groups are. A *link* is a pair that meets the similarity threshold.

Input rows require `doc_id` and `text`; other columns are ignored. Null or blank text produces an empty set, which
matches nothing. Rows with the same `doc_id` are treated as one document, represented by the row with the most
shingles. Rows with a null `doc_id` are never linked. Shingles are compared by hashes of at least 58 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import factorial, prod
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from platewatch.llm import arrays
from platewatch.llm.batches import Columns, map_batches
from platewatch.llm.components import connected_components, find_local_components
from platewatch.llm.shingles import (
    SET_IDENTITY_COLUMNS,
    unique_shingle_lower_bounds,
    with_set_identity,
)
from platewatch.llm.tables import quoted_column_names, exclude_documents
from platewatch.operators.rows import union_all
from platewatch.operators.skew import join_lookup, join_measured, semi_join_keys
from platewatch.session import materialize

# A shingle's rank packs log2 of its frequency into the high bits and this many hash bits into the low bits.
_HASH_BITS = 58
_MAX_FREQUENCY_CLASS = 31
# Sets of this size or larger always probe the index, since they would generate tens of thousands of subsets.
_MAX_SIZE_BOUNDARY = 1024
# Buckets with fewer blocks produce too few block pairs to be worth pre-clustering.
_HOT_BUCKET_MIN_BLOCKS = 4
# Near duplicates rarely miss this many consecutive core shingles. Those that do fall back to regular comparison.
_MAX_NEARBY_BUCKETS = 16
_MAX_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class JoinSettings:
    """Join configuration. Documents link if their `width`-word shingles have similarity >= `percent` / 100.

    The remaining settings affect performance only: the size of the enumerated subsets, the set size at which index
    probing starts (None selects it by cost), the average block size limits, and the shingles counted per task at once.
    """

    width: int = 5
    percent: int = 80
    subset_size: int = 2
    boundary: int | None = None
    block_sets: int = 1024
    block_shingles: int = 2**19
    bucket_shingles: int = 2**21

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.width, self.subset_size) < 1:
            raise ValueError(
                "percent must be from 1 to 100, and width and subset_size positive"
            )

    def least_overlap(self) -> Column:
        """Return the minimum number of shingles a set must share with another to meet the threshold."""
        return call_function("div", col("n_shingles") * self.percent + 99, lit(100))

    def prefix(self, min_shared: int = 1) -> Column:
        """Return the prefix of `ranked` guaranteed to contain the first `min_shared` shingles shared with any match."""
        return F.slice(
            "ranked",
            1,
            (size("ranked") - self.least_overlap() + min_shared).cast("int"),
        )


def _build_set_members(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each document's set identity and `n_rows`, with the set's minimum id (`set_id`) and number of `copies`."""
    with_identity = with_set_identity(
        documents.select("doc_id", "text"), settings.width
    )
    identity = struct(*SET_IDENTITY_COLUMNS)
    null_id_key = when(col("doc_id").isNull(), identity).alias("unnamed")
    deduplicated = with_identity.groupBy("doc_id", null_id_key).agg(
        F.max(identity).alias("set"), count("*").alias("n_rows")
    )
    members = materialize(deduplicated.select("doc_id", "set.*", "n_rows"))
    can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    sets = members.where(can_link).groupBy(*SET_IDENTITY_COLUMNS)
    duplicate_sets = sets.agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    ).where(col("copies") > 1)
    return join_measured(members, duplicate_sets, SET_IDENTITY_COLUMNS).withColumns(
        {
            "set_id": coalesce(when(can_link, col("set_id")), "doc_id"),
            "copies": coalesce(when(can_link, col("copies")), lit(1)),
        }
    )


def _build_ranked_sets(
    documents: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the distinct sets with enough shared shingles to match, with those shingles in `ranked`, rarest first."""
    (total_shingles,) = members.agg(F.sum(col("n_shingles") * col("n_rows"))).first()
    unique_bounds = unique_shingle_lower_bounds(
        documents, settings.width, total_shingles or 0, settings.bucket_shingles
    )
    candidates = (
        members.where((col("doc_id") == col("set_id")) & (col("n_shingles") > 0))
        .join(unique_bounds, "set_key", "left")
        .where(col("n_shingles") - zeroifnull("n_private") >= settings.least_overlap())
        .select("doc_id", col("set_key").alias("wanted_key"), "copies")
    )
    texts = join_measured(
        documents.select("doc_id", "text"), candidates, ["doc_id"], "inner"
    )
    sets = with_set_identity(texts, settings.width, shingles=True).where(
        col("set_key") == col("wanted_key")
    )
    sets = materialize(
        sets.select(col("doc_id").alias("set_id"), "n_shingles", "copies", "shingles")
    )

    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().where(col("count") > 1)
    frequency_class = least(floor(log2("count")), lit(_MAX_FREQUENCY_CLASS))
    rank = shiftleft(frequency_class, _HASH_BITS) + shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    return (
        join_lookup(postings, frequencies, ["shingle"], "inner")
        .select("set_id", rank.alias("rank"))
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sort_array(collect_set("rank")).alias("ranked"))
        .join(sets.drop("shingles").distinct(), "set_id")
        .where(size("ranked") >= settings.least_overlap())
    )


def _with_bucket_key(sets: DataFrame) -> DataFrame:
    """Add the bucket key `home`: the set's first shingle of median frequency, which most near duplicates share."""
    median = col("ranked")[shiftright(size("ranked"), 1)]
    class_start = shiftleft(shiftright(median, _HASH_BITS), _HASH_BITS)
    return sets.withColumn(
        "home", array_min(F.filter("ranked", lambda rank: rank >= class_start))
    )


def _block_id(salt: Column) -> Column:
    return xxhash64("home", salt.cast("bigint"))


def _assign_blocks(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Salt each bucket into `parts` blocks, adding each set's `block` and that block's approximate size (`peers`).

    Block assignment does not affect which links are found. Each block starts in its own block group (`side`).
    """
    bucketed = materialize(sets)
    load = greatest(
        count("*") / settings.block_sets,
        F.sum(size("ranked")) / settings.block_shingles,
    )
    bucket_stats = bucketed.groupBy("home").agg(
        ceil(load).alias("parts"), ceil(count("*") / ceil(load)).alias("peers")
    )
    block = _block_id(pmod(xxhash64("set_id"), "parts"))
    return join_measured(bucketed, bucket_stats, ["home"], "inner").withColumns(
        {"block": block, "side": block}
    )


def choose_size_boundary(sets: DataFrame, settings: JoinSettings) -> int:
    """Return the size boundary with the lowest estimated cost. Sets below it enumerate subsets; the rest probe."""
    subset_size = settings.subset_size
    prefix_length = size(settings.prefix(subset_size)).cast("double")
    subset_cost = prod(prefix_length - i for i in range(subset_size)) / factorial(
        subset_size
    )

    def add_probe_cost(acc: Column, rank: Column) -> Column:
        return acc + ceil(F.pow(2.0, shiftright(rank, _HASH_BITS)) / col("peers"))

    probe_cost = aggregate(settings.prefix(), lit(0.0), add_probe_cost)
    savings = (
        sets.where(col("n_shingles") < _MAX_SIZE_BOUNDARY)
        .groupBy("n_shingles")
        .agg(F.sum(probe_cost - subset_cost))
    )
    boundary = 0
    best_saving = 0.0
    cumulative_saving = 0.0
    for n_shingles, saving in sorted(savings.collect()):
        cumulative_saving += saving
        if cumulative_saving >= best_saving:
            boundary = n_shingles + 1
            best_saving = cumulative_saving
    return boundary


def _subset_signatures(small: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return a hash signature for every fixed-size subset of each small set's prefix."""
    subsets = small.withColumns(
        {"signature": lit(0), "rest": settings.prefix(settings.subset_size)}
    )
    for _ in range(settings.subset_size):
        subsets = subsets.select("*", posexplode("rest").alias("place", "rank")).select(
            "block",
            "side",
            xxhash64("signature", "rank").alias("signature"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        )
    return subsets.select("block", "side", "signature", lit(True).alias("probes"))


def _find_candidate_block_pairs(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return block pairs (`left` <= `right`) where two small sets share a subset or a large set's probe hits a set.

    The index references block groups (`side`). Blocks in a multi-block group are already known to be connected, so
    they are not paired.
    """
    boundary = (
        choose_size_boundary(sets, settings)
        if settings.boundary is None
        else settings.boundary
    )
    is_small = (col("n_shingles") < boundary) & (
        settings.least_overlap() >= settings.subset_size
    )
    postings = sets.select(
        "block",
        "side",
        explode(settings.prefix()).alias("signature"),
        (~is_small).alias("probes"),
    )
    inverted_index = materialize(
        postings.unionByName(_subset_signatures(sets.where(is_small), settings))
        .groupBy("signature", "block", "side")
        .agg(F.max("probes").alias("probes"), (count("*") > 1).alias("is_shared"))
    )
    probe_hits = (
        inverted_index.where("probes")
        .join(
            inverted_index.select("signature", col("side").alias("met")).distinct(),
            "signature",
        )
        .where(
            (col("side") != col("met"))
            | (col("is_shared") & (col("side") == col("block")))
        )
        .select("block", "met")
        .distinct()
    )
    candidates = probe_hits.join(
        sets.select("side", "block").distinct().toDF("met", "found"), "met"
    )
    return candidates.select(
        least("block", "found").alias("left"), greatest("block", "found").alias("right")
    ).distinct()


class _SetBlock(NamedTuple):
    """The sets of one block in columnar form. `holders[i]` is the index of the set that contains `shingles[i]`."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> _SetBlock:
        *scalar_fields, ranked = sets.flatten()
        columns = (column.to_numpy() for column in (*scalar_fields, ranked.flatten()))
        return cls(*columns, arrays.parent_indices(arrays.get_offsets(ranked)))


class _BlockLinks(NamedTuple):
    """Links between two blocks: set `rows[i]` of `left` and `columns[i]` of `right` share `overlaps[i]` shingles."""

    left: _SetBlock
    right: _SetBlock
    rows: np.ndarray
    columns: np.ndarray
    overlaps: np.ndarray


def _compare_blocks(left: _SetBlock, right: _SetBlock, percent: int) -> _BlockLinks:
    """Find the links between two blocks by multiplying their incidence matrices over the common shingles."""
    codes, uniques = pd.factorize(np.concatenate([left.shingles, right.shingles]))
    block_codes = np.split(codes, [len(left.shingles)])
    is_common = np.logical_and(
        *(np.bincount(side_codes, minlength=len(uniques)) for side_codes in block_codes)
    )
    column_index = np.where(is_common, np.cumsum(is_common) - 1, -1)
    n_common = int(is_common.sum())
    chunk_size = max(
        1, min(n_common, _MAX_MATRIX_CELLS // max(len(left.ids), len(right.ids)))
    )

    def build_incidence(block: _SetBlock, chunk_columns: np.ndarray) -> np.ndarray:
        in_chunk = (chunk_columns >= 0) & (chunk_columns < chunk_size)
        matrix = np.zeros((len(block.ids), chunk_size), np.float32)
        matrix[block.holders[in_chunk], chunk_columns[in_chunk]] = 1
        return matrix

    overlaps = np.zeros((len(left.ids), len(right.ids)), np.int64)
    for start in range(0, n_common, chunk_size):
        product = (
            build_incidence(left, column_index[block_codes[0]] - start)
            @ build_incidence(right, column_index[block_codes[1]] - start).T
        )
        overlaps += product.astype(np.int64)
    is_linked = 100 * overlaps >= percent * (
        left.sizes[:, None] + right.sizes - overlaps
    )
    rows, columns = np.nonzero(np.triu(is_linked, 1) if left is right else is_linked)
    return _BlockLinks(left, right, rows, columns, overlaps[rows, columns])


def _map_block_links(
    sets: DataFrame,
    pairs: DataFrame,
    percent: int,
    to_columns: Callable[[_BlockLinks], Columns],
    schema: str,
) -> DataFrame:
    """Compare each block pair and convert its links to rows with `to_columns`. A link belongs to exactly one pair."""
    block_sets = collect_list(struct("set_id", "n_shingles", "copies", "ranked"))
    blocks = sets.groupBy("block").agg(block_sets.alias("sets"))
    with_left_sets = materialize(pairs).join(blocks.toDF("left", "left_sets"), "left")
    cross_pairs = with_left_sets.where(col("left") != col("right")).join(
        blocks.toDF("right", "right_sets"), "right"
    )
    self_pairs = with_left_sets.where(col("left") == col("right"))

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            results = []
            for left_sets, right_sets in zip(batch["left_sets"], batch["right_sets"]):
                left = _SetBlock.of(left_sets.values)
                right = _SetBlock.of(right_sets.values) if right_sets.is_valid else left
                results.append(to_columns(_compare_blocks(left, right, percent)))
            if results:
                yield [np.concatenate(column) for column in zip(*results)]

    block_pairs = cross_pairs.unionByName(self_pairs, allowMissingColumns=True).select(
        "left_sets", "right_sets"
    )
    return map_batches(block_pairs, compare_batches, schema)


def _links_to_pairs(links: _BlockLinks) -> Columns:
    endpoints = links.left.ids[links.rows], links.right.ids[links.columns]
    union_sizes = (
        links.left.sizes[links.rows] + links.right.sizes[links.columns] - links.overlaps
    )
    return np.minimum(*endpoints), np.maximum(*endpoints), links.overlaps, union_sizes


def _links_to_forest(links: _BlockLinks) -> Columns:
    """Return one row per linked set: its id, the minimum id in its local component, and its linked document count."""
    left, right = links.left, links.right
    ids, nodes = np.unique(np.concatenate([left.ids, right.ids]), return_inverse=True)
    src = nodes[links.rows]
    dst = nodes[len(left.ids) + links.columns]
    link_counts = np.bincount(src, right.copies[links.columns], len(ids))
    link_counts = (
        link_counts + np.bincount(dst, left.copies[links.rows], len(ids))
    ).astype(np.int64)
    has_links = link_counts > 0
    return (
        ids[has_links],
        ids[find_local_components(src, dst, len(ids))][has_links],
        link_counts[has_links],
    )


def _forest(sets: DataFrame, pairs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return spanning edges (`left`, `right`) for the links in each block pair, with the `n_links` of `left`."""
    schema = "left bigint, right bigint, n_links bigint"
    return materialize(
        _map_block_links(sets, pairs, settings.percent, _links_to_forest, schema)
    )


def _filter_hot_buckets(sets: DataFrame) -> DataFrame:
    return sets.where(col("parts") >= _HOT_BUCKET_MIN_BLOCKS)


def _build_star_forest(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build a forest by comparing each hot block with itself and its bucket's first block. Other links go uncounted."""
    hot_sets = _filter_hot_buckets(sets)
    paired_blocks = explode(array("block", _block_id(lit(0))))
    return _forest(
        hot_sets,
        hot_sets.select("block", paired_blocks).toDF("left", "right").distinct(),
        settings,
    )


def _with_core_shingles(sets: DataFrame) -> DataFrame:
    """Return the sets in or near a hot bucket, with that bucket's key (`crowd`) and `core` shingles.

    The core contains the shingles present in most of the bucket's sets, so it is at most twice their mean size. A
    near duplicate whose edit removed the bucket key shingle is bucketed under one of the next core shingles, so
    those buckets are included too.
    """
    postings = _filter_hot_buckets(sets).select(
        col("home").alias("crowd"), "parts", "peers", explode("ranked").alias("rank")
    )
    majority_shingles = (
        postings.groupBy(*postings.columns)
        .count()
        .where(2 * col("count") > col("parts") * col("peers"))
    )
    cores = materialize(
        majority_shingles.groupBy("crowd", "parts").agg(
            sort_array(collect_list("rank")).alias("core")
        )
    )
    nearby_keys = F.slice(
        F.filter("core", lambda rank: rank >= col("crowd")), 1, _MAX_NEARBY_BUCKETS
    )
    nearby_buckets = cores.select("crowd", "parts", explode(nearby_keys).alias("home"))
    largest_hot_bucket = nearby_buckets.groupBy("home").agg(
        F.max(struct("parts", "crowd"))["crowd"].alias("crowd")
    )
    return join_lookup(
        join_measured(sets, largest_hot_bucket, ["home"], "inner"),
        cores.drop("parts"),
        ["crowd"],
        "inner",
    )


def _build_clique_forest(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build a forest of the sets close enough to a core to form a clique, counting every link in the clique.

    Two sets that miss m and m' of a core's c shingles and have e and e' extra shingles share at least c - m - m' out
    of at most c + e + e'. They therefore link if neither uses more than half of the threshold's distance budget.
    """
    core_size = size("core").cast("bigint")
    core_overlap = size(array_intersect("ranked", "core")).cast("bigint")
    budget_used = (
        100 * core_size
        + settings.percent * col("n_shingles")
        - (100 + settings.percent) * core_overlap
    )
    clique_sets = _with_core_shingles(sets).where(
        2 * budget_used <= (100 - settings.percent) * core_size
    )
    members = materialize(
        clique_sets.select("crowd", col("set_id").alias("left"), "copies")
    )
    totals = members.groupBy("crowd").agg(
        F.min("left").alias("right"), F.sum("copies").alias("total")
    )
    n_links = (col("total") - col("copies")).alias("n_links")
    return join_measured(members, totals, ["crowd"], "inner").select(
        "left", "right", n_links
    )


def _merge_hot_buckets(
    sets: DataFrame,
    settings: JoinSettings,
    build_forest: Callable[[DataFrame, JoinSettings], DataFrame],
) -> tuple[DataFrame, list[DataFrame]]:
    """Pre-cluster most of each large near-duplicate group in linear time; return the regrouped sets and the edges.

    Sets connected by `build_forest` form one block group (`side`) and are then compared only with sets outside it.
    """
    if _filter_hot_buckets(sets).isEmpty():
        return sets, []
    forest = build_forest(sets, settings)
    with_components = join_measured(
        sets, connected_components(forest).toDF("set_id", "crowd"), ["set_id"]
    )
    is_clustered = col("crowd").isNotNull()
    rebucketed = with_components.withColumn(
        "home", when(is_clustered, xxhash64("crowd")).otherwise(col("home"))
    )
    regrouped = _assign_blocks(
        rebucketed.drop("parts", "peers", "block", "side"), settings
    )
    return regrouped.withColumn(
        "side", when(is_clustered, col("home")).otherwise(col("block"))
    ), [forest]


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets, and the mapping from documents to sets.

    Links have columns `left_id` < `right_id`, `n_shared` and `n_union`; the mapping has `doc_id` and `set_id`. A
    set's id is its minimum `doc_id`. The number of links is quadratic in the size of a near-duplicate group, so to
    group documents use `find_near_duplicate_groups`, which does not materialize them.
    """
    members = _build_set_members(documents, settings)
    sets = _assign_blocks(
        _with_bucket_key(_build_ranked_sets(documents, members, settings)), settings
    )
    schema = "left_id bigint, right_id bigint, n_shared bigint, n_union bigint"
    links = _map_block_links(
        sets,
        _find_candidate_block_pairs(sets, settings),
        settings.percent,
        _links_to_pairs,
        schema,
    )
    return links, members.select("doc_id", "set_id")


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `n_links` and `n_rows` for each document.

    `component_id` is the minimum id in the document's connected component. `n_links` is the number of other documents
    it links with, including exact duplicates, and `n_rows` is its input row count. If `count_links` is false,
    `n_links` is omitted and the same groups are found without comparing sets that are already connected.
    """
    members = _build_set_members(documents, settings)
    sets = _assign_blocks(
        _with_bucket_key(_build_ranked_sets(documents, members, settings)), settings
    )
    sets, hot_edges = _merge_hot_buckets(
        sets, settings, _build_clique_forest if count_links else _build_star_forest
    )
    forest = union_all(
        [
            *hot_edges,
            _forest(sets, _find_candidate_block_pairs(sets, settings), settings),
        ]
    )
    link_counts = forest.groupBy(col("left").alias("set_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked_sets = link_counts.join(
        connected_components(forest).toDF("set_id", "component_id"), "set_id"
    )
    groups = join_measured(members, linked_sets, ["set_id"]).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "set_id").alias("component_id"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        "n_rows",
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one full row for the minimum `doc_id` of each near-duplicate group. Rows with a null id are retained."""
    groups = find_near_duplicate_groups(documents, settings, count_links=False).where(
        col("doc_id").isNotNull()
    )
    is_canonical = col("doc_id") == col("component_id")
    has_multiple_rows = col("n_rows") > 1
    single_row_docs = exclude_documents(
        documents, groups.where(~is_canonical | has_multiple_rows)
    )
    multi_row_docs = groups.where(is_canonical & has_multiple_rows)
    if multi_row_docs.isEmpty():
        return single_row_docs
    row = struct(*quoted_column_names(documents)).alias("row")
    candidate_rows = semi_join_keys(
        documents.select("doc_id", "text", row), multi_row_docs, "doc_id"
    )
    best_row = max_by(
        "row", struct(*SET_IDENTITY_COLUMNS, xxhash64(to_json("row")))
    ).alias("row")
    return single_row_docs.union(
        with_set_identity(candidate_rows, settings.width)
        .groupBy("doc_id")
        .agg(best_row)
        .select("row.*")
    )
