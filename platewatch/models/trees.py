"""Shared code for boosting and random forests: feature binning, histogram-based split selection and scoring.

Thresholds, gains and leaves follow MLlib's rules. Rows are more compact: a categorical column is stored as a single
code rather than one per level.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from platewatch import rules
from platewatch.models.blocks import (
    LEVEL_COUNTS,
    ArrayModel,
    Block,
    SparseVectors,
    to_blocks,
    get_vector_reader,
)

MAX_BINS = 32
THRESHOLD_SAMPLE_ROWS = 10_000
ROUTING_BATCH_ROWS = 2**14


def _extract_numeric_features(vectors: SparseVectors, num_numeric: int) -> np.ndarray:
    """Return the first `num_numeric` features as a dense array of shape (features, rows)."""
    dense = np.zeros((num_numeric, len(vectors)))
    entries = np.flatnonzero(vectors.indices < num_numeric)
    dense[vectors.indices[entries], vectors.rows()[entries]] = vectors.values[entries]
    return dense


def _find_bin_thresholds(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the midpoints between distinct values, reduced to approximate weighted quantiles if there are too many."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= MAX_BINS:
        return midpoints
    cumulative_weights = np.cumsum(np.bincount(inverse, weights))
    thresholds = []
    for midpoint, weight_before, weight_after in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        target = (len(thresholds) + 1) * cumulative_weights[-1] / MAX_BINS
        if abs(weight_before - target) < abs(weight_after - target):
            thresholds.append(midpoint)
    return np.array(thresholds)


@dataclass(frozen=True)
class BinnedRows:
    """The binned rows of one partition. `codes` has shape (columns, rows)."""

    codes: np.ndarray
    labels: np.ndarray
    lots: np.ndarray

    def draws(self, tree_id: int) -> np.ndarray:
        """Return 32 pseudorandom bits per row, determined only by the row ID and the tree ID."""
        hashes = self.lots + np.uint32(tree_id * 0x9E3779B9 % 2**32)
        for shift, multiplier in ((16, 0x7FEB352D), (15, 0x846CA68B), (16, 1)):
            hashes = (hashes ^ (hashes >> shift)) * np.uint32(multiplier)
        return hashes


def _concat_binned_rows(parts: Iterable[BinnedRows]) -> list[BinnedRows]:
    fields = [
        np.concatenate(arrays, axis=-1)
        for arrays in zip(*(vars(part).values() for part in parts))
    ]
    return [BinnedRows(*fields)] if fields else []


class Bins:
    """Binning scheme: a numeric code counts the thresholds below the value; a categorical code is the level, or 0.

    Bins are indexed across all columns, and a split is identified by its bin. Rows go right if they have that level
    (categorical) or fall in that bin or higher (numeric). A column's first bin is never a split, so 0 marks a leaf.
    """

    def __init__(self, thresholds: Sequence[np.ndarray], level_counts: Sequence[int]):
        self.thresholds = list(thresholds)
        self.level_counts = list(level_counts)
        self.sizes = np.array([*map(len, thresholds), *level_counts]) + 1
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.column = np.repeat(np.arange(len(self.sizes)), self.sizes)
        code = np.arange(len(self.column)) - self.starts[self.column]
        is_categorical = self.column >= len(thresholds)
        self.code = code.astype(np.min_scalar_type(self.sizes.max()))
        self.span = (
            np.where(is_categorical, 1, self.sizes[self.column] - code) * (code > 0)
        ).astype(self.code.dtype)
        self.feature = np.where(
            is_categorical,
            len(thresholds) - 1 + np.cumsum(is_categorical & (code > 0)),
            self.column,
        )
        self.width = len(thresholds) + sum(level_counts)

    @classmethod
    def fit(cls, df: DataFrame, num_rows: int) -> Bins:
        """Fit thresholds on a seeded sample of the weighted rows. Every categorical level gets a bin regardless."""
        level_counts = df.schema["features"].metadata.get(LEVEL_COUNTS, [])
        sample_df = df.filter(
            pmod(xxhash64("inspection_id", lit(rules.SEED)), lit(num_rows))
            < THRESHOLD_SAMPLE_ROWS
        )
        features, read_vectors = get_vector_reader(df)
        sample = sample_df.select(features, "weight").toArrow().sort_by("weight")
        vectors = read_vectors(sample[0].combine_chunks())
        weights = sample["weight"].to_numpy()
        numeric_features = _extract_numeric_features(
            vectors, vectors.width - sum(level_counts)
        )
        return cls(
            [_find_bin_thresholds(values, weights) for values in numeric_features],
            level_counts,
        )

    def codes(self, vectors: SparseVectors) -> np.ndarray:
        """Encode the vectors as bin codes of shape (columns, rows)."""
        if len(vectors) and vectors.width != self.width:
            raise ValueError(f"expected {self.width} features, not {vectors.width}")
        codes = np.zeros((len(self.sizes), len(vectors)), self.code.dtype)
        num_numeric = len(self.thresholds)
        for column, thresholds, values in zip(
            codes, self.thresholds, _extract_numeric_features(vectors, num_numeric)
        ):
            column[:] = np.searchsorted(thresholds, values)
        is_level = vectors.indices >= num_numeric
        bins = np.flatnonzero((self.column >= num_numeric) & (self.code > 0))[
            vectors.indices[is_level] - num_numeric
        ]
        codes[self.column[bins], vectors.rows()[is_level]] = self.code[bins]
        return codes

    def spread(self, df: DataFrame, num_partitions: int) -> RDD:
        """Bin the rows map-side, then repartition them into one `BinnedRows` per non-empty partition."""

        def bin_and_partition(block: Block) -> list[tuple[int, BinnedRows]]:
            codes = self.codes(block.vectors)
            partition_ids = block.lots % num_partitions
            parts = (
                (int(key), np.flatnonzero(partition_ids == key))
                for key in np.unique(partition_ids)
            )
            return [
                (
                    key,
                    BinnedRows(
                        codes.take(rows, 1), block.labels[rows], block.lots[rows]
                    ),
                )
                for key, rows in parts
            ]

        return (
            to_blocks(df, bin_and_partition)
            .flatMap(iter)
            .partitionBy(num_partitions, int)
            .values()
            .mapPartitions(_concat_binned_rows)
        )

    def goes_right(self, split: int, codes: np.ndarray) -> np.ndarray:
        """Test which codes of the split's column go right. Codes are unsigned, so lower ones wrap past the span."""
        return codes - self.code[split] < self.span[split]

    def leaves(
        self, split: np.ndarray, codes: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index of each of the `rows` in the tree defined by `split`."""
        return find_leaves(
            split, codes, rows, SplitRouting(self.column, self.code, self.span)
        )


class SplitRouting(NamedTuple):
    """Per-bin split rules: the code column to read (`line`), the code range that goes right and an optional bitmask."""

    line: np.ndarray
    low: np.ndarray
    span: np.ndarray
    mask: np.ndarray | None = None


def find_leaves(
    split: np.ndarray, codes: np.ndarray, rows: np.ndarray, routing: SplitRouting
) -> np.ndarray:
    """Return the leaf index of each of the `rows` in the tree defined by `split`."""
    left = left_children(split)
    is_internal = split > 0
    offset = routing.line[split] * codes.shape[1]
    low = routing.low[split]
    span = routing.span[split]
    mask = None if routing.mask is None else routing.mask[split]
    flat_codes = codes.ravel()
    leaves = np.zeros(len(rows), np.intp)
    max_depth = len(cumulative_level_sizes(split)) - 1
    for start in range(0, len(rows) if max_depth else 0, ROUTING_BATCH_ROWS):
        active_rows = rows[start : start + ROUTING_BATCH_ROWS]
        batch_nodes = leaves[start : start + ROUTING_BATCH_ROWS]
        positions, node = slice(None), 0
        for depth in range(max_depth):
            if depth >= 8 and depth % 4 == 0:
                batch_nodes[positions] = node
                positions = np.flatnonzero(is_internal.take(batch_nodes))
                active_rows = rows.take(start + positions)
                node = batch_nodes.take(positions)
            code = flat_codes.take(offset.take(node) + active_rows)
            if mask is not None:
                code &= mask.take(node)
            node = left.take(node) + (code - low.take(node) < span.take(node))
        batch_nodes[positions] = node
    return leaves


def left_children(split: np.ndarray) -> np.ndarray:
    """Return each node's left child index; the right child is at the next index. A leaf points to itself."""
    return np.where(split > 0, 2 * np.cumsum(split > 0) - 1, np.arange(len(split)))


def cumulative_level_sizes(split: np.ndarray) -> list[int]:
    """Return the cumulative node count at each depth."""
    internal_counts, ends = np.cumsum(split > 0), [1]
    while ends[-1] < len(split):
        ends.append(1 + 2 * internal_counts[ends[-1] - 1])
    return ends


class Splits(NamedTuple):
    """Leaves to split, in ascending order, each with its split bin, gain and the mean targets of both children."""

    nodes: np.ndarray
    bins: np.ndarray
    gains: np.ndarray
    means: np.ndarray


class Tree(NamedTuple):
    """A decision tree as per-node arrays in breadth-first order: `split` bin, split `gain` and leaf `value`."""

    split: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def leaf(cls, value: float = 0.0) -> Tree:
        """Create a single-node tree."""
        return cls(np.zeros(1, np.int32), np.zeros(1), np.array([value]))

    def grown(self, splits: Splits) -> Tree:
        """Return a copy of the tree with `splits` applied, adding one level."""
        num_children = splits.means.size
        split, gain = (
            np.concatenate([arr, np.zeros(num_children, arr.dtype)])
            for arr in (self.split, self.gain)
        )
        split[splits.nodes], gain[splits.nodes] = splits.bins, splits.gains
        return Tree(split, gain, np.append(self.value, splits.means))


@dataclass(frozen=True)
class Growth:
    """Tree training parameters. Targets are negative for label 0, and `weights` holds the two class weights.

    `sums[0, label]` is the row count and `sums[1, label]` is the sum of absolute targets. Both are integers, so
    trees do not depend on row order or partitioning.
    """

    bins: Bins
    weights: tuple[float, float]
    depth: int
    min_leaf_rows: int

    def weighed(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight and the weighted mean target."""
        weight = self.weights[1] * sums[0, 1] + self.weights[0] * sums[0, 0]
        return weight, (
            self.weights[1] * sums[1, 1] - self.weights[0] * sums[1, 0]
        ) / np.maximum(weight, 1e-300)

    def gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each split's reduction in weighted squared error.

        The gain is 0 if either child has too few rows or their means differ only by rounding error.
        """
        (left_weight, left_mean), (right_weight, right_mean) = self.weighed(
            left
        ), self.weighed(right)
        diff = np.abs(left_mean - right_mean)
        min_rows = np.minimum(left[0, 0] + left[0, 1], right[0, 0] + right[0, 1])
        is_valid = (min_rows >= self.min_leaf_rows) & (diff > 1e-12 * np.abs(left_mean))
        return (
            left_weight
            * right_weight
            / np.maximum(left_weight + right_weight, 1e-300)
            * diff**2
            * is_valid
        )


@dataclass(frozen=True, eq=False)
class TreeEnsemble(ArrayModel):
    """An additive ensemble of trees. Property names match those of MLlib's ensemble models."""

    bins: Bins
    trees: Sequence[Tree]

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return len(self.trees)

    @property
    def totalNumNodes(self) -> int:
        """The number of nodes in all trees."""
        return sum(len(tree.split) for tree in self.trees)

    @property
    def featureImportances(self) -> np.ndarray:
        """Each feature's fraction of the total split gain."""
        split, gain, _ = map(np.concatenate, zip(*self.trees))
        gains = np.bincount(
            self.bins.feature[split[split > 0]], gain[split > 0], self.bins.width
        )
        return gains / (gains.sum() or 1)

    def total(self, vectors: SparseVectors) -> np.ndarray:
        """Sum each row's leaf values across all trees."""
        codes = self.bins.codes(vectors)
        rows = np.arange(len(vectors))
        values = (
            tree.value.take(self.bins.leaves(tree.split, codes, rows))
            for tree in self.trees
        )
        return sum(values, np.zeros(len(rows)))

    def arrays(self) -> dict[str, np.ndarray]:
        return {
            **dict(zip(Tree._fields, map(np.concatenate, zip(*self.trees)))),
            "tree_ends": np.cumsum([len(tree.split) for tree in self.trees]),
            "thresholds": np.concatenate([[], *self.bins.thresholds]),
            "threshold_ends": np.cumsum(
                [len(thresholds) for thresholds in self.bins.thresholds], dtype=int
            ),
            "level_counts": np.array(self.bins.level_counts, int),
        }

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> Self:
        bins = Bins(
            np.split(arrays["thresholds"], arrays["threshold_ends"])[:-1],
            arrays["level_counts"].tolist(),
        )
        return cls(
            bins,
            list(
                map(
                    Tree,
                    *(
                        np.split(arrays[name], arrays["tree_ends"])[:-1]
                        for name in Tree._fields
                    ),
                )
            ),
        )
