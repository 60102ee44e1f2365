"""Histogram-based gradient boosting with log loss. Spark aggregates binned rows in one pass per tree level.

As in MLlib, the first tree fits the label encoded as -1 or 1, and each later tree fits the negative gradient of the
loss, scaled by the learning rate. The sum of their predictions, the margin, is half the log odds.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from math import ceil
from operator import methodcaller

import numpy as np
from pyspark import RDD, Broadcast

from platewatch import rules
from platewatch.models.blocks import (
    CACHE_STORAGE_LEVEL,
    SparseVectors,
    sigmoid,
    sum_over_blocks,
)
from platewatch.models.packing import BitPacking
from platewatch.models.trees import (
    BinnedRows,
    TreeEnsemble,
    Growth,
    Splits,
    Tree,
    find_leaves,
)

# Targets are at most 4 and are stored in fixed point. Their sum over `SLICE_ROWS` rows fits below `COUNT_BIT`, where
# the row count starts, so a single integer addition accumulates both the sum and the count.
FIXED_POINT_UNIT = 2.0**-27
SLICE_ROWS = 2**16
COUNT_BIT = 46

# Limit column packing so that the deepest level's histograms still have this many rows per cell.
ROWS_PER_CELL = 4

# Each tree extends the RDD lineage of the margins. Truncate it every this many trees by recomputing from the rows.
LINEAGE_TREES = 50

# For each model, the splits of the tree being built and the leaves that need histograms.
HistogramRequests = Sequence[tuple[np.ndarray, np.ndarray]]


class BoostedTrees(TreeEnsemble):
    """A fitted gradient-boosted trees model."""

    def chances(self, vectors: SparseVectors) -> np.ndarray:
        return sigmoid(2 * self.total(vectors))

    def first_trees(self, num_trees: int) -> BoostedTrees:
        """Return the model truncated to its first `num_trees` trees."""
        return replace(self, trees=self.trees[:num_trees])


@dataclass(frozen=True)
class Course:
    """Hyperparameters for models that differ only in learning rate. Rows are sampled per tree, features per node."""

    growth: Growth
    trees: int
    rates: Sequence[float]
    row_share: float
    feature_share: float


@dataclass(frozen=True)
class _PartitionMargins:
    """The bit-packed rows of one partition, with their margins under each model after `done` trees."""

    course: Course
    packing: BitPacking
    rows: BinnedRows
    margins: np.ndarray
    done: int

    @classmethod
    def start(cls, course: Course, rows: BinnedRows) -> _PartitionMargins:
        max_cells = len(rows.labels) // ROWS_PER_CELL >> course.growth.depth
        packing = BitPacking(course.growth.bins, max_cells.bit_length() - 1)
        packed = BinnedRows(
            packing.pack(rows.codes),
            rows.labels,
            rows.lots if course.row_share < 1 else rows.lots[:0],
        )
        return cls(
            course, packing, packed, np.zeros((len(course.rates), len(rows.labels))), 0
        )

    def _leaves(self, splits: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return find_leaves(splits, self.rows.codes, rows, self.packing.routing)

    def after(self, *additions: Sequence[Tree]) -> _PartitionMargins:
        margins = self.margins.copy()
        all_rows = np.arange(len(self.rows.labels))
        for trees in additions:
            for margin, tree in zip(margins, trees):
                margin += tree.value.take(self._leaves(tree.split, all_rows))
        return replace(self, margins=margins, done=self.done + len(additions))

    def histograms(self, requests: HistogramRequests) -> list[np.ndarray]:
        fraction, sampled_rows = self.course.row_share, np.arange(len(self.rows.labels))
        if fraction < 1:
            sampled_rows = np.flatnonzero(
                self.rows.draws(self.done) < int(fraction * 2**32)
            )
        return [
            self._histogram(sampled_rows, margin, *request)
            for margin, request in zip(self.margins, requests)
        ]

    def _histogram(
        self,
        sampled_rows: np.ndarray,
        margin: np.ndarray,
        splits: np.ndarray,
        nodes: np.ndarray,
    ) -> np.ndarray:
        """Compute the row counts and target sums that `Growth` expects, per label, node and bin."""
        bins = self.course.growth.bins
        node_slots = np.full(len(splits), -1)
        node_slots[nodes] = np.arange(len(nodes))
        row_slots = node_slots.take(self._leaves(splits, sampled_rows))
        active = np.flatnonzero(row_slots >= 0)
        sums = np.zeros((2, 2 * len(nodes) * len(bins.code)), np.int64)
        for start in range(0, len(active), SLICE_ROWS):
            batch = active[start : start + SLICE_ROWS]
            rows = sampled_rows.take(batch)
            labels = self.rows.labels.take(rows).astype(np.intp)
            abs_targets = (
                4 * sigmoid((2 - 4 * labels) * margin.take(rows))
                if self.done
                else np.ones(len(rows))
            )
            increments = (
                np.rint(abs_targets / FIXED_POINT_UNIT).astype(np.int64) + 2**COUNT_BIT
            )
            group_ids, tables = labels * len(nodes) + row_slots.take(batch), []
            offsets = {
                num_cells: group_ids * num_cells
                for num_cells in set(self.packing.cells)
            }
            is_contiguous = rows[-1] - rows[0] == len(rows) - 1
            for num_cells, column in zip(self.packing.cells, self.rows.codes):
                table = np.zeros(2 * len(nodes) * num_cells, np.int64)
                np.add.at(
                    table,
                    offsets[num_cells]
                    + (
                        column[rows[0] : rows[-1] + 1]
                        if is_contiguous
                        else column.take(rows)
                    ),
                    increments,
                )
                tables.append(table.reshape(-1, num_cells).T.copy())
            packed_sums = self.packing.per_bin(tables).T.ravel()
            sums[0] += packed_sums >> COUNT_BIT
            sums[1] += packed_sums & (2**COUNT_BIT - 1)
        return sums.reshape(2, 2, len(nodes), len(bins.code))


def _recompute_margins(
    course: Course, additions: Broadcast, rows: BinnedRows
) -> _PartitionMargins:
    return _PartitionMargins.start(course, rows).after(*additions.value)


class _DistributedMargins:
    """The `_PartitionMargins` of all partitions, cached on the executors.

    Margins from earlier rounds stay cached until the latest ones have been materialized.
    """

    def __init__(self, course: Course, rows: RDD):
        self.course = course
        self.rows = rows
        self.additions = []
        self.kept = [
            rows.map(partial(_PartitionMargins.start, course)).persist(
                CACHE_STORAGE_LEVEL
            )
        ]

    def after(self, trees: Sequence[Tree]) -> _DistributedMargins:
        self.additions.append(trees)
        if len(self.additions) % LINEAGE_TREES:
            updated = self.kept[-1].map(methodcaller("after", trees))
        else:
            updated = self.rows.map(
                partial(
                    _recompute_margins,
                    self.course,
                    self.rows.context.broadcast(self.additions),
                )
            )
        self.kept.append(updated.persist(CACHE_STORAGE_LEVEL))
        return self

    def histograms(self, requests: HistogramRequests) -> Sequence[np.ndarray]:
        sums = sum_over_blocks(self.kept[-1], methodcaller("histograms", requests))
        while len(self.kept) > 1:
            self.kept.pop(0).unpersist()
        return sums

    def close(self) -> None:
        for margins in self.kept:
            margins.unpersist()


class _TreeBuilder:
    """Builds one tree level by level, using histogram subtraction.

    Only the smaller child of each split is aggregated; its sibling's histogram is the parent's minus that child's.
    """

    def __init__(self, course: Course, tree_index: int):
        self.course = course
        self.chance = np.random.default_rng([rules.SEED, tree_index])
        self.tree = Tree.leaf()
        self.wanted = np.zeros(1, np.intp)
        self.parents = None

    def grow(self, histograms: np.ndarray) -> None:
        tree_params = self.course.growth
        bins = self.course.growth.bins
        nodes = self.wanted
        sums = histograms
        if self.parents is not None:
            nodes = np.concatenate([nodes, nodes + 2 * (nodes % 2) - 1])
            sums = np.concatenate([histograms, self.parents - histograms], axis=2)
        cumulative = np.cumsum(sums, axis=-1)
        node_totals = cumulative[..., bins.sizes[0] - 1, None]
        right = (
            cumulative.take(np.arange(len(bins.code)) + bins.span - 1, -1)
            - cumulative
            + sums
        ) * (bins.span > 0)
        left = node_totals - right
        if self.parents is None:
            self.tree = Tree.leaf(tree_params.weighed(node_totals)[1].item())

        gains = tree_params.gains(left, right) * (tree_params.depth > 0)
        if self.course.feature_share < 1:
            feature_mask = np.arange(bins.width) < ceil(
                self.course.feature_share * bins.width
            )
            gains *= self.chance.permuted(
                np.tile(feature_mask, (len(nodes), 1)), axis=1
            )[:, bins.feature]
        slots = np.argsort(nodes)
        slots = slots[gains.max(axis=1)[slots] > 0]
        best_bins = gains.argmax(axis=1)[slots]
        child_sums = np.stack(
            [left[..., slots, best_bins], right[..., slots, best_bins]], axis=-1
        )
        self.wanted = (
            len(self.tree.split)
            + 2 * np.arange(len(slots))
            + child_sums[0].sum(axis=0).argmin(axis=1)
        )
        self.tree = self.tree.grown(
            Splits(
                nodes[slots],
                best_bins,
                gains[slots, best_bins],
                tree_params.weighed(child_sums)[1],
            )
        )
        self.parents = sums.take(slots, 2)


def _run_boosting_rounds(
    course: Course, margins: _PartitionMargins | _DistributedMargins
) -> list[BoostedTrees]:
    trees_by_round = []
    for tree_index in range(course.trees):
        builders = [_TreeBuilder(course, tree_index) for _ in course.rates]
        for _ in range(max(course.growth.depth, 1)):
            if any(len(builder.wanted) for builder in builders):
                histograms = margins.histograms(
                    [(builder.tree.split, builder.wanted) for builder in builders]
                )
                for builder, sums in zip(builders, histograms):
                    builder.grow(sums)
        scales = (
            FIXED_POINT_UNIT * (rate if tree_index else 1) for rate in course.rates
        )
        trees_by_round.append(
            [
                builder.tree._replace(value=builder.tree.value * scale)
                for builder, scale in zip(builders, scales)
            ]
        )
        margins = margins.after(trees_by_round[-1])
    return [BoostedTrees(course.growth.bins, trees) for trees in zip(*trees_by_round)]


def fit_boosted_trees(course: Course, rows: RDD) -> list[BoostedTrees]:
    """Fit one model per learning rate. A single partition needs no aggregation, so it is trained within one task."""
    if rows.getNumPartitions() == 1:
        return rows.flatMap(
            lambda block: _run_boosting_rounds(
                course, _PartitionMargins.start(course, block)
            )
        ).collect()
    with closing(_DistributedMargins(course, rows)) as margins:
        return _run_boosting_rounds(course, margins)
