"""Random forest training. At each depth, partitions build label histograms, which are then reduced by tree.

Partitions cache each row's current leaf between depths, so every split is applied to a row only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from math import ceil, exp, factorial, sqrt
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast

from platewatch import rules
from platewatch.models.blocks import CACHE_STORAGE_LEVEL, SparseVectors
from platewatch.models.trees import (
    BinnedRows,
    Bins,
    TreeEnsemble,
    Growth,
    Splits,
    Tree,
    left_children,
    cumulative_level_sizes,
)

# Lookup table from 16 random bits to a row's bootstrap sample count, which is Poisson-distributed with mean 1.
_POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

# Count all levels of a categorical column in one pass if it has at least one sampled level per
# LEAVES_PER_SAMPLED_LEVEL leaves and its leaf-by-level table has at most MAX_CELLS_PER_ROW cells per row.
LEAVES_PER_SAMPLED_LEVEL = 3
MAX_CELLS_PER_ROW = 8


class RandomForest(TreeEnsemble):
    """A fitted random forest. Each leaf stores its mean label, with labels encoded as -1 or 1."""

    def chances(self, vectors: SparseVectors) -> np.ndarray:
        return (1 + self.total(vectors) / len(self.trees)) / 2


class _Frontier(NamedTuple):
    """The leaves of a tree that can still be split, and the features sampled for each."""

    nodes: np.ndarray
    features: np.ndarray

    def cells(self, bins: Bins) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the histogram layout per leaf and sampled feature: base bin, cell count and cell offset.

        The base bin is the one just before the feature's first candidate split.
        """
        split_bins = np.flatnonzero(bins.span)
        split_counts = np.bincount(bins.feature[split_bins], minlength=bins.width)
        base_bins = np.append(split_bins - 1, 0)[np.cumsum(split_counts) - split_counts]
        sizes = split_counts[self.features] + 1
        return (
            base_bins[self.features],
            sizes,
            np.cumsum(sizes).reshape(sizes.shape) - sizes,
        )


def _sample_features(
    rng: np.random.Generator, num_nodes: int, num_features: int, sample_size: int
) -> np.ndarray:
    """Sample features without replacement for each node, using Floyd's algorithm."""
    sampled = np.empty((num_nodes, sample_size), np.min_scalar_type(num_features))
    for i, max_index in enumerate(range(num_features - sample_size, num_features)):
        candidate = rng.integers(max_index + 1, size=num_nodes)
        sampled[:, i] = np.where(
            (sampled[:, :i] == candidate[:, None]).any(axis=1), max_index, candidate
        )
    return sampled


class _FrontierSplits(NamedTuple):
    """Each frontier leaf's split, and each child's 1-based position in the next frontier (0 if it is terminal)."""

    split: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, splits: Splits, active: np.ndarray
    ) -> _FrontierSplits:
        slots = np.searchsorted(nodes, splits.nodes)
        split = np.zeros(len(nodes), np.int32)
        positions = np.zeros(2 * len(nodes), np.min_scalar_type(len(active)))
        split[slots], positions[2 * slots[active // 2] + active % 2] = (
            splits.bins,
            np.arange(len(active)) + 1,
        )
        return cls(split, positions)


class _RowAssignments(NamedTuple):
    """A bitmask of the partition's rows that are in a tree's frontier, and the frontier slot of each such row."""

    bits: np.ndarray
    slots: np.ndarray

    def after(
        self, splits: _FrontierSplits, bins: Bins, codes: np.ndarray
    ) -> _RowAssignments:
        is_active = np.unpackbits(self.bits).view(bool)
        slot = self.slots.astype(np.intp)
        rows = np.flatnonzero(is_active)
        code = codes.take(
            (bins.column[splits.split] * codes.shape[1]).take(slot) + rows
        )
        is_right = code - bins.code[splits.split].take(slot) < bins.span[
            splits.split
        ].take(slot)
        position = splits.places.take(2 * slot + is_right)
        is_active[rows.take(np.flatnonzero(position == 0))] = False
        return _RowAssignments(np.packbits(is_active), position[position > 0] - 1)


class _BootstrapRows(NamedTuple):
    """A partition's sampled rows for one tree, each with its frontier slot, label and bootstrap sample count."""

    rows: np.ndarray
    slot: np.ndarray
    label: np.ndarray
    copies: np.ndarray


_PartitionState = tuple[BinnedRows, dict[int, _RowAssignments]]


def _assign_to_roots(size: int, block: BinnedRows) -> _PartitionState:
    in_bag = (
        _POISSON_LOOKUP.take(block.draws(tree_id) >> 16) > 0 for tree_id in range(size)
    )
    return block, dict(
        enumerate(
            _RowAssignments(np.packbits(mask), np.zeros(mask.sum(), np.uint8))
            for mask in in_bag
        )
    )


def _apply_splits(
    bins: Bins, steps: Broadcast, task: _PartitionState
) -> _PartitionState:
    block, assignments = task
    return block, {
        tree_id: assignments[tree_id].after(step, bins, block.codes)
        for tree_id, step in steps.value.items()
    }


def _count_dense_categoricals(
    bins: Bins, frontier: _Frontier, codes: np.ndarray, sample: _BootstrapRows
) -> tuple[np.ndarray, np.ndarray]:
    """Count all levels of each frequently sampled categorical column in one pass.

    Return the partial histogram and a mask of the sampled features it covers.
    """
    (base_bins, sizes, starts), num_leaves = frontier.cells(bins), len(frontier.nodes)
    counts = np.zeros((sizes.sum(), 2), np.int32)
    is_counted = np.zeros(sizes.shape, bool)
    columns = np.where(
        frontier.features >= len(bins.thresholds), bins.column[base_bins], -1
    )
    is_frequent = (
        LEAVES_PER_SAMPLED_LEVEL
        * np.bincount(columns[columns >= 0], minlength=len(bins.sizes))
        >= num_leaves
    )
    dense_columns = np.flatnonzero(
        is_frequent & (num_leaves * bins.sizes <= MAX_CELLS_PER_ROW * len(sample.rows))
    )
    if len(dense_columns):
        width = bins.sizes[dense_columns].max()
        offsets = (2 * sample.slot + sample.label) * width
        for column in dense_columns:
            table, (slot, position) = np.zeros(
                (num_leaves, 2, width), np.int32
            ), np.nonzero(columns == column)
            np.add.at(
                table.ravel(), offsets + codes[column].take(sample.rows), sample.copies
            )
            matches = table[slot, :, bins.code[base_bins[slot, position] + 1]]
            start = starts[slot, position]
            counts[start], counts[start + 1] = (
                table[..., : bins.sizes[column]].sum(axis=2)[slot] - matches,
                matches,
            )
            is_counted[slot, position] = True
    return counts.ravel(), is_counted


def _build_histogram(
    bins: Bins, frontier: _Frontier, codes: np.ndarray, sample: _BootstrapRows
) -> np.ndarray:
    """Count the bootstrap rows by label in each histogram cell of a frontier."""
    counts, is_counted = _count_dense_categoricals(bins, frontier, codes, sample)
    remaining = (~is_counted).sum(axis=1)
    order = np.argsort(is_counted, axis=1, kind="stable")[:, : remaining.max()]
    cells = (
        np.take_along_axis(field, order, axis=1).T for field in frontier.cells(bins)
    )
    for position, (base_bin, size, start) in enumerate(zip(*cells)):
        if (remaining == position).any():
            pending = np.flatnonzero((remaining > position).take(sample.slot))
            sample = _BootstrapRows(*(field.take(pending) for field in sample))
        code = codes.take(
            (bins.column[base_bin] * codes.shape[1]).take(sample.slot) + sample.rows
        )
        if (size < bins.sizes[bins.column[base_bin]]).any():
            code -= bins.code[base_bin].take(sample.slot)
            code *= code < size.astype(code.dtype).take(sample.slot)
        np.add.at(
            counts,
            (2 * start).take(sample.slot) + (2 * code + sample.label),
            sample.copies,
        )
    return counts


def _build_tree_histograms(
    bins: Bins, fronts: Broadcast, task: _PartitionState
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's ID and histogram, downcast to the smallest dtype that holds the counts."""
    block, assignments = task
    for tree_id, frontier in fronts.value.items():
        rows = np.flatnonzero(np.unpackbits(assignments[tree_id].bits).view(bool))
        active_rows = BinnedRows(
            block.codes[:0], block.labels.take(rows), block.lots.take(rows)
        )
        sample_counts = _POISSON_LOOKUP.take(active_rows.draws(tree_id) >> 16).astype(
            np.int32
        )
        sample = _BootstrapRows(
            rows,
            assignments[tree_id].slots.astype(np.intp),
            active_rows.labels,
            sample_counts,
        )
        counts = _build_histogram(bins, frontier, block.codes, sample)
        yield tree_id, counts.astype(np.min_scalar_type(counts.max()))


def _find_best_splits(
    growth: Growth, fronts: Broadcast, counted: tuple[int, np.ndarray]
) -> tuple[int, float, Splits, list]:
    """Return the tree ID, the first frontier leaf's mean label, the best splits and the splittable children."""
    tree_id = counted[0]
    counts = counted[1].reshape(-1, 2).T.astype(int, order="C")
    frontier = fronts.value[tree_id]
    base_bins, sizes, starts = frontier.cells(growth.bins)
    prefix_sums = np.cumsum(np.pad(counts, ((0, 0), (1, 0))), axis=1)
    left = prefix_sums[:, :-1] - np.repeat(
        prefix_sums[:, starts.ravel()], sizes.ravel(), axis=1
    )
    right = (
        np.repeat(prefix_sums[:, (starts + sizes).ravel()], sizes.ravel(), axis=1)
        - prefix_sums[:, :-1]
    )
    # Every target has magnitude 1, so squared error ranks splits the same way as Gini impurity.
    left, right = (np.broadcast_to(side, (2, *side.shape)) for side in (left, right))
    gains = growth.gains(left, right)
    max_gains = np.maximum.reduceat(gains, starts[:, 0])
    candidates = np.flatnonzero(gains == np.repeat(max_gains, sizes.sum(axis=1)))
    best = candidates[np.searchsorted(candidates, starts[max_gains > 0, 0])]
    children = np.stack([left[..., best], right[..., best]], axis=-1)
    split_bins = np.repeat((base_bins - starts).ravel(), sizes.ravel())[best] + best
    splits = Splits(
        frontier.nodes[max_gains > 0],
        split_bins,
        gains[best],
        growth.weighed(children)[1],
    )
    is_splittable = children[0].all(axis=0) & (
        children[0].sum(axis=0) >= 2 * growth.min_leaf_rows
    )
    return (
        tree_id,
        growth.weighed(right[..., 0])[1],
        splits,
        np.flatnonzero(is_splittable),
    )


def _prune_tree(tree: Tree) -> Tree:
    """Collapse sibling leaves that predict the same label into their parent, as MLlib does."""
    split = tree.split.copy()
    left = left_children(tree.split)
    keep_mask = np.ones(len(tree.split), bool)
    for _ in cumulative_level_sizes(tree.split):
        parents = np.flatnonzero(split)
        siblings = left[parents] + np.arange(2)[:, None]
        is_redundant = ~split[siblings].any(axis=0) & np.equal(
            *(tree.value[siblings] > 0)
        )
        split[parents[is_redundant]], keep_mask[siblings[:, is_redundant]] = 0, False
    return Tree(
        split[keep_mask], (tree.gain * (split > 0))[keep_mask], tree.value[keep_mask]
    )


def fit_random_forest(growth: Growth, size: int, binned_rdd: RDD) -> RandomForest:
    """Train `size` trees together, each on a bootstrap sample, considering sqrt(num_features) features per node."""
    num_features = growth.bins.width
    trees = [Tree.leaf()] * size
    active_nodes = dict.fromkeys(range(size), np.zeros(1, int))

    def build_frontier(tree_id: int, depth: int) -> _Frontier:
        nodes = active_nodes[tree_id]
        rng = np.random.default_rng([rules.SEED, tree_id, depth])
        return _Frontier(
            nodes,
            _sample_features(rng, len(nodes), num_features, ceil(sqrt(num_features))),
        )

    state_rdds = [binned_rdd.map(partial(_assign_to_roots, size))]
    with ExitStack() as cleanup:
        for depth in range(growth.depth):
            if not active_nodes:
                break
            cleanup.callback(state_rdds[-1].persist(CACHE_STORAGE_LEVEL).unpersist)
            fronts = binned_rdd.context.broadcast(
                {tree_id: build_frontier(tree_id, depth) for tree_id in active_nodes}
            )
            histograms = state_rdds[-1].flatMap(
                partial(_build_tree_histograms, growth.bins, fronts)
            )
            totals = histograms.reduceByKey(
                partial(np.add, dtype=int), min(size, binned_rdd.getNumPartitions())
            )
            parents, active_nodes, steps = active_nodes, {}, {}
            for tree_id, mean, splits, splittable in totals.map(
                partial(_find_best_splits, growth, fronts)
            ).collect():
                if len(splittable):
                    active_nodes[tree_id] = len(trees[tree_id].split) + splittable
                    steps[tree_id] = _FrontierSplits.of(
                        parents[tree_id], splits, splittable
                    )
                trees[tree_id] = (trees[tree_id] if depth else Tree.leaf(mean)).grown(
                    splits
                )
            fronts.destroy()
            if depth:
                state_rdds.pop(0).unpersist()
            # Recomputing a lost partition replays every split, so keep these broadcasts until training ends.
            steps_broadcast = binned_rdd.context.broadcast(steps)
            cleanup.callback(steps_broadcast.destroy)
            state_rdds.append(
                state_rdds[-1].map(partial(_apply_splits, growth.bins, steps_broadcast))
            )
    return RandomForest(growth.bins, [_prune_tree(tree) for tree in trees])
