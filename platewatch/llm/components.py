"""Connected components for distributed edge tables and for small in-memory graphs within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from platewatch.operators.skew import join_measured
from platewatch.session import materialize


def find_local_components(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose a representative (`leader`) for each node from itself and its neighbours.

    Iteration 0 picks the smallest id, which resolves star graphs. Later iterations pick pseudo-randomly by hash.
    """
    endpoints = array("left", "right")
    neighbours = edges.select(
        explode(endpoints).alias("node"), "left", "right"
    ).withColumn("near", explode(endpoints))
    sort_key = xxhash64(lit(iteration), "near") if iteration else col("near")
    return materialize(
        neighbours.groupBy("node").agg(min_by("near", sort_key).alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    mapping = representatives.filter(col("node") != col("leader")).toDF(column, "moved")
    return (
        join_measured(df, mapping, [column])
        .withColumn(column, coalesce("moved", column))
        .select(*df.columns)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the edges (`left`, `right`) with the smallest node in its component as `component_id`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration relabels every node with a
    representative from its neighbourhood and eliminates a constant fraction of the nodes, so even a long chain takes
    O(log n) iterations. Neighbours are partially aggregated before each shuffle and never collected into a list.
    """
    remaining_edges = materialize(edges.select("left", "right").distinct())
    mappings: list[DataFrame] = []
    while not mappings or not remaining_edges.isEmpty():
        mappings.append(_choose_representatives(remaining_edges, len(mappings)))
        relabelled_edges = _relabel_nodes(
            _relabel_nodes(remaining_edges, "left", mappings[-1]), "right", mappings[-1]
        )
        remaining_edges = materialize(
            relabelled_edges.filter(col("left") != col("right")).distinct()
        )
    representatives = mappings.pop()
    for mapping in reversed(mappings):
        representatives = _relabel_nodes(mapping, "leader", representatives)
    component_ids = representatives.groupBy("leader").agg(
        F.min("node").alias("component_id")
    )
    return join_measured(representatives, component_ids, ["leader"]).select(
        "node", "component_id"
    )
