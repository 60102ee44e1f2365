"""Minimum-cost binary labelling of the nodes of a sparse graph using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge to the sink.
    Cutting an edge (a, b, capacity) costs its capacity. Each node in turn pushes its excess along shortest augmenting
    paths. Nodes visited by a failed breadth-first search can never reach the sink and are skipped by later searches,
    so chains of any length take roughly linear time.
    """
    excess = list(terminal_capacities)
    is_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        parents, queue = {start: start}, [start]
        for node in queue:
            for neighbor, residual_capacity in residual[node].items():
                if (
                    residual_capacity
                    and neighbor not in parents
                    and not is_source_side[neighbor]
                ):
                    parents[neighbor] = node
                    if excess[neighbor] < 0:
                        return neighbor, parents
                    queue.append(neighbor)
        return None, parents

    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            end, parents = find_augmenting_path(start)
            if end is None:
                for node in parents:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return is_source_side
