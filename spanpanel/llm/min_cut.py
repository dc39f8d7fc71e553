"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut (Greig et al., 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence


def min_cut_labels(
    gains: Sequence[int], edge_weights: Mapping[tuple[int, int], int]
) -> list[bool]:
    """Return labels that maximise the total gain of selected nodes minus the weight of cut edges.

    A positive gain is the capacity of an edge from the source, and a negative gain that of an edge
    to the sink. Flow is pushed along shortest augmenting paths. If a node has excess capacity but
    no augmenting path, it and all nodes reachable from it are fixed on the source side. Ties are
    broken by selecting the fewest nodes.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for (u, v), capacity in edge_weights.items():
        residual[u][v] = residual[v][u] = capacity
    on_source_side = [False] * len(gains)
    for start in range(len(gains)):
        while excess[start] > 0 and not on_source_side[start]:
            end, parents = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in parents:
                    on_source_side[node] = True
                continue
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path),
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual capacity to the sink (or None) and the BFS tree."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in parents and not on_source_side[neighbor]:
                parents[neighbor] = node
                if excess[neighbor] < 0:
                    return neighbor, parents
                queue.append(neighbor)
    return None, parents
