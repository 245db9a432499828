"""Brute-force reference implementations for verifying the distributed graph algorithms."""

from collections.abc import Iterable
from itertools import product

import numpy as np


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def within_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def pagerank(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    n = len(nodes)
    weights = np.zeros((n, n))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )
    return dict(zip(nodes, scores))


def shortest_paths(edges: list[tuple]) -> list[tuple]:
    """Compute all-pairs shortest paths with Floyd-Warshall, minimizing cost and then hop count."""
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    distances = {
        (src, dst): (cost, 1) for src, dst, cost in sorted(edges, reverse=True)
    }
    for via, src, dst in product(nodes, repeat=3):
        if (src, via) in distances and (via, dst) in distances:
            candidate = tuple(map(sum, zip(distances[src, via], distances[via, dst])))
            distances[src, dst] = min(candidate, distances.get((src, dst), candidate))
    return sorted(
        (src, dst, *path) for (src, dst), path in distances.items() if src != dst
    )
