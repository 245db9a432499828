"""A robust-pruned directed graph over the vectors of one shard, based on Vamana (DiskANN).

Search and pruning are vectorized across many nodes, so each step is a few array operations.
"""

from dataclasses import dataclass

import numpy as np

from starmill.llm.batches import run_starts

NO_EDGE = -1

_NUM_ENTRY_NODES = 16
_MAX_BATCH_SIZE = 256


@dataclass(frozen=True)
class Graph:
    """A directed graph where ``edges[n]`` is node ``n``'s adjacency list, padded with ``NO_EDGE``.

    Every node is reachable from the entry nodes in ``entries``.
    """

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, returning each query's ``width`` nearest nodes and all expanded nodes.

        The beam holds the best ``width`` nodes seen so far. The nearest unexpanded one is expanded
        until none remain. Both results are padded with ``NO_EDGE``.
        """
        num_queries = len(queries)
        # The last column is a sentinel for NO_EDGE, which is always marked as seen and expanded.
        seen = np.zeros((num_queries, len(self.vectors) + 1), bool)
        seen[:, NO_EDGE] = True
        expanded = seen.copy()
        beam = np.full((num_queries, width), NO_EDGE)
        distances = np.full((num_queries, width), np.inf)
        active = np.arange(num_queries)
        candidates = np.tile(self.entries, (num_queries, 1))
        expansion_history = []
        while len(active):
            rows, columns = np.nonzero(~seen[active[:, None], candidates])
            query_idx = active[rows]
            nodes = candidates[rows, columns]
            seen[query_idx, nodes] = True
            candidate_distances = np.full(candidates.shape, np.inf)
            diffs = self.vectors[nodes] - queries[query_idx]
            candidate_distances[rows, columns] = np.einsum("ij,ij->i", diffs, diffs)

            merged_distances = np.c_[distances[active], candidate_distances]
            order = np.argsort(merged_distances, axis=1)[:, :width]
            distances[active] = top_distances = np.take_along_axis(
                merged_distances, order, 1
            )
            top_nodes = np.take_along_axis(np.c_[beam[active], candidates], order, 1)
            beam[active] = top_nodes = np.where(
                np.isfinite(top_distances), top_nodes, NO_EDGE
            )

            unexpanded = ~expanded[active[:, None], top_nodes]
            unfinished = unexpanded.any(axis=1)
            active = active[unfinished]
            nearest_idx = unexpanded.argmax(axis=1)[unfinished]
            next_nodes = beam[active, nearest_idx]
            expanded[active, next_nodes] = True
            expansion_history.append(np.full(num_queries, NO_EDGE))
            expansion_history[-1][active] = next_nodes
            candidates = self.edges[next_nodes]
        return beam, np.stack(expansion_history, axis=1)


def build_graph(vectors: np.ndarray, degree: int, width: int, alpha: float) -> Graph:
    """Build a graph over distinct ``vectors`` with at most ``degree`` outgoing edges per node.

    Nodes are inserted in batches of increasing size. A greedy search with beam ``width`` finds each
    node's candidate neighbours, pruning selects among them, and reverse edges are added from those
    selected. Adjacency lists may grow to twice ``degree`` before they are pruned again.
    """
    num_nodes = len(vectors)
    medoid = ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin()
    insert_order = np.random.default_rng(0).permutation(num_nodes)
    insert_order = np.r_[medoid, insert_order[insert_order != medoid]]
    edges = np.full((num_nodes, 2 * degree), NO_EDGE)

    def rebuild_edges(nodes: np.ndarray, candidates: np.ndarray) -> None:
        edges[nodes] = NO_EDGE
        for start in range(0, len(nodes), _MAX_BATCH_SIZE):
            batch_nodes, batch_candidates = (
                arr[start : start + _MAX_BATCH_SIZE] for arr in (nodes, candidates)
            )
            edges[batch_nodes, :degree] = prune(
                vectors, batch_nodes, batch_candidates, degree, alpha
            )

    num_inserted = 1
    while num_inserted < num_nodes:
        batch = insert_order[
            num_inserted : num_inserted + min(num_inserted // 4 + 1, _MAX_BATCH_SIZE)
        ]
        partial_graph = Graph(
            vectors, edges, insert_order[: min(num_inserted, _NUM_ENTRY_NODES)]
        )
        rebuild_edges(batch, partial_graph.search(vectors[batch], width)[1])
        targets, adjacency = _with_reverse_edges(edges, batch)
        overflowing = (adjacency[:, 2 * degree :] != NO_EDGE).any(axis=1)
        edges[targets] = adjacency[:, : 2 * degree]
        rebuild_edges(targets[overflowing], adjacency[overflowing])
        num_inserted += len(batch)

    overflowing = np.flatnonzero(edges[:, degree] != NO_EDGE)
    rebuild_edges(overflowing, edges[overflowing])
    edges = edges[:, :degree]
    return Graph(
        vectors, edges, _ensure_reachability(edges, insert_order[:_NUM_ENTRY_NODES])
    )


def prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours per node from its distinct ``candidates``.

    The nearest candidate is selected first, and excludes any candidate closer to it than to the
    node. Remaining slots are filled under a relaxed rule, which only excludes candidates that are
    ``alpha`` times closer to a selected neighbour than to the node.
    """
    diffs = vectors[candidates] - vectors[nodes][:, None]
    gram = diffs @ diffs.transpose(0, 2, 1)
    sq_dist_to_node = np.einsum("ijj->ij", gram)
    rows = np.arange(len(nodes))
    available = candidates != NO_EDGE
    sq_dist_to_selected = np.full(candidates.shape, np.inf)
    selected = np.full((len(nodes), degree), NO_EDGE)
    for slot in range(degree):
        strict = available & (sq_dist_to_selected > sq_dist_to_node)
        relaxed = available & (alpha**2 * sq_dist_to_selected > sq_dist_to_node)
        eligible = np.where(strict.any(axis=1, keepdims=True), strict, relaxed)
        if not eligible.any():
            break
        nearest = np.where(eligible, sq_dist_to_node, np.inf).argmin(axis=1)
        selected[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], NO_EDGE
        )
        available[rows, nearest] = False
        sq_dist_to_nearest = (
            sq_dist_to_node
            + sq_dist_to_node[rows, nearest, None]
            - 2 * gram[rows, nearest]
        )
        sq_dist_to_selected = np.minimum(sq_dist_to_selected, sq_dist_to_nearest)
    return selected


def _with_reverse_edges(
    edges: np.ndarray, batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the out-neighbours of ``batch`` and their adjacency lists with reverse edges added."""
    rows, columns = np.nonzero(edges[batch] != NO_EDGE)
    edge_targets = edges[batch[rows], columns]
    order = np.argsort(edge_targets, kind="stable")
    starts = run_starts(edge_targets[order])
    targets = edge_targets[order][starts]
    num_new_edges = np.diff(starts, append=len(order))
    adjacency = np.c_[
        edges[targets], np.full((len(targets), num_new_edges.max()), NO_EDGE)
    ]
    target_idx = np.repeat(np.arange(len(targets)), num_new_edges)
    first_free = (adjacency != NO_EDGE).sum(axis=1)
    adjacency[target_idx, (first_free - starts)[target_idx] + np.arange(len(order))] = (
        batch[rows][order]
    )
    return targets, adjacency


def _ensure_reachability(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return ``entries`` plus any extra entry nodes needed to reach nodes disconnected by pruning."""
    visited = np.arange(len(edges) + 1) == len(edges)
    frontier = entries
    while not visited.all():
        if not len(frontier):
            frontier = np.array([visited.argmin()])
            entries = np.r_[entries, frontier]
        visited[frontier] = True
        neighbours = np.unique(edges[frontier])
        frontier = neighbours[~visited[neighbours]]
    return entries
