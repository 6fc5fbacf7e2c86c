"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). The input vectors are in random order, so each
layer can simply be a prefix of the layer below. A node has the same index in every layer, and the
whole graph is stored in one flat array.
"""

from dataclasses import dataclass

import numpy as np

from smeltery.llm.arrays import expand_segments

NO_NODE = -1

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Graph:
    """An HNSW graph with each layer's adjacency lists concatenated in ``neighbours``.

    Each node has a fixed-width row padded with -1. Bottom-layer rows are twice as wide as the rest.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, candidates: int) -> "Graph":
        """Build the graph, connecting each node to ``links`` of its nearest ``candidates``."""
        sizes = [len(vectors)]
        while sizes[-1] >= links:
            sizes.append(sizes[-1] // links)
        layers = [
            _build_layer(
                vectors[:size], links, links if level else 2 * links, candidates
            ).ravel()
            for level, size in enumerate(sizes)
        ]
        return cls(
            vectors, np.array(sizes, np.int32), np.concatenate(layers, dtype=np.int32)
        )

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` neighbours per unit query vector, nearest first, padded with -1."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers()))):
            nearest = self._search_layer(
                layer, queries, nearest[:, 0], 1 if level else beam_width
            )
        return nearest

    def layers(self) -> list[np.ndarray]:
        """Return the adjacency lists of each layer, bottom layer first."""
        relative_sizes = np.concatenate(
            [2 * self.layer_sizes[:1], self.layer_sizes[1:]]
        )
        end_offsets = np.cumsum(relative_sizes) * (
            len(self.neighbours) // relative_sizes.sum()
        )
        parts = np.split(self.neighbours, end_offsets[:-1])
        return [part.reshape(size, -1) for part, size in zip(parts, self.layer_sizes)]

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a vectorised best-first search, expanding one node per query at each step."""
        rows = np.arange(len(queries))[:, None]
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        scores = _compute_similarities(self.vectors, queries, nodes)
        unexpanded = nodes != NO_NODE
        # The extra column is a sentinel slot indexed by the NO_NODE (-1) padding.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[rows, nodes] = True
        while unexpanded.any():
            best = np.where(unexpanded, scores, -np.inf).argmax(axis=1)[:, None]
            neighbours = np.where(
                unexpanded[rows, best], layer[nodes[rows, best][:, 0]], NO_NODE
            )
            neighbours[visited[rows, neighbours]] = NO_NODE
            visited[rows, neighbours], unexpanded[rows, best] = True, False

            nodes = np.hstack([nodes, neighbours])
            scores = np.hstack(
                [scores, _compute_similarities(self.vectors, queries, neighbours)]
            )
            unexpanded = np.hstack([unexpanded, neighbours != NO_NODE])
            top_k = (
                rows,
                np.argpartition(-scores, beam_width - 1, axis=1)[:, :beam_width],
            )
            nodes = nodes[top_k]
            scores = scores[top_k]
            unexpanded = unexpanded[top_k]
        return nodes[rows, np.argsort(-scores, axis=1)]


def _build_layer(
    vectors: np.ndarray, links: int, max_degree: int, candidates: int
) -> np.ndarray:
    """Link each node bidirectionally to earlier nodes, then prune its edges to ``max_degree``.

    A shard is small enough that one matrix product finds a new node's exact nearest predecessors
    faster than searching the partially built graph.
    """
    size = len(vectors)
    batches = np.split(np.arange(size), range(_ROWS_PER_BATCH, size, _ROWS_PER_BATCH))
    selected = np.vstack(
        [
            _select_diverse_neighbours(
                vectors,
                nodes,
                _find_nearest_predecessors(vectors, nodes, candidates),
                links,
            )
            for nodes in batches
        ]
    )
    new_nodes = np.nonzero(selected != NO_NODE)[0]
    predecessors = selected[selected != NO_NODE]
    similarities = np.vstack(
        [
            _compute_similarities(vectors, vectors[nodes], selected[nodes])
            for nodes in batches
        ]
    )
    source = np.concatenate([new_nodes, predecessors])
    target = np.concatenate([predecessors, new_nodes])
    order = np.lexsort((-np.tile(similarities[selected != NO_NODE], 2), source))
    source, rank = expand_segments(np.bincount(source, minlength=size))
    adjacency = np.full((size, 4 * max_degree), NO_NODE)
    in_bounds = rank < adjacency.shape[1]
    adjacency[source[in_bounds], rank[in_bounds]] = target[order][in_bounds]
    return np.vstack(
        [
            _select_diverse_neighbours(vectors, nodes, adjacency[nodes], max_degree)
            for nodes in batches
        ]
    )


def _find_nearest_predecessors(
    vectors: np.ndarray, nodes: np.ndarray, count: int
) -> np.ndarray:
    predecessors = np.arange(nodes[-1] + 1)
    distances = np.where(
        predecessors < nodes[:, None], -vectors[nodes] @ vectors[predecessors].T, np.inf
    )
    nearest = np.argpartition(distances, min(count, len(predecessors)) - 1, axis=1)[
        :, :count
    ]
    order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
    nearest = np.take_along_axis(nearest, order, axis=1)
    return np.where(nearest < nodes[:, None], nearest, NO_NODE)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select up to ``count`` neighbours per node from ``candidates`` sorted nearest first.

    A candidate closer to a selected neighbour than to the node is only used to fill unused slots.
    This preserves inter-cluster edges, which selecting only the nearest candidates would lose.
    """
    candidates = candidates[:, : (candidates != NO_NODE).sum(axis=1).max()]
    candidate_vectors = vectors[candidates]
    node_similarities = _compute_similarities(vectors, vectors[nodes], candidates)
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        > node_similarities[:, None, :]
    )
    pruned = candidates == NO_NODE
    for i in range(candidates.shape[1]):
        pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
    order = np.argsort(pruned, axis=1, kind="stable")[:, :count]
    selected = np.full((len(nodes), count), NO_NODE)
    selected[:, : order.shape[1]] = np.take_along_axis(candidates, order, axis=1)
    return selected


def _compute_similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes == NO_NODE, -np.inf, np.einsum("qnd,qd->qn", vectors[nodes], queries)
    )
