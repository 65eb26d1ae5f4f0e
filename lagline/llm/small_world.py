"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard of unit vectors.

Inserts and searches are batched so that each hop takes only a few vectorized operations.
"""

from typing import NamedTuple

import numpy as np

from lagline.llm.ragged import Ragged, lengths_to_offsets, portions, run_offsets

NO_NODE = -1
_BATCH_SIZE = 256
_VALUES_PER_BATCH = 2**20


class Graph(NamedTuple):
    """An HNSW index. ``layers[0]`` holds the adjacency lists of all vectors; each higher layer covers a shorter prefix.

    The vectors must be in random order, so that these prefixes are equivalent to HNSW's random level assignment.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @staticmethod
    def empty(vectors: np.ndarray, degree: int) -> "Graph":
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) > degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32)
            )
        return Graph(vectors.astype(np.float32), layers)

    @staticmethod
    def build(vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        graph, n_added = Graph.empty(vectors, degree), 1
        for level_end in sorted(len(layer) for layer in graph.layers):
            while n_added < level_end:
                batch = np.arange(n_added, min(n_added + _BATCH_SIZE, level_end))
                nearest = np.zeros((len(batch), 1), np.int32)
                for layer in reversed(graph.layers):
                    nearest = graph._search_layer(
                        layer,
                        graph.vectors[batch],
                        nearest,
                        beam if n_added < len(layer) else 1,
                    )
                    if n_added < len(layer):
                        graph._connect(layer, batch, nearest, degree)
                n_added += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Find each query's ``beam`` approximate nearest neighbours by greedy descent, then beam search on layer 0."""
        queries, nearest = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int32
        )
        for level in reversed(range(len(self.layers))):
            nearest = self._search_layer(
                self.layers[level], queries, nearest, 1 if level else beam
            )
        return nearest

    def both_ways(self) -> Ragged:
        """Return undirected adjacency lists for the base layer, combining each node's outgoing and incoming edges."""
        n_nodes = len(self.vectors)
        nodes, slots = np.nonzero(self.layers[0] != NO_NODE)
        neighbours = self.layers[0][nodes, slots].astype(np.int64)
        sources, targets = np.divmod(
            np.union1d(nodes * n_nodes + neighbours, neighbours * n_nodes + nodes),
            n_nodes,
        )
        return Ragged(
            targets, lengths_to_offsets(np.bincount(sources, minlength=n_nodes))
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        rows = np.arange(len(queries))
        # NO_NODE indexes the extra last column, which is always marked as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[rows[:, None], entry_points] = True
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        cosines = self._cosines(queries, nodes)
        unexpanded = cosines.copy()
        while len(rows := rows[unexpanded[rows].max(axis=1) > -np.inf]):
            best = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, best] = -np.inf
            neighbours = layer[nodes[rows, best]]
            neighbours = np.where(
                visited[rows[:, None], neighbours], NO_NODE, neighbours
            )
            visited[rows[:, None], neighbours] = True
            neighbour_cosines = self._cosines(queries[rows], neighbours)
            top_indices = np.argpartition(
                np.hstack((cosines[rows], neighbour_cosines)), -beam, axis=1
            )[:, -beam:]
            for current, new in (
                (nodes, neighbours),
                (cosines, neighbour_cosines),
                (unexpanded, neighbour_cosines),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack((current[rows], new)), top_indices, axis=1
                )
        return nodes

    def _connect(
        self, layer: np.ndarray, new_nodes: np.ndarray, nearest: np.ndarray, degree: int
    ) -> None:
        """Link new nodes to neighbours selected from ``nearest`` and from the same batch, then add reverse edges."""
        batch_cosines = self.vectors[new_nodes] @ self.vectors[new_nodes].T
        np.fill_diagonal(batch_cosines, -np.inf)
        batch_neighbours = new_nodes[
            np.argsort(-batch_cosines, axis=1)[
                :, : min(degree // 2, len(new_nodes) - 1)
            ]
        ]
        layer[new_nodes, :degree] = selected = self._diverse(
            new_nodes, np.hstack((nearest, batch_neighbours)), degree
        )
        sources = np.repeat(new_nodes, degree)
        targets = selected.ravel()
        needs_reverse_edge = (targets != NO_NODE) & ~(
            layer[targets] == sources[:, None]
        ).any(axis=1)
        sources = sources[needs_reverse_edge]
        targets = targets[needs_reverse_edge]
        order = np.lexsort(
            (-pair_cosines(self.vectors, sources, self.vectors, targets), targets)
        )
        incoming = Ragged(sources[order], run_offsets(targets[order]))
        unique_targets = targets[order][incoming.offsets[:-1]]
        row_ids = incoming.owners()
        ranks = np.arange(len(row_ids)) - incoming.offsets[row_ids]
        padded_incoming = np.full(
            (len(unique_targets), incoming.lengths.max(initial=0)), NO_NODE
        )
        padded_incoming[row_ids, ranks] = incoming.values
        candidates = -np.sort(
            -np.hstack((layer[unique_targets], padded_incoming[:, :degree])), axis=1
        )
        max_degree = layer.shape[1]
        overflows = (candidates[:, max_degree:] != NO_NODE).any(axis=1)
        layer[unique_targets] = candidates[:, :max_degree]
        layer[unique_targets[overflows]] = self._diverse(
            unique_targets[overflows], candidates[overflows], max_degree
        )

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour come first, which preserves edges out of
        dense clusters. The nearest pruned candidates fill the remaining slots.
        """
        candidates = np.pad(
            candidates,
            ((0, 0), (0, max(k - candidates.shape[1], 0))),
            constant_values=NO_NODE,
        )
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        is_pruned = candidates == NO_NODE
        for batch in portions(
            np.arange(len(nodes) + 1) * order.shape[1] * self.vectors.shape[1],
            _VALUES_PER_BATCH,
        ):
            vectors = self.vectors[candidates[batch]]
            dominates = np.triu(
                vectors @ vectors.transpose(0, 2, 1) > cosines[batch, None, :], 1
            )
            for rank in range(order.shape[1]):
                is_pruned[batch] |= dominates[:, rank] & ~is_pruned[batch, rank, None]
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :k], 1
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's cosine similarities to its row of ``nodes``, with ``-inf`` for ``NO_NODE`` entries."""
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        is_valid = nodes != NO_NODE
        cosines[is_valid] = pair_cosines(
            queries, np.nonzero(is_valid)[0], self.vectors, nodes[is_valid]
        )
        return cosines


def pair_cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each indexed pair of unit vectors, in the dtype of ``left``."""
    cosines = np.zeros(len(left_rows), left.dtype)
    batch_size = _VALUES_PER_BATCH // 8 // left.shape[1] + 1
    for start in range(0, len(left_rows), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i", left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return cosines
