"""Per-shard hierarchical navigable small world (HNSW) index (Malkov and Yashunin, 2018).

Nodes are numbered in random order, and each layer holds a prefix of them. Searches and insertions
run in batches of a few hundred, so that each step is one vectorized operation. Node lists are
padded with -1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 16
BUILD_BEAM_WIDTH = 48
BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4


@dataclass(frozen=True)
class HnswIndex:
    """HNSW graph over unit `vectors`. `layers` holds the adjacency lists, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> HnswIndex:
        sizes = [len(vectors)]
        while sizes[-1] > 2 * DEGREE:
            sizes.append(sizes[-1] // DEGREE)
        layers = [np.full((size, 2 * DEGREE), -1, np.int32) for size in sizes]
        graph = cls(vectors.astype(np.float32), layers)
        start = 1
        for level, size in reversed(list(enumerate(sizes))):
            while start < size:
                end = min(2 * start, start + BATCH_SIZE, size)
                graph._insert(np.arange(start, end), level)
                start = end
        return graph

    @classmethod
    def of_lists(
        cls, vectors: np.ndarray, links: np.ndarray, offsets: np.ndarray
    ) -> HnswIndex:
        """Rebuild an index from the flattened output of `as_lists`."""
        adjacency = links.reshape(-1, 2 * DEGREE)
        starts = offsets // (2 * DEGREE)
        heights = np.diff(starts)
        layers = [
            adjacency[starts[:-1][heights > level] + level]
            for level in range(heights.max())
        ]
        return cls(vectors.astype(np.float32), layers)

    def as_lists(self) -> list[np.ndarray]:
        """Return each node's adjacency lists, concatenated across its layers."""
        return [
            np.concatenate([layer[node] for layer in self.layers if node < len(layer)])
            for node in range(len(self.vectors))
        ]

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the approximate nearest neighbours and their cosine similarities.

        The search is exhaustive when `beam_width` is at least the number of nodes.
        """
        queries = queries.astype(np.float32)
        if beam_width >= len(self.vectors):
            cosines = queries @ self.vectors.T
            return np.broadcast_to(np.arange(len(self.vectors)), cosines.shape), cosines
        entries = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers[1:]):
            entries, _ = self._search_layer(
                layer, queries, entries, max(beam_width // DEGREE, 1)
            )
        return self._search_layer(self.layers[0], queries, entries, beam_width)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entries: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.pad(
            entries, ((0, 0), (0, beam_width - entries.shape[1])), constant_values=-1
        )
        cosines = self._cosines(queries, nodes)
        pending = nodes >= 0
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, nodes, True, 1)
        while len(active := np.flatnonzero(pending.any(axis=1))):
            frontier = []
            for _ in range(min(beam_width, _EXPANDED_PER_STEP)):
                nearest = pending[active].argmax(axis=1)
                neighbours = layer[nodes[active, nearest]]
                is_new = (
                    pending[active, nearest, None]
                    & ~visited[active[:, None], neighbours]
                )
                frontier.append(np.where(is_new, neighbours, -1))
                visited[active[:, None], frontier[-1]] = True
                pending[active, nearest] = False
            frontier = np.hstack(frontier)
            new_cosines = self._cosines(queries[active], frontier)
            best = np.argsort(-np.hstack([cosines[active], new_cosines]), axis=1)[
                :, :beam_width
            ]
            for state, new in (
                (nodes, frontier),
                (cosines, new_cosines),
                (pending, frontier >= 0),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), best, 1
                )
        return nodes, cosines

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, 0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, cosines, -np.inf)

    def _insert(self, nodes: np.ndarray, level: int) -> None:
        """Insert a batch of same-level nodes, linking them to search results and to each other."""
        entries = np.zeros((len(nodes), 1), np.int32)
        peers = np.where(nodes == nodes[:, None], -1, nodes)
        for layer_idx, layer in reversed(list(enumerate(self.layers))):
            beam_width = BUILD_BEAM_WIDTH if layer_idx <= level else 1
            entries, _ = self._search_layer(
                layer, self.vectors[nodes], entries, beam_width
            )
            if layer_idx <= level:
                layer[nodes, :DEGREE] = self._select(
                    nodes, np.hstack([entries, peers]), DEGREE
                )
                self._link_back(layer, nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        sources = np.repeat(new_nodes, DEGREE)
        targets = layer[new_nodes, :DEGREE].reshape(-1)
        is_missing = (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        nodes, first, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        columns = np.arange(len(order)) - first[rows]
        backlinks = np.full((len(nodes), columns.max(initial=0) + 1), -1, np.int32)
        backlinks[rows, columns] = sources[order]

        adjacency = -np.sort(-np.hstack([layer[nodes], backlinks]), axis=1)
        layer[nodes] = adjacency[:, : 2 * DEGREE]
        overfull = np.flatnonzero(adjacency[:, 2 * DEGREE] >= 0)
        for start in range(0, len(overfull), BATCH_SIZE):
            batch = overfull[start : start + BATCH_SIZE]
            layer[nodes[batch]] = self._select(
                nodes[batch], adjacency[batch], 2 * DEGREE
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected."""
        cosines = self._cosines(self.vectors[nodes], candidates)
        nearest = np.argsort(-cosines, axis=1)[:, :BUILD_BEAM_WIDTH]
        candidates, cosines = (
            np.take_along_axis(a, nearest, 1) for a in (candidates, cosines)
        )
        vectors = self.vectors.take(candidates, 0)
        dominates = np.triu(
            vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :], 1
        )
        pruned = candidates < 0
        for column in range(candidates.shape[1]):
            pruned |= dominates[:, column] & ~pruned[:, column, None]
        preferred = np.argsort(pruned, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, preferred, 1)
