"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Inserts and searches are batched, so that each step of a beam search is one vectorized NumPy
operation over many queries.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from citymart.llm.corpus import lengths_to_offsets, concat_ranges
from citymart.llm.words import sorted_distinct

# Neighbours per node on the upper layers; the bottom layer has twice as many.
DEGREE = 12
BUILD_BEAM_WIDTH = 32
BATCH_SIZE = 512


class Graph:
    """An HNSW index in which ``layers[level][node]`` holds the node's neighbours, padded with -1.

    Nodes must be in random order. Each layer holds the first ``1 / DEGREE`` of the layer below, so node 0 is
    the entry point.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers
        self._visits = np.zeros((BATCH_SIZE, len(vectors) + 1), np.uint8)
        self._stamp = 0

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        graph = cls(
            vectors,
            [np.full(shape, -1, np.int32) for shape in layer_shapes(len(vectors))],
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            stop = min(2 * n_inserted, n_inserted + BATCH_SIZE, len(vectors))
            graph._insert(np.arange(n_inserted, stop))
            n_inserted = stop
        return graph

    @classmethod
    def from_links(cls, vectors: np.ndarray, links: np.ndarray) -> "Graph":
        shapes = layer_shapes(len(vectors))
        offsets = lengths_to_offsets([rows * width for rows, width in shapes])
        return cls(
            vectors,
            [
                links[start:stop].reshape(shape)
                for shape, start, stop in zip(shapes, offsets, offsets[1:])
            ],
        )

    def links(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def within(
        self,
        queries: np.ndarray,
        min_similarity: float,
        beam_width: int,
        seeds: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a range search, yielding distinct (query, node) pairs that meet ``min_similarity`` in bounded batches.

        A beam search finds the initial hits, which are expanded through their neighbours until no new hits appear, so
        dense clusters are not truncated to the beam width. ``seeds`` gives each query an entry node, skipping the
        descent through the upper layers. A beam at least as wide as the graph falls back to brute force.
        """
        for start in range(0, len(queries), BATCH_SIZE):
            batch = queries[start : start + BATCH_SIZE].astype(np.float32)
            if beam_width >= len(self.vectors):
                hits = (
                    np.nonzero(query @ self.vectors.T >= min_similarity)
                    for query in batch[:, None]
                )
                yield from (
                    (start + i + query_idx, nodes)
                    for i, (query_idx, nodes) in enumerate(hits)
                )
                continue
            entry_points = (
                self._descend(batch)
                if seeds is None
                else seeds[start : start + BATCH_SIZE, None]
            )
            nodes, similarities = self._beam_search(
                self.layers[0], batch, entry_points, beam_width
            )
            query_idx, slots = np.nonzero(similarities >= min_similarity)
            for query_idx, nodes in self._spread(
                batch, query_idx, nodes[query_idx, slots], min_similarity
            ):
                yield start + query_idx, nodes

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._beam_search(layer, queries, entry_points, 1)[0]
        return entry_points

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes >= 0,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
            -np.inf,
        )

    def _fresh_visits(self) -> tuple[np.ndarray, int, int]:
        """Return the flat query-by-node visited table, its width, and an unused stamp that avoids clearing it."""
        self._stamp = self._stamp % 255 + 1
        if self._stamp == 255:
            self._visits[:] = 0
        return self._visits.ravel(), self._visits.shape[1], self._stamp

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``beam_width`` nodes that each query reaches from its entry point, and their similarities."""
        nodes = np.full((len(queries), beam_width), -1)
        similarities = np.full((len(queries), beam_width), -np.inf, np.float32)
        nodes[:, :1], similarities[:, :1] = entry_points, self._similarities(
            queries, entry_points
        )
        is_open, (visited, width, stamp) = nodes >= 0, self._fresh_visits()
        visited[np.arange(len(queries)) * width + nodes[:, 0]] = stamp
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = np.where(is_open[active], similarities[active], -np.inf).argmax(
                axis=1
            )
            is_open[active, best] = False
            neighbours = layer[nodes[active, best]]
            # The padding value, -1, indexes the visited table's spare column.
            flat_idx = active[:, None] * width + neighbours
            neighbours, visited[flat_idx] = (
                np.where(visited.take(flat_idx) == stamp, -1, neighbours),
                stamp,
            )
            scores = np.hstack(
                [similarities[active], self._similarities(queries[active], neighbours)]
            )
            top_idx = (
                np.argpartition(-scores, beam_width - 1)[:, :beam_width]
                + scores.shape[1] * np.arange(len(active))[:, None]
            )
            similarities[active] = scores.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
            is_open[active] = np.hstack([is_open[active], neighbours >= 0]).take(
                top_idx
            )
        return nodes, similarities

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR format: per-node offsets and a flat array of neighbours."""
        n_nodes, (sources, slots) = len(self.vectors), np.nonzero(self.layers[0] >= 0)
        targets = self.layers[0][sources, slots].astype(np.int64)
        edge_keys = sorted_distinct(
            np.concatenate([sources * n_nodes + targets, targets * n_nodes + sources])
        )
        return (
            np.searchsorted(edge_keys, np.arange(n_nodes + 1) * n_nodes),
            edge_keys % n_nodes,
        )

    def _spread(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        nodes: np.ndarray,
        min_similarity: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the given hits, then flood-fill from them through neighbours that meet ``min_similarity``."""
        (offsets, neighbours), (visited, width, stamp) = (
            self._both_ways,
            self._fresh_visits(),
        )
        stack = [query_idx * width + nodes]
        chunk_size = 64 * BATCH_SIZE
        visited[stack[0]] = stamp
        while stack:
            query_idx, nodes = np.divmod(stack.pop(), width)
            yield query_idx, nodes
            degrees = offsets[nodes + 1] - offsets[nodes]
            candidates = (
                np.repeat(query_idx * width, degrees)
                + neighbours[concat_ranges(offsets[nodes], degrees)]
            )
            candidates = sorted_distinct(candidates[visited[candidates] != stamp])
            visited[candidates] = stamp
            hits = candidates[
                paired_dot_products(
                    queries, self.vectors, *np.divmod(candidates, width)
                )
                >= min_similarity
            ]
            stack += [
                hits[start : start + chunk_size]
                for start in range(0, len(hits), chunk_size)
            ]

    def _insert(self, batch: np.ndarray) -> None:
        queries = self.vectors[batch]
        entry_points = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            entry_points, similarities = self._beam_search(
                layer, queries, entry_points, BUILD_BEAM_WIDTH if len(new_nodes) else 1
            )
            if len(new_nodes):
                self._connect(
                    layer,
                    new_nodes,
                    entry_points[: len(new_nodes)],
                    similarities[: len(new_nodes)],
                )
            entry_points = np.take_along_axis(
                entry_points, similarities.argmax(axis=1)[:, None], axis=1
            )

    def _connect(
        self,
        layer: np.ndarray,
        new_nodes: np.ndarray,
        beam_nodes: np.ndarray,
        similarities: np.ndarray,
    ) -> None:
        # Nodes in the same batch cannot reach each other through the graph yet, so add them as candidates directly.
        batch_similarities = self.vectors[new_nodes] @ self.vectors[new_nodes].T
        batch_similarities[np.triu_indices(len(new_nodes))] = -np.inf
        candidates = np.column_stack(
            [beam_nodes, np.where(np.isfinite(batch_similarities), new_nodes, -1)]
        )
        scores = np.column_stack([similarities, batch_similarities])
        nearest = np.take_along_axis(
            candidates, np.argsort(-scores, axis=1)[:, :BUILD_BEAM_WIDTH], axis=1
        )
        layer[new_nodes, :DEGREE] = self._diverse(new_nodes, nearest, DEGREE)
        sources, slots = np.nonzero(layer[new_nodes] >= 0)
        targets = layer[new_nodes[sources], slots]
        order = np.argsort(targets, kind="stable")
        unique_targets, first_idx, counts = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        reverse_links = np.full((len(unique_targets), BUILD_BEAM_WIDTH), -1, np.int32)
        positions = np.arange(len(order)) - np.repeat(first_idx, counts)
        in_bounds = positions < BUILD_BEAM_WIDTH
        reverse_links[
            np.repeat(np.arange(len(unique_targets)), counts)[in_bounds],
            positions[in_bounds],
        ] = new_nodes[sources[order]][in_bounds]
        merged = -np.sort(
            -np.column_stack([layer[unique_targets], reverse_links]), axis=1
        )
        needs_pruning = merged[:, layer.shape[1]] >= 0
        layer[unique_targets] = merged[:, : layer.shape[1]]
        if needs_pruning.any():
            prune_candidates = merged[
                needs_pruning, : (merged[needs_pruning] >= 0).sum(axis=1).max()
            ]
            layer[unique_targets[needs_pruning]] = self._diverse(
                unique_targets[needs_pruning], prune_candidates, layer.shape[1]
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours, nearest first, preferring those closer to the node than to any already selected."""
        similarities = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-similarities, axis=1)
        candidates, similarities = (
            np.take_along_axis(values, order, axis=1)
            for values in (candidates, similarities)
        )
        candidate_vectors = self.vectors[candidates]
        occludes = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > similarities[:, None, :]
        )
        selected = candidates >= 0
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= ~(occludes[:, i, i + 1 :] & selected[:, i, None])
        return np.take_along_axis(
            candidates,
            np.argsort(~selected, axis=1, kind="stable")[:, :max_neighbours],
            axis=1,
        )


def layer_shapes(n_nodes: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * DEGREE)]
    while (n_nodes := n_nodes // DEGREE) > 1:
        shapes.append((n_nodes, DEGREE))
    return shapes


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``left[left_idx[i]] @ right[right_idx[i]]`` for every i, in chunks to bound memory use."""
    products = np.empty(len(left_idx), left.dtype)
    chunk_size = max(1, 2**20 // left.shape[1])
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left[left_idx[chunk]], right[right_idx[chunk]]
        )
    return products
