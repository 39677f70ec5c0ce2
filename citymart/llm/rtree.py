"""An R-tree over one shard's labelled points, for top-k inner product search within a score range.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997), using the label as the
first axis. Within a bounding box, each coordinate's contribution to an inner product lies between its values at the
two endpoints. Summing these intervals bounds the score of every point in the box.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from citymart.llm.vectors import inner_products

LEAF_POINTS = 128
FANOUT = 16


@dataclass(frozen=True)
class Queries:
    """A batch of queries, each matching points whose score against ``anchors[anchor]`` is in [``low``, ``high``].

    Matches must have the query's ``label`` if ``same_label`` is set, and a different label otherwise. The query's
    ``own_row`` is excluded.
    """

    anchors: np.ndarray
    anchor: np.ndarray
    label: np.ndarray
    own_row: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def anchors_of(self, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct anchors of the given queries, and each query's index into them."""
        anchor_ids, inverse = np.unique(self.anchor[query_ids], return_inverse=True)
        return self.anchors[anchor_ids], inverse

    def admit(
        self, query_ids: np.ndarray, min_label: np.ndarray, max_label: np.ndarray
    ) -> np.ndarray:
        """Return whether each label range contains a label that passes each query's label filter."""
        label = self.label[query_ids, None]
        return (
            (min_label <= label) & (label <= max_label)
            if self.same_label
            else (min_label != label) | (max_label != label)
        )


@dataclass(frozen=True)
class Level:
    """One tree level: minimum bounding boxes from ``low`` to ``high``, with ``members`` indexing the level below."""

    low: np.ndarray
    high: np.ndarray
    members: list[np.ndarray]


class RTree:
    def __init__(
        self, labels: np.ndarray, points: np.ndarray, leaf_points: int = LEAF_POINTS
    ):
        self.labels = labels
        self.points = points
        self.levels = []
        # Number of (query, point) pairs scored across all searches.
        self.n_scored = 0
        low = high = np.column_stack([labels, points])
        while not self.levels or len(low) > 1:
            members = sort_tile_partition(
                low + high, FANOUT if self.levels else leaf_points
            )
            low = np.stack([low[group].min(axis=0) for group in members])
            high = np.stack([high[group].max(axis=0) for group in members])
            self.levels.append(Level(low, high, members))

    def search(
        self, queries: Queries, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, row, score) arrays of the top ``k`` points per query, breaking ties by lowest row index.

        All queries share one best-first priority queue. Each entry holds a box, the queries it may match and their
        upper bounds. When a box is popped, queries whose bound is strictly below their k-th best score are pruned.
        """
        top_k = _Best(queries.low, k, len(self.points))
        all_query_ids = np.arange(len(queries.low))
        queue = [(0, len(self.levels) - 1, 0, all_query_ids, queries.high)]
        while queue:
            _, level, box, query_ids, upper = heappop(queue)
            query_ids = query_ids[upper >= top_k.kth(query_ids)]
            members = self.levels[level].members[box]
            if len(query_ids) and level:
                for child, child_query_ids, upper in self._open_boxes(
                    level - 1, members, queries, query_ids, top_k.kth(query_ids)
                ):
                    heappush(
                        queue, (-upper.max(), level - 1, child, child_query_ids, upper)
                    )
            elif len(query_ids):
                self._score_leaf(members, queries, query_ids, top_k)
        return top_k.found()

    def _open_boxes(
        self,
        level: int,
        boxes: np.ndarray,
        queries: Queries,
        query_ids: np.ndarray,
        min_scores: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        low = self.levels[level].low[boxes]
        high = self.levels[level].high[boxes]
        anchors, inverse = queries.anchors_of(query_ids)
        pos_neg_parts = np.hstack([np.maximum(anchors, 0), np.minimum(anchors, 0)])
        lower = inner_products(pos_neg_parts, np.hstack([low[:, 1:], high[:, 1:]]))[
            inverse
        ]
        upper = np.minimum(
            inner_products(pos_neg_parts, np.hstack([high[:, 1:], low[:, 1:]]))[
                inverse
            ],
            queries.high[query_ids, None],
        )
        is_candidate = queries.admit(query_ids, low[:, 0], high[:, 0]) & (
            upper >= np.maximum(lower, min_scores[:, None])
        )
        for box, query_mask, bounds in zip(boxes, is_candidate.T, upper.T):
            if query_mask.any():
                yield box, query_ids[query_mask], bounds[query_mask]

    def _score_leaf(
        self, rows: np.ndarray, queries: Queries, query_ids: np.ndarray, top_k: "_Best"
    ) -> None:
        anchors, inverse = queries.anchors_of(query_ids)
        scores = inner_products(anchors, self.points[rows])[inverse]
        self.n_scored += scores.size
        in_range = (scores >= top_k.kth(query_ids)[:, None]) & (
            scores <= queries.high[query_ids, None]
        )
        query_idx, row_idx = np.nonzero(in_range)
        query, row = query_ids[query_idx], rows[row_idx]
        is_match = (
            (self.labels[row] == queries.label[query]) == queries.same_label
        ) & (row != queries.own_row[query])
        top_k.offer(
            query[is_match], row[is_match], scores[query_idx, row_idx][is_match]
        )


class _Best:
    """Running top-k rows per query. Empty slots hold the query's minimum score and the sentinel row ``n_rows``."""

    def __init__(self, low: np.ndarray, k: int, n_rows: int):
        self._scores = np.repeat(low[:, None], k, 1)
        self._rows = np.full((len(low), k), n_rows)
        self._n_rows = n_rows

    def kth(self, query_ids: np.ndarray) -> np.ndarray:
        return self._scores[query_ids, -1]

    def offer(
        self, query_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate rows into the top k. Each must score at least its query's current k-th best."""
        is_better = (scores > self.kth(query_ids)) | (rows < self._rows[query_ids, -1])
        updated_ids = np.unique(query_ids[is_better])
        k = self._rows.shape[1]
        query_ids = np.append(np.repeat(updated_ids, k), query_ids[is_better])
        rows = np.append(self._rows[updated_ids], rows[is_better])
        scores = np.append(self._scores[updated_ids], scores[is_better])
        order = np.lexsort((rows, -scores, query_ids))
        top_idx = order[
            np.searchsorted(query_ids[order], updated_ids)[:, None] + np.arange(k)
        ]
        self._rows[updated_ids], self._scores[updated_ids] = (
            rows[top_idx],
            scores[top_idx],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_filled = self._rows < self._n_rows
        return np.nonzero(is_filled)[0], self._rows[is_filled], self._scores[is_filled]


def sort_tile_partition(centres: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Partition rows into tiles of at most ``capacity``: first into slabs of whole labels, then by axis, widest first."""
    label_order = np.argsort(centres[:, 0], kind="stable")
    label_starts = 1 + np.flatnonzero(np.diff(centres[label_order, 0]))
    # Rare labels share a slab.
    slab_starts = label_starts[np.diff(label_starts // capacity, prepend=0) > 0]
    axes = 1 + np.argsort(-np.ptp(centres[:, 1:], axis=0), kind="stable")
    return [
        tile
        for slab in np.split(label_order, slab_starts)
        for tile in _split_into_tiles(centres, slab, axes, capacity)
    ]


def _split_into_tiles(
    centres: np.ndarray, rows: np.ndarray, axes: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    n_tiles = math.ceil(len(rows) / capacity)
    if n_tiles == 1 or not len(axes):
        yield from np.array_split(rows, n_tiles)
        return
    slab_size = capacity * math.ceil(n_tiles / math.ceil(n_tiles ** (1 / len(axes))))
    rows = rows[np.argsort(centres[rows, axes[0]], kind="stable")]
    for start in range(0, len(rows), slab_size):
        yield from _split_into_tiles(
            centres, rows[start : start + slab_size], axes[1:], capacity
        )
