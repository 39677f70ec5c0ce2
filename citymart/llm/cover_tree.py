"""A cover tree over one partition's points, used to assign whole subtrees to their nearest centroid.

Each node is a ball centred on one of its points. It is covered by child balls whose radius is the next smaller
power of :data:`BASE`: the first child shares its centre, and no centre lies in an earlier child's ball (Beygelzimer,
Kakade and Langford, 2006). For its use in k-means, see Lang and Schubert, 2023.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from citymart.llm.corpus import lengths_to_offsets, concat_ranges
from citymart.llm.vectors import inner_products, squared_distances, squared_norms

BASE = 1.3
LEAF_POINTS = 32
# Points still uncovered after this many balls are too scattered to benefit from a tree and go into one overflow leaf.
MAX_BALLS = 16

# To allow for rounding error, a centroid is pruned only if its distance exceeds the bound by more than this factor.
_ROUNDING_TOLERANCE = 1 + 1e-9


@dataclass(frozen=True)
class CoverTree:
    """A cover tree with ``points`` ordered so that every subtree is a contiguous range starting with its centre.

    Each row of ``nodes`` holds the range's start and size, the squared radius and the number of children.
    Nodes are stored in breadth-first order, so each node's children follow those of the previous node.
    """

    points: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_points: int = LEAF_POINTS
    ) -> tuple["CoverTree", np.ndarray]:
        """Build the tree level by level. Return it with the original row index of each reordered point."""
        points, order, levels = points.copy(), np.arange(len(points)), []
        centre_sq_dists = squared_norms(points - points[0])
        starts = np.array([0])
        sizes = np.array([len(points)])
        is_ball = np.array([True])
        while len(starts):
            sq_radii = np.maximum.reduceat(
                centre_sq_dists[concat_ranges(starts, sizes)],
                lengths_to_offsets(sizes)[:-1],
            )
            split_nodes = np.flatnonzero(
                is_ball & (sizes > leaf_points) & (sq_radii > 0)
            )
            indices = concat_ranges(starts[split_nodes], sizes[split_nodes])
            parents = np.repeat(split_nodes, sizes[split_nodes])
            ball_ids, sq_dists = _assign_to_balls(
                points[indices],
                parents,
                centre_sq_dists[indices],
                _next_scale(sq_radii)[parents],
            )
            child_keys = parents * (MAX_BALLS + 1) + ball_ids
            sort_order = np.argsort(child_keys, kind="stable")
            points[indices], order[indices] = (
                points[indices[sort_order]],
                order[indices[sort_order]],
            )
            centre_sq_dists[indices] = sq_dists[sort_order]
            _, child_offsets, child_sizes = np.unique(
                child_keys[sort_order], return_index=True, return_counts=True
            )
            levels.append(
                np.column_stack(
                    [
                        starts,
                        sizes,
                        sq_radii,
                        np.bincount(parents[child_offsets], minlength=len(starts)),
                    ]
                )
            )
            starts = indices[child_offsets]
            sizes = child_sizes
            is_ball = ball_ids[sort_order[child_offsets]] < MAX_BALLS
        return cls(points, np.concatenate(levels)), order

    @cached_property
    def cumulative_sums(self) -> np.ndarray:
        """Exclusive prefix sums of the points, so a subtree's sum takes a single subtraction."""
        return np.cumsum(
            np.vstack([np.zeros_like(self.points[:1]), self.points]), axis=0
        )

    def assign(
        self, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, size and nearest centroid of ranges that partition the points. Ties go to the lower index.

        By the triangle inequality, if one centroid is farther from a ball's centre than another by more than the
        diameter, it is farther from every point in the ball and can be pruned. A node with one remaining candidate
        or with identical points is assigned as a whole. Otherwise, internal nodes pass their candidates to their
        children and leaves compare each point individually.
        """
        first_children = 1 + lengths_to_offsets(self.nodes[:, 3])
        frontier = np.array([0])
        candidates = np.ones((1, len(centroids)), bool)
        assignments = []
        while len(frontier):
            starts, sizes, sq_radii, n_children = self.nodes[frontier].T
            sq_dists = self._to_candidates(starts, centroids, candidates)
            upper_bounds = (
                np.sqrt(sq_dists.min(axis=1)) + 2 * np.sqrt(sq_radii)
            ) * _ROUNDING_TOLERANCE
            candidates = candidates & (np.sqrt(sq_dists) <= upper_bounds[:, None])
            is_resolved = (candidates.sum(axis=1) == 1) | (sq_radii == 0)
            assignments.append(
                np.stack([starts, sizes, sq_dists.argmin(axis=1)])[:, is_resolved]
            )

            leaves, internal = (
                np.flatnonzero(~is_resolved & mask)
                for mask in (n_children == 0, n_children > 0)
            )
            indices = concat_ranges(starts[leaves], sizes[leaves])
            point_sq_dists = self._to_candidates(
                indices, centroids, np.repeat(candidates[leaves], sizes[leaves], axis=0)
            )
            assignments.append(
                np.stack(
                    [indices, np.ones_like(indices), point_sq_dists.argmin(axis=1)]
                )
            )
            frontier = concat_ranges(
                first_children[frontier[internal]], n_children[internal]
            )
            candidates = np.repeat(candidates[internal], n_children[internal], axis=0)
        return tuple(np.hstack(assignments))

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, in tree order."""
        starts, sizes, labels = self.assign(centroids)
        sort_order = np.argsort(starts)
        return np.repeat(labels[sort_order], sizes[sort_order])

    def totals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each centroid."""
        starts, sizes, labels = self.assign(centroids)
        membership = np.arange(len(centroids))[:, None] == labels
        sums = self.cumulative_sums[starts + sizes] - self.cumulative_sums[starts]
        totals = inner_products(membership, np.column_stack([sizes, sums]).T)
        return totals[:, 0], totals[:, 1:]

    def _to_candidates(
        self, indices: np.ndarray, centroids: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        return np.where(
            candidates,
            squared_distances(self.points[indices], centroids),
            np.iinfo(np.int64).max,
        )


def _next_scale(sq_radii: np.ndarray) -> np.ndarray:
    """Return the square of the largest power of :data:`BASE` below each radius."""
    return BASE ** (
        2
        * np.floor(
            np.log(np.maximum(sq_radii, 1) / _ROUNDING_TOLERANCE) / np.log(BASE**2)
        )
    )


def _assign_to_balls(
    points: np.ndarray,
    parents: np.ndarray,
    centre_sq_dists: np.ndarray,
    child_sq_radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ball index within its parent and its squared distance to that ball's centre.

    Ball 0 shares the parent's centre. Each subsequent ball is centred on the first uncovered point.
    """
    ball_ids = np.zeros(len(points), np.int64)
    uncovered = np.flatnonzero(centre_sq_dists > child_sq_radii)
    for ball_id in range(1, MAX_BALLS + 1):
        is_centre = np.diff(parents[uncovered], prepend=-1) != 0
        centres = uncovered[is_centre][np.cumsum(is_centre) - 1]
        ball_ids[uncovered] = ball_id
        centre_sq_dists[uncovered] = squared_norms(
            points.take(uncovered, axis=0) - points.take(centres, axis=0)
        )
        uncovered = uncovered[centre_sq_dists[uncovered] > child_sq_radii[uncovered]]
    return ball_ids, centre_sq_dists
