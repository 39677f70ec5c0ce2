"""Cluster listing coordinates into service zones with k-means.

Spark aggregates the points into a fixed-size weighted grid, on which several initialisations are tried
cheaply, and then runs Lloyd's algorithm on all points starting from the best one. Sums are computed
over integers, so the zones do not depend on how the table is partitioned.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    count,
    desc,
    element_at,
    expr,
    floor,
    rint,
    struct,
    when,
)

from citymart.operators.spatial import filter_valid_coordinates
from citymart.scratch import materialize
from citymart.sources.archive import read_table

N_ZONES = 20
# Bounding box of mainland France and Corsica, in degrees.
LON_RANGE, LAT_RANGE = (-5, 10), (41, 52)

GRID_CELLS = 128
N_INIT = 8
MAX_ITERATIONS = 100
# Convergence tolerance: the maximum distance between a centroid and its cluster mean, in degrees and
# as a fraction of the bounding box width.
SETTLED_DEGREES, SETTLED_SHARE = 0.02, 0.002
_UNITS_PER_DEGREE = 10**12

Centroid = tuple[float, float]


def compute_service_zones(listings: DataFrame, n_zones: int = N_ZONES) -> DataFrame:
    """Return each ``zone`` with its centroid and the number of distinct listing positions assigned to it.

    Zones are numbered from west to east. There are fewer than ``n_zones`` only if there are fewer distinct positions.
    """
    in_bounds = filter_valid_coordinates(listings).filter(
        col("lon").between(*LON_RANGE) & col("lat").between(*LAT_RANGE)
    )
    points = materialize(in_bounds.select("id", "lon", "lat").distinct().drop("id"))
    centroids = fit_centroids(points, n_zones)
    counts = points.groupBy(nearest_centroid(centroids).alias("zone")).agg(
        count("*").alias("n_points")
    )
    lon, lat = (
        element_at(
            _double_array_literal(centroid[axis] for centroid in centroids), col("zone")
        )
        for axis in (0, 1)
    )
    return counts.select("zone", lon.alias("lon"), lat.alias("lat"), "n_points")


def fit_centroids(points: DataFrame, n_zones: int) -> list[Centroid]:
    """Run k-means and return sorted centroids, each within tolerance of the mean of a non-empty cluster."""
    west, east, south, north = points.agg(
        F.min("lon"), F.max("lon"), F.min("lat"), F.max("lat")
    ).first()
    if west is None:
        return []
    width = max(east - west, north - south) or 1.0
    cell_size = width / GRID_CELLS
    cell = struct(
        floor((col("lon") - west) / cell_size), floor((col("lat") - south) / cell_size)
    )
    centroids = _init_centroids(_group_means(points, cell), n_zones)
    tolerance = min(SETTLED_DEGREES, max(SETTLED_SHARE * width, 10 / _UNITS_PER_DEGREE))
    for _ in range(MAX_ITERATIONS):
        means = _group_means(points, nearest_centroid(centroids))[:, :2]
        new_seeds = _find_farthest_points(points, centroids, n_zones - len(means))
        if (
            len(means) == len(centroids)
            and not new_seeds
            and np.hypot(*(means - centroids).T).max() <= tolerance
        ):
            return centroids
        centroids = sorted({*map(tuple, means.tolist()), *new_seeds})
    raise RuntimeError(f"the zones have not settled after {MAX_ITERATIONS} passes")


def nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the 1-based index of the centroid nearest to a row's ``lon`` and ``lat``; the lowest on ties."""
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int")


def listing_service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the country's listings into twenty compact service zones."""
    return compute_service_zones(read_table(spark, data_dir, "listings"))


def _double_array_literal(values) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})").cast(
        "array<double>"
    )


def _squared_distances(centroids: list[Centroid]) -> Column:
    distance_exprs = (
        f"(lon - {x!r}D) * (lon - {x!r}D) + (lat - {y!r}D) * (lat - {y!r}D)"
        for x, y in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def _group_means(points: DataFrame, group_key: Column) -> np.ndarray:
    """Collect mean lon, mean lat and count per group, sorted by ``group_key``, which must have bounded cardinality."""

    def mean(axis: str) -> Column:
        total = F.sum(
            rint(col(axis) * _UNITS_PER_DEGREE).cast("long").cast("decimal(18, 0)")
        )
        constant_value = when(F.min(axis) == F.max(axis), F.min(axis))
        return coalesce(
            constant_value, total.cast("double") / count("*") / _UNITS_PER_DEGREE
        )

    groups = points.groupBy(group_key.alias("group")).agg(
        mean("lon"), mean("lat"), count("*")
    )
    return np.array([row[1:] for row in sorted(groups.collect())], dtype=float)


def _find_farthest_points(
    points: DataFrame, centroids: list[Centroid], limit: int
) -> list[Centroid]:
    """Return up to ``limit`` points farthest from their nearest centroid, to seed the missing clusters."""
    if not limit:
        return []
    candidates = (
        points.distinct()
        .withColumn("gap", array_min(_squared_distances(centroids)))
        .filter("gap > 0")
    )
    return [
        (row.lon, row.lat)
        for row in candidates.orderBy(desc("gap"), "lon", "lat").limit(limit).collect()
    ]


def _init_centroids(cells: np.ndarray, n_zones: int) -> list[Centroid]:
    """Return the centroids from the best of several weighted k-means++ runs on the grid cells."""
    positions, weights = cells[:, :2], cells[:, 2]
    if len(cells) <= n_zones:
        return sorted(map(tuple, positions.tolist()))
    rng = np.random.default_rng(0)

    def squared_distances_to(centroids: np.ndarray) -> np.ndarray:
        return (positions[:, :1] - centroids[:, 0]) ** 2 + (
            positions[:, 1:] - centroids[:, 1]
        ) ** 2

    def run_kmeans() -> tuple[float, list[Centroid]]:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < n_zones:
            centroids = np.vstack(
                [
                    centroids,
                    positions[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances_to(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            assignments, previous_centroids = (
                squared_distances_to(centroids).argmin(axis=1),
                centroids,
            )
            sizes, *sums = (
                np.bincount(assignments, weights * values, n_zones)
                for values in (1, *positions.T)
            )
            centroids = np.where(
                sizes[:, None] > 0,
                np.column_stack(sums) / np.maximum(sizes, 1)[:, None],
                centroids,
            )
            if np.array_equal(centroids, previous_centroids):
                break
        return float(weights @ squared_distances_to(centroids).min(axis=1)), sorted(
            map(tuple, centroids.tolist())
        )

    return min(run_kmeans() for _ in range(N_INIT))[1]
