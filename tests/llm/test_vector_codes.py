from itertools import combinations

import numpy as np
import pytest

from citymart.llm.cover_tree import BASE, CoverTree
from citymart.llm.vector_codes import encode_vectors, fit_codebooks
from tests.llm.texts import add_conflicting_columns
from tests.support import multiset, create_df, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans(
    points: np.ndarray, n_clusters: int, n_iterations: int
) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(n_iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = (
                points[labels == cluster].sum(axis=0) // (labels == cluster).sum()
            )
    return centroids


def test_cover_tree_satisfies_covering_and_separation_invariants():
    points = np.random.default_rng(0).integers(1000, size=(2000, 2))
    tree, order = CoverTree.build(points, leaf_points=4)
    assert (points[order] == tree.points).all() and sorted(order) == list(range(2000))
    child_iter = iter(tree.nodes[1:])
    for start, size, squared_radius, n_children in tree.nodes:
        assert (
            squared_distances(
                tree.points[start : start + size], tree.points[[start]]
            ).max()
            == squared_radius
        )
        if children := [next(child_iter) for _ in range(n_children)]:
            squared_cover_radius = max(
                BASE ** (2 * level)
                for level in range(-1, 40)
                if BASE ** (2 * level) < squared_radius
            )
            assert (
                children[0][0] == start and sum(child[1] for child in children) == size
            )
            assert all(child[2] <= squared_cover_radius for child in children)
            centres = (tree.points[child[0]] for child in children)
            assert all(
                ((a - b) ** 2).sum() > squared_cover_radius
                for a, b in combinations(centres, 2)
            )


@pytest.mark.parametrize(
    ("axes", "largest"), [(1, 20), (3, 3), (2, 5000), (8, 2**28), (100, 50)]
)
def test_subtree_assignment_matches_brute_force(axes, largest):
    points = np.random.default_rng(axes).integers(-largest, largest + 1, (6000, axes))
    points[::3] = points[0]
    (tree, order), centroids = CoverTree.build(points, leaf_points=4), points[:8]
    labels = squared_distances(points, centroids).argmin(axis=1)
    counts, sums = tree.totals(centroids)
    assert (tree.nearest(centroids) == labels[order]).all() and (
        counts == np.bincount(labels, minlength=8)
    ).all()
    assert (
        sums == [points[labels == cluster].sum(axis=0) for cluster in range(8)]
    ).all()
    if axes <= 3:
        _, sizes, _ = tree.assign(centroids)
        assert sizes[sizes > 1].sum() > 2 / 3 * len(points)


def test_quantization_matches_reference_kmeans_with_low_reconstruction_error(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (3000, 6)) / 4 + rng.normal(0, 0.001, (3000, 6))
    vectors[1::3] = vectors[0]
    df = create_df(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist(), -5))
    ).repartition(5)
    codebooks = fit_codebooks(df, n_parts=3, n_entries=130, n_rounds=3, block_values=1)
    subspaces = np.hsplit(np.floor(4096 * vectors).astype(int), 3)
    assert (
        codebooks.entries == [reference_kmeans(points, 130, 3) for points in subspaces]
    ).all()
    encoded = (
        encode_vectors(df, codebooks)
        .withColumn("decoded", codebooks.decode("code"))
        .orderBy("vec_id")
        .collect()
    )
    distances = np.stack(
        [
            squared_distances(points, centroids)
            for points, centroids in zip(subspaces, codebooks.entries)
        ],
        axis=1,
    )
    assert [list(row.code) for row in encoded] == distances.argmin(axis=2).tolist()
    assert [row.error for row in encoded] == distances.min(axis=2).sum(axis=1).tolist()
    assert np.median(np.abs([row.decoded for row in encoded] - vectors)) < 0.001


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (None, [0.5, 0.5]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (1, [0.0, -1.0]),
    ]
    invalid_rows = [
        (0, vector)
        for vector in (
            None,
            [],
            [1.0, None],
            [1.0, float("nan")],
            [1e30, 0.0],
            [1.0] * 4,
            [1.0],
        )
    ]
    df = add_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, valid_rows + invalid_rows),
        "id",
        "vector",
        "length",
        "code",
        "carried_0",
    )
    codebooks = fit_codebooks(df, n_parts=2, n_rounds=1, scale=2)
    assert codebooks.entries[:, :, 0].tolist() == [[0, 2, 2, 1], [-2, -2, -2, 1]]
    encoded_df = encode_vectors(df, codebooks)
    assert encoded_df.columns == [
        "vec_id",
        "embedding",
        "id",
        "vector",
        "length",
        "carried_0",
        "a.b",
        "code",
        "error",
    ]
    assert rows(encoded_df.selectExpr("vec_id", "hex(code)", "error")) == multiset(
        (None, "0303", 0),
        (2, "0100", 0),
        (2, "0100", 0),
        (1, "0000", 0),
        *[(0, None, None)] * len(invalid_rows),
    )
    empty_codebooks = fit_codebooks(df.limit(0))
    assert rows(encode_vectors(df, empty_codebooks), "code") == {(None,): 11}
    assert encode_vectors(df.limit(0), empty_codebooks).isEmpty()
