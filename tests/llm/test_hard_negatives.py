import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from citymart.llm.hard_negatives import mine_hard_negatives
from citymart.llm.rtree import Queries, RTree, sort_tile_partition
from tests.llm.texts import add_conflicting_columns
from tests.support import multiset, create_df, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triplets(records: list[tuple], anchor_stride: int) -> list[tuple]:
    points = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in records
    }
    triplets = []
    for anchor in (vec_id for vec_id in points if vec_id % anchor_stride == 0):
        anchor_point, anchor_label = points[anchor]
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_point, point)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (point, label) in points.items()
            if vec_id != anchor and len(point) == len(anchor_point)
        )
        for positive_score, positive in [
            (-score, vec_id) for score, vec_id, same_label in ranked if same_label
        ][:5]:
            hard_negatives = [
                (vec_id, -s)
                for s, vec_id, same_label in ranked
                if not same_label
                and 80 * positive_score <= -100 * s <= 100 * positive_score
            ]
            triplets += [
                (anchor, positive, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(hard_negatives[:5], 1)
            ]
    return triplets


def test_sort_tile_partition_splits_grid_into_full_square_tiles():
    grid = np.array([(0, x, y) for x in range(16) for y in range(16)])
    assert [
        np.ptp(grid[tile], axis=0).tolist() for tile in sort_tile_partition(grid, 16)
    ] == [[0, 3, 3]] * 16


@pytest.mark.parametrize("same_label", [False, True])
@pytest.mark.parametrize(
    ("axes", "largest", "n_labels"), [(2, 1000, 3), (3, 2, 2), (20, 2**27, 500)]
)
def test_rtree_search_matches_brute_force(same_label, axes, largest, n_labels):
    rng = np.random.default_rng(axes)
    points = rng.integers(-largest, largest + 1, (3000, axes))
    labels = rng.integers(n_labels, size=3000)
    tree = RTree(labels, points, leaf_points=8)
    anchors = np.arange(60) // 2
    scores = points[anchors] @ points.T
    low, high = np.sort(scores[np.arange(60), rng.integers(3000, size=(2, 60))], axis=0)
    actual = tree.search(
        Queries(points[:30], anchors, labels[anchors], anchors, low, high, same_label),
        k=4,
    )
    expected = []
    for query, anchor in enumerate(anchors):
        candidate_mask = (
            ((labels == labels[anchor]) == same_label)
            & (low[query] <= scores[query])
            & (scores[query] <= high[query])
        )
        ranked = sorted(
            (-scores[query, row], row)
            for row in np.flatnonzero(candidate_mask)
            if row != anchor
        )
        expected += [(query, row, -score) for score, row in ranked[:4]]
    assert list(zip(*actual)) == expected != []
    if axes == 2:
        assert tree.n_scored < 0.25 * scores.size


@pytest.mark.parametrize("sizes", [{}, {"shard_values": 50, "block_values": 100}])
def test_matches_brute_force_with_ties_and_skewed_labels_and_vectors(spark, sizes):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (900, 4)) / 64
    labels = np.maximum(rng.integers(-40, 60, 900), 0)
    vectors[::3] = vectors[0]
    records = list(zip(range(-450, 450), vectors.tolist(), labels.tolist()))
    result_df = mine_hard_negatives(
        create_df(spark, EMBEDDINGS_SCHEMA, records), col("vec_id") % 20 == 0, **sizes
    )
    assert (
        rows(result_df) == multiset(*brute_force_triplets(records, 20))
        and result_df.count() > 500
    )


def test_matches_brute_force_on_sample_data(spark, given):
    path = f"{given}/embeddings.parquet"
    result_df = mine_hard_negatives(spark.read.parquet(path), col("vec_id") % 50 == 0)
    assert rows(result_df) == multiset(
        *brute_force_triplets(
            [tuple(row.values()) for row in pq.read_table(path).to_pylist()], 50
        )
    )


def test_handles_score_boundaries_edge_case_rows_and_conflicting_columns(spark):
    quantized_records = [
        (0, 1, 1),
        (1, 10, 1),
        (2, 0, 1),
        (3, -5, 1),
        *((10 + x, x, 2) for x in (-5, -4, 1, 7, 8, 11)),
    ]
    valid_records = [
        (vec_id, [x / 256], label)
        for vec_id, x, label in [*quantized_records, (31, 10, 2), (32, 0, 2)]
    ]
    valid_records += [(100, [], 1), (101, [], 1), (102, [], 2), (103, [1.0, 1.0], 2)]
    invalid_vectors = [None, [None], [float("nan")], [float("-inf")], [1e30]]
    edge_case_records = [
        *((200, vector, 2) for vector in invalid_vectors),
        (300, [9 / 256], None),
        (None, [9 / 256], 2),
        (31, [0.0], 0),
    ]
    input_df = add_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, valid_records * 2 + edge_case_records),
        "id",
        "row",
        "rank",
        "length",
        "is_anchor",
    )
    assert (
        rows(mine_hard_negatives(input_df, col("vec_id") % 100 == 0))
        == multiset(*brute_force_triplets(valid_records, 100))
        == multiset(
            (0, 1, 1, 31, 10, 10),
            (0, 1, 2, 18, 10, 8),
            (0, 2, 1, 32, 0, 0),
            (100, 101, 1, 102, 0, 0),
        )
    )
    assert mine_hard_negatives(input_df.limit(0), lit(True)).isEmpty()
