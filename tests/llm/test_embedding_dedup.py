import numpy as np
import pyarrow.parquet as pq
import pytest

from citymart.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    tune_beam_width,
    embedding_components,
    find_embedding_duplicates,
    generate_probes,
)
from citymart.llm.hnsw import Graph
from tests.llm.texts import find_connected_components, add_conflicting_columns
from tests.support import multiset, create_df, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_clusters(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> tuple[np.ndarray, dict[int, int]]:
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    return adjacency.sum(axis=1), find_connected_components(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )


@pytest.mark.parametrize(
    ("floor", "noise", "narrowest"),
    [(0.93, 0.33, 2 * INITIAL_BEAM_WIDTH), (0.6, 1.1, 8 * INITIAL_BEAM_WIDTH)],
)
def test_beam_tuning_reaches_target_recall_at_threshold(floor, noise, narrowest):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(4000, 64)))
    graph = Graph.from_links(vectors, Graph.build(vectors).links())
    queries = l2_normalize(
        vectors[-500:] + noise * l2_normalize(rng.normal(size=(500, 64)))
    )
    beam_width, recall = tune_beam_width(
        graph, [(generate_probes(vectors, floor), None)], floor, 0.98
    )
    ground_truth = queries @ vectors.T >= floor
    assert narrowest <= beam_width < 1000 and recall >= 0.98
    assert (
        sum(
            ground_truth[pairs].sum()
            for pairs in graph.within(queries, floor - 1e-4, beam_width)
        )
        >= 0.95 * ground_truth.sum()
        > 400
    )


def test_beam_tuning_raises_without_matching_pairs():
    with pytest.raises(ValueError, match="no pair"):
        tune_beam_width(
            Graph.build(np.eye(20)), [(np.eye(20), np.arange(20))], 0.93, 0.98
        )


def test_similarity_threshold_is_inclusive(spark):
    records = [
        (1, [1.0, 0, 0, 0], 1),
        (2, [1.0, 1, 1, 1], 1),
        (3, [1.0, -1, -1, -1.000001], 1),
    ]
    result_df = find_embedding_duplicates(
        create_df(spark, EMBEDDINGS_SCHEMA, records), min_cosine=0.5, with_audit=True
    )
    assert rows(result_df, "vec_id", "component_id", "lowest_recall") == multiset(
        (1, 1, 1.0), (2, 1, 1.0), (3, 3, 1.0)
    )


@pytest.mark.parametrize("shard_vectors", [8192, 400])
def test_recall_against_brute_force(spark, shard_vectors):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    near_duplicates = base_vectors[:400] + rng.uniform(
        0.1, 0.45, (400, 1)
    ) * l2_normalize(rng.normal(size=(400, 64)))
    dense_cluster = base_vectors[500] + 0.1 * l2_normalize(rng.normal(size=(300, 64)))
    vectors = np.concatenate(
        [base_vectors, near_duplicates, dense_cluster, 2 * base_vectors[[600] * 50]]
    )
    labels = np.concatenate([np.arange(2400) % 2, np.zeros(350, int)])
    records = list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))
    result_rows = (
        find_embedding_duplicates(
            create_df(spark, EMBEDDINGS_SCHEMA, records), shard_vectors=shard_vectors
        )
        .orderBy("vec_id")
        .collect()
    )
    degrees, components = brute_force_clusters(vectors, labels, 0.93)
    n_links = np.array([row.n_links for row in result_rows])
    assert (n_links <= degrees).all() and (
        n_links[degrees > 0] / degrees[degrees > 0]
    ).mean() >= 0.98
    assert all(
        components[row.component_id] == components[row.vec_id] for row in result_rows
    )
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in result_rows])
        >= 0.995
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in result_rows)


def test_matches_brute_force_on_sample_data(spark, given):
    table = pq.read_table(f"{given}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    labels = table["label"].to_numpy()
    for threshold, result_df in (
        (0.93, embedding_components(spark, given)),
        (
            0.4,
            find_embedding_duplicates(
                spark.read.parquet(f"{given}/embeddings.parquet"), 0.4
            ),
        ),
    ):
        degrees, components = brute_force_clusters(vectors, labels, threshold)
        assert rows(result_df, "vec_id", "n_links", "component_id") == {
            (vec_id, degrees[vec_id], components[vec_id]): 1 for vec_id in components
        }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    records = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    records += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in records]
    records += [
        (30, [1e300, -0.0], 1),
        (31, [1e-300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    records += [(32, [1.0, 0.3], 1), (33, [1.0, 0.7], 1)]
    result_df = find_embedding_duplicates(
        add_conflicting_columns(
            create_df(spark, EMBEDDINGS_SCHEMA, records), "id", "scope", "kept"
        ),
        shard_vectors=1,
    )
    assert rows(result_df) == multiset(
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 3, 30, False),
        (33, 1, 30, False),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(create_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
