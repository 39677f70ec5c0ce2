"""Connected components by partition-local labelling and graph contraction.

In each iteration, every task labels the connected components of its own edges. A node that appears in
several tasks links their labels, and these links become the edges of the next iteration, until none remain.
Edges are partitioned by the endpoint with the lower random rank, which merges a steady fraction of the nodes
regardless of graph shape: a chain of length n takes about log n iterations. A high-degree node produces only
one output row per task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, xxhash64

from citymart.operators.skew import salted_lookup_join, with_group_aggregates
from citymart.scratch import materialize, workspace
from citymart.workers import add_package_to_worker_path

# Number of edges a task buffers and labels at a time (16 MB).
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the edges ``a``-``b`` with its ``component`` (smallest node id) and component ``size``."""
    labels = compute_component_labels(edges, task_edges)
    return with_group_aggregates(
        labels, ["component"], ["node"], {"size": F.count("*")}
    ).select("node", "component", "size")


def compute_component_labels(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` (a 64-bit integer) to its ``component``, checkpointing every iteration to shared storage."""
    add_package_to_worker_path(edges.sparkSession)
    with workspace(edges.sparkSession, "components") as checkpoint:
        edges = checkpoint(edges.select("a", "b"))
        n_edges, label_history = edges.count(), []
        for seed in count():
            labelled = checkpoint(_label_partitions(edges, seed, n_edges, task_edges))
            label_history.append(
                labelled.filter("label = component")
                .select("node", "component")
                .distinct()
            )
            edges = labelled.filter("label != component").select(
                col("label").alias("a"), col("component").alias("b")
            )
            n_edges = edges.count()
            if not n_edges:
                break
        labels = label_history.pop()
        for previous in reversed(label_history):
            joined = salted_lookup_join(
                previous,
                checkpoint(labels).toDF("component", "final"),
                ["component"],
                ["node"],
            )
            labels = joined.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(labels)


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest connected node for each of nodes 0 to ``n_nodes`` - 1, given edges ``src``-``dst``."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _label_partitions(
    edges: DataFrame, seed: int, n_edges: int, task_edges: int
) -> DataFrame:
    """Return each ``node`` with every task-local ``label`` it received, and the minimum label as ``component``."""
    rank_a, rank_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    partitioned = (
        edges.withColumn("rank", least(rank_a, rank_b))
        .hint("rebalance", "rank")
        .coalesce(max(1, -(-n_edges // task_edges)))
        .sortWithinPartitions("rank")
    )
    labelled = partitioned.select("a", "b").mapInArrow(
        partial(_label_batches, task_edges), "node long, label long"
    )
    return labelled.withColumn(
        "component", F.min("label").over(Window.partitionBy("node"))
    )


def _label_batches(
    task_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        n_buffered += len(batch)
        if n_buffered >= task_edges:
            yield _label_edges(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield _label_edges(buffer)


def _label_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    nodes, indices = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    return pa.record_batch(
        {
            "node": nodes,
            "label": nodes[find_component_roots(*indices.reshape(2, -1), len(nodes))],
        }
    )
