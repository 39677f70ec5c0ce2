"""Near-duplicate vector detection with one HNSW graph per shard.

Identical vectors are deduplicated, and the remaining vectors of each label are hash-partitioned into shards of bounded
size. The task that builds a shard's graph also queries it with the shard's own vectors, and further tasks query it with
each later shard of the same label, so each pair is searched in one direction only. A task first audits its recall
against brute force and widens the beam until the audit passes, then verifies the candidates by cosine similarity in
double precision. The resulting links are merged into connected components.

Real duplicates may be rare, so every audit also uses synthetic *probes*: shard vectors rotated by the largest angle
that still meets the threshold. Probes for the within-shard search are inserted into the graph like any other node.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    desc,
    greatest,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from citymart.llm.corpus import (
    Columns,
    to_binary_array,
    from_binary_array,
    column,
    map_batches,
    map_groups,
    read_corpus_table,
)
from citymart.llm.hnsw import Graph, paired_dot_products
from citymart.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    group_exact_duplicates,
    with_links_and_components,
)
from citymart.operators.components import find_component_roots
from citymart.operators.skew import with_group_aggregates
from citymart.scratch import materialize, workspace

MIN_COSINE = 0.93
# Shard size limits: number of vectors, and their size in bytes at double precision.
SHARD_VECTORS = 131_072
SHARD_BYTES = 64 * 1024 * 1024
MIN_RECALL = 0.98
INITIAL_BEAM_WIDTH = 4
# Number of queries per audit type (probes and sampled real vectors).
AUDIT_QUERIES = 256

# The search runs in single precision, so it uses a slightly lower threshold.
_COSINE_MARGIN = 1e-4
_REPORT_SCHEMA = f"{LINK_SUMMARY_SCHEMA}, beam int, recall double"
# A graph is stored as one row per node; each row also carries a slice of the flattened adjacency lists.
_GRAPH_SCHEMA = "scope long, shard long, n_shards long, place int, copies long, unit binary, links binary"

type Audit = tuple[np.ndarray, np.ndarray | None]


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    shard_vectors: int = SHARD_VECTORS,
    min_recall: float = MIN_RECALL,
    with_audit: bool = False,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.

    Only vectors with the same label and length are compared. Every link meets ``min_cosine``, but the search is
    approximate and may miss a few. A vector that is null, empty or zero, has a null or non-finite component or has
    no label gets no links. Duplicate ids resolve to the row with the greatest label and vector; rows with a null
    id are dropped. Other columns are ignored, and empty input returns no rows.

    ``with_audit`` adds ``widest_beam`` and ``lowest_recall``: the maximum beam width and minimum audited recall.
    """
    spark = embeddings.sparkSession
    input_df = embeddings.select(
        column(id_col).cast("long").alias("id"),
        column(label_col).alias("label"),
        column(vector_col).alias("vector"),
    ).filter("id IS NOT NULL")
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(desc("label"), desc("vector"))
    )
    scoped_df = (
        input_df.withColumn("place", row_number)
        .filter("place = 1")
        .select(
            "id",
            when(
                col("label").isNotNull(), xxhash64("label", array_size("vector"))
            ).alias("scope"),
            col("vector").cast("array<double>").alias("vector"),
        )
    )
    with workspace(spark, "embeddings") as store:
        normalized_df = store(
            map_batches(
                scoped_df,
                _normalize,
                "id long, scope long, unit binary, fingerprint binary",
            )
        )
        valid_df = normalized_df.filter("unit IS NOT NULL")
        members_df = store(group_exact_duplicates(valid_df))
        nodes_df = valid_df.join(members_df.filter("id = node"), "id").select(
            "id", "scope", "unit", "copies"
        )
        n_shards = ceil(
            greatest(count("*") / shard_vectors, F.sum(length("unit")) / SHARD_BYTES)
        )
        sized_df = with_group_aggregates(
            nodes_df, ["scope"], ["id"], {"n_shards": n_shards}
        )
        sharded_df = sized_df.withColumn("shard", pmod(xxhash64("id"), "n_shards"))
        build_shard = partial(_build_and_search_shard, min_cosine, min_recall)
        graphs_df = store(
            map_groups(
                build_shard,
                f"{_GRAPH_SCHEMA}, {_REPORT_SCHEMA}",
                ["scope", "shard"],
                sharded_df,
            )
        )
        reports_df = graphs_df.select("node", "n_links", "root", "beam", "recall")
        if not (multi_shard_df := graphs_df.filter("n_shards > 1")).isEmpty():
            reports_df = reports_df.union(
                store(_search_across_shards(multi_shard_df, min_cosine, min_recall))
            )
        summary_df = with_links_and_components(
            normalized_df.select("id"), members_df, reports_df.filter("n_links > 0")
        )
        result_df = summary_df.selectExpr(
            "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
        )
        if with_audit:
            beam_width, recall = map(
                lit, reports_df.agg(F.max("beam"), F.min("recall")).first()
            )
            result_df = result_df.withColumns(
                {
                    "widest_beam": beam_width.cast("int"),
                    "lowest_recall": recall.cast("double"),
                }
            )
        return materialize(result_df)


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster same-label vectors linked by a cosine similarity of at least 0.93, and flag one to keep per cluster."""
    return find_embedding_duplicates(
        read_corpus_table(spark, sf_dir, "embeddings"), with_audit=True
    )


def tune_beam_width(
    graph: Graph, audits: list[Audit], min_cosine: float, min_recall: float
) -> tuple[int, float]:
    """Double the beam width from :data:`INITIAL_BEAM_WIDTH` until all ``audits`` pass; return it and the lowest recall.

    An audit holds queries and, if they are in the graph, their node indices. At least one must have a true match.
    """
    ground_truths = [_ground_truth_pairs(graph, *audit, min_cosine) for audit in audits]
    measurable_audits, beam_width = [
        (*audit, truth) for audit, truth in zip(audits, ground_truths) if truth.any()
    ], INITIAL_BEAM_WIDTH
    if not measurable_audits:
        raise ValueError("the audits hold no pair to measure recall on")
    while True:
        recall = min(
            _mean_recall(graph, *audit, min_cosine, beam_width)
            for audit in measurable_audits
        )
        if recall >= min_recall or beam_width >= len(graph.vectors):
            return beam_width, recall
        beam_width *= 2


def generate_probes(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Sample the unit ``vectors`` and rotate each in a random direction to a similarity of ``min_cosine``."""
    rng = np.random.default_rng(len(vectors))
    sampled = vectors[rng.permutation(len(vectors))[:AUDIT_QUERIES]]
    if sampled.shape[1] == 1:
        return sampled
    orthogonal = rng.normal(size=sampled.shape)
    orthogonal -= sampled * np.einsum("ij,ij->i", orthogonal, sampled)[:, None]
    return min_cosine * sampled + orthogonal * np.sqrt(
        1 - min_cosine**2
    ) / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def _ground_truth_pairs(
    graph: Graph, queries: np.ndarray, seeds: np.ndarray | None, min_cosine: float
) -> np.ndarray:
    truth = (
        queries.astype(np.float32) @ graph.vectors.T >= min_cosine - _COSINE_MARGIN / 2
    )
    if seeds is not None:
        truth[np.arange(len(queries)), seeds] = False
    return truth


def _mean_recall(
    graph: Graph,
    queries: np.ndarray,
    seeds: np.ndarray | None,
    truth: np.ndarray,
    min_cosine: float,
    beam_width: int,
) -> float:
    """Average recall per query, so that one dense cluster cannot mask many missed pairs."""
    hits = graph.within(queries, min_cosine - _COSINE_MARGIN, beam_width, seeds)
    n_expected = truth.sum(axis=1)
    n_found = sum(
        np.bincount(query_idx, truth[query_idx, nodes], len(queries))
        for query_idx, nodes in hits
    )
    return float((n_found[n_expected > 0] / n_expected[n_expected > 0]).mean())


def _search_across_shards(
    graphs_df: DataFrame, min_cosine: float, min_recall: float
) -> DataFrame:
    """Return a report for each pair of shards, querying the earlier shard's graph with the later shard's vectors."""
    common_cols = "scope", "node", "copies", "unit"
    index_df = graphs_df.filter("shard + 1 < n_shards").selectExpr(
        *common_cols,
        "place",
        "links",
        "shard AS searched",
        "explode(sequence(shard + 1, n_shards - 1)) AS asking",
    )
    queries_df = graphs_df.filter("shard > 0 AND copies > 0").selectExpr(
        *common_cols, "shard AS asking", "explode(sequence(0L, shard - 1)) AS searched"
    )
    search_pair = partial(_search_shard_pair, min_cosine, min_recall)
    return map_groups(
        search_pair,
        _REPORT_SCHEMA,
        ["scope", "searched", "asking"],
        index_df,
        queries_df,
    )


def _normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        scopes = batch["scope"].to_pylist()
        unit_vectors = [
            None if scope is None else _to_unit_vector(vector)
            for scope, vector in zip(scopes, batch["vector"])
        ]
        fingerprints = [
            unit and xxhash.xxh3_128_digest(unit, scope % 2**64)
            for scope, unit in zip(scopes, unit_vectors)
        ]
        yield {
            "id": batch["id"],
            "scope": batch["scope"],
            "unit": unit_vectors,
            "fingerprint": fingerprints,
        }


def _to_unit_vector(vector: pa.ListScalar) -> bytes | None:
    values = (
        vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else np.zeros(0)
    )
    max_abs = np.abs(values).max(initial=0)
    if not 0 < max_abs < np.inf:
        return None
    # Scaling first keeps the squares from overflowing; adding 0 turns -0.0 into 0.0.
    scaled = values / max_abs
    return (scaled / np.sqrt(scaled @ scaled) + 0.0).tobytes()


def _build_and_search_shard(
    min_cosine: float, min_recall: float, rows: pa.Table
) -> Columns:
    """Return a shard's serialized graph and its within-shard search report. Probe nodes have zero ``copies``."""
    ids, copies, vectors = _unpack_nodes(
        rows.rename_columns({"id": "node"}).sort_by("node")
    )
    probes = generate_probes(vectors, min_cosine)
    order = np.random.default_rng(0).permutation(len(ids) + len(probes))
    ids, copies = (np.pad(values, (0, len(probes)))[order] for values in (ids, copies))
    vectors, positions = np.vstack([vectors, probes])[order], np.arange(len(order))
    graph = Graph.build(vectors)
    audit_nodes = np.flatnonzero(copies == 0), _sample_audit_queries(
        np.flatnonzero(copies)
    )
    beam_width, recall = tune_beam_width(
        graph,
        [(vectors[nodes], nodes) for nodes in audit_nodes],
        min_cosine,
        min_recall,
    )
    hits = graph.within(
        vectors, min_cosine - _COSINE_MARGIN, beam_width, seeds=positions
    )

    graph_cols = {
        name: np.full(len(ids), rows[name][0].as_py())
        for name in ("scope", "shard", "n_shards")
    }
    for name, flat in {"unit": vectors.ravel(), "links": graph.links()}.items():
        slices = to_binary_array(flat, np.arange(len(ids) + 1) * len(flat) // len(ids))
        graph_cols[name] = (
            slices if graph_cols["n_shards"][0] > 1 else pa.nulls(len(ids))
        )
    return (
        graph_cols
        | {"place": positions, "copies": copies}
        | _build_report(ids, copies, vectors, hits, min_cosine, beam_width, recall)
    )


def _search_shard_pair(
    min_cosine: float, min_recall: float, searched: pa.Table, asking: pa.Table
) -> Columns:
    if not (len(searched) and len(asking)):
        return dict.fromkeys(("node", "n_links", "root", "beam", "recall"), [])
    searched, n_nodes = searched.sort_by("place"), len(searched)
    ids, copies, vectors = map(
        np.concatenate,
        zip(_unpack_nodes(searched), _unpack_nodes(asking.sort_by("node"))),
    )
    graph = Graph.from_links(
        vectors[:n_nodes], from_binary_array(searched["links"], np.int32)[0]
    )
    queries = vectors[n_nodes:]
    audits = [
        (generate_probes(vectors[:n_nodes], min_cosine), None),
        (_sample_audit_queries(queries), None),
    ]
    beam_width, recall = tune_beam_width(graph, audits, min_cosine, min_recall)
    hits = (
        (n_nodes + query_idx, nodes)
        for query_idx, nodes in graph.within(
            queries, min_cosine - _COSINE_MARGIN, beam_width
        )
    )
    report = _build_report(ids, copies, vectors, hits, min_cosine, beam_width, recall)
    # Always keep the first row so the audit metrics are reported even when there are no links.
    return {
        name: values[np.union1d(0, np.flatnonzero(report["n_links"]))]
        for name, values in report.items()
    }


def _build_report(
    ids: np.ndarray,
    copies: np.ndarray,
    vectors: np.ndarray,
    hits: Iterable[tuple[np.ndarray, np.ndarray]],
    min_cosine: float,
    beam_width: int,
    recall: float,
) -> Columns:
    """Verify the hits and aggregate them per node incrementally, counting a pair only from its higher-indexed node."""
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for src, dst in hits:
        is_link = (src > dst) & (copies[src] > 0) & (copies[dst] > 0)
        is_link[is_link] = (
            paired_dot_products(vectors, vectors, src[is_link], dst[is_link])
            >= min_cosine
        )
        src, dst = src[is_link], dst[is_link]
        np.add.at(
            n_links,
            np.concatenate([src, dst]),
            np.concatenate([copies[dst], copies[src]]),
        )
        if (roots[src] != roots[dst]).any():
            roots = find_component_roots(roots[src], roots[dst], len(ids))[roots]
    audit_cols = {
        "beam": np.full(len(ids), beam_width),
        "recall": np.full(len(ids), recall),
    }
    return {"node": ids, "n_links": n_links, "root": ids[roots]} | audit_cols


def _unpack_nodes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = from_binary_array(rows["unit"], np.float64)[0].reshape(len(rows), -1)
    return rows["node"].to_numpy(), rows["copies"].to_numpy(), vectors


def _sample_audit_queries(values: np.ndarray) -> np.ndarray:
    return values[np.random.default_rng(0).permutation(len(values))[:AUDIT_QUERIES]]
