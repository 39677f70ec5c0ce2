"""Product quantisation: compress vectors to one byte per subspace, using codebooks trained with Lloyd's algorithm.

Each partition builds its cover trees for every subspace once, and the trees are materialised. In each iteration,
every tree assigns whole subtrees to the current centroids and emits partial sums. Spark aggregates these, and only
the codebooks are collected to the driver. Vectors are never shuffled. All arithmetic is on integers, so the result
does not depend on partitioning or row order.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    concat,
    conv,
    desc,
    lit,
    size,
    struct,
    substring,
    when,
)
from pyspark.sql.types import BinaryType, LongType, StructType

from citymart.llm.corpus import Columns, column, map_batches, read_corpus_table
from citymart.llm.cover_tree import CoverTree
from citymart.llm.vectors import quantize_vectors, is_valid_vector, squared_norms
from citymart.operators.skew import with_group_aggregates
from citymart.scratch import materialize, workspace

SCALE = 4096
N_SUBSPACES = 8
N_CENTROIDS = 16
N_ITERATIONS = 6
# Number of vector components a task buffers before building trees: 32,768 vectors of dimension 64.
BLOCK_VALUES = 2**21

_TREE_SCHEMA = "part int, points binary, nodes binary"
_CLUSTER_TOTALS_SCHEMA = "part int, entry int, n long, sums array<long>"


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace. ``entries[subspace, index]`` is a centroid, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def length(self) -> int:
        """The dimension of the vectors these codebooks can encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the vector for a code, or null. Each component is the midpoint of its quantisation step."""
        values = lit(((self.entries + 0.5) / self.scale).ravel())
        n_parts, n_entries, subspace_dim = self.entries.shape
        indices = (
            conv(F.hex(substring(code, subspace + 1, 1)), 16, 10).cast("int")
            for subspace in range(n_parts)
        )
        starts = (
            (subspace * n_entries + index) * subspace_dim + 1
            for subspace, index in enumerate(indices)
        )
        return concat(*(F.slice(values, start, subspace_dim) for start in starts))


def fit_codebooks(
    embeddings: DataFrame,
    n_parts: int = N_SUBSPACES,
    n_entries: int = N_CENTROIDS,
    n_rounds: int = N_ITERATIONS,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> Codebooks:
    """Fit a codebook to each of ``n_parts`` equal subspaces of the valid vectors (see :func:`is_valid_vector`).

    Components are quantised to ``floor(scale * x)``. Centroids are initialised from the vectors with the smallest
    ids; null ids sort last, and ties are broken by vector. Each iteration assigns every subvector to its nearest
    centroid (lowest index on ties) and moves the centroid of each non-empty cluster to its mean, rounded down.

    Only vectors of the most common dimension divisible by ``n_parts`` are used, the smaller dimension on ties.
    Duplicate rows are all counted, and other columns are ignored. With fewer than ``n_entries`` vectors there is
    one centroid per vector, so an empty table yields empty codebooks.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError("a code has one byte per part, for 1 to 256 entries")
    vectors = embeddings.select(
        column(id_col).alias("id"), column(vector_col).alias("vector")
    )
    vectors = vectors.filter(is_valid_vector("vector", scale)).withColumn(
        "length", size("vector")
    )
    length_counts = (
        vectors.filter(f"length > 0 AND length % {n_parts} = 0")
        .groupBy("length")
        .count()
    )
    if not (most_common := length_counts.orderBy(desc("count"), "length").first()):
        return Codebooks(np.zeros((n_parts, 0, 0), np.int64), scale)
    vectors = vectors.filter(col("length") == most_common.length)
    seeds = vectors.orderBy(asc_nulls_last("id"), "vector").limit(n_entries).toArrow()
    centroids = np.stack(np.hsplit(quantize_vectors(seeds["vector"], scale), n_parts))
    with workspace(embeddings.sparkSession, "codebooks") as store:
        trees = store(
            map_batches(
                vectors.select("vector"),
                partial(_build_trees, n_parts, scale, block_values),
                _TREE_SCHEMA,
            )
        )
        for _ in range(n_rounds):
            centroids = _update_centroids(trees, centroids)
    return Codebooks(centroids, scale)


def encode_vectors(
    embeddings: DataFrame,
    codebooks: Codebooks,
    vector_col: str = "embedding",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all), the ``code`` (one byte per subspace) and its squared ``error``.

    Both are null if the vector is invalid or does not match the codebooks' dimension. All rows are preserved,
    including duplicates, and other columns may be null. Input columns named ``code`` or ``error`` are replaced.
    """
    passthrough_cols = [
        name
        for name in (embeddings.columns if keep is None else keep)
        if name.lower() not in ("code", "error")
    ]
    is_encodable = is_valid_vector(column(vector_col), codebooks.scale) & (
        array_size(column(vector_col)) == (codebooks.length or None)
    )
    aliased_cols = (
        column(name).alias(f"carried_{i}") for i, name in enumerate(passthrough_cols)
    )
    input_df = embeddings.select(
        *aliased_cols, when(is_encodable, column(vector_col)).alias("vector")
    )
    schema = (
        StructType(input_df.schema.fields[:-1])
        .add("code", BinaryType())
        .add("error", LongType())
    )
    return map_batches(input_df, partial(_encode_batches, codebooks), schema).toDF(
        *passthrough_cols, "code", "error"
    )


def quantised_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid vector's code and error, the total error for its label, and a digest of the codebooks."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    valid_df = embeddings.filter(is_valid_vector("embedding", SCALE))
    encoded = materialize(encode_vectors(valid_df, codebooks, keep=["vec_id", "label"]))
    # Wrap the label in a struct so that null is treated as a regular key.
    keyed = encoded.withColumn("label", struct("label"))
    return with_group_aggregates(
        keyed, ["label"], ["vec_id"], {"label_error": F.sum("error")}
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256()}' AS codebooks_sha256",
    )


def _update_centroids(trees: DataFrame, entries: np.ndarray) -> np.ndarray:
    partial_totals = map_batches(
        trees, partial(_compute_cluster_totals, entries), _CLUSTER_TOTALS_SCHEMA
    )
    components = partial_totals.selectExpr(
        "part", "entry", "n", "posexplode(sums) AS (place, total)"
    )
    updated = entries.copy()
    for subspace, cluster, dim, total, n in (
        components.groupBy("part", "entry", "place").sum("total", "n").collect()
    ):
        updated[subspace, cluster, dim] = total // n
    return updated


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], block_values: int
) -> Iterator[pa.Table]:
    """Combine a partition's batches into tables of at least ``block_values`` components; the last may be smaller."""
    buffer, n_values = [], 0
    for batch in batches:
        buffer.append(batch)
        n_values += max(len(batch), len(batch["vector"].values))
        if n_values >= block_values:
            yield pa.Table.from_batches(buffer)
            buffer, n_values = [], 0
    if n_values:
        yield pa.Table.from_batches(buffer)


def _build_trees(
    n_parts: int, scale: int, block_values: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _coalesce_batches(batches, block_values):
        for subspace, points in enumerate(
            np.hsplit(quantize_vectors(block["vector"], scale), n_parts)
        ):
            tree, _ = CoverTree.build(points)
            yield {
                "part": [subspace],
                "points": [tree.points.astype(np.int32).tobytes()],
                "nodes": [tree.nodes.tobytes()],
            }


def _compute_cluster_totals(
    entries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tree_row in (row for batch in batches for row in batch.to_pylist()):
        points = (
            np.frombuffer(tree_row["points"], np.int32)
            .reshape(-1, entries.shape[2])
            .astype(np.int64)
        )
        tree = CoverTree(
            points, np.frombuffer(tree_row["nodes"], np.int64).reshape(-1, 4)
        )
        counts, sums = tree.totals(entries[tree_row["part"]])
        non_empty = np.flatnonzero(counts)
        yield {
            "part": [tree_row["part"]] * len(non_empty),
            "entry": non_empty,
            "n": counts[non_empty],
            "sums": sums[non_empty].tolist(),
        }


def _encode_batches(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        vectors = batch["vector"].drop_null()
        codes = np.zeros((len(vectors), len(codebooks.entries)), np.uint8)
        errors = np.zeros(len(vectors), np.int64)
        subvectors = (
            np.hsplit(
                quantize_vectors(vectors, codebooks.scale), len(codebooks.entries)
            )
            if len(vectors)
            else []
        )
        for subspace, (points, centroids) in enumerate(
            zip(subvectors, codebooks.entries)
        ):
            tree, order = CoverTree.build(points)
            codes[order, subspace] = tree.nearest(centroids)
            errors += squared_norms(points - centroids[codes[:, subspace]])
        is_encoded = np.asarray(pc.is_valid(batch["vector"]))
        indices = pa.array(np.cumsum(is_encoded) - 1, mask=~is_encoded)
        results = {
            "code": pa.array(map(bytes, codes), pa.binary()),
            "error": pa.array(errors),
        }
        yield dict(zip(batch.schema.names, batch.columns)) | {
            name: values.take(indices) for name, values in results.items()
        }
