"""Exact hard negative mining for contrastive training, with one R-tree per shard.

A hard negative has a different label from its anchor but scores almost as high as a positive; one that scores
higher is more likely a mislabelled positive. The first search finds each anchor's positives, and the second finds
the negatives in a window below each positive's score.

Rows are hash-partitioned into shards and anchors into blocks by id, so no label or vector can cause skew, and each
task searches one shard for one block. Shards are searched in rounds of increasing size. The k-th score after a round
is the lower bound for the next, which prunes bounding boxes early and limits each round to a few results per query.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from citymart.llm.corpus import Columns, column, map_groups
from citymart.llm.rtree import Queries, RTree
from citymart.llm.vectors import quantize_vectors, is_valid_vector
from citymart.llm.words import as_fraction
from citymart.scratch import Store, materialize, workspace

QUANTIZATION_SCALE = 256
N_POSITIVES = 5
N_NEGATIVES = 5
# Bounds on a negative's score, as fractions of its positive's score.
NEGATIVE_SCORE_WINDOW = (0.8, 1.0)
# Vector components per shard and per anchor block: 65,536 and 16,384 vectors of length 64.
SHARD_VALUES = 2**22
BLOCK_VALUES = 2**20
# Number of shards in the first round, and the factor by which each later round grows the total searched.
WAVE_GROWTH = 8

# Number of queries that share a best-first search queue.
_QUERY_BATCH_SIZE = 4096
_UNBOUNDED_SCORE = 2**62
_QUERY_KEYS = ["anchor_id", "positive_id"]
_TASK_KEYS = ["shard", "block", "length"]
_HITS_SCHEMA = "anchor_id long, positive_id long, id long, score long"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    score_window: tuple[float, float] = NEGATIVE_SCORE_WINDOW,
    scale: int = QUANTIZATION_SCALE,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    shard_values: int = SHARD_VALUES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Mine triplets: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Components are quantized to ``floor(scale * x)``, and a row's score is its inner product with the anchor; ties go
    to the smaller id. An anchor's positives are the top ``n_positives`` other rows with the same label. Each positive
    gets the top ``n_negatives`` rows with a different label and a score within ``score_window`` (inclusive), ranked
    from 1. A positive that scores below zero has an empty window.

    Rows with a null id, a null label or an invalid vector (see :func:`is_valid_vector`) are dropped. Only vectors of
    equal length are compared. Duplicate ids resolve to the valid row with the greatest label and vector. Other
    columns are used only by ``is_anchor``, where null counts as false. Empty input returns no rows.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("an anchor needs at least one positive and one negative")
    row_struct = struct(
        column(label).alias("label"),
        column(vector).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    input_df = embeddings.select(
        column(vec_id).cast("long").alias("id"), row_struct.alias("row")
    )
    valid_df = input_df.filter("id IS NOT NULL AND row.label IS NOT NULL").filter(
        is_valid_vector("row.vector", scale)
    )
    deduped_df = valid_df.groupBy("id").agg(F.max("row").alias("row"))
    with workspace(embeddings.sparkSession, "negatives") as store:
        vectors_df = store(
            deduped_df.selectExpr("id", "row.*", "size(row.vector) AS length")
        )
        n_values, n_anchor_values = vectors_df.selectExpr(
            "sum(length)", "sum(length) FILTER (WHERE is_anchor)"
        ).first()
        n_shards = max(WAVE_GROWTH, math.ceil((n_values or 0) / shard_values))
        index = _ShardedIndex(
            vectors_df,
            n_shards,
            1 + (n_anchor_values or 0) // block_values,
            scale,
            store,
        )
        anchors_df = store(
            vectors_df.filter("is_anchor").selectExpr(
                "id AS anchor_id", "label", "vector", "length"
            )
        )

        unbounded_cols = {
            "positive_id": col("anchor_id"),
            "low": lit(-_UNBOUNDED_SCORE),
            "high": lit(_UNBOUNDED_SCORE),
        }
        positives_df = index.search(
            anchors_df.withColumns(unbounded_cols), n_positives, same_label=True
        )
        pairs_df = positives_df.selectExpr(
            "anchor_id", "id AS positive_id", "score AS positive_score"
        )
        min_ratio, max_ratio = map(as_fraction, score_window)
        bounds = {
            "low": -_scale_score(-col("positive_score"), min_ratio),
            "high": _scale_score(col("positive_score"), max_ratio),
        }
        negative_queries_df = (
            pairs_df.withColumns(bounds)
            .filter("low <= high")
            .join(anchors_df, "anchor_id")
        )
        negatives_df = index.search(
            negative_queries_df, n_negatives, same_label=False
        ).join(pairs_df, _QUERY_KEYS)
        return materialize(
            negatives_df.selectExpr(
                *_QUERY_KEYS,
                "rank",
                "id AS negative_id",
                "positive_score",
                "score AS negative_score"
            )
        )


@dataclass(frozen=True)
class _ShardedIndex:
    rows: DataFrame
    n_shards: int
    n_blocks: int
    scale: int
    store: Store

    def search(self, queries_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return ``id``, ``score`` and ``rank`` of each query's top ``k`` rows scoring between ``low`` and ``high``."""
        shards_df = self.rows.drop("is_anchor").withColumn(
            "shard", pmod(F.hash("id"), lit(self.n_shards))
        )
        blocks_df = round_queries_df = queries_df.withColumn(
            "block", pmod(F.hash("anchor_id"), lit(self.n_blocks))
        )
        rank = row_number().over(
            Window.partitionBy(*_QUERY_KEYS).orderBy(desc("score"), "id")
        )
        shard_range, top_k_df = range(WAVE_GROWTH), None
        while shard_range:
            round_shards_df = shards_df.filter(
                col("shard").between(shard_range[0], shard_range[-1])
            )
            cogroup_dfs = round_shards_df.withColumn(
                "block", _explode_range(range(self.n_blocks))
            ), round_queries_df.withColumn("shard", _explode_range(shard_range))
            hits_df = map_groups(
                partial(_search_shard, self.scale, k, same_label),
                _HITS_SCHEMA,
                _TASK_KEYS,
                *cogroup_dfs
            )
            candidates_df = (
                hits_df
                if top_k_df is None
                else hits_df.unionByName(top_k_df.drop("rank"))
            )
            top_k_df = self.store(
                candidates_df.withColumn("rank", rank).filter(col("rank") <= k)
            )
            kth_score_df = top_k_df.filter(col("rank") == k).select(
                *_QUERY_KEYS, "score"
            )
            round_queries_df = blocks_df.join(
                kth_score_df, _QUERY_KEYS, "left"
            ).withColumn("low", greatest("low", "score"))
            shard_range = range(
                shard_range.stop, min(shard_range.stop * WAVE_GROWTH, self.n_shards)
            )
        return top_k_df


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]), lit(numbers[-1])))


def _scale_score(score: Column, ratio: Fraction) -> Column:
    """Compute ``floor(score * ratio)`` in exact arithmetic."""
    scaled = score.cast("decimal(20, 0)") * ratio.numerator
    denominator = lit(ratio.denominator)
    return call_function("div", scaled - pmod(scaled, denominator), denominator)


def _search_shard(
    scale: int, k: int, same_label: bool, shard: pa.Table, block: pa.Table
) -> Columns:
    hits = [np.zeros((4, 0), np.int64)]
    if len(shard) and len(block):
        shard = shard.sort_by("id")
        block = block.sort_by("anchor_id")
        labels = pc.unique(shard["label"])
        ids = shard["id"].combine_chunks()
        tree = RTree(
            _index_of(shard["label"], labels), quantize_vectors(shard["vector"], scale)
        )
        for batch in block.to_batches(_QUERY_BATCH_SIZE):
            anchor_id, positive_id, low, high = (
                batch[name].to_numpy() for name in (*_QUERY_KEYS, "low", "high")
            )
            _, first_idx, anchor_idx = np.unique(
                anchor_id, return_index=True, return_inverse=True
            )
            label_idx = _index_of(batch["label"], labels)
            anchor_row_idx = _index_of(batch["anchor_id"], ids)
            anchor_vectors = quantize_vectors(batch["vector"].take(first_idx), scale)
            query_idx, row_idx, score = tree.search(
                Queries(
                    anchor_vectors,
                    anchor_idx,
                    label_idx,
                    anchor_row_idx,
                    low,
                    high,
                    same_label,
                ),
                k,
            )
            hits.append(
                np.stack(
                    [
                        anchor_id[query_idx],
                        positive_id[query_idx],
                        ids.to_numpy()[row_idx],
                        score,
                    ]
                )
            )
    return dict(zip((*_QUERY_KEYS, "id", "score"), np.hstack(hits)))


def _index_of(values: pa.Array | pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return np.asarray(pc.index_in(values, value_set).fill_null(-1), np.int64)
