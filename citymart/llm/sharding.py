"""Hierarchical weighted rendezvous hashing for shard assignment, in pure Spark SQL.

Each row is assigned a region, then a rack, then a shard. At each level every child is scored as
``ln(u) / weight``, where ``u`` is a hash of the row's key and the child's id, and the highest score wins
(as in CRUSH by Weil et al., 2006). For a given key, a child's score depends only on its own id and weight.
When weights change, rows therefore move only into subtrees that gained weight or out of those that lost
weight, and adding a shard in a new region moves rows only to that shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    crc32,
    elt,
    lit,
    log,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from citymart.llm.corpus import column, read_corpus_table

DEFAULT_N_SHARDS = 24
# Per-row size in bytes, excluding the text.
ROW_OVERHEAD = 8
# Hash buckets ("runs") per shard for numbering slots, so that no single task processes a whole shard.
RUNS_PER_SHARD = 1024
# Broadcast the run offsets up to this many rows (16 MB); use a shuffle join above that.
MAX_BROADCAST_RUNS = 1_000_000


@dataclass(frozen=True, order=True)
class Shard:
    region: int
    rack: int
    number: int
    weight: float = 1.0


def uniform_layout(
    n_shards: int, racks_per_region: int = 3, shards_per_rack: int = 4
) -> list[Shard]:
    """Return equally weighted shards 0 to ``n_shards`` - 1, filling racks and regions sequentially."""
    return [
        Shard(
            number // (shards_per_rack * racks_per_region),
            number // shards_per_rack,
            number,
        )
        for number in range(n_shards)
    ]


def with_new_region(layout: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the layout with one shard added in a new region, so that no rows move between existing shards."""
    region, rack, number = (
        max(getattr(shard, level) for shard in layout) + 1
        for level in ("region", "rack", "number")
    )
    return [*layout, Shard(region, rack, number, weight)]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null is a valid key, and zero-weight shards receive no rows."""
    if len({shard.number for shard in layout}) < len(layout) or any(
        shard.weight < 0 for shard in layout
    ):
        raise ValueError("shards need distinct numbers and weights of 0 or more")
    active_shards = sorted(shard for shard in layout if shard.weight > 0)
    if not active_shards:
        raise ValueError("no shard has a positive weight")
    return _descend(xxhash64(key), active_shards, ("region", "rack", "number"))


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within that shard.

    Slots are ordered by a hash of the key and the ``order_by`` columns, which shuffles each shard deterministically.
    Rows with equal or null keys share a shard, and get consecutive slots unless ``order_by`` distinguishes them.
    Pass ``order_by`` for a skewed key, such as a source, to spread the numbering of its rows across tasks.
    Existing ``shard`` and ``slot`` columns are overwritten. Empty input returns no rows.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    aliases = [f"carried_{i}" for i in range(len(passthrough_cols))]
    sort_hash = xxhash64(lit("slot"), column(key), *map(column, order_by))
    sharded_df = docs.select(
        *(column(name).alias(alias) for name, alias in zip(passthrough_cols, aliases)),
        shard_for_key(column(key), layout).alias("shard"),
        pmod(sort_hash, lit(RUNS_PER_SHARD)).alias("run"),
        sort_hash.alias("rank"),
    )
    run_offset = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - col(
        "count"
    )
    offsets_df = (
        sharded_df.groupBy("shard", "run")
        .count()
        .select("shard", "run", run_offset.alias("before"))
    )
    if len(layout) * RUNS_PER_SHARD <= MAX_BROADCAST_RUNS:
        offsets_df = broadcast(offsets_df)
    index_in_run = (
        row_number().over(Window.partitionBy("shard", "run").orderBy("rank")) - 1
    )
    indexed_df = sharded_df.withColumn("within", index_in_run).join(
        offsets_df, ["shard", "run"]
    )
    return indexed_df.select(*aliases, "shard", col("before") + col("within")).toDF(
        *passthrough_cols, "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    folder: str,
    key: str = "doc_id",
    order_by: Sequence[str] = (),
) -> None:
    """Write Parquet to a new directory, partitioned by shard, with a contiguous slot range in each file."""
    assign_shards(docs, layout, key, order_by).orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot in a 24-shard layout, and its shard after adding a 25th.

    Text is measured without truncation and does not affect the assignment. Null text is treated as empty.
    """
    layout = uniform_layout(DEFAULT_N_SHARDS)
    doc_stats_df = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD).alias(
            "size"
        ),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    rebalanced_shard = shard_for_key(col("doc_id"), with_new_region(layout)).alias(
        "grown_shard"
    )
    return assign_shards(doc_stats_df, layout).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard,
    )


def _descend(key_hash: Column, shards: list[Shard], levels: Sequence[str]) -> Column:
    """Select a shard recursively. Only the winning subtree is evaluated, so a row costs one score per child on its path."""
    if not levels:
        return lit(shards[0].number)
    children = [
        (child_id, list(members))
        for child_id, members in groupby(
            shards, lambda shard: getattr(shard, levels[0])
        )
    ]
    subtree_exprs = [_descend(key_hash, members, levels[1:]) for _, members in children]
    if len(children) == 1:
        return subtree_exprs[0]
    scores = array(
        *(
            _log_uniform(key_hash, levels[0], child_id)
            / sum(shard.weight for shard in members)
            for child_id, members in children
        )
    )
    best_index = array_position(scores, array_max(scores)).cast("int")
    # Unlike a CASE WHEN chain, elt evaluates the scores only once, but it requires string arguments.
    return elt(best_index, *(expr.cast("string") for expr in subtree_exprs)).cast("int")


def _log_uniform(key_hash: Column, level: str, child_id: int) -> Column:
    bits = shiftrightunsigned(xxhash64(key_hash, lit(f"{level} {child_id}")), 12)
    return log((bits + 0.5) / float(2**52))
