"""Exact Jaccard similarity self-join of documents, as a blocked sparse product of their shingle incidence matrix.

Pairwise overlaps are the entries of ``A @ A.T``, where A has one row per document and one column per shingle.
Two rows are *linked* if their similarity meets the threshold. Nearly all blocks of the product cannot contain
a link and are pruned without being computed:

1. Prefix filtering. Row blocks shuffle their columns to column blocks, which count document frequencies. Linked
   rows must share one of their rarest shingles, the *prefix*, whose length depends on the row's size. A row
   whose prefix shingles occur in no other row is pruned here.
2. Pre-clustering. Identical rows are deduplicated. Rows that share a hot prefix column are each assigned to up
   to two small random tiles. The links within those tiles merge a group of near-duplicates into one large
   connected component, at a cost linear in its size.
3. Candidate generation. Large components get dedicated tiles, and other rows are tiled by the heaviest column
   of their prefix. A row is compared with a tile only if their prefixes intersect, they are not already in the
   same component, and their sizes allow a link.
4. Verification. Each pair of tiles is multiplied using full rows, one panel of columns at a time. Overlaps
   accumulate, and rows are pruned as soon as they cannot reach the minimum overlap for their sizes.

Shingles are compared by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citymart.llm.corpus import (
    Columns,
    to_arrow_table,
    to_binary_array,
    from_binary_array,
    column,
    make_group_udf,
    lengths_to_offsets,
    concat_ranges,
    read_corpus_table,
    slice_text_batches,
)
from citymart.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    summarize_links,
    group_exact_duplicates,
    with_links_and_components,
)
from citymart.llm.words import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    as_fraction,
    min_count_for_fraction,
    sorted_distinct,
)
from citymart.operators.components import connected_components
from citymart.operators.skew import salted_lookup_join, with_group_aggregates
from citymart.scratch import Store, materialize, workspace

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Target bytes of text per row block.
BLOCK_BYTES = 8 * 1024 * 1024
# Target tile size in shingles. Each row adds ROW_WEIGHT of overhead, which caps a tile at about 1,000 rows.
TILE_WEIGHT = 2**19
ROW_WEIGHT = 512
# Row count above which a column is hot. Also the target rows per small tile and the minimum size of a large component.
HOT_COLUMN_ROWS = 64
PANEL_COLUMNS = 2048

_ROWS_SCHEMA = (
    "id long, size long, fingerprint binary, prefix array<long>, shingles binary"
)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    doc_id: str = "doc_id",
    text: str = "text",
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``min_similarity``.
    ``component_id`` is the smallest id in the document's connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle; a null or blank text has no shingles and no links. Rows with the same id are
    treated as one document with the union of their shingles, and rows with a null id are dropped. Texts are
    never truncated. Other columns are ignored, and empty input returns no rows.

    ``count_links`` adds ``n_links``. It requires comparing rows that are already in the same component, so the
    cost becomes quadratic in the size of each near-duplicate group.
    """
    spark = docs.sparkSession
    threshold = as_fraction(min_similarity)
    texts = docs.select(
        column(doc_id).cast("long").alias("id"), column(text).alias("text")
    ).where("id IS NOT NULL")
    with workspace(spark, "jaccard") as store:
        rows = store(
            _rows_with_prefixes(
                _deduplicate_rows(texts, store), shingle_words, threshold, block_bytes
            )
        )
        candidate_rows = rows.where("fingerprint IS NOT NULL")
        members = store(group_exact_duplicates(candidate_rows))
        nodes = candidate_rows.join(
            members.where("id = node").select("id", "copies"), "id"
        )
        entries = store(_prefix_entries(nodes, threshold))
        link_summaries = []
        labeled_entries = entries.selectExpr("*", "id AS united", "1L AS n_united")
        if not count_links:
            link_summaries.append(
                store(
                    _multiplied(
                        _assign_small_tiles(entries, tile_weight), nodes, threshold
                    )
                )
            )
            components = connected_components(
                link_summaries[0].selectExpr("node AS a", "root AS b")
            ).toDF("id", "least", "count")
            labeled_entries = entries.join(components, "id", "left").selectExpr(
                *entries.columns,
                "coalesce(least, id) AS united",
                "coalesce(count, 1) AS n_united",
            )
        tile_pairs = _tile_pairs(store(_tiled_prefixes(labeled_entries, tile_weight)))
        link_summaries.append(store(_multiplied(tile_pairs, nodes, threshold)))
        summary = with_links_and_components(
            rows.select("id", "size"), members, reduce(DataFrame.union, link_summaries)
        )
        result = summary.selectExpr(
            "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
        )
        return materialize(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`jaccard_join` component, with its columns unchanged.

    Among rows with the same id, the one whose text sorts last is kept. Rows with a null id are always kept.
    """
    components = jaccard_join(docs, doc_id=doc_id, text=text, **options)
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    rows, (id_alias, text_alias) = docs.toDF(*aliases), (
        aliases[docs.columns.index(name)] for name in (doc_id, text)
    )
    id_counts = rows.groupBy(col(id_alias).cast("long").alias("doc_id")).count()
    # Join only near-duplicate or repeated ids back to the texts, and rank only the rows of repeated ids.
    duplicate_ids = components.join(id_counts, "doc_id").where(
        "doc_id != component_id OR count > 1"
    )
    duplicate_ids = materialize(
        duplicate_ids.selectExpr(
            f"doc_id AS {id_alias}", "doc_id = component_id AS stays_once"
        )
    )
    has_id = col(id_alias).isNotNull()
    deduplicated = (
        rows.where(has_id)
        .join(duplicate_ids, id_alias, "anti")
        .select(*aliases)
        .union(rows.where(~has_id))
    )
    if not (repeated_ids := duplicate_ids.where("stays_once")).isEmpty():
        rank = row_number().over(Window.partitionBy(id_alias).orderBy(desc(text_alias)))
        top_rows = (
            rows.join(repeated_ids, id_alias, "semi")
            .withColumn("place", rank)
            .where("place = 1")
        )
        deduplicated = deduplicated.union(top_rows.select(*aliases))
    return deduplicated.toDF(*docs.columns)


def shingle_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join(
        read_corpus_table(spark, sf_dir, "documents"),
        shingle_words=3,
        min_similarity=0.9,
    )


def _deduplicate_rows(texts: DataFrame, store: Store) -> DataFrame:
    """Drop duplicate rows, which would otherwise skew a single block. Only rows with repeated ids are shuffled."""
    repeated_ids = store(texts.groupBy("id").count().where("count > 1").select("id"))
    return texts.join(repeated_ids, "id", "anti").union(
        texts.join(repeated_ids, "id", "semi").distinct()
    )


def _rows_with_prefixes(
    texts: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each row's size and, if other rows share any of its prefix columns, those columns and all its shingles."""
    spark = texts.sparkSession
    n_blocks = (
        1 + (texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0) // block_bytes
    )
    blocks = texts.withColumn("block", pmod(xxhash64("id"), lit(n_blocks)))
    request_schema = "column_block long, block long, cells binary, counts binary"
    response_schema = "block long, place long, levels binary"
    emit_hashes_udf = make_group_udf(
        spark, partial(_emit_column_hashes, shingle_words, n_blocks), request_schema
    )
    requests = blocks.groupBy("block").applyInArrow(emit_hashes_udf, request_schema)
    responses = requests.groupBy("column_block").applyInArrow(
        make_group_udf(spark, _count_column_frequencies, response_schema),
        response_schema,
    )
    schema = to_arrow_schema(StructType.fromDDL(_ROWS_SCHEMA))

    def build_signatures(block: pa.Table, levels: pa.Table) -> pa.Table:
        return to_arrow_table(
            _build_row_signatures(_RowBlock(block, shingle_words), levels, threshold),
            schema,
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(build_signatures, _ROWS_SCHEMA)
    )


def _prefix_entries(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode prefixes into one entry per node and shingle, keeping shingles shared by ``n`` > 1 nodes.

    ``reach`` is the positional filter bound. If a shingle is the first that two rows share, only the suffix
    starting there can overlap, so the row can only link with rows of size at most ``reach``.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    suffix_size = f"(size * {numerator} - 1) div {denominator} + n_shared - place"
    entries = nodes.selectExpr(
        "id",
        "size",
        "size(prefix) AS n_shared",
        "posexplode(prefix) AS (place, shingle)",
    )
    entries = entries.selectExpr(
        "id",
        "size",
        "shingle",
        f"({suffix_size}) * {numerator + denominator} div {numerator} - size AS reach",
    )
    return with_group_aggregates(
        entries, ["shingle"], ["id"], {"n": count("*")}, having="n > 1"
    )


def _assign_small_tiles(entries: DataFrame, tile_weight: int) -> DataFrame:
    """Assign each node to a random tile in each of its two most frequent hot columns, so that tiles overlap."""
    hot_entries = entries.where(f"n > {HOT_COLUMN_ROWS} AND reach >= size")
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("n"), "shingle"))
    top_entries = hot_entries.withColumn("turn", rank).where("turn <= 2")
    n_tiles = ceil(greatest(count("*") / HOT_COLUMN_ROWS, F.sum("size") / tile_weight))
    tile_expr = "xxhash64(shingle, pmod(xxhash64(id, shingle), parts))"
    with_tile_counts = with_group_aggregates(
        top_entries, ["shingle"], ["id"], {"parts": n_tiles}
    )
    return with_tile_counts.selectExpr(
        "id", f"{tile_expr} AS tile", f"{tile_expr} AS other"
    )


def _tiled_prefixes(entries: DataFrame, tile_weight: int) -> DataFrame:
    """Keep the entries of columns that span multiple components, adding each node's ``tile`` and tile ``family``.

    ``united`` is the node's current component id. All tiles of a large component form one family, and every
    other tile is its own family. The nodes of a heavy column are split across several tiles.
    """
    in_small_component = col("n_united") < HOT_COLUMN_ROWS
    weight = col("size") + ROW_WEIGHT
    aggregates = {
        "weight": F.sum(when(in_small_component, weight)),
        "is_open": F.min("united") < F.max("united"),
    }
    with_heaviest_column = with_group_aggregates(
        entries, ["shingle"], ["id"], aggregates, having="is_open"
    ).withColumn(
        "home", F.max(struct("weight", "shingle")).over(Window.partitionBy("id"))
    )
    column_tile = xxhash64(
        "home", pmod(xxhash64("id"), ceil(col("home.weight") / tile_weight))
    )
    component_tile = xxhash64(
        "united", pmod(xxhash64("id"), ceil(col("n_united") * weight / tile_weight))
    )
    tile, family = (
        when(in_small_component, column_tile).otherwise(component_key)
        for component_key in (component_tile, col("united"))
    )
    return with_heaviest_column.select(
        "id",
        "size",
        "shingle",
        "reach",
        "united",
        tile.alias("tile"),
        family.alias("family"),
    )


def _tile_pairs(entries: DataFrame) -> DataFrame:
    """Pair each node with every candidate tile (``other``), including its own, where a link could merge components."""
    bound_exprs = (
        "min(size) AS least",
        "max(reach) AS farthest",
        "min(united) AS first",
        "max(united) AS last",
    )
    families = entries.groupBy("shingle", "family").agg(
        *map(expr, bound_exprs), collect_set("tile").alias("tiles")
    )
    joined = salted_lookup_join(
        entries, families.drop("family"), ["shingle"], ["id"], "inner"
    )
    candidates = joined.where(
        "(first != united OR last != united) AND least <= reach AND size <= farthest"
    )
    return candidates.select("id", "tile", explode("tiles").alias("other")).distinct()


def _multiplied(work: DataFrame, nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each node in ``work`` with its ``other`` tile and return the link summaries."""
    operands = work.join(nodes.select("id", "copies", "shingles"), "id").select(
        "*",
        least("tile", "other").alias("first"),
        greatest("tile", "other").alias("second"),
    )
    multiply_udf = make_group_udf(
        work.sparkSession, partial(_multiply_tiles, threshold), LINK_SUMMARY_SCHEMA
    )
    return operands.groupBy("first", "second").applyInArrow(
        multiply_udf, LINK_SUMMARY_SCHEMA
    )


class _RowBlock:
    """A row block of the incidence matrix in COO format (``rows``, ``columns``), with columns ordered by ``hashes``."""

    def __init__(self, block: pa.Table, shingle_words: int):
        self.ids = np.unique(block["id"].to_numpy())
        rows, hashes = [], []
        for batch in slice_text_batches(block.to_batches()):
            text_indices, shingles = TokenizedTexts(
                batch["text"], LOWERCASE_TABLE
            ).shingles(shingle_words)
            rows.append(np.searchsorted(self.ids, batch["id"].to_numpy())[text_indices])
            hashes.append(shingles)
        self.hashes, columns = np.unique(np.concatenate(hashes), return_inverse=True)
        entries = sorted_distinct((np.concatenate(rows) << 32) | columns)
        self.rows = entries >> 32
        self.columns = entries & 0xFFFFFFFF


def _emit_column_hashes(shingle_words: int, n_blocks: int, block: pa.Table) -> Columns:
    """Partition a row block's column hashes and counts by column block.

    Hashes are truncated to 32 bits for the shuffle. Collisions merge counts, which affects the column order
    but not the result.
    """
    matrix = _RowBlock(block, shingle_words)
    column_blocks, starts = np.unique(
        (matrix.hashes >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32),
        return_index=True,
    )
    offsets = np.append(starts, len(matrix.hashes))
    counts = np.minimum(np.bincount(matrix.columns, minlength=len(matrix.hashes)), 255)
    return {
        "column_block": column_blocks.astype(np.int64),
        "block": np.full(len(column_blocks), block["block"][0].as_py()),
        "cells": to_binary_array(matrix.hashes.astype(np.uint32), offsets),
        "counts": to_binary_array(counts.astype(np.uint8), offsets),
    }


def _count_column_frequencies(requests: pa.Table) -> Columns:
    """Return each column's document frequency as a log-scale level, where level 0 means a single row."""
    truncated_hashes, offsets = from_binary_array(requests["cells"], np.uint32)
    _, inverse = np.unique(truncated_hashes, return_inverse=True)
    frequencies = np.bincount(inverse, from_binary_array(requests["counts"])[0])
    levels = np.minimum(np.ceil(6 * np.log2(frequencies)), 255).astype(np.uint8)
    return {
        "block": requests["block"],
        "place": requests["column_block"],
        "levels": to_binary_array(levels[inverse], offsets),
    }


def _build_row_signatures(
    matrix: _RowBlock, responses: pa.Table, threshold: Fraction
) -> Columns:
    levels = (
        from_binary_array(responses.sort_by("place")["levels"])[0].astype(np.int64)
        if len(responses)
        else matrix.columns
    )
    sizes = np.bincount(matrix.rows, minlength=len(matrix.ids))
    starts = lengths_to_offsets(sizes)[:-1]
    prefix_sizes = np.minimum(
        sizes - min_count_for_fraction(sizes, threshold) + 1, sizes
    )
    rarest_first = np.sort(
        (matrix.rows << 40) | (levels[matrix.columns] << 32) | matrix.columns
    )
    prefixes = rarest_first[concat_ranges(starts, prefix_sizes)]
    shared_entries = prefixes[(prefixes >> 32) & 0xFF > 0]
    n_shared = np.bincount(shared_entries >> 40, minlength=len(sizes))
    candidate_sizes = np.where(n_shared > 0, sizes, 0)
    shingles = to_binary_array(
        matrix.hashes[matrix.columns[concat_ranges(starts, candidate_sizes)]],
        lengths_to_offsets(candidate_sizes),
    )
    prefix_hashes = matrix.hashes[shared_entries & 0xFFFFFFFF].view(np.int64)
    return {
        "id": matrix.ids,
        "size": sizes,
        "fingerprint": [
            xxhash.xxh3_128_digest(row) if row else None for row in shingles.to_pylist()
        ],
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(n_shared).astype(np.int32), prefix_hashes
        ),
        "shingles": shingles,
    }


def _multiply_tiles(threshold: Fraction, operands: pa.Table) -> Columns:
    hashes, offsets = from_binary_array(operands["shingles"], np.uint64)
    sizes = np.diff(offsets)
    in_first, in_second = (
        pc.equal(operands["tile"], operands[side]).to_numpy()
        for side in ("first", "second")
    )
    left = np.flatnonzero(in_first)
    right = np.flatnonzero(in_second)
    # Jaccard(A, B) >= t if and only if overlap >= t / (1 + t) * (|A| + |B|).
    min_overlaps = min_count_for_fraction(
        np.add.outer(sizes[left], sizes[right]), threshold / (1 + threshold)
    )
    is_candidate = (left[:, None] < right) | ~in_second[left, None]
    overlaps = np.zeros(min_overlaps.shape, np.int64)
    rows, columns = _shared_entries(
        hashes, np.repeat(np.arange(len(sizes)), sizes), in_first, in_second
    )
    n_remaining = np.bincount(rows, minlength=len(sizes))
    for first_column in range(0, columns.max(initial=-1) + 1, PANEL_COLUMNS):
        is_candidate &= (
            overlaps + np.minimum.outer(n_remaining[left], n_remaining[right])
            >= min_overlaps
        )
        active_left = np.flatnonzero(is_candidate.any(axis=1))
        active_right = np.flatnonzero(is_candidate.any(axis=0))
        if not len(active_left):
            break
        panel_slice = slice(
            *np.searchsorted(columns, [first_column, first_column + PANEL_COLUMNS])
        )
        panel = np.zeros(
            (len(sizes), columns[panel_slice][-1] - first_column + 1), np.float32
        )
        panel[rows[panel_slice], columns[panel_slice] - first_column] = 1
        overlaps[np.ix_(active_left, active_right)] += (
            panel[left[active_left]] @ panel[right[active_right]].T
        ).astype(np.int64)
        n_remaining -= np.bincount(rows[panel_slice], minlength=len(sizes))
    left_matches, right_matches = np.nonzero(is_candidate & (overlaps >= min_overlaps))
    return summarize_links(
        operands["id"].to_numpy(),
        operands["copies"].to_numpy(),
        left[left_matches],
        right[right_matches],
    )


def _shared_entries(
    hashes: np.ndarray, rows: np.ndarray, in_first: np.ndarray, in_second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries, sorted by column, of the columns that can contribute to an overlap between the two tiles."""
    order = np.argsort(hashes)
    rows, columns = rows[order], np.cumsum(
        np.diff(hashes[order], prepend=hashes[order[:1]]) != 0
    )
    occurs_in_first, occurs_in_second = (
        np.bincount(columns, in_tile[rows]) > 0 for in_tile in (in_first, in_second)
    )
    is_shared = occurs_in_first & occurs_in_second & (np.bincount(columns) > 1)
    return (
        rows[is_shared[columns]],
        (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]],
    )
