"""Benchmark decontamination: detect benchmark items contained in documents of any length.

Containment is the fraction of an item's shingles that appear in a document. Items are partitioned by size,
in powers of two, and each is sketched by its smallest shingle hashes (bottom-k MinHash). A partition's k is
the number of shingles allowed to be missing for its largest item, plus two. A document that contains an item
therefore matches at least two sketch values, so there are no false negatives. Candidates are then verified
by exact containment.

The items are the smaller dataset. They are split into blocks of bounded size, and each block is broadcast
and matched against every document, so the documents are never shuffled.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from citymart.llm.corpus import (
    Columns,
    to_binary_array,
    from_binary_array,
    column,
    map_batches,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    read_corpus_table,
    chunk_by_size,
    slice_text_batches,
)
from citymart.llm.words import (
    STRIP_PUNCTUATION_TABLE,
    TokenizedTexts,
    as_fraction,
    min_count_for_fraction,
    sorted_distinct,
)
from citymart.scratch import materialize, workspace

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Target shingles per block of items (32 MB of hashes). Actual sizes vary because blocks are hash-partitioned.
BLOCK_SHINGLES = 4_000_000
# A candidate document must match this many values in an item's sketch.
MIN_SKETCH_HITS = 2

MATCHES_SCHEMA = "doc_id long, item_id long, n_shared long, n_item_shingles long"
# Non-ASCII spaces, quotes, dashes and other punctuation.
_UNICODE_PUNCTUATION = (
    r"[\x{00A0}\x{00A1}\x{00AB}\x{00BB}\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
)
# Number of shingles looked up per verification batch.
_VERIFY_BATCH_SIZE = 2_000_000


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    doc_id_col: str = "doc_id",
    item_id_col: str = "item_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, item_id)`` pairs with ``containment`` of at least ``min_containment``, and their shingle counts.

    Case and punctuation are ignored. An item shorter than one shingle must appear in full. Null texts and
    texts without words never match. Each row is matched independently, even if its id is null or duplicated;
    duplicate items count once. Other columns are ignored, and an empty input produces no rows.
    """
    spark = docs.sparkSession
    threshold = as_fraction(min_containment)
    doc_texts = docs.select(
        column(doc_id_col).cast("long").alias("doc_id"), column(text_col).alias("text")
    )
    items = items.select(
        column(item_id_col).cast("long").alias("item_id"),
        column(text_col).alias("text"),
    )
    with workspace(spark, "contamination") as store:
        shingled_items = map_slices(
            items,
            partial(_build_item_shingle_sets, shingle_words),
            "item_id long, words int, hashes binary",
        )
        shingle_sets = store(shingled_items.filter("words > 0"))
        n_shingles = (shingle_sets.agg(F.sum(length("hashes"))).first()[0] or 0) // 8
        n_blocks = max(1, -(-n_shingles // block_shingles))
        block_matches = []
        for block in range(n_blocks):
            block_items = shingle_sets.filter(
                pmod(xxhash64("item_id", "hashes"), lit(n_blocks)) == block
            ).distinct()
            shared_index = spark.sparkContext.broadcast(
                ItemIndex(block_items.toArrow(), threshold)
            )
            block_matches.append(
                store(
                    map_batches(
                        doc_texts, partial(_search_index, shared_index), MATCHES_SCHEMA
                    )
                )
            )
            shared_index.destroy()
        matches = reduce(DataFrame.union, block_matches)
        return materialize(
            matches.withColumn("containment", col("n_shared") / col("n_item_shingles"))
        )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that contain none of ``items`` (columns ``item_id`` and ``text``).

    Rows with a duplicate or null id are evaluated on their own text. See :func:`find_contamination` for matching rules.
    """
    join_key = xxhash64(column(doc_id_col), column(text_col))
    keyed_texts = docs.select(join_key.alias("doc_id"), column(text_col).alias("text"))
    contaminated_keys = (
        find_contamination(keyed_texts, items).select("doc_id").distinct()
    )
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    keyed_docs = docs.select("*", join_key).toDF(*aliases, "doc_id")
    return (
        keyed_docs.join(contaminated_keys, "doc_id", "anti")
        .select(*aliases)
        .toDF(*docs.columns)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched items and item with the highest containment.

    Ties are broken by the smallest item id.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    matches = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    doc_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
        F.max("containment").alias("containment"),
    )
    return (
        docs.select("doc_id")
        .join(doc_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "item_id",
            "coalesce(containment, 0D) AS containment",
        )
    )


class ItemIndex:
    """Index for one block of items: their dictionary-encoded shingles and an inverted index of their sketches."""

    def __init__(self, shingle_sets: pa.Table, threshold: Fraction):
        self.item_ids = shingle_sets["item_id"].combine_chunks()
        self.shingle_words = np.unique(shingle_sets["words"].to_numpy()).tolist()
        hashes, self.offsets = from_binary_array(shingle_sets["hashes"], np.uint64)
        self.hashes, self.shingles = np.unique(hashes, return_inverse=True)
        self.sizes = np.diff(self.offsets)
        self.needed = min_count_for_fraction(self.sizes, threshold)
        partition_size = 2 ** np.ceil(np.log2(self.sizes)).astype(np.int64)
        sketch_sizes = np.minimum(
            partition_size
            - min_count_for_fraction(partition_size, threshold)
            + MIN_SKETCH_HITS,
            self.sizes,
        )
        self.hits_needed = sketch_sizes - (self.sizes - self.needed)
        sketch_shingles = self.shingles[concat_ranges(self.offsets[:-1], sketch_sizes)]
        self.postings = np.repeat(np.arange(len(self.sizes)), sketch_sizes)[
            np.argsort(sketch_shingles, kind="stable")
        ]
        self.posting_offsets = lengths_to_offsets(
            np.bincount(sketch_shingles, minlength=len(self.hashes))
        )
        # Prefilter on the leading hash bits to discard most of a document's shingles without a binary search.
        self.shift = np.uint64(64 - max(16, (8 * len(self.hashes)).bit_length()))
        self.maybe = np.zeros(2 ** (64 - int(self.shift)), bool)
        self.maybe[self.hashes >> self.shift] = True

    def search(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of document indices, item indices and shared shingle counts for the matching pairs."""
        doc_shingle_keys = self._shingles_held(words)
        rows, shingles = np.divmod(doc_shingle_keys, max(len(self.hashes), 1))
        posting_counts = (
            self.posting_offsets[shingles + 1] - self.posting_offsets[shingles]
        )
        row_offsets = np.searchsorted(rows, np.arange(len(words.counts) + 1))
        for start, stop in chunk_by_size(
            np.diff(lengths_to_offsets(posting_counts)[row_offsets]), _VERIFY_BATCH_SIZE
        ):
            chunk = slice(row_offsets[start], row_offsets[stop])
            item_indices = self.postings[
                concat_ranges(
                    self.posting_offsets[shingles[chunk]], posting_counts[chunk]
                )
            ]
            pair_keys, hits = np.unique(
                np.repeat(rows[chunk], posting_counts[chunk]) * len(self.sizes)
                + item_indices,
                return_counts=True,
            )
            doc_indices, item_indices = np.divmod(pair_keys, max(len(self.sizes), 1))
            is_candidate = hits >= self.hits_needed[item_indices]
            yield from self._verify(
                doc_shingle_keys, doc_indices[is_candidate], item_indices[is_candidate]
            )

    def _shingles_held(self, words: TokenizedTexts) -> np.ndarray:
        """Return sorted, distinct integer keys, each encoding a document and an indexed shingle that it contains."""
        keys = [np.zeros(0, np.int64)]
        for size in self.shingle_words:
            starts = words.ngram_starts(size)
            hashes = words.ngram_hashes(size)[starts]
            candidates = np.flatnonzero(self.maybe[hashes >> self.shift])
            positions = np.minimum(
                np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
            )
            is_match = self.hashes[positions] == hashes[candidates]
            keys.append(
                words.rows[starts[candidates[is_match]]] * len(self.hashes)
                + positions[is_match]
            )
        return sorted_distinct(np.concatenate(keys))

    def _verify(
        self,
        doc_shingle_keys: np.ndarray,
        doc_indices: np.ndarray,
        item_indices: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for start, stop in chunk_by_size(self.sizes[item_indices], _VERIFY_BATCH_SIZE):
            chunk_docs = doc_indices[start:stop]
            chunk_items = item_indices[start:stop]
            sizes = self.sizes[chunk_items]
            lookup_keys = (
                np.repeat(chunk_docs, sizes) * len(self.hashes)
                + self.shingles[concat_ranges(self.offsets[chunk_items], sizes)]
            )
            is_present = (
                doc_shingle_keys[
                    np.minimum(
                        np.searchsorted(doc_shingle_keys, lookup_keys),
                        len(doc_shingle_keys) - 1,
                    )
                ]
                == lookup_keys
            )
            n_shared = np.diff(
                lengths_to_offsets(is_present)[lengths_to_offsets(sizes)]
            )
            meets_threshold = n_shared >= self.needed[chunk_items]
            yield chunk_docs[meets_threshold], chunk_items[meets_threshold], n_shared[
                meets_threshold
            ]


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        STRIP_PUNCTUATION_TABLE,
    )


def _build_item_shingle_sets(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    """Return each item's sorted, distinct shingle hashes and its shingle size in words."""
    words = _normalize_words(batch["text"])
    sizes = np.minimum(words.counts, shingle_words)
    hashes_by_size = {
        size: words.ngram_hashes(size) for size in np.unique(sizes[sizes > 0]).tolist()
    }
    shingle_sets = [
        (
            sorted_distinct(hashes_by_size[size][start : stop - size + 1])
            if size
            else np.zeros(0, np.uint64)
        )
        for size, start, stop in zip(
            sizes.tolist(), words.bounds[:-1], words.bounds[1:]
        )
    ]
    packed_hashes = to_binary_array(
        np.concatenate(shingle_sets),
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
    )
    return {
        "item_id": batch["item_id"],
        "words": sizes.astype(np.int32),
        "hashes": packed_hashes,
    }


def _search_index(
    shared_index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    index = shared_index.value
    for batch in slice_text_batches(batches):
        for doc_indices, item_indices, n_shared in index.search(
            _normalize_words(batch["text"])
        ):
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "item_id": index.item_ids.take(item_indices),
                "n_shared": n_shared,
                "n_item_shingles": index.sizes[item_indices],
            }
