"""Exact substring deduplication of long word sequences, using de Bruijn graph compaction.

Each window of k words is an edge from its first k - 1 words to its last k - 1. A duplicated passage is a
path of duplicated edges, and it does not branch as long as the same set of occurrences runs through it.

1. A window without a duplicated minimizer cannot be a duplicate, so only the others become edges. Identical
   texts are duplicates in full, and only one representative is processed.
2. Each word gets a globally unique position (the ``place`` column). An edge's entry positions are those where
   it occurs, and its exit positions are one word later.
3. Joining exits to entries links consecutive edges. An edge with no predecessor is the head of a path, one
   with no successor is its tail, and their first positions determine the path length.
4. Each occurrence of a head starts a span of that length. The spans are extracted from the texts and compared,
   falling back to per-window comparison on a mismatch, so hash collisions do not affect the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lead,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from citymart.llm.corpus import (
    Columns,
    column,
    map_batches,
    map_slices,
    lengths_to_offsets,
    read_corpus_table,
)
from citymart.llm.words import WHITESPACE, TokenizedTexts
from citymart.operators.skew import (
    explode_salt_mask,
    salt_bucket,
    salt_mask,
    with_group_aggregates,
)
from citymart.scratch import Store, materialize, workspace

WINDOW_WORDS = 35
# The low bits of a global position hold the offset within a partition, and the high bits hold the partition id.
POSITION_BITS = 40

# Composite row key: the document id and a hash of the text.
_ROW_KEYS = ["key", "mark"]
_ALL_WORDS = 2**31 - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    counts: bool = True,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed,
    including those within a single text, and duplicates are detected on the original input. Whitespace between
    the remaining words is preserved, and texts without duplicates are unchanged. If ``counts`` is set,
    ``n_words`` and ``n_removed`` are appended, replacing any input columns with those names.

    Every row is retained and treated as a separate document, even if its id is null or duplicated, so identical
    rows count as duplicates of each other. Null text stays null and has no words, and long texts are not
    truncated. Empty input returns no rows. Only the spans are materialized; they are applied to ``docs`` lazily.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    count_cols = ["n_words", "n_removed"] if counts else []
    input_cols = [name for name in docs.columns if name.lower() not in count_cols]
    aliases = [
        "text" if name == text else f"column_{i}" for i, name in enumerate(input_cols)
    ]
    text_hash = xxhash64(column(text))
    key_cols = coalesce(column(doc_id).cast("long"), text_hash).alias(
        "key"
    ), text_hash.alias("mark")
    keyed_df = docs.select(
        *(column(name).alias(alias) for name, alias in zip(input_cols, aliases)),
        *key_cols,
    )
    with workspace(docs.sparkSession, "repeats") as store:
        spans_df = materialize(
            _find_duplicate_spans(keyed_df.select(*_ROW_KEYS, "text"), window, store)
        )
    schema = StructType(
        [
            *keyed_df.select(*aliases).schema,
            *(StructField(name, LongType()) for name in count_cols),
        ]
    )
    joined_df = keyed_df.join(spans_df, _ROW_KEYS, "left").select(*aliases, "spans")
    return map_slices(joined_df, partial(_remove_spans, window), schema).toDF(
        *input_cols, *count_cols
    )


def repeated_span_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicated 35-word sequences and return each document's word counts and a digest of its remaining words."""
    deduped_df = remove_duplicate_substrings(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _find_duplicate_spans(texts_df: DataFrame, window: int, store: Store) -> DataFrame:
    """Return the ``spans`` to remove for each row that contains duplicates."""
    digests_df = store(
        texts_df.filter("text IS NOT NULL").select(
            *_ROW_KEYS, unhex(sha2("text", 256)).alias("digest")
        )
    )
    aggregates = {"copies": count("*"), "first": F.min("key")}
    copy_counts_df = store(
        with_group_aggregates(digests_df, ["digest"], ["key"], aggregates)
        .drop("digest")
        .distinct()
    )
    candidate_keys_df = (
        copy_counts_df.filter("key = first")
        .select(*_ROW_KEYS)
        .join(store(_find_duplicate_minimizers(texts_df, window)), "key")
    )
    candidates_df = store(
        _with_base_offsets(texts_df.join(candidate_keys_df, _ROW_KEYS))
    )
    windows_df = map_slices(
        candidates_df.select("base", "text", "minimizers"),
        partial(_find_candidate_windows, window),
        "edge long, base long, start int",
    )
    verified_df = _verify_spans(
        _build_spans(windows_df, _paths(windows_df, window, store)),
        candidates_df,
        window,
        store,
    )
    full_text_spans_df = copy_counts_df.filter("copies > 1").select(
        *_ROW_KEYS, lit(0), lit(_ALL_WORDS)
    )
    spans_df = (
        verified_df.join(candidates_df.select("base", *_ROW_KEYS), "base")
        .select(*_ROW_KEYS, "start", "words")
        .union(full_text_spans_df)
    )
    return spans_df.groupBy(*_ROW_KEYS).agg(
        collect_set(struct("start", "words")).alias("spans")
    )


def _find_duplicate_minimizers(texts_df: DataFrame, window: int) -> DataFrame:
    """Return, for each ``key``, the word offsets of the minimizers that occur more than once in the corpus."""
    minimizers_df = map_slices(
        texts_df.select("key", "text"),
        partial(_compute_minimizers, window),
        "hash long, key long, start int",
    )
    duplicates_df = with_group_aggregates(
        minimizers_df, ["hash"], ["key"], {"n": count("*")}, having="n > 1"
    )
    return duplicates_df.groupBy("key").agg(collect_set("start").alias("minimizers"))


def _with_base_offsets(df: DataFrame) -> DataFrame:
    """Add a ``base`` column holding the global position of each row's first word."""

    def assign_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        next_offset = TaskContext.get().partitionId() << POSITION_BITS
        for batch in batches:
            base_offsets = next_offset + lengths_to_offsets(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy() // 2 + 2
            )
            next_offset = base_offsets[-1]
            yield dict(zip(batch.schema.names, batch.columns)) | {
                "base": base_offsets[:-1]
            }

    return map_batches(
        df, assign_offsets, StructType([*df.schema, StructField("base", LongType())])
    )


def _paths(windows_df: DataFrame, window: int, store: Store) -> DataFrame:
    """Return the head ``edge``, length in ``words`` and head ``salts`` of each non-branching duplicated path."""
    occurrences_df = windows_df.select(
        "edge", "base", (col("base") + col("start")).alias("place")
    )
    edge_stats_df = (
        occurrences_df.withColumn("salt", salt_bucket(["place"]))
        .groupBy("edge")
        .agg(
            count("*").alias("n"),
            F.min("base").alias("base"),
            F.min("place").alias("first"),
            bit_xor(xxhash64("place")).alias("entry"),
            bit_xor(xxhash64(col("place") + 1)).alias("exit"),
            salt_mask("salt").alias("salts"),
        )
    )
    edges_df = store(edge_stats_df.filter("n > 1").drop("n"))
    entries_df = edges_df.selectExpr("base", "first", "entry AS joint", "edge", "salts")
    exits_df = edges_df.selectExpr(
        "base", "first + 1 AS first", "exit AS joint", "true AS is_left"
    )
    endpoints_df = entries_df.join(exits_df, ["base", "first", "joint"], "full").filter(
        "edge IS NULL OR is_left IS NULL"
    )
    # A path never crosses texts, so the next endpoint after a head is the position just past that path's tail.
    window_spec = Window.partitionBy("base").orderBy("first", col("edge").isNotNull())
    path_length = (lead("first").over(window_spec) - col("first") + window - 1).cast(
        "int"
    )
    return store(
        endpoints_df.select("edge", path_length.alias("words"), "salts").filter(
            "edge IS NOT NULL"
        )
    )


def _build_spans(windows_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    heads_df = paths_df.select(
        "edge", "words", explode_salt_mask("salts").alias("salt")
    )
    salted_df = windows_df.withColumn("salt", salt_bucket(["base + start"]))
    return salted_df.join(heads_df, ["edge", "salt"]).select(
        "base", "start", "words", "edge"
    )


def _verify_spans(
    spans_df: DataFrame, texts_df: DataFrame, window: int, store: Store
) -> DataFrame:
    """Return the confirmed duplicate spans. If a path's spans differ, return its duplicated windows instead."""
    span_digests_df = _with_span_digests(spans_df, texts_df, store)
    path_checks_df = span_digests_df.groupBy("edge").agg(
        expr("min(digest) < max(digest) AS differs")
    )
    mismatched_df = store(path_checks_df.filter("differs").select("edge"))
    if mismatched_df.isEmpty():
        return span_digests_df
    explode_exprs = (
        "base",
        f"explode(sequence(start, start + words - {window})) AS start",
        f"{window} AS words",
        "edge",
    )
    windows_df = _with_span_digests(
        span_digests_df.join(mismatched_df, "edge").selectExpr(*explode_exprs),
        texts_df,
        store,
    )
    confirmed_df = with_group_aggregates(
        windows_df, ["digest"], ["base", "start"], {"n": count("*")}, having="n > 1"
    )
    return span_digests_df.join(mismatched_df, "edge", "anti").unionByName(
        confirmed_df.drop("n")
    )


def _with_span_digests(
    spans_df: DataFrame, texts_df: DataFrame, store: Store
) -> DataFrame:
    """Add a ``digest`` of the words covered by each span."""
    spans_by_text_df = store(
        spans_df.groupBy("base").agg(
            collect_list(struct("start", "words", "edge")).alias("spans")
        )
    )
    joined_df = texts_df.select("base", "text").join(spans_by_text_df, "base")
    return store(
        map_slices(
            joined_df,
            _compute_span_digests,
            "base long, start int, words int, edge long, digest binary",
        )
    )


def _minimizer_params(window: int) -> tuple[int, int]:
    """Return the minimizer length in words and the number of possible start positions per window."""
    ngram_size = (window + 1) // 2
    return ngram_size, window - ngram_size + 1


def _sliding_window_reduce(
    operation: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``operation``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = operation(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _compute_minimizers(window: int, batch: pa.RecordBatch) -> Columns:
    """Return the word n-grams with the minimum hash in at least one window. Identical windows have identical minimizers."""
    words, (ngram_size, width) = TokenizedTexts(batch["text"]), _minimizer_params(
        window
    )
    hashes = words.ngram_hashes(ngram_size) | np.uint64(1)
    starts = words.ngram_starts(window)
    min_hashes = np.zeros(len(words) + width - 1, np.uint64)
    min_hashes[starts + width - 1] = _sliding_window_reduce(np.minimum, hashes, width)[
        starts
    ]
    minimizer_starts = np.flatnonzero(
        _sliding_window_reduce(np.maximum, min_hashes, width) == hashes
    )
    rows = words.rows[minimizer_starts]
    offsets = (minimizer_starts - words.bounds[rows]).astype(np.int32)
    return {
        "hash": hashes[minimizer_starts].view(np.int64),
        "key": batch["key"].to_numpy()[rows],
        "start": offsets,
    }


def _coverage_mask(n_words: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        stops, minlength=n_words + 1
    )
    return np.cumsum(deltas[:n_words]) > 0


def _find_candidate_windows(window: int, batch: pa.RecordBatch) -> Columns:
    """Return the windows that contain a duplicated minimizer."""
    words = TokenizedTexts(batch["text"])
    width = _minimizer_params(window)[1]
    rows = _parent_row_indices(batch["minimizers"])
    offsets = batch["minimizers"].flatten().to_numpy()
    n_windows = np.maximum(words.counts - window + 1, 0)[rows]
    low, high = (
        words.bounds[rows] + np.clip(offsets + shift, 0, n_windows)
        for shift in (1 - width, 1)
    )
    starts = np.flatnonzero(_coverage_mask(len(words), low, high))
    return {
        "edge": words.ngram_hashes(window)[starts].view(np.int64),
        "base": batch["base"].to_numpy()[words.rows[starts]],
        "start": (starts - words.bounds[words.rows[starts]]).astype(np.int32),
    }


def _parent_row_indices(list_array: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(list_array)),
        pc.list_value_length(list_array).fill_null(0).to_numpy(),
    )


def _span_bounds(
    words: TokenizedTexts, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start word index and exclusive end word index of each span."""
    rows, (starts, lengths, *_) = _parent_row_indices(spans), (
        values.to_numpy() for values in spans.flatten().flatten()
    )
    return (
        rows,
        words.bounds[rows] + starts,
        np.minimum(words.bounds[rows] + starts + lengths, words.bounds[rows + 1]),
    )


def _compute_span_digests(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])
    rows, starts, stops = _span_bounds(words, batch["spans"])
    normalized_bytes, offsets = words.single_spaced()
    buffer = memoryview(normalized_bytes)
    return {
        "base": batch["base"].to_numpy()[rows],
        "start": (starts - words.bounds[rows]).astype(np.int32),
        "words": (stops - starts).astype(np.int32),
        "edge": batch["spans"].flatten().field("edge"),
        "digest": [
            xxhash.xxh3_128_digest(buffer[start:stop])
            for start, stop in zip(offsets[starts].tolist(), offsets[stops].tolist())
        ],
    }


def _remove_spans(window: int, batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])
    _, starts, stops = _span_bounds(words, batch["spans"])
    # Identical texts shorter than one window are left unchanged.
    meets_min_length = stops - starts >= window
    is_removed = _coverage_mask(
        len(words), starts[meets_min_length], stops[meets_min_length]
    )
    n_removed = np.diff(lengths_to_offsets(is_removed)[words.bounds])
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(n_removed):
        word_slice, raw_text = (
            slice(words.bounds[row], words.bounds[row + 1]),
            texts[row],
        )
        # Removing a word also removes its trailing whitespace.
        word_offsets = np.append(
            words.starts[word_slice] - words.origins[row], len(raw_text)
        )
        removed_bounds = word_offsets[
            np.flatnonzero(np.diff(is_removed[word_slice], prepend=False, append=False))
        ].tolist()
        bounds = [0, *removed_bounds, len(raw_text)]
        cleaned_text = b"".join(
            raw_text[start:stop] for start, stop in zip(bounds[0::2], bounds[1::2])
        )
        texts[row] = (
            cleaned_text.rstrip(WHITESPACE)
            if is_removed[word_slice][-1]
            else cleaned_text
        )
    results = {
        "text": pa.array(texts, pa.large_binary()),
        "n_words": words.counts,
        "n_removed": n_removed,
    }
    return dict(zip(batch.schema.names, batch.columns)) | results
