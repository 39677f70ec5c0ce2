"""A text quality classifier trained only on weak labels.

Heuristic labellers vote on every document, and a label model is fitted to the counts of their vote
patterns over the whole corpus. Its posteriors are the soft targets of a logistic regression on hashed words,
word bigrams, character trigrams and word shapes, plus labeller metrics such as repetition rates.

The scorer only learns the kinds of text in its training data, so some training texts are augmented with a
truncated, letter-substituted or corrupted variant. The label model labels these like any other text.
"""

import random
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from citymart.llm.corpus import (
    Columns,
    to_binary_array,
    from_binary_array,
    column,
    derive_columns,
    map_batches,
    map_slices,
    read_corpus_table,
    slice_text_batches,
)
from citymart.llm.labellers import (
    PROSE_RANGES,
    LabelModel,
    classify_bytes,
    range_deviations,
    fit_label_model,
    word_class_masks,
    is_repeat_at_lag,
    sigmoid,
    vote,
)
from citymart.llm.words import SPACE, TokenizedTexts, mix64

# Number of hash buckets for each of the four groups of count features.
N_HASH_BUCKETS = 256
# Ramp widths: each metric is encoded as a step at the boundary of its prose range, and as a linear ramp around it.
RATE_SLOPES = (1e-6, 0.5)
N_FEATURES = 4 * N_HASH_BUCKETS + len(RATE_SLOPES) * len(PROSE_RANGES)
# Maximum number of training documents for the scorer, at 2 KB of features each. The label model uses all documents.
TRAINING_DOCS = 16_384
# One in this many training documents also gets an augmented variant.
AUGMENT_EVERY = 3
QUALITY_THRESHOLD = 0.5
RIDGE_PENALTY = 1.0

_NEWTON_STEPS = 30
# Number of examples upcast to float32 at a time.
_EXAMPLE_BATCH_SIZE = 1024
# Computing votes and features takes tens of times the text size in memory, plus a fixed overhead per row. Texts are
# therefore processed in chunks of this size, with each row counted as _ROW_BYTES extra bytes.
_TEXT_CHUNK_BYTES = 512 * 1024
_ROW_BYTES = 512
# Permuting the letters within each group produces text that resembles another language.
_SIMILAR_LETTER_GROUPS = ("aeio", "nrstl", "cdhmu", "bfgpy")


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame, text_col: str = "text", training_docs: int = TRAINING_DOCS
) -> QualityModel:
    """Fit the label model on all rows, and the scorer on at most ``training_docs`` rows sampled by text hash.

    Duplicate rows all count towards the label model but are deduplicated for the scorer. Texts are never
    truncated. Empty input yields a model that keeps every text containing words.
    """
    texts_df = docs.select(column(text_col).alias("text"))
    # Labellers abstain only on texts with no letters or under four words, so there are a few times 2 ** 16 patterns.
    pattern_counts = (
        map_slices(texts_df, _count_vote_patterns, "votes binary, n long")
        .groupBy("votes")
        .agg(F.sum("n").alias("n"))
    )
    pattern_counts = pattern_counts.toArrow().sort_by("votes")
    label_model = fit_label_model(
        _unpack_votes(pattern_counts), pattern_counts["n"].to_numpy()
    )
    fraction = training_docs / max(int(pattern_counts["n"].to_numpy().sum()), 1)
    sample_df = texts_df.filter(pmod(xxhash64("text"), lit(2**40)) < fraction * 2**40)
    examples_df = map_slices(
        sample_df.withColumn("key", xxhash64("text")),
        _build_training_examples,
        "key long, votes binary, row binary",
    )
    train_df = examples_df.dropDuplicates(["key"]).orderBy("key").limit(training_docs)
    # The limit leaves one partition, whose task fits the scorer and returns only the weights.
    fitted = map_batches(
        train_df.coalesce(1), partial(_fit_scorer, label_model), "weights array<double>"
    ).collect()
    *weights, bias = (
        fitted[0].weights if fitted else fit_logistic([], label_model.prose_share)
    )
    return QualityModel(label_model, np.array(weights), bias)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) and ``quality_score``, the probability that the whole text is prose.

    Null texts and texts with no words score 0. Rows are scored independently, so duplicates are preserved and other
    columns may be null. An existing ``quality_score`` column is replaced, and empty input yields no rows.
    """
    return derive_columns(
        docs, text_col, partial(_score, model), "quality_score double", keep
    )


def filter_by_quality(
    docs: DataFrame, text_col: str = "text", threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``threshold`` under a model fitted on ``docs`` itself.

    All columns are preserved, whatever their names. See also :func:`fit_quality_model` and :func:`score_quality`.
    """
    temp_cols = [f"column_{i}" for i in range(len(docs.columns))]
    scored_df = score_quality(
        docs.toDF(*temp_cols),
        fit_quality_model(docs, text_col),
        temp_cols[docs.columns.index(text_col)],
    )
    return (
        scored_df.filter(col("quality_score") >= threshold)
        .select(*temp_cols)
        .toDF(*docs.columns)
    )


def weak_label_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality threshold."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scored_df = score_quality(docs, fit_quality_model(docs), keep=["doc_id"])
    return scored_df.withColumn("keep", col("quality_score") >= QUALITY_THRESHOLD)


def hashed_features(words: TokenizedTexts) -> np.ndarray:
    """Return one row per text: square roots of each feature group's bucket frequencies, then the metric features."""
    bigram_starts = words.ngram_starts(2)
    shapes = _word_shapes(words)
    trigram_starts = np.flatnonzero(words.data[1:-2] != SPACE)
    trigram_bytes = np.ndarray(len(words.data) - 3, "<u4", words.data, strides=(1,))[
        trigram_starts
    ] << np.uint32(8)
    trigram_rows = np.repeat(
        np.arange(len(words.counts)),
        np.diff(np.searchsorted(trigram_starts + 1, words.origins)),
    )
    is_within_text = trigram_starts >= words.origins[trigram_rows]
    feature_groups = (
        (words.rows, words.hashes),
        (words.rows[bigram_starts], words.ngram_hashes(2)[bigram_starts]),
        (
            trigram_rows[is_within_text],
            (trigram_bytes[is_within_text] * np.uint32(0x9E3779B1)) >> np.uint32(22),
        ),
        (
            np.concatenate([words.rows, words.rows[bigram_starts]]),
            mix64(
                np.concatenate(
                    [
                        shapes,
                        ~(
                            shapes[bigram_starts] << np.uint64(32)
                            | shapes[bigram_starts + 1]
                        ),
                    ]
                )
            ),
        ),
    )
    features = []
    deviations = np.nan_to_num(range_deviations(words), nan=-1.0)
    for rows, hashes in feature_groups:
        bin_ids = rows * N_HASH_BUCKETS + (hashes % N_HASH_BUCKETS).astype(np.int64)
        counts = np.bincount(
            bin_ids, minlength=len(words.counts) * N_HASH_BUCKETS
        ).reshape(-1, N_HASH_BUCKETS)
        features.append(
            np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        )
    # The metrics are language-independent, so scale them up to be regularised less than corpus-specific words.
    features += [10 * np.clip(deviations / width + 0.5, 0, 1) for width in RATE_SLOPES]
    return np.hstack(features, dtype=np.float32)


def fit_logistic(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], base_rate: float
) -> np.ndarray:
    """Fit a logistic regression to batches of (features, soft targets) by Newton's method.

    Returns the weights followed by the bias. The ridge penalty shrinks the weights towards zero and the bias
    towards the log-odds of ``base_rate``.
    """
    prior_mean = np.append(
        np.zeros(examples[0][0].shape[1] if examples else N_FEATURES), _logit(base_rate)
    )
    weights, step, last_loss = prior_mean, 0, np.inf
    for _ in range(_NEWTON_STEPS):
        loss, gradient, hessian = _logistic_terms(examples, weights)
        loss += RIDGE_PENALTY * np.sum((weights - prior_mean) ** 2) / 2
        if loss > last_loss:
            step /= 2
            weights = weights + step
            continue
        gradient += RIDGE_PENALTY * (weights - prior_mean)
        step = np.linalg.solve(hessian + RIDGE_PENALTY * np.eye(len(weights)), gradient)
        last_loss = loss
        weights = weights - step
        if gradient @ step <= 1e-3 * loss:
            break
    return weights


def _logistic_terms(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    loss = 0.0
    gradient = np.zeros(len(weights))
    hessian = np.zeros((len(weights), len(weights)))
    for rows, targets in examples:
        features = np.hstack([rows, np.ones((len(rows), 1))], dtype=np.float32)
        logits = (features @ weights.astype(np.float32)).astype(np.float64)
        predicted = sigmoid(logits)
        loss += np.sum(np.logaddexp(0, logits) - targets * logits)
        gradient += (predicted - targets).astype(np.float32) @ features
        features *= np.sqrt(predicted * (1 - predicted), dtype=np.float32)[:, None]
        hessian += features.T @ features
    return loss, gradient, hessian


def _word_shapes(words: TokenizedTexts) -> np.ndarray:
    byte_classes = classify_bytes(words)
    bit_fields = (
        word_class_masks(words, byte_classes),
        byte_classes[words.starts],
        byte_classes[words.stops - 1],
        np.where(words.lengths > 1, byte_classes[words.stops - 2], 0),
        is_repeat_at_lag(words, 1),
        words.lengths > PROSE_RANGES["bytes_per_word"][1],
    )
    shapes = np.zeros(len(words), np.uint64)
    for field in bit_fields:
        shapes = (shapes << np.uint64(5)) | field.astype(np.uint64)
    return shapes


def _augment_text(text: str, seed: int) -> str:
    """Return a randomly perturbed span of the text, in a form the corpus may lack. The label model labels it."""
    rng, words = random.Random(seed), text.split()
    start = rng.randrange(len(words) + 1)
    passage = " ".join(words[start : start + rng.choice([1, 2, 4, 8, 16, 64, 256])])
    permuted_letters = "".join(
        letter
        for group in _SIMILAR_LETTER_GROUPS
        for letter in rng.sample(group, len(group))
    )
    passage = passage.translate(
        str.maketrans("".join(_SIMILAR_LETTER_GROUPS), permuted_letters)
    )
    match rng.choice(["as it is", "as it is", "repeated", "at random", "at random"]):
        case "repeated":
            return f"{passage}\n" * rng.choice([2, 8, 40])
        case "at random":
            alphabets = [string.ascii_lowercase] * 3 + [
                string.punctuation,
                rng.choice(string.ascii_lowercase),
            ]
            alphabet = rng.choice(alphabets)
            return re.sub(
                rng.choice([r"\S", r"\S", "."]), lambda _: rng.choice(alphabet), passage
            )
    return passage


def _count_vote_patterns(batch: pa.RecordBatch) -> Columns:
    patterns, counts = np.unique(
        _apply_in_chunks(vote, batch["text"]), axis=0, return_counts=True
    )
    return {"votes": _rows_as_binary(patterns, range(len(patterns) + 1)), "n": counts}


def _build_training_examples(batch: pa.RecordBatch) -> Columns:
    """Return each text's votes and features, followed by those of its augmented variant if it has one."""
    texts, offsets = [], [0]
    for text, key in zip(
        batch["text"].cast(pa.large_binary()).to_pylist(), batch["key"].to_pylist()
    ):
        texts.append(text)
        if text and key % AUGMENT_EVERY == 0:
            texts.append(_augment_text(text.decode(errors="replace"), key).encode())
        offsets.append(len(texts))
    texts = pa.array(texts, pa.large_binary())
    features = _apply_in_chunks(
        lambda words: hashed_features(words).astype(np.float16), texts
    )
    matrices = {"votes": _apply_in_chunks(vote, texts), "row": features}
    return {"key": batch["key"]} | {
        name: _rows_as_binary(matrix, offsets) for name, matrix in matrices.items()
    }


def _score(model: QualityModel, texts: pa.Array) -> Columns:
    def score_chunk(words: TokenizedTexts) -> np.ndarray:
        return np.where(
            words.counts > 0,
            sigmoid(hashed_features(words) @ model.weights + model.bias),
            0.0,
        )

    return {"quality_score": _apply_in_chunks(score_chunk, texts)}


def _apply_in_chunks(
    func: Callable[[TokenizedTexts], np.ndarray], texts: pa.Array
) -> np.ndarray:
    """Apply ``func``, which returns one row per text, to ``texts`` in chunks. No text is split across chunks."""
    chunks = slice_text_batches(
        [pa.record_batch({"text": texts})],
        limit=_TEXT_CHUNK_BYTES,
        row_bytes=_ROW_BYTES,
    )
    return np.concatenate([func(TokenizedTexts(chunk["text"])) for chunk in chunks])


def _rows_as_binary(matrix: np.ndarray, row_offsets: Sequence[int]) -> pa.Array:
    return to_binary_array(
        np.ascontiguousarray(matrix).ravel(), np.array(row_offsets) * matrix.shape[1]
    )


def _unpack_votes(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return from_binary_array(table["votes"], np.int8)[0].reshape(-1, len(PROSE_RANGES))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _fit_scorer(
    labels: LabelModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    chunks = (
        batch.slice(start, _EXAMPLE_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _EXAMPLE_BATCH_SIZE)
    )
    examples = [
        (
            from_binary_array(chunk["row"], np.float16)[0].reshape(-1, N_FEATURES),
            labels.posterior(_unpack_votes(chunk)),
        )
        for chunk in chunks
    ]
    yield {"weights": [fit_logistic(examples, labels.prose_share)]}
