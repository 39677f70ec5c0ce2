"""Language identification by one-vs-rest kernel ridge regression with a string kernel.

The full kernel matrix is quadratic in the number of training texts. The Nyström method keeps only its columns
for a few hundred landmarks: with K the text-landmark kernel matrix and L the landmark-landmark kernel matrix,
the weights solve ``(KᵀK + ridge L) W = KᵀY``. Each task computes its rows of K and Spark sums the two
products, so the driver solves a system whose size does not depend on the corpus. A batch is scored as ``K W``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    crc32,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from citymart.frames import create_local_df
from citymart.llm.corpus import (
    Columns,
    column,
    derive_columns,
    map_batches,
    map_groups,
    read_corpus_table,
    slice_text_batches,
)
from citymart.llm.string_kernel import LandmarkKernel
from citymart.scratch import workspace

UNDETERMINED = "und"
# Maximum number of training texts per language. Each is used in full.
TEXTS_PER_LANGUAGE = 4096
N_LANDMARKS = 384
# Landmarks are substrings of training texts, which bounds the model size. The texts themselves are never truncated.
LANDMARK_CHARACTERS = 1024
RIDGE_PENALTY = 0.01

_SAMPLE_KEY_SPACE = 2**62


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has one row per landmark and one column per language."""

    languages: tuple[str, ...]
    landmarks: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    n_landmarks: int = N_LANDMARKS,
    ridge: float = RIDGE_PENALTY,
) -> LanguageModel:
    """Fit a model on at most ``texts_per_language`` texts per language, sampled by text hash.

    Landmarks are split evenly across languages, and the number of languages must not exceed ``n_landmarks``. Rows
    with a null language or no letters are skipped, duplicate rows count once, and other columns are ignored. Empty
    input yields a model with no languages.
    """
    spark = docs.sparkSession
    labelled_df = docs.select(
        column(lang_col).cast("string").alias("lang"), column(text_col).alias("text")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    keyed_df = labelled_df.withColumn(
        "key", pmod(xxhash64("text"), lit(_SAMPLE_KEY_SPACE))
    )
    thresholds = _sample_key_thresholds(keyed_df, texts_per_language, n_landmarks)
    if not thresholds:
        return LanguageModel((), (), np.zeros((0, 0)))
    languages = tuple(sorted(threshold["lang"] for threshold in thresholds))
    joined_df = keyed_df.join(
        broadcast(create_local_df(spark, "lang string, last_key long", thresholds)),
        "lang",
    )
    rank_in_lang = row_number().over(Window.partitionBy("lang").orderBy("key"))
    sample_df = (
        joined_df.filter("key <= last_key")
        .dropDuplicates(["lang", "key"])
        .withColumn("turn", rank_in_lang)
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with workspace(spark, "languages") as materialize:
        sample_df = materialize(sample_df.filter(col("turn") <= texts_per_language))
        landmarks = _select_landmarks(sample_df, n_landmarks)
        partials_df = map_batches(
            sample_df.repartition(n_partitions, "key")
            .sortWithinPartitions("key", "lang")
            .select("lang", "text"),
            partial(_partial_normal_equations, landmarks, languages),
            "landmark int, terms array<double>",
        )
        totals = map_groups(
            _sum_partials,
            "landmark int, terms array<double>",
            ["landmark"],
            partials_df,
        ).toArrow()
    gram, rhs = np.hsplit(
        np.stack(totals.sort_by("landmark")["terms"].to_numpy()), [len(landmarks)]
    )
    # Use least squares because duplicate landmarks make the system singular.
    weights = np.linalg.lstsq(
        gram + ridge * _get_kernel(landmarks)(landmarks), rhs, rcond=1e-12
    )[0]
    return LanguageModel(languages, landmarks, weights)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all), ``lang_pred``, and that language's ``score``, clipped to [0, 1].

    Each text is scored independently and without truncation, so duplicate rows are preserved and other columns may
    be null. Ties are broken by language name, ascending. Null texts, texts with no letters, and all texts under a
    model with no languages get ``und`` and 0. Input columns with the same names as the outputs are replaced, and
    empty input yields no rows.
    """
    return derive_columns(
        docs, text_col, partial(_predict, model), "lang_pred string, score double", keep
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        "text",
        "lang",
        (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out"),
    )
    return identify_language(
        docs,
        fit_language_model(docs.filter("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def _sample_key_thresholds(
    keyed_df: DataFrame, texts_per_language: int, n_landmarks: int
) -> list[dict]:
    """Return per-language key thresholds that sample about ``texts_per_language`` distinct texts, and at least one."""
    lang_stats = (
        keyed_df.groupBy("lang")
        .agg(approx_count_distinct("key"), F.min("key"))
        .limit(n_landmarks + 1)
        .collect()
    )
    if len(lang_stats) > n_landmarks:
        raise ValueError(f"there are more languages than the {n_landmarks} landmarks")
    return [
        {
            "lang": lang,
            "last_key": max(
                min_key, _SAMPLE_KEY_SPACE * min(texts_per_language, n) // n
            ),
        }
        for lang, n, min_key in lang_stats
    ]


def _select_landmarks(sample_df: DataFrame, n_landmarks: int) -> tuple[str, ...]:
    """Select substrings of the sampled texts as landmarks, round-robin across languages."""
    start = 1 + col("key") % greatest(length("text") - LANDMARK_CHARACTERS + 1, lit(1))
    passage = make_valid_utf8(
        substring("text", start.cast("int"), LANDMARK_CHARACTERS)
    ).alias("passage")
    landmarks_df = (
        sample_df.select("turn", "lang", passage)
        .orderBy("turn", "lang")
        .limit(n_landmarks)
    )
    return tuple(row.passage for row in landmarks_df.collect())


@lru_cache(maxsize=1)
def _get_kernel(landmarks: tuple[str, ...]) -> LandmarkKernel:
    return LandmarkKernel(landmarks)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _partial_normal_equations(
    landmarks: tuple[str, ...],
    languages: tuple[str, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield one partition's partial sums of ``KᵀK`` and ``KᵀY``, stacked horizontally."""
    terms = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for batch in slice_text_batches(batches):
        kernel = _get_kernel(landmarks)(_decode_texts(batch["text"]))
        targets = np.eye(len(languages))[
            [languages.index(lang) for lang in batch["lang"].to_pylist()]
        ]
        terms += kernel.T @ np.hstack([kernel, targets])
    if terms.any():
        yield {"landmark": np.arange(len(landmarks)), "terms": list(terms)}


def _sum_partials(shares: pa.Table) -> Columns:
    """Sum one landmark's partial results, sorting first so that rounding does not depend on shuffle order."""
    terms = np.sort(np.stack(shares["terms"].to_numpy()), axis=0).sum(axis=0)
    return {"landmark": shares["landmark"][:1], "terms": [terms]}


def _predict(model: LanguageModel, batch: pa.Array) -> Columns:
    texts = _decode_texts(batch)
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if valid_rows := [
        row
        for row, text in enumerate(texts)
        if model.languages and any(map(str.isalpha, text))
    ]:
        class_scores = (
            _get_kernel(model.landmarks)([texts[row] for row in valid_rows])
            @ model.weights
        )
        # Round so that a text's result does not depend on the shape of its batch.
        class_scores = class_scores.round(9)
        predictions[valid_rows] = np.array(model.languages, object)[
            class_scores.argmax(axis=1)
        ]
        scores[valid_rows] = class_scores.max(axis=1).clip(0, 1)
    return {"lang_pred": predictions, "score": scores}
