"""Token counting for a unigram model, without materializing the tokens.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi recurrence tracks
only the best score and its token count at each position, so no lattice or backtracking is needed. The
rules match the unigram tokenizers in SentencePiece and the tokenizers library: ties go to the longer
final piece, and an out-of-vocabulary character scores 10 below the lowest-scoring piece and counts as one
token per UTF-8 byte. Scores are summed in double precision.
"""

from collections.abc import Sequence
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from citymart.llm.corpus import (
    Columns,
    derive_columns,
    lengths_to_offsets,
    read_corpus_table,
    read_tokenizer,
    tokenizer_path,
)
from citymart.llm.piece_model import PieceModel
from citymart.llm.segments import SegmentCache

MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0


def count_tokens(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus ``n_tokens``, which excludes BOS and EOS.

    The pieces and scores of the SentencePiece model at ``model_path`` are treated as a unigram vocabulary,
    regardless of the model type. Rows are counted independently and without truncation, so duplicates are
    preserved and other columns may be null. Null or empty text has 0 tokens. An existing ``n_tokens`` column
    is overwritten. Empty input returns no rows.
    """
    return derive_columns(
        docs,
        text,
        partial(_count_batch_tokens, read_tokenizer(model_path)),
        "n_tokens long",
        keep,
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of tokens in each document's highest-scoring segmentation."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return count_tokens(
        docs, tokenizer_path(MODEL_FILE), keep=["doc_id", "lang", "source"]
    )


class ViterbiCounter:
    """Counts the tokens in the highest-scoring segmentation under ``scores``."""

    def __init__(self, scores: dict[str, float]):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def __call__(self, segment: str) -> int:
        best_scores = [0.0] + [-np.inf] * len(segment)
        token_counts = [0] * (len(segment) + 1)
        # Matches with the same end position arrive longest first, so a strict comparison breaks ties by length.
        for end, (length, score, n_tokens) in self._matches(segment):
            start = end + 1 - length
            if (path_score := best_scores[start] + score) > best_scores[end + 1]:
                best_scores[end + 1], token_counts[end + 1] = (
                    path_score,
                    token_counts[start] + n_tokens,
                )
        return token_counts[-1]

    def _matches(self, segment: str):
        matches = self._automaton.iter(segment)
        if self._characters.issuperset(segment):
            return matches
        unknown_matches = [
            (position, (1, self._unknown_score, len(character.encode())))
            for position, character in enumerate(segment)
            if character not in self._characters
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])


@lru_cache(maxsize=1)
def _load_tokenizer(model_file: bytes) -> tuple[PieceModel, SegmentCache]:
    model = PieceModel(model_file)
    counter = ViterbiCounter(model.scores)
    return model, SegmentCache(
        model.cuts, lambda segments: pa.array(map(counter, segments), pa.int32())
    )


def _count_batch_tokens(model_file: bytes, texts: pa.Array) -> Columns:
    model, segment_cache = _load_tokenizer(model_file)
    segment_counts, text_offsets = segment_cache(model.normalize(texts))
    return {
        "n_tokens": np.diff(lengths_to_offsets(segment_counts.to_numpy())[text_offsets])
    }
