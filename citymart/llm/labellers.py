"""Heuristic labelling functions for text quality, and a label model that estimates their accuracies.

Each labeller votes prose if its metric falls within the expected range for prose, and junk otherwise. The
range widens for shorter texts, and the labeller abstains if there is nothing to measure. The labellers are
deliberately redundant: every kind of junk triggers several of them, while an unusual but clean text triggers
at most one. Expectation-maximisation (Dawid and Skene, 1979) estimates each labeller's accuracy on prose and on
junk from their agreement, without ground-truth labels.
"""

import string
from dataclasses import dataclass
from math import inf

import numpy as np

from citymart.llm.corpus import lengths_to_offsets
from citymart.llm.words import TokenizedTexts

JUNK, PROSE, ABSTAIN = 0, 1, 2

# (min, max, spread) for each labeller's metric, which is a mean over words, word pairs or bytes. The bounds apply to
# long prose and the spread is per item: a mean over n items gets a tolerance of spread / sqrt(n).
PROSE_RANGES = {
    "symbol_bytes": (-inf, 0.08, 0.3),
    "upper_case_letters": (-inf, 0.4, 0.7),
    "words_without_letters": (-inf, 0.25, 0.4),
    "words_with_symbols": (-inf, 0.25, 0.4),
    "words_ending_in_two_marks": (-inf, 0.2, 0.4),
    "shouted_words": (-inf, 0.3, 0.4),
    "plain_words": (0.45, inf, 0.4),
    "words_said_twice": (-inf, 0.25, 0.4),
    "words_said_after_one_other": (-inf, 0.25, 0.4),
    "distinct_word_pairs": (0.25, inf, 0.1),
    "repeated_phrases": (-inf, 0.75, 0.1),
    "commonest_word": (-inf, 0.3, 0.4),
    "bytes_per_word": (2.0, 20.0, 3.0),
    "letter_likelihood": (-0.1, inf, 2.5),
    "rare_letters": (-inf, 0.18, 1.0),
    "bytes_said_thrice": (-inf, 0.2, 0.4),
}
PHRASE_WORDS = 4

# Approximate frequencies of a to z in European languages, per thousand letters.
LETTER_FREQUENCIES = (
    91,
    14,
    32,
    40,
    126,
    13,
    19,
    30,
    75,
    7,
    12,
    45,
    28,
    75,
    70,
    21,
    4,
    65,
    70,
    71,
    40,
    14,
    12,
    2,
    12,
    8,
)
RARE_LETTERS = "jkqvwxz"

LOWER, UPPER, DIGIT, MARK, SYMBOL, BLANK = range(6)
# Lookup table from byte value to character class. Non-ASCII bytes count as lower-case letters.
BYTE_CLASSES = np.full(256, SYMBOL, np.uint8)
BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = LOWER
BYTE_CLASSES[list(string.ascii_uppercase.encode())] = UPPER
BYTE_CLASSES[list(string.digits.encode())] = DIGIT
BYTE_CLASSES[list(b".,;:!?'\"()-")] = MARK
BYTE_CLASSES[ord(" ")] = BLANK

# The label model's initial parameters also act as a prior, with this pseudo-count of texts.
PRIOR_TEXTS = 10
# Clip the accuracies so that no labeller is modelled as always right on prose or as never detecting junk.
MAX_PROSE_ACCURACY = 0.9998
MIN_JUNK_ACCURACY = 0.1


def classify_bytes(words: TokenizedTexts) -> np.ndarray:
    return np.frombuffer(
        words.data.tobytes().translate(BYTE_CLASSES.tobytes()), np.uint8
    )


def word_class_masks(words: TokenizedTexts, byte_classes: np.ndarray) -> np.ndarray:
    """Return a bitmask of the byte classes present in each word."""
    if not len(words):
        return np.zeros(0, np.uint8)
    return np.bitwise_or.reduceat(np.uint8(1) << byte_classes, words.starts) & np.uint8(
        (1 << BLANK) - 1
    )


def is_repeat_at_lag(words: TokenizedTexts, lag: int) -> np.ndarray:
    """Return whether each word equals the word ``lag`` positions earlier in the same text."""
    is_repeat = np.zeros(len(words), bool)
    is_repeat[lag:] = (words.hashes[lag:] == words.hashes[:-lag]) & (
        words.rows[lag:] == words.rows[:-lag]
    )
    return is_repeat


def compute_text_metrics(
    words: TokenizedTexts,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return the per-text sum and item count for each metric in :data:`PROSE_RANGES`."""
    byte_classes = classify_bytes(words)
    n_words = words.counts
    masks = word_class_masks(words, byte_classes)

    def sum_and_count(
        values: np.ndarray, ngram_size: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(lengths_to_offsets(values)[words.bounds]), np.maximum(
            n_words - ngram_size + 1, 0
        )

    bin_ids = (
        np.repeat(np.arange(len(n_words)) << 8, np.diff(words.origins))
        + words.data[: words.origins[-1]]
    )
    byte_counts = np.bincount(bin_ids, minlength=len(n_words) << 8).reshape(-1, 256)
    letter_counts = (
        byte_counts[:, ord("a") : ord("z") + 1]
        + byte_counts[:, ord("A") : ord("Z") + 1]
    )
    n_bytes = sum_and_count(words.lengths)[0]
    n_letters = letter_counts.sum(axis=1)
    is_triple = (
        (words.data[2:] == words.data[1:-1])
        & (words.data[2:] == words.data[:-2])
        & (byte_classes[2:] != BLANK)
    )
    ends_two_punct = (
        (byte_classes[words.stops - 1] >= MARK)
        & (byte_classes[words.stops - 2] >= MARK)
        & (words.lengths > 1)
    )
    starts_two_upper = (byte_classes[words.starts] == UPPER) & (
        byte_classes[words.starts + 1] == UPPER
    )
    n_pairs, n_phrases = (np.maximum(n_words - n + 1, 0) for n in (2, PHRASE_WORDS))
    top_word_count = np.ones(len(n_words), np.int64)
    np.maximum.at(top_word_count, *_count_ngrams(words, 1))
    n_distinct_pairs, n_distinct_phrases = (
        np.bincount(_count_ngrams(words, n)[0], minlength=len(n_words))
        for n in (2, PHRASE_WORDS)
    )
    return {
        "symbol_bytes": (byte_counts @ (BYTE_CLASSES == SYMBOL), n_bytes),
        "upper_case_letters": (byte_counts @ (BYTE_CLASSES == UPPER), n_bytes),
        "words_without_letters": sum_and_count(masks & (1 << LOWER | 1 << UPPER) == 0),
        "words_with_symbols": sum_and_count(masks & (1 << SYMBOL) != 0),
        "words_ending_in_two_marks": sum_and_count(ends_two_punct),
        "shouted_words": sum_and_count(starts_two_upper),
        "plain_words": sum_and_count(
            (masks & (1 << LOWER) != 0)
            & (masks & (1 << SYMBOL) == 0)
            & ~is_repeat_at_lag(words, 1)
        ),
        "words_said_twice": sum_and_count(is_repeat_at_lag(words, 1), 2),
        "words_said_after_one_other": sum_and_count(is_repeat_at_lag(words, 2), 3),
        "distinct_word_pairs": (n_distinct_pairs, n_pairs),
        "repeated_phrases": (n_phrases - n_distinct_phrases, n_phrases),
        "commonest_word": (top_word_count - 1, n_pairs),
        # Some scripts use no spaces, so cap how much non-ASCII bytes add to the mean word length.
        "bytes_per_word": (
            n_bytes - np.maximum(byte_counts[:, 0x80:].sum(axis=1) - 10 * n_words, 0),
            n_words,
        ),
        # Log-likelihood ratio in bits, relative to a uniform letter distribution.
        "letter_likelihood": (
            letter_counts @ np.log2(np.array(LETTER_FREQUENCIES) * 26 / 1000),
            n_letters,
        ),
        "rare_letters": (
            letter_counts @ np.isin(list(string.ascii_lowercase), list(RARE_LETTERS)),
            n_letters,
        ),
        "bytes_said_thrice": (
            np.diff(np.searchsorted(np.flatnonzero(is_triple), words.origins)),
            n_bytes,
        ),
    }


def range_deviations(words: TokenizedTexts) -> np.ndarray:
    """Return how far each text (row) is outside each labeller's range, in units of its spread; NaN if it abstains."""
    metrics, (lower, upper, spread) = (
        compute_text_metrics(words),
        np.array(list(PROSE_RANGES.values())).T,
    )
    totals, counts = (
        np.column_stack([metrics[name][i] for name in PROSE_RANGES]) for i in (0, 1)
    )
    counts = np.where(counts > 0, counts, np.nan)
    return np.maximum(
        lower - totals / counts, totals / counts - upper
    ) / spread - 1 / np.sqrt(counts)


def vote(words: TokenizedTexts) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    deviations = range_deviations(words)
    return np.select([deviations > 0, deviations <= 0], [JUNK, PROSE], ABSTAIN).astype(
        np.int8
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior for prose, and each labeller's accuracy on prose and on junk."""

    prose_share: float
    right_on_prose: np.ndarray
    right_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of prose for each row of votes."""
        prose_vote_weights = np.log(self.right_on_prose / (1 - self.right_on_junk))
        junk_vote_weights = np.log((1 - self.right_on_prose) / self.right_on_junk)
        prior_log_odds = np.log(self.prose_share / (1 - self.prose_share))
        return sigmoid(
            prior_log_odds
            + (votes == PROSE) @ prose_vote_weights
            + (votes == JUNK) @ junk_vote_weights
        )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> LabelModel:
    """Fit the label model by EM to vote ``patterns``, where ``counts`` is the number of texts with each pattern.

    The prior determines which class is prose, and is the fallback when a corpus has no junk or only junk. Clipping
    the accuracies keeps the weight of a labeller that never fires on this corpus independent of the corpus size.
    """
    n_labellers = patterns.shape[1]
    initial = model = LabelModel(
        0.8, np.full(n_labellers, 0.995), np.full(n_labellers, 0.5)
    )
    voted = patterns != ABSTAIN

    def estimate_accuracy(
        weights: np.ndarray, correct_vote: int, prior: np.ndarray
    ) -> np.ndarray:
        return (weights @ (patterns == correct_vote) + PRIOR_TEXTS * prior) / (
            weights @ voted + PRIOR_TEXTS
        )

    for _ in range(max_steps):
        prose_counts = counts * model.posterior(patterns)
        previous = model
        model = LabelModel(
            (prose_counts.sum() + PRIOR_TEXTS * initial.prose_share)
            / (counts.sum() + PRIOR_TEXTS),
            estimate_accuracy(prose_counts, PROSE, initial.right_on_prose).clip(
                max=MAX_PROSE_ACCURACY
            ),
            estimate_accuracy(counts - prose_counts, JUNK, initial.right_on_junk).clip(
                min=MIN_JUNK_ACCURACY
            ),
        )
        if (
            np.abs(model.posterior(patterns) - previous.posterior(patterns)).max(
                initial=0
            )
            < 1e-9
        ):
            break
    return model


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def _count_ngrams(words: TokenizedTexts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, word n-gram) pair."""
    keys = (words.rows << 32) | (words.ngram_hashes(n) >> np.uint64(32)).astype(
        np.int64
    )
    distinct_keys, counts = np.unique(keys[words.ngram_starts(n)], return_counts=True)
    return distinct_keys >> 32, counts
