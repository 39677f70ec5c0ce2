"""Tokenise batches of text into words and word n-grams, as NumPy arrays of byte offsets and 64-bit hashes."""

import string
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from citymart.llm.corpus import from_binary_array, lengths_to_offsets, concat_ranges

SPACE = 0x20
WHITESPACE = b"\t\n\v\f\r "

_UPPER, _LOWER, _PUNCTUATION = (
    characters.encode()
    for characters in (
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.punctuation,
    )
)
# Translation tables that control tokenisation: any byte mapped to a space is a word delimiter.
PRESERVE_CASE_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
LOWERCASE_TABLE = bytes.maketrans(WHITESPACE + _UPPER, b" " * len(WHITESPACE) + _LOWER)
STRIP_PUNCTUATION_TABLE = bytes.maketrans(
    WHITESPACE + _PUNCTUATION, b" " * len(WHITESPACE + _PUNCTUATION)
)

# Words of up to this many bytes are hashed in NumPy, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _update_hash(state: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Mix an 8-byte chunk into the hash. Each input is used twice, so neither can be solved for to force a collision."""
    return mix64(mix64(state ^ chunk) + chunk) ^ state


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold such as 0.8 to a fraction, so size comparisons can use integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold is above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)


def min_count_for_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Return ``ceil(sizes * fraction)`` using integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


class TokenizedTexts:
    """The words of ``texts`` in flat arrays. Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]``.

    ``data`` holds the translated texts, each followed by a space. ``starts`` and ``stops`` are the words'
    byte offsets in it, and text ``i`` begins at ``origins[i]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = PRESERVE_CASE_TABLE):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(b""), empty, space
        )
        raw, self.origins = from_binary_array(padded)
        self.data = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        word_boundaries = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.stops = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.stops - self.starts

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_chunk = (
            uint64_view[self.starts] & _BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = _update_hash(
            self.lengths.astype(np.uint64) * _HASH_MULTIPLIER, first_chunk
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = _update_hash(hashes[pending], chunk)
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.stops[word_idx]]
            )
        return hashes

    def ngram_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word. Hashes that run past the end of a text are invalid."""
        hashes = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        span = 1
        while span < size:
            step = min(span, size - span)
            hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
            span = span + step
        return hashes[: len(self)]

    def ngram_starts(self, size: int) -> np.ndarray:
        """Return the starting word index of every ``size``-word n-gram that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every ``size``-word shingle. A shorter, non-empty text is one shingle."""
        starts = self.ngram_starts(size)
        rows = [self.rows[starts]]
        hashes = [self.ngram_hashes(size)[starts]]
        for count in np.unique(self.counts[(self.counts > 0) & (self.counts < size)]):
            short_rows = np.flatnonzero(self.counts == count)
            text_hashes = np.full(len(short_rows), count, np.uint64)
            for offset in range(count):
                text_hashes = mix64(
                    text_hashes * _HASH_MULTIPLIER
                    + self.hashes[self.bounds[short_rows] + offset]
                )
            rows.append(short_rows)
            hashes.append(text_hashes)
        return np.concatenate(rows), np.concatenate(hashes)

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer with exactly one space after each word, and the offset of each word in it."""
        keep_mask = self.data != SPACE
        keep_mask[self.stops] = True
        return self.data[keep_mask], lengths_to_offsets(self.lengths + 1)
