"""Blended-spectrum presence kernel for text similarity (Ionescu, Popescu and Cahill, 2016).

A text's spectrum is the set of its character n-grams of every length up to :data:`MAX_NGRAM_LENGTH`, after
lowercasing and mapping whitespace to spaces. The kernel counts the n-grams two texts share, ignoring frequency,
and is normalised so that self-similarity is 1. N-grams are compared by 54-bit hashes.
"""

from collections.abc import Sequence

import numpy as np

from citymart.llm.corpus import lengths_to_offsets, concat_ranges, chunk_by_size
from citymart.llm.words import SPACE, sorted_distinct

MAX_NGRAM_LENGTH = 4
# Characters hashed per chunk. Longer texts span several chunks, and only their distinct n-grams stay in memory.
CHARACTERS_AT_ONCE = 2**18
# Number of n-grams, by highest document frequency across landmarks, in the dense matrix product. The rest are sparse.
DENSE_GRAMS = 4096

_HASH_BITS = np.uint64(54)
_TEXT_BATCH_SIZE = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct n-grams, sorted by text index. Supports up to 1,024 texts."""
    padded = [f" {text.lower()} " for text in texts]
    joined = "".join(padded)
    end_offsets = np.cumsum([len(text) for text in padded])
    keys = [np.zeros(0, np.uint64)]
    for start in range(0, len(joined), CHARACTERS_AT_ONCE):
        chunk = joined[start : start + CHARACTERS_AT_ONCE + MAX_NGRAM_LENGTH - 1]
        code_points = np.maximum(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32), SPACE
        ).astype(np.uint64)
        lengths = np.diff(np.clip(end_offsets - start, 0, len(chunk)), prepend=0)
        row_bits = np.repeat(
            np.arange(len(texts), dtype=np.uint64) << _HASH_BITS, lengths
        )
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        chunk_keys = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            chunk_keys.append(
                (row_bits[offset:] | hashes >> (64 - _HASH_BITS))[
                    row_bits[offset:] == row_bits[: len(hashes)]
                ]
            )
        keys.append(sorted_distinct(np.concatenate(chunk_keys)))
        if sum(map(len, keys)) > 2 * len(keys[0]) + 8 * CHARACTERS_AT_ONCE:
            keys = [sorted_distinct(np.concatenate(keys))]
    keys = (
        keys[-1]
        if len(joined) <= CHARACTERS_AT_ONCE
        else sorted_distinct(np.concatenate(keys))
    )
    return (keys >> _HASH_BITS).astype(np.int64), keys & (
        (np.uint64(1) << _HASH_BITS) - np.uint64(1)
    )


class LandmarkKernel:
    """Computes the kernel between input texts and fixed ``landmarks`` as a product of their presence matrices."""

    def __init__(self, landmarks: Sequence[str]):
        spectra = [hash_ngrams([landmark])[1] for landmark in landmarks]
        self._sizes = np.array([len(spectrum) for spectrum in spectra])
        landmark_ids = np.repeat(np.arange(len(spectra)), self._sizes)
        self._grams, ngram_ids, doc_freqs = np.unique(
            np.concatenate(spectra), return_inverse=True, return_counts=True
        )
        top_ngram_ids = np.argsort(-doc_freqs, kind="stable")[:DENSE_GRAMS]
        self._dense_row = np.full(len(doc_freqs), -1)
        self._dense_row[top_ngram_ids] = np.arange(len(top_ngram_ids))
        self._dense = np.zeros((len(top_ngram_ids), len(spectra)), np.float32)
        is_dense = self._dense_row[ngram_ids] >= 0
        self._dense[self._dense_row[ngram_ids[is_dense]], landmark_ids[is_dense]] = 1
        self._spread = doc_freqs
        self._starts = lengths_to_offsets(doc_freqs)
        self._owners = landmark_ids[np.argsort(ngram_ids, kind="stable")]

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        weights = (
            np.array([len(text) for text in texts])
            + CHARACTERS_AT_ONCE // _TEXT_BATCH_SIZE
        )
        blocks = [
            self._block(texts[start:stop])
            for start, stop in chunk_by_size(weights, CHARACTERS_AT_ONCE)
        ]
        return np.vstack([np.zeros((0, len(self._sizes))), *blocks])

    def _block(self, texts: Sequence[str]) -> np.ndarray:
        rows, hashes = hash_ngrams(texts)
        ngram_counts = np.bincount(rows, minlength=len(texts))
        n_landmarks = len(self._sizes)
        ngram_ids = np.minimum(
            np.searchsorted(self._grams, hashes), len(self._grams) - 1
        )
        in_vocab = self._grams[ngram_ids] == hashes
        is_dense = self._dense_row[ngram_ids] >= 0
        dense_idx = np.flatnonzero(in_vocab & is_dense)
        sparse_idx = np.flatnonzero(in_vocab & ~is_dense)

        presence = np.zeros((len(texts), len(self._dense)), np.float32)
        presence[rows[dense_idx], self._dense_row[ngram_ids[dense_idx]]] = 1
        doc_freqs = self._spread[ngram_ids[sparse_idx]]
        flat_idx = (
            np.repeat(rows[sparse_idx] * n_landmarks, doc_freqs)
            + self._owners[
                concat_ranges(self._starts[ngram_ids[sparse_idx]], doc_freqs)
            ]
        )
        shared_counts = presence @ self._dense + np.bincount(
            flat_idx, minlength=len(texts) * n_landmarks
        ).reshape(-1, n_landmarks)
        return shared_counts / np.sqrt(np.outer(ngram_counts, self._sizes))
