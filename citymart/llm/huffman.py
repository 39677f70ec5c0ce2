"""Canonical, length-limited Huffman coding of token ids, vectorized with NumPy."""

from functools import cached_property

import numpy as np

from citymart.llm.corpus import lengths_to_offsets

# A code plus its bit offset within a byte must fit in the decoder's 32-bit window.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits by package-merge (Larmore and Hirschberg, 1990).

    When counts tie, the earlier symbol never gets the longer code. A single-symbol alphabet gets a one-bit code.
    """
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(counts) > 2**max_length:
        raise ValueError(
            f"{len(counts)} symbols cannot be coded in at most {max_length} bits"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    rarest_first = np.argsort(-counts, kind="stable")[::-1]
    leaves = counts[rarest_first]
    items, leaf_masks = leaves[:0], []
    for _ in range(max_length):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        items = items[order]
        leaf_masks.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[rarest_first[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code with the given code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids = ids[order].astype(np.uint32)
        self.lengths = lengths[order].astype(np.int64)
        self.width = int(self.lengths.max(initial=1))
        # Decoding table entries per code: the number of maximum-length bit strings that have it as a prefix.
        self._shares = 1 << (self.width - self.lengths)

    def encode(self, ids: np.ndarray, stride: int) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` MSB-first, returning the payload and the bit offset of every ``stride``-th code."""
        left_aligned_codes, length_table = self._encoding_table
        offsets = lengths_to_offsets(length_table[ids])
        starts, n_bits = offsets[:-1], int(offsets[-1])
        shifted_codes = left_aligned_codes[ids] >> (starts & 31).astype(np.uint64)
        # At least one code starts in every 32-bit word except possibly the last, and no code spans more than two.
        first_code_indices = np.searchsorted(starts, np.arange(0, starts[-1] + 1, 32))
        word_pairs = np.add.reduceat(shifted_codes, first_code_indices)
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes()[: (n_bits + 7) // 8], starts[::stride]

    def decode(
        self, payload: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts[i]`` ids from each bit offset ``checkpoints[i]`` and concatenate the results.

        Decoding is vectorized across checkpoints, advancing each by one symbol per step.
        """
        id_table, length_table = self._decoding_table
        n_steps = int(counts.max(initial=0))
        padded = np.concatenate(
            [payload, np.zeros(n_steps * MAX_CODE_LENGTH // 8 + 8, np.uint8)]
        )
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        decoded = np.empty((n_steps, len(checkpoints)), np.uint32)
        offsets = checkpoints.astype(np.int64)
        for step in range(n_steps):
            lookahead = (
                windows[offsets >> 3] << (offsets & 7).astype(np.uint32)
            ) >> np.uint32(32 - self.width)
            decoded[step] = id_table[lookahead]
            offsets += length_table[lookahead]
        return decoded.T[np.arange(n_steps) < counts[:, None]]

    @cached_property
    def _encoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        size = int(self.ids.max(initial=0)) + 1
        left_aligned_codes = np.zeros(size, np.uint64)
        length_table = np.zeros(size, np.uint8)
        left_aligned_codes[self.ids] = lengths_to_offsets(self._shares)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self.width)
        length_table[self.ids] = self.lengths
        return left_aligned_codes, length_table

    @cached_property
    def _decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.resize(
            np.repeat(np.arange(len(self.ids)), self._shares), 1 << self.width
        )
        return self.ids[symbols], self.lengths[symbols].astype(np.uint8)
