"""Segment-level caching, so that each distinct text segment is tokenized once.

No token spans certain pairs of adjacent bytes, such as a letter followed by a space. Texts are split at
these boundaries into segments, which repeat much as words do. Each worker caches its results by segment,
so the underlying tokenizer runs only on cache misses.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citymart.llm.corpus import to_binary_array, from_binary_array

# A worker clears its cache once it exceeds this size. This affects performance only, not results.
MEMO_BYTES = 64 * 1024 * 1024


def build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a table where ``[a, b]`` is true if byte ``b`` starts a character and never follows ``a`` in a piece."""
    split_table = np.ones((256, 256), bool)
    split_table[:, 0x80:0xC0] = False
    for piece in pieces:
        data = np.frombuffer(piece.encode(), np.uint8)
        split_table[data[:-1], data[1:]] = False
    return split_table


class SegmentCache:
    """Splits texts into segments and memoizes ``compute``, which maps a list of segments to an Arrow array."""

    def __init__(
        self, split_table: np.ndarray, compute: Callable[[list[str]], pa.Array]
    ):
        self._cuts = split_table.ravel()
        self._compute = compute
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-segment results and each text's offset into them. Nulls are treated as empty."""
        data, text_offsets = from_binary_array(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        return self._results_for(segments.dictionary).take(
            segments.indices
        ), np.searchsorted(boundaries, text_offsets)

    def _results_for(self, distinct_segments: pa.Array) -> pa.Array:
        if self._segments.nbytes + self._results.nbytes > MEMO_BYTES:
            self._forget()
        cache_to_input = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(cache_to_input >= 0)
        input_to_cache = np.full(len(distinct_segments), -1)
        input_to_cache[cache_to_input[hits]] = hits
        misses = np.flatnonzero(input_to_cache < 0)
        if len(misses):
            new_segments = distinct_segments.take(misses)
            results = self._compute(new_segments.cast(pa.large_string()).to_pylist())
            input_to_cache[misses] = len(self._segments) + np.arange(len(misses))
            self._segments = pa.concat_arrays([self._segments, new_segments])
            self._results = pa.concat_arrays([self._results, results])
        return self._results.take(input_to_cache)

    def _forget(self) -> None:
        self._segments, self._results = pa.array([], pa.large_binary()), self._compute(
            []
        )


def flatten_segment_ids(
    segment_ids: pa.ListArray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the id lists from a :class:`SegmentCache` into one id array and each text's offset into it."""
    return (
        segment_ids.flatten().to_numpy(),
        segment_ids.offsets.to_numpy().astype(np.int64)[text_offsets],
    )
