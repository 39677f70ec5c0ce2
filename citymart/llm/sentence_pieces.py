"""SentencePiece encoding and decoding for BPE vocabularies.

Each text segment is first split into characters. A priority queue holds the adjacent pairs that form a
vocabulary piece, ordered by highest score and then leftmost position, and pairs are merged until it is empty.
Each distinct segment is encoded once per worker and validated against the sentencepiece library, as is a
sample of full texts from every batch, along with their decoded output. Any mismatch fails the job.
"""

from collections.abc import Sequence
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2
from sentencepiece import SentencePieceProcessor

from citymart.llm.corpus import (
    Columns,
    to_binary_array,
    from_binary_array,
    derive_columns,
    read_corpus_table,
    read_tokenizer,
    tokenizer_path,
)
from citymart.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from citymart.llm.segments import SegmentCache, flatten_segment_ids

MODEL_FILE = "piece_bpe_32k.model"
# Validate every Nth full text against the library, in addition to all distinct segments.
AUDIT_EVERY = 64

# Appending this protobuf field to a model disables the normaliser's dummy prefix and whitespace trimming.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
    decoded: bool = False,
    audit_every: int = AUDIT_EVERY,
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns (default: all), ``n_tokens``, ``ids`` and optionally ``decoded``.

    ``ids`` holds little-endian uint32 token ids, including BOS and EOS. Rows are encoded independently and
    without truncation, so duplicates are preserved and other columns may be null. Null text is treated as
    empty and yields only BOS and EOS. Input columns with the same names as the outputs are overwritten.
    Empty input returns no rows.
    """
    schema = "n_tokens long, ids binary" + (", decoded string" if decoded else "")
    return derive_columns(
        docs,
        text,
        partial(_encode, read_tokenizer(model_path), decoded, audit_every),
        schema,
        keep,
    )


def decode_pieces(
    encoded: DataFrame,
    model_path: str,
    ids: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode ``ids`` and return the ``keep`` columns (default: all) plus ``decoded``. Null ids yield an empty string."""
    return derive_columns(
        encoded,
        ids,
        partial(_decode, read_tokenizer(model_path)),
        "decoded string",
        keep,
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return encode_pieces(
        docs, tokenizer_path(MODEL_FILE), keep=["doc_id"], decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def merge_symbols(segment: str, scores: dict[str, float]) -> list[str]:
    """Apply BPE merges until no adjacent pair forms a vocabulary piece, and return the remaining symbols."""
    n_chars, get_score = len(segment), scores.get
    # Symbols are indexed by start offset. symbol_ends[start] is the end offset, or 0 once merged into the previous symbol.
    symbol_ends = list(range(1, n_chars + 2))
    prev_starts = list(range(-1, n_chars))
    merge_heap = [
        (-score, start, start + 2)
        for start in range(n_chars - 1)
        if (score := get_score(segment[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, stop = heappop(merge_heap)
        middle = symbol_ends[start]
        if not middle or symbol_ends[middle] != stop:
            continue
        symbol_ends[start], symbol_ends[middle], prev_starts[stop] = stop, 0, start
        if (
            start
            and (score := get_score(segment[prev_starts[start] : stop])) is not None
        ):
            heappush(merge_heap, (-score, prev_starts[start], stop))
        if (
            stop < n_chars
            and (score := get_score(segment[start : symbol_ends[stop]])) is not None
        ):
            heappush(merge_heap, (-score, start, symbol_ends[stop]))
    return [
        segment[start : symbol_ends[start]]
        for start in range(n_chars)
        if symbol_ends[start]
    ]


class PieceCodec:
    """Batch encoder and decoder for a single SentencePiece model."""

    def __init__(self, model_file: bytes):
        model = self._model = PieceModel(model_file)
        self._memo = SegmentCache(model.cuts, self._encode_segments)
        self._verbatim = SentencePieceProcessor(
            model_proto=model_file + _PRESERVE_WHITESPACE_SPEC
        )
        surfaces = [
            (
                piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
                if piece in model.ids
                else b""
            )
            for piece in model.pieces
        ]
        surfaces[model.library.unk_id()] = model.library.decode(
            [model.library.unk_id()]
        ).encode()
        for byte_value, token_id in enumerate(model.byte_ids):
            surfaces[token_id] = bytes([byte_value])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_byte = np.isin(np.arange(len(surfaces)), model.byte_ids)
        self._is_silent = np.array([not surface for surface in surfaces])
        self._has_mark = np.array(
            [piece.startswith(WORD_BOUNDARY_MARKER) for piece in model.pieces]
        )
        self._adds_mark = model.library.normalize("a").startswith(WORD_BOUNDARY_MARKER)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the start offset of each text."""
        ids, offsets = flatten_segment_ids(*self._memo(self._model.normalize(texts)))
        processor = self._model.library
        insert_positions = np.stack([offsets[:-1], offsets[1:]], axis=1).ravel()
        special_ids = np.tile([processor.bos_id(), processor.eos_id()], len(texts))
        return np.insert(ids, insert_positions, special_ids).astype(
            "<u4"
        ), offsets + 2 * np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        data, byte_offsets = from_binary_array(self._surfaces.take(ids))
        # A control token terminates a run of byte tokens, which concatenating the surface forms would miss.
        byte_run_breaks = np.flatnonzero(
            self._is_byte[ids[:-2]] & self._is_silent[ids[1:-1]]
        )
        fallback_rows = set(
            (np.searchsorted(offsets, byte_run_breaks, side="right") - 1).tolist()
        )
        texts = []
        for row, (start, stop) in enumerate(
            zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ):
            first = start
            while first < stop and self._is_silent[ids[first]]:
                first += 1
            prefix_length = int(
                first < stop and self._adds_mark and self._has_mark[ids[first]]
            )
            text = (
                None
                if row in fallback_rows
                else _try_decode_utf8(
                    data[byte_offsets[first] + prefix_length : byte_offsets[stop]]
                )
            )
            texts.append(
                self._model.library.decode(ids[start:stop].tolist())
                if text is None
                else text
            )
        return texts

    def audit(self, text: str, ids: list[int], decoded: str | None) -> None:
        processor = self._model.library
        if ids != processor.encode(text, add_bos=True, add_eos=True) or decoded not in (
            None,
            processor.decode(ids),
        ):
            raise ValueError(
                f"the sentencepiece library treats this text differently: {text[:80]!r}"
            )

    def _encode_segments(self, segments: list[str]) -> pa.Array:
        encoded = [
            self._ids_of(merge_symbols(segment, self._model.scores))
            for segment in segments
        ]
        if segments and encoded != self._verbatim.encode(segments, num_threads=1):
            raise ValueError(
                "the sentencepiece library encodes differently; is this a BPE model without user symbols?"
            )
        return pa.array(encoded, pa.list_(pa.uint32()))

    def _ids_of(self, symbols: list[str]) -> list[int]:
        vocab, ids = self._model.ids, []
        for symbol in symbols:
            if symbol in vocab:
                ids.append(vocab[symbol])
            else:
                ids += [
                    self._model.byte_ids[byte_value] for byte_value in symbol.encode()
                ]
        return ids


def _try_decode_utf8(data: np.ndarray) -> str | None:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return None


@lru_cache(maxsize=1)
def _get_codec(model_file: bytes) -> PieceCodec:
    return PieceCodec(model_file)


def _encode(
    model_file: bytes, with_decoded: bool, audit_every: int, texts: pa.Array
) -> Columns:
    codec = _get_codec(model_file)
    ids, offsets = codec.encode(texts)
    decoded = codec.decode(ids, offsets) if with_decoded else [None] * len(texts)
    for row in range(0, len(texts), audit_every):
        codec.audit(
            texts[row].as_py() or "",
            ids[offsets[row] : offsets[row + 1]].tolist(),
            decoded[row],
        )
    return {
        "n_tokens": np.diff(offsets),
        "ids": to_binary_array(ids, offsets),
        "decoded": decoded,
    }


def _decode(model_file: bytes, packed: pa.Array) -> Columns:
    return {"decoded": _get_codec(model_file).decode(*from_binary_array(packed, "<u4"))}
