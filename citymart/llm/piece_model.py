"""SentencePiece model wrapper that exposes the pieces, scores and text normalisation used by the tokenizers."""

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from citymart.llm.segments import build_split_table

WORD_BOUNDARY_MARKER = "▁"


class PieceModel:
    """A SentencePiece model with byte fallback: an out-of-vocabulary character becomes one id per UTF-8 byte."""

    def __init__(self, model_file: bytes):
        processor = self.library = SentencePieceProcessor(model_proto=model_file)
        self.pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        self.byte_ids = [
            processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)
        ]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError("the SentencePiece model has no byte fallback")
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self.ids = {
            piece: id_
            for id_, piece in enumerate(self.pieces)
            if not any(check(id_) for check in special_checks)
        }
        self.scores = {
            piece: processor.get_score(id_) for piece, id_ in self.ids.items()
        }
        self.cuts = build_split_table(self.ids)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation, replacing spaces with word boundary markers. Nulls are treated as empty."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [self.library.normalize(text) for text in raw_texts], pa.large_binary()
        )
