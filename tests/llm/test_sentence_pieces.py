from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from citymart.llm.corpus import lengths_to_offsets
from citymart.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    merge_symbols,
    sentencepiece_round_trip,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def codec(piece_model):
    return PieceCodec(Path(piece_model).read_bytes())


def test_merges_highest_score_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": -2, "bc": -1}) == ["a", "bc"]
    assert merge_symbols("abc", {"ab": -1, "bc": -1}) == ["ab", "c"]
    assert merge_symbols("aaaaa", {"aa": -1, "aaaa": -2}) == ["aaaa", "a"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("the ▁\n.=é"), min_size=1, max_size=4))
def test_encode_matches_sentencepiece(library, codec, texts):
    ids, offsets = codec.encode(pa.array(texts))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == library.encode(texts)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300) | st.sampled_from([0, 1, 2, 35, 198, 172, 28705]),
            max_size=6,
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(library, codec, sequences):
    ids = np.array(
        [token_id for sequence in sequences for token_id in sequence], np.uint32
    )
    assert codec.decode(
        ids, lengths_to_offsets([len(sequence) for sequence in sequences])
    ) == [library.decode(sequence) for sequence in sequences]


def test_audit_raises_on_mismatch_with_sentencepiece(codec):
    with pytest.raises(ValueError, match="differently"):
        codec.audit("text", [1, 2], None)


def test_round_trip_query_matches_sentencepiece(spark, given, documents, library):
    def compute_digests(ids):
        return (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )

    expected = {
        (doc_id, *compute_digests(library.encode(text))): 1
        for doc_id, text in documents.items()
    }
    assert rows(sentencepiece_round_trip(spark, given)) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark, piece_model, library):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (77, "same"),
        (77, "same"),
        (78, generate_text(100_000, 1)),
    ]
    encoded = encode_pieces(
        add_conflicting_columns(create_corpus_df(spark, records), "ids", "decoded"),
        piece_model,
        audit_every=1,
    )
    assert encoded.columns == ["doc_id", "text", "decoded", "a.b", "n_tokens", "ids"]
    reference_encodings = [
        (doc_id, library.encode(text or "")) for doc_id, text in records
    ]
    expected = Counter(
        (doc_id, len(token_ids), library.decode(token_ids))
        for doc_id, token_ids in reference_encodings
    )
    assert (
        rows(decode_pieces(encoded, piece_model), "doc_id", "n_tokens", "decoded")
        == expected
    )
    assert encode_pieces(create_corpus_df(spark, []), piece_model).isEmpty()
