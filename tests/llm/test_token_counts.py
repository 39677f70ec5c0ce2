from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from citymart.llm.piece_model import PieceModel
from citymart.llm.token_counts import ViterbiCounter, count_tokens, unigram_token_counts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows


def build_unigram_tokenizer(scores: dict[str, float]) -> Tokenizer:
    """Build a Hugging Face unigram tokenizer. Byte fallback pieces use the minimum score so that it stays unchanged."""
    fallback_pieces = ["<unk>", *(f"<0x{value:02X}>" for value in range(256))]
    min_score = min(scores.values())
    return Tokenizer(
        models.Unigram(
            [(piece, min_score) for piece in fallback_pieces] + list(scores.items()),
            0,
            True,
        )
    )


@pytest.fixture(scope="module")
def library_count(piece_model):
    model = PieceModel(Path(piece_model).read_bytes())
    tokenizer = build_unigram_tokenizer(model.scores)
    return lambda text: len(tokenizer.encode(model.library.normalize(text or "")).ids)


def test_score_ties_prefer_longer_last_piece():
    assert ViterbiCounter({"a": -1, "b": -1, "ab": -2})("ab") == 1
    assert (
        ViterbiCounter({"a": -1, "b": -1, "c": -1, "d": -1, "abc": -3, "cd": -2})(
            "abcd"
        )
        == 3
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=12,
    ),
    st.text("abé🙂", max_size=14),
)
def test_counts_match_hf_tokenizer_with_ties_and_unknown_characters(scores, text):
    assert ViterbiCounter(scores)(text) == len(
        build_unigram_tokenizer(scores).encode(text).ids
    )


def test_unigram_token_counts_match_hf_tokenizer(
    spark, given, documents, library_count
):
    expected = {(doc_id, library_count(text)): 1 for doc_id, text in documents.items()}
    assert rows(unigram_token_counts(spark, given), "doc_id", "n_tokens") == expected


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, piece_model, library_count
):
    texts = [text for text in EDGE_CASE_TEXTS if "<unk>" not in (text or "")]
    records = [
        *enumerate(texts),
        (None, "no id"),
        (77, "same"),
        (77, "same"),
        (78, generate_text(100_000, 1)),
    ]
    counts_df = count_tokens(
        add_conflicting_columns(create_corpus_df(spark, records), "n_tokens"),
        piece_model,
    )
    assert counts_df.columns == ["doc_id", "text", "a.b", "n_tokens"]
    assert rows(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, library_count(text)) for doc_id, text in records
    )
    assert count_tokens(create_corpus_df(spark, []), piece_model).isEmpty()
