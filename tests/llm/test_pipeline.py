from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from citymart.llm.labellers import PROSE, vote
from citymart.llm.words import TokenizedTexts
from citymart.scratch import materialize
from tests.llm.texts import (
    create_corpus_df,
    apply_random_edits,
    add_conflicting_columns,
    split_words,
)
from tests.support import multiset, create_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def clean(documents) -> list[str]:
    """Return prose documents with their words shuffled so that no two share a passage."""
    texts = [text for text in documents.values() if len(text) > 1500]
    rng = np.random.default_rng(0)
    prose_texts = [
        text
        for text, votes in zip(texts, vote(TokenizedTexts(pa.array(texts))))
        if (votes == PROSE).all()
    ][:80]
    return [
        " ".join(rng.permutation(split_words(text)))
        for text in dict.fromkeys(prose_texts)
    ]


def test_each_stage_drops_only_expected_documents(spark, given, clean, piece_model):
    benchmark_text = pq.read_table(f"{given}/benchmark.parquet")["text"][0].as_py()
    passage = " ".join(clean[-1].split()[:60])
    # Synthetic corrupted and contaminated texts.
    injected_texts = {
        100: "$$$ ".join(clean[-2].split()),
        101: None,
        102: "",
        110: clean[0],
        111: apply_random_edits(clean[1], 2, 1),
        120: f"{clean[-3]}\n{passage}",
        121: f"{passage}\n{clean[-4]}",
        122: passage,
        130: f"{clean[-5]} {benchmark_text}",
        140: " ".join(Random(1).choices(" ".join(clean).split(), k=800_000)),
    }
    texts = dict(enumerate(clean[:-5])) | injected_texts
    records = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    records += [records[2], (None, clean[-2], "en", "src", None)]
    docs = add_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, records),
        "quality_score",
        "component_id",
        "n_words",
        "item_id",
    )
    schema, expected_ids = docs.dtypes, {*texts, None}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ({100, 101, 102}, {110, 111}, {122}, {130})
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, given)),
            expected_ids - dropped_ids,
        )
        assert (
            docs.dtypes == schema
            and {doc_id for doc_id, in rows(docs, "doc_id")} == expected_ids
        )
    expected_texts = texts | {120: clean[-3], 121: clean[-4], None: clean[-2]}
    assert rows(docs, "doc_id", "text", "n_chars") == {
        (doc_id, expected_texts[doc_id], len(expected_texts[doc_id])): 1
        for doc_id in expected_ids
    }
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    encoded = corpus_pipeline.encode(spark, docs, given).collect()
    assert all(
        tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist())
        == expected_texts[row.doc_id]
        for row in encoded
    )


def test_encode_preserves_rows_without_text_and_conflicting_columns(spark, given):
    docs = add_conflicting_columns(
        create_corpus_df(spark, [(1, None), (None, ""), (1, None)]),
        "ids",
        "input_ids",
        "N_TOKENS",
    )
    encoded = corpus_pipeline.encode(spark, docs, given)
    assert encoded.columns == [
        "doc_id",
        "input_input_ids",
        "input_ids",
        "input_N_TOKENS",
        "a.b",
        "n_tokens",
        "ids",
    ]
    assert rows(encoded, "doc_id", "input_input_ids", "n_tokens") == multiset(
        *((doc_id, "extra", 2) for doc_id in (1, 1, None))
    )


def test_pipeline_runs_end_to_end(spark, archives):
    result = corpus_pipeline.run(spark, archives["sf0.001"])
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "n_tokens", "ids"]
    assert 120 < result.count() == result.select("doc_id").distinct().count() < 200


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, given, stage):
    assert stage(spark, create_corpus_df(spark, []), given).isEmpty()
