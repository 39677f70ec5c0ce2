import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citymart.llm import string_kernel
from citymart.llm.language_id import (
    document_languages,
    fit_language_model,
    identify_language,
)
from citymart.llm.string_kernel import LandmarkKernel
from tests.llm.texts import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import multiset, create_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
# Synthetic test sentences.
SENTENCES = {
    "de": [
        "Der Fluss fließt an der alten Mühle vorbei.",
        "Wir wissen nicht, wer sie gebaut hat.",
        "Das ist schön.",
    ],
    "en": [
        "The river runs past the old mill.",
        "We do not know who built it.",
        "That is the way of things.",
    ],
    "ru": ["Река течёт мимо старой мельницы.", "Мы не знаем, кто её построил."],
}
TRAINING_ROWS = [
    (None, text, lang) for lang, texts in SENTENCES.items() for text in texts
]


def reference_kernel(texts: list[str], landmarks: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        padded = "".join(max(char, " ") for char in f" {text.lower()} ")
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    left, right = (
        [extract_ngrams(text) for text in side] for side in (texts, landmarks)
    )
    return np.array(
        [[len(a & b) / np.sqrt(len(a) * len(b)) for b in right] for a in left]
    )


@pytest.mark.parametrize("sizes", [{}, {"CHARACTERS_AT_ONCE": 37, "DENSE_GRAMS": 5}])
def test_kernel_counts_shared_ngrams(documents, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(string_kernel, name, size)
    texts = [*EDGE_CASE_TEXTS[1:], *list(documents.values())[:20]]
    assert LandmarkKernel(texts[::3])(texts) == pytest.approx(
        reference_kernel(texts, texts[::3]), abs=1e-12
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    model = fit_language_model(
        create_df(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS * 3).repartition(3), ridge=0.5
    )
    texts = [text for _, text, _ in TRAINING_ROWS]
    queries = ["Who built the mill?", "Wer ist das?", "Кто мы?"]
    targets = np.array(
        [[lang == language for language in SENTENCES] for *_, lang in TRAINING_ROWS]
    )
    exact_scores = reference_kernel(queries, texts) @ np.linalg.solve(
        reference_kernel(texts, texts) + 0.5 * np.eye(8), targets
    )
    predictions = identify_language(
        create_df(spark, "text string", [(text,) for text in queries]), model
    ).collect()
    assert [row.lang_pred for row in predictions] == ["en", "de", "ru"]
    assert [row.score for row in predictions] == pytest.approx(
        exact_scores.max(axis=1), abs=1e-8
    )


def test_held_out_accuracy_without_label_leakage(spark, given, tmp_path):
    table = pq.read_table(f"{given}/documents.parquet")
    true_labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_labels = pa.array(
        [
            "xx" if doc_id in held_out_ids else lang
            for doc_id, lang in true_labels.items()
        ]
    )
    pq.write_table(
        table.drop_columns("lang").append_column("lang", masked_labels),
        tmp_path / "documents.parquet",
    )
    predictions = document_languages(spark, str(tmp_path)).collect()
    assert (
        len(predictions) == len(true_labels)
        and {row.doc_id for row in predictions if row.held_out} == held_out_ids
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.99
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_edge_case_rows_conflicting_columns_and_sample_limit(spark):
    unusable_rows = [(1, None, "xx"), (2, "12 + 3", "xx"), (3, "no language", None)]
    skewed_rows = [(4, "ありがとう", "ja")] * 3000 + [
        (5, f"The mill is {i} years old.", "en") for i in range(300)
    ]
    train_df = add_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS + unusable_rows + skewed_rows),
        "key",
        "turn",
    )
    model = fit_language_model(train_df, texts_per_language=6)
    assert (
        model.languages == ("de", "en", "ja", "ru")
        and len(model.landmarks) <= 3 + 6 + 1 + 2
    )
    cases = {
        None: "und",
        "": "und",
        "3.14 🙂": "und",
        "ありが": "ja",
        "0 " * 2_000_000 + SENTENCES["ru"][0]: "ru",
    }
    docs = add_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [(None, *case) for case in cases.items()] * 2
        ),
        "score",
        "lang_pred",
    )
    result = identify_language(docs, model)
    assert result.columns == ["doc_id", "text", "lang", "a.b", "lang_pred", "score"]
    assert rows(result.selectExpr("lang", "lang_pred", "score = 0")) == multiset(
        *[(lang, lang, lang == "und") for lang in cases.values()] * 2
    )
    assert rows(
        identify_language(docs, fit_language_model(docs.limit(0))), "lang_pred", "score"
    ) == {("und", 0): 10}
    assert identify_language(docs.limit(0), model).isEmpty()


def test_score_ties_are_broken_alphabetically(spark):
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, "same words", "nn"), (2, "same words", "nb")]
    )
    assert rows(identify_language(docs, fit_language_model(docs)), "lang_pred") == {
        ("nb",): 2
    }
