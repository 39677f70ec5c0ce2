import math
import string
import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citymart.llm import quality
from citymart.llm.labellers import (
    ABSTAIN,
    JUNK,
    PRIOR_TEXTS,
    PROSE,
    fit_label_model,
    vote,
)
from citymart.llm.quality import (
    RIDGE_PENALTY,
    fit_logistic,
    fit_quality_model,
    filter_by_quality,
    score_quality,
    weak_label_quality,
)
from citymart.llm.words import TokenizedTexts
from tests.llm.texts import EDGE_CASE_TEXTS, create_corpus_df, add_conflicting_columns
from tests.support import rows

SENTENCE = "The river runs past the old mill, and few of those who live there now remember why it was built. "


def test_expectation_maximisation_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(1)
    prose_accuracy = np.array([0.95, 0.9, 0.99, 0.7, 0.85])
    junk_accuracy = np.array([0.6, 0.9, 0.5, 0.8, 0.7])
    is_prose = rng.random(100_000) < 0.7
    is_correct = rng.random((len(is_prose), 5)) < np.where(
        is_prose[:, None], prose_accuracy, junk_accuracy
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.1,
        ABSTAIN,
        np.where(is_correct == is_prose[:, None], PROSE, JUNK),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.prose_share == pytest.approx(0.7, abs=0.01)
    assert model.right_on_prose == pytest.approx(prose_accuracy, abs=0.015)
    assert model.right_on_junk == pytest.approx(junk_accuracy, abs=0.015)


def test_expectation_maximisation_matches_reference_implementation():
    votes = (
        np.random.default_rng(2)
        .choice([JUNK, PROSE, ABSTAIN], (200, 4), p=[0.2, 0.7, 0.1])
        .tolist()
    )
    prior_count = PRIOR_TEXTS
    prior_accuracy = {PROSE: 0.995, JUNK: 0.5}
    prose_share, accuracies = 0.8, {
        label: [accuracy] * 4 for label, accuracy in prior_accuracy.items()
    }

    def likelihood(row: list[int], label: int) -> float:
        return math.prod(
            p if v == label else 1 - p
            for v, p in zip(row, accuracies[label])
            if v != ABSTAIN
        )

    for _ in range(5):
        posteriors = [
            1
            / (
                1
                + (1 - prose_share)
                * likelihood(row, JUNK)
                / (prose_share * likelihood(row, PROSE))
            )
            for row in votes
        ]
        prose_share = (sum(posteriors) + prior_count * 0.8) / (len(votes) + prior_count)
        for label, weights in (
            (PROSE, posteriors),
            (JUNK, [1 - weight for weight in posteriors]),
        ):
            for labeller, labeller_votes in enumerate(zip(*votes)):
                correct_weight = sum(
                    weight for weight, v in zip(weights, labeller_votes) if v == label
                )
                total_weight = sum(
                    weight for weight, v in zip(weights, labeller_votes) if v != ABSTAIN
                )
                accuracies[label][labeller] = (
                    correct_weight + prior_count * prior_accuracy[label]
                ) / (total_weight + prior_count)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True), max_steps=5)
    fitted_params = [model.prose_share, *model.right_on_prose, *model.right_on_junk]
    assert fitted_params == pytest.approx(
        [prose_share, *accuracies[PROSE], *accuracies[JUNK]]
    )


def test_fit_logistic_matches_reference_gradient_descent():
    rng = np.random.default_rng(3)
    features = rng.random((40, 3))
    targets, weights = (features @ [1, -0.5, 0] + 0.2).clip(0, 1), [0.0] * 4
    for _ in range(1000):
        gradient = [RIDGE_PENALTY * weight for weight in weights]
        for row, target in zip(features.tolist(), targets):
            predicted = 1 / (
                1 + math.exp(-sum(x * weight for x, weight in zip([*row, 1], weights)))
            )
            gradient = [
                grad + (predicted - target) * x for grad, x in zip(gradient, [*row, 1])
            ]
        weights = [weight - 0.05 * grad for weight, grad in zip(weights, gradient)]
    batches = [(features[:25], targets[:25]), (features[25:], targets[25:])]
    assert (
        fit_logistic(batches, base_rate=0.5) == pytest.approx(weights, abs=1e-3)
        and abs(weights[-1]) > 0.1
    )


def test_each_junk_type_is_flagged_by_multiple_labellers():
    # Synthetic, deliberately corrupted texts.
    words = SENTENCE.split()
    junk = [
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        "mill " * 30,
    ]
    votes = vote(
        TokenizedTexts(
            pa.array(
                [
                    SENTENCE,
                    "Short but still prose.",
                    "",
                    *junk,
                    "spam " * 3,
                    "spam " * 7,
                ]
            )
        )
    )
    assert (votes[:2] == PROSE).all() and (votes[2] == ABSTAIN).all()
    assert ((votes[3:] == JUNK).sum(axis=1) >= 3).all()


def test_drops_unseen_junk_and_keeps_short_or_non_english_prose(spark, given):
    # Synthetic junk and prose samples.
    letters = Random(1).choices(string.ascii_lowercase + " " * 5, k=1400)
    junk = [
        "Buy cheap watches at the best prices!\n" * 40,
        "$$$ ### @@@",
        "".join(letters),
        "x" * 20_000,
        "spam " * 7,
    ]
    clean = [
        "Hello",
        "Thank you.",
        "We know why.",
        "It costs 12 dollars.",
        "Река течёт мимо мельницы.",
        "河流经过古老的磨坊。",
    ]
    model = fit_quality_model(spark.read.parquet(f"{given}/documents.parquet"))
    filtered_df = score_quality(
        create_corpus_df(spark, [*junk, *clean, SENTENCE]), model
    ).filter("quality_score >= 0.5")
    assert {text for text, in rows(filtered_df, "text")} == {*clean, SENTENCE}


def test_accuracy_on_held_out_labels(spark, archives):
    predictions = dict(
        rows(weak_label_quality(spark, archives["sf0.1"]), "doc_id", "keep").keys()
    )
    labels = pq.read_table(f"{archives['sf0.1']}/labels.parquet").to_pylist()
    for label, min_recall in ((1, 0.995), (0, 0.97)):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]] == label
                    for row in labels
                    if row["quality"] == label
                ]
            )
            >= min_recall
        )


def test_keeps_all_documents_in_clean_corpus(spark, documents):
    texts = list(documents.values())
    clean = [
        text
        for text, votes in zip(texts, vote(TokenizedTexts(pa.array(texts))))
        if (votes == PROSE).all()
    ][:200]
    assert filter_by_quality(create_corpus_df(spark, clean)).count() == 200


def test_handles_edge_case_rows_and_conflicting_columns(spark, documents):
    long_text = " ".join(
        Random(1).choices(" ".join(documents.values()).split(), k=1_500_000)
    )
    edge_cases = [
        (None, SENTENCE),
        (-1, SENTENCE),
        (-1, SENTENCE),
        (-2, None),
        (-3, ""),
        (-4, " \n"),
        (-5, long_text),
    ]
    edge_cases.append((-6, documents[1] * 4000))
    docs = add_conflicting_columns(
        create_corpus_df(spark, [*documents.items(), *edge_cases]),
        "quality_score",
        "key",
        "votes",
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    actual = rows(
        filtered_df.filter("doc_id IS NULL OR doc_id < 0"), "doc_id", "quality_score"
    )
    assert actual == {(None, "extra"): 1, (-1, "extra"): 2, (-5, "extra"): 1}


def test_model_fitted_on_empty_input_keeps_non_blank_texts(spark):
    model = fit_quality_model(create_corpus_df(spark, []))
    scores = dict(
        rows(
            score_quality(create_corpus_df(spark, EDGE_CASE_TEXTS), model),
            "doc_id",
            "quality_score",
        ).keys()
    )
    assert [scores[doc_id] >= 0.5 for doc_id in range(len(EDGE_CASE_TEXTS))] == [
        bool((text or "").strip()) for text in EDGE_CASE_TEXTS
    ]
    assert filter_by_quality(create_corpus_df(spark, [])).isEmpty()


@pytest.mark.parametrize("sentences, count", [(20, 2000), (1, 10_000)])
def test_batch_scoring_uses_bounded_memory_and_scores_texts_independently(
    sentences, count
):
    texts = pa.array([f"{i} {SENTENCE * sentences}" for i in range(count)])
    model = quality.QualityModel(
        None, np.random.default_rng(0).normal(0, 0.01, quality.N_FEATURES), 0.0
    )
    tracemalloc.start()
    try:
        scores = quality._score(model, texts)["quality_score"]
        patterns = quality._count_vote_patterns(pa.record_batch({"text": texts}))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 50e6 and patterns["n"].sum() == len(scores) == count
    assert scores[-1] == pytest.approx(
        quality._score(model, texts[-1:])["quality_score"][0]
    )
