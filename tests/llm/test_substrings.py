from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from citymart.llm import substrings
from citymart.llm.substrings import remove_duplicate_substrings, repeated_span_removal
from citymart.scratch import materialize
from tests.llm.texts import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import multiset, create_df, rows


def brute_force_dedup(records, window: int) -> list[tuple]:
    """Return each record's ID, original word count and the words left after removing duplicate spans."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in records]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for _, words in tokenized
        for i in range(len(words) - window + 1)
    )
    results = []
    for doc_id, words in tokenized:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        results.append(
            (
                doc_id,
                len(words),
                tuple(
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ),
            )
        )
    return results


def assert_equals_brute_force(result, records, window: int) -> None:
    actual_rows = result.collect()
    assert Counter(
        (row.doc_id, row.n_words, tuple(split_words(row.text))) for row in actual_rows
    ) == multiset(*brute_force_dedup(records, window))
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text)) for row in actual_rows
    )


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 9000), (4, 9), (12, 2), (35, 5000)]
)
def test_matches_brute_force_on_branching_and_periodic_texts(spark, window, vocabulary):
    base_words = generate_text(300, 1, vocabulary).split()
    texts = [
        *(generate_text(seed, seed, vocabulary) for seed in range(2, 90)),
        *(apply_random_edits(" ".join(base_words), 2, seed) for seed in range(10)),
        *(
            " ".join(base_words[start : start + window + start % 3 - 1])
            for start in range(0, 200, 7)
        ),
        *(
            f"start{period} "
            + f"{generate_text(period, 500 + period)} "
            * (window // period + extra_repeats)
            for period in (1, 2, 9)
            for extra_repeats in (0, 2)
        ),
        f"{generate_text(40, 600)} between {generate_text(40, 600)}",
    ]
    assert_equals_brute_force(
        remove_duplicate_substrings(create_corpus_df(spark, texts), window),
        list(enumerate(texts)),
        window,
    )


def test_handles_overlapping_spans_duplicated_in_different_documents(spark):
    texts = ["a b c d e f g h", "x a b c d e y", "z d e f g h"]
    assert_equals_brute_force(
        remove_duplicate_substrings(create_corpus_df(spark, texts), 3),
        list(enumerate(texts)),
        3,
    )


def test_compacts_edges_into_one_path_until_branch(spark):
    edges_by_base = {0: [1, 2, 3, 4, 5], 100: [1, 2, 3, 4, 5], 200: [9, 4, 5]}
    windows = [
        (edge, base, start)
        for base, path in edges_by_base.items()
        for start, edge in enumerate(path)
    ]
    paths = substrings._paths(
        create_df(spark, "edge long, base long, start int", windows), 10, materialize
    )
    assert rows(paths, "edge", "words") == multiset((1, 12), (4, 11))


def test_verify_spans_keeps_only_matching_windows_when_source_words_differ(spark):
    texts_df = create_df(
        spark,
        "base long, text string",
        [(0, "a b c"), (10, "x a\nb d"), (20, "a c c"), (30, "p q p q")],
    )
    span_records = [
        (0, 0, 3, 1),
        (10, 1, 3, 1),
        (20, 0, 3, 1),
        (30, 0, 2, 2),
        (30, 2, 2, 2),
    ]
    spans_df = create_df(
        spark, "base long, start int, words int, edge long", span_records
    )
    verified_df = substrings._verify_spans(spans_df, texts_df, 2, materialize)
    assert rows(verified_df, "base", "start", "words") == multiset(
        (0, 0, 2), (10, 1, 2), (30, 0, 2), (30, 2, 2)
    )


def test_repeated_span_removal_matches_brute_force(spark, given, documents):
    expected = {
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        ): 1
        for doc_id, n_words, remaining_words in brute_force_dedup(documents.items(), 35)
    }
    assert rows(repeated_span_removal(spark, given)) == expected


def test_preserves_whitespace_outside_removed_spans(spark):
    texts = [" one\n\np q r  two\tthree ", "p  q\nr", "four\n p q r\n", " P q r\r\n"]
    deduplicated_df = remove_duplicate_substrings(
        create_corpus_df(spark, texts), 3, counts=False
    )
    assert rows(deduplicated_df) == multiset(
        (0, " one\n\ntwo\tthree "), (1, ""), (2, "four"), (3, " P q r\r\n")
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(300_000, 1)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "n o p"),
        (None, "m n o p"),
        (50, "r s t"),
        (50, "r s t"),
        (50, "u v w x"),
    ]
    records += [
        (60, long_text),
        (61, long_text[-200:]),
        (62, "too short"),
        (63, "too short"),
        (64, "r s t"),
    ]
    records += enumerate(
        (f"{generate_text(60, 2)} {word}" for word in COLLIDING_WORDS), 70
    )
    result = remove_duplicate_substrings(
        add_conflicting_columns(
            create_corpus_df(spark, records), "key", "base", "spans", "n_words"
        ),
        3,
    )
    assert result.columns == [
        "doc_id",
        "text",
        "key",
        "base",
        "spans",
        "a.b",
        "n_words",
        "n_removed",
    ]
    assert_equals_brute_force(result, records, 3)
    assert rows(result.filter(col("text").isNull()), "doc_id", "base") == multiset(
        (0, "extra")
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(create_corpus_df(spark, [])).isEmpty()
