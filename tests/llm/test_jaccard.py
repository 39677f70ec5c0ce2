import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import greatest, least

from citymart.llm import jaccard
from citymart.llm.jaccard import drop_near_duplicates, jaccard_join, shingle_components
from tests.llm.texts import (
    COLLIDING_WORDS,
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_corpus_df,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import multiset, rows

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(
    records, shingle_size: int, threshold_pct: int, count_links: bool = False
) -> dict:
    shingles = defaultdict(set)
    for doc_id, text in records:
        words = split_words((text or "").translate(TO_LOWER))
        shingles[doc_id] |= {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = []
    for a, b in combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2):
        n_shared = len(shingles[a] & shingles[b])
        if 100 * n_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            edges.append((a, b))
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(shingles, edges)
    return {
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])[
            : 3 + count_links
        ]: 1
        for doc_id in shingles
    }


@pytest.mark.parametrize("count_links", [False, True])
@pytest.mark.parametrize(
    ("size", "percent", "options"),
    [(3, 90, {}), (5, 80, {"block_bytes": 40_000, "tile_weight": 6000})],
)
def test_matches_brute_force_on_clusters_chains_and_shared_passages(
    spark, size, percent, options, count_links
):
    base_text = generate_text(200, 1)
    passage = generate_text(60, 2)
    long_text = generate_text(6000, 3)
    chain = [generate_text(150, 4)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 2, step))
    texts = [
        *(apply_random_edits(base_text, seed % 5, seed) for seed in range(300)),
        *(
            apply_random_edits(base_text, 3 + seed % 9, seed)
            for seed in range(300, 340)
        ),
        *(f"{passage} {generate_text(seed % 12, 100 + seed)}" for seed in range(60)),
        *(generate_text(1 + seed % 9, 200 + seed, vocabulary=2) for seed in range(80)),
        *(
            apply_random_edits(long_text, n_edits, n_edits)
            for n_edits in (0, 30, 100, 110, 130, 600)
        ),
        *chain,
        base_text.upper().replace(" ", "\n"),
    ]
    records = [((i * 37) % 1009 - 500, text) for i, text in enumerate(texts)]
    result = jaccard_join(
        create_corpus_df(spark, records),
        size,
        percent / 100,
        count_links=count_links,
        **options,
    )
    assert rows(result) == brute_force_clusters(records, size, percent, count_links)


def test_comparisons_scale_linearly_with_near_duplicate_cluster_size(
    spark, monkeypatch
):
    pair_counts = []
    original_multiplied = jaccard._multiplied
    base_text = generate_text(200, 1)

    def count_pairs(tiles_df, *args):
        tasks = (
            tiles_df.groupBy(least("tile", "other"), greatest("tile", "other"))
            .count()
            .collect()
        )
        pair_counts[-1] += sum(n_rows**2 for *_, n_rows in tasks)
        return original_multiplied(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_multiplied", count_pairs)
    for n_copies in (2000, 8000):
        pair_counts.append(0)
        result = jaccard_join(
            create_corpus_df(
                spark,
                [
                    apply_random_edits(base_text, 1 + seed % 2, seed)
                    for seed in range(n_copies)
                ],
            )
        )
        assert rows(result, "component_id") == {(0,): n_copies}
    assert pair_counts[1] < 5 * pair_counts[0]


def test_shingle_components_matches_brute_force(spark, given, documents):
    assert rows(shingle_components(spark, given)) == brute_force_clusters(
        documents.items(), 3, 90
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 20),
        (50, "p q"),
        (50, "q r"),
        (51, "p q r"),
        (60, "É"),
        (61, "é"),
    ]
    records += [
        (70, "a b c d e f g h i j"),
        (71, "a b c d e f g h i"),
        (72, "c d e f g h i j"),
    ]
    records += enumerate(COLLIDING_WORDS, 80)
    docs = add_conflicting_columns(
        create_corpus_df(spark, [*records, (None, "a")]), "id", "size", "component_id"
    )
    actual = rows(
        jaccard_join(docs, shingle_words=1, min_similarity=0.9, count_links=True)
    )
    assert actual == brute_force_clusters(records, 1, 90, count_links=True)
    assert {(71, 9, 70, 1), (72, 8, 72, 0), (51, 3, 50, 1), (21, 0, 21, 0)} <= set(
        actual
    )


def test_heavily_duplicated_row_is_counted_once(spark):
    text = generate_text(200, 1)
    records = [
        (1, text),
        (2, apply_random_edits(text, 1, 1)),
        (3, generate_text(200, 2)),
    ]
    docs = create_corpus_df(spark, records + records[:1] * 20_000)
    assert rows(jaccard_join(docs, block_bytes=1000)) == brute_force_clusters(
        records, 5, 80
    )


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(700_000, 1)
    expected = [
        (1, text),
        (5, "twice"),
        (6, None),
        (7, None),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = add_conflicting_columns(
        create_corpus_df(
            spark,
            [
                *expected,
                (2, apply_random_edits(text, 50, 1)),
                (5, "twice"),
                (9, "TWICE"),
            ],
        ),
        "place",
        "column_0",
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes and rows(result, "doc_id", "text") == multiset(
        *expected
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).isEmpty()
