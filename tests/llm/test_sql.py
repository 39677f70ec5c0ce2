"""Cross-check the queries that can be expressed in SQL against the reference SQL stored alongside their code."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citymart.crosscheck import crosscheck_sql
from citymart.llm.decontamination import benchmark_contamination
from citymart.llm.embedding_dedup import embedding_components
from citymart.llm.jaccard import shingle_components
from citymart.llm.substrings import repeated_span_removal
from citymart.llm.vector_codes import quantised_vectors
from citymart.sources.archive import table_path
from tests.llm.texts import EDGE_CASE_TEXTS, apply_random_edits, generate_text
from tests.support import rows

TABLES = ("documents", "benchmark", "embeddings")


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    """Write synthetic tables with nulls, duplicate rows and IDs, near-duplicates and shared passages."""
    text = generate_text(300, 1)
    passage = generate_text(40, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        text,
        text.upper(),
        apply_random_edits(text, 2, 3),
        f"{passage} and {passage}",
        f"See: {passage}!",
        "A",
    ]
    documents = [
        *enumerate(texts),
        (50, passage),
        (50, passage),
        (50, "another text"),
        (None, text),
    ]
    benchmark_items = [
        (1, passage),
        (1, passage),
        (2, apply_random_edits(passage, 1, 4)),
        (3, "two spaces"),
        (4, None),
        (None, "a tab"),
    ]
    vectors = [
        [1, 0],
        [2, 0],
        [1, 0.3],
        [1, 0.7],
        [0, 1],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, 0, 0],
        [],
        None,
    ]
    embeddings = [
        *((vec_id, 1, vector) for vec_id, vector in enumerate(vectors)),
        (20, 2, [1, 0]),
        (21, None, [1, 0]),
    ]
    embeddings += [
        (30 + n, n % 3 or None, [(n * (dim + 2)) % 7 / 3 - 1 for dim in range(8)])
        for n in range(20)
    ]
    schemas = (
        {"doc_id": pa.int64(), "text": pa.string()},
        {"item_id": pa.int64(), "text": pa.string()},
        {
            "vec_id": pa.int64(),
            "label": pa.int32(),
            "embedding": pa.list_(pa.float32()),
        },
    )
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, schema, records in zip(
        TABLES, schemas, (documents, benchmark_items, [*embeddings, embeddings[0]])
    ):
        pq.write_table(
            pa.table(list(zip(*records)), schema=pa.schema(schema)),
            table_path(data_dir, name),
        )
    return data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query",
    [
        benchmark_contamination,
        embedding_components,
        quantised_vectors,
        repeated_span_removal,
        shingle_components,
    ],
)
def test_query_matches_reference_sql(spark, archives, odd_corpus, query, tables):
    data_dir = odd_corpus if tables == "odd" else archives[tables]
    conn = duckdb.connect()
    for name in TABLES:
        conn.read_parquet(table_path(data_dir, name)).create_view(name)
    result = query(spark, data_dir)
    expected = conn.sql(crosscheck_sql(query.__name__))
    comparable_df = result.drop("widest_beam", "lowest_recall")
    assert comparable_df.columns == expected.columns and rows(comparable_df) == Counter(
        expected.fetchall()
    )
