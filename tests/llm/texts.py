"""Small test corpora and reference implementations. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n ",
    "a",
    "  two  spaces\tand a tab\r\nthen a line\n\n",
    "Ünïcödé, ΣΊΣΥΦΟΣ; İstanbul: é J̌ \xa0   ǅ!",
    "漢字と かな 🙂🙂 \U0001f9ff \u0000 \ufffd ▁marked▁▁word",
    "it's they'RE 3.14, 1,000; a.b.c... ?!'s x'.y",
    "<|endoftext|> a<|startoftext|>. <s> </s> <unk> <0x41>",
    " " * 70 + "=" * 70 + "a" * 70,
    "x" * 20_000,
]
# Two words that collide under a hash function built from invertible operations.
COLLIDING_WORDS = ("jntxbqdv97z77999", "ksatykror5opqhsf")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_corpus_df(spark: SparkSession, texts: list) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) tuples or from texts, using their indices as ids."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, "doc_id long, text string", records).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names conflict with an operator's own columns, plus one with a dot in its name."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in (*names, "a.b")))


def find_connected_components(node_ids, edges) -> dict[int, int]:
    """Map each node id to the smallest id in its connected component."""
    labels = {node_id: node_id for node_id in node_ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
