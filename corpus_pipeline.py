"""Convert raw documents to token ids: filter, remove near duplicates and repeated spans, decontaminate and tokenize.

Each stage takes the SparkSession, the previous stage's output and the table directory. All but the last
preserve their input columns. Every stage processes the full text, passes extra columns through regardless
of their names, accepts nulls in any column, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from citymart.llm.corpus import read_corpus_table, tokenizer_path
from citymart.llm.decontamination import drop_contaminated
from citymart.llm.jaccard import drop_near_duplicates
from citymart.llm.quality import filter_by_quality
from citymart.llm.sentence_pieces import MODEL_FILE, encode_pieces
from citymart.llm.substrings import remove_duplicate_substrings
from citymart.scratch import materialize, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weak-label classifier rejects, including null texts and texts with no words.

    Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles.

    Duplicate rows collapse to one. Rows with a null id or no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated 35-word span, recompute ``n_chars``, and drop documents with no words left.

    Null and empty texts are dropped too. Duplicate rows count as repeats of each other.
    """
    cleaned_df = remove_duplicate_substrings(docs, counts=False).filter(
        col("text").rlike(r"[^\x09-\x0D ]")
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the 5-word shingles of any benchmark item.

    Each row is evaluated on its own text. Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ``ids`` and the token count ``n_tokens``.

    All rows are kept, and a null or empty text yields only the BOS and EOS ids. An input column whose name
    conflicts with either output column is preserved with an ``input_`` prefix.
    """
    for conflicting_name in [
        name for name in docs.columns if name.lower() in ("ids", "n_tokens")
    ]:
        unique_name = conflicting_name
        while unique_name.lower() in map(str.lower, docs.columns):
            unique_name = f"input_{unique_name}"
        docs = docs.withColumnRenamed(conflicting_name, unique_name)
    return encode_pieces(
        docs,
        tokenizer_path(MODEL_FILE),
        keep=[name for name in docs.columns if name != "text"],
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("repeated_spans", cut_repeats),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
