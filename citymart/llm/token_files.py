"""Read and write a corpus as Huffman-coded token ids in independently decodable blocks.

The output directory holds two Parquet tables, so it works on any file system Spark supports:

``codebook``
    The ``id`` and code ``length`` of every token that occurs. The code is canonical, so these fully define it.
``blocks``
    Groups of complete documents, sorted by document id across ``part`` partitions and within each file.
    Columns are ``start`` (global token offset), ``doc_ids``, ``lengths``, the encoded ``payload``, its ``crc32``,
    and ``checkpoints``, the bit offset of every ``stride``-th token. Decoding can start at any checkpoint.
"""

import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from citymart.llm.corpus import (
    Columns,
    to_binary_array,
    from_binary_array,
    column,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    read_corpus_table,
    read_tokenizer,
    chunk_by_size,
    slice_text_batches,
    tokenizer_path,
)
from citymart.llm.huffman import HuffmanCode, code_lengths
from citymart.llm.segments import SegmentCache, flatten_segment_ids
from citymart.llm.words import WHITESPACE
from citymart.scratch import new_scratch_path, workspace

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
MAX_CODE_LENGTH = 20
BLOCK_TOKENS = 65_536
CHECKPOINT_STRIDE = 256
# Number of tokens decoded per chunk.
DECODE_TOKENS = 2_000_000

BLOCK_SCHEMA = (
    "start long, doc_ids array<long>, lengths array<long>, "
    "stride int, checkpoints array<long>, crc32 long, payload binary"
)
_RAW_BLOCK_SCHEMA = "part int, before long, doc_ids array<long>, lengths array<long>, n_tokens long, ids binary"

# Maps texts to their flattened token ids and the start offset of each text.
type Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def make_hf_encoder(tokenizer_file: str, by_word: bool = False) -> Encoder:
    """Create an encoder from a Hugging Face tokenizer file. It adds no special tokens and treats null as empty.

    With ``by_word``, each distinct word is encoded once per worker and cached. This is much faster, and is exact
    for tokenizers that discard whitespace and never merge a letter with the punctuation that follows it.
    """
    return partial(
        _encode_by_word if by_word else _encode_full_texts,
        read_tokenizer(tokenizer_file),
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    max_code_length: int = MAX_CODE_LENGTH,
    block_tokens: int = BLOCK_TOKENS,
    stride: int = CHECKPOINT_STRIDE,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to ``folder``, which must be a new directory.

    Null document ids sort first. Rows with duplicate ids are all written, ordered by a hash of their text.
    Null or empty text produces only ``end_id``, and a text longer than a block produces an oversized block.
    Other columns are ignored. Empty input produces two empty tables.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        column(doc_id).cast("long").alias("doc_id"), column(text).alias("text")
    )
    sorted_df = texts_df.orderBy("doc_id", xxhash64("text"))
    with workspace(spark, "tokens") as store:
        raw_blocks_df = store(
            map_batches(
                sorted_df,
                partial(_tokenize, encoder, end_id, block_tokens),
                _RAW_BLOCK_SCHEMA,
            )
        )
        token_counts = _count_token_ids(raw_blocks_df, 2**max_code_length)
        ids = token_counts["id"].to_numpy()
        lengths = code_lengths(token_counts["n"].to_numpy(), max_code_length)
        code = HuffmanCode(ids, lengths)
        # Collects only one row per sort partition to the driver.
        part_sizes = (
            raw_blocks_df.groupBy("part")
            .agg(F.sum("n_tokens").alias("n"))
            .toArrow()
            .sort_by("part")
        )
        part_starts = dict(
            zip(
                part_sizes["part"].to_pylist(),
                lengths_to_offsets(part_sizes["n"].to_numpy()).tolist(),
            )
        )
        encoded_df = map_batches(
            raw_blocks_df,
            partial(_encode_blocks, code, stride, part_starts),
            f"part string, {BLOCK_SCHEMA}",
        )
        sorted_blocks_df = encoded_df.sortWithinPartitions("part", "start")
        sorted_blocks_df.write.partitionBy("part").parquet(
            f"{folder}/blocks", compression="none"
        )
        codebook_df = spark.createDataFrame(
            pa.table({"id": ids, "length": lengths}), "id long, length long"
        )
        codebook_df.coalesce(1).write.parquet(f"{folder}/codebook")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    The job fails if a block's payload does not match its checksum.
    """
    codebook = (
        spark.read.schema("id long, length long")
        .parquet(f"{folder}/codebook")
        .toArrow()
    )
    code = HuffmanCode(codebook["id"].to_numpy(), codebook["length"].to_numpy())
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks").drop("part")
    return map_batches(
        blocks_df,
        partial(_decode_blocks, code),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as token files, read them back, and return each one's offset, token count and checksum."""
    folder = new_scratch_path(spark, "token-files")
    encoder = make_hf_encoder(tokenizer_path(TOKENIZER_FILE), by_word=True)
    write_token_files(
        read_corpus_table(spark, sf_dir, "documents"), folder, encoder, END_ID
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _tokenize(
    encoder: Encoder, end_id: int, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in slice_text_batches(batches):
        ids, offsets = encoder(batch["text"])
        ids, lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
        row_bounds = np.array(
            [0, *(stop for _, stop in chunk_by_size(lengths, block_tokens))], np.int32
        )
        token_bounds = lengths_to_offsets(lengths)[row_bounds]
        yield {
            "part": np.full(len(row_bounds) - 1, partition_id, np.int32),
            "before": token_offset + token_bounds[:-1],
            "doc_ids": pa.ListArray.from_arrays(row_bounds, batch["doc_id"]),
            "lengths": pa.ListArray.from_arrays(row_bounds, lengths),
            "n_tokens": np.diff(token_bounds),
            "ids": to_binary_array(
                ids.astype("<u2" if ids.max() < 2**16 else "<u4"), token_bounds
            ),
        }
        token_offset += len(ids)


def _unpack_block_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for packed, n_tokens in zip(batch["ids"], batch["n_tokens"].to_pylist()):
        yield np.frombuffer(
            packed.as_buffer(), f"<u{packed.as_buffer().size // n_tokens}"
        )


def _count_token_ids(raw_blocks_df: DataFrame, max_ids: int) -> pa.Table:
    """Return the corpus frequency of each token id. More than ``max_ids`` rows means the ids exceed the code's capacity."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _unpack_block_ids(batch):
                counts = np.bincount(ids, minlength=len(totals))
                counts[: len(totals)] += totals
                totals = counts
        yield {"id": np.flatnonzero(totals), "n": totals[totals > 0]}

    partial_counts_df = map_batches(
        raw_blocks_df.select("n_tokens", "ids"), count_partition, "id long, n long"
    )
    return (
        partial_counts_df.groupBy("id")
        .agg(F.sum("n").alias("n"))
        .orderBy("id")
        .limit(max_ids + 1)
        .toArrow()
    )


def _encode_blocks(
    code: HuffmanCode,
    stride: int,
    part_starts: dict[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        encoded_blocks, partition_ids = [
            code.encode(ids, stride) for ids in _unpack_block_ids(batch)
        ], batch["part"].to_pylist()
        yield {
            "part": [f"{partition_id:07d}" for partition_id in partition_ids],
            "start": batch["before"].to_numpy()
            + [part_starts[partition_id] for partition_id in partition_ids],
            "doc_ids": batch["doc_ids"],
            "lengths": batch["lengths"],
            "stride": [stride] * len(encoded_blocks),
            "checkpoints": [checkpoints for _, checkpoints in encoded_blocks],
            "crc32": [zlib.crc32(payload) for payload, _ in encoded_blocks],
            "payload": [payload for payload, _ in encoded_blocks],
        }


def _decode_blocks(
    code: HuffmanCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        block_sizes = np.diff(
            lengths_to_offsets(batch["lengths"].flatten().to_numpy())[
                lengths_to_offsets(_sizes(batch["lengths"]))
            ]
        )
        for start, stop in chunk_by_size(block_sizes, DECODE_TOKENS):
            yield _decode_block_batch(
                code, batch.slice(start, stop - start), block_sizes[start:stop]
            )


def _decode_block_batch(
    code: HuffmanCode, blocks: pa.RecordBatch, block_sizes: np.ndarray
) -> Columns:
    for start, payload, crc32 in zip(
        blocks["start"], blocks["payload"], blocks["crc32"]
    ):
        if zlib.crc32(payload.as_buffer()) != crc32.as_py():
            raise ValueError(f"the block that starts at token {start} is damaged")
    payload, byte_offsets = from_binary_array(blocks["payload"])
    n_checkpoints = _sizes(blocks["checkpoints"])
    strides = np.repeat(blocks["stride"].to_numpy(), n_checkpoints)
    token_counts = np.minimum(
        strides,
        np.repeat(block_sizes, n_checkpoints)
        - concat_ranges(np.zeros_like(n_checkpoints), n_checkpoints) * strides,
    )
    checkpoints = blocks["checkpoints"].flatten().to_numpy() + np.repeat(
        8 * byte_offsets[:-1], n_checkpoints
    )
    lengths = blocks["lengths"].flatten().to_numpy()
    offsets = lengths_to_offsets(lengths)
    offset_shifts = np.repeat(
        blocks["start"].to_numpy() - lengths_to_offsets(block_sizes)[:-1],
        _sizes(blocks["lengths"]),
    )
    return {
        "doc_id": blocks["doc_ids"].flatten(),
        "start": offsets[:-1] + offset_shifts,
        "n_tokens": lengths,
        "ids": to_binary_array(
            code.decode(payload, checkpoints, token_counts), offsets
        ),
    }


def _sizes(list_array: pa.Array) -> np.ndarray:
    return pc.list_value_length(list_array).to_numpy().astype(np.int64)


@lru_cache(maxsize=1)
def _load_tokenizer(tokenizer_file: bytes) -> tuple[Tokenizer, SegmentCache]:
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    split_mask = np.zeros((256, 256), bool)
    split_mask[:, list(WHITESPACE)] = True
    split_mask[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    return tokenizer, SegmentCache(
        split_mask, partial(_encode_with_tokenizer, tokenizer)
    )


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    return pa.array(ids, pa.list_(pa.uint32()))


def _encode_full_texts(
    tokenizer_file: bytes, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = _encode_with_tokenizer(
        _load_tokenizer(tokenizer_file)[0], texts.fill_null("").to_pylist()
    )
    return flatten_segment_ids(ids, np.arange(len(texts) + 1))


def _encode_by_word(
    tokenizer_file: bytes, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return flatten_segment_ids(*_load_tokenizer(tokenizer_file)[1](texts))
