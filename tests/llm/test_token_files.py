import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from citymart.llm.corpus import tokenizer_path
from citymart.llm.huffman import HuffmanCode, code_lengths
from citymart.llm.token_files import (
    TOKENIZER_FILE,
    make_hf_encoder,
    read_token_files,
    token_file_round_trip,
    write_token_files,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import configured, rows


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return make_hf_encoder(tokenizer_path(TOKENIZER_FILE), by_word=True)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    lengths = code_lengths(np.array(counts), limit)
    feasible = (
        combo
        for combo in product(range(1, limit + 1), repeat=len(counts))
        if sum(2.0**-n for n in combo) <= 1
    )
    assert lengths.max() <= limit and (2.0**-lengths).sum() == 1
    assert lengths @ counts == min(np.dot(combo, counts) for combo in feasible)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([9, 5, 7, 2]), np.array([1, 3, 2, 3]))
    payload, checkpoints = code.encode(np.array([9, 7, 2, 5, 9]), stride=2)
    assert (payload, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0_000000]),
        [0, 3, 9],
    )


@pytest.mark.parametrize("n_symbols", [1, 2, 40])
def test_decodes_from_any_checkpoint(n_symbols):
    code = HuffmanCode(
        np.arange(n_symbols), code_lengths(2 ** np.arange(n_symbols), 24)
    )
    ids = np.random.default_rng(0).integers(n_symbols, size=1000)
    payload, checkpoints = code.encode(ids, stride=64)
    decoded = code.decode(
        np.frombuffer(payload, np.uint8), checkpoints[[15, 3]], np.array([40, 64])
    )
    assert decoded.tolist() == [*ids[960:], *ids[192:256]]


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, np.int64), 3)


@settings(deadline=None)
@given(
    st.lists(
        st.text("aZé'st.,!? \n\xa0́Σ1<|>")
        | st.text()
        | st.sampled_from(EDGE_CASE_TEXTS[:-1]),
        max_size=4,
    )
)
def test_word_level_encoding_matches_full_text_tokenization(library, encoder, texts):
    ids, offsets = encoder(pa.array(texts, pa.string()))
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        library(text) for text in texts
    ]


def test_round_trip_matches_hf_tokenizer(spark, given, documents, library):
    encoded = {
        doc_id: [*library(text), 1] for doc_id, text in sorted(documents.items())
    }
    starts = accumulate(map(len, encoded.values()), initial=0)
    expected = {
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))): 1
        for (doc_id, ids), start in zip(encoded.items(), starts)
    }
    assert rows(token_file_round_trip(spark, given)) == expected


def test_edge_case_rows_round_trip_across_small_blocks_and_multiple_files(
    spark, tmp_path, library, encoder
):
    records = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (2**62, generate_text(50_000, 1)),
    ]
    docs_df = add_conflicting_columns(
        create_corpus_df(spark, records), "start", "ids", "part"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            docs_df,
            str(tmp_path / "out"),
            encoder,
            1,
            max_code_length=12,
            block_tokens=20,
            stride=7,
        )
    actual = read_token_files(spark, str(tmp_path / "out")).orderBy("start").collect()
    assert [(row.doc_id, bytes(row.ids)) for row in actual] == [
        (doc_id, pack_token_ids([*library(text), 1])) for doc_id, text in records
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    files = sorted((tmp_path / "out" / "blocks").glob("*/*.parquet"))
    starts = [
        start
        for file in files
        for start in pq.ParquetFile(file).read()["start"].to_pylist()
    ]
    assert len(files) > 1 and starts == sorted(starts)


def test_full_text_bpe_round_trip_and_corrupt_block_detection(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    write_token_files(
        create_corpus_df(spark, ["one  two"]),
        str(tmp_path / "out"),
        make_hf_encoder(path),
        70_000,
    )
    expected = pack_token_ids(
        [*Tokenizer.from_file(path).encode("one  two").ids, 70_000]
    )
    assert bytes(read_token_files(spark, str(tmp_path / "out")).first().ids) == expected
    spark.read.parquet(str(tmp_path / "out/codebook")).write.parquet(
        str(tmp_path / "bad/codebook")
    )
    blocks_df = spark.read.parquet(str(tmp_path / "out/blocks"))
    blocks_df.withColumn("crc32", blocks_df.crc32 + 1).write.parquet(
        str(tmp_path / "bad/blocks")
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path / "bad")).collect()


def test_empty_input_round_trip(spark, tmp_path, encoder):
    write_token_files(create_corpus_df(spark, []), str(tmp_path / "out"), encoder, 1)
    assert read_token_files(spark, str(tmp_path / "out")).isEmpty()
