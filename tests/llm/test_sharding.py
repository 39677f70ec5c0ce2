import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from citymart.llm.sharding import (
    Shard,
    assign_shards,
    document_shards,
    uniform_layout,
    shard_for_key,
    with_new_region,
    write_shards,
)
from tests.llm.texts import EDGE_CASE_TEXTS, create_corpus_df, add_conflicting_columns
from tests.support import multiset, get_executed_plan, rows

NUM_KEYS = 60_000


def count_shard_moves(
    spark, old_layout: list[Shard], new_layout: list[Shard]
) -> Counter:
    return rows(
        spark.range(NUM_KEYS).select(
            shard_for_key(col("id"), old_layout), shard_for_key(col("id"), new_layout)
        )
    )


def assert_contiguous_slots(assignments) -> None:
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_shard_of(key: int, shards: list[Shard]) -> int:
    key_hash = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
    seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)
    for level in ("region", "rack", "number"):
        weights = Counter()
        for shard in shards:
            weights[getattr(shard, level)] += shard.weight
        hashes = {
            node: (
                (xxhash.xxh64_intdigest(f"{level} {node}".encode(), seed) >> 12) + 0.5
            )
            for node in +weights
        }
        selected_node = max(
            hashes, key=lambda node: math.log(hashes[node] / 2**52) / weights[node]
        )
        shards = [shard for shard in shards if getattr(shard, level) == selected_node]
    return shards[0].number


def test_matches_reference_rendezvous_hashing(spark):
    layout = [
        replace(shard, weight=shard.number % 4 / 2) for shard in uniform_layout(30)
    ]
    assignments = rows(
        spark.range(-1000, 1000).select("id", shard_for_key(col("id"), layout))
    )
    assert assignments == multiset(
        *((key, reference_shard_of(key, layout)) for key in range(-1000, 1000))
    )


def test_computes_size_and_checksum_for_null_empty_and_long_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 3_000_000]
    create_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(
        document_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
    ) == multiset(
        *(
            (doc_id, len(data) + 8, zlib.crc32(data))
            for doc_id, data in enumerate((text or "").encode() for text in texts)
        )
    )


def test_row_counts_are_proportional_to_shard_weights(spark):
    layout = [replace(shard, weight=shard.number % 4) for shard in uniform_layout(18)]
    counts = count_shard_moves(spark, layout, layout)
    total_weight = sum(shard.weight for shard in layout)
    for shard in layout:
        assert counts[shard.number, shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / total_weight, rel=0.08
        )


@pytest.mark.parametrize("n_shards", [1, 7, 24])
def test_adding_region_moves_rows_only_to_new_shard(spark, n_shards):
    layout = uniform_layout(n_shards)
    moves = {
        pair: n
        for pair, n in count_shard_moves(spark, layout, with_new_region(layout)).items()
        if pair[0] != pair[1]
    }
    assert {target for _, target in moves} == {n_shards}
    assert sum(moves.values()) == pytest.approx(NUM_KEYS / (n_shards + 1), rel=0.08)


def test_reweighting_moves_rows_only_to_subtrees_that_gain_weight(spark):
    layout = uniform_layout(36)
    reweighted_layout = [
        replace(shard, weight=3) if shard.number == 17 else shard for shard in layout
    ]
    for source, target in (
        (layout[a], layout[b])
        for a, b in count_shard_moves(spark, layout, reweighted_layout)
        if a != b
    ):
        level = next(
            name
            for name in ("region", "rack", "number")
            if getattr(source, name) != getattr(target, name)
        )
        assert getattr(target, level) == getattr(layout[17], level)


def test_document_shards_assigns_all_documents_without_python_udfs(
    spark, given, documents
):
    result = document_shards(spark, given)
    assignments = result.collect()
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in documents.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == expected
    assert {row.shard for row in assignments} == set(range(24))
    assert all(row.grown_shard in (row.shard, 24) for row in assignments)
    assert uniform_layout(25) == with_new_region(uniform_layout(24))
    assert_contiguous_slots(assignments)


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (77, "same"),
        (77, "same"),
    ]
    docs = add_conflicting_columns(
        create_corpus_df(spark, records), "shard", "run", "rank"
    )
    sharded_df = assign_shards(docs, uniform_layout(3))
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "run",
        "rank",
        "a.b",
        "shard",
        "slot",
    ]
    assert rows(sharded_df, "doc_id", "text", "run") == Counter(
        (*record, "extra") for record in records
    )
    assert len({(row.doc_id, row.shard) for row in sharded_df.collect()}) == len(
        dict(records)
    )
    write_shards(docs, uniform_layout(3), str(tmp_path / "out"))
    assert_contiguous_slots(spark.read.parquet(str(tmp_path / "out")).collect())
    assert assign_shards(create_corpus_df(spark, []), uniform_layout(3)).isEmpty()


def test_hot_key_maps_to_one_shard_and_is_interleaved_with_other_rows(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id) AS source"
    )
    assignments = assign_shards(
        docs, uniform_layout(2), key="source", order_by=["doc_id"]
    ).collect()
    hot_rows = [row for row in assignments if row.source == -1]
    assert (
        len({row.shard for row in hot_rows}) == 1
        and max(row.slot for row in hot_rows) - min(row.slot for row in hot_rows) > 3000
    )
    assert_contiguous_slots(assignments)


@pytest.mark.parametrize(
    "layout",
    [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 0, -1)], [Shard(0, 0, 1), Shard(1, 1, 1)]],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)
