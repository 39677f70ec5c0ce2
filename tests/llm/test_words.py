import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from citymart.llm import segments
from citymart.llm.corpus import chunk_by_size
from citymart.llm.segments import SegmentCache, build_split_table
from citymart.llm.words import TokenizedTexts
from tests.llm.texts import EDGE_CASE_TEXTS, split_words

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("ab \n\0é", max_size=30)
    | st.text("a ", min_size=40, max_size=90),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_shingle_hashes_match_iff_words_match(texts, size):
    expected = []
    for row_index, text in enumerate(texts):
        words = split_words(text)
        starts = range(max(len(words) - size + 1, bool(words)))
        expected += [
            (
                len(words) < size,
                len(words) if len(words) < size else 0,
                row_index,
                tuple(words[start : start + size]),
            )
            for start in starts
        ]
    expected.sort(key=lambda shingle: shingle[:3])
    row_indices, hashes = TokenizedTexts(pa.array(texts, pa.string())).shingles(size)
    shingles = [shingle[3] for shingle in expected]
    assert row_indices.tolist() == [shingle[2] for shingle in expected]
    assert (
        len(set(shingles))
        == len(set(hashes.tolist()))
        == len(set(zip(shingles, hashes.tolist())))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * 50,
        *("a" * position + "b" + "a" * (49 - position) for position in range(50)),
    ]
    assert (
        len(set(TokenizedTexts(pa.array([" ".join(variants)])).hashes.tolist())) == 51
    )


def test_tokenization_respects_arrow_slice_offset():
    assert TokenizedTexts(pa.array(EDGE_CASE_TEXTS).slice(3)).counts.tolist() == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS[3:]
    ]


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_by_size(np.array([2, 2, 9, 0, 1, 4]), 4)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_segment_is_computed_once_until_cache_is_full(monkeypatch):
    cache_misses = []

    def compute_lengths(batch):
        cache_misses.extend(batch)
        return pa.array([len(segment) for segment in batch], pa.int32())

    cache = SegmentCache(build_split_table(["ab", "bé"]), compute_lengths)
    for _ in range(2):
        results, offsets = cache(pa.array(["abé ab", None, "ab"]))
        assert (results.to_pylist(), offsets.tolist(), cache_misses) == (
            [3, 1, 2, 2],
            [0, 3, 3, 4],
            ["abé", " ", "ab"],
        )
    monkeypatch.setattr(segments, "MEMO_BYTES", 0)
    assert cache(pa.array(["ab"]))[0].to_pylist() == [2] and len(cache_misses) == 4
