"""Test the executor-side helpers against plain Python reference implementations."""

import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clearbook.llm import word_cache
from clearbook.llm.arrays import (
    HashIndex,
    slices_by_weight,
    split_by_offsets,
    rebatch_by_group,
)
from clearbook.llm.words import (
    NON_WHITESPACE,
    LETTERS_AND_DIGITS,
    LETTERS_OR_SYMBOLS,
    Words,
)

deterministic = settings(derandomize=True, database=None, deadline=None)
PATTERNS = {
    NON_WHITESPACE: r"[^\t-\r ]+",
    LETTERS_AND_DIGITS: r"[0-9a-z\x80-\U0010ffff]+",
    LETTERS_OR_SYMBOLS: r"[0-9a-z\x80-\U0010ffff]+|[^\t-\r 0-9a-z\x80-\U0010ffff]+",
}


@deterministic
@given(
    st.lists(st.none() | st.text("aaaaAb1Éé😀\0.\xa0 \n", max_size=40)),
    st.sampled_from([*PATTERNS]),
)
def test_hashes_match_if_and_only_if_words_match(texts, char_classes):
    words = Words.of(pa.array(texts, pa.string()), char_classes)
    expected = [
        re.findall(PATTERNS[char_classes], (text or "").replace("A", "a"))
        for text in texts
    ]
    hashes = split_by_offsets(words.hashes(), words.bounds)
    assert [len(doc_hashes) for doc_hashes in hashes] == [
        len(doc_words) for doc_words in expected
    ]
    pairs = {
        pair
        for doc_words, doc_hashes in zip(expected, hashes)
        for pair in zip(doc_words, doc_hashes)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@deterministic
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_slices_cover_input_and_respect_weight_limit(weights, limit):
    parts = [weights[part] for part in slices_by_weight(np.array(weights, int), limit)]
    assert sum(parts, []) == weights
    assert all(sum(part) <= limit or len(part) == 1 for part in parts)


@deterministic
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        rows["key"][start:stop].to_pylist()
        for rows, bounds in rebatch_by_group(batches, ["key"])
        for start, stop in pairwise(bounds)
    ]
    assert groups == [list(group) for _, group in groupby(keys)]


def test_hash_index_handles_slot_collisions():
    index = HashIndex(np.array([5, -3]))
    query_positions, index_positions = index.find(
        np.array([5 + HashIndex.SLOTS, -3, 7, 5])
    )
    assert (query_positions.tolist(), index_positions.tolist()) == ([1, 3], [0, 1])
    assert not len(HashIndex(np.array([], np.int64)).find(np.array([1]))[0])


def test_word_cache_encodes_each_word_once_and_handles_overflow(monkeypatch):
    cache_misses = []

    def encode_utf8(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[*word.encode()] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = word_cache.WordCache(encode_utf8)
    texts = pa.array([["ab", "c", "ab"], [], ["c", "d"]])
    expected = [[*b"abcab"], [], [*b"cd"]]
    assert (
        cache.encode(texts).to_pylist() == cache.encode(texts).to_pylist() == expected
    )
    assert cache_misses == ["ab", "c", "d"]
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 30)
    assert (
        cache.encode(texts).to_pylist() == cache.encode(texts).to_pylist() == expected
    )
    assert cache_misses[3:] == ["c", "d"]
