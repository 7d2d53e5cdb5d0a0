"""Tests for near-duplicate components, checked against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from clearbook.llm import near_duplicates, queries
from clearbook.llm.components import connected_components
from clearbook.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from clearbook.llm.shingles import min_max_signatures, shingle_sets
from tests.llm.support import (
    make_documents,
    generate_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def get_shingles(text):
    words = re.findall(rb"[^\t-\r ]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_dedup(rows, threshold):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and Fraction(overlap, len(shingles[a] | shingles[b])) >= Fraction(
            threshold
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]


def apply_word_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_corpus_components_match_brute_force(spark, corpus):
    expected = brute_force_dedup(
        read_table_rows(corpus, "documents", "doc_id", "text"), "0.85"
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_same_rows(queries.near_duplicate_documents(spark, corpus), expected)


def test_finds_duplicates_across_blocks_of_skewed_group(spark, either_join):
    base_text = generate_text(150, seed=0)
    texts = [apply_word_edits(base_text, 1 + seed % 4, seed) for seed in range(60)]
    # The re-edited copies connect to the base text only transitively, if at all.
    texts += [
        apply_word_edits(text, 2, seed + 100) for seed, text in enumerate(texts)
    ] + [base_text] * 40
    random.Random(1).shuffle(texts)
    expected = brute_force_dedup(enumerate(texts), "0.85")
    assert 10 < len({row[2] for row in expected}) < 60
    docs = make_documents(spark, enumerate(texts))
    assert_same_rows(near_duplicate_components(docs, 0.85, block_docs=8), expected)


def test_finds_duplicates_of_varying_length_across_blocks(spark):
    words = generate_text(200, seed=0).split()
    rng = random.Random(0)
    word_slices = (
        words[rng.randint(0, 25) : rng.randint(175, 200)] for _ in range(150)
    )
    texts = [
        apply_word_edits(" ".join(word_slice), 1 + seed % 3, seed)
        for seed, word_slice in enumerate(word_slices)
    ]
    expected = brute_force_dedup(enumerate(texts), "0.85")
    assert 30 < len({row[2] for row in expected}) < 140
    docs = make_documents(spark, enumerate(texts))
    assert_same_rows(near_duplicate_components(docs, 0.85, block_docs=4), expected)


def test_avoids_quadratic_work_for_edited_copies_and_shared_passages(
    spark, monkeypatch
):
    original_compare = near_duplicates._CandidateVerifier._compare
    tile_row_counts = []
    monkeypatch.setattr(
        near_duplicates._CandidateVerifier,
        "_compare",
        lambda self, tiles: tile_row_counts.append(tiles.count())
        or original_compare(self, tiles),
    )
    texts = [
        apply_word_edits(generate_text(300, seed=0), 1, seed) for seed in range(300)
    ]
    texts += [
        f"{generate_text(100, seed=1)} {generate_text(30, seed)}"
        for seed in range(2, 302)
    ]
    # Each of these shares over 80% of its shingles with the first group, but stays below the
    # similarity threshold.
    for copy_id in range(300):
        words = generate_text(300, seed=0).split()
        words[10::30] = [f"own{copy_id}"] * 10
        texts.append(" ".join(words))
    result = near_duplicate_components(
        make_documents(spark, enumerate(texts)), block_docs=16
    )
    assert result.filter("kept").count() == 601
    assert sum(tile_row_counts) < 2 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(24)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:21])), (3, " ".join(words[4:]))]
    assert_same_rows(
        near_duplicate_components(make_documents(spark, rows), 0.85),
        [(1, 20, 1, True), (2, 17, 1, False), (3, 16, 3, True)],
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, seed=1)
    cases = [
        ((1, None), (0, 1, True)),
        ((2, ""), (0, 2, True)),
        ((3, " \n\t"), (0, 3, True)),
        ((4, "Two words"), (1, -5, False)),
        ((-5, "two\n\nWORDS "), (1, -5, True)),
        ((6, "two words more"), (1, 6, True)),
        ((6, "two words more"), (1, 6, True)),
        ((7, "É"), (1, 7, True)),
        ((8, "é"), (1, 8, True)),
        ((9, "la " * 50), (1, 9, True)),
        ((10, "la " * 5), (1, 9, False)),
        ((11, "la " * 4), (1, 11, True)),
        ((None, "two words"), (1, None, True)),
        ((12, long_text), (len(get_shingles(long_text)), 12, True)),
        ((2**62, f"{long_text} end"), (len(get_shingles(long_text)) + 1, 12, False)),
    ]
    docs = make_documents(spark, [row for row, _ in cases])
    docs = with_extra_columns(
        docs, "kept", "component_id", "bucket", "first", "n_shingles"
    )
    expected = [(row[0], *result) for row, result in cases]
    assert_same_rows(near_duplicate_components(docs), expected)
    expected_deduplicated = [
        (*row, *["extra"] * 5) for row, result in cases if result[-1]
    ]
    assert_same_rows(drop_near_duplicates(docs), expected_deduplicated)


def test_handles_empty_input(spark):
    assert collect_rows(near_duplicate_components(make_documents(spark, []))) == []


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    words = generate_text(204, seed=3).split()
    offsets, shingles = shingle_sets(
        pa.array([" ".join(words[:164]), " ".join(words[40:])]), 5
    )
    first_signature, second_signature = min_max_signatures(offsets[:-1], shingles, 4000)
    for matches in np.split(first_signature == second_signature, 2):
        assert matches.mean() == pytest.approx(0.6, abs=0.03)


def test_connected_components_handles_long_chains_and_star_graph(spark, either_join):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    star_edges = ((999, n) for n in range(200, 400))
    edges = [*pairwise(range(40)), *pairwise(shuffled_nodes), *star_edges, (7, 7)]
    expected = [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 160)]
    expected += [(n, 200) for n in [*range(201, 400), 999]]
    assert_same_rows(
        connected_components(make_df(spark, "a long, b long", edges)), expected
    )
