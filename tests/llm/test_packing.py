"""Tests for sequence packing, checked against tokenizing each document in full."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clearbook.llm import queries
from clearbook.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_windows,
    pack_documents,
)
from clearbook.llm.tokenizing import build_text_encoder, vocabulary_path
from clearbook.llm.words import ROW_BYTES
from tests.llm.support import (
    make_documents,
    generate_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.PACKING_VOCABULARY)


def reference_token_ids(vocab_path, texts):
    encodings = Tokenizer.from_file(vocab_path).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    return [sum(length for _, length in spans) for spans in sequences.values()]


def test_packs_every_corpus_token_once_with_little_padding(spark, corpus, vocabulary):
    texts = dict(read_table_rows(corpus, "documents", "doc_id", "text"))
    tokens_by_doc = {
        doc_id: [*token_ids, 2]
        for doc_id, token_ids in zip(
            texts, reference_token_ids(vocabulary, texts.values())
        )
    }
    pieces = queries.packed_documents(spark, corpus).collect()
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(pieces):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 4096 and len(lengths) <= sum(lengths) // 4096 + 2
    assert len(pieces) <= 1.01 * sum(
        -(-len(token_ids) // 4096) for token_ids in tokens_by_doc.values()
    )


@pytest.mark.parametrize("name", [queries.PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    fragments = [
        *"aZéÉßİΣǰ梦😀1.,!'\0\x1c\x85\xa0\u0301\u030c\t\n   J",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    vocab_path = vocabulary_path(name)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(5000)]
    encode = build_text_encoder(Path(vocab_path).read_text(encoding="utf-8"))
    assert encode(pa.array(texts)).to_pylist() == reference_token_ids(vocab_path, texts)


def test_subset_sum_matches_brute_force_optimum():
    rng = random.Random(0)
    for _ in range(300):
        length_counts = {
            length: rng.randint(1, 6) for length in rng.sample(range(1, 40), 4)
        }
        capacity = rng.randint(0, 90)
        candidates = product(
            *(range(0, n * length + 1, length) for length, n in length_counts.items())
        )
        selected = solve_subset_sum(length_counts.items(), capacity)
        assert sum(selected.elements()) == max(
            sum(candidate) for candidate in candidates if sum(candidate) <= capacity
        )
        assert all(count <= length_counts[length] for length, count in selected.items())


def test_fills_windows_exactly_where_first_fit_decreasing_fails():
    windows = pack_windows([5, 4, 4, 3, 2, 2], window=10, max_slack=10)
    assert [sorted(piece[2] for piece in pieces) for pieces in windows] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_splits_piece_only_when_gap_exceeds_max_slack():
    assert len(list(pack_windows([6] * 5, window=10, max_slack=4))) == 5
    assert len(list(pack_windows([6] * 5, window=10, max_slack=1))) == 3


def test_handles_edge_case_rows_across_pools_regardless_of_partitioning(
    spark, vocabulary
):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (4, generate_text(60_000, 0)),
    ]
    rows += [(doc_id, generate_text(doc_id % 37, doc_id)) for doc_id in range(5, 200)]

    def run_packing(n_partitions):
        docs = with_extra_columns(
            make_documents(spark, rows, n_partitions), "pool", "ids", "start"
        )
        return pack_documents(docs, vocabulary, window=100, pool_bytes=50_000)

    result = run_packing(2)
    pieces = result.collect()
    assert len(re.findall(r" Exchange (?!RoundRobin)", get_physical_plan(result))) == 1
    assert_same_rows(run_packing(5), [tuple(piece) for piece in pieces])
    actual = [
        (piece.doc_id, piece.start + offset, token_id)
        for piece in pieces
        for offset, token_id in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    ]
    reference_ids = reference_token_ids(vocabulary, (text or "" for _, text in rows))
    expected = [
        (row[0], *indexed_token)
        for row, token_ids in zip(rows, reference_ids)
        for indexed_token in enumerate([*token_ids, 2])
    ]
    assert_same_rows(actual, expected)
    assert max(sequence_lengths(pieces)) == 100


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_distributed_across_all_pools(spark, vocabulary, doc_id):
    rows = [(doc_id, "a b c")] * 2000 + [
        (other_id, "d e f") for other_id in range(10, 110)
    ]
    n_pools = 1 + len(rows) * (5 + ROW_BYTES) // 20_000

    def run_packing(n_partitions):
        docs = make_documents(spark, rows, n_partitions)
        return pack_documents(docs, vocabulary, window=100, pool_bytes=20_000).collect()

    pieces = run_packing(2)
    pool_sizes = Counter(piece.sequence_id % n_pools for piece in pieces)
    assert (
        len(pool_sizes) == n_pools
        and max(pool_sizes.values()) < 1.5 * len(rows) / n_pools
    )
    reference_ids = reference_token_ids(vocabulary, (text for _, text in rows))
    expected = [(row[0], *token_ids, 2) for row, token_ids in zip(rows, reference_ids)]
    actual = [
        (piece.doc_id, *np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
    ]
    assert_same_rows(actual, expected)
    assert max(sequence_lengths(pieces)) == 100
    assert_same_rows([*map(tuple, run_packing(5))], [*map(tuple, pieces)])


@pytest.mark.parametrize(("text", "padding"), [("a b c", []), ("a b c d", [7] * 5)])
def test_pads_sequence_unless_length_is_power_of_two(spark, vocabulary, text, padding):
    pieces = pack_documents(make_documents(spark, [(1, text)]), vocabulary, window=10)
    (sequence,) = assemble_sequences(pieces, window=10, pad_id=7).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *reference_token_ids(vocabulary, [text])[0],
        2,
        *padding,
    ]


def test_handles_empty_input(spark, vocabulary):
    assert (
        collect_rows(
            assemble_sequences(pack_documents(make_documents(spark, []), vocabulary))
        )
        == []
    )
