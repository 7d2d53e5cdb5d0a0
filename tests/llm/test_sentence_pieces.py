"""Tests for encoding and decoding, compared with the SentencePiece library on unchunked texts."""

import random
from base64 import b64encode
from itertools import pairwise, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from clearbook.llm import queries
from clearbook.llm.piece_lattice import PieceLattice
from clearbook.llm.sentence_pieces import viterbi_states, decode_ids, encode_documents
from clearbook.llm.tokenizing import vocabulary_path
from tests.llm.support import (
    make_documents,
    generate_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

# Appending these bytes to a model file sets the model type in its trainer spec to unigram.
UNIGRAM_MODEL_TYPE_BYTES = bytes([0x12, 0x02, 0x18, 0x01])


@pytest.fixture(scope="module")
def model_file():
    return vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_corpus_token_ids_match_library_and_round_trip(spark, corpus, library):
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, text)
        for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.sentence_piece_round_trip(spark, corpus), expected)


@pytest.mark.parametrize("chunk_chars", [64, 301])
def test_chunking_preserves_token_ids(spark, model_file, library, chunk_chars):
    rng = random.Random(chunk_chars)
    alphabets = [
        "a",
        "ab",
        "= ",
        " \r\n;}",
        "梦😀 é",
        ["in", "ter", "national", "ization", "s"],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(60, 900)))
        for alphabet in alphabets * 8
    ]
    # In a run of one repeated character, the best path at the end depends on where the run starts.
    texts += [char * length for char in " -.*" for length in (1000, 1001, 1007)] + [
        generate_text(900, 0)
    ]
    encoded_df = encode_documents(
        make_documents(spark, enumerate(texts)), model_file, chunk_chars
    )
    assert_same_rows(encoded_df, list(enumerate(library.encode(texts))))


@pytest.mark.parametrize("chunk_chars", [150, 65_536])
def test_text_without_spaces_is_split_into_short_words(
    spark, model_file, library, chunk_chars
):
    rng = random.Random(0)
    texts = [
        "".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(9000)),
        b64encode(rng.randbytes(9000)).decode(),
        "".join(
            rng.choices(
                ['{"key":', "[true,null]", "é7", "inter", "national", "😀"], k=3000
            )
        ),
    ]
    words_by_text = (
        PieceLattice(library.serialized_model_proto()).words(texts).to_pylist()
    )
    assert list(map("".join, words_by_text)) == texts
    assert max(len(word) for words in words_by_text for word in words) < 200
    encoded_df = encode_documents(
        make_documents(spark, enumerate(texts)), model_file, chunk_chars
    )
    assert_same_rows(encoded_df, list(enumerate(library.encode(texts))))


def test_unigram_segmentation_has_optimal_score(spark, library, tmp_path):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(library.serialized_model_proto() + UNIGRAM_MODEL_TYPE_BYTES)
    unigram = SentencePieceProcessor(model_file=str(model_path))
    texts = [
        generate_text(100, seed).replace(" ", " " * (seed % 2)) for seed in range(6)
    ]
    assert unigram.encode(texts) != library.encode(texts)
    docs_df = make_documents(spark, enumerate(texts))
    for doc_id, ids in collect_rows(encode_documents(docs_df, str(model_path), 64)):
        assert unigram.decode(ids) == texts[doc_id]
        assert sum(unigram.get_score(ids)) == sum(
            unigram.get_score(unigram.encode(texts[doc_id]))
        )


@pytest.mark.parametrize("count", range(1, 8))
def test_viterbi_matches_brute_force_search(count):
    rng = np.random.default_rng(count)
    state_counts = rng.integers(1, 4, count + 1)
    matrices = [rng.normal(size=shape) for shape in pairwise(state_counts)]

    def score_path(states):
        return sum(
            matrix[transition] for matrix, transition in zip(matrices, pairwise(states))
        )

    assert tuple(viterbi_states(matrices)) == max(
        product(*map(range, state_counts)), key=score_path
    )


def test_encodes_and_decodes_edge_case_rows(spark, model_file, library):
    long_text = generate_text(40_000, seed=1)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a\0<s>\t\U0010fffd"),
        (None, "no id"),
        (None, long_text),
    ]
    rows += [
        (5, long_text),
        (5, long_text),
        (5, f"{long_text} revised"),
        (6, "twice"),
        (6, "twice"),
    ]
    docs_df = with_extra_columns(
        make_documents(spark, rows), "ids", "row", "chunk", "before"
    )
    expected = [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    result_df = encode_documents(docs_df, model_file).withColumn(
        "back", decode_ids("ids", model_file)
    )
    assert_same_rows(result_df, expected)
    assert_same_rows(encode_documents(docs_df, model_file, round_trip=True), expected)


def test_decodes_edge_case_token_ids(spark, model_file, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = [
        (None, None),
        ([], ""),
        ([library.bos_id(), *word_ids, library.eos_id()], "word"),
        ([*word_ids, lead_byte_id], "word\ufffd"),
        ([*word_ids, None, -1, 10**6], library.decode([*word_ids, 0, 0, 0])),
    ]
    ids_df = make_df(spark, "ids array<int>", [(ids,) for ids, _ in cases])
    assert_same_rows(ids_df.withColumn("text", decode_ids("ids", model_file)), cases)


def test_empty_input_returns_no_rows(spark, model_file):
    encoded_df = encode_documents(make_documents(spark, []), model_file)
    assert collect_rows(encoded_df.select(decode_ids("ids", model_file))) == []
