"""Tests for licence scanning and its suffix automaton, checked against a naive search."""

import random
import re

import numpy as np
import pytest

from clearbook.llm import queries
from clearbook.llm.licence_texts import FULL_TEXTS, NOTICES, Template
from clearbook.llm.licences import scan_licences
from clearbook.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    make_documents,
    generate_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def collect_spans(spark, texts, *args):
    scanned_df = scan_licences(
        make_documents(spark, enumerate(texts), partitions=1), *args
    )
    return [[tuple(span) for span in row.spans] for row in sorted(scanned_df.collect())]


def test_matching_statistics_and_occurrences_match_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        sizes = (rng.randint(1, 9) for _ in range(3))
        sequences = ["012", *("".join(rng.choices("012", k=size)) for size in sizes)]
        text = "".join(rng.choices("012", k=25))
        automaton = SuffixAutomaton([[*map(int, sequence)] for sequence in sequences])
        match_stats = automaton.matching_statistics(
            np.array([*map(int, text)]), np.arange(25) > 0
        )
        for end, (state, length) in enumerate(zip(*match_stats), start=1):
            expected = {
                (sequence_id, stop - 1): size
                for sequence_id, sequence in enumerate(sequences)
                for stop in range(1, len(sequence) + 1)
                for size in range(1, stop + 1)
                if text[:end].endswith(sequence[stop - size : stop])
            }
            assert length == max(expected.values())
            assert automaton.occurrences(state, length, 1) == expected


def test_corpus_findings_match_naive_phrase_search(spark, corpus):
    expected = []
    for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted({*matches.values()}))
        expected.append((doc_id, len(words), len(matches), *match_bounds, labels))
    rows = queries.licence_findings(spark, corpus).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")} for row in rows
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows)
    assert {"mit", "gpl"} <= {row.labels for row in rows}


def test_distinguishes_similar_notices(spark):
    doc_spans = collect_spans(
        spark, [f"{generate_text(7, 0)}\n# {notice.text.upper()}" for notice in NOTICES]
    )
    for notice, spans in zip(NOTICES, doc_spans):
        assert [span[::2] for span in spans if not span[1]] == [(notice.label, 7, 1)]


def test_span_covers_full_licence_text(spark):
    doc_spans = collect_spans(
        spark,
        [
            f"{generate_text(7, 0)}\n{licence.text}\n{generate_text(7, 1)}"
            for licence in FULL_TEXTS
        ],
    )
    for licence, spans in zip(FULL_TEXTS, doc_spans):
        last_word = 6 + len(re.findall(r"[A-Za-z0-9]+", licence.text))
        assert [span for span in spans if not span[1]] == [
            (licence.label, False, 7, last_word, 1.0)
        ]


def test_edits_in_licence_body_reduce_coverage(spark):
    header = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""
    # These variants are synthetic, not real licence wording.
    modified = header.replace("WITHOUT WARRANTIES", "WITH GUARANTEES")
    shortened = header.replace("WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,", "")
    n_words = len(re.findall(r"[A-Za-z0-9]+", header))
    assert [
        spans[0] for spans in collect_spans(spark, [header, modified, shortened])
    ] == [
        ("apache-2", False, 0, n_words - 1, 1.0),
        ("apache-2", False, 0, n_words - 1, (n_words - 2) / n_words),
        ("apache-2", False, 0, n_words - 8, (n_words - 7) / n_words),
    ]


def test_chains_matches_across_edits_unless_out_of_order_or_far_apart(spark):
    first, second = "a b c d e f", "g h i j k l"
    texts = [
        f"x {first} some inserted words {second}",
        f"a b c d e CHANGED {second}",
        f"{second} {first}",
        f"{first} {'x ' * 13} {second}",
        f"{first} {second} {first} {second}",
    ]
    assert collect_spans(spark, texts, [Template("own", f"{first} {second}")]) == [
        [("own", False, 1, 15, 1.0)],
        [("own", False, 0, 11, 11 / 12)],
        [],
        [],
        [("own", False, 0, 11, 1.0), ("own", False, 12, 23, 1.0)],
    ]


def test_phrase_matches_can_overlap_but_not_cross_documents(spark):
    doc_spans = collect_spans(
        spark, ["la la la la", "la la", "la la"], [Template("la", "la la la", True)]
    )
    assert doc_spans == [[("la", True, 0, 2, 1.0), ("la", True, 1, 3, 1.0)], [], []]


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "CC-BY-NC"), (3, "CC-BY-NC"), (None, "cc_by/nc")]
    rows += [(4, "cc by ncé"), (5, f"{'the of ' * 200_000}under\nthe MIT License.")]
    scanned_df = scan_licences(
        with_extra_columns(make_documents(spark, rows), "spans", "n_words")
    )
    assert_same_rows(
        scanned_df.select("doc_id", "n_words", "spans.first_word"),
        [
            (1, 0, []),
            (2, 0, []),
            *[(doc_id, 3, [0]) for doc_id in (3, 3, None)],
            (4, 3, []),
        ]
        + [(5, 400_004, [400_000])],
    )


def test_handles_empty_input(spark):
    assert collect_rows(scan_licences(make_documents(spark, []))) == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="templates"):
        scan_licences(make_documents(spark, []), [Template("blank", " - ")])
