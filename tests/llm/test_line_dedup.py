"""Tests for line deduplication and edit distance, checked against standard Levenshtein distance."""

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from clearbook.llm import queries
from clearbook.llm.edit_distance import (
    ParityFilter,
    segment_keys,
    is_within_edit_distance,
)
from clearbook.llm.frames import store
from clearbook.llm.line_dedup import remove_repeated_lines
from clearbook.llm.segment_index import flag_near_duplicates
from clearbook.llm.segment_screen import SegmentPrefilter
from clearbook.scratch import get_checkpoint_dir
from clearbook.sources import filesystem
from tests.llm.support import (
    make_documents,
    generate_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    shuffled_rows,
)


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (a != b)))
    return row[-1]


def apply_char_edits(line, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        replacement = rng.choice(["", "a", "b", "é", "😀"])
        line = line[:pos] + replacement + line[pos + rng.randint(0, 1) :]
    return line


def allowed_edits(first, second):
    return max(2, len(first) // 20, len(second) // 20)


def reference_line_dedup(rows, max_edits, is_near_duplicate):
    seen_by_length, result = defaultdict(set), []
    for doc_id, text in sorted(rows):
        lines, exact_repeats, near_repeats = text.split("\n"), [], []
        for index, line in enumerate(lines):
            max_length_diff = max(max_edits, len(line) // 19)
            lengths = range(
                max(20, len(line) - max_length_diff), len(line) + max_length_diff + 1
            )
            candidates = (
                candidate for length in lengths for candidate in seen_by_length[length]
            )
            if line.strip() and line in seen_by_length[len(line)]:
                exact_repeats.append(index)
            elif len(line) >= 20 and any(
                is_near_duplicate(line, candidate) for candidate in candidates
            ):
                near_repeats.append(index)
            seen_by_length[len(line)].add(line)
        retained_lines = [
            line
            for index, line in enumerate(lines)
            if index not in exact_repeats + near_repeats
        ]
        result.append(
            (doc_id, "\n".join(retained_lines), len(lines), exact_repeats, near_repeats)
        )
    return result


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 5])
def test_distance_check_is_exact_and_candidate_filters_have_no_false_negatives(
    max_edits,
):
    rng = random.Random(max_edits)
    for _ in range(1000):
        original = "".join(rng.choices("ab😀", [5, 3, 1], k=rng.randint(18, 30)))
        pair = sorted(
            [original, apply_char_edits(original, rng.randint(0, max_edits + 2), rng)],
            key=len,
        )
        is_near_duplicate = levenshtein(*pair) <= max_edits
        assert (
            is_within_edit_distance(*pair, max_edits)
            == is_within_edit_distance(*pair[::-1], max_edits)
            == is_near_duplicate
        )
        if is_near_duplicate:
            shorter_keys, longer_keys = segment_keys(pair, max_edits)
            assert set(shorter_keys[: max_edits + 1]) & set(longer_keys)
            assert ParityFilter(pair).may_be_within(
                np.array([0]), np.array([1]), max_edits
            )


@pytest.mark.parametrize(("max_edits", "block_lines"), [(2, 4), (3, 1024)])
def test_finds_all_duplicates_in_skewed_buckets(
    spark, either_join, max_edits, block_lines
):
    rng = random.Random(0)
    base_lines = [f"a shared opening {generate_text(2, seed)}" for seed in range(8)]
    lines = [
        apply_char_edits(rng.choice(base_lines), rng.randint(0, 5), rng)
        for _ in range(240)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    expected = reference_line_dedup(
        rows, max_edits, lambda a, b: levenshtein(a, b) <= max_edits
    )
    assert 50 < sum(len(row[-1]) for row in expected) < 200
    result = remove_repeated_lines(
        make_documents(spark, rows), max_edits, block_lines=block_lines
    )
    assert_same_rows(result, expected)


def test_corpus_line_dedup_matches_reference(spark, corpus):
    rows = read_table_rows(corpus, "documents", "doc_id", "text")

    @cache
    def get_word_multiset(line):
        return {
            f"{word} {occurrence}"
            for word, n in Counter(line.split()).items()
            for occurrence in range(n)
        }

    def is_near_duplicate(a, b):
        # Prefilter on word overlap: a single edit changes at most two words.
        max_edits = allowed_edits(a, b)
        return len(get_word_multiset(a)) - len(
            get_word_multiset(a) & get_word_multiset(b)
        ) <= 2 * max_edits and is_within_edit_distance(a, b, max_edits)

    expected = reference_line_dedup(rows, 2, is_near_duplicate)
    assert_same_rows(queries.documents_without_repeated_lines(spark, corpus), expected)


def test_removes_paragraphs_within_five_percent_edit_distance(spark):
    first, second, third = (generate_text(100, seed)[:300] for seed in range(3))
    reworded = first.replace(first.split()[30], "XYZXYZ", 1)
    copies = [reworded, "X" * 15 + second[15:], "X" * 16 + third[16:]]
    docs = make_documents(
        spark, enumerate(map("\n".join, [[first, second, third], copies]))
    )
    result = remove_repeated_lines(docs).select("doc_id", "near_repeats")
    assert_same_rows(result, [(0, []), (1, [0, 1])])


@pytest.mark.parametrize("block_chars", [700, 1 << 20])
def test_finds_all_duplicates_across_lengths_and_blocks(
    spark, either_join, block_chars
):
    # Synthetic lines with either random edits or evenly spaced edits that leave few segments intact.
    rng, lines = random.Random(0), []
    for length in [*range(54, 64), *range(64, 420, 9)]:
        base_line = generate_text(200, length)[:length]
        lines += [
            apply_char_edits(base_line, rng.randint(0, length // 12), rng)
            for _ in range(3)
        ]
        base_line = generate_text(200, -1000 - length)[:length]
        lines += [
            base_line,
            "X".join(
                base_line[max(start, 0) : start + 19] for start in range(-9, length, 19)
            ),
        ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::20])) for doc_id in range(20)]
    expected = reference_line_dedup(
        rows, 2, lambda a, b: is_within_edit_distance(a, b, allowed_edits(a, b))
    )
    assert 40 < sum(len(row[-1]) for row in expected) < 140
    result = remove_repeated_lines(make_documents(spark, rows), block_chars=block_chars)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("length", [70, 200])
def test_near_duplicate_flags_are_exact_around_edit_threshold(length):
    # Randomly edited copies of a single synthetic line.
    rng = random.Random(length)
    base_line = generate_text(100, length)[:length]
    copies = (
        apply_char_edits(base_line, rng.randint(length // 35, length // 12), rng)
        for _ in range(120)
    )
    lines = list(dict.fromkeys(copies))
    expected = [
        any(
            is_within_edit_distance(
                line, earlier_line, allowed_edits(line, earlier_line)
            )
            for earlier_line in lines[:i]
        )
        for i, line in enumerate(lines)
    ]
    assert 10 < sum(expected) < len(lines) - 5
    assert (
        flag_near_duplicates(pa.array(lines), np.ones(len(lines), bool), 20).tolist()
        == expected
    )


def test_lines_are_shuffled_once_regardless_of_block_count(spark):
    lines = [generate_text(100, seed)[:200] for seed in range(600)]
    # Add synthetic near-duplicates.
    lines += [f"{line[:90]}XYZ{line[90:]}" for line in lines[:40]]
    docs = store(make_documents(spark, enumerate(lines)), "documents")
    shuffle_totals = []
    for block_chars in (1 << 20, 8000):
        with shuffled_rows(spark) as row_counts:
            result = remove_repeated_lines(docs, block_chars=block_chars)
        empty_docs = result.filter("text = ''").select("doc_id")
        assert_same_rows(empty_docs, [(doc_id,) for doc_id in range(600, 640)])
        shuffle_totals.append(sum(row_counts))
    assert shuffle_totals[1] < 1.1 * shuffle_totals[0]
    assert not filesystem.glob(
        spark, f"{get_checkpoint_dir(spark)}/clearbook/line-blocks-*"
    )


@pytest.mark.parametrize("chars_per_edit", [3, 7, 20])
@pytest.mark.parametrize("shared_chars", [0, 100, 190])
def test_prefilter_keeps_both_lines_of_every_near_duplicate_pair(
    chars_per_edit, shared_chars
):
    # Synthetic lines with a common prefix, plus edited copies.
    rng = random.Random(0)
    prefix = generate_text(100, -99)[:shared_chars]
    n_edits = 200 // chars_per_edit
    base_lines = [(prefix + generate_text(100, seed))[:200] for seed in range(45)]
    copies = [apply_char_edits(base_line, n_edits, rng) for base_line in base_lines]
    copies += [base_line[n_edits:] for base_line in base_lines[:8]] + [
        "X" * n_edits + base_line for base_line in base_lines[8:16]
    ]
    lines = list(dict.fromkeys(base_lines + copies))
    prefilter = SegmentPrefilter(pa.array(lines[:55]), chars_per_edit)
    probe_mask = prefilter.may_be_near(pa.array(lines[55:]))
    is_candidate = [*prefilter.suspects, *probe_mask]
    for i, line in enumerate(lines):
        for j, indexed_line in enumerate(lines[: min(i, 55)]):
            max_edits = max(len(line), len(indexed_line)) // chars_per_edit
            assert (is_candidate[i] and is_candidate[j]) or not is_within_edit_distance(
                line, indexed_line, max_edits
            )


def test_prefilter_rejects_unrelated_lines():
    lines = pa.array([generate_text(100, seed)[:300] for seed in range(1000)])
    prefilter = SegmentPrefilter(lines[:500], 20)
    assert not prefilter.may_be_near(lines[500:]).any() and not prefilter.suspects.any()


def test_banded_edit_distance_is_exact_for_large_thresholds():
    rng = random.Random(0)
    for n_edits in (10, 40, 150, 700):
        original = generate_text(120, n_edits)
        edited = apply_char_edits(original, n_edits, rng)
        distance = levenshtein(original, edited)
        for max_edits in (distance - 1, distance, 256, 300):
            assert is_within_edit_distance(original, edited, max_edits) == (
                distance <= max_edits
            )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(150_000, seed=1)
    short_lines = [generate_text(8, seed) for seed in range(5000)]
    cases = [
        ((1, None), (None, 0, [], [])),
        ((2, ""), ("", 1, [], [])),
        ((3, "yes\n\n \nyes\n\nyet\n"), ("yes\n\n \n\nyet\n", 7, [3], [])),
        ((4, "yes"), ("", 1, [0], [])),
        ((5, "twice\nyes"), ("twice", 2, [1], [])),
        ((5, "twice\nyes"), ("twice", 2, [1], [])),
        ((5, "another text\nunder one id"), ("another text\nunder one id", 2, [], [])),
        ((None, "yes"), ("yes", 1, [], [])),
        ((6, long_line), (long_line, 1, [], [])),
        ((7, f"kept\nx{long_line}x"), ("kept", 2, [], [1])),
        (
            (8, "\n".join(short_lines * 2)),
            ("\n".join(short_lines), 10_000, [*range(5000, 10_000)], []),
        ),
    ]
    docs = make_documents(spark, [row for row, _ in cases])
    result = remove_repeated_lines(
        with_extra_columns(docs, "row", "version", "lines", "n_lines")
    )
    expected = [(row[0], text, *["extra"] * 3, *rest) for row, (text, *rest) in cases]
    assert_same_rows(result, expected)


def test_downstream_filter_does_not_recompute_split_per_line(spark):
    result = remove_repeated_lines(make_documents(spark, [(1, "a\nb\na")])).filter(
        "text != ''"
    )
    assert collect_rows(result) == [(1, "a\nb", 3, [2], [])]
    assert "lambdafunction(" in get_physical_plan(
        result
    ) and "lambdafunction(split(" not in get_physical_plan(result)


def test_handles_empty_input(spark):
    assert collect_rows(remove_repeated_lines(make_documents(spark, []))) == []


def test_rejects_min_chars_too_small_for_segmentation(spark):
    with pytest.raises(ValueError, match="max_edits"):
        remove_repeated_lines(make_documents(spark, []), max_edits=3, min_chars=6)
