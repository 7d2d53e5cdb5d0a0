"""Test conversation snapshot deduplication and rendering. All chat turns here are synthetic."""

import random
from collections import defaultdict
from hashlib import md5

import pytest

from clearbook.llm import queries
from clearbook.llm.chat import ChatTemplate, format_conversations
from tests.llm.support import read_table_rows, with_extra_columns
from tests.support import assert_same_rows, make_df, collect_rows

PLAIN_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", after_text=";", trained_role="bot"
)


def make_chat_log(spark, rows):
    return make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)


def maximal_texts(rows, template):
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        turns_by_conv[conv_id].append(
            template.before_role + role + template.after_role + text
        )
    return {
        conv_id: "".join(turn + template.after_text for turn in turns)
        for conv_id, turns in turns_by_conv.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (len(other_turns) > len(turns) or other_id < conv_id)
            for other_id, other_turns in turns_by_conv.items()
        )
    }


def collect_full_texts(formatted_df):
    texts = defaultdict(str)
    for row in sorted(formatted_df.collect()):
        texts[row.conv_id] += row.text
    return texts


def test_renders_logged_conversations(spark, corpus):
    rows = read_table_rows(corpus, "conversations", "conv_id", "turn", "role", "text")
    formatted_df = queries.formatted_conversations(spark, corpus)
    assert collect_full_texts(formatted_df) == maximal_texts(rows, ChatTemplate())


@pytest.mark.parametrize("part_turns", [3, 4096])
def test_keeps_only_maximal_conversations_for_any_turn_numbering(
    spark, either_join, part_turns
):
    rng = random.Random(0)
    rows = [
        (conv_id, turn, rng.choice(["me", "me", "me", "bot"]), rng.choice("aaab"))
        for conv_id in range(300)
        for turn in rng.sample(range(-5, 20), rng.randint(1, 6))
    ]
    expected = maximal_texts(rows, PLAIN_TEMPLATE)
    assert 50 < len(expected) < 150
    assert (
        collect_full_texts(
            format_conversations(make_chat_log(spark, rows), PLAIN_TEMPLATE, part_turns)
        )
        == expected
    )


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [
        (conv, turn, "me", f"t{turn}") for conv in (1, 2) for turn in range(999 + conv)
    ]
    formatted_df = format_conversations(
        make_chat_log(spark, rows), PLAIN_TEMPLATE, part_turns=100
    )
    expected_parts = [*((2, part, 100) for part in range(10)), (2, 10, 1)]
    assert_same_rows(formatted_df.select("conv_id", "part", "n_turns"), expected_parts)
    assert collect_full_texts(formatted_df) == maximal_texts(rows, PLAIN_TEMPLATE)


@pytest.mark.parametrize("numbers", [[None], [3, 3, 3, 4, 150, None], range(400)])
def test_part_size_is_bounded_with_duplicate_or_null_turn_numbers(
    spark, either_join, numbers
):
    turns = [(numbers[i % len(numbers)], "me", f"t{i}") for i in range(1200)]
    rows = [(conv, *turn) for conv in (1, 2) for turn in turns + turns[:500]]
    formatted_df = format_conversations(
        make_chat_log(spark, rows), PLAIN_TEMPLATE, part_turns=100
    )
    part_sizes = [row.n_turns for row in formatted_df.collect()]
    assert sum(part_sizes) == len(turns) and max(part_sizes) < 250

    def sort_key(turn):
        number, role, text = turn
        return (
            number is None,
            number,
            md5(f"{len(role)}:{role}:{text}".encode()).digest(),
        )

    expected = "".join(
        f"[{role}]{text};" for _, role, text in sorted(turns, key=sort_key)
    )
    assert collect_full_texts(formatted_df) == {1: expected}


def test_trained_spans_cover_only_trained_role_text(spark):
    rows = [
        (1, 0, "me", "é😀"),
        (1, 1, "bot", "hi"),
        (1, 2, "me", "[bot]x"),
        (1, 3, "bot", ""),
    ]
    (row,) = format_conversations(make_chat_log(spark, rows), PLAIN_TEMPLATE).collect()
    assert [row.text[span.start : span.end] for span in row.trained_spans] == [
        "hi;",
        ";",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [(1, None, "me", "last"), *[(1, 7, None, None)] * 2, (None, 0, "me", "lost")]
    rows += [
        (2, 0, "ab", "c"),
        (3, 0, "a", "bc"),
        (4, 0, "me", long_text),
        (5, 0, "me", f"{long_text}!"),
    ]
    rows += [(6, 0, "me", "x"), (6, 0, "me", "y"), (7, 0, "me", "y"), (7, 0, "me", "x")]
    internal_columns = ("stretch", "cut", "tied", "digest", "offset", "part", "n_turns")
    chat_log = with_extra_columns(make_chat_log(spark, rows), *internal_columns)
    texts = collect_full_texts(format_conversations(chat_log, PLAIN_TEMPLATE))
    assert texts.pop(6) in ("[me]x;[me]y;", "[me]y;[me]x;")
    assert texts == {
        1: "[unknown];[me]last;",
        2: "[ab]c;",
        3: "[a]bc;",
        4: f"[me]{long_text};",
        5: f"[me]{long_text}!;",
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(format_conversations(make_chat_log(spark, []))) == []
