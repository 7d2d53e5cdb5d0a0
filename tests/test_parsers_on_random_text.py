"""Fuzz CSV and JSON parsing against Python reference parsers, including malformed input."""

import json
import random
import re
from datetime import datetime

from clearbook.schemas import TRANSACTION, TRANSACTION_COLUMNS
from clearbook.sources.csv_files import parse_records
from clearbook.sources.messages import decode_messages
from tests.support import make_df, make_messages_df, collect_rows, utc

NUM_CASES = 20_000
TIME_FIELDS = ("transaction_time", "updated_at")


def random_text(rng: random.Random) -> str:
    return "".join(
        rng.choices('a7,,""  \t\\#\';{}[]:é😀\0', k=rng.choice([0, 1, 1, 2, 3, 6]))
    )


def random_field(rng: random.Random, name: str) -> str:
    if name == "amount" and rng.random() < 0.8:
        return "".join(rng.choices("0123456789.-+eE", k=rng.randint(1, 4)))
    if name in TIME_FIELDS and rng.random() < 0.8:
        parts = (rng.randint(0, upper_bound) for upper_bound in (13, 32, 24, 60, 60))
        return "2024-{:02}-{:02}_{:02}:{:02}:{:02}".format(*parts).replace(
            "_", rng.choice(" T")
        )
    return random_text(rng)


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        return (
            utc(text)
            if re.fullmatch(r".{10}[ T]([01].|2[0-3]):..:..", text or "")
            else None
        )
    except ValueError:
        return None


def read_field(name: str, text: str):
    if name == "amount":
        is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
        return float(text) if is_number else None
    return parse_timestamp(text) if name in TIME_FIELDS else text or None


def assert_no_differences(inputs: list, actual: list, expected: list) -> None:
    assert [
        case
        for case in zip(inputs, actual, expected, strict=True)
        if case[1] != case[2]
    ] == []


def test_csv_parsing_matches_reference_on_random_lines(spark):
    rng, lines, expected = random.Random(1), [], []

    def encode_csv_field(text: str) -> str:
        should_quote = "," in text or '"' in text or rng.random() < 0.3
        return '"{}"'.format(text.replace('"', '""')) if should_quote else text

    for _ in range(NUM_CASES):
        names = [*TRANSACTION_COLUMNS, "surplus", "surplus"][
            : rng.choice([1, 3, 6, 7, 7, 7, 8, 9])
        ]
        raw_fields = [random_field(rng, name) for name in names]
        values = list(map(read_field, TRANSACTION_COLUMNS, raw_fields + [""] * 7))
        has_parse_error = any(
            text and value is None for text, value in zip(raw_fields, values)
        )
        lines.append(",".join(map(encode_csv_field, raw_fields)))
        expected.append((*values, len(raw_fields) != 7 or has_parse_error))

    rows = [("a.csv", *indexed_line) for indexed_line in enumerate(lines)]
    lines_df = make_df(
        spark, "file_name string, line_order long, line_text string", rows
    )
    parsed_df = parse_records(lines_df, TRANSACTION).orderBy("line_order")
    assert_no_differences(
        lines, collect_rows(parsed_df.drop("file_name", "line_order")), expected
    )


def parse_json_field(name: str, value):
    if name == "amount":
        return float(value) if type(value) in (int, float) else None
    if name in TIME_FIELDS:
        return parse_timestamp(value)
    # Unpaired surrogates cannot be encoded as UTF-8.
    return value and value.encode(errors="replace").decode()


def read_message(text: str) -> tuple:
    try:
        parsed = json.loads(text)
    except ValueError:
        parsed = None
    fields = parsed if isinstance(parsed, dict) else {}
    return tuple(
        parse_json_field(name, fields.get(name)) for name in TRANSACTION_COLUMNS
    )


def test_json_decoding_matches_reference_on_random_messages(spark):
    rng, payloads = random.Random(2), []
    for _ in range(NUM_CASES):
        fields = {name: random_field(rng, name) for name in TRANSACTION_COLUMNS}
        fields["amount"] = rng.choice(
            [5, -0.25, 1e21, 2**70, "5", "", None, True, [5], {"a": 5}]
        )
        fields["note"] = rng.choice([random_text(rng), {"amount": [1, {}]}])
        sampled_fields = dict(
            rng.sample(sorted(fields.items()), rng.randint(0, len(fields)))
        )
        text = json.dumps(
            sampled_fields,
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 1]),
        )
        index = rng.randrange(len(text))
        corrupted = [
            text[:index],
            text[index:],
            text[:index] + text[index + 1 :],
            text + random_text(rng),
        ]
        payloads.append(rng.choice([text, text, *corrupted]))

    decoded_df = decode_messages(
        make_messages_df(spark, *map(str.encode, payloads))
    ).orderBy("kafka_offset")
    actual = collect_rows(decoded_df.select(*TRANSACTION_COLUMNS))
    assert_no_differences(payloads, actual, list(map(read_message, payloads)))
