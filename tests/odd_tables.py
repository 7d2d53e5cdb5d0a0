"""Edge-case tables for the tests. All data is synthetic, including the malformed text."""

import csv
import io
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clearbook.schemas import CUSTOMER, TRANSACTION
from clearbook.sources.tables import TABLES, table_path
from tests.support import as_json, as_text, make_transaction, utc

FILES_PER_TABLE = 3

PROVINCES = [
    None,
    "",
    " ",
    "North",
    "north",
    "North ",
    "a/b",
    "l'Est",
    "007",
    "7",
    "%41",
    "Đà=x",
]
KNOWN_IDS = [f"C{n}" for n in range(60)]
CUSTOMER_IDS = [None, "", "  ", "\t", "c1", " C1", "X1", "X2", "￮", "😀", *KNOWN_IDS]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    -5.5,
    0.01,
    0.1,
    0.2,
    0.3,
    1000.0,
    100_000.0,
    100_000.01,
    250_000.55,
]
STATUSES = [
    None,
    "",
    "SUCCESS",
    "SUCCESS",
    "FAILED",
    "PENDING",
    "success",
    'said "no", twice',
]
VALID_DAYS = ["2025-05-22", "2025-05-23", "2025-05-29"]
DAYS = [None, "", "00/00/0000", *VALID_DAYS, "2025-5-24", "2025-05-24 "]
TIMES = [
    None,
    utc("1969-12-31 23:59:59"),
    utc("2025-04-30 23:59:59"),
    utc("2025-05-22 00:00"),
    utc("2025-05-22 23:59:59"),
    utc("2025-05-23 00:00"),
]
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    ",",
    "T900",
    "T901,C1,5",
    "T902,C2,N/A,SUCCESS,2025-04-31 10:15:00,27/05/2025 08:40,x",
    'T903,C2,"1,250.00",SUCCESS,2025-05-01T10:00:00,2025-05-01 24:00:00,',
    'T904,C3,+1.5E+3,a\\b,,,"",surplus,"more, yet"',
    'T905,C3,1d,"""",2025,12:00:00,"a\\"',
    '#T906,C3,.5,5" pipe,2025-02-29 00:00:00,2024-02-29 00:00:00,',
]
MALFORMED_MESSAGES = [
    None,
    "",
    "ping",
    "null",
    "{}",
    '{"customer_id": "C1", "amount": 5',
    '{"customer_id": "C1", "amount": 5} and more',
    '[{"customer_id": "C1", "amount": 5}]',
    "{'customer_id': 'C1', 'amount': 5}",
    '{"transaction_id": "T1", "amount": "5", "customer_id": "C1"}',
    '{"note": {"a": "}"}, "customer_id": "C1", "amount": 5, "transaction_time": "soon"} ',
    '{"transaction_id": "", "customer_id": "C2", "amount": 1e2, "order_date": "'
    + "9" * 300
    + '"}',
]


def _generate_transactions(rng: random.Random, count: int) -> list[tuple]:
    """Generate rows with frequent version ties, skewed on one ID, one customer and one duplicate row."""

    def make_row() -> tuple:
        transaction_id = rng.choice(
            ["STUCK", rng.choice([None, "", " "])] + [f"T{sample_id()}"] * 4
        )
        customer_id = rng.choice(["C0", *rng.choices(CUSTOMER_IDS, k=2)])
        field_choices = (AMOUNTS, STATUSES, TIMES, TIMES, DAYS)
        return transaction_id, customer_id, *map(rng.choice, field_choices)

    def sample_id() -> int:
        return rng.randrange(350)

    rows = [make_row() for _ in range(count)] + [make_transaction("COPIED", "C5")] * (
        count // 2
    )
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(
    rng: random.Random, header: list[str], rows: list, malformed_lines: list[str]
) -> list:
    def format_line(row: tuple) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            map(as_text, row)
        )
        return buffer.getvalue()

    lines = [*map(format_line, rows), *malformed_lines, ",".join(header)]
    rng.shuffle(lines)
    return [
        (file_name, line_no, text)
        for start, file_name in enumerate(["b.csv", "a.csv", "B.csv"])
        for line_no, text in enumerate([",".join(header), *lines[start::3]], start=1)
    ]


def _generate_messages(rng: random.Random, transactions: list[tuple]) -> list[tuple]:
    """Generate two topics with offsets out of arrival order. The last date has no valid message."""
    arrival_times = [
        utc("2025-05-23") + timedelta(milliseconds=ms) for ms in (-9e7, -1, 0, 1, 864e5)
    ]
    values = [*map(as_json, transactions), *MALFORMED_MESSAGES]
    messages = [(value, rng.choice(arrival_times)) for value in values]
    messages.append(("broken", utc("2025-05-27")))
    positions = [
        (topic, partition, 2**40 + offset)
        for topic in ("transactions", "other")
        for partition in (0, 8)
        for offset in range(len(messages) // 3)
    ]
    return [
        (
            rng.choice([None, b"", b"k", "é".encode()]),
            value if value is None else value.encode(),
        )
        + (*position, arrival)
        for (value, arrival), position in zip(
            messages, rng.sample(positions, len(messages))
        )
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)

    def make_customer(customer_id: str | None) -> tuple:
        names = [None, "", "Ana", 'Bo "B", Ltd', " é ", " é "]
        return customer_id, rng.choice(names), rng.choice(PROVINCES), rng.choice(TIMES)

    customers = [
        make_customer(customer_id) for customer_id in [*KNOWN_IDS, "", "\t", "😀"]
    ]
    customers += [(f"TIED{n}", "Tie", "Ties", None) for n in range(5)]
    customers += [
        (customer_id, None, "Edge", None)
        for customer_id in ("NAN", "INF", "HEALED", "LEAVER")
    ]
    raw = _generate_transactions(rng, 900) + [
        make_transaction(f"TIE{n}", f"TIED{n}", 0.3) for n in range(5)
    ]
    raw += [
        make_transaction("TIE0", "TIED0", 0.1, version=1),
        make_transaction("TIE5", "TIED0", 0.2),
        make_transaction("E1", "NAN", math.nan, "ODD", day="nan"),
        make_transaction("E2", "INF", math.inf, "ODD", day="inf"),
        make_transaction("E3", "HEALED", math.nan, "ODD", day="healed"),
        make_transaction("E4", "LEAVER", 2e15, "ODD", day="emptied"),
    ]
    updates = _generate_transactions(rng, 150) + raw[:50]
    updates += [
        make_transaction("E3", "HEALED", 1.0, version=1),
        make_transaction("E4", "X9", 2.0, version=1),
    ]
    customer_export = customers[:20] + [
        make_customer(rng.choice(CUSTOMER_IDS)) for _ in range(70)
    ]
    skewed = [
        (
            n * 7 - 500,
            rng.choice(["C0", rng.choice(CUSTOMER_IDS)]),
            rng.choice(AMOUNTS),
            None,
        )
        for n in range(1200)
    ]
    skewed += [(10**12, "X1", math.nan, "ODD"), (10**12 + 1, "LEAVER", None, "ODD")]
    rng.shuffle(skewed)
    return {
        "raw_transactions": raw,
        "transaction_updates": updates,
        "customer_master": customers,
        "skewed_transactions": skewed,
        "transaction_csv_lines": _generate_csv_lines(
            rng, TRANSACTION.names, raw[:600], MALFORMED_LINES
        ),
        "customer_csv_lines": _generate_csv_lines(
            rng, CUSTOMER.names, customer_export, ["", "C7", "X1,a,b,c,d"]
        ),
        "topic_messages": _generate_messages(rng, raw[:500] + updates[:100]),
    }


def write_table(data_dir: str, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(TABLES[name])
    table_dir = Path(table_path(data_dir, name))
    table_dir.mkdir()
    for part in range(FILES_PER_TABLE):
        records = [dict(zip(schema.names, row)) for row in rows[part::FILES_PER_TABLE]]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"{part}.parquet"
        )


def write_edge_case_tables(data_dir: str) -> None:
    for name, rows in generate_edge_case_tables().items():
        write_table(data_dir, name, rows)


def write_empty_tables(data_dir: str) -> None:
    for name in TABLES:
        write_table(data_dir, name, [])
