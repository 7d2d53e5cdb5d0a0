"""Tests for reading CSV files from disk. The malformed lines are synthetic."""

from itertools import groupby

import pytest

from clearbook.plans.customers import get_latest_customer_records
from clearbook.schemas import CUSTOMER, TRANSACTION
from clearbook.session import session_settings
from clearbook.sources.csv_files import read_csv, write_csv
from clearbook.sources.tables import read_customer_export, read_transaction_export
from tests.support import (
    assert_same_rows,
    make_transaction,
    collect_rows,
    make_transactions_df,
    utc,
    write_lines,
)

HEADER = ",".join(CUSTOMER.names)


@pytest.mark.parametrize(
    ("table", "schema", "read_lines"),
    [
        ("transaction_csv_lines", TRANSACTION, read_transaction_export),
        ("customer_csv_lines", CUSTOMER, read_customer_export),
    ],
)
def test_file_reader_matches_line_parser(
    spark, odd, tmp_path, table, schema, read_lines
):
    lines = odd.rows(
        f"SELECT file_name, line_text FROM {table} ORDER BY file_name, line_no"
    )
    for name, rows in groupby(lines, key=lambda row: row[0]):
        write_lines(tmp_path / name, *(text for _, text in rows))
    # The only difference is that Spark's CSV reader skips lines containing just a tab.
    skipped_lines = odd.rows(
        f"SELECT file_name, line_no FROM {table} WHERE line_text = chr(9)"
    )
    records = [
        row
        for row in collect_rows(read_lines(spark, odd.path))
        if row[:2] not in skipped_lines
    ]
    loaded_df = read_csv(spark, str(tmp_path), schema).drop("line_order")
    assert_same_rows(
        loaded_df, [(file_name, *fields) for file_name, _, *fields in records]
    )


def test_malformed_record_retains_parseable_fields(spark, tmp_path):
    expected_by_line = {
        'C1,"Bo ""B"", Ltd", N ,2025-01-02T03:04:05': (
            ("C1", 'Bo "B", Ltd', " N ", utc("2025-01-02 03:04:05"), False)
        ),
        'C2,"",,': ("C2", None, None, None, False),
        "C3,Ana,N,yesterday": ("C3", "Ana", "N", None, True),
        "C4,Ana": ("C4", "Ana", None, None, True),
        "C5,Ana,N," + "," * 30_000: ("C5", "Ana", "N", None, True),
        f'C6,"{"é," * 50_000}",N,': ("C6", "é," * 50_000, "N", None, False),
        HEADER: ("customer_id", "customer_name", "province", None, True),
    }
    path = write_lines(tmp_path / "a b+c.csv", HEADER, "", *expected_by_line, "  ")
    loaded_df = read_csv(spark, path, CUSTOMER).drop("line_order")
    assert_same_rows(
        loaded_df, [("a b+c.csv", *fields) for fields in expected_by_line.values()]
    )


def test_strips_crlf_line_endings_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"﻿{HEADER}\r\nC1,Ana,N,\r\n".encode())
    loaded_df = read_csv(spark, str(tmp_path), CUSTOMER).drop("line_order")
    assert_same_rows(loaded_df, [("a.csv", "C1", "Ana", "N", None, False)])


def test_deduplication_keeps_last_line_across_file_splits(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", HEADER, *(f"C{n % 3},{n},," for n in range(3_000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        export_df = read_csv(spark, path, CUSTOMER)
        assert export_df.count() == 3_000
        latest_df = get_latest_customer_records(export_df).select(
            "customer_id", "customer_name"
        )
        assert_same_rows(latest_df, [("C0", "2997"), ("C1", "2998"), ("C2", "2999")])


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        make_transaction("T1", " C1 ", 1e21, 'said "no", twice\\'),
        (None,) * len(TRANSACTION),
    ]
    write_csv(make_transactions_df(spark, *rows), str(tmp_path / "out"))
    loaded_df = read_csv(spark, str(tmp_path / "out"), TRANSACTION)
    assert_same_rows(loaded_df.select(*TRANSACTION.names), rows)


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_csv(spark, f"{tmp_path}/absent*.csv", CUSTOMER)
