"""Tests comparing report output on a small sample dataset with hand-calculated results."""

from datetime import timedelta

import pytest

from clearbook.plans import audits, customers, exports, reports, skew, topic, tuning
from tests.odd_tables import write_table
from tests.support import as_json, assert_same_rows, make_transaction, utc

PAID_AT = utc("2025-05-01 12:00")
MAY_1 = "2025-05-01"
MAY_2 = "2025-05-02"


def lines(file_name, *data_lines):
    return [
        (file_name, line_no, line)
        for line_no, line in enumerate(["header", *data_lines], start=1)
    ]


def make_message(offset, row, delay_hours):
    arrival_time = PAID_AT + timedelta(hours=delay_hours)
    return None, as_json(row).encode(), "transactions", 0, offset, arrival_time


TIMES = "2025-05-01 12:00:00,2025-05-01 13:00:00,2025-05-01"
TABLES = {
    "customer_master": [
        ("C1", "Ana", "North"),
        ("C2", None, "North"),
        ("C3", "Bo", None),
    ],
    "raw_transactions": [
        make_transaction("T1", "C1", 200_000.0, "PENDING"),
        make_transaction("T1", "C1", 300_000.0, version=1),
        make_transaction("T2", "C2", 100_000.0, "FAILED"),
        make_transaction(None, "C3", 600_000.0, day=MAY_2),
        make_transaction("T4", " c1", 4.0),
        make_transaction("T5", "C9", 5.0),
        make_transaction("T5", "C9", -5.0, version=1),
        make_transaction("T6", " ", 6.0),
    ],
    "skewed_transactions": [
        (1, "C1", 1.0),
        (2, "C1", 2.0),
        (3, "C1", None),
        (4, "C1", 4.0),
        (5, "C2", 7.0),
        (6, "C3", None),
        (7, None, 50.0),
        (8, "C9", 60.0),
    ],
    "topic_messages": [
        make_message(0, make_transaction("T1", "C1", 300_000.0, version=1), 1),
        make_message(1, make_transaction("T1", "C1", 200_000.0, "PENDING"), 8),
        make_message(2, make_transaction("T2", "C2", 100_000.0), 200),
        make_message(3, make_transaction("T7", "C2", 7.0, day=MAY_2), -1),
        make_message(4, make_transaction("T7", None, 7.0), 900),
    ],
    "transaction_csv_lines": [
        *lines(
            "a.csv",
            f"T1,C1,5,SUCCESS,{TIMES}",
            "",
            f"T2,C1,N/A,SUCCESS,{TIMES}",
            "T3,C1,5",
        ),
        *lines("b.csv", f"T4,,5,SUCCESS,{TIMES}"),
    ],
    "customer_csv_lines": [
        *lines(
            "a.csv",
            "C1,Ana,North,",
            "C4,Di,East,",
            ",Nobody,,",
            ",Nobody,,",
            "C3,Bob,North,",
        ),
        *lines("b.csv", "C1,Ana,South,", "C4,Di,East,", "C4,Di,East,"),
    ],
}

EXPECTED = {
    reports.daily_province_report: [
        (MAY_1, "North", 2, 400_000.0, 1, 2),
        (MAY_2, None, 0, 600_000.0, 1, 1),
    ],
    reports.province_totals_over_threshold: [
        (None, 600_000.0, 1, 1),
        ("North", 500_000.0, 2, 2),
    ],
    reports.status_change_matrix: [
        ("PENDING", "SUCCESS", 1, 200_000.0, 300_000.0),
        ("FAILED", "FAILED", 1, 100_000.0, 100_000.0),
        ("SUCCESS", "SUCCESS", 2, 9.0, 9.0),
    ],
    audits.orphan_customer_ids: [
        (" c1", 1, 4.0, PAID_AT, PAID_AT),
        ("C9", 1, 5.0, PAID_AT, PAID_AT),
    ],
    audits.near_miss_customer_ids: [(" c1", 1, 4.0, "C1", 1)],
    audits.customer_key_audit: [("C1", 2, 2, 2, 2), ("C4", 3, 1, 0, 0)],
    audits.transaction_file_quality: [("a.csv", 3, 2, 1, 1), ("b.csv", 1, 0, 1, 0)],
    audits.batch_stream_reconciliation: [(MAY_1, 1, 1, 2, 0), (MAY_2, 0, 0, 1, 1)],
    skew.hot_customer_keys: [
        (1, "C1", 4, 0.5),
        (2, None, 1, 0.125),
        (3, "C2", 1, 0.125),
        (4, "C3", 1, 0.125),
        (5, "C9", 1, 0.125),
    ],
    skew.hot_key_split_totals: [
        ("HOT", "North", 3, 3, 600_000.0),
        ("HOT", None, 4, 1, 600_004.0),
        ("MISSING", None, 1, 0, 6.0),
    ],
    tuning.shared_totals_reports: [
        ("COUNT", None, None, None, 3, 6, 14.0),
        ("PROVINCE", None, None, "North", 2, 5, 14.0),
        ("PROVINCE", None, None, None, 1, 1, None),
        ("TOP10", 1, "C1", "North", 1, 4, 7.0),
        ("TOP10", 2, "C2", "North", 1, 1, 7.0),
        ("TOP10", 3, "C3", None, 1, 1, None),
    ],
    tuning.join_control_totals: [(8, 3, 6, 14.0, 5, True)],
    topic.message_lateness_profile: [
        (1, 2, 300_000.0, 4, 0.5),
        (6, 2, 300_000.0, 4, 0.5),
        (24, 1, 100_000.0, 4, 0.25),
        (168, 1, 100_000.0, 4, 0.25),
        (720, 0, 0.0, 4, 0.0),
    ],
    topic.repeat_span_profile: [
        (1, 1, 1, 1.0),
        (6, 1, 1, 1.0),
        (24, 0, 1, 0.0),
        (168, 0, 1, 0.0),
        (720, 0, 1, 0.0),
    ],
    exports.folder_column_profile: [
        ("province", 2, 8, 3, 5, 5, 0.625),
        ("order_date", 2, 8, 1, 7, 7, 0.875),
        ("customer_id", 6, 8, 1, 1, 2, 0.25),
        ("transaction_minute", 1, 8, 8, 8, 8, 1.0),
    ],
    customers.relocate_moved_customers: [
        ("North", 2, 2, 1, 1, 1, 700_000.0),
        ("South", 0, 1, 1, 0, 0, 300_000.0),
        (None, 1, 0, 0, 1, 0, None),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("example"))
    for table_name, rows in TABLES.items():
        write_table(data_dir, table_name, rows)
    return data_dir


@pytest.mark.parametrize("job", EXPECTED)
def test_report_returns_expected_rows(spark, example, job):
    assert_same_rows(job(spark, example), EXPECTED[job])
