"""End-to-end tests for the batch ETL and order reconciliation jobs, using synthetic CSV data."""

import pytest

from clearbook.errors import ReconciliationError
from clearbook.functions.rules import STANDARD_RULES
from clearbook.plans import etl, orders, reports
from clearbook.schemas import CUSTOMER
from clearbook.session import session_settings
from clearbook.sources import parquet
from tests.support import (
    assert_same_rows,
    with_row_counter,
    make_customers_df,
    list_data_files,
    make_transaction,
    shuffled_rows,
    read_parquet_rows,
    make_transactions_df,
    write_csv,
)

CUSTOMERS = [
    ("C1", "Ana", "North/East"),
    ("C2", None, "North/East"),
    ("C3", "Bo", None),
]
TRANSACTIONS = [
    make_transaction("T1", "C1", 5.0, "PENDING"),
    make_transaction("T1", "C1", 7.0, "SUCCESS", version=1),
    make_transaction("T2", "C1", 1.5, "FAILED"),
    make_transaction("T3", "C2", 20.0),
    make_transaction("T3", "C2", 20.0),
    make_transaction("T4", "C3", 3.0, "REFUNDED"),
    make_transaction("T5", "C9", 4.0),
    make_transaction("T6", " ", 6.0),
    make_transaction("T7", "C1", "N/A"),
]


def write_inputs(directory, transactions=TRANSACTIONS, customers=CUSTOMERS):
    """Write the input CSV files and return the transaction, customer and output paths."""
    return (
        write_csv(directory / "transactions.csv", transactions),
        write_csv(directory / "customers.csv", customers, CUSTOMER),
        f"{directory}/out",
    )


def test_etl_routes_rows_to_expected_outputs(spark, tmp_path):
    result = etl.run_etl_on_files(spark, *write_inputs(tmp_path))

    def read_output(name, *columns):
        return spark.read.parquet(f"{tmp_path}/out/{name}").select(*columns)

    assert result.balance == etl.RowReconciliation(
        raw=9, invalid=2, superseded=2, mapped=4, unmapped=1
    )
    assert result.province_folders == [
        "province=North/East",
        "province=__HIVE_DEFAULT_PARTITION__",
    ]
    assert_same_rows(
        read_output("error_records", "transaction_id", "error_reason"),
        [("T6", "MISSING_CUSTOMER_ID"), ("T7", "INVALID_AMOUNT")],
    )
    assert_same_rows(read_output("unmapped_records", "transaction_id"), [("T5",)])
    summary_columns = (
        "total_transactions",
        "total_amount",
        "success_count",
        "latest_transaction_id",
    )
    assert_same_rows(
        read_output("customer_summary", "customer_id", *summary_columns),
        [("C1", 2, 8.5, 1, "T2"), ("C2", 1, 20.0, 1, "T3"), ("C3", 1, 3.0, 0, "T4")],
    )
    assert_same_rows(
        read_output("top_customers", "customer_id", "rank_in_province"),
        [("C2", 1), ("C1", 2), ("C3", 1)],
    )


def test_rerun_with_stricter_rules_overwrites_all_outputs(spark, tmp_path):
    customers_with_duplicate = [*CUSTOMERS, ("C2", "Moved", "South")]
    first_run = etl.run_etl_on_files(
        spark, *write_inputs(tmp_path, customers=customers_with_duplicate)
    )
    assert first_run.balance == etl.RowReconciliation(
        raw=9, invalid=2, superseded=2, mapped=4, unmapped=1
    )

    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        rerun = etl.run_etl_on_files(
            spark, *write_inputs(tmp_path), [*STANDARD_RULES, "UNKNOWN_STATUS"]
        )
    assert rerun.province_folders == ["province=North/East"]
    expected = [
        ("error_records", 3, 3, 9.0),
        ("valid_transactions", 3, 3, 28.5),
        ("unmapped_records", 1, 1, 4.0),
        ("customer_summary", 2, 2, 28.5),
        ("top_customers", 2, 2, 28.5),
    ]
    assert_same_rows(rerun.outputs, expected)


def test_reconciliation_fails_on_row_count_mismatch():
    with pytest.raises(ReconciliationError, match="lost or multiplied"):
        etl.RowReconciliation(
            raw=5, invalid=1, superseded=1, mapped=1, unmapped=1
        ).require_balanced()


def test_write_verification_fails_on_missing_rows(spark, tmp_path, monkeypatch):
    original_read = parquet.read_parquet
    monkeypatch.setattr(
        parquet, "read_parquet", lambda *args: original_read(*args).limit(9)
    )
    with pytest.raises(ReconciliationError, match="wrote 10 rows but read back 9"):
        parquet.write_and_verify(spark.range(10), f"{tmp_path}/out")


@pytest.mark.parametrize(
    "name", ["notes.txt", "customers.parquet", "part-0.csv", ".profile"]
)
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError, match="earlier output"):
            parquet.write_parquet(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "keep me"


def test_top_customers_output_is_sorted_by_province_and_rank(spark, odd, tmp_path):
    reports.top_customers_by_province(spark, odd.path, f"{tmp_path}/top")
    files = list_data_files(tmp_path)
    rankings = [
        row
        for file in files
        for row in read_parquet_rows(file, "province", "rank_in_province")
    ]
    assert rankings == sorted(
        rankings, key=lambda row: (row[0] is not None, row[0] or "", row[1])
    )
    assert rankings.count(("Ties", 1)) == 5


def test_order_job_retains_and_previews_unmapped_orders(spark, tmp_path):
    unmapped_rows = [make_transaction(f"U{n:02}", "C9") for n in reversed(range(12))]
    result = orders.reconcile_order_files(
        spark, *write_inputs(tmp_path, TRANSACTIONS + unmapped_rows)
    )
    assert_same_rows(result.counts, [(21, 3, 1, 7, 21, 7, 14, True)])
    assert result.failed_checks == []
    expected_ids = ["T5", "T6", *(f"U{n:02}" for n in range(8))]
    assert [row.order_id for row in result.unmapped_preview.collect()] == expected_ids


def test_order_job_reports_failed_checks_for_duplicate_customers(spark, tmp_path):
    result = orders.reconcile_order_files(
        spark, *write_inputs(tmp_path, customers=CUSTOMERS * 2)
    )
    assert not result.counts.first().checks_pass
    assert result.failed_checks == [
        "left_count = order_count",
        "inner_count + unmapped_count = order_count",
    ]


@pytest.mark.parametrize("job", [etl.run_etl_on_files, orders.reconcile_order_files])
def test_missing_input_fails_before_writing_output(spark, tmp_path, job):
    transactions_path, _, output_path = write_inputs(tmp_path)
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        job(spark, transactions_path, f"{tmp_path}/absent.csv", output_path)
    assert not (tmp_path / "out").exists()


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("job", "shuffles"), [(etl.run_etl, 3), (orders.reconcile_orders, 1)]
)
def test_job_scans_inputs_once_and_shuffles_once_per_step(
    spark, tmp_path, job, shuffles
):
    df = make_transactions_df(
        spark, *(make_transaction(f"T{n}", f"C{n % 3 + 1}") for n in range(10_000))
    )
    facts_df, fact_reads = with_row_counter(
        df if job is etl.run_etl else orders.as_orders(df)
    )
    customers_df, customer_reads = with_row_counter(
        make_customers_df(spark, *CUSTOMERS)
    )
    with shuffled_rows(spark) as shuffle_row_counts:
        job(facts_df, customers_df, str(tmp_path))
    assert (fact_reads.value, customer_reads.value) == (10_000, 3)
    assert [count for count in shuffle_row_counts if count > 2_000] == [
        10_000
    ] * shuffles
