"""Tests for applying incremental deliveries and customer exports to batch outputs (synthetic data)."""

import pytest
from pyspark.sql import DataFrameWriter

from clearbook.errors import ReconciliationError
from clearbook.plans import etl
from clearbook.plans.customers import update_customer_details
from clearbook.plans.follow_up import StoredOutputs
from clearbook.sources.folder_table import PartitionedTable
from tests.support import (
    assert_same_rows,
    crash_after,
    make_customers_df,
    list_data_files,
    get_file_mtimes,
    make_df,
    make_transaction,
    collect_rows,
    make_transactions_df,
)

OUTPUTS = (
    etl.ERROR_OUTPUT,
    etl.VALID_OUTPUT,
    etl.UNMAPPED_OUTPUT,
    etl.SUMMARY_OUTPUT,
    etl.RANKING_OUTPUT,
)
CUSTOMERS = [
    ("C1", "Ana", "N+E / 1%"),
    ("C2", "Bo", "South"),
    ("C3", "Cy", None),
    ("C4", "Di", "West"),
]
INITIAL_TRANSACTIONS = [make_transaction(f"T{n}", f"C{n}") for n in (1, 2, 3, 4, 9)] + [
    make_transaction("T6", None)
]
DELIVERY = [
    make_transaction("T1", "C2", version=1),
    make_transaction("T3", "C8", version=1),
    make_transaction("T9", "C2", 3.0, version=1),
    make_transaction("T2", "C2"),
    make_transaction("T7", amount=0.0),
]


def run_initial_load(spark, output_dir, rows):
    outputs = StoredOutputs(spark, str(output_dir))
    outputs.open(
        make_transactions_df(spark, *rows), make_customers_df(spark, *CUSTOMERS)
    )
    return outputs


def deliver(spark, outputs, delivery_name="second"):
    return outputs.apply(
        make_transactions_df(spark, *DELIVERY),
        delivery_name,
        make_customers_df(spark, *CUSTOMERS),
    )


@pytest.fixture(scope="module")
def full_rerun(spark, tmp_path_factory):
    outputs = run_initial_load(
        spark, tmp_path_factory.mktemp("rerun"), INITIAL_TRANSACTIONS + DELIVERY
    )
    return {name: collect_rows(outputs.read(name)) for name in OUTPUTS}


def test_delivery_is_applied_exactly_once_after_repeated_crashes(
    spark, tmp_path, full_rerun
):
    outputs = run_initial_load(spark, tmp_path, INITIAL_TRANSACTIONS)
    unaffected_mtimes = get_file_mtimes(tmp_path / etl.VALID_OUTPUT / "province=West")
    for writes in (2, 5, 10):
        with crash_after(DataFrameWriter, "parquet", writes):
            deliver(spark, outputs)
    expected_counts = etl.RowReconciliation(
        raw=11, invalid=2, superseded=4, mapped=4, unmapped=1
    )
    assert deliver(spark, outputs) == expected_counts
    mtimes = get_file_mtimes(tmp_path)
    assert deliver(spark, outputs) == expected_counts
    assert (
        get_file_mtimes(tmp_path) == mtimes
        and unaffected_mtimes
        and unaffected_mtimes.items() <= mtimes.items()
    )
    for name in OUTPUTS:
        assert_same_rows(outputs.read(name), full_rerun[name])

    next(iter(unaffected_mtimes)).unlink()
    with pytest.raises(ReconciliationError, match="lost or multiplied"):
        deliver(spark, outputs)


def test_delivery_requires_valid_name_and_initial_load(spark, tmp_path):
    with pytest.raises(ValueError, match="name"):
        deliver(spark, StoredOutputs(spark, str(tmp_path)), "../elsewhere")
    with pytest.raises(FileNotFoundError, match="no first load"):
        deliver(spark, StoredOutputs(spark, str(tmp_path)))


@pytest.fixture
def by_province(spark, tmp_path):
    table = PartitionedTable(
        spark, f"{tmp_path}/valid", etl.VALID_TRANSACTION, "province"
    )
    table.fill(
        make_transactions_df(spark, *INITIAL_TRANSACTIONS).join(
            make_customers_df(spark, *CUSTOMERS), "customer_id"
        )
    )
    return table


def test_read_prunes_unselected_partitions(spark, by_province):
    for file in list_data_files(f"{by_province.path}/province=West"):
        file.write_text("spoiled by the test")
    partitions_df = make_df(spark, "province string", [("N+E / 1%",), (None,)])
    assert_same_rows(
        by_province.rows_in(partitions_df).select("transaction_id"), [("T1",), ("T3",)]
    )


@pytest.mark.parametrize("writes", [2, 3, 5])
def test_province_change_moves_rows_between_partitions_after_crash(
    spark, by_province, writes
):
    unaffected_mtimes = get_file_mtimes(f"{by_province.path}/province=West")
    export_df = make_customers_df(
        spark, ("C1", "Ana", "South"), ("C3", None, "New"), ("C4", "Di", "West")
    )
    with crash_after(DataFrameWriter, "parquet", writes):
        update_customer_details(by_province, export_df)
    update_customer_details(by_province, export_df)
    assert_same_rows(
        spark.read.parquet(by_province.path).select(
            "transaction_id", "customer_name", "province"
        ),
        [
            ("T1", "Ana", "South"),
            ("T2", "Bo", "South"),
            ("T3", None, "New"),
            ("T4", "Di", "West"),
        ],
    )
    mtimes = get_file_mtimes(by_province.path)
    assert unaffected_mtimes and unaffected_mtimes.items() <= mtimes.items()
    update_customer_details(by_province, export_df)
    assert get_file_mtimes(by_province.path) == mtimes
