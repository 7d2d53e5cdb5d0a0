"""Tests for incremental merges: idempotency, crash recovery and multi-commit histories."""

import math

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import explode, lit, sequence

from clearbook.plans import customers, deliveries, sql
from clearbook.plans.etl import (
    UNMAPPED_OUTPUT,
    VALID_OUTPUT,
    VALID_TRANSACTION,
    run_etl,
)
from clearbook.schemas import TRANSACTION_COLUMNS
from clearbook.sources import buckets
from clearbook.sources.day_store import DatePartitionedStore
from clearbook.sources.numbered import KeyedTable, NumberedFolders
from clearbook.sources.parquet import read_parquet
from clearbook.sources.stores import StoredTotals, TransactionStore
from tests.support import (
    assert_same_rows,
    crash_after,
    make_customers_df,
    get_file_mtimes,
    make_df,
    make_transaction,
    collect_rows,
    shuffled_rows,
    read_parquet_rows,
    make_transactions_df,
)


def test_keyed_table_reads_each_commit_across_snapshots(spark, tmp_path):
    schema = "key string, commit int"
    table = KeyedTable(
        spark, str(tmp_path), make_df(spark, schema, []).schema, ["key"], 2
    )
    states = [{}]
    for commit, keys in enumerate([["a", None], ["b"], [None], [], ["a", "c"], ["b"]]):
        changes = dict.fromkeys(keys, commit)
        table.upsert(make_df(spark, schema, changes.items()), commit)
        states.append(states[-1] | changes)
    for commit, state in enumerate(states, start=-1):
        assert_same_rows(table.read(as_of=commit), state.items())

    active_files = table.read().inputFiles() + table.read(as_of=4).inputFiles()
    obsolete = table.obsolete_folders()
    assert obsolete and not any(
        f"{folder}/" in file for folder in obsolete for file in active_files
    )


def test_read_skips_uncommitted_batches(spark, tmp_path):
    folders = NumberedFolders(spark, str(tmp_path))
    df = make_df(spark, "n int", [(7,)])
    folders.write(df, 0)
    folders.write(df, 1)
    (tmp_path / "batch_id=1" / "_SUCCESS").unlink()
    assert_same_rows(folders.read(df.schema), [(7, 0)])


def test_transaction_upsert_is_idempotent(spark, odd, tmp_path):
    deliveries.upsert_transaction_updates(spark, odd.path, str(tmp_path))
    rerun_df = deliveries.upsert_transaction_updates(spark, odd.path, str(tmp_path))
    assert_same_rows(
        rerun_df, odd.rows(f"SELECT *, 'UNCHANGED' FROM {sql.CURRENT_AFTER_UPDATES}")
    )
    invalid_sql = f"SELECT *, {sql.ERROR_REASON} FROM transaction_updates WHERE {sql.VALID} IS NOT TRUE"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/error_records"), odd.rows(invalid_sql)
    )


def test_uncommitted_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    store = TransactionStore(spark, str(tmp_path))
    old = make_transaction("T1")
    new = make_transaction("T1", version=1)
    store.merge(make_transactions_df(spark, old))
    store.merge(make_transactions_df(spark, new))
    (tmp_path / "changes=1" / "_SUCCESS").unlink()
    assert_same_rows(store.read(), [old])
    assert store.merge(make_transactions_df(spark, new)) == 1
    assert_same_rows(store.read(), [new])


@pytest.mark.usefixtures("no_broadcast")
def test_small_merges_do_not_shuffle_or_rewrite_large_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "SMALLEST_TASK_BYTES", 100_000)
    store = TransactionStore(spark, f"{tmp_path}/it's 100% odd")
    ids = explode(sequence(lit(1), lit(20_000)).cast("array<string>"))
    make_transactions_df(spark, make_transaction(None)).withColumn(
        "transaction_id", ids
    ).write.parquet(f"{tmp_path}/first")
    store.merge(spark.read.parquet(f"{tmp_path}/first"))
    initial_mtimes = get_file_mtimes(store.table.path)
    assert len(initial_mtimes) > 1
    for commit in range(1, 18):
        delivery = [
            make_transaction(txn_id, version=commit)
            for txn_id in ("1", str(commit + 1), None)
        ]
        with shuffled_rows(spark) as shuffle_counts:
            store.merge(make_transactions_df(spark, *delivery), commit)
        assert 0 < sum(shuffle_counts) < 200

    mtimes = get_file_mtimes(store.table.path)
    assert initial_mtimes.items() <= mtimes.items()
    assert any(file.parent.name == "snapshot=16" for file in mtimes)
    assert (
        sum(len(read_parquet_rows(file)) for file in mtimes.keys() - initial_mtimes)
        < 100
    )
    updated_rows = [
        make_transaction("1", version=17),
        make_transaction(None, version=17),
    ]
    updated_rows += [make_transaction(str(n + 1), version=n) for n in range(1, 18)]
    assert_same_rows(
        store.read(),
        updated_rows + [make_transaction(str(n)) for n in range(19, 20_001)],
    )


def test_last_number_uses_numeric_not_lexicographic_order(spark, tmp_path):
    folders = NumberedFolders(spark, str(tmp_path))
    assert folders.last_number() == -1
    for batch_id in (9, 10, 11):
        folders.write(spark.range(1), batch_id)
    assert folders.last_number() == 11


def test_refresh_rewrites_totals_only_for_affected_customers(spark, tmp_path):
    store = TransactionStore(spark, f"{tmp_path}/transactions")
    totals = StoredTotals(store, f"{tmp_path}/totals", "customer_id")
    initial_rows = [
        make_transaction("T1", "calm"),
        make_transaction("T2", "leaves"),
        make_transaction("T3", "heals", math.nan),
    ]
    delivery = [
        make_transaction("T2", "heals", 0.1, version=1),
        make_transaction("T3", "heals", 0.2, version=1),
    ]
    for rows in (initial_rows, delivery, delivery):
        store.merge(make_transactions_df(spark, *rows))
        totals.refresh()
    totals.refresh()
    stored_df = totals.read().select(
        "customer_id", "row_count", "total_amount", "last_commit"
    )
    assert sorted(collect_rows(stored_df)) == [
        ("calm", 1, 10.0, 0),
        ("heals", 2, 0.3, 1),
    ]


@pytest.fixture
def day_store(spark, tmp_path):
    store = DatePartitionedStore(spark, f"{tmp_path}/days")
    dates_by_id = {
        "T1": "2025-05-01",
        "T2": "2025-05-02",
        "T3": "2025-05-03",
        "T4": "2025-05-03",
    }
    store.open(
        make_transactions_df(
            spark,
            *(make_transaction(txn_id, day=day) for txn_id, day in dates_by_id.items()),
        )
    )
    return store


MOVED_TRANSACTION = make_transaction("T2", version=1, day="2025-05-03")
EXPECTED_AFTER_MOVE = [
    make_transaction("T1"),
    MOVED_TRANSACTION,
    make_transaction("T3", day=MOVED_TRANSACTION[-1]),
    make_transaction("T4", day=MOVED_TRANSACTION[-1]),
]


def test_merge_rewrites_only_changed_date_partitions(spark, day_store):
    unaffected_mtimes = get_file_mtimes(f"{day_store.path}/order_day=2025-05-01")
    delivery_df = make_transactions_df(spark, MOVED_TRANSACTION, make_transaction("T1"))
    assert_same_rows(day_store.merge(delivery_df), [("2025-05-02",), ("2025-05-03",)])
    assert_same_rows(
        spark.read.parquet(day_store.path).select(*TRANSACTION_COLUMNS),
        EXPECTED_AFTER_MOVE,
    )

    mtimes = get_file_mtimes(day_store.path)
    assert unaffected_mtimes and unaffected_mtimes.items() <= mtimes.items()
    assert day_store.merge(delivery_df).isEmpty()
    assert get_file_mtimes(day_store.path) == mtimes


@pytest.mark.usefixtures("no_broadcast")
def test_merge_reads_only_ids_from_unaffected_partitions(spark, day_store):
    # Write a synthetic file with an incompatible amount type so any read of that column fails.
    incompatible_df = make_df(
        spark, "transaction_id string, amount string", [("T1", "ten")]
    )
    incompatible_df.write.parquet(
        f"{day_store.path}/order_day=2025-05-01", mode="overwrite"
    )
    changed_dates_df = day_store.merge(make_transactions_df(spark, MOVED_TRANSACTION))
    assert_same_rows(changed_dates_df, [("2025-05-02",), ("2025-05-03",)])


@pytest.mark.parametrize("writes", [1, 2, 3, 4, 5, 6])
def test_retry_completes_interrupted_partition_rewrite(spark, day_store, writes):
    with crash_after(DataFrameWriter, "parquet", writes):
        day_store.merge(make_transactions_df(spark, MOVED_TRANSACTION))
    day_store.merge(make_transactions_df(spark, MOVED_TRANSACTION))
    assert_same_rows(day_store.read().select(*TRANSACTION_COLUMNS), EXPECTED_AFTER_MOVE)


def test_rewrite_changed_days_is_noop_on_rerun(spark, odd, tmp_path):
    first_run_rows = deliveries.rewrite_changed_days(
        spark, odd.path, str(tmp_path)
    ).collect()
    rerun_df = deliveries.rewrite_changed_days(spark, odd.path, str(tmp_path))
    expected = [
        (day, count, count, amount, False)
        for day, _, count, amount, _ in first_run_rows
        if count
    ]
    assert_same_rows(rerun_df, expected)


def test_customer_upsert_is_idempotent(spark, odd, tmp_path):
    merged_rows = collect_rows(
        customers.upsert_customer_files(spark, odd.path, str(tmp_path))
    )
    mtimes = get_file_mtimes(tmp_path / "customers")
    rerun_df = customers.upsert_customer_files(spark, odd.path, str(tmp_path))

    assert {row.change_kind for row in rerun_df.collect()} == {"UNCHANGED", "KEPT"}
    assert get_file_mtimes(tmp_path / "customers") == mtimes
    stored_df = customers.customer_table(spark, str(tmp_path)).read()
    assert_same_rows(stored_df, [row[:-1] for row in merged_rows])
    missing_id_count = odd.value(
        f"SELECT count(*) FROM {sql.CUSTOMER_RECORDS} WHERE {sql.MISSING_CUSTOMER}"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/error_records").count() == missing_id_count > 0
    )


def test_retry_unmapped_adds_transactions_exactly_once_after_crash(spark, tmp_path):
    rows = [
        make_transaction("T1", "C1"),
        make_transaction("T2", "C2"),
        make_transaction(None, "C2"),
        make_transaction("T4", "C3"),
    ]
    run_etl(
        make_transactions_df(spark, *rows),
        make_customers_df(spark, ("C1", "Ana", "N")),
        str(tmp_path),
    )
    new_customers_df = make_customers_df(spark, ("C2", "Bo", "S"))
    with crash_after(customers, "write_parquet"):
        customers.retry_unmapped(str(tmp_path), new_customers_df)
    customers.retry_unmapped(str(tmp_path), new_customers_df)

    valid_df = read_parquet(spark, f"{tmp_path}/{VALID_OUTPUT}", VALID_TRANSACTION)
    expected = [("T1", "N"), ("T2", "S"), (None, "S")]
    assert_same_rows(valid_df.select("transaction_id", "province"), expected)
    unmapped_df = spark.read.parquet(f"{tmp_path}/{UNMAPPED_OUTPUT}")
    assert_same_rows(unmapped_df.select("transaction_id"), [("T4",)])
