"""Tests for transaction deduplication, superseded rows and version change detection."""

from pyspark.sql.functions import lit, rand

from clearbook.operators.validation import valid_rows
from clearbook.operators.versions import (
    current_versions,
    deduplicate_with_counts,
    to_signed_rows,
    superseded_rows,
    detect_version_changes,
)
from clearbook.schemas import TRANSACTION_COLUMNS
from clearbook.session import session_settings
from clearbook.sources.tables import read_table
from tests.support import (
    FIXED_PARTITIONS,
    assert_same_rows,
    max_partition_fraction,
    make_transaction,
    collect_rows,
    make_transactions_df,
)


def test_current_versions_keeps_latest_valid_version(spark):
    expected = [
        make_transaction("revised", amount=1.0, version=2),
        make_transaction("spoiled", version=0),
        make_transaction("tied", "C2", 1.0),
        make_transaction("dated", amount=1.0),
        make_transaction("undated", version=None),
        make_transaction(None, version=1),
    ]
    dropped = [
        make_transaction("revised", amount=99.0, version=1),
        make_transaction("spoiled", amount=-1.0, version=1),
        make_transaction("tied", "C1", 99.0),
        make_transaction("dated", amount=99.0, version=None),
        make_transaction(None, version=0),
        make_transaction("never valid", " "),
    ]
    assert_same_rows(
        current_versions(make_transactions_df(spark, *dropped, *expected, *expected)),
        expected,
    )


def test_current_versions_is_idempotent_and_ignores_order_and_duplicates(spark, odd):
    raw_df = read_table(spark, odd.path, "raw_transactions")
    expected = collect_rows(current_versions(raw_df))
    assert_same_rows(
        current_versions(raw_df.union(raw_df).orderBy(rand(1)).repartition(5)), expected
    )
    assert_same_rows(current_versions(current_versions(raw_df)), expected)


def test_deduplication_keeps_current_versions_and_counts_superseded_rows(spark, odd):
    raw_df = read_table(spark, odd.path, "raw_transactions")
    rows_with_counts = collect_rows(deduplicate_with_counts(valid_rows(raw_df)))
    assert_same_rows([row[:-1] for row in rows_with_counts], current_versions(raw_df))
    assert sum(row[-1] for row in rows_with_counts) == superseded_rows(raw_df).count()


def test_hot_key_duplicates_are_distributed_across_partitions(spark):
    constant_cols = [
        lit(value).alias(name)
        for name, value in zip(TRANSACTION_COLUMNS, make_transaction("T1"))
    ]
    duplicates_df = spark.range(8_000).select("id", *constant_cols)
    with session_settings(spark, FIXED_PARTITIONS):
        superseded_df = superseded_rows(duplicates_df, copy_id="id")
        assert collect_rows(superseded_df.groupBy("drop_reason").count()) == [
            ("REPEAT", 7_999)
        ]
        assert max_partition_fraction(superseded_df) < 0.25


def test_change_detection_ignores_stale_and_replayed_versions(spark):
    stored = [
        make_transaction(txn_id, version=1)
        for txn_id in ("stale", "replayed", "revised", None)
    ]
    upserts = [
        make_transaction("revised", "C2", version=2),
        make_transaction(None, version=2),
        make_transaction("new"),
    ]
    incoming = [
        make_transaction("stale", version=0),
        make_transaction("replayed", version=1),
        *upserts,
    ]
    changes_df = detect_version_changes(
        make_transactions_df(spark, *stored), make_transactions_df(spark, *incoming)
    )
    expected = [(*row, 1) for row in upserts] + [(*row, -1) for row in stored[2:]]
    assert_same_rows(to_signed_rows(changes_df), expected)
