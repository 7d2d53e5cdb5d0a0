"""Tests for join strategies: result equivalence, broadcast size limits and skew handling."""

import pytest
from pyspark.sql.functions import lit, nullifzero

from clearbook.errors import ReconciliationError
from clearbook.operators import broadcast
from clearbook.operators.joins import (
    STRATEGIES,
    lookup_join,
    left_join_customers,
    narrowed_lookup,
    semi_join_keys,
    anti_join_keys,
)
from clearbook.operators.reconcile import diff_totals, require_unique
from clearbook.plans.audits import count_rows_by_outcome
from clearbook.plans.skew import province_totals
from clearbook.session import session_settings
from clearbook.sizing import estimate_bytes, measure_bytes
from clearbook.sources.tables import read_table
from tests.support import (
    FIXED_PARTITIONS,
    assert_same_rows,
    make_customers_df,
    make_df,
    max_partition_fraction,
    make_transaction,
    get_physical_plan,
    make_transactions_df,
)


def read_tables(spark, data):
    names = ("skewed_transactions", "customer_master")
    return [read_table(spark, data.path, name) for name in names]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("strategy", STRATEGIES)
def test_every_strategy_matches_reference_join(spark, odd, strategy, how):
    joined_df = lookup_join(*read_tables(spark, odd), "customer_id", how, strategy)
    join_sql = f"skewed_transactions {how} JOIN customer_master USING (customer_id)"
    assert_same_rows(
        joined_df, odd.rows(f"SELECT {', '.join(joined_df.columns)} FROM {join_sql}")
    )


@pytest.mark.parametrize("strategy", ["salted", "split"])
def test_skew_joins_handle_null_and_duplicate_hot_keys(spark, strategy):
    facts_df = make_df(
        spark, "key string, n int", [(key, n) for n in range(50) for key in ("a", None)]
    )
    lookup_df = make_df(
        spark, "key string, name string", [("a", "x"), ("a", "y"), (None, "z")]
    )
    joined_df = lookup_join(facts_df, lookup_df, "key", "left", strategy, pieces=8)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))


@pytest.mark.usefixtures("no_broadcast")
def test_large_lookup_join_spreads_hot_key_across_partitions(spark, given):
    payments_df, customers_df = read_tables(spark, given)
    with session_settings(spark, FIXED_PARTITIONS):
        assert (
            max_partition_fraction(payments_df.join(customers_df, "customer_id")) > 0.55
        )
        joined_df = lookup_join(payments_df, customers_df, "customer_id")
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("strategy", ["auto", "broadcast"])
def test_lookup_is_not_broadcast_when_uncompressed_size_exceeds_limit(
    spark, given, tmp_path, monkeypatch, strategy
):
    payments_df, customers_df = read_tables(spark, given)
    padded_df = customers_df.withColumn("customer_name", lit("x" * 5_000))
    padded_df.write.parquet(f"{tmp_path}/padded")
    stored_df = spark.read.parquet(f"{tmp_path}/padded")
    monkeypatch.setattr(broadcast, "TRUSTED_ESTIMATE_BYTES", 1_000)
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 1_000_000)

    assert estimate_bytes(stored_df) < 1_000_000 < measure_bytes(stored_df)
    for lookup_df, is_broadcast in ((customers_df, True), (stored_df, False)):
        joined_df = lookup_join(
            payments_df, lookup_df, "customer_id", strategy=strategy
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_rejects_unsupported_strategies_and_join_types(spark, odd):
    with pytest.raises(ValueError, match="strategy"):
        lookup_join(*read_tables(spark, odd), "customer_id", strategy="fastest")
    with pytest.raises(ValueError, match="inner"):
        lookup_join(*read_tables(spark, odd), "customer_id", how="full")


def test_customer_with_null_name_is_mapped(spark):
    transactions_df = make_transactions_df(
        spark,
        make_transaction("T1", "C1"),
        make_transaction("T2", "c1"),
        make_transaction("T3", None),
    )
    joined_df = left_join_customers(
        transactions_df, make_customers_df(spark, ("C1", None, None))
    )
    expected = [("T1", True), ("T2", False), ("T3", False)]
    assert_same_rows(joined_df.select("transaction_id", "is_mapped"), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_large_lookup_is_filtered_to_batch_keys(spark):
    customers_df = make_customers_df(spark, ("C1",), ("C2",))
    batch_df = make_transactions_df(
        spark,
        make_transaction("T1", "C2"),
        make_transaction("T2", "C2"),
        make_transaction("T3", "C9"),
    )
    with narrowed_lookup(customers_df, batch_df, "customer_id") as filtered_df:
        assert_same_rows(filtered_df.select("customer_id"), [("C2",)])


@pytest.mark.parametrize(("times_too_large", "is_shuffled"), [(4, False), (16, True)])
def test_semi_join_shuffles_only_when_keys_far_exceed_broadcast_threshold(
    spark, times_too_large, is_shuffled
):
    df, keys_df = (
        spark.range(row_count).select(nullifzero("id").alias("id"))
        for row_count in (900, 500)
    )
    threshold = str(estimate_bytes(keys_df) // times_too_large)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "Exchange hashpartitioning"
            in get_physical_plan(semi_join_keys(df, keys_df))
        ) == is_shuffled
        assert_same_rows(semi_join_keys(df, keys_df), keys_df)
        assert_same_rows(anti_join_keys(df, keys_df), zip(range(500, 900)))


def test_reconciliation_checks_detect_duplicate_customer_keys(spark):
    transactions_df = make_transactions_df(spark, make_transaction("T1"))
    duplicate_customers_df = make_customers_df(
        spark, ("C1", "Ana", "North"), ("C1", "Ana", "South")
    )
    with pytest.raises(ReconciliationError, match="not unique.*C1"):
        require_unique(duplicate_customers_df, "customer_id")
    with pytest.raises(ReconciliationError, match="do not add up.*2025-05-01"):
        count_rows_by_outcome(transactions_df, duplicate_customers_df)
    with pytest.raises(ReconciliationError, match="count 2 payments, but 1 match"):
        province_totals(transactions_df, duplicate_customers_df)


def test_diff_totals_allows_one_cent_tolerance_per_row(spark):
    nan = float("nan")
    cases = [
        ("within", (2, 10.00), (2, 10.02), None),
        ("beyond", (2, 10.00), (2, 10.03), "AMOUNT"),
        (None, (2, 10.0), (3, 10.0), "COUNT"),
        ("both nan", (1, nan), (1, nan), None),
        ("one nan", (1, nan), (1, 1.0), "AMOUNT"),
        ("one null", (1, None), (1, 1.0), "AMOUNT"),
        ("left", (1, 1.0), None, "ONLY_BEFORE"),
        ("joined", None, (1, 1.0), "ONLY_AFTER"),
    ]
    schema = "key string, n long, total double"
    before_df = make_df(
        spark, schema, [(key, *totals) for key, totals, _, _ in cases if totals]
    )
    after_df = make_df(
        spark, schema, [(key, *totals) for key, _, totals, _ in cases if totals]
    )
    diff_df = diff_totals(before_df, after_df, "key").select("key", "diff_kind")
    assert_same_rows(
        diff_df, [(key, diff_kind) for key, _, _, diff_kind in cases if diff_kind]
    )
