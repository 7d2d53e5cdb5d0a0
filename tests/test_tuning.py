"""Tests for the tuning cost reports, the skew load test and the synthetic load tables."""

import math
from collections import Counter

import pytest

from clearbook.errors import ReconciliationError
from clearbook.operators import broadcast, joins
from clearbook.plans import load_test, tuning
from clearbook.sources import synthetic
from tests.support import assert_same_rows, collect_rows


def test_variants_have_equal_row_counts_and_expected_shuffle_costs(spark, data):
    report = tuning.tuning_cost_comparison(spark, data.path).collect()
    cost = {(row.comparison, row.variant): row for row in report}
    join_sql = "skewed_transactions JOIN customer_master USING (customer_id)"
    matched_count = data.value(f"SELECT count(*) FROM {join_sql}")
    group_count = len(data.rows("SELECT DISTINCT customer_id FROM skewed_transactions"))

    by_strategy = {
        name: row for row in report[1:-4] for name in row.requested_as.split(",")
    }
    assert [by_strategy[name].result_rows for name in tuning.STRATEGIES] == [
        matched_count
    ] * 5
    assert (
        cost["totals", "direct"].result_rows
        == cost["totals", "salted"].result_rows
        == group_count
    )
    cached = cost["three reports", "cached"]
    recomputed = cost["three reports", "recomputed"]
    assert cached.result_rows == recomputed.result_rows
    if matched_count:
        assert cost["join", "broadcast"].shuffled_rows == 0
        assert (
            cost["join", "split"].shuffled_rows
            < matched_count
            < cost["join", "merge"].shuffled_rows
        )
        assert cost["join", "no remedy (not run)"].largest_task_rows > matched_count / 2
        assert (
            cost["totals", "salted"].shuffled_rows
            < cost["totals", "direct"].shuffled_rows + 50
        )
        assert cached.shuffled_rows < recomputed.shuffled_rows


def test_reports_fallback_strategy_when_lookup_exceeds_broadcast_limit(
    spark, given, monkeypatch
):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 1)
    report_df = tuning.tuning_cost_comparison(spark, given.path).filter(
        "requested_as is not null"
    )
    expected = [
        ("salted", "auto,broadcast,salted"),
        ("merge", "merge"),
        ("split", "split"),
    ]
    assert_same_rows(report_df.select("variant", "requested_as"), expected)


def test_control_totals_find_hot_keys_once_and_detect_dropped_rows(
    spark, given, monkeypatch
):
    original_find = joins.find_hot_keys
    original_join = joins._salted_join
    calls = Counter()

    def find_hot_keys_spy(*args):
        calls["find"] += 1
        return original_find(*args)

    def lossy_join(*args):
        calls["salted"] += 1
        return original_join(*args).limit(5)

    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "find_hot_keys", find_hot_keys_spy)
    monkeypatch.setattr(joins, "_salted_join", lossy_join)
    assert (
        tuning.join_control_totals(spark, given.path).first().strategies_agree is False
    )
    assert calls == {"find": 1, "salted": 1}


def test_load_test_reports_metrics_for_each_scenario(spark, data):
    results = {
        row.scenario: row
        for row in load_test.skew_load_test_run(spark, data.path).collect()
    }
    num_customers = data.value("SELECT count(*) FROM customer_master")
    metrics_sql = "SELECT coalesce(sum(n), 0), sum(total), coalesce(max(n), 0)"
    totals_sql = "SELECT count(*) n, sum(amount) total FROM skewed_transactions"
    even_sql = f"{totals_sql} GROUP BY (transaction_id % {num_customers} + {num_customers}) % {num_customers}"
    matched_sql = (
        f"{totals_sql} JOIN customer_master USING (customer_id) GROUP BY customer_id"
    )
    assert set(results) == {"EVEN", "SKEWED", "SPREAD", "ADAPTIVE"}
    for scenario, row in results.items():
        per_customer_sql = even_sql if scenario == "EVEN" else matched_sql
        assert_same_rows(
            [row[1:4]], data.rows(f"{metrics_sql} FROM ({per_customer_sql})")
        )
    assert results["SKEWED"].largest_task_rows >= results["SKEWED"].hottest_key_rows


def test_both_skew_mitigations_split_hot_key(spark, monkeypatch):
    synthetic_df = synthetic.synthetic_payments(spark, 100_000, 1_000)
    payments_df = synthetic_df.drop("customer_id").withColumnRenamed(
        "skewed_customer_id", "customer_id"
    )
    customers_df = synthetic.synthetic_customers(spark, 1_000)
    even, skewed, *mitigations = load_test.skew_load_test(
        payments_df, customers_df, 8, 8, 200_000
    ).collect()
    assert even.largest_task_rows < 20_000 and skewed.largest_task_rows > 60_000
    assert not skewed.hottest_key_was_split
    for mitigation in mitigations:
        assert (
            mitigation.hottest_key_was_split and mitigation.largest_task_rows < 40_000
        )

    original_join = load_test._in_pieces
    monkeypatch.setattr(
        load_test, "_in_pieces", lambda *args: original_join(*args).limit(5)
    )
    with pytest.raises(ReconciliationError, match="SPREAD"):
        load_test.skew_load_test(payments_df, customers_df)


def test_load_table_has_expected_values_and_distributions(spark, data):
    rows = sorted(collect_rows(tuning.synthetic_load_table(spark, data.path)))
    row_count = data.value("SELECT count(*) FROM skewed_transactions")
    statuses = ("SUCCESS", "FAILED", "PENDING")
    expected = [
        (n, f"C{n * 7919 % 20_000:05}", statuses[n % 3]) for n in range(row_count)
    ]
    assert [
        (txn_id, even_key, status) for txn_id, even_key, _, _, status in rows
    ] == expected
    assert all(
        skewed_key in (even_key, "C00000") for _, even_key, skewed_key, _, _ in rows
    )

    amounts = [row[3] for row in rows]
    assert all(10_000 <= amount < 5_010_000 for amount in amounts)
    assert abs(sum(amounts) - 2_510_000 * row_count) <= 9_000_000 * math.sqrt(row_count)
    assert abs(
        sum(row[2] == "C00000" for row in rows) - 0.6 * row_count
    ) <= 3 * math.sqrt(row_count)


def test_load_table_is_independent_of_partitioning(spark, monkeypatch):
    expected = collect_rows(synthetic.synthetic_payments(spark, 1_000))
    monkeypatch.setattr(synthetic, "ROWS_PER_TASK", 13)
    assert_same_rows(synthetic.synthetic_payments(spark, 1_000), expected)


def test_load_table_is_written_with_matching_customers(spark, odd, tmp_path):
    payments_df = tuning.synthetic_load_table(
        spark, odd.path, str(tmp_path), rows=20_000
    )
    customers_df = spark.read.parquet(f"{tmp_path}/customers")
    assert_same_rows(
        payments_df.select("customer_id"), customers_df.select("customer_id")
    )
    assert (
        list(Counter(collect_rows(customers_df.select("province"))).values())
        == [4_000] * 5
    )
