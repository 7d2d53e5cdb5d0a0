"""Tests for shuffles and scans in physical plans when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql.functions import desc

from clearbook.operators.aggregates import direct_totals
from clearbook.operators.joins import lookup_join
from clearbook.operators.ranking import top_n_per_group
from clearbook.plans import (
    audits,
    estimates,
    explain,
    orders,
    reports,
    skew,
    topic,
    transactions,
)
from clearbook.sources.tables import read_table
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("no_broadcast")

EXPECTED_SHUFFLE_COUNTS = {
    transactions.load_transaction_files: 0,
    transactions.amounts_in_thousands: 0,
    topic.replay_topic_messages: 0,
    topic.message_lateness_profile: 0,
    audits.validation_rule_report: 0,
    transactions.distinct_customer_ids: 1,
    transactions.latest_transaction_versions: 1,
    topic.repeat_span_profile: 1,
    audits.transaction_file_quality: 1,
    audits.customer_totals_diff: 2,
    audits.batch_stream_reconciliation: 2,
    reports.status_change_matrix: 2,
    orders.orders_with_customers: 2,
    skew.skewed_customer_join: 2,
    estimates.approx_hot_keys: 2,
    audits.orphan_customer_ids: 3,
    reports.latest_transaction_per_customer: 3,
    reports.province_totals_over_threshold: 3,
    skew.hot_key_split_totals: 3,
}


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS)
def test_job_has_expected_shuffle_count_and_no_python_udfs(spark, odd, job):
    plan = get_physical_plan(job(spark, odd.path))
    assert (
        len(re.findall(r"\bExchange (?!SinglePartition)", plan))
        == EXPECTED_SHUFFLE_COUNTS[job]
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd):
    plan = get_physical_plan(transactions.amounts_in_thousands(spark, odd.path))
    assert "GreaterThan(amount,1000.0)" in plan
    assert "ReadSchema: struct<customer_id:string,amount:double>" in plan


def test_versions_are_partially_deduplicated_before_shuffle(spark, odd):
    plan = get_physical_plan(transactions.latest_transaction_versions(spark, odd.path))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_file_quality_audit_parses_csv_once(spark, odd):
    assert (
        get_physical_plan(audits.transaction_file_quality(spark, odd.path)).count(
            "from_csv("
        )
        == 1
    )


def test_filters_do_not_duplicate_json_decoding_or_validation(spark, odd):
    assert (
        get_physical_plan(topic.message_lateness_profile(spark, odd.path)).count(
            "from_json("
        )
        == 2
    )


def test_common_operations_have_expected_shuffles_broadcasts_and_sorts(spark, odd):
    transactions_df = read_table(spark, odd.path, "skewed_transactions")
    customers_df = read_table(spark, odd.path, "customer_master")
    key = "customer_id"
    for result_df, expected in [
        (transactions_df.where("amount > 1000").coalesce(2), (0, 0, False)),
        (transactions_df.repartition(8), (1, 0, False)),
        (direct_totals(transactions_df, key), (1, 0, False)),
        (direct_totals(transactions_df.repartition(8, key), key), (1, 0, False)),
        (transactions_df.select(key).distinct(), (1, 0, False)),
        (transactions_df.orderBy("amount"), (1, 0, True)),
        (top_n_per_group(transactions_df, [key], [desc("amount")], 1), (1, 0, True)),
        (
            lookup_join(transactions_df, customers_df, key, strategy="merge"),
            (2, 0, True),
        ),
        (
            lookup_join(transactions_df, customers_df, key, strategy="broadcast"),
            (0, 1, False),
        ),
    ]:
        plan = get_physical_plan(result_df)
        exchange_counts = plan.count(" Exchange "), plan.count("BroadcastExchange")
        assert (*exchange_counts, "Sort [" in plan) == expected


def test_two_stage_hot_key_aggregation_scans_once_and_reuses_exchange(spark, odd):
    totals_df = skew.skewed_customer_totals(spark, odd.path)
    totals_df.collect()
    assert (
        get_physical_plan(totals_df).count("FileScan")
        == get_physical_plan(totals_df).count("ReusedExchange")
        == 1
    )


def test_end_to_end_jobs_parse_each_input_once_and_join_once(spark, odd):
    steps = {
        row.step: row for row in explain.whole_job_plans(spark, odd.path).collect()
    }
    join_counts = {
        step: row.plan.count(") SortMergeJoin") for step, row in steps.items()
    }
    assert (
        join_counts == dict.fromkeys(steps, 1) | {"deduplication": 0}
        and len(steps) == 5
    )
    assert all(
        row.plan.count("from_csv(") == 1 + join_counts[step]
        for step, row in steps.items()
    )
    expected = odd.rows(
        f"SELECT inner_count, left_count FROM ({orders.ORDER_COUNTS_SQL})"
    )
    assert [(steps["inner join"].row_count, steps["left join"].row_count)] == expected
