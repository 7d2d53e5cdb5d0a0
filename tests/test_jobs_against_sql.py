"""Test that every job expressible in SQL returns exactly the same rows as its reference query."""

import pytest

from clearbook.plans import (
    audits,
    customers,
    deliveries,
    etl,
    exports,
    file_stream,
    follow_up,
    orders,
    reports,
    skew,
    streams,
    topic,
    transactions,
    tuning,
)
from tests.support import assert_matches_sql

JOBS = [
    (etl.batch_etl_run, etl.ETL_OUTPUT_TOTALS_SQL),
    (orders.order_join_reconciliation, orders.ORDER_COUNTS_SQL),
    (orders.orders_with_customers, orders.ORDERS_WITH_CUSTOMERS_SQL),
    (orders.mapped_orders, orders.MAPPED_ORDERS_SQL),
    (orders.unmapped_orders, orders.UNMAPPED_ORDERS_SQL),
    (transactions.load_transaction_files, transactions.LOADED_TRANSACTIONS_SQL),
    (transactions.error_records, transactions.ERROR_RECORDS_SQL),
    (transactions.latest_transaction_versions, transactions.LATEST_VERSIONS_SQL),
    (transactions.superseded_versions, transactions.SUPERSEDED_VERSIONS_SQL),
    (transactions.valid_transactions_by_province, transactions.VALID_BY_PROVINCE_SQL),
    (transactions.unmapped_transactions, transactions.UNMAPPED_TRANSACTIONS_SQL),
    (transactions.distinct_customer_ids, transactions.DISTINCT_CUSTOMER_IDS_SQL),
    (transactions.amounts_in_thousands, transactions.AMOUNTS_IN_THOUSANDS_SQL),
    (reports.customer_summary, reports.CUSTOMER_SUMMARY_SQL),
    (reports.latest_transaction_per_customer, reports.LATEST_PER_CUSTOMER_SQL),
    (reports.top_customers_by_province, reports.TOP_CUSTOMERS_SQL),
    (reports.daily_province_report, reports.DAILY_PROVINCE_SQL),
    (reports.province_totals_over_threshold, reports.PROVINCES_OVER_THRESHOLD_SQL),
    (reports.status_change_matrix, reports.STATUS_CHANGES_SQL),
    (audits.row_conservation_by_day, audits.ROWS_BY_OUTCOME_SQL),
    (audits.validation_rule_report, audits.RULE_FAILURES_SQL),
    (audits.transaction_file_quality, audits.FILE_QUALITY_SQL),
    (audits.orphan_customer_ids, audits.ORPHAN_CUSTOMERS_SQL),
    (audits.near_miss_customer_ids, audits.NEAR_MISS_IDS_SQL),
    (audits.customer_key_audit, audits.DUPLICATE_CUSTOMER_KEYS_SQL),
    (audits.customer_totals_diff, audits.CUSTOMER_TOTALS_DIFF_SQL),
    (audits.batch_stream_reconciliation, audits.BATCH_STREAM_RECONCILIATION_SQL),
    (deliveries.upsert_transaction_updates, deliveries.MERGED_TRANSACTIONS_SQL),
    (deliveries.refresh_customer_totals, deliveries.REFRESHED_TOTALS_SQL),
    (deliveries.rewrite_changed_days, deliveries.REWRITTEN_DATE_PARTITIONS_SQL),
    (customers.upsert_customer_files, customers.MERGED_CUSTOMERS_SQL),
    (customers.remap_unmapped_transactions, customers.RETRIED_TRANSACTIONS_SQL),
    (skew.hot_customer_keys, skew.HOT_CUSTOMERS_SQL),
    (skew.skewed_customer_totals, skew.CUSTOMER_TOTALS_SQL),
    (skew.skewed_customer_join, skew.ENRICHED_PAYMENTS_SQL),
    (skew.skewed_province_totals, skew.PROVINCE_TOTALS_SQL),
    (skew.amount_rank_in_customer, skew.AMOUNT_RANKS_SQL),
    (skew.hot_key_split_totals, skew.ROUTE_TOTALS_SQL),
    (tuning.join_control_totals, tuning.CONTROL_TOTALS_SQL),
    (tuning.shared_totals_reports, tuning.TOTALS_REPORTS_SQL),
    (exports.write_by_order_date, exports.DATE_PARTITIONS_SQL),
    (exports.compact_landed_messages, exports.COMPACTED_DAYS_SQL),
    (exports.date_range_report, exports.WEEK_TOTALS_SQL),
    (exports.amount_sorted_export, exports.AMOUNT_POSITIONS_SQL),
    (topic.replay_topic_messages, topic.FLAGGED_MESSAGES_SQL),
    (topic.topic_offset_audit, topic.OFFSET_AUDIT_SQL),
    (topic.message_lateness_profile, topic.LATENESS_SQL),
    (topic.repeat_span_profile, topic.DUPLICATE_SPANS_SQL),
    (streams.stream_valid_transactions, streams.VALID_MESSAGES_SQL),
    (streams.stream_dead_letters, streams.DEAD_LETTERS_SQL),
    (streams.stream_enrich_customers, streams.ENRICHED_MESSAGES_SQL),
    (streams.stream_status_totals_update, streams.STATUS_TOTALS_SQL),
    (streams.stream_status_totals_complete, streams.STATUS_TOTALS_SQL),
    (streams.stream_top_customers_by_province, streams.STREAMED_RANKING_SQL),
    (streams.stream_hourly_status_totals, streams.HOURLY_TOTALS_SQL),
    (streams.stream_first_seen_transactions, streams.FIRST_SEEN_SQL),
    (streams.stream_latest_version_upsert, streams.STREAMED_VERSIONS_SQL),
    (streams.stream_corrected_status_totals, streams.CORRECTED_TOTALS_SQL),
    (streams.stream_status_snapshots, streams.STATUS_HISTORY_SQL),
    (streams.stream_from_latest, streams.LATER_MESSAGES_SQL),
    (streams.stream_restart_recovery, streams.ROWS_PER_RUN_SQL),
    (file_stream.files_to_stream_run, file_stream.RECORD_OUTCOMES_SQL),
    (follow_up.delivery_etl_run, follow_up.OUTPUTS_AFTER_DELIVERY_SQL),
    (customers.relocate_moved_customers, customers.UPDATED_PROVINCE_PARTITIONS_SQL),
    (exports.folder_column_profile, exports.PARTITION_SIZES_SQL),
]


@pytest.mark.parametrize(
    ("job", "statement"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)
def test_job_matches_reference_sql(spark, data, job, statement):
    assert_matches_sql(job(spark, data.path), data.db, statement)
