"""Data quality audits and cross-table reconciliations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    nullifzero,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from clearbook.functions import money
from clearbook.functions.rules import ALL_RULES
from clearbook.functions.text import is_blank
from clearbook.operators.joins import lookup_join
from clearbook.operators.reconcile import filter_mismatched_totals, require_empty
from clearbook.operators.skew import count_rows_per_key
from clearbook.operators.validation import count_rule_failures, is_valid
from clearbook.operators.versions import (
    VERSION_ORDER,
    current_versions_by_source,
    current_versions,
)
from clearbook.plans import sql
from clearbook.schemas import CUSTOMER_DETAILS
from clearbook.scratch import materialize
from clearbook.sources.messages import decode_messages
from clearbook.sources.tables import (
    read_customer_export,
    read_table,
    read_transaction_export,
)

OUTCOMES = ("error_count", "superseded_count", "mapped_count", "unmapped_count")
RECONCILED_FIELDS = ("customer_id", "amount", "status", "updated_at")


def count_rows_by_outcome(raw_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the invalid, superseded, mapped and unmapped raw rows for each order date.

    Mapped rows are counted as the join would output them. If a duplicate customer id causes join
    fan-out, the four counts exceed the raw count and this raises an error.
    """
    raw_counts_df = raw_df.groupBy("order_date").agg(
        count("*").alias("raw_count"),
        count_if(~is_valid()).alias("error_count"),
        count_if(is_valid()).alias("superseded_count"),
    )
    current_df = current_versions(raw_df, ["customer_id", "order_date"])
    key_counts_df = count_rows_per_key(
        customers.select("customer_id"), "customer_id", "records"
    )
    current_counts_df = lookup_join(
        current_df, key_counts_df, "customer_id", "left", keys_like=raw_df
    ).select(
        "order_date",
        # Every valid row was counted as superseded above, so subtract the current versions.
        lit(-1).alias("superseded_count"),
        col("records").alias("mapped_count"),
        when(isnull("records"), 1).alias("unmapped_count"),
    )
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("raw_count", *OUTCOMES))
    union_df = raw_counts_df.unionByName(current_counts_df, allowMissingColumns=True)
    daily_counts_df = materialize(union_df.groupBy("order_date").agg(*sums))
    mismatched_df = daily_counts_df.filter(col("raw_count") != sum(map(col, OUTCOMES)))
    require_empty(mismatched_df, "The outcomes of a day do not add up to its raw rows")
    return daily_counts_df


def row_conservation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every raw row, day by day, and fail if one is lost or multiplied."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return count_rows_by_outcome(raw_df, read_table(spark, data_dir, "customer_master"))


def validation_rule_report(
    spark: SparkSession, data_dir: str, rules: Sequence[str] = ALL_RULES
) -> DataFrame:
    """Count the raw rows that fail each rule, to assess a stricter rule before enabling it."""
    return count_rule_failures(read_table(spark, data_dir, "raw_transactions"), rules)


def orphan_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer ids missing from the customer table, with their transaction totals."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    customer_totals_df = (
        current_versions(raw_df, ["customer_id", "amount", "transaction_time"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("row_count"),
            money.total().alias("total_amount"),
            F.min("transaction_time").alias("first_time"),
            F.max("transaction_time").alias("last_time"),
        )
    )
    return customer_totals_df.join(
        read_table(spark, data_dir, "customer_master"), "customer_id", "left_anti"
    )


def near_miss_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan customer ids that differ from a known id only by case or surrounding spaces.

    Their transactions need a corrected id rather than a new customer. If several customers match,
    `candidate_count` reports how many and the smallest id is suggested.
    """
    normalized_id = upper(trim("customer_id")).alias("plain_id")
    candidates_df = (
        read_table(spark, data_dir, "customer_master")
        .groupBy(normalized_id)
        .agg(
            F.min("customer_id").alias("suggested_id"),
            count("*").alias("candidate_count"),
        )
    )
    orphans_df = orphan_customer_ids(spark, data_dir)
    normalized_df = orphans_df.select(
        normalized_id, "customer_id", "row_count", "total_amount"
    )
    return normalized_df.join(candidates_df, "plain_id").drop("plain_id")


def transaction_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and invalid records per transaction file, to detect bad exports.

    `malformed_valid_count` is the number of malformed records that still pass validation.
    """
    is_malformed = col("is_malformed")
    return (
        read_transaction_export(spark, data_dir)
        .groupBy("file_name")
        .agg(
            count("*").alias("record_count"),
            count_if(is_malformed).alias("malformed_count"),
            count_if(~is_valid()).alias("invalid_count"),
            count_if(is_malformed & is_valid()).alias("malformed_valid_count"),
        )
    )


def customer_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the customer export and the extra rows they would add to a join."""
    duplicates_df = (
        read_customer_export(spark, data_dir)
        .filter(~is_blank("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("record_count"),
            count_distinct(struct(*CUSTOMER_DETAILS)).alias("variant_count"),
        )
        .filter(col("record_count") > 1)
    )
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return (
        duplicates_df.join(
            count_rows_per_key(raw_df, "customer_id", "transaction_rows"),
            "customer_id",
            "left",
        )
        .fillna({"transaction_rows": 0})
        .withColumn(
            "extra_join_rows", col("transaction_rows") * (col("record_count") - 1)
        )
    )


def customer_totals_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose totals differ before and after the next delivery.

    Both sets of totals share one deduplication and one aggregation.
    """
    versions_df = current_versions_by_source(
        ["customer_id", "amount"],
        before=read_table(spark, data_dir, "raw_transactions"),
        delivered=read_table(spark, data_dir, "transaction_updates"),
    ).withColumn("after", greatest("before", "delivered"))
    customer_ids = array_distinct(array("before.customer_id", "after.customer_id"))
    exploded_df = versions_df.select(
        explode(customer_ids).alias("customer_id"), "before", "after"
    )
    sides = ("before", "after")
    amounts = {
        side: when(
            col(f"{side}.customer_id") == col("customer_id"), col(f"{side}.amount")
        )
        for side in sides
    }
    totals_df = (
        exploded_df.dropna(subset="customer_id")
        .withColumns(amounts)
        .groupBy("customer_id")
        .agg(
            *(nullifzero(count(side)).alias(f"n_{side}") for side in sides),
            *(money.total(side).alias(f"total_{side}") for side in sides),
        )
    )
    return filter_mismatched_totals(totals_df).select(
        "customer_id", "diff_kind", *totals_df.columns[1:]
    )


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, mismatched, batch-only and stream-only transactions for each day."""
    versions_df = current_versions_by_source(
        VERSION_ORDER,
        batch=read_table(spark, data_dir, "raw_transactions"),
        stream=decode_messages(read_table(spark, data_dir, "topic_messages")),
    )
    batch, stream = col("batch"), col("stream")
    in_both = batch.isNotNull() & stream.isNotNull()
    compared_fields = [
        struct(*(source[name] for name in RECONCILED_FIELDS))
        for source in (batch, stream)
    ]
    fields_match = compared_fields[0].eqNullSafe(compared_fields[1])
    return versions_df.groupBy(
        coalesce(batch, stream)["order_date"].alias("order_date")
    ).agg(
        count_if(in_both & fields_match).alias("same_count"),
        count_if(in_both & ~fields_match).alias("different_count"),
        count_if(stream.isNull()).alias("batch_only_count"),
        count_if(batch.isNull()).alias("stream_only_count"),
    )


ROWS_BY_OUTCOME_SQL = f"""
WITH outcomes AS (
    SELECT order_date, 'error' AS outcome FROM raw_transactions WHERE {sql.VALID} IS NOT TRUE
    UNION ALL
    SELECT order_date, CASE WHEN newness > 1 THEN 'superseded'
        WHEN c.customer_id IS NULL THEN 'unmapped' ELSE 'mapped' END
    FROM {sql.rank_versions("raw_transactions")} LEFT JOIN customer_master c USING (customer_id)
)
SELECT order_date, count(*) AS raw_count,
    count(*) FILTER (outcome = 'error') AS error_count,
    count(*) FILTER (outcome = 'superseded') AS superseded_count,
    count(*) FILTER (outcome = 'mapped') AS mapped_count,
    count(*) FILTER (outcome = 'unmapped') AS unmapped_count
FROM outcomes GROUP BY order_date
"""

_RULE_CONDITIONS = {
    "MISSING_CUSTOMER_ID": sql.MISSING_CUSTOMER,
    "INVALID_AMOUNT": sql.INVALID_AMOUNT,
    "NON_FINITE_AMOUNT": "NOT isfinite(amount)",
    "MISSING_TRANSACTION_ID": "coalesce(trim(transaction_id, ' '), '') = ''",
    "UNKNOWN_STATUS": "coalesce(status, '') NOT IN ('SUCCESS', 'FAILED', 'PENDING')",
    "INVALID_TIMESTAMP": "transaction_time IS NULL OR updated_at IS NULL",
    "ORDER_DATE_MISMATCH": f"coalesce(order_date, '') <> {sql.utc_date('transaction_time')}::TEXT",
}

RULE_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, count(*) FILTER ({condition}) AS failed_rows,
        count(*) AS total_rows, failed_rows / nullif(total_rows, 0) AS failed_share
    FROM raw_transactions""" for name, condition in _RULE_CONDITIONS.items()
)

ORPHAN_CUSTOMERS_SQL = f"""
SELECT customer_id, count(*) AS row_count, {sql.TOTAL} AS total_amount,
    min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM {sql.CURRENT} ANTI JOIN customer_master USING (customer_id) GROUP BY customer_id
"""

NEAR_MISS_IDS_SQL = f"""
SELECT o.customer_id, row_count, total_amount, min(c.customer_id) AS suggested_id,
    count(*) AS candidate_count
FROM ({ORPHAN_CUSTOMERS_SQL}) o
JOIN customer_master c ON upper(trim(o.customer_id, ' ')) = upper(trim(c.customer_id, ' '))
GROUP BY ALL
"""

FILE_QUALITY_SQL = f"""
SELECT file_name, count(*) AS record_count, count(*) FILTER (is_malformed) AS malformed_count,
    count(*) FILTER ({sql.VALID} IS NOT TRUE) AS invalid_count,
    count(*) FILTER (is_malformed AND {sql.VALID}) AS malformed_valid_count
FROM {sql.TRANSACTION_RECORDS} GROUP BY file_name
"""

DUPLICATE_CUSTOMER_KEYS_SQL = f"""
SELECT r.*, coalesce(n, 0) AS transaction_rows,
    coalesce(n, 0) * (record_count - 1) AS extra_join_rows
FROM (SELECT customer_id, count(*) AS record_count,
        count(DISTINCT (customer_name, province, created_at)) AS variant_count
    FROM {sql.CUSTOMER_RECORDS} WHERE NOT {sql.MISSING_CUSTOMER}
    GROUP BY customer_id HAVING count(*) > 1) r
LEFT JOIN (SELECT customer_id, count(*) AS n FROM raw_transactions GROUP BY ALL) USING (customer_id)
"""

CUSTOMER_TOTALS_DIFF_SQL = f"""
SELECT customer_id,
    CASE WHEN n_after IS NULL THEN 'ONLY_BEFORE' WHEN n_before IS NULL THEN 'ONLY_AFTER'
        WHEN n_before <> n_after THEN 'COUNT'
        WHEN total_before <> total_after
            AND abs(round(total_before * 100) - round(total_after * 100)) > n_before THEN 'AMOUNT'
    END AS diff_kind, n_before, n_after, total_before, total_after
FROM (SELECT customer_id, count(*) AS n_before, {sql.TOTAL} AS total_before
    FROM {sql.CURRENT} GROUP BY customer_id)
FULL JOIN (SELECT customer_id, count(*) AS n_after, {sql.TOTAL} AS total_after
    FROM {sql.CURRENT_AFTER_UPDATES} GROUP BY customer_id) USING (customer_id)
WHERE diff_kind IS NOT NULL
"""

BATCH_STREAM_RECONCILIATION_SQL = f"""
SELECT order_date, count(*) FILTER (outcome = 'same') AS same_count,
    count(*) FILTER (outcome = 'different') AS different_count,
    count(*) FILTER (outcome = 'batch') AS batch_only_count,
    count(*) FILTER (outcome = 'stream') AS stream_only_count
FROM (SELECT CASE WHEN b.amount IS NULL THEN s.order_date ELSE b.order_date END AS order_date,
        CASE WHEN s.amount IS NULL THEN 'batch' WHEN b.amount IS NULL THEN 'stream'
            WHEN (b.customer_id, b.amount, b.status, b.updated_at) IS DISTINCT FROM
                (s.customer_id, s.amount, s.status, s.updated_at) THEN 'different'
            ELSE 'same' END AS outcome
    FROM {sql.CURRENT} b FULL JOIN {sql.current(sql.MESSAGES)} s
        ON b.transaction_id IS NOT DISTINCT FROM s.transaction_id)
GROUP BY order_date
"""
