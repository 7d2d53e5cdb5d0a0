"""Business reports that aggregate transactions by customer, province and status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from clearbook.functions import money
from clearbook.operators.aggregates import (
    ACTIVITY_COLUMNS,
    activity_aggregates,
    roll_up_totals,
    direct_totals,
    latest_transaction_aggregates,
    join_customer_details,
    top_customers,
)
from clearbook.operators.versions import current_versions, first_and_current_versions
from clearbook.plans import sql
from clearbook.scratch import new_folder
from clearbook.sources.parquet import write_and_verify
from clearbook.sources.tables import read_table


def customer_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each customer's transaction count, total, success count and latest transaction."""
    raw = read_table(spark, data_dir, "raw_transactions")
    current = current_versions(raw, [*ACTIVITY_COLUMNS, "transaction_time"])
    per_customer = current.groupBy("customer_id").agg(
        *activity_aggregates(), *latest_transaction_aggregates()
    )
    summary = join_customer_details(
        per_customer, read_table(spark, data_dir, "customer_master")
    )
    return write_and_verify(summary, output or new_folder(spark, "customer-summary"))


def latest_transaction_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest current transaction by time, with id as the tiebreaker."""
    raw = read_table(spark, data_dir, "raw_transactions")
    current = current_versions(raw, [*ACTIVITY_COLUMNS, "transaction_time"])
    per_customer = current.groupBy("customer_id").agg(*latest_transaction_aggregates())
    return join_customer_details(
        per_customer, read_table(spark, data_dir, "customer_master")
    )


def top_customers_by_province(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    places: int = 3,
    method: str = "rank",
) -> DataFrame:
    """Write each province's top customers by total amount, sorted by province and rank."""
    current = current_versions(
        read_table(spark, data_dir, "raw_transactions"), ACTIVITY_COLUMNS
    )
    per_customer = current.groupBy("customer_id").agg(*activity_aggregates())
    totals = join_customer_details(
        per_customer, read_table(spark, data_dir, "customer_master")
    )
    ranking = top_customers(totals, places, method)
    ordered = ranking.orderBy("province", "rank_in_province", "customer_id")
    return write_and_verify(ordered, output or new_folder(spark, "top-customers"))


def daily_province_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current versions by day and province: count, total, successes, active customers."""
    raw = read_table(spark, data_dir, "raw_transactions")
    per_customer_day = (
        current_versions(raw)
        .groupBy("customer_id", "order_date")
        .agg(*activity_aggregates())
    )
    return (
        join_customer_details(
            per_customer_day, read_table(spark, data_dir, "customer_master")
        )
        .groupBy("order_date", "province")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            money.total("total_amount").alias("total_amount"),
            F.sum("success_count").alias("success_count"),
            count("*").alias("customer_count"),
        )
    )


def province_totals_over_threshold(
    spark: SparkSession, data_dir: str, above: float = 100_000
) -> DataFrame:
    """Rank provinces by the total of their raw transactions whose amount exceeds `above`."""
    large_transactions = read_table(spark, data_dir, "raw_transactions").filter(
        col("amount") > above
    )
    customers = read_table(spark, data_dir, "customer_master")
    per_customer = join_customer_details(
        direct_totals(large_transactions, "customer_id"), customers
    )
    rank_window = Window.orderBy(money.round_to_cents("total").desc(), "province")
    return roll_up_totals(per_customer, "province").select(
        "province",
        col("total").alias("total_amount"),
        col("n").alias("n_tx"),
        row_number().over(rank_window).alias("position"),
    )


def status_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from first to current status and sum the first and current amounts."""
    transactions_with_id = read_table(spark, data_dir, "raw_transactions").dropna(
        subset="transaction_id"
    )
    return (
        first_and_current_versions(transactions_with_id, ["amount", "status"])
        .groupBy(
            col("first.status").alias("first_status"),
            col("current.status").alias("current_status"),
        )
        .agg(
            count("*").alias("transaction_count"),
            money.total("first.amount").alias("first_amount"),
            money.total("current.amount").alias("current_amount"),
        )
    )


LATEST_PER_CUSTOMER_SQL = f"""
SELECT customer_id, customer_name, province, transaction_id AS latest_transaction_id,
    amount AS latest_amount, status AS latest_status, transaction_time AS latest_transaction_time
FROM {sql.CURRENT} JOIN customer_master USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY transaction_time DESC NULLS LAST, transaction_id DESC NULLS LAST) = 1
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT totals.*, latest.* EXCLUDE (customer_id, customer_name, province)
FROM (SELECT customer_id, customer_name, province, {sql.ACTIVITY}
    FROM {sql.CURRENT} JOIN customer_master USING (customer_id) GROUP BY ALL) totals
JOIN ({LATEST_PER_CUSTOMER_SQL}) latest USING (customer_id)
"""

TOP_CUSTOMERS_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY province ORDER BY round(total_amount, 2) DESC) AS INT)
    AS rank_in_province
FROM (SELECT customer_id, customer_name, province, {sql.ACTIVITY}
    FROM {sql.CURRENT} JOIN customer_master USING (customer_id) GROUP BY ALL)
QUALIFY rank_in_province <= 3
"""

DAILY_PROVINCE_SQL = f"""
SELECT order_date, province, {sql.ACTIVITY}, count(DISTINCT customer_id) AS customer_count
FROM {sql.CURRENT} JOIN customer_master USING (customer_id) GROUP BY ALL
"""

PROVINCES_OVER_THRESHOLD_SQL = f"""
SELECT *, CAST(row_number() OVER (
    ORDER BY round(total_amount, 2) DESC, province NULLS FIRST) AS INT) AS position
FROM (SELECT province, {sql.TOTAL} AS total_amount, count(*) AS n_tx
    FROM raw_transactions JOIN customer_master USING (customer_id)
    WHERE amount > 100000 GROUP BY province)
"""

STATUS_CHANGES_SQL = f"""
SELECT first_status, current_status, count(*) AS transaction_count,
    sum(round(oldest * 100, 4)) / 100 AS first_amount, {sql.TOTAL} AS current_amount
FROM (SELECT last(status ORDER BY newness) AS first_status, last(amount ORDER BY newness) AS oldest,
        first(status ORDER BY newness) AS current_status, first(amount ORDER BY newness) AS amount
    FROM {sql.rank_versions("raw_transactions")} WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
GROUP BY ALL
"""
