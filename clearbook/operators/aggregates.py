"""Per-customer aggregations and the reports built on them.

Rows are aggregated by customer id before the join with the customer table. Each task partially
aggregates its own rows first, so a hot customer reaches the join as a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from clearbook.functions import money
from clearbook.functions.text import is_one_of
from clearbook.operators.ranking import top_n_per_group, top_n_rows
from clearbook.operators.skew import find_hot_keys, salt_bucket_count

CUSTOMER_KEYS = ("customer_id", "customer_name", "province")
# Transaction columns read by `activity_aggregates`, plus the customer id.
ACTIVITY_COLUMNS = ("transaction_id", "customer_id", "amount", "status")


def activity_aggregates() -> list[Column]:
    """Return the `total_transactions` (non-null ids), `total_amount` and `success_count` aggregates."""
    return [
        count("transaction_id").alias("total_transactions"),
        money.total().alias("total_amount"),
        count_if(col("status") == "SUCCESS").alias("success_count"),
    ]


def latest_transaction_aggregates() -> list[Column]:
    """Return the `latest_` aggregates, all taken from the latest row by time, then id."""
    latest = F.max(struct("transaction_time", "transaction_id", "amount", "status"))
    names = ("transaction_id", "amount", "status", "transaction_time")
    return [latest[name].alias(f"latest_{name}") for name in names]


def join_customer_details(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Join name and province onto per-customer rows, dropping unknown customer ids."""
    joined = per_customer.join(customers.select(*CUSTOMER_KEYS), "customer_id")
    return joined.select(*CUSTOMER_KEYS, *per_customer.drop("customer_id").columns)


def top_customers(totals: DataFrame, n: int = 3, method: str = "rank") -> DataFrame:
    """Return the top `n` customers per province by `total_amount`, rounded to cents for ranking."""
    order_by = [money.round_to_cents("total_amount").desc()]
    return top_n_per_group(
        totals, ["province"], order_by, n, "rank_in_province", method
    )


def direct_totals(df: DataFrame, key: str) -> DataFrame:
    """Compute the amount `total` and row count `n` per key."""
    return df.groupBy(key).agg(money.total().alias("total"), count("*").alias("n"))


def roll_up_totals(totals: DataFrame, key: str) -> DataFrame:
    """Roll up `total` and `n` to a coarser key."""
    return totals.groupBy(key).agg(
        money.total("total").alias("total"), F.sum("n").alias("n")
    )


def salted_totals(df: DataFrame, key: str) -> DataFrame:
    """Compute `direct_totals` using two-stage salted aggregation for hot keys.

    All rows of an input partition go to the same salt bucket, so the first shuffle is no larger
    than without salting. It runs once, and the other keys need no second stage.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return direct_totals(df, key)
    salt = spark_partition_id() % salt_bucket_count(key, hot_keys)
    # Aggregating the flag blocks predicate pushdown, which would give each branch its own scan.
    is_hot = F.max(is_one_of(key, hot_keys)).alias("is_hot")
    partial_totals = (
        df.select(key, "amount", salt.alias("_salt"))
        .groupBy(key, "_salt")
        .agg(money.total().alias("total"), count("*").alias("n"), is_hot)
    )
    non_hot_totals = partial_totals.filter("not is_hot").select(key, "total", "n")
    return non_hot_totals.unionByName(
        roll_up_totals(partial_totals.filter("is_hot"), key)
    )


def totals_reports(totals: DataFrame) -> list[DataFrame]:
    """Build three reports from per-customer rows with `province`, `total` and `n`.

    The `report` column identifies each: COUNT for all customers, PROVINCE per province and TOP10
    for the ten highest totals. Cache `totals` to avoid recomputing it.
    """
    aggregates = [
        count("*").alias("customer_count"),
        zeroifnull(F.sum("n")).alias("n_tx"),
        money.total("total").alias("total_amount"),
    ]
    top_10 = top_n_rows(
        totals, [money.round_to_cents("total").desc(), asc("customer_id")], 10
    )
    reports = {
        "COUNT": totals.agg(*aggregates),
        "PROVINCE": totals.groupBy("province").agg(*aggregates),
        "TOP10": top_10.groupBy("position", "customer_id", "province").agg(*aggregates),
    }
    return [report.withColumn("report", lit(name)) for name, report in reports.items()]
