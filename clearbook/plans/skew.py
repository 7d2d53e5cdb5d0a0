"""Hot key detection and skew-tolerant aggregations, joins and row numbering by customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnull, lit, when

from clearbook.errors import ReconciliationError
from clearbook.functions import money
from clearbook.functions.text import blank_to_null
from clearbook.operators.aggregates import (
    CUSTOMER_KEYS,
    roll_up_totals,
    direct_totals,
    join_customer_details,
    salted_totals,
)
from clearbook.operators.joins import lookup_join
from clearbook.operators.ranking import row_number_per_key, top_n_rows
from clearbook.operators.reconcile import diff_totals, require_empty
from clearbook.operators.skew import (
    profile_partitions,
    count_rows_per_key,
    profile_salting,
)
from clearbook.plans import sql
from clearbook.scratch import materialize, reused
from clearbook.sources.tables import read_table


def hot_customer_keys(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most frequent customer ids and their share of all rows."""
    payments = read_table(spark, data_dir, "skewed_transactions")
    key_counts = count_rows_per_key(payments, "customer_id")
    hot_keys = top_n_rows(key_counts, [desc("row_count"), asc("customer_id")], count)
    share = col("row_count") / payments.agg(F.count("*")).scalar()
    return hot_keys.select("position", "customer_id", "row_count", share.alias("share"))


def skewed_customer_totals(
    spark: SparkSession, data_dir: str, verify: bool = False
) -> DataFrame:
    """Compute the total amount and row count per customer, salting hot keys.

    If `verify` is set, fails when the result differs from an unsalted aggregation.
    """
    payments = read_table(spark, data_dir, "skewed_transactions")
    totals = salted_totals(payments, "customer_id")
    if verify:
        differences = diff_totals(
            direct_totals(payments, "customer_id"), totals, "customer_id"
        )
        require_empty(differences, "Salted totals differ from direct ones")
    return totals


def skewed_customer_join(
    spark: SparkSession, data_dir: str, strategy: str = "auto"
) -> DataFrame:
    """Inner join payments to customers, adding the customer name and province.

    A small customer table is broadcast, so hot key rows stay in their input partitions. A large
    customer table uses a salted join instead.
    """
    payments = read_table(spark, data_dir, "skewed_transactions")
    customers = read_table(spark, data_dir, "customer_master").select(*CUSTOMER_KEYS)
    joined = lookup_join(payments, customers, "customer_id", strategy=strategy)
    return joined.select(*payments.columns, "customer_name", "province")


def province_totals(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Return count `n` and `total` per province. Fails unless `n` sums to the matched row count.

    Hot keys are partially aggregated within each task, so only subtotals are joined. Payments are
    scanned once for both the result and the reconciliation check.
    """
    with reused(direct_totals(payments, "customer_id")) as per_customer:
        per_province = materialize(
            roll_up_totals(join_customer_details(per_customer, customers), "province")
        )
        matched_totals = per_customer.join(customers, "customer_id", "left_semi")
        actual_count, expected_count = (
            df.agg(F.sum("n")).first()[0] for df in (per_province, matched_totals)
        )
    if actual_count != expected_count:
        raise ReconciliationError(
            f"The provinces count {actual_count} payments, but {expected_count} match."
        )
    return per_province.select("province", "n", "total")


def skewed_province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the skewed payments by customer province."""
    payments = read_table(spark, data_dir, "skewed_transactions")
    return province_totals(payments, read_table(spark, data_dir, "customer_master"))


def amount_rank_in_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row number `rn` to each customer's payments, ordered by descending amount."""
    payments = read_table(spark, data_dir, "skewed_transactions")
    order_by = [desc("amount"), asc("transaction_id")]
    return row_number_per_key(payments, "customer_id", order_by, "rn")


def hot_key_split_totals(
    spark: SparkSession, data_dir: str, hot_share: float = 0.01
) -> DataFrame:
    """Compute province totals separately for missing, hot and regular customer ids.

    Pre-aggregating by id identifies hot keys exactly and reduces each to one row before the join.
    All missing ids collapse into a single null-key row, which matches no customer.
    """
    raw = read_table(spark, data_dir, "raw_transactions")
    customers = read_table(spark, data_dir, "customer_master").withColumn(
        "known", lit(True)
    )
    normalized = raw.withColumn("customer_id", blank_to_null("customer_id"))
    route = (
        when(isnull("customer_id"), "MISSING")
        .when(col("n") / raw.agg(F.count("*")).scalar() >= hot_share, "HOT")
        .otherwise("REGULAR")
    )
    return (
        direct_totals(normalized, "customer_id")
        .withColumn("route", route)
        .join(customers, "customer_id", "left")
        .groupBy("route", "province")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(when(col("known"), col("n")).otherwise(0)).alias("mapped_count"),
            money.total("total").alias("total_amount"),
        )
    )


def partition_size_profile(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Profile the partition skew that shuffling payments by customer for a join would cause."""
    payments = read_table(spark, data_dir, "skewed_transactions")
    return profile_partitions(payments, "customer_id", partitions)


def hot_key_spread_profile(
    spark: SparkSession,
    data_dir: str,
    pieces: Sequence[int] = (8, 16, 32),
    partitions: int = 8,
) -> DataFrame:
    """Profile skew reduction and lookup table growth for each salt bucket count in `pieces`."""
    payments = read_table(spark, data_dir, "skewed_transactions")
    customer_count = (
        read_table(spark, data_dir, "customer_master").agg(F.count("*")).scalar()
    )
    profile = profile_salting(
        payments, "customer_id", "transaction_id", [1, *pieces], partitions
    )
    return profile.select(
        "pieces",
        "total_rows",
        F.max("largest_piece_rows")
        .over(Window.partitionBy())
        .alias("hottest_key_rows"),
        (col("pieces") * customer_count).alias("lookup_rows"),
        "largest_piece_rows",
        "largest_partition_rows",
        "largest_partition_share",
    )


HOT_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, customer_id NULLS FIRST) AS INT) AS position,
    customer_id, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM skewed_transactions GROUP BY customer_id QUALIFY position <= 5
"""

CUSTOMER_TOTALS_SQL = """
SELECT customer_id, sum(amount) AS total, count(*) AS n FROM skewed_transactions GROUP BY ALL
"""

ENRICHED_PAYMENTS_SQL = """
SELECT t.*, customer_name, province
FROM skewed_transactions t JOIN customer_master USING (customer_id)
"""

PROVINCE_TOTALS_SQL = """
SELECT province, count(*) AS n, sum(amount) AS total
FROM skewed_transactions JOIN customer_master USING (customer_id) GROUP BY province
"""

AMOUNT_RANKS_SQL = """
SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY amount DESC NULLS LAST, transaction_id) AS rn
FROM skewed_transactions
"""

ROUTE_TOTALS_SQL = f"""
SELECT route, province, count(*) AS row_count, count(c.customer_id) AS mapped_count,
    {sql.TOTAL} AS total_amount
FROM (SELECT *, CASE WHEN {sql.MISSING_CUSTOMER} THEN 'MISSING'
        WHEN 100 * count(*) OVER (PARTITION BY customer_id) >= count(*) OVER () THEN 'HOT'
        ELSE 'REGULAR' END AS route
    FROM raw_transactions) t
LEFT JOIN customer_master c ON c.customer_id = if(route = 'MISSING', NULL, t.customer_id)
GROUP BY route, province
"""
