"""Join raw orders to customers without silently dropping unmatched orders.

Orders are raw transactions with renamed columns; they are not validated or deduplicated.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType

from clearbook.functions.text import blank_to_null
from clearbook.operators.joins import (
    lookup_join,
    left_join_customers,
    get_unmatched_transactions,
)
from clearbook.operators.reconcile import expected_join_counts
from clearbook.plans import sql
from clearbook.schemas import (
    CUSTOMER,
    CUSTOMER_DETAILS,
    TRANSACTION,
    TRANSACTION_COLUMNS,
    schema_of,
)
from clearbook.scratch import literal_table, new_folder, reused, reused_in_turn
from clearbook.sources.csv_files import read_csv
from clearbook.sources.parquet import read_parquet, write_and_count, write_and_verify
from clearbook.sources.tables import (
    read_customer_export,
    read_table,
    read_transaction_export,
)

log = logging.getLogger(__name__)

ORDER_COLUMN_MAPPING = {"transaction_id": "order_id", "transaction_time": "order_time"}
ORDER_COLUMNS = tuple(
    ORDER_COLUMN_MAPPING.get(name, name) for name in TRANSACTION_COLUMNS
)
MAPPED_COLUMNS = (*ORDER_COLUMNS, *CUSTOMER_DETAILS)
UNMAPPED_COLUMNS = ("order_id", "customer_id", "amount", "status", "order_time")
PREVIEW_ROWS = 10

EXPECTED_COUNTS = (
    "order_count",
    "customer_count",
    "missing_customer_count",
    "inner_count",
    "left_count",
)
COUNT_CHECKS = (
    "left_count = order_count",
    "inner_count = mapped_count",
    "inner_count + unmapped_count = order_count",
)


@dataclass(frozen=True)
class OrderReconciliation:
    """A single row of `counts`, any failed `COUNT_CHECKS`, and a preview of unmapped orders."""

    counts: DataFrame
    failed_checks: list[str]
    unmapped_preview: DataFrame


def as_orders(transactions: DataFrame) -> DataFrame:
    """Rename transaction columns to the order schema and convert blank customer ids to null."""
    orders = transactions.select(*TRANSACTION_COLUMNS).withColumnsRenamed(
        ORDER_COLUMN_MAPPING
    )
    return orders.withColumn("customer_id", blank_to_null("customer_id"))


def _get_mapped_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return lookup_join(orders, customers, "customer_id").select(*MAPPED_COLUMNS)


def _get_unmapped_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return get_unmatched_transactions(orders.select(*UNMAPPED_COLUMNS), customers)


def order_steps(transactions: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Return the job's inner and left joins, each built directly from the inputs."""
    orders = as_orders(transactions)
    customer_lookup = customers.select(*CUSTOMER.names)
    return {
        "inner join": _get_mapped_orders(orders, customer_lookup),
        "left join": left_join_customers(orders, customer_lookup),
    }


def reconcile_orders(
    orders: DataFrame, customers: DataFrame, output: str
) -> OrderReconciliation:
    """Write `mapped_orders` and `unmapped_orders` under `output` and reconcile their row counts.

    Both outputs come from one left join. The expected inner and left join sizes are computed
    separately from counts per customer id, so the checks compare independent results. Checks fail
    if a customer with orders has duplicate records; failures are reported, not raised.
    """
    mapped_path = f"{output}/mapped_orders"
    unmapped_path = f"{output}/unmapped_orders"
    metrics = {}
    with reused(customers.select(*CUSTOMER.names)) as customer_lookup:

        def count_and_join(parsed_orders: DataFrame) -> DataFrame:
            metrics.update(
                zip(
                    EXPECTED_COUNTS,
                    expected_join_counts(
                        parsed_orders, customer_lookup, "customer_id"
                    ).first(),
                )
            )
            return left_join_customers(parsed_orders, customer_lookup)

        with reused_in_turn(orders, count_and_join) as joined:
            mapped = joined.filter("is_mapped").select(*MAPPED_COLUMNS)
            unmapped = joined.filter("not is_mapped").select(*UNMAPPED_COLUMNS)
            metrics["mapped_count"] = write_and_count(mapped, mapped_path)
            metrics["unmapped_count"] = write_and_count(unmapped, unmapped_path)

    spark = orders.sparkSession
    schema = schema_of(**dict.fromkeys(metrics, LongType()))
    counts = literal_table(spark, [tuple(metrics.values())], schema)
    check_results = zip(COUNT_CHECKS, counts.selectExpr(*COUNT_CHECKS).first())
    failed = [check for check, passed in check_results if not passed]
    for check in failed:
        log.warning("Count check failed: %s", check)
    stored = read_parquet(spark, unmapped_path, unmapped.schema)
    preview = stored.orderBy(*stored.columns).limit(PREVIEW_ROWS)
    return OrderReconciliation(
        counts.withColumn("checks_pass", lit(not failed)), failed, preview
    )


def reconcile_order_files(
    spark: SparkSession, orders_path: str, customers_path: str, output: str
) -> OrderReconciliation:
    """Run `reconcile_orders` on CSV files. Fails before writing if an input is missing."""
    orders = as_orders(read_csv(spark, orders_path, TRANSACTION))
    return reconcile_orders(orders, read_csv(spark, customers_path, CUSTOMER), output)


def order_join_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the order and customer exports and return the reconciliation counts."""
    orders = as_orders(read_transaction_export(spark, data_dir))
    customers = read_customer_export(spark, data_dir)
    return reconcile_orders(
        orders, customers, output or new_folder(spark, "orders")
    ).counts


def _read_orders_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    orders = as_orders(read_table(spark, data_dir, "raw_transactions"))
    return orders, read_table(spark, data_dir, "customer_master")


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to customer details, flagging matches with `is_mapped`."""
    joined = left_join_customers(*_read_orders_and_customers(spark, data_dir))
    return joined.select(*MAPPED_COLUMNS, "is_mapped")


def mapped_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the orders that match a customer, enriched with customer details."""
    mapped = _get_mapped_orders(*_read_orders_and_customers(spark, data_dir))
    return write_and_verify(mapped, output or new_folder(spark, "mapped"))


def unmapped_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the orders with a missing or unknown customer id, which an inner join would drop."""
    unmapped = _get_unmapped_orders(*_read_orders_and_customers(spark, data_dir))
    return write_and_verify(unmapped, output or new_folder(spark, "unmapped"))


def _orders_sql(relation: str) -> str:
    return f"""(SELECT transaction_id AS order_id,
        CASE WHEN NOT {sql.MISSING_CUSTOMER} THEN customer_id END AS customer_id,
        amount, status, transaction_time AS order_time, updated_at, order_date FROM {relation})"""


ORDER_COUNTS_SQL = f"""
WITH placed AS MATERIALIZED {_orders_sql(sql.TRANSACTION_RECORDS)},
customers AS MATERIALIZED {sql.CUSTOMER_RECORDS}
SELECT *, {" AND ".join(COUNT_CHECKS)} AS checks_pass FROM (SELECT
    (SELECT count(*) FROM placed) AS order_count,
    (SELECT count(*) FROM customers) AS customer_count,
    (SELECT count(*) FROM placed WHERE customer_id IS NULL) AS missing_customer_count,
    (SELECT count(*) FROM placed JOIN customers USING (customer_id)) AS inner_count,
    (SELECT count(*) FROM placed LEFT JOIN customers USING (customer_id)) AS left_count,
    (SELECT count(line_no) FROM placed LEFT JOIN customers USING (customer_id)) AS mapped_count,
    (SELECT count(*) FROM placed ANTI JOIN customers USING (customer_id)) AS unmapped_count)
"""

ORDERS_WITH_CUSTOMERS_SQL = f"""
SELECT o.*, customer_name, province, created_at, c.customer_id IS NOT NULL AS is_mapped
FROM {_orders_sql("raw_transactions")} o LEFT JOIN customer_master c USING (customer_id)
"""

MAPPED_ORDERS_SQL = f"""
SELECT o.*, customer_name, province, created_at
FROM {_orders_sql("raw_transactions")} o JOIN customer_master USING (customer_id)
"""

UNMAPPED_ORDERS_SQL = f"""
SELECT order_id, customer_id, amount, status, order_time
FROM {_orders_sql("raw_transactions")} ANTI JOIN customer_master USING (customer_id)
"""
