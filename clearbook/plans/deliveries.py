"""Jobs that apply incremental transaction deliveries to stored tables. Each is safe to rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from clearbook.functions import money
from clearbook.operators.aggregates import join_customer_details
from clearbook.operators.joins import anti_join_keys
from clearbook.operators.validation import invalid_rows
from clearbook.operators.versions import ID
from clearbook.plans import sql
from clearbook.scratch import materialize, new_folder
from clearbook.sources.day_store import DAY, DatePartitionedStore
from clearbook.sources.parquet import write_parquet
from clearbook.sources.stores import StoredTotals, TransactionStore
from clearbook.sources.tables import read_table


def merge_delivery(
    store: TransactionStore, delivery_df: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert a delivery into the store and write its invalid rows to `quarantine_path`.

    Returns the stored table with this merge's `change_kind`: INSERTED, UPDATED or UNCHANGED.
    """
    write_parquet(invalid_rows(delivery_df), quarantine_path)
    commit = store.merge(delivery_df)
    changes_df = store.changes(commit)
    change_kind = when(isnull("previous"), "INSERTED").otherwise("UPDATED")
    unchanged_df = anti_join_keys(store.table.read(commit - 1), changes_df.select(ID))
    return unchanged_df.withColumn("change_kind", lit("UNCHANGED")).unionByName(
        changes_df.withColumn("change_kind", change_kind).drop("previous")
    )


def _get_or_create_store(
    spark: SparkSession, data_dir: str, path: str
) -> TransactionStore:
    """Return the store at `path`, initializing it from the raw transactions if it is new."""
    store = TransactionStore(spark, path)
    if store.table.last_commit() < 0:
        store.merge(read_table(spark, data_dir, "raw_transactions"))
    return store


def upsert_transaction_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the current transactions, then upsert the next delivery into the stored table."""
    output = output or new_folder(spark, "upsert")
    store = _get_or_create_store(spark, data_dir, f"{output}/transactions")
    delivery_df = read_table(spark, data_dir, "transaction_updates")
    return merge_delivery(store, delivery_df, f"{output}/error_records")


def refresh_customer_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the customer totals, then incrementally refresh those affected by the next delivery."""
    output = output or new_folder(spark, "refresh")
    store = _get_or_create_store(spark, data_dir, f"{output}/transactions")
    totals = StoredTotals(store, f"{output}/customer_totals", "customer_id")
    totals.refresh()
    commit = store.merge(read_table(spark, data_dir, "transaction_updates"))
    totals.refresh()
    return join_customer_details(
        totals.read(), read_table(spark, data_dir, "customer_master")
    ).select(
        "customer_id",
        "province",
        col("transaction_count").alias("total_transactions"),
        "total_amount",
        "success_count",
        (col("last_commit") == commit).alias("refreshed"),
    )


def rewrite_changed_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store current transactions by day, merge the next delivery, and return partition metrics."""
    store = DatePartitionedStore(spark, output or new_folder(spark, "day-store"))
    store.open(read_table(spark, data_dir, "raw_transactions"))
    partition_keys = [DAY, nullif("order_date", lit("")).alias("order_date")]

    before_df = materialize(
        store.read().groupBy(*partition_keys).agg(count("*").alias("rows_before"))
    )
    rewritten_days_df = store.merge(read_table(spark, data_dir, "transaction_updates"))
    after_df = (
        store.read()
        .groupBy(*partition_keys)
        .agg(count("*").alias("rows_after"), money.total().alias("amount_after"))
    )
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .join(rewritten_days_df.withColumn("rewritten", lit(True)), DAY, "left")
        .groupBy("order_date")
        .agg(
            zeroifnull(F.max("rows_before")).alias("rows_before"),
            zeroifnull(F.max("rows_after")).alias("rows_after"),
            F.max("amount_after").alias("amount_after"),
            bool_or(isnotnull("rewritten")).alias("rewritten"),
        )
    )


_BEFORE_AND_AFTER = f"""
WITH earlier AS MATERIALIZED {sql.CURRENT}, later AS MATERIALIZED {sql.CURRENT_AFTER_UPDATES},
differing AS ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier))
"""

MERGED_TRANSACTIONS_SQL = f"""{_BEFORE_AND_AFTER}
SELECT later.*, CASE WHEN earlier.amount IS NULL THEN 'INSERTED'
    WHEN earlier IS DISTINCT FROM later THEN 'UPDATED' ELSE 'UNCHANGED' END AS change_kind
FROM later LEFT JOIN earlier ON later.transaction_id IS NOT DISTINCT FROM earlier.transaction_id
"""

REFRESHED_TOTALS_SQL = f"""{_BEFORE_AND_AFTER}
SELECT customer_id, province, {sql.ACTIVITY},
    customer_id IN (SELECT customer_id FROM differing) AS refreshed
FROM later JOIN customer_master USING (customer_id) GROUP BY customer_id, province
"""

REWRITTEN_DATE_PARTITIONS_SQL = f"""{_BEFORE_AND_AFTER}
SELECT nullif(order_date, '') AS order_date, count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    {sql.CENTS} FILTER (side = 'after') / 100 AS amount_after,
    bool_or(side = 'differing') AS rewritten
FROM (SELECT *, 'before' AS side FROM earlier UNION ALL SELECT *, 'after' FROM later
    UNION ALL SELECT *, 'differing' FROM differing)
GROUP BY 1
"""
