"""Standalone jobs for each transaction cleaning step, plus simple extracts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clearbook.operators.joins import lookup_join, get_unmatched_transactions
from clearbook.operators.validation import invalid_rows
from clearbook.operators.versions import current_versions, superseded_rows
from clearbook.plans import sql
from clearbook.plans.etl import VALID_TRANSACTION
from clearbook.schemas import CUSTOMER, CUSTOMER_DETAILS
from clearbook.scratch import new_folder
from clearbook.sources.layout import normalize_partition_values, repartition_for_write
from clearbook.sources.parquet import list_partitions, write_and_verify
from clearbook.sources.tables import read_table, read_transaction_export

log = logging.getLogger(__name__)


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records from the transaction files as typed rows with an `is_malformed` flag."""
    return read_transaction_export(spark, data_dir).drop("line_order")


def error_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine raw rows with a missing customer or invalid amount, with their error reason."""
    invalid = invalid_rows(read_table(spark, data_dir, "raw_transactions"))
    return write_and_verify(invalid, output or new_folder(spark, "error-records"))


def latest_transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each transaction."""
    return current_versions(read_table(spark, data_dir, "raw_transactions"))


def superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of valid rows removed by deduplication, with their drop reason."""
    raw = read_table(spark, data_dir, "raw_transactions")
    return superseded_rows(
        raw.withColumn("copy", col("_metadata.row_index")), copy_id="copy"
    )


def valid_transactions_by_province(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current transactions enriched with customer details, partitioned by province."""
    output = output or new_folder(spark, "valid-transactions")
    raw = read_table(spark, data_dir, "raw_transactions")
    customers = read_table(spark, data_dir, "customer_master")
    enriched = lookup_join(
        current_versions(raw), customers, "customer_id", keys_like=raw
    )
    normalized = normalize_partition_values(
        enriched.select(*VALID_TRANSACTION.names), "province"
    )
    written = write_and_verify(
        repartition_for_write(normalized, "province"), output, "province"
    )
    log.info("Province folders: %s", list_partitions(spark, output, "province"))
    return written


def unmapped_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write current transactions with no matching customer, so they are not silently dropped."""
    raw = read_table(spark, data_dir, "raw_transactions")
    customers = read_table(spark, data_dir, "customer_master")
    unmapped = get_unmatched_transactions(
        current_versions(raw), customers, keys_like=raw
    )
    null_cols = {
        name: lit(None).cast(CUSTOMER[name].dataType) for name in CUSTOMER_DETAILS
    }
    return write_and_verify(
        unmapped.withColumns(null_cols), output or new_folder(spark, "unmapped")
    )


def distinct_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer ids in the raw transactions, without normalizing them."""
    return (
        read_table(spark, data_dir, "raw_transactions").select("customer_id").distinct()
    )


def amounts_in_thousands(
    spark: SparkSession, data_dir: str, above: float = 1_000
) -> DataFrame:
    """Return the customer id, amount and amount in thousands for raw rows above a threshold."""
    filtered = read_table(spark, data_dir, "raw_transactions").filter(
        col("amount") > above
    )
    return filtered.select(
        "customer_id", "amount", (col("amount") / 1_000).alias("amount_k")
    )


LOADED_TRANSACTIONS_SQL = f"""
SELECT file_name, {sql.FIELDS}, is_malformed FROM {sql.TRANSACTION_RECORDS}
"""

ERROR_RECORDS_SQL = f"""
SELECT *, {sql.ERROR_REASON} AS error_reason FROM raw_transactions WHERE {sql.VALID} IS NOT TRUE
"""

LATEST_VERSIONS_SQL = f"SELECT * FROM {sql.CURRENT}"

SUPERSEDED_VERSIONS_SQL = f"""
SELECT r.* EXCLUDE (newness), c.updated_at AS kept_updated_at,
    CASE WHEN r.updated_at IS DISTINCT FROM c.updated_at THEN 'OLDER'
        WHEN (r.customer_id, r.amount, r.status, r.transaction_time, r.order_date) IS DISTINCT FROM
            (c.customer_id, c.amount, c.status, c.transaction_time, c.order_date) THEN 'TIE'
        ELSE 'REPEAT' END AS drop_reason
FROM {sql.rank_versions("raw_transactions")} r
JOIN {sql.CURRENT} c ON r.transaction_id IS NOT DISTINCT FROM c.transaction_id
WHERE newness > 1
"""

VALID_BY_PROVINCE_SQL = f"""
SELECT {sql.FIELDS}, customer_name, created_at, nullif(province, '') AS province
FROM {sql.CURRENT} JOIN customer_master USING (customer_id)
"""

UNMAPPED_TRANSACTIONS_SQL = f"""
SELECT t.*, customer_name, province, created_at
FROM {sql.CURRENT} t LEFT JOIN customer_master c USING (customer_id) WHERE c.customer_id IS NULL
"""

DISTINCT_CUSTOMER_IDS_SQL = "SELECT DISTINCT customer_id FROM raw_transactions"

AMOUNTS_IN_THOUSANDS_SQL = """
SELECT customer_id, amount, amount / 1000 AS amount_k FROM raw_transactions WHERE amount > 1000
"""
