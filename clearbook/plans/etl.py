"""The batch job: validate, deduplicate, join to customers, summarise, write and verify."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull
from pyspark.sql.types import StringType, TimestampType

from clearbook.errors import ReconciliationError
from clearbook.functions import money
from clearbook.functions.rules import STANDARD_RULES
from clearbook.operators.aggregates import (
    CUSTOMER_KEYS,
    activity_aggregates,
    latest_transaction_aggregates,
    top_customers,
)
from clearbook.operators.joins import left_join_customers
from clearbook.operators.skew import count_rows_per_key
from clearbook.operators.validation import invalid_rows, valid_rows
from clearbook.operators.versions import deduplicate_with_counts
from clearbook.plans import sql
from clearbook.schemas import (
    CUSTOMER,
    CUSTOMER_DETAILS,
    TRANSACTION,
    TRANSACTION_COLUMNS,
    extend_schema,
)
from clearbook.scratch import materialize, new_folder, reused, reused_in_turn
from clearbook.sources.csv_files import read_csv
from clearbook.sources.layout import repartition_for_write
from clearbook.sources.parquet import (
    list_partitions,
    read_parquet,
    require_same_count,
    write_and_count,
)
from clearbook.sources.tables import read_customer_export, read_transaction_export

log = logging.getLogger(__name__)

ERROR_OUTPUT = "error_records"
VALID_OUTPUT = "valid_transactions"
UNMAPPED_OUTPUT = "unmapped_records"
SUMMARY_OUTPUT = "customer_summary"
RANKING_OUTPUT = "top_customers"
VALID_TRANSACTION = extend_schema(
    TRANSACTION,
    customer_name=StringType(),
    created_at=TimestampType(),
    province=StringType(),
)
UNMAPPED_COLUMNS = (*TRANSACTION_COLUMNS, *CUSTOMER_DETAILS)
TOTALS_COLUMNS = (*CUSTOMER_KEYS, "total_transactions", "total_amount", "success_count")


@dataclass(frozen=True)
class RowReconciliation:
    """Raw row counts by outcome. A transaction matching several customer records counts once."""

    raw: int
    invalid: int
    superseded: int
    mapped: int
    unmapped: int

    def require_balanced(self) -> None:
        """Raise `ReconciliationError` unless the outcome counts sum to the raw row count."""
        if self.raw != self.invalid + self.superseded + self.mapped + self.unmapped:
            raise ReconciliationError(f"Rows were lost or multiplied: {self}")


@dataclass(frozen=True)
class EtlResult:
    """Result of an ETL run. `outputs` lists each output's rows written, rows read and total."""

    outputs: DataFrame
    balance: RowReconciliation
    province_folders: list[str]


class _Outputs:
    """Writes and verifies the outputs of one run, each in a directory named after it."""

    def __init__(self, root: str) -> None:
        self._root = root
        self._checks: list[DataFrame] = []
        self.rows_written: dict[str, int] = {}

    def write(
        self,
        folder: str,
        df: DataFrame,
        amount_column: str = "amount",
        folder_column: str | None = None,
    ) -> DataFrame:
        path = f"{self._root}/{folder}"
        name = folder.partition("/")[0]
        self.rows_written[name] = write_and_count(df, path, folder_column)
        stored = read_parquet(df.sparkSession, path, df.schema, folder_column)
        check = stored.agg(
            lit(name).alias("output_name"),
            lit(self.rows_written[name]).cast("bigint").alias("rows_written"),
            count("*").alias("rows_read_back"),
            money.total(amount_column).alias("amount_sum"),
        )
        self._checks.append(check)
        return stored

    def verify(self) -> DataFrame:
        report = materialize(reduce(DataFrame.unionByName, self._checks))
        for row in report.collect():
            require_same_count(row.output_name, row.rows_written, row.rows_read_back)
        return report


def _with_record_counts(customers: DataFrame) -> DataFrame:
    """Add a `records` column counting the customer records that share each `customer_id`."""
    duplicate_ids = count_rows_per_key(customers, "customer_id", "records").filter(
        "records > 1"
    )
    return customers.join(duplicate_ids, "customer_id", "left").fillna({"records": 1})


def _observe_outcomes(joined: DataFrame, observation: Observation) -> DataFrame:
    """Observe the pre-join `current` and `superseded` row counts as the joined rows are written.

    The join repeats a transaction once per matching customer record, so the counts are divided by
    that fan-out.
    """
    fanout = coalesce("records", lit(1))
    counts = []
    for name, weight in (("current", lit(1)), ("superseded", col("superseded_rows"))):
        direct_count = F.sum(when(fanout == 1, weight))
        adjusted_count = F.round(
            F.sum(when(fanout > 1, weight.cast("decimal(38, 18)") / fanout))
        )
        counts.append(
            (
                zeroifnull(direct_count) + zeroifnull(adjusted_count.cast("bigint"))
            ).alias(name)
        )
    return joined.observe(observation, *counts)


def summarise_customers(valid: DataFrame) -> DataFrame:
    """Aggregate valid transactions into a per-customer summary."""
    return valid.groupBy(*CUSTOMER_KEYS).agg(
        *activity_aggregates(), *latest_transaction_aggregates()
    )


def rank(summary: DataFrame) -> DataFrame:
    """Return the customers ranked in the top three of each province, sorted for writing."""
    ranked = top_customers(summary.select(*TOTALS_COLUMNS))
    return ranked.orderBy("province", "rank_in_province", "customer_id")


def etl_steps(
    transactions: DataFrame, customers: DataFrame, rules: Sequence[str] = STANDARD_RULES
) -> dict[str, DataFrame]:
    """Return a DataFrame for each main step of the job, built directly from the inputs."""
    raw = transactions.select(*TRANSACTION_COLUMNS)
    current = deduplicate_with_counts(valid_rows(raw, rules))
    joined = left_join_customers(
        current, customers.select(*CUSTOMER.names), keys_like=raw
    )
    ranking = rank(summarise_customers(joined.filter("is_mapped")))
    return {"deduplication": current, "customer matching": joined, "ranking": ranking}


def run_etl(
    transactions: DataFrame,
    customers: DataFrame,
    output: str,
    rules: Sequence[str] = STANDARD_RULES,
    errors_folder: str = ERROR_OUTPUT,
) -> EtlResult:
    """Write the five outputs under `output`, overwriting any previous run, and verify them.

    - `error_records`: rows that fail validation, with their `error_reason`.
    - `valid_transactions`: current versions joined to their customer, partitioned by province.
    - `unmapped_records`: current versions with no matching customer.
    - `customer_summary`: counts, total and latest transaction per customer.
    - `top_customers`: customers ranked in the top three of each province.

    Each input is parsed once, the transactions are deduplicated and joined once, and the rows are
    counted as they are written. The reports read only the columns they need from upstream outputs.
    `errors_folder` may be a subdirectory of `error_records`, so later loads can write alongside it.
    """
    outputs = _Outputs(output)
    raw_metrics = Observation()
    mapped_metrics = Observation()
    unmapped_metrics = Observation()
    with (
        reused(customers.select(*CUSTOMER.names)) as customer_records,
        reused(_with_record_counts(customer_records), eager=True) as customer_lookup,
    ):

        def quarantine_and_join(raw: DataFrame) -> DataFrame:
            observed = raw.observe(raw_metrics, count("*").alias("rows"))
            outputs.write(errors_folder, invalid_rows(observed, rules))
            current = deduplicate_with_counts(valid_rows(raw, rules))
            return left_join_customers(current, customer_lookup, keys_like=raw)

        raw = transactions.select(*TRANSACTION_COLUMNS)
        with reused_in_turn(raw, quarantine_and_join) as joined:
            by_province = repartition_for_write(joined.filter("is_mapped"), "province")
            df = _observe_outcomes(by_province, mapped_metrics).select(
                *VALID_TRANSACTION.names
            )
            valid = outputs.write(VALID_OUTPUT, df, folder_column="province")
            df = _observe_outcomes(joined.filter("not is_mapped"), unmapped_metrics)
            outputs.write(UNMAPPED_OUTPUT, df.select(*UNMAPPED_COLUMNS))
    reconciliation = RowReconciliation(
        raw=raw_metrics.get["rows"],
        invalid=outputs.rows_written[ERROR_OUTPUT],
        superseded=mapped_metrics.get["superseded"]
        + unmapped_metrics.get["superseded"],
        mapped=mapped_metrics.get["current"],
        unmapped=unmapped_metrics.get["current"],
    )
    log.info("%s", reconciliation)
    reconciliation.require_balanced()

    summary = outputs.write(SUMMARY_OUTPUT, summarise_customers(valid), "total_amount")
    outputs.write(RANKING_OUTPUT, rank(summary), "total_amount")

    partitions = list_partitions(
        transactions.sparkSession, f"{output}/{VALID_OUTPUT}", "province"
    )
    log.info("Province folders: %s", partitions)
    return EtlResult(outputs.verify(), reconciliation, partitions)


def run_etl_on_files(
    spark: SparkSession,
    transactions_path: str,
    customers_path: str,
    output: str,
    rules: Sequence[str] = STANDARD_RULES,
) -> EtlResult:
    """Read transactions and customers from CSV files and pass them to `run_etl`."""
    transactions = read_csv(spark, transactions_path, TRANSACTION)
    return run_etl(
        transactions, read_csv(spark, customers_path, CUSTOMER), output, rules
    )


def batch_etl_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the batch job on the CSV exports and return its verified row counts and amounts."""
    transactions = read_transaction_export(spark, data_dir)
    customers = read_customer_export(spark, data_dir)
    return run_etl(transactions, customers, output or new_folder(spark, "etl")).outputs


ETL_OUTPUT_TOTALS_SQL = f"""
WITH records AS MATERIALIZED {sql.TRANSACTION_RECORDS},
customers AS {sql.CUSTOMER_RECORDS},
latest AS {sql.current("records")},
mapped AS (FROM latest JOIN customers USING (customer_id)),
summary AS (
    SELECT province, {sql.TOTAL} AS amount FROM mapped GROUP BY customer_id, customer_name, province
),
leaders AS (
    FROM summary QUALIFY rank() OVER (PARTITION BY province ORDER BY round(amount, 2) DESC) <= 3
),
outputs(output_name, n, amount_sum) AS (
    SELECT 'error_records', count(*), {sql.TOTAL} FROM records WHERE {sql.VALID} IS NOT TRUE
    UNION ALL SELECT 'valid_transactions', count(*), {sql.TOTAL} FROM mapped
    UNION ALL SELECT 'unmapped_records', count(*), {sql.TOTAL}
        FROM latest ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'customer_summary', count(*), {sql.TOTAL} FROM summary
    UNION ALL SELECT 'top_customers', count(*), {sql.TOTAL} FROM leaders
)
SELECT output_name, n AS rows_written, n AS rows_read_back, amount_sum FROM outputs
"""
