"""The incremental batch job: update the five outputs to match the result of a full rerun.

Each delivery has a name, which partitions its invalid rows and its receipt. Its changes go to a
write-ahead log before any other output is modified, so it takes effect exactly once, even if it is
reapplied or a run is interrupted. Customers are assumed to be unchanged since the initial load.
"""

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructType

from clearbook.functions import money
from clearbook.operators.joins import (
    lookup_join,
    left_join_customers,
    semi_join_keys,
    anti_join_keys,
)
from clearbook.operators.validation import invalid_rows
from clearbook.operators.versions import (
    ID,
    current_versions,
    to_signed_rows,
    detect_version_changes,
)
from clearbook.plans import etl, sql
from clearbook.schemas import CUSTOMER, TRANSACTION, extend_schema, schema_of
from clearbook.scratch import literal_table, materialize, new_folder, reused
from clearbook.sources import filesystem
from clearbook.sources.folder_table import PartitionedTable
from clearbook.sources.journal import WriteAheadLog
from clearbook.sources.parquet import (
    empty_dataframe,
    read_parquet,
    write_and_count,
    write_parquet,
)
from clearbook.sources.tables import read_table

FIRST_LOAD = "first-load"
OUTPUT_CHANGE = extend_schema(
    etl.VALID_TRANSACTION, is_mapped=BooleanType(), sign=IntegerType()
)
DELIVERY_COUNTS = schema_of(received=LongType(), superseded=LongType())


class StoredOutputs:
    """Reads and incrementally updates the batch job's outputs under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        valid = empty_dataframe(spark, etl.VALID_TRANSACTION)
        self._schemas: dict[str, StructType] = {
            etl.ERROR_OUTPUT: invalid_rows(empty_dataframe(spark, TRANSACTION)).schema,
            etl.UNMAPPED_OUTPUT: valid.select(*etl.UNMAPPED_COLUMNS).schema,
            etl.SUMMARY_OUTPUT: etl.summarise_customers(valid).schema,
            etl.RANKING_OUTPUT: etl.rank(etl.summarise_customers(valid)).schema,
        }
        self._valid = PartitionedTable(
            spark, f"{root}/{etl.VALID_OUTPUT}", valid.schema, "province"
        )
        self._journal = WriteAheadLog(
            spark, f"{root}/_delivery", OUTPUT_CHANGE, self._apply_moves
        )

    def read(self, output: str) -> DataFrame:
        """Read the current contents of an output."""
        if output == etl.VALID_OUTPUT:
            return self._valid.read()
        return read_parquet(
            self._spark, f"{self._root}/{output}", self._schemas[output]
        )

    def _has_receipt(self, name: str) -> bool:
        return filesystem.exists(
            self._spark, f"{self._root}/receipts/delivery={name}/_SUCCESS"
        )

    def _write_receipt(self, name: str, received: int, superseded: int) -> None:
        receipt = literal_table(self._spark, [(received, superseded)], DELIVERY_COUNTS)
        write_parquet(receipt, f"{self._root}/receipts/delivery={name}")

    def open(self, transactions: DataFrame, customers: DataFrame) -> None:
        """Recover any interrupted delivery, or run the initial load if it has not completed."""
        if self._has_receipt(FIRST_LOAD):
            self._journal.finish()
            return
        errors_folder = f"{etl.ERROR_OUTPUT}/delivery={FIRST_LOAD}"
        reconciliation = etl.run_etl(
            transactions, customers, self._root, errors_folder=errors_folder
        ).balance
        self._write_receipt(FIRST_LOAD, reconciliation.raw, reconciliation.superseded)

    def apply(
        self, delivery: DataFrame, name: str, customers: DataFrame
    ) -> etl.RowReconciliation:
        """Apply a delivery idempotently, keyed by `name`. Raise if row counts do not reconcile."""
        if not re.fullmatch(r"[\w.-]{1,80}", name, re.ASCII):
            raise ValueError(
                f"A name has letters, digits, '_', '.' and '-', unlike {name!r}."
            )
        if not self._has_receipt(FIRST_LOAD):
            raise FileNotFoundError(f"{self._root} holds no first load.")
        self._journal.finish()
        if not self._has_receipt(name):
            self._take_in(delivery.select(*TRANSACTION.names), name, customers)
        receipts = read_parquet(self._spark, f"{self._root}/receipts", DELIVERY_COUNTS)
        received, superseded = receipts.agg(*map(F.sum, DELIVERY_COUNTS.names)).first()
        output_names = (etl.ERROR_OUTPUT, etl.VALID_OUTPUT, etl.UNMAPPED_OUTPUT)
        invalid, mapped, unmapped = (
            self.read(output).count() for output in output_names
        )
        reconciliation = etl.RowReconciliation(
            received, invalid, superseded, mapped, unmapped
        )
        reconciliation.require_balanced()
        return reconciliation

    def _take_in(self, delivery: DataFrame, name: str, customers: DataFrame) -> None:
        existing = self.read(etl.VALID_OUTPUT).unionByName(
            self.read(etl.UNMAPPED_OUTPUT)
        )
        metrics = Observation()
        with reused(delivery), reused(
            current_versions(delivery), eager=True
        ) as incoming:
            errors = invalid_rows(delivery.observe(metrics, count("*").alias("rows")))
            invalid = write_and_count(
                errors, f"{self._root}/{etl.ERROR_OUTPUT}/delivery={name}"
            )
            changes = detect_version_changes(
                semi_join_keys(existing, incoming.select(ID)), incoming
            )
            with reused(changes):
                # Each valid row adds a new id, supersedes a stored row, or is itself superseded.
                superseded = (
                    metrics.get["rows"]
                    - invalid
                    - changes.filter("previous is null").count()
                )
                receipt = f"{name} {metrics.get['rows']} {superseded}"
                filesystem.write_marker(
                    self._spark, f"{self._journal.path}/receipt", receipt
                )
                customer_lookup = customers.select(*CUSTOMER.names)
                self._journal.run(
                    left_join_customers(to_signed_rows(changes), customer_lookup)
                )

    def _replace(self, output: str, delete_keys: DataFrame, inserts: DataFrame) -> None:
        """Replace the rows matching `delete_keys` with `inserts` in an unpartitioned output."""
        schema = self._schemas[output]
        write = partial(write_parquet, path=f"{self._root}/{output}")
        wal = WriteAheadLog(
            self._spark, f"{self._journal.path}/{output}", schema, write
        )
        wal.finish()
        wal.run(
            anti_join_keys(self.read(output), delete_keys).unionByName(
                inserts.select(*schema.names)
            )
        )

    def _apply_moves(self, changes: DataFrame) -> None:
        """Apply signed version changes (inserts and deletes) to the four non-error outputs."""
        mapped = changes.filter("is_mapped")
        unmapped = changes.filter("not is_mapped")
        self._valid.recover()
        unchanged = anti_join_keys(self._valid.rows_in(mapped), mapped.select(ID))
        inserts = mapped.filter("sign > 0").select(*unchanged.columns)
        self._valid.rewrite(
            mapped.select("province").distinct(), unchanged.union(inserts)
        )
        self._replace(
            etl.UNMAPPED_OUTPUT, unmapped.select(ID), unmapped.filter("sign > 0")
        )

        affected_customers = mapped.select("customer_id").distinct()
        transactions = lookup_join(
            self._valid.rows_in(mapped), affected_customers, "customer_id"
        )
        self._replace(
            etl.SUMMARY_OUTPUT,
            affected_customers,
            etl.summarise_customers(transactions),
        )
        write_parquet(
            etl.rank(self.read(etl.SUMMARY_OUTPUT)),
            f"{self._root}/{etl.RANKING_OUTPUT}",
        )

        name, *counts = filesystem.read_marker(
            self._spark, f"{self._journal.path}/receipt"
        ).split()
        self._write_receipt(name, *map(int, counts))


def delivery_etl_run(
    spark: SparkSession, data_dir: str, output: str | None = None, name: str = "updates"
) -> DataFrame:
    """Run the initial load, apply the next delivery, and compare each output before and after."""
    outputs = StoredOutputs(spark, output or new_folder(spark, "follow-up"))
    customers = read_table(spark, data_dir, "customer_master")
    delivery = read_table(spark, data_dir, "transaction_updates")
    outputs.open(read_table(spark, data_dir, "raw_transactions"), customers)

    def get_candidate_keys(output_name: str) -> DataFrame:
        """Return the output's stored keys that the delivery could have added."""
        if output_name == etl.RANKING_OUTPUT:
            keys = outputs.read(output_name).select("customer_id")
        else:
            key = "customer_id" if output_name == etl.SUMMARY_OUTPUT else ID
            keys = semi_join_keys(
                outputs.read(output_name).select(key), delivery.select(key).distinct()
            )
        return keys.toDF("key").withColumn("output_name", lit(output_name))

    def summarise_output(output_name: str) -> DataFrame:
        stored = outputs.read(output_name).withColumnRenamed("total_amount", "amount")
        aggregates = count("*").alias("rows"), money.total().alias("amount")
        return stored.agg(lit(output_name).alias("output_name"), *aggregates)

    keyed_outputs = (
        etl.VALID_OUTPUT,
        etl.UNMAPPED_OUTPUT,
        etl.SUMMARY_OUTPUT,
        etl.RANKING_OUTPUT,
    )
    keys_before = materialize(
        reduce(DataFrame.union, map(get_candidate_keys, keyed_outputs))
    )
    before = materialize(
        reduce(
            DataFrame.union, map(summarise_output, [etl.ERROR_OUTPUT, *keyed_outputs])
        )
    )
    outputs.apply(delivery, name, customers)
    after = reduce(
        DataFrame.union, map(summarise_output, [etl.ERROR_OUTPUT, *keyed_outputs])
    )

    inserted = anti_join_keys(
        reduce(DataFrame.union, map(get_candidate_keys, keyed_outputs)), keys_before
    ).drop("key")
    inserted = inserted.union(invalid_rows(delivery).select(lit(etl.ERROR_OUTPUT)))
    return (
        before.select("output_name", col("rows").alias("rows_before"))
        .join(after.toDF("output_name", "rows_after", "amount_after"), "output_name")
        .join(inserted.groupBy("output_name").count(), "output_name", "left")
        .withColumn("rows_entered", zeroifnull("count"))
        .select(
            "output_name", "rows_before", "rows_after", "rows_entered", "amount_after"
        )
    )


def _outputs_sql(source: str) -> str:
    return f"""(
        WITH latest AS MATERIALIZED {sql.current(source)},
        mapped AS (FROM latest JOIN customer_master USING (customer_id)),
        summary AS (SELECT customer_id, province, {sql.TOTAL} AS amount FROM mapped GROUP BY ALL)
        SELECT 'valid_transactions' AS output_name, transaction_id AS id, amount FROM mapped
        UNION ALL SELECT 'error_records', NULL, amount FROM {source} WHERE {sql.VALID} IS NOT TRUE
        UNION ALL SELECT 'unmapped_records', transaction_id, amount
            FROM latest ANTI JOIN customer_master USING (customer_id)
        UNION ALL SELECT 'customer_summary', customer_id, amount FROM summary
        UNION ALL SELECT 'top_customers', customer_id, amount FROM summary
            QUALIFY rank() OVER (PARTITION BY province ORDER BY round(amount, 2) DESC) <= 3)"""


OUTPUTS_AFTER_DELIVERY_SQL = f"""
WITH earlier AS MATERIALIZED {_outputs_sql("raw_transactions")},
later AS MATERIALIZED {_outputs_sql("(FROM raw_transactions UNION ALL FROM transaction_updates)")}
SELECT name AS output_name,
    (SELECT count(*) FROM earlier WHERE output_name = name) AS rows_before,
    (SELECT count(*) FROM later WHERE output_name = name) AS rows_after,
    CASE WHEN name = 'error_records'
        THEN (SELECT count(*) FROM transaction_updates WHERE {sql.VALID} IS NOT TRUE)
        ELSE (SELECT count(*) FROM (SELECT output_name, id FROM later
            EXCEPT SELECT output_name, id FROM earlier) WHERE output_name = name)
    END AS rows_entered,
    (SELECT {sql.TOTAL} FROM later WHERE output_name = name) AS amount_after
FROM unnest(['error_records', 'valid_transactions', 'unmapped_records', 'customer_summary',
    'top_customers']) AS outputs(name)
"""
