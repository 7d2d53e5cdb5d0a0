"""Jobs that upsert a newer customer export and update the affected transactions."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType

from clearbook.functions import money
from clearbook.functions.text import is_blank
from clearbook.operators.aggregates import CUSTOMER_KEYS, roll_up_totals, direct_totals
from clearbook.operators.joins import (
    lookup_join,
    left_join_customers,
    semi_join_keys,
    anti_join_keys,
)
from clearbook.operators.reconcile import diff_totals, require_empty, require_unique
from clearbook.operators.validation import invalid_rows
from clearbook.operators.versions import ID, current_versions, latest_per_key
from clearbook.plans import sql
from clearbook.plans.etl import (
    UNMAPPED_COLUMNS,
    UNMAPPED_OUTPUT,
    VALID_OUTPUT,
    VALID_TRANSACTION,
)
from clearbook.schemas import CUSTOMER, CUSTOMER_DETAILS, TRANSACTION, extend_schema
from clearbook.scratch import materialize, new_folder, reused
from clearbook.sources.folder_table import PartitionedTable
from clearbook.sources.journal import WriteAheadLog
from clearbook.sources.layout import normalize_partition_values, repartition_for_write
from clearbook.sources.numbered import KeyedTable
from clearbook.sources.parquet import (
    encode_partition_column,
    read_parquet,
    write_parquet,
)
from clearbook.sources.tables import read_customer_export, read_table

RETRIED_TRANSACTION = extend_schema(VALID_TRANSACTION, is_mapped=BooleanType())


def get_latest_customer_records(export_df: DataFrame) -> DataFrame:
    """Deduplicate an export by customer id, keeping the last record by file name and line."""
    valid_df = export_df.filter(~is_blank("customer_id"))
    latest_df = latest_per_key(valid_df, ["customer_id"], ["file_name", "line_order"])
    return latest_df.select(*CUSTOMER.names)


def customer_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the customer table that `merge_customer_export` maintains under `output`."""
    return KeyedTable(spark, f"{output}/customers", CUSTOMER, ["customer_id"])


def merge_customer_export(
    master: DataFrame, export_df: DataFrame, output: str
) -> DataFrame:
    """Upsert CSV records into the stored customer table, which is initialized from `master`.

    Each record replaces the entire customer row; those without an id go to `output/error_records`.
    The merged table is committed only if its key is unique and it differs from the stored table.
    Returns it with `change_kind`: INSERTED, UPDATED, UNCHANGED, or KEPT if not in the export.
    """
    table = customer_table(master.sparkSession, output)
    commit = table.last_commit() + 1

    def nest_details(customers: DataFrame, struct_name: str) -> DataFrame:
        return customers.select(
            "customer_id", struct(*CUSTOMER_DETAILS).alias(struct_name)
        )

    change_kind = (
        when(isnull("old"), "INSERTED")
        .when(isnull("new"), "KEPT")
        .when(col("old").eqNullSafe(col("new")), "UNCHANGED")
        .otherwise("UPDATED")
    )
    write_parquet(
        invalid_rows(export_df, ["MISSING_CUSTOMER_ID"]), f"{output}/error_records"
    )
    merged_df = materialize(
        nest_details(table.read() if commit else master, "old")
        .join(
            nest_details(get_latest_customer_records(export_df), "new"),
            "customer_id",
            "full",
        )
        .withColumns({"details": coalesce("new", "old"), "change_kind": change_kind})
        .select("customer_id", "details.*", "change_kind")
    )
    require_unique(merged_df, "customer_id")
    if (
        commit == 0
        or not merged_df.filter(
            col("change_kind").isin("INSERTED", "UPDATED")
        ).isEmpty()
    ):
        table.replace(merged_df, commit)
    return merged_df


def upsert_customer_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the newer CSV export into the customer table, keeping its key unique."""
    master = read_table(spark, data_dir, "customer_master")
    export_df = read_customer_export(spark, data_dir)
    return merge_customer_export(
        master, export_df, output or new_folder(spark, "customers")
    )


def retry_unmapped(output: str, customers: DataFrame) -> DataFrame:
    """Retry the batch job's unmapped transactions against `customers` (one row per id).

    Rows that now match move to their province partition in the valid output; the rest stay
    unmapped. Returns all retried rows with `is_mapped`. Reruns never add duplicates, even after a
    crash.
    """
    spark = customers.sparkSession
    valid_path = f"{output}/{VALID_OUTPUT}"
    unmapped_path = f"{output}/{UNMAPPED_OUTPUT}"

    def write_retried_rows(retried_df: DataFrame) -> None:
        resolved_df = retried_df.filter("is_mapped").select(*VALID_TRANSACTION.names)
        existing_ids_df = read_parquet(spark, valid_path, VALID_TRANSACTION).select(ID)
        new_df = anti_join_keys(
            resolved_df, semi_join_keys(existing_ids_df, resolved_df.select(ID))
        )
        partitioned_df = encode_partition_column(
            repartition_for_write(new_df, "province"), "province"
        )
        partitioned_df.write.parquet(valid_path, "append", "province")
        write_parquet(
            retried_df.filter("not is_mapped").select(*UNMAPPED_COLUMNS), unmapped_path
        )

    wal = WriteAheadLog(
        spark, f"{output}/_release", RETRIED_TRANSACTION, write_retried_rows
    )
    wal.finish()
    wal.run(
        left_join_customers(read_parquet(spark, unmapped_path, TRANSACTION), customers)
    )
    return wal.rows()


def remap_unmapped_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the transactions, then retry the unmapped ones against late-arriving customers."""
    output = output or new_folder(spark, "remap")
    raw_df = read_table(spark, data_dir, "raw_transactions")
    master = read_table(spark, data_dir, "customer_master")
    with reused(
        left_join_customers(current_versions(raw_df), master, keys_like=raw_df)
    ) as joined_df:
        mapped_df = joined_df.filter("is_mapped").select(*VALID_TRANSACTION.names)
        unmapped_df = joined_df.filter("not is_mapped").select(*UNMAPPED_COLUMNS)
        write_parquet(
            repartition_for_write(mapped_df, "province"),
            f"{output}/{VALID_OUTPUT}",
            "province",
        )
        write_parquet(unmapped_df, f"{output}/{UNMAPPED_OUTPUT}")

    retried_df = retry_unmapped(
        output, get_latest_customer_records(read_customer_export(spark, data_dir))
    )
    is_resolved = col("is_mapped").alias("is_resolved")
    return retried_df.select(
        ID, "customer_id", "amount", is_resolved, "customer_name", "province"
    )


def update_customer_details(table: PartitionedTable, customers: DataFrame) -> DataFrame:
    """Update customer names and provinces in a transaction table partitioned by province.

    `customers` must have one row per id. Only partitions with moved or renamed rows are rewritten,
    and the update is idempotent, even after a crash. Returns per-partition metrics. Fails if the
    row count or total amount read back from the table differs from before the update.
    """
    table.recover()
    new_details_df = normalize_partition_values(customers, "province").select(
        "customer_id", struct("customer_name", "province").alias("new")
    )
    old_details = struct("customer_name", "province")
    customer_totals_df = materialize(
        normalize_partition_values(table.read(), "province")
        .groupBy(*CUSTOMER_KEYS)
        .agg(count("*").alias("n"), money.total().alias("total"))
        .join(new_details_df, "customer_id", "left")
        .withColumn("new", coalesce("new", old_details))
    )
    changed_df = customer_totals_df.filter(col("new") != old_details)
    if not changed_df.isEmpty():
        partitions_df = changed_df.select(
            explode(array("province", "new.province")).alias("province")
        )
        updates_df = changed_df.select("customer_id", "new").distinct()
        joined_df = lookup_join(
            table.rows_in(partitions_df), updates_df, "customer_id", "left"
        )
        details = {
            name: coalesce("new", old_details)[name]
            for name in ("customer_name", "province")
        }
        table.rewrite(partitions_df.distinct(), joined_df.withColumns(details))

    after_df = materialize(
        direct_totals(normalize_partition_values(table.read(), "province"), "province")
    )
    totals_dfs = (
        df.withColumn("store", lit(table.path)) for df in (customer_totals_df, after_df)
    )
    mismatched_df = diff_totals(
        *(roll_up_totals(df, "store") for df in totals_dfs), "store"
    )
    require_empty(mismatched_df, "Relocating changed the rows or their total")

    def count_changed_rows(name: str) -> Column:
        return when(~col(name).eqNullSafe(col(f"new.{name}")), col("n"))

    moved_count = count_changed_rows("province")
    renamed_count = count_changed_rows("customer_name")
    metric_dfs = [
        customer_totals_df.select(
            "province", col("n").alias("rows_before"), moved_count.alias("moved_out")
        ),
        customer_totals_df.select(
            "new.province",
            moved_count.alias("moved_in"),
            renamed_count.alias("renamed_rows"),
        ),
        after_df.withColumnRenamed("n", "rows_after"),
    ]
    count_columns = (
        "rows_before",
        "rows_after",
        "moved_in",
        "moved_out",
        "renamed_rows",
    )
    sums = (zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return union_df.groupBy("province").agg(*sums, F.max("total").alias("amount_after"))


def relocate_moved_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store transactions by province, then apply the customer export's names and provinces."""
    output = output or new_folder(spark, "relocation")
    table = PartitionedTable(spark, output, VALID_TRANSACTION, "province")
    if not table.recover():
        raw_df = read_table(spark, data_dir, "raw_transactions")
        master = read_table(spark, data_dir, "customer_master")
        table.fill(
            lookup_join(
                current_versions(raw_df), master, "customer_id", keys_like=raw_df
            )
        )
    return update_customer_details(
        table, get_latest_customer_records(read_customer_export(spark, data_dir))
    )


MERGED_CUSTOMERS_SQL = f"""
WITH exported AS MATERIALIZED {sql.LAST_CUSTOMER_RECORDS}
SELECT e.*, CASE WHEN m.customer_id IS NULL THEN 'INSERTED'
    WHEN e IS DISTINCT FROM m THEN 'UPDATED' ELSE 'UNCHANGED' END AS change_kind
FROM exported e LEFT JOIN customer_master m ON e.customer_id = m.customer_id
UNION ALL
SELECT *, 'KEPT' FROM customer_master ANTI JOIN exported USING (customer_id)
"""

RETRIED_TRANSACTIONS_SQL = f"""
SELECT transaction_id, t.customer_id, amount, e.customer_id IS NOT NULL AS is_resolved,
    customer_name, province
FROM (FROM {sql.CURRENT} ANTI JOIN customer_master USING (customer_id)) t
LEFT JOIN {sql.LAST_CUSTOMER_RECORDS} e ON t.customer_id = e.customer_id
"""

UPDATED_PROVINCE_PARTITIONS_SQL = f"""
WITH stored AS (
    SELECT amount, nullif(m.province, '') AS old_folder,
        nullif(if(e.customer_id IS NULL, m.province, e.province), '') AS new_folder,
        old_folder IS DISTINCT FROM new_folder AS moved,
        e.customer_id IS NOT NULL AND e.customer_name IS DISTINCT FROM m.customer_name AS renamed
    FROM {sql.CURRENT} t JOIN customer_master m ON t.customer_id = m.customer_id
    LEFT JOIN {sql.LAST_CUSTOMER_RECORDS} e ON t.customer_id = e.customer_id
)
SELECT province, count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after, count(*) FILTER (is_after AND moved) AS moved_in,
    count(*) FILTER (NOT is_after AND moved) AS moved_out,
    count(*) FILTER (is_after AND renamed) AS renamed_rows,
    {sql.CENTS} FILTER (is_after) / 100 AS amount_after
FROM (SELECT *, old_folder AS province, false AS is_after FROM stored
    UNION ALL SELECT *, new_folder, true FROM stored)
GROUP BY province
"""
