"""Exports with specific file layouts. Reported statistics are computed from the written files."""

import math
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    explode,
    lit,
    nullif,
    octet_length,
    trunc,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from clearbook.functions import money
from clearbook.functions.times import truncate_timestamp, utc_date
from clearbook.operators.joins import lookup_join
from clearbook.operators.skew import count_rows_per_key
from clearbook.operators.validation import valid_rows
from clearbook.plans import sql
from clearbook.schemas import TRANSACTION
from clearbook.scratch import new_folder
from clearbook.sizing import estimate_shuffle_tasks
from clearbook.sources import filesystem, layout
from clearbook.sources.parquet import read_partitions, read_parquet, write_parquet
from clearbook.sources.tables import read_table

FILES_AT_DEFAULT_CAP = 64


def write_by_order_date(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_folder: int = 1,
) -> DataFrame:
    """Write raw transactions partitioned by order date and return per-partition statistics.

    One task writes each file, so increase `files_per_folder` as daily volume grows.
    """
    raw = read_table(spark, data_dir, "raw_transactions")
    output = output or new_folder(spark, "by-order-date")
    stored = layout.write_files_per_folder(raw, output, "order_date", files_per_folder)
    file_stats = layout.file_stats(stored, "order_date", money.total().alias("amount"))
    return file_stats.groupBy("order_date").agg(
        count("*").alias("file_count"),
        F.sum("rows").alias("row_count"),
        money.total().alias("total_amount"),
    )


def write_capped_province_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    row_cap: int | None = None,
) -> DataFrame:
    """Write raw transactions partitioned by province and return per-partition statistics.

    Each file holds at most `row_cap` rows, which defaults to 1/64 of the table's row count.
    """
    raw = read_table(spark, data_dir, "raw_transactions")
    provinces = read_table(spark, data_dir, "customer_master").select(
        "customer_id", "province"
    )
    if row_cap is None:
        row_cap = max(1, math.ceil(raw.count() / FILES_AT_DEFAULT_CAP))
    stored = layout.write_capped(
        lookup_join(raw, provinces, "customer_id", "left"),
        output or new_folder(spark, "capped"),
        "province",
        row_cap,
        folder_sizes=count_rows_per_key(raw, "customer_id").join(
            provinces, "customer_id", "left"
        ),
    )
    file_stats = layout.file_stats(stored, "province")
    return file_stats.groupBy("province").agg(
        F.sum("rows").alias("row_count"),
        lit(row_cap).cast("bigint").alias("row_cap"),
        count("*").alias("file_count"),
        F.max("rows").alias("largest_file_rows"),
    )


def compact_landed_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rows: int = 1_000_000,
    files_per_group: int = 1,
) -> DataFrame:
    """Land messages in one file per day and topic partition, compact them, and return daily stats.

    One task writes each landing file, so increase `files_per_group` as the daily volume of a topic
    partition grows.
    """
    output = output or new_folder(spark, "compaction")
    date_column = "arrival_date"
    messages = read_table(spark, data_dir, "topic_messages")
    landed = layout.write_files_per_group(
        messages.withColumn(date_column, utc_date("msg_timestamp")),
        f"{output}/landed",
        date_column,
        ["msg_topic", "msg_partition"],
        files_per_group,
    )
    compacted = layout.compact_partitions(
        landed, f"{output}/compacted", date_column, max_rows
    )

    value_bytes = zeroifnull(F.sum(octet_length("msg_value"))).alias("bytes")
    compacted_file_stats = layout.file_stats(compacted, date_column, value_bytes)
    daily_stats = compacted_file_stats.groupBy(date_column).agg(
        count("*").alias("files_after"),
        F.sum("rows").alias("row_count"),
        F.sum("bytes").alias("value_bytes"),
    )
    return count_rows_per_key(
        layout.file_stats(landed, date_column), date_column, "files_before"
    ).join(daily_stats, date_column)


def report_date_range(
    spark: SparkSession, table_path: str, first_day: date, last_day: date
) -> DataFrame:
    """Count and total valid rows per day and status, reading only the partitions in the range."""
    filesystem.require_input(spark, table_path)
    days = (
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    )
    partition_paths = (f"{table_path}/order_date={day}" for day in days)
    existing_paths = [
        path for path in partition_paths if filesystem.exists(spark, path)
    ]
    return (
        valid_rows(read_partitions(spark, table_path, TRANSACTION, existing_paths))
        .groupBy("order_date", "status")
        .agg(count("*").alias("row_count"), money.total().alias("total_amount"))
    )


def date_range_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = date(2025, 5, 23),
    last_day: date = date(2025, 5, 29),
) -> DataFrame:
    """Write raw transactions partitioned by order date, then report on a date range."""
    table_path = output or new_folder(spark, "date-store")
    raw = read_table(spark, data_dir, "raw_transactions")
    write_parquet(
        layout.repartition_for_write(raw, "order_date"), table_path, "order_date"
    )
    return report_date_range(spark, table_path, first_day, last_day)


def amount_sorted_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export the payments globally sorted by amount, with a `position` column."""
    payments = read_table(spark, data_dir, "skewed_transactions")
    sort_order = [asc("amount"), asc("transaction_id")]
    return layout.write_sorted(
        payments, output or new_folder(spark, "sorted"), sort_order, files
    )


def customer_clustered_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = 8,
    files_per_shard: int = 1,
) -> DataFrame:
    """Export shards clustered by customer and sorted by time, and return a per-customer index.

    One task sorts and writes each file, so increase `files_per_shard` to split a hot customer key.
    """
    raw = read_table(spark, data_dir, "raw_transactions")
    output = output or new_folder(spark, "clustered")
    sort_order = [asc("transaction_time")]
    stored = layout.write_clustered(
        raw, output, "customer_id", sort_order, shards, files_per_shard
    )
    return stored.groupBy("customer_id").agg(
        F.min("shard").alias("shard"),
        count_distinct("shard").alias("shard_count"),
        count("*").alias("row_count"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )


def rebalanced_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int = 8,
    files_per_shard: int = 1,
) -> DataFrame:
    """Rewrite the skewed payments as files of nearly equal size and return per-shard statistics.

    One task writes each file, so increase `shards` or `files_per_shard` as the table grows.
    """
    payments = read_table(spark, data_dir, "skewed_transactions")
    output = output or new_folder(spark, "balanced")
    stored = layout.write_balanced(payments, output, shards, files_per_shard)
    stats = stored.groupBy("shard").agg(
        count("*").alias("rows"), money.total().alias("amount")
    )
    shard_ids = spark.range(0, shards, 1, 1).select(
        col("id").cast("int").alias("shard")
    )
    global_window = Window.partitionBy()
    return shard_ids.join(stats, "shard", "left").select(
        "shard",
        zeroifnull("rows").alias("row_count"),
        zeroifnull(F.sum("rows").over(global_window)).alias("total_rows"),
        F.sum("amount").over(global_window).alias("total_amount"),
    )


def file_count_by_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw transactions in several layouts and compare their file counts and sizes.

    This demonstrates the small files problem: when writing by month without repartitioning on it
    first, every task writes a file to every partition directory.
    """
    output = output or new_folder(spark, "layouts")
    month = trunc(utc_date("transaction_time"), "month")
    transactions = read_table(spark, data_dir, "raw_transactions").withColumn(
        "month", month
    )
    num_tasks = estimate_shuffle_tasks(transactions)
    layouts = {
        "coalesced": (transactions.coalesce(math.ceil(num_tasks / 2)), None),
        "repartitioned": (transactions.repartition(num_tasks), None),
        "by_month_scattered": (transactions.repartition(num_tasks), "month"),
        "by_month_grouped": (
            layout.repartition_for_write(transactions, "month"),
            "month",
        ),
    }
    reports = []
    for name, (df, partition_column) in layouts.items():
        write_parquet(df, f"{output}/{name}", partition_column)
        stored = read_parquet(spark, f"{output}/{name}", transactions.schema)
        file_stats = stored.groupBy(
            "_metadata.file_path", "_metadata.file_size"
        ).count()
        reports.append(
            file_stats.agg(
                lit(name).alias("layout"),
                count("*").alias("file_count"),
                zeroifnull(F.sum("count")).alias("row_count"),
                F.min("count").alias("smallest_file_rows"),
                F.max("count").alias("largest_file_rows"),
                zeroifnull(F.sum("file_size")).alias("total_bytes"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def folder_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the partition count and skew of four candidate partition columns before writing.

    The median is computed from a histogram of partition sizes. A table of n rows has fewer than
    sqrt(2n) distinct sizes, regardless of the number of partitions.
    """
    raw = read_table(spark, data_dir, "raw_transactions")
    provinces = read_table(spark, data_dir, "customer_master").select(
        "customer_id", "province"
    )
    minute = unix_seconds(
        truncate_timestamp("transaction_time", timedelta(minutes=1))
    ).cast("string")
    candidates = raw.select(
        "order_date", "customer_id", minute.alias("transaction_minute")
    )
    customer_counts = count_rows_per_key(raw, "customer_id").join(
        provinces, "customer_id", "left"
    )
    size_histogram = (
        candidates.unpivot([], candidates.columns, "folder_column", "value")
        .withColumn("rows", lit(1))
        .union(customer_counts.select(lit("province"), "province", "row_count"))
        .groupBy("folder_column", nullif("value", lit("")))
        .agg(F.sum("rows").alias("rows"))
        .groupBy("folder_column", "rows")
        .agg(count("*").alias("folders"))
    )
    window = Window.partitionBy("folder_column")
    partition_count = F.sum("folders")
    past_midpoint = 2 * partition_count.over(
        window.orderBy("rows")
    ) > partition_count.over(window)
    candidate_names = explode(lit(["province", *candidates.columns])).alias(
        "folder_column"
    )
    return (
        size_histogram.withColumn("upper_rows", when(past_midpoint, col("rows")))
        .unionByName(spark.range(1).select(candidate_names), allowMissingColumns=True)
        .groupBy("folder_column")
        .agg(
            zeroifnull(F.sum("folders")).alias("folder_count"),
            zeroifnull(F.sum(col("folders") * col("rows"))).alias("row_count"),
            F.min("rows").alias("smallest_folder_rows"),
            F.min("upper_rows").alias("median_folder_rows"),
            F.max("rows").alias("largest_folder_rows"),
        )
        .withColumn("largest_share", try_divide("largest_folder_rows", "row_count"))
    )


PARTITION_SIZES_SQL = """
WITH folders AS (
    SELECT folder_column, count(*) AS n
    FROM (SELECT province, order_date, customer_id,
            CAST(floor(epoch(transaction_time) / 60) AS VARCHAR) AS transaction_minute
        FROM raw_transactions LEFT JOIN customer_master USING (customer_id))
    UNPIVOT INCLUDE NULLS (
        value FOR folder_column IN (province, order_date, customer_id, transaction_minute))
    GROUP BY folder_column, nullif(value, '')
)
SELECT folder_column, count(n) AS folder_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
    min(n) AS smallest_folder_rows, list(n ORDER BY n)[count(n) // 2 + 1] AS median_folder_rows,
    max(n) AS largest_folder_rows, max(n) / sum(n) AS largest_share
FROM unnest(['province', 'order_date', 'customer_id', 'transaction_minute']) AS names(folder_column)
LEFT JOIN folders USING (folder_column) GROUP BY folder_column
"""

DATE_PARTITIONS_SQL = f"""
SELECT nullif(order_date, '') AS order_date, CAST(1 AS BIGINT) AS file_count,
    count(*) AS row_count, {sql.TOTAL} AS total_amount
FROM raw_transactions GROUP BY 1
"""

COMPACTED_DAYS_SQL = f"""
SELECT {sql.utc_date("msg_timestamp")} AS arrival_date,
    count(DISTINCT (msg_topic, msg_partition)) AS files_before,
    CAST(ceil(count(*) / 1000000) AS BIGINT) AS files_after, count(*) AS row_count,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes
FROM topic_messages GROUP BY 1
"""

WEEK_TOTALS_SQL = f"""
SELECT order_date, status, count(*) AS row_count, {sql.TOTAL} AS total_amount
FROM raw_transactions WHERE {sql.VALID} AND regexp_full_match(order_date, '2025-05-2[3-9]')
GROUP BY ALL
"""

AMOUNT_POSITIONS_SQL = """
SELECT *, row_number() OVER (ORDER BY amount NULLS FIRST, transaction_id) AS position
FROM skewed_transactions
"""
