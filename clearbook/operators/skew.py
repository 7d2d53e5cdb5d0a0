"""Data skew utilities: hot key detection, salting, and partition size profiling."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    nullifzero,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from clearbook.functions.text import is_one_of
from clearbook.sizing import shuffle_partitions, max_sketch_tasks

# The hot key threshold is half an average shuffle partition, clamped to these shares of all rows.
LOWEST_HOT_SHARE, HIGHEST_HOT_SHARE = 0.0001, 0.01
# Salt buckets are hash-partitioned, so an even distribution needs several buckets per partition.
SALT_BUCKETS_PER_PARTITION = 64

# Maps each hot key value to its number of salt buckets.
HotKeys = dict[object, int]


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values that occur in at least `min_share` of the rows. Columns must share one type.

    Builds a frequent-items sketch per column in one scan, without shuffling keys or exact counts.
    There are no false negatives, no value below half of `min_share` is reported, and the error in
    `row_estimate` is at most a quarter of that share. Null counts as a value.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(11 / min_share)
    sketches = (
        expr(f"approx_top_k_accumulate(`{name}`, {max_tracked}) `{name}`")
        for name in columns
    )
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_tracked})")
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    num_tasks = max_sketch_tasks(df.sparkSession)
    # Merge in two stages so that no task receives more than the square root of the sketch count.
    return (
        df.coalesce(num_tasks)
        .groupBy(spark_partition_id() % math.isqrt(num_tasks))
        .agg(count("*").alias("_rows"), *sketches)
        .unpivot("_rows", list(columns), "key_column", "sketch")
        .groupBy("key_column")
        .agg(merged_sketch.alias("sketch"), F.sum("_rows").alias("total_rows"))
        .select(
            "key_column", estimates.alias("key_value", "row_estimate"), "total_rows"
        )
        .filter(col("row_estimate") >= 0.75 * min_share * col("total_rows"))
    )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Map each value of `key` that would overload a shuffle partition to its salt bucket count.

    Each hot key holds a minimum share of the rows, and its bucket count is proportional to its
    share, rounded up to the next power of two. The number of keys and buckets is therefore bounded
    at any table size. The mapping only affects how work is distributed, never query results.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    min_share = min(max(0.5 / num_partitions, LOWEST_HOT_SHARE), HIGHEST_HOT_SHARE)
    total_buckets = SALT_BUCKETS_PER_PARTITION * num_partitions
    return {
        row.key_value: 2
        ** (total_buckets * row.row_estimate // row.total_rows).bit_length()
        for row in find_frequent_values(df, [key], min_share).collect()
    }


def salt_bucket_count(key: str, hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
    values_by_bucket_count = defaultdict(list)
    for value, num_buckets in hot_keys.items():
        values_by_bucket_count[num_buckets].append(value)
    cases = (
        when(is_one_of(key, values), num_buckets)
        for num_buckets, values in values_by_bucket_count.items()
    )
    return coalesce(*cases, lit(1))


def assign_salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Assign each row of `df` to a zero-based salt bucket.

    Hashes the row and its input partition id instead of using a random number, so task retries are
    deterministic and exact duplicates from different partitions still spread across buckets.
    """
    return pmod(xxhash64(*df.columns, spark_partition_id()), lit(num_buckets)).cast(
        "int"
    )


def salt_column(df: DataFrame, key: str, hot_keys: HotKeys) -> Column:
    """Return the salt bucket for rows with a hot key, and 0 for all other rows."""
    return when(
        is_one_of(key, hot_keys), assign_salt(df, salt_bucket_count(key, hot_keys))
    ).otherwise(0)


def count_rows_per_key(
    df: DataFrame, key: str, count_column: str = "row_count"
) -> DataFrame:
    """Count the rows for each value of `key`."""
    return df.groupBy(key).agg(count("*").alias(count_column))


def _shuffle_partition_id(num_partitions: int, *keys: str) -> Column:
    """Return the partition id that a shuffle on `keys` assigns to each row."""
    return pmod(F.hash(*keys), lit(num_partitions)).alias("partition_id")


def profile_partitions(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Report the partition sizes a shuffle on `key` would produce, including empty partitions.

    Uses per-key counts, so the skewed shuffle itself never runs.
    """
    non_empty_df = (
        count_rows_per_key(df, key)
        .groupBy(_shuffle_partition_id(num_partitions, key))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("row_count").alias("largest_key"),
        )
    )
    partition_ids_df = df.sparkSession.range(0, num_partitions, 1, 1)
    sizes_df = partition_ids_df.select(col("id").cast("int").alias("partition_id"))
    sizes_df = sizes_df.join(non_empty_df, "partition_id", "left").fillna(0)

    global_window = Window.partitionBy()
    total_rows = F.sum("row_count").over(global_window)
    non_empty_sizes = sort_array(
        collect_list(nullifzero("row_count")).over(global_window)
    )
    upper_median = get(non_empty_sizes, (size(non_empty_sizes) / 2).cast("int"))
    return sizes_df.select(
        "partition_id",
        "row_count",
        try_divide("row_count", total_rows).alias("share"),
        try_divide("row_count", upper_median).alias("ratio_to_median"),
        total_rows.alias("total_rows"),
        F.max("largest_key").over(global_window).alias("hottest_key_rows"),
    )


def profile_salting(
    df: DataFrame,
    key: str,
    row_id: str,
    bucket_counts: Sequence[int],
    num_partitions: int,
) -> DataFrame:
    """Report the largest bucket and partition of a salted shuffle for each per-key bucket count.

    Rows are counted once, in fine-grained buckets that roll up to every candidate bucket count.
    """
    candidates = explode(lit(sorted(set(bucket_counts)))).alias("pieces")
    fine_bucket = pmod(xxhash64(row_id), lit(math.lcm(*bucket_counts))).cast("int")
    bucket_sizes_df = (
        df.groupBy(key, fine_bucket.alias("finest"))
        .count()
        .select("*", candidates)
        .groupBy("pieces", key, (col("finest") % col("pieces")).alias("piece"))
        .agg(F.sum("count").alias("rows"))
    )
    metrics_df = (
        bucket_sizes_df.groupBy(
            "pieces", _shuffle_partition_id(num_partitions, key, "piece")
        )
        .agg(F.sum("rows").alias("partition_rows"), F.max("rows").alias("piece_rows"))
        .groupBy("pieces")
        .agg(
            F.sum("partition_rows").alias("total_rows"),
            F.max("piece_rows").alias("largest_piece_rows"),
            F.max("partition_rows").alias("largest_partition_rows"),
        )
    )
    candidates_df = df.sparkSession.range(0, 1, 1, 1).select(candidates)
    share = try_divide("largest_partition_rows", "total_rows")
    profile_df = candidates_df.join(metrics_df, "pieces", "left").fillna(0)
    return profile_df.withColumn("largest_partition_share", share)
