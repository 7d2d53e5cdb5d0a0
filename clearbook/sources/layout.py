"""Writers that control how rows are distributed across Parquet files.

Every writer overwrites any previous output at its path and returns the table read back from there.

The layout depends only on the arguments, regardless of table size. Each file is written by a single
task, so for a hot customer or day, request more files per shard, partition or group.
"""

import math
from collections.abc import Sequence
from itertools import groupby
from posixpath import dirname

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from clearbook.operators.broadcast import broadcast_if_small
from clearbook.operators.chains import one_task_each
from clearbook.operators.joins import lookup_join, null_safe_join
from clearbook.operators.ranking import row_number_by_range
from clearbook.operators.skew import assign_salt, count_rows_per_key
from clearbook.scratch import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize_small,
    temporary_folder,
)
from clearbook.session import session_settings
from clearbook.sizing import measure_bytes, estimate_shuffle_tasks
from clearbook.sources import filesystem
from clearbook.sources.parquet import read_parquet, require_same_count, write_parquet

# Spark pads part file numbers to five digits; beyond that, names no longer sort numerically.
MAX_SORTED_FILES = 100_000
# Target in-memory size of the rows that each task sorts for a clustered table.
SORT_BYTES = 128 * 1024**2
# With two concurrent writers allowed, a task that writes a single partition skips the sort by
# partition column.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def _write_and_read_back(
    df: DataFrame, path: str, folder_column: str | None = None, max_rows: int = 0
) -> DataFrame:
    write_parquet(df, path, folder_column, max_rows)
    return read_parquet(df.sparkSession, path, df.schema, folder_column)


def _require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}.")


def normalize_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Convert empty strings to null for planning and reporting, as the two share a partition."""
    return df.withColumn(column, when(col(column).cast("string") != "", col(column)))


def _repartition_by_split(
    df: DataFrame, column: str, split_id: Column, min_tasks: int = 1
) -> DataFrame:
    """Assign the splits of each output partition to consecutive tasks to avoid hash collisions."""
    num_tasks = max(estimate_shuffle_tasks(df), min_tasks)
    task_id = pmod(F.hash(column).cast("bigint") + split_id, lit(num_tasks)).cast("int")
    return (
        df.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def _require_sortable_file_count(files: int) -> None:
    if files > MAX_SORTED_FILES:
        raise ValueError(f"At most {MAX_SORTED_FILES} files sort by name, not {files}.")


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance `df` by `column`, so small partitions get one file and large ones many tasks."""
    return df.hint("rebalance", col(column))


def file_stats(df: DataFrame, folder_column: str, *aggregates: Column) -> DataFrame:
    """Return the partition, `file`, `rows` and `aggregates` for each file `df` is read from."""
    per_file = df.groupBy(folder_column, col("_metadata.file_path").alias("file"))
    return per_file.agg(count("*").alias("rows"), *aggregates)


def write_files_per_folder(
    df: DataFrame, path: str, column: str, files: int = 1
) -> DataFrame:
    """Write `df` partitioned by `column`, with up to `files` files per partition."""
    _require_positive(files=files)
    normalized = normalize_partition_values(df, column)
    return _write_and_read_back(
        _repartition_by_split(
            normalized, column, assign_salt(normalized, files), files
        ),
        path,
        column,
    )


def write_files_per_group(
    df: DataFrame, path: str, column: str, group: Sequence[str], files: int = 1
) -> DataFrame:
    """Write `df` partitioned by `column`, with up to `files` files per partition and `group`."""
    _require_positive(files=files)
    normalized = normalize_partition_values(df, column)
    join_keys = [column, *group]
    group_id = row_number().over(Window.partitionBy(column).orderBy(*group))
    groups = materialize_small(
        normalized.select(*join_keys).distinct().withColumn("_group", group_id)
    )
    max_groups = groups.agg(F.max("_group")).first()[0] or 1
    with_group_ids = null_safe_join(
        normalized, broadcast_if_small(groups), join_keys, "inner"
    )
    split_id = col("_group") * files + assign_salt(normalized, files)
    repartitioned = _repartition_by_split(
        with_group_ids, column, split_id, max_groups * files
    )
    return _write_and_read_back(repartitioned.drop("_group"), path, column)


def write_capped(
    df: DataFrame,
    path: str,
    column: str,
    max_rows: int,
    folder_sizes: DataFrame | None = None,
) -> DataFrame:
    """Write `df` partitioned by `column`, with at most `max_rows` rows per file.

    A partition within the limit gets one file. A larger one is salted into one split per required
    file, so it is written in parallel and produces at most twice that many files. Pass
    `folder_sizes` (`column`, `row_count`) to save a pass over `df` if it is cheaper to obtain.
    """
    _require_positive(max_rows=max_rows)
    normalized = normalize_partition_values(df, column)
    row_counts = (
        count_rows_per_key(normalized, column) if folder_sizes is None else folder_sizes
    )
    oversized = materialize_small(
        normalize_partition_values(row_counts, column)
        .groupBy(column)
        .agg(ceil(F.sum("row_count") / max_rows).alias("_pieces"))
        .filter(col("_pieces") > 1)
    )
    with_split_counts = null_safe_join(
        normalized, broadcast_if_small(oversized), [column], "left"
    )
    repartitioned = _repartition_by_split(
        with_split_counts, column, assign_salt(normalized, coalesce("_pieces", lit(1)))
    )
    return _write_and_read_back(repartitioned.drop("_pieces"), path, column, max_rows)


def compact_partitions(
    df: DataFrame, path: str, column: str, max_rows: int
) -> DataFrame:
    """Compact a Parquet table to `path`, using the fewest files of at most `max_rows` rows.

    Each row's target file is derived from its index in its source file and the row counts of the
    preceding files, so large partitions are compacted in parallel. The source is not modified.
    Raises if the source and output row counts differ.
    """
    _require_positive(max_rows=max_rows)
    cumulative_rows = F.sum("rows").over(Window.partitionBy(column).orderBy("file"))
    files = materialize_small(
        file_stats(df, column).withColumn("_start", cumulative_rows - col("rows"))
    )
    with_metadata = df.withColumns(
        {"_file": col("_metadata.file_path"), "_row": col("_metadata.row_index")}
    )
    file_offsets = files.select(col("file").alias("_file"), "_start")
    with_offsets = lookup_join(
        with_metadata, file_offsets, "_file", strategy="broadcast"
    )
    repartitioned = _repartition_by_split(
        with_offsets, column, expr(f"(_start + _row) div {max_rows}")
    )
    compacted = _write_and_read_back(
        repartitioned.select(*df.columns), path, column, max_rows
    )
    require_same_count(
        path, files.agg(F.sum("rows")).first()[0] or 0, compacted.count()
    )
    return compacted


def write_sorted(
    df: DataFrame, path: str, order_by: Sequence[Column], files: int | None = None
) -> DataFrame:
    """Write `df` globally sorted across files in name order, adding a `position` column."""
    files = estimate_shuffle_tasks(df) if files is None else files
    _require_positive(files=files)
    _require_sortable_file_count(files)
    return _write_and_read_back(
        row_number_by_range(df, order_by, "position", ranges=files), path
    )


def _range_partition_and_sort(
    sharded: DataFrame, order_by: Sequence[Column | str], ranges: int
) -> DataFrame:
    """Range-partition the rows evenly and sort within each partition."""
    salted = sharded.withColumn("_piece", assign_salt(sharded, ranges))
    repartitioned = salted.repartitionByRange(ranges, *order_by, "_piece").drop(
        "_piece"
    )
    return repartitioned.sortWithinPartitions(*order_by)


def _write_merged_ranges(sorted_ranges: DataFrame, path: str) -> DataFrame:
    """Stage the sorted ranges, then concatenate them in order into one file per `shard`."""
    spark = sorted_ranges.sparkSession
    with temporary_folder(spark, "sorted-ranges") as staging_dir:
        with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            write_parquet(sorted_ranges, staging_dir, "shard")
        reader = spark.read.schema(sorted_ranges.schema).option("basePath", staging_dir)
        files = filesystem.glob(spark, f"{staging_dir}/shard=*/part-*")
        dfs_by_shard = [
            list(map(reader.parquet, shard_files))
            for _, shard_files in groupby(files, dirname)
        ]
        with one_task_each(dfs_by_shard) as merged, session_settings(
            spark, _WRITE_UNSORTED
        ):
            return _write_and_read_back(
                merged.select(*sorted_ranges.columns), path, "shard"
            )


def write_clustered(
    df: DataFrame,
    path: str,
    key: str,
    order_by: Sequence[Column],
    shards: int,
    files_per_shard: int = 1,
    sort_bytes: int = SORT_BYTES,
) -> DataFrame:
    """Write `df` partitioned by `shard`, clustered by `key` and sorted by `order_by` within a key.

    The shard depends only on the key, so readers can compute which one to scan. If
    `files_per_shard` is above 1, it is an average: the table is range-partitioned evenly, so a
    shard with a hot key gets more files. Reading a shard's files in name order preserves row order.

    With one file per shard, a table larger than `sort_bytes` is sorted in ranges of about that
    size, which are then concatenated. No task has to hold a whole shard, however skewed its keys.
    """
    _require_positive(
        shards=shards, files_per_shard=files_per_shard, sort_bytes=sort_bytes
    )
    sharded = df.withColumn("shard", pmod(F.hash(key), lit(shards)))
    order_by = ["shard", key, *order_by]
    if files_per_shard > 1:
        _require_sortable_file_count(ranges := shards * files_per_shard)
        return _write_and_read_back(
            _range_partition_and_sort(sharded, order_by, ranges), path, "shard"
        )
    if (ranges := math.ceil(measure_bytes(df) / sort_bytes)) > 1:
        _require_sortable_file_count(ranges)
        return _write_merged_ranges(
            _range_partition_and_sort(sharded, order_by, ranges), path
        )
    repartitioned = sharded.repartitionById(shards, "shard")
    return _write_and_read_back(
        repartitioned.sortWithinPartitions(*order_by), path, "shard"
    )


def write_balanced(
    df: DataFrame, path: str, shards: int, files_per_shard: int = 1
) -> DataFrame:
    """Write `df` partitioned by `shard`, in files of nearly equal size regardless of key skew."""
    _require_positive(shards=shards, files_per_shard=files_per_shard)
    repartitioned = df.repartition(shards * files_per_shard)
    return _write_and_read_back(
        repartitioned.withColumn("shard", spark_partition_id() % shards), path, "shard"
    )
