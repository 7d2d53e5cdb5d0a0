"""Top-N and row numbering without sorting an entire table or hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    monotonically_increasing_id,
    spark_partition_id,
)

from clearbook.functions.text import is_one_of
from clearbook.operators.joins import null_safe_join
from clearbook.operators.skew import find_hot_keys
from clearbook.scratch import materialize
from clearbook.sizing import estimate_shuffle_tasks

RANK_METHODS = {"rank": F.rank, "dense_rank": dense_rank, "row_number": F.row_number}


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    output_col: str = "rank",
    method: str = "rank",
) -> DataFrame:
    """Return the rows ranked in the top `n` of each group, with their rank in `output_col`.

    With `rank` and `dense_rank`, tied rows share a rank and are all kept. Filtering directly on
    the rank lets Spark prune each partition to its local top `n` before the shuffle.
    """
    if method not in RANK_METHODS:
        raise ValueError(
            f"Unknown rank method {method!r}; choose one of {tuple(RANK_METHODS)}."
        )
    rank = RANK_METHODS[method]().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(col(output_col) <= n)


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with their `position`. Rows are numbered after the limit."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("position", position)


def row_number_by_range(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    group: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Assign 1-based row numbers by `order_by`, globally or within a few large groups.

    Rows are range-partitioned and sorted. A row's number is its position in its partition plus
    the row counts of the preceding partitions, held in a table of at most one row per partition
    and group. Spark resamples the range boundaries for each action, so the sorted rows are
    checkpointed. The result preserves the range partitions and their order.
    """
    sorted_df = materialize(
        df.repartitionByRange(ranges or estimate_shuffle_tasks(df), *group, *order_by)
        .sortWithinPartitions(*group, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(*group).orderBy("_range"))
    offsets = (
        sorted_df.groupBy(*group, "_range")
        .agg(count("*").alias("rows"), F.max("_serial").alias("last_serial"))
        .select(
            *group, "_range", (cumulative_rows - col("last_serial")).alias("_shift")
        )
    )
    joined = null_safe_join(sorted_df, broadcast(offsets), [*group, "_range"], "inner")
    return joined.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def row_number_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add `row_number()` per key as a bigint, for tables that may be heavily skewed.

    Hot keys are sorted across many tasks; all other keys use a window function. Either way, each
    row is shuffled once.
    """
    hot_keys = find_hot_keys(df, key)
    is_hot = is_one_of(key, hot_keys)
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    non_hot_df = df.filter(~is_hot).withColumn(output_col, row_number)
    if not hot_keys:
        return non_hot_df
    return non_hot_df.unionByName(
        row_number_by_range(df.filter(is_hot), order_by, output_col, [key])
    )
