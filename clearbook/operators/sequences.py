"""Gap detection in integer sequences, such as the offsets of a topic partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count_if,
    expr,
    getbit,
    inline,
    lit,
    shiftleft,
    shiftright,
    struct,
)


def count_gaps(df: DataFrame, group: Sequence[str], column: str) -> DataFrame:
    """Compute `gap_count` per group: the number of missing ranges between its min and max values.

    Comparing each value with the previous one would sort an entire group in one task. Instead,
    each block of 64 values is aggregated into a bitmap before the shuffle. Runs of consecutive
    values are counted within each bitmap, excluding those that continue from the previous block.
    """
    bit_mask = expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")
    bitmap = col("bits")
    blocks = df.groupBy(*group, shiftright(column, 6).alias("block")).agg(
        bit_or(bit_mask).alias("bits")
    )
    lower_boundary = struct(
        col("block").alias("border"),
        bit_count(bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))).alias("runs"),
        (getbit(bitmap, lit(0)) == 1).alias("touched"),
    )
    upper_boundary = struct(
        (col("block") + 1).alias("border"),
        lit(0).alias("runs"),
        (getbit(bitmap, lit(63)) == 1).alias("touched"),
    )
    spans_boundary = (count_if("touched") == 2).cast("int")
    return (
        blocks.select(*group, inline(array(lower_boundary, upper_boundary)))
        .groupBy(*group, "border")
        .agg((F.sum("runs") - spans_boundary).alias("runs"))
        .groupBy(*group)
        .agg((F.sum("runs") - 1).alias("gap_count"))
    )
