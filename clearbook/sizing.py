"""DataFrame size and task count estimation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull
from pyspark.sql.types import BinaryType, StringType

# Fixed size of a field in a row, including padding and hash table overhead.
FIELD_BYTES = 16
# Minimum size on disk that justifies an extra task once all cores are busy.
SMALLEST_TASK_BYTES = 16 * 1024**2


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, as in `explain("cost")`. Runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a DataFrame with a flat schema in a single scan."""
    lengths = [
        zeroifnull(octet_length(field.name)).cast("bigint")
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    row_bytes = sum(lengths, lit(FIELD_BYTES * len(df.columns)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_shuffle_tasks(df: DataFrame) -> int:
    """Return the task count for a non-AQE shuffle: the session setting, or fewer for small data."""
    spark = df.sparkSession
    tasks = max(
        spark.sparkContext.defaultParallelism, estimate_bytes(df) // SMALLEST_TASK_BYTES
    )
    return min(shuffle_partitions(spark), tasks)


def max_sketch_tasks(spark: SparkSession) -> int:
    """Return the task limit for building sketches, each of which must be merged afterwards.

    The limit saturates the cluster but, unlike the input split count, does not grow with the data.
    """
    return 2 * max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
