"""Synthetic customer and payment datasets of any size, generated on the cluster.

Every value is derived from the row number, so output is deterministic regardless of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    format_string,
    get,
    lit,
    lpad,
    sequence,
    shiftrightunsigned,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from clearbook.functions.money import round_to_cents
from clearbook.functions.times import utc_date
from clearbook.schemas import STATUSES, TRANSACTION_COLUMNS

# Load test parameters: the customers, the prime stride that distributes rows evenly across them,
# the fraction of rows that the skewed key assigns to the first customer, and the amount range.
PROVINCES = ("Hanoi", "HoChiMinh", "DaNang", "HaiPhong", "CanTho")
CUSTOMER_COUNT = 20_000
CUSTOMER_STRIDE = 7919
HOT_KEY_FRACTION = 0.6
LOWEST_AMOUNT, AMOUNT_SPAN = 10_000, 5_000_000

FEWEST_ROWS_PER_TASK = 20_000
ROWS_PER_TASK = 5_000_000
SAMPLE_START = "2024-06-01 00:00:00Z"
SAMPLE_DAYS = 90
DEFECT_RATE = 0.05


def _row_numbers(spark: SparkSession, count: int) -> DataFrame:
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // FEWEST_ROWS_PER_TASK
    )
    num_partitions = max(1, parallelism, count // ROWS_PER_TASK)
    return spark.range(0, count, 1, num_partitions)


def _uniform(seed: str, *extra_columns: str) -> Column:
    """Return a deterministic uniform value in [0, 1) per row, independent across seeds."""
    return shiftrightunsigned(xxhash64(lit(seed), "id", *extra_columns), 11) / float(
        2**53
    )


def _round_robin(values: Sequence[str], number: Column) -> Column:
    return get(lit(list(values)), (number % len(values)).cast("int"))


def _customer_id(number: Column, customers: int) -> Column:
    digits = max(5, len(str(customers)))
    return concat(lit("C"), lpad(number.cast("string"), digits, "0"))


def _timestamp_after_start(seconds: Column) -> Column:
    start = unix_seconds(lit(SAMPLE_START).cast("timestamp"))
    return timestamp_seconds(start + floor(seconds))


def synthetic_customers(spark: SparkSession, count: int = CUSTOMER_COUNT) -> DataFrame:
    """Generate customers with IDs from `C00000`, distributed evenly across five provinces."""
    row_id = col("id")
    return _row_numbers(spark, count).select(
        _customer_id(row_id, count).alias("customer_id"),
        concat(lit("Customer "), row_id.cast("string")).alias("customer_name"),
        _round_robin(PROVINCES, row_id).alias("province"),
        _timestamp_after_start(_uniform("created") * -365 * 86_400).alias("created_at"),
    )


def synthetic_payments(
    spark: SparkSession,
    rows: int,
    customers: int = CUSTOMER_COUNT,
    hot_share: float = HOT_KEY_FRACTION,
) -> DataFrame:
    """Generate a fact table with uniform (`customer_id`) and skewed (`skewed_customer_id`) keys."""
    row_id = col("id")
    uniform_key = (row_id % customers) * CUSTOMER_STRIDE % customers
    skewed_key = when(_uniform("hot") < hot_share, 0).otherwise(uniform_key)
    return _row_numbers(spark, rows).select(
        row_id.alias("transaction_id"),
        _customer_id(uniform_key, customers).alias("customer_id"),
        _customer_id(skewed_key, customers).alias("skewed_customer_id"),
        (LOWEST_AMOUNT + _uniform("amount") * AMOUNT_SPAN).alias("amount"),
        _round_robin(STATUSES, row_id).alias("status"),
    )


def sample_transactions(spark: SparkSession, count: int, customers: int) -> DataFrame:
    """Generate `count` sample transactions covering each data quality issue the jobs handle.

    Each issue affects about 5% of transactions: three versions of the same transaction, a missing
    customer ID, an unknown customer ID, or a non-positive amount.
    """

    def has_defect(defect: str) -> Column:
        return _uniform(defect) < DEFECT_RATE

    revision = explode(sequence(lit(0), when(has_defect("revised"), 2).otherwise(0)))
    customer_index = when(has_defect("unknown"), customers).otherwise(
        floor(_uniform("payer") * customers)
    )
    amount = round_to_cents(
        LOWEST_AMOUNT + _uniform("amount", "revision") * AMOUNT_SPAN
    )
    offset_seconds = _uniform("time") * SAMPLE_DAYS * 86_400
    fields = {
        "transaction_id": format_string("T%010d", "id"),
        "customer_id": when(
            ~has_defect("missing"), _customer_id(customer_index, customers)
        ),
        "amount": when(has_defect("amount defect"), -amount).otherwise(amount),
        "status": _round_robin(STATUSES, col("id") + col("revision")),
        "transaction_time": _timestamp_after_start(offset_seconds),
        "updated_at": _timestamp_after_start(
            offset_seconds + 60 + col("revision") * 3_600
        ),
    }
    return (
        _row_numbers(spark, count)
        .withColumn("revision", revision)
        .withColumns(fields)
        .withColumn("order_date", utc_date("transaction_time").cast("string"))
        .select(*TRANSACTION_COLUMNS)
    )
