"""Load test for a join on uniform and skewed keys, with and without skew mitigation.

One of the joins is deliberately skewed, so run this on sampled or synthetic data.
"""

import logging
import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from clearbook.errors import ReconciliationError
from clearbook.functions import money
from clearbook.operators.joins import lookup_join
from clearbook.operators.ranking import row_number_by_range
from clearbook.plans.tuning import RELATIVE_TOLERANCE, adaptive_skew_settings
from clearbook.schemas import schema_of
from clearbook.scratch import literal_table
from clearbook.session import session_settings
from clearbook.sources.tables import read_table

log = logging.getLogger(__name__)

JOIN_KEY = "customer_id"
# Prime stride that distributes consecutive payments across customers.
EVEN_STRIDE = 7919
LOAD_METRICS = schema_of(
    scenario=StringType(),
    joined_rows=LongType(),
    total_amount=DoubleType(),
    hottest_key_rows=LongType(),
    largest_task_rows=LongType(),
    hottest_key_was_split=BooleanType(),
)


def _with_uniform_key(payments: DataFrame, customers: DataFrame) -> DataFrame:
    indexed_customers = row_number_by_range(
        customers.select(JOIN_KEY), [asc(JOIN_KEY)], "number"
    )
    customer_count = lit(max(indexed_customers.count(), 1))
    customer_index = (
        pmod(pmod("transaction_id", customer_count) * EVEN_STRIDE, customer_count) + 1
    )
    return lookup_join(
        payments.drop(JOIN_KEY).withColumn("number", customer_index),
        indexed_customers,
        "number",
    )


def _in_pieces(payments: DataFrame, customers: DataFrame, pieces: int) -> DataFrame:
    salted = payments.withColumn("piece", pmod(F.hash("transaction_id"), lit(pieces)))
    replicated = customers.withColumn(
        "piece", explode(sequence(lit(0), lit(pieces - 1)))
    )
    return salted.join(replicated.hint("merge"), [JOIN_KEY, "piece"])


def _measure_task_load(joined: DataFrame) -> Row:
    """Evaluate every row and column of a join once and measure the output rows per task."""
    is_task = col("is_task")
    was_split = (col("first_task") < col("last_task")).alias("split")
    hottest_key = F.max(when(~is_task, struct("rows", was_split)))
    task_and_key_stats = (
        joined.select(JOIN_KEY, "amount", xxhash64(*joined.columns).alias("digest"))
        .withColumn("task", spark_partition_id())
        .groupingSets([["task"], [JOIN_KEY]], "task", JOIN_KEY)
        .agg(
            (grouping(JOIN_KEY) == 1).alias("is_task"),
            count("*").alias("rows"),
            money.total().alias("amount"),
            F.min("task").alias("first_task"),
            F.max("task").alias("last_task"),
            bit_xor("digest").alias("digest"),
        )
    )
    return task_and_key_stats.agg(
        zeroifnull(F.sum(when(is_task, col("rows")))).alias("joined_rows"),
        money.total("if(is_task, amount, NULL)").alias("total_amount"),
        zeroifnull(hottest_key["rows"]).alias("hottest_key_rows"),
        zeroifnull(F.max(when(is_task, col("rows")))).alias("largest_task_rows"),
        coalesce(hottest_key["split"], lit(False)).alias("hottest_key_was_split"),
        F.max("digest"),
    ).first()


def _results_match(expected: Row, actual: Row) -> bool:
    amounts = expected.total_amount or 0.0, actual.total_amount or 0.0
    is_close = math.isclose(*amounts, rel_tol=RELATIVE_TOLERANCE)
    return expected.joined_rows == actual.joined_rows and (
        is_close or all(map(math.isnan, amounts))
    )


def skew_load_test(
    payments: DataFrame,
    customers: DataFrame,
    tasks: int = 8,
    pieces: int = 8,
    oversized_bytes: int | None = None,
) -> DataFrame:
    """Run four sort-merge joins with `tasks` shuffle partitions and return `LOAD_METRICS` for each.

    - EVEN: payments are reassigned uniformly across customers.
    - SKEWED: payments keep their original customer ids.
    - SPREAD: like SKEWED, with every join key salted into `pieces` buckets.
    - ADAPTIVE: like SKEWED, with AQE splitting partitions larger than `oversized_bytes`.

    Writes no rows. Raises `ReconciliationError` if the last three differ in row count or amount.
    """
    if min(tasks, pieces) < 1:
        raise ValueError(
            f"tasks and pieces must be at least 1, not {tasks} and {pieces}."
        )
    spark = payments.sparkSession
    hinted_customers = customers.hint("merge")
    base_settings = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, base_settings):
        metrics = {
            "EVEN": _measure_task_load(
                _with_uniform_key(payments, customers).join(hinted_customers, JOIN_KEY)
            ),
            "SKEWED": _measure_task_load(payments.join(hinted_customers, JOIN_KEY)),
            "SPREAD": _measure_task_load(_in_pieces(payments, customers, pieces)),
        }
        with session_settings(spark, adaptive_skew_settings(payments, oversized_bytes)):
            # Repartition first: AQE can only split a skewed partition at map task boundaries.
            metrics["ADAPTIVE"] = _measure_task_load(
                payments.repartition(tasks).join(hinted_customers, JOIN_KEY)
            )
    log.info(
        "The hottest customer's task was split: %s",
        metrics["ADAPTIVE"].hottest_key_was_split,
    )
    for mitigation in ("SPREAD", "ADAPTIVE"):
        if not _results_match(metrics["SKEWED"], metrics[mitigation]):
            raise ReconciliationError(
                f"{mitigation} gave {metrics[mitigation]}, not {metrics['SKEWED']}"
            )
    return literal_table(
        spark, ((scenario, *row) for scenario, row in metrics.items()), LOAD_METRICS
    )


def skew_load_test_run(
    spark: SparkSession,
    data_dir: str,
    tasks: int = 8,
    pieces: int = 8,
    oversized_bytes: int | None = None,
) -> DataFrame:
    """Compare the largest task's row count across uniform, skewed, salted and AQE joins."""
    payments = read_table(spark, data_dir, "skewed_transactions")
    customers = read_table(spark, data_dir, "customer_master")
    metrics = skew_load_test(payments, customers, tasks, pieces, oversized_bytes)
    return metrics.drop("hottest_key_was_split")
