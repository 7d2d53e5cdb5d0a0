"""Benchmarks for joins, caching and skew mitigation, and checks that results are unchanged."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, fields, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from clearbook.functions import money
from clearbook.operators.aggregates import (
    CUSTOMER_KEYS,
    direct_totals,
    join_customer_details,
    salted_totals,
    totals_reports,
)
from clearbook.operators.cost import ExecutionMetrics, measure_execution
from clearbook.operators.joins import STRATEGIES, LookupJoin
from clearbook.operators.skew import profile_partitions, count_rows_per_key
from clearbook.scratch import materialize, new_folder, reused
from clearbook.session import session_settings
from clearbook.sizing import estimate_bytes, shuffle_partitions
from clearbook.sources.parquet import write_noop, write_parquet, write_and_verify
from clearbook.sources.synthetic import synthetic_customers, synthetic_payments
from clearbook.sources.tables import read_table

RELATIVE_TOLERANCE = 1e-9
SMALLEST_SPLIT = 256 * 1024
LARGEST_SPLIT = 64 * 1024**2
REPORT_COLUMNS = (
    "report",
    "position",
    "customer_id",
    "province",
    "customer_count",
    "n_tx",
    "total_amount",
)


def adaptive_skew_settings(
    facts: DataFrame, threshold_bytes: int | None = None
) -> dict[str, str]:
    """Return AQE settings that split the skewed partitions of a sort-merge join.

    Spark defaults to a fixed 256 MB threshold. Here it scales with the table size unless
    `threshold_bytes` is given.
    """
    partition_bytes = estimate_bytes(facts) // shuffle_partitions(facts.sparkSession)
    split_size = str(
        threshold_bytes or min(max(partition_bytes, SMALLEST_SPLIT), LARGEST_SPLIT)
    )
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": split_size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": split_size,
    }


def _read_payments_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    customers = read_table(spark, data_dir, "customer_master").select(*CUSTOMER_KEYS)
    return read_table(spark, data_dir, "skewed_transactions"), customers


def _distinct_plans(
    join: LookupJoin, strategies: Sequence[str]
) -> dict[str, list[str]]:
    """Group the requested join strategies by the strategy they resolve to."""
    plans = defaultdict(list)
    for strategy in strategies:
        plans[join.resolve(strategy)].append(strategy)
    return plans


def control_totals(
    payments: DataFrame, customers: DataFrame, strategies: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Return one row with the join's control totals and whether all `strategies` agree on them."""
    amounts = payments.select("customer_id", "amount")
    ids = customers.select("customer_id")
    join = LookupJoin(amounts, ids, "customer_id")
    strategy_totals = [
        join.run(strategy).agg(count("*").alias("rows"), money.total().alias("amount"))
        for strategy in _distinct_plans(join, strategies)
    ]
    low, high = F.min("amount"), F.max("amount")
    amounts_match = low.eqNullSafe(high) | (
        high - low < RELATIVE_TOLERANCE * F.abs(high)
    )
    totals = reduce(DataFrame.unionByName, strategy_totals).agg(
        F.max("rows").alias("joined_rows"),
        high.alias("joined_amount"),
        ((F.min("rows") == F.max("rows")) & amounts_match).alias("strategies_agree"),
    )
    counts = struct(
        zeroifnull(F.sum("row_count")).alias("rows"), count("*").alias("groups")
    )
    rows_per_customer = count_rows_per_key(payments, "customer_id")
    report = totals.withColumn("sizes", rows_per_customer.agg(counts).scalar()).select(
        col("sizes.rows").alias("transaction_rows"),
        customers.agg(count("*")).scalar().alias("customer_rows"),
        "joined_rows",
        "joined_amount",
        col("sizes.groups").alias("customer_groups"),
        "strategies_agree",
    )
    with session_settings(payments.sparkSession, adaptive_skew_settings(amounts)):
        return materialize(report)


def join_control_totals(
    spark: SparkSession, data_dir: str, strategies: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Compute control totals for the skewed join to verify that all join strategies agree."""
    return control_totals(*_read_payments_and_customers(spark, data_dir), strategies)


def _customer_totals(payments: DataFrame, customers: DataFrame) -> DataFrame:
    return join_customer_details(
        direct_totals(payments, "customer_id"), customers
    ).drop("customer_name")


def build_combined_reports(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Union the three `totals_reports`, caching the totals only while the reports are computed."""
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    with reused(_customer_totals(payments, customers)) as totals:
        return materialize(
            reduce(union, totals_reports(totals)).select(*REPORT_COLUMNS)
        )


def shared_totals_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer count, province totals and top ten customers from one scan of payments."""
    return build_combined_reports(*_read_payments_and_customers(spark, data_dir))


def _run_benchmarks(
    payments: DataFrame, customers: DataFrame
) -> Iterator[tuple[str, str, dict]]:
    spark = payments.sparkSession
    # A plain shuffle sends the hot key to one task. Compute its row count without running the join.
    partition_stats = profile_partitions(
        payments, "customer_id", shuffle_partitions(spark)
    )
    baseline = partition_stats.agg(F.max("row_count").alias("largest_task_rows"))
    yield "join", "no remedy (not run)", baseline.first().asDict()

    join = LookupJoin(payments, customers, "customer_id")
    with session_settings(spark, adaptive_skew_settings(payments)):
        plans = _distinct_plans(join, STRATEGIES)
        # Warm up so that the first variant's timing excludes compilation and cold reads.
        write_noop(join.run("merge"))
        for strategy, requested in plans.items():
            # Copy the join so that each strategy's metrics include its own hot key detection.
            metrics = measure_execution(partial(replace(join).run, strategy))
            yield "join", strategy, {
                "requested_as": ",".join(requested),
                **asdict(metrics),
            }

    for name, totals in (("direct", direct_totals), ("salted", salted_totals)):
        yield "totals", name, asdict(
            measure_execution(partial(totals, payments, "customer_id"))
        )

    totals = _customer_totals(payments, customers)
    yield "three reports", "recomputed", asdict(
        measure_execution(partial(totals_reports, totals))
    )
    with reused(totals):
        yield "three reports", "cached", asdict(
            measure_execution(partial(totals_reports, totals))
        )


def compare_costs(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Run each join strategy, both kinds of totals, and three reports with and without a cache.

    Gives one row of `Cost` per variant. A join is named by the strategy that ran, and runs once;
    `requested_as` lists the requests that come down to it. Times depend on the cluster; rows and
    bytes moved do not.
    """
    rows = [
        {"comparison": comparison, "variant": variant, **metrics}
        for comparison, variant, metrics in _run_benchmarks(payments, customers)
    ]
    arrow_types = {float: pa.float64(), int: pa.int64()}
    schema = pa.schema(
        [(name, pa.string()) for name in ("comparison", "variant", "requested_as")]
        + [(field.name, arrow_types[field.type]) for field in fields(ExecutionMetrics)]
    )
    return payments.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def tuning_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runtime and I/O of join strategies, skew mitigation and caching. Writes no output."""
    return compare_costs(*_read_payments_and_customers(spark, data_dir))


def synthetic_load_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Write a synthetic fact table for load testing, by default with the real table's row count.

    Payments go to `output_dir/payments` and the customers they reference to `output_dir/customers`.
    """
    output_dir = output_dir or new_folder(spark, "load-test")
    if rows is None:
        rows = read_table(spark, data_dir, "skewed_transactions").count()
    write_parquet(synthetic_customers(spark), f"{output_dir}/customers")
    return write_and_verify(synthetic_payments(spark, rows), f"{output_dir}/payments")


CONTROL_TOTALS_SQL = """
SELECT (SELECT count(*) FROM skewed_transactions) AS transaction_rows,
    (SELECT count(*) FROM customer_master) AS customer_rows,
    count(*) AS joined_rows, sum(amount) AS joined_amount,
    (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM skewed_transactions))
        AS customer_groups,
    true AS strategies_agree
FROM skewed_transactions JOIN customer_master USING (customer_id)
"""

TOTALS_REPORTS_SQL = """
WITH totals AS (
    SELECT customer_id, province, count(*) AS n, sum(amount) AS total,
        row_number() OVER (ORDER BY round(sum(amount), 2) DESC NULLS LAST, customer_id) AS place
    FROM skewed_transactions JOIN customer_master USING (customer_id) GROUP BY customer_id, province
)
SELECT 'TOP10' AS report, CAST(place AS INT) AS position, customer_id, province,
    CAST(1 AS BIGINT) AS customer_count, n AS n_tx, total AS total_amount
FROM totals WHERE place <= 10
UNION ALL
SELECT 'PROVINCE', NULL, NULL, province, count(*), CAST(sum(n) AS BIGINT), sum(total)
FROM totals GROUP BY province
UNION ALL
SELECT 'COUNT', NULL, NULL, NULL, count(*), CAST(coalesce(sum(n), 0) AS BIGINT), sum(total)
FROM totals
"""
