"""Query plans for the end-to-end jobs, generated without writing any output."""

import io
from collections.abc import Mapping
from contextlib import redirect_stdout
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clearbook.plans.etl import etl_steps
from clearbook.plans.orders import order_steps
from clearbook.sources.tables import read_customer_export, read_transaction_export


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def describe_steps(job: str, steps: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per step with its row count and query plan."""
    step_reports = (
        df.agg(lit(job), lit(step), count("*"), lit(get_formatted_plan(df)))
        for step, df in steps.items()
    )
    return reduce(DataFrame.union, step_reports).toDF(
        "job", "step", "row_count", "plan"
    )


def whole_job_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the batch and order jobs on the CSV exports and report each step's count and plan."""
    inputs = read_transaction_export(spark, data_dir), read_customer_export(
        spark, data_dir
    )
    batch_report = describe_steps("batch", etl_steps(*inputs))
    return batch_report.union(describe_steps("orders", order_steps(*inputs)))
