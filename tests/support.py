"""Helpers for building small test inputs and comparing results with DuckDB or plain Python rows."""

import csv
import itertools
import json
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from clearbook.schemas import CUSTOMER, MESSAGE, TRANSACTION, TRANSACTION_COLUMNS
from clearbook.scratch import literal_table
from clearbook.sources.tables import TABLES, table_path

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# AQE would otherwise coalesce small shuffles into one partition, hiding how rows are distributed.
FIXED_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@dataclass(frozen=True)
class DataSet:
    """A data directory and a DuckDB connection loaded with the same tables."""

    path: str
    db: duckdb.DuckDBPyConnection

    def rows(self, query: str) -> list[tuple]:
        return self.db.sql(query).fetchall()

    def value(self, query: str):
        return self.rows(query)[0][0]


def get_data_dir(name: str) -> str:
    """Return the path of the named data directory under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_transaction(
    transaction_id: str | None,
    customer_id: str | None = "C1",
    amount: float | None = 10.0,
    status: str | None = "SUCCESS",
    version: int | None = 0,
    day: str | None = "2025-05-01",
) -> tuple:
    """Build a transaction row. A higher `version` gives a later update timestamp."""
    updated_at = None if version is None else utc(f"2025-05-01 13:{version:02}")
    return (
        transaction_id,
        customer_id,
        amount,
        status,
        utc("2025-05-01 12:00"),
        updated_at,
        day,
    )


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    return literal_table(spark, rows, StructType.fromDDL(schema_ddl))


def make_transactions_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return literal_table(spark, rows, TRANSACTION)


def make_customers_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a customer DataFrame from (id, name, province) tuples."""
    return literal_table(spark, rows, CUSTOMER)


def as_text(value) -> str | float | None:
    """Format a datetime for CSV files and JSON messages; return other values unchanged."""
    return value.strftime("%Y-%m-%d %H:%M:%S") if isinstance(value, datetime) else value


def as_json(row: tuple) -> str:
    return json.dumps(dict(zip(TRANSACTION_COLUMNS, map(as_text, row))))


def make_messages_df(
    spark: SparkSession,
    *values: tuple | bytes | None,
    arrival: datetime = utc("2025-05-01 14:00"),
    first_offset: int = 0,
) -> DataFrame:
    """Build a message DataFrame for one topic partition from transaction rows or raw payloads."""
    payloads = (
        as_json(value).encode() if isinstance(value, tuple) else value
        for value in values
    )
    messages = enumerate(payloads, start=first_offset)
    rows = [
        (None, value, "transactions", 0, offset, arrival) for offset, value in messages
    ]
    return literal_table(spark, rows, MESSAGE)


def write_lines(path: Path, *lines: str) -> str:
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_csv(
    path: Path, rows: Iterable[tuple], schema: StructType = TRANSACTION
) -> str:
    """Write rows to a CSV file with a header and return its path."""
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([schema.names, *(map(as_text, row) for row in rows)])
    return str(path)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load the tables from `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.from_arrow(pq.read_table(table_path(data_dir, name))).create(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC regardless of the local time zone."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    exact_keys = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    float_keys = [
        (index, math.isnan(value), 0.0 if math.isnan(value) else value)
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    sides = (
        collect_rows(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    left, right = (sorted(side, key=_sort_key) for side in sides)
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for row, expected_row in zip(left, right):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    expected = connection.sql(query)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def list_data_files(directory: Path | str) -> list[Path]:
    return sorted(Path(directory).rglob("part-*.parquet"))


def read_parquet_rows(file: Path, *columns: str) -> list[tuple]:
    """Read the rows of one Parquet file in stored order, without using Spark."""
    table = pq.ParquetFile(file).read(columns or None)
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map each data file under `directory` to its modification time in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in list_data_files(directory)}


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


@contextmanager
def crash_after(owner: object, name: str, calls: int = 1) -> Iterator[None]:
    """Patch a function to raise after completing `calls` calls, and assert that the error propagates."""
    original = getattr(owner, name)
    counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise SimulatedCrash("interrupted by the test")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        with pytest.raises(Exception, match="interrupted by the test"):
            yield


def has_cached_tables(spark: SparkSession) -> bool:
    return not spark._jsparkSession.sharedState().cacheManager().isEmpty()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of `df`."""
    sizes = [
        row_count
        for _, row_count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts rows as they are computed."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle write row count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            counts.append(
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final AQE plan if `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
