"""Parquet readers and writers, with row counts captured on write and verified on read-back."""

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.types import StringType, StructType

from clearbook.errors import ReconciliationError
from clearbook.schemas import extend_schema
from clearbook.sources import filesystem

log = logging.getLogger(__name__)

MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
MAX_NAME_BYTES = 255
# Spark's null partition name, a suffix its file listing skips, and NUL, which is invalid in paths.
RESERVED_IN_PATHS = r"^__HIVE_DEFAULT_PARTITION__\z|\._COPYING_\z|\x00"


def encode_partition_value(column: str) -> Column:
    """Return the partition directory value: the value itself, or its hash if it is not path-safe.

    Nulls and empty strings both map to the null partition.
    """
    value = col(column)
    # Escaping can triple the length.
    is_too_long = octet_length(value) > (MAX_NAME_BYTES - len(f"{column}=")) // 3
    hashed = concat(lit("other-"), sha2(value, 256))
    return when(is_too_long | value.rlike(RESERVED_IN_PATHS), hashed).when(
        value != "", value
    )


def _in_full(schema: StructType, folder_column: str | None) -> str | None:
    """Return the name of the column that preserves unencoded string partition values, if any."""
    is_string = folder_column and schema[folder_column].dataType == StringType()
    return f"{folder_column}_in_full" if is_string else None


def encode_partition_column(df: DataFrame, folder_column: str | None) -> DataFrame:
    """Encode the partition column for storage so that any string value round-trips unchanged."""
    if not (raw_column := _in_full(df.schema, folder_column)):
        return df
    value = col(folder_column)
    encoded = encode_partition_value(folder_column)
    return df.withColumns(
        {folder_column: encoded, raw_column: when(~value.eqNullSafe(encoded), value)}
    )


def stored_schema(schema: StructType, folder_column: str | None) -> StructType:
    """Return the schema produced by `encode_partition_column`."""
    raw_column = _in_full(schema, folder_column)
    return extend_schema(schema, **{raw_column: StringType()}) if raw_column else schema


def decode_partition_column(
    df: DataFrame, schema: StructType, folder_column: str | None
) -> DataFrame:
    """Restore the partition values encoded by `encode_partition_column`."""
    if raw_column := _in_full(schema, folder_column):
        df = df.withColumn(folder_column, coalesce(raw_column, folder_column))
    return df.select(*schema.names)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, folder_column: str | None = None
) -> DataFrame:
    """Read an output using the schema and partition column it was written with.

    The explicit schema prevents string partition values from being inferred as dates or numbers,
    and allows an empty output to be read.
    """
    encoded = spark.read.schema(stored_schema(schema, folder_column)).parquet(path)
    return decode_partition_column(encoded, schema, folder_column)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    nulls = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*nulls).limit(0)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read the given `column=value` directories of the table at `path` without listing the rest."""
    if not folders:
        return empty_dataframe(spark, schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*folders)
    return df.select(*schema.names)


def write_parquet(
    df: DataFrame,
    path: str,
    folder_column: str | None = None,
    max_rows_per_file: int = 0,
) -> None:
    """Write `df` as it is partitioned, replacing all earlier output at `path`.

    With `folder_column` there is one folder per value. Null and empty values share a folder.
    Fails rather than replace anything but such an output.
    """
    allowed_pattern = f"{folder_column}=*" if folder_column else "part-*.parquet"
    filesystem.require_replaceable(df.sparkSession, path, allowed_pattern)
    writer = (
        encode_partition_column(df, folder_column)
        .write.mode("overwrite")
        .options(
            partitionOverwriteMode="static",
            maxRecordsPerFile=max_rows_per_file,
            **MARK_SUCCESS,
        )
    )
    writer.parquet(path, partitionBy=folder_column)


def write_and_count(
    df: DataFrame,
    path: str,
    folder_column: str | None = None,
    max_rows_per_file: int = 0,
) -> int:
    """Write `df` with `write_parquet` and return its row count, computed in the same pass."""
    observation = Observation()
    observed = df.observe(observation, count("*").alias("rows"))
    write_parquet(observed, path, folder_column, max_rows_per_file)
    return observation.get["rows"]


def write_and_verify(
    df: DataFrame,
    path: str,
    folder_column: str | None = None,
    max_rows_per_file: int = 0,
) -> DataFrame:
    """Write `df`, read it back and return the result. Raise if the row counts differ."""
    rows_written = write_and_count(df, path, folder_column, max_rows_per_file)
    stored = read_parquet(df.sparkSession, path, df.schema, folder_column)
    require_same_count(path, rows_written, stored.count())
    return stored


def require_same_count(output: str, rows_written: int, rows_read_back: int) -> None:
    """Log an output's row count, or raise if the written and read-back counts differ."""
    if rows_written != rows_read_back:
        raise ReconciliationError(
            f"{output}: wrote {rows_written} rows but read back {rows_read_back}"
        )
    log.info("%s: %d rows written and read back", output, rows_written)


def list_partitions(spark: SparkSession, path: str, folder_column: str) -> list[str]:
    """List an output's `column=value` partitions, sorted by name and with values unescaped."""
    partition_dirs = filesystem.glob(spark, f"{path}/{folder_column}=*")
    return [
        unquote(partition_dir.rpartition("/")[2]) for partition_dir in partition_dirs
    ]


def write_noop(df: DataFrame) -> None:
    """Fully evaluate `df` without writing any output, e.g. to time a plan without a sink."""
    df.write.format("noop").mode("overwrite").save()
