"""Bucketed Parquet directories that can be joined without a shuffle.

Spark stores bucketing metadata only in its catalog, so a directory is temporarily registered as an
external table while it is written or opened. Rows are bucketed by a hash of their key, because a
null-safe join cannot use buckets on the key itself.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import LongType, StructType

from clearbook.operators.joins import broadcast_keys_if_small
from clearbook.schemas import extend_schema
from clearbook.sizing import SMALLEST_TASK_BYTES, estimate_bytes, shuffle_partitions
from clearbook.sources import filesystem
from clearbook.sources.parquet import MARK_SUCCESS, read_parquet

KEY_HASH = "key_hash"


def _bucket_count_path(folder: str) -> str:
    parent, _, name = folder.rpartition("/")
    return f"{parent}/_buckets/{name}"


@contextmanager
def _temp_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    name = f"clearbook_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(rows: DataFrame, folder: str, key_cols: Sequence[str]) -> None:
    """Write one file per bucket, deriving the bucket count from the estimated size of `rows`."""
    spark = rows.sparkSession
    num_buckets = min(
        1 + estimate_bytes(rows) // SMALLEST_TASK_BYTES, shuffle_partitions(spark)
    )
    filesystem.require_replaceable(spark, folder, "part-*.parquet")
    filesystem.write_marker(spark, _bucket_count_path(folder), str(num_buckets))
    hashed = rows.withColumn(KEY_HASH, xxhash64(*key_cols)).repartition(
        num_buckets, KEY_HASH
    )
    with _temp_table(spark) as name:
        writer = hashed.write.bucketBy(num_buckets, KEY_HASH).options(**MARK_SUCCESS)
        writer.saveAsTable(
            name, "parquet", "overwrite", path=filesystem.qualify_path(spark, folder)
        )


def _read_bucketed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    num_buckets = int(filesystem.read_marker(spark, _bucket_count_path(folder)))
    location = (
        filesystem.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({KEY_HASH}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def lookup_by_key_hash(folder: str, schema: StructType, keys: DataFrame) -> DataFrame:
    """Return bucketed rows whose key hash matches a row in `keys`, a DataFrame of key columns.

    Only the keys are shuffled, unless the stored table is the smaller side and has too few buckets.
    """
    spark = keys.sparkSession
    stored_schema = extend_schema(schema, **{KEY_HASH: LongType()})
    hashes = keys.select(xxhash64(*keys.columns).alias(KEY_HASH))
    stored = read_parquet(spark, folder, stored_schema)
    if estimate_bytes(stored) > estimate_bytes(hashes):
        stored = _read_bucketed(spark, folder, stored_schema)
    return stored.join(broadcast_keys_if_small(hashes), KEY_HASH, "left_semi").select(
        *schema.names
    )
