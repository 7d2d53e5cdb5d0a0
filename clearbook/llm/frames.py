"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from clearbook.operators.broadcast import broadcast_threshold
from clearbook.scratch import SHUFFLE_CLEANUP_SETTINGS, new_folder
from clearbook.session import session_settings
from clearbook.sources.tables import table_path

# Maximum in-memory size of the broadcast side of a corpus join.
MAX_BROADCAST_BYTES = 48 * 1024**2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes empty."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in shared storage so it is computed once and survives executor loss."""
    return materialize_at(df, new_folder(df.sparkSession, label))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not already exist, and read it back."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    """Return an upper estimate of a value's size within a row, in bytes."""
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            lit(16),
        )
    if isinstance(dtype, ArrayType):
        return 24 + zeroifnull(array_size(value)) * _estimate_size_bytes(
            get(value, 0), dtype.elementType
        )
    if isinstance(dtype, StringType | BinaryType):
        return 16 + zeroifnull(octet_length(value)).cast("bigint")
    return lit(8).cast("bigint")


def lookup(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` for use as the smaller side of a join and attach a join hint.

    The table is broadcast if its measured size allows. Otherwise it gets a sort-merge hint; because
    it is read from files rather than directly from an aggregation, adaptive query execution can
    split skewed partitions. The size estimate requires all elements of an array to be equally sized.
    """
    materialized = store(df, label)
    row_bytes = _estimate_size_bytes(struct("*"), materialized.schema)
    total_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    can_broadcast = (
        broadcast_threshold(df.sparkSession) >= 0 and total_bytes <= MAX_BROADCAST_BYTES
    )
    return broadcast(materialized) if can_broadcast else materialized.hint("merge")


def hash_to_block(num_blocks: Column | int, *key_cols: Column | str) -> Column:
    """Hash the key columns to a uniformly distributed block ID in [0, `num_blocks`)."""
    return pmod(xxhash64(*key_cols), lit(num_blocks)).cast("int")


def explode_block_ids(num_blocks: Column | int) -> Column:
    """Generate one row per block ID in [0, `num_blocks`). `num_blocks` must be at least 1."""
    return explode(sequence(lit(0), lit(num_blocks).cast("int") - 1))


def require(condition: bool, message: str) -> None:
    """Raise `ValueError` if `condition` is false. Used to validate arguments before any job runs."""
    if not condition:
        raise ValueError(message)
