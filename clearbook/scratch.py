"""Caching and checkpointing of intermediate results that tolerate executor loss.

All files are written to the shared directory configured in `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clearbook.session import is_local, session_settings

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_COLLECTED_ROWS = 10_000
# Serialized and compressed, for input-sized DataFrames that will mostly spill to disk.
FACT_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK
# Without this, shuffle files from completed steps stay on the executors until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clearbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/clearbook/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the checkpoint directory and always delete it on exit."""
    path = new_folder(spark, label)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitions and their row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small local relation that has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_small(df: DataFrame, max_rows: int = MAX_COLLECTED_ROWS) -> DataFrame:
    """Materialize a result that is expected to be small, such as one row per province.

    The result is computed once. Up to `max_rows` rows are collected into a local relation, which
    later jobs read at no cost. A larger result is written in full to the checkpoint directory
    instead. Either way, downstream joins have its size statistics.
    """
    spark = df.sparkSession
    with reused(df):
        head = df.limit(max_rows + 1).toArrow()
        if head.num_rows <= max_rows:
            return spark.createDataFrame(head, df.schema)
        path = new_folder(spark, "pinned")
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def reused(
    df: DataFrame,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    eager: bool = False,
) -> Iterator[DataFrame]:
    """Persist `df` within the context and unpersist it on exit, even on error.

    With `eager`, the cache is populated immediately so that joins are planned on its actual size.
    A DataFrame that the caller has already cached stays cached.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    settings = {
        # Compression doubles the cost of populating a cache that fits in memory.
        "spark.sql.inMemoryColumnarStorage.compressed": str(
            not level.deserialized
        ).lower(),
        # Let AQE coalesce small partitions and split skewed ones before they are cached.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    with session_settings(df.sparkSession, settings):
        df.persist(level)
    try:
        if eager:
            df.count()
        yield df
    finally:
        df.unpersist()


@contextmanager
def reused_in_turn(
    source: DataFrame, derive: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Cache a large `source` while computing `derive(source)`, then keep only the result cached."""
    with ExitStack() as stack:
        with reused(source, FACT_STORAGE_LEVEL):
            derived = stack.enter_context(
                reused(derive(source), FACT_STORAGE_LEVEL, eager=True)
            )
        yield derived
