"""Shared configuration, source, sinks and lifecycle helpers for streaming queries."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clearbook.session import session_settings
from clearbook.sources import filesystem
from clearbook.sources.messages import decode_messages
from clearbook.sources.topics import Topic

AVAILABLE_NOW = "available-now"
DEFAULT_TRIGGER = "5 seconds"
START_POSITIONS = ("earliest", "latest")
CONSOLE_ROWS = 20
# For `FolderTopic`: caps the data cached per batch or replayed on restart, for any backlog size.
TRIGGER_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 * 1024**3)}

# Per-customer state outgrows the heap. RocksDB stores it on disk, and with
# changelog checkpointing each micro-batch uploads only its changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each state partition writes files in every micro-batch. Per-status state receives only a few
# pre-aggregated rows from each task, so a small number of shuffle partitions is enough.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for a streaming query.

    `trigger` is a processing-time interval, or `AVAILABLE_NOW` to process the backlog and stop.
    `start` applies only if `checkpoint` has no recorded progress.
    """

    checkpoint: str
    trigger: str = DEFAULT_TRIGGER
    start: str = "earliest"

    def __post_init__(self) -> None:
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"The start position is one of {START_POSITIONS}, not {self.start!r}."
            )

    def within(self, name: str) -> "StreamConfig":
        """Return a copy of this config that uses the checkpoint subdirectory `name`."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def read_transactions(
    spark: SparkSession, topic: Topic, config: StreamConfig
) -> DataFrame:
    """Read the topic as a stream of decoded, unvalidated transactions."""
    return decode_messages(topic.stream(spark, config.start, config.checkpoint))


def _build_writer(df: DataFrame, config: StreamConfig, mode: str) -> DataStreamWriter:
    writer = df.writeStream.outputMode(mode).option(
        "checkpointLocation", config.checkpoint
    )
    if config.trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=config.trigger)


def _require_output_matches_checkpoint(
    spark: SparkSession, config: StreamConfig, output: str
) -> None:
    """Reject a new checkpoint on existing output: batch IDs restart at 0 and look like replays."""
    is_new_checkpoint = not filesystem.exists(spark, f"{config.checkpoint}/offsets")
    if is_new_checkpoint and filesystem.glob(spark, f"{output}/*"):
        raise ValueError(
            f"{output} is not empty, but {config.checkpoint} holds no progress. "
            "Resume with the checkpoint that wrote this output, or choose a new output."
        )


def start_console_sink(
    df: DataFrame,
    config: StreamConfig,
    mode: str = "append",
    state_settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Print the first rows of each micro-batch without truncating values."""
    writer = _build_writer(df, config, mode).format("console")
    with session_settings(df.sparkSession, state_settings or {}):
        return writer.options(numRows=CONSOLE_ROWS, truncate=False).start()


def start_parquet_sink(
    df: DataFrame, config: StreamConfig, output: str
) -> StreamingQuery:
    """Append rows to a Parquet directory with exactly-once semantics."""
    _require_output_matches_checkpoint(df.sparkSession, config, output)
    return _build_writer(df, config, "append").format("parquet").start(output)


def start_foreach_batch_sink(
    df: DataFrame,
    config: StreamConfig,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
    state_settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to `process_batch`, which writes it under `output`.

    The last micro-batch may be replayed after a restart, so `process_batch` must be idempotent.
    """
    _require_output_matches_checkpoint(df.sparkSession, config, output)
    with session_settings(df.sparkSession, state_settings or {}):
        return _build_writer(df, config, mode).foreachBatch(process_batch).start()


def await_termination(*queries: StreamingQuery, timeout: float = math.inf) -> None:
    """Wait for the queries to terminate, or stop them after `timeout` seconds.

    If one fails, the others are stopped and its error is raised.
    """
    deadline = time.monotonic() + timeout
    try:
        running = list(queries)
        while running and time.monotonic() < deadline:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available data for a query with a processing-time trigger, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
