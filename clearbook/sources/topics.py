"""Message topics backed by Kafka or by a Parquet directory that emulates it.

Both read and write the `schemas.MESSAGE` columns, so jobs can use them interchangeably.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_trunc,
    lit,
    monotonically_increasing_id,
    pmod,
)

from clearbook.functions.times import utc_date
from clearbook.operators.broadcast import broadcast_if_small
from clearbook.schemas import MESSAGE
from clearbook.scratch import new_folder
from clearbook.sources import filesystem
from clearbook.sources.parquet import write_parquet

DEFAULT_TOPIC = "transactions"
# By default, Spark's file source ignores files more than a week older than the newest one.
ANY_FILE_AGE = {"maxFileAge": "1000000d"}


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match the `MESSAGE` schema."""
    return records.select(
        *(col(name.removeprefix("msg_")).alias(name) for name in MESSAGE.names)
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package matching the Spark version.

    `options` are passed to the connector, for example `maxOffsetsPerTrigger` or security settings.
    """

    brokers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, start: str) -> dict[str, str]:
        """Return the Kafka reader options. Offsets deleted by retention are skipped."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        reader = spark.read.format("kafka").options(**self.source_options("earliest"))
        return from_kafka_columns(reader.load())

    def stream(self, spark: SparkSession, start: str, checkpoint: str) -> DataFrame:
        """Read the topic as a stream. The connector checkpoints its own starting offsets."""
        reader = spark.readStream.format("kafka").options(**self.source_options(start))
        return from_kafka_columns(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish `msg_key` and `msg_value` from the executors with at-least-once delivery."""
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        records.write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, which are streamed in write order.

    `options` are passed to Spark's file source, for example `maxBytesPerTrigger`.
    """

    path: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 3

    def create(self, spark: SparkSession) -> None:
        """Create the directory so that a stream can start before the first message arrives."""
        filesystem.make_folder(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        return spark.read.schema(MESSAGE).parquet(self.path, recursiveFileLookup=True)

    def stream(self, spark: SparkSession, start: str, checkpoint: str) -> DataFrame:
        """Read the topic as a stream.

        As with Kafka, `start` applies only to the first run. For `latest`, the backlog files are
        recorded in the checkpoint and excluded on every restart, regardless of file timestamps.
        """
        filesystem.require_input(spark, self.path)
        marker_path = f"{checkpoint}/start-position"
        backlog_path = f"{checkpoint}/backlog"
        saved_start = filesystem.read_marker(spark, marker_path)
        if not saved_start:
            if start == "latest":
                files = spark.read.load(
                    self.path, "binaryFile", recursiveFileLookup=True
                )
                write_parquet(
                    files.select("_metadata.file_path").hint("rebalance"), backlog_path
                )
            filesystem.write_marker(spark, marker_path, start)

        reader = spark.readStream.schema(MESSAGE).options(
            **{**ANY_FILE_AGE, **self.options}
        )
        messages = reader.parquet(self.path, recursiveFileLookup=True)
        if (saved_start or start) != "latest":
            return messages
        messages_with_path = messages.select("*", "_metadata.file_path")
        backlog_files = broadcast_if_small(spark.read.parquet(backlog_path))
        return messages_with_path.join(backlog_files, "file_path", "left_anti").drop(
            "file_path"
        )

    @property
    def _next_offset_marker(self) -> str:
        return f"{self.path}/_next-offset"

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition and offset, e.g. from another topic."""
        filesystem.write_marker(messages.sparkSession, self._next_offset_marker, "")
        messages.select(*MESSAGE.names).write.mode("append").parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Publish `msg_key` and `msg_value`, assigning partitions and offsets as Kafka would.

        A key always maps to the same partition. Offsets increase in row order but have gaps, which
        lets each task assign them without a shuffle. The topic is scanned for its next offset
        only after an `append` or an interrupted publish.
        """
        spark = messages.sparkSession
        next_offset_expr = (F.max("msg_offset") + 1).alias("offset")
        self.create(spark)
        saved_offset = filesystem.read_marker(spark, self._next_offset_marker)
        next_offset = int(
            saved_offset or self.read(spark).agg(next_offset_expr).first()[0] or 0
        )
        metadata_columns = {
            "msg_topic": lit(self.name),
            "msg_partition": pmod(F.hash("msg_key"), lit(self.partitions)),
            "msg_offset": monotonically_increasing_id() + next_offset,
            "msg_timestamp": date_trunc("millisecond", current_timestamp()),
        }
        observation = Observation()
        self.append(
            messages.withColumns(metadata_columns).observe(
                observation, next_offset_expr
            )
        )
        next_offset = observation.get["offset"] or next_offset
        filesystem.write_marker(spark, self._next_offset_marker, str(next_offset))

    def append_by_day(self, messages: DataFrame) -> Iterator[str]:
        """Replay messages one UTC arrival date at a time, yielding each date once it is appended.

        Messages are staged in one pass, partitioned by date without a shuffle, so each date stays
        spread across the files of many tasks. Each iteration only moves one partition directory.
        """
        spark = messages.sparkSession
        staging_dir = new_folder(spark, "waiting-messages")
        dated_df = messages.select(
            *MESSAGE.names, utc_date("msg_timestamp").alias("arrival_date")
        )
        write_parquet(dated_df, staging_dir, "arrival_date")
        self.create(spark)
        for partition_dir in filesystem.glob(spark, f"{staging_dir}/arrival_date=*"):
            day = partition_dir.rpartition("=")[2]
            filesystem.rename(spark, partition_dir, f"{self.path}/{day}")
            yield day


Topic = KafkaTopic | FolderTopic
