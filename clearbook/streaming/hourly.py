"""Hourly event-time totals, with an allowed delay and a side output for out-of-window messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, TimestampType

from clearbook.functions.times import truncate_timestamp, to_micros, micros_between
from clearbook.operators.ledger import ledger_schema
from clearbook.schemas import schema_of
from clearbook.scratch import reused
from clearbook.sources.numbered import KeyedTable, NumberedFolders
from clearbook.sources.stores import post_to_ledger
from clearbook.sources.topics import Topic
from clearbook.streaming.ingest import INGESTED_MESSAGE, stream_valid_messages
from clearbook.streaming.runtime import StreamConfig, start_foreach_batch_sink

HOUR_KEY = schema_of(hour_start=TimestampType(), status=StringType())


def is_on_time(allowed_delay: timedelta) -> Column:
    """Check if a message arrived within `allowed_delay` after its transaction time. Never null."""
    delay = micros_between("transaction_time", "kafka_timestamp")
    return coalesce(delay.between(0, to_micros(allowed_delay)), lit(False))


def _ledger_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/totals", ledger_schema(*HOUR_KEY), HOUR_KEY.names
    )


def read_hourly_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the totals written by `start_hourly_totals`, including hours that are still open."""
    totals = _ledger_table(spark, output).read()
    return totals.select(*HOUR_KEY.names, "transaction_count", "total_amount")


def read_out_of_window_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid messages that were late, future-dated or missing a timestamp."""
    return NumberedFolders(spark, f"{output}/off_time").read(INGESTED_MESSAGE)


def start_hourly_totals(
    spark: SparkSession,
    topic: Topic,
    config: StreamConfig,
    output: str,
    allowed_delay: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Aggregate on-time transactions by UTC hour and status; append the rest to `output/off_time`.

    Lateness is based on each message's own arrival time, and each micro-batch adds its sums to the
    stored totals. There is no watermark or in-memory window state, so neither message order nor
    micro-batch boundaries can change a total or drop a row.
    """
    on_time = is_on_time(allowed_delay)
    ledger_columns = {
        "hour_start": truncate_timestamp("transaction_time", timedelta(hours=1)),
        "sign": lit(1),
    }
    ledger = _ledger_table(spark, output)
    side_output = NumberedFolders(spark, f"{output}/off_time")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            side_output.write(batch_df.filter(~on_time), batch_id)
            post_to_ledger(
                ledger, batch_df.filter(on_time).withColumns(ledger_columns), batch_id
            )

    return start_foreach_batch_sink(
        stream_valid_messages(spark, topic, config), config, output, process_batch
    )
