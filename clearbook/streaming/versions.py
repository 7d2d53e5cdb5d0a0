"""Streams that deduplicate transactions, keeping either the first-seen or the latest version."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clearbook.functions.times import to_micros
from clearbook.operators.joins import null_safe_join
from clearbook.operators.ranking import top_n_per_group
from clearbook.operators.versions import ID
from clearbook.schemas import TRANSACTION_COLUMNS
from clearbook.scratch import reused
from clearbook.sources.numbered import KeyedTable, NumberedFolders
from clearbook.sources.parquet import read_parquet
from clearbook.sources.stores import StoredTotals, TransactionStore
from clearbook.sources.topics import Topic
from clearbook.streaming.ingest import INGESTED_MESSAGE, stream_valid_messages
from clearbook.streaming.runtime import StreamConfig, start_foreach_batch_sink

ARRIVAL_ORDER = ("kafka_timestamp", "kafka_topic", "kafka_partition", "kafka_offset")
SEEN_ID = StructType([INGESTED_MESSAGE[ID], INGESTED_MESSAGE["kafka_timestamp"]])


def seen_ids_table(spark: SparkSession, config: StreamConfig) -> KeyedTable:
    """Return the checkpointed state of `start_first_seen`: each ID and its first arrival time."""
    return KeyedTable(
        spark, f"{config.checkpoint}/seen-ids", SEEN_ID, [ID], bucketed=True
    )


def start_first_seen(
    spark: SparkSession,
    topic: Topic,
    config: StreamConfig,
    output: str,
    memory: timedelta = timedelta(days=100),
) -> StreamingQuery:
    """Append the first valid message for each transaction ID, and never update it.

    Each micro-batch is deduplicated to its earliest message per ID, excluding IDs already seen.
    Old IDs expire from state, but messages are never dropped as late. IDs are retained for at least
    twice `memory` in arrival time, so deduplication covers `memory` even if a partition lags by
    that much.
    """
    sink = NumberedFolders(spark, output)
    seen_ids = seen_ids_table(spark, config)
    arrival_micros = unix_micros("kafka_timestamp")
    arrival_order = list(map(asc, ARRIVAL_ORDER))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = top_n_per_group(
            batch_df, [ID], arrival_order, 1, "_place", "row_number"
        ).drop("_place")
        if batch_id == 0:
            sink.write(deduped_df, batch_id)
        else:
            with reused(deduped_df, eager=True):
                existing_ids = seen_ids.find(deduped_df, batch_id - 1).select(ID)
                sink.write(
                    null_safe_join(deduped_df, existing_ids, [ID], "left_anti"),
                    batch_id,
                )
        written_ids = read_parquet(spark, sink.folder(batch_id), SEEN_ID)
        cutoff = written_ids.agg(F.min(arrival_micros) - 2 * to_micros(memory)).scalar()
        seen_ids.upsert(
            written_ids, batch_id, keep=coalesce(arrival_micros >= cutoff, lit(True))
        )

    return start_foreach_batch_sink(
        stream_valid_messages(spark, topic, config), config, output, process_batch
    )


def read_first_seen(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated messages written by `start_first_seen`."""
    return NumberedFolders(spark, output).read(INGESTED_MESSAGE).drop("batch_id")


def start_version_upsert(
    spark: SparkSession, topic: Topic, config: StreamConfig, output: str
) -> StreamingQuery:
    """Upsert transactions into a `TransactionStore` at `output`, with one commit per micro-batch.

    The target table is the only state, so no version is ever dropped as late.
    """
    valid_df = stream_valid_messages(spark, topic, config).select(*TRANSACTION_COLUMNS)
    return start_foreach_batch_sink(
        valid_df, config, output, TransactionStore(spark, output).merge
    )


def corrected_totals(spark: SparkSession, output: str) -> StoredTotals:
    """Return the totals per status maintained by `start_corrected_totals`."""
    transactions = TransactionStore(spark, f"{output}/transactions")
    return StoredTotals(transactions, f"{output}/totals", "status")


def start_corrected_totals(
    spark: SparkSession, topic: Topic, config: StreamConfig, output: str
) -> StreamingQuery:
    """Maintain totals per status using only the latest version of each transaction.

    Each micro-batch upserts its versions, retracts superseded ones from the totals and adds the
    new ones.
    """
    totals = corrected_totals(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.transactions.merge(batch_df, batch_id)
        totals.refresh(batch_id)

    valid_df = stream_valid_messages(spark, topic, config).select(*TRANSACTION_COLUMNS)
    return start_foreach_batch_sink(valid_df, config, output, process_batch)
