"""Run each streaming query to the end of the retained topic and return the sink's contents.

The checkpoint and sink are stored under `output`, so reusing the same `output` resumes the query.
"""

from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import IntegerType

from clearbook.functions import money
from clearbook.plans import sql
from clearbook.schemas import extend_schema
from clearbook.scratch import new_folder
from clearbook.sources.parquet import read_parquet
from clearbook.sources.stores import TransactionStore
from clearbook.sources.tables import read_table, table_path
from clearbook.sources.topics import FolderTopic
from clearbook.streaming import hourly, ingest, totals, versions
from clearbook.streaming.runtime import (
    AVAILABLE_NOW,
    TRIGGER_LIMIT_OPTIONS,
    StreamConfig,
    await_termination,
    drain_and_stop,
)

CUTOVER_TIME = datetime(2025, 5, 23, tzinfo=timezone.utc)


@dataclass(frozen=True)
class _Run:
    """Checkpoint, sink and topic locations for one streaming run."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, output: str | None) -> "_Run":
        return cls(output or new_folder(spark, "stream"))

    @property
    def config(self) -> StreamConfig:
        return StreamConfig(f"{self.root}/checkpoint", AVAILABLE_NOW)

    @property
    def sink(self) -> str:
        return f"{self.root}/sink"

    @property
    def topic(self) -> FolderTopic:
        """A dedicated topic for runs that need to control when messages arrive."""
        return FolderTopic(f"{self.root}/topic")


def _retained_topic(data_dir: str, ordered: bool = False) -> FolderTopic:
    """Return a topic that reads the retained messages in place.

    The files are not in arrival order, so `ordered` streams read them in a single micro-batch.
    """
    options = {} if ordered else TRIGGER_LIMIT_OPTIONS
    return FolderTopic(table_path(data_dir, "topic_messages"), options=options)


def stream_valid_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the ingest stream and return valid messages with their topic, partition and offset."""
    run = _Run.at(spark, output)
    await_termination(
        ingest.start_ingest(spark, _retained_topic(data_dir), run.config, run.sink)
    )
    return read_parquet(spark, run.sink, ingest.INGESTED_MESSAGE)


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the ingest stream with a dead-letter sink, and return the dead letters."""
    run = _Run.at(spark, output)
    topic = _retained_topic(data_dir)
    await_termination(
        ingest.start_ingest_with_dead_letters(spark, topic, run.config, run.sink)
    )
    return ingest.read_dead_letters(spark, run.sink)


def stream_enrich_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich valid messages with customer details, keeping unmatched messages."""
    run = _Run.at(spark, output)
    topic = _retained_topic(data_dir)
    customers = read_table(spark, data_dir, "customer_master")
    await_termination(
        ingest.start_enrichment(spark, topic, customers, run.config, run.sink)
    )
    kafka_columns = ("kafka_topic", "kafka_partition", "kafka_offset")
    payment_columns = (
        "transaction_id",
        "customer_id",
        "amount",
        "status",
        "transaction_time",
    )
    customer_columns = ("is_mapped", "customer_name", "province")
    return ingest.read_enriched(spark, run.sink).select(
        *kafka_columns, *payment_columns, *customer_columns
    )


def _run_status_totals(
    spark: SparkSession, data_dir: str, output: str | None, output_mode: str
) -> DataFrame:
    run = _Run.at(spark, output)
    topic = _retained_topic(data_dir)
    await_termination(
        totals.start_status_totals(
            spark, topic, run.config, output_mode, f"{run.sink}/{output_mode}"
        )
    )
    return totals.status_totals_table(spark, f"{run.sink}/{output_mode}").read()


def stream_status_totals_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the running count, total and average per status in update output mode."""
    return _run_status_totals(spark, data_dir, output, "update")


def stream_status_totals_complete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the running count, total and average per status in complete output mode."""
    return _run_status_totals(spark, data_dir, output, "complete")


def stream_top_customers_by_province(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a streaming ranking of each province's top three customers by total amount."""
    run = _Run.at(spark, output)
    topic = _retained_topic(data_dir)
    customers = read_table(spark, data_dir, "customer_master")
    await_termination(
        totals.start_customer_ranking(spark, topic, customers, run.config, run.sink)
    )
    return totals.ranking_table(spark, run.sink).read()


def stream_hourly_status_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly totals per status for transactions arriving within a day of event time."""
    run = _Run.at(spark, output)
    topic = _retained_topic(data_dir)
    await_termination(hourly.start_hourly_totals(spark, topic, run.config, run.sink))
    return hourly.read_hourly_totals(spark, run.sink)


def stream_first_seen_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate transactions by first arrival, dropping redeliveries and later versions."""
    run = _Run.at(spark, output)
    topic = _retained_topic(data_dir, ordered=True)
    await_termination(versions.start_first_seen(spark, topic, run.config, run.sink))
    return versions.read_first_seen(spark, run.sink)


def stream_latest_version_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each transaction's latest valid version from the topic and return the target table."""
    run = _Run.at(spark, output)
    await_termination(
        versions.start_version_upsert(
            spark, _retained_topic(data_dir), run.config, run.sink
        )
    )
    return TransactionStore(spark, run.sink).read()


def stream_corrected_status_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running totals per status using only the current version of each transaction."""
    run = _Run.at(spark, output)
    topic = _retained_topic(data_dir)
    await_termination(
        versions.start_corrected_totals(spark, topic, run.config, run.sink)
    )
    rounded_amounts = (
        money.round_to_cents(name).alias(name)
        for name in ("total_amount", "avg_amount")
    )
    status_totals = versions.corrected_totals(spark, run.sink).read()
    return status_totals.select("status", "transaction_count", *rounded_amounts)


def stream_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic with one micro-batch per arrival date and return the status totals history.

    Each date's messages are appended between triggers, so no micro-batch reads a partial day.
    """
    run = _Run.at(spark, None)
    days = run.topic.append_by_day(read_table(spark, data_dir, "topic_messages"))
    append_next_day = partial(next, days, None)
    append_next_day()
    config = replace(run.config, trigger="0 seconds")
    drain_and_stop(
        totals.start_status_history(spark, run.topic, config, run.sink, append_next_day)
    )
    return totals.read_status_history(spark, run.sink)


def _split_messages_at(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    messages = read_table(spark, data_dir, "topic_messages")
    is_before_cutoff = col("msg_timestamp") < lit(cutoff)
    return messages.filter(is_before_cutoff), messages.filter(~is_before_cutoff)


def stream_from_latest(
    spark: SparkSession, data_dir: str, started_at: datetime = CUTOVER_TIME
) -> DataFrame:
    """Start the ingest stream from the topic's latest offsets as of `started_at`.

    Later messages are appended while the stream is stopped and consumed when it restarts.
    """
    run = _Run.at(spark, None)
    config = replace(run.config, start="latest")
    for messages in _split_messages_at(spark, data_dir, started_at):
        run.topic.append(messages)
        await_termination(ingest.start_ingest(spark, run.topic, config, run.sink))
    return read_parquet(spark, run.sink, ingest.INGESTED_MESSAGE)


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, stopped_at: datetime = CUTOVER_TIME
) -> DataFrame:
    """Test recovery by summarizing the output of three ingest runs sharing a checkpoint and sink.

    The topic holds the messages before `stopped_at` for the first run, all messages for the second,
    and nothing new for the third. Each run tags the rows it writes with its `run_no`.
    """
    run = _Run.at(spark, None)
    for run_no, messages in enumerate(
        [*_split_messages_at(spark, data_dir, stopped_at), None], start=1
    ):
        if messages is not None:
            run.topic.append(messages)
        await_termination(
            ingest.start_ingest(spark, run.topic, run.config, run.sink, run_no)
        )
    return (
        read_parquet(
            spark,
            run.sink,
            extend_schema(ingest.INGESTED_MESSAGE, run_no=IntegerType()),
        )
        .groupBy("run_no", "kafka_topic", "kafka_partition")
        .agg(
            count("*").alias("row_count"),
            count_distinct("kafka_offset").alias("distinct_offsets"),
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            money.total().alias("total_amount"),
        )
    )


_VALID = f"(FROM {sql.MESSAGES} WHERE {sql.VALID})"
_AFTER_CUTOVER = f"kafka_timestamp >= TIMESTAMPTZ '{CUTOVER_TIME.isoformat()}'"
_STATUS_AGGREGATES = f"""status, count(transaction_id) AS transaction_count,
    round({sql.CENTS}) / 100 AS total_amount, round({sql.CENTS} / count(*)) / 100 AS avg_amount"""

VALID_MESSAGES_SQL = f"SELECT {sql.FIELDS}, {sql.LINEAGE} FROM {_VALID}"

LATER_MESSAGES_SQL = f"{VALID_MESSAGES_SQL} WHERE {_AFTER_CUTOVER}"

# batch_id is 0 as long as the topic fits in a single micro-batch.
DEAD_LETTERS_SQL = f"""
SELECT {sql.FIELDS}, {sql.ERROR_REASON} AS error_reason, raw_value, {sql.LINEAGE},
    CAST(0 AS BIGINT) AS batch_id
FROM {sql.MESSAGES} WHERE {sql.VALID} IS NOT TRUE
"""

ENRICHED_MESSAGES_SQL = f"""
SELECT kafka_topic, kafka_partition, kafka_offset, transaction_id, m.customer_id, amount, status,
    transaction_time, c.customer_id IS NOT NULL AS is_mapped, customer_name, province
FROM {_VALID} m LEFT JOIN customer_master c ON m.customer_id = c.customer_id
"""

STATUS_TOTALS_SQL = f"SELECT {_STATUS_AGGREGATES} FROM {_VALID} GROUP BY status"

CORRECTED_TOTALS_SQL = (
    f"SELECT {_STATUS_AGGREGATES} FROM {sql.current(sql.MESSAGES)} GROUP BY status"
)

STREAMED_RANKING_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY province ORDER BY round(total_amount, 2) DESC) AS INT)
    AS rank_in_province
FROM (SELECT customer_id, customer_name, province, count(transaction_id) AS total_transactions,
        {sql.TOTAL} AS total_amount
    FROM {_VALID} JOIN customer_master USING (customer_id) GROUP BY ALL)
QUALIFY rank_in_province <= 3
"""

HOURLY_TOTALS_SQL = f"""
SELECT to_timestamp(floor(epoch(transaction_time) / 3600) * 3600) AS hour_start, status,
    count(transaction_id) AS transaction_count, {sql.TOTAL} AS total_amount
FROM {_VALID} WHERE epoch_us(kafka_timestamp) - epoch_us(transaction_time) BETWEEN 0 AND 86400000000
GROUP BY ALL
"""

FIRST_SEEN_SQL = f"""{VALID_MESSAGES_SQL}
QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset) = 1
"""

STREAMED_VERSIONS_SQL = f"SELECT * FROM {sql.current(sql.MESSAGES)}"

STATUS_HISTORY_SQL = f"""
WITH triggers AS (
    SELECT arrival_date, row_number() OVER (ORDER BY arrival_date) - 1 AS batch_id
    FROM (SELECT DISTINCT {sql.utc_date("msg_timestamp")} AS arrival_date FROM topic_messages)
)
SELECT batch_id, arrival_date, status, count(transaction_id) AS transaction_count,
    round({sql.CENTS}) / 100 AS total_amount, bool_or(arrived = arrival_date) AS is_changed
FROM triggers
JOIN (SELECT *, {sql.utc_date("kafka_timestamp")} AS arrived FROM {_VALID})
    ON arrived <= arrival_date
GROUP BY ALL
"""

ROWS_PER_RUN_SQL = f"""
SELECT CASE WHEN {_AFTER_CUTOVER} THEN 2 ELSE 1 END AS run_no, kafka_topic, kafka_partition,
    count(*) AS row_count, count(DISTINCT kafka_offset) AS distinct_offsets,
    min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
    {sql.TOTAL} AS total_amount
FROM {_VALID} GROUP BY ALL
"""
