"""Batch jobs that publish to, replay and audit the topic."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clearbook.functions import money
from clearbook.functions.structs import expand_struct_once
from clearbook.functions.times import to_micros, micros_between
from clearbook.operators.sequences import count_gaps
from clearbook.operators.validation import flag_rows, valid_rows
from clearbook.plans import sql
from clearbook.schemas import TRANSACTION_COLUMNS
from clearbook.scratch import FACT_STORAGE_LEVEL, new_folder, reused
from clearbook.sources.csv_files import read_record_lines, filter_record_lines
from clearbook.sources.messages import decode_messages, encode_messages
from clearbook.sources.parquet import write_and_count
from clearbook.sources.tables import read_table
from clearbook.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Counts of published messages and rejected records."""

    sent: int
    set_aside: int


def publish_records(
    lines: DataFrame, topic: Topic, rejects: str, limit: int = 0
) -> PublishResult:
    """Publish one message per record line, up to the first `limit` messages (0 means all).

    Only records with an unparseable amount are rejected, and written to the Parquet directory
    `rejects`. Records with any other data quality issue are published for consumers to handle.
    """
    if limit < 0:
        raise ValueError(
            f"The limit is 0 for all records or a positive number, not {limit}."
        )
    is_publishable = col("is_publishable")
    metrics = Observation()
    # Parse each line once, and cache either its encoded message or its raw fields.
    encoded = encode_messages(lines).select(
        "file_name",
        "line_order",
        "msg_key",
        when(is_publishable, col("msg_value")).alias("msg_value"),
        when(~is_publishable, struct(*TRANSACTION_COLUMNS)).alias("fields"),
    )
    with reused(encoded, FACT_STORAGE_LEVEL):
        rejected = encoded.filter(isnotnull("fields")).select("file_name", "fields.*")
        num_rejected = write_and_count(rejected, rejects)
        messages = encoded.filter(isnotnull("msg_value"))
        if limit:
            messages = messages.orderBy("file_name", "line_order").limit(limit)
        observed = messages.observe(metrics, F.count("*").alias("rows"))
        topic.publish(observed.select("msg_key", "msg_value"))
    log.info(
        "Sent %d messages to %s; %d set aside",
        metrics.get["rows"],
        topic.name,
        num_rejected,
    )
    return PublishResult(metrics.get["rows"], num_rejected)


def publish_files(
    spark: SparkSession, csv_path: str, topic: Topic, rejects: str, limit: int = 0
) -> PublishResult:
    """Read CSV files and publish their records with `publish_records`."""
    lines = read_record_lines(spark, csv_path, TRANSACTION_COLUMNS)
    return publish_records(lines, topic, rejects, limit)


def publish_transaction_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the transaction files to a `FolderTopic` and return the stored messages."""
    output_dir = output_dir or new_folder(spark, "published")
    topic = FolderTopic(f"{output_dir}/topic")
    lines = filter_record_lines(read_table(spark, data_dir, "transaction_csv_lines"))
    publish_records(lines, topic, f"{output_dir}/rejects")

    value = col("msg_value").cast("string")
    payload = from_json(value, "customer_id string, amount double")
    return topic.read(spark).select(
        col("msg_key").cast("string").alias("message_key"),
        value.alias("message_value"),
        expand_struct_once(payload).alias("sent_customer_id", "sent_amount"),
    )


def replay_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the topic, decoding and flagging all retained messages as the streams do."""
    messages = read_table(spark, data_dir, "topic_messages")
    return flag_rows(decode_messages(messages)).drop("raw_value")


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Return message counts, key counts, offset ranges and offset gaps per topic partition."""
    key_cols = {"msg_topic": "kafka_topic", "msg_partition": "kafka_partition"}
    min_offset = F.min("msg_offset")
    max_offset = F.max("msg_offset")
    count = F.count("*")
    stats = messages.groupBy(*key_cols).agg(
        count.alias("message_count"),
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        (max_offset - min_offset - count + 1).alias("missing_offsets"),
        count_distinct("msg_key").alias("distinct_keys"),
        count_if(isnull("msg_key")).alias("null_keys"),
    )
    audit = stats.join(
        count_gaps(messages, list(key_cols), "msg_offset"), list(key_cols)
    )
    *cols, distinct_keys, null_keys = stats.columns
    return audit.select(
        *cols, "gap_count", distinct_keys, null_keys
    ).withColumnsRenamed(key_cols)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition, including the offset gaps that streaming jobs silently skip."""
    return audit_offsets(read_table(spark, data_dir, "topic_messages"))


def message_lateness_profile(
    spark: SparkSession,
    data_dir: str,
    allowed_hours: Sequence[int] = (1, 6, 24, 168, 720),
) -> DataFrame:
    """Return the count and total amount of valid but late messages per lateness threshold."""
    messages = valid_rows(
        decode_messages(read_table(spark, data_dir, "topic_messages"))
    )

    def build_stats(hours: int) -> Column:
        late_amount = f"if(delay > {to_micros(timedelta(hours=hours))}, amount, null)"
        return struct(
            lit(hours).alias("allowed_hours"),
            F.count(expr(late_amount)).alias("late_count"),
            zeroifnull(money.total(late_amount)).alias("late_amount"),
        )

    threshold_stats = array(*map(build_stats, allowed_hours))
    return (
        messages.withColumn(
            "delay", micros_between("transaction_time", "kafka_timestamp")
        )
        .agg(threshold_stats.alias("choices"), F.count("delay").alias("timed_count"))
        .select(inline("choices"), "timed_count")
        .withColumn("late_share", try_divide("late_count", "timed_count"))
    )


def repeat_span_profile(
    spark: SparkSession,
    data_dir: str,
    memory_hours: Sequence[int] = (1, 6, 24, 168, 720),
) -> DataFrame:
    """Profile the state retention a stream needs to deduplicate redeliveries and later versions.

    `repeated_ids` counts ids with multiple valid messages. `outlasting_ids` counts those whose last
    message arrived more than `memory_hours` after the first, so they could be emitted twice with
    that retention period.
    """
    messages = valid_rows(
        decode_messages(read_table(spark, data_dir, "topic_messages"))
    )
    arrival_span = micros_between("first_arrival", "last_arrival")

    def build_stats(hours: int) -> Column:
        num_expired = count_if(arrival_span > to_micros(timedelta(hours=hours)))
        return struct(
            lit(hours).alias("memory_hours"), num_expired.alias("outlasting_ids")
        )

    retention_stats = array(*map(build_stats, memory_hours))
    return (
        messages.groupBy("transaction_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("kafka_timestamp").alias("first_arrival"),
            F.max("kafka_timestamp").alias("last_arrival"),
        )
        .filter(col("messages") > 1)
        .agg(retention_stats.alias("choices"), F.count("*").alias("repeated_ids"))
        .select(inline("choices"), "repeated_ids")
        .withColumn("outlasting_share", try_divide("outlasting_ids", "repeated_ids"))
    )


FLAGGED_MESSAGES_SQL = f"""
SELECT kafka_key, {sql.LINEAGE}, {sql.FIELDS}, {sql.ERROR_REASON} AS error_reason,
    {sql.VALID} IS TRUE AS is_valid
FROM {sql.MESSAGES}
"""

OFFSET_AUDIT_SQL = """
SELECT msg_topic AS kafka_topic, msg_partition AS kafka_partition, count(*) AS message_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    CAST(coalesce(sum(step - 1), 0) AS BIGINT) AS missing_offsets,
    count(*) FILTER (step > 1) AS gap_count, count(DISTINCT msg_key) AS distinct_keys,
    count(*) FILTER (msg_key IS NULL) AS null_keys
FROM (SELECT *, msg_offset - lag(msg_offset) OVER (
    PARTITION BY msg_topic, msg_partition ORDER BY msg_offset) AS step FROM topic_messages)
GROUP BY ALL
"""

LATENESS_SQL = f"""
WITH timed AS MATERIALIZED (
    SELECT amount, epoch_us(kafka_timestamp) - epoch_us(transaction_time) AS delay
    FROM {sql.MESSAGES} WHERE {sql.VALID} AND transaction_time IS NOT NULL
)
SELECT *, late_count / nullif(timed_count, 0) AS late_share FROM (
    SELECT allowed_hours, count(amount) AS late_count, coalesce({sql.TOTAL}, 0) AS late_amount,
        (SELECT count(*) FROM timed) AS timed_count
    FROM (VALUES (1), (6), (24), (168), (720)) choices(allowed_hours)
    LEFT JOIN timed ON delay > allowed_hours * 3600000000 GROUP BY allowed_hours)
"""

DUPLICATE_SPANS_SQL = f"""
WITH repeated AS MATERIALIZED (
    SELECT epoch_us(max(kafka_timestamp)) - epoch_us(min(kafka_timestamp)) AS span
    FROM {sql.MESSAGES} WHERE {sql.VALID} GROUP BY transaction_id HAVING count(*) > 1
)
SELECT *, outlasting_ids / nullif(repeated_ids, 0) AS outlasting_share FROM (
    SELECT memory_hours, count(span) AS outlasting_ids,
        (SELECT count(*) FROM repeated) AS repeated_ids
    FROM (VALUES (1), (6), (24), (168), (720)) choices(memory_hours)
    LEFT JOIN repeated ON span > memory_hours * 3600000000 GROUP BY memory_hours)
"""
