"""Append-only ingestion streams for valid, dead-lettered and enriched messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructType

from clearbook.operators.aggregates import CUSTOMER_KEYS
from clearbook.operators.joins import left_join_customers, narrowed_lookup
from clearbook.operators.validation import flag_rows, valid_rows
from clearbook.schemas import LINEAGE, TRANSACTION, extend_schema
from clearbook.scratch import reused
from clearbook.sources.numbered import NumberedFolders
from clearbook.sources.topics import Topic
from clearbook.streaming.runtime import (
    StreamConfig,
    read_transactions,
    start_console_sink,
    start_foreach_batch_sink,
    start_parquet_sink,
)

INGESTED_MESSAGE = StructType([*TRANSACTION, *LINEAGE])
DEAD_LETTER = StructType(
    [
        *extend_schema(TRANSACTION, error_reason=StringType(), raw_value=StringType()),
        *LINEAGE,
    ]
)
ENRICHED_MESSAGE = extend_schema(
    INGESTED_MESSAGE,
    is_mapped=BooleanType(),
    customer_name=StringType(),
    province=StringType(),
)


def stream_valid_messages(
    spark: SparkSession, topic: Topic, config: StreamConfig
) -> DataFrame:
    """Return a stream of valid transactions with their Kafka lineage columns."""
    return valid_rows(read_transactions(spark, topic, config)).select(
        *INGESTED_MESSAGE.names
    )


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    config: StreamConfig,
    output: str | None = None,
    run_no: int | None = None,
) -> StreamingQuery:
    """Append valid transactions to a Parquet directory, or to the console if `output` is None.

    No rows are deduplicated or dropped as late, so the stream is stateless and needs no shuffle.
    If given, `run_no` is added as a column to the rows written by this run.
    """
    valid_df = stream_valid_messages(spark, topic, config)
    if run_no is not None:
        valid_df = valid_df.withColumn("run_no", lit(run_no))
    return (
        start_console_sink(valid_df, config)
        if output is None
        else start_parquet_sink(valid_df, config, output)
    )


def start_ingest_with_dead_letters(
    spark: SparkSession, topic: Topic, config: StreamConfig, output: str
) -> StreamingQuery:
    """Route each message to exactly one of `output/valid` and `output/dead_letters`.

    Dead letters retain their error reason and raw value so they can be fixed and replayed.
    One query feeds both sinks, so the topic is read and decoded once with a single checkpoint.
    """
    valid_sink = NumberedFolders(spark, f"{output}/valid")
    dlq_sink = NumberedFolders(spark, f"{output}/dead_letters")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            valid_sink.write(
                batch_df.filter("is_valid").select(*INGESTED_MESSAGE.names), batch_id
            )
            dlq_sink.write(
                batch_df.filter("not is_valid").select(*DEAD_LETTER.names), batch_id
            )

    flagged_df = flag_rows(read_transactions(spark, topic, config))
    pruned_df = flagged_df.withColumn(
        "raw_value", when(~col("is_valid"), col("raw_value"))
    )
    return start_foreach_batch_sink(
        pruned_df.select(*DEAD_LETTER.names, "is_valid"), config, output, process_batch
    )


def read_valid(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid messages written by `start_ingest_with_dead_letters`."""
    return NumberedFolders(spark, f"{output}/valid").read(INGESTED_MESSAGE)


def read_dead_letters(spark: SparkSession, output: str) -> DataFrame:
    """Read all dead letters, each with the `batch_id` of its micro-batch."""
    return NumberedFolders(spark, f"{output}/dead_letters").read(DEAD_LETTER)


def start_enrichment(
    spark: SparkSession,
    topic: Topic,
    customers: DataFrame,
    config: StreamConfig,
    output: str,
) -> StreamingQuery:
    """Join valid transactions to customers and append to `output/mapped` or `output/unmapped`."""
    mapped_sink = NumberedFolders(spark, f"{output}/mapped")
    unmapped_sink = NumberedFolders(spark, f"{output}/unmapped")
    customer_details = customers.select(*CUSTOMER_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            narrowed_lookup(customer_details, batch_df, "customer_id") as lookup_df,
            reused(
                left_join_customers(batch_df, lookup_df).select(*ENRICHED_MESSAGE.names)
            ) as enriched_df,
        ):
            mapped_sink.write(enriched_df.filter("is_mapped"), batch_id)
            unmapped_sink.write(enriched_df.filter("not is_mapped"), batch_id)

    return start_foreach_batch_sink(
        stream_valid_messages(spark, topic, config), config, output, process_batch
    )


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    """Read the union of the mapped and unmapped enrichment outputs."""
    mapped_df = NumberedFolders(spark, f"{output}/mapped").read(ENRICHED_MESSAGE)
    return mapped_df.unionByName(
        NumberedFolders(spark, f"{output}/unmapped").read(ENRICHED_MESSAGE)
    )
