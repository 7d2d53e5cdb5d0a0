"""Running totals over the topic, including duplicate messages and all transaction versions.

Each task pre-aggregates its messages before they reach the state store, so a skewed status or
customer key costs no more than any other.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from clearbook.functions import money
from clearbook.functions.times import utc_date
from clearbook.operators.aggregates import (
    CUSTOMER_KEYS,
    join_customer_details,
    top_customers,
)
from clearbook.operators.validation import is_valid
from clearbook.operators.versions import latest_per_key
from clearbook.schemas import schema_of
from clearbook.scratch import reused
from clearbook.sources.numbered import KeyedTable, NumberedFolders
from clearbook.sources.topics import Topic
from clearbook.streaming.ingest import stream_valid_messages
from clearbook.streaming.runtime import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    StreamConfig,
    read_transactions,
    start_console_sink,
    start_foreach_batch_sink,
)

OUTPUT_MODES = ("update", "complete")

STATUS_TOTAL = schema_of(
    status=StringType(),
    transaction_count=LongType(),
    total_amount=DoubleType(),
    avg_amount=DoubleType(),
)
SNAPSHOT = schema_of(
    arrival_date=DateType(),
    status=StringType(),
    transaction_count=LongType(),
    total_amount=DoubleType(),
    is_changed=BooleanType(),
)
RANKING = schema_of(
    **dict.fromkeys(CUSTOMER_KEYS, StringType()),
    total_transactions=LongType(),
    total_amount=DoubleType(),
    rank_in_province=IntegerType(),
)


def _status_aggregates() -> list[Column]:
    return [
        count("transaction_id").alias("transaction_count"),
        money.round_to_cents(money.total()).alias("total_amount"),
        money.round_to_cents(money.mean()).alias("avg_amount"),
    ]


def status_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by `start_status_totals`, with one commit per micro-batch."""
    return KeyedTable(spark, output, STATUS_TOTAL, ["status"])


def start_status_totals(
    spark: SparkSession,
    topic: Topic,
    config: StreamConfig,
    mode: str = "update",
    output: str | None = None,
) -> StreamingQuery:
    """Write count, total and average per status to a table, or to the console if `output` is None.

    Each micro-batch emits only changed statuses in `update` mode, and all in `complete` mode.
    Each mode has its own checkpoint under `config.checkpoint`.
    """
    if mode not in OUTPUT_MODES:
        raise ValueError(f"The output mode is one of {OUTPUT_MODES}, not {mode!r}.")
    config = config.within(mode)
    totals = (
        stream_valid_messages(spark, topic, config)
        .groupBy("status")
        .agg(*_status_aggregates())
    )
    if output is None:
        return start_console_sink(totals, config, mode, SMALL_STATE_SETTINGS)
    table = status_totals_table(spark, output)
    process_batch = table.upsert if mode == "update" else table.replace
    return start_foreach_batch_sink(
        totals, config, output, process_batch, mode, SMALL_STATE_SETTINGS
    )


def start_status_history(
    spark: SparkSession,
    topic: Topic,
    config: StreamConfig,
    output: str,
    after_snapshot: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Snapshot the totals per status after each micro-batch, flagging those that changed.

    `arrival_date` is the UTC date of the latest message so far. Invalid messages form a separate
    group, which is not written, so that a micro-batch with no valid messages still gets a date.
    `after_snapshot` is called between micro-batches, before the stream polls for new messages.
    """
    history_sink = NumberedFolders(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_arrival_date = F.max(utc_date("last_arrival")).over(Window.partitionBy())
        snapshot_df = batch_df.withColumn("arrival_date", latest_arrival_date)
        history_sink.write(
            snapshot_df.filter("is_valid").select(*SNAPSHOT.names), batch_id
        )
        if after_snapshot:
            after_snapshot()

    # In a streaming query this is the micro-batch timestamp, which is unchanged on replay.
    batch_timestamp = current_timestamp()
    totals = (
        read_transactions(spark, topic, config)
        .withColumns({"is_valid": is_valid(), "trigger": batch_timestamp})
        .groupBy("is_valid", when(col("is_valid"), col("status")).alias("status"))
        .agg(
            *_status_aggregates(),
            F.max("kafka_timestamp").alias("last_arrival"),
            F.max("trigger").alias("last_trigger"),
        )
        .withColumn("is_changed", col("last_trigger") == batch_timestamp)
    )
    return start_foreach_batch_sink(
        totals, config, output, process_batch, "complete", SMALL_STATE_SETTINGS
    )


def read_status_history(spark: SparkSession, output: str) -> DataFrame:
    """Read all snapshots, each with the `batch_id` of its micro-batch."""
    return (
        NumberedFolders(spark, output)
        .read(SNAPSHOT)
        .select("batch_id", *SNAPSHOT.names)
    )


def ranking_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the ranking table maintained by `start_customer_ranking`."""
    return KeyedTable(spark, output, RANKING, ["customer_id"])


def start_customer_ranking(
    spark: SparkSession,
    topic: Topic,
    customers: DataFrame,
    config: StreamConfig,
    output: str,
    places: int = 3,
) -> StreamingQuery:
    """Overwrite the ranking of each province's top customers by total after every micro-batch.

    Valid amounts are positive, so totals only grow and no customer enters the ranking without a new
    message. Each micro-batch therefore ranks only its own customers against the previous top N.
    This assumes `customers` is static for the lifetime of the checkpoint.
    """
    ranking = ranking_table(spark, output)

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        with reused(updated_totals, eager=True):
            batch_top_n = top_customers(
                join_customer_details(updated_totals, customers), places
            )
            candidates = batch_top_n.withColumn("is_new", lit(True)).unionByName(
                ranking.read(as_of=batch_id - 1), allowMissingColumns=True
            )
            latest_candidates = latest_per_key(candidates, ["customer_id"], ["is_new"])
            ranking.replace(top_customers(latest_candidates, places), batch_id)

    totals = (
        stream_valid_messages(spark, topic, config)
        .groupBy("customer_id")
        .agg(
            count("transaction_id").alias("total_transactions"),
            money.total().alias("total_amount"),
        )
    )
    return start_foreach_batch_sink(
        totals, config, output, process_batch, "update", LARGE_STATE_SETTINGS
    )
