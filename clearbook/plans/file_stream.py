"""End-to-end streaming: publish transaction files to a topic, ingest it and reconcile the sinks."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod
from pyspark.sql.types import StringType

from clearbook.errors import ReconciliationError
from clearbook.functions import money
from clearbook.operators.reconcile import diff_totals, require_empty
from clearbook.plans import sql
from clearbook.plans.topic import publish_records
from clearbook.schemas import TRANSACTION_COLUMNS, schema_of
from clearbook.scratch import new_folder
from clearbook.sources.csv_files import read_record_lines, filter_record_lines
from clearbook.sources.numbered import NumberedFolders
from clearbook.sources.tables import read_table
from clearbook.sources.topics import FolderTopic, Topic
from clearbook.streaming import ingest, totals
from clearbook.streaming.runtime import (
    AVAILABLE_NOW,
    TRIGGER_LIMIT_OPTIONS,
    StreamConfig,
    await_termination,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamCounts:
    """Cumulative counts of unsent records, messages (total, valid and invalid) and triggers."""

    unsent: int
    messages: int
    valid: int
    invalid: int
    triggers: int


def _unsent_sink(spark: SparkSession, output: str) -> NumberedFolders:
    return NumberedFolders(spark, f"{output}/unsent", "publication")


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the `outcome`, `status` and `amount` of every record in the sinks under `output`."""
    valid = ingest.read_valid(spark, f"{output}/messages")
    invalid = ingest.read_dead_letters(spark, f"{output}/messages")
    unsent = _unsent_sink(spark, output).read(schema_of(status=StringType()))
    return (
        valid.select(lit("VALID").alias("outcome"), "status", "amount")
        .union(invalid.select("error_reason", "status", "amount"))
        .union(unsent.select(lit("UNSENT"), "status", lit(None)))
    )


def stream_records(
    lines: DataFrame, topic: Topic, output: str, checkpoint: str
) -> StreamCounts:
    """Publish record lines, then run the ingest and totals streams until they catch up.

    Later calls resume the streams from their checkpoints. Raises unless every message in the topic
    is in the valid or dead-letter sink and the running totals match the valid sink.
    """
    spark = lines.sparkSession
    config = StreamConfig(checkpoint, AVAILABLE_NOW)
    sink_root = f"{output}/messages"
    totals_path = f"{output}/totals"
    unsent_sink = _unsent_sink(spark, output)
    publish_records(lines, topic, unsent_sink.folder(unsent_sink.last_number() + 1))
    await_termination(
        ingest.start_ingest_with_dead_letters(
            spark, topic, config.within("ingest"), sink_root
        )
    )
    await_termination(
        totals.start_status_totals(
            spark, topic, config.within("totals"), output=totals_path
        )
    )

    valid = ingest.read_valid(spark, sink_root)
    counts = StreamCounts(
        unsent=unsent_sink.read(schema_of(status=StringType())).count(),
        messages=topic.read(spark).count(),
        valid=valid.count(),
        invalid=ingest.read_dead_letters(spark, sink_root).count(),
        triggers=NumberedFolders(spark, f"{sink_root}/valid").last_number() + 1,
    )
    log.info("%s", counts)
    if counts.messages != counts.valid + counts.invalid:
        raise ReconciliationError(f"Messages were lost or repeated: {counts}")
    expected_totals = valid.groupBy("status").agg(
        count("transaction_id"), money.total()
    )
    running_totals = (
        totals.status_totals_table(spark, totals_path).read().drop("avg_amount")
    )
    aligned = (
        df.toDF("status", "n", "total") for df in (expected_totals, running_totals)
    )
    require_empty(
        diff_totals(*aligned, "status"), "The running totals differ from the valid sink"
    )
    return counts


def stream_files(
    spark: SparkSession, csv_path: str, topic: Topic, output: str, checkpoint: str
) -> StreamCounts:
    """Read record lines from CSV files and pass them to `stream_records`."""
    lines = read_record_lines(spark, csv_path, TRANSACTION_COLUMNS)
    return stream_records(lines, topic, output, checkpoint)


def files_to_stream_run(
    spark: SparkSession, data_dir: str, publications: int = 2
) -> DataFrame:
    """Publish and stream the transaction files in batches, then total by outcome and status."""
    root = new_folder(spark, "file-stream")
    topic = FolderTopic(f"{root}/topic", options=TRIGGER_LIMIT_OPTIONS)
    lines = filter_record_lines(read_table(spark, data_dir, "transaction_csv_lines"))
    for batch_index in range(publications):
        batch_lines = lines.filter(pmod("line_order", lit(publications)) == batch_index)
        stream_records(batch_lines, topic, f"{root}/output", f"{root}/checkpoint")
    outcomes = read_outcomes(spark, f"{root}/output").groupBy("outcome", "status")
    return outcomes.agg(
        count("*").alias("record_count"), money.total().alias("total_amount")
    )


RECORD_OUTCOMES_SQL = f"""
SELECT CASE WHEN f[3] <> '' AND amount IS NULL THEN 'UNSENT'
        ELSE coalesce({sql.ERROR_REASON}, 'VALID') END AS outcome,
    f[4] AS status, count(*) AS record_count, {sql.TOTAL} AS total_amount
FROM (SELECT f, f[2] AS customer_id, {sql.amount("f[3]")} AS amount
    FROM {sql.split_lines("transaction_csv_lines")})
GROUP BY ALL
"""
