"""Tests that final streaming results are independent of micro-batch boundaries and restarts."""

from itertools import batched

import pytest

from clearbook.plans import streams
from clearbook.schemas import MESSAGE
from clearbook.scratch import literal_table
from clearbook.sources.tables import table_path
from clearbook.sources.topics import FolderTopic
from clearbook.streaming import hourly
from clearbook.streaming.runtime import AVAILABLE_NOW, StreamConfig, await_termination
from tests.odd_tables import write_table
from tests.support import assert_matches_sql
from tests.test_jobs_against_sql import JOBS

MESSAGES_PER_RUN = 250


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_valid_transactions,
        streams.stream_enrich_customers,
        streams.stream_status_totals_update,
        streams.stream_status_totals_complete,
        streams.stream_top_customers_by_province,
        streams.stream_hourly_status_totals,
        streams.stream_first_seen_transactions,
        streams.stream_latest_version_upsert,
        streams.stream_corrected_status_totals,
    ],
)
def test_incremental_runs_match_single_run_result(spark, odd, tmp_path, job):
    data_dir = str(tmp_path)
    write_table(data_dir, "customer_master", odd.rows("FROM customer_master"))
    topic = FolderTopic(table_path(data_dir, "topic_messages"))
    arrival_order = "msg_timestamp, msg_topic, msg_partition, msg_offset"
    for batch in batched(
        odd.rows(f"FROM topic_messages ORDER BY {arrival_order}"), MESSAGES_PER_RUN
    ):
        topic.append(literal_table(spark, batch, MESSAGE))
        result_df = job(spark, data_dir, f"{tmp_path}/run")
    assert_matches_sql(result_df, odd.db, dict(JOBS)[job])


@pytest.mark.parametrize("order", ["msg_partition, msg_offset", "msg_timestamp DESC"])
def test_hourly_totals_handle_out_of_order_batches_without_data_loss(
    spark, given, tmp_path, order
):
    topic = FolderTopic(f"{tmp_path}/topic", options={"maxFilesPerTrigger": "1"})
    sink = tmp_path / "out"
    messages = given.rows(f"FROM topic_messages ORDER BY {order}")
    for batch in batched(messages, len(messages) // 3 + 1):
        topic.append(literal_table(spark, batch, MESSAGE).coalesce(1))
    config = StreamConfig(f"{tmp_path}/checkpoint", AVAILABLE_NOW)
    await_termination(hourly.start_hourly_totals(spark, topic, config, str(sink)))

    assert_matches_sql(
        hourly.read_hourly_totals(spark, sink), given.db, streams.HOURLY_TOTALS_SQL
    )
    on_time_count = (
        hourly.read_hourly_totals(spark, sink)
        .groupBy()
        .sum("transaction_count")
        .first()[0]
    )
    out_of_window_df = hourly.read_out_of_window_messages(spark, sink).dropna(
        subset="transaction_id"
    )
    assert out_of_window_df.select("batch_id").distinct().count() > 1
    valid_count = given.value(
        f"SELECT count(transaction_id) FROM ({streams.VALID_MESSAGES_SQL})"
    )
    assert on_time_count + out_of_window_df.count() == valid_count
