"""Tests for streaming queries across micro-batches, restarts and crashes, with synthetic data."""

import os
from dataclasses import replace
from datetime import date, timedelta
from functools import partialmethod

import pytest

from clearbook.schemas import TRANSACTION_COLUMNS
from clearbook.session import session_settings
from clearbook.sources.numbered import KeyedTable, NumberedFolders
from clearbook.sources.stores import TransactionStore
from clearbook.sources.topics import FolderTopic
from clearbook.streaming import hourly, ingest, totals, versions
from clearbook.streaming.runtime import AVAILABLE_NOW, StreamConfig, await_termination
from tests.support import (
    assert_same_rows,
    crash_after,
    make_customers_df,
    list_data_files,
    make_messages_df,
    make_transaction,
    utc,
)

PAID_AT = utc("2025-05-01 12:00")


class StreamHarness:
    """A test topic, checkpoint and sink. Each `run` starts a query and processes the backlog."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.sink = f"{base_dir}/sink"
        self.sent = 0
        self.topic = FolderTopic(f"{base_dir}/topic")
        self.config = StreamConfig(f"{base_dir}/checkpoint", AVAILABLE_NOW)

    def send(self, *values, after=timedelta(hours=1)):
        arrival_time = PAID_AT + after
        self.topic.append(
            make_messages_df(
                self.spark, *values, arrival=arrival_time, first_offset=self.sent
            )
        )
        self.sent += len(values)

    def run(self, start, **kwargs):
        kwargs = {
            "topic": self.topic,
            "config": self.config,
            "output": self.sink,
            **kwargs,
        }
        query = start(self.spark, **kwargs)
        await_termination(query, timeout=120)
        return query.lastProgress

    def crash_and_rerun(self, start, writes=1, **kwargs):
        """Simulate a crash between a write and the checkpoint commit, then restart the query."""
        with crash_after(NumberedFolders, "write", writes):
            self.run(start, **kwargs)
        return self.run(start, **kwargs)


@pytest.fixture
def drill(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def frequent_snapshots(monkeypatch):
    """Make keyed tables compact their changes into a snapshot on every commit."""
    patched_init = partialmethod(KeyedTable.__init__, snapshot_every=1)
    monkeypatch.setattr(KeyedTable, "__init__", patched_init)


def make_transaction_after(transaction_id, after):
    """Build a transaction whose event time is `PAID_AT + after`, or null if `after` is None."""
    row = make_transaction(transaction_id)
    return (*row[:4], None if after is None else PAID_AT + after, *row[5:])


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ("earliest", "latest", ["backlog", "meanwhile"]),
        ("latest", "earliest", ["meanwhile"]),
    ],
)
def test_starting_offsets_apply_only_without_checkpoint(
    spark, drill, first, second, expected
):
    for transaction_id, start in (("backlog", first), ("meanwhile", second)):
        drill.send(make_transaction(transaction_id))
        drill.run(ingest.start_ingest, config=replace(drill.config, start=start))
    assert_same_rows(
        spark.read.parquet(drill.sink).select("transaction_id"), zip(expected)
    )


@pytest.mark.parametrize(
    ("start", "expected"),
    [("earliest", ["backlog", "new", "old"]), ("latest", ["new", "old"])],
)
def test_files_are_ingested_regardless_of_modification_time(
    spark, drill, start, expected
):
    for transaction_id in ("backlog", "new", "old"):
        existing_files = list_data_files(drill.topic.path)
        drill.send(make_transaction(transaction_id))
        if transaction_id == "old":
            for file in set(list_data_files(drill.topic.path)) - set(existing_files):
                os.utime(file, (1, 1))
        drill.run(ingest.start_ingest, config=replace(drill.config, start=start))
    assert_same_rows(
        spark.read.parquet(drill.sink).select("transaction_id"), zip(expected)
    )


def test_rejects_new_checkpoint_with_existing_sink(drill):
    drill.send(make_transaction("T1"))
    drill.run(ingest.start_ingest)
    with pytest.raises(ValueError, match="holds no progress"):
        drill.run(ingest.start_ingest, config=drill.config.within("other"))


def test_writes_valid_rows_to_console_without_output_path(drill):
    drill.send(*(make_transaction(f"T{n}") for n in range(25)), b"broken")
    progress = drill.run(ingest.start_ingest, output=None)
    assert "console" in progress.sink.description.lower()
    assert progress.sink.numOutputRows == 25


def test_rejects_invalid_start_position_and_output_mode(drill):
    with pytest.raises(ValueError, match="start position"):
        StreamConfig(drill.config.checkpoint, start="middle")
    with pytest.raises(ValueError, match="output mode"):
        drill.run(totals.start_status_totals, mode="append")


def test_dead_letter_routing_is_exactly_once_after_crash_between_writes(spark, drill):
    drill.send(make_transaction("T0"), b"ping")
    drill.run(ingest.start_ingest_with_dead_letters)
    drill.send(make_transaction("T2"), make_transaction("T3", amount=0.0))
    drill.crash_and_rerun(ingest.start_ingest_with_dead_letters)

    valid_df = spark.read.parquet(f"{drill.sink}/valid")
    assert_same_rows(valid_df.select("kafka_offset", "batch_id"), [(0, 0), (2, 1)])
    dead_letters_df = ingest.read_dead_letters(spark, drill.sink)
    expected = [(1, 0, "MISSING_CUSTOMER_ID;INVALID_AMOUNT"), (3, 1, "INVALID_AMOUNT")]
    assert_same_rows(
        dead_letters_df.select("kafka_offset", "batch_id", "error_reason"), expected
    )


def test_enrichment_routes_mapped_and_unmapped_rows_exactly_once(spark, drill):
    drill.send(
        make_transaction("T1", "C1"),
        make_transaction("T2", "C9"),
        make_transaction("T3", None),
    )
    drill.crash_and_rerun(
        ingest.start_enrichment, customers=make_customers_df(spark, ("C1", None, "N"))
    )
    for subdir, expected_row in (("mapped", ("T1", "N")), ("unmapped", ("T2", None))):
        output_df = spark.read.parquet(f"{drill.sink}/{subdir}")
        assert_same_rows(output_df.select("transaction_id", "province"), [expected_row])


@pytest.mark.parametrize(
    ("mode", "folder"), [("update", "changes=1"), ("complete", "snapshot=1")]
)
def test_status_totals_resume_and_respect_output_mode(spark, drill, mode, folder):
    drill.send(make_transaction("T1", amount=1.0), make_transaction("T2", status=None))
    drill.run(totals.start_status_totals, mode=mode)
    drill.send(
        make_transaction(None, amount=2.01),
        make_transaction("T4", amount=-1.0, status=None),
    )
    drill.crash_and_rerun(totals.start_status_totals, mode=mode)

    changed = ("SUCCESS", 1, 3.01, 1.51)
    unchanged = (None, 1, 10.0, 10.0)
    emitted_df = spark.read.parquet(f"{drill.sink}/{folder}")
    assert_same_rows(
        emitted_df, [changed] if mode == "update" else [changed, unchanged]
    )
    assert_same_rows(
        totals.status_totals_table(spark, drill.sink).read(), [changed, unchanged]
    )


def test_replayed_batch_writes_one_snapshot_with_same_change_flags(spark, drill):
    drill.send(make_transaction("T1"), make_transaction("T2", status="FAILED"))
    drill.run(totals.start_status_history)
    drill.send(make_transaction("T3"), after=timedelta(days=1))
    drill.crash_and_rerun(totals.start_status_history)
    expected = [
        (0, date(2025, 5, 1), "SUCCESS", 1, 10.0, True),
        (0, date(2025, 5, 1), "FAILED", 1, 10.0, True),
        (1, date(2025, 5, 2), "SUCCESS", 2, 20.0, True),
        (1, date(2025, 5, 2), "FAILED", 1, 10.0, False),
    ]
    assert_same_rows(totals.read_status_history(spark, drill.sink), expected)


def test_customer_reenters_ranking_with_cumulative_total(spark, drill):
    customers_df = make_customers_df(
        spark, ("A", None, "N"), ("B", None, "N"), ("C", None, None)
    )

    def read_ranking():
        return (
            totals.ranking_table(spark, drill.sink)
            .read()
            .select("customer_id", "total_amount")
        )

    drill.send(make_transaction("T1", "A", 0.1), make_transaction("T2", "C", 9.0))
    drill.run(totals.start_customer_ranking, customers=customers_df, places=1)
    drill.send(
        make_transaction("T3", "B", 0.3), make_transaction("T4", "unknown", 99.0)
    )
    drill.crash_and_rerun(
        totals.start_customer_ranking, customers=customers_df, places=1
    )
    assert_same_rows(read_ranking(), [("B", 0.3), ("C", 9.0)])
    drill.send(make_transaction("T5", "A", 0.2))
    drill.run(totals.start_customer_ranking, customers=customers_df, places=1)
    assert_same_rows(read_ranking(), [("A", 0.3), ("B", 0.3), ("C", 9.0)])


def test_hourly_totals_include_on_time_messages_in_any_order_without_state_store(
    spark, drill
):
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    drill.send(
        make_transaction("prompt"),
        make_transaction_after("dated ahead", 30 * day),
        make_transaction_after("untimed", None),
    )
    drill.send(
        make_transaction_after("next week", 7 * day),
        make_transaction_after("next week too", 7 * day),
        after=7 * day,
    )
    drill.run(hourly.start_hourly_totals)
    drill.send(make_transaction("just in time"), after=day)
    drill.send(make_transaction("late"), after=day + second)
    progress = drill.crash_and_rerun(hourly.start_hourly_totals, writes=2)
    assert not progress.stateOperators and progress.numInputRows == 2

    expected = [(hour, "SUCCESS", 2, 20.0) for hour in (PAID_AT, PAID_AT + 7 * day)]
    assert_same_rows(hourly.read_hourly_totals(spark, drill.sink), expected)
    out_of_window_df = spark.read.parquet(f"{drill.sink}/off_time").select(
        "transaction_id"
    )
    assert_same_rows(out_of_window_df, zip(["dated ahead", "untimed", "late"]))


@pytest.mark.usefixtures("frequent_snapshots")
@pytest.mark.parametrize("ignore_missing", ["false", "true"])
@pytest.mark.parametrize(
    "start", [totals.start_status_totals, hourly.start_hourly_totals]
)
def test_totals_recover_from_crash_after_snapshot(spark, drill, start, ignore_missing):
    with session_settings(
        spark, {"spark.sql.files.ignoreMissingFiles": ignore_missing}
    ):
        drill.send(make_transaction("T1"), make_transaction("T2", status="FAILED"))
        drill.run(start)
        drill.send(make_transaction("T3"))
        with crash_after(KeyedTable, "upsert"):
            drill.run(start)
        assert any(
            file.parent.name == "snapshot=1" for file in list_data_files(drill.sink)
        )
        drill.run(start)
        if start is hourly.start_hourly_totals:
            totals_df = hourly.read_hourly_totals(spark, drill.sink)
        else:
            totals_df = totals.status_totals_table(spark, drill.sink).read()
        expected = [("SUCCESS", 20.0), ("FAILED", 10.0)]
        assert_same_rows(totals_df.select("status", "total_amount"), expected)


def test_deduplication_emits_new_ids_regardless_of_partition_lag(spark, drill):
    for transaction_id, days in (("ahead", 950), ("further ahead", 951), ("behind", 0)):
        drill.send(
            make_transaction(transaction_id),
            make_transaction("ahead"),
            after=timedelta(days=days),
        )
        drill.run(versions.start_first_seen)
    deduplicated_df = versions.read_first_seen(spark, drill.sink).select(
        "transaction_id"
    )
    assert_same_rows(deduplicated_df, zip(["ahead", "further ahead", "behind"]))


@pytest.mark.usefixtures("frequent_snapshots")
def test_deduplication_state_survives_restarts_and_expires(spark, drill):
    first_seen_rows = [
        make_transaction("T1", version=1),
        make_transaction(None),
        make_transaction(""),
    ]
    drill.send(
        make_transaction("T2", amount=0.0),
        *first_seen_rows,
        make_transaction("T1", version=2),
    )
    drill.crash_and_rerun(versions.start_first_seen)
    drill.send(
        make_transaction("T1"),
        make_transaction(None),
        make_transaction("T2"),
        after=timedelta(days=100, hours=1),
    )
    drill.run(versions.start_first_seen)
    deduplicated_df = versions.read_first_seen(spark, drill.sink).select(
        *TRANSACTION_COLUMNS
    )
    assert_same_rows(deduplicated_df, [*first_seen_rows, make_transaction("T2")])

    delay_past_retention = timedelta(days=400)
    drill.send(
        make_transaction("T3"), make_transaction("T4"), after=delay_past_retention
    )
    drill.crash_and_rerun(versions.start_first_seen, writes=2)
    seen_ids_df = versions.seen_ids_table(spark, drill.config).read()
    assert_same_rows(
        seen_ids_df,
        [
            (transaction_id, PAID_AT + delay_past_retention)
            for transaction_id in ("T3", "T4")
        ],
    )
    assert versions.read_first_seen(spark, drill.sink).count() == 6


def test_upsert_ignores_late_arriving_older_version(spark, drill):
    drill.send(make_transaction("T1", version=2), make_transaction(None))
    drill.run(versions.start_version_upsert)
    drill.send(
        make_transaction("T1", version=1),
        make_transaction(None, version=1),
        after=timedelta(days=999),
    )
    drill.crash_and_rerun(versions.start_version_upsert)
    expected = [make_transaction("T1", version=2), make_transaction(None, version=1)]
    assert_same_rows(TransactionStore(spark, drill.sink).read(), expected)


def test_micro_batch_does_not_list_table_history(drill, monkeypatch):
    monkeypatch.delattr(NumberedFolders, "numbers")
    monkeypatch.delattr(NumberedFolders, "last_number")
    for version in range(2):
        drill.send(make_transaction("T1", version=version))
        assert drill.run(versions.start_corrected_totals).batchId == version


@pytest.mark.parametrize("writes", [1, 2])
def test_status_change_updates_totals_exactly_once(spark, drill, writes):
    drill.send(
        make_transaction("T1", amount=5.0, status="PENDING"), make_transaction("T2")
    )
    drill.run(versions.start_corrected_totals)
    drill.send(make_transaction("T1", amount=6.0, version=1), make_transaction("T2"))
    drill.crash_and_rerun(versions.start_corrected_totals, writes)
    totals_df = versions.corrected_totals(spark, drill.sink).read()
    metrics_df = totals_df.select(
        "status", "transaction_count", "total_amount", "avg_amount"
    )
    assert_same_rows(metrics_df, [("SUCCESS", 2, 16.0, 8.0)])
