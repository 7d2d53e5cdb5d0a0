"""Tests for message encoding, publishing and decoding, with fake malformed payloads and brokers."""

import csv
import json
import re
from unittest.mock import Mock, call

import pytest
from pyspark.sql.functions import lit

from clearbook.plans.topic import (
    PublishResult,
    publish_files,
    publish_records,
    publish_transaction_messages,
)
from clearbook.schemas import MESSAGE, TRANSACTION_COLUMNS
from clearbook.sources.messages import decode_messages
from clearbook.sources.topics import FolderTopic, KafkaTopic
from tests.support import (
    assert_same_rows,
    with_row_counter,
    make_df,
    make_messages_df,
    make_transaction,
    collect_rows,
    utc,
    write_csv,
)


def build_expected_messages(lines):
    """Yield the expected (key, value, customer_id, amount) tuples using Python's CSV reader."""
    for fields in csv.reader(lines):
        payload = dict.fromkeys(TRANSACTION_COLUMNS) | dict(
            zip(TRANSACTION_COLUMNS, fields)
        )
        amount = None
        if payload["amount"]:
            if not re.fullmatch(
                r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", payload["amount"]
            ):
                continue
            amount = payload["amount"] = float(payload["amount"])
        yield fields[0] or None, json.dumps(payload), payload["customer_id"], amount


def test_publishes_all_records_with_parseable_amount(spark, data, tmp_path):
    data_lines_sql = (
        "FROM transaction_csv_lines WHERE line_no > 1 AND trim(line_text, ' ') <> ''"
    )
    lines = [text for (text,) in data.rows(f"SELECT line_text {data_lines_sql}")]
    published = collect_rows(
        publish_transaction_messages(spark, data.path, str(tmp_path))
    )
    normalized = [
        (key, json.dumps(json.loads(value)), *rest) for key, value, *rest in published
    ]
    assert_same_rows(normalized, build_expected_messages(lines))
    assert len(published) + spark.read.parquet(f"{tmp_path}/rejects").count() == len(
        lines
    )


def test_publish_and_decode_round_trip(spark, tmp_path):
    rows = [make_transaction(f"T{n % 4}", "Cé", n - 1.5) for n in range(12)]
    path = write_csv(
        tmp_path / "in.csv", [make_transaction("BAD", amount="N/A"), *rows]
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    rejects_path = f"{tmp_path}/rejects"

    assert publish_files(spark, path, topic, rejects_path, limit=5) == PublishResult(
        sent=5, set_aside=1
    )
    assert publish_files(spark, path, topic, rejects_path) == PublishResult(
        sent=12, set_aside=1
    )

    decoded_df = decode_messages(topic.read(spark))
    assert_same_rows(decoded_df.select(*TRANSACTION_COLUMNS), rows[:5] + rows)
    assert decoded_df.select("kafka_partition", "kafka_offset").distinct().count() == 17
    assert decoded_df.select("kafka_key", "kafka_partition").distinct().count() == 4


def test_publish_rejects_negative_limit(spark, tmp_path):
    path = write_csv(tmp_path / "in.csv", [])
    with pytest.raises(ValueError, match="limit"):
        publish_files(
            spark, path, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/rejects", -1
        )


def test_invalid_fields_and_malformed_messages_decode_to_null(spark):
    expected_by_payload = {
        b'{"amount": 5, "customer_id": ""}': ("", 5.0),
        b'{"amount": "5", "customer_id": "C1"}': ("C1", None),
        b'{"amount": "", "customer_id": "C1"}': ("C1", None),
        b'{"amount": true, "customer_id": "C1"}': ("C1", None),
        b'{"amount": {"amount": 5}, "customer_id": "C1"}': ("C1", None),
        b' {"note": ["}"], "customer_id": "C\\u00e9", "amount": 1e2}\n': ("Cé", 100.0),
        b'{"customer_id": "C1", "amount": 5': (None, None),
        b'{"amount": "5", "customer_id": "C1", "status": "SUCC': (None, None),
        b'{"customer_id": "C1", "amount": 5, "note": {"a": 1}': (None, None),
        b'{"customer_id": "C1", "amount": 5}}': (None, None),
        b'{"customer_id": "C1", "amount": 5}{"amount": 6}': (None, None),
        b'{"customer_id": "C1", "amount": 5}, "status": "x"': (None, None),
        b'[{"customer_id": "C1", "amount": 5}]': (None, None),
        b"\xff\xfe\x00{": (None, None),
        None: (None, None),
    }
    decoded_df = decode_messages(make_messages_df(spark, *expected_by_payload)).orderBy(
        "kafka_offset"
    )
    assert (
        dict(
            zip(
                expected_by_payload,
                collect_rows(decoded_df.select("customer_id", "amount")),
            )
        )
        == expected_by_payload
    )


KAFKA_TOPIC = KafkaTopic("broker.invalid:9092", "payments", {"kafka.client.id": "test"})
CONNECTION_OPTIONS = {
    "kafka.bootstrap.servers": "broker.invalid:9092",
    "kafka.client.id": "test",
}


@pytest.mark.parametrize(
    ("reader", "start"), [("read", "earliest"), ("readStream", "latest")]
)
def test_kafka_read_uses_starting_offsets_and_message_schema(spark, reader, start):
    metadata_schema = "topic string, partition int, offset long, timestamp timestamp"
    schema = f"key binary, value binary, {metadata_schema}"
    record = (b"T1", b"{}", "payments", 2, 2**40, utc("2025-05-01"))
    mock_session = Mock()
    mock_reader = getattr(mock_session, reader)
    kafka_df = make_df(spark, schema, [record]).withColumn("timestampType", lit(0))
    mock_reader.format.return_value.options.return_value.load.return_value = kafka_df

    messages_df = (
        KAFKA_TOPIC.read(mock_session)
        if reader == "read"
        else KAFKA_TOPIC.stream(mock_session, start, "unused")
    )
    options = {
        "subscribe": "payments",
        "startingOffsets": start,
        "failOnDataLoss": "false",
    }
    expected = call.format("kafka").options(**CONNECTION_OPTIONS, **options).load()
    assert mock_reader.mock_calls == expected.call_list()
    assert messages_df.schema == MESSAGE and collect_rows(messages_df) == [record]


def test_kafka_publish_writes_only_key_and_value(spark, monkeypatch):
    messages_df = make_messages_df(spark, b"{}")
    mock_writer = Mock()
    written_dfs = []
    monkeypatch.setattr(
        type(messages_df),
        "write",
        property(lambda df: written_dfs.append(df) or mock_writer),
    )
    KAFKA_TOPIC.publish(messages_df)
    expected = (
        call.format("kafka").options(**CONNECTION_OPTIONS, topic="payments").save()
    )
    assert mock_writer.mock_calls == expected.call_list()
    assert written_dfs[0].dtypes == [("key", "binary"), ("value", "binary")]
    assert collect_rows(written_dfs[0]) == [(None, b"{}")]


def test_publish_scans_input_once_without_reading_topic(spark, tmp_path, monkeypatch):
    rows = [("a.csv", 2, "T1,C1,5"), ("a.csv", 3, "T2,C1,N/A,")]
    schema = "file_name string, line_order int, line_text string"
    lines_df, rows_read = with_row_counter(make_df(spark, schema, rows))
    topic = FolderTopic(f"{tmp_path}/topic")
    rejects_path = f"{tmp_path}/rejects"
    publish_records(lines_df, topic, rejects_path)
    assert rows_read.value == 2
    with monkeypatch.context() as patch:
        patch.delattr(FolderTopic, "read")
        publish_records(lines_df, topic, rejects_path)
    assert topic.read(spark).select("msg_offset").distinct().count() == 2
    rejected_df = spark.read.parquet(rejects_path).select(
        "amount", "status", "order_date"
    )
    assert collect_rows(rejected_df) == [("N/A", "", None)]
