"""Encode and decode transaction messages: UTF-8 JSON objects keyed by transaction ID.

The functions support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, StringType

from clearbook.functions.money import is_finite, parse_amount
from clearbook.functions.structs import expand_struct_once
from clearbook.functions.times import parse_timestamp
from clearbook.schemas import TRANSACTION_COLUMNS, schema_of
from clearbook.sources.csv_files import split_fields

# The amount is serialized as a number; all other fields, including timestamps, as strings.
WIRE_SCHEMA = schema_of(
    **{
        name: DoubleType() if name == "amount" else StringType()
        for name in TRANSACTION_COLUMNS
    }
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches messages with no escapes, control characters or content after the first closing brace.
PLAIN_MESSAGE = r"^[^\\\x00-\x1f}]*+\}[ \r\n]*\z"


def _is_safe_to_parse(raw_json: Column) -> Column:
    """Reject malformed JSON that `from_json` would still partially parse.

    `from_json` ignores content after the first object and treats a malformed string as a type
    mismatch. Neither can occur in a message matching `PLAIN_MESSAGE`. The few other messages are
    wrapped in an array with a trailing sentinel, which the parser reaches only if everything
    before it is well-formed.
    """
    with_sentinel = concat(lit("["), raw_json, lit(',{"reached":true}]'))
    items = from_json(with_sentinel, "array<struct<reached: boolean>>", STRICT_JSON)
    return raw_json.rlike(PLAIN_MESSAGE) | get(items, 1)["reached"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into `kafka_key`, `raw_value`, its Kafka metadata and its seven fields.

    A missing or unparseable field becomes null without affecting the others. If the value is not
    a single complete JSON object, all fields are null. Malformed messages never raise an error.
    """
    raw_json = col("raw_value")
    envelopes = messages.select(
        make_valid_utf8(col("msg_key").cast("string")).alias("kafka_key"),
        make_valid_utf8(col("msg_value").cast("string")).alias("raw_value"),
        col("msg_topic").alias("kafka_topic"),
        col("msg_partition").alias("kafka_partition"),
        col("msg_offset").alias("kafka_offset"),
        col("msg_timestamp").alias("kafka_timestamp"),
    )
    fields = from_json(
        when(_is_safe_to_parse(raw_json), raw_json), WIRE_SCHEMA, STRICT_JSON
    )
    return envelopes.select("*", expand_struct_once(fields)).withColumns(
        {name: parse_timestamp(name) for name in ("transaction_time", "updated_at")}
    )


def encode_messages(lines: DataFrame) -> DataFrame:
    """Encode the record lines of transaction CSV files as `msg_key` and `msg_value`.

    Strings are serialized unchanged, empty fields as `""` and missing trailing fields as null.
    `is_publishable` is false if the amount is neither empty nor numeric. The output also keeps the
    record's string fields, `file_name` and `line_order`.
    """

    def serialize_record(**overrides: Column) -> Column:
        fields = (
            overrides.get(name, col(name)).alias(name) for name in TRANSACTION_COLUMNS
        )
        return to_json(struct(*fields), {"ignoreNullFields": "false"})

    string_fields = {
        name: when(col("field_count") > index, coalesce(name, lit("")))
        for index, name in enumerate(TRANSACTION_COLUMNS)
    }
    derived = {
        "msg_key": col("transaction_id").cast("binary"),
        "number": parse_amount("amount"),
    }
    records = split_fields(lines, TRANSACTION_COLUMNS).withColumns(
        string_fields | derived
    )
    has_numeric_amount = isnotnull("number") & is_finite("number")
    payload = when(
        has_numeric_amount, serialize_record(amount=col("number"))
    ).otherwise(serialize_record())
    return records.withColumns(
        {
            "msg_value": payload.cast("binary"),
            "is_publishable": has_numeric_amount | (coalesce("amount", lit("")) == ""),
        }
    ).drop("number", "field_count")
