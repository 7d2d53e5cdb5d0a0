"""Explicit schemas for all inputs. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATUSES = ("SUCCESS", "FAILED", "PENDING")


def schema_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with `fields` appended."""
    return StructType([*schema, *schema_of(**fields)])


TRANSACTION = schema_of(
    transaction_id=StringType(),
    customer_id=StringType(),
    amount=DoubleType(),
    status=StringType(),
    transaction_time=TimestampType(),
    updated_at=TimestampType(),
    order_date=StringType(),
)

CUSTOMER = schema_of(
    customer_id=StringType(),
    customer_name=StringType(),
    province=StringType(),
    created_at=TimestampType(),
)

# Narrow fact table used by the tuning jobs.
PAYMENT = schema_of(
    transaction_id=LongType(),
    customer_id=StringType(),
    amount=DoubleType(),
    status=StringType(),
)

# CSV files stored as a table, one row per line.
CSV_LINE = schema_of(file_name=StringType(), line_no=LongType(), line_text=StringType())

# A raw topic message as stored by the broker.
MESSAGE = schema_of(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
)

# Kafka source metadata for a decoded message.
LINEAGE = schema_of(
    kafka_topic=StringType(),
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
    kafka_timestamp=TimestampType(),
)

TRANSACTION_COLUMNS = tuple(TRANSACTION.names)
CUSTOMER_DETAILS = ("customer_name", "province", "created_at")
