"""Parse CSV with a header and an explicit schema, from files or from a table of raw lines.

Both inputs are first converted to *record lines*: `file_name`, `line_text` and `line_order`, which
increases monotonically within each file. Fields are mapped by position and never trimmed. A
malformed record keeps its parseable fields and never fails the load.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_csv,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from clearbook.functions.money import parse_amount
from clearbook.functions.structs import expand_struct_once
from clearbook.functions.text import is_blank
from clearbook.functions.times import parse_timestamp
from clearbook.schemas import schema_of
from clearbook.sources.filesystem import require_input, require_replaceable

# This code point is a Unicode noncharacter, so it does not occur in text.
SENTINEL_CHAR = "\uffff"
# Quotes inside a quoted field are escaped by doubling. There are no other escape sequences.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": SENTINEL_CHAR,
    "mode": "PERMISSIVE",
}
QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'
ANY_FIELD = rf"(?>{QUOTED_FIELD}|[^,]*)"

# Disable quoting and field splitting so that the CSV reader returns whole lines.
WHOLE_LINE_OPTIONS = {"header": "true", "quote": "", "sep": SENTINEL_CHAR}


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Return the record lines from a table of CSV lines, dropping headers and blank lines."""
    records = lines.filter((F.col("line_no") != 1) & ~is_blank("line_text"))
    return records.select(
        "file_name", F.col("line_no").alias("line_order"), "line_text"
    )


def read_record_lines(spark: SparkSession, path: str, cols: Sequence[str]) -> DataFrame:
    """Read record lines from the CSV files at a path or glob. Large files are read in splits.

    Spark's CSV reader logs a warning if the header does not match `cols`. It also treats lines
    containing only tabs or control characters as blank.
    """
    require_input(spark, path)
    line_schema = schema_of(**{",".join(cols): StringType()})
    lines = spark.read.options(**WHOLE_LINE_OPTIONS).schema(line_schema).csv(path)
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    return lines.select(file_name, sort_key, "*").toDF(
        "file_name", "line_order", "line_text"
    )


def _field_count(line: Column) -> Column:
    unquoted = when(
        line.contains('"'), regexp_replace(line, QUOTED_FIELD, "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def split_fields(lines: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Split record lines into the string columns `cols`, and count the fields in each line.

    Empty and missing fields are both null; `field_count` distinguishes them.
    """
    line = F.col("line_text")
    # Drop extra fields first, since the CSV parser fails on lines with too many columns.
    truncated_line = regexp_extract(
        line, rf"^(?:{ANY_FIELD},){{{len(cols) - 1}}}{ANY_FIELD}", 0
    )
    fields = from_csv(
        when(F.col("field_count") > len(cols), truncated_line).otherwise(line),
        schema_of(**dict.fromkeys(cols, StringType())).simpleString(),
        CSV_OPTIONS,
    )
    with_counts = lines.withColumn("field_count", _field_count(line))
    return with_counts.select(
        "file_name", "line_order", "field_count", expand_struct_once(fields)
    )


def _cast_field(field: StructField) -> Column:
    if field.dataType == DoubleType():
        return parse_amount(field.name)
    if field.dataType == TimestampType():
        return parse_timestamp(field.name)
    return F.col(field.name).try_cast(field.dataType)


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into typed records with `file_name`, `line_order` and an `is_malformed` flag.

    A record is malformed if it has the wrong number of fields, or a non-empty field that cannot
    be cast to its declared type. Such fields are set to null.
    """
    typed_cols = {field.name: _cast_field(field) for field in schema}
    cast_failures = [
        isnotnull(field.name) & typed_cols[field.name].isNull()
        for field in schema
        if field.dataType != StringType()
    ]
    is_malformed = reduce(
        operator.or_, cast_failures, F.col("field_count") != len(schema)
    )
    return split_fields(lines, schema.names).select(
        "file_name",
        "line_order",
        *(col.alias(name) for name, col in typed_cols.items()),
        is_malformed.alias("is_malformed"),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the CSV files at `path` as typed records; see `parse_records`."""
    return parse_records(read_record_lines(spark, path, schema.names), schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at `path` with CSV files in the dialect that `read_csv` expects."""
    require_replaceable(df.sparkSession, path, "part-*.csv")
    df.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        timestampFormat="yyyy-MM-dd HH:mm:ssXXX",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
