"""Helpers for ids and other string columns. Only spaces count as blank; tabs do not."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, trim, when


def is_blank(column: str) -> Column:
    """Check whether the value is null, empty or all spaces. Never returns null."""
    return col(column).isNull() | (trim(column) == "")


def blank_to_null(column: str) -> Column:
    """Replace blank values with null, leaving other values untrimmed."""
    return when(~is_blank(column), col(column))


def is_one_of(column: str, values: Collection) -> Column:
    """Apply a null-safe `isin`, where `None` in `values` matches null. Never returns null."""
    non_null_values = [value for value in values if value is not None]
    is_match = col(column).isNotNull() & col(column).isin(non_null_values)
    return is_match | col(column).isNull() if None in values else is_match
