"""Row-level validation for both batch and streaming DataFrames."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from clearbook.functions.rules import (
    ALL_RULES,
    STANDARD_RULES,
    build_failure_predicates,
)


def is_valid(rules: Sequence[str] = STANDARD_RULES) -> Column:
    """Return a predicate that is true when a row passes every rule. Never null."""
    return ~reduce(operator.or_, build_failure_predicates(rules).values())


def error_reason(rules: Sequence[str] = STANDARD_RULES) -> Column:
    """Return the names of the rules a row fails, joined by `;`, or null for a valid row."""
    failed_rules = [
        when(predicate, name)
        for name, predicate in build_failure_predicates(rules).items()
    ]
    return when(~is_valid(rules), concat_ws(";", *failed_rules))


def flag_rows(df: DataFrame, rules: Sequence[str] = STANDARD_RULES) -> DataFrame:
    """Add the `error_reason` and `is_valid` columns to every row."""
    return df.withColumns(
        {"error_reason": error_reason(rules), "is_valid": is_valid(rules)}
    )


def valid_rows(df: DataFrame, rules: Sequence[str] = STANDARD_RULES) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(is_valid(rules))


def invalid_rows(df: DataFrame, rules: Sequence[str] = STANDARD_RULES) -> DataFrame:
    """Return the rows that fail at least one rule, with their `error_reason`."""
    return df.filter(~is_valid(rules)).withColumn("error_reason", error_reason(rules))


def count_rule_failures(df: DataFrame, rules: Sequence[str] = ALL_RULES) -> DataFrame:
    """Compute the count and share of rows that fail each rule, in a single scan."""
    failure_counts = [
        struct(lit(name).alias("rule_name"), count_if(predicate).alias("failed_rows"))
        for name, predicate in build_failure_predicates(rules).items()
    ]
    return (
        df.agg(array(*failure_counts).alias("counts"), count("*").alias("total_rows"))
        .select(inline("counts"), "total_rows")
        .withColumn("failed_share", try_divide("failed_rows", "total_rows"))
    )
