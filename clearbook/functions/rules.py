"""Validation rules. Each returns a null-safe predicate that is true for invalid rows."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, isnull

from clearbook.functions.money import is_finite
from clearbook.functions.text import is_blank, is_one_of
from clearbook.functions.times import utc_date
from clearbook.schemas import STATUSES


def _order_date_mismatch() -> Column:
    expected = utc_date("transaction_time").cast("string")
    return isnotnull("transaction_time") & ~col("order_date").eqNullSafe(expected)


# Spark orders NaN above every number, so NaN passes INVALID_AMOUNT; NON_FINITE_AMOUNT catches it.
RULES: dict[str, Callable[[], Column]] = {
    "MISSING_CUSTOMER_ID": lambda: is_blank("customer_id"),
    "INVALID_AMOUNT": lambda: isnull("amount") | (col("amount") <= 0),
    "NON_FINITE_AMOUNT": lambda: isnotnull("amount") & ~is_finite("amount"),
    "MISSING_TRANSACTION_ID": lambda: is_blank("transaction_id"),
    "UNKNOWN_STATUS": lambda: ~is_one_of("status", STATUSES),
    "INVALID_TIMESTAMP": lambda: isnull("transaction_time") | isnull("updated_at"),
    "ORDER_DATE_MISMATCH": _order_date_mismatch,
}

STANDARD_RULES = ("MISSING_CUSTOMER_ID", "INVALID_AMOUNT")
ALL_RULES = tuple(RULES)


def build_failure_predicates(rules: Iterable[str]) -> dict[str, Column]:
    """Build the failure predicate for each named rule, preserving the given order."""
    names = list(rules)
    if not names or not set(names) <= set(RULES):
        raise ValueError(f"Choose one or more rules of {ALL_RULES}, not {names}.")
    return {name: RULES[name]() for name in names}
