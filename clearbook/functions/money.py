"""Parse and aggregate monetary amounts.

A plain sum of doubles depends on row order, so two equal totals can differ in their last digits
and rank or compare differently from run to run. To avoid this, each amount is split into whole
cents and a remainder. Doubles add integers exactly, so totals of two-decimal amounts are exact in
any order up to 2**53 cents, a total of about 9e13. Beyond that, doubles lose cent precision and
the last digits depend on row order again. The remainder preserves values that a decimal cast would
lose or fail on: fractional cents, very large values, infinity and NaN.

An `amount` argument is a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

AMOUNT_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"

_CENTS = "if(abs({0}) < 1e13, rint(({0}) * 100), 0)"
_REMAINDER = f"(({{0}}) - {_CENTS} / 100)"
_TOTAL = f"sum({_CENTS}) / 100 + sum({_REMAINDER})"
_MEAN = f"try_divide(sum({_CENTS}), count({{0}})) / 100 + avg({_REMAINDER})"


def parse_amount(column: str) -> Column:
    """Parse a decimal string with optional sign and exponent as a double, or null if malformed."""
    text = col(column)
    return when(text.rlike(AMOUNT_PATTERN), text.try_cast("double"))


def is_finite(amount: str) -> Column:
    """Check that the amount is neither NaN nor infinite. Null input returns null."""
    return expr(f"abs({amount}) < double('infinity')")


def to_whole_cents(amount: str) -> Column:
    """Convert to the nearest whole number of cents, or 0 if too large for cent precision."""
    return expr(_CENTS.format(amount))


def remainder(amount: str) -> Column:
    """Return the part of the amount not captured by `to_whole_cents`."""
    return expr(_REMAINDER.format(amount))


def total(amount: str = "amount") -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return expr(_TOTAL.format(amount))


def mean(amount: str = "amount") -> Column:
    """Average the non-null amounts. A mean of exactly half a cent stays exact."""
    return expr(_MEAN.format(amount))


def round_to_cents(value: Column | str) -> Column:
    """Round to two decimal places using HALF_UP rounding."""
    return F.round(value, 2)
