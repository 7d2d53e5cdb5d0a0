"""Incremental totals that support retracting superseded record versions.

A ledger holds only counts and sums, so it can be updated from the changed rows alone. Amounts are
stored as whole cents, so repeated corrections cause no floating-point drift. NaN and infinity are
counted rather than summed, since they could never be subtracted from a sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, isnotnull, lit, try_divide, when
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from clearbook.functions import money
from clearbook.schemas import extend_schema


def ledger_schema(*keys: StructField) -> StructType:
    """Return the schema of a ledger after `with_amounts`."""
    return extend_schema(
        StructType(list(keys)),
        row_count=LongType(),
        transaction_count=LongType(),
        success_count=LongType(),
        cents=DoubleType(),
        remainder=DoubleType(),
        nan_count=LongType(),
        infinite_count=LongType(),
        total_amount=DoubleType(),
        avg_amount=DoubleType(),
    )


def _contributions() -> dict[str, Column]:
    """Return a valid transaction's contribution to each ledger column."""

    def indicator(condition: Column) -> Column:
        return when(condition, 1).otherwise(0)

    return {
        "row_count": lit(1),
        "transaction_count": indicator(isnotnull("transaction_id")),
        "success_count": indicator(col("status") == "SUCCESS"),
        "cents": money.to_whole_cents("amount"),
        "remainder": when(
            money.is_finite("amount"), money.remainder("amount")
        ).otherwise(0.0),
        "nan_count": indicator(isnan("amount")),
        "infinite_count": indicator(col("amount") == float("inf")),
    }


def compute_ledger_deltas(changes: DataFrame, *keys: str) -> DataFrame:
    """Compute the net delta per key from valid transactions with a `sign` of 1 or -1."""
    sums = (
        F.sum(col("sign") * value).alias(name)
        for name, value in _contributions().items()
    )
    return changes.groupBy(*keys).agg(*sums)


def apply_ledger_deltas(
    affected: DataFrame, deltas: DataFrame, *keys: str
) -> DataFrame:
    """Apply `deltas` to the `affected` ledger rows. A fully retracted key has `row_count` 0."""
    combined = affected.select(*deltas.columns).unionByName(deltas)
    return combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _contributions())
    )


def with_amounts(ledger: DataFrame) -> DataFrame:
    """Add `total_amount` and `avg_amount`, derived from the ledger's sums and counts."""

    def divide_total(divisor: Column) -> Column:
        return (
            when(col("nan_count") > 0, float("nan"))
            .when(col("infinite_count") > 0, float("inf"))
            .otherwise(
                try_divide("cents", divisor) / 100 + try_divide("remainder", divisor)
            )
        )

    return ledger.withColumns(
        {
            "total_amount": divide_total(lit(1)),
            "avg_amount": divide_total(col("row_count")),
        }
    )
