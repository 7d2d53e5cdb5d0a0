"""Reconciliation checks for key uniqueness, join row counts and matching totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from clearbook.errors import ReconciliationError
from clearbook.functions import money
from clearbook.operators.skew import count_rows_per_key

MAX_ERROR_EXAMPLES = 5


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise `ReconciliationError` with a few example rows if `violations` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ReconciliationError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise `ReconciliationError` if `key` has duplicates, which would fan out a join."""
    require_empty(
        count_rows_per_key(df, key).filter(col("row_count") > 1), f"{key} is not unique"
    )


def expected_join_counts(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Compute the expected row counts of a join on `key`, using only per-key counts.

    Returns one row with `fact_rows`, `lookup_rows`, `missing_key_rows` (facts with a null key),
    and `inner_rows` and `left_rows`, the row counts of the inner and left joins.
    """
    combined = facts.select(key, lit(True).alias("is_fact")).unionByName(
        lookup.select(key, lit(False).alias("is_fact"))
    )
    per_key = combined.groupBy(key).agg(
        count_if("is_fact").alias("facts"), count_if(~col("is_fact")).alias("lookups")
    )
    match_count = when(isnotnull(key), col("lookups")).otherwise(0)
    counts = {
        "fact_rows": col("facts"),
        "lookup_rows": col("lookups"),
        "missing_key_rows": when(isnull(key), col("facts")),
        "inner_rows": col("facts") * match_count,
        "left_rows": col("facts") * greatest(match_count, lit(1)),
    }
    return per_key.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in counts.items())
    )


def filter_mismatched_totals(paired_totals: DataFrame) -> DataFrame:
    """Return the rows whose `n_` or `total_` columns differ between `before` and `after`.

    `diff_kind` is ONLY_BEFORE or ONLY_AFTER if the other side's count is null, COUNT if the counts
    differ, and otherwise AMOUNT. A tolerance of one cent per row allows for any summation order.
    """
    before = money.round_to_cents("total_before")
    after = money.round_to_cents("total_after")
    diff_cents = F.round(F.abs(after - before) * 100)
    exceeds_tolerance = coalesce(diff_cents > col("n_before"), lit(True))
    diff_kind = (
        when(isnull("n_after"), "ONLY_BEFORE")
        .when(isnull("n_before"), "ONLY_AFTER")
        .when(col("n_before") != col("n_after"), "COUNT")
        .when(~before.eqNullSafe(after) & exceeds_tolerance, "AMOUNT")
    )
    return paired_totals.withColumn("diff_kind", diff_kind).filter(
        isnotnull("diff_kind")
    )


def diff_totals(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Compare `n` and `total` by `key`, matching null keys. See `filter_mismatched_totals`."""

    def add_suffix(totals: DataFrame, suffix: str) -> DataFrame:
        return totals.select(key, "n", "total").toDF(
            key, f"n_{suffix}", f"total_{suffix}"
        )

    combined = add_suffix(before, "before").unionByName(
        add_suffix(after, "after"), allowMissingColumns=True
    )
    aggregates = (F.max(name).alias(name) for name in combined.drop(key).columns)
    return filter_mismatched_totals(combined.groupBy(key).agg(*aggregates))
