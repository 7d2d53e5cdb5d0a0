"""Outlier limits for payment amounts, computed by iterative sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
)

from clearbook.operators.broadcast import broadcast_if_small
from clearbook.operators.joins import null_safe_join
from clearbook.scratch import materialize_small, reused

# Prevents floating-point error from creating outliers in a group of nearly equal amounts.
TOLERANCE = 1e-9


def _moments() -> list[Column]:
    return [
        count("*").alias("kept_count"),
        avg("log_amount").alias("mean"),
        stddev_pop("log_amount").alias("deviation"),
        F.min("log_amount").alias("lowest"),
        F.max("log_amount").alias("highest"),
    ]


def compute_amount_limits(
    payments: DataFrame, group: str, num_stddevs: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Compute amount limits per group by sigma clipping. Amounts must be positive and finite.

    Each pass discards amounts whose logarithm is more than `num_stddevs` standard deviations from
    the mean of the remaining values. `passes` counts the passes that discarded rows; `low_limit`
    and `high_limit` lie `num_stddevs` standard deviations either side of the final log mean.

    A group's inliers always form one interval, so rows are never flagged or rewritten. Each pass
    filters the cached log amounts by one row of bounds per unconverged group, and shuffles only
    partial aggregates.
    """
    mean = col("mean")
    margin = num_stddevs * col("deviation")
    low = mean - margin - TOLERANCE
    high = mean + margin + TOLERANCE
    has_outliers = (margin > 0) & ((col("lowest") < low) | (col("highest") > high))

    with reused(payments.select(group, log("amount").alias("log_amount"))) as log_df:
        initial_cols = {"row_count": col("kept_count"), "passes": lit(0)}
        stats = materialize_small(
            log_df.groupBy(group).agg(*_moments()).withColumns(initial_cols)
        )
        for pass_index in range(max_passes):
            bounds = stats.filter(has_outliers).select(
                group,
                "row_count",
                greatest("lowest", low).alias("low"),
                least("highest", high).alias("high"),
            )
            if bounds.isEmpty():
                break
            clipped_stats = (
                null_safe_join(log_df, broadcast_if_small(bounds), [group], "inner")
                .filter(col("log_amount").between(col("low"), col("high")))
                .groupBy(group, "row_count")
                .agg(*_moments(), lit(pass_index + 1).alias("passes"))
            )
            stats = materialize_small(
                stats.filter(~has_outliers).unionByName(clipped_stats)
            )

    return stats.select(
        group,
        "row_count",
        "kept_count",
        "passes",
        exp(mean - margin).alias("low_limit"),
        exp(mean + margin).alias("high_limit"),
    )
