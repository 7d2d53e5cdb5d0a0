"""Size checks that decide whether a DataFrame can be broadcast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from clearbook.sizing import estimate_bytes, measure_bytes

# Hard limit on the in-memory size of a broadcast.
MAX_BROADCAST_BYTES = 256 * 1024**2
# An estimate up to this size fits even at a 128x compression ratio, so it is not verified.
TRUSTED_ESTIMATE_BYTES = 2 * 1024**2


def broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, threshold: int = MAX_BROADCAST_BYTES) -> bool:
    """Check the estimated size against `threshold` and the actual against `MAX_BROADCAST_BYTES`.

    The estimate is based on compressed file sizes, which can be far below the in-memory size. It
    rules out large tables without a scan; the rest are measured unless the estimate is tiny.
    """
    estimate = estimate_bytes(df)
    if estimate > min(threshold, MAX_BROADCAST_BYTES):
        return False
    return (
        estimate <= TRUSTED_ESTIMATE_BYTES or measure_bytes(df) <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast join hint if `df` is small enough, otherwise a sort-merge join hint."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")
