"""A write-ahead log that makes in-place rewrites of Parquet partitions recoverable."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clearbook.sources.filesystem import read_marker, write_marker
from clearbook.sources.parquet import read_parquet, write_parquet


@dataclass(frozen=True)
class WriteAheadLog:
    """Logs the rows of a rewrite before any of their source files are overwritten.

    `apply` writes the rows to the target and must be idempotent. If it is interrupted, the next
    run calls `finish` first to replay the logged rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    apply: Callable[[DataFrame], None]

    def rows(self) -> DataFrame:
        """Read the rows logged for the latest rewrite."""
        return read_parquet(self.spark, f"{self.path}/rows", self.schema)

    def run(self, rows: DataFrame) -> None:
        """Write `rows` to the log, then apply them."""
        write_parquet(rows.select(*self.schema.names), f"{self.path}/rows")
        write_marker(self.spark, f"{self.path}/state", "pending")
        self.finish()

    def finish(self) -> None:
        """Apply the logged rows if they are still pending."""
        if read_marker(self.spark, f"{self.path}/state") == "pending":
            self.apply(self.rows())
            write_marker(self.spark, f"{self.path}/state", "applied")
