"""Current transactions, partitioned by order date and updated incrementally."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, when
from pyspark.sql.types import StringType

from clearbook.operators.joins import semi_join_keys, anti_join_keys
from clearbook.operators.versions import (
    ID,
    current_versions,
    to_signed_rows,
    detect_version_changes,
)
from clearbook.schemas import TRANSACTION, extend_schema
from clearbook.scratch import materialize_small, reused
from clearbook.sources.folder_table import PartitionedTable

DAY = "order_day"
STORED_TRANSACTION = extend_schema(TRANSACTION, order_day=StringType())


def date_partition_value() -> Column:
    """Return the partition value for `order_date`; null and empty strings map to `undated`.

    Non-date strings are hashed, so no value is too long or invalid for a path. The data files keep
    the original `order_date`, because versions are compared on its exact value.
    """
    order_date = col("order_date")
    return (
        when(order_date.isNull() | (order_date == ""), "undated")
        .when(order_date.rlike(r"^\d{4}-\d\d-\d\d\z"), order_date)
        .otherwise(concat(lit("other-"), sha2(order_date, 256)))
    )


class DatePartitionedStore(PartitionedTable):
    """A Parquet table with one row per transaction id. Upserts rewrite only affected partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, STORED_TRANSACTION, DAY)

    def open(self, initial_batch: DataFrame) -> None:
        """Recover an interrupted merge or, if the store is new, load `initial_batch`."""
        if not self.recover():
            self.fill(
                current_versions(initial_batch).withColumn(DAY, date_partition_value())
            )

    def _find(self, ids: DataFrame) -> DataFrame:
        """Return stored rows matching `ids`, reading only the ids of partitions with no match."""
        return semi_join_keys(
            self.rows_in(semi_join_keys(self.read().select(ID, DAY), ids)), ids
        )

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch and return the changed partitions. Other partitions are not rewritten.

        An update that moves a transaction to another date changes both partitions.
        """
        self.recover()
        with reused(current_versions(batch), eager=True) as incoming:
            changes = detect_version_changes(self._find(incoming.select(ID)), incoming)
            with reused(
                to_signed_rows(changes).withColumn(DAY, date_partition_value())
            ) as deltas:
                partitions = materialize_small(deltas.select(DAY).distinct())
                upserts = deltas.filter("sign > 0")
                if not partitions.isEmpty():
                    unchanged = anti_join_keys(
                        self.rows_in(partitions), upserts.select(ID)
                    )
                    self.rewrite(
                        partitions, unchanged.unionByName(upserts.drop("sign"))
                    )
        return partitions
