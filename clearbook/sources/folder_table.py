"""A plain Parquet table partitioned by a string column, with selective partition overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.types import BooleanType, StructType

from clearbook.operators.broadcast import broadcast_if_small
from clearbook.schemas import extend_schema
from clearbook.scratch import materialize, new_folder
from clearbook.sources import filesystem, parquet
from clearbook.sources.journal import WriteAheadLog
from clearbook.sources.layout import repartition_for_write


class PartitionedTable:
    """A Parquet table whose partitions can be read and overwritten selectively.

    Sets of partitions are passed as DataFrames of the partition column, so they can be any size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, column: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.column = column
        wal_schema = extend_schema(schema, stays=BooleanType())
        self._journal = WriteAheadLog(
            spark, f"{path}/_journal", wal_schema, self._replace_folders
        )

    def recover(self) -> bool:
        """Complete any interrupted rewrite and return whether the table has been populated."""
        self._journal.finish()
        return filesystem.exists(self.spark, f"{self.path}/_SUCCESS")

    def fill(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        repartitioned = repartition_for_write(
            df.select(*self.schema.names), self.column
        )
        parquet.write_parquet(repartitioned, self.path, self.column)

    def read(self) -> DataFrame:
        """Read the entire table."""
        return parquet.read_parquet(self.spark, self.path, self.schema, self.column)

    def _files(self) -> DataFrame:
        schema = parquet.stored_schema(self.schema, self.column)
        return self.spark.read.schema(schema).parquet(self.path)

    def _only(self, files: DataFrame, partitions: DataFrame) -> DataFrame:
        """Filter `files` to `partitions` using dynamic partition pruning.

        To trigger pruning, the join uses plain equality against a filtered, file-backed side.
        """
        path = new_folder(self.spark, "folder-names")
        null_placeholder = lit("")
        name = coalesce(
            parquet.encode_partition_value(self.column), null_placeholder
        ).alias("_name")
        partitions.select(name, lit(1).alias("_wanted")).distinct().write.parquet(path)
        names = broadcast_if_small(self.spark.read.parquet(path).filter("_wanted = 1"))
        return files.join(
            names, coalesce(self.column, null_placeholder) == col("_name"), "left_semi"
        )

    def rows_in(self, partitions: DataFrame) -> DataFrame:
        """Read the given partitions without scanning any others."""
        return parquet.decode_partition_column(
            self._only(self._files(), partitions), self.schema, self.column
        )

    def rewrite(self, partitions: DataFrame, df: DataFrame) -> None:
        """Overwrite `partitions` with `df`. Every row must belong to one of those partitions."""
        data_rows = df.select(*self.schema.names, lit(True).alias("stays"))
        partition_markers = partitions.select(self.column, lit(False).alias("stays"))
        self._journal.run(
            data_rows.unionByName(partition_markers, allowMissingColumns=True)
        )

    def _replace_folders(self, wal_rows: DataFrame) -> None:
        data_rows = parquet.encode_partition_column(
            wal_rows.filter("stays").drop("stays"), self.column
        )
        writer = repartition_for_write(data_rows, self.column).write.partitionBy(
            self.column
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

        # Dynamic overwrite skips partitions with no new rows, so replace those with an empty file.
        by_partition = wal_rows.groupBy(
            parquet.encode_partition_value(self.column).alias(self.column)
        )
        empty_partitions = by_partition.agg(bool_or("stays").alias("stays")).filter(
            "not stays"
        )
        if empty_partitions.isEmpty():
            return
        partition_uri = regexp_replace("_metadata.file_path", "/[^/]*$", "")
        path = url_decode(replace(partition_uri, lit("+"), lit("%2B"))).alias("_path")
        paths = self._only(
            self._files().select(self.column, path), empty_partitions
        ).select("_path")
        for (path,) in materialize(paths.distinct()).toLocalIterator():
            parquet.write_parquet(data_rows.drop(self.column).limit(0), path)
