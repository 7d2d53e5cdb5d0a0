"""Incremental Parquet outputs made of numbered writes, one per micro-batch or batch delivery.

A write becomes visible only once complete, and repeating a completed number is a no-op, so a job
can safely be rerun after an interruption at any point. Assumes a single writer at a time.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from clearbook.operators.joins import semi_join_keys, anti_join_keys
from clearbook.operators.versions import latest_per_key
from clearbook.schemas import extend_schema
from clearbook.sources import buckets, filesystem
from clearbook.sources.parquet import (
    write_noop,
    empty_dataframe,
    read_parquet,
    write_parquet,
)

MAX_DIGITS = 10
# A keyed table layer is compacted only once newer layers reach this fraction of its row count.
COMPACTION_RATIO = 0.5


def _parse_folder_number(marker: str) -> int:
    return int(marker.split("/")[-2].partition("=")[2])


class NumberedFolders:
    """Partition directories named `<label>=<number>` under a base path, one per batch."""

    def __init__(self, spark: SparkSession, path: str, label: str = "batch_id") -> None:
        self.spark = spark
        self.path = path
        self.label = label

    def folder(self, batch_id: int) -> str:
        """Return the directory path for a batch."""
        return f"{self.path}/{self.label}={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return filesystem.exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = filesystem.glob(self.spark, f"{self.path}/{self.label}=*/_SUCCESS")
        return sorted(map(_parse_folder_number, markers))

    def last_number(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        for digits in range(MAX_DIGITS, 0, -1):
            pattern = f"{self.path}/{self.label}={'?' * digits}/_SUCCESS"
            if marker := filesystem.last_match(self.spark, pattern):
                return _parse_folder_number(marker)
        return -1

    def write(
        self, df: DataFrame, batch_id: int, bucket_keys: Sequence[str] = ()
    ) -> None:
        """Write `df` as a batch, bucketed by any `bucket_keys`, unless it is already committed."""
        if self.has(batch_id):
            # A streaming query saves its state only when the micro-batch is evaluated.
            write_noop(df)
        elif bucket_keys:
            buckets.write_bucketed(df, self.folder(batch_id), bucket_keys)
        else:
            write_parquet(df, self.folder(batch_id))

    def read(self, schema: StructType) -> DataFrame:
        """Read all committed batches, with the batch ID as the last column.

        Batches are written in ascending order, so only a batch after the last committed one can be
        incomplete.
        """
        full_schema = extend_schema(schema, **{self.label: LongType()})
        last_batch_id = self.last_number()
        if last_batch_id < 0:
            return empty_dataframe(self.spark, full_schema)
        return read_parquet(self.spark, self.path, full_schema).filter(
            col(self.label) <= last_batch_id
        )


class _Layer(NamedTuple):
    commit: int
    folder: str


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts without full rewrites.

    Commits are numbered from 0, and each adds a `changes` layer. The newest layers are periodically
    compacted into a `snapshot` on top of any much larger layers. This keeps both the number of
    rewrites per row and the number of layers per read logarithmic.

    A `bucketed` table supports lookups of any number of keys without being shuffled. Null is a
    valid key. Passing explicit commit IDs, as a stream does, avoids listing the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 16,
        bucketed: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._bucket_keys = self.keys if bucketed else []
        self._snapshots = NumberedFolders(spark, path, "snapshot")
        self._changes = NumberedFolders(spark, path, "changes")

    def has(self, commit_id: int) -> bool:
        """Return whether the commit is complete."""
        return self._changes.has(commit_id) or self._snapshots.has(commit_id)

    def last_commit(self) -> int:
        """Return the ID of the latest complete commit, or -1 if there is none."""
        return max(self._snapshots.last_number(), self._changes.last_number())

    def _base_marker(self, commit_id: int) -> str:
        return f"{self.path}/_bases/{commit_id}"

    def _layers(self, as_of: int) -> list[_Layer]:
        """Return the layers that make up the table as of a commit, newest first."""
        layers, commit_id = [], as_of
        while commit_id >= 0:
            if self._snapshots.has(commit_id):
                layers.append(_Layer(commit_id, self._snapshots.folder(commit_id)))
                commit_id = int(
                    filesystem.read_marker(self.spark, self._base_marker(commit_id))
                    or -1
                )
                continue
            if self._changes.has(commit_id):
                layers.append(_Layer(commit_id, self._changes.folder(commit_id)))
            commit_id -= 1
        return layers

    def _rows(self, layer: _Layer, keys: DataFrame | None = None) -> DataFrame:
        if keys is None:
            return read_parquet(self.spark, layer.folder, self.schema)
        return buckets.lookup_by_key_hash(layer.folder, self.schema, keys)

    def _newest(
        self, layers: Sequence[_Layer], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key across `layers`."""
        if len(layers) < 2:
            return (
                self._rows(layers[0], keys)
                if layers
                else empty_dataframe(self.spark, self.schema)
            )
        layer_dfs = (
            self._rows(layer, keys).withColumn("_commit", lit(layer.commit))
            for layer in layers
        )
        combined = reduce(DataFrame.unionByName, layer_dfs)
        return latest_per_key(combined, self.keys, ["_commit"]).drop("_commit")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of the given commit, or the latest commit by default."""
        layers = self._layers(self.last_commit() if as_of is None else as_of)
        if len(layers) < 2:
            return self._newest(layers)
        *newer_layers, base = layers
        changed_keys = reduce(DataFrame.union, map(self._rows, newer_layers)).select(
            *self.keys
        )
        return anti_join_keys(self._rows(base), changed_keys).unionByName(
            self._newest(newer_layers)
        )

    def find(self, keys: DataFrame, as_of: int) -> DataFrame:
        """Look up the rows for `keys` as of a commit. Cache `keys`; it is read once per layer."""
        keys = keys.select(*self.keys)
        candidates = (
            self._newest(self._layers(as_of), keys)
            if self._bucket_keys
            else self.read(as_of)
        )
        return semi_join_keys(candidates, keys)

    def replace(self, df: DataFrame, commit_id: int) -> None:
        """Replace the entire contents of the table with `df`."""
        self._snapshots.write(
            df.select(*self.schema.names), commit_id, self._bucket_keys
        )

    def upsert(self, df: DataFrame, commit_id: int, keep: Column | None = None) -> None:
        """Upsert `df`, which must have one row per key. Extra columns are kept for `changes_of`.

        For tables whose keys are written only once, compaction may drop rows that fail `keep`.
        """
        self._changes.write(df, commit_id, self._bucket_keys)
        if (
            commit_id
            and commit_id % self._snapshot_every == 0
            and not self._snapshots.has(commit_id)
        ):
            self._fold(commit_id, lit(True) if keep is None else keep)

    def _fold(self, commit_id: int, keep: Column) -> None:
        layers = self._layers(commit_id)
        row_counts = [self._rows(layer).count() for layer in layers]
        eligible_depths = (
            depth
            for depth, (newer_rows, layer_rows) in enumerate(
                zip(accumulate(row_counts), row_counts[1:]), start=2
            )
            if newer_rows >= COMPACTION_RATIO * layer_rows
        )
        if num_to_compact := max(eligible_depths, default=0):
            base_commit_id = (
                layers[num_to_compact].commit if num_to_compact < len(layers) else -1
            )
            filesystem.write_marker(
                self.spark, self._base_marker(commit_id), str(base_commit_id)
            )
            compacted = self._newest(layers[:num_to_compact]).filter(keep)
            self._snapshots.write(compacted, commit_id, self._bucket_keys)

    def changes_of(self, commit_id: int, schema: StructType) -> DataFrame:
        """Read the rows upserted by a commit."""
        return read_parquet(self.spark, self._changes.folder(commit_id), schema)

    def obsolete_folders(self) -> list[str]:
        """List the directories no longer needed to read the table or retry its last commit.

        The library deletes nothing. Pass these paths to the storage retention job once no reader
        depends on an older version of the table.
        """
        last_commit_id = self.last_commit()
        required_dirs = {layer.folder for layer in self._layers(last_commit_id - 1)}
        return [
            folders.folder(commit_id)
            for folders in (self._snapshots, self._changes)
            for commit_id in folders.numbers()
            if commit_id < last_commit_id
            and folders.folder(commit_id) not in required_dirs
        ]
