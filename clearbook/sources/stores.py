"""The stored table of current transactions, and totals updated incrementally from its commits.

Batch deliveries and streaming micro-batches use the same two classes.
"""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from clearbook.operators.ledger import (
    compute_ledger_deltas,
    ledger_schema,
    apply_ledger_deltas,
    with_amounts,
)
from clearbook.operators.versions import (
    ID,
    VERSION_ORDER,
    current_versions,
    to_signed_rows,
    detect_version_changes,
)
from clearbook.schemas import TRANSACTION, extend_schema
from clearbook.scratch import reused
from clearbook.sources.numbered import KeyedTable

VERSION = StructType([TRANSACTION[name] for name in VERSION_ORDER])
CHANGE = extend_schema(TRANSACTION, previous=VERSION)


class TransactionStore:
    """Stores the current version of every transaction.

    A merge shuffles only the incoming batch and the stored rows for its IDs, and writes only the
    changed rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, TRANSACTION, [ID], bucketed=True)

    def read(self) -> DataFrame:
        """Return the current row for each transaction ID."""
        return self.table.read()

    def changes(self, commit_id: int) -> DataFrame:
        """Return the versions written by a commit, each with the `previous` version it replaced."""
        return self.table.changes_of(commit_id, CHANGE)

    def merge(self, batch: DataFrame, commit_id: int | None = None) -> int:
        """Upsert the valid versions that supersede the stored ones, and return the commit ID.

        Stale and replayed versions are ignored. A commit that is already complete is skipped.
        """
        commit_id = self.table.last_commit() + 1 if commit_id is None else commit_id
        if self.table.has(commit_id):
            return commit_id
        if commit_id == 0:
            null_version = lit(None).cast(VERSION)
            self.table.upsert(
                current_versions(batch).withColumn("previous", null_version), commit_id
            )
        else:
            with reused(current_versions(batch), eager=True) as incoming:
                changes = detect_version_changes(
                    self.table.find(incoming, commit_id - 1), incoming
                )
                # Caching gives accurate size statistics, which determine the number of buckets.
                with reused(changes, eager=True):
                    self.table.upsert(changes, commit_id)
        return commit_id


def post_to_ledger(table: KeyedTable, signed_rows: DataFrame, commit_id: int) -> None:
    """Apply signed transactions to a stored ledger, upserting only the affected rows."""
    deltas = compute_ledger_deltas(signed_rows, *table.keys)

    def upsert_ledger(ledger: DataFrame) -> None:
        last_commit = lit(commit_id).cast("bigint")
        table.upsert(
            with_amounts(ledger).withColumn("last_commit", last_commit), commit_id
        )

    if commit_id == 0:
        upsert_ledger(deltas)
    else:
        with reused(deltas, eager=True):
            updated = apply_ledger_deltas(
                table.find(deltas, commit_id - 1), deltas, *table.keys
            )
            with reused(updated, eager=True):
                upsert_ledger(updated)


class StoredTotals:
    """Per-key totals of a `TransactionStore`, maintained incrementally from its changes."""

    def __init__(self, transactions: TransactionStore, path: str, key: str) -> None:
        self.transactions = transactions
        schema = extend_schema(ledger_schema(TRANSACTION[key]), last_commit=LongType())
        self.table = KeyedTable(
            transactions.table.spark, path, schema, [key], bucketed=True
        )

    def read(self) -> DataFrame:
        """Return the totals and `last_commit` for each key that has transactions."""
        return self.table.read().filter(col("row_count") > 0)

    def refresh(self, end_commit_id: int | None = None) -> None:
        """Apply each pending transaction commit under the same ID, so none is counted twice."""
        end_commit_id = (
            self.transactions.table.last_commit()
            if end_commit_id is None
            else end_commit_id
        )
        pending = takewhile(
            lambda commit_id: not self.table.has(commit_id),
            range(end_commit_id, -1, -1),
        )
        for commit_id in sorted(pending):
            post_to_ledger(
                self.table,
                to_signed_rows(self.transactions.changes(commit_id)),
                commit_id,
            )
