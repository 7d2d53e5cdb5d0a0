"""Deduplication and change detection for transaction versions.

The *current* version of an id is its greatest valid row by `VERSION_ORDER`, with nulls lowest. The
ordering covers every column, so the result is independent of input order. Null ids form one group.
Each task reduces its own rows before the shuffle, so heavily duplicated ids do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from clearbook.functions.text import is_one_of
from clearbook.operators.joins import null_safe_join
from clearbook.operators.ranking import top_n_per_group
from clearbook.operators.skew import find_hot_keys, salt_bucket_count
from clearbook.operators.validation import valid_rows
from clearbook.schemas import TRANSACTION_COLUMNS

ID = "transaction_id"
VERSION_ORDER = (
    "updated_at",
    "customer_id",
    "amount",
    "status",
    "transaction_time",
    "order_date",
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key: the first by the `order_by` columns, descending with nulls last."""
    sort_order = [desc_nulls_last(column) for column in order_by]
    return top_n_per_group(df, keys, sort_order, 1, "_place", "row_number").drop(
        "_place"
    )


def _version_order_prefix(columns: Sequence[str]) -> Sequence[str]:
    """Return the shortest `VERSION_ORDER` prefix covering `columns`, so the rest can be pruned."""
    return VERSION_ORDER[
        : 1 + max(VERSION_ORDER.index(name) for name in columns if name != ID)
    ]


def version(columns: Sequence[str] = VERSION_ORDER) -> Column:
    """Build a struct that contains `columns` and sorts in version order."""
    return struct(*_version_order_prefix(columns))


def version_fields(struct_name: str) -> list[str]:
    """Return paths to the seven transaction columns, from the id and a full `version` struct."""
    return [
        name if name == ID else f"{struct_name}.{name}" for name in TRANSACTION_COLUMNS
    ]


def current_versions(
    transactions: DataFrame, columns: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Return the given columns of each id's current version.

    Validation runs first, so a newer invalid version does not supersede an older valid one.
    """
    return latest_per_key(
        valid_rows(transactions), [ID], _version_order_prefix(columns)
    ).select(*columns)


def deduplicate_with_counts(valid_df: DataFrame) -> DataFrame:
    """Keep the latest version of each id and count the dropped rows in `superseded_rows`."""
    return (
        valid_df.groupBy(ID)
        .agg(
            F.max(version()).alias("current"), (count("*") - 1).alias("superseded_rows")
        )
        .select(*version_fields("current"), "superseded_rows")
    )


def first_and_current_versions(
    transactions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each id's earliest and latest valid versions as the structs `first` and `current`."""
    return (
        valid_rows(transactions)
        .groupBy(ID)
        .agg(
            F.min(version(columns)).alias("first"),
            F.max(version(columns)).alias("current"),
        )
    )


def current_versions_by_source(
    columns: Sequence[str], **sources: DataFrame
) -> DataFrame:
    """Return each id's current version as one struct per named source, null where it has none.

    A single shuffle replaces a deduplication per source followed by a full outer join.
    """
    union_df, *other_dfs = (
        valid_rows(df).select(ID, version(columns).alias(source))
        for source, df in sources.items()
    )
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df, allowMissingColumns=True)
    return union_df.groupBy(ID).agg(
        *(F.max(source).alias(source) for source in sources)
    )


def detect_version_changes(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming versions that are new or supersede the stored version.

    Both inputs must have one row per id. `previous` is the superseded version, null for a new id.
    Both inputs are shuffled, so filter the stored table to the incoming ids first.
    """
    previous_df = stored_df.select(ID, version().alias("previous"))
    joined_df = null_safe_join(incoming_df, previous_df, [ID], "left")
    return joined_df.filter(isnull("previous") | (version() > col("previous")))


def to_signed_rows(changes_df: DataFrame) -> DataFrame:
    """Expand `detect_version_changes` output into rows with `sign` 1 (added) or -1 (retracted)."""
    signed_versions = array(
        struct(lit(1).alias("sign"), version().alias("row")),
        struct(lit(-1).alias("sign"), col("previous").alias("row")),
    )
    signed_df = changes_df.select(ID, inline(signed_versions)).filter(isnotnull("row"))
    return signed_df.select(*version_fields("row"), "sign")


def superseded_rows(transactions: DataFrame, copy_id: str | None = None) -> DataFrame:
    """Return the valid rows that deduplication drops, with the reason for each.

    `drop_reason` is REPEAT for an exact duplicate of the current version, TIE for a different row
    with the same `updated_at`, and OLDER otherwise. `kept_updated_at` is the current version's
    `updated_at`.

    The dropped rows are the output, so they cannot be reduced before the shuffle. Instead, hot ids
    are salted and their current versions are broadcast to every salt bucket. `copy_id` optionally
    names a column that distinguishes exact duplicates, such as the row's position in its file, so
    that they also spread across buckets.
    """
    valid_df = valid_rows(transactions)
    hot_ids = find_hot_keys(transactions, ID)
    is_hot = is_one_of(ID, hot_ids)
    row_hash = xxhash64(*VERSION_ORDER, *([copy_id] if copy_id else []))
    salt = when(is_hot, pmod(row_hash, salt_bucket_count(ID, hot_ids))).otherwise(0)
    candidate = struct(version().alias("row"), salt.alias("piece"))

    hot_current_df = (
        valid_df.filter(is_hot).groupBy(ID).agg(F.max(candidate).alias("winner"))
    )
    bucket_window = Window.partitionBy(ID, "piece").orderBy(
        *map(desc_nulls_last, VERSION_ORDER)
    )
    # Window each column separately: a struct would be built before the shuffle and double its size.
    bucket_latest = struct(
        *(first(name).over(bucket_window).alias(name) for name in VERSION_ORDER)
    )
    ranked_df = valid_df.withColumn("piece", salt).withColumns(
        {"place": row_number().over(bucket_window), "best": bucket_latest}
    )
    current_in_other_bucket = col("winner.piece") != col("piece")
    superseded_df = null_safe_join(
        ranked_df, broadcast(hot_current_df), [ID], "left"
    ).filter((col("place") > 1) | current_in_other_bucket)

    current_version = coalesce("winner.row", "best")
    drop_reason = (
        when(version().eqNullSafe(current_version), "REPEAT")
        .when(col("updated_at").eqNullSafe(current_version["updated_at"]), "TIE")
        .otherwise("OLDER")
    )
    return superseded_df.select(
        *TRANSACTION_COLUMNS,
        current_version["updated_at"].alias("kept_updated_at"),
        drop_reason.alias("drop_reason"),
    )
