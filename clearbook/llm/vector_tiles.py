"""Distributed vector search over tiles of bounded size.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not
cause skew. A tile pairs one shard with one block and emits at most k rows per query.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    forall,
    greatest,
    lit,
    row_number,
    size,
)

from clearbook.llm.arrays import from_list_array
from clearbook.llm.frames import (
    hash_to_block,
    explode_block_ids,
    lookup,
    require,
    store,
)

# Vector components per shard or block: 16,384 vectors of 64 dimensions.
TILE_VALUES = 1 << 20
# Lower-dimensional vectors still take this much space in an index.
_MIN_DIMENSIONS = 64
_TILE_KEYS = ["dims", "shard", "block"]


def select_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` (as doubles) where both are non-null and all values are finite."""
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    return vectors.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("bigint").alias("vec_id"), embedding.alias("embedding")
    )


def to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert one side of a tile to an id array and an embedding matrix. `rows` must be non-empty."""
    offsets, values = from_list_array(rows["embedding"])
    return rows["vec_id"].to_numpy(), values.reshape(rows.num_rows, offsets[1])


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits for each query, breaking ties by ascending id."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


class Tiling:
    """Partitions `rows` into shards and `queries` into blocks; both have `vec_id` and `embedding`.

    Only vectors of the same dimension are compared. Duplicate ids keep the lexicographically
    smallest embedding.
    """

    def __init__(self, rows: DataFrame, queries: DataFrame, tile_values: int):
        require(tile_values > 0, "tile_values must be positive")
        rows, queries = (
            store(
                df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
                "vectors",
            )
            for df in (rows, queries)
        )
        rows, queries = (
            df.withColumn("dims", size("embedding")) for df in (rows, queries)
        )
        num_partitions = ceil(
            F.sum(greatest("dims", lit(_MIN_DIMENSIONS))) / tile_values
        )
        shard_counts = rows.groupBy("dims").agg(num_partitions.alias("shards"))
        block_counts = queries.groupBy("dims").agg(num_partitions.alias("blocks"))
        grid = lookup(shard_counts.join(block_counts, "dims"), "vector-grid")
        self.queries = queries.join(grid, "dims")
        self._rows = rows.join(grid, "dims")

    def search(
        self,
        routed_queries: DataFrame,
        search_func: Callable[[pa.Table, pa.Table], pa.Table],
        score_type: str,
    ) -> DataFrame:
        """Run `search_func(rows, queries)` on each tile, returning `query_id`, `vec_id` and `score`.

        Both inputs to `search_func` are sorted by id. `routed_queries` is `self.queries` with one
        row for each `shard` that a query should search.
        """

        def search_tile(rows: pa.Table, queries: pa.Table) -> pa.Table:
            if not rows.num_rows or not queries.num_rows:
                return pa.table({})
            return search_func(rows.sort_by("vec_id"), queries.sort_by("vec_id"))

        def group_by_tile(df: DataFrame):
            # Both sides derive from the grid, so re-alias the columns to avoid ambiguous references.
            return df.select([col(name).alias(name) for name in df.columns]).groupBy(
                *_TILE_KEYS
            )

        rows = self._rows.withColumn("shard", self.home_shard())
        rows = rows.withColumn("block", explode_block_ids(col("blocks")))
        routed_queries = routed_queries.withColumn(
            "block", hash_to_block(col("blocks"), "vec_id")
        )
        tiles = group_by_tile(rows).cogroup(group_by_tile(routed_queries))
        return tiles.applyInArrow(
            search_tile, f"query_id long, vec_id long, score {score_type}"
        )

    @staticmethod
    def home_shard() -> Column:
        """Return the shard that `vec_id` hashes to."""
        return hash_to_block(col("shards"), "vec_id")

    @staticmethod
    def every_shard() -> Column:
        """Explode into one row per shard."""
        return explode_block_ids(col("shards"))
