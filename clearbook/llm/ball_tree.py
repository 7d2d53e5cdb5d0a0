"""Exact top-k inner product search using branch and bound on ball trees (Ram and Gray, 2012).

Scores within a node are bounded above by <query, centre> + |query| * radius. Each shard has its
own ball tree, which a block of queries traverses best-first. A node is pruned for a query when its
upper bound is below that query's current kth score.

The threshold is also shared across shards: each query searches one shard first, then uses the kth
hit from that shard as its initial pruning threshold in all the others.
"""

import heapq
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, floor, lit, transform

from clearbook.llm.arrays import distinct
from clearbook.llm.frames import require, store
from clearbook.llm.vector_tiles import (
    TILE_VALUES,
    Tiling,
    select_finite_vectors,
    to_ids_and_matrix,
    top_k_hits,
)

LEAF_ROWS = 256
_NO_SCORE = -(2**63)
# Up to this squared norm, inner products and their partial sums cannot overflow 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62
_EXACT_IN_DOUBLES = 2.0**52
# Pad each radius by this fraction of (radius + |centre|), well above any rounding error.
_ROUNDING_MARGIN = 1e-9


class TopKAccumulator:
    """Track each query's top `k` (score, id) pairs that outrank its initial threshold pair."""

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self._k = k
        self._marks = (threshold_scores[:, None], threshold_ids[:, None])
        self._scores, self._ids = (
            np.repeat(threshold, k, axis=1) for threshold in self._marks
        )

    @property
    def kth_scores(self) -> np.ndarray:
        """The minimum score a candidate needs to enter each query's top k."""
        return self._scores[:, -1]

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top k from a score matrix with one row per query and one column per id."""
        kth_score = self._scores[queries, -1:]
        kth_id = self._ids[queries, -1:]
        row, column = np.nonzero(
            (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        )
        updated_queries = distinct(queries[row])
        query_indices = np.concatenate(
            [np.repeat(updated_queries, self._k), queries[row]]
        )
        merged_scores = np.concatenate(
            [self._scores[updated_queries].ravel(), scores[row, column]]
        )
        merged_ids = np.concatenate([self._ids[updated_queries].ravel(), ids[column]])
        order = np.lexsort((merged_ids, ~merged_scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(self._k)
        ]
        self._scores[updated_queries], self._ids[updated_queries] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each hit that outranks its initial threshold."""
        is_hit = (self._scores != self._marks[0]) | (self._ids != self._marks[1])
        return np.nonzero(is_hit)[0], self._ids[is_hit], self._scores[is_hit]


class _BallNode(NamedTuple):
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[int, ...]


class BallTree:
    """A ball tree over the rows of an integer matrix, split along the direction of widest spread."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ):
        self._ids = ids
        self._integers = vectors
        self._doubles = vectors.astype(float)
        self._leaf_rows = leaf_rows
        self._balls: list[_BallNode] = []
        self._root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        points = self._doubles[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > self._leaf_rows:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            sorted_rows = rows[
                np.argsort(points @ (right_pivot - left_pivot), kind="stable")
            ]
            children = tuple(
                self._build(child_rows) for child_rows in np.array_split(sorted_rows, 2)
            )
        radius = distances.max() + _ROUNDING_MARGIN * (
            distances.max() + np.linalg.norm(centre)
        )
        self._balls.append(_BallNode(rows, centre, radius, children))
        return len(self._balls) - 1

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKAccumulator
    ) -> int:
        """Update `top_k` with all unpruned rows and return the number of inner products computed."""
        float_queries = queries.astype(float)
        root = self._balls[self._root]
        norms = np.linalg.norm(float_queries, axis=1)
        num_products = 0
        is_float_exact = (
            norms.max() * (np.linalg.norm(root.centre) + root.radius)
            < _EXACT_IN_DOUBLES
        )
        left, right = (
            (float_queries, self._doubles)
            if is_float_exact
            else (queries, self._integers)
        )
        heap = [
            (0.0, self._root, np.arange(len(queries)), np.full(len(queries), np.inf))
        ]
        while heap:
            _, node_index, active, upper_bounds = heapq.heappop(heap)
            node = self._balls[node_index]
            active = active[upper_bounds >= top_k.kth_scores[active]]
            if not len(active):
                continue
            for child_index in node.halves:
                child = self._balls[child_index]
                upper_bounds = (
                    float_queries[active] @ child.centre + norms[active] * child.radius
                )
                heapq.heappush(
                    heap, (-upper_bounds.max(), child_index, active, upper_bounds)
                )
            if not node.halves:
                ids = self._ids[node.rows]
                scores = (left[active] @ right[node.rows].T).astype(np.int64)
                scores[query_ids[active, None] == ids] = _NO_SCORE
                top_k.offer(active, ids, scores)
                num_products += scores.size
        return num_products


def _search_tile(k: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    query_ids, query_vectors = to_ids_and_matrix(queries)
    thresholds = (
        queries[name].fill_null(_NO_SCORE).to_numpy()
        for name in ("mark_score", "mark_id")
    )
    top_k = TopKAccumulator(min(k, rows.num_rows), *thresholds)
    BallTree(*to_ids_and_matrix(rows)).search(query_ids, query_vectors, top_k)
    query_indices, vec_ids, scores = top_k.hits()
    return pa.table(
        [query_ids[query_indices], vec_ids, scores], ["query_id", "vec_id", "score"]
    )


def _quantize(vectors: DataFrame, scale: float) -> DataFrame:
    scaled = transform("embedding", lambda value: floor(value * scale))
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    quantized = select_finite_vectors(vectors).withColumn("embedding", scaled)
    return quantized.filter(squared_norm <= _MAX_SQUARED_LENGTH)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: float = 64.0,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return the exact top `k` vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component x is
    quantized to floor(`scale` * x), and the score is the integer inner product. Ties are broken by
    the smaller id, self-matches are excluded, and a query with `k` or fewer candidates returns all
    of them.

    Rows with a null id are dropped, as are vectors that are null, contain a null or non-finite
    component, or have a norm above 2**31 after scaling. Zero vectors are kept. Only vectors of the
    same dimension are compared. Rows are deduplicated by id, keeping the minimum vector.
    """
    require(k > 0, "k must be positive")
    tiling = Tiling(_quantize(vectors, scale), _quantize(queries, scale), tile_values)
    search = partial(_search_tile, k)
    no_threshold = lit(None).cast("bigint")
    home_shard_queries = tiling.queries.withColumns(
        {
            "shard": tiling.home_shard(),
            "mark_score": no_threshold,
            "mark_id": no_threshold,
        }
    )
    initial_hits = store(
        top_k_hits(tiling.search(home_shard_queries, search, "long"), k), "first-hits"
    )
    thresholds = (
        initial_hits.filter(col("rank") == k)
        .drop("rank")
        .toDF("vec_id", "mark_id", "mark_score")
    )
    other_shard_queries = (
        tiling.queries.join(thresholds, "vec_id", "left")
        .withColumn("shard", tiling.every_shard())
        .filter(col("shard") != tiling.home_shard())
    )
    return top_k_hits(
        initial_hits.drop("rank").unionByName(
            tiling.search(other_shard_queries, search, "long")
        ),
        k,
    )
