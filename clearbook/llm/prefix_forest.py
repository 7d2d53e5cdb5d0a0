"""Approximate nearest neighbour search by cosine similarity using LSH Forest (Bawa et al., 2005).

Each tree hashes a vector to a bit signature, one bit per random hyperplane. A tree is stored as a
sorted array of signatures, so a prefix maps to a contiguous range. A query finds its longest
matching prefix in every tree, then shortens the prefixes synchronously, one bit at a time, until
it has enough candidates. The candidates are scored exactly.

Each shard builds its own forest and uses a sample of its vectors to estimate the candidate count
needed for the target recall: low for clustered vectors, high for uniformly distributed ones.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from clearbook.llm.arrays import distinct, concat_ranges
from clearbook.llm.frames import require
from clearbook.llm.vector_tiles import (
    TILE_VALUES,
    Tiling,
    select_finite_vectors,
    to_ids_and_matrix,
    top_k_hits,
)

HASH_BITS = 48


class PrefixForest:
    """LSH forest over the rows of a matrix, stored as one sorted array prefixed by tree index."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._size, dimensions = vectors.shape
        self._planes = np.random.default_rng(seed).normal(
            size=(trees, dimensions, HASH_BITS)
        )
        signatures = self.strings(vectors).ravel()
        order = signatures.argsort()
        self._sorted = signatures[order]
        self._rows = (order // trees).astype(np.int32)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash signature of each vector in each tree."""
        bit_weights = 1 << np.arange(HASH_BITS)
        signatures = np.column_stack(
            [(vectors @ planes > 0) @ bit_weights for planes in self._planes]
        )
        return np.arange(len(self._planes)) << HASH_BITS | signatures

    def _unmatched_bits(self, signatures: np.ndarray) -> np.ndarray:
        """Return the number of bits after the longest matching prefix in each tree.

        The longest match is always adjacent to the signature's insertion point.
        """
        insert_idx = np.searchsorted(self._sorted, signatures)
        neighbours = self._sorted.take([insert_idx - 1, insert_idx], mode="clip")
        return np.frexp((neighbours ^ signatures).min(axis=0))[1]

    def ascend(self, signatures: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a query's new candidate rows at each level, from the deepest match to the roots."""
        unmatched = self._unmatched_bits(signatures)
        seen = np.zeros(self._size, bool)
        for shift in range(unmatched.min(), HASH_BITS + 1):
            prefixes = signatures[unmatched <= shift] >> shift
            low, high = np.searchsorted(
                self._sorted, np.array([prefixes, prefixes + 1]) << shift
            )
            rows = self._rows[concat_ranges(low, high - low)]
            new_rows = distinct(rows[~seen[rows]])
            seen[new_rows] = True
            yield new_rows

    def candidates(self, signatures: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return all candidate rows up to the first level that reaches `min_candidates`."""
        levels = []
        for new_rows in self.ascend(signatures):
            levels.append(new_rows)
            min_candidates -= len(new_rows)
            if min_candidates <= 0:
                break
        return np.concatenate(levels)


def candidates_for_recall(
    forest: PrefixForest, vectors: np.ndarray, k: int, recall: float, probes: int
) -> int:
    """Estimate the minimum candidate count that achieves `recall`, sampling up to `probes` rows."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sample = np.random.default_rng(0).permutation(len(normalized))[:probes]
    required_counts = []
    for probe, signatures in zip(sample, forest.strings(vectors[sample])):
        nearest = np.argpartition(
            -(normalized @ normalized[probe]), min(k, len(normalized) - 1)
        )[: k + 1]
        is_neighbour = np.zeros(len(normalized), bool)
        is_neighbour[nearest[nearest != probe]] = True
        n_missing, n_candidates = is_neighbour.sum(), 0
        for new_rows in forest.ascend(signatures):
            n_found = is_neighbour[new_rows].sum()
            required_counts += [n_candidates + 1] * n_found
            n_missing = n_missing - n_found
            n_candidates = n_candidates + len(new_rows)
            if not n_missing:
                break
    return max(k + 1, int(np.quantile(required_counts or [0], recall, method="higher")))


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to keep squares in range without changing any cosine."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _search_tile(
    k: int,
    trees: int,
    recall: float,
    probes: int,
    seed: int,
    rows: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    (ids, vectors), (query_ids, query_vectors) = to_ids_and_matrix(
        rows
    ), to_ids_and_matrix(queries)
    vectors = _rescale_rows(vectors)
    query_vectors = _rescale_rows(query_vectors)
    norms = np.linalg.norm(vectors, axis=1)
    forest = PrefixForest(vectors, trees, seed)
    min_candidates = candidates_for_recall(forest, vectors, k, recall, probes)
    hits = []
    for query_id, query, signatures in zip(
        query_ids, query_vectors, forest.strings(query_vectors)
    ):
        candidates = forest.candidates(signatures, min_candidates)
        candidates = candidates[ids[candidates] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so identical vectors tie exactly.
        dot_products = np.einsum("ij,j->i", vectors[candidates], query)
        scores = dot_products / (norms[candidates] * np.linalg.norm(query))
        if len(candidates) > k:
            in_top_k = scores >= np.partition(scores, -k)[-k]
            candidates = candidates[in_top_k]
            scores = scores[in_top_k]
        top_k = np.lexsort((candidates, -scores))[:k]
        hits.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*hits)],
        ["query_id", "vec_id", "score"],
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    trees: int = 64,
    probes: int = 128,
    seed: int = 0,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The output has `query_id`,
    `rank`, `vec_id` and `score`. Every vector is indexed, and up to `probes` vectors per shard are
    sampled to tune the search for `recall`. The score is the exact cosine similarity, ties are
    broken by the smaller id, and a query never matches its own id. If a query has `k` or fewer
    candidates, all are returned.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by
    id, keeping the vector that sorts first.
    """
    require(min(k, trees, probes) > 0, "k, trees and probes must be positive")
    require(
        0 < recall <= 1 and trees < 1 << 62 - HASH_BITS,
        "recall or trees is out of range",
    )
    is_nonzero = exists("embedding", lambda value: value != 0)
    tiling = Tiling(
        select_finite_vectors(vectors).filter(is_nonzero),
        select_finite_vectors(queries).filter(is_nonzero),
        tile_values,
    )
    sharded_queries = tiling.queries.withColumn("shard", tiling.every_shard())
    search = partial(_search_tile, k, trees, recall, probes, seed)
    return top_k_hits(tiling.search(sharded_queries, search, "double"), k)
