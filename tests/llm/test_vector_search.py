"""Tests for cosine and maximum inner product search, compared with brute-force scoring."""

import math

import duckdb
import numpy as np
import pytest

from clearbook.llm import queries
from clearbook.llm.ball_tree import BallTree, TopKAccumulator, top_inner_products
from clearbook.llm.prefix_forest import (
    PrefixForest,
    candidates_for_recall,
    nearest_neighbours,
)
from clearbook.sources.tables import table_path
from tests.llm.support import read_table_rows, with_extra_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    make_df,
    collect_rows,
)

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
]
INVALID_VECTORS.append((None, [1.0, 0.0]))


def make_vectors_df(spark, rows):
    vectors_df = make_df(
        spark, "vec_id long, embedding array<double>", rows
    ).repartition(3)
    return with_extra_columns(vectors_df, "score", "rank", "shard", "dims", "query_id")


def exact_top_k(scores, query_ids, k):
    """Return each query's top-k hits, excluding itself, from a square score matrix indexed by ID."""
    hits = []
    for query_id in query_ids:
        ranked_ids = [
            i
            for i in np.argsort(-scores[query_id], kind="stable").tolist()
            if i != query_id
        ]
        for rank, vec_id in enumerate(ranked_ids[:k], start=1):
            hits.append((query_id, rank, vec_id, scores[query_id, vec_id].item()))
    return hits


def clustered(num_rows, num_dims):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, num_dims))
    return centroids[rng.integers(40, size=num_rows)] + 0.1 * rng.normal(
        size=(num_rows, num_dims)
    )


def assert_recall(hits, matrix, query_ids):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    expected = exact_top_k(similarities, query_ids, 5)
    assert sorted(hit[:2] for hit in hits) == [hit[:2] for hit in expected]
    assert sorted(hits) == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert all(abs(hit[3] - similarities[hit[::2]]) < 1e-12 for hit in hits)
    assert len(
        {hit[::2] for hit in hits} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_prefix_forest_reaches_90_percent_recall_with_exact_scores(spark, scale):
    rows = sorted(
        read_table_rows(get_data_dir(scale), "embeddings", "vec_id", "embedding")
    )
    hits = collect_rows(queries.nearest_embeddings(spark, get_data_dir(scale)))
    assert_recall(
        hits, np.array([vector for _, vector in rows]), range(0, len(rows), 50)
    )


def test_prefix_forest_maintains_recall_across_shards_and_blocks(spark, either_join):
    matrix = clustered(600, 16)
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 2 = 0"), tile_values=64 * 150
    )
    assert_recall(collect_rows(result_df), matrix, range(0, 600, 2))


def test_prefix_forest_needs_few_candidates_for_clustered_vectors():
    matrix = clustered(8000, 32)
    assert (
        candidates_for_recall(PrefixForest(matrix, 64, seed=0), matrix, 5, 0.97, 128)
        < 400
    )


def test_highest_inner_products_match_sql(spark, corpus):
    with duckdb.connect() as db:
        db.read_parquet(table_path(corpus, "embeddings")).create_view("embeddings")
        result_df = queries.highest_inner_products(spark, corpus)
        assert_matches_sql(result_df, db, queries.HIGHEST_INNER_PRODUCTS_SQL)


def test_handles_ties_and_skew_across_shards_and_blocks(spark, either_join):
    matrix = np.random.default_rng(0).integers(-2, 3, (1500, 3))
    matrix[::3] = 2
    vectors_df = make_vectors_df(spark, enumerate((matrix + 0.5).tolist()))
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    result_df = top_inner_products(
        vectors_df, queries_df, k=7, scale=1, tile_values=64 * 400
    )
    assert_same_rows(result_df, exact_top_k(matrix @ matrix.T, range(0, 1500, 2), 7))


def test_ball_tree_prunes_most_candidates_and_shared_threshold_prunes_more():
    matrix = np.floor(64 * clustered(8000, 16)).astype(np.int64)
    ids = np.arange(8000)
    tree = BallTree(ids, matrix, 32)
    expected = exact_top_k(matrix[:20] @ matrix.T, range(20), 3)
    product_counts = []
    for thresholds in (
        np.full(20, -(2**63)),
        np.array([hit[3] - 1 for hit in expected[2::3]]),
    ):
        top_k = TopKAccumulator(3, thresholds, np.full(20, -(2**63)))
        product_counts.append(tree.search(ids[:20], matrix[:20], top_k))
        assert top_k.hits()[1].tolist() == [hit[2] for hit in expected]
    assert product_counts[1] < product_counts[0] < 0.5 * 20 * 8000


def test_scores_beyond_double_precision_are_exact(spark):
    large = 2.0**30
    vectors_df = make_vectors_df(
        spark, enumerate([[large, 1.0], [large, 0.0], [large, 1.0], [1e300, 0.0]])
    )
    result_df = top_inner_products(vectors_df, vectors_df.filter("vec_id = 0"), scale=1)
    assert_same_rows(result_df, [(0, 1, 2, 2**60 + 1), (0, 2, 1, 2**60)])


@pytest.mark.parametrize(
    ("search", "hits"),
    [
        (nearest_neighbours, [(1, 1.0), (2, 1.0), (3, -1.0)]),
        (top_inner_products, [(2, 8192), (1, 4096), (4, 0), (3, -64)]),
    ],
)
def test_handles_edge_case_vectors(spark, search, hits):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [-1e-200, 0.0]),
    ]
    rows += [(4, [0.0, 0.0]), (94, [1.0, 0.0, 0.0]), (95, []), *INVALID_VECTORS]
    vectors_df = make_vectors_df(spark, rows)
    result_df = search(
        vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 90 or vec_id is null")
    )
    assert_same_rows(result_df, [(0, rank, *hit) for rank, hit in enumerate(hits, 1)])


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, search, rows):
    assert (
        collect_rows(search(make_vectors_df(spark, rows), make_vectors_df(spark, rows)))
        == []
    )
