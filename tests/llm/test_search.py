"""Tests for top-k inner-product search against a brute-force reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from rowferry.llm import queries, queries_sql
from rowferry.llm.ball_tree import HIGHEST, LOWEST, BallTree, TopKHits
from rowferry.llm.search import quantize_vector, top_inner_products
from tests.helpers import assert_matches_sql, to_multiset, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_points, points, k):
    for query_id, query in query_points:
        scores = [
            (sum(x * y for x, y in zip(query, point)), n)
            for n, point in points
            if n != query_id
        ]
        ranked = sorted((-max(LOWEST, min(score, HIGHEST)), n) for score, n in scores)[
            :k
        ]
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked, 1)
        )


def test_best_inner_products_match_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.best_inner_products(spark, corpus_dir),
        corpus_dir,
        queries_sql.BEST_INNER_PRODUCTS,
    )


def test_ties_and_duplicates_across_shards_and_blocks(spark):
    rng = random.Random(10)
    points = [
        (n, [3, 3, 0] if n % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)])
        for n in range(-20, 400)
    ]
    points += [(400, []), (410, [0, 0, 0]), (420, [-5]), (430, [1, 1, 1, 9])]
    invalid_points = [
        (500, None),
        (510, [9, None, 9]),
        (None, [9, 9, 9]),
        (430, [0]),
        points[0],
    ]
    vectors_df = table(spark, VECTORS_SCHEMA, points + invalid_points).selectExpr(
        "*", "0 AS score", "0 AS shard", "0 AS block"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        shard_rows=40,
        block_rows=20,
        leaf_size=4,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k([row for row in points if row[0] % 10 == 0], points, 5)
    )


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(1, [1])],
        [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])],
        [(1, [2**62]), (2, [-(2**62)]), (3, [1])],
    ],
    ids=["empty", "alone", "beyond doubles", "beyond longs"],
)
def test_small_inputs_and_large_magnitudes(spark, points):
    vectors_df = table(spark, VECTORS_SCHEMA, points)
    assert to_multiset(top_inner_products(vectors_df, vectors_df, 5)) == to_multiset(
        brute_force_top_k(points, points, 5)
    )


def test_search_prunes_most_shards_for_clustered_vectors(spark):
    rng, metrics = random.Random(15), Counter()
    centroids = [[rng.randint(-1000, 1000) for _ in range(12)] for _ in range(20)]
    points = [
        (n, [x + rng.randint(-20, 20) for x in centroids[n % 20]]) for n in range(2000)
    ]
    vectors_df = table(spark, VECTORS_SCHEMA, points)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 21 = 0"),
        vectors_df,
        5,
        shard_rows=100,
        work=metrics,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(points[::21], points, 5)
    )
    assert metrics["shards"] >= 20 and metrics["meetings"] < 0.15 * metrics[
        "shards"
    ] * len(points[::21])


def test_high_dimensional_vector_does_not_widen_other_shards(spark):
    # Padding all vectors to the longest one in a single matrix would take 24 GB.
    points = [(n, [n % 97, n % 89]) for n in range(1, 10_000)]
    points += [(0, [0, 90, *[1] * 300_000]), (-1, [0] * 299 + [99_999])]
    query_points = [points[5], *points[-2:]]
    result_df = top_inner_products(
        table(spark, VECTORS_SCHEMA, query_points),
        table(spark, VECTORS_SCHEMA, points),
        5,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(query_points, points, 5)
    )


def test_quantize_vector_maps_non_finite_components_to_null(spark):
    vectors_df = table(
        spark,
        "v array<float>",
        [([0.5, -0.001, math.nan, math.inf, -math.inf, None],), (None,)],
    )
    assert to_multiset(vectors_df.select(quantize_vector("v", 256))) == to_multiset(
        [([128, -1, None, None, None, None],), (None,)]
    )


def test_initial_score_threshold_improves_ball_tree_pruning():
    rng = np.random.default_rng(11)
    points = rng.integers(-1000, 1000, (32, 6)).repeat(128, axis=0) + rng.integers(
        -20, 20, (4096, 6)
    )
    tree = BallTree.build(np.arange(4096), points, 32)
    ids = np.arange(0, 4096, 128)
    baseline_hits = TopKHits(np.full(32, LOWEST), np.full(32, HIGHEST), 5)
    baseline_product_count = tree.search(ids, points[ids], baseline_hits)
    seeded_hits = TopKHits(baseline_hits.scores[:, -1], baseline_hits.ids[:, -1], 5)
    assert (
        tree.search(ids, points[ids], seeded_hits)
        < baseline_product_count
        < 32 * 4096 / 3
    )
