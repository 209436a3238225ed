"""Tests that k-means matches naive Lloyd's algorithm and that its lower bounds safely prune distance computations."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import clustering
from rowferry.llm.clustering import assign_vectors, cluster_vectors
from rowferry.llm.pivots import CentroidSearch, Pivots
from rowferry.llm.queries import embedding_clusters
from tests.helpers import to_multiset, session_settings, table

MAX_LONG = 2**63 - 1


def squared_distance(left, right):
    return sum((a - b) ** 2 for a, b in zip(left, right))


def reference_kmeans(rows, k, rounds, seed):
    """Run brute-force k-means and return the centroids and each row's id, cluster and squared distance."""

    def init_sort_key(row):
        return (
            row[0] is None,
            row[0] is not None
            and hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    centroids = [vector for _, vector in sorted(rows, key=init_sort_key)[:k]]
    for iteration in range(rounds + 1):
        nearest = [
            min(
                (squared_distance(vector, c), cluster_id)
                for cluster_id, c in enumerate(centroids)
            )
            for _, vector in rows
        ]
        for cluster_id in range(len(centroids) * (iteration < rounds)):
            if members := [
                vector
                for (_, vector), (_, cluster) in zip(rows, nearest)
                if cluster == cluster_id
            ]:
                centroids[cluster_id] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
    return centroids, [
        (row[0], cluster, min(distance, MAX_LONG))
        for row, (distance, cluster) in zip(rows, nearest)
    ]


def run_clustering(spark, rows, k, dimensions, **options):
    df = table(spark, "vec_id long, vector array<long>", rows).repartition(3)
    clashing_df = df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in ("cluster", "distance", "cached", "size")),
    )
    return cluster_vectors(clashing_df, k, dimensions, **options)


def assert_matches_reference_kmeans(spark, rows, k, dimensions, ignored=(), rounds=3):
    result = run_clustering(
        spark, [*rows, *ignored], k, dimensions, rounds=rounds, seed=7
    )
    centroids, assignments = reference_kmeans(rows, k, rounds, seed=7)
    assert to_multiset(result.assignments) == to_multiset(assignments)
    assert to_multiset(result.clusters.select("cluster", "centroid")) == to_multiset(
        enumerate(centroids)
    )
    return result


def test_sample_embedding_clusters_match_reference(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    centroids, assignments = reference_kmeans(rows, 8, 10, seed=3)
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert to_multiset(embedding_clusters(spark, corpus_dir)) == to_multiset(expected)


def test_saved_clusters_support_assignment_and_warm_start(spark, tmp_path):
    rng = random.Random(6)
    schema = "vec_id long, vector array<long>"
    rows = [(n, [rng.randint(-50, 50) for _ in range(3)]) for n in range(300)]
    train_rows, new_rows = rows[:200], rows[200:]
    run_clustering(spark, train_rows, 5, 3, rounds=1).clusters.write.parquet(
        str(tmp_path / "clusters")
    )
    clusters_df = spark.read.parquet(str(tmp_path / "clusters"))
    centroids = reference_kmeans(train_rows, 5, 1, seed=0)[0]

    expected = [
        (
            n,
            *min(
                (squared_distance(v, c), cluster_id)
                for cluster_id, c in enumerate(centroids)
            )[::-1],
        )
        for n, v in new_rows
    ]
    assert to_multiset(
        assign_vectors(
            table(spark, schema, [*new_rows, (1, None), (2, [1])]), clusters_df
        ).assignments
    ) == to_multiset(expected)
    resumed_result = assign_vectors(
        table(spark, schema, train_rows), clusters_df, rounds=2
    )
    assert to_multiset(resumed_result.assignments) == to_multiset(
        reference_kmeans(train_rows, 5, 3, seed=0)[1]
    )

    empty_result = assign_vectors(table(spark, schema, []), clusters_df, rounds=1)
    assert (
        to_multiset(empty_result.clusters.select("centroid", "size"))
        == to_multiset((c, 0) for c in centroids)
        and empty_result.checked == 0
    )
    assert assign_vectors(
        table(spark, schema, new_rows), clusters_df.limit(0)
    ).assignments.isEmpty()


def test_invalid_embeddings_are_excluded(spark, tmp_path):
    rows = [
        (1, [-0.0001] * 64),
        (2, None),
        (3, []),
        (4, [0.5] * 63),
        (5, [0.5] * 100_000),
    ]
    rows += [
        (6 + n, [invalid_value] + [0.5] * 63)
        for n, invalid_value in enumerate((None, math.nan, math.inf, -math.inf))
    ]
    table(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    digest = hashlib.sha256(",".join(["-1"] * 64).encode()).hexdigest()
    assert to_multiset(embedding_clusters(spark, str(tmp_path))) == to_multiset(
        [(1, 0, 0, 0, 0, digest)]
    )


def test_handles_ties_duplicates_null_ids_and_empty_clusters(spark):
    rng = random.Random(2)
    rows = [(n, [rng.randint(-2, 2), rng.randint(-1, 1)]) for n in range(60)]
    rows += [(n, [0, 0]) for n in range(60, 200)] + [
        (5, [2, 2]),
        (5, [2, 2]),
        (None, [-2, 1]),
    ]
    assert_matches_reference_kmeans(
        spark,
        rows,
        6,
        2,
        ignored=[(900, None), (901, [1]), (902, [1, None]), (903, [1, 2, 3])],
    )
    result = assert_matches_reference_kmeans(
        spark, [(n, [4, 4]) for n in range(5)], 3, 2
    )
    assert to_multiset(result.clusters.select("cluster", "size")) == to_multiset(
        [(0, 5), (1, 0), (2, 0)]
    )


def test_handles_fewer_vectors_than_clusters_and_empty_input(spark):
    assert_matches_reference_kmeans(spark, [(None, [3]), (1, [-9])], 5, 1)
    empty_result = run_clustering(spark, [], 5, 1)
    assert (
        empty_result.assignments.isEmpty()
        and empty_result.clusters.isEmpty()
        and empty_result.inertia == 0
    )
    with pytest.raises(ValueError):
        run_clustering(spark, [], 0, 1)


def test_handles_components_at_int64_limits(spark):
    rows = list(
        enumerate(
            [
                [MAX_LONG, 1],
                [MAX_LONG - 1, 0],
                [MAX_LONG, 3],
                [~MAX_LONG, 0],
                [5, ~MAX_LONG],
                [0, 0],
                [1, 1],
            ]
        )
    )
    assert assert_matches_reference_kmeans(spark, rows, 2, 2).inertia == MAX_LONG


def test_reads_batches_packed_with_different_integer_widths(spark):
    boundary_values = [
        sign * 2**bits + offset
        for bits in (7, 15, 31)
        for sign in (1, -1)
        for offset in (-1, 0)
    ]
    rows = list(
        enumerate(
            [boundary, small_value]
            for boundary in boundary_values
            for small_value in range(5)
        )
    )
    matrix = np.array([vector for _, vector in rows])
    packed = pa.concat_arrays(
        [
            clustering._pack_rows(clustering._downcast_matrix(batch))
            for batch in np.split(matrix, 12)
        ]
    )
    assert [len(vector) // 2 for vector in packed.to_pylist()[::5]] == [
        1,
        2,
        2,
        1,
        2,
        4,
        4,
        2,
        4,
        8,
        8,
        4,
    ]
    assert clustering._unpack_rows(packed[3:], 2).tolist() == matrix[3:].tolist()

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result = cluster_vectors(
            table(spark, "vec_id long, vector array<long>", rows).coalesce(1),
            4,
            2,
            rounds=2,
        )
    assert to_multiset(result.assignments) == to_multiset(
        reference_kmeans(rows, 4, 2, seed=0)[1]
    )


def test_bounds_prune_most_distance_computations_for_well_separated_clusters(spark):
    rng = random.Random(4)
    centers = [[rng.randint(-5000, 5000) for _ in range(16)] for _ in range(12)]
    rows = [
        (n, [x + rng.randint(-40, 40) for x in centers[n % 12]]) for n in range(1200)
    ]
    assert assert_matches_reference_kmeans(
        spark, rows, 24, 16
    ).checked < 0.25 * 24 * len(rows)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=4, max_size=12
    ),
    st.sampled_from([1, 1001, 10**9 + 7, 10**18]),
    st.sampled_from([0, 1]),
)
def test_lower_bound_never_exceeds_distance_despite_rounding(grid, scale, jitter):
    # Points on a small grid are often collinear or on the same circle, where the bound is tight.
    points = np.array(grid) * scale + np.arange(len(grid))[:, None] % 2 * jitter
    pivots = Pivots.far_apart(points, 4)
    search = CentroidSearch(points[::2], pivots)
    pivot_distances = pivots.distances_from(points)
    exact_distances = np.array(
        [
            [squared_distance(p, c) for c in points[::2].tolist()]
            for p in points.tolist()
        ],
        object,
    )
    assert (search.lower_bounds(pivot_distances) ** 2 <= exact_distances).all()
    assert (
        search.nearest(points, pivot_distances).clusters.tolist()
        == exact_distances.argmin(axis=1).tolist()
    )
