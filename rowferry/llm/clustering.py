"""Lloyd's k-means over a DataFrame of integer vectors, using exact arithmetic.

The vectors are staged once, downcast to the smallest integer type that fits, along with their distances to a
few pivots. Each iteration scans the staged table, finds the nearest centroids as described in
:mod:`rowferry.llm.pivots`, and shuffles one partial sum per task, cluster and component. Large clusters and
heavily duplicated vectors therefore do not cause skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.batches import packed, unpack_binary
from rowferry.llm.pivots import (
    CACHE_DTYPE,
    CentroidSearch,
    NearestCentroids,
    Pivots,
    compute_cluster_sums,
)
from rowferry.operators.grouping import aggregate
from rowferry.shipping import ship_library
from rowferry.sources.files import small_table
from rowferry.sources.scratch import stage

_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long"
_CLUSTERS_SCHEMA = "cluster int, centroid array<long>, size long, cluster_inertia long"
_MAX_LONG = 2**63 - 1
_CANDIDATES_PER_PIVOT = 4
# Number of vector components and distance bounds that a task processes at a time.
_VALUES_PER_SLICE = 1 << 18


@dataclass(frozen=True)
class ClusteringResult:
    """The result of :func:`cluster_vectors`.

    ``assignments`` has each vector's ``vec_id``, ``cluster`` and squared ``distance``. ``clusters`` has at
    most k rows, with the ``centroid``, ``size`` and ``cluster_inertia`` of each ``cluster``. ``checked`` is
    the number of distances computed in the final assignment step; without pruning it would be k per vector.
    """

    assignments: DataFrame
    clusters: DataFrame
    inertia: int
    checked: int


def cluster_vectors(
    vectors_df: DataFrame,
    k: int,
    dimensions: int,
    *,
    rounds: int = 10,
    seed: int = 0,
    pivots: int = 8,
) -> ClusteringResult:
    """Run k-means on a DataFrame with a ``vec_id`` column and a ``vector`` column of integers.

    Centroids 0, 1, ... are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration assigns every vector to its nearest centroid, breaking ties by the lower cluster id, and updates
    each centroid to the floor of its cluster's mean. Empty clusters keep their centroid. A final assignment
    step follows the last iteration.

    Vectors that are null, contain a null or have a length other than ``dimensions`` are skipped. Duplicate
    rows all count. During initialization, null ids sort last and duplicate ids are ordered by vector. Fewer
    than ``k`` vectors give one cluster per vector, and an empty input gives no clusters. Assignments are exact
    for any component values, but a reported distance or inertia that overflows 64 bits is capped at the
    maximum long. Other columns are ignored. The number of ``pivots`` affects only performance.
    """
    if min(k, dimensions, pivots) < 1:
        raise ValueError("k, dimensions and pivots must be at least 1")
    valid_df = _filter_valid_vectors(vectors_df, dimensions)
    sample = _sample_by_hash(valid_df, max(k, _CANDIDATES_PER_PIVOT * pivots), seed)
    if not len(sample):
        return _empty_clustering(vectors_df.sparkSession)
    return _run_kmeans(valid_df, sample[:k], Pivots.far_apart(sample, pivots), rounds)


def assign_vectors(
    vectors_df: DataFrame, clusters_df: DataFrame, *, rounds: int = 0, pivots: int = 8
) -> ClusteringResult:
    """Assign vectors to the ``clusters`` of an earlier :class:`ClusteringResult`, which may be loaded from storage.

    If ``rounds`` is positive, k-means first warm-starts from those centroids, so a long run can be resumed.
    Invalid vectors, ties and duplicates are handled as in :func:`cluster_vectors`. With no vectors, every
    cluster is empty; with no clusters, no vector is assigned.
    """
    centroids = np.array(
        [row.centroid for row in clusters_df.orderBy("cluster").collect()], np.int64
    )
    if not len(centroids):
        return _empty_clustering(vectors_df.sparkSession)
    return _run_kmeans(
        _filter_valid_vectors(vectors_df, centroids.shape[1]),
        centroids,
        Pivots.far_apart(centroids, pivots),
        rounds,
    )


def _filter_valid_vectors(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_df.filter(
        f"size(vector) = {dimensions} AND forall(vector, x -> x IS NOT NULL)"
    )


def _empty_clustering(spark: SparkSession) -> ClusteringResult:
    return ClusteringResult(
        small_table(spark, _ASSIGNMENTS_SCHEMA, []),
        small_table(spark, _CLUSTERS_SCHEMA, []),
        0,
        0,
    )


def _run_kmeans(
    vectors_df: DataFrame, centroids: np.ndarray, pivots: Pivots, rounds: int
) -> ClusteringResult:
    ship_library(vectors_df.sparkSession)
    points_df = stage(_with_pivot_distances(vectors_df, pivots)).rows
    for _ in range(rounds):
        centroids, prev_centroids = (
            _update_centroids(points_df, CentroidSearch(centroids, pivots)),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return _assign_clusters(points_df, CentroidSearch(centroids, pivots))


def _sample_by_hash(vectors_df: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    """Return the ``sample_size`` vectors with the smallest seeded id hash.

    Each task keeps its own top ``sample_size`` rows. Coalescing to one task per core keeps the amount of
    data merged on the driver independent of the table size.
    """
    digest = F.expr(f"sha2('{seed:d}:' || vec_id, 256)")
    coalesced_df = vectors_df.coalesce(
        vectors_df.sparkSession.sparkContext.defaultParallelism
    )
    sampled_rows = (
        coalesced_df.orderBy(digest.asc_nulls_last(), "vector")
        .limit(sample_size)
        .collect()
    )
    return np.array([row.vector for row in sampled_rows], np.int64)


def _with_pivot_distances(vectors_df: DataFrame, pivots: Pivots) -> DataFrame:
    def compute_pivot_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, pivots.points.shape[1]):
            points = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            vectors = _pack_rows(_downcast_matrix(points))
            pivot_distances = _pack_rows(pivots.distances_from(points))
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": vectors,
                    "cached": pivot_distances,
                }
            )

    return vectors_df.mapInArrow(
        compute_pivot_distances, "vec_id long, vector binary, cached binary"
    )


def _update_centroids(points_df: DataFrame, search: CentroidSearch) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(search.centroids.shape, object)
        sizes = np.zeros(search.centroids.shape, np.int64)
        for _, points, nearest in _iter_nearest_centroids(batches, search):
            cluster_ids, counts, sums = compute_cluster_sums(points, nearest.clusters)
            totals[cluster_ids] += sums
            sizes[cluster_ids] += counts[:, None]
        indices = np.nonzero(sizes)
        sums = pa.array(totals[indices].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {
                "cluster": indices[0],
                "component": indices[1],
                "total": sums,
                "size": sizes[indices],
            }
        )

    partial_sums_df = points_df.drop("vec_id").mapInArrow(
        sum_partition, "cluster long, component long, total decimal(38), size long"
    )
    centroids = search.centroids.copy()
    for row in aggregate(
        partial_sums_df, ["cluster", "component"], total="sum(total)", size="sum(size)"
    ).collect():
        centroids[row.cluster, row.component] = int(row.total) // row.size
    return centroids


def _assign_clusters(points_df: DataFrame, search: CentroidSearch) -> ClusteringResult:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest in _iter_nearest_centroids(batches, search):
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": nearest.clusters.astype(np.int32),
                    "distance": np.minimum(nearest.distances, _MAX_LONG).astype(
                        np.int64
                    ),
                    "checked": np.pad([nearest.checked], (0, len(batch) - 1)),
                }
            )

    assignments = stage(
        points_df.mapInArrow(assign, f"{_ASSIGNMENTS_SCHEMA}, checked long"),
        checked="nvl(sum(checked), 0)",
    )
    inertia_sql = f"bigint(least(sum(CAST(distance AS decimal(28))), {_MAX_LONG}))"
    stats_df = aggregate(
        assignments.rows, ["cluster"], size="count(1)", cluster_inertia=inertia_sql
    )
    stats_by_id = {row.cluster: row.asDict() for row in stats_df.collect()}
    clusters = [
        {"cluster": cluster_id, "centroid": centroid, "size": 0, "cluster_inertia": 0}
        | stats_by_id.get(cluster_id, {})
        for cluster_id, centroid in enumerate(search.centroids.tolist())
    ]
    return ClusteringResult(
        assignments.rows.drop("checked"),
        small_table(points_df.sparkSession, _CLUSTERS_SCHEMA, clusters),
        min(sum(cluster["cluster_inertia"] for cluster in clusters), _MAX_LONG),
        assignments.metrics["checked"],
    )


def _iter_nearest_centroids(
    batches: Iterable[pa.RecordBatch], search: CentroidSearch
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroids]]:
    for batch in _slice_batches(batches, sum(search.centroids.shape)):
        points = _unpack_rows(batch["vector"], search.centroids.shape[1])
        pivot_distances = unpack_binary(batch["cached"], CACHE_DTYPE)[0].reshape(
            len(batch), -1
        )
        yield batch, points, search.nearest(points, pivot_distances)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    rows_per_slice = max(_VALUES_PER_SLICE // values_per_row, 1)
    return (
        batch.slice(start, rows_per_slice)
        for batch in batches
        for start in range(0, len(batch), rows_per_slice)
    )


def _downcast_matrix(matrix: np.ndarray) -> np.ndarray:
    """Downcast the matrix to the smallest signed dtype that fits all its values."""
    lower_bound = min(int(matrix.min()), ~int(matrix.max()))
    return matrix.astype(f"<i{np.min_scalar_type(lower_bound).itemsize}")


def _unpack_rows(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Unpack binary rows into an int64 matrix. Rows may come from slices that were downcast to different dtypes."""
    data, offsets = unpack_binary(vectors)
    widths = np.diff(offsets) // dimensions
    run_starts = np.flatnonzero(np.diff(widths, prepend=0))
    runs = [
        run.view(f"<i{width}")
        for run, width in zip(
            np.split(data, offsets[run_starts[1:]]), widths[run_starts]
        )
    ]
    return np.concatenate(runs, dtype=np.int64).reshape(-1, dimensions)


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return packed(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
