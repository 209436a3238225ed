"""Exact top-k inner product search, using one ball tree per shard.

Each shard holds nearby vectors. A query first searches a home shard in its own region, then the remaining
shards in waves that grow by a factor of eight. Hits from all shards are merged after each wave. The query's
kth score is the pruning threshold for the next wave: it is routed only to shards whose bound could beat it.
"""

import io
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.llm.ball_tree import HIGHEST, LOWEST, BallTree, TopKHits, narrowed
from rowferry.llm.pivots import Pivots
from rowferry.shipping import ship_library
from rowferry.sources.files import small_table
from rowferry.sources.scratch import StagedResult, stage

_WAVE_GROWTH_FACTOR = 8
# Number of leading dimensions used for region assignment and shard bounding balls. Together with the two
# limits below, this caps the data the driver holds and broadcasts. None of the three affects results.
_HEAD = 256
_MOST_REGIONS = 1024
_MOST_SHARDS_PER_WAVE = 16_384
_SAMPLES_PER_REGION = 8
# Vectors with more than 64 dimensions are grouped by length, rounded up to a power of two.
_WIDTH_CLASS_SQL = (
    "greatest(length(bin(greatest(size(vector) - 1, 0))) - 6, 0) AS width_class"
)


@dataclass(frozen=True)
class _QueryBatch:
    """Queries and their current kth hits, serialized as a single value when sent to a shard."""

    ids: np.ndarray
    vectors: np.ndarray
    floor_scores: np.ndarray
    floor_ids: np.ndarray

    def packed(self, row_indices: np.ndarray) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, **{name: values[row_indices] for name, values in vars(self).items()}
        )
        return buffer.getvalue()


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
    leaf_size: int = 128,
    work: Counter | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    gets all candidates if there are fewer than ``k``. Ties are broken by the smaller id. Rows with a
    null id, vector or component are dropped. Duplicate ids are resolved by keeping the greatest vector.
    Shorter vectors are zero-padded, and scores that overflow 64 bits are clamped to the long range.
    Other columns are ignored, and the result is empty if either input is empty.

    A task holds about ``shard_rows`` candidates and ``block_rows`` queries of 64 dimensions. Longer vectors go to
    separate, smaller shards. Large regions are hash-partitioned by id, so identical vectors do not cause skew.
    ``work`` accumulates the counts ``shards``, ``meetings`` (query-shard pairs searched) and ``products``.
    """
    spark = candidates.sparkSession
    ship_library(spark)
    top_k_df = small_table(
        spark, "query_id long, rank int, vec_id long, score long", []
    )
    staged_candidates = _stage_valid_vectors(candidates)
    work = Counter() if work is None else work
    if not staged_candidates.metrics["row_count"]:
        return top_k_df

    def build_shard_index(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["vec_id"].to_numpy(), _to_padded_matrix(shard["vector"]), leaf_size
        )
        head, tail = np.split(tree.centres[0], [_HEAD])
        ball = {
            "centre": [head],
            "radius": [tree.radii[0] + np.linalg.norm(tail)],
            "tree": [tree.to_bytes()],
        }
        return pa.table(
            {"shard": shard["piece"][:1], "region": shard["region"][:1], **ball}
        )

    region_col = _build_region_column(staged_candidates, shard_rows)
    sharded_df, num_shards = _partition_by_region(
        staged_candidates.rows, region_col, shard_rows
    )
    schema = "shard long, region int, centre array<double>, radius double, tree binary"
    index_df = stage(
        sharded_df.groupBy("piece").applyInArrow(build_shard_index, schema)
    ).rows
    query_blocks_df, _ = _partition_by_region(
        _stage_valid_vectors(queries).rows, region_col, block_rows
    )
    home_shards = dict(index_df.groupBy("region").min("shard").collect())
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    work["shards"] += num_shards

    waves = [(index_df.filter(F.col("shard").isin(*home_shards.values())), True)]
    waves += [
        (index_df.filter(F.col("shard").between(*span)), False)
        for span in _iter_wave_ranges(num_shards)
        if num_shards > 1
    ]
    for wave_df, is_home_wave in waves:
        thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score", "vec_id AS floor_id"
        )
        routed_df = _route_queries(
            query_blocks_df.join(thresholds_df, "vec_id", "left"),
            wave_df,
            home_shards,
            is_home_wave,
        )
        # Force a sort-merge join: Spark cannot estimate the size of the routing output and must not broadcast it.
        results_df = (
            routed_df.hint("merge")
            .join(wave_df.select("shard", "tree"), "shard")
            .mapInArrow(
                lambda batches: _search_shards(batches, k),
                "query_id long, vec_id long, score long, guests long, products long",
            )
        )
        staged_results = stage(
            results_df, meetings="nvl(sum(guests), 0)", products="nvl(sum(products), 0)"
        )
        hits_df = staged_results.rows.filter("query_id IS NOT NULL").drop(
            "guests", "products"
        )
        ranked_df = hits_df.unionByName(top_k_df.drop("rank")).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        top_k_df = stage(ranked_df.filter(F.col("rank") <= k)).rows
        work.update(
            meetings=staged_results.metrics["meetings"],
            products=staged_results.metrics["products"],
        )
    return top_k_df


def _stage_valid_vectors(vectors_df: DataFrame) -> StagedResult:
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return stage(valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _build_region_column(staged_vectors: StagedResult, shard_rows: int) -> Column:
    """Build a column with the index of the nearest pivot, using well-separated sample vectors as pivots."""
    num_regions = min(
        math.ceil(staged_vectors.metrics["row_count"] / shard_rows), _MOST_REGIONS
    )
    if num_regions == 1:
        return F.lit(0)
    truncated_df = staged_vectors.rows.select(
        "vec_id", F.slice("vector", 1, _HEAD).alias("vector")
    )
    coalesced_df = truncated_df.coalesce(
        truncated_df.sparkSession.sparkContext.defaultParallelism
    )
    sample = (
        coalesced_df.orderBy(F.xxhash64("vec_id"))
        .limit(_SAMPLES_PER_REGION * num_regions)
        .toArrow()
    )
    pivots = Pivots.far_apart(
        _to_padded_matrix(sample["vector"]), num_regions
    ).points.astype(float)

    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        products = _to_padded_matrix(vectors, pivots.shape[1]) @ pivots.T
        return pa.array(
            ((pivots**2).sum(axis=1) - 2 * products).argmin(axis=1), pa.int32()
        )

    return F.arrow_udf(find_nearest_pivot, "int")(F.slice("vector", 1, pivots.shape[1]))


def _partition_by_region(
    vectors_df: DataFrame, region_col: Column, partition_rows: int
) -> tuple[DataFrame, int]:
    """Add each vector's ``region`` and partition id (``piece``). Return the result and the partition count."""
    assigned_df = stage(
        vectors_df.select("*", region_col.alias("region"), F.expr(_WIDTH_CLASS_SQL))
    ).rows
    layout_rows, total_partitions = [], 0
    for group in sorted(assigned_df.groupBy("region", "width_class").count().collect()):
        num_partitions = math.ceil(
            group["count"] / max(partition_rows >> group.width_class, 1)
        )
        layout_rows.append(
            {
                "region": group.region,
                "width_class": group.width_class,
                "first": total_partitions,
                "pieces": num_partitions,
            }
        )
        total_partitions += num_partitions
    layout_df = small_table(
        vectors_df.sparkSession,
        "region int, width_class int, first long, pieces long",
        layout_rows,
    )
    joined_df = assigned_df.join(F.broadcast(layout_df), ["region", "width_class"])
    return (
        joined_df.selectExpr(
            "vec_id",
            "vector",
            "region",
            "first + pmod(xxhash64(vec_id), pieces) AS piece",
        ),
        total_partitions,
    )


def _iter_wave_ranges(num_shards: int) -> Iterator[tuple[int, int]]:
    start = 0
    while start < num_shards:
        end = min(
            max(start, 1) * _WAVE_GROWTH_FACTOR,
            start + _MOST_SHARDS_PER_WAVE,
            num_shards,
        )
        yield start, end - 1
        start = end


def _route_queries(
    queries_df: DataFrame,
    wave_df: DataFrame,
    home_shards: dict[int, int],
    is_home_wave: bool,
) -> DataFrame:
    """For each query block and ``shard`` in a wave, emit the queries (``guests``) that may find a better hit there."""
    broadcast_balls = queries_df.sparkSession.sparkContext.broadcast(
        wave_df.select("shard", "centre", "radius").toArrow()
    )

    def route_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(list(batches))
        thresholds = (
            block["score"].fill_null(LOWEST).to_numpy(),
            block["floor_id"].fill_null(HIGHEST).to_numpy(),
        )
        query_batch = _QueryBatch(
            block["vec_id"].to_numpy(),
            narrowed(_to_padded_matrix(block["vector"])),
            *thresholds,
        )
        query_vectors = query_batch.vectors.astype(float)
        home_shard = home_shards.get(block["region"][0].as_py())
        norms = np.linalg.norm(query_vectors, axis=1)
        for shard, centre, radius in zip(
            *(column.to_numpy() for column in broadcast_balls.value.columns)
        ):
            if (shard == home_shard) == is_home_wave:
                upper_bounds = (
                    query_vectors[:, : len(centre)] @ centre[: query_vectors.shape[1]]
                    + norms * radius
                )
                if len(
                    unpruned_indices := np.flatnonzero(
                        np.maximum(upper_bounds, LOWEST) >= query_batch.floor_scores
                    )
                ):
                    yield pa.record_batch(
                        {
                            "shard": [shard],
                            "guests": [query_batch.packed(unpruned_indices)],
                        }
                    )

    return queries_df.groupBy("piece").applyInArrow(
        route_block, "shard long, guests binary"
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the hits for each shard and query batch, plus a row of query and product counts with a null ``query_id``."""
    for tree_bytes, query_bytes in (
        pair for batch in batches for pair in zip(batch["tree"], batch["guests"])
    ):
        query_batch = _QueryBatch(**np.load(io.BytesIO(query_bytes.as_py())))
        top_k = TopKHits(query_batch.floor_scores, query_batch.floor_ids, k)
        num_products = BallTree.from_bytes(tree_bytes.as_py()).search(
            query_batch.ids, query_batch.vectors, top_k
        )
        hit_indices = np.nonzero(top_k.is_hit)
        hits = pa.table(
            {
                "query_id": query_batch.ids[hit_indices[0]],
                "vec_id": top_k.ids[hit_indices],
                "score": top_k.scores[hit_indices],
            }
        )
        metrics = pa.table(
            {"guests": [len(query_batch.ids)], "products": [num_products]}
        )
        yield from pa.concat_tables(
            [hits, metrics], promote_options="default"
        ).to_batches()


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Stack the vectors as rows, zero-padded to the longest vector or ``min_width``, whichever is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
