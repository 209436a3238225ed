"""Assign documents to shards of nearly equal byte size by differencing (Karmarkar and Karp, 1982).

Identical texts form one indivisible group. When there are many groups, they are split into blocks that
are partitioned in parallel. Each block yields one bundle per shard, all of nearly equal weight, and these
bundles become the items of the next level. Two blocks are passed on unbundled, so that their small items
can even out the imbalance that bundles leave next to a very heavy group.
"""

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.selection import select_id_and_text
from rowferry.llm.skew import SkewedKey
from rowferry.operators.joins import lookup
from rowferry.operators.windows import add_running_totals
from rowferry.shipping import ship_library
from rowferry.sources.scratch import stage

_LOOSE_BLOCKS, _FINAL_BLOCKS = 2, 4


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    row_overhead: int = 8,
    groups_per_bundle: int = 96,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The size is the text's UTF-8 byte length plus ``row_overhead``; null text is treated as empty. Slots
    are numbered from 0 within each shard, ordered by id with nulls first, and each duplicate row gets its
    own. A group larger than the average shard size gets a dedicated shard. The result does not depend on
    the input's partitioning or other columns, and empty input gives an empty result.

    Each task partitions about ``groups_per_bundle`` groups per shard, and the final task four times as many.
    """
    if num_shards < 1 or groups_per_bundle < 2:
        raise ValueError("there must be a shard, and at least two groups per bundle")
    ship_library(documents.sparkSession)
    sizes_df = select_id_and_text(documents).selectExpr(
        "doc_id",
        f"octet_length(text) + {row_overhead}L AS size",
        "crc32(binary(text)) AS text_crc32",
        # Hash collisions are harmless: the colliding texts just end up in the same shard.
        "xxhash64(text) AS item",
        "monotonically_increasing_id() AS row_key",
    )
    staged_df = stage(sizes_df).rows
    item_shards_df = _balance_shards(
        staged_df.select("item", F.col("size").alias("weight")),
        num_shards,
        num_shards * groups_per_bundle,
    )
    assigned_df = stage(
        SkewedKey(staged_df, "item").salted_join(staged_df, item_shards_df)
    ).rows
    numbered_df = add_running_totals(
        assigned_df, ["shard"], ["doc_id", "item", "row_key"], number=("sum", "1L")
    )
    return numbered_df.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "number - 1 AS slot"
    )


def write_shards(documents: DataFrame, assignment_df: DataFrame, path: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` to a new directory per shard, with consecutive slots in each file."""
    join_keys = ["doc_id", "text_crc32"]
    texts_df = (
        select_id_and_text(documents)
        .selectExpr("*", "crc32(binary(text)) AS text_crc32")
        .dropDuplicates(join_keys)
    )
    output_df = lookup(
        assignment_df, texts_df, join_keys, "inner", null_safe=join_keys
    ).select("shard", "slot", "doc_id", "text")
    output_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def partition_by_differencing(weights: Sequence[int], num_parts: int) -> np.ndarray:
    """Return the part index of each weight, using the largest differencing method.

    Each weight starts as a partial partition with one non-empty subset. The two partitions with the
    largest spread are merged, pairing the heaviest subset of one with the lightest of the other, until
    only one remains. Subsets are stored as (total, members) tuples, and empty subsets are omitted.
    """
    heap = [(-weight, item, [(weight, [item])]) for item, weight in enumerate(weights)]
    heapify(heap)
    while len(heap) > 1:
        (_, tie_breaker, first), (_, _, second) = heappop(heap), heappop(heap)
        # The heaviest subsets of each partition are paired with the empty subsets of the other.
        subsets = first[: num_parts - len(second)] + second[: num_parts - len(first)]
        for (total, members), (other_total, other_members) in zip(
            first[num_parts - len(second) :], reversed(second)
        ):
            subsets.append((total + other_total, members + other_members))
        subsets.sort(key=lambda subset: -subset[0])
        spread = subsets[0][0] - (subsets[-1][0] if len(subsets) == num_parts else 0)
        heappush(heap, (-spread, tie_breaker, subsets))
    part_indices = np.zeros(len(weights), np.int32)
    for part, (_, members) in enumerate(heap[0][2] if heap else ()):
        part_indices[members] = part
    return part_indices


def _balance_shards(
    weights_df: DataFrame, num_shards: int, block_size: int, level: int = 0
) -> DataFrame:
    """Assign a ``shard`` to each ``item``. An item's weight is the sum over its rows."""

    def partition_block(block: pa.Table) -> pa.Table:
        sorted_block = block.sort_by("item")
        return sorted_block.append_column(
            "shard",
            [partition_by_differencing(sorted_block["weight"].to_pylist(), num_shards)],
        )

    def partition_each_block(df: DataFrame) -> DataFrame:
        return df.groupBy("block").applyInArrow(
            partition_block, "item long, weight long, block long, shard int"
        )

    items = stage(weights_df.groupBy("item").agg(F.sum("weight").alias("weight")))
    num_blocks = math.ceil(items.metrics["row_count"] / block_size)
    if num_blocks <= _FINAL_BLOCKS:
        return partition_each_block(items.rows.selectExpr("*", "0L AS block")).select(
            "item", "shard"
        )

    blocks_df = items.rows.selectExpr(
        "*", f"pmod(xxhash64(item, {level}), {num_blocks}) AS block"
    )
    unbundled_df = blocks_df.filter(F.col("block") < _LOOSE_BLOCKS).selectExpr(
        "item", "weight", "item AS bundle"
    )
    bundled_df = partition_each_block(
        blocks_df.filter(F.col("block") >= _LOOSE_BLOCKS)
    ).selectExpr("item", "weight", f"xxhash64({level}, block, shard) AS bundle")
    members_df = stage(unbundled_df.unionByName(bundled_df)).rows
    bundle_shards_df = _balance_shards(
        members_df.selectExpr("bundle AS item", "weight"),
        num_shards,
        block_size,
        level + 1,
    )
    return lookup(members_df, bundle_shards_df, {"bundle": "item"}, "inner").select(
        "item", "shard"
    )
