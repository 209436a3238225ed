"""Tests for assigning documents to shards of nearly equal byte size."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from rowferry.llm import queries
from rowferry.llm.sharding import assign_shards, partition_by_differencing, write_shards
from tests.helpers import to_multiset
from tests.llm.corpus import make_edge_case_rows, documents


def check_shards_and_get_sizes(assignments, rows):
    """Check sizes, checksums, slots and co-location of identical texts, then return the sorted shard sizes in bytes."""
    contents = [(n, (text or "").encode()) for n, text in rows]
    assert to_multiset(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == to_multiset(
        (n, len(content) + 8, zlib.crc32(content)) for n, content in contents
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return sorted(sum(row.size for row in shard_rows) for shard_rows in shards.values())


def test_shard_sizes_match_reference_karmarkar_karp(spark):
    rng = random.Random(16)
    rows = [(n, f"{n} " + "x" * rng.randrange(50_000)) for n in range(60)]
    rows += [(100 + n, text) for n, text in rows[:9]]
    weights = Counter()
    for _, text in rows:
        weights[text] += len(text) + 8
    partitions = [[0, 0, 0, 0, weight] for weight in weights.values()]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda totals: totals[-1] - totals[0]
        )
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    assert (
        check_shards_and_get_sizes(
            assign_shards(documents(spark, rows), 5).collect(), rows
        )
        == partitions[0]
    )


def test_differencing_on_textbook_example():
    weights = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_by_differencing(weights, 2), weights)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(partition_by_differencing(weights, 3), weights)) == [
        8,
        11,
        11,
    ]
    assert (
        sorted(partition_by_differencing(weights, 9)) == [0, 1, 2, 3, 4]
        and not partition_by_differencing(weights, 1).any()
    )


def test_differencing_balances_better_than_greedy_assignment():
    weights = sorted(
        np.random.default_rng(13).integers(1, 10**9, 1000).tolist(), reverse=True
    )
    greedy_totals = np.zeros(8, int)
    for weight in weights:
        greedy_totals[greedy_totals.argmin()] += weight
    assert (
        np.ptp(np.bincount(partition_by_differencing(weights, 8), weights))
        < np.ptp(greedy_totals) / 10
    )


def test_sample_shards_are_balanced(spark, corpus_dir, sample_texts):
    assignments = queries.balanced_shards(spark, corpus_dir).collect()
    sizes = check_shards_and_get_sizes(assignments, sample_texts.items())
    assert {(row.shard, row.law, row.grown_shard) for row in assignments} == {
        (n, "bytes", None) for n in range(24)
    }
    assert sizes[-1] < 1.002 * sizes[0]


def test_multilevel_bundling_balances_a_large_duplicate_group(spark):
    rng = random.Random(14)
    rows = [
        (n, "copy" * 20 if n % 3 == 0 else f"{n} " * rng.randint(1, 60))
        for n in range(6000)
    ]
    assignments_df = assign_shards(documents(spark, rows), 4, groups_per_bundle=12)
    sizes = check_shards_and_get_sizes(assignments_df.collect(), rows)
    assert len(sizes) == 4 and sizes[-1] < 1.002 * sizes[0]
    assert to_multiset(assignments_df) == to_multiset(
        assign_shards(documents(spark, rows[::-1], 7), 4, groups_per_bundle=12)
    )


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    path = str(tmp_path / "shards")
    assignments_df = assign_shards(docs_df, 3)
    assert (
        len(check_shards_and_get_sizes(assignments_df.collect(), make_edge_case_rows()))
        == 3
    )
    write_shards(docs_df, assignments_df, path)
    written_df = spark.read.parquet(path)
    assert to_multiset(written_df.select("doc_id", "text")) == to_multiset(
        (n, text or "") for n, text in make_edge_case_rows()
    )
    assert to_multiset(written_df.select("doc_id", "shard", "slot")) == to_multiset(
        assignments_df.select("doc_id", "shard", "slot")
    )


def test_empty_table_has_no_shards(spark):
    assert not assign_shards(documents(spark, []), 24).collect()
