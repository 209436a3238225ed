"""Tests for exact and near-duplicate detection against brute-force references."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import queries, queries_sql
from rowferry.llm.components import find_connected_components
from rowferry.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_candidate_ids,
)
from rowferry.llm.golomb import golomb_decode, golomb_encode
from rowferry.llm.minhash import SimilarityConfig
from rowferry.llm.near_dedup import find_near_duplicates
from rowferry.llm.open_buckets import UnresolvedBuckets
from rowferry.sources.scratch import stage
from tests.helpers import assert_matches_sql, to_multiset, session_settings, table
from tests.llm.corpus import make_edge_case_rows, documents, generate_text


def test_exact_duplicate_groups_match_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, corpus_dir),
        corpus_dir,
        queries_sql.EXACT_DUPLICATE_GROUPS,
    )


def test_near_duplicate_groups_match_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, corpus_dir),
        corpus_dir,
        queries_sql.NEAR_DUPLICATE_GROUPS,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**60), min_size=1))
def test_golomb_round_trip(values):
    assert golomb_decode(golomb_encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_encoded_size_is_near_optimal():
    values = np.unique(np.random.default_rng(1).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb_encode(values)) / len(values) < 11.7


def test_candidate_ids_have_few_false_positives(spark):
    digests_df = spark.range(0, 20_000, 1, 5).selectExpr(
        "id AS doc_id", "unhex(sha2(string(id % 19900), 256)) AS digest"
    )
    candidate_ids = {
        row.doc_id for row in find_candidate_ids(stage(digests_df), 10, 1000).collect()
    }
    assert {*range(100), *range(19_900, 20_000)} <= candidate_ids and len(
        candidate_ids
    ) < 250


@pytest.mark.parametrize("spare_bits", [0, 10])
def test_exact_duplicates_compare_whitespace_normalized_bytes(spark, spare_bits):
    hot_rows = [
        (n, "one" + " \t\n"[n % 3] * (1 + n % 2) + "text") for n in range(100, 400)
    ]
    rows = [
        *make_edge_case_rows(),
        *hot_rows,
        (400, " one text"),
        (401, "One text"),
        (None, "a"),
        (-5, "other"),
    ]
    normalized = [(n, re.sub(r"[ \t-\r]+", " ", text or "")) for n, text in rows]
    expected = []
    for text in {text for _, text in normalized}:
        ids = sorted(
            (n for n, doc_text in normalized if doc_text == text),
            key=lambda n: (n is None, n),
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (n, ids[0], len(ids), index == 0, digest) for index, n in enumerate(ids)
        ]
    assert to_multiset(
        find_exact_duplicates(documents(spark, rows, 5), spare_bits=spare_bits)
    ) == to_multiset(expected)


def test_drop_exact_duplicates_without_broadcast_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr("rowferry.llm.selection.MOST_BROADCAST_IDS", -1)
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, ""), (None, "b")]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_exact_duplicates(docs_df)
        assert deduped_df.columns == docs_df.columns
        assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
            [(1, "a"), (3, None), (None, "b")]
        )


def test_drops_duplicates_that_share_an_id_with_a_retained_row(spark):
    rows = [
        (1, "a b"),
        (None, "a b"),
        (None, "c"),
        (2, "a\tb"),
        (2, "d e"),
        (2, "d  e"),
        (3, None),
        (3, ""),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "map(1, 2) AS row", "1 AS text_sha256", "2 AS `a.b`"
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, "a b"), (None, "c"), (2, "d  e"), (3, None)]
    )


def test_empty_tables_have_no_duplicates(spark):
    assert not find_exact_duplicates(documents(spark, [])).collect()
    assert not find_near_duplicates(documents(spark, [])).collect()


def brute_force_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_connected_components_of_paths_stars_and_random_graphs(spark):
    rng = random.Random(8)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((399, n) for n in range(300, 400)),
        (-1, -2),
        (-2, -1),
    ]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(300)]
    expected = [
        (node, root)
        for node, root in brute_force_components(edges).items()
        if node != root
    ]
    assert to_multiset(
        find_connected_components(table(spark, "a long, b long", edges)).rows
    ) == to_multiset(expected)


def test_minhash_signatures_estimate_jaccard_similarity():
    config = SimilarityConfig(shingle_words=1)
    words = [f"w{n}" for n in range(1000)]
    signature_rows = config.sign(
        pa.array([" ".join(words[:size]) for size in (1000, 800, 300)])
    ).to_pylist()
    base, high_overlap, low_overlap = (
        np.frombuffer(row["signature"], "<u2") for row in signature_rows
    )
    assert [
        np.mean(base == high_overlap),
        np.mean(base == low_overlap),
    ] == pytest.approx([0.8, 0.3], abs=0.1)


def brute_force_near_duplicates(rows, width):
    def get_shingles(text):
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return (
            {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )

    shingle_sets = [(n, get_shingles(text)) for n, text in rows]
    comparable = [
        (n, shingles) for n, shingles in shingle_sets if n is not None and shingles
    ]
    roots = brute_force_components(
        (n, m)
        for (n, left), (m, right) in combinations(comparable, 2)
        if 5 * len(left & right) >= 4 * len(left | right)
    )
    return [
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def make_near_threshold_rows(width):
    rng = random.Random(9)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = f"edit{rng.random()}"
        return " ".join(words)

    duplicated, borderline, shared_prefix = (generate_text(rng, 100) for _ in range(3))
    numbered_words = [f"n{n}" for n in range(400)]
    texts = (
        [duplicated] * 40
        + [duplicated.upper()]
        + [replace_random_words(duplicated, 1) for _ in range(40)]
    )
    texts += [
        replace_random_words(borderline, rng.randint(1, 20 // width))
        for _ in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 60))}" for _ in range(60)
    ]
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 160, 8)
    ]
    texts += [
        " ".join(numbered_words[300 : 300 + size + width - 1]) for size in (50, 40, 31)
    ]
    return [
        *make_edge_case_rows(),
        (60, "A"),
        (61, "other"),
        *zip(rng.sample(range(100, 1000), len(texts)), texts),
    ]


@pytest.mark.parametrize(("width", "block_size"), [(2, 8), (5, 256)])
def test_near_duplicates_around_similarity_threshold(spark, width, block_size):
    rows = make_near_threshold_rows(width)
    result_df = find_near_duplicates(
        documents(spark, rows),
        SimilarityConfig(shingle_words=width),
        block_size=block_size,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_near_duplicates(rows, width)
    )


def test_near_duplicates_with_salted_joins(spark, monkeypatch):
    monkeypatch.setattr("rowferry.llm.selection.FEW_ROWS", -1)
    monkeypatch.setattr("rowferry.llm.selection.MOST_BROADCAST_IDS", -1)
    monkeypatch.setattr("rowferry.llm.skew.SMALLEST_PIECE", 1)
    monkeypatch.setattr("rowferry.llm.skew._PIECES_PER_PARTITION", 100)
    rows = make_near_threshold_rows(2)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_near_duplicates(
            documents(spark, rows), SimilarityConfig(shingle_words=2), block_size=2
        )
        assert to_multiset(result_df) == to_multiset(
            brute_force_near_duplicates(rows, 2)
        )


def test_large_groups_are_resolved_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(15)
    pair_counts = []
    original_blocks = UnresolvedBuckets._blocks
    original_words = generate_text(rng, 200).split()
    shared_prefix = generate_text(rng, 100)

    def make_variant() -> str:
        edit_indices = rng.sample(range(200), 3)
        return " ".join(
            f"edit{rng.random()}" if n in edit_indices else word
            for n, word in enumerate(original_words)
        )

    def spy_blocks(self, members, layouts):
        bucket_sizes = (
            members.join(layouts.rows, "bucket").groupBy("bucket").count().collect()
        )
        pair_counts.append(sum(size * (size - 1) // 2 for _, size in bucket_sizes))
        return original_blocks(self, members, layouts)

    # The variants are near duplicates of the original, which has the highest id, but mostly not of each other.
    texts = [f"{shared_prefix} {generate_text(rng, 50)}" for _ in range(400)] + [
        make_variant() for _ in range(400)
    ]
    rows = list(enumerate([*texts, " ".join(original_words)]))
    monkeypatch.setattr(UnresolvedBuckets, "_blocks", spy_blocks)
    result_df = find_near_duplicates(documents(spark, rows), block_size=1).select(
        "doc_id", "component_id"
    )
    assert to_multiset(result_df) == to_multiset((n, min(n, 400)) for n, _ in rows)
    assert pair_counts[0] < len(rows)
