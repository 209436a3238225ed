"""Tests for the error bounds of estimates and the accuracy of record linkage on held-out rows."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations
from operator import eq

import pyarrow.parquet as pq
import pytest

from rowferry.operators import linkage, sketches
from rowferry.operators.keys import find_minimal_keys
from rowferry.operators.pairs import align
from rowferry.plans.repair import trace_rekeyed_rows
from rowferry.queries import profiling, scalars, validation
from rowferry.queries.tables import load_employee_pair, read_table
from tests.helpers import to_multiset, table


def _read_columns(data_dir, table_name) -> dict:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()


def _assert_is_quantile(sorted_values, value, fraction):
    assert value in sorted_values
    assert bisect_left(sorted_values, value) <= (fraction + 0.005) * len(sorted_values)
    assert bisect_right(sorted_values, value) >= (fraction - 0.005) * len(sorted_values)


def test_key_overlap_is_within_tolerance_above_sketch_capacity(spark):
    def build_sketches(start, end):
        return sketches.build_key_sketches(spark.range(start, end), ["id"])

    overlap = sketches.estimate_key_overlap(
        build_sketches(0, 2_000_000), build_sketches(500_000, 2_100_000)
    ).first()
    assert list(overlap) == pytest.approx(
        [2_000_000, 1_600_000, 2_100_000, 500_000, 100_000], abs=10_500
    )
    reordered = sketches.build_key_sketches(spark.range(1_999_999, -1, -1, 3), ["id"])
    full_overlap = sketches.estimate_key_overlap(
        build_sketches(0, 2_000_000), reordered
    ).first()
    assert (full_overlap.only_in_source, full_overlap.only_in_target) == (0, 0)


def test_key_overlap_is_exact_at_low_cardinality(spark, odd_dir):
    source, target = (
        set(_read_columns(odd_dir, f"employee_{s}")["empno"]) - {None}
        for s in ("source", "target")
    )
    expected = map(
        len, (source, target, source | target, source - target, target - source)
    )
    assert to_multiset(profiling.approx_key_overlap(spark, odd_dir)) == to_multiset(
        [expected]
    )


def test_approx_distinct_counts_are_within_tolerance(spark, odd_dir):
    columns = _read_columns(odd_dir, "member_feed")
    column_stats = {
        row.column_name: row
        for row in profiling.approx_column_distincts(spark, odd_dir).collect()
    }
    for name, values in columns.items():
        assert column_stats[name][1:3] == (
            len(values),
            len(values) - values.count(None),
        )
        assert column_stats[name].approx_distinct == pytest.approx(
            len(set(values) - {None}), rel=0.03
        )


def test_approx_quantiles_are_within_tolerance(spark, sample_dir):
    rows = profiling.approx_quantile_drift(spark, sample_dir).collect()
    assert len(rows) == 20
    for row in rows:
        assert row.drift == row.target_value - row.source_value
        for side in ("source", "target"):
            values = sorted(
                v
                for v in _read_columns(sample_dir, f"employee_{side}")[row.field]
                if v is not None
            )
            _assert_is_quantile(values, row[f"{side}_value"], row.pct / 100)


@pytest.mark.parametrize(
    "ids",
    [[7], [n**3 for n in range(900)] + [1000] * 500, [2**62 + n for n in range(500)]],
    ids=["one row", "uneven", "beyond doubles"],
)
def test_read_splits(spark, ids):
    splits = sorted(
        sketches.compute_read_splits(
            table(spark, "id bigint", zip(ids)), "id", 16
        ).collect()
    )
    ids = sorted(ids)
    assert [split.split_no for split in splits] == list(range(1, 17))
    assert [None] + [s.upper_bound for s in splits] == [
        s.lower_bound for s in splits
    ] + [None]
    for split in splits[:-1]:
        _assert_is_quantile(ids, split.upper_bound, split.split_no / 16)
        assert sum(s.row_count for s in splits[: split.split_no]) == bisect_right(
            ids, split.upper_bound
        )
    assert sum(split.row_count for split in splits) == len(ids)


def test_finds_heavy_hitters_among_many_rare_keys(spark):
    key_expr = """CASE WHEN id < 70000 THEN NULL WHEN id < 72000 THEN ''
        WHEN id < 72990 THEN 'x' ELSE string(id) END"""
    heavy_hitters_df = sketches.find_heavy_hitters(
        spark.range(200_000).selectExpr(f"{key_expr} AS k"), ["k"], share=0.01
    )
    counts = {row.key_value: row.approx_rows for row in heavy_hitters_df.collect()}
    assert counts == pytest.approx({None: 70_000, "": 2000}, abs=200)


def test_random_values_are_uniform_and_deterministic(spark, odd_dir):
    rows = sorted(scalars.random_values(spark, odd_dir).collect())
    values = [row.random_value for row in rows]
    row_count = len(rows)
    histogram = Counter(int(value * 10) for value in values)
    assert histogram.keys() == set(range(10))
    assert all(
        abs(bin_count - row_count / 10) <= 2 * row_count**0.5
        for bin_count in histogram.values()
    )
    assert abs(statistics.correlation(range(row_count), values)) < 5 / row_count**0.5
    assert sorted(scalars.random_values(spark, odd_dir).collect()) == rows


def test_links_rekeyed_rows_accurately_on_held_out_keys(spark, sample_dir, warehouse):
    links = trace_rekeyed_rows(
        warehouse, load_employee_pair(spark, sample_dir), "endswith(key, '7')", "r"
    )
    report = warehouse.read("row_link_accuracy").first()
    assert report.anchors > 20
    assert report.accuracy >= 0.95
    assert links.filter(
        "score NOT BETWEEN 0 AND 1 OR (score IS NULL) != (source_key IS NULL)"
    ).isEmpty()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_linkage_matches_brute_force_comparison(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def read_uniquely_keyed_rows(side):
        columns = _read_columns(data_dir, f"employee_{side}")
        rows = set(
            zip(columns.pop("empno"), zip(*(columns[name] for name in sorted(columns))))
        )
        key_counts = Counter(key for key, _ in rows)
        return {
            key: cells
            for key, cells in rows
            if key is not None and key_counts[key] == 1
        }

    source = read_uniquely_keyed_rows("source")
    target = read_uniquely_keyed_rows("target")
    matches = validation.match_rekeyed_rows(spark, data_dir).collect()
    assert sorted(row.target_empno for row in matches) == sorted(target)
    for row in matches:
        agreement_counts = {
            key: sum(map(eq, cells, target[row.target_empno]))
            for key, cells in source.items()
        }
        if max(agreement_counts.values()) >= 11:
            assert agreement_counts[row.source_empno] >= 11
        assert row.source_empno is None or agreement_counts[row.source_empno] >= 8


def test_finds_near_matches_when_all_blocks_are_oversized(spark):
    rng, num_columns = random.Random(2), 13
    source = [(n, *rng.choices([None, 0, 1], k=num_columns)) for n in range(2500)]
    target = [(-n - 1, *rng.choices([5, 6], k=num_columns)) for n in range(20)]
    for row in source[:150]:
        changed_indices = rng.sample(range(1, num_columns + 1), 2)
        target.append(
            (
                row[0] + 10_000,
                *(
                    9 if n in changed_indices else row[n]
                    for n in range(1, num_columns + 1)
                ),
            )
        )
    schema = ", ".join(f"c{n} int" for n in range(num_columns + 1))
    records = linkage.get_uniquely_keyed_records(
        align(table(spark, schema, source), table(spark, schema, target), ["c0"])
    )

    links = {
        row.target_key: row.source_key
        for row in linkage.link_records(
            records, linkage.estimate_match_probabilities(records)
        ).collect()
    }

    for key, *cells in target:
        if key < 0:
            assert links[key] is None
        else:
            assert (
                sum(a == b for a, b in zip(cells, source[links[key]][1:]))
                == num_columns - 2
            )


@pytest.mark.parametrize("lookalikes", [8, 9, 500])
def test_links_are_independent_of_block_size(spark, lookalikes):
    schema = "key int, cells array<bigint>"
    source = [(n, [0] * 11 + [n, n]) for n in range(lookalikes)]
    target = [
        (1, [7, 7] + [0] * 9 + [5, 5]),
        (2, [7, 0, 0, 7, 0, 0, 7] + [0] * 4 + [5, 5]),
        (3, [0] * 11 + [-1, -1]),
    ]
    records = linkage.LinkageRecords(
        table(spark, schema, source), table(spark, schema, target), 13, 1000
    )
    links = linkage.link_records(
        records, [linkage.ColumnMatchProbabilities(0.9, 0.01)] * 13
    )
    assert to_multiset(links.drop("score")) == to_multiset([(1, 5), (2, 5), (3, 0)])


@pytest.mark.parametrize("crowds_meet_directly", [True, False])
@pytest.mark.parametrize("lookalikes", [8, 9, 500])
def test_links_rows_with_up_to_five_of_thirteen_columns_changed(
    spark, monkeypatch, lookalikes, crowds_meet_directly
):
    if not crowds_meet_directly:
        monkeypatch.setattr(linkage, "_break_even", lambda *_: 0)
    schema = "key int, cells array<bigint>"
    source = [(n, [0] * 11 + [n, n]) for n in range(lookalikes)]
    changes = [(0, 3, 5), (0, 1, 3, 5), (0, 1, 2, 3, 5), (0, 1, 2, 3, 5, 6)]
    target = [
        (
            len(indices),
            [-1 if n in indices else cell for n, cell in enumerate(source[5][1])],
        )
        for indices in changes
    ]
    records = linkage.LinkageRecords(
        table(spark, schema, source), table(spark, schema, target), 13, 1000
    )
    links = linkage.link_records(
        records, [linkage.ColumnMatchProbabilities(0.9, 0.01)] * 13
    )
    assert to_multiset(links.drop("score")) == to_multiset(
        [(3, 5), (4, 5), (5, 5), (6, None)]
    )


def test_distant_links_in_oversized_blocks_match_brute_force_scoring(spark):
    rng = random.Random(3)
    cardinalities = [2, 2, 2, 2, 9, 9, 30, 30]
    probabilities = [
        linkage.ColumnMatchProbabilities(0.7 + n / 100, 1 / count)
        for n, count in enumerate(cardinalities)
    ]
    source, target = (
        [(key, [rng.randrange(count) for count in cardinalities]) for key in range(400)]
        for _ in range(2)
    )
    for _, cells in source[::2] + target[::2]:
        cells[:5] = [0] * 5

    def score_pair(cells, target_cells):
        agreements = list(map(eq, cells, target_cells))
        match_weight = sum(
            p.agreement_weight if agrees else p.disagreement_weight
            for agrees, p in zip(agreements, probabilities)
        )
        return max(agreements.count(False), 2), math.log(len(source)) - match_weight

    best_matches = {
        key: min(
            (*score_pair(cells, target_cells), source_key)
            for source_key, cells in source
        )
        for key, target_cells in target
    }
    assert {(3, True), (3, False), (2, False)} <= {
        (distance, neg_log_odds < 0)
        for distance, neg_log_odds, _ in best_matches.values()
    }
    schema = "key int, cells array<bigint>"
    records = linkage.LinkageRecords(
        table(spark, schema, source), table(spark, schema, target), 8, len(source)
    )
    assert to_multiset(
        linkage.link_records(records, probabilities).drop("score")
    ) == to_multiset(
        (
            key,
            source_key if distance == 2 or distance == 3 and neg_log_odds < 0 else None,
        )
        for key, (distance, neg_log_odds, source_key) in best_matches.items()
    )


def test_links_distant_rows_in_wide_table(spark):
    schema = "key int, cells array<bigint>"
    source = table(spark, schema, [(n, [0] * 38 + [n, n]) for n in range(20)])
    target = table(
        spark, schema, [(n, [-1] * n + [0] * (38 - n) + [5, 5]) for n in (15, 16)]
    )
    links = linkage.link_records(
        linkage.LinkageRecords(source, target, 40, 20),
        [linkage.ColumnMatchProbabilities(0.9, 0.01)] * 40,
    )
    assert to_multiset(links.drop("score")) == to_multiset([(15, 5), (16, None)])


def test_minimal_keys_match_brute_force_search_over_employee_columns(spark, sample_dir):
    employees_df = read_table(spark, sample_dir, "employee_source")
    columns = sorted(employees_df.columns)
    distinct_rows = set(to_multiset(employees_df.select(*columns)))
    expected = []
    for size in range(1, len(columns) + 1):
        for candidate in map(set, combinations(range(len(columns)), size)):
            if not any(key <= candidate for key in expected):
                if len(
                    {tuple(row[n] for n in candidate) for row in distinct_rows}
                ) == len(distinct_rows):
                    expected.append(candidate)
    assert len(columns) == 14 and expected
    assert to_multiset(
        find_minimal_keys(employees_df, columns).select("key_columns")
    ) == to_multiset((",".join(columns[n] for n in sorted(key)),) for key in expected)
