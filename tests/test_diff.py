"""Tests for aligning and diffing source and target tables."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rowferry.functions.fingerprints import row_hash
from rowferry.operators import checksums, diff
from rowferry.operators.causes import classify_mismatches
from rowferry.operators.key_filters import KeyFilter
from rowferry.operators.pairs import align
from rowferry.operators.rows import repeat_rows
from rowferry.queries import comparison, comparison_sql
from rowferry.queries.tables import employees
from rowferry.sources.scratch import stage
from tests.helpers import (
    NO_BROADCAST_CONF,
    to_multiset,
    run_sql,
    session_settings,
    get_shuffle_row_counts,
    table,
)


@pytest.mark.parametrize(
    ("source_type", "target_type", "equal", "unequal"),
    [
        ("smallint", "bigint", (1, 1), (1, 2**40)),
        ("decimal(9,2)", "int", (Decimal("1.00"), 1), (Decimal("1.01"), 1)),
        (
            "decimal(38,0)",
            "decimal(38,10)",
            (Decimal(100), Decimal(100)),
            (Decimal(1), Decimal("1.1")),
        ),
        ("float", "decimal(5,1)", (0.1, Decimal("0.1")), (0.25, Decimal("0.2"))),
        ("double", "double", (float("nan"), float("nan")), (float("nan"), None)),
        ("double", "double", (0.0, -0.0), (0.0, 1e-300)),
        (
            "date",
            "timestamp_ntz",
            (date(2020, 1, 1), datetime(2020, 1, 1)),
            (date(2020, 1, 1), datetime(2020, 1, 1, 1)),
        ),
        ("string", "int", ("7", 7), ("07", 7)),
        ("array<int>", "array<int>", ([None, 1], [None, 1]), ([None, 1], [1, None])),
        (
            "map<int,int>",
            "map<int,int>",
            ([(1, 2), (3, 4)], [(3, 4), (1, 2)]),
            ([(1, 2)], [(1, 3)]),
        ),
    ],
)
def test_compares_values_across_types(spark, source_type, target_type, equal, unequal):
    source = table(spark, f"k int, v {source_type}", [(1, equal[0]), (2, unequal[0])])
    target = table(
        spark, f"V {target_type}, K bigint", [(equal[1], 1), (unequal[1], 2)]
    )
    assert to_multiset(
        diff.count_differences(align(source, target, ["k"]))
    ) == to_multiset([(2, "changed", 1)])


def test_align_rejects_unknown_and_unmatched_columns(spark):
    source = table(spark, "k int, a int, old int", [])
    target = table(spark, "k int, a int", [])
    assert align(source, target, ["K"], exclude=[" OLD ", "k"]).columns == ["k", "a"]
    with pytest.raises(ValueError, match="only one side"):
        align(source, target, ["k"])
    for options in (
        {"keys": ["id"]},
        {"include": ["b"]},
        {"exclude": ["old", "older"]},
    ):
        with pytest.raises(ValueError, match="unknown columns"):
            align(source, target, **options)


def test_supports_special_characters_in_column_names(spark):
    columns = ["a.b", "RE/CE `x`", "status"]
    source = table(spark, "k int, v string, s string", [(1, "x", "s")]).toDF(*columns)
    target = table(spark, "k int, v string, s string", [(1, "y", "s")]).toDF(*columns)
    assert to_multiset(diff.field_diffs(align(source, target, ["A.B"]))) == to_multiset(
        [(1, "re/ce `x`", "x", "y")]
    )


def test_diffs_tables_with_only_key_columns(spark):
    pair = align(
        table(spark, "k int", [(1,), (2,), (None,)]),
        table(spark, "k int", [(2,), (2,)]),
        ["k"],
    )
    diff_df = diff.diff_tables(pair).select("diff_status", "k")
    assert to_multiset(diff_df) == to_multiset(
        [("missing_in_target", 1), ("missing_in_target", None)]
    )
    assert to_multiset(diff.missing_in_target(pair)) == to_multiset([(1,), (None,)])
    assert diff.missing_in_source(pair).isEmpty()


def test_keyless_diff_compares_duplicate_counts_only_in_multiset_mode(spark):
    pair = align(
        table(spark, "v int", [(1,)] * 3 + [(None,)] * 2), table(spark, "v int", [(1,)])
    )
    missing_row = ("missing_in_target", None)
    assert to_multiset(
        diff.diff_tables(pair).select("diff_status", "source_row.v")
    ) == to_multiset([missing_row] * 2)
    assert to_multiset(diff.keyless_diff(pair, multiset=True)) == to_multiset(
        [missing_row, ("missing_in_target", 1)] * 2
    )
    assert to_multiset(diff.diff_summary(pair)) == to_multiset([(5, 1, 2, 0, 0, True)])


def test_swapping_sides_swaps_missing_counts_and_preserves_changed_count(
    spark, odd_dir
):
    source, target = employees(spark, odd_dir)
    summary = diff.diff_summary(align(source, target, ["empno"])).first()
    swapped_summary = diff.diff_summary(align(target, source, ["empno"])).first()
    assert (summary.missing_in_target, summary.missing_in_source, summary.changed) == (
        swapped_summary.missing_in_source,
        swapped_summary.missing_in_target,
        swapped_summary.changed,
    )


def test_tiled_join_on_duplicate_keys_matches_reference_sql(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(diff, "_ROWS_PER_TILE_SIDE", 3)
    assert (
        to_multiset(comparison.diff_tables(spark, odd_dir))
        == run_sql(odd_dir, comparison_sql.DIFF_TABLES)[1]
    )


def test_counts_and_classifies_billions_of_pairs_without_materializing_them(spark):
    row_count = 60_000
    source = spark.range(row_count).selectExpr(
        "0 AS k", "format_string('name%06d', id) AS v"
    )
    pair = align(source, source.selectExpr("k", "upper(v) AS v"), ["k"])
    assert diff.diff_summary(pair).first().changed == row_count**2
    assert to_multiset(classify_mismatches(pair)) == to_multiset(
        [("v", "case", row_count, 1), ("v", "other", row_count**2 - row_count, 1)]
    )


def test_repeat_rows_expands_large_counts_in_chunks(spark):
    repeated_df = repeat_rows(
        table(spark, "v int, n bigint", [(1, 250_001), (2, 100_000), (3, 1)]), "n"
    )
    assert to_multiset(repeated_df.groupBy("v").count()) == to_multiset(
        [(1, 250_001), (2, 100_000), (3, 1)]
    )


@pytest.mark.parametrize(
    ("mode", "distinct"), [("fast", 7), ("portable", 7), ("legacy", 5)]
)
def test_row_hash_distinguishes_column_boundaries_and_nulls_except_in_legacy_mode(
    spark, mode, distinct
):
    values = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("NULL", "a"),
        ("a|", "b"),
        ("a", "|b"),
        ("~", "a"),
    ]
    df = table(spark, "x string, y string", values)
    assert len(to_multiset(df.select(row_hash(df, mode=mode)))) == distinct


def test_fingerprints_match_exactly_when_hashed_columns_match(spark, odd_dir):
    hashed_columns = ", ".join(
        name for name in comparison_sql.COLUMNS if name != "phoneno"
    )
    reference_sql = f"""{comparison_sql.WITH_EMPLOYEES}
        SELECT empno, lastname, birthdate, count(*) FROM sides GROUP BY {hashed_columns}"""
    grouped = comparison.row_fingerprints(spark, odd_dir).groupBy(
        "fingerprint", "empno", "lastname", "birthdate"
    )
    assert (
        to_multiset(grouped.count().drop("fingerprint"))
        == run_sql(odd_dir, reference_sql)[1]
    )


def test_legacy_checksums_sum_hashes_of_pipe_delimited_rows(spark, odd_dir):
    expected = []
    for side in ("source", "target"):
        rows = pq.read_table(f"{odd_dir}/employee_{side}.parquet").to_pylist()
        serialized_rows = [
            ("|".join("NULL" if v is None else str(v) for v in row.values()),)
            for row in rows
        ]
        checksum = (
            table(spark, "text string", serialized_rows)
            .selectExpr("sum(hash(text))")
            .first()[0]
        )
        expected.append((side, len(rows), str(checksum)))
    assert to_multiset(comparison.legacy_checksums(spark, odd_dir)) == to_multiset(
        expected
    )


def test_key_sampling_produces_no_false_positives(spark):
    source = spark.range(20_000).selectExpr("id DIV 2 AS k", "id AS v")
    sample = checksums.sample_keys(
        align(source, source.repartition(3), ["k"]), fraction=0.1
    )
    ((result, key_count),) = to_multiset(
        checksums.compare_keys(sample).drop("k")
    ).items()
    assert result == ("match", 2, 2)
    assert abs(key_count - 1000) < 150


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/employee_source.parquet")
    pair = align(df, df, ["empno"], predicate="where edlevel > 12", include=["salary"])
    plan = diff.diff_summary(pair)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(edlevel,12)" in plan
    assert "lastname" not in plan


def test_shuffles_few_matching_rows_when_broadcast_is_disabled(spark):
    key_exprs = "nullif(id DIV 7, 0) AS a", "string(id % 7) AS b"
    source = spark.range(50_000).selectExpr(*key_exprs, "md5(string(id)) AS wide")
    target = source.selectExpr("a", "b", "IF(a % 100 = 1, 'changed', wide) AS wide")
    pair = align(source, target, ["a", "b"])
    expected = to_multiset(diff.diff_tables(pair).collect())
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            to_multiset(diff.diff_tables(pair).collect()) == expected
            and expected.total() == 504 + 14
        )
        assert (
            1022
            <= max(
                get_shuffle_row_counts(
                    diff.get_suspect_rows(pair, diff.compute_key_stats(pair)), "wide"
                )
            )
            < 1022 + 1000
        )


def test_key_filter_accepts_keys_that_compare_equal(spark):
    def make_keys_df(text, number):
        return spark.sql(
            f"SELECT '{text}' COLLATE UTF8_LCASE AS `a.b`, double('{number}') AS block, int(NULL) AS c"
        )

    key_filter = KeyFilter.of(stage(make_keys_df("x", "0.0")), ["a.b", "block", "c"])
    assert (
        key_filter.passed(make_keys_df("X", "-0.0")).count(),
        key_filter.stopped(make_keys_df("x", "1")).count(),
    ) == (1, 1)
