"""Tests for lookup joins and window functions, with a focus on skewed keys."""

import random

import pytest
from pyspark.errors import PySparkException

from rowferry.functions.fragments import literal
from rowferry.operators import joins, windows
from rowferry.operators.grouping import aggregate
from tests.helpers import to_multiset, get_final_plan, session_settings, table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where groups 0 and null each hold about a third of the rows; ``t`` has ties and nulls."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, None, rng.randrange(200)]),
            rng.choice([None, *range(60)]),
            n,
            rng.choice([None, -3, n]),
        )
        for n in range(1500)
    ]
    return table(spark, "g int, t int, id int, v bigint", rows)


@pytest.mark.parametrize("by", [["g"], []])
@pytest.mark.parametrize(
    ("frame", "between"),
    [
        ("through", "UNBOUNDED PRECEDING AND CURRENT ROW"),
        ("before", "UNBOUNDED PRECEDING AND 1 PRECEDING"),
        ("after", "1 FOLLOWING AND UNBOUNDED FOLLOWING"),
    ],
)
def test_running_totals_match_native_window_functions(skewed, by, frame, between):
    agg_funcs = ("sum", "min", "max")
    window = (
        f"OVER ({'PARTITION BY g' if by else ''} ORDER BY t, id ROWS BETWEEN {between})"
    )
    result_df = windows.add_running_totals(
        skewed, by, ["t", "id"], frame, **{func: (func, "v") for func in agg_funcs}
    )
    assert to_multiset(result_df) == to_multiset(
        skewed.selectExpr("*", *(f"{func}(v) {window}" for func in agg_funcs))
    )


def test_rank_and_next_greater_value_match_native_window_functions(skewed):
    ranked_df = skewed.selectExpr("*", "rank() OVER (PARTITION BY g ORDER BY t) AS r")
    assert to_multiset(
        windows.rank_within_group(skewed, ["g"], ["t"], into="r")
    ) == to_multiset(ranked_df)
    assert to_multiset(windows.keep_first_ranked(skewed, ["g"], ["t"])) == to_multiset(
        ranked_df.filter("r = 1").drop("r")
    )
    non_null_df = skewed.filter("t IS NOT NULL")
    next_value_expr = "min(t) OVER (PARTITION BY g ORDER BY t RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    assert to_multiset(
        windows.add_next_greater_value(non_null_df, ["g"], "t", into="n")
    ) == to_multiset(non_null_df.selectExpr("*", next_value_expr))


def test_splits_only_skewed_groups_into_balanced_ranges(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id < 30000, -1, id DIV 10) AS g", "id * id AS t"
    )
    splits = windows._find_range_splits(df, ["g"], ["t"])
    range_sizes = (
        df.filter(splits.is_hot)
        .selectExpr("g", f"{splits.range_no} AS n")
        .groupBy("g", "n")
        .count()
        .collect()
    )
    assert {row.g for row in range_sizes} == {-1}
    assert max(row["count"] for row in range_sizes) < 90_000 / 16
    assert windows._find_range_splits(df.filter("g >= 0"), ["g"], ["t"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_lookup_against_aggregate_uses_aqe_skew_join(spark, how):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "nullif(IF(id & 1 = 0, 0, id), -1) AS k", "id"
    )
    with session_settings(spark, skew_join_conf):
        joined_df = joins.lookup(df, aggregate(df, ["k"], n="count(1)"), ["k"], how)
        assert "skew=true" in get_final_plan(joined_df.filter("rand() < 0.001"))


def test_null_join_keys_match_only_when_null_safe_or_blank_safe(spark):
    df = table(spark, "k string", [(None,), ("",), (" ",)])
    lookup_df = table(spark, "k string, v int", [(None, 1)])

    def get_matches(**options):
        return to_multiset(joins.lookup(df, lookup_df, ["k"], "semi", **options))

    assert get_matches() == to_multiset([])
    assert get_matches(null_safe=["k"]) == to_multiset([(None,)])
    assert get_matches(blank_safe=["k"]) == to_multiset([(None,), ("",)])


def test_update_fails_only_when_matched_source_rows_conflict(spark):
    source = table(spark, "k int, v string", [(1, None), (1, None), (2, "a"), (2, "b")])
    target = table(spark, "k int, v string", [(1, "old"), (2, "old"), (3, "old")])
    assert to_multiset(
        joins.update_from(target.filter("k != 2"), source, ["k"])
    ) == to_multiset([(1, None), (3, "old")])
    with pytest.raises(PySparkException, match="ambiguous update"):
        joins.update_from(target, source, ["k"]).collect()


def test_reports_candidates_for_ambiguous_null_fills(spark):
    df = table(
        spark,
        "k string, v int",
        [(None, None), ("", None), ("kept", 1), ("clear", None)],
    )
    candidates = [
        ("", 1),
        (None, 2),
        (None, 2),
        ("kept", 1),
        ("kept", 2),
        ("clear", 1),
        ("clear", None),
    ]
    ambiguous_df = joins.find_ambiguous_candidates(
        df, table(spark, "k string, v int", candidates), ["k"], "v", ["k"]
    )
    assert to_multiset(ambiguous_df) == to_multiset([("", 1, 2), ("", 2, 2)])


def test_sql_literals_round_trip_special_characters(spark):
    strings = ["it's", "back\\slash\\", "${spark.master}", "50\\%_", "line\nbreak 😀"]
    assert list(spark.range(1).selectExpr(*map(literal, strings)).first()) == strings
