"""Tests that minimal key discovery finds the correct keys and rescans only a small subset of rows."""

from rowferry.operators import keys
from tests.helpers import to_multiset, table


def test_rare_key_collisions_are_resolved_using_only_colliding_rows(spark, monkeypatch):
    unique_df = spark.range(20_000).selectExpr(
        "id AS a", "id AS b", "id AS c", "0 AS other"
    )
    colliding_rows = [(5, 5, None, 0), (-1, 6, 6, 0), (-2, -2, None, 0)]
    duplicates_df = spark.range(5_000).selectExpr("9L", "9L", "9L", "0")
    df = unique_df.union(
        table(spark, "a bigint, b bigint, c bigint, other int", colliding_rows)
    ).union(duplicates_df)
    scanned_row_counts = []
    original_search = keys._counterexamples

    def spy_on_search(subset_df, *args):
        scanned_row_counts.append(subset_df.count())
        return original_search(subset_df, *args)

    monkeypatch.setattr(keys, "_counterexamples", spy_on_search)
    assert to_multiset(keys.find_minimal_keys(df, ["a", "b", "c"])) == to_multiset(
        [("a,c", 2, 2)]
    )
    assert max(scanned_row_counts) < 1_000
