"""Tests for selecting documents by an id list that is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from rowferry.llm.selection import filter_by_ids, join_texts
from rowferry.operators.key_filters import KeyFilter
from rowferry.sources.scratch import stage
from tests.helpers import to_multiset, get_final_plan, session_settings, table


@pytest.fixture
def long_lists(spark, monkeypatch):
    """Treat every id list as too large to broadcast, and disable automatic broadcast joins and AQE."""
    monkeypatch.setattr("rowferry.llm.selection.MOST_BROADCAST_IDS", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-100_000, 100_000).toDF("doc_id")
    key_filter = KeyFilter.of(stage(ids_df.filter("doc_id % 5 = 0")), ["doc_id"])
    passed_count = key_filter.passed(ids_df).count()
    assert key_filter.passed(ids_df.filter("doc_id % 5 = 0")).count() == 40_000
    assert passed_count - 40_000 < 0.005 * 160_000
    assert passed_count + key_filter.stopped(ids_df).count() == 200_000


@pytest.mark.parametrize(("most_blocks", "share"), [(400, 0.18), (200, 0.70)])
def test_key_filter_caps_its_size_without_false_negatives(
    spark, monkeypatch, most_blocks, share
):
    monkeypatch.setattr("rowferry.operators.key_filters.MOST_BLOCKS", most_blocks)
    ids_df = spark.range(40_000).toDF("doc_id")
    key_filter = KeyFilter.of(stage(ids_df), ["doc_id"])
    assert (
        key_filter.table.count() == most_blocks
        and not key_filter.stopped(ids_df).count()
    )
    assert key_filter.passed(
        spark.range(-50_000, 0).toDF("doc_id")
    ).count() / 50_000 == pytest.approx(share, abs=0.03)


@pytest.mark.parametrize("listed", [[], [None, None, 3, 3, -7], [*range(0, 400, 3)]])
def test_prefiltering_does_not_change_selected_documents(
    spark, long_lists, monkeypatch, listed
):
    monkeypatch.setattr("rowferry.operators.key_filters.MOST_BLOCKS", 1)
    rows = [(n, "clash", "clash") for n in [None, None, 3, *range(-10, 300)]]
    docs_df = table(spark, "doc_id int, block string, word0 string", rows)
    staged_ids = stage(table(spark, "doc_id long", zip(listed)))
    assert to_multiset(filter_by_ids(docs_df, staged_ids, "semi")) == to_multiset(
        row for row in rows if row[0] in listed
    )
    assert to_multiset(filter_by_ids(docs_df, staged_ids, "anti")) == to_multiset(
        row for row in rows if row[0] not in listed
    )
    assert to_multiset(join_texts(staged_ids, docs_df)) == to_multiset(
        row for row in rows for n in listed if n is not None and n == row[0]
    )


def test_texts_are_filtered_before_shuffle(spark, long_lists):
    texts_df = spark.range(1000).selectExpr("id AS doc_id", "string(id) AS text")
    staged_ids = stage(spark.range(10).toDF("doc_id"))
    for selected_df in (
        join_texts(staged_ids, texts_df),
        filter_by_ids(texts_df, staged_ids, "semi"),
        filter_by_ids(texts_df, staged_ids, "anti"),
    ):
        plan = get_final_plan(selected_df)
        assert (
            plan.index("SortMergeJoin")
            < plan.index("Exchange hashpartitioning")
            < plan.index("BroadcastHashJoin")
        )


def test_null_ids_do_not_cause_partition_skew(spark, long_lists):
    docs_df = spark.range(0, 3000, 1, 10).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id"
    )
    null_id_df = filter_by_ids(docs_df, stage(docs_df), "semi").filter("doc_id IS NULL")
    partition_sizes = [
        size for _, size in null_id_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert partition_sizes == [100] * 10
