"""Tests for salted joins against unsalted joins."""

import pytest
from pyspark.sql import functions as F

from rowferry.llm.skew import SkewedKey
from tests.helpers import to_multiset, session_settings

NO_SKEW_OPTIMIZATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    # Hot keys: 0 appears twice in the lookup table, 1 is missing from it, and null never matches.
    skewed_df = spark.range(2000).selectExpr(
        "IF(id % 4 < 3, nullif(id % 4, 2), id) AS key", "id DIV 8 AS value"
    )
    lookup_df = spark.sql(
        "SELECT posexplode(array(0L, 0L, 3L, 4L, NULL)) AS (found, key)"
    )
    assert to_multiset(
        SkewedKey(skewed_df, "key").salted_join(skewed_df, lookup_df, how)
    ) == to_multiset(skewed_df.join(lookup_df, "key", how))


def test_salted_join_handles_empty_input(spark):
    empty_df = spark.range(0)
    assert not SkewedKey(empty_df, "id").salted_join(empty_df, spark.range(3)).collect()


def test_hot_key_is_spread_across_partitions_without_aqe(spark):
    skewed_df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    with session_settings(spark, NO_SKEW_OPTIMIZATION_CONF):
        joined_df = SkewedKey(skewed_df, "key").salted_join(
            skewed_df, spark.range(30_000).toDF("key")
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2500
