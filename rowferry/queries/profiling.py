"""Data profiling queries: column statistics, key discovery and low-cost estimates for large tables."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import grouping, keys, sketches
from rowferry.operators.pairs import SIDES
from rowferry.operators.profiles import profile_columns
from rowferry.operators.rows import union_tagged
from rowferry.queries.tables import (
    open_dataset,
    load_employee_pair,
    employees,
    read_table,
)


def compare_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and distinct counts, min, max and max length per employee column in source and target."""
    pair = load_employee_pair(spark, data_dir)
    profiles = dict(zip(SIDES, map(profile_columns, (pair.source, pair.target))))
    return union_tagged(profiles, "side").selectExpr(
        "side",
        "lower(column_name) AS field",
        *("null_count", "distinct_count", "min_value", "max_value", "max_length"),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate employee numbers in source and target, with total and distinct row counts."""
    duplicate_dfs = (
        grouping.find_duplicate_keys(df, ["empno"]) for df in employees(spark, data_dir)
    )
    return union_tagged(dict(zip(SIDES, duplicate_dfs)), "side")


def profile_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the columns with key-like names in three tables are unique and non-null."""
    dataset = open_dataset(spark, data_dir)
    table_names = ("employee_source", "member_feed", "addresses")
    return union_tagged(
        {name: keys.suggest_keys(dataset.read(name)) for name in table_names},
        "table_name",
    )


def discover_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal composite keys of the employee table, since ``empno`` alone is not unique."""
    candidate_columns = [
        "empno",
        "firstnme",
        "lastname",
        "workdept",
        "phoneno",
        "hiredate",
        "birthdate",
    ]
    return keys.find_minimal_keys(
        read_table(spark, data_dir, "employee_source"), candidate_columns
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct employee numbers in source, in target, in their union and in only one."""
    key_sketches = (
        sketches.build_key_sketches(df, ["empno"]) for df in employees(spark, data_dir)
    )
    return sketches.estimate_key_overlap(*key_sketches)


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the member feed."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, "member_feed"))


def approx_quantile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantile drift of the numeric employee columns between source and target."""
    return sketches.quantile_drift(
        load_employee_pair(spark, data_dir),
        columns=["salary", "bonus", "comm", "edlevel"],
        percents=[1, 25, 50, 75, 99],
        value_type="decimal(13,3)",
    )


def approx_read_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16 ``seq_id`` ranges that split the member feed into roughly equal partitions."""
    return sketches.compute_read_splits(
        read_table(spark, data_dir, "member_feed"), "seq_id", splits=16
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: key values that account for at least 1% of the member feed's rows."""
    key_columns = ["entity_tin", "tin", "sender_id", "doc_ref"]
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "member_feed"), key_columns, share=0.01
    )
