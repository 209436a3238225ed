"""Queries that validate the employee table migration by row, field, key and group."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.fingerprints import checksum_sql, row_hash
from rowferry.operators import causes, checksums, diff
from rowferry.operators.grouping import aggregate
from rowferry.operators.pairs import SIDES, align
from rowferry.operators.rows import union_tagged
from rowferry.queries.tables import load_employee_pair, employees

_STATUS = ("diff_status", "status")


def diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, missing and changed rows in a single pass, without persisting the diff."""
    return diff.diff_summary(load_employee_pair(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and target row counts and their difference (the cheapest check)."""
    return checksums.row_counts(load_employee_pair(spark, data_dir))


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing rows and changed row pairs, with the number of changed columns per pair."""
    return diff.diff_tables(load_employee_pair(spark, data_dir)).selectExpr(
        "diff_status AS status",
        "empno",
        "array_size(changed_fields) AS changed_columns",
        "source_row.lastname AS source_lastname",
        "target_row.lastname AS target_lastname",
    )


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full rows whose (empno, workdept) key exists only in the source or only in the target."""
    pair = align(*employees(spark, data_dir), ["empno", "workdept"])
    return diff.missing_rows(pair).withColumnRenamed(*_STATUS)


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and target values of each changed row, side by side."""
    pair = load_employee_pair(spark, data_dir)
    value_exprs = (
        f"{side}_row.{f.name} AS {side}_{f.name}"
        for f in pair.compared
        for side in SIDES
    )
    return diff.changed_rows(pair).selectExpr("empno", *value_exprs)


def field_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed field, with its source and target values."""
    return diff.field_diffs(load_employee_pair(spark, data_dir))


def diff_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest keys for each diff status, with the total count before truncation."""
    counts = diff.count_differences(load_employee_pair(spark, data_dir))
    return diff.diff_samples(counts, ["empno"], size=10).selectExpr(
        "diff_status AS status",
        "diff_sample_no AS sample_no",
        "empno",
        "diff_total AS total",
        "truncated",
    )


def keyless_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with no exact match on the other side, preserving duplicates."""
    return diff.keyless_diff(align(*employees(spark, data_dir))).withColumnRenamed(
        *_STATUS
    )


def keyless_diff_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose source and target occurrence counts differ, such as lost or duplicated rows."""
    counts_df = diff.count_row_copies(align(*employees(spark, data_dir)))
    return counts_df.filter("source_copies != target_copies")


def lenient_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that differ under a null-safe comparison that ignores trailing spaces."""
    pair = align(*employees(spark, data_dir), ["empno"], ignore_padding=True)
    return (
        checksums.compare_keys(pair)
        .filter("diff_status != 'match'")
        .withColumnRenamed(*_STATUS)
    )


def sampled_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check a 10% sample of keys, using the same sample for source and target."""
    sample = checksums.sample_keys(
        load_employee_pair(spark, data_dir), fraction=0.1, seed=42
    )
    return checksums.compare_keys(sample).withColumnRenamed(*_STATUS)


def grouped_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts, monetary totals and row content by department."""
    money_cols = ["salary", "bonus", "comm"]
    sum_cols = [
        f"{side}_{name}" for name in money_cols for side in ("source", "target")
    ]
    reconciled_df = checksums.reconcile_by_group(
        load_employee_pair(spark, data_dir), ["workdept"], money_cols
    )
    return reconciled_df.withColumns(
        {name: reconciled_df[name].cast("decimal(38,3)") for name in sum_cols}
    )


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatched values by column and likely cause."""
    return causes.classify_mismatches(load_employee_pair(spark, data_dir))


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a row hash that is comparable across source and target, excluding the phone number."""
    pair = load_employee_pair(spark, data_dir)
    fingerprint = row_hash(pair.source, exclude=["phoneno"]).alias("fingerprint")
    combined_df = union_tagged({"source": pair.source, "target": pair.target}, "side")
    return combined_df.select("side", "empno", "lastname", "birthdate", fingerprint)


def table_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute source and target checksums that any database with MD5 can reproduce."""
    return checksums.table_checksum(
        load_employee_pair(spark, data_dir), mode="portable"
    )


def legacy_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each table's 32-bit row hashes in its original schema, for comparison with legacy checksums."""
    checksum_dfs = (
        aggregate(
            df.select(row_hash(df, mode="legacy").alias("hash")),
            [],
            row_count="count(1)",
            checksum=f"string({checksum_sql('hash')})",
        )
        for df in employees(spark, data_dir)
    )
    return union_tagged(dict(zip(SIDES, checksum_dfs)), "side")


def checksum_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched employee number ranges at increasing key prefix lengths."""
    return checksums.find_mismatched_ranges(
        load_employee_pair(spark, data_dir), "empno", [2, 4, 6, 8]
    )
