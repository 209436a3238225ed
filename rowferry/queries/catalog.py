"""Queries that inspect the source and target catalogs and match their tables and columns."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators import catalog
from rowferry.operators.grouping import aggregate
from rowferry.plans import target_schema
from rowferry.plans.discovery import discover_schema, draft_manifest
from rowferry.queries.tables import RUN_ID, read_table, create_temp_warehouse


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of both databases in a normalized form, with positions and declared types."""
    return catalog.inventory(read_table(spark, data_dir, "catalog_columns"))


def table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the DDL statement for each table in the catalog."""
    return catalog.table_definitions(read_table(spark, data_dir, "catalog_columns"))


def plan_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source table to target types and a required action, excluding the scan and remark columns."""
    columns = read_table(spark, data_dir, "catalog_columns")
    source, target = (
        columns.filter(f"side = '{side}'") for side in ("source", "target")
    )
    plan = target_schema.plan_target_schema(
        source,
        target,
        create_temp_warehouse(spark),
        RUN_ID,
        exclude=["Order_Scan", "USER_REMARK"],
    )
    return plan.select(*catalog.TABLE, "definitions", "action")


def select_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source's order, user and product tables, excluding backup, archive and temp tables."""
    columns = read_table(spark, data_dir, "catalog_columns").filter("side = 'source'")
    selected_df = catalog.select_tables(
        columns,
        include=["order*", "user*", "product*"],
        exclude=["*_backup", "*_archive", "*_temp"],
    )
    return aggregate(
        selected_df, [*catalog.TABLE, "matched_pattern"], column_count="count(1)"
    )


def discover_schema_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables matched by name, with suggested keys, along with the unmatched tables."""
    return discover_schema(
        read_table(spark, data_dir, "catalog_columns"), create_temp_warehouse(spark)
    )


def manifest_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest for the whole catalog and read back its table pairs, keys and columns."""
    warehouse = create_temp_warehouse(spark)
    columns = read_table(spark, data_dir, "catalog_columns")
    pairs = draft_manifest(columns, warehouse.folder / "manifest", warehouse)
    return pairs.select("source_table", "target_table", "key_fields", "include_fields")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that were dropped, added, or changed in type or size."""
    return catalog.schema_drift(read_table(spark, data_dir, "catalog_columns"))
