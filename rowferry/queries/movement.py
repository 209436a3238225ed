"""Queries that load data into target tables and return the resulting target state."""

import json
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.joins import lookup
from rowferry.operators.merges import CONFLICT_POLICIES
from rowferry.operators.rows import union_tagged
from rowferry.plans import loads, movement
from rowferry.plans.keyed_tables import KeyedTable
from rowferry.queries.tables import (
    RUN_ID,
    SCHEMAS,
    employees,
    read_table,
    create_temp_warehouse,
)
from rowferry.session import run_concurrently
from rowferry.sources.files import ensure_min_partitions
from rowferry.sources.jdbc import Connection, JdbcSource, trial_database
from rowferry.sources.run_control import logged_job
from rowferry.sources.tables import FileSource
from rowferry.sources.warehouse import Warehouse

# Session config key for the JDBC connection as JSON. Spark redacts configs with "secret" in their name.
CONNECTION_SETTING = "spark.rowferry.secret.connection"

_TABLE = "employees"


def move_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a schema's message and feed tables, one of which is missing, and report per-table status."""
    table_names = (
        *(
            "addresses",
            "message_headers",
            "message_approvals",
            "entity_feed",
            "entity_names",
        ),
        *("summary_feed", "member_feed", "lost_feed"),
    )
    return movement.move_schema(
        FileSource(
            spark, data_dir, declared={name: SCHEMAS.get(name) for name in table_names}
        ),
        create_temp_warehouse(spark),
        RUN_ID,
        include=["message*", "entity*", "*_feed"],
        exclude=["*_approvals"],
    ).drop("error")


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the employee target with the source and return its rows with their load timestamp."""
    source_df, target_df = employees(spark, data_dir)
    warehouse = _create_warehouse_with_rows(target_df)
    with logged_job(warehouse, RUN_ID, "full_load", _TABLE) as job:
        loads.full_load(job, _TABLE, source_df, loaded_at=datetime(2025, 1, 1))
    return warehouse.read(_TABLE).select(*source_df.columns, loads.LOADED_AT)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed keys into the employee target and return each row with its load action."""
    source_df, target_df = employees(spark, data_dir)
    warehouse = _create_warehouse_with_rows(target_df)
    with logged_job(warehouse, RUN_ID, "incremental_load", _TABLE) as job:
        KeyedTable(_TABLE, ["empno"]).bucket(job.tables)
        loads.incremental_load(job, _TABLE, source_df, ["empno"])
    with_actions_df = lookup(
        warehouse.read(_TABLE), warehouse.read(f"{_TABLE}_actions"), ["empno"]
    )
    return with_actions_df.selectExpr(
        "nvl(action, 'kept') AS action", *source_df.columns
    )


def merge_load_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee target after a merge under each conflict policy, tagged with row origins."""
    source_df, target_df = employees(spark, data_dir)

    def merge_with_policy(policy: str) -> DataFrame:
        warehouse = _create_warehouse_with_rows(
            union_tagged({"target": target_df}, "origin")
        )
        with logged_job(warehouse, RUN_ID, "merge_load", _TABLE) as job:
            loads.merge_load(
                job,
                _TABLE,
                union_tagged({"source": source_df}, "origin"),
                ["empno"],
                policy,
            )
        return warehouse.read(_TABLE).select("origin", *source_df.columns)

    merged_dfs = run_concurrently(
        spark, [partial(merge_with_policy, policy) for policy in CONFLICT_POLICIES]
    )
    return union_tagged(dict(zip(CONFLICT_POLICIES, merged_dfs)), "policy")


def copy_through_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employee records over JDBC and read them back in four range partitions.

    Falls back to an embedded database if the session config has no connection.
    """
    settings = json.loads(spark.conf.get(CONNECTION_SETTING, "{}"))
    connection = (
        Connection.from_settings(settings) if settings else trial_database(spark)
    )
    table_name = "employee_copy"
    database = JdbcSource(
        spark,
        connection,
        settings.get("schema"),
        connections=4,
        split_columns={table_name: "hiredate"},
        batch_size=10_000,
    )
    database.replace(
        table_name,
        ensure_min_partitions(read_table(spark, data_dir, "employee_source")),
    )
    copied_df = database.read(table_name)
    return copied_df.withColumn("edlevel", copied_df.edlevel.cast("int"))


def _create_warehouse_with_rows(df: DataFrame) -> Warehouse:
    warehouse = create_temp_warehouse(df.sparkSession)
    with warehouse.transaction() as txn:
        txn.append(_TABLE, df)
    return warehouse
