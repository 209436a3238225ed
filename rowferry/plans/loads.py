"""Load strategies for writing rows to a target table.

Each load runs inside a :func:`rowferry.sources.run_control.logged_job`, which commits its changes
together with their audit record. An interrupted load leaves the existing rows unchanged.

If a ``database`` is given, it holds the table, and the job's warehouse holds only the audit record.
The two commit in sequence, so a load that is interrupted between the commits will be rerun.

In a warehouse, the first keyed load buckets its target and the first reload partitions it by batch.
This rewrites a plain table once. Later loads neither shuffle nor rewrite unaffected rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowferry.functions.fingerprints import hash_sql
from rowferry.functions.fragments import all_not_null_sql, literal, quote
from rowferry.operators.checksums import table_checksum
from rowferry.operators.merges import (
    Merge,
    build_incremental_predicate,
    classify_key_actions,
    plan_incremental_merge,
    plan_merge,
    read_increment,
)
from rowferry.operators.pairs import align, conform_to_schema, resolve_columns
from rowferry.operators.rows import union_all
from rowferry.plans.keyed_tables import KeyedTable
from rowferry.sources.jdbc import JdbcSource
from rowferry.sources.layouts import TableLayout
from rowferry.sources.run_control import Job

LOADED_AT = "loaded_at"


class IncompleteCopyError(RuntimeError):
    """Raised when the rows read back from the target differ from the rows written."""


def full_load(
    job: Job, table: str, rows: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Overwrite a table, preserving its column order and types, and verify the copy.

    If given, ``loaded_at`` is added to every row. The source is read only once: its checksum is
    computed during the write and compared with the checksum of the written files.
    """
    if job.tables.exists(table):
        timestamp_col = LOADED_AT if loaded_at else None
        target_schema = StructType(
            [
                field
                for field in job.tables.read(table).schema
                if field.name != timestamp_col
            ]
        )
        rows = conform_to_schema(rows, target_schema, lossless=True)
    if loaded_at:
        rows = rows.selectExpr("*", f"{literal(loaded_at)} AS {LOADED_AT}")
    checksum_expr = f"string(sum(CAST({hash_sql(rows.schema)} AS DECIMAL(28))))"
    write_result = job.tables.replace(table, rows, checksum=checksum_expr)
    source_metrics = (
        write_result.metrics["row_count"],
        write_result.metrics["checksum"],
    )
    if (
        tuple(write_result.rows.selectExpr("count(1)", checksum_expr).first())
        != source_metrics
    ):
        raise IncompleteCopyError(f"the copy of {table} differs from its source")
    job.facts.update(table_rows=source_metrics[0], loaded_at=loaded_at)


def full_load_into_database(
    job: Job, table: str, rows: DataFrame, database: JdbcSource
) -> None:
    """Overwrite a database table, aborting if the rows would not round-trip unchanged."""

    def verify_checksum(target_df: DataFrame) -> None:
        if (
            not table_checksum(align(rows, target_df, ignore_padding=True))
            .first()
            .checksum_match
        ):
            raise IncompleteCopyError(
                f"the database would change values of {table} as it stores them"
            )

    load_result = database.replace(table, rows, verify_checksum)
    job.facts.update(
        table_rows=load_result.inserted,
        rows_inserted=load_result.inserted,
        rows_deleted=load_result.deleted,
    )


def incremental_load(
    job: Job,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    database: JdbcSource | None = None,
) -> None:
    """Upsert the rows of new and changed keys, leaving all other rows untouched.

    ``<table>_actions`` records whether each incoming key was ``inserted``, ``updated`` or
    ``unchanged``. Rows with a null key column are written to ``<table>_quarantine``.
    """
    target_dfs, rows, keys = _prepare_load(job, table, rows, keys, database)
    quarantine_result = job.tables.replace(
        f"{table}_quarantine", rows.filter(f"NOT ({all_not_null_sql(keys)})")
    )
    count_exprs = {
        f"rows_{action}": f"nvl(sum(IF(action = '{action}', source_rows, 0)), 0)"
        for action in ("inserted", "updated")
    }
    replaced_count_expr = "nvl(sum(IF(action = 'updated', target_rows, 0)), 0)"
    actions_result = job.tables.replace(
        f"{table}_actions",
        classify_key_actions(target_dfs, rows, keys),
        replaced=replaced_count_expr,
        **count_exprs,
    )
    _execute_merge(
        job,
        table,
        keys,
        plan_incremental_merge(rows, actions_result.rows, keys),
        database,
        actions_result.metrics["replaced"],
    )
    job.facts.update({name: actions_result.metrics[name] for name in count_exprs})
    job.facts["rows_skipped"] = quarantine_result.metrics["row_count"]


def merge_load(
    job: Job,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    on_conflict: str,
    database: JdbcSource | None = None,
) -> None:
    """Merge rows into a table, resolving key conflicts with ``overwrite``, ``skip`` or ``append``.

    The audit record counts added rows as inserted and the target rows they replace as deleted.
    """
    target_dfs, rows, keys = _prepare_load(job, table, rows, keys, database)
    inserted_count = _execute_merge(
        job,
        table,
        keys,
        plan_merge(union_all(target_dfs), rows, keys, on_conflict),
        database,
    )
    job.facts["rows_skipped"] = (
        rows.count() - inserted_count if on_conflict == "skip" else 0
    )


def append_new_batches(
    job: Job,
    table: str,
    feed: DataFrame,
    last_good_batch: int | None,
    batch: str = "batch_id",
) -> None:
    """Append the feed's batches that are newer than both ``last_good_batch`` and the table's highest batch."""
    target_df = job.tables.read(table) if job.tables.exists(table) else None
    increment_df, watermark = read_increment(feed, target_df, batch, last_good_batch)
    write_result = job.tables.append(
        table,
        increment_df,
        TableLayout(partition_by=batch),
        highest=f"max({quote(batch)})",
    )
    job.facts["highest_batch"] = (
        watermark
        if write_result.metrics["highest"] is None
        else write_result.metrics["highest"]
    )


def reload_batches(
    job: Job,
    table: str,
    rows: DataFrame,
    last_good_batch: int | None,
    scope: str = "true",
    batch: str = "batch_id",
) -> None:
    """Idempotently replace the rows matching ``scope`` in batches after ``last_good_batch``.

    Partitions after that batch are overwritten, preserving their out-of-scope rows.
    Partitions up to and including it are neither read nor written.
    """
    tables = job.tables
    batch_predicate = build_incremental_predicate(batch, last_good_batch)
    reload_predicate = f"({scope}) AND {batch_predicate}"
    watermark = last_good_batch
    rows = rows.filter(reload_predicate)
    if tables.exists(table):
        if tables.layout(table) != TableLayout(partition_by=batch):
            batch_predicate, watermark = "true", None
        retained_df = tables.read(table).filter(
            f"{batch_predicate} AND ({reload_predicate}) IS NOT TRUE"
        )
        rows = retained_df.union(conform_to_schema(rows, retained_df.schema))
    metric_exprs = {
        "fresh": f"count_if({reload_predicate})",
        "highest": f"max(IF({reload_predicate}, {quote(batch)}, NULL))",
    }
    metrics = tables.replace_above(
        table, rows, batch, watermark, **metric_exprs
    ).metrics
    retained_count = metrics["row_count"] - metrics["fresh"]
    tables.counts[table].subtract(inserted=retained_count, deleted=retained_count)
    job.facts["highest_batch"] = (
        last_good_batch if metrics["highest"] is None else metrics["highest"]
    )


def _prepare_load(
    job: Job,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    database: JdbcSource | None,
) -> tuple[list[DataFrame], DataFrame, list[str]]:
    """Return DataFrames of candidate target rows, and the incoming rows and keys conformed to the target schema."""
    if not keys:
        raise ValueError(f"this load needs the key columns of {table}")
    if database:
        database.create_if_missing(table, like=rows)
        target_df = database.read(table)
    else:
        target_df = (
            job.tables.read(table) if job.tables.exists(table) else rows.limit(0)
        )
    rows = conform_to_schema(rows, target_df.schema, lossless=True)
    keys = resolve_columns(target_df.columns, keys)
    if not database and (target := KeyedTable(table, keys)).is_bucketed(job.tables):
        return target.pieces_with(job.tables, rows), rows, keys
    return [target_df], rows, keys


def _execute_merge(
    job: Job,
    table: str,
    keys: Sequence[str],
    merge_plan: Merge,
    database: JdbcSource | None,
    replaced_count: int | None = None,
) -> int:
    """Apply a merge plan and return the number of rows added. Passing ``replaced_count`` avoids a target scan."""
    if database:
        load_result = database.merge(table, merge_plan)
        job.facts.update(
            rows_inserted=load_result.inserted, rows_deleted=load_result.deleted
        )
        return load_result.inserted
    tables = job.tables
    target = KeyedTable(table, keys)
    if merge_plan.replaced_keys is not None and tables.exists(table):
        if replaced_count is None:
            replaced_count = target.rows_with(tables, merge_plan.replaced_keys).count()
        tables.counts[table]["deleted"] += replaced_count
    inserted_count = target.merge(tables, merge_plan)
    tables.counts[table]["inserted"] += inserted_count
    if not target.is_bucketed(tables):
        target.bucket(tables)
    return inserted_count
