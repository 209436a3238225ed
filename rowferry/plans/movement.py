"""Move a schema's tables in independent jobs, so that one failure does not block the others."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from rowferry.functions.fragments import literal
from rowferry.operators.catalog import select_tables
from rowferry.operators.grouping import get_latest_per_key
from rowferry.operators.merges import CONFLICT_POLICIES
from rowferry.operators.windows import with_group_totals
from rowferry.plans import loads
from rowferry.session import run_concurrently
from rowferry.sources.files import small_table
from rowferry.sources.jdbc import JdbcSource
from rowferry.sources.run_control import (
    RUN_CONTROL_TABLE,
    STARTED,
    SUCCESS,
    Job,
    format_error,
    logged_job,
    read_run_log,
    get_successful_runs,
)
from rowferry.sources.tables import Source
from rowferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MOVEMENT_MODES = ("full", "incremental", *CONFLICT_POLICIES)
_JOB_NAME = "move_table"


def move_schema(
    source: Source,
    target: Warehouse | JdbcSource,
    run_id: str,
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    mode: str = "full",
    keys: Mapping[str, Sequence[str]] | None = None,
    audit: Warehouse | None = None,
    max_concurrency: int = 8,
) -> DataFrame:
    """Load every selected table into the target and return the :func:`movement_summary`.

    Modes other than ``full`` require ``keys`` for each table. A database target requires an ``audit``
    warehouse. Rerunning with the same run ID moves only the tables that have not yet succeeded.
    """
    if mode not in MOVEMENT_MODES:
        raise ValueError(f"unknown movement mode {mode!r}; use one of {MOVEMENT_MODES}")
    if not isinstance(target, (Warehouse, JdbcSource)):
        raise ValueError("tables can be moved only to a warehouse or a database")
    if isinstance(target, JdbcSource) and audit is None:
        raise ValueError("a database target needs a warehouse for the audit")
    audit = audit or target
    secrets = (*source.secrets, *target.secrets)

    def move_table(table: str) -> None:
        try:
            with logged_job(audit, run_id, _JOB_NAME, table, secrets) as job:
                _load_table(
                    job, source, target, table, mode, (keys or {}).get(table, ())
                )
        except Exception as error:
            log.error("could not move %s: %s", table, format_error(error, secrets))

    table_records = (
        {"table_name": name} for name in source.tables() if name != RUN_CONTROL_TABLE
    )
    source_tables_df = small_table(source.spark, "table_name string", table_records)
    completed_df = get_successful_runs(audit, run_id=run_id, job_name=_JOB_NAME)
    pending_df = select_tables(source_tables_df, include, exclude).join(
        completed_df, "table_name", "anti"
    )
    tasks = [partial(move_table, row.table_name) for row in pending_df.collect()]
    run_concurrently(source.spark, tasks, max_concurrency)
    return movement_summary(audit, run_id)


def movement_summary(audit: Warehouse, run_id: str) -> DataFrame:
    """Return the latest status of each table in a run, with the run's totals and success rate."""
    results_df = read_run_log(audit).filter(
        f"run_id = {literal(run_id)} AND job_name = '{_JOB_NAME}' AND result != '{STARTED}'"
    )
    is_success = f"result = '{SUCCESS}'"
    summary_df = with_group_totals(
        get_latest_per_key(results_df, ["table_name"], ["ended_at"]),
        ["run_id"],
        tables_moved=f"count_if({is_success})",
        tables_failed=f"count_if(NOT {is_success})",
    )
    return summary_df.selectExpr(
        "table_name",
        f"IF({is_success}, 'success', 'failed') AS status",
        "nvl(table_rows, 0) AS rows_moved",
        "tables_moved",
        "tables_failed",
        "CAST(100.0 * tables_moved / (tables_moved + tables_failed) AS DECIMAL(5, 2)) AS success_rate",
        "error",
    )


def _load_table(
    job: Job, source: Source, target: Source, table: str, mode: str, keys: Sequence[str]
) -> None:
    database = target if isinstance(target, JdbcSource) else None
    if mode == "full" and not database:
        loads.full_load(job, table, source.read(table))
        return
    source_df = source.snapshot(source.read(table))
    if mode == "full":
        loads.full_load_into_database(job, table, source_df, database)
        return
    if mode == "incremental":
        loads.incremental_load(job, table, source_df, keys, database)
    else:
        loads.merge_load(job, table, source_df, keys, mode, database)
    job.facts["table_rows"] = (
        database.read(table).count() if database else job.tables.row_count(table)
    )
