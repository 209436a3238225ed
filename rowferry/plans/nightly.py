"""Nightly pipeline that runs the warehouse jobs in a fixed order and tracks them in run control."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from rowferry.functions.fragments import literal
from rowferry.operators.grouping import aggregate
from rowferry.plans.bridge import maintain_message_bridge
from rowferry.plans.changes import DOMESTIC_STREAM, FOREIGN_STREAM, apply_changes
from rowferry.plans.enrichment import enrich_from_registers
from rowferry.plans.filings import LoadedFilings, StagedFilings
from rowferry.plans.maintenance import compact_fragmented_tables
from rowferry.plans.naming import name_domestic_reports, name_foreign_reports
from rowferry.sources.run_control import get_successful_runs
from rowferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = (
    "apply_foreign_changes",
    "name_foreign_reports",
    "maintain_message_bridge",
    "enrich_from_registers",
    "apply_domestic_changes",
    "name_domestic_reports",
)


def run_nightly_pipeline(
    warehouse: Warehouse,
    staging: StagedFilings,
    run_id: str,
    *,
    blocklist: Collection[int] = (),
    last_step: int = len(STEPS),
) -> None:
    """Run the steps up to ``last_step``, skipping those already completed for this run ID.

    Each job resumes from its own last good batch in run control. The two load jobs read from staging,
    and the other jobs read their output. A job failure aborts the run.
    """
    loaded_filings = LoadedFilings(warehouse)
    registers_df = staging.source.read("tax_registers")
    jobs = (
        partial(apply_changes, warehouse, staging, stream=FOREIGN_STREAM),
        partial(name_foreign_reports, warehouse, loaded_filings),
        partial(maintain_message_bridge, warehouse, loaded_filings),
        partial(
            enrich_from_registers,
            warehouse,
            loaded_filings,
            registers=registers_df,
            blocklist=blocklist,
        ),
        partial(apply_changes, warehouse, staging, stream=DOMESTIC_STREAM),
        partial(name_domestic_reports, warehouse, loaded_filings),
    )
    job_status_df = aggregate(
        get_successful_runs(warehouse),
        ["job_name"],
        last_good_batch="max(highest_batch)",
        is_finished=f"bool_or(run_id = {literal(run_id)})",
    )
    status_by_job = {row.job_name: row for row in job_status_df.collect()}
    for name, job in zip(STEPS[:last_step], jobs):
        if name in status_by_job and status_by_job[name].is_finished:
            log.info("%s already finished %s", run_id, name)
        else:
            job(
                run_id,
                status_by_job[name].last_good_batch if name in status_by_job else None,
            )
    with warehouse.transaction() as tables:
        compact_fragmented_tables(tables)


def get_finished_steps(warehouse: Warehouse) -> DataFrame:
    """Return the run-control record of every completed step, with its ``step_no``."""
    step_names_sql = ", ".join(literal(name) for name in STEPS)
    runs_df = get_successful_runs(warehouse).selectExpr(
        f"int(array_position(array({step_names_sql}), job_name)) AS step_no", "*"
    )
    return runs_df.filter("step_no > 0")
