"""Close the reports on the deactivation worklist in every history table that contains their rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.fragments import literal
from rowferry.operators.history import deactivate, open_versions, supersede_versions
from rowferry.plans.history_tables import HistoryTable
from rowferry.session import run_concurrently
from rowferry.sources.run_control import logged_job
from rowferry.sources.scratch import StagedResult, stage
from rowferry.sources.warehouse import Warehouse

WORKLIST = "deactivation_worklist"

_MAX_BROADCAST_BATCHES = 1_000_000


def find_superseded_reports(documents: DataFrame) -> DataFrame:
    """Return worklist entries for entity documents superseded by a later filing for the same entity and period."""
    reports = documents.filter("entity_tin IS NOT NULL").select(
        "entity_tin", "body_id", "batch_id", "report_period", "received_at"
    )
    versions = supersede_versions(
        open_versions(stage(reports).rows), ["entity_tin", "report_period"]
    )
    return versions.filter("NOT is_current").select(
        "entity_tin", "body_id", "batch_id", "valid_to"
    )


def deactivate_reports(
    warehouse: Warehouse, registry: Mapping[str, str], run_id: str
) -> None:
    """Close the open versions that match the stored worklist, and truncate it in the same commit.

    ``registry`` maps each :class:`HistoryTable` name to that table's entity tax ID column. Only the
    key columns of the worklist's batches are scanned, and only end times are written.
    """
    with logged_job(warehouse, run_id, "deactivate_reports") as job:
        worklist = job.tables.read(WORKLIST)
        batches = stage(worklist.select("batch_id").distinct(), highest="max(batch_id)")

        def close_versions(table: str, tax_id_column: str) -> None:
            history = HistoryTable(table)
            on = {
                tax_id_column: "entity_tin",
                "body_id": "body_id",
                "batch_id": "batch_id",
            }
            candidates = _filter_by_batches(history.versions(job.tables), batches)
            history.end_if_open(job.tables, deactivate(candidates, worklist, on))

        run_concurrently(
            warehouse.spark,
            [partial(close_versions, *entry) for entry in registry.items()],
        )
        job.facts["highest_batch"] = batches.metrics["highest"]
        job.tables.replace(WORKLIST, worklist.limit(0))


def _filter_by_batches(versions: DataFrame, batches: StagedResult) -> DataFrame:
    """Filter versions to the given batches in a way that enables dynamic partition pruning.

    Spark requires a join on the partition column whose broadcast side has its own filter.
    """
    batch_ids = batches.rows.filter(
        f"batch_id <= {literal(batches.metrics['highest'])}"
    )
    can_broadcast = batches.metrics["row_count"] <= _MAX_BROADCAST_BATCHES
    return versions.join(
        F.broadcast(batch_ids) if can_broadcast else batch_ids, "batch_id", "semi"
    )
