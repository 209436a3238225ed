"""Queries that build history tables from staged filings and report on them."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.fragments import literal
from rowferry.operators.chains import trace_roots
from rowferry.operators.grouping import get_first_per_key
from rowferry.operators.history import END_COLUMNS
from rowferry.operators.rows import union_tagged
from rowferry.plans import bridge, detail_names, filings, naming, reporting
from rowferry.plans.changes import (
    DOMESTIC_STREAM,
    FOREIGN_STREAM,
    StreamConfig,
    apply_changes,
)
from rowferry.plans.filings import (
    ENTITIES,
    HEADERS,
    HISTORY_TABLES,
    MEMBERS,
    NAMES,
    SUMMARIES,
)
from rowferry.plans.nightly import get_finished_steps, run_nightly_pipeline
from rowferry.queries.tables import RUN_ID, read_table, create_temp_warehouse, staging


def apply_foreign_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply approved foreign changes and return the full entity, summary and member history."""
    return _versions(spark, data_dir, FOREIGN_STREAM, [ENTITIES, SUMMARIES, MEMBERS])


def apply_domestic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply domestic changes and return the full entity, name and summary history."""
    return _versions(spark, data_dir, DOMESTIC_STREAM, [ENTITIES, NAMES, SUMMARIES])


def load_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ranked names of foreign entities, which share their entity document's validity period."""
    warehouse = create_temp_warehouse(spark)
    feeds = [ENTITIES, NAMES]
    apply_changes(
        warehouse, staging(spark, data_dir), RUN_ID, stream=FOREIGN_STREAM, feeds=feeds
    )
    return warehouse.read(HISTORY_TABLES[NAMES]).select(
        "seq_id", "body_id", "doc_ref", "name", "name_rank", "valid_from", *END_COLUMNS
    )


def maintain_message_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each link between a foreign message and an entity's report."""
    warehouse = create_temp_warehouse(spark)
    bridge.maintain_message_bridge(warehouse, staging(spark, data_dir), RUN_ID)
    return warehouse.read(bridge.BRIDGE).select(
        *bridge.LINK, "report_period", "valid_from", *END_COLUMNS
    )


def name_foreign_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable name key to every foreign report and correction, regardless of approval status."""
    named_df = _run_naming_job(
        spark, data_dir, naming.FOREIGN_REPORTS, naming.name_foreign_reports
    )
    return named_df.select("seq_id", "doc_ref", "report_period", "name_key")


def name_domestic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domestic filing's own name and the first name seen for its entity and period."""
    named_df = _run_naming_job(
        spark, data_dir, naming.DOMESTIC_REPORTS, naming.name_domestic_reports
    )
    return named_df.select(
        "seq_id", "entity_tin", "report_period", "own_name", "name_key"
    )


def name_report_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name key of each summary and member row, and how it was resolved."""
    warehouse = create_temp_warehouse(spark)
    staging_area = staging(spark, data_dir)
    report_filter = f"({naming.FOREIGN_REPORTS}) OR ({naming.DOMESTIC_REPORTS})"
    naming.register_reports(
        warehouse, staging_area.documents(ENTITIES, report_filter), RUN_ID
    )
    for job in (
        naming.name_foreign_reports,
        naming.name_domestic_reports,
        detail_names.name_report_details,
    ):
        job(warehouse, staging_area, RUN_ID)
    return warehouse.read(detail_names.DETAIL_NAMES).select(
        *detail_names.DETAIL_KEY, "doc_ref", "name_key", "named_by"
    )


def nightly_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run control log after two nightly runs.

    The first run loads batches staged before 2023. The second loads the rest,
    stopping after step 2 and then resuming.
    """
    warehouse = create_temp_warehouse(spark)
    staging_area = staging(spark, data_dir)
    early_headers_df = staging_area.table(HEADERS).filter(
        f"staged_at < {literal(datetime(2023, 1, 1))}"
    )
    cutoff_batch_id = early_headers_df.selectExpr("max(batch_id)").first()[0]
    run_nightly_pipeline(
        warehouse,
        replace(staging_area, visible=f"batch_id <= {literal(cutoff_batch_id)}"),
        "1",
    )
    run_nightly_pipeline(warehouse, staging_area, "2", last_step=2)
    run_nightly_pipeline(warehouse, staging_area, "2")
    return get_finished_steps(warehouse).selectExpr(
        "int(run_id) AS night",
        *("step_no", "job_name", "result", "new_messages"),
        "nvl(highest_batch, 0) AS highest_batch",
        *("rows_inserted", "rows_updated"),
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows opened, closed and left open by each batch of domestic summaries."""
    warehouse = create_temp_warehouse(spark)
    reporting.audit_history_load(
        warehouse,
        staging(spark, data_dir),
        RUN_ID,
        stream=DOMESTIC_STREAM,
        feed=SUMMARIES,
    )
    return warehouse.read(reporting.LOAD_AUDIT)


def held_back_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and excluded rows by feed, country and exclusion reason."""
    staging_area = staging(spark, data_dir)
    feeds = (ENTITIES, SUMMARIES, MEMBERS)
    return union_tagged(
        {feed: reporting.count_excluded_rows(staging_area, feed) for feed in feeds},
        "feed",
    )


def report_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported totals as of the start of 2021, 2023 and 2025."""
    as_of_times = [datetime(year, 1, 1) for year in (2021, 2023, 2025)]
    return reporting.report_totals_as_of(
        staging(spark, data_dir).documents(SUMMARIES), as_of_times
    )


def correction_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity and summary corrections that a history load would miss or misapply."""
    feed_dfs = {
        name: read_table(spark, data_dir, name) for name in (ENTITIES, SUMMARIES)
    }
    return union_tagged(
        {name: reporting.find_invalid_corrections(df) for name, df in feed_dfs.items()},
        "feed",
    )


def correction_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each foreign entity document through its correction chain to the original filing."""
    entities_df = read_table(spark, data_dir, ENTITIES).filter(
        f"{filings.FOREIGN} AND doc_type != '{filings.RESEND}'"
    )
    references_df = entities_df.selectExpr(
        "country", "doc_ref", "seq_id", "nullif(corr_doc_ref, '') AS corrects"
    )
    documents_df = get_first_per_key(references_df, ["country", "doc_ref"], ["seq_id"])
    return trace_roots(
        documents_df, "doc_ref", "corrects", scope=["country"]
    ).selectExpr(
        "country", "doc_ref", "root AS root_doc_ref", "int(hops) AS hops", "status"
    )


def _versions(
    spark: SparkSession, data_dir: str, stream: StreamConfig, feeds: Sequence[str]
) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    apply_changes(
        warehouse, staging(spark, data_dir), RUN_ID, stream=stream, feeds=feeds
    )
    columns = ["seq_id", "batch_id", "doc_ref", "valid_from", *END_COLUMNS]
    return union_tagged(
        {f: warehouse.read(HISTORY_TABLES[f]).select(*columns) for f in feeds}, "feed"
    )


def _run_naming_job(
    spark: SparkSession, data_dir: str, report_filter: str, job: Callable[..., None]
) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    staging_area = staging(spark, data_dir)
    naming.register_reports(
        warehouse, staging_area.documents(ENTITIES, report_filter), RUN_ID
    )
    job(warehouse, staging_area, RUN_ID)
    return warehouse.read(HISTORY_TABLES[ENTITIES])
