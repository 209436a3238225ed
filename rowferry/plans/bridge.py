"""Maintain the versioned bridge table between foreign messages and the entities they report on.

For any point in time, the table identifies the message that holds an entity's report for a period.
A later message supersedes earlier ones, and a withdrawal closes the report.
"""

from pyspark.sql import DataFrame

from rowferry.functions.fragments import listed
from rowferry.operators.grouping import aggregate
from rowferry.operators.history import (
    open_versions,
    supersede_versions,
    withdraw_reports,
)
from rowferry.operators.joins import (
    replace_nulls_with_blanks,
    lookup,
    exclude_existing_keys,
)
from rowferry.operators.key_filters import prefilter_by_keys
from rowferry.operators.merges import build_incremental_predicate, get_high_water_mark
from rowferry.operators.rows import union_distinct
from rowferry.plans.filings import (
    ENTITIES,
    FOREIGN,
    HEADERS,
    IS_DATA_REPORT,
    SENDER_KEY,
    SUMMARIES,
    WITHDRAWAL,
    FilingSource,
)
from rowferry.plans.history_tables import HistoryTable
from rowferry.session import run_concurrently
from rowferry.sources.layouts import DEFAULT_LAYOUT
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Transaction, Warehouse

BRIDGE = "message_bridge"
WITHDRAWN_REPORTS = "withdrawn_reports"
LINK = ["message_id", "body_id", "entity_tin"]
REPORT_KEY = ["country", "sender_id", "entity_tin", "report_period"]

# Not partitioned by batch, because links are looked up by report key across all batches.
_HISTORY = HistoryTable(BRIDGE, LINK, DEFAULT_LAYOUT)


def maintain_message_bridge(
    warehouse: Warehouse,
    filings: FilingSource,
    run_id: str,
    last_good_batch: int | None = None,
) -> None:
    """Append the links from new batches and recompute the end times of the affected reports.

    Withdrawals are stored in a separate table because they can also close late-arriving links, which
    were received before the withdrawal but staged in a later batch.
    """

    def read_documents(feed: str, condition: str) -> DataFrame:
        rows = filings.documents(
            feed, f"{FOREIGN} AND entity_tin IS NOT NULL AND {condition}"
        )
        return replace_nulls_with_blanks(rows, SENDER_KEY)

    job_name = "maintain_message_bridge"
    with filings.job(
        warehouse, run_id, job_name, FOREIGN, last_good_batch, BRIDGE
    ) as txn:
        existing = txn.read(BRIDGE) if txn.exists(BRIDGE) else None
        is_new = build_incremental_predicate(
            "batch_id", get_high_water_mark(existing, "batch_id", last_good_batch)
        )

        def append_new_links() -> DataFrame:
            feed_dfs = [
                read_documents(feed, f"{IS_DATA_REPORT} AND {is_new}")
                for feed in (ENTITIES, SUMMARIES)
            ]
            links = union_distinct(feed_dfs, LINK)
            headers = replace_nulls_with_blanks(
                filings.table(HEADERS).filter(f"{FOREIGN} AND {is_new}"), SENDER_KEY
            )
            written = _HISTORY.add_versions(
                txn, open_versions(lookup(links, headers, ["message_id"]))
            )
            return open_versions(written.rows, start="valid_from")

        def append_new_withdrawals() -> DataFrame:
            withdrawals = read_documents(
                ENTITIES, f"doc_type = '{WITHDRAWAL}' AND {is_new}"
            )
            reports = _get_withdrawn_reports(
                read_documents(ENTITIES, IS_DATA_REPORT), withdrawals
            )
            # A batch with only withdrawals does not advance the high-water mark, so it may be reprocessed.
            if txn.exists(WITHDRAWN_REPORTS):
                already_loaded = txn.read(WITHDRAWN_REPORTS).filter(is_new)
                reports = exclude_existing_keys(
                    stage(reports).rows, already_loaded, reports.columns
                )
            return txn.append(WITHDRAWN_REPORTS, reports).rows

        links, withdrawn = run_concurrently(
            warehouse.spark, [append_new_links, append_new_withdrawals]
        )
        if existing is None:
            _HISTORY.add_ends(txn, _compute_link_end_times(links, withdrawn))
        else:
            _close_links(
                txn, existing, links, union_distinct([links, withdrawn], REPORT_KEY)
            )


def _compute_link_end_times(links: DataFrame, withdrawn: DataFrame) -> DataFrame:
    return withdraw_reports(
        stage(supersede_versions(links, REPORT_KEY)).rows, withdrawn, REPORT_KEY
    )


def _close_links(
    txn: Transaction, existing: DataFrame, new_links: DataFrame, report_keys: DataFrame
) -> None:
    """Write end times for new links, and for existing links of the same reports that now end earlier."""
    candidates = prefilter_by_keys(existing, report_keys, REPORT_KEY)
    affected_links = lookup(candidates, report_keys, REPORT_KEY, "semi").selectExpr(
        "*", "valid_to AS stored_end"
    )
    links = stage(new_links.unionByName(affected_links, allowMissingColumns=True)).rows
    withdrawn = lookup(txn.read(WITHDRAWN_REPORTS), report_keys, REPORT_KEY, "semi")
    _HISTORY.add_ends(
        txn,
        _compute_link_end_times(links, withdrawn).filter("NOT valid_to <=> stored_end"),
    )


def _get_withdrawn_reports(documents: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Return the report each withdrawal refers to, with the withdrawn document's start time and batch."""
    sender_entity_key = ["country", "sender_id", "entity_tin"]
    earliest_per_batch = aggregate(
        documents.withColumnRenamed("batch_id", "document_batch"),
        [*REPORT_KEY, "doc_ref", "document_batch"],
        document_from="min(received_at)",
    )
    # Prune duplicates: a copy of a document closes additional links only if it predates all copies in earlier batches.
    has_older_sql = f"""min(document_from) OVER (PARTITION BY {listed(REPORT_KEY)}, doc_ref ORDER BY document_batch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= document_from AS has_older"""
    earliest_docs = (
        earliest_per_batch.selectExpr("*", has_older_sql)
        .filter("has_older IS NOT TRUE")
        .drop("has_older")
    )
    withdrawal_refs = withdrawals.selectExpr(
        *sender_entity_key,
        "corr_doc_ref AS doc_ref",
        "batch_id",
        "received_at AS withdrawn_at",
    )
    return lookup(
        withdrawal_refs.distinct(),
        earliest_docs,
        [*sender_entity_key, "doc_ref"],
        "inner",
        where="document_batch <= batch_id",
    )
