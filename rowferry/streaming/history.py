"""Maintain a history table from an out-of-order stream, where corrections may precede their documents."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowferry.operators.grouping import aggregate
from rowferry.operators.history import (
    CLOSES_VERSION,
    OPENS_VERSION,
    add_first_corrections,
    open_versions,
)
from rowferry.operators.joins import (
    filter_by_value_range,
    filter_by_keys,
    exclude_existing_keys,
)
from rowferry.plans.history_tables import HistoryTable
from rowferry.sources.layouts import DEFAULT_LAYOUT
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Transaction, Warehouse
from rowferry.streaming.arrivals import start_transactional_stream


def stream_history(
    changes_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    scope: Sequence[str],
    blank_safe: Collection[str] = (),
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``table`` to match a single batch load of all changes received so far.

    No watermark is used. Every correction is persisted in ``<table>_corrections``. New documents are joined
    to all stored corrections, while existing documents are joined only to the current micro-batch's
    corrections. Each match appends an end record, and the history uses the one from the earliest batch.
    Files outside the micro-batch's range of document references are skipped.
    ``prepare`` can first filter each micro-batch and add ``received_at`` from static tables.
    """
    corrections_table = f"{table}_corrections"
    history = HistoryTable(table, layout=DEFAULT_LAYOUT, precedence="corrected_in")

    def build_end_records(
        versions_df: DataFrame, corrections_df: DataFrame
    ) -> DataFrame:
        matched_df = add_first_corrections(
            versions_df, corrections_df, scope, blank_safe
        )
        return matched_df.selectExpr(
            "batch_id",
            "seq_id",
            "corrected_in",
            "corrected_at - INTERVAL 1 SECOND AS valid_to",
        )

    def update_history(txn: Transaction, batch_df: DataFrame) -> None:
        staged_df = stage(prepare(batch_df) if prepare else batch_df).rows
        corrections_df = aggregate(
            staged_df.filter(f"{CLOSES_VERSION} AND corr_doc_ref IS NOT NULL"),
            [*scope, "corr_doc_ref", "batch_id"],
            received_at="min(received_at)",
        )
        corrections_df = txn.append(corrections_table, corrections_df).rows
        new_versions_df = open_versions(staged_df.filter(OPENS_VERSION).distinct())
        if txn.exists(table):
            existing_df = history.versions(txn)
            corrected_refs_df = corrections_df.selectExpr("corr_doc_ref AS doc_ref")
            history.add_ends(
                txn,
                build_end_records(
                    filter_by_value_range(existing_df, corrected_refs_df, "doc_ref"),
                    corrections_df,
                ),
            )
            new_versions_df = exclude_existing_keys(
                new_versions_df,
                filter_by_value_range(existing_df, staged_df, "seq_id").select(
                    "seq_id"
                ),
                ["seq_id"],
            )
        inserted_df = history.add_versions(txn, new_versions_df).rows
        inserted_refs_df = inserted_df.selectExpr("doc_ref AS corr_doc_ref")
        candidate_corrections_df = filter_by_value_range(
            txn.read(corrections_table), inserted_refs_df, "corr_doc_ref"
        )
        history.add_ends(
            txn,
            build_end_records(
                inserted_df,
                filter_by_keys(
                    candidate_corrections_df, inserted_refs_df, ["corr_doc_ref"]
                ),
            ),
        )

    return start_transactional_stream(
        changes_df, warehouse, table, update_history, every
    )
