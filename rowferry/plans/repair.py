"""Repair a target table after validation: resync its rows, or trace rows whose key has changed."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowferry.functions.fragments import quote_identifiers
from rowferry.operators import linkage
from rowferry.operators.checksums import compare_keys, table_checksum
from rowferry.operators.diff import count_row_copies
from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import lookup
from rowferry.operators.merges import Merge
from rowferry.operators.pairs import TablePair, align, conform_to_schema
from rowferry.plans.keyed_tables import KeyedTable
from rowferry.plans.validation import ValidationError
from rowferry.sources.run_control import logged_job
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def repair_table(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    run_id: str,
) -> DataFrame:
    """Sync a warehouse table with its source, rewriting only the rows of mismatched keys.

    The rows to delete and insert are written to ``<table>_repairs``. Nothing is committed unless
    the repaired table matches the source. Returns one row per repaired key, with its
    ``action``, ``rows_deleted`` and ``rows_inserted``.
    """
    with logged_job(warehouse, run_id, "repair_table", table) as job:
        target_df = job.tables.read(table)
        expected_df = conform_to_schema(source, target_df.schema)
        pair = align(expected_df, target_df, keys)
        repairs = job.tables.replace(
            f"{table}_repairs",
            plan_repairs(pair),
            rows_deleted="nvl(sum(copies_to_delete), 0)",
            rows_inserted="nvl(sum(copies_to_insert), 0)",
        )
        if repairs.metrics["row_count"]:
            merge_keys = pair.keys or pair.columns
            mismatched_keys = repairs.rows.selectExpr(
                *quote_identifiers(merge_keys)
            ).distinct()
            KeyedTable(table, merge_keys).merge(
                job.tables,
                Merge(
                    lookup(
                        expected_df,
                        mismatched_keys,
                        merge_keys,
                        "semi",
                        null_safe=merge_keys,
                    ),
                    mismatched_keys,
                ),
            )
        if (
            not table_checksum(align(source, job.tables.read(table)))
            .first()
            .checksum_match
        ):
            raise ValidationError(
                f"{table} still differs from its source after the repair"
            )
        job.facts.update(
            {name: repairs.metrics[name] for name in ("rows_deleted", "rows_inserted")}
        )
    return aggregate(
        repairs.rows.withColumnRenamed("repair_action", "action"),
        [*pair.keys, "action"],
        rows_deleted="sum(copies_to_delete)",
        rows_inserted="sum(copies_to_insert)",
    )


def plan_repairs(pair: TablePair) -> DataFrame:
    """Return each distinct row whose source and target counts differ, with its repair action."""
    mismatched_keys = (
        compare_keys(pair)
        .filter("diff_status != 'match'")
        .selectExpr(
            *quote_identifiers(pair.keys),
            """CASE WHEN target_rows = 0 THEN 'insert' WHEN source_rows = 0 THEN 'delete'
                ELSE 'replace' END AS repair_action""",
        )
    )
    actions = stage(mismatched_keys).rows
    sides = (
        lookup(side, actions, pair.keys, "inner", null_safe=pair.keys)
        for side in (pair.source, pair.target)
    )
    return (
        count_row_copies(TablePair(*sides))
        .filter("source_copies != target_copies")
        .selectExpr(
            "*",
            "greatest(target_copies - source_copies, 0) AS copies_to_delete",
            "greatest(source_copies - target_copies, 0) AS copies_to_insert",
        )
    )


def trace_rekeyed_rows(
    warehouse: Warehouse, pair: TablePair, holdout_condition: str, run_id: str
) -> DataFrame:
    """Link each target row to its source row without using the key, and evaluate linkage accuracy.

    Rows that still match by key are the training data, except those whose ``key`` satisfies the SQL
    predicate ``holdout_condition``. Writes and returns ``row_links``, and writes the accuracy on the
    holdout set to ``row_link_accuracy``.
    """
    with logged_job(warehouse, run_id, "trace_rekeyed_rows", "row_links") as job:
        records = linkage.get_uniquely_keyed_records(pair)
        match_probabilities = linkage.estimate_match_probabilities(
            records, f"NOT ({holdout_condition})"
        )
        links = job.tables.replace(
            "row_links", linkage.link_records(records, match_probabilities)
        ).rows
        accuracy = linkage.evaluate_links(records, links, holdout_condition)
        report = job.tables.replace(
            "row_link_accuracy", accuracy, accuracy="max(accuracy)"
        )
    log.info("accuracy on held-out rows: %s", report.metrics["accuracy"])
    return links
