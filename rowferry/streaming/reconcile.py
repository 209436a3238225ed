"""Reconcile a streaming target against its source, one micro-batch at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowferry.functions.fingerprints import hash_sql
from rowferry.functions.fragments import all_not_null_sql, quote_identifiers
from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import filter_by_value_range, lookup, filter_by_keys
from rowferry.operators.pairs import TablePair
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Transaction, Warehouse
from rowferry.streaming.arrivals import start_transactional_stream


def stream_reconcile(
    pair: TablePair,
    warehouse: Warehouse,
    name: str,
    group_by: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Reconcile each row of a streaming target against a static source.

    The ``verdict`` is ``no_key``, ``missing_in_source``, ``identical`` or ``changed``. Counts per
    group and verdict are stored in ``<name>_counts``, and rows that are not identical in
    ``<name>_differences``. The source is read once to build a narrow index of keys and row hashes.
    The index is sorted by key, so each micro-batch scans only its own key range.
    """
    keys = pair.keys
    counts_table = f"{name}_counts"
    index_table = f"{name}_source_hashes"
    hash_expr = f"{hash_sql(pair.source.schema)} AS _hash"

    def reconcile_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if not txn.exists(index_table):
            keyed_df = pair.source.filter(all_not_null_sql(keys))
            txn.append(
                index_table,
                keyed_df.selectExpr(*quote_identifiers(keys), hash_expr)
                .distinct()
                .orderBy(*quote_identifiers(keys)),
            )
        pruned_index_df = filter_by_value_range(
            txn.read(index_table), batch_df, keys[0]
        )
        status_df = _add_match_status(
            batch_df.selectExpr("*", hash_expr), pruned_index_df, keys
        )
        txn.append(f"{name}_differences", status_df.filter("verdict != 'identical'"))
        group_cols = [*group_by, "verdict"]
        counts_df = aggregate(status_df, group_cols, row_count="count(1)")
        if txn.exists(counts_table):
            counts_df = aggregate(
                counts_df.union(txn.read(counts_table)),
                group_cols,
                row_count="sum(row_count)",
            )
        txn.replace(counts_table, counts_df)

    return start_transactional_stream(
        pair.target, warehouse, name, reconcile_batch, trigger_interval
    )


def _add_match_status(
    df: DataFrame, source_hashes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``verdict`` column by comparing each row's key and hash with the source.

    Only keys and hashes are joined to the source. Full rows are joined only to the small set of mismatches.
    """
    join_cols = [*keys, "_hash"]
    batch_hashes_df = (
        df.filter(all_not_null_sql(keys))
        .selectExpr(*quote_identifiers(join_cols))
        .distinct()
    )
    matched_df = filter_by_keys(source_hashes_df, batch_hashes_df, keys)
    matched_keys_df = matched_df.selectExpr(
        *quote_identifiers(keys), "true AS _has_key"
    ).distinct()
    mismatches_df = lookup(
        lookup(batch_hashes_df, matched_df, join_cols, "anti"), matched_keys_df, keys
    ).selectExpr(
        *quote_identifiers(join_cols),
        "IF(_has_key, 'changed', 'missing_in_source') AS _fault",
    )
    verdict_expr = (
        f"IF({all_not_null_sql(keys)}, nvl(_fault, 'identical'), 'no_key') AS verdict"
    )
    return (
        lookup(df, stage(mismatches_df).rows, join_cols)
        .selectExpr("*", verdict_expr)
        .drop("_hash", "_fault")
    )
