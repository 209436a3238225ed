"""Helpers for selecting documents by id, based on the narrow result table of an operator."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.operators.key_filters import KeyFilter
from rowferry.sources.scratch import StagedResult, stage

# This many narrow rows roughly match Spark's default 10 MB broadcast threshold.
FEW_ROWS = 250_000
# A hash table of this many ids takes less than 100 MB.
MOST_BROADCAST_IDS = 1_000_000


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by the empty string."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def rename_staged_columns(table: StagedResult, *names: str) -> StagedResult:
    """Return the same staged result with its columns renamed."""
    return StagedResult(table.rows.toDF(*names), table.metrics)


def is_small_table(table: StagedResult) -> bool:
    """Return whether a narrow table has few enough rows to broadcast."""
    return table.metrics["row_count"] <= FEW_ROWS


def broadcast_if_small(table: StagedResult) -> DataFrame:
    """Return a narrow table for a join, with a broadcast hint if it is small. Larger tables are left to shuffle."""
    return F.broadcast(table.rows) if is_small_table(table) else table.rows


def join_texts(ids: StagedResult, texts_df: DataFrame) -> DataFrame:
    """Join a narrow table to the texts on ``doc_id``, avoiding a shuffle of unmatched texts.

    The table is broadcast if it is small enough. Otherwise a key filter of its ids is broadcast instead.
    """
    if _can_broadcast(ids):
        return texts_df.join(F.broadcast(ids.rows), "doc_id")
    return KeyFilter.of(ids, ["doc_id"]).passed(texts_df).join(ids.rows, "doc_id")


def filter_by_ids(documents: DataFrame, ids: StagedResult, how: str) -> DataFrame:
    """Filter documents with a null-safe ``semi`` or ``anti`` join against ``ids`` on ``doc_id``.

    If ``ids`` is too large to broadcast, only documents that pass its key filter are shuffled. Documents
    with a null id are never shuffled, because they would all land in one task.
    """

    def join_null_safe(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(
            right_df, left_df["doc_id"].eqNullSafe(right_df["doc_id"]), how
        )

    if _can_broadcast(ids):
        return join_null_safe(documents, F.broadcast(ids.rows))
    key_filter = KeyFilter.of(ids, ["doc_id"])
    non_null_id_df = documents.filter("doc_id IS NOT NULL")
    null_id_df = join_null_safe(
        documents.filter("doc_id IS NULL"),
        F.broadcast(ids.rows.filter("doc_id IS NULL").limit(1)),
    )
    joined_df = join_null_safe(
        key_filter.passed(non_null_id_df), ids.rows.filter("doc_id IS NOT NULL")
    ).unionByName(null_id_df)
    return (
        joined_df
        if how == "semi"
        else joined_df.unionByName(key_filter.stopped(non_null_id_df))
    )


def select_kept_documents(
    documents: DataFrame,
    decisions_df: DataFrame,
    resolve_duplicates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the documents, with all columns, whose ``doc_id`` is marked ``kept`` in ``decisions_df``.

    When several rows share a kept id (including null), ``resolve_duplicates`` selects which of them to keep.
    """
    per_id_df = decisions_df.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    dropped_or_duplicate_ids = stage(
        per_id_df.filter("NOT kept OR copies > 1"), shared="count_if(kept)"
    )
    unique_df = filter_by_ids(documents, dropped_or_duplicate_ids, "anti")
    if not dropped_or_duplicate_ids.metrics["shared"]:
        return unique_df
    duplicates_df = filter_by_ids(
        documents, stage(dropped_or_duplicate_ids.rows.filter("kept")), "semi"
    )
    return unique_df.unionByName(resolve_duplicates(duplicates_df))


def _can_broadcast(ids: StagedResult) -> bool:
    """Like :func:`is_small_table` but with a higher limit, because this broadcast avoids shuffling texts."""
    return ids.metrics["row_count"] <= MOST_BROADCAST_IDS
