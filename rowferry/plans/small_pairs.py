"""Validate many small table pairs in a single query plan.

Most tables in a schema are small, so Spark job overhead far outweighs the cost of comparing their rows.
This module unions a batch of pairs, each in its own struct column, so they share every shuffle and
write. Each pair's detailed results are exposed as views over the batch's tables, and are identical to
those of comparing the pair individually.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from rowferry.functions.fingerprints import hash_sql
from rowferry.functions.fragments import all_not_null_sql, listed, quote
from rowferry.operators import diff
from rowferry.operators.checksums import build_side_aggregates
from rowferry.operators.grouping import aggregate
from rowferry.operators.pairs import SIDES, TablePair
from rowferry.operators.rows import union_all
from rowferry.sources.results import Run, build_pair_summary
from rowferry.sources.run_control import utc_now
from rowferry.sources.scratch import stage

# Query planning time grows with the number of pairs multiplied by their column count.
_PAIRS_PER_PLAN, _COLUMNS_PER_PLAN = 16, 300


@dataclass(frozen=True)
class SmallPair:
    """An aligned table pair small enough to batch, with the header fields for its summary."""

    heading: Mapping[str, Any]
    tables: TablePair


def batch_pairs(pairs: Iterable[SmallPair]) -> Iterator[list[SmallPair]]:
    """Group pairs into batches sized by the per-plan pair and column limits."""
    batch: list[SmallPair] = []
    for pair in pairs:
        column_count = sum(len(member.tables.columns) for member in [*batch, pair])
        if batch and (
            len(batch) == _PAIRS_PER_PLAN or column_count > _COLUMNS_PER_PLAN
        ):
            yield batch
            batch = []
        batch.append(pair)
    if batch:
        yield batch


def compare_and_store_batch(
    batch: Sequence[SmallPair], run: Run, sample_size: int
) -> None:
    """Compare a batch of pairs and write all their results atomically."""
    pairs = [member.tables for member in batch]
    batch_name = f"batches/{uuid.uuid4().hex}"
    started_at = utc_now()
    with run.warehouse.transaction() as txn:
        counts_df = stage(_count_copies_and_key_rows(pairs)).rows
        template_df = counts_df.select(
            "pair_no", *(f"row{pair_no}" for pair_no in range(len(pairs)))
        )
        differences = txn.append(
            f"{batch_name}/differences",
            diff.get_differing_rows(TablePair(template_df, template_df), counts_df),
        ).rows
        txn.append(
            f"{batch_name}/samples",
            _sample_differences(differences, pairs, sample_size),
        )
        totals = _collect_totals_by_pair(
            counts_df, build_side_aggregates("_hash", "{side}_copies"), len(pairs)
        )
        status_counts = _collect_totals_by_pair(
            differences, diff.STATUS_TOTALS, len(pairs)
        )
        for pair_no, member in enumerate(batch):
            for kind, last_col in (
                ("differences", "diff_count"),
                ("samples", "diff_sample_no"),
            ):
                columns = (
                    f"diff_status, diff_side, diff_copies, row{pair_no}.*, {last_col}"
                )
                view_sql = f"SELECT {columns} FROM {{batch}} WHERE pair_no = {pair_no}"
                txn.create_view(
                    f"{kind}/{member.heading['pair_name']}",
                    view_sql,
                    batch=f"{batch_name}/{kind}",
                )
            summary = build_pair_summary(
                member.tables.keys, totals[pair_no], status_counts[pair_no]
            )
            run.record(
                txn,
                {
                    **member.heading,
                    **summary,
                    "started_at": started_at,
                    "ended_at": utc_now(),
                },
            )


def _count_copies_and_key_rows(pairs: Sequence[TablePair]) -> DataFrame:
    """Count each distinct row's copies, and the rows sharing its key, on each side.

    Each window partition holds at most one small pair's rows.
    """
    keys = [pair.keys or pair.columns for pair in pairs]
    null_structs = [
        f"CAST(NULL AS STRUCT<{pair.source.schema.toNullable().toDDL()}>)"
        for pair in pairs
    ]

    def to_batch_rows(pair_no: int, pair: TablePair) -> DataFrame:
        struct_exprs = [
            *null_structs[:pair_no],
            f"struct({listed(pair.columns)})",
            *null_structs[pair_no + 1 :],
        ]
        return pair.stacked(
            f"{pair_no} AS pair_no",
            *(f"{expr} AS row{i}" for i, expr in enumerate(struct_exprs)),
            f"{hash_sql(pair.source.schema)} AS _hash",
            f"{all_not_null_sql(pair.keys)} AS _has_key",
        )

    unioned_df = union_all(
        to_batch_rows(*indexed_pair) for indexed_pair in enumerate(pairs)
    )
    copy_counts = aggregate(
        unioned_df, unioned_df.drop("_in_source").columns, **diff.COPY_COUNT_AGGREGATES
    )
    key_sql = ", ".join(
        f"row{pair_no}.{quote(name)}"
        for pair_no, names in enumerate(keys)
        for name in names
    )
    key_count_exprs = (
        f"IF(_has_key, sum({s}_copies) OVER (PARTITION BY pair_no, {key_sql}), 0) AS {s}_rivals"
        for s in SIDES
    )
    return copy_counts.selectExpr("*", *key_count_exprs)


def _sample_differences(
    differences: DataFrame, pairs: Sequence[TablePair], sample_size: int
) -> DataFrame:
    """Return the first ``sample_size`` differences per pair and status, ordered by key, then other columns."""
    order_by = ", ".join(
        f"row{pair_no}.{quote(name)} NULLS LAST"
        for pair_no, pair in enumerate(pairs)
        for name in (*pair.keys, *(field.name for field in pair.compared))
    )
    preceding_window = f"PARTITION BY pair_no, diff_status ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_offsets = differences.filter("diff_count > 0").selectExpr(
        "*", f"nvl(sum(diff_count) OVER ({preceding_window}), 0) AS _after"
    )
    sample_numbers = (
        f"sequence(int(_after) + 1, int(least(_after + diff_count, {sample_size})))"
    )
    return (
        with_offsets.filter(f"_after < {sample_size}")
        .selectExpr("*", f"explode({sample_numbers}) AS diff_sample_no")
        .drop("_after")
    )


def _collect_totals_by_pair(
    df: DataFrame, agg_exprs: Mapping[str, str], num_pairs: int
) -> list[dict[str, Any]]:
    totals_by_pair = {
        row.pair_no: row.asDict()
        for row in aggregate(df, ["pair_no"], **agg_exprs).collect()
    }
    return [
        totals_by_pair.get(pair_no, dict.fromkeys(agg_exprs, 0))
        for pair_no in range(num_pairs)
    ]
