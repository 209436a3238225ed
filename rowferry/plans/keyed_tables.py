"""Merge-on-read target for merge loads: a bucketed base table plus the changes since its last compaction.

``<name>_bucketed`` is bucketed by key, so a join on that key shuffles only the other side. Rows with null
or hot keys would skew a bucket, so they are stored in ``<name>_unbucketed``. A load appends its rows
to ``<name>_added`` and tombstones for the keys they supersede to ``<name>_replaced``. The view ``<name>``
exposes the current rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.fragments import (
    all_not_null_sql,
    quote,
    quote_identifiers,
    make_unique_name,
)
from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import lookup
from rowferry.operators.merges import Merge
from rowferry.operators.rows import union_all
from rowferry.session import get_shuffle_partitions
from rowferry.sources.layouts import TableLayout
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Transaction

# Compact the table once the accumulated changes exceed this fraction of its base rows.
_COMPACTION_THRESHOLD = 0.25
_ROWS_PER_BUCKET = 2_000_000
_MAX_BUCKETS = 100_000
# A key with at most this many rows is never treated as skewed, however small the table.
_HARMLESS_ROWS = 100_000
_PARTS = ("bucketed", "unbucketed", "added", "replaced")


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts by key. Keys may be duplicated or null."""

    name: str
    keys: Sequence[str]

    def is_bucketed(self, tables: Transaction) -> bool:
        """Return whether the table is bucketed by these keys."""
        layout = tables.layout(self._part("bucketed"))
        return layout is not None and layout.bucket_by == tuple(self.keys)

    def rows_with(self, tables: Transaction, rows: DataFrame) -> DataFrame:
        """Return the current rows that match ``rows`` on a non-null key."""
        return union_all(self.pieces_with(tables, rows))

    def pieces_with(self, tables: Transaction, rows: DataFrame) -> list[DataFrame]:
        """Like :meth:`rows_with`, but return the bucketed rows separately, since a union loses bucketing."""
        if self.is_bucketed(tables):
            part_dfs = {part: tables.read(self._part(part)) for part in _PARTS}
            queries = self._current_rows(part_dfs["added"].columns[-1])
            current_dfs = [
                rows.sparkSession.sql(query, **part_dfs) for query in queries
            ]
        else:
            current_dfs = [tables.read(self.name)]
        keys_df = rows.selectExpr(*quote_identifiers(self.keys)).distinct()
        return [
            lookup(df, keys_df, self.keys, "semi", unique=True) for df in current_dfs
        ]

    def merge(self, tables: Transaction, merge_plan: Merge) -> int:
        """Apply a merge plan with null-safe key matching and return the number of rows added.

        Only the plan's rows and keys are written, until the changes exceed a quarter of the table
        and trigger compaction.
        """
        self._open(tables, merge_plan.additions.schema)
        added_table = self._part("added")
        replaced_table = self._part("replaced")
        # Load numbers only need to increase, so the count of change rows is sufficient.
        load_no_expr = f"{self._count(tables, 'added', 'replaced')}L AS {quote(tables.read(added_table).columns[-1])}"
        if merge_plan.replaced_keys is not None:
            tables.append(
                replaced_table, merge_plan.replaced_keys.selectExpr("*", load_no_expr)
            )
        write_result = tables.append(
            added_table, merge_plan.additions.selectExpr("*", load_no_expr)
        )
        if self._count(
            tables, "added", "replaced"
        ) > _COMPACTION_THRESHOLD * self._count(tables, "bucketed", "unbucketed"):
            self.bucket(tables)
        return write_result.metrics["row_count"]

    def bucket(self, tables: Transaction) -> None:
        """Compact the current rows into at least as many buckets as the session has shuffle partitions."""
        current_df = tables.read(self.name)
        self._open(tables, current_df.schema)
        row_count = self._count(tables, "bucketed", "unbucketed", "added")
        num_buckets = min(
            max(
                math.ceil(row_count / _ROWS_PER_BUCKET),
                get_shuffle_partitions(current_df.sparkSession),
            ),
            _MAX_BUCKETS,
        )
        bucketed_df = current_df.filter(all_not_null_sql(self.keys))
        unbucketed_df = current_df.filter(f"NOT ({all_not_null_sql(self.keys)})")
        if row_count > _HARMLESS_ROWS:
            # Safe to broadcast: there are fewer hot keys than buckets.
            hot_keys_df = F.broadcast(
                self._keys_above(
                    bucketed_df, max(row_count // num_buckets, _HARMLESS_ROWS)
                )
            )
            bucketed_df, unbucketed_df = lookup(
                bucketed_df, hot_keys_df, self.keys, "anti"
            ), unbucketed_df.union(lookup(bucketed_df, hot_keys_df, self.keys, "semi"))
        self._create(tables, current_df.schema)
        tables.replace(
            self._part("bucketed"),
            bucketed_df,
            TableLayout(bucket_by=tuple(self.keys), buckets=num_buckets),
        )
        tables.append(self._part("unbucketed"), unbucketed_df)

    def _keys_above(self, rows: DataFrame, threshold: int) -> DataFrame:
        count_col = make_unique_name("copies", self.keys)
        return stage(
            aggregate(rows, self.keys, **{count_col: "count(1)"})
            .filter(f"{count_col} > {threshold}")
            .drop(count_col)
        ).rows

    def _open(self, tables: Transaction, schema: StructType) -> None:
        """Create the backing tables if the table is missing, plain or has other keys. A plain table is not rewritten."""
        replaced_table = self._part("replaced")
        unbucketed_table = self._part("unbucketed")
        if conflicting_names := set(map(self._part, _PARTS)) & set(tables.names()):
            raise ValueError(
                f"{self.name} cannot be loaded by key beside the tables {sorted(conflicting_names)}"
            )
        if tables.layout(self.name):
            tables.rename(self.name, unbucketed_table)
            self._create(tables, schema, but=unbucketed_table)
        elif not tables.exists(self.name):
            self._create(tables, schema)
        elif not tables.exists(replaced_table):
            raise ValueError(f"{self.name} is the view of another job")
        elif tables.read(replaced_table).columns[:-1] != list(self.keys):
            tables.replace(unbucketed_table, tables.read(self.name))
            self._create(tables, schema, but=unbucketed_table)

    def _create(
        self, tables: Transaction, schema: StructType, but: str | None = None
    ) -> None:
        """Create empty backing tables, except the one named by ``but``, and publish the view."""
        load_no_col = make_unique_name("load_no", schema.names)
        added_schema, replaced_schema = (
            StructType([schema[name] for name in names])
            for names in (schema.names, self.keys)
        )
        part_schemas = (
            schema,
            schema,
            added_schema.add(load_no_col, "long"),
            replaced_schema.add(load_no_col, "long"),
        )
        for part_table, part_schema in zip(map(self._part, _PARTS), part_schemas):
            if part_table != but:
                tables.create(part_table, part_schema)
        sql = " UNION ALL ".join(self._current_rows(load_no_col))
        tables.create_view(
            self.name, sql, **{part: self._part(part) for part in _PARTS}
        )

    def _current_rows(self, load_no_col: str) -> tuple[str, str]:
        """Build two queries over the backing tables: one for current bucketed rows, one for all other current rows."""

        def build_join_condition(equality_op: str) -> str:
            condition = " AND ".join(
                f"own.{key} {equality_op} gone.{key}"
                for key in quote_identifiers(self.keys)
            )
            return condition.replace("{", "{{").replace("}", "}}")

        return (
            f"SELECT * FROM {{bucketed}} own ANTI JOIN {{replaced}} gone ON {build_join_condition('=')}",
            f"""SELECT * FROM {{unbucketed}} own ANTI JOIN {{replaced}} gone ON {build_join_condition("<=>")}
            UNION ALL SELECT * EXCEPT ({load_no_col}) FROM {{added}} own ANTI JOIN {{replaced}} gone
                ON {build_join_condition("<=>")} AND own.{load_no_col} < gone.{load_no_col}""",
        )

    def _count(self, tables: Transaction, *parts: str) -> int:
        return sum(tables.row_count(self._part(part)) for part in parts)

    def _part(self, part: str) -> str:
        return f"{self.name}_{part}"
