"""SCD Type 2 history stored as two append-only tables: versions and their end records.

Each version is written once, to ``<name>_versions``. Closing it appends one narrow row to ``<name>_ends``.
The view ``<name>`` joins the two and exposes ``valid_to`` and ``is_current``. Spark eliminates the join
from queries that use neither column, and pushes ``batch_id`` predicates down to both sides.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowferry.functions.fragments import listed, literal
from rowferry.operators.grouping import aggregate
from rowferry.operators.history import END_COLUMNS, open_versions
from rowferry.operators.joins import lookup, exclude_existing_keys
from rowferry.operators.key_filters import prefilter_by_keys, filter_matching_rows
from rowferry.sources.layouts import BATCH_PARTITIONED_LAYOUT, TableLayout
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Transaction, WriteResult


@dataclass(frozen=True)
class HistoryTable:
    """A history table whose versions are identified by ``batch_id`` and the ``key`` columns.

    If a version has several end records, the earliest is used, or the first by the integer column
    ``precedence`` if set. ``labels`` are string columns that a later job populates once, in ``<name>_labels``.
    """

    name: str
    key: Sequence[str] = ("seq_id",)
    layout: TableLayout = BATCH_PARTITIONED_LAYOUT
    labels: Sequence[str] = ()
    precedence: str | None = None

    def versions(self, tables: Transaction) -> DataFrame:
        """Return every stored version as an open version, even if it has since been closed."""
        return open_versions(tables.read(f"{self.name}_versions"), start="valid_from")

    def ends(self, tables: Transaction) -> DataFrame:
        """Return the ``batch_id``, key and ``valid_to`` of closed versions."""
        return tables.read(f"{self.name}_ends")

    def with_labels(self, tables: Transaction, versions_df: DataFrame) -> DataFrame:
        """Join labels onto staged versions. Unlike the view, this prefilters the labels to reduce the shuffle."""
        version_key = ["batch_id", *self.key]
        labels_df = filter_matching_rows(
            tables.read(f"{self.name}_labels"), versions_df, version_key
        )
        return lookup(
            versions_df,
            aggregate(
                labels_df, version_key, **{name: f"max({name})" for name in self.labels}
            ),
            version_key,
        )

    def add_versions(
        self,
        tables: Transaction,
        versions_df: DataFrame,
        made_from: DataFrame | None = None,
    ) -> WriteResult:
        """Append rows as open versions, creating the history if needed. See :meth:`TableLayout.write`."""
        versions_df = versions_df.drop(*END_COLUMNS, *self.labels)
        if not tables.exists(f"{self.name}_versions"):
            self._create(tables, versions_df)
        return self._append(tables, "versions", versions_df, "inserted", made_from)

    def add_ends(self, tables: Transaction, versions_df: DataFrame) -> WriteResult:
        """Append an end record for each version with a non-null ``valid_to``. Only end record columns are read."""
        closed_df = versions_df.filter("valid_to IS NOT NULL").select(
            *self.ends(tables).columns
        )
        return self._append(tables, "ends", closed_df, "updated")

    def end_if_open(self, tables: Transaction, versions_df: DataFrame) -> WriteResult:
        """Append end records like :meth:`add_ends`, skipping versions that are already closed."""
        if not tables.row_count(f"{self.name}_ends"):
            return self.add_ends(tables, versions_df)
        ends_df = self.ends(tables)
        version_key = ["batch_id", *self.key]
        staged_ends = stage(
            versions_df.filter("valid_to IS NOT NULL").select(*ends_df.columns),
            oldest="min(batch_id)",
        )
        existing_df = ends_df.filter(
            f"batch_id >= {literal(staged_ends.metrics['oldest'])}"
        )
        return self.add_ends(
            tables,
            exclude_existing_keys(
                staged_ends.rows,
                prefilter_by_keys(existing_df, staged_ends.rows, version_key),
                version_key,
            ),
        )

    def add_labels(self, tables: Transaction, versions_df: DataFrame) -> WriteResult:
        """Append labels for the given versions. A non-null label must never be given a different value."""
        return self._append(
            tables,
            "labels",
            versions_df.select("batch_id", *self.key, *self.labels),
            "updated",
        )

    def _append(
        self,
        tables: Transaction,
        part: str,
        df: DataFrame,
        counter_name: str,
        made_from: DataFrame | None = None,
    ) -> WriteResult:
        write_result = tables.append(f"{self.name}_{part}", df, made_from=made_from)
        tables.counts[self.name][counter_name] += write_result.metrics["row_count"]
        return write_result

    def _create(self, tables: Transaction, versions_df: DataFrame) -> None:
        if tables.exists(self.name):
            raise ValueError(f"{self.name} exists and is not a history")
        version_key = ["batch_id", *self.key]
        precedence_exprs = [f"0L AS {self.precedence}"] if self.precedence else []
        valid_to_expr = (
            f"min(struct({self.precedence}, valid_to)).valid_to"
            if self.precedence
            else "min(valid_to)"
        )

        def build_join_clause(part: str, agg_sql: str) -> str:
            join_condition = " AND ".join(
                f"{part}.{name} = versions.{name}" for name in version_key
            )
            return f"LEFT JOIN (SELECT {listed(version_key)}, {agg_sql} FROM {{{part}}} GROUP BY ALL) {part} ON {join_condition}"

        part_dfs = {
            "versions": versions_df,
            "ends": versions_df.selectExpr(
                *version_key, *precedence_exprs, "valid_from AS valid_to"
            ),
        }
        join_clauses = [build_join_clause("ends", f"{valid_to_expr} AS valid_to")]
        if self.labels:
            part_dfs["labels"] = versions_df.selectExpr(
                *version_key, *(f"'' AS {name}" for name in self.labels)
            )
            join_clauses.append(
                build_join_clause(
                    "labels",
                    ", ".join(f"max({name}) AS {name}" for name in self.labels),
                )
            )
        for part, template_df in part_dfs.items():
            tables.create(
                f"{self.name}_{part}",
                template_df.schema,
                *([self.layout] if part == "versions" else []),
            )
        select_list = ", ".join(
            ["versions.*", *self.labels, "valid_to", "valid_to IS NULL AS is_current"]
        )
        sql = (
            f"SELECT {select_list} FROM {{versions}} versions {' '.join(join_clauses)}"
        )
        tables.create_view(
            self.name, sql, **{part: f"{self.name}_{part}" for part in part_dfs}
        )
