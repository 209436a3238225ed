"""File-based table storage with atomic multi-table transactions.

Each append or overwrite goes to a new, immutable directory. A small commit file then lists each table's
directories, and readers see only committed data, so a job that fails before committing has no visible
effect. Reading a table scans its directories.

Row-level updates and deletes are not supported. A job that modifies rows appends the changes to a
separate table and can publish a SQL view that merges them on read.

Only one application may write to a warehouse at a time, but it may use any number of threads.
"""

import json
import re
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import timedelta
from decimal import Decimal
from functools import cached_property, lru_cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.fragments import quote_identifiers
from rowferry.operators.pairs import conform_to_schema
from rowferry.session import splitting_hot_keys
from rowferry.sources.commits import CommitLog
from rowferry.sources.files import small_table
from rowferry.sources.filesystem import Folder, TemporaryFolder
from rowferry.sources.layouts import DEFAULT_LAYOUT, TableLayout
from rowferry.sources.scratch import scratch_scope
from rowferry.sources.tables import Source

_TABLE, _NOTE = "table:", "note:"
_RECORDS_PER_LOG_FILE = 200
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableMetadata:
    """Table metadata stored in a commit. ``folders`` are relative to the warehouse root."""

    file_format: str
    schema: str
    layout: TableLayout = DEFAULT_LAYOUT
    folders: tuple[str, ...] = ()
    rows: int = 0
    is_log: bool = False


@dataclass(frozen=True)
class ViewDefinition:
    """A SQL query and a mapping from its ``{placeholders}`` to table names."""

    sql: str
    tables: dict[str, str]


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer concurrently modified a table that this transaction also modifies."""


@dataclass(frozen=True)
class WriteResult:
    """The rows just written and the metrics observed during the write."""

    _scan: Callable[[], DataFrame]
    metrics: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from storage."""
        return self._scan()


class Warehouse(Source):
    """The committed tables and views under one root directory."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.folder = Folder(spark, path)
        super().__init__(spark, self.folder.path)
        self.file_format = file_format
        # Data directories are immutable, so their file listings can be cached.
        self.scan = lru_cache(maxsize=32)(self._scan)
        self._commits = CommitLog(self.folder)
        self._own_folders: dict[str, TemporaryFolder] = {}
        self._unused_since: dict[str, float] = {}

    def tables(self) -> list[str]:
        return self.current().names()

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table or view. Later commits do not affect the returned DataFrame."""
        return self.current().read(table)

    def current(self) -> "Transaction":
        """Return a snapshot of the latest commit for consistent reads across tables."""
        return Transaction(self, self._committed())

    def read_log(self, table: str, schema: str) -> DataFrame:
        """Read a log table, returning an empty DataFrame if no records have been committed."""
        return (
            self.read(table)
            if table in self._committed()
            else small_table(self.spark, schema, [])
        )

    def note(self, name: str) -> Any:
        """Return a small metadata value committed by a transaction, or None if it is not set."""
        return self._commits.latest().get(_NOTE + name)

    def live_folders(self) -> set[str]:
        """Return the relative paths of the data and partition directories that tables currently reference."""
        return {
            path
            for table in self._committed().values()
            if isinstance(table, TableMetadata)
            for path in table.folders
        }

    def clear_unused(self, grace: timedelta = timedelta()) -> None:
        """Delete directories written by this instance that no table references, even in part.

        To protect active readers, a directory is deleted only once ``grace`` has elapsed since a call first found it unused.
        """
        with self._commits.lock:
            now = time.monotonic()
            live_paths = self.live_folders()
            for path in (
                self._own_folders.keys()
                - live_paths
                - {partition.rpartition("/")[0] for partition in live_paths}
            ):
                if (
                    now - self._unused_since.setdefault(path, now)
                    >= grace.total_seconds()
                ):
                    self._own_folders.pop(path).remove()
                    del self._unused_since[path]

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit the block's changes atomically on exit, or roll them back if it raises.

        DataFrames staged inside the block are valid only within it.
        """
        base_snapshot = self._committed()
        txn = Transaction(self, dict(base_snapshot))
        try:
            with splitting_hot_keys(self.spark), scratch_scope():
                yield txn
            self._publish(txn, base_snapshot)
        finally:
            with self._commits.lock:
                self._own_folders.update(txn.new_folders)

    def _publish(
        self,
        txn: "Transaction",
        base_snapshot: dict[str, TableMetadata | ViewDefinition],
    ) -> None:
        new_snapshot = dict.fromkeys(base_snapshot) | txn.tables
        changed_tables = {
            name: table
            for name, table in new_snapshot.items()
            if table != base_snapshot.get(name)
        }
        with self._commits.lock:
            latest_snapshot = self._committed()
            for name in changed_tables:
                if (
                    latest_snapshot.get(name) != base_snapshot.get(name)
                    or name in txn.logs
                ):
                    raise ConcurrentWriteError(f"{name} was changed by another writer")
            for name in txn.logs:
                changed_tables[name] = self._extended_log(
                    txn, name, latest_snapshot.get(name)
                )
            notes = {_NOTE + name: note for name, note in txn.notes.items()}
            self._commits.add(
                {
                    _TABLE + name: table and asdict(table)
                    for name, table in changed_tables.items()
                }
                | notes
            )

    def _committed(self) -> dict[str, TableMetadata | ViewDefinition]:
        entries = self._commits.latest().items()
        return {
            key.removeprefix(_TABLE): _parse_commit_entry(value)
            for key, value in entries
            if key.startswith(_TABLE) and value
        }

    def _extended_log(
        self, txn: "Transaction", name: str, log: TableMetadata | None
    ) -> TableMetadata:
        schema, records = txn.logs[name]
        folders, row_count = (list(log.folders), log.rows) if log else ([], 0)
        text = "".join(json.dumps(record, default=str) + "\n" for record in records)
        # Merge the last file into the new one if it is not full, to avoid accumulating small files.
        if (
            folders
            and (
                last_file_text := self.folder.read_text(f"{folders[-1]}/log.json")
            ).count("\n")
            < _RECORDS_PER_LOG_FILE
        ):
            folders = folders[:-1]
            text = last_file_text + text
        path = txn.new_folder(name)
        self.folder.write_text(f"{path}/log.json", text)
        return TableMetadata(
            "json",
            schema,
            folders=(*folders, path),
            rows=row_count + len(records),
            is_log=True,
        )

    def _scan(self, table: TableMetadata) -> DataFrame:
        schema = StructType.fromDDL(table.schema)
        if not table.folders:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with this table.
            empty_df = self.spark.range(0).select(F.lit(None).cast(schema).alias("row"))
            return empty_df.select("row.*").limit(0)
        df = table.layout.read(
            self.spark, self.folder.path, table.folders, table.file_format, table.schema
        )
        return (
            df.selectExpr(*quote_identifiers(schema.names))
            if table.layout.partition_by
            else df
        )


class Transaction:
    """Uncommitted changes to a warehouse. Threads may modify different tables concurrently."""

    def __init__(
        self, warehouse: Warehouse, tables: dict[str, TableMetadata | ViewDefinition]
    ):
        self.warehouse = warehouse
        self.tables = tables
        self.notes: dict[str, Any] = {}
        self.logs: dict[str, tuple[str, list]] = {}
        self.counts: dict[str, Counter] = defaultdict(Counter)
        self.new_folders: dict[str, TemporaryFolder] = {}

    def names(self) -> list[str]:
        """List all tables and views, excluding the backing tables owned by views."""
        all_names = set(self.tables)
        return sorted(
            all_names
            - {
                backing_table
                for name in all_names
                for backing_table in self._parts(name)
            }
        )

    def exists(self, table: str) -> bool:
        """Return whether the table or view exists, including uncommitted changes."""
        return table in self.tables

    def layout(self, table: str) -> TableLayout | None:
        """Return a table's file layout, or None for a view or a missing table."""
        return (
            self.tables[table].layout
            if isinstance(self.tables.get(table), TableMetadata)
            else None
        )

    def read(self, table: str) -> DataFrame:
        """Read a table or view, including uncommitted changes."""
        if not self.exists(table):
            raise LookupError(f"no table {table} in {self.warehouse.location}")
        metadata = self.tables[table]
        if isinstance(metadata, ViewDefinition):
            return self.warehouse.spark.sql(
                metadata.sql,
                **{key: self.read(name) for key, name in metadata.tables.items()},
            )
        return self.warehouse.scan(metadata)

    def row_count(self, table: str) -> int:
        """Return the row count. Tables use commit metadata; views require a scan."""
        metadata = self.tables[table]
        return (
            self.read(table).count()
            if isinstance(metadata, ViewDefinition)
            else metadata.rows
        )

    def log(self, table: str, schema: str, record: Mapping[str, Any]) -> None:
        """Append one record to a log table without triggering a Spark job."""
        self.logs.setdefault(table, (schema, []))[1].append(dict(record))

    def create(
        self, table: str, schema: StructType, layout: TableLayout = DEFAULT_LAYOUT
    ) -> None:
        """Create an empty table, replacing any table or view with the same name."""
        for backing_table in self._parts(table):
            del self.tables[backing_table]
        self.tables[table] = TableMetadata(
            self.warehouse.file_format, schema.toNullable().toDDL(), layout
        )

    def create_view(self, view: str, sql: str, **tables: str) -> None:
        """Create a view. Referenced tables named ``<view>_...`` are its backing tables and are dropped with it."""
        self.tables[view] = ViewDefinition(sql, tables)

    def rename(self, table: str, new_name: str) -> None:
        """Rename a table without moving its data files."""
        self.tables[new_name] = self.tables.pop(table)

    def append(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout = DEFAULT_LAYOUT,
        made_from: DataFrame | None = None,
        **metrics: str,
    ) -> WriteResult:
        """Append rows using :meth:`TableLayout.write`, creating the table with ``layout`` if it does not exist."""
        if not self.exists(table):
            self.create(table, rows.schema, layout)
        if isinstance(metadata := self.tables[table], ViewDefinition):
            raise ValueError(
                f"{table} is a view; only the job that maintains it can add rows"
            )
        path = self.new_folder(table)
        conformed_df = conform_to_schema(rows, StructType.fromDDL(metadata.schema))
        observed_metrics = metadata.layout.write(
            conformed_df,
            self.warehouse.folder / path,
            metadata.file_format,
            metrics,
            made_from,
        )
        added_folders = (path,) if observed_metrics["row_count"] else ()
        if metadata.layout.partition_by:
            added_folders = tuple(
                f"{path}/{partition}" for partition in self.warehouse.folder.names(path)
            )
        self.tables[table] = replace(
            metadata,
            folders=metadata.folders + added_folders,
            rows=metadata.rows + observed_metrics["row_count"],
        )
        self.counts[table]["inserted"] += observed_metrics["row_count"]
        return WriteResult(
            partial(self.warehouse.scan, replace(metadata, folders=added_folders)),
            observed_metrics,
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout = DEFAULT_LAYOUT,
        **metrics: str,
    ) -> WriteResult:
        """Overwrite a table or view, including its schema and layout."""
        if self.exists(table):
            self.counts[table]["deleted"] += self.row_count(table)
        self.create(table, rows.schema, layout)
        return self.append(table, rows, **metrics)

    def replace_above(
        self,
        table: str,
        rows: DataFrame,
        column: str,
        watermark: int | None,
        **metrics: str,
    ) -> WriteResult:
        """Overwrite the partitions where ``column`` exceeds ``watermark``, or the whole table if ``watermark`` is None."""
        layout = TableLayout(partition_by=column)
        if watermark is None or not self.exists(table):
            return self.replace(table, rows, layout, **metrics)
        if self.layout(table) != layout:
            raise ValueError(f"{table} is not partitioned by {column}")
        metadata = self.tables[table]
        partition_values = {
            folder: folder.rpartition("=")[2] for folder in metadata.folders
        }
        retained_folders = tuple(
            folder
            for folder, value in partition_values.items()
            if value == _NULL_PARTITION or Decimal(value) <= watermark
        )
        deleted_count = self.warehouse.scan(
            replace(metadata, folders=tuple(partition_values.keys() - retained_folders))
        ).count()
        self.tables[table] = replace(
            metadata, folders=retained_folders, rows=metadata.rows - deleted_count
        )
        self.counts[table]["deleted"] += deleted_count
        return self.append(table, rows, **metrics)

    def new_folder(self, table: str) -> str:
        """Allocate a unique data directory for a table and return its relative path."""
        sanitized_name = (
            re.sub(r"[^A-Za-z0-9]+", "_", table).strip("_")[:100] or "table"
        )
        folder = TemporaryFolder(
            self.warehouse.spark,
            self.warehouse.folder / f"data/{sanitized_name}",
            "rows",
        )
        path = folder.path.removeprefix(self.warehouse.folder / "")
        self.new_folders[path] = folder
        return path

    def _parts(self, name: str) -> list[str]:
        referenced_tables = (
            self.tables[name].tables.values()
            if isinstance(self.tables.get(name), ViewDefinition)
            else ()
        )
        return [table for table in referenced_tables if table.startswith(f"{name}_")]


def _parse_commit_entry(entry: dict[str, Any]) -> TableMetadata | ViewDefinition:
    if "sql" in entry:
        return ViewDefinition(**entry)
    layout = TableLayout(
        **entry["layout"] | {"bucket_by": tuple(entry["layout"]["bucket_by"])}
    )
    return TableMetadata(
        **entry | {"layout": layout, "folders": tuple(entry["folders"])}
    )
