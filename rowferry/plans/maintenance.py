"""Compaction for tables fragmented by many small appends."""

from rowferry.sources.layouts import DEFAULT_LAYOUT
from rowferry.sources.warehouse import TableMetadata, Transaction

_SPARE_FOLDERS = 30
_ROWS_PER_FOLDER = 100_000


def compact_fragmented_tables(tables: Transaction) -> None:
    """Rewrite each plain table that has too many folders for its row count.

    The folder limit grows with the table, so the amortized number of rows rewritten per append
    is bounded.
    """
    for name, metadata in list(tables.tables.items()):
        if (
            isinstance(metadata, TableMetadata)
            and metadata.layout == DEFAULT_LAYOUT
            and not metadata.is_log
        ):
            if (
                len(metadata.folders)
                > _SPARE_FOLDERS + metadata.rows // _ROWS_PER_FOLDER
            ):
                tables.replace(name, tables.read(name).hint("rebalance"))
