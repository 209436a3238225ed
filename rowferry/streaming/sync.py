"""Apply a change data capture (CDC) stream of inserts, updates and deletes to a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowferry.functions.fragments import all_not_null_sql, quote, make_unique_name
from rowferry.operators.grouping import aggregate, get_latest_per_key
from rowferry.operators.joins import lookup
from rowferry.sources.warehouse import Transaction, Warehouse
from rowferry.streaming.arrivals import start_transactional_stream

# Compact recent changes into the base table once they exceed this fraction of its row count.
_COMPACTION_RATIO = 0.25


def continuous_sync(
    changes_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    sequence: str = "seq_id",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the change with the highest sequence number per key; read it with :func:`read_synced_table`.

    Each micro-batch is appended to ``<table>_recent`` without reading the base table, so its cost
    does not grow with the table. Compaction writes at most five rows per change.

    Deletes are retained as tombstones, so a late-arriving older change cannot restore a deleted
    key. Rows with a null key or an unknown ``op_type`` go to ``<table>_quarantine``.
    """
    is_valid = f"({all_not_null_sql(keys)} AND op_type IN ('I', 'A', 'D')) IS TRUE"
    recent_table = f"{table}_recent"

    def upsert_batch(tables: Transaction, batch_df: DataFrame) -> None:
        tables.notes[f"sync/{table}"] = {"keys": list(keys), "sequence": sequence}
        tables.append(f"{table}_quarantine", batch_df.filter(f"NOT ({is_valid})"))
        latest_df = get_latest_per_key(batch_df.filter(is_valid), keys, [sequence])
        tables.append(recent_table if tables.exists(table) else table, latest_df)
        if tables.exists(recent_table) and tables.row_count(
            recent_table
        ) > _COMPACTION_RATIO * tables.row_count(table):
            tables.replace(table, _get_latest_changes(tables, table, keys, sequence))
            tables.replace(recent_table, latest_df.limit(0))

    return start_transactional_stream(
        changes_df, warehouse, table, upsert_batch, trigger_interval
    )


def read_synced_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the synced table as of its last micro-batch, excluding tombstones."""
    if not (settings := warehouse.note(f"sync/{table}")):
        raise LookupError(
            f"nothing has been synchronised to {table} in {warehouse.location}"
        )
    return _get_latest_changes(warehouse.current(), table, **settings).filter(
        "op_type != 'D'"
    )


def _get_latest_changes(
    tables: Transaction, table: str, keys: Sequence[str], sequence: str
) -> DataFrame:
    """Merge the base table with its recent changes, keeping the highest sequence number per key.

    The base table is read in full once; a second scan reads only its keys and sequence numbers.
    Null sequence numbers sort lowest, and ties keep the base row.
    """
    base_df = tables.read(table)
    if not tables.exists(f"{table}_recent") or not tables.row_count(f"{table}_recent"):
        return base_df
    recent_df = tables.read(f"{table}_recent")
    seq_expr = f"array({quote(sequence)})"
    max_seq_col = make_unique_name("rival", base_df.columns)

    def get_max_sequences(df: DataFrame) -> DataFrame:
        return aggregate(df, keys, **{max_seq_col: f"array(max({quote(sequence)}))"})

    retained_df = lookup(
        base_df,
        get_max_sequences(recent_df),
        keys,
        "anti",
        where=f"{max_seq_col} > {seq_expr}",
        unique=True,
    )
    base_seq_df = get_max_sequences(
        lookup(base_df, get_max_sequences(recent_df), keys, "semi", unique=True)
    )
    latest_df = get_latest_per_key(recent_df, keys, [sequence])
    return retained_df.unionByName(
        lookup(
            latest_df,
            base_seq_df,
            keys,
            "anti",
            where=f"{max_seq_col} >= {seq_expr}",
            unique=True,
        )
    )
