"""Per-key aggregations. All use partial aggregation before the shuffle, so they tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.fingerprints import hash_sql
from rowferry.functions.fragments import listed, quote, quote_identifiers


def aggregate(rows: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the named columns and compute ``name="SQL aggregate"`` for each group."""
    columns = (
        F.expr(f"{expression} AS {quote(name)}")
        for name, expression in aggregates.items()
    )
    return rows.groupBy(*quote_identifiers(by)).agg(*columns)


def get_first_per_key(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return exactly one row per key: the lowest by ``order``, with nulls sorting lowest."""
    return _select_row_per_key("min_by", rows, by, order)


def get_latest_per_key(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return exactly one row per key: the highest by ``order``, with nulls sorting lowest."""
    return _select_row_per_key("max_by", rows, by, order)


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count`` and number of ``distinct_rows``."""
    hashed = rows.selectExpr(
        *quote_identifiers(keys), f"{hash_sql(rows.schema)} AS _content"
    )
    key_counts = aggregate(
        hashed, keys, row_count="count(1)", distinct_rows="count(DISTINCT _content)"
    )
    return key_counts.filter("row_count > 1")


def deduplicate_changes(
    feed: DataFrame, columns: Sequence[str], sequence: str
) -> DataFrame:
    """Deduplicate detail rows to one row per change, with their count and minimum ``sequence``."""
    first_sequence_agg = {f"first_{sequence}": f"min({quote(sequence)})"}
    return aggregate(feed, columns, detail_rows="count(1)", **first_sequence_agg)


def _select_row_per_key(
    agg_function: str, rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in by]
    selected = aggregate(
        rows,
        by,
        _row=f"{agg_function}(struct({listed(value_columns)}), struct({listed(order)}))",
    )
    return selected.selectExpr(
        *(quote(name) if name in by else f"_row.{quote(name)}" for name in rows.columns)
    )
