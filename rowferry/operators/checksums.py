"""Compare tables, groups and key ranges by row counts and checksums, without a row-level join.

A checksum is the exact sum of the rows' 64-bit hashes. It is order-independent and counts duplicates,
so equal multisets of rows have the same checksum, while different ones collide with probability
1 in 2^64. Sums are partially aggregated before the shuffle, which therefore carries one narrow
row per group regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from rowferry.functions.fingerprints import checksum_sql, hash_sql, hash_parts_sql
from rowferry.functions.fragments import (
    all_not_null_sql,
    explode_records_sql,
    quote,
    quote_identifiers,
)
from rowferry.functions.numbers import random_value
from rowferry.operators.grouping import aggregate
from rowferry.operators.pairs import SIDES, TablePair

ROW_COUNTS = {
    "source_rows": "count_if(_in_source)",
    "target_rows": "count_if(NOT _in_source)",
}

# Source minus target, for the row count and for each part of the checksum.
_CHECKSUM_DELTAS = {
    f"_balance{i}": f"sum(IF(_in_source, {part}, -{part}))"
    for i, part in enumerate(["1", *hash_parts_sql("_hash")])
}
_CHECKSUMS_MATCH = " AND ".join(f"{name} = 0" for name in _CHECKSUM_DELTAS)


def hash_rows(pair: TablePair, *exprs: str, mode: str = "fast") -> DataFrame:
    """Select ``exprs`` from the union of both sides, adding each row's ``_hash`` and ``_in_source``."""
    return pair.stacked(*exprs, f"{hash_sql(pair.source.schema, mode)} AS _hash")


def build_side_aggregates(hash_expr: str, count_template: str) -> dict[str, str]:
    """Build row count and checksum aggregates per side. ``count_template`` is SQL with a ``{side}`` placeholder."""
    agg_exprs = {}
    for side in SIDES:
        agg_exprs[f"{side}_rows"] = f"nvl(sum({count_template.format(side=side)}), 0)"
        agg_exprs[f"{side}_checksum"] = checksum_sql(
            hash_expr, count_template.format(side=side)
        )
    return agg_exprs


def row_counts(pair: TablePair) -> DataFrame:
    """Return one row with ``source_rows``, ``target_rows`` and their absolute difference, ``row_gap``."""
    counts_df = aggregate(pair.stacked(), [], **ROW_COUNTS)
    return counts_df.selectExpr("*", "abs(source_rows - target_rows) AS row_gap")


def table_checksum(pair: TablePair, mode: str = "fast") -> DataFrame:
    """Return one row per ``side`` with ``row_count``, ``checksum`` as a decimal string, and ``checksum_match``."""
    totals_df = aggregate(
        hash_rows(pair, mode=mode),
        [],
        **ROW_COUNTS,
        source_checksum=checksum_sql("_hash", "int(_in_source)"),
        target_checksum=checksum_sql("_hash", "int(NOT _in_source)"),
    )
    return totals_df.selectExpr(
        explode_records_sql(
            {
                "side": f"'{side}'",
                "row_count": f"{side}_rows",
                "checksum": f"string({side}_checksum)",
                "checksum_match": "source_checksum = target_checksum",
            }
            for side in ("source", "target")
        )
    )


def compare_keys(pair: TablePair) -> DataFrame:
    """Return one row per key, including null keys, with its ``diff_status`` and row count on each side.

    The status is ``missing_in_target``, ``missing_in_source``, ``changed`` or ``match``.
    """
    quoted_keys = quote_identifiers(pair.keys)
    key_stats_df = aggregate(
        hash_rows(pair, *quoted_keys), pair.keys, **ROW_COUNTS, **_CHECKSUM_DELTAS
    )
    return key_stats_df.selectExpr(
        *quoted_keys,
        f"""CASE WHEN target_rows = 0 THEN 'missing_in_target'
                 WHEN source_rows = 0 THEN 'missing_in_source'
                 WHEN {_CHECKSUMS_MATCH} THEN 'match'
                 ELSE 'changed' END AS diff_status""",
        *ROW_COUNTS,
    )


def key_checksums(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Compute an array of the row count and checksum parts for each key.

    The arrays are additive: summing them element-wise over a table's chunks gives the result for the whole table.
    """
    sum_exprs = {
        f"_sum{i}": f"sum({part})"
        for i, part in enumerate(["1", *hash_parts_sql("_hash")])
    }
    hashed_df = df.selectExpr(
        *quote_identifiers(keys), f"{hash_sql(df.schema)} AS _hash"
    )
    return aggregate(hashed_df, keys, **sum_exprs).selectExpr(
        *quote_identifiers(keys),
        f"array({', '.join(sum_exprs)}) AS {quote(output_col)}",
    )


def sample_keys(pair: TablePair, fraction: float, seed: int = 0) -> TablePair:
    """Sample roughly ``fraction`` of the non-null keys, keeping all rows for the same keys on both sides."""
    is_sampled = random_value(seed, *quote_identifiers(pair.keys)) < fraction
    keys_not_null = all_not_null_sql(pair.keys)
    return TablePair(
        *(
            df.filter(keys_not_null).filter(is_sampled)
            for df in (pair.source, pair.target)
        ),
        pair.keys,
    )


def reconcile_by_group(
    pair: TablePair, group_by: Sequence[str], amount_cols: Sequence[str] | None = None
) -> DataFrame:
    """Return each side's row count and ``amount_cols`` sums per group, and whether all content matches.

    ``amount_cols`` defaults to every numeric column that is neither a key nor a grouping column.
    """
    if amount_cols is None:
        numeric_cols = (
            field.name
            for field in pair.compared
            if isinstance(field.dataType, NumericType)
        )
        amount_cols = [name for name in numeric_cols if name not in group_by]
    sum_exprs = {
        f"{side}_{name}": f"sum({quote(name)}) FILTER (WHERE {side_filter})"
        for name in amount_cols
        for side, side_filter in (
            ("source", "_in_source"),
            ("target", "NOT _in_source"),
        )
    }
    hashed_df = hash_rows(pair, *quote_identifiers([*group_by, *amount_cols]))
    groups_df = aggregate(
        hashed_df, group_by, **ROW_COUNTS, **sum_exprs, **_CHECKSUM_DELTAS
    )
    return groups_df.selectExpr("*", f"{_CHECKSUMS_MATCH} AS content_match").drop(
        *_CHECKSUM_DELTAS
    )


def find_mismatched_ranges(
    pair: TablePair, column: str, prefix_lengths: Sequence[int]
) -> DataFrame:
    """Return the mismatched key ranges at each ``prefix_length`` of the column's string value.

    The tables are scanned once: checksums are additive, so wider ranges roll up from the narrowest ones.
    """
    hashed_df = hash_rows(
        pair, f"left(string({quote(column)}), {max(prefix_lengths)}) AS _prefix"
    )
    narrowest_ranges_df = aggregate(
        hashed_df, ["_prefix"], **ROW_COUNTS, **_CHECKSUM_DELTAS
    )
    prefixes_sql = explode_records_sql(
        {"prefix_length": str(n), "key_prefix": f"left(_prefix, {n})"}
        for n in prefix_lengths
    )
    ranges_df = aggregate(
        narrowest_ranges_df.selectExpr("*", prefixes_sql),
        ["prefix_length", "key_prefix"],
        **{name: f"sum({name})" for name in (*ROW_COUNTS, *_CHECKSUM_DELTAS)},
    )
    return ranges_df.filter(f"NOT ({_CHECKSUMS_MATCH})").drop(*_CHECKSUM_DELTAS)
