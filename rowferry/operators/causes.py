"""Classify cell mismatches by cause, to distinguish conversion errors from real data changes."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, StringType

from rowferry.functions.fingerprints import to_string_sql
from rowferry.functions.fragments import (
    all_not_null_sql,
    explode_records_sql,
    listed,
    literal,
    quote,
)
from rowferry.operators.diff import compute_key_stats, get_suspect_rows
from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import lookup
from rowferry.operators.pairs import TablePair
from rowferry.sources.scratch import stage

_CELL_KEY_COLUMNS = ["row_key", "field"]
_AMOUNT_TYPE = "DECIMAL(37, 12)"
_UNEQUAL_PAIRS_SQL = "sum(in_source) * sum(in_target) - sum(in_source * in_target)"


def classify_mismatches(
    pair: TablePair, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Count the mismatched ``cells`` and their ``distinct_keys`` per ``field`` and ``cause``.

    The cause is the first match among ``null_in_source``, ``null_in_target``, ``padding``,
    ``case``, ``truncated``, ``rounding`` (a difference below ``tolerance``) and ``other``.

    A key with m source rows and n target rows has m * n cell pairs, but this cross product is never
    materialized. Each cause defines a blocking key, such as the lowercased text, and only values
    that share one are joined. ``other`` is the remainder of the unequal pairs, whose total is
    derived from the value counts.
    """
    values_df = stage(_filter_changed_cells(_count_cell_values(pair))).rows
    unequal_df = aggregate(
        values_df, _CELL_KEY_COLUMNS, cause="'other'", pairs=_UNEQUAL_PAIRS_SQL
    )
    reclassify_sql = explode_records_sql(
        [{"cause": "cause", "pairs": "pairs"}, {"cause": "'other'", "pairs": "-pairs"}]
    )
    pair_counts_df = unequal_df.union(
        _classify_value_pairs(values_df, tolerance).selectExpr(
            *_CELL_KEY_COLUMNS, reclassify_sql
        )
    )
    per_key_df = aggregate(
        pair_counts_df, [*_CELL_KEY_COLUMNS, "cause"], pairs="sum(pairs)"
    ).filter("pairs > 0")
    return aggregate(
        per_key_df, ["field", "cause"], cells="sum(pairs)", distinct_keys="count(1)"
    )


def _count_cell_values(pair: TablePair) -> DataFrame:
    """Count each distinct value's occurrences on each side, per changed key and field."""
    in_both_sides_sql = (
        f"{all_not_null_sql(pair.keys)} AND source_rows > 0 AND target_rows > 0"
    )
    unpivot_sql = explode_records_sql(
        {
            "field": literal(field.name.lower()),
            "value": to_string_sql(field),
            "is_text": literal(isinstance(field.dataType, StringType)),
            "amount": "TRY_CAST({} AS {})".format(
                (
                    quote(field.name)
                    if isinstance(field.dataType, FractionalType)
                    else "NULL"
                ),
                _AMOUNT_TYPE,
            ),
        }
        for field in pair.source.schema
    )
    cells_df = get_suspect_rows(
        pair, compute_key_stats(pair).filter(in_both_sides_sql)
    ).selectExpr(
        f"struct({listed(pair.keys)}) AS row_key",
        "source_copies",
        "target_copies",
        unpivot_sql,
    )
    return aggregate(
        cells_df,
        [*_CELL_KEY_COLUMNS, "value", "is_text", "amount"],
        in_source="sum(source_copies)",
        in_target="sum(target_copies)",
    )


def _filter_changed_cells(values_df: DataFrame) -> DataFrame:
    """Keep the values of mismatched cells, adding each cell's target string lengths as ``cut_lengths``."""
    cell_stats_df = aggregate(
        values_df,
        _CELL_KEY_COLUMNS,
        pairs=_UNEQUAL_PAIRS_SQL,
        cut_lengths="collect_set(length(value)) FILTER (WHERE is_text AND in_target > 0)",
    )
    return lookup(
        values_df,
        cell_stats_df.filter("pairs > 0").drop("pairs"),
        _CELL_KEY_COLUMNS,
        "inner",
    )


def _classify_value_pairs(values_df: DataFrame, tolerance: Decimal) -> DataFrame:
    """Count the ``pairs`` of source and target values that have a specific ``cause`` (not ``other``)."""
    bucket_sql = f"floor(amount / {tolerance})"
    # Maps each cause to its (source, target) blocking key expressions.
    blocking_keys = {
        "null_in_source": ("IF(value IS NULL, array(''), NULL)", "array('')"),
        "null_in_target": ("array('')", "IF(value IS NULL, array(''), NULL)"),
        "padding": ("IF(is_text, array(rtrim(value)), NULL)",) * 2,
        "case": ("IF(is_text, array(lower(value)), NULL)",) * 2,
        "truncated": ("transform(cut_lengths, n -> left(value, n))", "array(value)"),
        "rounding": (
            f"array(string({bucket_sql} - 1), string({bucket_sql}), string({bucket_sql} + 1))",
            f"array(string({bucket_sql}))",
        ),
    }

    def explode_blocking_keys(side_index: int, side: str) -> DataFrame:
        keys_sql = explode_records_sql(
            {"cause": f"'{cause}'", "clues": exprs[side_index]}
            for cause, exprs in blocking_keys.items()
        )
        return (
            values_df.filter(f"in_{side} > 0")
            .selectExpr("*", keys_sql)
            .selectExpr(
                *_CELL_KEY_COLUMNS,
                "cause",
                "explode(clues) AS clue",
                f"struct(value, amount, is_text, in_{side} AS copies) AS {side}",
            )
        )

    first_cause_sql = f"""CASE
        WHEN source.value <=> target.value THEN NULL
        WHEN source.value IS NULL THEN 'null_in_source'
        WHEN target.value IS NULL THEN 'null_in_target'
        WHEN NOT source.is_text THEN
            IF(abs(source.amount - target.amount) < {tolerance}, 'rounding', NULL)
        WHEN rtrim(source.value) = rtrim(target.value) THEN 'padding'
        WHEN lower(source.value) = lower(target.value) THEN 'case'
        WHEN startswith(source.value, target.value) THEN 'truncated' END"""
    candidates_df = lookup(
        explode_blocking_keys(0, "source"),
        explode_blocking_keys(1, "target"),
        [*_CELL_KEY_COLUMNS, "cause", "clue"],
        "inner",
    )
    return candidates_df.filter(f"cause = {first_cause_sql}").selectExpr(
        *_CELL_KEY_COLUMNS, "cause", "source.copies * target.copies AS pairs"
    )
