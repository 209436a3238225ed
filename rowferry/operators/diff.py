"""Row-level differences between a source and a target table.

A row whose key is absent from the other side is ``missing_in_target`` or ``missing_in_source``; null
keys never match. Two rows with the same key and different values are ``changed``, and a key with m source
rows and n target rows yields up to m * n such pairs. If no key is defined, a row is missing when the
other side has no identical row.

A first pass shuffles only keys and row hashes to find the suspect keys, i.e. those that may differ. Their
rows are then fetched with a broadcast join if the keys are small enough, and otherwise with a shuffle join
after a Bloom filter has removed most other rows. Exact duplicates are collapsed into one row with a count,
and the remaining rows are compared column by column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.fingerprints import hash_sql, to_string_sql
from rowferry.functions.fragments import (
    all_not_null_sql,
    explode_records_sql,
    listed,
    literal,
    quote,
    quote_identifiers,
)
from rowferry.operators.checksums import ROW_COUNTS, hash_rows
from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import lookup
from rowferry.operators.key_filters import KeyFilter
from rowferry.operators.pairs import SIDES, TablePair
from rowferry.operators.rows import repeat_rows, union_all, union_tagged
from rowferry.session import is_auto_broadcastable
from rowferry.sources.scratch import stage

STATUSES = ("missing_in_target", "missing_in_source", "changed")
STATUS_TOTALS = {
    status: f"nvl(sum(IF(diff_status = '{status}', diff_count, 0)), 0)"
    for status in STATUSES
}
COPY_COUNT_AGGREGATES = {
    "source_copies": "count_if(_in_source)",
    "target_copies": "count_if(NOT _in_source)",
}

_KEY_ROW_COUNT_COLUMNS = ("source_rivals", "target_rivals")
_ROWS_PER_TILE_SIDE = 1000


def missing_rows(pair: TablePair) -> DataFrame:
    """Return the full rows whose key is absent from the other side, with ``diff_status`` as the first column."""
    key_counts = aggregate(
        pair.stacked(*quote_identifiers(pair.keys)), pair.keys, **ROW_COUNTS
    )
    unmatched = key_counts.filter(
        f"NOT ({all_not_null_sql(pair.keys)}) OR 0 IN (source_rows, target_rows)"
    )
    unmatched_keys = stage(unmatched.drop(*ROW_COUNTS)).rows
    rows = union_tagged(
        {"missing_in_target": pair.source, "missing_in_source": pair.target},
        "diff_status",
    )
    return lookup(rows, unmatched_keys, pair.keys, "semi", null_safe=pair.keys)


def missing_in_target(pair: TablePair) -> DataFrame:
    """Return the source rows whose key has no match in the target."""
    return (
        missing_rows(pair)
        .filter("diff_status = 'missing_in_target'")
        .drop("diff_status")
    )


def missing_in_source(pair: TablePair) -> DataFrame:
    """Return the target rows whose key has no match in the source."""
    return (
        missing_rows(pair)
        .filter("diff_status = 'missing_in_source'")
        .drop("diff_status")
    )


def diff_tables(pair: TablePair) -> DataFrame:
    """Return one row per difference: ``diff_status``, the keys, both rows and ``changed_fields``.

    ``source_row`` and ``target_row`` are structs, and are null when that side is missing.
    """
    return repeat_rows(_distinct_differences(pair), "_copies")


def changed_rows(pair: TablePair) -> DataFrame:
    """Return the rows of :func:`diff_tables` with status ``changed``."""
    return diff_tables(pair).filter("diff_status = 'changed'").drop("diff_status")


def field_diffs(pair: TablePair) -> DataFrame:
    """Return one row per changed value: the keys, ``field``, ``source_value`` and ``target_value``."""
    fields_sql = explode_records_sql(
        {
            "field": literal(field.name.lower()),
            "source_value": to_string_sql(field, "source_row"),
            "target_value": to_string_sql(field, "target_row"),
            "_differs": f"array_contains(changed_fields, {literal(field.name)})",
        }
        for field in pair.source.schema
    )
    changed_values = (
        changed_rows(pair)
        .selectExpr(*quote_identifiers(pair.keys), fields_sql)
        .filter("_differs")
    )
    return changed_values.drop("_differs")


def count_row_copies(pair: TablePair) -> DataFrame:
    """Count the occurrences of each distinct row as ``source_copies`` and ``target_copies``."""
    return aggregate(pair.stacked("*"), pair.columns, **COPY_COUNT_AGGREGATES)


def keyless_diff(pair: TablePair, multiset: bool = False) -> DataFrame:
    """Return every copy of the rows absent from the other side or, with ``multiset``, every excess copy."""
    diff_condition = (
        "source_copies != target_copies"
        if multiset
        else "0 IN (source_copies, target_copies)"
    )
    unmatched = (
        count_row_copies(pair)
        .filter(diff_condition)
        .selectExpr(
            "IF(source_copies > target_copies, 'missing_in_target', 'missing_in_source') AS diff_status",
            *quote_identifiers(pair.columns),
            "abs(source_copies - target_copies) AS _copies",
        )
    )
    return repeat_rows(unmatched, "_copies")


def count_differences(pair: TablePair) -> DataFrame:
    """Count differences per ``diff_status`` and key as ``diff_count``, without materializing row pairs."""
    status_counts_sql = explode_records_sql(
        {"diff_status": f"'{s}'", "diff_count": f"_{s}"} for s in STATUSES
    )
    counts = _counts_per_key(pair).selectExpr(
        *quote_identifiers(pair.keys or pair.columns), status_counts_sql
    )
    return counts.filter("diff_count > 0")


def diff_summary(pair: TablePair) -> DataFrame:
    """Return a single row with both row counts, the difference count per status and ``has_differences``."""
    totals = {name: f"coalesce(sum(_{name}), 0)" for name in (*ROW_COUNTS, *STATUSES)}
    summary = aggregate(_counts_per_key(pair), [], **totals)
    return summary.selectExpr(
        "*", f"greatest({listed(STATUSES)}) > 0 AS has_differences"
    )


def diff_samples(counts: DataFrame, order: Sequence[str], size: int = 10) -> DataFrame:
    """Return :func:`get_first_differences` with each status's ``diff_total`` and a ``truncated`` flag."""
    counts = stage(counts).rows
    totals = aggregate(counts, ["diff_status"], diff_total="sum(diff_count)")
    samples = lookup(
        get_first_differences(counts, order, size), totals, ["diff_status"]
    )
    return samples.selectExpr("*", f"diff_total > {size} AS truncated")


def get_first_differences(
    counts: DataFrame, order: Sequence[str], size: int
) -> DataFrame:
    """Return the first ``size`` differences of each status, numbered by ``diff_sample_no``.

    Each row of ``counts`` represents ``diff_count`` differences.
    This avoids a full sort: each task keeps only its own top ``size`` rows per status.
    """
    sort_columns = [F.asc_nulls_last(name) for name in quote_identifiers(order)]
    top_rows = union_all(
        counts.filter(f"diff_status = '{s}'").orderBy(*sort_columns).limit(size)
        for s in STATUSES
    )
    row_number = F.row_number().over(
        Window.partitionBy("diff_status").orderBy(*sort_columns)
    )
    return (
        top_rows.selectExpr(
            "*", f"explode(sequence(1L, least(diff_count, {size}))) AS _copy"
        )
        .withColumn("diff_sample_no", row_number)
        .filter(f"diff_sample_no <= {size}")
        .drop("diff_count", "_copy")
    )


def compute_key_stats(pair: TablePair) -> DataFrame:
    """Compute each key's row count per side, and flag keys that may differ with ``is_suspect``.

    For an unflagged key, all rows are identical and their hash is ``_row_hash``.
    """
    return aggregate(
        hash_rows(pair, *quote_identifiers(pair.keys)),
        pair.keys,
        **ROW_COUNTS,
        _row_hash="min(_hash)",
        is_suspect=f"""NOT ({all_not_null_sql(pair.keys)}) OR min(_hash) != max(_hash)
            OR 0 IN ({", ".join(ROW_COUNTS.values())})""",
    )


def get_suspect_rows(pair: TablePair, key_stats: DataFrame) -> DataFrame:
    """Return the distinct rows of the keys flagged by :func:`compute_key_stats`, with copy counts per side.

    ``source_rivals`` and ``target_rivals`` count the rows on each side that match the key.
    """
    rows = _build_suspect_filter(pair, key_stats)(pair.stacked("*"))
    return aggregate(
        rows, [*pair.columns, *_KEY_ROW_COUNT_COLUMNS], **COPY_COUNT_AGGREGATES
    )


def get_differing_rows(pair: TablePair, suspect_rows: DataFrame) -> DataFrame:
    """Return each row involved in a difference, once per side, in the format that runs persist.

    The output grows linearly with the tables, even when a duplicate key yields a quadratic number
    of pairs. It adds ``diff_status``, ``diff_side``, ``diff_copies`` and ``diff_count``, the number
    of differences the row represents. Changed pairs are counted on their source row.
    """
    sides_sql = explode_records_sql(
        {
            "diff_status": f"IF({other}_rivals = 0, 'missing_in_{other}', 'changed')",
            "diff_side": f"'{side}'",
            "diff_copies": f"{side}_copies",
            "_partners": f"IF({other}_rivals = 0, 1, {other}_rivals - {other}_copies)",
        }
        for side, other in (("source", "target"), ("target", "source"))
    )
    rows_by_side = suspect_rows.selectExpr(sides_sql, *quote_identifiers(pair.columns))
    count_condition = "diff_side = 'source' OR diff_status != 'changed'"
    return (
        rows_by_side.filter("diff_copies > 0 AND _partners > 0")
        .selectExpr(
            "*", f"IF({count_condition}, diff_copies * _partners, 0) AS diff_count"
        )
        .drop("_partners")
    )


def _build_suspect_filter(
    pair: TablePair, key_stats: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters rows to the suspect keys and adds each key's row count per side.

    The keys are staged so that Spark knows their size and can broadcast them instead of shuffling the tables.
    """
    match_count_exprs = (
        f"IF({all_not_null_sql(pair.keys)}, {side}_rows, 0) AS {side}_rivals"
        for side in SIDES
    )
    suspect_keys = stage(
        key_stats.filter("is_suspect").selectExpr(
            *quote_identifiers(pair.keys), *match_count_exprs
        )
    )
    bloom_filter = (
        None
        if is_auto_broadcastable(suspect_keys.rows)
        else KeyFilter.of(suspect_keys, pair.keys)
    )

    def filter_suspect_rows(rows: DataFrame) -> DataFrame:
        return lookup(
            bloom_filter.passed(rows) if bloom_filter else rows,
            suspect_keys.rows,
            pair.keys,
            "inner",
            null_safe=pair.keys,
        )

    return filter_suspect_rows


def _counts_per_key(pair: TablePair) -> DataFrame:
    """Count rows and differences per key. The changed count is all pairs minus the identical pairs."""
    if pair.keys:
        copy_counts = aggregate(
            hash_rows(pair, *quote_identifiers(pair.keys)),
            [*pair.keys, "_hash"],
            **COPY_COUNT_AGGREGATES,
        )
        key_counts = aggregate(
            copy_counts,
            pair.keys,
            _source_rows="sum(source_copies)",
            _target_rows="sum(target_copies)",
            _unequal="""bigint(CAST(sum(source_copies) AS DECIMAL(17)) * sum(target_copies)
                - sum(CAST(source_copies AS DECIMAL(17)) * target_copies))""",
        )
    else:
        key_counts = count_row_copies(pair).selectExpr(
            *quote_identifiers(pair.columns),
            "source_copies AS _source_rows",
            "target_copies AS _target_rows",
            "0L AS _unequal",
        )
    is_matched = (
        f"{all_not_null_sql(pair.keys)} AND _source_rows > 0 AND _target_rows > 0"
    )
    return key_counts.selectExpr(
        "*",
        f"IF({is_matched}, 0, _source_rows) AS _missing_in_target",
        f"IF({is_matched}, 0, _target_rows) AS _missing_in_source",
        f"IF({is_matched}, _unequal, 0) AS _changed",
    )


def _distinct_differences(pair: TablePair) -> DataFrame:
    """Return the distinct rows of :func:`diff_tables`, with their occurrence count in ``_copies``."""
    row_struct = f"struct({listed(pair.columns)})"
    if not pair.keys:
        return (
            count_row_copies(pair)
            .filter("0 IN (source_copies, target_copies)")
            .selectExpr(
                "IF(target_copies = 0, 'missing_in_target', 'missing_in_source') AS diff_status",
                f"IF(source_copies > 0, {row_struct}, NULL) AS source_row",
                f"IF(target_copies > 0, {row_struct}, NULL) AS target_row",
                "CAST(NULL AS ARRAY<STRING>) AS changed_fields",
                "source_copies + target_copies AS _copies",
            )
        )

    suspect_filter = _build_suspect_filter(pair, compute_key_stats(pair))
    joined = _salt_join_side(pair, suspect_filter, "source", "target").join(
        _salt_join_side(pair, suspect_filter, "target", "source"),
        ["_key", "_source_band", "_target_band"],
        "full",
    )
    changed_fields_sql = ", ".join(
        f"IF(source_row.{quote(name)} <=> target_row.{quote(name)}, NULL, {literal(name)})"
        for name in pair.columns
    )
    has_both_sides = "source_row IS NOT NULL AND target_row IS NOT NULL"
    return joined.filter(
        "_source_alone OR _target_alone OR source_row != target_row"
    ).selectExpr(
        """CASE WHEN _source_alone THEN 'missing_in_target'
                WHEN _target_alone THEN 'missing_in_source'
                ELSE 'changed' END AS diff_status""",
        "_key.*",
        "source_row",
        "target_row",
        f"IF({has_both_sides}, array_compact(array({changed_fields_sql})), NULL) AS changed_fields",
        "coalesce(source_copies, 1) * coalesce(target_copies, 1) AS _copies",
    )


def _salt_join_side(
    pair: TablePair,
    suspect_filter: Callable[[DataFrame], DataFrame],
    side: str,
    other: str,
) -> DataFrame:
    """Salt one side of the join so that a skewed key is spread across many tasks.

    A key's rows are hashed into salt buckets (the ``_*_band`` columns), and each bucket is replicated
    for every bucket on the other side. A key without skew has one bucket per side. A row with no
    matching key on the other side gets a salt that never joins.
    """
    row_hash = hash_sql(pair.source.schema)

    def bucket_count_sql(side_name: str) -> str:
        return f"(({side_name}_rivals - 1) DIV {_ROWS_PER_TILE_SIDE} + 1)"

    is_unmatched = f"{other}_rivals = 0"
    rows = suspect_filter(getattr(pair, side))
    return aggregate(rows, rows.columns, **{f"{side}_copies": "count(1)"}).selectExpr(
        f"struct({listed(pair.keys)}) AS _key",
        f"struct({listed(pair.columns)}) AS {side}_row",
        f"{side}_copies",
        f"{is_unmatched} AS _{side}_alone",
        f"IF({is_unmatched}, {row_hash} >>> 1, pmod({row_hash}, {bucket_count_sql(side)})) AS _{side}_band",
        f"explode(IF({is_unmatched}, array(-1L), sequence(0L, {bucket_count_sql(other)} - 1))) AS _{other}_band",
    )
