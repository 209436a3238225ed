"""Fast estimates from fixed-size, mergeable sketches, for screening before exact checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowferry.functions.fingerprints import hash_sql, to_string_sql
from rowferry.functions.fragments import (
    all_not_null_sql,
    explode_records_sql,
    literal,
    quote,
)
from rowferry.operators.grouping import aggregate
from rowferry.operators.pairs import TablePair
from rowferry.operators.rows import union_tagged

_KEY_SHARDS = 32
_KEY_SKETCH_BITS = 14
_DISTINCT_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 2000
_MAX_SKETCHES = 8192


def build_key_sketches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize a table's non-null keys in a few megabytes of sketches for storage or transfer.

    Keys are hash-partitioned into shards, with one theta sketch each. Shards are disjoint, so their
    estimates can be summed (0.14% standard error) and no single task merges all sketches.
    """
    hashed_df = rows.filter(all_not_null_sql(keys)).selectExpr(
        f"{hash_sql(rows.schema[k] for k in keys)} AS key"
    )
    sharded_df = hashed_df.selectExpr("key", f"int(pmod(key, {_KEY_SHARDS})) AS shard")
    return _aggregate_sketches(
        sharded_df, ["shard"], sketch=f"theta_sketch_agg(key, {_KEY_SKETCH_BITS})"
    )


def estimate_key_overlap(
    source_sketches: DataFrame, target_sketches: DataFrame
) -> DataFrame:
    """Return one row of estimated key counts for each side, their union and both set differences."""
    tagged_df = union_tagged(
        {"source": source_sketches, "target": target_sketches}, "side"
    )
    union_sketch_bits = _KEY_SKETCH_BITS + 2
    shards_df = aggregate(
        tagged_df,
        ["shard"],
        source=f"theta_union_agg(sketch, {union_sketch_bits}) FILTER (WHERE side = 'source')",
        target=f"theta_union_agg(sketch, {union_sketch_bits}) FILTER (WHERE side = 'target')",
    )
    set_exprs = {
        "source_keys": "source",
        "target_keys": "target",
        "all_keys": f"theta_union(source, target, {union_sketch_bits})",
        "only_in_source": "theta_difference(source, target)",
        "only_in_target": "theta_difference(target, source)",
    }
    estimate_exprs = {
        name: f"coalesce(sum(theta_sketch_estimate({expr})), 0)"
        for name, expr in set_exprs.items()
    }
    return aggregate(shards_df, [], **estimate_exprs)


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return each column's exact ``row_count`` and non-null ``filled_count``, and ``approx_distinct`` (+/-0.8%)."""
    hash_exprs = []
    agg_exprs = {"row_count": "count(1)"}
    for i, field in enumerate(rows.schema):
        # Hash the values first, because the HLL sketch supports few types and ignores empty strings.
        hash_exprs.append(
            f"IF({all_not_null_sql([field.name])}, {hash_sql([field])}, NULL) AS hash{i}"
        )
        agg_exprs[f"filled{i}"] = f"count(hash{i})"
        agg_exprs[f"sketch{i}"] = f"hll_sketch_agg(hash{i}, {_DISTINCT_SKETCH_BITS})"
    return _aggregate_sketches(
        rows.selectExpr(*hash_exprs), [], **agg_exprs
    ).selectExpr(
        explode_records_sql(
            {
                "column_name": literal(name),
                "row_count": "row_count",
                "filled_count": f"filled{i}",
                "approx_distinct": f"least(hll_sketch_estimate(sketch{i}), filled{i})",
            }
            for i, name in enumerate(rows.columns)
        )
    )


def quantile_drift(
    pair: TablePair,
    columns: Sequence[str],
    percents: Sequence[int],
    value_type: str = "double",
) -> DataFrame:
    """Return each side's approximate percentile and their ``drift`` per ``field`` and ``pct``."""
    fractions_sql = ", ".join(literal(percent / 100) for percent in percents)
    sketch_exprs = {
        f"{side}{i}": f"""percentile_approx({quote(name)}, array({fractions_sql}),
            {_PERCENTILE_ACCURACY}) FILTER (WHERE {side_filter})"""
        for i, name in enumerate(columns)
        for side, side_filter in (
            ("source", "_in_source"),
            ("target", "NOT _in_source"),
        )
    }
    percentiles_df = _aggregate_sketches(
        pair.stacked("*"), [], **sketch_exprs
    ).selectExpr(
        explode_records_sql(
            {
                "field": literal(name),
                "pct": literal(percent),
                "source_value": f"CAST(source{i}[{percent_index}] AS {value_type})",
                "target_value": f"CAST(target{i}[{percent_index}] AS {value_type})",
            }
            for i, name in enumerate(columns)
            for percent_index, percent in enumerate(percents)
        )
    )
    return percentiles_df.selectExpr("*", "target_value - source_value AS drift")


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return, per column, each ``key_value`` in at least ``share`` of the rows, with ``approx_rows``.

    Values below half that share are never reported. A frequent-items sketch has a maximum error of
    3.5 * row count / sketch size, so it is sized to limit the error to a tenth of the share.
    """
    top_k = int(2 / share)
    max_items_tracked = int(35 / share)
    sketch_exprs = {
        f"top{i}": f"approx_top_k({to_string_sql(rows.schema[name])}, {top_k}, {max_items_tracked})"
        for i, name in enumerate(columns)
    }
    top_k_df = _aggregate_sketches(
        rows, [], row_count="count(1)", **sketch_exprs
    ).selectExpr(
        "row_count",
        explode_records_sql(
            {"column_name": literal(name), "top": alias}
            for name, alias in zip(columns, sketch_exprs)
        ),
    )
    value_counts_df = top_k_df.selectExpr(
        "*", "inline(top) AS (key_value, approx_rows)"
    )
    return value_counts_df.filter(f"approx_rows >= {0.75 * share} * row_count").drop(
        "row_count", "top"
    )


def compute_read_splits(rows: DataFrame, column: str, splits: int) -> DataFrame:
    """Partition an integer column into ranges with similar row counts, for parallel reads.

    Each ``split_no`` covers ``lower_bound`` (exclusive) to ``upper_bound`` (inclusive), where a
    null bound means unbounded. ``row_count`` is exact. Null values are excluded from all ranges.
    """
    values_df = rows.selectExpr(f"bigint({quote(column)}) AS value").filter(
        "value IS NOT NULL"
    )
    bounds = _compute_split_bounds(values_df, splits)
    split_no_sql = " + ".join(
        ["1", *(f"int(value > {bound})" for bound in bounds[:-1])]
    )
    split_stats_df = aggregate(
        values_df.selectExpr("value", f"{split_no_sql} AS split_no"),
        ["split_no"],
        highest="max(value)",
        row_count="count(1)",
    )
    all_splits_df = rows.sparkSession.range(1, len(bounds) + 1, 1, 1).selectExpr(
        "int(id) AS split_no"
    )
    # An unpartitioned window is safe here because there is only one row per split.
    running_max_template = (
        "max(highest) OVER (ORDER BY split_no ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    )
    return all_splits_df.join(split_stats_df, "split_no", "left").selectExpr(
        "split_no",
        f"{running_max_template.format('1 PRECEDING')} AS lower_bound",
        f"IF(split_no < {splits}, {running_max_template.format('CURRENT ROW')}, NULL) AS upper_bound",
        "coalesce(row_count, 0) AS row_count",
    )


def _aggregate_sketches(
    rows: DataFrame, by: Sequence[str], **sketch_exprs: str
) -> DataFrame:
    """Aggregate with a capped partition count, since one task must merge every partition's sketch."""
    return aggregate(rows.coalesce(_MAX_SKETCHES), by, **sketch_exprs)


def _compute_split_bounds(
    values_df: DataFrame, splits: int, origin: int = 0
) -> list[int]:
    """Return the approximate upper bound of each split, or an empty list for an empty table."""
    fractions_sql = ", ".join(literal((i + 1) / splits) for i in range(splits))
    offset_sql = (
        f"double(CAST(value AS DECIMAL(20)) - ({origin}))"
        if origin
        else "double(value)"
    )
    sketch_sql = f"percentile_approx({offset_sql}, array({fractions_sql}), {_PERCENTILE_ACCURACY})"
    quantiles, min_value = _aggregate_sketches(
        values_df, [], found=sketch_sql, lowest="min(value)"
    ).first()
    bounds = [max(origin + int(bound), min_value) for bound in quantiles or []]
    if not origin and bounds and abs(bounds[splits // 2]) > 2**53:
        # The sketch stores doubles, which lose precision above 2**53, so use offsets from the median.
        return _compute_split_bounds(values_df, splits, origin=bounds[splits // 2])
    return bounds
