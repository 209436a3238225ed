"""Skew-resistant window functions that stay parallel when one group dominates the table.

A plain window processes each group in a single task, so group-level totals are computed with an
aggregation and joined back instead. Ordered functions use a small sample to detect hot keys and
split those groups into ranges of the sort key. Each range is its own window partition, and the
totals of the other ranges are merged in afterwards. The sample only determines the range boundaries
and never affects results.

Sort order is ascending with nulls first. These operators scan their input more than once, so stage
any input that is expensive to compute.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rowferry.functions.fingerprints import hash_sql
from rowferry.functions.fragments import (
    listed,
    literal,
    in_list_sql,
    quote,
    quote_identifiers,
)
from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import lookup
from rowferry.session import get_shuffle_partitions

_FEWEST_RANGES, _MOST_RANGES = 32, 8192
_SAMPLES_PER_RANGE = 16
_HOT_KEY_MIN_SAMPLES = 8

_FRAME_ENDS = {
    "through": "CURRENT ROW",
    "before": "1 PRECEDING",
    "after": "1 PRECEDING",
}
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class _RangeSplits:
    """SQL expressions for whether a row has a hot key and which range it falls into."""

    is_hot: str
    range_no: str


def add_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    frame: str = "through",
    **totals: tuple[str, str],
) -> DataFrame:
    """Add running totals, each specified as ``name=("sum" | "min" | "max", SQL expression)``.

    ``frame`` selects the group's rows ``through`` the current row, ``before`` it or ``after`` it.
    Totals ignore nulls and are null if the frame has no non-null value. ``order`` must be unique
    within a group. If ``by`` is empty, the whole table is treated as one group.
    """
    return _compute_running_totals(
        rows, by, order, frame, totals, _find_range_splits(rows, by, order)
    )


def running_sum(
    rows: DataFrame,
    value: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    *,
    into: str,
) -> DataFrame:
    """Add the cumulative sum of a column (CSUM)."""
    return add_running_totals(rows, by, order, **{into: ("sum", quote(value))})


def rank_within_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], into: str
) -> DataFrame:
    """Rank rows within their group. As with SQL ``rank()``, ties share a rank and leave a gap."""
    splits = _find_range_splits(rows, by, order)
    if splits is None:
        return rows.selectExpr(
            "*", f"rank() OVER ({_build_window_spec(by, order)}) AS {quote(into)}"
        )
    # Tied rows cannot be split across ranges, so pre-aggregate them and rank each set of ties once.
    key_columns = [*by, *order]
    tie_counts = aggregate(rows, key_columns, _ties="count(1)")
    running_counts = _compute_running_totals(
        tie_counts, by, order, "before", {"_ahead": ("sum", "_ties")}, splits
    )
    ranks = running_counts.selectExpr(
        *quote_identifiers(key_columns),
        f"int(coalesce(_ahead, 0) + 1) AS {quote(into)}",
    )
    return lookup(rows, ranks, key_columns, null_safe=key_columns)


def add_next_greater_value(
    rows: DataFrame, by: Sequence[str], value: str, into: str
) -> DataFrame:
    """Add the next greater value within each row's group, or null if there is none."""
    key_columns = [*by, value]
    distinct_values = rows.selectExpr(*quote_identifiers(key_columns)).distinct()
    splits = _find_range_splits(rows, by, [value])
    next_values = _compute_running_totals(
        distinct_values, by, [value], "after", {into: ("min", quote(value))}, splits
    )
    return lookup(rows, next_values, key_columns, null_safe=key_columns)


def with_group_totals(
    rows: DataFrame, by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form their own group."""
    return lookup(rows, aggregate(rows, by, **aggregates), by, null_safe=by)


def add_group_counts(
    rows: DataFrame, by: Sequence[str], column: str, into: str
) -> DataFrame:
    """Add each group's row count as ``group_rows``, and its count of non-null values in ``column``."""
    return with_group_totals(
        rows, by, group_rows="count(1)", **{into: f"count({quote(column)})"}
    )


def keep_first_ranked(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows that rank first in their group, including ties."""
    sort_key = quote(order[0]) if len(order) == 1 else f"struct({listed(order)})"
    with_min = with_group_totals(
        rows, by, _first=f"min({sort_key})", _has_null=f"bool_or({sort_key} IS NULL)"
    )
    first_ranked = with_min.filter(
        f"IF(_has_null, {sort_key} IS NULL, {sort_key} = _first)"
    )
    return first_ranked.drop("_first", "_has_null")


def disambiguate_names(
    rows: DataFrame,
    *,
    eligible: str,
    entity: Sequence[str],
    name: str,
    period: str,
    received: str,
    into: str,
) -> DataFrame:
    """Assign a unique name to the earliest received ``eligible`` row per entity, name and period.

    The name gets the suffix `` - n`` if n eligible rows with the same entity and name have an earlier
    period in the same year. All other rows get null. Each window partition has one row per period,
    so at most 366 rows.
    """
    group_keys = [*entity, name, period]
    period_stats = aggregate(
        rows.filter(eligible),
        group_keys,
        _first=f"min({quote(received)})",
        _rows="count(1)",
    )
    year_window = f"PARTITION BY {listed(group_keys[:-1])}, year({quote(period)}) ORDER BY {quote(period)}"
    running_counts = period_stats.selectExpr(
        "*", f"sum(_rows) OVER ({year_window}) - _rows AS _earlier"
    )
    unique_names = running_counts.selectExpr(
        *quote_identifiers(group_keys),
        f"_first AS {quote(received)}",
        f"{quote(name)} || IF(_earlier > 0, ' - ' || _earlier, '') AS {quote(into)}",
    )
    return lookup(rows, unique_names, [*group_keys, received], where=eligible)


def inherit_name(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str, candidate: str
) -> DataFrame:
    """Fill a null ``name`` with the group's first non-null name, falling back to its first ``candidate``.

    Rows that sort before the row supplying the name are not filled.
    """
    name_col = quote(name)
    candidate_col = quote(candidate)
    sort_key = f"struct({listed(order)})"
    first_name_sql = f"""min(struct({name_col} IS NULL, {sort_key} AS place, nvl({name_col}, {candidate_col}) AS name))
        FILTER (WHERE nvl({name_col}, {candidate_col}) IS NOT NULL)"""
    filled_name = F.expr(
        f"nvl({name_col}, IF(_donor.place <= {sort_key}, _donor.name, NULL))"
    )
    return (
        with_group_totals(rows, by, _donor=first_name_sql)
        .withColumn(name, filled_name)
        .drop("_donor")
    )


def _compute_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    frame: str,
    totals: dict[str, tuple[str, str]],
    splits: _RangeSplits | None,
) -> DataFrame:
    def build_over_clause(
        partition_by: Sequence[str],
        order_by: Sequence[str],
        frame_end: str = "1 PRECEDING",
    ) -> str:
        # Reverse the sort for forward-looking frames, because Spark rescans a shrinking frame for every row.
        window_spec = _build_window_spec(
            partition_by, order_by, backwards=frame == "after"
        )
        return f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def add_window_totals(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        over_clause = build_over_clause(partition_by, order, _FRAME_ENDS[frame])
        return df.selectExpr(
            "*",
            *(
                f"{agg_func}({expr}) {over_clause} AS {quote(n)}"
                for n, (agg_func, expr) in totals.items()
            ),
        )

    if splits is None:
        return add_window_totals(rows, by)

    with_range = rows.selectExpr(
        "*", f"IF({splits.is_hot}, {splits.range_no}, -1) AS _range"
    )
    range_keys = [*by, "_range"]
    offset_columns = {name: f"_carried{i}" for i, name in enumerate(totals)}
    range_totals = aggregate(
        with_range.filter(splits.is_hot),
        range_keys,
        **{
            offset_columns[name]: f"{agg_func}({expr})"
            for name, (agg_func, expr) in totals.items()
        },
    )
    offsets = range_totals.selectExpr(
        *quote_identifiers(range_keys),
        *(
            f"{totals[n][0]}({c}) {build_over_clause(by, ['_range'])} AS {c}"
            for n, c in offset_columns.items()
        ),
    )
    # Safe to broadcast: there is one offset row per range of a hot key, so at most 2 * _MOST_RANGES rows.
    joined = lookup(
        add_window_totals(with_range, range_keys),
        F.broadcast(offsets),
        range_keys,
        null_safe=range_keys,
    )
    return joined.selectExpr(
        *quote_identifiers(rows.columns),
        *(
            f"{_COMBINE_TEMPLATES[agg_func].format(quote(name), offset_columns[name])} AS {quote(name)}"
            for name, (agg_func, _) in totals.items()
        ),
    )


def _build_window_spec(
    by: Sequence[str], order: Sequence[str], backwards: bool = False
) -> str:
    order_sql = ", ".join(
        f"{name} DESC" if backwards else name for name in quote_identifiers(order)
    )
    return (
        f"PARTITION BY {listed(by)} ORDER BY {order_sql}"
        if by
        else f"ORDER BY {order_sql}"
    )


def _find_range_splits(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> _RangeSplits | None:
    """Return range splits for groups that would fill at least two shuffle partitions, or None if none would."""
    num_ranges = min(
        max(get_shuffle_partitions(rows.sparkSession), _FEWEST_RANGES), _MOST_RANGES
    )
    group_hash = hash_sql(rows.schema[name] for name in by) if by else "0L"
    key_exprs = [
        f"{expr} AS place{i}"
        for i, expr in enumerate([group_hash, *quote_identifiers(order)])
    ]
    sort_keys = rows.selectExpr(*key_exprs)
    sample = _collect_sorted_sample(sort_keys, num_ranges * _SAMPLES_PER_RANGE)

    step = max(math.ceil(len(sample) / num_ranges), 1)
    sample_counts = Counter(row.group for row in sample)
    hot_keys = {
        key
        for key, count in sample_counts.items()
        if count >= max(2 * step, _HOT_KEY_MIN_SAMPLES)
    }
    if not hot_keys:
        return None

    bounds = [row.place for row in sample[::step] if row.group in hot_keys]
    bounds_sql = f"from_json({literal('[' + ','.join(bounds) + ']')}, 'array<{sort_keys.schema.simpleString()}>')"
    strides = ", ".join(
        str(2**bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    binary_search = f"""aggregate(array({strides}), 0, (_passed, _jump) ->
        IF(get({bounds_sql}, _passed + _jump - 1) <= struct({", ".join(key_exprs)}), _passed + _jump, _passed))"""
    return _RangeSplits(in_list_sql(group_hash, sorted(hot_keys)), binary_search)


def _collect_sorted_sample(sort_keys: DataFrame, sample_size: int) -> list[Row]:
    """Collect a sorted sample of up to ``sample_size`` rows, one per random bucket.

    Each row holds the group hash as ``group`` and the JSON-encoded sort key as ``place``.
    """
    bucketed = sort_keys.selectExpr(
        "*", f"int(rand(1) * {sample_size}) AS slot", "rand(2) AS draw"
    )
    sample = aggregate(
        bucketed,
        ["slot"],
        **{name: f"min_by({name}, draw)" for name in sort_keys.columns},
    )
    sorted_sample = sample.orderBy(*sort_keys.columns).limit(sample_size)
    return sorted_sample.selectExpr(
        "place0 AS group", f"to_json(struct({listed(sort_keys.columns)})) AS place"
    ).collect()
