"""Lookup joins against tables with one row, or a small bounded number of rows, per key."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.fragments import (
    all_not_null_sql,
    listed,
    literal,
    quote,
    quote_identifiers,
)
from rowferry.operators.grouping import aggregate

Keys = Sequence[str] | Mapping[str, str]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    null_safe: Collection[str] = (),
    blank_safe: Collection[str] = (),
    where: str | None = None,
    unique: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table, keeping only the left side's join key columns.

    ``on`` lists shared column names, or maps names in ``rows`` to names in ``table``. Null keys never
    match, except in ``null_safe`` columns, where null matches null, and in ``blank_safe`` columns, where
    null and ``''`` are treated as equal. ``where`` is an additional join condition over both sides.

    No join hint is applied: Spark broadcasts the table if it is small enough, and otherwise shuffles
    both sides and splits skewed partitions across tasks. AQE can only split a join that reads directly
    from two shuffles, which excludes the common case of a table just aggregated by the join key.
    Comparing one key with ``<=>`` forces a separate shuffle of that table and preserves skew handling.
    Keys that are ``unique`` on both sides cannot be skewed, so they are compared with ``=``, which reuses
    the partitioning of an aggregate or a bucketed table.
    """
    key_mapping = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {name: f"_key{index}" for index, name in enumerate(key_mapping)}
    non_null_keys = [
        name for name in key_mapping if name not in null_safe and name not in blank_safe
    ]

    def join_key_sql(name: str, column: str) -> str:
        return f"coalesce({quote(column)}, '')" if name in blank_safe else quote(column)

    aliased_table = table.filter(
        all_not_null_sql(key_mapping[name] for name in non_null_keys)
    ).selectExpr(
        *(
            f"{join_key_sql(name, key_mapping[name])} AS {alias}"
            for name, alias in aliases.items()
        ),
        *quote_identifiers(
            name for name in table.columns if name not in key_mapping.values()
        ),
    )
    conditions = [
        f"{join_key_sql(name, name)} {'=' if name in non_null_keys[0 if unique else 1 :] else '<=>'} {alias}"
        for name, alias in aliases.items()
    ]
    conditions += [all_not_null_sql(non_null_keys[:1]), f"({where or 'true'})"]
    return rows.join(aliased_table, F.expr(" AND ".join(conditions)), how).drop(
        *aliases.values()
    )


def filter_by_keys(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large table to the keys present in ``rows``, using a null-safe semi join.

    An outer or anti join cannot broadcast its preserved side. Filtering the table first lets
    a small batch be joined to a very large table with a scan instead of a shuffle.
    """
    return lookup(
        table,
        rows.selectExpr(*quote_identifiers(keys)).distinct(),
        keys,
        "semi",
        null_safe=keys,
    )


def filter_by_value_range(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Filter a table to the range between the minimum and maximum of ``column`` in ``rows``.

    The bounds are literals, so the scan can skip files based on their statistics. The table is
    returned unfiltered unless the column is a smallint, int, bigint or string.
    """
    if dict(rows.dtypes)[column] not in ("smallint", "int", "bigint", "string"):
        return table
    min_value, max_value = rows.selectExpr(
        f"min({quote(column)})", f"max({quote(column)})"
    ).first()
    return table.filter(
        f"{quote(column)} BETWEEN {literal(min_value)} AND {literal(max_value)}"
    )


def exclude_existing_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the much larger ``existing`` table."""
    return lookup(
        rows, filter_by_keys(existing, rows, keys), keys, "anti", null_safe=keys
    )


def enrich(facts: DataFrame, lookups: Iterable[tuple[DataFrame, Keys]]) -> DataFrame:
    """Left join each ``(table, keys)`` lookup in order, preserving every fact row."""
    for table, keys in lookups:
        facts = lookup(facts, table, keys)
    return facts


def join_blank_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Keys,
    blank_keys: Collection[str],
    how: str = "left",
) -> DataFrame:
    """Join on a composite key, treating null and ``''`` as equal in the ``blank_keys`` columns."""
    return lookup(left, right, keys, how, blank_safe=blank_keys)


def exclude_keys(rows: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Drop rows that match the blocklist on all of its columns. As with NOT IN, null keys are also dropped."""
    keys = blocklist.columns
    return lookup(rows.filter(all_not_null_sql(keys)), blocklist, keys, "anti")


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Keys,
    *,
    null_safe: Collection[str] = (),
    flag: str | None = None,
) -> DataFrame:
    """Update target rows with the non-key columns of the matching source row.

    Keys match on the original values, so updates never chain. The query fails if a target row
    matches conflicting source rows. ``flag`` names an added boolean column that marks matched rows.
    """
    source_keys = list(on.values() if isinstance(on, Mapping) else on)
    update_columns = [name for name in source.columns if name not in source_keys]
    values_struct = f"struct({listed(update_columns)})"
    updates = aggregate(
        source,
        source_keys,
        _new=f"min({values_struct})",
        _rival=f"max({values_struct})",
    )
    conflict_error_sql = f"raise_error(concat('ambiguous update for key ', to_json(struct({listed(on)}))))"

    def update_column_sql(name: str) -> str:
        return (
            f"CASE WHEN _new IS NULL THEN {name} WHEN _new = _rival THEN _new.{name} "
            f"ELSE {conflict_error_sql} END AS {name}"
        )

    return lookup(target, updates, on, null_safe=null_safe).selectExpr(
        *(
            update_column_sql(quote(name)) if name in update_columns else quote(name)
            for name in target.columns
        ),
        *([f"_new IS NOT NULL AS {quote(flag)}"] if flag else []),
    )


def patch_values(rows: DataFrame, patches: DataFrame, column: str) -> DataFrame:
    """Override one column for the keys in ``patches``, and flag the affected rows as ``patched``.

    ``patches`` contains the key columns, which may include the patched column, and ``new_value``.
    """
    on = {name: f"_old_{name}" for name in patches.columns if name != "new_value"}
    renamed = patches.withColumnsRenamed(on).withColumnRenamed("new_value", column)
    return update_from(rows, renamed, on, flag="patched")


def fill_from_sibling(
    rows: DataFrame,
    sibling: DataFrame,
    keys: Sequence[str],
    column: str,
    blank_safe: Collection[str] = (),
) -> DataFrame:
    """Fill a column's nulls from a sibling table that has exactly one distinct non-null value for the key.

    The added ``outcome`` column is ``kept``, ``filled``, ``unmatched`` or ``ambiguous``.
    """
    quoted_column = quote(column)
    candidate_bounds = _get_candidate_bounds(sibling, keys, column, blank_safe)
    fill_sql = f"coalesce({quoted_column}, IF(_offer = _rival, _offer, NULL)) AS {quoted_column}"
    return lookup(rows, candidate_bounds, keys, blank_safe=blank_safe).selectExpr(
        *(fill_sql if name == column else quote(name) for name in rows.columns),
        f"""CASE WHEN {quoted_column} IS NOT NULL THEN 'kept'
                 WHEN _offer IS NULL THEN 'unmatched'
                 WHEN _offer = _rival THEN 'filled'
                 ELSE 'ambiguous' END AS outcome""",
    )


def find_ambiguous_candidates(
    rows: DataFrame,
    sibling: DataFrame,
    keys: Sequence[str],
    column: str,
    blank_safe: Collection[str] = (),
) -> DataFrame:
    """Return one row per key and ``candidate`` value where :func:`fill_from_sibling` is ambiguous."""
    ambiguous_keys = _get_candidate_bounds(sibling, keys, column, blank_safe).filter(
        "_offer != _rival"
    )
    unfilled = replace_nulls_with_blanks(
        rows.filter(f"{quote(column)} IS NULL"), blank_safe
    )
    unfilled_counts = aggregate(
        lookup(unfilled, ambiguous_keys, keys, "semi"), keys, rows_unfilled="count(1)"
    )
    candidates = lookup(
        _get_candidate_values(sibling, keys, column, blank_safe),
        unfilled_counts,
        keys,
        "inner",
    )
    return candidates.distinct().withColumnRenamed(column, "candidate")


def replace_nulls_with_blanks(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace nulls with ``''`` in the given string columns."""
    return rows.withColumns(
        {name: F.expr(f"coalesce({quote(name)}, '')") for name in columns}
    )


def _get_candidate_bounds(
    sibling: DataFrame, keys: Sequence[str], column: str, blank_safe: Collection[str]
) -> DataFrame:
    """Return the minimum and maximum candidate value per key. They are equal if the value is unambiguous."""
    candidates = _get_candidate_values(sibling, keys, column, blank_safe)
    return aggregate(
        candidates, keys, _offer=f"min({quote(column)})", _rival=f"max({quote(column)})"
    )


def _get_candidate_values(
    sibling: DataFrame, keys: Sequence[str], column: str, blank_safe: Collection[str]
) -> DataFrame:
    candidates = sibling.filter(all_not_null_sql([column])).selectExpr(
        *quote_identifiers([*keys, column])
    )
    return replace_nulls_with_blanks(candidates, blank_safe)
