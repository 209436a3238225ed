"""Point-in-time lookups in SCD Type 2 dimensions with ``valid_from`` and ``valid_to`` columns.

The start is inclusive and the end is exclusive. Facts are first deduplicated by key and date, so
a hot key is joined to its validity periods once per date rather than once per fact.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from rowferry.functions.fragments import listed, literal, quote, quote_identifiers
from rowferry.operators.grouping import aggregate, get_latest_per_key
from rowferry.operators.joins import lookup
from rowferry.operators.windows import add_running_totals

PERIOD_COLUMNS = ["valid_from", "valid_to"]


def get_current_rows(
    df: DataFrame, end_column: str, sentinel: datetime | None = None
) -> DataFrame:
    """Return the rows whose ``end_column`` equals ``sentinel``, or is null if no sentinel is given."""
    is_current_sql = "IS NULL" if sentinel is None else f"= {literal(sentinel)}"
    return df.filter(f"{quote(end_column)} {is_current_sql}")


def temporal_lookup(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    priority_columns: Sequence[str] = (),
) -> DataFrame:
    """Left join each fact to the attributes of the dimension rows valid on its ``date_column``.

    Overlapping periods produce one row each, unless ``priority_columns`` is given, in which case
    the row with the highest values is kept. An unmatched fact appears once, with null attributes.
    """
    lookup_keys = [*keys, date_column]
    lookup_keys_df = fact_df.selectExpr(*quote_identifiers(lookup_keys)).distinct()
    matches_df = lookup(
        dimension_df, lookup_keys_df, keys, "inner", where=_valid_on_sql(date_column)
    )
    if priority_columns:
        matches_df = get_latest_per_key(matches_df, lookup_keys, priority_columns)
    return lookup(
        fact_df, matches_df.drop(*PERIOD_COLUMNS, *priority_columns), lookup_keys
    )


def lookup_with_fallback(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    priority_columns: Sequence[str],
    fallback_condition: str,
    flag_column: str | None = None,
) -> DataFrame:
    """Like :func:`temporal_lookup`, but ignore validity dates where ``fallback_condition`` is true.

    The condition is evaluated on the point-in-time result. The fallback replaces all looked-up
    columns together, and ``flag_column`` names an added column marking the facts that used it.
    """
    lookup_keys = [*keys, date_column]
    attribute_columns = [
        name
        for name in dimension_df.columns
        if name not in (*keys, *PERIOD_COLUMNS, *priority_columns)
    ]
    best_match_sql = f"max_by(struct({listed(attribute_columns)}), struct({listed(priority_columns)}))"
    candidates_df = aggregate(
        lookup(
            dimension_df,
            fact_df.selectExpr(*quote_identifiers(lookup_keys)).distinct(),
            keys,
            "inner",
        ),
        lookup_keys,
        _dated=f"{best_match_sql} FILTER (WHERE {_valid_on_sql(date_column)})",
        _undated=best_match_sql,
    )
    joined_df = lookup(
        fact_df,
        candidates_df.selectExpr(
            *quote_identifiers(lookup_keys), "_dated.*", "_undated"
        ),
        lookup_keys,
    )
    return joined_df.selectExpr(
        *quote_identifiers(fact_df.columns),
        *(
            f"IF({fallback_condition}, _undated.{name}, {name}) AS {name}"
            for name in quote_identifiers(attribute_columns)
        ),
        *(
            [f"({fallback_condition}) IS TRUE AS {quote(flag_column)}"]
            if flag_column
            else []
        ),
    )


def find_period_errors(
    dimension_df: DataFrame, keys: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Return the rows that cause ambiguous or missed lookups, with ``fault`` and ``fault_days``.

    A ``bad_period`` has a null bound or does not end after it starts. The remaining rows of each
    key are ordered by start: a row that starts after the latest preceding end is a ``gap``, and
    one that starts before it is an ``overlap``.
    """
    is_valid_sql = "valid_to > valid_from"
    with_prior_end_df = add_running_totals(
        dimension_df,
        keys,
        ["valid_from", tie_breaker],
        "before",
        _reach=("max", f"IF({is_valid_sql}, valid_to, NULL)"),
    )
    return with_prior_end_df.filter(
        f"({is_valid_sql}) IS NOT TRUE OR valid_from != _reach"
    ).selectExpr(
        *quote_identifiers(dimension_df.columns),
        f"IF({is_valid_sql}, IF(valid_from > _reach, 'gap', 'overlap'), 'bad_period') AS fault",
        f"IF({is_valid_sql}, abs(datediff(least(_reach, valid_to), valid_from)), NULL) AS fault_days",
    )


def _valid_on_sql(date_column: str) -> str:
    return f"valid_from <= {quote(date_column)} AND {quote(date_column)} < valid_to"
