"""Exact column profiles for detecting missing values, truncated strings and shifted ranges."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from rowferry.functions.fingerprints import to_string_sql
from rowferry.functions.fragments import explode_records_sql, literal, quote
from rowferry.operators.grouping import aggregate


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's :func:`count_values` counts, min and max as strings, and max string length."""
    indexed_fields = list(enumerate(rows.schema))
    agg_exprs = {}
    for i, field in indexed_fields:
        string_sql = (
            quote(field.name)
            if isinstance(field.dataType, StringType)
            else "string(NULL)"
        )
        agg_exprs[f"least{i}"] = f"min({quote(field.name)})"
        agg_exprs[f"greatest{i}"] = f"max({quote(field.name)})"
        agg_exprs[f"longest{i}"] = f"max(length({string_sql}))"
    ranges_df = aggregate(rows, [], **agg_exprs).selectExpr(
        explode_records_sql(
            {
                "column_name": literal(field.name),
                "min_value": to_string_sql(StructField(f"least{i}", field.dataType)),
                "max_value": to_string_sql(StructField(f"greatest{i}", field.dataType)),
                "max_length": f"longest{i}",
            }
            for i, field in indexed_fields
        )
    )
    return count_values(rows).join(ranges_df, "column_name")


def count_values(rows: DataFrame) -> DataFrame:
    """Return ``column_no``, ``row_count``, ``null_count`` and ``distinct_count`` per ``column_name``.

    Columns are unpivoted into narrow (column, value) rows that share a single shuffle. Using one
    ``count(DISTINCT)`` per column would replicate every row at full width for each column.
    """
    values_sql = ", ".join(to_string_sql(field) for field in rows.schema)
    unpivoted_df = rows.selectExpr(
        f"posexplode(array({values_sql})) AS (position, value)"
    )
    # Zero-count placeholders keep every column in the result when the table is empty.
    placeholders_df = rows.sparkSession.range(0, len(rows.columns), 1, 1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    counts_df = aggregate(
        aggregate(unpivoted_df, ["position", "value"], copies="count(1)").union(
            placeholders_df
        ),
        ["position"],
        row_count="sum(copies)",
        null_count="sum(IF(value IS NULL, copies, 0))",
        distinct_count="count(value)",
    )
    names_sql = ", ".join(literal(name) for name in rows.columns)
    return counts_df.selectExpr(
        f"array({names_sql})[position] AS column_name", "position + 1 AS column_no", "*"
    ).drop("position")
