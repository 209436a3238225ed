"""Helpers for building safely quoted and escaped Spark SQL fragments.

Operators express their per-column logic as SQL strings. Every operation on a Column object costs
several JVM calls, which adds up to seconds on a table with hundreds of columns.
"""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal


def quote(name: str) -> str:
    """Quote a column name as an identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name as an identifier."""
    return [quote(name) for name in names]


def listed(names: Iterable[str]) -> str:
    """Join the names into a comma-separated list of quoted identifiers."""
    return ", ".join(quote_identifiers(names))


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it collides with no existing name, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name


def all_not_null_sql(names: Iterable[str]) -> str:
    """Build a predicate that is true when all of the columns are non-null."""
    return (
        " AND ".join(f"{name} IS NOT NULL" for name in quote_identifiers(names))
        or "true"
    )


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Datetimes are assumed to be timezone-naive."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int, Decimal)):
        return str(value)
    if isinstance(value, float):
        return f"DOUBLE('{value!r}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # An unescaped "${" would trigger Spark's variable substitution.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def in_list_sql(expression: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(literal(value) for value in values)
    return f"{expression} IN ({literals})" if literals else "false"


def explode_records_sql(records: Iterable[dict[str, str]]) -> str:
    """Build a generator expression that explodes a row into one row per ``column: expression`` mapping."""
    structs = (
        "named_struct("
        + ", ".join(f"{literal(k)}, {v}" for k, v in record.items())
        + ")"
        for record in records
    )
    return f"inline(array({', '.join(structs)}))"
