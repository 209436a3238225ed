"""Row hashes, checksums, and the string serialization shared by hashes and reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

from rowferry.functions.fragments import quote

_HASH_PART_BITS = 21
_NESTED_TYPES = (ArrayType, MapType, StructType)
_FULL_PRECISION_OPTIONS = """map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""


def to_string_sql(field: StructField, parent_struct: str | None = None) -> str:
    """Build SQL that converts a column to a string; ``parent_struct`` names the struct that contains it."""
    column_sql = (
        f"{parent_struct}.{quote(field.name)}" if parent_struct else quote(field.name)
    )
    if isinstance(field.dataType, _NESTED_TYPES):
        return f"to_json({column_sql}, {_FULL_PRECISION_OPTIONS})"
    if isinstance(field.dataType, BinaryType):
        return f"hex({column_sql})"
    return f"CAST({column_sql} AS STRING)"


def hash_sql(fields: Iterable[StructField], mode: str = "fast", salt: int = 0) -> str:
    """Build SQL that hashes the columns to a non-null bigint.

    ``fast`` is a 64-bit hash for use within Spark; each ``salt`` gives an independent hash.
    ``portable`` can be reproduced in any database that supports MD5: it is the first 15 hex digits of
    the MD5 of ``length:value`` pairs, with ``~`` for null. Both ignore column order. ``legacy`` is the
    32-bit hash of the pipe-delimited values in schema order; it cannot distinguish null from ``'NULL'``
    and exists only to verify checksums that were recorded that way.
    """
    fields = list(fields)
    sorted_fields = sorted(fields, key=lambda field: field.name.lower())
    if mode == "fast":
        return f"xxhash64({salt}, {', '.join(_hash_inputs_sql(field) for field in sorted_fields)})"
    if mode == "portable":
        string_exprs = (to_string_sql(field) for field in sorted_fields)
        encoded = ", ".join(
            f"coalesce(concat(length({expr}), ':', {expr}), '~')"
            for expr in string_exprs
        )
        return f"CAST(conv(left(md5(concat({encoded})), 15), 16, 10) AS BIGINT)"
    if mode == "legacy":
        string_exprs = ", ".join(
            f"coalesce(CAST({quote(f.name)} AS STRING), 'NULL')" for f in fields
        )
        return f"CAST(hash(concat_ws('|', {string_exprs})) AS BIGINT)"
    raise ValueError(f"unknown hash mode {mode!r}; use 'fast', 'portable' or 'legacy'")


def row_hash(df: DataFrame, exclude: Iterable[str] = (), mode: str = "fast") -> Column:
    """Hash each row over all columns except those in ``exclude``."""
    excluded_names = {name.lower() for name in exclude}
    return F.expr(
        hash_sql((f for f in df.schema if f.name.lower() not in excluded_names), mode)
    )


def hash_parts_sql(hash_expr: str) -> list[str]:
    """Build SQL expressions for the high, middle and low bits of a hash.

    Each part can be summed over four trillion rows without overflowing a bigint, which is several
    times faster than summing full hashes as decimals.
    """
    mask = 2**_HASH_PART_BITS - 1
    return [
        f"({hash_expr} >> {2 * _HASH_PART_BITS})",
        f"({hash_expr} >> {_HASH_PART_BITS} & {mask})",
        f"({hash_expr} & {mask})",
    ]


def checksum_sql(hash_expr: str, weight_expr: str = "1") -> str:
    """Build a SQL aggregate for the exact sum of a hash, weighted by ``weight_expr``; 0 for empty input."""
    high, middle, low = (
        f"nvl(sum({part} * {weight_expr}), 0)" for part in hash_parts_sql(hash_expr)
    )
    return f"(CAST({high} AS DECIMAL(19)) * {2**_HASH_PART_BITS} + {middle}) * {2**_HASH_PART_BITS} + {low}"


def _hash_inputs_sql(field: StructField) -> str:
    # xxhash64 skips nulls, so null positions are encoded explicitly: with an IS NULL flag, or
    # through JSON serialization inside nested values.
    value_sql = (
        to_string_sql(field)
        if isinstance(field.dataType, _NESTED_TYPES)
        else quote(field.name)
    )
    return f"{quote(field.name)} IS NULL, {value_sql}"
