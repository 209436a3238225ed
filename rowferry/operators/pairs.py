"""Align the schemas of a source and a target table so that their rows can be compared."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowferry.functions.fingerprints import to_string_sql
from rowferry.functions.fragments import quote

SIDES = ("source", "target")

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_LEADING_WHERE = re.compile(r"\A\s*WHERE\b", re.IGNORECASE)


@dataclass(frozen=True)
class TablePair:
    """Source and target tables with the same schema, and their join keys.

    Build one with :func:`align`. Without keys, entire rows are compared.
    """

    source: DataFrame
    target: DataFrame
    keys: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """All column names, in the source's order and casing."""
        return self.source.columns

    @property
    def compared(self) -> list[StructField]:
        """The non-key fields."""
        return [field for field in self.source.schema if field.name not in self.keys]

    def stacked(self, *expressions: str) -> DataFrame:
        """Select the expressions from both sides and union them with an ``_in_source`` flag."""
        source = self.source.selectExpr(*expressions, "true AS _in_source")
        return source.union(self.target.selectExpr(*expressions, "false AS _in_source"))


def align(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str] = (),
    *,
    predicate: str | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    ignore_padding: bool = False,
) -> TablePair:
    """Filter both tables, match their columns by name and widen each to a common type.

    Names are case-insensitive. A column present on only one side is an error unless excluded, since
    silently skipping it could hide data loss. ``ignore_padding`` trims trailing spaces.
    """
    source, target = filter_pair(source, target, predicate)
    resolve_columns([*source.columns, *target.columns], exclude)
    source_columns = select_columns(source.columns, keys, include, exclude)
    target_columns = {
        name.lower(): name
        for name in select_columns(target.columns, keys, include, exclude)
    }
    unmatched_columns = {
        name.lower() for name in source_columns
    } ^ target_columns.keys()
    if unmatched_columns:
        raise ValueError(
            f"only one side has {sorted(unmatched_columns)}; exclude them to compare the rest"
        )

    def build_cast_sql(field: StructField, other_field: StructField, alias: str) -> str:
        return f"{_cast_to_common_type(field, other_field.dataType, ignore_padding)} AS {quote(alias)}"

    field_pairs = [
        (source.schema[name], target.schema[target_columns[name.lower()]])
        for name in source_columns
    ]
    return TablePair(
        source.selectExpr(
            *(build_cast_sql(src, tgt, src.name) for src, tgt in field_pairs)
        ),
        target.selectExpr(
            *(build_cast_sql(tgt, src, src.name) for src, tgt in field_pairs)
        ),
        tuple(resolve_columns(source_columns, keys)),
    )


def filter_pair(
    source: DataFrame, target: DataFrame, predicate: str | None
) -> tuple[DataFrame, DataFrame]:
    """Apply one SQL predicate, with or without a leading ``WHERE``, to both sides."""
    condition = _LEADING_WHERE.sub("", predicate or "").strip()
    return (
        (source.filter(condition), target.filter(condition))
        if condition
        else (source, target)
    )


def select_columns(
    columns: Sequence[str],
    keys: Sequence[str],
    include: Sequence[str],
    exclude: Sequence[str],
) -> list[str]:
    """Return the columns to compare, in table order.

    An empty ``include`` selects all columns, ``exclude`` takes precedence, and keys are always kept.
    """
    included = resolve_columns(columns, include) or columns
    excluded = {name.strip().lower() for name in exclude}
    selected = {name for name in included if name.strip().lower() not in excluded}
    selected.update(resolve_columns(columns, keys))
    return [name for name in columns if name in selected]


def resolve_columns(columns: Iterable[str], names: Iterable[str]) -> list[str]:
    """Resolve names case-insensitively to the table's column names. Unknown names raise an error."""
    columns_by_name = {column.strip().lower(): column for column in columns}
    requested = dict.fromkeys(name.strip().lower() for name in names if name.strip())
    unknown = [name for name in requested if name not in columns_by_name]
    if unknown:
        raise ValueError(
            f"unknown columns {unknown}; the table has {sorted(columns_by_name)}"
        )
    return [columns_by_name[name] for name in requested]


def conform_to_schema(
    df: DataFrame, schema: StructType, lossless: bool = False
) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Column names must match, ignoring case.

    With ``lossless``, the query fails if a cast would lose numeric or temporal precision.
    """
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    input_types = {field.name.lower(): field.dataType for field in df.schema}
    unmatched_columns = input_types.keys() ^ {name.lower() for name in schema.names}
    if unmatched_columns:
        raise ValueError(
            f"columns that only the rows or only the table have: {sorted(unmatched_columns)}"
        )

    def cast_column(field: StructField) -> Column:
        input_col = df[quote(field.name)]
        input_type = input_types[field.name.lower()]
        if input_type == field.dataType:
            return input_col
        cast_col = input_col.cast(field.dataType)
        if not (lossless and isinstance(input_type, (NumericType, *_TEMPORAL_TYPES))):
            return cast_col
        cast_error = F.raise_error(
            f"a value of {field.name} does not fit {field.dataType.simpleString()}"
        )
        return F.when(
            cast_col.cast(input_type).eqNullSafe(input_col), cast_col
        ).otherwise(cast_error)

    return df.select(*map(cast_column, schema)).toDF(*schema.names)


def _cast_to_common_type(
    field: StructField, other_type: DataType, ignore_padding: bool
) -> str:
    """Return SQL that casts a column to a type wide enough for the values of both sides."""
    field_type = field.dataType
    column = quote(field.name)
    if ignore_padding and isinstance(field_type, StringType):
        return f"rtrim({column})"
    if field_type.simpleString() == other_type.simpleString():
        return (
            f"array_sort(map_entries({column}))"
            if isinstance(field_type, MapType)
            else column
        )
    if field_type in _INTEGER_DIGITS and other_type in _INTEGER_DIGITS:
        return f"CAST({column} AS {max(field_type, other_type, key=_INTEGER_DIGITS.get).simpleString()})"
    if _get_numeric_digits(field_type) and _get_numeric_digits(other_type):
        integer_digits, scale = map(
            max, _get_numeric_digits(field_type), _get_numeric_digits(other_type)
        )
        if integer_digits + scale <= 38:
            return f"CAST({column} AS DECIMAL({integer_digits + scale}, {scale}))"
        # No decimal type is wide enough for both, so compare as strings without trailing zeros.
        string_sql = to_string_sql(field)
        return (
            f"regexp_replace({string_sql}, '[.]?0+$', '')"
            if _get_numeric_digits(field_type)[1]
            else string_sql
        )
    if isinstance(field_type, NumericType) and isinstance(other_type, NumericType):
        # Cast via string so that a float 0.1 compares equal to a decimal 0.1.
        return f"CAST(CAST({column} AS STRING) AS DOUBLE)"
    if isinstance(field_type, _TEMPORAL_TYPES) and isinstance(
        other_type, _TEMPORAL_TYPES
    ):
        return f"CAST({column} AS TIMESTAMP_NTZ)"
    return to_string_sql(field)


def _get_numeric_digits(data_type: DataType) -> tuple[int, int] | None:
    """Return (integer digits, scale) for an integral or decimal type, or None for other types."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return (_INTEGER_DIGITS[data_type], 0) if data_type in _INTEGER_DIGITS else None
