"""Null handling, number parsing and formatting, and deterministic random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PRECISION_BITS = 53


def null_if_zero(value: Column) -> Column:
    """Replace zero with null (NULLIFZERO), preserving the input type."""
    return F.when(value != 0, value)


def zero_if_null(value: Column) -> Column:
    """Replace null with zero (ZEROIFNULL). The zero is a tinyint to avoid widening the input type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null instead of raising when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator)


def format_thousands(value: Column, decimals: int = 2) -> Column:
    """Format a number with comma thousands separators, e.g. ``1,234.50``, regardless of locale."""
    return F.format_number(value, decimals)


def truncate_to_int(value: Column) -> Column:
    """Truncate a number toward zero; null if the result overflows an int."""
    return value.try_cast("int")


def parse_digits(text: Column, min_digits: int = 1, max_digits: int = 18) -> Column:
    """Parse a string of ``min_digits`` to ``max_digits`` ASCII digits as a bigint; null for anything else."""
    return F.when(
        text.rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z"), text.try_cast("bigint")
    )


def random_value(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the keys.

    Unlike ``rand``, the result is stable across repartitioning and task retries, and the same
    key gets the same value in different tables.
    """
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *keys), 64 - _DOUBLE_PRECISION_BITS
    )
    return bits / float(2**_DOUBLE_PRECISION_BITS)
