"""Date arithmetic, parsing and formatting, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def shift_date(date: Column, years: int = 0, months: int = 0, days: int = 0) -> Column:
    """Add an offset to a date. Adding years or months clamps the day to the end of a shorter month."""
    return F.date_add(F.add_months(date, 12 * years + months), days)


def shift_timestamp(
    timestamp: Column, hours: int = 0, minutes: int = 0, seconds: int = 0
) -> Column:
    """Add a fixed interval to a timestamp, preserving microseconds."""
    return timestamp + F.expr(
        f"INTERVAL {3600 * hours + 60 * minutes + seconds} SECONDS"
    )


def date_diff_units(unit: str, start: Column, end: Column) -> Column:
    """Count the day, month or year boundaries crossed, so 31 January to 1 February is one month."""
    if unit == "day":
        return F.datediff(end, start)
    years = F.year(end) - F.year(start)
    if unit == "year":
        return years
    if unit == "month":
        return years * 12 + F.month(end) - F.month(start)
    raise ValueError(f"unknown unit {unit!r}; use 'day', 'month' or 'year'")


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A *{_DATE_PATTERN} *\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; null for anything else."""
    return F.when(
        text.rlike(rf"\A *{_DATE_PATTERN} {_TIME_PATTERN} *\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_iso(value: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd[ HH:mm:ss]``.

    Avoids ``date_format``, which converts through the session time zone and shifts times in a DST gap.
    """
    return F.substring_index(value.cast("string"), ".", 1)


def format_compact(value: Column) -> Column:
    """Format a date or timestamp as ``yyyyMMdd[HHmmss]``."""
    return F.translate(format_iso(value), "-: ", "")
