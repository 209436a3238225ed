"""String search and manipulation. Positions are 1-based and count code points; 0 means not found."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def position_of(text: Column, substring: str, start: int = 1) -> Column:
    """Return the position of the first ``substring`` at or after ``start`` (POSITION, INDEX and INSTR)."""
    return F.locate(substring, text, start)


def position_after(text: Column, pattern: str) -> Column:
    """Return the position immediately after the first non-empty regex match.

    Uses the length of the text up to the end of the match, because ``regexp_instr`` counts UTF-16
    code units and would be off by one for every preceding emoji.
    """
    matched_prefix = F.regexp_substr(text, F.lit(rf"\A(?s:.*?)(?:{pattern})"))
    return F.when(text.isNotNull(), F.coalesce(F.length(matched_prefix) + 1, F.lit(0)))


def delete_characters(text: Column, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    return F.translate(text, characters, "")


def replace_text(text: Column, old: str, new: str | None = None) -> Column:
    """Replace ``old`` with ``new`` (OREPLACE). A null ``new`` deletes ``old``, whereas Spark's ``replace`` returns null."""
    return F.replace(text, F.lit(old), F.lit(new or ""))


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to ``width`` characters, truncating longer strings."""
    return F.lpad(text, width, "0")


def concat_with_separator(separator: str, first: Column, *others: Column) -> Column:
    """Concatenate the values as strings with a separator; null if any value is null, as with ``||``."""
    parts = [first.cast("string")]
    for other in others:
        parts += [F.lit(separator), other.cast("string")]
    return F.concat(*parts)
