"""Extract a nine-character domestic tax id from free text entered by senders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.numbers import parse_digits
from rowferry.functions.text import delete_characters, replace_text, zero_pad

ID_LENGTH = 9

# Noise to strip from an id before parsing: punctuation and the registry name.
PUNCTUATION = " .'-#\",:"
ID_LABEL = "RSIN"
# Ids with no prefix or suffix: padded with two extra zeros, complete, or missing leading zeros.
BARE_ID_PATTERN = r"(?s)\A(?:00.{9}|8.{8}|00.{7}|0.{7}|.{7})\z"
# One country exports its ids through a spreadsheet, which formats them as decimals.
SPREADSHEET_COUNTRY = "AT"
SPREADSHEET_ID_PATTERN = r"(?s)\A(?:.{9}|.{7})(?=\.0\z)"


def clean_identifier(raw_id: Column, sender_country: Column) -> Column:
    """Extract the id from ``raw_id``, or return null if it matches no known format.

    Formats are tried from most to least specific: a country prefix, a sub-number suffix
    (``B01``, ``V1``, ``L01``), a bare number, a spreadsheet decimal, a trailing comment,
    and finally a ``B`` suffix on a string that also has a ``B`` near its start.
    """
    text = replace_text(delete_characters(raw_id, PUNCTUATION), ID_LABEL)
    text_length = F.length(text)
    id_length = F.lit(ID_LENGTH)

    def extract_before(marker: str, min_length: int, start: int = 1) -> Column:
        id_start = F.locate(marker, text, start) - ID_LENGTH
        return F.when(
            (text_length >= min_length) & (id_start > 0),
            F.substr(text, id_start, id_length),
        )

    prefix_pos = F.instr(text, "NL")
    return F.coalesce(
        F.when(
            (text_length >= 11) & (prefix_pos > 0),
            F.substr(text, prefix_pos + 2, id_length),
        ),
        extract_before("B", 12),
        extract_before("V", 10),
        extract_before("L0", 10),
        zero_pad(
            F.right(F.regexp_substr(text, F.lit(BARE_ID_PATTERN)), id_length), ID_LENGTH
        ),
        F.when(
            sender_country == SPREADSHEET_COUNTRY,
            zero_pad(F.regexp_substr(raw_id, F.lit(SPREADSHEET_ID_PATTERN)), ID_LENGTH),
        ),
        extract_before("(", 10),
        extract_before("B", 12, start=ID_LENGTH),
    )


def identifier_to_number(cleaned_id: Column) -> Column:
    """Convert an id to the numeric form used by the registries; null unless it is exactly nine digits."""
    return parse_digits(cleaned_id, ID_LENGTH, ID_LENGTH)
