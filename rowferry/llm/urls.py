"""SQL expressions that parse a ``url`` column and extract its lexical features.

Every feature is a small integer on a fixed scale, so binning needs no pass over the data.
"""

import string

from pyspark.sql import DataFrame

from rowferry.functions.fragments import quote_identifiers

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_QUERY_STRING_SQL = r"regexp_extract(url, '\\A[^?#]*[?]([^#]*)', 1)"

# Accumulate the sum of n * log2(n), where n is each character's count, in one pass over the sorted characters.
_WEIGHTED_COUNTS_SQL = """aggregate(
    sort_array(split(url, '')),
    named_struct('letter', '', 'run', 0, 'total', 0D),
    (seen, letter) -> IF(
        letter = seen.letter AND seen.run > 0,
        named_struct('letter', letter, 'run', seen.run + 1,
            'total', seen.total + (seen.run + 1) * log2(seen.run + 1) - seen.run * log2(seen.run)),
        named_struct('letter', letter, 'run', 1, 'total', seen.total))
).total"""
ENTROPY_SQL = (
    f"IF(url = '', 0D, log2(length(url)) - {_WEIGHTED_COUNTS_SQL} / length(url))"
)


def count_bin_sql(count_expr: str) -> str:
    """Build SQL that bins a count on a log scale. Four bins per doubling keep the smallest counts distinct."""
    return f"int(4 * log2(1 + {count_expr}) + 0.5)"


def _count_occurrences_sql(char: str, text_expr: str) -> str:
    return f"octet_length({text_expr}) - octet_length(replace({text_expr}, '{char}'))"


LEXICAL_FEATURES = {
    "url_length": count_bin_sql("length(url)"),
    "host_length": count_bin_sql("length(host)"),
    "path_length": count_bin_sql("length(path)"),
    "host_depth": count_bin_sql(_count_occurrences_sql(".", "host")),
    "path_depth": count_bin_sql(_count_occurrences_sql("/", "path")),
    "host_hyphens": count_bin_sql(_count_occurrences_sql("-", "host")),
    "parameters": count_bin_sql(f"regexp_count({_QUERY_STRING_SQL}, '[^&]+')"),
    "digit_ratio": "int(32L * length(regexp_replace(url, '[^0-9]+', '')) DIV greatest(length(url), 1))",
    "entropy": f"int(8 * {ENTROPY_SQL} + 0.5)",
}

# Strip the userinfo, port and trailing dot so they cannot make a host miss its suffix statistics.
_HOSTNAME_SQL = (
    r"regexp_replace(substring_index(host, '@', -1), '[.]?+(?::[0-9]*+)?+\\z', '')"
)

# URL components for which the model tracks block rates.
AFFIXES = {
    "top_level": f"substring_index({_HOSTNAME_SQL}, '.', -1)",
    "domain": f"substring_index({_HOSTNAME_SQL}, '.', -2)",
    "file_suffix": r"regexp_extract(path, '[.]([^./]*+)\\z', 1)",
    "first_folder": r"regexp_extract(path, '\\A/([^/]*+)/', 1)",
}


def ascii_lower_sql(host_expr: str) -> str:
    """Build SQL that lowercases the ASCII letters in a host and leaves other characters unchanged."""
    return f"translate({host_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def with_host_and_path(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, the ``url`` (empty if null), and its parsed ``host`` and ``path``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The
    path runs from there to the next ``?`` or ``#``. Both are empty if the URL has no ``://``.
    """
    host_sql = f"regexp_extract(url, '{_HOST_AND_PATH_PATTERN}', 1)"
    return pages.selectExpr(
        *quote_identifiers(keep_cols), "coalesce(string(url), '') AS url"
    ).selectExpr(
        "*",
        f"{ascii_lower_sql(host_sql)} AS host",
        f"regexp_extract(url, '{_HOST_AND_PATH_PATTERN}', 2) AS path",
    )
