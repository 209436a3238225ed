"""Search and rewrite the code in SQL scripts without touching quoted literals or comments.

This module does not parse SQL. Each function uses a native regex that scans a script from left to
right, skips whole literals, comments and words, and tries the pattern only at token boundaries.
Quotes inside comments and comment markers inside literals are therefore ignored. All repetition is
possessive or atomic, so a scan does not overflow the stack on long scripts.

Patterns are ASCII case-insensitive, and ``\\b`` matches an ASCII word boundary.

If every match starts a word with one of the characters in ``initials``, the scan skips ahead from one such
character to the next. Initials are inferred for patterns that start with keywords, and can be passed explicitly
for others. Explicit initials may include ``;``, ``:`` and ``'``, plus a space if a match can start with the
whitespace before an initial.

Long runs are matched with a greedy character class inside an atomic or possessive group. Java executes that
as a single tight loop, which is several times faster than a possessive character class.
"""

import re
import uuid
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WHITESPACE_CHARS = " \t\n\v\f\r"
# Doubled quotes are part of the literal. An unterminated literal or comment extends to the end of the text.
LITERAL_PATTERN = r"""(?:'[^']*'?+)++|(?:"[^"]*"?+)++"""
COMMENT_PATTERN = r"--(?>[^\r\n]*)|/\*(?:[^*]+|\*(?!/))*+(?:\*/)?+"
_TOKEN_PATTERN = rf"\w++|\s++|{LITERAL_PATTERN}|{COMMENT_PATTERN}|(?s:.)"
ANY_TEXT_PATTERN = rf"(?>{_TOKEN_PATTERN})*?"
REST_OF_STATEMENT_PATTERN = (
    rf"""(?>[^;'"/-]+|{LITERAL_PATTERN}|{COMMENT_PATTERN}|[/-])*+;"""
)

_PLAIN_CODE_PATTERN = r"""[^'"/-]+"""
_RARE_WHITESPACE = r"\t\x0B\f\r"
_NORMALIZED_CODE_PATTERN = rf"""(?:[ \n]?+[^ \n{_RARE_WHITESPACE}'"/-]+)++"""
_ALL_TERMINATED_PATTERN = r"""\A(?>[^'"/-]+|(?:'[^']*')++(?!')|(?:"[^"]*")++(?!")|--[^\r\n]*|/\*(?s:.*?)\*/|/(?!\*)|-)*+"""
_SENTINEL = f"<{uuid.uuid4().hex}>"
_TYPICAL_NESTING_DEPTH = 12
_WORD_BOUNDARY_PATTERN = r"(?:(?<!\w)(?=\w)|(?<=\w)(?!\w))"
_ESCAPE_RE = re.compile(r"\\(.)", re.DOTALL)
_KEYWORD_PATTERN = r"[A-Za-z]\w(?:\w|\\s\+*)*"
_KEYWORDS_RE = re.compile(
    rf"({_KEYWORD_PATTERN})|\((?:\?:)?({_KEYWORD_PATTERN}(?:\|{_KEYWORD_PATTERN})*)\)(?![?*{{])",
    re.ASCII,
)
_REQUIRED_LETTERS_RE = re.compile(r"\w+(?![?*{])", re.ASCII)
_LEADING_BOUNDARY_RE = re.compile(r"\(*\\b")
_LEADING_SEMICOLON_RE = re.compile(r";(?![?*{]|\\Q)[^|]*")
_ESCAPE_OR_CLASS_RE = re.compile(r"\\[^Qc]|\[(?!\^\])(?:\\[^Qc]|[^\[\]\\])+\]")
_INNERMOST_GROUP_RE = re.compile(r"\([^()]*\)")
_REPLACEMENT_PART_RE = re.compile(r"\\(.)|[$\d\\]", re.DOTALL)


def to_java_pattern(pattern: str, group_offset: int = 0) -> str:
    """Convert a pattern to Java regex syntax, for use after ``group_offset`` other capturing groups."""

    def translate_escape(escape: re.Match) -> str:
        if escape[1] in "123456789":
            return rf"(?:\{int(escape[1]) + group_offset})"
        if escape[1] != "b":
            return escape[0]
        if initials := _get_keyword_initials(
            _extract_keywords_at(pattern, escape.end())
        ):
            # A lookahead on the first letter rejects most positions and is much cheaper than a word boundary check.
            return rf"(?=[{initials}])(?<!\w)"
        return _WORD_BOUNDARY_PATTERN

    return f"(?i:{_ESCAPE_RE.sub(translate_escape, pattern)})"


def extract_leading_keywords(pattern: str) -> list[str]:
    """Return uppercase word prefixes, one of which starts every match; empty if they cannot be inferred."""
    if not (boundary := _LEADING_BOUNDARY_RE.match(pattern)):
        return []
    remainder = _ESCAPE_OR_CLASS_RE.sub("_", pattern[boundary.end() :])
    if re.search(r"[\[\]\\#]", remainder):
        return []
    while _INNERMOST_GROUP_RE.search(remainder):
        remainder = _INNERMOST_GROUP_RE.sub("_", remainder)
    # A remaining alternation or optional group means the pattern could match without the keywords.
    return (
        []
        if re.search(r"\||\)[?*{]", remainder)
        else _extract_keywords_at(pattern, boundary.end())
    )


def prefilter_sql(upper_text_sql: str, pattern: str) -> str:
    """Build a cheap SQL predicate that rejects most non-matching uppercase texts, with no false negatives."""
    predicate = " OR ".join(
        f"contains({upper_text_sql}, '{keyword}')"
        for keyword in extract_leading_keywords(pattern)
    )
    return f"({predicate or 'true'})"


def build_skip_ahead_pattern(pattern: str, initials: str = "") -> str:
    """Build a regex for code-only text: group 1 skips ahead and group 2 is the :func:`to_java_pattern` result."""
    initials = initials or _get_keyword_initials(extract_leading_keywords(pattern))
    skip_group = (
        rf"\G((?>{_build_skip_pattern(initials + initials.swapcase())}|\w++|(?s:.))*?)"
        if initials
        else "()"
    )
    return f"{skip_group}({to_java_pattern(pattern, 2)})"


def build_prefix_pattern(pattern: str) -> str:
    """Build a faster equivalent of :data:`ANY_TEXT_PATTERN` for use directly before ``pattern``."""
    return _build_token_scan_pattern(*_build_skip_patterns(pattern, ""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is reused or Spark collapses projections."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def find_in_code(
    text: Column, pattern: str | Column, group: int = 0, initials: str = ""
) -> Column:
    """Return an array of all matches that start in code, or of the given capture group of each."""
    regex = F.concat(
        _build_scan_pattern_column(pattern, initials),
        F.lit("("),
        _to_java_pattern_column(pattern, 2),
        F.lit(")"),
    )
    return F.regexp_extract_all(text, regex, group + 2)


def find_first_in_code(
    text: Column, pattern: str, group: int = 0, initials: str = ""
) -> Column:
    """Return the first :func:`find_in_code` match, or an empty string. The scan stops at that match."""
    return F.regexp_extract(
        text,
        f"{_walk(*_build_skip_patterns(pattern, initials))}({to_java_pattern(pattern, 2)})",
        group + 2,
    )


def replace_in_code(
    text: Column, pattern: str | Column, replacement: str, initials: str = ""
) -> Column:
    """Replace matches that start in code. In ``replacement``, ``\\1`` is a backreference and ``\\n`` a newline.

    A pattern passed as a Column can vary per row and must use plain Java regex syntax.
    """

    def translate_part(part: re.Match) -> str:
        if part[1] is None:
            return "\\" + part[0]
        if part[1] in "123456789":
            return f"${int(part[1]) + 1}"
        return "\n" if part[1] == "n" else part[0]

    regex = F.concat(
        _build_scan_pattern_column(pattern, initials),
        _to_java_pattern_column(pattern, 1),
    )
    return F.regexp_replace(
        text, regex, "$1" + _REPLACEMENT_PART_RE.sub(translate_part, replacement)
    )


def transform_in_code(
    text: Column,
    pattern: str | Column,
    rewrite: Callable[[Column], Column],
    initials: str = "",
    row_initials: Column | None = None,
) -> Column:
    """Apply ``rewrite`` to each match that starts in code.

    ``row_initials`` holds per-row word characters that extend the explicit ``initials``.
    """
    regex = F.concat(
        _build_scan_pattern_column(pattern, initials, row_initials),
        F.lit("(?:("),
        _to_java_pattern_column(pattern, 2),
        F.lit(r")|\z)"),
    )

    def rewrite_segment(segment: Column, index: Column) -> Column:
        return F.when((index % 2 == 0) | (segment == ""), segment).otherwise(
            rewrite(segment)
        )

    # Segments alternate between skipped text (even indices) and matches (odd indices).
    segments = F.split(
        F.regexp_replace(text, regex, f"$1{_SENTINEL}$2{_SENTINEL}"), _SENTINEL
    )
    return F.array_join(F.transform(segments, rewrite_segment), "")


def transform_literals_and_comments(
    text: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Apply ``rewrite`` to each literal and comment."""
    return transform_in_code(
        text, f"{LITERAL_PATTERN}|{COMMENT_PATTERN}", rewrite, initials="'"
    )


def normalize_sql(text: Column) -> Column:
    """Strip comments and collapse each run of whitespace in code to a single newline or space."""
    text = F.regexp_replace(
        text, f"{_walk(_PLAIN_CODE_PATTERN)}(?:{COMMENT_PATTERN})", "$1 "
    )
    whitespace_run_pattern = (
        rf"(?=\s\s)(?:[ {_RARE_WHITESPACE}]*+(\n)|[{_RARE_WHITESPACE}]*+( ))\s*+"
    )
    text = F.regexp_replace(
        text,
        rf"{_walk(_NORMALIZED_CODE_PATTERN)}(?:\A\s++|\s++\z|{whitespace_run_pattern})",
        "$1$2$3",
    )
    skip_pattern = rf"""[^{_RARE_WHITESPACE}'"/-]+"""
    return F.regexp_replace(text, f"{_walk(skip_pattern)}[{_RARE_WHITESPACE}]++", "$1 ")


def find_opening_delimiters(text: Column) -> Column:
    """Return the first character of every literal and comment: one of ``' " - /``."""
    return F.regexp_extract_all(
        text, F.lit(rf"""(?=(['"/-]))(?:{LITERAL_PATTERN}|{COMMENT_PATTERN})"""), 1
    )


def mask_literals_and_comments(text: Column) -> Column:
    """Replace every literal and comment with ``''`` so that plain searches match only code."""
    return F.regexp_replace(
        text,
        f"{_walk(_PLAIN_CODE_PATTERN)}(?:{LITERAL_PATTERN}|{COMMENT_PATTERN})",
        "$1''",
    )


def mask_preserving_lines(text: Column) -> Column:
    """Replace each comment with a space and each literal with a single ``'``, preserving all newlines."""

    def mask_token(token: Column) -> Column:
        placeholder = F.when(F.left(token, F.lit(1)).isin("'", '"'), "'").otherwise(" ")
        return F.concat(placeholder, F.regexp_replace(token, r"[^\n]+", ""))

    return transform_literals_and_comments(text, mask_token)


def is_unterminated(text: Column) -> Column:
    """Check whether the text ends inside a literal or a block comment."""
    return ~text.rlike(rf"{_ALL_TERMINATED_PATTERN}\z")


def find_unterminated_token(text: Column) -> Column:
    """Return an array with the starting line number of an unterminated literal or block comment, if any."""
    line_no = (
        F.regexp_count(F.regexp_extract(text, _ALL_TERMINATED_PATTERN, 0), F.lit("\n"))
        + 1
    )
    return F.when(is_unterminated(text), F.array(line_no)).when(
        text.isNotNull(), F.array()
    )


def find_unclosed_parentheses(masked_code: Column) -> Column:
    """Return the line number of each unclosed parenthesis in the output of :func:`mask_preserving_lines`."""

    def make_state(line_no: Column, unclosed: Column) -> Column:
        return F.struct(line_no.alias("line_no"), unclosed.alias("unclosed"))

    def update_state(acc: Column, token: Column) -> Column:
        popped = F.slice(
            acc.unclosed, 1, F.greatest(F.size(acc.unclosed) - 1, F.lit(0))
        )
        unclosed = F.when(token == "(", F.array_append(acc.unclosed, acc.line_no)).when(
            token == ")", popped
        )
        return make_state(
            acc.line_no + (token == "\n").cast("int"), unclosed.otherwise(acc.unclosed)
        )

    # Fast path: removing balanced pairs resolves most scripts. Only the rest are scanned token by token.
    unpaired = F.regexp_replace(masked_code, r"[^()]+", "")
    for _ in range(_TYPICAL_NESTING_DEPTH):
        unpaired = F.replace(unpaired, F.lit("()"))
    tokens = F.regexp_extract_all(masked_code, F.lit(r"[()\n]"), 0)
    empty_array = F.array().cast("array<int>")
    return F.when(~unpaired.contains("("), empty_array).otherwise(
        F.aggregate(tokens, make_state(F.lit(1), empty_array), update_state).unclosed
    )


def apply_python_edit(
    text: Column, edit_fn: Callable[[str], str], filter_pattern: str | None = None
) -> Column:
    """Apply an edit that needs a stack as an Arrow UDF. Texts not matching ``filter_pattern``, if set, stay in the JVM."""

    @F.arrow_udf("string")
    def edit_udf(scripts: pa.Array) -> pa.Array:
        return pa.array(
            [script and edit_fn(script) for script in scripts.to_pylist()], scripts.type
        )

    return (
        F.coalesce(edit_udf(F.when(text.rlike(f"(?i){filter_pattern}"), text)), text)
        if filter_pattern
        else edit_udf(text)
    )


def apply_python_edit_with_metadata(
    text: Column,
    edit_fn: Callable[[str], tuple],
    filter_pattern: str,
    metadata_fields: Mapping[str, tuple[str, object]],
) -> Column:
    """Like :func:`apply_python_edit`, for an edit that returns the new text followed by metadata values.

    Returns a struct of ``text`` and the metadata. ``metadata_fields`` maps each field name to its data type
    and its default value for texts that do not match ``filter_pattern``.
    """
    field_names = ["text", *metadata_fields]
    schema = StructType.fromDDL(
        ", ".join(
            [
                "text string",
                *(
                    f"{name} {data_type}"
                    for name, (data_type, _) in metadata_fields.items()
                ),
            ]
        )
    )
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def edit_udf(scripts: pa.Array) -> pa.Array:
        return pa.array(
            [
                dict(zip(field_names, edit_fn(script))) if script else {}
                for script in scripts.to_pylist()
            ],
            arrow_type,
        )

    result = edit_udf(F.when(text.rlike(f"(?i){filter_pattern}"), text))
    defaults = {
        name: F.when(text.isNotNull(), F.lit(value).cast(data_type))
        for name, (data_type, value) in metadata_fields.items()
    }
    return F.struct(
        *(
            F.coalesce(result[name], {"text": text, **defaults}[name]).alias(name)
            for name in field_names
        )
    )


def _walk(*skip_patterns: str) -> str:
    """Build a group capturing the text between matches. ``skip_patterns`` match code in which no match can start."""
    return rf"\G({_build_token_scan_pattern(*skip_patterns)})"


def _build_token_scan_pattern(*skip_patterns: str) -> str:
    return f"(?>{'|'.join([*skip_patterns, _TOKEN_PATTERN])})*?"


def _build_scan_pattern_column(
    pattern: str | Column, initials: str, row_initials: Column | None = None
) -> Column:
    if row_initials is None:
        return F.lit(_walk(*_build_skip_patterns(pattern, initials)))
    row_stop_chars = F.concat(F.upper(row_initials), F.lower(row_initials))
    return F.replace(
        F.lit(_walk(*_build_skip_patterns(pattern, initials, _SENTINEL))),
        F.lit(_SENTINEL),
        row_stop_chars,
    )


def _build_skip_patterns(
    pattern: str | Column, initials: str, extra_stop_chars: str = ""
) -> list[str]:
    if not initials and isinstance(pattern, str):
        initials = (
            ";"
            if _LEADING_SEMICOLON_RE.fullmatch(pattern)
            else _get_keyword_initials(extract_leading_keywords(pattern))
        )
    stop_chars = (initials + initials.swapcase()).replace(" ", "")
    return (
        [
            _build_skip_pattern(
                f"""{stop_chars}{extra_stop_chars}'"/-""", before_space=" " in initials
            )
        ]
        if initials
        else []
    )


def _build_skip_pattern(stop_chars: str, before_space: bool = False) -> str:
    """Build a regex matching up to the next stop character, or to the end of the word if that character is mid-word."""
    lookbehind = r"(?<!\s)" if before_space else ""
    return rf"[^{stop_chars}]+{lookbehind}(?:(?<=\w)\w+)?+"


def _extract_keywords_at(pattern: str, position: int) -> list[str]:
    if not (keyword_match := _KEYWORDS_RE.match(pattern, position)):
        return []
    alternatives = (
        keyword_match[2].split("|") if keyword_match[2] else [pattern[position:]]
    )
    return [
        _REQUIRED_LETTERS_RE.match(alternative)[0].upper()
        for alternative in alternatives
    ]


def _get_keyword_initials(keywords: list[str]) -> str:
    return "".join(sorted({keyword[0] for keyword in keywords}))


def _to_java_pattern_column(pattern: str | Column, group_offset: int) -> Column:
    if isinstance(pattern, str):
        return F.lit(to_java_pattern(pattern, group_offset))
    return F.concat(F.lit("(?i:"), pattern, F.lit(")"))
