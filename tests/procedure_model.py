"""Reference implementation of the procedure queries, expressed as a list of edits to the source text."""

import re
from collections import Counter

from tests.script_model import WHITESPACE, pieces

_NO_DATA_PATTERN = r"(?:SQLCODE~(?:=~100|>~0|<>~0)\b|SQLSTATE~=~'02000'|NOT FOUND\b)"
_CURSOR_EXIT_PATTERN = (
    rf"\s*(IF\b~(?:{_NO_DATA_PATTERN}|\(~{_NO_DATA_PATTERN}~\))~THEN)\b"
)
_KNOWN_SQLCODES = (
    "0 100 -104 -3706 -204 -5522 -440 -7547 -803 -2603 -407 -433 -911 -2616".split()
)
_FINDING_PATTERNS = {
    "transaction": "(?:BT|ET|COMMIT|TRANSACTION)~;",
    "short_verb": r"(?:DEL|INS|UPD)\b",
    "format": "FORMAT~['\"]",
    "row_limit": r"(?:TOP|SAMPLE) \d+\b",
    "qualify": r"QUALIFY\b",
    "storage": r"(?:BYTEINT|MULTISET TABLE|PRIMARY INDEX|COLLECT STATS|COLLECT STATISTICS|QUERY LOGGING)\b",
    "dynamic_sql": r"(?:EXECUTE IMMEDIATE|PREPARE)\b",
    "handler": r"(?:EXCEPTION WHEN|ON ERROR)\b",
    "for_cursor": r"FOR \w+ AS \w+ CURSOR\b",
    "function": r"(?:(?:CSUM|RANDOM)~\(|DATEDIFF~\((?!~(?:DAY|MONTH|YEAR)\b))",
}


def rewrite_handlers(text: str) -> str:
    """Rewrite exception handlers, signals and SQLSTATE values to their standard forms."""
    code = mask_comments_and_literals(text, "#")
    replacements = {
        r"HANDLER FOR (SQLERROR|ERROR)\b": "SQLEXCEPTION",
        r"HANDLER FOR (DUPLICATE_KEY)\b": "SQLSTATE '23505'",
        r"((?:RAISE|THROW) EXCEPTION)\b": "SIGNAL SQLSTATE '75000' SET MESSAGE_TEXT =",
        r"(SELECT SQLSTATE INTO (\w+)~;)": r"SET \2 = SQLSTATE;",
        "SQLSTATE~=~('42000')": "'42601'",
        "SQLSTATE~=~('U0000')": "'58004'",
    }
    edits = [
        (*match.span(1), match.expand(new))
        for old, new in replacements.items()
        for match in find_phrase_matches(old, code)
    ]
    for handler in find_phrase_matches(r"EXCEPTION WHEN OTHERS THEN\b", code):
        depth = 0
        for token in find_phrase_matches(
            r"(?:END (?:CASE|IF|LOOP|WHILE|FOR|REPEAT)|\w+(?: TRANSACTION)?)\b",
            code,
            handler.end(),
        ):
            depth += {"BEGIN": 1, "CASE": 1, "END": -1, "END CASE": -1}.get(
                " ".join(token[0].upper().split()), 0
            )
            if depth < 0:
                edits.append(
                    (*handler.span(), "DECLARE CONTINUE HANDLER FOR SQLEXCEPTION BEGIN")
                )
                edits.append((token.start(), token.start(), "END; "))
                break
    return apply_edits(text, edits)


def rewrite_cursors(text: str) -> tuple[str, int, int]:
    """Rewrite cursor loops to exit on a ``done`` flag and return (text, cursor count, exit check count)."""
    code = mask_comments_and_literals(text, "#")
    cursors = find_phrase_matches(r"DECLARE \w+ CURSOR\b", code)
    if not cursors:
        return text, 0, 0
    insertions = []
    handlers = find_phrase_matches(r"HANDLER FOR NOT FOUND\b( BEGIN\b)?", code)
    for handler in handlers:
        if handler[1]:
            insertions.append((handler.end(), "SET done = 1;"))
        else:
            insertions += [
                (handler.end(), "BEGIN SET done = 1;"),
                (code.find(";", handler.end()) + 1, "END;"),
            ]
    if not handlers:
        insertions.append(
            (
                code.find(";", cursors[-1].end()) + 1,
                "DECLARE CONTINUE HANDLER FOR NOT FOUND SET done = 1;",
            )
        )
    if not find_phrase_matches(r"DECLARE done\b", code):
        insertions[:0] = [
            (begin.end(), "DECLARE done INT DEFAULT 0;")
            for begin in find_phrase_matches(r"BEGIN\b", code)[:1]
        ]
    fetch_offsets, exit_checks = _find_fetches_and_exit_checks(code)
    edits = [
        (offset, offset, f" {snippet}") for offset, snippet in insertions if offset
    ]
    edits += [(offset, offset, "SET done = 0; ") for offset in fetch_offsets]
    return (
        apply_edits(
            text, edits + [(*span, "IF done = 1 THEN") for span in exit_checks]
        ),
        len(cursors),
        len(exit_checks),
    )


def findings(text: str) -> list[tuple[int, str, int, str]]:
    """Return (line number, rule, hit count, line text) for each finding that needs manual review."""
    code = mask_comments_and_literals(text, " ")
    hits = [
        (match.start(), rule)
        for rule, phrase in _FINDING_PATTERNS.items()
        for match in find_phrase_matches(phrase, code)
    ]
    _, exit_checks = _find_fetches_and_exit_checks(code)
    for match in find_phrase_matches(r"SQLCODE\b(?:~=~(-?\d+)\b)?", code):
        if match[1] not in _KNOWN_SQLCODES and not any(
            start <= match.start() < end for start, end in exit_checks
        ):
            hits.append((match.start(), "error_code"))
    unclosed = []
    for offset, char in enumerate(code):
        unclosed = (
            unclosed + [offset]
            if char == "("
            else unclosed[:-1] if char == ")" else unclosed
        )
    kind, last_segment = pieces(f"{text}\n")[-1]
    if kind != "code":
        unclosed.append(len(text) + 1 - len(last_segment))
    hits += [(offset, "unclosed") for offset in unclosed]
    lines = text.split("\n")
    hit_counts = Counter((text.count("\n", 0, offset), rule) for offset, rule in hits)
    return [
        (line_idx + 1, rule, count, lines[line_idx].strip(WHITESPACE))
        for (line_idx, rule), count in hit_counts.items()
    ]


def mask_comments_and_literals(text: str, comment_fill_char: str) -> str:
    """Mask comments and literals, preserving offsets and the SQLSTATE literals that the rules match on."""

    def mask(kind: str, segment: str) -> str:
        if kind == "code" or segment in ("'02000'", "'42000'", "'U0000'"):
            return segment
        return (
            comment_fill_char * len(segment)
            if kind == "comment"
            else segment[0].ljust(len(segment), "#")
        )

    return "".join(mask(*segment) for segment in pieces(text))


def _compile_phrase(phrase: str) -> re.Pattern:
    """Compile a phrase to a regex, treating a space as required whitespace and ``~`` as optional whitespace."""
    return re.compile(
        phrase.replace(" ", r"\s+").replace("~", r"\s*"), re.IGNORECASE | re.ASCII
    )


def find_phrase_matches(phrase: str, code: str, start: int = 0) -> list[re.Match]:
    """Return the matches of a phrase that start at a word boundary."""
    return list(_compile_phrase(rf"\b{phrase}").finditer(code, start))


def _find_fetches_and_exit_checks(code: str) -> tuple[list[int], set[tuple[int, int]]]:
    cursor_names = {
        match[1].lower()
        for match in find_phrase_matches(r"DECLARE (\w+) CURSOR\b", code)
    }
    fetches = [
        match
        for match in find_phrase_matches(r"FETCH(?= (\w+)\b([^;]*;))", code)
        if match[1].lower() in cursor_names
    ]
    exit_checks = (
        _compile_phrase(_CURSOR_EXIT_PATTERN).match(code, fetch.end(2))
        for fetch in fetches
    )
    return [fetch.start() for fetch in fetches], {
        check.span(1) for check in exit_checks if check
    }


def apply_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    """Apply (start, end, replacement) edits to the text."""
    output, prev_end = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: edit[:2]):
        output += [text[prev_end:start], replacement]
        prev_end = end
    return "".join(output) + text[prev_end:]
