"""Reference implementation of the script queries, built on a character-by-character scanner."""

import re

WHITESPACE = " \t\n\v\f\r"
_REGEX_FLAGS = re.IGNORECASE | re.ASCII


def pieces(text: str) -> list[tuple[str, str]]:
    """Split the text into ``code``, ``literal`` and ``comment`` segments."""
    segments, pos = [], 0
    while pos < len(text):
        kind, end = "code", pos + 1
        if text[pos] in "'\"":
            kind = "literal"
            while end < len(text) and (
                text[end] != text[pos] or text[end : end + 2] == 2 * text[pos]
            ):
                end += 2 if text[end] == text[pos] else 1
            end += 1
        elif text.startswith("--", pos):
            kind = "comment"
            while end < len(text) and text[end] not in "\r\n":
                end += 1
        elif text.startswith("/*", pos):
            close_pos = text.find("*/", pos + 2)
            kind = "comment"
            end = len(text) if close_pos < 0 else close_pos + 2
        if kind == "code" and segments and segments[-1][0] == "code":
            segments[-1] = ("code", segments[-1][1] + text[pos])
        else:
            segments.append((kind, text[pos:end]))
        pos = end
    return segments


def get_code_segments(text: str) -> list[str]:
    """Return the code segments, excluding literals and comments."""
    return [segment for kind, segment in pieces(text) if kind == "code"]


def replace_in_code(text: str, pattern: str, replacement) -> str:
    """Apply a regex substitution within each code segment."""
    return "".join(
        (
            re.sub(pattern, replacement, segment, flags=_REGEX_FLAGS)
            if kind == "code"
            else segment
        )
        for kind, segment in pieces(text)
    )


def find_in_code(text: str, pattern: str) -> list:
    """Return the regex matches within each code segment."""
    return [
        match
        for segment in get_code_segments(text)
        for match in re.findall(pattern, segment, _REGEX_FLAGS)
    ]


def normalized(text: str) -> str:
    """Replace comments with spaces and collapse whitespace outside literals."""
    text = "".join(
        " " if kind == "comment" else segment for kind, segment in pieces(text)
    )
    text = replace_in_code(
        text, r"\s+", lambda match: "\n" if "\n" in match[0] else " "
    ).lstrip(WHITESPACE)
    return text.rstrip(WHITESPACE) if text and pieces(text)[-1][0] == "code" else text


def apply_keyword_rules(text: str) -> str:
    """Normalize the text and apply the keyword rewrite rules."""
    text = replace_in_code(
        normalized(text),
        r"\bOR\sREPLACE\sPROCEDURE\b|\b(CREATE|REPLACE)\sPROCEDURE\b",
        lambda match: "CREATE OR REPLACE PROCEDURE" if match[1] else match[0],
    )
    keyword_map = {
        "SYSDATE": "CURRENT TIMESTAMP",
        "CURRENT_TIMESTAMP": "CURRENT TIMESTAMP",
        "CURRENT_DATE": "CURRENT DATE",
        "OREPLACE": "REPLACE",
        "SQLERRM": "MESSAGE_TEXT",
        "SEL": "SELECT",
    }
    text = replace_in_code(
        text, r"\w+", lambda match: keyword_map.get(match[0].upper(), match[0])
    )
    return (
        text[:-1] + "@"
        if text.endswith(";") and pieces(text)[-1][0] == "code"
        else text
    )


def with_dates_rewritten(text: str) -> tuple[str, int]:
    """Rewrite date and interval literals and return the new text with the number of rewrites."""
    segments = [
        list(segment) for segment in [("code", ""), *pieces(text), ("code", "")]
    ]
    count = 0
    for before, literal, after in zip(segments, segments[1:], segments[2:]):
        quoted = literal[1]
        if (before[0], literal[0], quoted[:1]) != (
            "code",
            "literal",
            "'",
        ) or quoted.count("'") % 2:
            continue
        date_match = re.search(r"\bDATE\s+\Z", before[1], _REGEX_FLAGS)
        interval_match = re.search(r"\bINTERVAL\s*\Z", before[1], _REGEX_FLAGS)
        unit_match = re.match(
            r"\s+(DAY|MONTH|YEAR|HOUR|MINUTE)\b", after[1], _REGEX_FLAGS
        )
        if date_match:
            before[1], literal[1] = before[1][: date_match.start()], f"DATE({quoted})"
            count += 1
        elif interval_match and unit_match and re.fullmatch(r"'[0-9]+'", quoted):
            before[1], after[1] = (
                before[1][: interval_match.start()],
                after[1][unit_match.end() :],
            )
            literal[1] = f"{quoted[1:-1]} {unit_match[1].upper()}S"
            count += 1
    return "".join(segment for _, segment in segments), count


def apply_call_rewrites(text: str) -> str:
    """Rewrite function calls from right to left, so nested calls are handled before their enclosing calls."""
    rewrites = {
        ("ZEROIFNULL", 1): lambda x: f"COALESCE({x}, 0)",
        ("NULLIFZERO", 1): lambda x: f"CASE WHEN {x} = 0 THEN NULL ELSE {x} END",
        ("NVL", 2): lambda x, y: f"COALESCE({x}, {y})",
        ("INDEX", 2): lambda x, y: f"LOCATE({y}, {x})",
    }
    # Mask literals and comments by shifting their non-whitespace ASCII characters into a Unicode private use area.
    mask_offset = 0xF0000
    comment_end_marker = "\ue000"
    text = "".join(
        (
            chr(ord(c) + mask_offset)
            if kind != "code" and c.isascii() and c not in WHITESPACE
            else c
        )
        for kind, segment in pieces(text)
        for c in (
            re.sub(
                r"(?=\s*\Z)", comment_end_marker, segment, count=1, flags=_REGEX_FLAGS
            )
            if segment[:2] == "--"
            else segment
        )
    )
    for call in reversed(list(re.finditer(r"\b(\w+)\s*\(", text, _REGEX_FLAGS))):
        func_name = call[1].upper()
        if func_name == "INDEX" and re.search(
            r"\bPRIMARY\s+\Z", text[: call.start()], _REGEX_FLAGS
        ):
            continue
        depth, args = 1, [""]
        for pos in range(call.end(), len(text)):
            depth += {"(": 1, ")": -1}.get(text[pos], 0)
            if depth == 0:
                args = [arg.strip(WHITESPACE) for arg in args]
                args = [arg + "\n" * arg.endswith(comment_end_marker) for arg in args]
                if args != [""] and (rewrite := rewrites.get((func_name, len(args)))):
                    text = text[: call.start()] + rewrite(*args) + text[pos + 1 :]
                break
            if depth == 1 and text[pos] == ",":
                args.append("")
            else:
                args[-1] += text[pos]
    return "".join(
        chr(ord(c) - mask_offset) if ord(c) >= mask_offset else c
        for c in text.replace(comment_end_marker, "")
    )
