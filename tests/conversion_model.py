"""Naive reference implementation of stored procedure conversion: each rewrite rescans the text."""

import re

from tests import procedure_model, script_model
from tests.procedure_model import (
    apply_edits,
    mask_comments_and_literals,
    find_phrase_matches,
)
from tests.script_model import WHITESPACE, pieces

SQLCODE_TO_SQLSTATE = {
    **{
        "0": "00000",
        "100": "02000",
        "-104": "42601",
        "-3706": "42601",
        "-204": "42704",
    },
    **{
        "-5522": "42704",
        "-440": "42884",
        "-7547": "42884",
        "-803": "23505",
        "-2603": "23505",
    },
    **{"-407": "23502", "-433": "22001", "-911": "40001", "-2616": "22012"},
}
_STATEMENT_KEYWORDS = """ALTER BEGIN CALL CASE CLOSE COMMIT CREATE DECLARE DELETE DROP ELSE ELSEIF END EXECUTE FETCH FOR GET IF
    INSERT ITERATE LEAVE LOOP MERGE OPEN PREPARE REPEAT RETURN ROLLBACK SELECT SET SIGNAL UNTIL UPDATE WHEN WHILE
    WITH""".split()
_REGEX_FLAGS = re.IGNORECASE | re.ASCII


def with_declarations(text: str) -> tuple[str, int]:
    """Convert the header, variables and temporary tables; return the text and the temporary table count."""
    code, volatile_pattern = (
        mask_comments_and_literals(text, "#"),
        r"CREATE (?:MULTISET )?VOLATILE TABLE(?= (\w+)\b(?!\.))",
    )
    replacements = {
        r"SQL SECURITY INVOKER\b~": "",
        r"END PROCEDURE\b": "END",
        r"VAR(?= \w+ \w+~;)": "DECLARE",
        volatile_pattern: "DECLARE GLOBAL TEMPORARY TABLE",
    }
    edits = [
        (*match.span(), replacement)
        for pattern, replacement in replacements.items()
        for match in find_phrase_matches(pattern, code)
    ]
    edits += [
        (len(code[: m.start()].rstrip(WHITESPACE)), m.end(), "")
        for m in find_phrase_matches(r"CHARACTER SET UNICODE\b", code)
    ]
    edits += [
        (*colon.span(), "") for colon in re.finditer(r"\B:\b", code, _REGEX_FLAGS)
    ]
    temp_tables = {
        match[1].lower() for match in find_phrase_matches(volatile_pattern, code)
    }
    ref_offsets = (
        word.start()
        for word in find_phrase_matches(r"(?<![.:])\w+", code)
        if word[0].lower() in temp_tables
    )
    edits += [
        (offset, offset, "SESSION.")
        for offset in ref_offsets
        if not any(start <= offset < end for start, end, _ in edits)
    ]
    for begin in find_phrase_matches(r"BEGIN\b", code)[:1]:
        header = code[: begin.start()]
        if find_phrase_matches(r"PROCEDURE\b", header) and not find_phrase_matches(
            r"LANGUAGE SQL\b", header
        ):
            edits.append((begin.start(), begin.start(), "LANGUAGE SQL\n"))
    return apply_edits(text, edits), len(temp_tables)


def rewrite_row_limits(text: str) -> tuple[str, int, int]:
    """Rewrite TOP and SAMPLE in normalized text as FETCH FIRST; return the text and the rewritten and skipped counts."""
    code, edits, num_rewritten = mask_comments_and_literals(text, "#"), [], 0
    limits = find_phrase_matches(r"(TOP|SAMPLE) (\d+)\b", code)
    for limit in limits:
        stmt_start = code.rfind(";", 0, limit.start()) + 1
        stmt_end = (code + ";").find(";", limit.start())
        flattened = code[stmt_start:stmt_end]
        scope = None
        while inner := re.search(r"\([^()]*\)", flattened):
            if (
                scope is None
                and inner.start() <= limit.start() - stmt_start < inner.end()
            ):
                scope = inner[0][1:-1]
                end = stmt_start + inner.end() - 1
            flattened = (
                flattened[: inner.start()]
                + "#" * len(inner[0])
                + flattened[inner.end() :]
            )
        scope, end = (flattened, stmt_end) if scope is None else (scope, end)
        is_unterminated = (
            stmt_end == len(code) and pieces(text + "\n")[-1][0] == "literal"
        )
        limits_and_set_ops = find_phrase_matches(
            r"(?:(?:TOP|SAMPLE) \d+|UNION|INTERSECT|EXCEPT|MINUS|FETCH)\b", scope
        )
        if (
            re.search("[()]", flattened)
            or is_unterminated
            or len(limits_and_set_ops) > 1
        ):
            continue
        end = len(code[:end].rstrip(WHITESPACE))
        clause = f"FETCH FIRST {limit[2]} ROWS ONLY"
        rest = code[limit.end() :].lstrip(WHITESPACE)
        if limit[1].upper() == "SAMPLE":
            new_edits = [(*limit.span(), clause)] * (limit.end() == end)
        elif re.search(
            r"\b(SELECT|SEL|DISTINCT)\s+\Z",
            code[stmt_start : limit.start()],
            _REGEX_FLAGS,
        ):
            is_simple_limit = not re.match(r"\.|(PERCENT|WITH)\b", rest, _REGEX_FLAGS)
            new_edits = [
                (limit.start(), len(code) - len(rest), ""),
                (end, max(end, len(code) - len(rest)), f" {clause}"),
            ]
            new_edits *= is_simple_limit
        else:
            new_edits = []
        edits = edits + new_edits
        num_rewritten = num_rewritten + bool(new_edits)
    return apply_edits(text, edits), num_rewritten, len(limits) - num_rewritten


def with_formats(text: str) -> tuple[str, int]:
    """Rewrite FORMAT casts and date functions with format masks; return the text and the rewrite count."""
    date_variables = {
        match[1].upper()
        for match in find_phrase_matches(
            r"DECLARE(?= (\w+) DATE\b)", mask_comments_and_literals(text, "#")
        )
    }
    date_casts, count = set(), 0

    def convert_cast(original_call, argument, original_argument):
        suffix, original_suffix = (
            find_phrase_matches(
                "AS (DATE )?FORMAT~'#*\\Z", mask_comments_and_literals(arg, "!")
            )
            for arg in (argument, original_argument)
        )
        if not suffix:
            return None
        value = _trim_argument(argument[: suffix[0].start()])
        mask = argument[argument.index("'", suffix[0].start()) :].upper()
        if not suffix[0][1]:
            return (
                f"VARCHAR_FORMAT({value}, '999,999.99')"
                if re.fullmatch("'[Z9,.]+'", mask)
                else None
            )
        date_parts = re.fullmatch(
            "'(YYYY|MM|DD)[-/.]?(YYYY|MM|DD)[-/.]?(YYYY|MM|DD)'", mask
        )
        if not date_parts or len(set(date_parts.groups())) < 3:
            return None
        date_casts.add(original_call)
        if (
            _trim_argument(original_argument[: original_suffix[0].start()])
            in date_casts
        ):
            return f"VARCHAR_FORMAT({value}, {mask})"
        return (
            f"DATE({value})"
            if value.upper() in date_variables
            else f"DATE(TIMESTAMP_FORMAT({value}, {mask}))"
        )

    def convert_call(qualifier, name, inside, original_call):
        nonlocal count
        arguments, replacement = _split_arguments(inside, ","), None
        function, mask = name.upper(), arguments[-1].upper()
        if attribute := re.fullmatch(
            r"\s*FORMAT\s*('[Z9,.]+')\s*", inside, _REGEX_FLAGS
        ):
            numeric_mask = attribute[1].upper().replace("9", "0").replace("Z", "9")
            qualifier, replacement = (
                "",
                f"VARCHAR_FORMAT({qualifier}{name}, {numeric_mask})",
            )
        elif function == "CAST" and len(arguments) == 1:
            replacement = convert_cast(
                original_call,
                arguments[0],
                _trim_argument(original_call[original_call.index("(") + 1 : -1]),
            )
        elif len(arguments) == 2 and function + mask in (
            "TO_DATE'YYYY-MM-DD'",
            "TO_TIMESTAMP'YYYY-MM-DD HH24:MI:SS'",
        ):
            replacement = f"{function[3:]}({arguments[0]})"
        elif (
            len(arguments) == 2
            and function == "TO_CHAR"
            and re.fullmatch("'YYYY(-MM-DD|MMDD(HHMISS)?)'", mask)
        ):
            replacement = f"VARCHAR_FORMAT({arguments[0]}, {mask})"
        count += replacement is not None
        return replacement and qualifier + replacement

    return _rewrite_calls(text, convert_call), count


def apply_all_rewrites(text: str) -> str:
    """Apply every standard rewrite in order."""
    text = with_declarations(script_model.normalized(text))[0]
    text = procedure_model.rewrite_handlers(procedure_model.rewrite_cursors(text)[0])
    text = script_model.replace_in_code(
        text,
        r"\bSQLCODE\s*=\s*(-?\d+)\b",
        lambda m: f"SQLSTATE = '{SQLCODE_TO_SQLSTATE.get(m[1], 58004)}'",
    )
    text = _rewrite_calls(
        with_formats(rewrite_row_limits(text)[0])[0], _convert_vendor_call
    )
    return script_model.apply_keyword_rules(script_model.with_dates_rewritten(text)[0])


def find_unconverted_lines(
    original: str, text: str
) -> list[tuple[int, str, bool, list[str]]]:
    """Return the line number, text, unchanged flag and unknown statement keywords of each line to review."""
    code, lines = mask_comments_and_literals(text, "#"), text.split("\n")
    tokens = list(re.finditer(r"\w+|\S", code, _REGEX_FLAGS))
    words = ["", "", *(token[0].upper() for token in tokens), ""]
    unknown_by_line = [[] for _ in lines]
    in_case = False
    for token, prev_prev_word, prev_word, word, next_word in zip(
        tokens, words, words[1:], words[2:], words[3:]
    ):
        starts_statement = (
            prev_word in (";", "BEGIN", "DO")
            or prev_word in ("LOOP", "REPEAT")
            and prev_prev_word != "END"
        )
        starts_statement |= prev_word in ("THEN", "ELSE") and not in_case
        if (
            starts_statement
            and re.match(r"\w", token[0], _REGEX_FLAGS)
            and next_word != ":"
            and word not in _STATEMENT_KEYWORDS
        ):
            unknown_by_line[text.count("\n", 0, token.start())].append(word)
        in_case = word == "CASE" or in_case and word != ";"

    original_lines = {
        line.strip(WHITESPACE) for line in script_model.normalized(original).split("\n")
    } - {""}
    findings = []
    start = 0
    for line_number, (line, unknown_keywords) in enumerate(
        zip(lines, unknown_by_line), start=1
    ):
        header_pattern = (
            r"\s*([(,]|(IN|OUT|LANGUAGE SQL|CREATE OR REPLACE PROCEDURE)\b)"
        )
        is_unchanged = line.strip(WHITESPACE) in original_lines and not re.match(
            header_pattern, code[start : start + len(line)], _REGEX_FLAGS
        )
        findings += [
            (line_number, line.strip(WHITESPACE), is_unchanged, unknown_keywords)
        ] * bool(is_unchanged or unknown_keywords)
        start += len(line) + 1
    return findings


def _convert_vendor_call(qualifier: str, name: str, inside: str, _: str) -> str | None:
    arguments = (
        _split_arguments(inside, r"\bIN\b", 1)
        if name.upper() == "POSITION"
        else _split_arguments(inside, ",")
    )
    match [name.upper(), *arguments]:
        case ["ZEROIFNULL", x] if x:
            return f"{qualifier}COALESCE({x}, 0)"
        case ["NULLIFZERO", x] if x:
            return f"{qualifier}CASE WHEN {x} = 0 THEN NULL ELSE {x} END"
        case ["NVL", x, y]:
            return f"{qualifier}COALESCE({x}, {y})"
        case ["INDEX", y, x] | ["POSITION", x, y]:
            return f"{qualifier}LOCATE({x}, {y})"
        case ["OREPLACE", x, y, replacement] if replacement.upper() == "NULL":
            return f"{qualifier}REPLACE({x}, {y}, '')"
        case ["RANDOM", seed] if re.fullmatch("[0-9]*", seed):
            return f"{qualifier}RAND()"
        case ["DATEDIFF", unit, x, y] if unit.upper() in ("DAY", "MONTH", "YEAR"):
            template = {
                "DAY": "DAYS({0})",
                "MONTH": "(YEAR({0})*12 + MONTH({0}))",
                "YEAR": "YEAR({0})",
            }[unit.upper()]
            return f"{qualifier}({template.format(y)} - {template.format(x)})"
    return None


def _rewrite_calls(text: str, convert_call) -> str:
    """Recursively rewrite function calls that have balanced parentheses, innermost first."""
    edits, last_end = [], 0
    code = re.sub(
        r"\bPRIMARY\s+INDEX\b",
        lambda m: "#" * len(m[0]),
        mask_comments_and_literals(text, "#"),
        flags=_REGEX_FLAGS,
    )
    for call in find_phrase_matches(r"((?:\w+\.)*)(\w+)~\(", code):
        depth = 0
        for paren in (
            re.compile("[()]").finditer(code, call.end() - 1)
            if call.start() >= last_end
            else ()
        ):
            depth += 1 if paren[0] == "(" else -1
            if depth == 0:
                inside = _rewrite_calls(text[call.end() : paren.start()], convert_call)
                last_end = paren.end()
                replacement = convert_call(
                    call[1], call[2], inside, text[call.start() : last_end]
                )
                edits.append(
                    (call.start(), last_end, replacement or f"{call[0]}{inside})")
                )
                break
    return apply_edits(text, edits)


def _split_arguments(
    inside: str, separator: str, max_splits: int | None = None
) -> list[str]:
    code = mask_comments_and_literals(inside, "#")
    matches = re.finditer(separator, code, _REGEX_FLAGS)
    separator_spans = [
        m.span()
        for m in matches
        if code.count("(", 0, m.start()) == code.count(")", 0, m.start())
    ][:max_splits]
    boundaries = [
        0,
        *(offset for span in separator_spans for offset in span),
        len(inside),
    ]
    return [
        _trim_argument(inside[start:end])
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def _trim_argument(argument: str) -> str:
    argument = argument.strip(WHITESPACE)
    return argument + "\n" * any(
        kind == "comment" and segment[0] == "-"
        for kind, segment in pieces(argument)[-1:]
    )
