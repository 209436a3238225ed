"""Test declarations, FORMAT casts, row limits and full procedure conversion against a reference model."""

import random
import re

import pyarrow.parquet as pq
import pytest
from rowferry.queries import scripts
from tests import conversion_model as model
from tests.helpers import arrow_table, to_multiset, table
from tests.procedure_model import findings, mask_comments_and_literals, rewrite_cursors
from tests.script_model import find_in_code, normalized

_SCRIPT_TABLES = ("sql_scripts", "procedure_scripts")
# SQL fragments used to generate fuzzed test scripts.
_FRAGMENTS = """( ) ; , \n '(;\nIN' "x" /*(*/ --)\n : :v v . 0.5 CASE THEN ELSE END LOOP DO BEGIN IN PERCENT UNION
    TOP~5 SEL~TOP~2 SAMPLE~3 (SELECT~TOP~1~a~) CAST( AS~FORMAT~'z9,9') AS~DATE~FORMAT~'dd/mmYYYY') s.v(FORMAT'Z9')
    CAST(v~AS~DATE~FORMAT~'YYYYMMDD') TO_CHAR( ,'yyyymmdd') DECLARE~v~DATE POSITION( DATEDIFF(month,v, RANDOM(7)
    VAR~v~INT; CREATE~VOLATILE~TABLE~tmp TMP END~PROCEDURE SQL~SECURITY~INVOKER CHARACTER~SET~UNICODE LANGUAGE~SQL"""


@pytest.fixture(scope="module")
def code_base(spark, sample_dir, tmp_path_factory):
    """Write sample and fuzzed scripts to a directory and return its path and the rows keyed by origin."""
    rng = random.Random(4)
    fragments = [fragment.replace("~", " ") for fragment in _FRAGMENTS.split(" ")]
    rows_by_origin = {
        origin: pq.read_table(f"{sample_dir}/{origin}.parquet").to_pylist()
        for origin in _SCRIPT_TABLES
    }
    for i in range(1, 700):
        body = "".join(
            fragment + rng.choice([" ", " ", " ", ""])
            for fragment in rng.choices(fragments, k=i % 30)
        )
        text = (
            f"PROCEDURE p {body}" + "'" * (i % 17 == 0) if i > 2 else [None, ""][i - 1]
        )
        rows_by_origin["procedure_scripts"].append(
            {"script_id": -i, "script_path": f"odd/{i}", "script_text": text}
        )
    data_dir = tmp_path_factory.mktemp("code")
    for origin, records in rows_by_origin.items():
        schema = "script_id long, script_path string, script_text string"
        pq.write_table(arrow_table(schema, records), data_dir / f"{origin}.parquet")
    return str(data_dir), rows_by_origin


@pytest.fixture(scope="module")
def procedures(code_base):
    """Map (origin, path) to each procedure's name, original text and reference conversion."""
    return {
        (origin, row["script_path"]): (
            names[0].upper(),
            row["script_text"],
            model.apply_all_rewrites(row["script_text"]),
        )
        for origin, rows in code_base[1].items()
        for row in rows
        if (
            names := find_in_code(
                row["script_text"] or "", r"(?<![\w.])PROCEDURE\s+([\w.]+)"
            )
        )
    }


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (scripts.rewrite_declarations, model.with_declarations),
        (scripts.rewrite_format_casts, model.with_formats),
    ],
)
def test_individual_rewrites_match_model(spark, code_base, query, expected):
    actual = {row[0]: row[1:] for row in query(spark, code_base[0]).collect()}
    for row in code_base[1]["procedure_scripts"]:
        text = row["script_text"]
        assert actual.pop(row["script_id"]) == (
            (None, None) if text is None else expected(text)
        ), repr(text)
    assert not actual


def test_row_limit_rewrites_match_model(spark, code_base):
    actual = {
        row[:2]: row[2:]
        for row in scripts.rewrite_row_limits(spark, code_base[0]).collect()
    }
    for origin, row in (
        (origin, row) for origin, rows in code_base[1].items() for row in rows
    ):
        text = row["script_text"]
        expected = (
            (None, None, None)
            if text is None
            else model.rewrite_row_limits(normalized(text))
        )
        assert actual.pop((origin, row["script_path"])) == expected, repr(text)
    assert not actual


def test_full_conversion_matches_model_and_preserves_statements_and_loops(
    spark, code_base, procedures
):
    actual = {
        row[:2]: row[2:]
        for row in scripts.convert_procedure_bodies(spark, code_base[0]).collect()
    }
    assert actual.keys() == procedures.keys()
    keyword_pattern = r"\b(?:INSERT|UPDATE|DELETE|MERGE|QUALIFY|OPEN|CLOSE|EXECUTE)\b"
    for script_key, (name, original, converted) in procedures.items():
        hit_count = sum(finding[2] for finding in findings(original))
        has_unknown_verb = any(
            line[3] for line in model.find_unconverted_lines(original, converted)
        )
        assert actual[script_key] == (
            name,
            converted,
            hit_count,
            hit_count > 0 or has_unknown_verb,
        ), repr(original)
        assert find_in_code(converted, keyword_pattern) == find_in_code(
            original, keyword_pattern
        )
        resets = re.findall(
            r"(?i)(SET done = 0; )?FETCH\s[^;]*;\sIF done = 1 THEN",
            mask_comments_and_literals(converted, "#"),
        )
        assert all(resets) and len(resets) >= rewrite_cursors(original)[2]


def test_unconverted_lines_match_model(spark, code_base, procedures):
    actual = to_multiset(scripts.unconverted_lines(spark, code_base[0]))
    expected = to_multiset(
        (*key, *line)
        for key, texts in procedures.items()
        for line in model.find_unconverted_lines(*texts[1:])
    )
    assert expected and (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    )
