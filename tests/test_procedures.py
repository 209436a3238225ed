"""Test cursor loop rewrites, error handler rewrites and line review findings against a reference model."""

import pyarrow.parquet as pq
import pytest
from rowferry.queries import scripts
from tests import procedure_model as model
from tests.helpers import to_multiset, table
from tests.script_model import find_in_code


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _load_scripts(data_dir, table_name="procedure_scripts") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def test_error_handler_rewrites_match_model(spark, data_dir):
    actual = dict(scripts.rewrite_error_handlers(spark, data_dir).collect())
    for script in _load_scripts(data_dir):
        text = script["script_text"]
        assert actual.pop(script["script_id"]) == (
            text and model.rewrite_handlers(text)
        ), repr(text)
    assert not actual


def test_cursor_loop_rewrites_match_model(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in scripts.rewrite_cursor_loops(spark, data_dir).collect()
    }
    for script in _load_scripts(data_dir):
        text = script["script_text"]
        expected = (None, None, None) if text is None else model.rewrite_cursors(text)
        assert actual.pop(script["script_id"]) == expected, repr(text)
    assert not actual


def test_review_findings_match_model(spark, data_dir):
    expected = to_multiset(
        (origin, script["script_path"], *finding)
        for origin in ("sql_scripts", "procedure_scripts")
        for script in _load_scripts(data_dir, origin)
        if find_in_code(script["script_text"] or "", r"(?<![\w.])PROCEDURE\s+[\w.]")
        for finding in model.findings(script["script_text"])
    )
    actual = to_multiset(scripts.review_procedure_lines(spark, data_dir))
    assert expected and (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    )
