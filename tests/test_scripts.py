"""Test script queries against a character-by-character reference model on sample and fuzzed scripts."""

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowferry.functions import sqltext
from rowferry.queries import scripts
from tests import script_model as model
from tests.conversion_model import SQLCODE_TO_SQLSTATE
from tests.helpers import to_multiset, table


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _load_script_texts(data_dir) -> dict:
    rows = pq.read_table(os.path.join(data_dir, "sql_scripts.parquet")).to_pylist()
    return {row["script_path"]: row["script_text"] for row in rows}


def _assert_per_script(actual_df, texts, get_expected):
    nulls = (None,) * (len(actual_df.columns) - 1)
    rows_by_path = {row[0]: row[1:] for row in to_multiset(actual_df).elements()}
    assert rows_by_path.keys() == texts.keys()
    for path, text in texts.items():
        assert rows_by_path[path] == (
            nulls if text is None else get_expected(text)
        ), repr(text)


def test_normalization(spark, data_dir):
    def get_expected(text):
        token_counts = Counter(kind for kind, _ in model.pieces(text))
        return model.normalized(text), token_counts["comment"], token_counts["literal"]

    actual_df = scripts.normalize_scripts(spark, data_dir)
    _assert_per_script(actual_df, _load_script_texts(data_dir), get_expected)
    assert actual_df.filter(
        sqltext.normalize_sql(actual_df.normal_text) != actual_df.normal_text
    ).isEmpty()


def test_keyword_conversion(spark, data_dir):
    texts = {
        p: text
        for p, text in _load_script_texts(data_dir).items()
        if p.endswith((".sql", ".bteq", ".txt"))
    }
    actual_df = scripts.convert_scripts(spark, data_dir)
    _assert_per_script(
        actual_df, texts, lambda text: (model.apply_keyword_rules(text),)
    )


def test_function_calls(spark, data_dir):
    actual_df = scripts.rewrite_function_calls(spark, data_dir)
    _assert_per_script(
        actual_df,
        _load_script_texts(data_dir),
        lambda text: (model.apply_call_rewrites(text),),
    )


def test_error_codes(spark, data_dir):
    sqlcode_pattern = r"\bSQLCODE\s*=\s*(-?[0-9]+)\b"

    def get_expected(text):
        sqlcodes = model.find_in_code(text, sqlcode_pattern)
        rewritten = model.replace_in_code(
            text,
            sqlcode_pattern,
            lambda m: f"SQLSTATE = '{SQLCODE_TO_SQLSTATE.get(m[1], '58004')}'",
        )
        return (
            rewritten,
            len(sqlcodes),
            sum(sqlcode not in SQLCODE_TO_SQLSTATE for sqlcode in sqlcodes),
        )

    _assert_per_script(
        scripts.map_error_codes(spark, data_dir),
        _load_script_texts(data_dir),
        get_expected,
    )


def test_date_literals(spark, data_dir):
    actual_df = scripts.rewrite_date_literals(spark, data_dir)
    _assert_per_script(
        actual_df, _load_script_texts(data_dir), model.with_dates_rewritten
    )


def test_table_usage(spark, data_dir):
    table_ref_pattern = r"\b(?:FROM|JOIN|INTO|UPDATE|USING)(?=\s+(\w+)\.(\w+))"
    paths_by_table = defaultdict(list)
    for path, text in _load_script_texts(data_dir).items():
        for schema, name in model.find_in_code(text or "", table_ref_pattern):
            paths_by_table[schema.upper(), name.upper()].append(path)
    catalog = pq.read_table(
        os.path.join(data_dir, "catalog_columns.parquet")
    ).to_pylist()
    catalog_tables = {
        (row["side"], row["schema_name"].upper(), row["table_name"].upper())
        for row in catalog
    }
    assert to_multiset(scripts.script_table_usage(spark, data_dir)) == to_multiset(
        (
            *name,
            len(paths),
            len(set(paths)),
            ("source", *name) in catalog_tables,
            ("target", *name) in catalog_tables,
        )
        for name, paths in paths_by_table.items()
    )


def test_migration_waves(spark, data_dir):
    definition_counts = Counter()
    call_graph = defaultdict(set)
    for text in filter(None, _load_script_texts(data_dir).values()):
        defined, called = (
            [
                name.upper()
                for name in model.find_in_code(
                    text, rf"(?<![\w.]){keyword}(?=\s+([\w.]+))"
                )
            ]
            for keyword in ("PROCEDURE", "CALL")
        )
        if defined:
            definition_counts[defined[0]] += 1
            call_graph[defined[0]].update(called)
    waves = {}
    for _ in definition_counts:
        for name in definition_counts:
            dependencies = (call_graph[name] & definition_counts.keys()) - {name}
            if dependencies <= waves.keys():
                waves[name] = max(
                    (waves[dependency] + 1 for dependency in dependencies), default=0
                )
    assert to_multiset(
        scripts.procedure_migration_waves(spark, data_dir)
    ) == to_multiset(
        (name, count, len(call_graph[name] - definition_counts.keys()), waves.get(name))
        for name, count in definition_counts.items()
    )


def test_very_long_tokens_do_not_overflow_stack(spark):
    text = (
        "a /*"
        + "* " * 200_000
        + "*/ '"
        + "''x" * 200_000
        + "'"
        + " b" * 200_000
        + "  sel"
    )
    rewritten_col = sqltext.replace_in_code(
        sqltext.normalize_sql(F.col("text")), r"\bSEL\b", "SELECT"
    )
    actual = table(spark, "text string", [(text,)]).select(rewritten_col).first()[0]
    assert actual == "a '" + "''x" * 200_000 + "'" + " b" * 200_000 + " SELECT"


def test_java_pattern_preserves_word_boundary_semantics(spark):
    patterns = [
        r"\bAB\b",
        r"\bA?;",
        r"\bAB?",
        r"\b(?:AB|cd\s+e)\b",
        r"\b(AB|CD)?;",
        r"\b(?:AB|;)",
        r"\b(?:AB|)\s",
    ]
    texts = ["ab xab _AB éAb;", "x; ;a;cd;", "CD  e xcd e ab ", ""]
    replaced_cols = (
        F.regexp_replace("text", F.lit(sqltext.to_java_pattern(pattern)), "<$0>")
        for pattern in patterns
    )
    expected = (
        [
            re.sub(pattern, r"<\g<0>>", text, flags=re.I | re.ASCII)
            for pattern in patterns
        ]
        for text in texts
    )
    assert to_multiset(
        table(spark, "text string", zip(texts)).select(*replaced_cols)
    ) == to_multiset(expected)
