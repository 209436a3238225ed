"""Test that SQL text search optimizations give the same results as a naive scan, using fuzzed scripts."""

import random

import pytest
from pyspark.sql import functions as F

from rowferry.functions import sqltext
from tests import script_model
from tests.helpers import to_multiset, table

EXPECTED_PREFIXES = {
    r"\bsel\b": ["SEL"],
    r"\bSELS?\b": ["SEL"],
    r"(\bEND\s++(?:IF|LOOP))[;|(]": ["END"],
    r"\b(?:END\s++IF|top)\b\|?": ["END", "TOP"],
    r"\bSEL\b|;": [],
    r"(\bSEL|TOP)\b": [],
    r"(\bSEL\s)?TOP": [],
    r"\b(?:SEL\s)?TOP": [],
    r"\bSEL[(]|TOP[)]": [],
    r"\bSEL[[a](]|TOP[[b])]": [],
    r"\bSEL\Q(\E|TOP\Q)\E": [],
    r"SEL": [],
}
SQL_FRAGMENTS = [
    *"'\"-/*;()|_é \t\r\n",
    "--",
    "/*",
    "*/",
    " ",
    " ",
    "SEL",
    "sels",
    "Top",
    "END IF",
    "5",
    "ET",
    "qualify",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [
        "".join(rng.choices(SQL_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(4000)
    ]


@pytest.mark.parametrize("pattern", EXPECTED_PREFIXES)
def test_extracts_only_required_leading_keywords(pattern):
    assert sqltext.extract_leading_keywords(pattern) == EXPECTED_PREFIXES[pattern]


def test_normalizes_fuzzed_and_very_long_scripts(spark, texts):
    long_normalized_text = "a b\n" * 300_000 + "c"
    normalized_df = table(
        spark, "text string", zip([*texts, f"{long_normalized_text}  "])
    ).select(sqltext.normalize_sql(F.col("text")))
    assert to_multiset(normalized_df) == to_multiset(
        zip([*map(script_model.normalized, texts), long_normalized_text])
    )
