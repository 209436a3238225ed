"""Run every corpus query on empty tables and on tables that are null except for ids, with conflicting extra columns."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from rowferry.llm import queries
from tests.helpers import arrow_table
from tests.llm.corpus import CLASHING_COLUMNS

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and not name.startswith("_")
]


@pytest.mark.parametrize("rows", [0, 3])
def test_query_row_counts_on_empty_and_null_input(spark, tmp_path, rows):
    for name, schema in SCHEMAS.items():
        extra_fields = [
            f"{column} string"
            for column in (*CLASHING_COLUMNS, "vector")
            if f" {column} " not in schema
        ]
        pq.write_table(
            arrow_table(", ".join([schema, *extra_fields]), zip(range(rows))),
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = dict(
            zip(
                QUERIES,
                pool.map(
                    lambda query: len(query(spark, str(tmp_path)).collect()), QUERIES
                ),
            )
        )
    expected_overrides = {
        queries.best_inner_products: 0,
        queries.embedding_clusters: 0,
        queries.filter_interactions: rows and 600,
    }
    assert len(counts) == 13
    assert counts == dict.fromkeys(QUERIES, rows) | expected_overrides
