"""Test that every query with reference SQL returns the same rows as that SQL on sample and edge-case data."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from rowferry import queries
from tests.helpers import to_multiset, run_sql


def _collect_query_cases() -> list:
    cases = []
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            functions = vars(
                importlib.import_module(module_info.name.removesuffix("_sql"))
            )
            for name, statement in vars(
                importlib.import_module(module_info.name)
            ).items():
                if name.isupper() and name.lower() in functions:
                    cases.append(
                        pytest.param(
                            functions[name.lower()], statement, id=name.lower()
                        )
                    )
    return cases


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, odd_dir):
    """Yield futures for the selected queries, run concurrently because they mostly wait when tables are small."""

    def run_query(query, dataset_name):
        df = query(spark, {"sample_dir": sample_dir, "odd_dir": odd_dir}[dataset_name])
        return df.columns, to_multiset(df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        cases = [(params["query"], params["tables"]) for params in selected_params]
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(("query", "statement"), _collect_query_cases())
def test_query_matches_reference_sql(request, results, query, statement, tables):
    columns, rows = results[query, tables].result()
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(tables), statement
    )
    assert columns == expected_columns
    assert (list(rows - expected_rows)[:5], list(expected_rows - rows)[:5]) == ([], [])
