"""Helpers for building small tables, comparing results regardless of row order, and inspecting query plans."""

import glob
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(_to_hashable(tuple(row)) for row in rows)


def run_sql(data_dir: str, query: str) -> tuple[list[str], Counter]:
    """Run a DuckDB query over a directory of Parquet tables and return its column names and rows."""
    connection = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    result = connection.sql(query)
    return list(result.columns), to_multiset(result.fetchall())


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DuckDB query returns rows and that the DataFrame matches them on the query's columns."""
    columns, expected = run_sql(data_dir, query)
    actual = to_multiset(df.select(*columns))
    assert expected, "the statement gives no rows"
    assert (
        actual == expected
    ), f"extra {list(actual - expected)[:5]}, lacking {list(expected - actual)[:5]}"


def count_rows_on_disk(directory: str) -> int:
    """Count the rows in all Parquet files under a directory, including files no table references."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass(frozen=True)
class Scan:
    """A scan node in a plan: its columns, file count and ancestor operators (``above``, nearest first)."""

    columns: set[str]
    files: int
    above: list[str]

    @property
    def up_to_join(self) -> list[str]:
        """The ancestor operators up to and including the first join."""
        return self.above[
            : next(
                (index + 1 for index, name in enumerate(self.above) if "Join" in name),
                None,
            )
        ]


def collect_scans(df: DataFrame, path_fragment: str) -> list[Scan]:
    """Run a query and return its Parquet scans whose path contains ``path_fragment``."""
    return [
        Scan(
            set(node.requiredSchema().fieldNames()),
            node.metrics().apply("numFiles").value(),
            ancestors,
        )
        for node, ancestors in _collect_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
        and path_fragment in node.relation().location().rootPaths().toString()
    ]


def get_shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Run a query and return the row count of each shuffle that includes ``column``."""
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node, _ in _collect_plan_nodes(df)
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames()
    ]


def capture_write_scans(path_fragment: str) -> AbstractContextManager[list[Scan]]:
    """Capture :func:`collect_scans` results for every DataFrame written or staged in a ``with`` block."""
    return while_writing(lambda df: collect_scans(df, path_fragment))


@contextmanager
def while_writing(inspect: Callable[[DataFrame], list]) -> Iterator[list]:
    """Call ``inspect`` on every DataFrame written or staged in a ``with`` block and collect the results."""
    results, original_save = [], DataFrameWriter.save

    def save_and_inspect(writer, *args, **kwargs):
        original_save(writer, *args, **kwargs)
        results.extend(inspect(writer._df))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", save_and_inspect)
        yield results


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _collect_plan_nodes(df: DataFrame) -> list[tuple]:
    """Run a query and return each node of its executed plan with the names of its ancestors."""

    def walk(node, ancestors):
        yield node, ancestors
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from walk(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan(),
                ancestors,
            )
        for index in range(children.size()):
            yield from walk(children.apply(index), [name, *ancestors])

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan(), []))


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
