"""Test that batching small table pairs into one plan matches unbatched results with far fewer Spark jobs."""

import random

import pyarrow.parquet as pq
import pytest

from rowferry.plans.validation import ValidationOptions, Validator
from rowferry.sources.manifest import Comparison
from rowferry.sources.results import RunStore
from rowferry.sources.tables import FileSource
from tests.helpers import arrow_table, to_multiset

_TABLE_SPECS = (
    ("k int, pair_no string", ["k"], [[None, *range(25)], [None, "", "x"]]),
    (
        "`a.b` string, row0 double",
        ["a.b", "row0"],
        [[None, *"abcdef"], [None, 0.0, -0.0, 1.5]],
    ),
    ("tags array<int>, n int", [], [[None, [], [1, None]], [None, *range(9)]]),
)


@pytest.fixture(scope="module")
def schema(spark, tmp_path_factory):
    """Return a source and comparisons for 57 table pairs containing nulls, duplicates and mismatches."""
    rng = random.Random(7)
    data_dir = tmp_path_factory.mktemp("small")
    table_schemas = {}
    comparisons = []
    for i in range(57):
        ddl, keys, value_choices = _TABLE_SPECS[i % 3]
        for name in (f"old{i}", f"new{i}"):
            rows = [
                tuple(map(rng.choice, value_choices))
                for _ in range(0 if i == 3 else 30)
            ]
            pq.write_table(arrow_table(ddl, rows), data_dir / f"{name}.parquet")
            table_schemas[name] = ddl
        comparisons.append(
            Comparison(f"p{i}", f"old{i}", f"{'old' if i == 5 else 'new'}{i}", keys)
        )
    # This file is deliberately corrupted for the test.
    (data_dir / "broken.parquet").write_bytes(b"not a table")
    return (
        FileSource(
            spark,
            str(data_dir),
            declared=table_schemas | {"broken": _TABLE_SPECS[0][0]},
        ),
        comparisons,
    )


def run_validation(source, comparisons, output_dir, **options):
    """Run the validation and return the completed run and its Spark job count."""
    sc = source.spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(output_dir))
    run = RunStore(source.spark, str(output_dir)).open_run("r")
    Validator(source, source, ValidationOptions(**options)).validate_schema(
        comparisons, run
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    return run, len(sc.statusTracker().getJobIdsForGroup(str(output_dir)))


def test_batched_validation_matches_unbatched_with_fewer_jobs(schema, tmp_path):
    source, comparisons = schema
    batched_run, batched_job_count = run_validation(
        source, comparisons, tmp_path / "together"
    )
    unbatched_run, unbatched_job_count = run_validation(
        source, comparisons[:6], tmp_path / "alone", small_pair_bytes=0
    )
    assert (
        batched_job_count / 57 < unbatched_job_count / 6 / 5
        and batched_run.totals().first().total_tables == 57
    )
    timestamp_columns = "started_at", "ended_at"
    assert to_multiset(
        unbatched_run.summaries().drop(*timestamp_columns)
    ) < to_multiset(batched_run.summaries().drop(*timestamp_columns))
    for detail_type in ("differences", "samples"):
        for comparison in comparisons[:6]:
            actual_df, expected_df = (
                run.details(detail_type, comparison.pair_name)
                for run in (batched_run, unbatched_run)
            )
            assert (actual_df.dtypes, to_multiset(actual_df)) == (
                expected_df.dtypes,
                to_multiset(expected_df),
            )
    assert to_multiset(batched_run.field_diffs("p0")) == to_multiset(
        unbatched_run.field_diffs("p0")
    )


def test_failing_pair_does_not_block_other_pairs_in_batch(schema, tmp_path):
    source, comparisons = schema
    run, _ = run_validation(
        source, [comparisons[5], Comparison("bad", "old0", "broken", ["k"])], tmp_path
    )
    assert to_multiset(run.summaries().select("pair_name", "status")) == to_multiset(
        [("p5", "match"), ("bad", "error")]
    )
