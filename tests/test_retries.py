"""Test that counts and results stay exact when Spark retries tasks that fail partway through."""

from pyspark import TaskContext

from rowferry.plans import loads
from rowferry.plans.validation import ValidationOptions, Validator
from rowferry.sources.manifest import Comparison
from rowferry.sources.results import RunStore
from rowferry.sources.run_control import logged_job, get_successful_runs
from rowferry.sources.tables import Source
from tests.helpers import to_multiset


class _FlakySource(Source):
    """A source whose tasks each fail once after emitting their rows. Each table's name is its row count."""

    def tables(self):
        return ["100", "90"]

    def read(self, table):
        def fail_once(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost for the test")

        return self.spark.range(0, int(table), 1, 2).mapInArrow(fail_once, "id bigint")


def test_load_writes_and_counts_rows_exactly_once(spark, warehouse):
    with logged_job(warehouse, "r", "load", "t") as job:
        loads.full_load(job, "t", _FlakySource(spark, "").read("100"))
    assert to_multiset(warehouse.read("t")) == to_multiset(zip(range(100)))
    assert get_successful_runs(warehouse).first().rows_inserted == 100


def test_validation_counts_rows_exactly_once(spark, tmp_path):
    source = _FlakySource(spark, "")
    comparisons = [
        Comparison("keyed", "100", "90", ["id"]),
        Comparison("keyless", "100", "90"),
    ]
    run = RunStore(spark, str(tmp_path)).open_run("r")
    Validator(source, source, ValidationOptions(keep_going=False)).validate_schema(
        comparisons, run
    )
    metrics_df = run.summaries().select(
        "source_rows", "target_rows", "missing_in_target", "source_checksum"
    )
    ((metrics, pair_count),) = to_multiset(metrics_df).items()
    assert (metrics[:3], pair_count) == ((100, 90, 10), 2)
