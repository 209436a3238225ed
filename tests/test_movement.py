"""Loads, extracts and databases: their audit records, quarantines and retries."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from rowferry.plans import loads
from rowferry.plans.extracts import load_extract, unload_extract
from rowferry.plans.movement import move_schema
from rowferry.queries.tables import read_table
from rowferry.sources.run_control import logged_job, get_successful_runs
from rowferry.sources.tables import FileSource
from tests.helpers import to_multiset, session_settings, table

_SCHEMA = "k string, batch_id bigint"
_COUNT_COLUMNS = ["rows_inserted", "rows_updated", "rows_deleted", "rows_skipped"]


@pytest.fixture
def load(spark, warehouse):
    """Run a load of rows into a table that starts with two, and return its audit counts."""
    with warehouse.transaction() as tables:
        tables.append("t", table(spark, _SCHEMA, [("a", 1), ("b", 2)]))
    runs = iter(range(100))

    def run(step, rows, *arguments):
        run_id = str(next(runs))
        with logged_job(warehouse, run_id, step.__name__, "t") as job:
            step(job, "t", table(spark, _SCHEMA, rows), *arguments)
        return tuple(
            get_successful_runs(warehouse, run_id=run_id)
            .select(*_COUNT_COLUMNS)
            .first()
        )

    return run


def test_a_full_load_can_be_repeated(load, warehouse):
    moment = datetime(2025, 1, 1)
    assert load(loads.full_load, [("c", 3)], moment) == (1, 0, 2, None)
    assert load(loads.full_load, [("c", 3)], moment) == (1, 0, 1, None)
    assert to_multiset(warehouse.read("t")) == to_multiset([("c", 3, moment)])


def test_a_load_refuses_to_round_values(spark, load, warehouse):
    too_fine = table(spark, "BATCH_ID decimal(3,1), k string", [(Decimal("1.5"), "c")])
    with pytest.raises(Exception, match="does not fit bigint"), logged_job(
        warehouse, "r", "load"
    ) as job:
        loads.full_load(job, "t", too_fine)
    assert to_multiset(warehouse.read("t")) == to_multiset([("a", 1), ("b", 2)])


def test_a_second_incremental_load_does_nothing(load, warehouse):
    rows = [("a", 1), ("b", 5), ("b", 5), ("c", 1), (None, 1)]
    assert load(loads.incremental_load, rows, ["K"]) == (1, 2, 1, 1)
    assert load(loads.incremental_load, rows, ["K"]) == (0, 0, 0, 1)
    assert to_multiset(warehouse.read("t")) == to_multiset(rows[:-1])
    assert to_multiset(warehouse.read("t_quarantine")) == to_multiset(rows[-1:])


@pytest.mark.parametrize(
    ("policy", "counts"), [("overwrite", (2, 0, 1, 0)), ("skip", (1, 0, 0, 1))]
)
def test_merges_report_what_they_did(load, policy, counts):
    assert load(loads.merge_load, [("a", 7), (None, 7)], ["k"], policy) == counts


def test_an_unknown_policy_is_refused(load):
    with pytest.raises(ValueError, match="unknown conflict policy"):
        load(loads.merge_load, [], ["k"], "replace")


def test_batches_are_appended_once_however_far_the_log_lags(load, warehouse):
    feed = [("late", 2), ("c", 3), ("c", 3)]
    assert load(loads.append_new_batches, feed, 1)[0] == 2
    assert load(loads.append_new_batches, feed, 1)[0] == 0
    assert load(loads.append_new_batches, [("d", 4)], 4)[0] == 0


def test_a_reload_touches_only_its_scope(load, warehouse):
    for _ in range(2):
        load(loads.reload_batches, [("a", 9), ("c", 1), ("c", 2)], 1, "k != 'a'")
        assert to_multiset(warehouse.read("t")) == to_multiset([("a", 1), ("c", 2)])


def test_a_restarted_move_takes_only_the_table_that_failed(spark, tmp_path, warehouse):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.csv").write_text("n\n1\n")
    # The second record is deliberately not a number.
    (tmp_path / "in/bad.csv").write_text("n\n1\nx\n")
    source = FileSource(
        spark, str(tmp_path / "in"), "csv", {"good": "n int", "bad": "n int"}
    )
    outcome = ["table_name", "status", "rows_moved", "success_rate"]

    first = move_schema(source, warehouse, "r").select(*outcome)
    assert to_multiset(first) == to_multiset(
        [("good", "success", 1, 50), ("bad", "failed", 0, 50)]
    )
    assert "bad" not in warehouse.tables()

    moved = warehouse.read("good").inputFiles()
    (tmp_path / "in/bad.csv").write_text("n\n1\n2\n")
    second = move_schema(
        source, warehouse, "r", mode="incremental", keys={"bad": ["n"]}
    ).select(*outcome)
    assert to_multiset(second) == to_multiset(
        [("good", "success", 1, 100), ("bad", "success", 2, 100)]
    )
    assert warehouse.read("good").inputFiles() == moved


# The bad records are made up for the test.
@pytest.mark.parametrize(
    ("file_format", "header", "bad"),
    [("csv", "h\n", "1,too few"), ("json", "", '{"salary": "n/a"}')],
)
def test_extracts_keep_every_value_and_set_bad_records_aside(
    spark, odd_dir, tmp_path, warehouse, file_format, header, bad
):
    staff = read_table(spark, odd_dir, "employee_source")
    folder = tmp_path / "extract"
    written = unload_extract(staff, str(folder), file_format)
    (folder / "more").write_text(header + bad)
    with pytest.raises(loads.IncompleteCopyError), logged_job(
        warehouse, "r1", "load"
    ) as job:
        load_extract(job, "t", str(folder), file_format, staff.schema, written)
    with logged_job(warehouse, "r2", "load") as job:
        load_extract(job, "t", str(folder), file_format, staff.schema, written + 1)
    assert to_multiset(warehouse.read("t")) == to_multiset(staff)
    assert to_multiset(
        warehouse.read("t_quarantine").select("raw_record")
    ) == to_multiset([(bad,)])


def test_a_csv_file_without_line_breaks_is_read_in_parallel(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "n,v\n" + "".join(f'{n},"a,{n}"\n' for n in range(5000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        rows = FileSource(
            spark, str(tmp_path), "csv", {"t": "n int, v string"}, line_breaks=False
        ).read("t")
        assert rows.rdd.getNumPartitions() > 5 and to_multiset(rows) == to_multiset(
            (n, f"a,{n}") for n in range(5000)
        )
