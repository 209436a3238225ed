"""Tests for warehouse tables: atomic transactions, partitions, views, run control and scratch space."""

import tempfile
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rowferry.plans import maintenance
from rowferry.session import run_concurrently
from rowferry.sources import scratch
from rowferry.sources.layouts import TableLayout
from rowferry.sources.run_control import (
    last_good_batch,
    logged_job,
    redact,
    read_run_log,
)
from rowferry.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.helpers import to_multiset, get_final_plan, count_rows_on_disk, table


def test_failed_job_is_rolled_back_and_logged(spark, warehouse):
    with logged_job(warehouse, "r1", "load") as job:
        job.tables.append("a", spark.range(3))
        job.facts["highest_batch"] = 4
    with pytest.raises(ZeroDivisionError), logged_job(warehouse, "r2", "load") as job:
        job.tables.replace("a", spark.range(9))
        job.tables.append("b", spark.range(9))
        job.facts["highest_batch"] = 5 // 0

    reopened = Warehouse(spark, warehouse.location)
    assert reopened.tables() == ["a", "run_control"]
    assert reopened.read("a").count() == 3
    assert last_good_batch(reopened, "load") == 4
    assert to_multiset(
        read_run_log(reopened).select("run_id", "result", "rows_inserted")
    ) == to_multiset(
        [
            ("r1", "Started", None),
            ("r1", "Success", 3),
            ("r2", "Started", None),
            ("r2", "ERROR", None),
        ]
    )


def test_append_writes_only_new_rows_and_read_matches_file_scan(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("t", spark.range(8))
    snapshot_df = warehouse.read("t")
    folders = warehouse.live_folders()
    with warehouse.transaction() as txn:
        txn.append("t", spark.range(2))

    assert (
        to_multiset(warehouse.read("t")) == to_multiset(zip([*range(8), 0, 1]))
        and snapshot_df.count() == 8
    )
    assert (
        folders < warehouse.live_folders()
        and count_rows_on_disk(warehouse.location) == 10
    )
    assert to_multiset(
        spark.read.parquet(*(warehouse.folder / path for path in folders))
    ) == to_multiset(snapshot_df)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_overwrites_partitions_above_watermark_across_writes(
    spark, tmp_path, file_format
):
    warehouse = Warehouse(spark, str(tmp_path / "a=b"), file_format)
    schema = "`_batch no` int, v string"
    with warehouse.transaction() as txn:
        txn.append(
            "t",
            table(spark, schema, [(-1, "a"), (10, "b"), (None, "c")]),
            TableLayout("_batch no"),
        )
        txn.append("t", table(spark, schema, [(9, "d"), (10, "e"), (11, "f")]))
        txn.replace_above("t", table(spark, schema, [(10, "new")]), "_batch no", 9)
    warehouse.clear_unused()
    reopened = Warehouse(spark, warehouse.location)
    assert to_multiset(reopened.read("t")) == to_multiset(
        [(-1, "a"), (None, "c"), (9, "d"), (10, "new")]
    )
    assert (txn.counts["t"]["deleted"], reopened.current().row_count("t")) == (3, 4)
    assert "Join" not in get_final_plan(reopened.read("t"))


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(
            "t",
            spark.range(8000).selectExpr("id", "least(id, 3) AS n"),
            TableLayout("n"),
        )
    files = warehouse.read("t").inputFiles()
    assert sum("n=3" in file for file in files) == 8 and len(files) == 11


def test_view_reflects_updates_hides_backing_tables_and_drops_them_on_replace(
    spark, warehouse
):
    with warehouse.transaction() as txn:
        txn.append("v_all", spark.range(4))
        txn.append("others", spark.range(1))
        txn.create_view(
            "v", "SELECT * FROM {a} ANTI JOIN {b} USING (id)", a="v_all", b="others"
        )
    with warehouse.transaction() as txn:
        txn.append("others", spark.range(3, 4))
    assert to_multiset(Warehouse(spark, warehouse.location).read("v")) == to_multiset(
        [(1,), (2,)]
    )
    assert warehouse.tables() == ["others", "v"]
    with pytest.raises(ValueError, match="is a view"), warehouse.transaction() as txn:
        txn.append("v", spark.range(1))
    with warehouse.transaction() as txn:
        txn.replace("v", spark.range(9))
    assert txn.counts["v"] == {"deleted": 2, "inserted": 9}
    assert sorted(Warehouse(spark, warehouse.location).current().tables) == [
        "others",
        "v",
    ]


def test_compacts_fragmented_table(spark, warehouse, monkeypatch):
    monkeypatch.setattr(maintenance, "_SPARE_FOLDERS", 2)
    with warehouse.transaction() as txn:
        for name in "aaabb":
            txn.append(name, spark.range(2))
        maintenance.compact_fragmented_tables(txn)
    assert len(warehouse.live_folders()) == 1 + 2
    assert to_multiset(warehouse.read("a")) == to_multiset(zip([0, 1] * 3))


def test_overwritten_and_uncommitted_rows_are_vacuumed_only_by_their_writer(
    spark, warehouse
):
    with warehouse.transaction() as txn:
        txn.append("t", spark.range(10))
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        txn.append("t", spark.range(100)).metrics["row_count"] //= 0
    with warehouse.transaction() as txn:
        txn.replace("t", txn.read("t").filter("id < 3"))

    Warehouse(spark, warehouse.location).clear_unused()
    warehouse.clear_unused(grace=timedelta(hours=1))
    assert count_rows_on_disk(warehouse.location) == 10 + 100 + 3
    warehouse.clear_unused()
    assert count_rows_on_disk(warehouse.location) == 3
    assert to_multiset(warehouse.read("t")) == to_multiset(zip(range(3)))


def test_concurrent_writes_to_same_table_conflict(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as stale_txn:
        stale_txn.append("t", spark.range(1))
        with Warehouse(spark, warehouse.location).transaction() as concurrent_txn:
            concurrent_txn.append("t", spark.range(2))
    assert warehouse.read("t").count() == 2


def test_reopens_warehouse_with_long_commit_history(spark, warehouse):
    for i in range(40):
        with warehouse.transaction() as txn:
            txn.log("events", "n int", {"n": i})
            txn.notes[f"note{i}"] = i
    reopened = Warehouse(spark, warehouse.location)
    assert (reopened.note("note0"), reopened.note("note39")) == (0, 39)
    assert to_multiset(reopened.read("events")) == to_multiset(zip(range(40)))


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="extra"), warehouse.transaction() as txn:
        txn.append("t", spark.range(1))
        txn.append("t", spark.range(1).selectExpr("id", "1 AS extra"))


def test_staged_rows_persist_in_checkpoint_dir_until_scope_exit(spark):
    outer_scope_df = scratch.stage(spark.range(1)).rows
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None) or tempfile.gettempdir()
    )
    with scratch.scratch_scope():
        (staged,) = run_concurrently(
            spark, [lambda: scratch.stage(spark.range(5), total="sum(id)")]
        )
        file = Path(urlparse(staged.rows.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(checkpoint_dir).path) and file.exists()
        assert staged.metrics == {"row_count": 5, "total": 10}
    assert not file.exists()
    assert outer_scope_df.count() == 1


def test_local_session_falls_back_to_temp_dir_without_reconfiguration():
    local_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert scratch._get_fallback_dir(local_context) == f"file:{tempfile.gettempdir()}"


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch._get_fallback_dir(cluster_context)


def test_passwords_are_redacted():
    # These are dummy credentials.
    text = "jdbc:x://me:one@host/db;PASSWORD=two;ssl=1 refused three"
    assert (
        redact(text, ["three", ""])
        == "jdbc:x://me:***@host/db;PASSWORD=***;ssl=1 refused ***"
    )
