"""Test the scans, shuffles and writes of bucketed table merges and partitioned table reloads."""

import random
from pathlib import Path

import pytest

from rowferry.operators.merges import Merge, classify_key_actions
from rowferry.plans import keyed_tables, loads
from rowferry.plans.keyed_tables import KeyedTable
from rowferry.plans.repair import repair_table
from rowferry.sources.run_control import logged_job, get_successful_runs
from rowferry.sources.warehouse import Warehouse
from tests.helpers import (
    NO_BROADCAST_CONF,
    to_multiset,
    get_final_plan,
    count_rows_on_disk,
    collect_scans,
    capture_write_scans,
    session_settings,
    table,
)


def run(warehouse, step, *args, run_id="r"):
    with logged_job(warehouse, run_id, step.__name__, "t") as job:
        step(job, "t", *args)


@pytest.mark.parametrize(
    ("step", "policy", "written", "new_rows"),
    [
        (loads.merge_load, ["overwrite"], 100 + 100, 100),
        (loads.merge_load, ["skip"], 50, 50),
        (loads.merge_load, ["append"], 100, 100),
        (loads.incremental_load, [], 100 + 50 + 100, 100),
    ],
)
def test_small_load_does_not_shuffle_or_rewrite_existing_rows(
    spark, warehouse, step, policy, written, new_rows
):
    """A load writes only the incoming rows, the replaced keys and, if incremental, the per-key actions."""
    run(
        warehouse,
        loads.merge_load,
        spark.range(20_000).selectExpr("string(id) AS k", "'old' AS v"),
        ["k"],
        "skip",
    )
    changes_df = spark.range(19_950, 20_050).selectExpr("string(id) AS k", "'new' AS v")
    initial_count = count_rows_on_disk(warehouse.location)
    reopened = Warehouse(spark, warehouse.location)
    with session_settings(spark, NO_BROADCAST_CONF):
        with capture_write_scans("t_bucketed") as scans:
            run(reopened, step, changes_df, ["k"], *policy)
        scans += collect_scans(
            KeyedTable("t", ["k"]).rows_with(reopened.current(), changes_df),
            "t_bucketed",
        )
        assert scans and all(scan.up_to_join[-1] == "SortMergeJoin" for scan in scans)
        assert not any(
            "Exchange" in scan.up_to_join
            for scan in scans + collect_scans(reopened.read("t"), "t_bucketed")
        )
    assert count_rows_on_disk(warehouse.location) - initial_count == written
    assert reopened.read("t").filter("v = 'new'").count() == new_rows
    assert not spark.catalog.listTables(pattern="rowferry*")


@pytest.mark.parametrize("partitions", ["8", "3"])
def test_full_snapshot_comparison_does_not_shuffle_existing_rows(
    spark, warehouse, partitions
):
    def make_snapshot(num_rows, num_changed):
        return spark.range(num_rows).selectExpr(
            "id DIV 10 AS k", "id % 10 AS n", f"id < {num_changed} AS v"
        )

    keys = ["k", "n"]
    run(warehouse, loads.incremental_load, make_snapshot(5000, 0), keys)
    run(warehouse, loads.incremental_load, make_snapshot(5010, 20), keys)
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": partitions}
    ):
        source_df = make_snapshot(5015, 50)
        tables = Warehouse(spark, warehouse.location).current()
        actions_df = classify_key_actions(
            KeyedTable("t", keys).pieces_with(tables, source_df), source_df, keys
        )
        (scan,) = collect_scans(actions_df, "t_bucketed")
        assert not any("Exchange" in name for name in scan.above)
    assert to_multiset(actions_df.groupBy("action").count()) == to_multiset(
        [("inserted", 5), ("updated", 30), ("unchanged", 4980)]
    )


def test_classifies_keys_split_across_target_dataframes(spark):
    schema = "k int, v string"
    first_target_df = table(
        spark, schema, [(1, "a"), (2, "a"), (3, None), (5, "a"), (None, "a")]
    )
    second_target_df = table(spark, schema, [(1, "b"), (2, "a")])
    source_df = table(
        spark, schema, [(1, "b"), (1, "a"), (2, "a"), (3, ""), (4, None), (None, "a")]
    )
    assert to_multiset(
        classify_key_actions([first_target_df, second_target_df], source_df, ["k"])
    ) == to_multiset(
        [
            (1, "unchanged", 2, 2),
            (2, "updated", 1, 2),
            (3, "updated", 1, 1),
            (4, "inserted", 1, 0),
        ]
    )


def test_successive_merges_match_in_memory_model(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed_tables, "_HARMLESS_ROWS", 10)
    rng = random.Random(1)
    schema = "`k {1}` int, load_no int"
    keys = ["k {1}", "load_no"]
    expected = [(key, 0) for key in [*range(40), *[7] * 30, None, None]]
    with warehouse.transaction() as txn:
        txn.append("t", table(spark, schema, expected))
        KeyedTable("t", keys[:1]).bucket(txn)
    assert to_multiset(warehouse.read("t_unbucketed").distinct()) == to_multiset(
        [(7, 0), (None, 0)]
    )

    for load_no, num_key_columns in enumerate([1, 1, 1, 1, 2, 1], start=1):
        rows = [(rng.choice([None, 1, 2, 7, 50]), load_no) for _ in range(4)]
        replaced_keys = {
            row[:num_key_columns] for row in rng.sample([*rows, *expected[-6:]], 3)
        }
        replaced_keys_df = table(
            spark, ", ".join(schema.split(", ")[:num_key_columns]), replaced_keys
        )
        with warehouse.transaction() as txn:
            KeyedTable("t", keys[:num_key_columns]).merge(
                txn, Merge(table(spark, schema, rows), replaced_keys_df)
            )
        expected = [
            row for row in expected if row[:num_key_columns] not in replaced_keys
        ] + rows
        assert to_multiset(warehouse.read("t")) == to_multiset(expected)

    run(warehouse, loads.full_load, table(spark, schema, [(1, 1)]))
    assert to_multiset(warehouse.read("t")) == to_multiset([(1, 1)]) and sorted(
        warehouse.current().tables
    ) == ["run_control", "t"]


def test_merge_rejects_internal_table_name_collision(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("t_added", spark.range(3))
    with pytest.raises(ValueError, match="t_added"):
        run(warehouse, loads.merge_load, spark.range(1), ["id"], "skip")
    assert warehouse.read("t_added").count() == 3


def test_repair_writes_only_mismatched_keys(spark, warehouse):
    source_df = spark.range(1000).selectExpr("nullif(id, 0) AS k", "id AS v")
    with warehouse.transaction() as txn:
        txn.append("t", source_df.selectExpr("k", "IF(v < 2, -1, v) AS v"))
    repairs_df = repair_table(warehouse, "t", source_df, ["k"], "r")
    assert to_multiset(repairs_df) == to_multiset(
        [(None, "replace", 1, 1), (1, "replace", 1, 1)]
    )
    assert (
        to_multiset(warehouse.read("t")) == to_multiset(source_df)
        and count_rows_on_disk(warehouse.location) == 1000 + 4 + 2 + 2
    )


def test_reload_does_not_read_or_rewrite_unaffected_partitions(spark, warehouse):
    def make_batches(run_no):
        return spark.range(60).selectExpr(
            "id DIV 10 AS batch_id", "id % 2 AS side", f"map('run', {run_no}) AS tags"
        )

    run(warehouse, loads.append_new_batches, make_batches(1), None)
    unaffected_files = {
        file: file.read_bytes()
        for file in Path(warehouse.location).glob("data/t/*/batch_id=[0-3]/*.parquet")
    }
    for file, content in unaffected_files.items():
        # Deliberately corrupt these files so that any read of them fails.
        file.write_bytes(bytes(len(content)))
    run(
        warehouse,
        loads.reload_batches,
        make_batches(2).filter("batch_id < 5"),
        3,
        "side = 1",
        run_id="again",
    )
    for file, content in unaffected_files.items():
        file.write_bytes(content)

    expected_df = (
        make_batches(1)
        .filter("batch_id <= 3 OR side = 0")
        .union(make_batches(2).filter("batch_id = 4 AND side = 1"))
    )
    assert unaffected_files and to_multiset(warehouse.read("t")) == to_multiset(
        expected_df
    )
    assert count_rows_on_disk(
        warehouse.location
    ) == 60 + 15 and "Join" not in get_final_plan(warehouse.read("t"))
    audit_df = get_successful_runs(warehouse, run_id="again").select(
        "rows_deleted", "rows_inserted", "highest_batch"
    )
    assert to_multiset(audit_df) == to_multiset([(10, 5, 4)])


def test_no_column_name_is_reserved(spark, warehouse):
    df = spark.range(3).selectExpr(
        "id AS _write_no", "id AS load_no", "map(id, id) AS copies"
    )
    run(warehouse, loads.full_load, df)
    run(warehouse, loads.merge_load, df, ["load_no"], "overwrite")
    assert warehouse.read("t").columns == df.columns and to_multiset(
        warehouse.read("t")
    ) == to_multiset(df)
