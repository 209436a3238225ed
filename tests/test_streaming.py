"""Test that streaming results match batch results despite out-of-order data, restarts and replays."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowferry import cli
from rowferry.operators.pairs import align
from rowferry.plans.filings import FOREIGN, SENDER_KEY, StagedFilings, admit
from rowferry.queries import streams_sql
from rowferry.queries.tables import SCHEMAS, open_dataset, read_table
from rowferry.sources.warehouse import Warehouse
from rowferry.streaming import intake, reconcile, sync
from rowferry.streaming.arrivals import read_file_stream
from rowferry.streaming.history import stream_history
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    count_rows_on_disk,
    collect_scans,
    table,
)


class _FailAfterCommit(Warehouse):
    """A warehouse that fails after committing its tables but before Spark commits the micro-batch."""

    @contextmanager
    def transaction(self):
        with super().transaction() as txn:
            yield txn
        raise ConnectionError("stopped for the test")


@pytest.fixture
def stream(spark, odd_dir, tmp_path, warehouse):
    """Return a function that streams tables in three out-of-order chunks, failing and restarting after the first."""

    def run_stream(start_query, *table_names):
        def write_chunk(chunk_index):
            for name in table_names:
                arrow_table = pq.read_table(Path(odd_dir, f"{name}.parquet"))
                chunk_size = len(arrow_table) // 3 + 1
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table.slice(chunk_index * chunk_size, chunk_size),
                    tmp_path / name / f"{chunk_index}.parquet",
                )

        def process_available_files(warehouse_cls):
            streams = [
                read_file_stream(
                    spark, str(tmp_path / n), SCHEMAS[n], files_per_arrival=1
                )
                for n in table_names
            ]
            start_query(
                *streams, warehouse_cls(spark, warehouse.location)
            ).awaitTermination()

        write_chunk(2)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            process_available_files(_FailAfterCommit)
        write_chunk(0)
        write_chunk(1)
        process_available_files(Warehouse)

    return run_stream


def test_sync(stream, warehouse, odd_dir):
    keys = ["country", "entity_tin", "tin"]
    stream(
        lambda changes_df, target: sync.continuous_sync(changes_df, target, "t", keys),
        "member_feed",
    )
    assert_matches_sql(
        sync.read_synced_table(warehouse, "t"), odd_dir, streams_sql.CONTINUOUS_SYNC
    )
    quarantine_sql = (
        "FROM member_feed WHERE entity_tin IS NULL OR tin IS NULL OR op_type = 'X'"
    )
    assert_matches_sql(warehouse.read("t_quarantine"), odd_dir, quarantine_sql)


def test_late_change_does_not_undo_delete(tmp_path, warehouse):
    (tmp_path / "in").mkdir()
    command = [
        "sync",
        str(tmp_path / "in"),
        warehouse.location,
        "t",
        "--keys",
        "k",
        "--format",
        "csv",
    ]
    for i, lines in enumerate(["a,5,D\nb,1,I", "a,2,I\nb,3,A"]):
        (tmp_path / f"in/{i}.csv").write_text(f"k,seq_id,op_type\n{lines}\n")
        assert (
            cli.main([*command, "--schema", "k string, seq_id int, op_type string"])
            == 0
        )
    assert to_multiset(sync.read_synced_table(warehouse, "t")) == to_multiset(
        [("b", 3, "A")]
    )


def test_small_micro_batch_writes_only_incoming_rows(spark, tmp_path, warehouse):
    def sync_batch(keys_df, seq_id):
        changes_df = keys_df.selectExpr(
            "id", f"{seq_id} AS seq_id", f"IF({seq_id} = 2, 'D', 'I') AS op_type"
        )
        changes_df.write.parquet(str(tmp_path / "in"), mode="append")
        stream_df = read_file_stream(spark, str(tmp_path / "in"), changes_df.schema)
        sync.continuous_sync(stream_df, warehouse, "t", ["id"]).awaitTermination()
        return count_rows_on_disk(warehouse.location)

    assert sync_batch(spark.range(200_000), 0) == 200_000
    assert sync_batch(spark.range(0, 200_000, 2000), 2) == 200_100
    assert sync_batch(spark.range(0, 100_000, 1000), 1) == 200_200
    assert to_multiset(
        sync.read_synced_table(warehouse, "t").groupBy("seq_id").count()
    ) == to_multiset([(0, 199_850), (1, 50)])


def test_merge_on_read_resolves_changes_with_one_full_scan_of_base_rows(
    spark, tmp_path, warehouse
):
    schema = "k int, seq_id int, op_type string, rival string"
    base_rows = [
        (0, None, "I", "old"),
        *((key, 5, "I", "old") for key in range(1, 100)),
    ]
    latest_changes = [
        (0, 1, "A", "numbered"),
        (1, 7, "A", "newest"),
        (100, 1, "I", "new"),
    ]
    stale_changes = [
        (1, 6, "A", "newer"),
        (2, 4, "A", "late"),
        (3, 5, "A", "tied"),
        (4, None, "D", "unnumbered"),
    ]
    for batch in (base_rows, latest_changes, [*stale_changes, (5, 6, "D", "gone")]):
        table(spark, schema, batch).write.parquet(str(tmp_path / "in"), mode="append")
        changes_df = read_file_stream(spark, str(tmp_path / "in"), schema)
        sync.continuous_sync(changes_df, warehouse, "t", ["k"]).awaitTermination()

    synced_df = sync.read_synced_table(warehouse, "t")
    assert to_multiset(synced_df) == to_multiset(
        [*latest_changes, *base_rows[2:5], *base_rows[6:]]
    )
    assert sorted(
        len(scan.columns) for scan in collect_scans(synced_df, "/data/t/")
    ) == [2, 4]


def test_sync_rejects_tables_built_with_different_checkpoint(spark, odd_dir, warehouse):
    with warehouse.transaction() as txn:
        txn.notes["stream/t"] = {"query_id": None, "arrival": 5}
    changes_df = read_file_stream(spark, f"{odd_dir}/member_*", SCHEMAS["member_feed"])
    with pytest.raises(
        StreamingQueryException, match="not the one its tables were built with"
    ):
        sync.continuous_sync(changes_df, warehouse, "t", ["tin"]).awaitTermination()


def test_history(spark, stream, warehouse, odd_dir):
    admissions = StagedFilings(open_dataset(spark, odd_dir), gated=True).admissions(
        FOREIGN
    )

    def start_query(changes_df, target):
        scope_columns = ["country", "sender_id"]
        return stream_history(
            changes_df,
            target,
            "t",
            scope_columns,
            SENDER_KEY,
            lambda df: admit(df, admissions),
        )

    stream(start_query, "summary_feed")
    assert_matches_sql(warehouse.read("t"), odd_dir, streams_sql.STREAM_SUMMARY_HISTORY)


def test_reconciliation(spark, stream, warehouse, odd_dir):
    def start_query(stream_df, target):
        pair = align(
            read_table(spark, odd_dir, "employee_source"), stream_df, ["empno"]
        )
        return reconcile.stream_reconcile(pair, target, "t", ["workdept"])

    stream(start_query, "employee_target")
    counts_df = warehouse.read("t_counts")
    assert_matches_sql(counts_df, odd_dir, streams_sql.STREAM_RECONCILE)
    difference_counts_df = (
        warehouse.read("t_differences").groupBy("workdept", "verdict").count()
    )
    assert to_multiset(difference_counts_df) == to_multiset(
        counts_df.filter("verdict != 'identical'")
    )


def test_approval_gate(stream, warehouse, odd_dir):
    stream(intake.stream_approval_gate, "entity_feed", "message_approvals")
    assert_matches_sql(
        warehouse.read(intake.RELEASED), odd_dir, streams_sql.STREAM_APPROVAL_GATE
    )
    unreleased_sql = f"SELECT seq_id FROM entity_feed EXCEPT SELECT seq_id FROM ({streams_sql.STREAM_APPROVAL_GATE})"
    assert_matches_sql(warehouse.read(intake.HELD), odd_dir, unreleased_sql)


def test_weekly_intake(stream, warehouse, odd_dir):
    stream(intake.stream_weekly_intake, "message_headers")
    assert_matches_sql(
        warehouse.read(intake.WEEKLY_INTAKE_TABLE),
        odd_dir,
        streams_sql.STREAM_LATE_MESSAGES,
    )
