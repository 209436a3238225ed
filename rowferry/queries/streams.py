"""Streaming queries that process all available files of a table and then stop."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.history import END_COLUMNS
from rowferry.operators.pairs import align
from rowferry.plans.changes import FOREIGN_STREAM
from rowferry.plans.filings import FOREIGN, SENDER_KEY, SUMMARIES, StagedFilings, admit
from rowferry.queries.tables import (
    SCHEMAS,
    open_dataset,
    read_table,
    create_temp_warehouse,
)
from rowferry.sources.scratch import stage
from rowferry.streaming import intake, reconcile, sync
from rowferry.streaming.arrivals import read_file_stream
from rowferry.streaming.history import stream_history


def continuous_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the member change stream and return the resulting member companies."""
    warehouse = create_temp_warehouse(spark)
    key_columns = ["country", "entity_tin", "tin"]
    changes_df = _read_table_stream(spark, data_dir, "member_feed")
    sync.continuous_sync(
        changes_df, warehouse, "members", key_columns
    ).awaitTermination()
    members_df = sync.read_synced_table(warehouse, "members")
    return members_df.select(
        *key_columns, "seq_id", "batch_id", "issued_by", "member_name"
    )


def stream_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of approved foreign summaries from a stream and return it."""
    warehouse = create_temp_warehouse(spark)
    admissions_df = stage(
        StagedFilings(open_dataset(spark, data_dir), gated=True).admissions(FOREIGN)
    ).rows
    stream_history(
        _read_table_stream(spark, data_dir, SUMMARIES).filter(FOREIGN),
        warehouse,
        "summary_history",
        scope=FOREIGN_STREAM.scopes[SUMMARIES],
        blank_safe=SENDER_KEY,
        prepare=lambda batch_df: admit(batch_df, admissions_df),
    ).awaitTermination()
    return warehouse.read("summary_history").select(
        "seq_id", "doc_ref", "revenue", "valid_from", *END_COLUMNS
    )


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streamed employee records against the source and return counts per department."""
    warehouse = create_temp_warehouse(spark)
    source_df = read_table(spark, data_dir, "employee_source")
    pair = align(
        source_df, _read_table_stream(spark, data_dir, "employee_target"), ["empno"]
    )
    reconcile.stream_reconcile(
        pair, warehouse, "employees", ["workdept"]
    ).awaitTermination()
    return warehouse.read("employees_counts")


def stream_approval_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity changes released after both the change and its approval have arrived."""
    warehouse = create_temp_warehouse(spark)
    streams = (
        _read_table_stream(spark, data_dir, name)
        for name in ("entity_feed", "message_approvals")
    )
    intake.stream_approval_gate(*streams, warehouse).awaitTermination()
    released_df = warehouse.read(intake.RELEASED)
    return released_df.select(
        "seq_id", "country", "batch_id", "body_id", "op_type", "doc_ref"
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, corrections and late messages by week received and country."""
    warehouse = create_temp_warehouse(spark)
    headers_df = _read_table_stream(spark, data_dir, "message_headers")
    intake.stream_weekly_intake(
        headers_df, warehouse, late_after_days=8
    ).awaitTermination()
    return warehouse.read(intake.WEEKLY_INTAKE_TABLE)


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # Use a glob so that the path can match either a single file or a folder of files.
    return read_file_stream(spark, f"{data_dir}/{{{table}.parquet}}", SCHEMAS[table])
