"""Queries that run the warehouse jobs' join, filter and window operators over full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators import grouping, joins, windows
from rowferry.operators.history import CLOSES_VERSION, OPENS_VERSION
from rowferry.operators.rows import get_top_rows
from rowferry.plans import filings
from rowferry.plans.changes import MEMBER_RECORD_KEY
from rowferry.plans.filings import (
    APPROVALS,
    ENTITIES,
    HEADERS,
    MEMBERS,
    SENDER_KEY,
    SUMMARIES,
)
from rowferry.queries.tables import open_dataset, read_table
from rowferry.sources.files import small_table
from rowferry.sources.scratch import stage


def top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 employee records by salary, with row numbers."""
    employees_df = read_table(spark, data_dir, "employee_source").select(
        "empno", "lastname", "salary"
    )
    order_by = [
        F.desc_nulls_last("salary"),
        F.asc_nulls_last("empno"),
        F.asc_nulls_last("lastname"),
    ]
    return get_top_rows(employees_df, 100, order_by)


def gate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict for each foreign entity change: whether it may open a version, or why not."""
    dataset = open_dataset(spark, data_dir)
    verdicts_df = filings.add_approval_verdict(
        dataset.read(ENTITIES).filter(filings.FOREIGN), dataset.read(APPROVALS)
    )
    return verdicts_df.select("seq_id", "body_id", "op_type", "doc_type", "verdict")


def join_blank_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join member rows to all their message headers, treating null and empty senders as equal."""
    dataset = open_dataset(spark, data_dir)
    joined_df = joins.join_blank_safe(
        dataset.read(MEMBERS), dataset.read(HEADERS), filings.MESSAGE_KEY, SENDER_KEY
    )
    return joined_df.select(
        "seq_id", "sender_id", "message_id", "report_period", "received_at"
    )


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's earliest record, with its rank within the report before deduplication."""
    members_df = read_table(spark, data_dir, MEMBERS).filter(OPENS_VERSION)
    df = members_df.select("seq_id", *MEMBER_RECORD_KEY, "member_name")
    ranked_df = windows.rank_within_group(
        df, MEMBER_RECORD_KEY[:-1], ["member_id"], into="member_rank"
    )
    return windows.keep_first_ranked(ranked_df, MEMBER_RECORD_KEY, ["seq_id"])


def distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate member amendments and deletes to one change per document."""
    df = joins.replace_nulls_with_blanks(
        read_table(spark, data_dir, MEMBERS).filter(CLOSES_VERSION), SENDER_KEY
    )
    change_key = [*filings.BODY_KEY, "doc_ref", "corr_doc_ref", "op_type"]
    return grouping.deduplicate_changes(df, change_key, sequence="seq_id")


def patch_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct ``res_country`` in the summaries using a lookup table of overrides per sender country."""
    corrections = [
        ("DE", "UK", "GB"),
        ("NL", "UK", "GB"),
        ("US", "UK", "GB"),
        ("DE", "GB", "SE"),
    ]
    patches_df = small_table(
        spark,
        "country string, res_country string, new_value string",
        (
            {"country": sender, "res_country": old, "new_value": new}
            for sender, old, new in corrections
        ),
    )
    summaries_df = read_table(spark, data_dir, SUMMARIES).selectExpr(
        "seq_id", "country", "res_country AS old_res_country", "res_country", "revenue"
    )
    return joins.patch_values(summaries_df, patches_df, "res_country")


def exclude_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out member rows with a placeholder tax ID or a blocklisted sender and issuer pair."""
    placeholders_df = small_table(
        spark, "tin string", [{"tin": "NOTIN"}, {"tin": "NO TIN"}]
    )
    blocklist_df = small_table(
        spark,
        "country string, issued_by string",
        [{"country": "DE", "issued_by": "BE"}, {"country": "US", "issued_by": "US"}],
    )
    members_df = read_table(spark, data_dir, MEMBERS).select(
        "seq_id", "country", "issued_by", "tin"
    )
    return joins.exclude_keys(
        joins.exclude_keys(members_df, placeholders_df), blocklist_df
    )


def latest_message_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message received from each sender in 2023."""
    headers_df = read_table(spark, data_dir, HEADERS).filter(
        "received_at >= TIMESTAMP_NTZ '2023-01-01' AND received_at < TIMESTAMP_NTZ '2024-01-01'"
    )
    messages_df = joins.replace_nulls_with_blanks(headers_df, SENDER_KEY).select(
        "country",
        "sender_id",
        "message_id",
        "message_ref",
        "report_period",
        "received_at",
    )
    return grouping.get_latest_per_key(
        messages_df, ["country", "sender_id"], ["received_at", "message_id"]
    )


def group_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member row with its filing group's row count and non-null tax ID count."""
    members_df = read_table(spark, data_dir, MEMBERS).select(
        "seq_id", "country", "entity_tin", "tin"
    )
    with_counts_df = windows.add_group_counts(
        members_df, ["country", "entity_tin"], "tin", into="filled_tins"
    )
    return with_counts_df.drop("tin")


def running_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals in arrival order: tax per entity and currency, and employees overall."""
    order_by = ["batch_id", "seq_id"]
    partition_by = ["entity_tin", "currency"]
    summaries_df = read_table(spark, data_dir, SUMMARIES)
    df = stage(
        summaries_df.select(
            *order_by, *partition_by, "tax_paid", "employees"
        ).distinct()
    ).rows
    df = windows.running_sum(df, "employees", order_by, into="running_employees")
    df = windows.running_sum(df, "tax_paid", order_by, partition_by, into="running_tax")
    return df.selectExpr(
        "seq_id",
        *partition_by,
        "CAST(running_tax AS DECIMAL(38, 2)) AS running_tax",
        "running_employees"
    )
