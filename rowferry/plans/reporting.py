"""Filing reports: per-batch load audits, point-in-time totals, excluded rows and invalid corrections."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from rowferry.functions.fragments import explode_records_sql, literal
from rowferry.operators.grouping import aggregate
from rowferry.operators.history import (
    CLOSES_VERSION,
    OPENS_VERSION,
    add_first_corrections,
)
from rowferry.operators.joins import replace_nulls_with_blanks, join_blank_safe, lookup
from rowferry.plans.changes import StreamConfig
from rowferry.plans.filings import (
    APPROVALS,
    BODY_KEY,
    DOMESTIC,
    MESSAGE_KEY,
    RESEND,
    SENDER_KEY,
    FilingSource,
    StagedFilings,
    aggregate_approvals,
)
from rowferry.plans.loads import append_new_batches
from rowferry.sources.run_control import logged_job
from rowferry.sources.warehouse import Warehouse

LOAD_AUDIT = "load_audit"


def audit_history_load(
    warehouse: Warehouse,
    filings: FilingSource,
    run_id: str,
    *,
    stream: StreamConfig,
    feed: str,
) -> None:
    """Append the :func:`load_audit` result for each batch not yet in the audit table."""
    with logged_job(warehouse, run_id, "audit_history_load", LOAD_AUDIT) as job:
        audit = load_audit(
            filings.documents(feed, stream.rows), stream, stream.scopes[feed]
        )
        append_new_batches(job, LOAD_AUDIT, audit, last_good_batch=None)


def load_audit(
    changes: DataFrame, stream: StreamConfig, scope: Sequence[str]
) -> DataFrame:
    """Compute per-batch metrics: rows read, versions opened and closed, open rows and latest receipt time.

    Rather than replaying batches one by one, this matches each version to the batch that closes it,
    then computes running totals over one row per batch.
    """
    columns = [
        "seq_id",
        "batch_id",
        "op_type",
        "doc_ref",
        "corr_doc_ref",
        "received_at",
        *scope,
    ]
    changes = changes.select(*columns).distinct()
    blank_safe_keys = [name for name in SENDER_KEY if name in scope]
    with_corrections = add_first_corrections(
        changes, changes.filter(stream.closes), scope, blank_safe_keys
    )
    # Each row emits a read event in its own batch, and a close event in the batch that closes it, if any.
    read_event = {
        "batch_id": "batch_id",
        "read_at": "received_at",
        "opened": stream.opens,
    }
    close_event = {
        "batch_id": f"IF({stream.opens}, corrected_in, NULL)",
        "read_at": "NULL",
        "opened": "false",
    }
    events = with_corrections.selectExpr(explode_records_sql([read_event, close_event]))
    batch_metrics = aggregate(
        events.filter("batch_id IS NOT NULL"),
        ["batch_id"],
        rows_read="count(read_at)",
        rows_inserted="count_if(opened)",
        rows_updated="count_if(read_at IS NULL)",
        latest="max(read_at)",
    )
    return batch_metrics.selectExpr(
        "*",
        "sum(rows_inserted - rows_updated) OVER (ORDER BY batch_id) AS open_rows",
        "max(latest) OVER (ORDER BY batch_id) AS latest_change_at",
    ).drop("latest")


def count_excluded_rows(staging: StagedFilings, feed: str) -> DataFrame:
    """Count the staged rows that history loads exclude, by country and ``reason``.

    Loads silently drop a row if its message has ``no_header``, or if it is foreign and its body
    has ``no_approval`` or is ``rejected``. All other rows are counted as ``admitted``.
    """
    bodies = aggregate(
        replace_nulls_with_blanks(staging.table(feed), SENDER_KEY),
        BODY_KEY,
        staged_rows="count(1)",
    )
    headers = replace(staging, gated=False).admissions()
    with_approvals = join_blank_safe(
        bodies, aggregate_approvals(staging.table(APPROVALS)), BODY_KEY, SENDER_KEY
    )
    classified_df = join_blank_safe(
        with_approvals, headers, MESSAGE_KEY, SENDER_KEY
    ).selectExpr(
        "*",
        f"""CASE WHEN message_id IS NULL THEN 'no_header'
                 WHEN is_approved OR {DOMESTIC} THEN 'admitted'
                 WHEN is_approved IS NULL THEN 'no_approval'
                 ELSE 'rejected' END AS reason""",
    )
    return aggregate(
        classified_df,
        ["country", "reason"],
        bodies="count(1)",
        staged_rows="sum(staged_rows)",
        latest_batch="max(batch_id)",
    )


def report_totals_as_of(
    summaries: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Compute totals by year and currency as of each timestamp, using only the data received by then.

    Corrections are aggregated to one row per corrected document, holding the latest correcting
    batch for each timestamp, so all timestamps share a single join.
    """
    measure_cols = ["revenue", "profit", "tax_paid"]
    as_of_filters = [f"received_at <= {literal(ts)}" for ts in timestamps]
    latest_corrections = aggregate(
        summaries.filter(CLOSES_VERSION),
        ["country", "entity_tin", "corr_doc_ref"],
        **{
            f"corrected{i}": f"max(batch_id) FILTER (WHERE {condition})"
            for i, condition in enumerate(as_of_filters)
        },
    )
    reports = summaries.filter(OPENS_VERSION).selectExpr(
        *(
            "seq_id",
            "country",
            "entity_tin",
            "doc_ref",
            "batch_id",
            "received_at",
            "currency",
        ),
        "year(report_period) AS report_year",
        *measure_cols,
    )
    join_keys = {
        "country": "country",
        "entity_tin": "entity_tin",
        "doc_ref": "corr_doc_ref",
    }
    snapshots_expr = explode_records_sql(
        {
            "as_of": literal(ts),
            "in_force": f"{condition} AND nvl(corrected{i} < batch_id, true)",
        }
        for i, (ts, condition) in enumerate(zip(timestamps, as_of_filters))
    )
    return aggregate(
        lookup(reports.distinct(), latest_corrections, join_keys)
        .selectExpr("*", snapshots_expr)
        .filter("in_force"),
        ["as_of", "report_year", "currency"],
        reports="count(1)",
        entities="count(DISTINCT entity_tin)",
        **{name: f"sum(CAST({name} AS DECIMAL(28, 2)))" for name in measure_cols},
    )


def find_invalid_corrections(feed: DataFrame) -> DataFrame:
    """Find corrections that a history load would miss or misapply, with the reason in ``fault``.

    A correction is invalid if it has ``no_reference``, references itself (``self``), has no target
    (``orphan``), precedes all its targets (``too_early``), or shares its target with another
    correction (``contested``).
    """
    documents = feed.select(
        "seq_id",
        "country",
        "entity_tin",
        "batch_id",
        "op_type",
        "doc_type",
        "doc_ref",
        "corr_doc_ref",
    )
    corrections = documents.filter(f"{CLOSES_VERSION} AND doc_type != '{RESEND}'")
    entity_keys = ["country", "entity_tin"]
    filed_docs = documents.filter(OPENS_VERSION).selectExpr(
        *entity_keys, "doc_ref AS corr_doc_ref", "batch_id AS filed_in"
    )
    correction_refs = corrections.selectExpr(
        *entity_keys, "corr_doc_ref", "doc_ref AS claimant"
    )
    targets = aggregate(
        filed_docs.unionByName(correction_refs, allowMissingColumns=True),
        [*entity_keys, "corr_doc_ref"],
        filed_in="min(filed_in)",
        is_contested="min(claimant) != max(claimant)",
    )
    joined_df = lookup(
        corrections, targets, [*entity_keys, "corr_doc_ref"], null_safe=["entity_tin"]
    )
    classified_df = joined_df.selectExpr(
        "seq_id",
        "doc_ref",
        "corr_doc_ref",
        """CASE WHEN nvl(corr_doc_ref, '') = '' THEN 'no_reference'
                WHEN corr_doc_ref = doc_ref THEN 'self'
                WHEN filed_in IS NULL THEN 'orphan'
                WHEN filed_in > batch_id THEN 'too_early'
                WHEN is_contested THEN 'contested' END AS fault""",
    )
    return classified_df.filter("fault IS NOT NULL").distinct()
