"""Streaming jobs that release approved filings and count late-arriving ones."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import (
    replace_nulls_with_blanks,
    filter_by_value_range,
    join_blank_safe,
    filter_by_keys,
    exclude_existing_keys,
)
from rowferry.operators.rows import union_all
from rowferry.plans.filings import BODY_KEY, DOMESTIC, SENDER_KEY
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Transaction, Warehouse
from rowferry.streaming.arrivals import start_transactional_stream

RELEASED = "released_changes"
HELD = "held_changes"
APPROVED = "approved_bodies"
WEEKLY_INTAKE_TABLE = "weekly_intake"

_HELD_HISTORY_TABLE = f"{HELD}_ever"
_PENDING_CHANGES_SQL = "SELECT * FROM {held} held ANTI JOIN {released} released ON held.seq_id = released.seq_id"


def stream_approval_gate(
    changes: DataFrame,
    approvals: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each change to ``released_changes`` exactly once: immediately if domestic, otherwise on approval.

    Either side can be arbitrarily late, so no watermark could bound the state of a stream-stream
    join. Instead, held changes and ``approved_bodies`` are appended to warehouse tables, and a
    body's first approval releases its changes. The ``held_changes`` view shows those still pending.
    Each micro-batch reads only the files that overlap its ``batch_id`` and ``seq_id`` ranges.
    """
    approved_keys_df = replace_nulls_with_blanks(
        approvals.filter("process_flag = 'Y'"), SENDER_KEY
    ).select(*BODY_KEY)
    events_df = changes.selectExpr("struct(*) AS change").unionByName(
        approved_keys_df.selectExpr("struct(*) AS approval"), allowMissingColumns=True
    )

    def release_changes(txn: Transaction, batch_df: DataFrame) -> None:
        new_approvals_df = (
            batch_df.filter("approval IS NOT NULL").select("approval.*").distinct()
        )
        if txn.exists(APPROVED):
            existing_approvals_df = filter_by_value_range(
                txn.read(APPROVED), new_approvals_df, "batch_id"
            )
            new_approvals_df = exclude_existing_keys(
                new_approvals_df, existing_approvals_df, BODY_KEY
            )
        inserted_approvals = txn.append(APPROVED, new_approvals_df)
        incoming_df = batch_df.filter("change IS NOT NULL").select("change.*")
        new_changes_df = incoming_df.distinct()
        if txn.exists(RELEASED):
            seen_ids_df = union_all(
                txn.read(name).select("seq_id")
                for name in (RELEASED, _HELD_HISTORY_TABLE)
            )
            new_changes_df = exclude_existing_keys(
                new_changes_df,
                filter_by_value_range(seen_ids_df, incoming_df, "seq_id"),
                ["seq_id"],
            )
            held_df = filter_by_value_range(
                txn.read(_HELD_HISTORY_TABLE), inserted_approvals.rows, "batch_id"
            )
            txn.append(
                RELEASED,
                join_blank_safe(
                    held_df, inserted_approvals.rows, BODY_KEY, SENDER_KEY, "semi"
                ),
            )
        candidate_approvals_df = filter_by_value_range(
            txn.read(APPROVED), incoming_df, "batch_id"
        )
        approved_df = filter_by_keys(
            candidate_approvals_df, incoming_df, ["body_id"]
        ).selectExpr("*", "true AS _go")
        flagged_df = stage(
            join_blank_safe(new_changes_df, approved_df, BODY_KEY, SENDER_KEY)
        ).rows
        release_condition = f"(_go OR {DOMESTIC}) IS TRUE"
        txn.append(RELEASED, flagged_df.filter(release_condition).drop("_go"))
        txn.append(
            _HELD_HISTORY_TABLE,
            flagged_df.filter(f"NOT ({release_condition})").drop("_go"),
        )
        txn.create_view(
            HELD, _PENDING_CHANGES_SQL, held=_HELD_HISTORY_TABLE, released=RELEASED
        )

    return start_transactional_stream(
        events_df, warehouse, RELEASED, release_changes, every
    )


def stream_weekly_intake(
    headers: DataFrame,
    warehouse: Warehouse,
    late_after_days: int = 8,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``weekly_intake`` with counts of messages, corrections and late messages by week and country.

    No watermark is used, because it would drop the late messages this job needs to count. State is
    limited to one small row per week and country.
    """
    group_cols = ["week_start", "country"]
    weekly_counts_df = aggregate(
        headers.selectExpr("*", "trunc(date(received_at), 'week') AS week_start"),
        group_cols,
        messages="count(1)",
        corrections="count_if(message_type = 'CORRECTION')",
        late_messages=f"count_if(staged_at > received_at + INTERVAL {late_after_days} DAYS)",
        highest_batch="max(batch_id)",
    )

    def overwrite_weekly_intake(txn: Transaction, all_weeks_df: DataFrame) -> None:
        txn.replace(WEEKLY_INTAKE_TABLE, all_weeks_df)

    return start_transactional_stream(
        weekly_counts_df,
        warehouse,
        WEEKLY_INTAKE_TABLE,
        overwrite_weekly_intake,
        every,
        output_mode="complete",
    )
