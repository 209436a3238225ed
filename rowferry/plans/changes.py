"""Apply staged inserts, amendments and deletes to the history tables.

Each run reads only the new batches and appends their versions as new partitions. It then matches its
corrections against the key columns of all versions, existing and new, and appends one narrow row to an
end-time table for each closed version. Incremental loads therefore produce the same history as a full
load, and stored versions are never read in full or rewritten. When the corrections are too large to
broadcast, they prefilter the versions, so shuffle size scales with the changes rather than the history.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from rowferry.operators.grouping import (
    aggregate,
    deduplicate_changes,
    get_first_per_key,
)
from rowferry.operators.history import (
    CLOSES_VERSION,
    OPENS_VERSION,
    cascade_close,
    close_corrected_versions,
    open_versions,
)
from rowferry.operators.joins import fill_from_sibling, lookup
from rowferry.operators.key_filters import prefilter_by_keys, build_duplicate_key_filter
from rowferry.operators.merges import build_incremental_predicate
from rowferry.operators.rows import union_tagged
from rowferry.operators.windows import rank_within_group
from rowferry.plans import filings
from rowferry.plans.filings import (
    ENTITIES,
    HEADERS,
    HISTORIES,
    HISTORY_TABLES,
    MEMBERS,
    NAMES,
    SENDER_KEY,
    SUMMARIES,
    WITHDRAWALS_TABLE,
    StagedFilings,
)
from rowferry.session import run_concurrently
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Transaction, Warehouse

MEMBER_RECORD_KEY = ["batch_id", "body_id", "report_id", "member_id"]
MEMBER_SUMMARY_JOIN_KEY = [*filings.BODY_KEY, "report_id", "doc_ref"]
NAME_PARENT_JOIN_KEY = ["batch_id", "body_id", "doc_ref", "entity_tin"]


@dataclass(frozen=True)
class StreamConfig:
    """Load rules for one message stream, expressed as SQL predicates on its rows.

    ``scopes`` maps each feed to the columns on which a correction must match the versions it closes.
    """

    job_name: str
    rows: str
    needs_approval: bool
    opens: str
    closes: str
    entity_opens: str
    scopes: Mapping[str, Sequence[str]]


FOREIGN_STREAM = StreamConfig(
    job_name="apply_foreign_changes",
    rows=filings.FOREIGN,
    needs_approval=True,
    opens=OPENS_VERSION,
    closes=CLOSES_VERSION,
    entity_opens=f"doc_type NOT IN ('{filings.RESEND}', '{filings.WITHDRAWAL}')",
    scopes={
        ENTITIES: ["entity_tin"],
        SUMMARIES: ["country", "sender_id"],
        MEMBERS: ["country", "sender_id"],
    },
)
DOMESTIC_STREAM = StreamConfig(
    job_name="apply_domestic_changes",
    rows=filings.DOMESTIC,
    needs_approval=False,
    opens="op_type = 'I'",
    closes="op_type = 'D'",
    entity_opens="true",
    scopes={ENTITIES: ["entity_tin"], SUMMARIES: ["entity_tin"]},
)


def apply_changes(
    warehouse: Warehouse,
    staging: StagedFilings,
    run_id: str,
    last_good_batch: int | None = None,
    *,
    stream: StreamConfig,
    feeds: Sequence[str] | None = None,
) -> None:
    """Load a stream's new headers and changes, and commit all of its tables in one transaction.

    ``feeds`` restricts the load to the given feeds; names can only be loaded together with entities.
    Each table loads the batches above both ``last_good_batch`` and its own high-water mark.
    """
    feeds = feeds or [*stream.scopes, NAMES]
    if not set(feeds) <= {*stream.scopes, NAMES} or (
        NAMES in feeds and ENTITIES not in feeds
    ):
        raise ValueError(f"{stream.job_name} cannot load {list(feeds)}")
    include_withdrawals = ENTITIES in feeds and stream.needs_approval
    table_names = [HISTORY_TABLES[feed] for feed in (HEADERS, *feeds)]
    table_names += [WITHDRAWALS_TABLE] if include_withdrawals else []

    with staging.job(
        warehouse, run_id, stream.job_name, stream.rows, last_good_batch
    ) as txn:
        high_water_marks = _get_high_water_marks(
            txn, table_names, stream, last_good_batch
        )
        min_high_water_mark = (
            None
            if None in high_water_marks.values()
            else min(high_water_marks.values())
        )
        batch_filter = f"({staging.visible}) AND {build_incremental_predicate('batch_id', min_high_water_mark)}"
        incremental_staging = replace(
            staging, visible=batch_filter, gated=stream.needs_approval
        )
        admissions = stage(incremental_staging.admissions(stream.rows))
        loader = _HistoryLoader(
            txn, incremental_staging, admissions.rows, stream, high_water_marks
        )
        steps = [
            partial(loader.feed, feed, NAMES in feeds)
            for feed in feeds
            if feed != NAMES
        ]
        steps += [
            loader.headers,
            *([loader.withdrawals] if include_withdrawals else []),
        ]
        run_concurrently(warehouse.spark, steps)


@dataclass(frozen=True)
class _HistoryLoader:
    """The load steps of one run. Each step writes to different tables, so they can run concurrently."""

    tables: Transaction
    staging: StagedFilings
    admissions: DataFrame
    stream: StreamConfig
    marks: Mapping[str, int | None]

    def headers(self) -> None:
        table = HISTORY_TABLES[HEADERS]
        self.tables.append(table, open_versions(self._new_rows(HEADERS, table)))

    def withdrawals(self) -> None:
        changes = self._changes(ENTITIES, WITHDRAWALS_TABLE)
        withdrawals = changes.filter(f"doc_type = '{filings.WITHDRAWAL}'")
        self.tables.append(WITHDRAWALS_TABLE, withdrawals.distinct())

    def feed(self, feed: str, include_names: bool) -> None:
        history = HISTORIES[feed]
        scope = self.stream.scopes[feed]
        changes = self._changes(feed, history.name)
        staged = self._new_rows(feed, history.name).filter(self.stream.opens)
        history.add_versions(
            self.tables, self._versions(feed, staged), made_from=staged
        )
        # Staging gives Spark the corrections' actual size, so it can broadcast them and avoid shuffling the history.
        columns = [*scope, "corr_doc_ref", "batch_id", "received_at"]
        corrections = stage(
            deduplicate_changes(changes.filter(self.stream.closes), columns, "seq_id")
        ).rows
        versions = history.versions(self.tables).filter(self.stream.rows)
        candidates = prefilter_by_keys(
            versions, corrections, {"doc_ref": "corr_doc_ref"}
        )
        blank_safe = [name for name in SENDER_KEY if name in scope]
        closed = history.end_if_open(
            self.tables,
            close_corrected_versions(candidates, corrections, scope, blank_safe),
        )
        if feed == ENTITIES and include_names:
            self._names(closed.rows)

    def _versions(self, feed: str, staged: DataFrame) -> DataFrame:
        filter_admitted = partial(filings.admit, admissions=self.admissions)
        if feed == MEMBERS:
            summaries = self._new_rows(SUMMARIES, HISTORY_TABLES[MEMBERS])
            # Records with a unique key need no deduplication, so they bypass the shuffle and sort.
            duplicate_filter = build_duplicate_key_filter(staged, MEMBER_RECORD_KEY)
            first_records = get_first_per_key(
                filter_admitted(duplicate_filter.passed(staged)),
                MEMBER_RECORD_KEY,
                ["seq_id"],
            )
            deduplicated = filter_admitted(
                duplicate_filter.stopped(staged)
            ).unionByName(first_records)
            join_keys = sorted(
                MEMBER_SUMMARY_JOIN_KEY, key=lambda name: name != "report_id"
            )
            filled = fill_from_sibling(
                deduplicated, summaries, join_keys, "res_country", SENDER_KEY
            )
            return open_versions(filled.drop("outcome"))
        rows = filter_admitted(staged)
        return open_versions(
            rows.filter(
                self.stream.entity_opens if feed == ENTITIES else "true"
            ).distinct()
        )

    def _names(self, newly_closed: DataFrame) -> None:
        """Load names, ranked within their parent entity document and sharing its validity period."""
        history = HISTORIES[NAMES]
        entity_history = HISTORIES[ENTITIES]
        is_new = build_incremental_predicate("batch_id", self.marks[history.name])
        parents = (
            entity_history.versions(self.tables)
            .filter(f"{self.stream.rows} AND {is_new}")
            .selectExpr(
                *NAME_PARENT_JOIN_KEY,
                "seq_id AS parent_seq_id",
                "country",
                "report_period",
                "valid_from",
            )
        )
        names = self._new_rows(NAMES, history.name).filter(self.stream.opens)
        ranked = rank_within_group(
            names.distinct(), NAME_PARENT_JOIN_KEY, ["name_no"], into="name_rank"
        )
        first_parents = get_first_per_key(
            parents, NAME_PARENT_JOIN_KEY, ["parent_seq_id"]
        )
        history.add_versions(
            self.tables,
            lookup(ranked, first_parents, NAME_PARENT_JOIN_KEY, "inner"),
            made_from=names,
        )

        # The parent of a new name may have been closed by an earlier run that did not load names.
        closed_parents = (
            entity_history.ends(self.tables)
            .filter(is_new)
            .union(newly_closed)
            .selectExpr("*", "false AS is_current")
        )
        children = history.versions(self.tables).filter(self.stream.rows)
        on = {"parent_seq_id": "seq_id", "batch_id": "batch_id"}
        history.end_if_open(
            self.tables,
            cascade_close(
                prefilter_by_keys(children, closed_parents, on), closed_parents, on
            ),
        )

    def _changes(self, feed: str, table: str) -> DataFrame:
        return filings.admit(self._new_rows(feed, table), self.admissions)

    def _new_rows(self, feed: str, table: str) -> DataFrame:
        rows = self.staging.table(feed).filter(
            build_incremental_predicate("batch_id", self.marks[table])
        )
        return rows if feed == NAMES else rows.filter(self.stream.rows)


def _get_high_water_marks(
    txn: Transaction,
    table_names: Sequence[str],
    stream: StreamConfig,
    last_good_batch: int | None,
) -> dict[str, int | None]:
    """Return each table's high-water mark for a stream, using a single query."""
    high_water_marks = dict.fromkeys(table_names, last_good_batch)
    predicate = (
        f"{stream.rows} AND {build_incremental_predicate('batch_id', last_good_batch)}"
    )
    batch_ids_by_table = {
        n: txn.read(n).filter(predicate).select("batch_id")
        for n in table_names
        if txn.exists(n)
    }
    if batch_ids_by_table:
        max_batch_ids = aggregate(
            union_tagged(batch_ids_by_table, "name"), ["name"], batch_id="max(batch_id)"
        )
        high_water_marks.update(max_batch_ids.collect())
    return high_water_marks
