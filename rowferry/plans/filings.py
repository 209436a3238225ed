"""Read company filings from staging or from the warehouse history tables.

Corporate groups file annual country-by-country reports. A message contains bodies, and each body is one
group's filing: an entity document with its names, and a summary per country with its member companies.
Domestic and foreign messages are separate streams, each with its own rules and watermark (last good batch).
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rowferry.operators.grouping import aggregate, get_first_per_key
from rowferry.operators.history import END_COLUMNS, OPENS_VERSION
from rowferry.operators.joins import replace_nulls_with_blanks, join_blank_safe
from rowferry.operators.merges import build_incremental_predicate
from rowferry.plans.history_tables import HistoryTable
from rowferry.session import meanwhile
from rowferry.sources.run_control import logged_job
from rowferry.sources.tables import Source
from rowferry.sources.warehouse import Transaction, Warehouse

HOME_COUNTRY = "NL"
DOMESTIC = f"country = '{HOME_COUNTRY}'"
FOREIGN = f"country != '{HOME_COUNTRY}'"

# Composite key: all four columns are needed to identify a message. A missing sender may be null or ''.
MESSAGE_KEY = ["message_ref", "sender_id", "country", "batch_id"]
BODY_KEY = [*MESSAGE_KEY, "body_id"]
SENDER_KEY = ["sender_id"]

# Document types defined by the reporting standard.
RESEND = "OECD0"
NEW = "OECD1"
CORRECTION = "OECD2"
WITHDRAWAL = "OECD3"
IS_DATA_REPORT = f"doc_type IN ('{NEW}', '{CORRECTION}')"

HEADERS = "message_headers"
APPROVALS = "message_approvals"
ENTITIES = "entity_feed"
NAMES = "entity_names"
SUMMARIES = "summary_feed"
MEMBERS = "member_feed"
HISTORY_TABLES = {
    HEADERS: "header_history",
    ENTITIES: "entity_history",
    NAMES: "name_history",
    SUMMARIES: "summary_history",
    MEMBERS: "member_history",
}
WITHDRAWALS_TABLE = "entity_withdrawals"
NAME_COLUMNS = ["own_name", "name_key"]
# Header versions are never closed, so their history is a single plain table.
HISTORIES = {
    feed: HistoryTable(
        HISTORY_TABLES[feed], labels=NAME_COLUMNS if feed == ENTITIES else ()
    )
    for feed in (ENTITIES, NAMES, SUMMARIES, MEMBERS)
}


class FilingSource(ABC):
    """Interface through which jobs read messages and documents."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the rows of the headers table, the names table or a feed."""

    @abstractmethod
    def documents(self, feed: str, condition: str = "true") -> DataFrame:
        """Return a feed's rows with their ``message_id``, ``report_period`` and ``received_at``."""

    @contextmanager
    def job(
        self,
        warehouse: Warehouse,
        run_id: str,
        job_name: str,
        stream: str,
        last_good_batch: int | None,
        table_name: str | None = None,
    ) -> Iterator[Transaction]:
        """Open a logged job that also records its stream's new message count and highest batch."""

        def compute_stream_metrics() -> dict[str, int | None]:
            is_new = build_incremental_predicate("batch_id", last_good_batch)
            agg_exprs = {
                "new_messages": f"count_if({is_new})",
                "highest_batch": "max(batch_id)",
            }
            return (
                aggregate(self.table(HEADERS).filter(stream), [], **agg_exprs)
                .first()
                .asDict()
            )

        with (
            logged_job(warehouse, run_id, job_name, table_name) as job,
            meanwhile(warehouse.spark, compute_stream_metrics) as metrics_future,
        ):
            yield job.tables
            job.facts.update(metrics_future.result())


@dataclass(frozen=True)
class StagedFilings(FilingSource):
    """Staging rows from the batches matching the ``visible`` predicate, including duplicates.

    If ``gated`` is set, only documents with an approved body are returned. Each table's files are
    listed once, so a batch that arrives mid-run is neither partially loaded nor logged as loaded.
    """

    source: Source
    visible: str = "true"
    gated: bool = False
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self.source.read(name))
        return self._opened[name].filter(self.visible)

    def documents(self, feed: str, condition: str = "true") -> DataFrame:
        return admit(self.table(feed).filter(condition), self.admissions())

    def admissions(self, stream: str = "true") -> DataFrame:
        """Return one row per message in a stream, or per approved body if gated, with its header columns.

        Duplicate messages are deduplicated by keeping the header with the lowest ``message_id``.
        """
        headers_df = self.table(HEADERS).filter(stream)
        headers_df = headers_df.select(
            *MESSAGE_KEY, "message_id", "report_period", "received_at"
        )
        messages_df = get_first_per_key(
            replace_nulls_with_blanks(headers_df, SENDER_KEY),
            MESSAGE_KEY,
            ["message_id"],
        )
        if not self.gated:
            return messages_df
        approved_df = (
            aggregate_approvals(self.table(APPROVALS))
            .filter("is_approved")
            .drop("is_approved")
        )
        return join_blank_safe(
            approved_df, messages_df, MESSAGE_KEY, SENDER_KEY, "inner"
        )


@dataclass(frozen=True)
class LoadedFilings(FilingSource):
    """Filings written by the history loads, for use by downstream jobs."""

    warehouse: Warehouse

    def table(self, name: str) -> DataFrame:
        versions_df = self.warehouse.read(HISTORY_TABLES[name])
        return versions_df.withColumnRenamed("valid_from", "received_at").drop(
            *END_COLUMNS, *NAME_COLUMNS
        )

    def documents(self, feed: str, condition: str = "true") -> DataFrame:
        df = self.table(feed)
        if feed == ENTITIES and WITHDRAWALS_TABLE in self.warehouse.tables():
            df = df.unionByName(self.warehouse.read(WITHDRAWALS_TABLE))
        return df.filter(condition)


def admit(rows: DataFrame, admissions: DataFrame) -> DataFrame:
    """Inner join feed rows to :meth:`StagedFilings.admissions`, adding their header columns."""
    # A sort-merge join is fastest when its first join key is numeric and has high cardinality.
    join_keys = (
        ["body_id", *MESSAGE_KEY] if "body_id" in admissions.columns else MESSAGE_KEY
    )
    return join_blank_safe(rows, admissions, join_keys, SENDER_KEY, "inner")


def aggregate_approvals(approvals_df: DataFrame) -> DataFrame:
    """Aggregate approvals to one row per body, with ``is_approved`` true if any ``process_flag`` is ``Y``."""
    return aggregate(
        replace_nulls_with_blanks(approvals_df, SENDER_KEY),
        BODY_KEY,
        is_approved="bool_or(process_flag <=> 'Y')",
    )


def add_approval_verdict(changes_df: DataFrame, approvals_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: ``pass`` if the change may open a version, otherwise the reason it may not."""
    joined_df = join_blank_safe(
        changes_df, aggregate_approvals(approvals_df), BODY_KEY, SENDER_KEY
    )
    return joined_df.selectExpr(
        "*",
        f"""CASE WHEN is_approved IS NULL THEN 'no_approval'
                 WHEN NOT is_approved THEN 'rejected'
                 WHEN doc_type = '{RESEND}' THEN 'resend'
                 WHEN doc_type = '{WITHDRAWAL}' THEN 'withdrawal'
                 WHEN {OPENS_VERSION} THEN 'pass'
                 ELSE 'other_op' END AS verdict""",
    ).drop("is_approved")


def get_first_listed_names(
    names_df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Return the name that the sender listed first for each key."""
    candidates_df = names_df.selectExpr(
        *keys, "name_no", "seq_id", f"name AS {output_col}"
    )
    return get_first_per_key(candidates_df, keys, ["name_no", "seq_id"]).drop(
        "name_no", "seq_id"
    )
