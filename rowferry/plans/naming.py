"""Assign each report a ``name_key`` that stays stable when the spelling of its entity's name changes.

After the first run, the jobs process only new reports, reports that are still unnamed, and related reports.
The rest of the history is scanned to find these, but is neither staged nor shuffled. Names are appended to
the entity history's narrow labels table, so its versions are never rewritten.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.operators.chains import fill_from_ancestors
from rowferry.operators.grouping import aggregate
from rowferry.operators.history import open_versions
from rowferry.operators.joins import replace_nulls_with_blanks, lookup
from rowferry.operators.key_filters import filter_matching_rows
from rowferry.operators.merges import build_incremental_predicate
from rowferry.operators.rows import union_distinct
from rowferry.operators.windows import disambiguate_names, inherit_name
from rowferry.plans.filings import (
    DOMESTIC,
    ENTITIES,
    FOREIGN,
    HISTORIES,
    NAME_COLUMNS,
    NAMES,
    NEW,
    IS_DATA_REPORT,
    SENDER_KEY,
    FilingSource,
    get_first_listed_names,
)
from rowferry.sources.run_control import logged_job
from rowferry.sources.scratch import StagedResult, stage
from rowferry.sources.warehouse import Transaction, Warehouse

FOREIGN_REPORTS = f"{FOREIGN} AND {IS_DATA_REPORT}"
DOMESTIC_REPORTS = f"{DOMESTIC} AND op_type = 'I'"
FILING_KEY = ["batch_id", "body_id", "entity_tin"]
UNNAMED_FOREIGN = "unnamed_foreign_reports"
UNNAMED_DOMESTIC = "unnamed_domestic_reports"

_ENTITY_HISTORY = HISTORIES[ENTITIES]
_DOCUMENT_COLUMNS = [
    "seq_id",
    "country",
    "sender_id",
    "doc_type",
    "doc_ref",
    "corr_doc_ref",
    "report_period",
    "valid_from",
]
_PARENT_LOOKUP_COLUMNS = ["entity_tin", "corr_doc_ref"]
_NAME_STRUCT = f"struct({', '.join(NAME_COLUMNS)})"


def name_foreign_reports(
    warehouse: Warehouse,
    filings: FilingSource,
    run_id: str,
    last_good_batch: int | None = None,
) -> None:
    """Write :func:`foreign_name_keys` to the entity history and refresh ``unnamed_foreign_reports``."""
    with filings.job(
        warehouse, run_id, "name_foreign_reports", FOREIGN, last_good_batch
    ) as tables:
        run = _NamingRun(tables, FOREIGN_REPORTS, UNNAMED_FOREIGN, last_good_batch)
        documents = run.documents(with_corrected=True)
        run.store(documents, foreign_name_keys(documents.rows, run.new_names(filings)))


def name_domestic_reports(
    warehouse: Warehouse,
    filings: FilingSource,
    run_id: str,
    last_good_batch: int | None = None,
) -> None:
    """Write :func:`assign_domestic_name_keys` results to the entity history and refresh ``unnamed_domestic_reports``."""
    with filings.job(
        warehouse, run_id, "name_domestic_reports", DOMESTIC, last_good_batch
    ) as tables:
        run = _NamingRun(tables, DOMESTIC_REPORTS, UNNAMED_DOMESTIC, last_good_batch)
        documents = run.documents(with_corrected=False)
        run.store(
            documents, assign_domestic_name_keys(documents.rows, run.new_names(filings))
        )


def register_reports(warehouse: Warehouse, documents: DataFrame, run_id: str) -> None:
    """Insert entity documents without names, so they can be named without running the full history load.

    If any belong to batches that were already named, the watermarks are rewound to reprocess those batches.
    """
    unnamed_df = documents.distinct()
    with logged_job(warehouse, run_id, "register_reports", _ENTITY_HISTORY.name) as job:
        if job.tables.exists(_ENTITY_HISTORY.name):
            existing_ids_df = _ENTITY_HISTORY.versions(job.tables).select("seq_id")
            unnamed_df = lookup(
                unnamed_df, existing_ids_df, ["seq_id"], "anti", unique=True
            )
        write_result = _ENTITY_HISTORY.add_versions(
            job.tables, open_versions(unnamed_df)
        )
        watermark_names = [
            name
            for name in (UNNAMED_FOREIGN, UNNAMED_DOMESTIC)
            if warehouse.note(name) is not None
        ]
        if watermark_names and write_result.metrics["row_count"]:
            min_batch_id = write_result.rows.selectExpr(
                "bigint(min(batch_id))"
            ).first()[0]
            job.tables.notes |= {
                name: min(warehouse.note(name), min_batch_id - 1)
                for name in watermark_names
            }


def foreign_name_keys(documents: DataFrame, names: DataFrame) -> DataFrame:
    """Return each document's ``seq_id``, ``own_name`` and ``name_key``, preserving existing keys.

    The first new report for an entity, name and period uses its own name as the key, suffixed with
    `` - n`` if n reports cover an earlier period of the same year. Every other document inherits the
    key of the document it corrects, through correction chains of any length.
    """
    disambiguated_df = disambiguate_names(
        _with_own_names(documents, names),
        eligible=f"doc_type = '{NEW}'",
        entity=["country", "entity_tin"],
        name="own_name",
        period="report_period",
        received="valid_from",
        into="first_key",
    )
    keyed_df = disambiguated_df.withColumn(
        "name_key", F.coalesce("name_key", "first_key")
    )
    linked_df = with_parents(keyed_df, documents).select(
        "seq_id", "parent_seq_id", *NAME_COLUMNS
    )
    return fill_from_ancestors(linked_df, "seq_id", "parent_seq_id", "name_key").drop(
        "parent_seq_id"
    )


def assign_domestic_name_keys(documents: DataFrame, names: DataFrame) -> DataFrame:
    """Populate each document's ``own_name`` and use the first one per entity and period as ``name_key``."""
    return inherit_name(
        _with_own_names(documents, names.filter("name IS NOT NULL")),
        by=["entity_tin", "report_period"],
        order=["batch_id", "valid_from", "body_id", "seq_id"],
        name="name_key",
        candidate="own_name",
    )


def with_parents(
    rows: DataFrame, documents: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``parent_seq_id``, the ``seq_id`` of the first document that each row corrects.

    The parent must match the row's country, sender and ``scope`` columns, and be in the same or an earlier batch.
    """
    match_cols = [*scope, "country", "sender_id"]
    document_key = [*match_cols, "doc_ref"]
    window_clause = f"OVER (PARTITION BY {', '.join(document_key)} ORDER BY batch_id)"
    candidates_df = aggregate(
        replace_nulls_with_blanks(documents, SENDER_KEY),
        [*document_key, "batch_id"],
        seq_id="min(seq_id)",
    ).selectExpr(
        *document_key,
        f"min(seq_id) {window_clause} AS parent_seq_id",
        "batch_id AS from_batch",
        f"lead(batch_id) {window_clause} AS until_batch",
    )
    return lookup(
        rows,
        candidates_df,
        dict(zip([*match_cols, "corr_doc_ref"], document_key)),
        blank_safe=SENDER_KEY,
        where="batch_id >= from_batch AND (until_batch IS NULL OR batch_id < until_batch)",
    ).drop("from_batch", "until_batch")


def _with_own_names(documents: DataFrame, names: DataFrame) -> DataFrame:
    joined_df = lookup(
        documents, get_first_listed_names(names, FILING_KEY, "first_name"), FILING_KEY
    )
    return joined_df.withColumn("own_name", F.coalesce("own_name", "first_name")).drop(
        "first_name"
    )


@dataclass(frozen=True)
class _NamingRun:
    """A single naming run over the stored versions matching the SQL predicate ``reports``.

    Reports that cannot be named are written to the ``unnamed`` table, and the highest batch seen is saved
    as a watermark in a warehouse note of the same name. The next run resumes from both.
    """

    tables: Transaction
    reports: str
    unnamed: str
    last_good_batch: int | None

    @cached_property
    def mark(self) -> int | None:
        """The watermark up to which every report is named or recorded as unnamed, or ``None`` if unknown."""
        watermarks = self.last_good_batch, self.tables.warehouse.note(self.unnamed)
        return None if None in watermarks else min(watermarks)

    def new_names(self, filings: FilingSource) -> DataFrame:
        """Return the names after the watermark, which earlier runs have not yet applied to their reports."""
        return filings.table(NAMES).filter(
            build_incremental_predicate("batch_id", self.mark)
        )

    def documents(self, with_corrected: bool) -> StagedResult:
        """Stage the new and unnamed reports, their entities' other reports and, optionally, the reports they correct."""
        if self.mark is None:
            documents_df = self.tables.read(_ENTITY_HISTORY.name).filter(self.reports)
        else:
            documents_df = _ENTITY_HISTORY.with_labels(
                self.tables, stage(self._related(with_corrected)).rows
            )
        return stage(
            documents_df.select(*FILING_KEY, *_DOCUMENT_COLUMNS, *NAME_COLUMNS),
            highest="bigint(max(batch_id))",
        )

    def store(self, documents: StagedResult, named_df: DataFrame) -> None:
        """Append newly assigned names, and save the unnamed reports and the watermark for the next run."""
        names_df = named_df.selectExpr("seq_id", f"{_NAME_STRUCT} AS new_names")
        changed_df = lookup(
            documents.rows,
            names_df,
            ["seq_id"],
            "inner",
            where=f"new_names != {_NAME_STRUCT}",
            unique=True,
        )
        labels_df = _ENTITY_HISTORY.add_labels(
            self.tables, changed_df.select("batch_id", "seq_id", "new_names.*")
        ).rows
        previously_unnamed_df = documents.rows.filter("name_key IS NULL").select(
            "batch_id", "seq_id", *_PARENT_LOOKUP_COLUMNS
        )
        self.tables.replace(
            self.unnamed,
            lookup(
                previously_unnamed_df,
                labels_df.filter("name_key IS NOT NULL"),
                ["seq_id"],
                "anti",
            ),
        )
        # Run control should count only changes to the history, so exclude the unnamed reports table.
        del self.tables.counts[self.unnamed]
        self.tables.notes[self.unnamed] = max(
            {self.mark, documents.metrics["highest"]} - {None}, default=None
        )

    def _related(self, with_corrected: bool) -> DataFrame:
        versions_df = (
            _ENTITY_HISTORY.versions(self.tables)
            .filter(self.reports)
            .select(*FILING_KEY, *_DOCUMENT_COLUMNS)
        )
        pending_dfs = [
            versions_df.filter(build_incremental_predicate("batch_id", self.mark)),
            self.tables.read(self.unnamed),
        ]
        lookup_keys_df = stage(
            union_distinct(pending_dfs, _PARENT_LOOKUP_COLUMNS).withColumnRenamed(
                "corr_doc_ref", "doc_ref"
            )
        ).rows
        join_keys = ["entity_tin", "doc_ref"] if with_corrected else ["entity_tin"]
        return union_distinct(
            [
                filter_matching_rows(versions_df, lookup_keys_df, [key])
                for key in join_keys
            ],
            versions_df.columns,
        )
