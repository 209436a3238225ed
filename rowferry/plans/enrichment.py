"""Identify the domestic companies in foreign reports and enrich them with register data."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.fragments import listed, in_list_sql
from rowferry.functions.identifiers import clean_identifier, identifier_to_number
from rowferry.functions.text import delete_characters
from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import (
    find_ambiguous_candidates,
    fill_from_sibling,
    lookup,
)
from rowferry.operators.merges import build_incremental_predicate, get_high_water_mark
from rowferry.operators.rows import union_tagged
from rowferry.plans.changes import NAME_PARENT_JOIN_KEY, MEMBER_SUMMARY_JOIN_KEY
from rowferry.plans.filings import (
    ENTITIES,
    FOREIGN,
    HOME_COUNTRY,
    MEMBERS,
    NAMES,
    IS_DATA_REPORT,
    SENDER_KEY,
    SUMMARIES,
    FilingSource,
    StagedFilings,
    get_first_listed_names,
)
from rowferry.plans.loads import reload_batches
from rowferry.plans.registers import REGISTER_COLUMNS, resolve_dossiers
from rowferry.plans.retried_tables import RetryTable
from rowferry.sources.layouts import BATCH_PARTITIONED_LAYOUT
from rowferry.sources.run_control import logged_job
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Transaction, Warehouse

HOME_ENTITIES = "home_entities"
ENRICHED_COMPANIES = "enriched_companies"
ENRICHED_ENTITIES = "enriched_entities"
COUNTRY_ERRORS = "member_country_errors"

# Placeholder values that senders use when a filer or member company has no tax ID.
FILER_ID_PLACEHOLDERS = ("NOTIN",)
MEMBER_ID_PLACEHOLDERS = ("NOTIN", "NO TIN")

_DOCUMENT_COLUMNS = ["country", "batch_id", "body_id", "doc_ref", "entity_tin"]
_FOREIGN_REPORTS = f"{FOREIGN} AND {IS_DATA_REPORT}"
_MISSING_DOSSIER = "dossier_no IS NULL AND tax_no IS NOT NULL"


def collect_home_entities(
    warehouse: Warehouse,
    filings: FilingSource,
    run_id: str,
    last_good_batch: int | None = None,
) -> None:
    """Reload the stored :func:`home_entities` for batches above ``last_good_batch``."""
    with logged_job(warehouse, run_id, "collect_home_entities", HOME_ENTITIES) as job:
        entities = home_entities(
            filings, filings.table(ENTITIES), filings.table(MEMBERS)
        )
        reload_batches(job, HOME_ENTITIES, entities, last_good_batch, scope=FOREIGN)


def enrich_from_registers(
    warehouse: Warehouse,
    filings: FilingSource,
    run_id: str,
    last_good_batch: int | None = None,
    *,
    registers: DataFrame,
    blocklist: Collection[int] = (),
) -> None:
    """Store the registered name and dossier of each member company with a numeric domestic tax ID.

    Every run also retries the lookup for stored companies that have no dossier yet. Tax numbers on
    the ``blocklist`` are stored but not looked up.
    """
    table = ENRICHED_COMPANIES
    company_key = ["body_id", "tax_no", "report_period"]
    tax_no = identifier_to_number(delete_characters(F.col("tin"), " .-"))
    with filings.job(
        warehouse, run_id, "enrich_from_registers", FOREIGN, last_good_batch
    ) as txn:
        existing = txn.read(table) if txn.exists(table) else None
        is_new = build_incremental_predicate(
            "batch_id", get_high_water_mark(existing, "batch_id", last_good_batch)
        )
        members = filings.documents(
            MEMBERS, f"{FOREIGN} AND issued_by = '{HOME_COUNTRY}' AND {is_new}"
        )
        with_tax_no = members.withColumn("tax_no", tax_no).filter("tax_no IS NOT NULL")
        new_companies = aggregate(with_tax_no, company_key, batch_id="min(batch_id)")
        if existing is not None:
            new_companies = lookup(
                new_companies, existing.select(*company_key), company_key, "anti"
            )
        _resolve_and_store(
            txn,
            RetryTable(table, _MISSING_DOSSIER),
            new_companies,
            registers,
            blocklist,
        )


def build_enriched_entities(
    warehouse: Warehouse,
    staging: StagedFilings,
    run_id: str,
    last_good_batch: int | None = None,
    *,
    registers: DataFrame,
    blocklist: Collection[int] = (),
) -> None:
    """Run the full enrichment in one commit: reload, collect entities, normalize tax IDs and look them up.

    Covers both filers and members of approved foreign reports, regardless of tax ID formatting.
    Rows that an aborted run left above ``last_good_batch`` are replaced, and older rows without a
    dossier are retried.
    """
    is_recent = build_incremental_predicate("batch_id", last_good_batch)
    approved = replace(
        staging, visible=f"({staging.visible}) AND {is_recent}", gated=True
    )
    with staging.job(
        warehouse, run_id, "build_enriched_entities", FOREIGN, last_good_batch
    ) as txn:
        enriched_table = RetryTable(
            ENRICHED_ENTITIES, _MISSING_DOSSIER, BATCH_PARTITIONED_LAYOUT
        )
        enriched_table.forget_above(txn, last_good_batch)
        entities = home_entities(
            approved,
            approved.documents(ENTITIES),
            approved.documents(MEMBERS),
            ["report_period"],
        )
        _resolve_and_store(
            txn, enriched_table, with_clean_ids(entities), registers, blocklist
        )


def fill_member_countries(
    warehouse: Warehouse, filings: FilingSource, run_id: str
) -> DataFrame:
    """Return members with any missing ``res_country`` filled from their summary, plus an ``outcome`` column.

    If duplicate summary records conflict, the candidates are stored in ``member_country_errors``.
    """
    lookup_args = (
        filings.table(SUMMARIES),
        MEMBER_SUMMARY_JOIN_KEY,
        "res_country",
        SENDER_KEY,
    )
    with logged_job(warehouse, run_id, "fill_member_countries", COUNTRY_ERRORS) as job:
        job.tables.replace(
            COUNTRY_ERRORS,
            find_ambiguous_candidates(filings.table(MEMBERS), *lookup_args),
        )
    return fill_from_sibling(filings.table(MEMBERS), *lookup_args)


def home_entities(
    filings: FilingSource,
    entities: DataFrame,
    members: DataFrame,
    extra_columns: Collection[str] = (),
) -> DataFrame:
    """Return the domestic filers (``origin`` RE) and member companies (CE) in foreign reports."""
    document_columns = [*_DOCUMENT_COLUMNS, *extra_columns]
    filers = entities.filter(
        f"{_FOREIGN_REPORTS} AND issued_by = '{HOME_COUNTRY}' AND NOT {in_list_sql('entity_tin', FILER_ID_PLACEHOLDERS)}"
    )
    named_filers = lookup(
        filers.select("seq_id", *document_columns).distinct(),
        get_first_listed_names(
            filings.table(NAMES), NAME_PARENT_JOIN_KEY, "entity_name"
        ),
        NAME_PARENT_JOIN_KEY,
    ).selectExpr(*document_columns, "entity_tin AS tin", "entity_name")

    report_key = ["batch_id", "body_id", "report_id"]
    home_reports = filings.table(SUMMARIES).filter(f"res_country = '{HOME_COUNTRY}'")
    members_with_tin = members.filter(
        f"{_FOREIGN_REPORTS} AND NOT {in_list_sql('tin', MEMBER_ID_PLACEHOLDERS)}"
    )
    with_report_country = lookup(
        members_with_tin,
        home_reports.selectExpr(*report_key, "res_country AS reported_on").distinct(),
        report_key,
    )
    companies = with_report_country.filter(
        f"'{HOME_COUNTRY}' IN (issued_by, nvl(res_country, reported_on))"
    ).selectExpr(*document_columns, "tin", "member_name AS entity_name")
    return union_tagged({"RE": named_filers, "CE": companies.distinct()}, "origin")


def with_clean_ids(rows: DataFrame) -> DataFrame:
    """Add ``tin_clean`` and ``tax_no``, derived from the raw ``tin`` and the sender's ``country``."""
    cleaned = rows.withColumn(
        "tin_clean", clean_identifier(F.col("tin"), F.col("country"))
    )
    return cleaned.withColumn("tax_no", identifier_to_number(F.col("tin_clean")))


def _resolve_and_store(
    txn: Transaction,
    table: RetryTable,
    rows: DataFrame,
    registers: DataFrame,
    blocklist: Collection[int],
) -> None:
    """Store new rows with their register data, and retry the lookup for stored rows without a dossier."""
    register_struct = f"struct({listed(REGISTER_COLUMNS)})"
    change_sql = "'inserted'"
    if txn.exists(table.name):
        retry_rows = table.waiting(txn).selectExpr(
            *rows.columns, f"{register_struct} AS stored"
        )
        rows = rows.unionByName(retry_rows, allowMissingColumns=True)
        change_sql = f"CASE WHEN stored IS NULL THEN 'inserted' WHEN stored != {register_struct} THEN 'updated' END"
    resolved = resolve_dossiers(stage(rows).rows, registers, blocklist)
    table.store(txn, resolved.selectExpr("*", f"{change_sql} AS change").drop("stored"))
