"""Point-in-time lookups against the tax registers, and the address mart built from them.

A single extract contains four registers: ``PARTY`` maps a tax number to a name, ``LINK`` maps it to
a dossier, ``DOSSIER`` holds the dossier's name and team, and ``ADDRESS`` maps it to an address.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.addresses import address_key, split_location_code
from rowferry.functions.fragments import in_list_sql
from rowferry.functions.identifiers import identifier_to_number
from rowferry.operators import periods
from rowferry.operators.grouping import get_latest_per_key
from rowferry.operators.joins import enrich, lookup
from rowferry.plans.loads import full_load
from rowferry.sources.run_control import logged_job
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Warehouse

ADDRESS_MART = "address_mart"
REGISTER_COLUMNS = ["party_name", "dossier_no", "dossier_name", "team", "resolved_by"]
NOT_RETIRED_SENTINEL = datetime(9999, 12, 31)

_RECENCY_ORDER = ["valid_from", "record_id"]


def get_active_register(registers: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Select the record ID, validity period and given expressions from a register's non-retired rows."""
    active_df = periods.get_current_rows(registers, "retired_at", NOT_RETIRED_SENTINEL)
    return active_df.filter(f"kind = '{kind}'").selectExpr(
        "record_id", *periods.PERIOD_COLUMNS, *columns
    )


def resolve_dossiers(
    companies: DataFrame, registers: DataFrame, blocklist: Collection[int] = ()
) -> DataFrame:
    """Add the ``REGISTER_COLUMNS`` for each ``tax_no`` as of its ``report_period``.

    A named party with no dossier on that date falls back to its latest dossier, regardless of date.
    This happens when a company is dissolved during the reporting year.
    """
    as_of_col = "report_period"
    parties = get_active_register(
        registers, "PARTY", "tax_no", "true AS is_party", "name AS party_name"
    )
    links = get_active_register(registers, "LINK", "tax_no", "dossier_no")
    dossiers = get_active_register(
        registers, "DOSSIER", "dossier_no", "name AS dossier_name", "code AS team"
    )

    lookup_keys = (
        companies.filter(f"NOT {in_list_sql('tax_no', blocklist)}")
        .select("tax_no", as_of_col)
        .distinct()
    )
    with_parties = periods.temporal_lookup(
        lookup_keys, parties, ["tax_no"], as_of_col, _RECENCY_ORDER
    )
    no_dossier = "party_name IS NOT NULL AND dossier_no IS NULL"
    with_links = periods.lookup_with_fallback(
        with_parties,
        links,
        ["tax_no"],
        as_of_col,
        _RECENCY_ORDER,
        no_dossier,
        "is_undated",
    )
    matched_df = stage(with_links.filter("is_party").drop("is_party")).rows
    with_dossiers = periods.lookup_with_fallback(
        matched_df, dossiers, ["dossier_no"], as_of_col, _RECENCY_ORDER, "is_undated"
    )
    resolved_by = "IF(dossier_no IS NULL, 'none', IF(is_undated, 'fallback', 'dated')) AS resolved_by"
    return (
        lookup(companies, with_dossiers, ["tax_no", as_of_col])
        .selectExpr("*", resolved_by)
        .drop("is_undated")
    )


def lookup_sender_addresses(
    headers: DataFrame, registers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return all addresses registered to each message's sender on the last day of its reporting period."""
    senders = headers.select(
        "message_id",
        identifier_to_number(F.col("sender_id")).alias("tax_no"),
        "report_period",
    )
    registrations = get_active_register(
        registers, "ADDRESS", "tax_no", "code AS address_type", "address_id"
    )
    sender_addresses = periods.temporal_lookup(
        senders, registrations, ["tax_no"], "report_period"
    )
    return lookup(
        sender_addresses, addresses.select("address_id", "city"), ["address_id"]
    )


def find_register_errors(registers: DataFrame) -> DataFrame:
    """Find gaps, overlaps and invalid periods in the registers that require one valid row per key at a time."""
    active_df = periods.get_current_rows(registers, "retired_at", NOT_RETIRED_SENTINEL)
    keyed_df = active_df.filter("kind IN ('PARTY', 'LINK', 'DOSSIER')").selectExpr(
        "record_id",
        "kind",
        "IF(kind = 'DOSSIER', dossier_no, tax_no) AS owner_no",
        *periods.PERIOD_COLUMNS,
    )
    errors_df = periods.find_period_errors(
        keyed_df.filter("owner_no IS NOT NULL"), ["kind", "owner_no"], "record_id"
    )
    return errors_df.drop(*periods.PERIOD_COLUMNS)


def rebuild_address_mart(
    warehouse: Warehouse,
    registers: DataFrame,
    addresses: DataFrame,
    run_id: str,
    loaded_at: datetime,
) -> None:
    """Overwrite the mart with one row per active address registration, prepared for address matching."""
    with logged_job(warehouse, run_id, "rebuild_address_mart", ADDRESS_MART) as job:
        full_load(
            job, ADDRESS_MART, _build_address_mart(registers, addresses), loaded_at
        )


def _build_address_mart(registers: DataFrame, addresses: DataFrame) -> DataFrame:
    parties = get_active_register(registers, "PARTY", "tax_no", "name AS party_name")
    latest_names = get_latest_per_key(parties, ["tax_no"], _RECENCY_ORDER).select(
        "tax_no", "party_name"
    )
    registrations = get_active_register(
        registers, "ADDRESS", "tax_no", "code AS address_type", "address_id"
    )
    enriched_df = enrich(
        registrations, [(latest_names, ["tax_no"]), (addresses, ["address_id"])]
    )
    keyed_df = enriched_df.select(
        *("record_id", "tax_no", "party_name", "address_type", "valid_from"),
        *("address_id", "street", "city"),
        address_key(
            enriched_df.postcode, enriched_df.house_no, enriched_df.house_suffix
        ).alias("address_key"),
        split_location_code(
            enriched_df.location_code, enriched_df.postcode, enriched_df.city
        ).alias("location"),
    )
    return keyed_df.select("*", "location.*").drop("location")
