"""Queries that enrich domestic companies in foreign reports with tax register data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowferry.plans import enrichment, registers
from rowferry.plans.filings import DOMESTIC
from rowferry.queries.tables import (
    RUN_ID,
    open_dataset,
    read_table,
    create_temp_warehouse,
    staging,
)


def build_enriched_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich domestic filers and members in approved foreign reports with cleaned tax IDs and dossiers."""
    warehouse = create_temp_warehouse(spark)
    staging_area = staging(spark, data_dir)
    registers_df = staging_area.source.read("tax_registers")
    enrichment.build_enriched_entities(
        warehouse, staging_area, RUN_ID, registers=registers_df
    )
    return warehouse.read(enrichment.ENRICHED_ENTITIES)


def collect_home_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the domestic filers and member companies listed in foreign reports into one table."""
    warehouse = create_temp_warehouse(spark)
    enrichment.collect_home_entities(warehouse, staging(spark, data_dir), RUN_ID)
    return warehouse.read(enrichment.HOME_ENTITIES)


def clean_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw member tax IDs per country, with the cleaned ID and parsed tax number."""
    members_df = read_table(spark, data_dir, "member_feed").filter("tin IS NOT NULL")
    return enrichment.with_clean_ids(members_df.select("country", "tin").distinct())


def enrich_from_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each reported domestic company's registered name and dossier as of the report period."""
    warehouse = create_temp_warehouse(spark)
    staging_area = staging(spark, data_dir)
    registers_df = staging_area.source.read("tax_registers")
    enrichment.enrich_from_registers(
        warehouse, staging_area, RUN_ID, registers=registers_df
    )
    return warehouse.read(enrichment.ENRICHED_COMPANIES).drop("batch_id")


def fill_member_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each member's missing country from its summary when the match is unambiguous."""
    filled_df = enrichment.fill_member_countries(
        create_temp_warehouse(spark), staging(spark, data_dir), RUN_ID
    )
    return filled_df.select("seq_id", "report_id", "res_country", "outcome")


def rebuild_address_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active address registrations with party name, match key and location codes."""
    warehouse = create_temp_warehouse(spark)
    dataset = open_dataset(spark, data_dir)
    registers_df = dataset.read("tax_registers")
    addresses_df = dataset.read("addresses")
    registers.rebuild_address_mart(
        warehouse, registers_df, addresses_df, RUN_ID, datetime(2025, 1, 1)
    )
    return warehouse.read(registers.ADDRESS_MART)


def temporal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each domestic sender's registered addresses as of the last day of its report period."""
    dataset = open_dataset(spark, data_dir)
    headers_df = dataset.read("message_headers").filter(DOMESTIC)
    return registers.lookup_sender_addresses(
        headers_df, dataset.read("tax_registers"), dataset.read("addresses")
    )


def register_period_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and invalid periods in the party, link and dossier registers."""
    return registers.find_register_errors(read_table(spark, data_dir, "tax_registers"))
