"""Discover the table pairs to compare from the source and target catalogs when no manifest exists."""

import logging

from pyspark.sql import DataFrame

from rowferry.functions.fragments import literal
from rowferry.operators.catalog import discover_tables
from rowferry.operators.joins import lookup
from rowferry.operators.keys import LIKELY_KEY_NAME_PARTS
from rowferry.operators.rows import union_tagged
from rowferry.plans.validation import Validator
from rowferry.sources.manifest import (
    Comparison,
    build_manifest_from_catalog,
    render_manifest,
    read_comparison_specs,
    write_manifest,
)
from rowferry.sources.results import Run
from rowferry.sources.run_control import utc_now
from rowferry.sources.tables import Source
from rowferry.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

MATCHES = "table_matches"
MATCH_TOTALS = "table_match_totals"
INCOMPLETE_PAIRS = "incomplete_pairs"

_TOTALS = {
    "source_tables": "count(source_table)",
    "target_tables": "count(target_table)",
    "pairs": "count(source_table, target_table)",
    "source_only": "count_if(match_type = 'source_only')",
    "target_only": "count_if(match_type = 'target_only')",
}


def build_combined_catalog(
    source: Source, target: Source, schema_name: str = "main"
) -> DataFrame:
    """Union the source and target column catalogs under one schema name so their tables can be matched."""
    catalog = union_tagged(
        {"source": source.catalog_columns(), "target": target.catalog_columns()}, "side"
    )
    return catalog.selectExpr("*", f"{literal(schema_name)} AS schema_name")


def discover_schema(catalog: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store and return the table pairs with suggested keys, plus unmatched tables, for manual review."""
    with warehouse.transaction() as txn:
        return _store_matches(txn, discover_tables(catalog))


def draft_manifest(catalog: DataFrame, path: str, warehouse: Warehouse) -> DataFrame:
    """Write a manifest for the whole catalog and return the valid table pairs read back from it.

    Unmatched tables are stored in ``incomplete_pairs``.
    """
    write_manifest(build_manifest_from_catalog(catalog), path)
    specs = read_comparison_specs(warehouse.spark, path)
    with warehouse.transaction() as txn:
        incomplete = specs.filter("problem IS NOT NULL").select(
            "pair_name", "source_table", "target_table", "problem"
        )
        incomplete_count = txn.replace(INCOMPLETE_PAIRS, incomplete).metrics[
            "row_count"
        ]
    log.info("%s tables in the manifest have no partner", incomplete_count)
    return specs.filter("problem IS NULL").drop("problem")


def validate_discovered(validator: Validator, run: Run) -> DataFrame:
    """Match source and target tables by name, infer a key for each pair and validate the pairs.

    The generated manifest is written to the run's folder so it can be edited and reused. Returns
    one row per pair or unmatched table.
    """
    discovered = discover_tables(
        build_combined_catalog(validator.source, validator.target),
        LIKELY_KEY_NAME_PARTS,
        1,
    )
    with run.warehouse.transaction() as txn:
        matches = _store_matches(txn, discovered)
    comparisons = [
        Comparison(
            row.source_table, row.source_table, row.target_table, row.suggested_keys
        )
        for row in matches.filter("suggested_keys IS NOT NULL").collect()
    ]
    run.warehouse.folder.write_text(
        f"manifest-{utc_now():%Y%m%d-%H%M%S-%f}.csv", render_manifest(comparisons)
    )
    summaries = validator.validate_schema(comparisons, run).summaries()
    return lookup(
        matches.drop("suggested_keys"), summaries, ["source_table", "target_table"]
    )


def _store_matches(txn: Transaction, matches: DataFrame) -> DataFrame:
    written = txn.replace(MATCHES, matches, **_TOTALS)
    totals = {name: written.metrics[name] for name in _TOTALS}
    txn.log(MATCH_TOTALS, ", ".join(f"{name} bigint" for name in totals), totals)
    log.info("matched tables: %s", totals)
    return written.rows
