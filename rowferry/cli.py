"""Command-line interface. Run with ``python -m rowferry <command>`` or through ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators import catalog
from rowferry.plans import conversion
from rowferry.plans.discovery import build_combined_catalog, validate_discovered
from rowferry.plans.filings import StagedFilings
from rowferry.plans.movement import MOVEMENT_MODES, move_schema
from rowferry.plans.nightly import get_finished_steps, run_nightly_pipeline
from rowferry.plans.target_schema import plan_target_schema
from rowferry.plans.validation import RunFolder
from rowferry.session import build_session
from rowferry.sources.files import FILE_FORMATS, ensure_min_partitions
from rowferry.sources.results import Run
from rowferry.sources.run_control import utc_now, get_successful_runs
from rowferry.sources.scratch import stage
from rowferry.sources.tables import FileSource
from rowferry.sources.warehouse import Warehouse
from rowferry.streaming.arrivals import read_file_stream
from rowferry.streaming.sync import continuous_sync

_MAX_DISPLAY_ROWS = 100
_CONVERSIONS = {
    "assess": conversion.assess_scripts,
    "scripts": conversion.convert_scripts,
    "procedures": conversion.convert_procedures,
    "formats": conversion.convert_formats,
    "review": conversion.review_procedures,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if it found differences or a table failed or was skipped."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowferry").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    return 0 if options.command(spark, options) else 1


def _run_catalog(spark: SparkSession, options: argparse.Namespace) -> bool:
    validator = RunFolder(spark, options.folder).validator
    columns_df = stage(build_combined_catalog(validator.source, validator.target)).rows
    drift_df = catalog.schema_drift(columns_df)
    for report_df in (
        catalog.inventory(columns_df),
        catalog.discover_tables(columns_df),
        drift_df,
    ):
        _show_report(report_df.drop("schema_name"))
    return drift_df.isEmpty()


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> bool:
    validator = RunFolder(spark, options.folder).validator
    column_dfs = (
        side.catalog_columns() for side in (validator.source, validator.target)
    )
    catalog_dfs = (
        df.withColumn("schema_name", F.lit(options.schema)) for df in column_dfs
    )
    output = Warehouse(spark, f"{options.folder}/plan")
    plan_df = plan_target_schema(
        *catalog_dfs, output, options.run_id, options.include, options.exclude
    )
    _show_report(plan_df.select("table_name", "action", "definitions"))
    return plan_df.filter("action != 'ready'").isEmpty()


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    run_folder = RunFolder(spark, options.folder)
    if not options.discover:
        return _is_accepted(run_folder.validate(options.run_id))
    run = run_folder.store.open_run(options.run_id)
    unmatched_df = validate_discovered(run_folder.validator, run).filter(
        "status IS NULL"
    )
    _show_report(unmatched_df.select("source_table", "target_table", "match_type"))
    return _is_accepted(run) and unmatched_df.filter("target_table IS NULL").isEmpty()


def _run_results(spark: SparkSession, options: argparse.Namespace) -> bool:
    run = RunFolder(spark, options.folder).store.finished_run(options.run_id)
    if options.pair:
        _show_report(run.details("samples", options.pair))
        _show_report(run.field_diffs(options.pair))
    return _is_accepted(run)


def _run_move(spark: SparkSession, options: argparse.Namespace) -> bool:
    validator = RunFolder(spark, options.folder).validator
    summary_df = move_schema(
        validator.source,
        validator.target,
        options.run_id,
        include=options.include,
        exclude=options.exclude,
        mode=options.mode,
        keys=options.keys,
        audit=(
            None
            if isinstance(validator.target, Warehouse)
            else Warehouse(spark, f"{options.folder}/audit")
        ),
    )
    _show_report(summary_df)
    return summary_df.filter("status = 'failed'").isEmpty()


def _run_sync(spark: SparkSession, options: argparse.Namespace) -> bool:
    changes_df = read_file_stream(
        spark, options.changes, options.schema, options.format
    )
    target = Warehouse(spark, options.warehouse)
    query = continuous_sync(
        changes_df, target, options.table, options.keys, options.sequence, options.every
    )
    query.awaitTermination()
    return True


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> bool:
    warehouse = Warehouse(spark, options.warehouse)
    staging = StagedFilings(FileSource(spark, options.staging))
    run_nightly_pipeline(
        warehouse, staging, options.run_id, blocklist=options.blocklist
    )
    _show_report(get_finished_steps(warehouse).orderBy("started_at", ascending=False))
    return True


def _run_convert(spark: SparkSession, options: argparse.Namespace) -> bool:
    scripts = (
        ensure_min_partitions(spark.read.parquet(options.scripts))
        if options.from_table
        else options.scripts
    )
    output = Warehouse(spark, options.output)
    applies_rules = options.what in ("scripts", "procedures")
    report_df = _CONVERSIONS[options.what](
        scripts, output, options.run_id, *([options.rules] if applies_rules else [])
    )
    _show_report(
        report_df.filter("needs_review").drop("converted_text")
        if "needs_review" in report_df.columns
        else report_df
    )
    _show_report(get_successful_runs(output, run_id=options.run_id))
    return True


def _is_accepted(run: Run) -> bool:
    _show_report(run.summaries().orderBy("status", "pair_name"))
    _show_report(run.skipped_pairs())
    _show_report(run.totals())
    return run.is_accepted()


def _show_report(report_df: DataFrame) -> None:
    report_df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowferry", description="Move warehouse data and check it."
    )
    subparsers = parser.add_subparsers(required=True)
    run_id_parser = argparse.ArgumentParser(add_help=False)
    run_id_parser.add_argument(
        "--run-id",
        default=f"run_{utc_now():%Y%m%d_%H%M%S}",
        help="repeat an id to resume a stopped run",
    )

    catalog_parser = subparsers.add_parser(
        "catalog", help="list both sides' columns, table pairs and drift"
    )
    catalog_parser.add_argument("folder", help="holds config.json")
    catalog_parser.set_defaults(command=_run_catalog)

    plan_parser = subparsers.add_parser(
        "plan",
        parents=[run_id_parser],
        help="find the tables that the target must create or alter",
    )
    plan_parser.add_argument("folder", help="holds config.json")
    plan_parser.add_argument(
        "--schema", required=True, help="the target schema to name in the statements"
    )
    plan_parser.add_argument("--include", nargs="*", default=[], metavar="COLUMN")
    plan_parser.add_argument("--exclude", nargs="*", default=[], metavar="COLUMN")
    plan_parser.set_defaults(command=_run_plan)

    validate_parser = subparsers.add_parser(
        "validate", parents=[run_id_parser], help="compare source and target"
    )
    validate_parser.add_argument(
        "folder", help="holds config.json and the manifest config.csv"
    )
    validate_parser.add_argument(
        "--discover", action="store_true", help="pair tables without a manifest"
    )
    validate_parser.set_defaults(command=_run_validate)

    results_parser = subparsers.add_parser(
        "results", help="show a finished validation run"
    )
    results_parser.add_argument("folder")
    results_parser.add_argument("--run-id", help="by default the newest")
    results_parser.add_argument(
        "--pair", help="also show this pair's sample rows and changed cells"
    )
    results_parser.set_defaults(command=_run_results)

    move_parser = subparsers.add_parser(
        "move", parents=[run_id_parser], help="load source tables into the target"
    )
    move_parser.add_argument("folder", help="holds config.json")
    move_parser.add_argument("--include", nargs="*", default=[], metavar="PATTERN")
    move_parser.add_argument("--exclude", nargs="*", default=[], metavar="PATTERN")
    move_parser.add_argument("--mode", choices=MOVEMENT_MODES, default="full")
    move_parser.add_argument(
        "--keys", type=json.loads, help='as in {"orders": ["order_id"]}'
    )
    move_parser.set_defaults(command=_run_move)

    sync_parser = subparsers.add_parser(
        "sync", help="keep a table in step with arriving change files"
    )
    sync_parser.add_argument("changes", help="folder in which the files arrive")
    sync_parser.add_argument("warehouse")
    sync_parser.add_argument("table")
    sync_parser.add_argument(
        "--schema", required=True, help="the files' columns, among them op_type"
    )
    sync_parser.add_argument("--keys", required=True, nargs="+")
    sync_parser.add_argument(
        "--sequence", default="seq_id", help="the column that orders changes"
    )
    sync_parser.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    sync_parser.add_argument(
        "--every", help='as in "1 minute"; by default stop when caught up'
    )
    sync_parser.set_defaults(command=_run_sync)

    nightly_parser = subparsers.add_parser(
        "nightly", parents=[run_id_parser], help="run the warehouse jobs"
    )
    nightly_parser.add_argument("staging", help="folder with the staged tables")
    nightly_parser.add_argument("warehouse")
    nightly_parser.add_argument(
        "--blocklist", nargs="*", type=int, default=[], metavar="TAX_NO"
    )
    nightly_parser.set_defaults(command=_run_nightly)

    convert_parser = subparsers.add_parser(
        "convert", parents=[run_id_parser], help="assess or convert SQL code"
    )
    convert_parser.add_argument("what", choices=_CONVERSIONS)
    convert_parser.add_argument("scripts", help="folder of script files")
    convert_parser.add_argument("output")
    convert_parser.add_argument(
        "--from-table", action="store_true", help="the scripts are a Parquet table"
    )
    convert_parser.add_argument(
        "--rules",
        nargs="+",
        default=["keywords"],
        help="rule files, or extras or keywords",
    )
    convert_parser.set_defaults(command=_run_convert)
    return parser
