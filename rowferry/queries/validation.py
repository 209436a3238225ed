"""Queries that run validations, read stored results and repair the differences found."""

import json
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.diff import STATUSES, diff_tables
from rowferry.operators.grouping import aggregate
from rowferry.plans.repair import repair_table, trace_rekeyed_rows
from rowferry.plans.validation import (
    MANIFEST_FILE,
    SETTINGS_FILE,
    ValidationOptions,
    RunFolder,
    Validator,
    build_scoped_pair,
)
from rowferry.queries.tables import (
    RUN_ID,
    SCHEMAS,
    open_dataset,
    load_employee_pair,
    employees,
    create_temp_warehouse,
)
from rowferry.session import run_concurrently
from rowferry.sources.manifest import Comparison, render_manifest
from rowferry.sources.results import Run, RunStore
from rowferry.sources.scratch import create_scratch_folder

_EMPLOYEE_COMPARISON = Comparison(
    "employee_source", "employee_source", "employee_target", ["empno"]
)
_ADDRESS_COMPARISON = Comparison("addresses", "addresses", "addresses", ["address_id"])


def validate_table_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the employee tables, store the run and return its summary. Errors are raised."""
    run = _validate_in_run_folder(
        spark, data_dir, [_EMPLOYEE_COMPARISON], keep_going=False
    )
    return run.summaries().selectExpr(
        "source_rows",
        "target_rows",
        "abs(source_rows - target_rows) AS row_gap",
        *STATUSES,
        "status = 'different' AS has_differences",
        "checksum_match",
    )


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a manifest of keyed, keyless and unreadable pairs, returning one summary row per pair."""
    comparisons = [
        Comparison("staff", "employee_source", "employee_target"),
        Comparison(
            "pay", "employee_source", "employee_target", [], ["salary", "bonus", "comm"]
        ),
        Comparison(
            "bodies",
            "message_approvals",
            "entity_feed",
            ["body_id"],
            ["entity_tin", "batch_id"],
        ),
        Comparison(
            "reports", "summary_feed", "member_feed", [], ["report_id", "res_country"]
        ),
        Comparison("self", "addresses", "addresses", ["address_id"]),
        Comparison("lost", "addresses", "lost_addresses"),
    ]
    run = _validate_in_run_folder(spark, data_dir, comparisons, default_keys=["empno"])
    return run.summaries().select(
        "pair_name", "status", "source_rows", "target_rows", *STATUSES, "self_compared"
    )


def validate_scoped_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay and department differences for employees hired since 2010."""
    comparison = replace(
        _EMPLOYEE_COMPARISON,
        key_fields=["EMPNO"],
        predicate="WHERE hiredate >= DATE '2010-01-01'",
        include_fields=" SALARY, bonus,Comm ,workdept,job".split(","),
        exclude_fields=["JOB"],
    )
    return diff_tables(
        build_scoped_pair(*employees(spark, data_dir), comparison)
    ).selectExpr(
        "diff_status AS status",
        "empno",
        "array_join(changed_fields, ',') AS changed_fields",
    )


def validation_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate three table pairs, store the run and return its totals."""
    body_comparison = Comparison(
        "bodies", "message_approvals", "entity_feed", ["body_id"], ["entity_tin"]
    )
    validator, store = _create_validator_and_store(spark, data_dir)
    run = validator.validate_schema(
        [_EMPLOYEE_COMPARISON, body_comparison, _ADDRESS_COMPARISON],
        store.open_run(RUN_ID),
    )
    return run.totals().drop("tables_with_errors")


def latest_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee differences per key from the latest completed run, ignoring a newer incomplete run."""
    validator, store = _create_validator_and_store(spark, data_dir)
    salary_comparison = replace(_EMPLOYEE_COMPARISON, include_fields=["salary"])
    run_concurrently(
        spark,
        [
            lambda: validator.validate_schema(
                [_ADDRESS_COMPARISON, salary_comparison], store.open_run("run_20250101")
            ),
            lambda: validator.validate_schema(
                [_ADDRESS_COMPARISON, _EMPLOYEE_COMPARISON],
                store.open_run("run_20250102"),
            ),
            lambda: validator.compare_pairs(
                [_ADDRESS_COMPARISON, _EMPLOYEE_COMPARISON],
                store.open_run("run_20250103"),
            ),
        ],
    )
    diff_df = store.latest_results(_EMPLOYEE_COMPARISON.pair_name).selectExpr(
        "diff_run_id AS run_id",
        f"'{_EMPLOYEE_COMPARISON.source_table}' AS table_name",
        "diff_status AS status",
        "empno",
        "diff_count",
    )
    return aggregate(diff_df, diff_df.columns[:-1], differences="sum(diff_count)")


def repair_and_revalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a stored copy of the target employee table and return the action taken for each key."""
    source_df, target_df = employees(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    with warehouse.transaction() as txn:
        txn.append("employees", target_df)
    return repair_table(warehouse, "employees", source_df, ["empno"], RUN_ID)


def match_rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each target employee to the most likely source row without using the employee number.

    Employee numbers ending in 7 are held out from training to evaluate accuracy.
    """
    pair = load_employee_pair(spark, data_dir)
    matches_df = trace_rekeyed_rows(
        create_temp_warehouse(spark), pair, "endswith(key, '7')", RUN_ID
    )
    return matches_df.toDF("target_empno", "source_empno", "score")


def _validate_in_run_folder(
    spark: SparkSession,
    data_dir: str,
    comparisons: Iterable[Comparison],
    **options: object,
) -> Run:
    folder = create_scratch_folder(spark, "validation")
    connection = {"path": str(data_dir), "tables": SCHEMAS}
    settings = {
        "source_connection": connection,
        "target_connection": connection,
        "options": options,
    }
    folder.write_text(SETTINGS_FILE, json.dumps(settings))
    folder.write_text(MANIFEST_FILE, render_manifest(comparisons))
    return RunFolder(spark, folder.path).validate(RUN_ID)


def _create_validator_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[Validator, RunStore]:
    dataset = open_dataset(spark, data_dir)
    store = RunStore(spark, create_scratch_folder(spark, "runs").path)
    return Validator(dataset, dataset, ValidationOptions(keep_going=False)), store
