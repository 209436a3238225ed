"""Determine which tables must be created or altered in the target database before migrating data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from rowferry.functions.column_types import declared_type, standard_type
from rowferry.functions.fragments import in_list_sql
from rowferry.operators.catalog import TABLE, is_chosen_column
from rowferry.operators.grouping import aggregate, get_first_per_key
from rowferry.operators.joins import lookup
from rowferry.session import run_concurrently
from rowferry.sources.run_control import logged_job
from rowferry.sources.warehouse import Warehouse

TARGET_PLAN = "target_plan"
CREATE_STATEMENTS = "create_statements"
COLUMN_CHANGES = "column_changes"
TABLES_TO_REVIEW = "tables_to_review"

# Standard SQL reserved words that are commonly used as table or column names.
RESERVED_WORDS = """
    ALL AND ANY AS BETWEEN BY CALL CASE CHECK COLUMN COMMENT CONDITION CONSTRAINT COUNT CREATE CURRENT
    CURSOR DATE DAY DEFAULT DELETE DESC DISTINCT DROP ELSE END EXISTS FETCH FOR FOREIGN FROM FULL
    FUNCTION GRANT GROUP HAVING HOUR IN INDEX INSERT INTO IS JOIN KEY LANGUAGE LEFT LIKE LIMIT MINUTE
    MONTH NOT NULL OF OFFSET ON OR ORDER PERIOD POSITION PRIMARY RANGE REFERENCES RIGHT ROW SCHEMA SECOND
    SELECT SET TABLE THEN TIME TIMESTAMP TO UNION UNIQUE UPDATE USER VALUE VALUES VIEW WHEN WHERE WITH YEAR
""".split()


def plan_target_schema(
    source: DataFrame,
    target: DataFrame,
    warehouse: Warehouse,
    run_id: str,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Write and return the :func:`target_plan` for two catalogs, and write a report for each action.

    ``create_statements`` holds the DDL for each table to create, ``column_changes`` the missing or
    mismatched columns of each table to alter, and ``tables_to_review`` the reason each review is needed.
    """
    with logged_job(warehouse, run_id, "plan_target_schema", TARGET_PLAN) as job:
        plan = job.tables.replace(
            TARGET_PLAN, target_plan(source, target, include, exclude)
        ).rows
        reports = {
            CREATE_STATEMENTS: _build_create_statements(
                plan.filter("action = 'create'")
            ),
            COLUMN_CHANGES: _find_column_changes(plan.filter("action = 'alter'")),
            TABLES_TO_REVIEW: _diagnose_failures(plan.filter("action = 'review'")),
        }
        run_concurrently(
            warehouse.spark,
            [partial(job.tables.replace, *report) for report in reports.items()],
        )
    return plan


def target_plan(
    source: DataFrame,
    target: DataFrame,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return each source table's selected column ``definitions``, mapped to target types, and an ``action``.

    The action is ``review`` if no column is selected or one has no type mapping, ``create`` if the table
    is missing from the target schema, ``ready`` if it has all those columns with matching types, and
    ``alter`` otherwise. Table and column names match case-insensitively. If several target tables
    match, the one with the fewest column mismatches is used.
    """
    column_struct = f"struct(column_no, column_name AS name, {declared_type(standard_type())} AS type)"
    selected_columns = f"sort_array(collect_list({column_struct}) FILTER (WHERE {is_chosen_column(include, exclude)}))"
    source_tables = aggregate(source, TABLE, columns=selected_columns).selectExpr(
        "*", "lower(table_name) AS folded"
    )
    target_tables = aggregate(
        target, TABLE, target_columns=f"sort_array(collect_list({column_struct}))"
    ).selectExpr(
        "schema_name",
        "lower(table_name) AS folded",
        "table_name AS target_table",
        "target_columns",
    )

    def normalize_columns_sql(columns: str) -> str:
        return f"transform({columns}, c -> named_struct('name', lower(c.name), 'type', c.type))"

    joined_df = lookup(
        source_tables, target_tables, ["schema_name", "folded"]
    ).selectExpr(
        "*",
        f"array_except({normalize_columns_sql('columns')}, {normalize_columns_sql('target_columns')}) AS unmet",
        "array_size(unmet) AS faults",
    )
    needs_review = "size(columns) = 0 OR exists(columns, c -> c.type IS NULL)"
    return get_first_per_key(joined_df, TABLE, ["faults", "target_table"]).selectExpr(
        *TABLE,
        f"IF({needs_review}, NULL, transform(columns, c -> c.name || ' ' || c.type)) AS definitions",
        f"""CASE WHEN {needs_review} THEN 'review' WHEN target_table IS NULL THEN 'create'
                 WHEN faults = 0 THEN 'ready' ELSE 'alter' END AS action""",
        *("columns", "target_table", "target_columns", "unmet"),
    )


def _quote_identifier_sql(name: str) -> str:
    """Build SQL that quotes an identifier unless it is a regular, uppercase, non-reserved name."""
    is_regular_identifier = rf"{name} RLIKE '\\A[A-Z][A-Z0-9_]*\\z' AND NOT {in_list_sql(name, RESERVED_WORDS)}"
    return f"""IF({is_regular_identifier}, {name}, '"' || replace({name}, '"', '""') || '"')"""


def _build_create_statements(plan: DataFrame) -> DataFrame:
    create_clause = f"'CREATE TABLE ' || {_quote_identifier_sql('schema_name')} || '.' || {_quote_identifier_sql('table_name')}"
    column_defs = rf"array_join(transform(columns, c -> {_quote_identifier_sql('c.name')} || ' ' || c.type), ',\n  ')"
    return plan.selectExpr(
        *TABLE, rf"{create_clause} || ' (\n  ' || {column_defs} || '\n)' AS statement"
    )


def _find_column_changes(plan: DataFrame) -> DataFrame:
    mismatched_columns = "filter(columns, c -> array_contains(unmet, named_struct('name', lower(c.name), 'type', c.type)))"
    target_column = (
        "get(filter(target_columns, c -> lower(c.name) = lower(wanted.name)), 0)"
    )
    return plan.selectExpr("*", f"explode({mismatched_columns}) AS wanted").selectExpr(
        *TABLE,
        "target_table",
        "wanted.name AS column_name",
        f"IF({target_column} IS NULL, 'missing', 'differing') AS fault",
        "wanted.type AS wanted_type",
        f"{target_column}.type AS target_type",
    )


def _diagnose_failures(plan: DataFrame) -> DataFrame:
    untyped_columns = "array_join(filter(columns, c -> c.type IS NULL).name, ', ')"
    cause = f"IF(size(columns) = 0, 'no column is chosen', 'no type for ' || {untyped_columns})"
    return plan.selectExpr(*TABLE, f"{cause} AS cause")
