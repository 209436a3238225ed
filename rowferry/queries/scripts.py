"""Queries that assess and convert the legacy database's SQL scripts and stored procedures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions import dialect, handlers, limits
from rowferry.functions.calls import rewrite_calls
from rowferry.functions.sqltext import find_in_code, normalize_sql
from rowferry.operators import declarations, procedures, scripts
from rowferry.operators.rows import union_tagged
from rowferry.plans import conversion
from rowferry.queries.tables import RUN_ID, read_table, create_temp_warehouse
from rowferry.sources.files import ensure_min_partitions, repartition_evenly

_SCRIPT_KEY_COLUMNS = ["origin", "script_path"]


def classify_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dialect of each SQL file, both from its name and from its content."""
    return scripts.classify_scripts(read_table(spark, data_dir, "sql_scripts"))


def normalize_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip comments and collapse whitespace in each script."""
    return scripts.normalize_scripts(_read_scripts(spark, data_dir))


def audit_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the constructs that are incompatible with the target dialect, by script, line and rule."""
    return scripts.audit_scripts(_read_scripts(spark, data_dir))


def migration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each script's conversion effort and whether it needs manual review."""
    report_df = conversion.assess_scripts(
        _read_scripts(spark, data_dir), create_temp_warehouse(spark), RUN_ID
    )
    return report_df.drop("hits")


def convert_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the keyword conversion rules to each SQL file."""
    report_df = conversion.convert_scripts(
        _read_scripts(spark, data_dir), create_temp_warehouse(spark), RUN_ID
    )
    return report_df.select("script_path", "converted_text")


def convert_procedure_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full rule set to each stored procedure and flag those that need manual review."""
    converted_df = conversion.convert_procedures(
        _read_all_scripts(spark, data_dir),
        create_temp_warehouse(spark),
        RUN_ID,
        keys=_SCRIPT_KEY_COLUMNS,
    )
    return converted_df.select(
        *_SCRIPT_KEY_COLUMNS,
        "procedure_name",
        "converted_text",
        "findings",
        "needs_review",
    )


def unconverted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines of converted procedures that no rule changed or that start an unknown statement."""
    warehouse = create_temp_warehouse(spark)
    conversion.convert_procedures(
        _read_all_scripts(spark, data_dir), warehouse, RUN_ID, keys=_SCRIPT_KEY_COLUMNS
    )
    return warehouse.read(conversion.UNCONVERTED_LINES)


def review_procedure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored procedure lines with constructs that cannot be converted without manual review."""
    return conversion.review_procedures(
        _read_all_scripts(spark, data_dir),
        create_temp_warehouse(spark),
        RUN_ID,
        _SCRIPT_KEY_COLUMNS,
    )


def rewrite_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each procedure's header, variable and temporary table declarations for the target dialect."""
    rewritten_df = declarations.rewrite_declarations(
        _read_scripts(spark, data_dir, "procedure_scripts")
    )
    return rewritten_df.select("script_id", "rewritten_text", "temporary_tables")


def rewrite_format_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each procedure's FORMAT casts and date functions with format masks for the target dialect."""
    scripts_df = _read_scripts(spark, data_dir, "procedure_scripts")
    return conversion.convert_formats(
        scripts_df, create_temp_warehouse(spark), RUN_ID, ["script_id"]
    )


def rewrite_row_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each script and rewrite TOP and SAMPLE as a standard row limit at the end of the query."""
    rewritten_col = limits.rewrite_row_limits(F.col("normal_text")).alias("new")
    normalized_df = _read_all_scripts(spark, data_dir).withColumn(
        "normal_text", normalize_sql(F.col("script_text"))
    )
    return (
        normalized_df.select(*_SCRIPT_KEY_COLUMNS, rewritten_col)
        .select(*_SCRIPT_KEY_COLUMNS, "new.*")
        .withColumnRenamed("text", "rewritten_text")
    )


def rewrite_cursor_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each procedure's cursor loops to exit on a flag set by a no-data handler."""
    rewritten_df = procedures.rewrite_cursor_loops(
        _read_scripts(spark, data_dir, "procedure_scripts")
    )
    return rewritten_df.select("script_id", "rewritten_text", "cursors", "end_tests")


def rewrite_error_handlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each procedure's error handlers, raised errors and exception blocks in standard SQL."""
    rewritten_col = handlers.rewrite_error_handlers(F.col("script_text")).alias(
        "rewritten_text"
    )
    return _read_scripts(spark, data_dir, "procedure_scripts").select(
        "script_id", rewritten_col
    )


def rewrite_function_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace vendor-specific function calls in each script with portable equivalents."""
    rewritten_col = rewrite_calls(F.col("script_text")).alias("rewritten_text")
    return _read_scripts(spark, data_dir).select("script_path", rewritten_col)


def map_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace error code checks in each script with SQLSTATE checks and count the unknown codes."""
    script_text = F.col("script_text")
    mapped_df = _read_scripts(spark, data_dir).select(
        "script_path",
        dialect.map_error_codes(script_text).alias("rewritten_text"),
        F.transform(
            find_in_code(script_text, dialect.ERROR_TEST, group=1), dialect.state_of
        ).alias("states"),
    )
    return mapped_df.selectExpr(
        "script_path",
        "rewritten_text",
        "array_size(states) AS replaced",
        f"array_size(filter(states, state -> state = '{dialect.UNKNOWN_STATE}')) AS unknown_codes",
    )


def rewrite_date_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each script's date and interval literals for the target dialect."""
    script_text = F.col("script_text")
    return _read_scripts(spark, data_dir).select(
        "script_path",
        dialect.rewrite_date_literals(script_text).alias("rewritten_text"),
        F.array_size(find_in_code(script_text, dialect.DATE_LITERAL)).alias("replaced"),
    )


def script_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scripts' table dependencies and whether each exists in the source and target catalogs."""
    catalog_df = read_table(spark, data_dir, "catalog_columns")
    return scripts.table_usage(_read_scripts(spark, data_dir), catalog_df)


def procedure_migration_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each procedure to a migration wave so that it is converted after the procedures it calls."""
    return scripts.procedure_waves(_read_scripts(spark, data_dir))


def _read_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both script tables, recording the source table name in ``origin``."""
    scripts_by_table = {
        table: read_table(spark, data_dir, table).select("script_path", "script_text")
        for table in ("sql_scripts", "procedure_scripts")
    }
    return repartition_evenly(
        union_tagged(scripts_by_table, "origin"), _SCRIPT_KEY_COLUMNS
    )


def _read_scripts(
    spark: SparkSession, data_dir: str, table: str = "sql_scripts"
) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, table))
