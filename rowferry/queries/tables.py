"""Schemas and loaders for the input tables of the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.pairs import TablePair, align
from rowferry.plans.filings import StagedFilings
from rowferry.sources.scratch import create_scratch_folder
from rowferry.sources.tables import FileSource
from rowferry.sources.warehouse import Warehouse

RUN_ID = "run_1"

_MESSAGE_COLUMNS_DDL = (
    "message_ref string, sender_id string, country string, batch_id bigint"
)
_FEED_COLUMNS_DDL = f"""seq_id bigint, {_MESSAGE_COLUMNS_DDL}, body_id bigint, entity_tin string, op_type string,
    doc_type string, doc_ref string, corr_doc_ref string, staged_at timestamp_ntz"""
_PERSON_COLUMNS_DDL = """empno string, firstnme string, midinit string, lastname string, workdept string,
    phoneno string"""

SCHEMAS = {
    "employee_source": f"""{_PERSON_COLUMNS_DDL}, hiredate date, job string, edlevel smallint, sex string,
        birthdate date, salary decimal(9,2), bonus decimal(9,2), comm decimal(9,2)""",
    "employee_target": f"""{_PERSON_COLUMNS_DDL}, job string, sex string, edlevel int, birthdate date,
        hiredate date, salary decimal(12,3), comm decimal(12,3), bonus decimal(12,3)""",
    "catalog_columns": """side string, schema_name string, table_name string, column_name string,
        column_no int, type_name string, type_length int, type_scale int""",
    "message_headers": f"""message_id bigint, {_MESSAGE_COLUMNS_DDL}, message_type string, report_period date,
        sent_text string, received_at timestamp_ntz, staged_at timestamp_ntz, warning string""",
    "message_approvals": f"{_MESSAGE_COLUMNS_DDL}, body_id bigint, entity_tin string, process_flag string",
    "entity_feed": f"{_FEED_COLUMNS_DDL}, issued_by string, filing_role string",
    "entity_names": """seq_id bigint, batch_id bigint, body_id bigint, entity_tin string,
        op_type string, doc_ref string, name_no int, name string, staged_at timestamp_ntz""",
    "summary_feed": f"""{_FEED_COLUMNS_DDL}, report_id bigint, res_country string, currency string,
        revenue decimal(18,2), profit decimal(18,2), tax_paid decimal(18,2), employees int""",
    "member_feed": f"""{_FEED_COLUMNS_DDL}, report_id bigint, member_id bigint, tin string, issued_by string,
        member_name string, res_country string, other_info string""",
    "tax_registers": """record_id bigint, kind string, tax_no bigint, dossier_no bigint,
        address_id bigint, name string, code string, valid_from date, valid_to date,
        recorded_at timestamp_ntz, retired_at timestamp_ntz""",
    "addresses": """address_id bigint, street string, house_no int, house_suffix string,
        postcode string, city string, location_code int, foreign_line string,
        recorded_at timestamp_ntz""",
    "sql_scripts": "script_path string, script_text string, modified_at timestamp_ntz",
    "procedure_scripts": "script_id bigint, script_path string, script_text string, modified_at timestamp_ntz",
}


def open_dataset(spark: SparkSession, data_dir: str) -> FileSource:
    """Return a file source for all tables in ``data_dir``."""
    return FileSource(spark, data_dir, declared=SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table from ``data_dir``."""
    return open_dataset(spark, data_dir).read(name)


def employees(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the source (pre-migration) and target (post-migration) employee tables."""
    dataset = open_dataset(spark, data_dir)
    return dataset.read("employee_source"), dataset.read("employee_target")


def load_employee_pair(spark: SparkSession, data_dir: str) -> TablePair:
    """Return the source and target employee tables, aligned and keyed on ``empno``."""
    return align(*employees(spark, data_dir), ["empno"])


def staging(spark: SparkSession, data_dir: str) -> StagedFilings:
    """Return the staged filings in ``data_dir``."""
    return StagedFilings(open_dataset(spark, data_dir))


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that exists for the lifetime of the application."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path)
