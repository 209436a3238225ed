"""Unload tables to CSV or JSON extracts, and load extracts while quarantining malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from rowferry.plans.loads import IncompleteCopyError
from rowferry.sources.files import read_files, write_files
from rowferry.sources.run_control import Job
from rowferry.sources.scratch import stage

_RAW_RECORD_COLUMN = "_raw_record"


def unload_extract(rows: DataFrame, path: str, file_format: str) -> int:
    """Write an extract to a new directory and return its record count."""
    return write_files(rows, path, file_format)["row_count"]


def load_extract(
    job: Job,
    table: str,
    path: str,
    file_format: str,
    schema: StructType,
    expected_records: int | None = None,
) -> None:
    """Overwrite a table with the extract records that conform to the declared schema.

    Malformed records are written to ``<table>_quarantine`` with their raw text and file path. If
    ``expected_records`` is given, the load fails unless it equals the total of valid and malformed records.
    """
    records = read_files(
        job.tables.warehouse.spark,
        path,
        file_format,
        StructType([*schema, StructField(_RAW_RECORD_COLUMN, StringType())]),
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_RAW_RECORD_COLUMN,
    )
    # Spark parses only the columns a query uses, so stage the records to validate every column once.
    parsed = stage(records.selectExpr("*", "_metadata.file_path AS _file"))
    record_count = parsed.metrics["row_count"]
    if expected_records not in (None, record_count):
        raise IncompleteCopyError(
            f"expected {expected_records} records, found {record_count}"
        )
    job.tables.replace(
        table,
        parsed.rows.filter(f"{_RAW_RECORD_COLUMN} IS NULL").drop(
            _RAW_RECORD_COLUMN, "_file"
        ),
    )
    malformed = parsed.rows.filter(f"{_RAW_RECORD_COLUMN} IS NOT NULL")
    quarantined = job.tables.replace(
        f"{table}_quarantine",
        malformed.selectExpr(
            "_file AS file_path", f"{_RAW_RECORD_COLUMN} AS raw_record"
        ),
    )
    job.facts["rows_skipped"] = quarantined.metrics["row_count"]
