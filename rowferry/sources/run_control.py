"""The run-control table: an audit log of each job's start and end times, status and row counts."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from rowferry.functions.fragments import literal
from rowferry.sources.warehouse import Transaction, Warehouse

RUN_CONTROL_TABLE = "run_control"
RUN_CONTROL_SCHEMA = (
    "run_id string, job_name string, table_name string, result string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, "
    "rows_inserted bigint, rows_updated bigint, rows_deleted bigint, rows_skipped bigint, "
    "table_rows bigint, new_messages bigint, highest_batch bigint, loaded_at timestamp_ntz, "
    "error string"
)
STARTED = "Started"
SUCCESS = "Success"
ERROR = "ERROR"

_PASSWORD_PATTERN = re.compile(
    r"(?i)((?:password|pwd)\s*=\s*)[^;,&\s]+|(://[^/:@\s]+:)[^@\s]+(?=@)"
)


@dataclass
class Job:
    """A running job's transaction and the run-control column values it reports."""

    tables: Transaction
    facts: dict[str, Any] = field(default_factory=dict)


@contextmanager
def logged_job(
    warehouse: Warehouse,
    run_id: str,
    job_name: str,
    table_name: str | None = None,
    secrets: Iterable[str] = (),
) -> Iterator[Job]:
    """Run a block as a transactional job and log it in the run-control table.

    The start is logged immediately. The success record is committed atomically with the job's
    tables, so a job is logged as finished exactly when its changes are visible. On failure, the
    changes are rolled back and the error is logged and re-raised. Row counts cover ``table_name``,
    or all tables if it is not given.
    """
    record = {
        "run_id": run_id,
        "job_name": job_name,
        "table_name": table_name,
        "started_at": utc_now(),
    }
    _append_run_record(warehouse, {**record, "result": STARTED})
    try:
        with warehouse.transaction() as txn:
            job = Job(txn)
            yield job
            table_counts = [
                txn.counts[name]
                for name in ([table_name] if table_name else txn.names())
            ]
            for operation in ("inserted", "updated", "deleted"):
                job.facts.setdefault(
                    f"rows_{operation}",
                    sum(counts[operation] for counts in table_counts),
                )
            success_record = {
                **record,
                **job.facts,
                "result": SUCCESS,
                "ended_at": utc_now(),
            }
            txn.log(RUN_CONTROL_TABLE, RUN_CONTROL_SCHEMA, success_record)
    except Exception as error:
        error_message = format_error(error, secrets)
        _append_run_record(
            warehouse,
            {**record, "result": ERROR, "ended_at": utc_now(), "error": error_message},
        )
        raise


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read all run-control records."""
    return warehouse.read_log(RUN_CONTROL_TABLE, RUN_CONTROL_SCHEMA)


def get_successful_runs(warehouse: Warehouse, **filters: str | None) -> DataFrame:
    """Return the records of successful jobs that match the given column values."""
    filters = {"result": SUCCESS, **filters}
    return read_run_log(warehouse).filter(
        " AND ".join(f"{k} <=> {literal(v)}" for k, v in filters.items())
    )


def last_good_batch(
    warehouse: Warehouse, job_name: str, table_name: str | None = None
) -> int | None:
    """Return the highest batch ID the job has processed successfully, or None if there is none."""
    successful_runs_df = get_successful_runs(
        warehouse, job_name=job_name, table_name=table_name
    )
    return successful_runs_df.selectExpr("max(highest_batch)").first()[0]


def format_error(error: BaseException, secrets: Iterable[str] = ()) -> str:
    """Format an error for storage, stripping the stack trace and redacting credentials."""
    lines = (line for line in str(error).splitlines() if not line.startswith("\t"))
    return redact(f"{type(error).__name__}: {' '.join(lines).strip()}", secrets)


def redact(text: str, secrets: Iterable[str] = ()) -> str:
    """Mask the given secrets and anything that matches a password pattern."""
    for secret in filter(None, secrets):
        text = text.replace(secret, "***")
    return _PASSWORD_PATTERN.sub(r"\1\2***", text)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def _append_run_record(warehouse: Warehouse, record: dict[str, Any]) -> None:
    with warehouse.transaction() as txn:
        txn.log(RUN_CONTROL_TABLE, RUN_CONTROL_SCHEMA, record)
