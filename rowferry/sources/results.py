"""Storage for validation run results."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.fragments import literal
from rowferry.operators.diff import STATUSES, field_diffs
from rowferry.operators.grouping import aggregate
from rowferry.operators.pairs import SIDES, TablePair
from rowferry.operators.rows import repeat_rows
from rowferry.sources.files import small_table
from rowferry.sources.filesystem import Folder
from rowferry.sources.warehouse import Transaction, Warehouse, WriteResult

SUMMARY_SCHEMA = (
    "run_id string, pair_name string, source_table string, target_table string, "
    "key_fields array<string>, status string, source_rows bigint, target_rows bigint, "
    "missing_in_target bigint, missing_in_source bigint, changed bigint, "
    "source_checksum string, target_checksum string, checksum_match boolean, "
    "self_compared boolean, warning string, error string, started_at timestamp_ntz, ended_at timestamp_ntz"
)
SKIPPED_SCHEMA = (
    "pair_name string, source_table string, target_table string, problem string"
)

_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")


class PairResults:
    """Uncommitted results for one table pair: its detail tables and ``summary`` record."""

    def __init__(self, tables: Transaction, pair_name: str):
        self._tables = tables
        self._pair_name = pair_name
        self.summary: dict[str, Any] = {}

    def write(self, kind: str, rows: DataFrame, **metrics: str) -> WriteResult:
        """Write the pair's ``differences``, ``samples`` or ``groups`` table."""
        return self._tables.append(f"{kind}/{self._pair_name}", rows, **metrics)


class Run:
    """One attempt of a validation run. Each pair or batch of small pairs is committed independently."""

    def __init__(self, run_id: str, warehouse: Warehouse):
        self.run_id = run_id
        self.warehouse = warehouse

    @property
    def is_finished(self) -> bool:
        """Whether all pairs have been processed."""
        return "totals" in self.warehouse.tables()

    def has_results(self, pair_name: str) -> bool:
        """Return whether the pair's results have already been committed."""
        return self.warehouse.note(f"keys/{pair_name}") is not None

    @contextmanager
    def write_results(self, pair_name: str) -> Iterator[PairResults]:
        """Write all results for one pair atomically."""
        with self.warehouse.transaction() as txn:
            results = PairResults(txn, pair_name)
            yield results
            self.record(txn, results.summary)

    def record(self, tables: Transaction, summary: Mapping[str, Any]) -> None:
        """Log a pair's summary in the same transaction as its detail tables."""
        tables.log("summaries", SUMMARY_SCHEMA, {"run_id": self.run_id, **summary})
        tables.notes[f"keys/{summary['pair_name']}"] = summary["key_fields"]

    def finish(
        self,
        failures: Iterable[Mapping[str, Any]] = (),
        skipped: Iterable[Mapping[str, Any]] = (),
    ) -> None:
        """Record failed and skipped pairs, write the totals and publish the run to readers.

        Failures are not persisted until this point, so a resumed run retries those pairs.
        """
        failures = [{"run_id": self.run_id, **failure} for failure in failures]
        failures_df = small_table(self.warehouse.spark, SUMMARY_SCHEMA, failures)
        with self.warehouse.transaction() as txn:
            for failure in failures:
                txn.log("summaries", SUMMARY_SCHEMA, failure)
            for pair in skipped:
                txn.log("skipped_pairs", SKIPPED_SCHEMA, pair)
            txn.append("totals", summarize_run(self.summaries().union(failures_df)))

    def summaries(self) -> DataFrame:
        """Return one row per pair with its status, counts and checksums, or its error message."""
        return self.warehouse.read_log("summaries", SUMMARY_SCHEMA)

    def skipped_pairs(self) -> DataFrame:
        """Return the manifest pairs that were skipped, with the reason in ``problem``."""
        return self.warehouse.read_log("skipped_pairs", SKIPPED_SCHEMA)

    def totals(self) -> DataFrame:
        """Return the :func:`summarize_run` output for a finished run."""
        return self.warehouse.read("totals")

    def is_accepted(self) -> bool:
        """Return whether a finished run compared at least one pair, skipped none, and all pairs matched."""
        pass_condition = (
            "total_tables > 0 AND tables_with_differences + tables_with_errors = 0"
        )
        return (
            not self.totals().filter(pass_condition).isEmpty()
            and self.skipped_pairs().isEmpty()
        )

    def details(self, kind: str, pair_name: str) -> DataFrame:
        """Read a pair's ``differences``, ``samples`` or ``groups`` table."""
        return self.warehouse.read(f"{kind}/{pair_name}")

    def field_diffs(self, pair_name: str) -> DataFrame:
        """Compute a pair's field-level diffs using only its stored differences."""
        changed_df = self.details("differences", pair_name).filter(
            "diff_status = 'changed'"
        )
        expanded_df = repeat_rows(changed_df, "diff_copies").drop(
            "diff_status", "diff_count"
        )
        side_dfs = (
            expanded_df.filter(f"diff_side = '{side}'").drop("diff_side")
            for side in SIDES
        )
        return field_diffs(
            TablePair(*side_dfs, tuple(self.warehouse.note(f"keys/{pair_name}")))
        )


class RunStore:
    """Validation runs stored under one directory, with detail tables in Parquet, ORC, JSON or CSV."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format

    def open_run(self, run_id: str) -> Run:
        """Resume the run if it was interrupted, otherwise start a new attempt.

        Readers continue to see the previous finished attempt until the new one finishes.
        """
        if not _RUN_ID_PATTERN.fullmatch(run_id):
            raise ValueError(f"{run_id!r} cannot name a run's folder")
        attempts = self._folder.names(run_id)
        if (
            attempts
            and not (last_attempt := self._attempt(run_id, attempts[-1])).is_finished
        ):
            return last_attempt
        attempt_number = (
            int(attempts[-1].removeprefix("attempt-")) + 1 if attempts else 1
        )
        return self._attempt(run_id, f"attempt-{attempt_number:05d}")

    def finished_run(self, run_id: str | None = None) -> Run:
        """Return the finished run with the given ID, defaulting to the one with the highest ID."""
        for candidate_id in [run_id] if run_id else reversed(self._folder.names()):
            for attempt in reversed(self._folder.names(candidate_id)):
                if (run := self._attempt(candidate_id, attempt)).is_finished:
                    return run
        raise LookupError(f"no finished run {run_id or ''} in {self._folder.path}")

    def latest_results(self, pair_name: str | None = None) -> DataFrame:
        """Return the latest finished run's summaries, or the differences for ``pair_name`` if given."""
        run = self.finished_run()
        if pair_name is None:
            return run.summaries()
        differences_df = run.details("differences", pair_name)
        return differences_df.selectExpr(f"{literal(run.run_id)} AS diff_run_id", "*")

    def _attempt(self, run_id: str, attempt: str) -> Run:
        return Run(
            run_id,
            Warehouse(self._spark, self._folder / f"{run_id}/{attempt}", self._format),
        )


def build_pair_summary(
    keys: Sequence[str], totals: Mapping[str, Any], diff_counts: Mapping[str, int]
) -> dict[str, Any]:
    """Build a pair's summary from each side's row count and checksum and the diff counts by status."""
    return {
        **{status: diff_counts[status] for status in STATUSES},
        **{f"{side}_rows": int(totals[f"{side}_rows"]) for side in SIDES},
        **{f"{side}_checksum": str(int(totals[f"{side}_checksum"])) for side in SIDES},
        "key_fields": keys,
        "checksum_match": totals["source_checksum"] == totals["target_checksum"],
        "status": (
            "different" if any(diff_counts[status] for status in STATUSES) else "match"
        ),
    }


def summarize_run(summaries_df: DataFrame) -> DataFrame:
    """Aggregate pair summaries into one row of totals used to accept or reject a migration."""
    return aggregate(
        summaries_df,
        [],
        total_tables="count(1)",
        tables_with_differences="count_if(status = 'different')",
        tables_with_errors="count_if(status = 'error')",
        total_differences="nvl(sum(missing_in_target + missing_in_source + changed), 0)",
        total_source_rows="nvl(sum(source_rows), 0)",
        total_target_rows="nvl(sum(target_rows), 0)",
    )
