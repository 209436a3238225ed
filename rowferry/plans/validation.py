"""Validate migrated tables against their sources and store the results as a run."""

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.fingerprints import hash_sql
from rowferry.operators import diff
from rowferry.operators.checksums import reconcile_by_group, build_side_aggregates
from rowferry.operators.keys import guess_key
from rowferry.operators.pairs import SIDES, TablePair, align, resolve_columns
from rowferry.plans.small_pairs import SmallPair, batch_pairs, compare_and_store_batch
from rowferry.session import run_concurrently
from rowferry.sources.files import observe_metrics
from rowferry.sources.filesystem import Folder
from rowferry.sources.manifest import Comparison, read_comparison_specs
from rowferry.sources.results import PairResults, Run, RunStore, build_pair_summary
from rowferry.sources.run_control import format_error, utc_now
from rowferry.sources.settings import open_source
from rowferry.sources.tables import Source

log = logging.getLogger(__name__)

SETTINGS_FILE = "config.json"
MANIFEST_FILE = "config.csv"
RESULTS_FOLDER = "results"


class ValidationError(RuntimeError):
    """Raised when a table pair cannot be read or compared."""


@dataclass(frozen=True)
class ValidationOptions:
    """Settings shared by all table pairs in a run.

    Defaults apply to pairs that do not override them, and default columns apply only if the source table
    has them. Otherwise the pair gets a ``warning``; default columns that match no pair raise an error.
    A pair without keys is compared by full rows, unless ``guess_keys`` is set.
    With ``keep_going``, a failing pair is recorded as an error; without it, the run fails.
    Pairs smaller than ``small_pair_bytes`` are compared in batches, unless results are written as
    text files, which are meant to be read one pair at a time.
    """

    default_keys: Sequence[str] = ()
    default_group_by: Sequence[str] = ()
    default_predicate: str | None = None
    guess_keys: bool = False
    ignore_padding: bool = False
    keep_going: bool = True
    sample_size: int = 10
    pairs_at_once: int = 8
    small_pair_bytes: int = 1 << 20


@dataclass(frozen=True)
class _LoadedPair:
    """A comparison with its two DataFrames (plus a ``SmallPair`` if batchable), or the error from loading them."""

    comparison: Comparison
    heading: Mapping[str, Any]
    sides: tuple[DataFrame, ...] = ()
    small: SmallPair | None = None
    error: Exception | None = None


class RunFolder:
    """A folder that holds a validation's configuration and stores its runs in a ``results`` subfolder.

    ``config.csv`` is the manifest. ``config.json`` holds a ``source_connection``, a
    ``target_connection`` and, optionally, :class:`ValidationOptions` as ``options`` and a ``results_format``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.settings = json.loads(self._folder.read_text(SETTINGS_FILE))
        file_format = self.settings.get("results_format", "parquet")
        self.store = RunStore(spark, self._folder / RESULTS_FOLDER, file_format)

    @property
    def validator(self) -> "Validator":
        """A validator configured with the folder's connections and options."""
        connections = (
            open_source(self._spark, self.settings[f"{side}_connection"])
            for side in SIDES
        )
        return Validator(
            *connections, ValidationOptions(**self.settings.get("options", {}))
        )

    def validate(self, run_id: str) -> Run:
        """Validate the manifest's pairs as a new run, or resume an interrupted run with the same ID."""
        return self.validator.validate_manifest(
            self._folder / MANIFEST_FILE, self.store.open_run(run_id)
        )


def build_scoped_pair(
    source: DataFrame,
    target: DataFrame,
    comparison: Comparison,
    ignore_padding: bool = False,
) -> TablePair:
    """Align two tables, applying the comparison's row filter and column selection."""
    return align(
        source,
        target,
        comparison.key_fields,
        predicate=comparison.predicate,
        include=comparison.include_fields,
        exclude=comparison.exclude_fields,
        ignore_padding=ignore_padding,
    )


@dataclass(frozen=True)
class Validator:
    """Compares source tables with their target tables."""

    source: Source
    target: Source
    options: ValidationOptions = ValidationOptions()

    def validate_manifest(self, path: str, run: Run) -> Run:
        """Validate every fully specified pair in a manifest, and report the rest as skipped."""
        specs = [
            row.asDict()
            for row in read_comparison_specs(self.source.spark, path).collect()
        ]
        comparisons, skipped = [], []
        for spec in specs:
            if problem := spec.pop("problem"):
                log.warning("skipping %s: %s", spec["pair_name"], problem)
                skipped.append(spec | {"problem": problem})
            else:
                comparisons.append(Comparison(**spec))
        run.finish(self.compare_pairs(comparisons, run), skipped)
        return run

    def validate_schema(self, comparisons: Iterable[Comparison], run: Run) -> Run:
        """Validate the pairs and finish the run."""
        run.finish(self.compare_pairs(comparisons, run))
        return run

    def compare_pairs(
        self, comparisons: Iterable[Comparison], run: Run
    ) -> list[Mapping[str, Any]]:
        """Compare the pairs that have no results in this run yet, store their results and return the failures."""
        comparisons = list(comparisons)
        self._check_defaults(comparisons)
        pending = [
            comparison
            for comparison in comparisons
            if not run.has_results(comparison.pair_name)
        ]
        can_batch = len(pending) > 1 and run.warehouse.file_format in ("parquet", "orc")
        loaded_pairs = self._side_by_side(
            partial(self._open, comparison, can_batch) for comparison in pending
        )
        batches = batch_pairs(pair.small for pair in loaded_pairs if pair.small)
        outcomes = self._side_by_side(
            [
                partial(self._try_pair, pair, run)
                for pair in loaded_pairs
                if not pair.small
            ]
            + [partial(self._try_batch, batch, run) for batch in batches]
        )
        # Retry the pairs of a failed batch individually, so one bad pair does not fail the others.
        retry_pairs = [
            pair
            for pair in loaded_pairs
            if pair.small and not run.has_results(pair.comparison.pair_name)
        ]
        outcomes += self._side_by_side(
            partial(self._try_pair, pair, run) for pair in retry_pairs
        )
        failures = [failure for failure in outcomes if failure]
        if failures and not self.options.keep_going:
            raise ValidationError(
                "; ".join(f"{f['pair_name']}: {f['error']}" for f in failures)
            )
        return failures

    def _check_defaults(self, comparisons: Sequence[Comparison]) -> None:
        """Reject default columns that no table has, as they are likely typos. Unreadable tables fail later."""
        for field, names in self._default_columns().items():
            if names and any(
                not getattr(comparison, field) for comparison in comparisons
            ):
                matches = (
                    self._has_columns(comparison.source_table, names)
                    for comparison in comparisons
                )
                readable_matches = (
                    has_columns for has_columns in matches if has_columns is not None
                )
                if next(readable_matches, True) is False and not any(readable_matches):
                    raise ValidationError(
                        f"no table has the default {field} {list(names)}"
                    )

    def _has_columns(self, table: str, names: Sequence[str]) -> bool | None:
        try:
            return _has_all_columns(names, self.source.columns(table))
        except Exception:
            return None

    def _default_columns(self) -> dict[str, Sequence[str]]:
        return {
            "key_fields": self.options.default_keys,
            "groupby_fields": self.options.default_group_by,
        }

    def _side_by_side(self, tasks: Iterable[Callable[[], Any]]) -> list[Any]:
        return run_concurrently(self.source.spark, tasks, self.options.pairs_at_once)

    def _try_batch(self, batch: Sequence[SmallPair], run: Run) -> None:
        try:
            compare_and_store_batch(batch, run, self.options.sample_size)
        except Exception as error:
            log.warning(
                "could not validate %s small pairs together: %s",
                len(batch),
                self._described(error),
            )

    def _described(self, error: Exception) -> str:
        return format_error(error, (*self.source.secrets, *self.target.secrets))

    def _open(self, comparison: Comparison, can_batch: bool) -> _LoadedPair:
        same_location = self.source.location == self.target.location
        header = {
            "pair_name": comparison.pair_name,
            "source_table": comparison.source_table,
            "target_table": comparison.target_table,
            "self_compared": same_location
            and comparison.source_table == comparison.target_table,
        }
        try:
            sides = self.source.read(comparison.source_table), self.target.read(
                comparison.target_table
            )
            comparison, header["warning"] = self._with_defaults(
                comparison, sides[0].columns
            )
            if (
                can_batch
                and not comparison.groupby_fields
                and self._is_small(comparison, *sides)
            ):
                small_pair = SmallPair(
                    header,
                    build_scoped_pair(*sides, comparison, self.options.ignore_padding),
                )
                return _LoadedPair(comparison, header, sides, small_pair)
            return _LoadedPair(comparison, header, sides)
        except Exception as error:
            return _LoadedPair(comparison, header, error=error)

    def _try_pair(self, pair: _LoadedPair, run: Run) -> dict[str, Any] | None:
        """Compare a pair and store its results, or return an error record on failure."""
        header = {**pair.heading, "started_at": utc_now()}
        try:
            if pair.error:
                raise pair.error
            with run.write_results(pair.comparison.pair_name) as results:
                results.summary = {
                    **header,
                    **self._compare(pair.comparison, *pair.sides, results),
                    "ended_at": utc_now(),
                }
            return None
        except Exception as error:
            error_message = self._described(error)
            log.error(
                "could not validate %s: %s", pair.comparison.pair_name, error_message
            )
            return {
                **header,
                "status": "error",
                "error": error_message,
                "ended_at": utc_now(),
            }

    def _is_small(
        self, comparison: Comparison, source: DataFrame, target: DataFrame
    ) -> bool:
        remaining_bytes = self.options.small_pair_bytes - self.source.size_in_bytes(
            comparison.source_table, source
        )
        return (
            remaining_bytes > 0
            and self.target.size_in_bytes(comparison.target_table, target)
            < remaining_bytes
        )

    def _compare(
        self,
        comparison: Comparison,
        source: DataFrame,
        target: DataFrame,
        results: PairResults,
    ) -> dict[str, Any]:
        ignore_padding = self.options.ignore_padding
        if comparison.groupby_fields:
            # Treat the group-by columns as keys so they are retained even when excluded from the comparison.
            group_comparison = replace(
                comparison,
                key_fields=[*comparison.key_fields, *comparison.groupby_fields],
            )
            group_pair = build_scoped_pair(
                source, target, group_comparison, ignore_padding
            )
            group_by = resolve_columns(group_pair.columns, comparison.groupby_fields)
            results.write("groups", reconcile_by_group(group_pair, group_by))
        scoped_pair = build_scoped_pair(source, target, comparison, ignore_padding)
        pair = TablePair(
            self.source.snapshot(scoped_pair.source),
            self.target.snapshot(scoped_pair.target),
            scoped_pair.keys,
        )
        return _store_differences(pair, results, self.options.sample_size)

    def _with_defaults(
        self, comparison: Comparison, columns: Sequence[str]
    ) -> tuple[Comparison, str | None]:
        """Return the comparison with defaults applied, and a warning for any default columns its table lacks."""
        defaults = {
            field: names
            for field, names in self._default_columns().items()
            if not getattr(comparison, field)
        }
        applicable = {
            field: names
            for field, names in defaults.items()
            if _has_all_columns(names, columns)
        }
        warning = "; ".join(
            f"the table lacks the default {f} {list(defaults[f])}"
            for f in defaults
            if f not in applicable
        )
        if warning:
            log.warning("%s: %s", comparison.pair_name, warning)
        resolved = replace(
            comparison,
            **applicable,
            predicate=comparison.predicate or self.options.default_predicate,
        )
        if self.options.guess_keys and not resolved.key_fields:
            resolved = replace(resolved, key_fields=[guess_key(columns)])
        return resolved, warning or None


def _has_all_columns(names: Sequence[str], columns: Sequence[str]) -> bool:
    return {name.strip().lower() for name in names} <= {
        name.lower() for name in columns
    }


def _store_differences(
    pair: TablePair, results: PairResults, sample_size: int
) -> dict[str, Any]:
    """Write all differences and their samples, and return the pair's summary.

    Row counts and checksums are collected as observed metrics, so they need no extra scan. Matching
    keys are measured as they are filtered out, and the remaining rows as they are compared.
    """
    observations = []
    if pair.keys:
        matched_aggs = build_side_aggregates(
            "_row_hash", "IF(is_suspect, 0, {side}_rows)"
        )
        key_stats, observation = observe_metrics(
            diff.compute_key_stats(pair), **matched_aggs
        )
        observations.append(observation)
        suspect_df = diff.get_suspect_rows(pair, key_stats)
    else:
        key_count_exprs = (f"{side}_copies AS {side}_rivals" for side in SIDES)
        suspect_df = diff.count_row_copies(pair).selectExpr("*", *key_count_exprs)
    hashed_df = suspect_df.selectExpr("*", f"{hash_sql(pair.source.schema)} AS _hash")
    suspect_df, observation = observe_metrics(
        hashed_df, **build_side_aggregates("_hash", "{side}_copies")
    )
    observations.append(observation)

    write_result = results.write(
        "differences", diff.get_differing_rows(pair, suspect_df), **diff.STATUS_TOTALS
    )
    differences = write_result.rows.filter(
        "diff_count > 0" if write_result.metrics["row_count"] else "false"
    )
    order_by = [*pair.keys, *(field.name for field in pair.compared)]
    results.write(
        "samples", diff.get_first_differences(differences, order_by, sample_size)
    )

    observed_metrics = [observation.get for observation in observations]
    totals = {
        name: sum(int(metrics[name]) for metrics in observed_metrics)
        for name in observed_metrics[0]
    }
    return build_pair_summary(pair.keys, totals, write_result.metrics)
