"""Materialize intermediate results in the cluster's shared checkpoint directory.

Staging truncates lineage, and the result survives executor loss. Spark also knows its actual
size, so downstream joins broadcast it when it is small and shuffle it otherwise.
"""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from rowferry.sources.files import read_files, write_files
from rowferry.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCRATCH_SCOPE: ContextVar[list[TemporaryFolder]] = ContextVar("staged_folders")


@dataclass(frozen=True)
class StagedResult:
    """A DataFrame materialized in scratch storage and the metrics observed during the write."""

    rows: DataFrame
    metrics: dict[str, Any]


def stage(rows: DataFrame, **metrics: str) -> StagedResult:
    """Materialize a DataFrame and retain it until the :func:`scratch_scope` or the application exits."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "stage")
    _SCRATCH_SCOPE.get([]).append(folder)
    observed_metrics = write_files(rows, folder.path, **metrics)
    return StagedResult(
        read_files(spark, folder.path, schema=rows.schema), observed_metrics
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged within the block on exit, so long runs do not accumulate scratch data."""
    folders: list[TemporaryFolder] = []
    token = _SCRATCH_SCOPE.set(folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Return a new temporary directory that all executors can access, deleted on application exit."""
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_fallback_dir(
        spark.sparkContext
    )
    return TemporaryFolder(
        spark, _get_application_dir(spark.sparkContext, shared_dir), label
    )


def _get_fallback_dir(context: SparkContext) -> str:
    if checkpoint_dir := context.getCheckpointDir():
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@functools.cache
def _get_application_dir(context: SparkContext, shared: str) -> str:
    folder = TemporaryFolder(context, shared, "rowferry")
    folder.remove_at_exit()
    return folder.path
