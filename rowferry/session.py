"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# These settings never affect results. They let Spark split skewed partitions in every join,
# even if that adds a downstream shuffle, and reduce file listing and query planning overhead.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_KEY: "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Reference count: a session appears once per active context that forced skew join optimization.
_SKEW_JOIN_SESSIONS: list[SparkSession] = []
_SKEW_JOIN_LOCK = Lock()


def build_session(
    app_name: str = "rowferry", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The master is set by ``spark-submit``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For file scans, it is based on actual file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@contextmanager
def splitting_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Force skew join optimization within the context, unless the caller has set it explicitly.

    Contexts may overlap. The session configuration is restored when the last one exits.
    """
    with _SKEW_JOIN_LOCK:
        if (
            owns_setting := spark in _SKEW_JOIN_SESSIONS
            or spark.conf.get(FORCE_SKEW_JOIN_KEY, None) is None
        ):
            spark.conf.set(FORCE_SKEW_JOIN_KEY, "true")
            _SKEW_JOIN_SESSIONS.append(spark)
    try:
        yield
    finally:
        if owns_setting:
            with _SKEW_JOIN_LOCK:
                _SKEW_JOIN_SESSIONS.remove(spark)
                if spark not in _SKEW_JOIN_SESSIONS:
                    spark.conf.unset(FORCE_SKEW_JOIN_KEY)


@contextmanager
def meanwhile(spark: SparkSession, task: Callable[[], T]) -> Iterator[Future[T]]:
    """Run a task in a background thread, yield its future and wait for it on exit."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(_with_caller_context(spark, task))


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run tasks that submit Spark jobs in a thread pool, so that small tables do not leave executors idle.

    The first failure is re-raised after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(_with_caller_context(spark, task)) for task in tasks]
    return [future.result() for future in futures]


def _with_caller_context(spark: SparkSession, task: Callable[[], T]) -> Callable[[], T]:
    """Wrap a task so that it inherits the calling thread's Spark job group and scratch scope."""
    return partial(copy_context().run, inheritable_thread_target(spark)(task))
