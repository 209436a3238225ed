"""Read and write Parquet, ORC, JSON and CSV with options that round-trip values losslessly."""

import json
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
}
# In CSV, an empty field is null and "" is an empty string. Spark reads both as null unless
# nullValue is non-empty, so use a random sentinel that does not occur in any file.
_READ_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
}

FILE_FORMATS = tuple(_WRITE_OPTIONS)


def get_read_options(file_format: str) -> dict[str, str]:
    """Return the reader options for files written by :func:`write_files`."""
    return dict(_READ_OPTIONS.get(file_format, {}))


def get_write_options(file_format: str) -> dict[str, str]:
    """Return the writer options needed for a lossless round trip."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; use one of {FILE_FORMATS}"
        )
    return dict(_WRITE_OPTIONS[file_format])


def read_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read files into a DataFrame. Malformed text records fail the read unless ``mode`` is overridden."""
    options = {"mode": "FAILFAST", **get_read_options(file_format), **options}
    return spark.read.load(paths, format=file_format, schema=schema, **options)


def write_files(
    rows: DataFrame, path: str, file_format: str = "parquet", **metrics: str
) -> dict[str, Any]:
    """Write a DataFrame to a folder that must not exist yet.

    Returns ``row_count`` and the given aggregate metrics, collected during the write.
    """
    observed_df, observation = observe_metrics(rows, row_count="count(1)", **metrics)
    observed_df.write.save(path, format=file_format, **get_write_options(file_format))
    return observation.get


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` that collects aggregate metrics during the next action."""
    observation = Observation()
    metric_columns = (
        F.expr(f"{expression} AS {name}") for name, expression in metrics.items()
    )
    return rows.observe(observation, *metric_columns), observation


def small_table(
    spark: SparkSession, schema: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from driver-side records, such as settings, without using Python workers."""
    parsed_records = F.from_json(
        F.lit(json.dumps(list(records), default=str)),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed_records))


def ensure_min_partitions(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has fewer partitions.

    Intended for expensive per-row processing. A scan that already has enough splits is not shuffled.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if scan_df.rdd.getNumPartitions() < parallelism
        else scan_df
    )


def repartition_evenly(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition a file scan by its unique keys into a multiple of the default parallelism.

    Intended for processing that costs far more than a shuffle. A high split count does not guarantee
    even load: a Parquet row group is read by a single task, however many splits it spans.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return scan_df.repartition(
        parallelism * max(math.ceil(scan_df.rdd.getNumPartitions() / parallelism), 1),
        *keys,
    )
