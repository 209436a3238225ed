"""Spark-native table file layouts: unpartitioned, partitioned or bucketed."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.fingerprints import hash_sql
from rowferry.functions.fragments import listed, literal, quote, quote_identifiers
from rowferry.operators.joins import lookup
from rowferry.session import get_shuffle_partitions
from rowferry.sources.files import (
    observe_metrics,
    read_files,
    small_table,
    write_files,
    get_write_options,
)
from rowferry.sources.filesystem import Folder


@dataclass(frozen=True)
class TableLayout:
    """A table's file layout: partitioned by an integer column, bucketed by key (Parquet only), or neither."""

    partition_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0

    def write(
        self,
        rows: DataFrame,
        path: str,
        file_format: str,
        metrics: dict[str, str],
        made_from: DataFrame | None = None,
    ) -> dict[str, Any]:
        """Write to a new folder and return ``row_count`` and the given aggregate metrics.

        Range partitioning computes the last stage of ``rows`` twice to size the partitions. To avoid this,
        pass ``made_from``: an upstream DataFrame that is cheap to count and also has the partition column.
        """
        spark = rows.sparkSession
        if self.bucket_by:
            repartitioned_df = rows.repartition(
                self.buckets, *quote_identifiers(self.bucket_by)
            )
            observed_df, observation = observe_metrics(
                repartitioned_df, row_count="count(1)", **metrics
            )
            writer = observed_df.write.bucketBy(self.buckets, *self.bucket_by).sortBy(
                *self.bucket_by
            )
            with _temp_table_name(spark) as table_name:
                writer.saveAsTable(
                    table_name, "parquet", path=Folder(spark, path).qualified()
                )
            return observation.get
        if self.partition_by:
            # Range partitioning writes one file per small partition and splits large ones across tasks as needed.
            if made_from is None:
                range_columns = quote(self.partition_by), F.expr(hash_sql(rows.schema))
                repartitioned_df = rows.repartitionByRange(
                    get_shuffle_partitions(spark), *range_columns
                )
            else:
                repartitioned_df = _repartition_by_weighted_range(
                    rows, made_from, self.partition_by
                )
            observed_df, observation = observe_metrics(
                repartitioned_df, row_count="count(1)", **metrics
            )
            observed_df.write.save(
                path,
                file_format,
                partitionBy=self.partition_by,
                **get_write_options(file_format),
            )
            return observation.get
        return write_files(rows, path, file_format, **metrics)

    def read(
        self,
        spark: SparkSession,
        root: str,
        folders: Sequence[str],
        file_format: str,
        schema: str,
    ) -> DataFrame:
        """Read folders under ``root``. The partition column comes last; bucketed tables use a single folder."""
        paths = [f"{root}/{folder}" for folder in folders]
        if self.bucket_by:
            bucket_keys = listed(self.bucket_by)
            location = literal(Folder(spark, *paths).qualified())
            with _temp_table_name(spark) as table_name:
                spark.sql(
                    f"CREATE TABLE {table_name} ({schema}) USING parquet LOCATION {location} "
                    f"CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}) INTO {self.buckets} BUCKETS"
                )
                return spark.table(table_name)
        # A table's partitions are spread across the output folders of multiple writes.
        options = (
            {"basePath": root, "ignoreInvalidPartitionPaths": "true"}
            if self.partition_by
            else {}
        )
        return read_files(spark, paths, file_format, schema, **options)


DEFAULT_LAYOUT = TableLayout()
BATCH_PARTITIONED_LAYOUT = TableLayout(partition_by="batch_id")


def _repartition_by_weighted_range(
    rows: DataFrame, sizing_df: DataFrame, column: str
) -> DataFrame:
    """Range-partition by ``column`` and a row hash, balancing the ranges by row counts from ``sizing_df``."""
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    row_counts = dict(sizing_df.groupBy(quote(column)).count().collect())
    values = sorted(row_counts, key=lambda value: (value is not None, value))
    offsets = accumulate((row_counts[value] for value in values), initial=0)
    records = (
        {"value": value, "_start": offset, "_size": row_counts[value]}
        for value, offset in zip(values, offsets)
    )
    ranges_df = small_table(
        spark,
        f"value {dict(rows.dtypes)[column]}, _start bigint, _size bigint",
        records,
    )
    position_expr = f"nvl(_start + pmod({hash_sql(rows.schema)}, _size), 0)"
    partition_id = F.expr(
        f"int({position_expr} * {num_partitions} DIV {max(sum(row_counts.values()), 1)})"
    )
    joined_df = lookup(
        rows, F.broadcast(ranges_df), {column: "value"}, null_safe=[column]
    )
    return joined_df.repartitionById(num_partitions, partition_id).drop(
        "_start", "_size"
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. The table is external, so dropping it keeps its files.
    """
    table_name = f"rowferry_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
