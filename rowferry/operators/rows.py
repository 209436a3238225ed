"""Union, replicate and limit rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.fragments import literal, quote
from rowferry.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_distinct(dfs: Iterable[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns`` across several DataFrames."""
    return union_all(df.selectExpr(*map(quote, columns)) for df in dfs).distinct()


def union_tagged(dfs_by_tag: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames by column name, recording each row's origin in a leading ``tag_column``."""
    return union_all(
        df.selectExpr(f"{literal(tag)} AS {quote(tag_column)}", "*")
        for tag, df in dfs_by_tag.items()
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by its ``count_column`` value, which must be positive, and drop that column.

    Large counts are split into chunks that are exploded by separate tasks.
    """
    count_sql = quote(count_column)
    chunk_size = _COPIES_PER_CHUNK
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(0L, {count_sql} - 1, {chunk_size})) AS _done"
    )
    # Set an explicit partition count, or AQE would coalesce these tiny partitions again.
    exploded_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession)
    ).selectExpr(
        "*",
        f"explode(array_repeat(0, int(least({count_sql} - _done, {chunk_size})))) AS _copy",
    )
    return exploded_df.drop(count_column, "_done", "_copy")


def get_top_rows(df: DataFrame, limit: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, numbered in ``row_no`` (TOP n).

    Each task keeps only its own top rows, which avoids a full sort. For a deterministic
    SAMPLE n, order by :func:`rowferry.functions.numbers.random_value`.
    """
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )
