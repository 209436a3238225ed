"""Joins on a skewed key, where a single value may account for any fraction of the rows.

Adaptive query execution only handles skew for some plans and settings. This module counts and salts
the hot keys explicitly, so that tasks stay roughly balanced regardless of session configuration.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.selection import is_small_table
from rowferry.operators.grouping import aggregate
from rowferry.session import get_shuffle_partitions
from rowferry.sources.scratch import StagedResult, stage

# Salt buckets hash to arbitrary partitions, so they must be smaller than a partition for the load to even out.
_PIECES_PER_PARTITION = 4
SMALLEST_PIECE = 256


@dataclass(frozen=True)
class SkewedKey:
    """The join key ``name``, whose distribution in the joined rows is estimated from ``counted``.

    Key counts are computed lazily and cached. They only affect how work is distributed, never the result.
    """

    counted: DataFrame
    name: str

    @cached_property
    def repeated(self) -> StagedResult:
        """Key values that occur in more than one row, with the row count in ``company``."""
        counts_df = aggregate(self.counted, [self.name], company="count(1)").filter(
            "company > 1"
        )
        return stage(counts_df, total="sum(company)", most="max(company)")

    def join(
        self, rows: DataFrame, table: StagedResult, how: str = "inner"
    ) -> DataFrame:
        """Join a narrow table, using a broadcast join if it is small and a salted join otherwise."""
        if is_small_table(table):
            return rows.join(F.broadcast(table.rows), self.name, how)
        return self.salted_join(rows, table.rows, how)

    def salted_join(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, splitting the rows of each hot key into salt buckets.

        Matching rows of ``table`` are replicated for each bucket. A key is hot if it fills more than one
        bucket, so there are fewer hot keys than buckets, and only that list is broadcast. A row's salt is
        a hash of its content, so it is deterministic across task retries.
        """
        num_buckets = _PIECES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        bucket_size = max(
            math.ceil((self.repeated.metrics["total"] or 0) / num_buckets),
            SMALLEST_PIECE,
        )
        if (self.repeated.metrics["most"] or 0) <= bucket_size:
            return rows.join(table, self.name, how)

        hot_keys_df = self.repeated.rows.filter(F.col("company") > bucket_size)
        salt_counts_df = F.broadcast(
            hot_keys_df.select(
                self.name, F.ceil(F.col("company") / bucket_size).alias("salts")
            )
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.join(salt_counts_df, self.name, "left")
                .withColumn("salt", salt)
                .drop("salts")
            )

        hashed_salt = F.when(F.isnull("salts"), 0).otherwise(
            F.pmod(F.xxhash64(*rows.columns), "salts")
        )
        exploded_salt = F.explode(F.expr("sequence(0L, coalesce(salts, 1) - 1)"))
        return (
            add_salt(rows, hashed_salt)
            .join(add_salt(table, exploded_salt), [self.name, "salt"], how)
            .drop("salt")
        )
