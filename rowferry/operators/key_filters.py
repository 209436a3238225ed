"""A Bloom filter over single or composite keys, stored as a table small enough to broadcast.

A key set that is too large to broadcast requires a shuffle join. Prefiltering the wide rows means
that only matching rows and a few false positives are shuffled, instead of the whole table.

Each key hashes to one row of the filter and sets one bit in each of its words (a split-block filter; Putze,
Sanders and Singler, 2007). The filter can therefore be built with an aggregation and probed with a hash join.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.fragments import quote
from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import Keys, filter_by_keys
from rowferry.session import is_auto_broadcastable
from rowferry.sources.scratch import StagedResult, stage

# Caps the filter's bit array at 64 MB. The false positive rate is
# 0.4% for up to 40 million keys, 18% at 100 million and 70% at 200 million.
MOST_BLOCKS = 1_000_000

_KEYS_PER_BLOCK = 40
_WORDS_PER_BLOCK = 8
_BIT_INDEX_WIDTH = 6


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of ``blocks`` blocks over keys of the given ``types``. ``table`` stores the non-empty blocks."""

    table: DataFrame
    blocks: int
    types: dict[str, str]

    @classmethod
    def of(cls, staged: StagedResult, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter from the keys of a staged table. Null is treated as a regular value."""
        num_blocks = min(
            max(math.ceil(staged.metrics["row_count"] / _KEYS_PER_BLOCK), 1),
            MOST_BLOCKS,
        )
        # Skip collated columns: strings that compare equal may hash differently, causing false negatives.
        key_types = {
            name: dtype
            for name, dtype in staged.rows.dtypes
            if name in keys and " collate " not in dtype
        }
        block, masks = _compute_bloom_bits(staged.rows, key_types, num_blocks)
        words = [F.bit_or(mask).alias(name) for name, mask in masks.items()]
        return cls(
            stage(staged.rows.groupBy(block.alias("block")).agg(*words)).rows,
            num_blocks,
            key_types,
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus false positives, with all their columns."""
        return self._probe(rows, "semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the complement of :meth:`passed`: rows whose key is definitely not in the filter."""
        return self._probe(rows, "anti")

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        block, masks = _compute_bloom_bits(rows, self.types, self.blocks)
        might_contain = block == self.table["block"]
        for name, mask in masks.items():
            might_contain &= self.table[name].bitwiseAND(mask) != 0
        return rows.join(F.broadcast(self.table), might_contain, how)


def build_duplicate_key_filter(rows: DataFrame, keys: Sequence[str]) -> KeyFilter:
    """Build a Bloom filter of the duplicate keys. Only the key columns are read and shuffled."""
    key_counts = aggregate(rows, keys, _holders="count(1)")
    return KeyFilter.of(stage(key_counts.filter("_holders > 1").drop("_holders")), keys)


def prefilter_by_keys(rows: DataFrame, changes: DataFrame, on: Keys) -> DataFrame:
    """Prefilter a large table before joining it to stored or staged changes.

    ``on`` lists shared key columns, or maps names in ``rows`` to names in ``changes``. If Spark can broadcast
    the changes, all rows are returned, since none will be shuffled. Otherwise a Bloom filter keeps the rows
    with a changed key, plus false positives.
    """
    if is_auto_broadcastable(changes):
        return rows
    key_pairs = on.items() if isinstance(on, Mapping) else zip(on, on)
    changed_keys = changes.selectExpr(
        *(
            f"{quote(change_key)} AS {quote(row_key)}"
            for row_key, change_key in key_pairs
        )
    )
    return KeyFilter.of(
        StagedResult(changed_keys, {"row_count": changed_keys.count()}), list(on)
    ).passed(rows)


def filter_matching_rows(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`prefilter_by_keys`, then keep only the rows whose key is in ``changes`` (null-safe)."""
    return filter_by_keys(prefilter_by_keys(rows, changes, keys), changes, keys)


def _compute_bloom_bits(
    rows: DataFrame, key_types: dict[str, str], num_blocks: int
) -> tuple[Column, dict[str, Column]]:
    """Return a key's block index and its single-bit mask for each word, keyed by word column name."""
    actual_types = dict(rows.dtypes)
    key_columns = (
        (
            rows[quote(name)]
            if actual_types[name] == dtype
            else rows[quote(name)].cast(dtype)
        )
        for name, dtype in key_types.items()
    )
    key_hash = F.xxhash64(F.lit(0), *key_columns)
    bit_indexes = [
        F.shiftright(F.xxhash64(key_hash), word * _BIT_INDEX_WIDTH).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
        for bit_index in bit_indexes
    ]
    return F.pmod(key_hash, F.lit(num_blocks)), {
        f"word{word}": mask for word, mask in enumerate(masks)
    }
