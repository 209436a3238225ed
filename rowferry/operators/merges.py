"""Plan merges and incremental loads into an existing target table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowferry.functions.fragments import (
    all_not_null_sql,
    literal,
    quote,
    quote_identifiers,
)
from rowferry.operators.checksums import key_checksums
from rowferry.operators.joins import lookup
from rowferry.operators.pairs import align

CONFLICT_POLICIES = ("overwrite", "skip", "append")


@dataclass(frozen=True)
class Merge:
    """The rows to insert and, optionally, the keys whose existing rows they replace."""

    additions: DataFrame
    replaced_keys: DataFrame | None = None


def plan_merge(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    on_conflict: str,
    suffix: str = "_dup",
) -> Merge:
    """Build a merge plan that resolves key conflicts with the target. Null keys never conflict.

    ``overwrite`` replaces the existing rows, ``skip`` drops the incoming rows, and ``append`` keeps
    both, adding a suffix to the incoming row's last string key. Rows are never deduplicated.
    """
    if on_conflict not in CONFLICT_POLICIES:
        raise ValueError(
            f"unknown conflict policy {on_conflict!r}; use one of {CONFLICT_POLICIES}"
        )
    existing_keys_df = target_df.selectExpr(*quote_identifiers(keys)).distinct()
    if on_conflict == "overwrite":
        return Merge(
            source_df,
            source_df.selectExpr(*quote_identifiers(keys))
            .filter(all_not_null_sql(keys))
            .distinct(),
        )
    if on_conflict == "skip":
        return Merge(lookup(source_df, existing_keys_df, keys, "anti"))

    string_keys = [
        key for key in keys if isinstance(source_df.schema[key].dataType, StringType)
    ]
    if not string_keys:
        raise ValueError(f"the suffix needs a text column among the keys {list(keys)}")
    key = quote(string_keys[-1])
    flagged_df = lookup(
        source_df, existing_keys_df.selectExpr("*", "true AS _taken"), keys
    )
    suffixed_key = F.expr(f"IF(_taken, {key} || {literal(suffix)}, {key})")
    return Merge(flagged_df.withColumn(string_keys[-1], suffixed_key).drop("_taken"))


def classify_key_actions(
    target_dfs: Sequence[DataFrame], source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incremental load ``action``, ``source_rows`` and ``target_rows`` per non-null source key.

    A key is ``inserted`` if it is missing from the target, ``unchanged`` if the target has the same
    rows with the same duplicate counts, and ``updated`` otherwise.

    The target is passed as one or more DataFrames with the same columns, whose keys may overlap. Each is
    checksummed and joined separately, so one that is bucketed by the keys is not shuffled.
    """
    keys_not_null = all_not_null_sql(keys)
    pairs = [
        align(source_df.filter(keys_not_null), target_df.filter(keys_not_null), keys)
        for target_df in target_dfs
    ]
    checksums_df = key_checksums(pairs[0].source, keys, "_new").selectExpr(
        "*", "array_repeat(0L, size(_new)) AS _old"
    )
    combined_checksum = F.expr(
        "zip_with(_old, nvl(_piece, array()), (so_far, more) -> so_far + nvl(more, 0))"
    )
    for pair in pairs:
        joined_df = lookup(
            checksums_df, key_checksums(pair.target, keys, "_piece"), keys, unique=True
        )
        checksums_df = joined_df.withColumn("_old", combined_checksum).drop("_piece")
    return checksums_df.selectExpr(
        *quote_identifiers(keys),
        "CASE WHEN _old[0] = 0 THEN 'inserted' WHEN _old = _new THEN 'unchanged' ELSE 'updated' END AS action",
        "_new[0] AS source_rows",
        "_old[0] AS target_rows",
    )


def plan_incremental_merge(
    source_df: DataFrame, actions_df: DataFrame, keys: Sequence[str]
) -> Merge:
    """Build the upsert plan that applies the actions from :func:`classify_key_actions`."""

    def select_keys(condition: str) -> DataFrame:
        return actions_df.filter(condition).selectExpr(*quote_identifiers(keys))

    additions_df = lookup(source_df, select_keys("action != 'unchanged'"), keys, "semi")
    return Merge(additions_df, select_keys("action = 'updated'"))


def get_high_water_mark(
    target_df: DataFrame | None, batch_column: str, last_successful_batch: int | None
) -> int | None:
    """Return the greater of the last successful batch and the target's max batch, or None if neither exists.

    The target is checked because a run may have written its rows and then failed to log them.
    """
    if target_df is None:
        return last_successful_batch
    # This filter lets the scan use file statistics to skip batches already logged as successful.
    max_batch = (
        target_df.filter(
            build_incremental_predicate(batch_column, last_successful_batch)
        )
        .selectExpr(f"max({quote(batch_column)})")
        .first()[0]
    )
    return last_successful_batch if max_batch is None else max_batch


def build_incremental_predicate(batch_column: str, high_water_mark: int | None) -> str:
    """Build a predicate for batches above the high-water mark, using a literal to allow pushdown."""
    return (
        "true"
        if high_water_mark is None
        else f"{quote(batch_column)} > {int(high_water_mark)}"
    )


def read_increment(
    source_df: DataFrame,
    target_df: DataFrame | None,
    batch_column: str,
    last_successful_batch: int | None,
) -> tuple[DataFrame, int | None]:
    """Return the source rows above :func:`get_high_water_mark`, and the mark. Retries never reload a row."""
    high_water_mark = get_high_water_mark(
        target_df, batch_column, last_successful_batch
    )
    return (
        source_df.filter(build_incremental_predicate(batch_column, high_water_mark)),
        high_water_mark,
    )
