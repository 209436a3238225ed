"""Discover a table's unique keys, either by guessing from column names or by validating against the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowferry.functions.fingerprints import hash_sql
from rowferry.functions.fragments import (
    all_not_null_sql,
    explode_records_sql,
    literal,
    in_list_sql,
    quote_identifiers,
)
from rowferry.operators.grouping import aggregate
from rowferry.operators.key_filters import filter_matching_rows
from rowferry.operators.profiles import count_values
from rowferry.session import get_shuffle_partitions
from rowferry.sources.files import small_table
from rowferry.sources.scratch import stage

# Column name substrings used to suggest keys for review (CANDIDATE) and to pick one automatically (LIKELY).
CANDIDATE_KEY_NAME_PARTS = ("id", "pk", "key", "code", "num", "no")
LIKELY_KEY_NAME_PARTS = ("empno", "id", "key", "pk", "num")
MAX_SUGGESTIONS = 3

# Performance tuning only; these do not affect results.
_SAMPLE_FRACTION = 0.02
_SETS_PER_PASS = 64
_COUNTEREXAMPLES_PER_SET = 8
_HASHES_PER_TASK = 1_000_000

_HASH_HALVES = ("high", "low")

ColumnSet = frozenset[str]


def guess_key(columns: Sequence[str]) -> str:
    """Return the first column with a key-like name, falling back to the first column."""
    return _match_column_names(columns, LIKELY_KEY_NAME_PARTS)[0]


def suggest_keys(rows: DataFrame) -> DataFrame:
    """Return the first few columns with key-like names, with their counts and an ``is_key`` flag."""
    candidates = _match_column_names(rows.columns, CANDIDATE_KEY_NAME_PARTS)[
        :MAX_SUGGESTIONS
    ]
    counts = count_values(rows.selectExpr(*quote_identifiers(candidates)))
    return counts.withColumnRenamed("column_no", "candidate_no").selectExpr(
        "*", "distinct_count = row_count AS is_key"
    )


def find_minimal_keys(rows: DataFrame, candidate_columns: Sequence[str]) -> DataFrame:
    """Find every minimal combination of the candidate columns that uniquely identifies a row.

    Returns ``key_columns``, ``key_size`` and ``rows_with_null``. Exact duplicates count as one row.

    The search starts from single columns. A non-unique set yields pairs of conflicting rows, and any
    key must include a column in which such a pair differs, so the set is extended with those columns.
    A sample is searched first to save work. A set is accepted only if it is unique across the full table.

    The full table is checked once, against the sets that are unique in the sample. Sets only grow, so a row
    that is unique in all of them stays unique, and the search continues on the conflicting rows only.
    """
    columns = sorted(set(candidate_columns))
    sample = stage(_hash_columns(rows.sample(_SAMPLE_FRACTION, seed=1), columns))
    candidates = _search_minimal_keys(
        sample.rows, columns, [ColumnSet([name]) for name in columns]
    )
    if candidates:
        conflicting_rows = _find_conflicting_rows(
            _hash_columns(rows, columns),
            columns,
            candidates,
            sample.metrics["row_count"] / _SAMPLE_FRACTION,
        )
        candidates = _search_minimal_keys(
            stage(conflicting_rows).rows, columns, candidates
        )
    return _describe_keys(rows, [sorted(key) for key in candidates])


def _match_column_names(columns: Sequence[str], substrings: Sequence[str]) -> list[str]:
    return [
        name
        for name in columns
        if any(substring in name.lower() for substring in substrings)
    ] or [columns[0]]


def _extend_candidates(
    candidates: Sequence[ColumnSet], difference_set: ColumnSet
) -> list[ColumnSet]:
    """Return the minimal sets that contain a candidate and at least one column of ``difference_set``."""
    unaffected = [candidate for candidate in candidates if candidate & difference_set]
    extended = (
        candidate | {name}
        for candidate in candidates
        if not candidate & difference_set
        for name in sorted(difference_set)
    )
    return unaffected + [
        candidate
        for candidate in extended
        if not any(other <= candidate for other in unaffected)
    ]


def _hash_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a full-row hash as ``content``, plus two hashes for each of the given columns.

    Any two rows of the table could collide here, so a column set's values are hashed to 128 bits. Each
    column is hashed only once, with its own salt, and a set's hash is the XOR of its columns' hashes.
    """
    hashes = [
        f"{hash_sql([rows.schema[name]], salt=2 * column_index + half_index)} AS {half}{column_index}"
        for column_index, name in enumerate(columns)
        for half_index, half in enumerate(_HASH_HALVES)
    ]
    return rows.selectExpr(f"{hash_sql(rows.schema)} AS content", *hashes)


def _combine_hashes_sql(half: str, columns: Sequence[str], one: ColumnSet) -> str:
    return " ^ ".join(f"{half}{columns.index(name)}" for name in sorted(one))


def _search_minimal_keys(
    hashed: DataFrame, columns: Sequence[str], candidates: list[ColumnSet]
) -> list[ColumnSet]:
    """Find the minimal keys of the hashed rows that contain one of the candidate sets."""
    checked: set[ColumnSet] = set()
    while batch := [candidate for candidate in candidates if candidate not in checked][
        :_SETS_PER_PASS
    ]:
        for difference_set in _counterexamples(hashed, columns, batch):
            candidates = _extend_candidates(candidates, difference_set)
        checked.update(batch)
    return candidates


def _find_conflicting_rows(
    hashed: DataFrame,
    columns: Sequence[str],
    candidates: Sequence[ColumnSet],
    estimated_row_count: float,
) -> DataFrame:
    """Return the distinct hashed rows that match a different row on at least one candidate set.

    Each row is shuffled as one 64-bit hash per set. Hash collisions only add false positives.
    """
    key_hashes_sql = f"explode(array({', '.join(_combine_hashes_sql('low', columns, candidate) for candidate in candidates)})) AS mark"
    distinct_rows = hashed.select(
        "content", *(f"low{index}" for index in range(len(columns)))
    ).distinct()
    # Nearly all hashes are unique, so partial aggregation before the shuffle would only fill memory and spill.
    num_partitions = max(
        get_shuffle_partitions(hashed.sparkSession),
        int(estimated_row_count * len(candidates) / _HASHES_PER_TASK),
    )
    hash_counts = aggregate(
        distinct_rows.selectExpr(key_hashes_sql).repartition(num_partitions, "mark"),
        ["mark"],
        holders="count(1)",
    )
    duplicate_hashes = stage(
        hash_counts.filter("holders > 1").select("mark").hint("rebalance")
    ).rows
    return (
        filter_matching_rows(
            hashed.selectExpr("*", key_hashes_sql), duplicate_hashes, ["mark"]
        )
        .drop("mark")
        .distinct()
    )


def _counterexamples(
    hashed: DataFrame, columns: Sequence[str], tested: Sequence[ColumnSet]
) -> list[ColumnSet]:
    """Sample a few conflicting row pairs per non-unique set, and return the columns in which each pair differs."""
    key_hashes_sql = explode_records_sql(
        {
            "set_no": str(index),
            **{
                half: _combine_hashes_sql(half, columns, candidate)
                for half in _HASH_HALVES
            },
        }
        for index, candidate in enumerate(tested)
    )
    groups = aggregate(
        hashed.selectExpr("content", key_hashes_sql),
        ["set_no", *_HASH_HALVES],
        one="min(content)",
        other="max(content)",
    )
    conflicts = groups.filter("one != other").selectExpr(
        "*", f"pmod(low, {_COUNTEREXAMPLES_PER_SET}) AS draw"
    )
    pairs = {
        row.pair
        for row in aggregate(
            conflicts, ["set_no", "draw"], pair="min(struct(one, other))"
        ).collect()
    }
    if not pairs:
        return []
    conflicting_rows = hashed.filter(
        in_list_sql(
            "content", sorted({row_hash for pair in pairs for row_hash in pair})
        )
    )
    column_hashes = {
        row.content: list(zip(row[1::2], row[2::2]))
        for row in conflicting_rows.distinct().collect()
    }
    difference_sets = {
        ColumnSet(
            name
            for name, a, b in zip(columns, column_hashes[left], column_hashes[right])
            if a != b
        )
        for left, right in pairs
    }
    return sorted(
        difference_sets, key=lambda column_set: (len(column_set), sorted(column_set))
    )


def _describe_keys(rows: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    if not keys:
        schema = "key_columns string, key_size int, rows_with_null bigint"
        return small_table(rows.sparkSession, schema, [])
    key_columns = sorted({name for key in keys for name in key})
    rows_with_null = rows.filter(f"NOT ({all_not_null_sql(key_columns)})").distinct()
    null_counts = {
        f"nulls{index}": f"count_if(NOT ({all_not_null_sql(key)}))"
        for index, key in enumerate(keys)
    }
    return aggregate(rows_with_null, [], **null_counts).selectExpr(
        explode_records_sql(
            {
                "key_columns": literal(",".join(key)),
                "key_size": str(len(key)),
                "rows_with_null": count_column,
            }
            for key, count_column in zip(keys, null_counts)
        )
    )
