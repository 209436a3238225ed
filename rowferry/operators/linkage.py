"""Match rows whose key changed during migration, using their non-key columns.

Implements probabilistic record linkage (Fellegi and Sunter, 1969). Rows that still match by key
are used to estimate how often each column agrees for true matches and how often it agrees by
chance. Each candidate pair is then scored by summing its agreement and disagreement weights.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import DataFrame

from rowferry.functions.fingerprints import hash_sql
from rowferry.functions.fragments import (
    all_not_null_sql,
    explode_records_sql,
    literal,
    quote,
)
from rowferry.operators.grouping import aggregate, get_first_per_key
from rowferry.operators.joins import lookup
from rowferry.operators.pairs import TablePair
from rowferry.sources.scratch import stage

# Affects performance only: selects the cheaper of two search strategies with identical results.
_MAX_SMALL_BLOCK_ROWS = 8
_UNTRAINED_SURVIVAL, _UNTRAINED_CHANCE = 0.9, 0.1
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class LinkageRecords:
    """Source and target rows as a ``key`` and ``cells``, an array of one hash per non-key column."""

    source: DataFrame
    target: DataFrame
    width: int
    source_count: int


@dataclass(frozen=True)
class ColumnMatchProbabilities:
    """A column's agreement probability for matches (m, ``survival``) and non-matches (u, ``chance``)."""

    survival: float
    chance: float

    @property
    def agreement_weight(self) -> float:
        """Log-odds contribution when the column agrees; never negative."""
        return max(math.log(self.survival / self.chance), 0.0)

    @property
    def disagreement_weight(self) -> float:
        """Log-odds contribution when the column disagrees; never positive."""
        return min(math.log((1 - self.survival) / (1 - self.chance)), 0.0)


def get_uniquely_keyed_records(pair: TablePair) -> LinkageRecords:
    """Return the deduplicated rows whose single-column key is non-null and unique on their side."""
    (key,) = pair.keys
    hash_exprs = {
        f"cell{i}": hash_sql([field]) for i, field in enumerate(pair.compared)
    }
    hashed_df = pair.stacked(
        f"{quote(key)} AS key",
        *(f"{expr} AS {name}" for name, expr in hash_exprs.items()),
    )
    records_df = aggregate(
        hashed_df.filter(all_not_null_sql(["key"])),
        ["_in_source", "key"],
        cells=f"array({', '.join(f'min({name})' for name in hash_exprs)})",
        is_single=" AND ".join(f"min({name}) = max({name})" for name in hash_exprs),
    )
    staged = stage(records_df.filter("is_single"), in_source="count_if(_in_source)")
    side_dfs = (
        staged.rows.filter(s).select("key", "cells")
        for s in ("_in_source", "NOT _in_source")
    )
    return LinkageRecords(*side_dfs, len(hash_exprs), staged.metrics["in_source"])


def estimate_match_probabilities(
    records: LinkageRecords, training_filter: str = "true"
) -> list[ColumnMatchProbabilities]:
    """Estimate each column's m and u probabilities from rows whose ``key`` exists on both sides.

    Chance agreement is derived from value frequencies, which avoids pairing non-matching rows.
    """
    training_df = records.source.filter(training_filter).join(
        records.target.withColumnRenamed("cells", "moved"), "key"
    )
    observations_sql = explode_records_sql(
        [
            {
                "value": "cell",
                "in_source": "1",
                "survived": "int(cell = moved[position])",
            },
            {"value": "moved[position]", "in_source": "0", "survived": "0"},
        ]
    )
    exploded_df = training_df.selectExpr(
        "moved", "posexplode(cells) AS (position, cell)"
    )
    value_counts_df = aggregate(
        exploded_df.selectExpr("position", observations_sql),
        ["position", "value"],
        anchors="sum(in_source)",
        agreeing="double(sum(in_source)) * sum(1 - in_source)",
        survived="sum(survived)",
    )
    totals_df = aggregate(
        value_counts_df,
        ["position"],
        **{name: f"sum({name})" for name in ("anchors", "agreeing", "survived")},
    )
    match_probs = [
        ColumnMatchProbabilities(_UNTRAINED_SURVIVAL, _UNTRAINED_CHANCE)
    ] * records.width
    for stats in totals_df.collect():
        non_match_count = stats.anchors * (stats.anchors - 1)
        match_probs[stats.position] = ColumnMatchProbabilities(
            min((stats.survived + _UNTRAINED_SURVIVAL) / (stats.anchors + 1), 1 - 1e-9),
            min(
                (stats.agreeing - stats.survived + _UNTRAINED_CHANCE)
                / (non_match_count + 1),
                1 - 1e-9,
            ),
        )
    return match_probs


def link_records(
    records: LinkageRecords,
    match_probs: Sequence[ColumnMatchProbabilities],
    max_mismatches: int = 2,
) -> DataFrame:
    """Return the best ``source_key`` and its probability ``score`` per ``target_key``, or nulls.

    Candidates are the source rows that differ in at most ``max_mismatches`` columns. If there are
    none, falls back to rows that agree in over 60% of the columns with a match probability above
    0.5. Both searches are exhaustive regardless of block size, and ties go to the lowest key.
    """
    agreement_exprs = [
        f"source_cells[{i}] = target_cells[{i}]" for i in range(records.width)
    ]
    match_weight_sql = " + ".join(
        f"IF({agrees}, {literal(p.agreement_weight)}, {literal(p.disagreement_weight)})"
        for agrees, p in zip(agreement_exprs, match_probs)
    )
    prior = -math.log(max(records.source_count, 1))
    mismatch_count_sql = " + ".join(f"int(NOT {agrees})" for agrees in agreement_exprs)

    def select_best_matches(
        pairs_df: DataFrame, mismatch_limit: int, score_filter: str = "true"
    ) -> DataFrame:
        eligible_df = pairs_df.filter(f"{mismatch_count_sql} <= {mismatch_limit}")
        scored_df = eligible_df.selectExpr(
            "target_key",
            "source_key",
            f"-({literal(prior)} + {match_weight_sql}) AS doubt",
        )
        return get_first_per_key(
            scored_df.filter(score_filter), ["target_key"], ["doubt", "source_key"]
        )

    best_df = select_best_matches(
        _generate_candidate_pairs(records, match_probs, range(max_mismatches + 1)),
        max_mismatches,
    )
    if fallback_range := range(max_mismatches + 1, math.ceil(2 * records.width / 5)):
        first_pass_df = stage(best_df).rows
        unmatched_df = stage(
            lookup(
                records.target,
                first_pass_df,
                {"key": "target_key"},
                "anti",
                unique=True,
            )
        ).rows
        pairs_df = _generate_candidate_pairs(
            replace(records, target=unmatched_df),
            match_probs,
            fallback_range,
            -prior,
            _break_even(records, fallback_range),
        )
        best_df = first_pass_df.unionByName(
            select_best_matches(pairs_df, fallback_range[-1], "doubt < 0")
        )
    return lookup(
        records.target.selectExpr("key AS target_key"),
        best_df,
        ["target_key"],
        unique=True,
    ).selectExpr("target_key", "source_key", "1 / (1 + exp(doubt)) AS score")


def evaluate_links(
    records: LinkageRecords, links_df: DataFrame, holdout_filter: str
) -> DataFrame:
    """Return one row with correct, mismatched and unmatched counts and accuracy on the holdout set."""
    holdout_df = records.source.filter(holdout_filter).select("key")
    return aggregate(
        lookup(links_df, holdout_df, {"target_key": "key"}, "semi"),
        [],
        anchors="count(1)",
        correct="count_if(source_key = target_key)",
        mismatched="count_if(source_key != target_key)",
        unmatched="count_if(source_key IS NULL)",
        accuracy="try_divide(count_if(source_key = target_key), count(1))",
    )


def _generate_candidate_pairs(
    records: LinkageRecords,
    match_probs: Sequence[ColumnMatchProbabilities],
    differences: range,
    min_weight: float = -math.inf,
    direct_join_limit: int = 0,
) -> DataFrame:
    """Return pairs that include each target row's best match within ``differences`` and above ``min_weight``.

    Columns are split into one more blocking key than the number of allowed mismatches, so every
    qualifying pair agrees on at least one key. Small blocks are joined directly, as are blocks
    with at most ``direct_join_limit`` rows on either side. Oversized blocks are instead joined on
    every column subset that omits the allowed mismatches, which lets the source be deduplicated
    to one representative row per signature.
    """
    blocking_keys = _build_balanced_blocks(match_probs, differences[-1] + 1)
    source_df = _add_blocking_signatures(records.source, "source", blocking_keys)
    target_df = _add_blocking_signatures(records.target, "target", blocking_keys)
    source_oversized_df = _find_oversized_blocks(
        source_df, max(direct_join_limit, _MAX_SMALL_BLOCK_ROWS)
    )
    oversized = stage(
        lookup(
            source_oversized_df,
            _find_oversized_blocks(target_df, direct_join_limit),
            ["signature"],
            "semi",
            unique=True,
        )
        if direct_join_limit
        else source_oversized_df
    )
    direct_pairs_df = lookup(
        target_df,
        lookup(source_df, oversized.rows, ["signature"], "anti"),
        ["signature"],
        "inner",
    )
    if not oversized.metrics["row_count"]:
        return direct_pairs_df

    column_subsets = [
        subset
        for size in range(
            max(records.width - differences[-1], 0), records.width - differences[0] + 1
        )
        for subset in combinations(range(records.width), size)
        if _compute_match_weight(match_probs, subset) > min_weight - _ROUNDING_MARGIN
    ]

    def reblock_oversized(blocked_df: DataFrame, side: str) -> DataFrame:
        oversized_rows_df = lookup(
            blocked_df, oversized.rows, ["signature"], "semi"
        ).drop("signature")
        return _add_blocking_signatures(
            oversized_rows_df.distinct().toDF("key", "cells"), side, column_subsets
        )

    representatives_df = get_first_per_key(
        reblock_oversized(source_df, "source"), ["signature"], ["source_key"]
    )
    return direct_pairs_df.unionByName(
        lookup(
            reblock_oversized(target_df, "target"),
            representatives_df,
            ["signature"],
            "inner",
        )
    )


def _break_even(records: LinkageRecords, differences: range) -> int:
    """Return the largest block size for which a direct join costs no more than enumerating column subsets."""
    return min(
        sum(math.comb(records.width, count) for count in differences),
        records.source_count,
    )


def _find_oversized_blocks(blocked_df: DataFrame, size: int) -> DataFrame:
    return (
        aggregate(blocked_df, ["signature"], size="count(1)")
        .filter(f"size > {size}")
        .select("signature")
    )


def _compute_match_weight(
    match_probs: Sequence[ColumnMatchProbabilities], agreeing: Sequence[int]
) -> float:
    return sum(
        p.agreement_weight if i in agreeing else p.disagreement_weight
        for i, p in enumerate(match_probs)
    )


def _build_balanced_blocks(
    match_probs: Sequence[ColumnMatchProbabilities], count: int
) -> list[list[int]]:
    """Split the columns into ``count`` blocking keys with similar chance-agreement probabilities."""
    blocks: list[list[int]] = [[] for _ in range(count)]
    for position in sorted(
        range(len(match_probs)), key=lambda i: match_probs[i].chance
    ):
        max(
            blocks, key=lambda block: math.prod(match_probs[i].chance for i in block)
        ).append(position)
    return blocks


def _add_blocking_signatures(
    records_df: DataFrame, side: str, column_sets: Sequence[Sequence[int]]
) -> DataFrame:
    # Encode the sets as data: with thousands of sets, one expression each is too large to compile.
    used_positions = sorted(set().union(*column_sets))
    masks_sql = literal(
        json.dumps(
            [[int(i in columns) for i in used_positions] for columns in column_sets]
        )
    )
    masked_df = records_df.selectExpr(
        "*",
        f"posexplode(from_json({masks_sql}, 'array<array<int>>')) AS (set_no, mask)",
    )
    masked_cells_sql = ", ".join(
        f"cells[{i}] * mask[{mask_index}]"
        for mask_index, i in enumerate(used_positions)
    )
    return masked_df.selectExpr(
        f"key AS {side}_key",
        f"cells AS {side}_cells",
        f"xxhash64(set_no, {masked_cells_sql}) AS signature",
    )
