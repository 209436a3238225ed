"""Audit document filter interactions: what each filter removes under every ordering, and at what cost.

The filters that a document fails are encoded as a bitmask. All reports are derived from document counts per
group and mask, so five filters reduce the corpus to at most 32 counts per group before any ordering is evaluated.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations
from string import ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.fragments import literal
from rowferry.llm.skew import SkewedKey
from rowferry.llm.term_matrix import build_term_matrix
from rowferry.operators.grouping import aggregate
from rowferry.sources.scratch import stage

FILTERS = "ABCDE"

_MAX_FILTERS = 20


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for filters A to D. A document fails filter E if one with a smaller id has the same text.

    ``more`` holds SQL conditions for additional filters F, G and so on. A row fails a filter if its
    condition is true; a null result counts as a pass.
    """

    least_words: int = 200
    least_distinct_percent: int = 50
    most_capitals_percent: int = 2
    forbidden: str = "[#$%&*|]"
    more: Sequence[str] = ()

    def __post_init__(self) -> None:
        if len(FILTERS) + len(self.more) > _MAX_FILTERS:
            raise ValueError(
                f"the orders of more than {_MAX_FILTERS} filters cannot be counted in 64 bits"
            )

    @property
    def filters(self) -> str:
        """The letters identifying all configured filters."""
        return ascii_uppercase[: len(FILTERS) + len(self.more)]


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    part: str = "source",
    limits: FilterThresholds = FilterThresholds(),
    orders: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`build_filter_order_report` on the output of :func:`compute_failure_masks`, grouped by column ``part``.

    ``labels`` has the columns ``doc_id``, ``quality`` and ``toxic``. A document is good or toxic if any of its
    label rows has a 1 in the corresponding column; null ids and labels never match. Empty input returns no rows.
    """
    label_flags = aggregate(
        labels, ["doc_id"], good="bool_or(quality = 1)", toxic="bool_or(toxic = 1)"
    )
    # Pre-aggregate so the join sees only a few rows per id, however many documents share that id.
    doc_counts = aggregate(
        compute_failure_masks(documents, part, limits),
        ["doc_id", "part", "fails"],
        documents="count(1)",
    )
    mask_counts = aggregate(
        doc_counts.join(label_flags.filter("good OR toxic"), "doc_id", "left"),
        ["part", "fails"],
        documents="sum(documents)",
        **{name: f"sum(IF({name}, documents, 0))" for name in ("good", "toxic")},
    )
    return build_filter_order_report(mask_counts, limits.filters, orders)


def compute_failure_masks(
    documents: DataFrame,
    part: str = "source",
    limits: FilterThresholds = FilterThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``part`` and the bitmask ``fails`` for each document. The lowest bit is filter A.

    A (too few words) and B (too few distinct words) are computed from the document-term matrix. C flags too high
    a ratio of the letters A to Z to all code points, D a forbidden character, and E an exact duplicate by SHA-256.

    A null text or part is treated as an empty string, and texts are never truncated. Repeated rows are all
    counted, but rows with the same id are not duplicates of each other, and rows with a null id are excluded
    from duplicate detection. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(documents[part].cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.expr(_bitmask_sql(limits.more, len(FILTERS))).alias("more_fails"),
    )
    uppercase_count_sql = "octet_length(regexp_replace(text, '[^A-Z]+', ''))"
    features = texts.selectExpr(
        "*",
        f"100L * {uppercase_count_sql} > {limits.most_capitals_percent}L * length(text) AS shouts",
        f"text RLIKE {literal(limits.forbidden)} AS has_forbidden",
        "unhex(sha2(text, 256)) AS digest",
    )
    matrix = build_term_matrix(
        features, [name for name in features.columns if name != "text"]
    )
    doc_stats = stage(matrix.row_totals()).rows
    duplicates = aggregate(
        doc_stats, ["digest"], first_id="min(doc_id)", last_id="max(doc_id)"
    ).filter("first_id < last_id")
    failure_conditions = (
        f"words < {limits.least_words}",
        f"100 * distinct_words < {limits.least_distinct_percent} * words",
        "shouts",
        "has_forbidden",
        "doc_id > first_id",
    )
    flagged = SkewedKey(doc_stats, "digest").join(
        doc_stats, stage(duplicates.drop("last_id")), "left"
    )
    return flagged.selectExpr(
        "doc_id", "part", f"{_bitmask_sql(failure_conditions)} + more_fails AS fails"
    )


def build_filter_order_report(
    mask_counts: DataFrame, filters: str, orders: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, including rows with zero counts.

    If ``orders`` is empty, all permutations are reported. An explicit order may omit filters.

    ``mask_counts`` has one row per ``part`` and bitmask ``fails``, with the number of ``documents`` and how many
    of them are ``good`` and ``toxic``. The mask's bits map to the letters of ``filters``, lowest bit first.

    ``kept`` counts the documents remaining after a step and ``removed`` those that the step drops, including
    ``good_lost`` and ``toxic_lost``. ``redundant`` counts documents that fail the step's filter but were already
    removed, and ``unique_fails`` those that fail only this filter. ``shapley`` sums the filter's removals over all
    permutations, reported or not, so a part's document count times the number of permutations must fit in 64 bits.
    """
    for order in orders:
        if not 0 < len(order) == len(set(order) & set(filters)):
            raise ValueError(
                f"an order must name some of the filters {filters} once each, not {order!r}"
            )
    filter_bits = {name: 1 << position for position, name in enumerate(filters)}
    steps_sql = ", ".join(
        f"('{order}', {step + 1}, {filter_bits[name]}, {sum(map(filter_bits.get, order[:step]))})"
        for order in dict.fromkeys(orders) or map("".join, permutations(filters))
        for step, name in enumerate(order)
    )

    def sum_if(condition: str, value: str = "cell.documents") -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + IF({condition}, {value}, 0))"

    fails_step = "cell.fails & own != 0"
    removed_at_step = "cell.fails & (own | earlier) = own"
    counts_by_part = aggregate(
        mask_counts,
        ["part"],
        cells="collect_list(struct(fails, documents, good, toxic))",
    )
    return counts_by_part.selectExpr(
        "*", f"inline(array({steps_sql})) AS (filter_order, step, own, earlier)"
    ).selectExpr(
        *("part", "filter_order", "step"),
        f"{sum_if('cell.fails & (own | earlier) = 0')} AS kept",
        f"{sum_if(removed_at_step)} AS removed",
        f"{sum_if(f'{fails_step} AND cell.fails & earlier != 0')} AS redundant",
        f"{sum_if('cell.fails = own')} AS unique_fails",
        f"{sum_if(removed_at_step, 'cell.good')} AS good_lost",
        f"{sum_if(removed_at_step, 'cell.toxic')} AS toxic_lost",
        # Among the filters that a document fails, each runs first in the same number of permutations.
        f"{sum_if(fails_step, f'cell.documents * {math.factorial(len(filters))} DIV bit_count(cell.fails)')} AS shapley",
    )


def _bitmask_sql(conditions: Sequence[str], first_bit: int = 0) -> str:
    return (
        " + ".join(
            f"IF({condition}, {1 << position}, 0)"
            for position, condition in enumerate(conditions, first_bit)
        )
        or "0"
    )
