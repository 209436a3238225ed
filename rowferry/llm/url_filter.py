"""Allow or block web pages by URL, using a matching rule if there is one and a model otherwise.

The model is a gradient-boosted tree ensemble over lexical features and target-encoded URL affixes.
Training and inference use only DataFrame and SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.fragments import explode_records_sql, literal, in_list_sql
from rowferry.llm.boosting import NODE_SCHEMA, BoostingParams, Forest, fit_forest
from rowferry.llm.selection import rename_staged_columns
from rowferry.llm.skew import SkewedKey
from rowferry.llm.url_lists import with_matching_rule
from rowferry.llm.urls import (
    AFFIXES,
    ALLOW,
    BLOCK,
    LEXICAL_FEATURES,
    count_bin_sql,
    with_host_and_path,
)
from rowferry.operators.grouping import aggregate
from rowferry.sources.files import small_table
from rowferry.sources.scratch import StagedResult, stage

# Host keywords that indicate advertising, adult content, gambling, drug sales or piracy.
UNWANTED_WORDS = (
    *("ads", "adserver", "spam"),
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "poker", "slots"),
    *("pills", "viagra"),
    *("keygen", "warez"),
)

_NUM_FOLDS = 5
_BLOCK_RATE_BINS = 16
# Defaults for an affix that is absent from the training data: zero count and a 50% block rate.
_UNSEEN_DEFAULTS = {"seen": 0, "blocked": _BLOCK_RATE_BINS // 2}
_STATISTIC_DEFAULTS = {
    f"{affix}_{stat}": default
    for affix in AFFIXES
    for stat, default in _UNSEEN_DEFAULTS.items()
}
FEATURES = (*LEXICAL_FEATURES, *_STATISTIC_DEFAULTS)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict must be {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule's display name in results, such as ``example.com/ads/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees and a lookup table of each affix's frequency and block rate.

    Affix statistics are out-of-fold: each URL is hashed into one of five folds and uses statistics from
    the other four. This keeps a URL's own label from leaking into its features, in training or inference.
    """

    forest: Forest
    statistics: StagedResult

    def score(self, pages: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols``, ``host``, ``path`` and ``score``, the probability that the page should be blocked."""
        features_df = _join_statistics(_described(pages, *keep_cols), self.statistics)
        return features_df.selectExpr(
            *keep_cols, "host", "path", f"{self.forest.probability()} AS score"
        )

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables in a new directory."""
        nodes_df = small_table(
            self.statistics.rows.sparkSession, NODE_SCHEMA, self.forest.nodes()
        )
        nodes_df.write.parquet(f"{path}/trees")
        self.statistics.rows.write.parquet(f"{path}/suffixes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UrlModel":
        """Load a model written by :meth:`save`."""
        statistics_df = spark.read.parquet(f"{path}/suffixes")
        forest = Forest.from_nodes(spark.read.parquet(f"{path}/trees"))
        return cls(
            forest, StagedResult(statistics_df, {"row_count": statistics_df.count()})
        )


def fit_url_model(
    examples: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train a model on rows with a ``url`` and a boolean ``label`` that is true for pages to block.

    Null URLs are treated as empty, unlabeled rows are skipped, and duplicate or conflicting rows are all
    used. Other columns are ignored. With no training examples, every score is 0.5.
    """
    features_df = stage(
        _described(_filter_labeled_examples(examples), "label").drop("host", "path")
    ).rows
    statistics = stage(_compute_affix_statistics(features_df))
    return UrlModel(
        fit_forest(_join_statistics(features_df, statistics), FEATURES, params),
        statistics,
    )


def build_threshold_report(
    model: UrlModel, examples: DataFrame, steps: int = 20
) -> DataFrame:
    """Evaluate each multiple of 1 / ``steps`` below 1 as a ``block_above`` threshold on held-out examples.

    Each row has the true positives (``rightly_blocked``), false positives (``wrongly_blocked``) and false
    negatives (``missed``), plus ``precision`` and ``recall``, which are null when the denominator is zero.
    Examples are handled as in :func:`fit_url_model`; with no examples, all counts are zero. They are scored
    once and only the counts are shuffled.
    """
    thresholds = [literal(step / steps) for step in range(steps)]
    count_exprs = {"unwanted": "count_if(label)"}
    for step, threshold in enumerate(thresholds):
        count_exprs[f"right{step}"] = f"count_if(score > {threshold} AND label)"
        count_exprs[f"wrong{step}"] = f"count_if(score > {threshold} AND NOT label)"
    unpivot_sql = explode_records_sql(
        {
            "block_above": threshold,
            "rightly_blocked": f"right{step}",
            "wrongly_blocked": f"wrong{step}",
        }
        for step, threshold in enumerate(thresholds)
    )
    totals_df = aggregate(
        model.score(_filter_labeled_examples(examples), "label"), [], **count_exprs
    )
    return totals_df.selectExpr("unwanted", unpivot_sql).selectExpr(
        *(
            "block_above",
            "rightly_blocked",
            "wrongly_blocked",
            "unwanted - rightly_blocked AS missed",
        ),
        "try_divide(rightly_blocked, rightly_blocked + wrongly_blocked) AS precision",
        "try_divide(rightly_blocked, unwanted) AS recall",
    )


def label_by_keywords(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Return each ``url`` with a ``label`` that is true if a keyword is a whole alphabetic token in its host.

    Use these weak labels when no labeled URLs are available. Rule verdicts would make poor labels: some
    suffixes appear only in block rules, so a model would learn to block everything the rules do not allow.
    """
    keywords_sql = ", ".join(map(literal, keywords))
    return with_host_and_path(pages).selectExpr(
        "url", f"arrays_overlap(split(host, '[^a-z]+'), array({keywords_sql})) label"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    model: UrlModel,
    block_above: float = 0.5,
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score``.

    The longest matching rule wins; ties go to the longer host, then to the block rule. If no rule matches,
    a page is blocked when its score exceeds ``block_above``. A sequence of rules compiles to one expression
    and needs no shuffle, which suits a small, manually maintained list. A DataFrame of rules can be any
    size; see :func:`rowferry.llm.url_lists.with_matching_rule` for its schema.

    Null URLs are treated as empty, and long URLs are never truncated. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces no rows.
    """
    scored_df = model.score(pages, "page_id")
    if isinstance(rules, DataFrame):
        with_rule_df = with_matching_rule(scored_df, rules)
        rule_blocks_sql = "blocks"
    else:
        with_rule_df = scored_df.selectExpr("*", f"{_matching_rule_sql(rules)} AS rule")
        rule_blocks_sql = in_list_sql(
            "rule", (rule.name for rule in rules if rule.verdict == BLOCK)
        )
    return with_rule_df.selectExpr(
        *("page_id", "host", "path", "rule"),
        f"IF(nvl2(rule, {rule_blocks_sql}, score > {literal(block_above)}), '{BLOCK}', '{ALLOW}') AS verdict",
        "score",
    )


def _matching_rule_sql(rules: Sequence[UrlRule]) -> str:
    """Build SQL for the name of the best rule matching ``host`` and ``path``, or null if none matches."""
    match_exprs = (
        f"IF(endswith('.' || host, {literal(f'.{rule.host}')}) AND startswith(path, {literal(rule.path)}), "
        f"{literal(rule.name)}, NULL)"
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), len(rule.host)), reverse=True
        )
    )
    return f"coalesce({', '.join([*match_exprs, 'string(NULL)'])})"


def _filter_labeled_examples(examples: DataFrame) -> DataFrame:
    return examples.selectExpr("url", "boolean(label) AS label").filter(
        "label IS NOT NULL"
    )


def _described(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract each URL's lexical features, its ``fold`` and a hash of each affix."""
    return with_host_and_path(pages, *keep_cols).selectExpr(
        *(
            *keep_cols,
            "host",
            "path",
            f"int(pmod(xxhash64(url), {_NUM_FOLDS})) AS fold",
        ),
        *(f"{feature_sql} AS {name}" for name, feature_sql in LEXICAL_FEATURES.items()),
        *(
            f"xxhash64('{name}', {affix_sql}) AS {name}"
            for name, affix_sql in AFFIXES.items()
        ),
    )


def _compute_affix_statistics(features_df: DataFrame) -> DataFrame:
    """Compute each affix's binned out-of-fold count and block rate, keyed by a hash of the affix and fold."""
    affixes_df = features_df.selectExpr(
        "fold", "label", f"explode(array({', '.join(AFFIXES)})) AS affix"
    )
    count_exprs = {
        f"seen{fold}": f"count_if(fold != {fold})" for fold in range(_NUM_FOLDS)
    }
    count_exprs |= {
        f"blocked{fold}": f"count_if(fold != {fold} AND label)"
        for fold in range(_NUM_FOLDS)
    }
    fold_records = (
        {
            "key": f"xxhash64(affix, {fold})",
            "seen": count_bin_sql(f"seen{fold}"),
            "blocked": f"int({_BLOCK_RATE_BINS} * (blocked{fold} + 1) DIV (seen{fold} + 2))",
        }
        for fold in range(_NUM_FOLDS)
    )
    return (
        aggregate(affixes_df, ["affix"], **count_exprs)
        .selectExpr(explode_records_sql(fold_records))
        .filter("seen > 0")
    )


def _join_statistics(features_df: DataFrame, statistics: StagedResult) -> DataFrame:
    """Left join the affix statistics, filling in defaults for unseen affixes.

    Most URLs may share one affix, such as ``com``, so the join is salted if the table is too large to broadcast.
    """
    non_affix_cols = [name for name in features_df.columns if name not in AFFIXES]
    joined_df = keyed_df = features_df.selectExpr(
        *non_affix_cols, *(f"xxhash64({name}, fold) AS {name}" for name in AFFIXES)
    )
    for name in AFFIXES:
        lookup_table = rename_staged_columns(
            statistics, name, *(f"{name}_{stat}" for stat in _UNSEEN_DEFAULTS)
        )
        joined_df = SkewedKey(keyed_df, name).join(joined_df, lookup_table, "left")
    return joined_df.fillna(_STATISTIC_DEFAULTS)
