"""Gradient-boosted decision trees, with training and inference in pure Spark SQL.

Features are small integers, so the best split of a node can be found from a gradient histogram.
One aggregation over all examples builds the histograms for an entire tree level, and only those are
collected to the driver. Splits and leaf values use the second-order method of Chen and Guestrin (2016)
with logistic loss. Gradients are summed as integers, so the trees do not depend on partitioning.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowferry.functions.fragments import listed, literal, in_list_sql, quote
from rowferry.operators.grouping import aggregate
from rowferry.sources.scratch import stage

NODE_SCHEMA = "tree int, node int, feature string, threshold long, value double"

_ROOT_NODE = 1
_FIXED_POINT_SCALE = 1 << 20
_CELLS_PER_TASK = 100_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: number of trees, maximum depth, learning rate, L2 regularization and minimum split gain."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.6
    l2: float = 1.0
    least_gain: float = 0.01


@dataclass(frozen=True)
class Tree:
    """A decision tree. At node n, a row goes to child 2n if its feature is at most the threshold, else to 2n + 1."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_fn: Callable[[int], object], node: int = _ROOT_NODE) -> str:
        """Return a SQL expression that routes a row to its leaf and evaluates to ``leaf_fn(leaf)``."""
        if node not in self.splits:
            return literal(leaf_fn(node))
        feature, threshold = self.splits[node]
        return f"IF({quote(feature)} <= {threshold}, {self.sql(leaf_fn, 2 * node)}, {self.sql(leaf_fn, 2 * node + 1)})"


@dataclass(frozen=True)
class Forest:
    """An ensemble of trees whose leaf values sum to log odds. The first is a single leaf with the prior log odds."""

    trees: tuple[Tree, ...]

    def probability(self) -> str:
        """Return a SQL expression over the feature columns for the probability that a row's label is true."""
        return f"1 / (1 + exp(-({' + '.join(tree.sql(tree.leaves.get) for tree in self.trees)})))"

    def nodes(self) -> Iterator[dict]:
        """Yield one record per node, in the format read by :meth:`from_nodes`."""
        for tree_id, tree in enumerate(self.trees):
            for node, (feature, threshold) in tree.splits.items():
                yield {
                    "tree": tree_id,
                    "node": node,
                    "feature": feature,
                    "threshold": threshold,
                }
            yield from (
                {"tree": tree_id, "node": node, "value": value}
                for node, value in tree.leaves.items()
            )

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame) -> "Forest":
        """Load a forest from a DataFrame with schema :data:`NODE_SCHEMA`."""
        trees = defaultdict(Tree)
        for row in nodes_df.collect():
            if row.feature is None:
                trees[row.tree].leaves[row.node] = row.value
            else:
                trees[row.tree].splits[row.node] = (row.feature, row.threshold)
        return cls(tuple(trees[tree_id] for tree_id in sorted(trees)))


class _Sums(NamedTuple):
    """Fixed-point sums of the loss gradient and Hessian (``curvature``) over a set of rows."""

    gradient: int
    curvature: int

    def plus(self, other: "_Sums") -> "_Sums":
        return _Sums(self.gradient + other.gradient, self.curvature + other.curvature)

    def minus(self, other: "_Sums") -> "_Sums":
        return _Sums(self.gradient - other.gradient, self.curvature - other.curvature)

    def step(self, l2: float) -> float:
        return -self.gradient / (self.curvature + l2 * _FIXED_POINT_SCALE)

    def gain(self, l2: float) -> float:
        return -self.step(l2) * self.gradient / _FIXED_POINT_SCALE


class _Split(NamedTuple):
    gain: float
    feature: str
    threshold: int
    sides: tuple[_Sums, _Sums]


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier on the rows with a non-null boolean ``label``. With no such rows, it always predicts 0.5.

    The ``features`` must be non-null, low-cardinality integer columns. Rows with identical features are
    pre-aggregated into counts. Boosting stops early when no split reaches the minimum gain.
    """
    labelled_df = train_df.filter("label IS NOT NULL")
    counts_df = aggregate(
        labelled_df, features, _rows="count(1)", _positives="count_if(label)"
    )
    staged = stage(
        counts_df,
        log_odds="ln(1 + nvl(sum(_positives), 0)) - ln(1 + nvl(sum(_rows - _positives), 0))",
    )
    forest = Forest((Tree(leaves={_ROOT_NODE: staged.metrics["log_odds"]}),))
    # The counts are scanned once per tree level, so coalesce small partitions to limit task startup overhead.
    coalesced_df = staged.rows.coalesce(
        staged.metrics["row_count"] // _CELLS_PER_TASK + 1
    )
    for _ in range(params.trees):
        tree = _grow_tree(
            coalesced_df.selectExpr("*", f"{forest.probability()} AS _chance"),
            features,
            params,
        )
        if not tree.splits:
            break
        forest = Forest((*forest.trees, tree))
    return forest


def _grow_tree(
    counts_df: DataFrame, features: Sequence[str], params: BoostingParams
) -> Tree:
    tree, level_nodes = Tree(), [_ROOT_NODE]
    while level_nodes and level_nodes[0] < 1 << params.depth:
        histograms = _build_histograms(counts_df, features, tree, level_nodes)
        level_nodes = []
        for node, by_feature in histograms.items():
            splits = (
                split
                for item in by_feature.items()
                for split in _iter_candidate_splits(*item, params.l2)
            )
            best_split = max(splits, key=lambda split: split.gain, default=None)
            if best_split is None or best_split.gain < params.least_gain:
                continue
            tree.splits[node] = (best_split.feature, best_split.threshold)
            tree.leaves.pop(node, None)
            for child, sums in enumerate(best_split.sides, start=2 * node):
                tree.leaves[child] = params.learning_rate * sums.step(params.l2)
                level_nodes.append(child)
    return tree


def _build_histograms(
    counts_df: DataFrame, features: Sequence[str], tree: Tree, nodes: Sequence[int]
) -> dict[int, dict[str, dict[int, _Sums]]]:
    """Return gradient and Hessian sums keyed by node, feature and feature value, with values in ascending order."""
    gradients_df = counts_df.selectExpr(
        f"{tree.sql(int)} AS node",
        f"bigint((_rows * _chance - _positives) * {_FIXED_POINT_SCALE}) AS gradient",
        f"bigint(_rows * _chance * (1 - _chance) * {_FIXED_POINT_SCALE}) AS curvature",
        f"array({listed(features)}) AS bins",
    )
    binned_df = gradients_df.filter(in_list_sql("node", nodes)).selectExpr(
        "*", "posexplode(bins) AS (feature, bin)"
    )
    sums_df = aggregate(
        binned_df,
        ["node", "feature", "bin"],
        gradient="sum(gradient)",
        curvature="sum(curvature)",
    )
    histograms = defaultdict(lambda: defaultdict(dict))
    for row in sorted(sums_df.collect()):
        histograms[row.node][features[row.feature]][row.bin] = _Sums(
            row.gradient, row.curvature
        )
    return histograms


def _iter_candidate_splits(
    feature: str, histogram: dict[int, _Sums], l2: float
) -> Iterator[_Split]:
    *prefix_sums, total = accumulate(histogram.values(), _Sums.plus)
    for threshold, left in zip(histogram, prefix_sums):
        right = total.minus(left)
        yield _Split(
            left.gain(l2) + right.gain(l2) - total.gain(l2),
            feature,
            threshold,
            (left, right),
        )
