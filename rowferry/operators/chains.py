"""Traverse references between rows to any depth, such as correction chains and call graphs.

Every iteration is staged, so losing an executor recomputes at most one iteration. There is no depth
limit: iteration stops once all remaining rows are known to lead into a cycle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.fragments import quote, quote_identifiers
from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import lookup, filter_by_keys
from rowferry.operators.rows import union_all
from rowferry.sources.scratch import StagedResult, stage

_JUMPS_PER_PASS = 3


def trace_roots(
    nodes_df: DataFrame,
    node_col: str,
    parent_col: str,
    scope: Sequence[str] = (),
    label: str | None = None,
) -> DataFrame:
    """Add each node's ``root`` ancestor, the number of ``hops`` to it, and a ``status``.

    The status is ``rooted`` if the root has a null parent, ``orphaned`` if its parent does not
    exist, and ``cycle``, with null root and hops, if the traversal never ends. ``root`` holds the
    root's ``label`` column, which defaults to its id. Nodes must be unique within their ``scope``,
    and parents are looked up in the same scope.

    Uses pointer jumping: each node points to its furthest known ancestor and follows that node's
    pointer, so every iteration multiplies the distance covered and rewrites only unresolved nodes.
    """
    state_df = nodes_df.selectExpr(
        "*",
        f"""struct({quote(label or node_col)} AS root, 0L AS hops, {quote(parent_col)} AS next,
            IF({quote(parent_col)} IS NULL, 'rooted', NULL) AS status) AS _walk""",
    )
    is_unresolved = "_walk.status IS NULL"
    resolved_dfs: list[DataFrame] = []
    max_resolved_hops = 0
    while True:
        staged = stage(
            state_df,
            deepest=f"nvl(max(IF({is_unresolved}, NULL, _walk.hops)), 0)",
            slowest=f"min(IF({is_unresolved}, _walk.hops, NULL))",
        )
        all_nodes_df = union_all([*resolved_dfs, staged.rows])
        max_resolved_hops = max(max_resolved_hops, staged.metrics["deepest"])
        # An unfinished acyclic chain always has an unresolved node just one hop deeper than a resolved one.
        if (
            staged.metrics["slowest"] is None
            or staged.metrics["slowest"] > max_resolved_hops + 1
        ):
            break
        resolved_dfs.append(staged.rows.filter(f"NOT {is_unresolved}"))
        pointers_df = all_nodes_df.selectExpr(
            *quote_identifiers(scope), f"{quote(node_col)} AS _next", "_walk AS _ahead"
        )
        state_df = staged.rows.filter(is_unresolved)
        if len(resolved_dfs) > 1:
            # Most chains are short, so few nodes are still jump targets by now. Prune the rest.
            targets_df = state_df.selectExpr(
                *quote_identifiers(scope), "_walk.next AS _next"
            )
            pointers_df = filter_by_keys(pointers_df, targets_df, targets_df.columns)
        for _ in range(_JUMPS_PER_PASS):
            state_df = _jump_pointers(state_df, pointers_df, scope, nodes_df.columns)
    return all_nodes_df.selectExpr(
        *quote_identifiers(nodes_df.columns),
        f"IF({is_unresolved}, NULL, _walk.root) AS root",
        f"IF({is_unresolved}, NULL, _walk.hops) AS hops",
        "nvl(_walk.status, 'cycle') AS status",
    )


def fill_from_ancestors(
    nodes_df: DataFrame, node_col: str, parent_col: str, value_col: str
) -> DataFrame:
    """Fill nulls in ``value_col`` from each node's nearest ancestor with a non-null value."""
    pruned_df = nodes_df.selectExpr(
        "*", f"IF({quote(value_col)} IS NULL, {quote(parent_col)}, NULL) AS _parent"
    )
    traced_df = trace_roots(pruned_df, node_col, "_parent", label=value_col)
    return traced_df.selectExpr(
        *(
            f"root AS {quote(c)}" if c == value_col else quote(c)
            for c in nodes_df.columns
        )
    )


def compute_dependency_depths(edges_df: DataFrame) -> DataFrame:
    """Compute the length of each ``node``'s longest dependency path, or null if it reaches a cycle.

    ``edges_df`` must have a row for every node, with a null ``needs`` for nodes with no dependencies.

    The graph is contracted without ever adding an edge. An edge to a node with exactly one pending
    dependency is redirected to that dependency, which halves every chain in each iteration. Each edge
    to a resolved node then becomes a lower bound on the depth, and resolved nodes are removed.
    """
    state_df = edges_df.selectExpr(
        "node", "needs", "1L AS steps", "0L AS depth", "true AS _advanced"
    )
    iterations: list[StagedResult] = []
    while True:
        iterations.append(
            staged := stage(
                state_df, waiting="count(needs)", advanced="count_if(_advanced)"
            )
        )
        if not staged.metrics["waiting"] or not staged.metrics["advanced"]:
            break
        nodes_df = aggregate(
            staged.rows,
            ["node"],
            _depth="max(depth)",
            _needs="min(needs)",
            _steps="max(steps) FILTER (WHERE needs IS NOT NULL)",
            _is_simple="min(needs) = max(needs)",
        )
        resolved_df = nodes_df.filter("_needs IS NULL").select("node", "_depth")
        unresolved_df = lookup(staged.rows, resolved_df, ["node"], "anti")
        # Steps around a cycle would double indefinitely, so cap them at the edge count, which no acyclic path exceeds.
        redirected_df = lookup(
            unresolved_df, nodes_df.filter("_is_simple"), {"needs": "node"}
        ).selectExpr(
            "node",
            "coalesce(_needs, needs) AS needs",
            f"least(steps + coalesce(_steps, 0), {iterations[0].metrics['row_count']}) AS steps",
            "greatest(depth, steps + _depth) AS depth",
        )
        joined_df = lookup(redirected_df, resolved_df, {"needs": "node"})
        state_df = aggregate(
            joined_df.withColumn("needs", F.expr("IF(_depth IS NULL, needs, NULL)")),
            ["node", "needs"],
            steps="max(steps)",
            depth="max(greatest(depth, steps + _depth))",
            _advanced="count(_depth) > 0",
        )
    previous_dfs = (
        iteration.rows.withColumn("needs", F.lit(None)) for iteration in iterations[:-1]
    )
    return aggregate(
        union_all([staged.rows, *previous_dfs]),
        ["node"],
        depth="IF(count(needs) = 0, max(depth), NULL)",
    )


def _jump_pointers(
    state_df: DataFrame,
    pointers_df: DataFrame,
    scope: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    keyed_df = state_df.selectExpr("*", "_walk.next AS _next")
    return lookup(keyed_df, pointers_df, [*scope, "_next"], null_safe=scope).selectExpr(
        *quote_identifiers(keep_cols),
        """struct(
            nvl2(_ahead, _ahead.root, _walk.root) AS root,
            _walk.hops + nvl(_ahead.hops + 1, 0) AS hops,
            _ahead.next AS next,
            nvl(_walk.status, nvl2(_ahead, _ahead.status, 'orphaned')) AS status) AS _walk""",
    )
