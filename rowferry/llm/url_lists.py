"""Match pages against an arbitrarily large table of URL rules, such as a published blocklist.

To avoid joining a page to every rule for its host, each page looks up the distinct rule path lengths for that
host, then equi-joins on its own path prefix of each length. All join keys are SHA-256 digests, which keeps
joined rows narrow regardless of URL length, and the joins tolerate any skew in hosts, rules or URLs.
"""

from pyspark.sql import DataFrame

from rowferry.llm.skew import SkewedKey
from rowferry.llm.urls import ALLOW, BLOCK, ascii_lower_sql
from rowferry.operators.grouping import aggregate
from rowferry.sources.scratch import StagedResult, stage


def with_matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``blocks`` flag to rows with a ``host`` and ``path``.

    ``rules`` has a ``verdict``, a case-insensitive ``host`` and a ``path``, where null means ``/``. Rules with
    a null host or verdict are skipped, an unknown verdict fails the query, and other columns are ignored.
    Ties in rule length go to the longer host, then to the block rule. Both added columns are null when
    no rule matches, including when ``rules`` is empty.
    """
    keyed_df = pages.selectExpr("*", f"{_digest_sql('host || path')} AS address")
    matches_df = _find_matching_rules(
        stage(keyed_df.select("host", "path").distinct()).rows,
        _stage_valid_rules(rules),
    )
    best_match_sql = (
        "max(struct(host_length + path_length, host_length, path_length, blocks))"
    )
    return _skew_join(
        keyed_df,
        stage(aggregate(matches_df, ["address"], best=best_match_sql)),
        "address",
        "left",
    ).selectExpr(
        "* EXCEPT (address, best)",
        "right(host, best.host_length) || left(path, best.path_length) AS rule",
        "best.blocks",
    )


def _stage_valid_rules(rules: DataFrame) -> StagedResult:
    """Stage the valid rules as digests and lengths, with the maximum number of host ``labels`` as a metric."""
    normalized_df = rules.selectExpr(
        "verdict",
        f"{ascii_lower_sql('string(host)')} AS host",
        "nvl(string(path), '/') AS path",
    )
    verdict_error_sql = f"raise_error('the verdict of a rule must be {ALLOW} or {BLOCK}, not ' || verdict)"
    valid_df = normalized_df.filter(
        "verdict IS NOT NULL AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    ).selectExpr(
        f"{_digest_sql('host')} AS host_key",
        f"{_digest_sql('host || path')} AS rule_key",
        "length(host) AS host_length",
        "length(path) AS path_length",
        "size(split(host, '[.]')) AS labels",
        f"CASE verdict WHEN '{BLOCK}' THEN true WHEN '{ALLOW}' THEN false ELSE {verdict_error_sql} END AS blocks",
    )
    return stage(valid_df, labels="nvl(max(labels), 1)")


def _find_matching_rules(addresses_df: DataFrame, rules: StagedResult) -> DataFrame:
    """Return one row per ``address`` and matching rule."""
    depths_sql = (
        f"sequence(1, least(size(split(host, '[.]')), {rules.metrics['labels']}))"
    )
    suffix_key_sql = _digest_sql("substring_index(host, '.', -depth)")
    suffixes_df = addresses_df.selectExpr(
        "*", f"explode(transform({depths_sql}, depth -> {suffix_key_sql})) AS host_key"
    )
    rule_lengths = stage(
        rules.rows.select("host_key", "host_length", "path_length").distinct()
    )
    candidates_df = (
        _skew_join(suffixes_df, rule_lengths, "host_key")
        .filter("path_length <= length(path)")
        .selectExpr(
            f"{_digest_sql('host || path')} AS address",
            f"{_digest_sql('right(host, host_length) || left(path, path_length)')} AS rule_key",
            *("host_length", "path_length"),
        )
    )
    return _skew_join(
        candidates_df,
        stage(aggregate(rules.rows, ["rule_key"], blocks="bool_or(blocks)")),
        "rule_key",
    )


def _skew_join(
    df: DataFrame, lookup_table: StagedResult, join_key: str, how: str = "inner"
) -> DataFrame:
    return SkewedKey(df, join_key).join(df, lookup_table, how)


def _digest_sql(expr: str) -> str:
    return f"unhex(sha2({expr}, 256))"
