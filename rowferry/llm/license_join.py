"""An exact set-similarity join between texts and templates, using only built-in DataFrame functions.

Tokens are two-word shingles, so matching is sensitive to word order. Each template is compared with
overlapping blocks whose size depends on the template's length, and matches the blocks that contain enough
of its distinct shingles. With shingles sorted by ascending corpus frequency, three filters prune nearly
all candidate pairs without false negatives (Xiao, Wang, Lin and Yu, 2008):

- length filter: the block's number of shingles from any template must reach the required overlap;
- prefix filter: the block must contain one of the template's rarest shingles, as the rest cannot reach that overlap;
- positional filter: enough shingles must follow that shingle in both sets.
"""

import string
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from rowferry.functions.fragments import literal
from rowferry.llm.selection import select_id_and_text
from rowferry.llm.skew import SkewedKey
from rowferry.operators.grouping import aggregate
from rowferry.operators.key_filters import KeyFilter
from rowferry.sources.scratch import StagedResult, stage

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_BLOCK_COLUMNS = ["row_key", "reach", "number"]
_TEMPLATE_COLUMNS = ["template", "label", "size", "needed"]
# Sentinel token before a text's first word. It passes every filter, and its row carries the document-level columns.
_START_TOKEN = "0L"


@dataclass(frozen=True)
class Scan:
    """Template scan result: ``texts`` has one row per document, and ``matches`` one per block and template.

    The two join on ``row_key``. A block covers ``2 * reach`` shingles starting at ``number * reach``.
    ``share`` is the block's containment score for a template with the given ``label``.
    """

    texts: DataFrame
    matches: DataFrame


def scan_for_templates(
    documents: DataFrame, templates: DataFrame, containment: float, *extra_exprs: str
) -> Scan:
    """Find template matches in a single pass over the documents.

    Also returns each document's ``doc_id``, ``n_words`` and ``extra_exprs``, which are SQL expressions over ``words``.

    Each template has a ``label`` and a ``wording``. Its block stride, ``reach``, is its word count rounded up to a
    power of two, so any passage of the same length fits within one block. Templates with fewer than two words or a
    null label never match. Only shingles that pass a size-bounded key filter built from the templates are staged.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    template_tokens = stage(
        _tokenize_templates(templates, Fraction(str(containment))),
        least="nvl(min(needed), 1)",
    )
    filter_keys = template_tokens.rows.select("token").union(
        documents.sparkSession.sql(f"SELECT {_START_TOKEN}")
    )
    texts = (
        select_id_and_text(documents)
        .selectExpr("doc_id", _tokenize_sql("text"))
        .selectExpr(
            "monotonically_increasing_id() AS row_key",
            f"array(struct({', '.join(['doc_id', 'bigint(size(words)) AS n_words', *extra_exprs])})) AS own",
            "words",
        )
    )
    shingles = _with_shingles(texts, "own").selectExpr(
        "row_key", "position - 1 AS start", "token", "pair.own"
    )
    filtered_shingles = stage(
        KeyFilter.of(
            StagedResult(filter_keys, template_tokens.metrics), ["token"]
        ).passed(shingles)
    ).rows
    hits = filtered_shingles.filter("start >= 0").drop("own")
    return Scan(
        filtered_shingles.filter("start < 0").select("row_key", "own.*"),
        _find_template_matches(hits, template_tokens),
    )


def _tokenize_sql(text_col: str) -> str:
    lowercase_sql = (
        f"translate({text_col}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercase_sql}, {literal(WORD_PATTERN)}, 0) AS words"


def _with_shingles(texts: DataFrame, *extra_array_cols: str) -> DataFrame:
    """Explode ``words`` into one row per ``position``, with ``token`` as the hash of that word and the previous one."""
    pairs_sql = f"arrays_zip({', '.join(['before', 'words', *extra_array_cols])})"
    return (
        texts.selectExpr("*", "concat(array(''), words) AS before")
        .selectExpr("*", f"posexplode_outer({pairs_sql}) AS (position, pair)")
        .selectExpr(
            "*",
            f"IF(position = 0, {_START_TOKEN}, xxhash64(pair.before, pair.words)) AS token",
        )
    )


def _tokenize_templates(templates: DataFrame, containment: Fraction) -> DataFrame:
    tokenized = (
        templates.filter("label IS NOT NULL")
        .selectExpr("string(label) AS label", _tokenize_sql("wording"))
        .selectExpr(
            "*",
            "xxhash64(label, words) AS template",
            "shiftleft(1L, length(bin(size(words) - 1))) AS reach",
        )
    )
    shingles = _with_shingles(tokenized).filter(
        "position > 0 AND pair.words IS NOT NULL"
    )
    token_sets = aggregate(
        shingles, ["template", "label", "reach"], tokens="collect_set(token)"
    )
    scaled_size_sql = f"CAST(size(tokens) AS decimal(12)) * {containment.numerator}"
    return token_sets.selectExpr(
        *("template", "label", "reach", "size(tokens) AS size"),
        f"({scaled_size_sql} + {containment.denominator - 1}) DIV {containment.denominator} AS needed",
        "explode(tokens) AS token",
    )


def _find_template_matches(hits: DataFrame, template_tokens: StagedResult) -> DataFrame:
    token_frequencies = template_tokens.rows.join(
        aggregate(hits, ["token"], uses="count(1)"), "token", "left"
    )
    rank_sql = "row_number() OVER (PARTITION BY template ORDER BY uses NULLS FIRST, token) - 1 AS place"
    index = stage(token_frequencies.selectExpr("*", rank_sql).filter("uses > 0"))

    def join_index(
        df: DataFrame, index_subset: DataFrame, join_key: str, *columns: str
    ) -> DataFrame:
        """Join to the index. One shingle may occur in most texts, so the join is salted unless the index can be broadcast."""
        keyed = df.selectExpr("*", f"{join_key} AS key")
        lookup = index_subset.selectExpr(f"{join_key} AS key", *columns)
        return (
            SkewedKey(keyed, "key")
            .join(keyed, StagedResult(lookup, index.metrics))
            .drop("key")
        )

    token_strides = index.rows.select("token", "uses", "reach").distinct()
    block_hits = join_index(hits, token_strides, "token", "uses", "reach").selectExpr(
        "*",
        "explode(sequence(greatest(start DIV reach - 1, 0), start DIV reach)) AS number",
    )
    block_token_sets = aggregate(
        block_hits,
        _BLOCK_COLUMNS,
        tokens="sort_array(collect_set(struct(uses, token))).token",
    )
    blocks = stage(
        block_token_sets.filter(f"size(tokens) >= {template_tokens.metrics['least']}")
    ).rows

    probes = blocks.selectExpr(
        *_BLOCK_COLUMNS, "size(tokens) AS held", "posexplode(tokens) AS (rank, token)"
    )
    prefix_matches = join_index(
        probes,
        index.rows.filter("place <= size - needed"),
        "xxhash64(token, reach)",
        *_TEMPLATE_COLUMNS,
        "place",
    )
    candidates = prefix_matches.filter("held >= needed").filter(
        "least(held - rank, size - place) >= needed"
    )
    candidate_blocks = (
        candidates.select(*_BLOCK_COLUMNS, *_TEMPLATE_COLUMNS)
        .distinct()
        .join(blocks, _BLOCK_COLUMNS)
    )
    candidate_tokens = candidate_blocks.selectExpr(
        *_BLOCK_COLUMNS, *_TEMPLATE_COLUMNS, "explode(tokens) AS token"
    )
    shared_tokens = join_index(
        candidate_tokens, index.rows, "xxhash64(template, token)"
    )
    overlaps = aggregate(
        shared_tokens, [*_BLOCK_COLUMNS, *_TEMPLATE_COLUMNS], overlap="count(1)"
    )
    return overlaps.filter("overlap >= needed").selectExpr(
        *_BLOCK_COLUMNS, "label", "overlap / size AS share"
    )
