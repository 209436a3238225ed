"""Detect license phrases and notices using only built-in DataFrame functions.

Phrases must match as an exact sequence of consecutive words. Notices, which may be reworded or be full
license texts, are matched with the set-similarity join in :mod:`rowferry.llm.license_join`.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.fragments import literal
from rowferry.llm.license_join import WORD_PATTERN, Scan, scan_for_templates
from rowferry.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from rowferry.sources.files import small_table

LabeledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    documents: DataFrame,
    phrases: LabeledTexts = LICENSE_PHRASES,
    templates: LabeledTexts | DataFrame = LICENSE_TEMPLATES,
    *,
    containment: float = 0.85,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``n_words`` and the license matches in its full text.

    ``n_base`` counts phrase matches, ``first_word`` and ``last_word`` are the start positions of the
    first and last match, and ``base_labels`` lists their labels. ``labels`` also includes the label of each
    template for which some block contains at least the fraction ``containment`` of its word bigrams.
    ``score`` is 1 if a phrase matches, and otherwise the highest containment among matching templates.
    ``templates`` may be a DataFrame of ``label`` and ``wording``; each template is matched independently.

    Null and empty texts have no words. If nothing matches, the positions are null, the labels are
    empty and the score is 0. Rows with null or duplicate ids are scanned like any others. Other
    columns are ignored, and empty input returns no rows.
    """
    scan = _scan(
        documents, templates, containment, f"{_phrase_positions_sql(phrases)} AS places"
    )
    doc_matches = scan.matches.groupBy("row_key").agg(
        F.collect_set("label").alias("matched"), F.max("share").alias("share")
    )
    return scan.texts.join(doc_matches, "row_key", "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "bigint(array_min(places.word)) AS first_word",
        "bigint(array_max(places.word)) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, coalesce(matched, array()))), ',') AS labels",
        "IF(size(places) > 0, 1D, coalesce(share, 0D)) AS score",
    )


def find_matching_blocks(
    documents: DataFrame,
    templates: LabeledTexts | DataFrame = LICENSE_TEMPLATES,
    *,
    containment: float = 0.85,
) -> DataFrame:
    """Locate the template matches of :func:`scan_licenses`, returning one row per block and ``label``.

    A block spans the zero-based word positions ``first_word`` to ``last_word`` of ``doc_id``, and ``share``
    is its highest containment score among templates with that label. Blocks overlap by half, so a notice may
    match in two of them. Null texts, empty texts and empty input produce no rows. Rows with null or duplicate
    ids are scanned like any others, and other columns are ignored.
    """
    scan = _scan(documents, templates, containment)
    block_matches = scan.matches.join(scan.texts, "row_key").selectExpr(
        "*",
        "number * reach AS first_word",
        "least((number + 2) * reach, n_words - 1) AS last_word",
    )
    best_matches = block_matches.groupBy(
        "row_key", "doc_id", "first_word", "last_word", "label"
    ).agg(F.max("share").alias("share"))
    return best_matches.drop("row_key")


def _scan(
    documents: DataFrame,
    templates: LabeledTexts | DataFrame,
    containment: float,
    *extra_exprs: str,
) -> Scan:
    if not isinstance(templates, DataFrame):
        records = ({"label": label, "wording": text} for label, text in templates)
        templates = small_table(
            documents.sparkSession, "label string, wording string", records
        )
    return scan_for_templates(documents, templates, containment, *extra_exprs)


def _phrase_positions_sql(phrases: LabeledTexts) -> str:
    """Build SQL that lists the start position of every phrase match in ``words``, as ``word`` and ``label`` structs."""
    match_exprs = ["CAST(array() AS array<struct<word: int, label: string>>)"]
    for label, phrase in phrases:
        word_literals = [literal(word) for word in _split_words(phrase)]
        contains_all_words = " AND ".join(
            f"array_contains(words, {word})" for word in word_literals
        )
        matches_at_start = " AND ".join(
            f"get(words, start + {offset}) = {word}"
            for offset, word in enumerate(word_literals)
        )
        starts_sql = (
            f"filter(sequence(0, size(words) - 1), start -> {matches_at_start})"
        )
        matches_sql = f"transform({starts_sql}, start -> named_struct('word', start, 'label', {literal(label)}))"
        match_exprs.append(f"IF({contains_all_words}, {matches_sql}, array())")
    return f"concat({', '.join(match_exprs)})"


def _split_words(phrase: str) -> list[str]:
    if not (words := re.findall(WORD_PATTERN, phrase.encode().lower().decode())):
        raise ValueError(f"{phrase!r} has no words")
    return words
