"""Tests for the document-term matrix and filter audit against brute-force word counts and filter permutations."""

import random
import re
from collections import Counter
from itertools import pairwise, permutations

import pytest

from rowferry.llm import selection, skew
from rowferry.llm.filter_audit import (
    FILTERS,
    FilterThresholds,
    audit_filters,
    compute_failure_masks,
)
from rowferry.llm.queries import filter_interactions
from rowferry.llm.queries_sql import FILTER_INTERACTIONS
from rowferry.llm.term_matrix import build_term_matrix
from tests.helpers import assert_matches_sql, to_multiset, table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_edge_case_rows,
    documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_docs_with_source(spark, rows):
    df = table(spark, "doc_id long, text string, source string", rows).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in (*CLASHING_COLUMNS, "part", "fails", "labels")
        ),
    )


def make_numbered_words(num_words, num_distinct):
    return " ".join(f"w{i % num_distinct}" for i in range(num_words))


def failures(doc_id, text, rows):
    text, words = text or "", split_words(text)
    earlier_texts = [
        other_text or ""
        for other_id, other_text, _ in rows
        if None not in (doc_id, other_id) and other_id < doc_id
    ]
    num_uppercase = len(re.findall("[A-Z]", text))
    failure_flags = (
        len(words) < 200,
        2 * len(set(words)) < len(words),
        50 * num_uppercase > len(text),
        set(text) & set("#$%&*|"),
    )
    return {
        name
        for name, failed in zip(FILTERS, (*failure_flags, text in earlier_texts))
        if failed
    }


def apply_filter_permutations(rows, labels, filters=FILTERS, get_failures=failures):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} - {None} for index in (1, 2)
    )
    for partition in {source or "" for *_, source in rows}:
        doc_failures = [
            (doc_id, get_failures(doc_id, text, rows))
            for doc_id, text, source in rows
            if (source or "") == partition
        ]
        report, shapley = [], Counter()
        for order in permutations(filters):
            remaining = doc_failures
            for step, name in enumerate(order, start=1):
                removed_ids = [
                    doc_id
                    for doc_id, failed_filters in remaining
                    if name in failed_filters
                ]
                remaining = [
                    (doc_id, failed_filters)
                    for doc_id, failed_filters in remaining
                    if name not in failed_filters
                ]
                failure_sets = [
                    failed_filters
                    for _, failed_filters in doc_failures
                    if name in failed_filters
                ]
                removed_per_label = [
                    sum(doc_id in labeled_ids for doc_id in removed_ids)
                    for labeled_ids in (good_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({name}),
                    *removed_per_label,
                )
                report.append((name, (partition, "".join(order), step, *counts)))
                shapley[name] += len(removed_ids)
        yield from ((*row, shapley[name]) for name, row in report)


def test_term_matrix_decodes_to_per_document_word_counts(spark):
    rng = random.Random(6)
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(rng, rng.randint(0, 80))) for n in range(3000)
    ]
    matrix = build_term_matrix(
        documents(spark, rows), shard_bytes=1, words_per_bucket=1000
    )
    entries = matrix.dictionary().collect()
    dictionary = dict(entries)
    assert (
        len(entries)
        == len(dictionary)
        == len({word for _, text in rows for word in split_words(text)})
    )

    shards, actual = matrix.shards().collect(), []
    for shard in shards:
        for label, (start, end) in zip(
            shard.labels, pairwise(shard.indptr), strict=True
        ):
            assert shard.term_ids[start:end] == sorted(set(shard.term_ids[start:end]))
            words = map(dictionary.get, shard.term_ids[start:end])
            actual.append((label.doc_id, sorted(zip(words, shard.counts[start:end]))))
    assert len(shards) > 3
    assert to_multiset(actual) == to_multiset(
        (doc_id, sorted(Counter(split_words(text)).items())) for doc_id, text in rows
    )
    assert to_multiset(matrix.row_totals()) == to_multiset(
        (i, len(split_words(text)), len(set(split_words(text)))) for i, text in rows
    )


def test_term_matrix_handles_blank_documents_and_empty_input(spark):
    blank_matrix = build_term_matrix(documents(spark, [(1, None), (2, " \n")]))
    assert blank_matrix.dictionary().isEmpty() and to_multiset(
        blank_matrix.row_totals()
    ) == to_multiset([(1, 0, 0), (2, 0, 0)])
    assert build_term_matrix(documents(spark, [])).shards().isEmpty()


def test_each_filter_at_its_threshold(spark):
    passing_text = make_numbered_words(200, 200)
    cases = [
        (passing_text, ""),
        (make_numbered_words(199, 199), "A"),
        (make_numbered_words(200, 100), ""),
        (make_numbered_words(201, 100), "B"),
        (make_numbered_words(200, 100) + " W0", ""),
        ("X" + "é🙂" * 24 + "Ä", "A"),
        ("X" + "é🙂" * 24, "AC"),
        *((f"{passing_text} {symbol}", "D") for symbol in "#$%&*|"),
        (passing_text, "E"),
        (passing_text + " ", ""),
        (None, "A"),
        ("", "AE"),
    ]
    result_df = compute_failure_masks(
        make_docs_with_source(
            spark, [(doc_id, text, "s") for doc_id, (text, _) in enumerate(cases)]
        )
    )
    expected_masks = (
        sum(1 << FILTERS.index(name) for name in names) for _, names in cases
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, "s", mask) for doc_id, mask in enumerate(expected_masks)
    )


def test_audit_of_all_filter_orders_with_edge_cases_and_skew(spark, monkeypatch):
    rng = random.Random(9)
    texts = [
        make_numbered_words(n, d) + suffix
        for n in (30, 250)
        for d in (9, 250)
        for suffix in ("", " #", " A" * 40)
    ]
    rows = (
        make_edge_case_rows()
        + [(100 + n, rng.choice([*texts, *["hot"] * 9])) for n in range(90)]
        + [(None, "hot")]
    )
    rows = [(*row, rng.choice(["web", "web", "books", "", None])) for row in rows]
    labels = [
        (row[0], rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for row in rng.choices(rows, k=150)
    ]
    monkeypatch.setattr(selection, "FEW_ROWS", 0)
    monkeypatch.setattr(skew, "SMALLEST_PIECE", 4)
    report_df = audit_filters(
        make_docs_with_source(spark, rows),
        table(spark, LABELS_SCHEMA, [*labels, (None, 1, 1), (999, 1, 1)]),
    )
    assert to_multiset(report_df) == to_multiset(
        apply_filter_permutations(rows, labels)
    )


def test_audit_with_custom_filters_and_explicit_orders(spark):
    def get_failures_with_custom_filters(doc_id, text, rows):
        custom_flags = {
            "F": "w7" in (text or ""),
            "G": doc_id is not None and doc_id % 3 == 0,
        }
        return failures(doc_id, text, rows) | {
            name for name, failed in custom_flags.items() if failed
        }

    rng = random.Random(3)
    texts = [
        None,
        *(
            make_numbered_words(n, d) + suffix
            for n in (30, 250)
            for d in (5, 250)
            for suffix in ("", " #", " A" * 40)
        ),
    ]
    rows = [
        (n or None, rng.choice(texts), rng.choice(["web", None])) for n in range(40)
    ]
    labels = [(n, n % 2, int(n % 5 == 0)) for n in range(30)]
    docs_df = make_docs_with_source(spark, rows)
    labels_df = table(spark, LABELS_SCHEMA, labels)
    thresholds = FilterThresholds(
        more=("text LIKE '%w7%'", "doc_id % 3 = 0 AND fails = 'extra'")
    )

    full_report = list(
        apply_filter_permutations(
            rows, labels, thresholds.filters, get_failures_with_custom_filters
        )
    )
    expected = [row for row in full_report if row[1] in ("GFEDCBA", "AFBGCDE")]
    expected += [
        (partition, "FD", step, *counts)
        for partition, order, step, *counts in full_report
        if order == "FDABCEG" and step < 3
    ]
    assert to_multiset(
        audit_filters(
            docs_df,
            labels_df,
            limits=thresholds,
            orders=["GFEDCBA", "AFBGCDE", "FD", "FD"],
        )
    ) == to_multiset(expected)
    with pytest.raises(ValueError, match="once each"):
        audit_filters(docs_df, labels_df, orders=["AF"])


def test_filter_interactions_match_sql(spark, corpus_dir):
    assert_matches_sql(
        filter_interactions(spark, corpus_dir), corpus_dir, FILTER_INTERACTIONS
    )
