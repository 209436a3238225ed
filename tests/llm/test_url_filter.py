"""Tests for URL rules, lexical features and gradient-boosted trees. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from rowferry.llm import selection, skew
from rowferry.llm.boosting import BoostingParams, fit_forest
from rowferry.llm.queries import URL_RULES, url_verdicts
from rowferry.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_keywords,
    build_threshold_report,
)
from rowferry.llm.urls import AFFIXES, ENTROPY_SQL, LEXICAL_FEATURES, with_host_and_path
from tests.helpers import to_multiset, get_final_plan, table

CLASHING_URL_COLUMNS = (
    "host",
    "path",
    "rule",
    "verdict",
    "score",
    "fold",
    "domain",
    "entropy",
    "salt",
    "address",
    "blocks",
)
RULES_SCHEMA = "verdict string, host string, path string"


def pages(spark, rows):
    df = table(spark, "page_id long, url string, label boolean", rows).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CLASHING_URL_COLUMNS))


def make_labelled_urls(count):
    """Generate benign URLs and three kinds of spam, each detectable through different features."""
    rng = random.Random(3)

    def random_word():
        return "".join(
            rng.choices(["ta", "re", "mi", "no", "ku", "sel"], k=rng.randint(2, 4))
        )

    def make_url(kind):
        host = random_word()
        tld = rng.choice(["test", "example"])
        query = rng.choice(["", "?page=two"])
        if kind == "digits":
            host = f"{random_word()}{rng.randrange(10**7, 10**9)}"
        if kind == "parameters":
            query = "?" + "&".join(
                f"{letter}=x" for letter in rng.sample("abcdefg", rng.randint(4, 6))
            )
        return f"https://{host}.{'invalid' if kind == 'suffix' else tld}/{random_word()}/{random_word()}{query}"

    kinds = rng.choices(
        ["plain", "digits", "parameters", "suffix"], [3, 1, 1, 1], k=count
    )
    return [
        (page_id, make_url(kind), kind != "plain") for page_id, kind in enumerate(kinds)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        pages(spark, make_labelled_urls(1500)[:1000]), BoostingParams(trees=5)
    )


@pytest.fixture(scope="module")
def untaught(spark):
    return fit_url_model(pages(spark, [(1, "http://a.test/", None)]))


def test_sample_pages_use_longest_matching_rule_without_python_udfs(spark, corpus_dir):
    def match_rule(url):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matches = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return host, path, max(matches, key=lambda rule: len(rule.name), default=None)

    urls = {
        row["page_id"]: row["url"]
        for row in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    }
    verdicts_df = url_verdicts(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Exchange hash", get_final_plan(verdicts_df)
    )
    rows = verdicts_df.collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        host, path, rule = match_rule(urls[row.page_id])
        model_verdict = BLOCK if row.score > 0.5 else ALLOW
        assert row[1:5] == (
            host,
            path,
            rule and rule.name,
            rule.verdict if rule else model_verdict,
        )
    assert sum(row.verdict == BLOCK for row in rows if not row.rule) < 0.05 * len(rows)


def test_model_generalizes_to_unseen_hosts(spark, corpus_dir):
    labelled_df = label_by_keywords(spark.read.parquet(f"{corpus_dir}/pages.parquet"))
    is_held_out = "url RLIKE 'casino|adult|[.]org/'"
    fitted_model = fit_url_model(
        labelled_df.where(f"NOT {is_held_out}"), BoostingParams(trees=6)
    )
    outcomes = to_multiset(
        fitted_model.score(labelled_df.where(is_held_out), "label").selectExpr(
            "label", "score > 0.5"
        )
    )
    assert outcomes.keys() == {(True, True), (False, False)}


def test_keyword_labels_match_only_whole_words_in_host(spark):
    urls = ["http://Top-CASINO7.test/", "http://roads.test/ads", None]
    assert to_multiset(label_by_keywords(pages(spark, enumerate(urls)))) == to_multiset(
        zip([*urls[:2], ""], [True, False, False])
    )


def test_url_parsing_and_rule_matching_edge_cases(spark, untaught):
    long_path = "/en/" + "ä1/" * 50_000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/Page?x=/fr/#top",
            "www.example.com",
            "/en/Page",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", BLOCK),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("://net/fr/x://com/", "net", "/fr/x://com/", "net/fr/", BLOCK),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        ("http://a.com", "a.com", "", None, ALLOW),
        ("http://a.com:80/", "a.com:80", "/", None, ALLOW),
        ("http://Ä.internet?/es/", "Ä.internet", "", None, ALLOW),
        ("http://a\n.net/es/\nb", "a\n.net", "/es/\nb", "net/es/", BLOCK),
        *((url, "", "", None, ALLOW) for url in ("example.com/en/", "", None)),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    classified_df = classify_urls(
        pages(spark, [(page_id, case[0]) for page_id, case in cases_with_ids]),
        URL_RULES,
        untaught,
    )
    assert to_multiset(classified_df) == to_multiset(
        (page_id, *case[1:], 0.5) for page_id, case in cases_with_ids
    )


def test_rule_tie_breaking_and_empty_or_invalid_inputs(spark, untaught):
    page_df = pages(spark, [(1, "http://b.test/a/x")])
    tied_rules = [
        UrlRule(ALLOW, "test", "/a/"),
        UrlRule(ALLOW, "b.test"),
        UrlRule(BLOCK, "b.test"),
    ]
    assert to_multiset(
        classify_urls(page_df, tied_rules, untaught).select("rule", "verdict")
    ) == to_multiset([("b.test/", BLOCK)])
    assert to_multiset(
        classify_urls(page_df, [], untaught, block_above=0.4).select("rule", "verdict")
    ) == to_multiset([(None, BLOCK)])
    assert classify_urls(pages(spark, []), tied_rules, untaught).isEmpty()
    with pytest.raises(ValueError):
        UrlRule("deny", "test")


@pytest.mark.parametrize(
    "few_rows", [selection.FEW_ROWS, 0], ids=["broadcast", "salted"]
)
def test_rules_table_join_matches_brute_force(spark, untaught, monkeypatch, few_rows):
    monkeypatch.setattr(selection, "FEW_ROWS", few_rows)
    monkeypatch.setattr(skew, "SMALLEST_PIECE", 2)
    rng = random.Random(4)

    def random_host_and_path(max_depth):
        host = ".".join(
            rng.choices(["a", "b", "ab", "ä", ""], k=rng.randint(1, max_depth))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/🙂"], k=rng.randint(0, max_depth))
        )

    def expected_row(host, path):
        matches = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(
            ((len(h + p), len(h), v, h + p) for v, h, p in matches),
            default=(ALLOW, None),
        )
        return host, path, rule, verdict, 0.5

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_and_path(2)) for _ in range(80)]
    url_parts = [
        *(random_host_and_path(4) for _ in range(400)),
        *[("x.a", "/a")] * 200,
        ("a." * 20_000 + "b", "/a" * 20_000),
    ]
    url_parts += [("a.xb", "/a"), ("b.test", "")]
    urls = [
        (i % 500, f"http://{host}{path}") for i, (host, path) in enumerate(url_parts)
    ]
    expected = [(i % 500, *expected_row(*parts)) for i, parts in enumerate(url_parts)]
    classified_df = classify_urls(
        pages(spark, [*urls, (None, None)]), table(spark, RULES_SCHEMA, rules), untaught
    )
    assert to_multiset(classified_df) == to_multiset(
        [*expected, (None, *expected_row("", ""))]
    )
    assert {(row[3] is None, row[4]) for row in expected} == {
        (True, ALLOW),
        (False, ALLOW),
        (False, BLOCK),
    }
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_final_plan(classified_df)
    )


def test_rules_table_with_malformed_rows_and_empty_inputs(spark, untaught):
    def classify(urls, rules):
        rules_df = table(spark, RULES_SCHEMA, rules).selectExpr(
            "*", "'extra' AS labels"
        )
        return to_multiset(
            classify_urls(pages(spark, enumerate(urls)), rules_df, untaught).select(
                "rule", "verdict"
            )
        )

    malformed_rules = [
        (ALLOW, None, "/x"),
        (None, "a.test", "/x"),
        (ALLOW, "a.test/", "x"),
        (ALLOW, "a.tes", "t/x"),
    ]
    assert classify(
        ["http://a.test/x"], [(BLOCK, "A.Test", None), *malformed_rules]
    ) == to_multiset([("a.test/", BLOCK)])
    assert classify(["http://a.test/x"], []) == to_multiset([(None, ALLOW)])
    assert not classify([], [(BLOCK, "a.test", "/")])
    with pytest.raises((PySparkException, Py4JJavaError), match="not deny"):
        classify([], [("deny", "a.test", "/")])


def test_lexical_features_and_entropy_match_expected_values(spark):
    urls = [
        "http://a-b.c.test/12/34.x?p=1&&q#r&s",
        "",
        "aaaa",
        "ab🙂🙂",
        "x" + "yz" * 5000,
    ]
    parsed_df = with_host_and_path(pages(spark, enumerate(urls)), "page_id")
    for url, entropy in parsed_df.selectExpr("url", ENTROPY_SQL).collect():
        assert entropy == pytest.approx(
            -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
        )
    counts = {
        "url_length": 35,
        "host_length": 10,
        "path_length": 8,
        "host_depth": 2,
        "path_depth": 2,
    }
    counts |= {"host_hyphens": 1, "parameters": 2}
    expected = {
        name: round(4 * math.log2(1 + count)) for name, count in counts.items()
    } | {"digit_ratio": 32 * 5 // 35}
    row = (
        parsed_df.where("page_id = 0")
        .selectExpr(*(f"{LEXICAL_FEATURES[name]} AS {name}" for name in expected))
        .first()
    )
    assert row.asDict() == expected


def test_held_out_accuracy(spark, model):
    held_out = make_labelled_urls(1500)[1000:]
    verdicts = dict(
        classify_urls(pages(spark, held_out), [], model)
        .select("page_id", "verdict")
        .collect()
    )
    assert sum(
        (verdicts[page_id] == BLOCK) == label for page_id, _, label in held_out
    ) >= 0.98 * len(held_out)


def test_threshold_report_matches_brute_force_counts(spark, model):
    held_out = [
        (page_id, url, label != (page_id % 9 == 0))
        for page_id, url, label in make_labelled_urls(1300)[1000:]
    ]
    examples_df = pages(
        spark,
        [*held_out, held_out[0], (None, None, True), (1, "http://a.invalid/", None)],
    )
    scored_rows = model.score(examples_df, "label").select("label", "score").collect()
    positives = sum(row.label is True for row in scored_rows)

    def expected_metrics(threshold):
        blocked_by_label = Counter(
            label for label, score in scored_rows if score > threshold
        )
        tp = blocked_by_label[True]
        fp = blocked_by_label[False]
        return threshold, tp, fp, positives - tp, tp / (tp + fp), tp / positives

    assert to_multiset(
        build_threshold_report(model, examples_df, steps=4)
    ) == to_multiset(map(expected_metrics, (0.0, 0.25, 0.5, 0.75)))
    assert to_multiset(
        build_threshold_report(model, pages(spark, []), steps=1)
    ) == to_multiset([(0.0, 0, 0, 0, None, None)])


def test_suffix_extraction_ignores_userinfo_port_and_trailing_dot(spark):
    hosts = [
        "a.b.invalid",
        "a.b.invalid.",
        "b.invalid:8080",
        "b.invalid.:",
        "good.test:1@b.invalid:443",
    ]
    parsed_df = with_host_and_path(
        pages(spark, [(1, f"http://{host}/") for host in hosts])
    )
    assert to_multiset(
        parsed_df.selectExpr(AFFIXES["top_level"], AFFIXES["domain"])
    ) == {("invalid", "b.invalid"): len(hosts)}


def test_domain_statistics_do_not_leak_labels(spark):
    rng = random.Random(5)
    rows = [
        (n, f"http://{''.join(rng.sample('abcdfgijk', 9))}.test/", rng.random() < 0.5)
        for n in range(400)
    ]
    fitted_model = fit_url_model(pages(spark, rows), BoostingParams(trees=2))
    scores = dict(
        fitted_model.score(pages(spark, rows), "page_id")
        .select("page_id", "score")
        .collect()
    )
    assert sum(
        (scores[page_id] > 0.5) == label for page_id, _, label in rows
    ) < 0.65 * len(rows)


def test_reloaded_model_gives_same_scores_with_salted_joins(
    spark, model, tmp_path, monkeypatch
):
    pages_df = pages(spark, [*make_labelled_urls(200), (None, None)])
    expected = to_multiset(model.score(pages_df, "page_id"))
    model.save(str(tmp_path))
    monkeypatch.setattr(selection, "FEW_ROWS", 0)
    monkeypatch.setattr(skew, "SMALLEST_PIECE", 2)
    salted_df = UrlModel.load(spark, str(tmp_path)).score(pages_df, "page_id")
    assert "salt" in get_final_plan(salted_df) and to_multiset(salted_df) == expected


def test_boosting_matches_exhaustive_split_search(spark):
    rng = random.Random(8)
    points = [
        (rng.randrange(6), rng.randrange(5), rng.randrange(2)) for _ in range(300)
    ]
    labels = [
        rng.random() < (0.9 if (a > 2) != (b > 1) else 0.05 + a / 20)
        for a, b, _ in points
    ]
    params = BoostingParams(trees=3, depth=2)
    margins = [math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))] * len(
        labels
    )

    def grow_tree(indices, depth, probs):
        def grad_hess(node):
            return (
                sum(probs[i] - labels[i] for i in node),
                sum(probs[i] * (1 - probs[i]) for i in node) + 1,
            )

        def gain(*nodes):
            return sum(grad_hess(node)[0] ** 2 / grad_hess(node)[1] for node in nodes)

        splits = (
            (
                [i for i in indices if points[i][f] <= t],
                [i for i in indices if points[i][f] > t],
            )
            for f in range(3)
            for t in range(6)
        )
        best_split = max(splits, key=lambda split: gain(*split))
        if depth and gain(*best_split) - gain(indices) >= params.least_gain:
            return grow_tree(best_split[0], depth - 1, probs) | grow_tree(
                best_split[1], depth - 1, probs
            )
        return dict.fromkeys(
            indices,
            -params.learning_rate * grad_hess(indices)[0] / grad_hess(indices)[1],
        )

    for _ in range(params.trees):
        leaf_values = grow_tree(
            range(len(points)),
            params.depth,
            [1 / (1 + math.exp(-margin)) for margin in margins],
        )
        margins = [margin + leaf_values[i] for i, margin in enumerate(margins)]

    records = [
        (i, *point, label) for i, (point, label) in enumerate(zip(points, labels))
    ]
    examples_df = table(
        spark, "i int, a int, b int, c int, label boolean", records
    ).repartition(4)
    forest = fit_forest(examples_df, ["a", "b", "c"], params)
    actual = dict(examples_df.selectExpr("i", forest.probability()).collect())
    assert actual == pytest.approx(
        {i: 1 / (1 + math.exp(-margin)) for i, margin in enumerate(margins)}, abs=1e-4
    )
