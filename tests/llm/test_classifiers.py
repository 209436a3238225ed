"""Tests for quality scoring and language identification: held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowferry.llm import queries
from rowferry.llm.additive import fit_additive_model
from rowferry.llm.language import LanguageModel, fit_language_model
from rowferry.llm.quality import (
    FEATURES,
    QualityModel,
    fit_quality_model,
    extract_text_features,
)
from tests.helpers import to_multiset, table
from tests.llm import plain_models
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    generate_syllable_sets,
)

SYLLABLES = {
    "aa": "ta re mi no ku sel",
    "bb": "zu ver sch ung ei ßä",
    "cc": "да не по ст ов ли",
}


def test_quality_is_predicted_for_held_out_documents(spark, corpus_dir):
    scores_df = queries.quality_scores(spark, corpus_dir)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out = (
        scores_df.join(queries.read_table(spark, corpus_dir, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(held_out) > 50 and {row.predicted for row in held_out} == {0, 1}
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.93


def test_pairwise_interactions_are_needed_to_learn_xor():
    features = np.random.default_rng(1).random((4000, 3))
    labels = ((features[:, 0] > 0.5) != (features[:, 2] > 0.5)).astype(int)

    def compute_accuracy(num_pairs: int) -> float:
        model = fit_additive_model(features[:3000], labels[:3000], pairs=num_pairs)
        return np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:])

    assert compute_accuracy(0) < 0.6 and compute_accuracy(1) > 0.95


def test_features_are_computed_over_full_text():
    empty_features, text_features = (
        dict(zip(FEATURES, row))
        for row in extract_text_features(pa.array(["", "Go go GO!\nstop\nstop"]))
    )
    assert not any(empty_features.values())
    assert text_features == pytest.approx(
        text_features
        | {
            "words": 5,
            "word_length": 3,
            "distinct_words": 0.6,
            "commonest_word": 0.4,
            "distinct_lines": 2 / 3,
        }
        | {
            "upper_case": 3 / 19,
            "exclamations": 1 / 19,
            "short_words": 0.6,
            "distinct_phrases": 1,
        }
    )


def test_every_edge_case_row_gets_a_quality_score(spark):
    rng = random.Random(2)
    examples = [
        (n, generate_text(rng, 80) if n % 2 else "BUY!!! " * 80)
        for n in range(100, 160)
    ]
    labels = [
        *((n, n % 2) for n, _ in examples),
        (0, None),
        (None, 1),
        (50, 1),
        (50, 0),
        (999, 1),
    ]
    docs_df = documents(spark, examples + make_edge_case_rows())
    model = fit_quality_model(
        docs_df, table(spark, "doc_id long, quality int", labels), max_examples=40
    )
    results = docs_df.select("doc_id", model.score()).collect()
    scores = dict(results)
    assert len(results) == docs_df.count() and all(
        0 <= score <= 1 for _, score in results
    )
    assert scores[0] == scores[1]
    assert all((scores[n] > 0.5) == n % 2 for n, _ in examples)


def test_quality_score_is_one_half_without_training_data(spark):
    model = fit_quality_model(
        documents(spark, []), table(spark, "doc_id long, quality int", [])
    )
    assert documents(spark, [(1, "text")]).select(model.score()).first()[0] == 0.5
    assert not documents(spark, []).select(model.score()).collect()


def test_languages_are_predicted_for_held_out_documents(spark, corpus_dir):
    predictions_df = queries.language_mixtures(spark, corpus_dir)
    held_out = (
        predictions_df.join(
            queries.read_table(spark, corpus_dir, "documents"), "doc_id"
        )
        .filter("held_out")
        .collect()
    )
    assert len(held_out) > 200 and all(0 <= row.score <= 1 for row in held_out)
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.97


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(3)
    examples = [
        (None, generate_text(rng, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    return fit_language_model(
        documents(spark, [*examples, (1, None, "dd"), (2, "no language", None)])
    )


def test_identifies_languages_and_shares_in_mixed_text(spark, language_model):
    rng = random.Random(4)
    aa_text = generate_text(rng, 300, SYLLABLES["aa"])
    bb_text = generate_text(rng, 100, SYLLABLES["bb"])
    texts = [
        f"{aa_text} {bb_text}",
        aa_text,
        generate_text(rng, 3, SYLLABLES["cc"]).upper(),
        "λόγος " * 50,
    ]
    results = dict(
        documents(spark, enumerate(texts))
        .select("doc_id", language_model.identify())
        .collect()
    )
    aa_share = len(aa_text) / len(texts[0].encode())
    assert results[0].lang == "aa" and results[0].shares == pytest.approx(
        {"aa": aa_share, "bb": 1 - aa_share}, abs=0.02
    )
    assert (results[1].shares, results[2].shares) == ({"aa": 1.0}, {"cc": 1.0})
    assert results[3].lang in SYLLABLES and (results[3].score, results[3].shares) == (
        0,
        {},
    )


def test_only_texts_without_letters_are_undetermined(spark, language_model):
    assert language_model.languages == tuple(SYLLABLES)
    results = (
        documents(spark, make_edge_case_rows())
        .select("text", language_model.identify())
        .collect()
    )
    assert len(results) == len(make_edge_case_rows())
    for text, (lang, score, _) in results:
        assert (
            lang in SYLLABLES
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    assert tuple(
        documents(spark, [(1, "text")]).select(model.identify()).first()[0]
    ) == ("und", 0, {})
    assert not documents(spark, []).select(model.identify()).collect()


def test_small_model_distinguishes_1000_languages(spark):
    rng = random.Random(6)
    syllable_sets = generate_syllable_sets(rng, 1000)
    train_rows, test_rows = (
        [
            (n, generate_text(rng, num_words, syllables), f"l{n}")
            for n, syllables in enumerate(syllable_sets)
        ]
        for num_words in (60, 15)
    )
    model = fit_language_model(documents(spark, train_rows))
    assert len(model.languages) == 1000 and model.table.nbytes < 2 << 20
    assert (
        documents(spark, test_rows)
        .filter(model.identify()["lang"] == F.col("lang"))
        .count()
        == 1000
    )


def test_language_shares_match_reference_implementation(spark):
    rng = random.Random(7)
    examples = {
        lang: generate_text(rng, 200, syllables)
        for lang, syllables in SYLLABLES.items()
    }
    lengths = [0, 1, 9, 50]
    texts = [
        ", ".join(
            generate_text(rng, rng.choice(lengths), syllables)
            for syllables in SYLLABLES.values()
        )
        for _ in range(25)
    ]
    texts = [f"Ta {text} {'λόγος ' * rng.choice([0, 20])}" for text in texts]
    model = fit_language_model(
        documents(spark, [(1, text, lang) for lang, text in examples.items()])
    )
    for text, result in (
        documents(spark, enumerate(texts)).select("text", model.identify()).collect()
    ):
        assert result.shares == pytest.approx(
            plain_models.estimate_language_shares(text, examples), abs=2e-4
        )


def test_additive_model_matches_reference_boosting():
    rng = np.random.default_rng(8)
    features = rng.integers(0, 5, (200, 2))
    labels = (rng.random(200) < 0.1 + features.prod(axis=1) / 20).astype(int)
    model = fit_additive_model(features.astype(float), labels, pairs=1, cycles=6)
    assert model.probability(features) == pytest.approx(
        plain_models.compute_boosted_probabilities(
            features.tolist(), labels.tolist(), 6
        )
    )


def test_held_out_labels_and_languages_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    for name, column, fold, num_folds, wrong_label in (
        ("labels", "quality", 0, 5, 0),
        ("documents", "lang", 2, 4, "xx"),
    ):
        original = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = [
            (
                row | {column: wrong_label}
                if zlib.crc32(str(row["doc_id"]).encode()) % num_folds == fold
                else row
            )
            for row in original.to_pylist()
        ]
        assert rows != original.to_pylist()
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), tmp_path / f"{name}.parquet"
        )
    for query in (queries.quality_scores, queries.language_mixtures):
        assert to_multiset(query(spark, str(tmp_path))) == to_multiset(
            query(spark, sample_dir)
        )


@pytest.mark.parametrize("examples", [60, 0])
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, examples):
    rng = random.Random(5)
    languages = rng.choices(list(SYLLABLES), k=60)
    rows = [
        (n, generate_text(rng, n + 1, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    train_df = documents(spark, rows[:examples])
    labels_df = table(
        spark, "doc_id long, quality int", [(n, int(n > 20)) for n in range(60)]
    )
    quality_model = fit_quality_model(train_df, labels_df)
    lang_model = fit_language_model(train_df)
    quality_model.save(f"{tmp_path}/quality")
    lang_model.save(f"{tmp_path}/language")
    predictions_df = documents(spark, rows + make_edge_case_rows()).select(
        quality_model.score(),
        lang_model.identify(),
        QualityModel.load(spark, f"{tmp_path}/quality").score(),
        LanguageModel.load(spark, f"{tmp_path}/language").identify(),
    )
    assert all(row[:2] == row[2:] for row in predictions_df.collect())
