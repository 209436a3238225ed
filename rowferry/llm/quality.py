"""Score document quality with an additive model over interpretable text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.additive import AdditiveModel, AdditiveTerm, fit_additive_model
from rowferry.llm.batches import (
    listed,
    map_text_batches,
    reduce_segments,
    unpack_binary,
)
from rowferry.llm.selection import select_id_and_text, join_texts
from rowferry.llm.words import split_lines, hash_shingles, count_hashes, split_words
from rowferry.sources.scratch import stage

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "full_stops": b".",
    "exclamations": b"!?",
    "punctuation": b"\"'(),-:;",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_feeds": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "distinct_phrases",
    "distinct_lines",
)

_TERMS_SCHEMA = "place int, features array<string>, edges array<array<double>>, log_odds array<double>"


@dataclass(frozen=True)
class QualityModel:
    """Lookup tables over :data:`FEATURES`, with a few thousand parameters regardless of training set size."""

    spark: SparkSession
    tables: AdditiveModel

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is high quality, scoring the full text without truncation.

        Null is scored as an empty string. No other column is used, so identical texts get identical scores.
        """
        tables = self.tables
        return map_text_batches(
            self.spark,
            lambda texts: pa.array(tables.probability(extract_text_features(texts))),
            "double",
            text,
        )

    def save(self, path: str) -> None:
        """Write a new Parquet table with one row per lookup table. The first row is the intercept and has no features."""
        rows = [(0, [], [], [self.tables.intercept])]
        for position, term in enumerate(self.tables.terms, 1):
            feature_names = [FEATURES[feature] for feature in term.features]
            rows.append(
                (
                    position,
                    feature_names,
                    [edges.tolist() for edges in term.edges],
                    term.table.ravel().tolist(),
                )
            )
        self.spark.createDataFrame(rows, _TERMS_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`. It reproduces the original scores exactly."""
        intercept, *rows = (
            spark.read.schema(_TERMS_SCHEMA).parquet(path).orderBy("place").collect()
        )
        terms = (
            AdditiveTerm(
                tuple(map(FEATURES.index, row.features)),
                tuple(map(np.array, row.edges)),
                np.reshape(row.log_odds, [len(edges) + 1 for edges in row.edges]),
            )
            for row in rows
        )
        return cls(spark, AdditiveModel(intercept.log_odds[0], tuple(terms)))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` are sampled by id hash, and only their features are collected to the driver.
    Rows with a null id or label are ignored. If an id has several labels the lowest is used, and
    duplicate documents count once. With no training examples, every score is 0.5.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = stage(
        valid_labels.join(texts, "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )

    features = map_text_batches(
        spark, _extract_feature_lists, "array<double>", "text"
    ).alias("features")
    with_features = join_texts(sampled_labels, texts).select(
        "doc_id", "quality", features
    )
    examples = (
        with_features.distinct()
        .orderBy(*sample_order, "features")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return QualityModel(
        spark,
        fit_additive_model(
            np.asfortranarray(feature_matrix), examples["quality"].to_numpy()
        ),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text. Ratios with a zero denominator are 0."""
    content, offsets = unpack_binary(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(content, offsets[1:-1])]
    )
    words = split_words(texts)
    lines = split_lines(texts)
    word_count = np.diff(words.offsets)
    _, word_frequencies, vocab_offsets = count_hashes(words.hashes, words.offsets)

    def normalize_by_word_count(values: np.ndarray) -> np.ndarray:
        return values / np.maximum(word_count, 1)

    return np.column_stack(
        [
            byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(np.diff(offsets), 1)[:, None],
            word_count,
            normalize_by_word_count(
                reduce_segments(np.add, words.lengths, words.offsets)
            ),
            normalize_by_word_count(
                reduce_segments(np.add, words.lengths <= 3, words.offsets)
            ),
            normalize_by_word_count(np.diff(vocab_offsets)),
            normalize_by_word_count(
                reduce_segments(np.maximum, word_frequencies, vocab_offsets)
            ),
            _compute_distinct_ratio(*hash_shingles(words, 3)),
            _compute_distinct_ratio(lines.hashes, lines.offsets),
        ]
    )


def _compute_distinct_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(count_hashes(hashes, offsets)[2]) / np.maximum(np.diff(offsets), 1)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return listed(
        extract_text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )
