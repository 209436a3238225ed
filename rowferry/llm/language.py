"""Multilingual language identification with a mixture model (based on Lui, Lau and Baldwin, 2014).

Each language is modeled as a distribution over hashed byte trigrams, and each text as a sequence of short
monolingual spans. Expectation-maximization (EM) estimates each language's mixture weight, its share of
the spans. Languages are then selected greedily by descending weight, as long as each one improves the
log-likelihood by more than a penalty. An additional background component, uniform over all trigrams,
absorbs spans that match no known language.

The model is sparse, storing only the trigrams observed for each language, and supports any number of languages.
Runtime is linear in the number of languages, and the batch size shrinks as that number grows.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.batches import (
    listed,
    lengths_to_offsets,
    map_text_batches,
    reduce_segments,
    iter_slices,
    make_struct_array,
    unpack_binary,
    sanitize_text,
)
from rowferry.operators.grouping import aggregate
from rowferry.shipping import ship_library

UNDETERMINED = "und"

_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_BYTES = 3
_NGRAMS_PER_SPAN = 16
# Smoothing weights for interpolating the per-language, pooled and uniform distributions.
_OWN, _POOLED, _UNIFORM = 0.95, 0.04, 0.01
# Cap on a single span's log-likelihood ratio against a language, and lower bound on mixture weights.
_MOST_SPAN_EVIDENCE, _LEAST_SHARE = 30.0, 1e-9
_FIRST_STEPS, _REFINING_STEPS = 10, 3
# Size limits for dense arrays: languages per block, and approximate text bytes times languages per batch.
_LANGUAGES_PER_BLOCK = 32
_BYTES_BY_LANGUAGES = 1 << 26

_SPACE_BYTE = ord(" ")
_LETTER_OR_SPACE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)],
    "u1",
)
_RESULT_SCHEMA = "struct<lang: string, score: double, shares: map<string, double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trigram language identification model.

    ``table`` has one row per ``lang``, sorted by name, with its observed ``grams`` and their log-probabilities in
    ``log_chances``. A final row with a null ``lang`` holds every trigram's fallback log-probability, used for
    languages in which that trigram was not observed.
    """

    spark: SparkSession
    table: pa.Table

    @property
    def languages(self) -> tuple[str, ...]:
        """The languages that the model was trained on."""
        return tuple(self.table["lang"].drop_null().to_pylist())

    def identify(self, text: Column | str = "text", penalty: float = 2.0) -> Column:
        """Return a struct of the full text's primary ``lang``, its weight as ``score``, and all weights as ``shares``.

        Each additional language must improve the log-likelihood by ``penalty`` times the log of the
        text length. If the shares sum to less than 1, the remainder is unrecognized text. Ties are broken
        by language name. Null texts and texts without letters get ``und`` and a score of 0, as do all texts
        if the model has no languages. The result depends only on the text, so identical texts get identical results.
        """
        broadcast_table = self.spark.sparkContext.broadcast(self.table)
        batch_bytes = _BYTES_BY_LANGUAGES // len(self.table) + 1

        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _identify_languages(texts[rows], broadcast_table.value, penalty)
                    for rows in iter_slices(texts, batch_bytes)
                ]
            )

        return map_text_batches(self.spark, identify, _RESULT_SCHEMA, text)

    def save(self, path: str) -> None:
        """Write the model as a new Parquet table."""
        self.spark.createDataFrame(self.table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`. It produces exactly the same results as the original."""
        return cls(spark, spark.read.parquet(path).toArrow().sort_by("lang"))


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit a model by counting trigrams in the full ``text`` of each row with a ``lang``. Rows are not deduplicated.

    Tasks shuffle only pre-aggregated counts, so a dominant language causes no skew. The model uses eight bytes
    per distinct trigram per language, and at most one megabyte per language.
    """
    spark = examples.sparkSession
    ship_library(spark)
    labeled = examples.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    partial_counts = labeled.mapInArrow(
        _count_ngrams, "lang string, gram int, uses long"
    )
    counts = aggregate(partial_counts, ["lang", "gram"], uses="sum(uses)")
    counts_by_lang = aggregate(
        counts,
        ["lang"],
        shown="sort_array(collect_list(struct(gram, uses)))",
        total="sum(uses)",
    )
    frequencies = counts_by_lang.selectExpr(
        "lang", "shown.gram", "transform(shown.uses, n -> float(n / total)) AS own"
    ).toArrow()
    frequencies = frequencies.sort_by("lang")

    ngrams, lang_probs = (
        pc.list_flatten(frequencies[name]).to_numpy() for name in ("gram", "own")
    )
    fallback_probs = (
        _POOLED
        * np.bincount(ngrams, lang_probs, _NUM_BUCKETS)
        / max(len(frequencies), 1)
        + _UNIFORM / _NUM_BUCKETS
    )
    offsets = lengths_to_offsets(
        [*pc.list_value_length(frequencies["gram"]).to_pylist(), _NUM_BUCKETS]
    )
    columns = {
        "lang": pa.array([*frequencies["lang"].to_pylist(), None], pa.string()),
        "grams": listed(
            np.concatenate([ngrams, np.arange(_NUM_BUCKETS)], dtype=np.int32), offsets
        ),
        "log_chances": listed(
            np.log(
                np.concatenate(
                    [_OWN * lang_probs + fallback_probs[ngrams], fallback_probs]
                ),
                dtype=np.float32,
            ),
            offsets,
        ),
    }
    return LanguageModel(spark, pa.table(columns))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every byte trigram, and the offsets of each text's trigrams.

    Texts are first normalized to lowercase words with a single space on either side.
    """
    data, offsets = unpack_binary(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    data = _LETTER_OR_SPACE_TABLE.take(data)
    keep_mask = data != _SPACE_BYTE
    keep_mask[1:] |= data[:-1] != _SPACE_BYTE
    keep_mask[offsets[:-1]] = True
    lengths = reduce_segments(np.add, keep_mask, offsets)
    normalized = np.concatenate(
        [data[keep_mask], [0, 0]], dtype=np.uint32, casting="unsafe"
    )
    ngrams = normalized[:-2] << 16 | normalized[1:-1] << 8 | normalized[2:]
    # Drop the last two trigrams of each text, which cross the boundary into the next text.
    is_valid = np.ones(len(ngrams), bool)
    ends = np.cumsum(lengths)
    is_valid[ends - 1] = is_valid[np.maximum(ends - 2, 0)] = False
    buckets = ngrams[is_valid] * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), lengths_to_offsets(np.maximum(lengths - 2, 0))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_BUCKETS, np.int64)
    )
    for batch in batches:
        for lang in batch["lang"].unique():
            if (
                lang.as_py() not in counts_by_lang
                and len(counts_by_lang) == _LANGUAGES_PER_BLOCK
            ):
                yield _to_sparse_counts(*counts_by_lang.popitem())
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in iter_slices(texts):
                counts_by_lang[lang.as_py()] += np.bincount(
                    _hash_ngrams(texts[rows])[0], minlength=_NUM_BUCKETS
                )
    yield from (
        _to_sparse_counts(lang, counts) for lang, counts in counts_by_lang.items()
    )


def _to_sparse_counts(lang: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts).astype(np.int32)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(buckets)),
            "gram": buckets,
            "uses": counts[buckets],
        }
    )


def _compute_span_log_likelihoods(
    model: pa.Table, ngrams: np.ndarray, span_starts: np.ndarray
) -> np.ndarray:
    """Return each span's log-likelihood, with one row per language and a final row for the background component."""
    model_ngrams, log_probs = (
        pc.list_flatten(model[name]).to_numpy() for name in ("grams", "log_chances")
    )
    fallback_log_probs = log_probs[-_NUM_BUCKETS:]
    offsets = lengths_to_offsets(pc.list_value_length(model["grams"]).to_numpy())
    log_likelihoods = np.empty((len(model), len(span_starts)), np.float32)
    dense_log_probs = fallback_log_probs.copy()
    for row, (start, end) in zip(log_likelihoods[:-1], pairwise(offsets)):
        lang_ngrams = model_ngrams[start:end]
        dense_log_probs[lang_ngrams] = log_probs[start:end]
        np.add.reduceat(dense_log_probs.take(ngrams), span_starts, out=row)
        dense_log_probs[lang_ngrams] = fallback_log_probs[lang_ngrams]
    log_likelihoods[-1] = -np.log(_NUM_BUCKETS) * np.diff(
        span_starts, append=len(ngrams)
    )
    # Each byte appears in three overlapping trigrams, so rescale to count it only once.
    log_likelihoods /= _NGRAM_BYTES
    return log_likelihoods


def _identify_languages(texts: pa.Array, model: pa.Table, penalty: float) -> pa.Array:
    languages = model["lang"].drop_null().to_pylist()
    is_scorable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    ) & bool(languages)
    weights = np.zeros((len(texts), len(languages) + 1))
    primary_lang = np.full(len(texts), len(languages))
    if is_scorable.any():
        ngrams, offsets = _hash_ngrams(texts.filter(is_scorable))
        lengths = np.diff(offsets)
        span_counts = -(-lengths // _NGRAMS_PER_SPAN)
        span_offsets = lengths_to_offsets(span_counts)[:-1]
        span_starts = np.arange(span_counts.sum()) * _NGRAMS_PER_SPAN + np.repeat(
            offsets[:-1] - span_offsets * _NGRAMS_PER_SPAN, span_counts
        )
        log_likelihoods = _compute_span_log_likelihoods(model, ngrams, span_starts)
        log_likelihoods -= log_likelihoods.max(axis=0)
        most_likely_lang = np.add.reduceat(
            log_likelihoods[:-1], span_offsets, axis=1
        ).argmax(axis=0)
        likelihoods = np.exp(
            np.maximum(log_likelihoods, -_MOST_SPAN_EVIDENCE, out=log_likelihoods),
            out=log_likelihoods,
        )
        mixture = _select_mixture(
            likelihoods, span_counts, penalty * np.log1p(lengths)
        )[:-1]
        weights[is_scorable, :-1] = mixture.T.astype(float).round(4)
        primary_lang[is_scorable] = np.where(
            mixture.any(axis=0), mixture.argmax(axis=0), most_likely_lang
        )

    lang_names = pa.array([*languages, UNDETERMINED])
    rows, columns = np.nonzero(weights)
    map_offsets = lengths_to_offsets(np.count_nonzero(weights, axis=1)).astype(np.int32)
    return make_struct_array(
        lang=lang_names.take(primary_lang),
        score=weights[np.arange(len(texts)), primary_lang],
        shares=pa.MapArray.from_arrays(
            map_offsets, lang_names.take(columns), weights[rows, columns]
        ),
    )


def _select_mixture(
    likelihoods: np.ndarray, span_counts: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Greedily select each text's components and return their weights, one row per component (0 if not selected)."""
    num_components = len(likelihoods)
    uniform_weights = np.full(
        (num_components, len(span_counts)), 1 / num_components, np.float32
    )
    unconstrained_weights, _ = _run_em(
        likelihoods, span_counts, uniform_weights, _FIRST_STEPS
    )
    ranks = np.argsort(-unconstrained_weights, axis=0, kind="stable").argsort(axis=0)
    best_weights, best_log_likelihood = _run_em(
        likelihoods, span_counts, (ranks == 0).astype(np.float32), 0
    )
    active = np.arange(len(span_counts))
    for size in range(2, num_components + 1):
        initial_weights = (ranks[:, active] < size).astype(np.float32) / size
        weights, log_likelihood = _run_em(
            likelihoods, span_counts[active], initial_weights, _REFINING_STEPS
        )
        improved = log_likelihood - best_log_likelihood[active] > penalties[active]
        if not improved.any():
            break
        if not improved.all():
            likelihoods = likelihoods[:, np.repeat(improved, span_counts[active])]
        active = active[improved]
        best_weights[:, active], best_log_likelihood[active] = (
            weights[:, improved],
            log_likelihood[improved],
        )
    return best_weights


def _run_em(
    likelihoods: np.ndarray,
    span_counts: np.ndarray,
    weights: np.ndarray,
    num_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on the non-zero mixture weights and return the updated weights and each text's log-likelihood."""
    span_offsets = lengths_to_offsets(span_counts)[:-1]
    min_weights = (weights > 0) * np.float32(_LEAST_SHARE)
    blocks = [
        slice(start, start + _LANGUAGES_PER_BLOCK)
        for start in range(0, len(weights), _LANGUAGES_PER_BLOCK)
    ]

    def compute_marginals() -> np.ndarray:
        return sum(
            (likelihoods[block] * np.repeat(weights[block], span_counts, axis=1)).sum(
                axis=0
            )
            for block in blocks
        )

    for _ in range(num_iterations):
        marginals = compute_marginals()
        ratio_sums = np.concatenate(
            [
                np.add.reduceat(likelihoods[block] / marginals, span_offsets, axis=1)
                for block in blocks
            ]
        )
        weights = np.maximum(
            weights * ratio_sums / span_counts.astype(np.float32), min_weights
        )
    return weights, np.add.reduceat(
        np.log(compute_marginals()), span_offsets, dtype=float
    )
