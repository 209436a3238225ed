"""Pure-Python reference implementations of both classifiers, without vectorization, binning or lookup tables."""

import math
import re
from collections import Counter, defaultdict
from itertools import product

_NUM_BUCKETS = 1 << 17


def compute_boosted_probabilities(
    rows: list[list[int]], labels: list[int], cycles: int
) -> list[float]:
    """Return each row's probability after gradient boosting on two features.

    Fits a stump on each feature in turn, then interaction trees with one split on each feature.
    """
    log_odds = [math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))] * len(
        rows
    )

    def fit_tree(features, thresholds):
        leaf_stats = defaultdict(lambda: [0.0, 2.0])
        leaves = [
            tuple(row[f] > t for f, t in zip(features, thresholds)) for row in rows
        ]
        for leaf, label, prob in zip(leaves, labels, map(_sigmoid, log_odds)):
            leaf_stats[leaf][0] += label - prob
            leaf_stats[leaf][1] += prob * (1 - prob)
        return sum(g * g / h for g, h in leaf_stats.values()), [
            leaf_stats[leaf][0] / leaf_stats[leaf][1] for leaf in leaves
        ]

    for features in [(0,), (1,)] * cycles + [(0, 1)] * cycles:
        _, updates = max(
            fit_tree(features, thresholds)
            for thresholds in product(*({row[f] for row in rows} for f in features))
        )
        log_odds = [
            current + 0.1 * update for current, update in zip(log_odds, updates)
        ]
    return list(map(_sigmoid, log_odds))


def estimate_language_shares(text: str, examples: dict[str, str]) -> dict[str, float]:
    """Estimate language shares with EM, adding languages while the log-likelihood gain exceeds a penalty."""
    counts = {
        lang: Counter(_hash_trigrams(example)) for lang, example in examples.items()
    }
    lang_freqs = {
        lang: {trigram: n / counter.total() for trigram, n in counter.items()}
        for lang, counter in counts.items()
    }

    def get_smoothed_probability(lang, trigram):
        pooled = sum(freqs.get(trigram, 0) for freqs in lang_freqs.values()) / len(
            lang_freqs
        )
        return (
            0.95 * lang_freqs[lang].get(trigram, 0)
            + 0.04 * pooled
            + 0.01 / _NUM_BUCKETS
            if lang
            else 1 / _NUM_BUCKETS
        )

    trigrams, spans = _hash_trigrams(text), []
    for start in range(0, len(trigrams), 16):
        log_probs = {
            lang: sum(
                math.log(get_smoothed_probability(lang, t))
                for t in trigrams[start : start + 16]
            )
            / 3
            for lang in [*lang_freqs, None]
        }
        spans.append(
            {
                lang: math.exp(max(value - max(log_probs.values()), -30))
                for lang, value in log_probs.items()
            }
        )

    def fit_mixture(languages, num_iterations):
        shares = dict.fromkeys(languages, 1 / len(languages))

        def get_likelihood(span):
            return sum(share * span[lang] for lang, share in shares.items())

        for _ in range(num_iterations):
            expected_counts = {
                lang: sum(share * span[lang] / get_likelihood(span) for span in spans)
                for lang, share in shares.items()
            }
            shares = {
                lang: max(count / len(spans), 1e-9)
                for lang, count in expected_counts.items()
            }
        return shares, sum(math.log(get_likelihood(span)) for span in spans)

    initial_shares, _ = fit_mixture([*lang_freqs, None], 10)
    ranked = sorted(initial_shares, key=lambda lang: -initial_shares[lang])
    best_shares, best_log_likelihood = fit_mixture(ranked[:1], 0)
    for size in range(2, len(ranked) + 1):
        shares, log_likelihood = fit_mixture(ranked[:size], 3)
        if log_likelihood - best_log_likelihood <= 2 * math.log1p(len(trigrams)):
            break
        best_shares, best_log_likelihood = shares, log_likelihood
    return {lang: share for lang, share in best_shares.items() if lang}


def _hash_trigrams(text: str) -> list[int]:
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    return [
        int.from_bytes(normalized[i : i + 3]) * 0x9E3779B1 % 2**32 >> 15
        for i in range(len(normalized) - 2)
    ]


def _sigmoid(odds: float) -> float:
    return 1 / (1 + math.exp(-odds))
