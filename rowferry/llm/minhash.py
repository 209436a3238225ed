"""Circulant MinHash (C-MinHash) signatures (Li and Li, 2021) and task-local candidate pair comparison.

An initial permutation randomizes a set's positions in the universe. Coordinate k of the signature is the
set's minimum under a second permutation, circularly shifted by k. An element's values under all shifts
are contiguous in that permutation, so a single slice provides them for every coordinate.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property, lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rowferry.llm.batches import listed, packed, make_struct_array
from rowferry.llm.words import hash_shingles, count_hashes, split_words

# Signatures store the low 16 bits of each minimum.
COORDINATE_TYPE, COORDINATE_BYTES = "<u2", 2

_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 1024
# Probability that a pair at the threshold has too few matching coordinates to reach exact verification.
_SCREENING_FALSE_NEGATIVE_RATE = 1e-8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Each text is represented as a set of shingles of ``shingle_words`` consecutive words. Near-duplicates have
    a Jaccard similarity of at least ``threshold``. A pair with similarity s shares no band with probability
    ``(1 - s ** band_width) ** bands``: by default 1.3e-7 at 0.8 and 3e-16 at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_width: int = 5
    seed: int = 1

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_width

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return a struct per text with its distinct shingle count, ``n_shingles``, and its MinHash ``signature``."""
        initial_permutation, shift_windows = _build_permutations(
            self.seed, self.coordinates
        )
        shingles, _, offsets = count_hashes(
            *hash_shingles(split_words(texts), self.shingle_words)
        )
        positions = initial_permutation[shingles % np.uint64(_UNIVERSE_SIZE)]
        minima = np.full((len(texts), self.coordinates), _UNIVERSE_SIZE, np.int32)
        for row, (start, end) in zip(minima, pairwise(offsets.tolist())):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    shift_windows[
                        positions[
                            batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)
                        ]
                    ].min(axis=0),
                    out=row,
                )
        signatures = packed(
            minima.astype(COORDINATE_TYPE).ravel(),
            np.arange(len(texts) + 1) * self.coordinates,
        )
        return make_struct_array(n_shingles=np.diff(offsets), signature=signatures)

    def hashed_sets(self, texts: pa.Array) -> pa.Array:
        """Return a list per text with the 64-bit hashes of its distinct shingles."""
        shingles, _, offsets = count_hashes(
            *hash_shingles(split_words(texts), self.shingle_words)
        )
        return listed(shingles.view(np.int64), offsets)

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the exact, unhashed shingle set of a UTF-8 text."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether two sets meet the Jaccard threshold, using integer arithmetic. Empty sets never match."""
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size > 0
            and intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of signature coordinates on which near-duplicates match with high probability."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(
            cdf <= _SCREENING_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf)
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))


@dataclass(frozen=True)
class Tile:
    """One or two blocks of an LSH bucket. With two blocks, only cross-block pairs are compared.

    Members with equal ``labels`` are already known to be in the same connected component.
    """

    band: int
    is_diagonal: bool
    blocks: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    signatures: np.ndarray

    def candidates(
        self, similarity: SimilarityConfig
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield members with their near-duplicate candidates, most similar first. Each pair is yielded once.

        A pair that collides in several bands is yielded only for the first of them.
        """
        # Candidate pairs always span two labels, so the outer loop can skip one label.
        # The median picks the majority label if there is one.
        skipped_label = np.sort(self.labels)[len(self.labels) // 2]
        is_unvisited = np.ones(len(self.labels), bool)
        for member in np.flatnonzero(self.labels != skipped_label).tolist():
            is_unvisited[member] = False
            is_eligible = is_unvisited & (self.labels != self.labels[member])
            if not self.is_diagonal:
                is_eligible &= self.blocks != self.blocks[member]
            min_sizes, max_sizes = (
                func(self.sizes, self.sizes[member])
                for func in (np.minimum, np.maximum)
            )
            others = np.flatnonzero(
                is_eligible & (min_sizes + 1 > similarity.threshold * max_sizes)
            )
            coordinate_matches = self.signatures[others] == self.signatures[member]
            match_counts = coordinate_matches.sum(axis=1, dtype=np.int16)
            candidate_indices = np.flatnonzero(
                match_counts >= similarity.least_agreement
            )
            if len(candidate_indices):
                band_matches = (
                    coordinate_matches[candidate_indices]
                    .reshape(len(candidate_indices), similarity.bands, -1)
                    .all(axis=2)
                )
                candidate_indices = candidate_indices[
                    band_matches.argmax(axis=1) == self.band
                ]
                if len(candidate_indices):
                    yield member, others[
                        candidate_indices[np.argsort(-match_counts[candidate_indices])]
                    ]

    def spanning_links(
        self, similarity: SimilarityConfig, texts: Sequence[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Yield label pairs connected by a verified near-duplicate match, skipping pairs already in one component."""
        get_shingles = cache(lambda member: similarity.shingles(texts[member]))
        components = self.labels.copy()
        for member, others in self.candidates(similarity):
            for other in others[components[others] != components[member]].tolist():
                if components[other] != components[member] and similarity.links(
                    get_shingles(member), get_shingles(other)
                ):
                    min_label, max_label = sorted(
                        (int(components[member]), int(components[other]))
                    )
                    components[components == max_label] = min_label
                    yield max_label, min_label


@lru_cache(maxsize=2)
def _build_permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and a circular sliding-window view of the second, whose row i starts at index i."""
    rng = np.random.RandomState(seed)
    initial, circulant = (
        rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
    )
    return initial, sliding_window_view(
        np.concatenate([circulant, circulant[: coordinates - 1]]), coordinates
    )
