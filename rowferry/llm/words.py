"""Tokenize a batch of texts into 64-bit hashes of words, lines and shingles."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rowferry.llm.batches import lengths_to_offsets

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TextSegments:
    """The non-empty words or lines in a batch of texts, in order."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TextSegments:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    return _hash_segments(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split on line feeds and hash each line."""
    return _hash_segments(pc.split_pattern(texts, "\n"))


def hash_shingles(
    words: TextSegments, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``shingle_size`` consecutive words, returning the hashes and per-text offsets.

    A text with fewer words produces a single shingle of all its words, and a text with no words produces none.
    """
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    offsets = lengths_to_offsets(shingle_counts)
    shingle_starts = np.arange(offsets[-1]) + np.repeat(
        words.offsets[:-1] - offsets[:-1], shingle_counts
    )
    text_ends = np.repeat(words.offsets[1:], shingle_counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for i in range(shingle_size):
        word_hashes = words.hashes.take(shingle_starts + i, mode="clip") * (
            shingle_starts + i < text_ends
        )
        hashes = (hashes ^ word_hashes) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes, offsets


def count_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashes, their counts within that text, and the per-text offsets."""
    sorted_hashes = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_hashes[start:end].sort()
    is_run_start = np.ones(len(sorted_hashes) + 1, bool)
    is_run_start[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def _hash_segments(segments: pa.Array) -> TextSegments:
    encoded = segments.flatten().dictionary_encode()
    dictionary = encoded.dictionary.cast(pa.binary())
    hashes = np.fromiter(
        map(xxh3_64_intdigest, dictionary.to_numpy(zero_copy_only=False)), np.uint64
    )
    indices = encoded.indices.to_numpy()
    lengths = pc.binary_length(dictionary).to_numpy()[indices]
    non_empty = lengths > 0
    return TextSegments(
        hashes[indices[non_empty]],
        lengths[non_empty],
        lengths_to_offsets(non_empty)[segments.offsets.to_numpy()],
    )
