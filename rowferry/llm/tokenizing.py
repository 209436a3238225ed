"""Tokenize texts with a cache, so that each distinct word is encoded only once per worker.

GPT-2 and CLIP style tokenizers never produce a token that crosses a word boundary. Texts can
therefore be split into words without changing their token ids, and most words are cache hits. All
other tokenizers encode whole texts.
"""

import hashlib
import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rowferry.llm.batches import packed, unpack_binary

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each worker's word cache is cleared once it reaches about 80 MB.
_MOST_WORDS = 1_200_000
_MOST_IDS = 6_000_000
_SLOT_BITS = 22
_KEY_LANES = 3
_KEY_BYTES = 8 * _KEY_LANES
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIERS = np.random.RandomState(1).randint(
    1 << 64, size=_KEY_LANES, dtype=np.uint64
) | np.uint64(1)

# Latin, Greek and Cyrillic letters.
_COMMON_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x250), *range(0x386, 0x482)]))
)

# Normalizer and pre-tokenizer configs for GPT-2 and CLIP, as serialized in tokenizer files.
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_CLIP_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _CLIP_SPLIT_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_LEVEL_CONFIGS = (
    (None, _BYTE_LEVEL_PRETOKENIZER | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _WHITESPACE_NORMALIZER,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                _CLIP_SPLIT_PRETOKENIZER,
                _BYTE_LEVEL_PRETOKENIZER | {"use_regex": False},
            ],
        },
    ),
)

_SPACE = 1
_BREAK = 2
_ALPHANUMERIC = 4
_SIGN = 8
_WIDE = 16
_BLANK = _SPACE | _BREAK
_SOLID = _ALPHANUMERIC | _SIGN | _WIDE
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[ord(" ")] = _SPACE
_BYTE_CLASSES[list(b"\t\n\r")] = _BREAK
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _SIGN
# Lead bytes of multi-byte UTF-8 characters that cannot be whitespace.
_BYTE_CLASSES[0xC3:0xE1] = _BYTE_CLASSES[0xE4:0xF5] = _WIDE


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, broadcast once to each executor."""

    digest: str
    content: Broadcast = field(compare=False)


def load_vocabulary(
    spark: SparkSession, filename: str, directory: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from a local directory, which defaults to ``$TOKENIZER_DIR``."""
    content = Path(
        directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename
    ).read_bytes()
    return Vocabulary(
        hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)
    )


class WordEncoder:
    """Encodes texts word by word, calling ``encode_word`` only on cache misses.

    The cache is an array-backed hash table, so lookups are vectorized over a whole slice. Entries are
    keyed by the word's exact bytes. A word evicted by a slot collision is simply encoded again.
    """

    def __init__(self, encode_word: Callable[[str], Iterable[int]]):
        self._encode_word = encode_word
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts, and the per-text offsets."""
        if len(self._ends) > _MOST_WORDS or len(self._ids) > _MOST_IDS:
            self._forget()
        text_bytes, text_offsets = unpack_binary(texts)
        word_offsets = find_word_offsets(text_bytes, text_offsets)
        keys = _keys(text_bytes, word_offsets)
        slots = (keys @ _HASH_MULTIPLIERS >> np.uint64(64 - _SLOT_BITS)).astype(np.intp)
        entries = self._entry_in_slot.take(slots)
        key_diffs = (
            np.frombuffer(self._keys, np.uint64)
            .reshape(-1, _KEY_LANES)
            .take(entries, axis=0)
            ^ keys
        )
        misses = np.flatnonzero(
            reduce(np.bitwise_or, key_diffs.T) | (np.diff(word_offsets) >= _KEY_BYTES)
        )
        if len(misses):
            entries[misses] = self._learn(
                packed(text_bytes, word_offsets).take(misses), keys[misses]
            )
            self._entry_in_slot[slots[misses]] = entries[misses]
        buffers = [None, pa.py_buffer(self._ends), pa.py_buffer(self._ids)]
        token_ids, token_offsets = unpack_binary(
            pa.Array.from_buffers(pa.large_binary(), len(self._ends) - 1, buffers).take(
                entries
            ),
            "u4",
        )
        return token_ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _learn(self, words: pa.Array, keys: np.ndarray) -> np.ndarray:
        """Add a cache entry for each distinct word, and return the entry index of every input word."""
        encoded_words = words.cast(pa.string()).dictionary_encode()
        first_entry = len(self._ends) - 1
        indices = encoded_words.indices.to_numpy()
        new_keys = np.empty((len(encoded_words.dictionary), _KEY_LANES), np.uint64)
        new_keys[indices] = keys
        new_ids, new_ends = array("I"), array("q")
        for word in encoded_words.dictionary.to_numpy(zero_copy_only=False):
            new_ids.extend(self._encode_word(word))
            new_ends.append(self._ends[-1] + new_ids.itemsize * len(new_ids))
        self._keys.frombytes(new_keys.tobytes())
        self._ends += new_ends
        self._ids += new_ids
        return first_entry + indices

    def _forget(self) -> None:
        # Empty slots point to entry 0, a sentinel whose key matches no word.
        self._entry_in_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys, self._ends, self._ids = (
            array("Q", [0] * _KEY_LANES),
            array("q", [0, 0]),
            array("I"),
        )


def _keys(text_bytes: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Pack each word's leading bytes into a row of integers, padded with 0xFF, which never occurs in UTF-8."""
    padded = np.concatenate([text_bytes, np.zeros(_KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(text_bytes), f"V{_KEY_BYTES}", padded, strides=1)
    keys = windows[word_offsets[:-1]].view(np.uint64).reshape(-1, _KEY_LANES)
    return keys | _PADDING_MASKS.take(np.diff(word_offsets), axis=0, mode="clip")


def find_word_offsets(text_bytes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in concatenated UTF-8 texts, including the text boundaries.

    A word starts at the last whitespace character before a visible one, and again after that whitespace unless
    it is a space. A word also ends where an ASCII letter or digit is followed by whitespace or punctuation.
    """
    byte_classes = _BYTE_CLASSES.take(text_bytes)
    before = byte_classes[:-1]
    after = byte_classes[1:].copy()
    after[text_offsets[(text_offsets > 0) & (text_offsets < len(text_bytes))] - 1] = 0
    next_is_visible = after & _SOLID > 0
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = (before == _ALPHANUMERIC) & (after & (_BLANK | _SIGN) > 0) | (
        before == _BREAK
    ) & next_is_visible
    is_boundary[: len(before)] |= (before & _BLANK > 0) & next_is_visible
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def encode_documents(
    texts: pa.Array, vocabulary: Vocabulary, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text with the ``tokenizers`` library and append ``end_id``. Return the ids and per-text offsets.

    The tokenizer adds no special tokens, and special token strings in a text are encoded as ordinary text.
    """
    token_ids, offsets = _build_encoder(vocabulary)(texts)
    return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _build_encoder(
    vocabulary: Vocabulary,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a word-level encoder, or a whole-text encoder if tokens may cross word boundaries."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.content.value)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    char_mapping = _build_char_mapping(tokenizer)
    letters = "".join(
        letter for letter in _COMMON_LETTERS if ord(letter) in char_mapping
    )
    is_simple_word = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
    tokenize = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(word: str) -> list[int]:
        # Fast path: a run of common letters is one pre-token, and calling the model directly takes a third of the time.
        return (
            [token.id for token in tokenize(word.translate(char_mapping))]
            if is_simple_word(word)
            else encode(word)
        )

    def encode_whole_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return unpack_binary(
            pa.array(
                [array("I", encode(text)).tobytes() for text in texts.to_pylist()]
            ),
            "u4",
        )

    return (
        WordEncoder(encode_word)
        if _preserves_word_boundaries(tokenizer)
        else encode_whole_texts
    )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer has a known word-level config and no added tokens that it would match in text."""
    config = tuple(
        step and json.loads(step.__getstate__())
        for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    )
    return config in _WORD_LEVEL_CONFIGS and all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the space and common letters to their pre-tokenized form, skipping any that split from a following letter."""
    char_mapping = {}
    for character in f" {_COMMON_LETTERS}":
        text = (
            tokenizer.normalizer.normalize_str(f"{character}a")
            if tokenizer.normalizer
            else f"{character}a"
        )
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else [(text, None)]
        )
        if len(pre_tokens) == 1:
            char_mapping[ord(character)] = pre_tokens[0][0][:-1]
    return char_mapping
