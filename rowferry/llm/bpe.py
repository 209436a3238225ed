"""Byte-level BPE tokenization implemented as a tree reduction.

Encodings form a monoid: joining the encodings of two byte strings gives the encoding of their
concatenation. The input is therefore split recursively into small chunks, which are joined bottom-up.

A join only needs to re-encode the tokens around the boundary. Two tokens are compatible if encoding
their concatenated bytes in isolation gives the same two tokens. A sequence is the encoding of its bytes
if and only if all adjacent pairs are compatible (Berglund and van der Merwe, 2023): the first merge
across two of its tokens would also occur without the surrounding context. Both halves and a re-encoded
window satisfy this internally. Once the ends of the window are compatible with the tokens just outside
it, those tokens are therefore final.
"""

import base64
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from rowferry.llm.batches import (
    map_text_batches,
    packed,
    make_struct_array,
    unpack_binary,
)
from rowferry.llm.tokenizing import Vocabulary, WordEncoder
from rowferry.shipping import ship_library

# GPT-2's pre-tokenization pattern. Each match (a "piece") is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES, _LEAF_IDS = 4, 1024
_REMEMBERED_WINDOWS = 1 << 16
_LONGEST_REMEMBERED = 32

Tokens = tuple[int, ...]


class TokenMonoid:
    """Encodes, joins and decodes BPE token sequences using a rank table in which a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._table = pa.array(
            [self._bytes.get(rank, b"") for rank in range(max(self._bytes) + 2)]
        )
        self._merge_short = lru_cache(_REMEMBERED_WINDOWS)(self._merge_in_rank_order)

    def encode(self, piece: bytes) -> Tokens:
        """Return the token ids of one piece. A piece found in the vocabulary maps directly to its id."""
        return (self._ranks[piece],) if piece in self._ranks else self.reduce(piece)

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode two halves and join them. Splitting at a power of two keeps long repeats aligned."""
        if len(data) <= _LEAF_BYTES:
            return self._merge_short(data)
        split_index = 1 << (len(data) - 1).bit_length() - 1
        return self.join(
            self.reduce(data[:split_index]), self.reduce(data[split_index:])
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings by re-encoding a window around the boundary, doubling each side until it is compatible."""
        if not left or not right or self._compatible(left[-1], right[0]):
            return left + right
        num_left = num_right = 1
        while True:
            window = self._merge(
                b"".join(
                    [
                        self._bytes[token]
                        for token in left[-num_left:] + right[:num_right]
                    ]
                )
            )
            left_ok = num_left >= len(left) or self._compatible(
                left[-num_left - 1], window[0]
            )
            right_ok = num_right >= len(right) or self._compatible(
                window[-1], right[num_right]
            )
            if left_ok and right_ok:
                return left[:-num_left] + window + right[num_right:]
            num_left, num_right = num_left if left_ok else 2 * num_left, (
                num_right if right_ok else 2 * num_right
            )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, splitting long inputs recursively. Unknown ids decode to empty bytes."""
        if len(ids) <= _LEAF_IDS:
            tokens = self._table.take(np.minimum(ids, len(self._table) - 1))
            return bytes(tokens.buffers()[2] or b"")[: tokens.total_values_length]
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def _compatible(self, left_id: int, right_id: int) -> bool:
        return self._merge(self._bytes[left_id] + self._bytes[right_id]) == (
            left_id,
            right_id,
        )

    def _merge(self, data: bytes) -> Tokens:
        return (
            self._merge_short(data)
            if len(data) <= _LONGEST_REMEMBERED
            else self._merge_in_rank_order(data)
        )

    def _merge_in_rank_order(self, data: bytes) -> Tokens:
        """Run standard BPE: repeatedly merge the adjacent pair with the lowest rank, leftmost first on ties."""
        ranks, size = self._ranks, len(data)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {start + 1: start for start in range(size)}
        merge_heap = [
            (ranks[data[i : i + 2]], i, i + 2)
            for i in range(size - 1)
            if data[i : i + 2] in ranks
        ]
        heapify(merge_heap)
        while merge_heap:
            _, start, end = heappop(merge_heap)
            if end_by_start.get(end_by_start.get(start)) != end:
                continue
            del end_by_start[end_by_start[start]]
            end_by_start[start], start_by_end[end] = end, start
            for pair_start, pair_end in (
                (start_by_end.get(start), end),
                (start, end_by_start.get(end)),
            ):
                if (
                    pair_start is not None
                    and pair_end is not None
                    and data[pair_start:pair_end] in ranks
                ):
                    heappush(
                        merge_heap,
                        (ranks[data[pair_start:pair_end]], pair_start, pair_end),
                    )
        return tuple(ranks[data[start:end]] for start, end in end_by_start.items())


class _WorkerCodec:
    """Executor-side codec that applies :class:`TokenMonoid` to every piece in a batch of texts."""

    def __init__(self, vocabulary: Vocabulary):
        entries = map(bytes.split, vocabulary.content.value.splitlines())
        self._monoid = TokenMonoid(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )
        # This regex engine matches the same Unicode letters and digits as tiktoken;
        # the regex module also matches newer ones.
        self._pieces = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._by_word = WordEncoder(self._encode_word)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._by_word(texts)
        return packed(ids.astype("<u4", copy=False), offsets)

    def decode(self, encodings: pa.Array) -> pa.Array:
        ids, offsets = unpack_binary(encodings, "<u4")
        return pa.array(
            [self._monoid.decode(row_ids) for row_ids in np.split(ids, offsets[1:-1])],
            pa.binary(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return make_struct_array(ids=ids, decoded=self.decode(ids))

    def _encode_word(self, word: str) -> list[int]:
        return [
            token
            for piece, _ in self._pieces(word)
            for token in self._monoid.encode(piece.encode())
        ]


@lru_cache(maxsize=1)
def _get_worker_codec(vocabulary: Vocabulary) -> _WorkerCodec:
    return _WorkerCodec(vocabulary)


@dataclass(frozen=True)
class BytePairCodec:
    """Column functions that tokenize with a ``.tiktoken`` rank file and produce the same ids as tiktoken.

    Token ids are packed into one binary value as little-endian unsigned 32-bit integers. Null and empty
    texts produce no ids, and null ids decode to empty bytes. Each row is processed in full and independently,
    without a shuffle, so duplicate rows give duplicate results and an empty input gives an empty output.
    """

    spark: SparkSession
    vocabulary: Vocabulary

    def encode(self, text: Column | str = "text") -> Column:
        """Encode every match of :data:`SPLIT_PATTERN` to token ids, without special tokens."""
        vocabulary = self.vocabulary
        return map_text_batches(
            self.spark,
            lambda texts: _get_worker_codec(vocabulary).encode(texts),
            "binary",
            text,
        )

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode packed token ids to bytes."""
        vocabulary = self.vocabulary
        ship_library(self.spark)

        def decode_batch(encodings: pa.Array) -> pa.Array:
            return _get_worker_codec(vocabulary).decode(encodings)

        return F.arrow_udf(decode_batch, "binary")(ids)

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode in one pass, returning a struct of the token ``ids`` and the ``decoded`` bytes."""
        vocabulary = self.vocabulary
        schema = "struct<ids: binary, decoded: binary>"
        return map_text_batches(
            self.spark,
            lambda texts: _get_worker_codec(vocabulary).round_trip(texts),
            schema,
            text,
        )
