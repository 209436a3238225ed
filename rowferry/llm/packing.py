"""Pack documents into training sequences, placing similar documents next to each other.

Each document's hashed token counts are randomly projected into a low-dimensional space and sorted
along a Hilbert curve, which preserves locality. Token ids are concatenated in that order and split
into fixed-length sequences, so only the last sequence can be partially filled.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowferry.llm.batches import (
    lengths_to_offsets,
    map_text_batches,
    offsets_to_segment_ids,
    packed,
    iter_slices,
    make_struct_array,
    unpack_binary,
)
from rowferry.llm.hilbert import compute_hilbert_keys
from rowferry.llm.selection import select_id_and_text
from rowferry.llm.tokenizing import Vocabulary, encode_documents
from rowferry.operators.windows import running_sum
from rowferry.sources.scratch import stage

_VECTOR_BITS = 10
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    sequence_length: int = 4096,
    dimensions: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece (a document's span within a sequence).

    A piece covers ``length`` tokens from ``start``, out of the ``doc_tokens`` in ``doc_id``, and is placed
    at ``offset`` in ``sequence_id``. Its ``ids`` are little-endian unsigned 32-bit integers.

    Every document ends with ``end_id``; a null or empty text consists of that token alone. Long texts
    span as many sequences as needed. Documents with the same curve key are ordered by id, nulls first,
    and are distributed across tasks like any others. Duplicate rows are each packed, and other columns
    are ignored. Empty input returns no rows.
    """
    max_token_id = max(
        Tokenizer.from_buffer(vocabulary.content.value).get_vocab_size() - 1, end_id
    )
    id_dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encode_documents(texts, vocabulary, end_id)
        return make_struct_array(
            curve_key=compute_curve_keys(ids, offsets, dimensions, seed),
            doc_tokens=np.diff(offsets),
            ids=packed(ids.astype(id_dtype), offsets),
        )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _pieces(batch[rows], id_dtype, sequence_length)
                for rows in iter_slices(batch["ids"])
            )

    return_type = "struct<curve_key: long, doc_tokens: long, ids: binary>"
    encoded_col = map_text_batches(
        documents.sparkSession, encode, return_type, "text"
    ).alias("found")
    encoded = (
        select_id_and_text(documents)
        .select("doc_id", encoded_col)
        .select("doc_id", "found.*")
    )
    staged = stage(encoded.withColumn("row_key", F.monotonically_increasing_id())).rows
    # Range-partition only the keys and lengths along the curve, so the token ids are shuffled just once.
    end_positions = running_sum(
        staged.drop("ids"), "doc_tokens", ["curve_key", "doc_id", "row_key"], into="end"
    )
    start_positions = end_positions.selectExpr(
        "row_key", "end - doc_tokens AS position"
    )
    return (
        staged.join(start_positions, "row_key")
        .select("doc_id", "position", "ids")
        .mapInArrow(split_into_pieces, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids``, ``doc_ids`` and their start ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sorted_pieces.alias("parts"),
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def pad_sequences(
    sequences: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Right-pad assembled ``ids`` with ``pad_id`` and add the unpadded length as ``n_tokens``.

    A power-of-two length is already a usable shape and is not padded. Sequences are never truncated.
    """
    with_counts = sequences.withColumn("n_tokens", F.expr("length(ids) DIV 4"))
    needs_padding = (F.col("n_tokens") < sequence_length) & (
        F.bit_count("n_tokens") != 1
    )
    padded_ids = F.rpad(
        "ids", F.lit(4 * sequence_length), F.lit(pad_id.to_bytes(4, "little"))
    )
    return with_counts.withColumn(
        "ids", F.when(needs_padding, padded_ids).otherwise(F.col("ids"))
    )


def compute_curve_keys(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Compute the Hilbert key of each non-empty segment of token ids, independently of other segments."""
    buckets = ids * np.uint32(0x9E3779B1) >> (32 - _VECTOR_BITS)
    flat_indices = offsets_to_segment_ids(offsets) << _VECTOR_BITS | buckets
    counts = np.bincount(
        flat_indices, minlength=len(offsets) - 1 << _VECTOR_BITS
    ).reshape(-1, 1 << _VECTOR_BITS)
    # The square roots of the relative frequencies form a unit vector, so each coordinate is roughly standard normal.
    points = np.einsum(
        "db,ab->da",
        np.sqrt(counts / np.diff(offsets)[:, None]),
        _build_random_projection(dimensions, seed),
    )
    bits = min(63 // dimensions, 16)
    return compute_hilbert_keys(
        ((np.tanh(points / 2) + 1) / 2 * ((1 << bits) - 1)).astype(np.int64), bits
    )


@lru_cache(maxsize=4)
def _build_random_projection(dimensions: int, seed: int) -> np.ndarray:
    return np.random.RandomState(seed).standard_normal((dimensions, 1 << _VECTOR_BITS))


def _pieces(
    batch: pa.RecordBatch, id_dtype: str, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, given each one's start ``position`` in the global token stream."""
    ids, offsets = unpack_binary(batch["ids"], id_dtype)
    doc_starts = batch["position"].to_numpy()
    doc_lengths = np.diff(offsets)
    first_sequence = doc_starts // sequence_length
    last_sequence = (doc_starts + doc_lengths - 1) // sequence_length
    piece_offsets = lengths_to_offsets(last_sequence - first_sequence + 1)
    doc_indices = offsets_to_segment_ids(piece_offsets)
    sequence_ids = (
        np.arange(len(doc_indices))
        - piece_offsets[doc_indices]
        + first_sequence[doc_indices]
    )
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    piece_ends = np.minimum(
        (doc_starts + doc_lengths)[doc_indices], (sequence_ids + 1) * sequence_length
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_ends - piece_starts,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": packed(
                ids.astype("<u4"), lengths_to_offsets(piece_ends - piece_starts)
            ),
        }
    )
