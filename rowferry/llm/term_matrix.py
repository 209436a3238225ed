"""Build the sparse document-term matrix of a corpus as compressed sparse row (CSR) shards.

Both the dictionary and the matrix stay distributed throughout:

1. Each task splits its texts into shards and dictionary-encodes the words with a shard-local dictionary.
2. The local dictionaries are hash-partitioned into buckets. Each bucket assigns global term ids to its words
   and returns them to the shards. A shard requests each word only once, however frequent it is.
3. Each shard replaces its local codes with the global term ids and counts them per row.

The texts themselves are read once and never shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh3_64_intdigest

from rowferry.functions.fragments import quote_identifiers
from rowferry.llm.batches import (
    listed,
    lengths_to_offsets,
    offsets_to_segment_ids,
    packed,
    reduce_segments,
    iter_slices,
    unpack_binary,
    sanitize_text,
)
from rowferry.shipping import ship_library
from rowferry.sources.scratch import stage

_INDEX_DTYPE = "<u4"
# Word lists are serialized as one string, delimited by a character that cannot occur in a word.
_SEPARATOR = " "


@dataclass(frozen=True)
class CsrShard:
    """A CSR shard. Row i has ``labels[i]`` and the entries ``indptr[i]:indptr[i + 1]``, sorted by term id."""

    labels: pa.StructArray
    indptr: np.ndarray
    term_ids: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class TermMatrix:
    """A matrix with one row per document and one column per distinct word; see :func:`build_term_matrix`."""

    _drafts: DataFrame
    _buckets: int

    def dictionary(self) -> DataFrame:
        """Return each ``word`` with its ``term_id``. Ids are unique and nearly contiguous, but may have gaps."""
        num_buckets = self._buckets

        def assign_term_ids(requests: pa.Table) -> pa.Table:
            words = _dictionary_encode_requests(requests.sort_by("shard"))[1].dictionary
            return pa.table(
                {
                    "term_id": np.arange(len(words)) * num_buckets
                    + requests["bucket"][0].as_py(),
                    "word": words,
                }
            )

        return self._requests().applyInArrow(
            assign_term_ids, "term_id long, word string"
        )

    def shards(self) -> DataFrame:
        """Return one row per :class:`CsrShard`, with its four fields as array columns."""

        def to_row(shard: CsrShard) -> pa.Table:
            return pa.table(
                {
                    name: listed(values, [0, len(values)])
                    for name, values in vars(shard).items()
                }
            )

        csr_schema = StructType.fromDDL(
            "indptr array<long>, term_ids array<long>, counts array<long>"
        )
        return self.map_shards(
            to_row, StructType([self._drafts.schema["labels"], *csr_schema])
        )

    def row_totals(self) -> DataFrame:
        """Return each document's labels, row sum (``words``) and number of non-zero entries (``distinct_words``)."""

        def compute_totals(shard: CsrShard) -> pa.Table:
            table = pa.Table.from_struct_array(shard.labels)
            table = table.append_column(
                "words", [reduce_segments(np.add, shard.counts, shard.indptr)]
            )
            return table.append_column("distinct_words", [np.diff(shard.indptr)])

        label_schema = self._drafts.schema["labels"].dataType.elementType
        return self.map_shards(
            compute_totals,
            StructType([*label_schema])
            .add("words", "long")
            .add("distinct_words", "long"),
        )

    def map_shards(
        self, func: Callable[[CsrShard], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each shard in the task that builds it, and return the resulting rows."""
        num_buckets = self._buckets

        def build_and_apply(encoded_shard: pa.Table, responses: pa.Table) -> pa.Table:
            return func(_build_csr_shard(encoded_shard, responses, num_buckets))

        responses_df = self._requests().applyInArrow(
            _rank_bucket_words, "shard long, bucket long, places binary, ranks binary"
        )
        encoded_df = self._drafts.select("shard", "labels", "lengths", "codes")
        return (
            encoded_df.groupBy("shard")
            .cogroup(responses_df.groupBy("shard"))
            .applyInArrow(build_and_apply, schema)
        )

    def _requests(self) -> GroupedData:
        num_buckets = self._buckets
        requests_df = self._drafts.select("shard", "words").mapInArrow(
            lambda batches: _requests(batches, num_buckets),
            "shard long, bucket long, places binary, words string",
        )
        return requests_df.groupBy("bucket")


def build_term_matrix(
    documents: DataFrame,
    label_columns: Sequence[str] = ("doc_id",),
    *,
    shard_bytes: int = 16 << 20,
    words_per_bucket: int = 2_000_000,
) -> TermMatrix:
    """Count the words in every ``text``. Each matrix row keeps its document's ``label_columns``.

    Words are split on ASCII whitespace and are case-sensitive. A null or blank text gives an all-zero row,
    duplicate documents give duplicate rows, and empty input gives no shards. A shard holds about ``shard_bytes``
    of whole texts, or a single longer text. Each bucket handles about ``words_per_bucket`` word lookups.
    """
    spark = documents.sparkSession
    ship_library(spark)
    texts_df = documents.select(
        F.struct(*quote_identifiers(label_columns)).alias("labels"),
        sanitize_text("text").alias("text"),
    )
    schema = StructType.fromDDL(
        "lengths array<long>, codes binary, words string, n_words long"
    )
    schema.add("labels", ArrayType(texts_df.schema["labels"].dataType.toNullable()))
    encoded_df = texts_df.mapInArrow(
        lambda batches: map(
            _dictionary_encode_shard, _iter_shards(batches, shard_bytes)
        ),
        schema,
    )
    staged_shards = stage(
        encoded_df.withColumn("shard", F.monotonically_increasing_id()),
        asked="nvl(sum(n_words), 0)",
    )
    num_buckets = max(
        math.ceil(staged_shards.metrics["asked"] / words_per_bucket),
        spark.sparkContext.defaultParallelism,
    )
    return TermMatrix(staged_shards.rows, num_buckets)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        buffered.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= shard_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)
    pa.default_memory_pool().release_unused()


def _dictionary_encode_shard(shard: pa.Table) -> pa.RecordBatch:
    """Encode a shard as its distinct ``words`` and ``codes``, the dictionary index of each word occurrence."""
    tokens = pc.ascii_split_whitespace(shard["text"].combine_chunks())
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    words = encoded.dictionary
    list_offsets = [0, len(shard)]
    labels = shard["labels"].combine_chunks()
    return pa.record_batch(
        {
            "lengths": listed(
                reduce_segments(np.add, is_word, tokens.offsets.to_numpy()),
                list_offsets,
            ),
            "codes": [_compress_integers(encoded.indices.to_numpy())],
            "words": pc.binary_join(listed(words, [0, len(words)]), _SEPARATOR),
            "n_words": [len(words)],
            "labels": listed(
                pa.StructArray.from_arrays(labels.flatten(), labels.type.names),
                list_offsets,
            ),
        }
    )


def _requests(
    batches: Iterable[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """For each shard and bucket, yield the ``words`` that hash there and their shard-local indices (``places``)."""
    for encoded_shard in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        if not pc.binary_length(encoded_shard["words"])[0].as_py():
            continue
        words = pc.split_pattern(encoded_shard["words"], _SEPARATOR).flatten()
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_buckets = (
            np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)
            % np.uint64(num_buckets)
        ).astype(np.int64)
        local_indices = np.argsort(word_buckets, kind="stable")
        bucket_ids, bucket_sizes = np.unique(word_buckets, return_counts=True)
        yield pa.record_batch(
            {
                "shard": np.full(len(bucket_ids), encoded_shard["shard"][0].as_py()),
                "bucket": bucket_ids,
                "places": packed(
                    local_indices.astype(_INDEX_DTYPE), lengths_to_offsets(bucket_sizes)
                ),
                "words": pc.binary_join(
                    listed(words.take(local_indices), lengths_to_offsets(bucket_sizes)),
                    _SEPARATOR,
                ),
            }
        )


def _rank_bucket_words(requests: pa.Table) -> pa.Table:
    """Rank each word within its bucket. Sorting by shard keeps the ranks deterministic across task retries."""
    requests = requests.sort_by("shard")
    offsets, encoded = _dictionary_encode_requests(requests)
    ranks = packed(encoded.indices.to_numpy().astype(_INDEX_DTYPE), offsets)
    return requests.drop_columns("words").append_column("ranks", ranks)


def _dictionary_encode_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, pa.DictionaryArray]:
    word_lists = pc.split_pattern(requests["words"].combine_chunks(), _SEPARATOR)
    return word_lists.offsets.to_numpy(), word_lists.flatten().dictionary_encode()


def _build_csr_shard(
    encoded_shard: pa.Table, responses: pa.Table, num_buckets: int
) -> CsrShard:
    local_indices, offsets = unpack_binary(
        responses["places"].combine_chunks(), _INDEX_DTYPE
    )
    ranks, _ = unpack_binary(responses["ranks"].combine_chunks(), _INDEX_DTYPE)
    term_ids = np.empty(len(local_indices), np.int64)
    term_ids[local_indices] = ranks.astype(np.int64) * num_buckets + np.repeat(
        responses["bucket"].to_numpy(), np.diff(offsets)
    )

    lengths = encoded_shard["lengths"][0].values.to_numpy()
    num_columns = int(term_ids.max(initial=0)) + 1
    flat_indices = term_ids[
        _decompress_integers(encoded_shard["codes"][0].as_buffer(), int(lengths.sum()))
    ]
    flat_indices += offsets_to_segment_ids(lengths_to_offsets(lengths)) * num_columns
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    indptr = np.searchsorted(flat_indices, np.arange(len(lengths) + 1) * num_columns)
    return CsrShard(
        encoded_shard["labels"][0].values, indptr, flat_indices % num_columns, counts
    )


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress integers with zstd after splitting them into byte planes, which compresses small values better."""
    byte_planes = values.astype(_INDEX_DTYPE).view(np.uint8).reshape(-1, 4).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress_integers(compressed: pa.Buffer, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * count, "zstd"), np.uint8
    ).reshape(4, count)
    return byte_planes.T.ravel().view(_INDEX_DTYPE)
