"""Store token ids in ORC files, sorted and indexed by document id.

``tokens/`` has one file per shard, each covering a range of document ids. ORC stores the token ids of a
stripe as one run-length-encoded integer stream. Each stripe can be read by a separate task, and document
lookups skip files, stripes and row groups using min/max statistics and Bloom filters.
``shards/`` has one row per shard, with the total token count of all preceding shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.llm.batches import listed, iter_slices, sanitize_text
from rowferry.llm.selection import select_id_and_text
from rowferry.llm.tokenizing import Vocabulary, encode_documents
from rowferry.session import get_shuffle_partitions
from rowferry.shipping import ship_library

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = (
    "shard int, first_id long, last_id long, documents long, tokens long, start long"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control the granularity of parallel reads and data skipping."""

    stripe_bytes: int = 32 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the ORC writer options. Format 0.12 uses version 2 of integer run-length encoding."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.rows_per_index_entry),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_tokens(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    shards: int | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the ids to a new directory, sorted by ``doc_id``.

    A null or empty text yields only ``end_id``. Null document ids sort first, and rows with duplicate ids
    are all written, ordered by text. Other columns are ignored. Empty input gives an empty store.
    ``shards`` defaults to the session's shuffle partition count. The shard manifest is written last
    and marks the store as complete.
    """
    spark = documents.sparkSession
    ship_library(spark)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            token_ids, offsets = encode_documents(chunk["text"], vocabulary, end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": listed(token_ids.view(np.int32), offsets),
                }
            )
            tokens_written += len(token_ids)

    # Sort before tokenizing, so that the range partitioner's sampling pass does not run the tokenizer.
    partitioned_df = select_id_and_text(documents).repartitionByRange(
        shards or get_shuffle_partitions(spark), "doc_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text").select(
        "doc_id",
        F.spark_partition_id().alias("shard"),
        sanitize_text("text").alias("text"),
    )
    sorted_df.mapInArrow(encode_shard, _TOKENS_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")

    shard_stats_df = (
        _read_orc(spark, path, "tokens", _TOKENS_SCHEMA)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
    )
    start_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_stats_df.withColumn("start", start_offset).write.orc(f"{path}/shards")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``shard`` with its ``first_id``, ``last_id``, ``documents``, ``tokens`` and ``start``."""
    return _read_orc(spark, path, "shards", _SHARDS_SCHEMA)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``doc_id`` with its global token offset (``start``), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and the ``ids`` column is pruned if unused.
    """
    shard_offsets_df = read_shards(spark, path).select("shard", "start")
    tokens_df = _read_orc(spark, path, "tokens", _TOKENS_SCHEMA).join(
        shard_offsets_df, "shard"
    )
    return tokens_df.selectExpr("doc_id", "start + offset AS start", "n_tokens", "ids")


def _read_orc(spark: SparkSession, path: str, subdir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(f"{path}/{subdir}")
