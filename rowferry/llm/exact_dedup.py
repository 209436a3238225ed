"""Exact text deduplication by exchanging compressed fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition sorts its short fingerprints, splits them by range and sends each range as a
   Golomb-coded message to the owner of that range. Duplicates within a partition are sent only once.
2. The owner replies to each message with a bitmap of the fingerprints that also occur in another message.
3. Only documents with a colliding fingerprint are duplicate candidates. They are verified byte for byte.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.batches import listed, lengths_to_offsets
from rowferry.llm.golomb import golomb_decode, golomb_encode
from rowferry.llm.selection import (
    filter_by_ids,
    select_id_and_text,
    select_kept_documents,
)
from rowferry.operators.joins import lookup
from rowferry.shipping import ship_library
from rowferry.sources.scratch import StagedResult, stage

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_DIGEST_PREFIX_BITS = 60
# Sentinel position in ``places`` for a fingerprint that occurs more than once within the sending partition.
_LOCAL_DUPLICATE = -1


def find_exact_duplicates(
    documents_df: DataFrame,
    *,
    spare_bits: int = 10,
    fingerprints_per_owner: int = 2_000_000,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
    Null is treated as empty. Each duplicate group keeps exactly one row, the one with the smallest id, even
    if that row is itself repeated. Null ids sort last. Texts are compared in full regardless of length, and
    other columns are ignored. An empty input gives an empty result.

    About one in ``2 ** spare_bits`` unique texts is a false positive candidate, which affects only performance.
    """
    ship_library(documents_df.sparkSession)
    texts_df = select_id_and_text(documents_df)
    digests = stage(
        texts_df.select(
            "doc_id", F.unhex(F.sha2(_normalize_text(), 256)).alias("digest")
        )
    )
    candidate_ids = stage(
        find_candidate_ids(digests, spare_bits, fingerprints_per_owner)
    )
    unique_df = filter_by_ids(digests.rows, candidate_ids, "anti").selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "lower(hex(digest)) AS text_sha256",
    )
    return unique_df.unionByName(
        _verify_candidates(
            filter_by_ids(texts_df, candidate_ids, "semi").withColumn(
                "text", _normalize_text()
            )
        )
    )


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Return the documents kept by :func:`find_exact_duplicates`, preserving all columns regardless of name.

    Exactly one row per text remains, even when ids are null or duplicated. Among duplicates that share
    an id, the row whose unnormalized text sorts first is kept.
    """
    results_df = find_exact_duplicates(documents_df)
    return select_kept_documents(
        documents_df, results_df, lambda df: _deduplicate_by_text(df, results_df)
    )


def find_candidate_ids(
    digests: StagedResult, spare_bits: int, fingerprints_per_owner: int
) -> DataFrame:
    """Return the ``doc_id`` of each row whose ``digest`` prefix collides with that of another row."""
    row_count = digests.metrics["row_count"]
    num_bits = min(row_count.bit_length() + spare_bits, _DIGEST_PREFIX_BITS)
    parallelism = digests.rows.sparkSession.sparkContext.defaultParallelism
    range_size = -(
        -(1 << num_bits)
        // max(math.ceil(row_count / fingerprints_per_owner), parallelism)
    )

    prefix_sql = f"bigint(conv(left(hex(digest), {_DIGEST_PREFIX_BITS // 4}), 16, 10))"
    fingerprints_df = digests.rows.selectExpr(
        "doc_id", f"{prefix_sql} >> {_DIGEST_PREFIX_BITS - num_bits} AS fingerprint"
    )
    encoded_df = fingerprints_df.mapInArrow(
        lambda batches: _encode_fingerprint_messages(batches, range_size),
        "owner long, code binary, doc_ids array<long>, places array<int>",
    )
    # Owners read only the encoded fingerprints. The doc_ids and places columns map replies back to documents.
    messages_df = stage(
        encoded_df.withColumn("message", F.monotonically_increasing_id())
    ).rows
    by_owner = messages_df.select("owner", "message", "code").groupBy("owner")
    replies_df = stage(
        by_owner.applyInArrow(
            _find_fingerprint_collisions, "message long, bitmap array<tinyint>"
        )
    ).rows

    doc_positions_df = messages_df.join(replies_df, "message", "left").selectExpr(
        "bitmap", "inline(arrays_zip(doc_ids, places)) AS (doc_id, place)"
    )
    is_candidate = f"IF(place = {_LOCAL_DUPLICATE}, 1, getbit(get(bitmap, place >> 3), place & 7)) = 1"
    return doc_positions_df.filter(is_candidate).select("doc_id")


def _normalize_text() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), _WHITESPACE_PATTERN, " ")


def _deduplicate_by_text(df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Deduplicate rows with ambiguous ids, returning one row for each kept ``(doc_id, text_sha256)`` pair."""
    key_cols = ["doc_id", "text_sha256"]
    hashed_df = df.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.sha2(_normalize_text(), 256).alias("text_sha256"),
    )
    deduped_df = hashed_df.groupBy(*key_cols).agg(
        F.expr("min_by(row, struct(row.text)) AS row")
    )
    return lookup(
        deduped_df,
        results_df.filter("kept").select(*key_cols),
        key_cols,
        "semi",
        null_safe=key_cols,
    ).select("row.*")


def _encode_fingerprint_messages(
    batches: Iterator[pa.RecordBatch], range_size: int
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's fingerprints as one message per owner. Buffers the partition at 16 bytes per row."""
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    table = pa.Table.from_batches(buffered_batches).sort_by("fingerprint")
    fingerprints, counts = np.unique(
        table["fingerprint"].to_numpy(), return_counts=True
    )
    owners, sizes = np.unique(fingerprints // range_size, return_counts=True)
    offsets = lengths_to_offsets(sizes)
    positions = np.where(
        counts > 1,
        _LOCAL_DUPLICATE,
        np.arange(len(fingerprints)) - np.repeat(offsets[:-1], sizes),
    )
    row_offsets = lengths_to_offsets(counts)[offsets]
    yield pa.record_batch(
        {
            "owner": owners,
            "code": [
                golomb_encode(segment)
                for segment in np.split(fingerprints % range_size, offsets[1:-1])
            ],
            "doc_ids": listed(table["doc_id"].combine_chunks(), row_offsets),
            "places": listed(
                np.repeat(positions, counts).astype(np.int32), row_offsets
            ),
        }
    )


def _find_fingerprint_collisions(messages: pa.Table) -> pa.Table:
    """Return a collision bitmap for each message that shares a fingerprint with another, omitting the rest."""
    decoded = [golomb_decode(code) for code in messages["code"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    masks = np.split(
        sender_counts[inverse] > 1,
        np.cumsum([len(fingerprints) for fingerprints in decoded])[:-1],
    )
    bitmaps = pa.array(
        [np.packbits(mask, bitorder="little").view(np.int8) for mask in masks]
    )
    return pa.table({"message": messages["message"], "bitmap": bitmaps}).filter(
        [mask.any() for mask in masks]
    )


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    """Group duplicate candidates by their exact text and choose the row to keep in each group.

    A two-phase aggregation avoids skew. The copies of a text are first grouped into one bundle per source
    partition. Only the text and two numbers per bundle feed the global aggregation, so the ids of a heavily
    duplicated text are never all collected in one task.
    """
    by_partition = candidates_df.withColumn("source", F.spark_partition_id()).groupBy(
        "text", "source"
    )
    members = F.array_sort(
        F.collect_list(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id"))
    )
    bundles_df = stage(
        by_partition.agg(members.alias("members")).withColumn(
            "bundle", F.monotonically_increasing_id()
        )
    ).rows
    groups_df = bundles_df.groupBy("text").agg(
        F.expr("min(struct(members[0] AS member, bundle)) AS keeper"),
        F.expr("sum(size(members)) AS group_size"),
        F.collect_list("bundle").alias("bundles"),
    )
    bundle_results_df = groups_df.selectExpr(
        "keeper", "group_size", "sha2(text, 256) AS text_sha256", "bundles"
    ).selectExpr("keeper", "group_size", "text_sha256", "explode(bundles) AS bundle")
    joined_df = bundles_df.select("bundle", "members").join(bundle_results_df, "bundle")
    return joined_df.selectExpr(
        "*", "posexplode(members) AS (place, member)"
    ).selectExpr(
        "member.doc_id AS doc_id",
        "keeper.member.doc_id AS keep_id",
        "group_size",
        "bundle = keeper.bundle AND place = 0 AS kept",
        "text_sha256",
    )
