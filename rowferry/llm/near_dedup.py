"""Near-duplicate detection with MinHash LSH, verifying every edge against the full shingle sets.

Documents whose signatures match on a band share a bucket. A bucket's pairs are never enumerated:

1. Each bucket's head is the member with the most collisions across all bands, which among many edits
   of one text is the closest to the original. Each document is compared with its most frequent head,
   its anchor. This resolves a duplicate group of any size with one comparison per member.
2. Connected documents now share a component label. :mod:`rowferry.llm.open_buckets` finds the
   remaining edges in the buckets that contain more than one label.

Every pair that shares a bucket is therefore compared, already connected, or pruned. A large group
turns its buckets, head and label into hot keys, so every shuffle join on those keys is salted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.batches import map_text_batches, sanitize_text
from rowferry.llm.components import find_connected_components
from rowferry.llm.minhash import COORDINATE_BYTES, SimilarityConfig
from rowferry.llm.open_buckets import UnresolvedBuckets
from rowferry.llm.selection import (
    broadcast_if_small,
    select_id_and_text,
    select_kept_documents,
    rename_staged_columns,
    join_texts,
)
from rowferry.llm.skew import SkewedKey
from rowferry.operators.grouping import aggregate
from rowferry.sources.scratch import StagedResult, stage

# When sizing blocks, a document counts as one extra member for each multiple of this many text bytes.
_BYTES_PER_MEMBER = 16_384


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_size: int = 256,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. The component
    id is the smallest id in the connected component, and that document is kept. Null texts and texts
    without words match nothing. Rows with a null id also match nothing and are kept. Rows that share
    an id each produce an output row and share the matches of all their texts. Other columns are
    ignored. Empty input returns no rows.

    No task compares more than two blocks of about ``block_size`` documents at a time.
    """
    texts = select_id_and_text(documents)
    minhash = map_text_batches(
        documents.sparkSession,
        similarity.sign,
        "struct<n_shingles: long, signature: binary>",
        "text",
    )
    weight = F.expr(f"1 + octet_length(text) DIV {_BYTES_PER_MEMBER}")
    with_minhash = texts.select(
        "doc_id", weight.alias("weight"), minhash.alias("found")
    )
    signatures = stage(with_minhash.select("doc_id", "weight", "found.*")).rows

    bucketed = _assign_lsh_buckets(signatures, similarity)
    bucket_key = SkewedKey(bucketed, "bucket")
    members = stage(bucket_key.join(bucketed, bucket_key.repeated)).rows
    candidate_texts = join_texts(stage(_select_anchors(members, bucket_key)), texts)
    candidates = stage(
        candidate_texts.withColumn("text", sanitize_text("text").cast("binary"))
    ).rows
    comparisons = stage(_compare_with_anchors(candidates, similarity)).rows
    labels = find_connected_components(
        comparisons.filter("is_linked").select("doc_id", "anchor")
    )

    # A document with the same shingle set as its anchor cannot add any edge that the anchor lacks.
    identical_ids = (
        aggregate(comparisons, ["doc_id"], is_twin="every(is_twin)")
        .filter("is_twin")
        .select("doc_id")
    )
    distinct_members = members.drop("company").join(
        broadcast_if_small(stage(identical_ids)), "doc_id", "anti"
    )
    unresolved_buckets = UnresolvedBuckets(
        signatures, candidates, bucket_key, similarity, block_size
    )
    missing_edges = stage(
        unresolved_buckets.missing_links(
            _with_component_label(distinct_members, labels)
        )
    ).rows
    merged_labels = rename_staged_columns(
        find_connected_components(missing_edges), "label", "root"
    )
    label_key = SkewedKey(labels.rows.selectExpr("root AS label"), "label")
    return label_key.join(
        _with_component_label(signatures.select("doc_id", "n_shingles"), labels),
        merged_labels,
        "left",
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, label) AS component_id",
        "coalesce(root, label) <=> doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, preserving all columns regardless of name.

    Rows that share a kept id are deduplicated by text. All rows with a null id are retained.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.filter("doc_id IS NOT NULL")
            .dropDuplicates(["doc_id", "text"])
            .union(df.filter("doc_id IS NULL"))
        )

    return select_kept_documents(
        documents, find_near_duplicates(documents, similarity), deduplicate
    )


def _assign_lsh_buckets(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each document a ``bucket`` per band. The band is recoverable as ``bucket % bands``."""
    bands = similarity.bands
    band_bytes = similarity.band_width * COORDINATE_BYTES
    band_hash = f"xxhash64(substring(signature, band * {band_bytes} + 1, {band_bytes}))"
    banded = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {bands - 1})) AS band"
    )
    return banded.selectExpr(
        f"({band_hash} >>> {bands.bit_length() + 1}) * {bands} + band AS bucket",
        "doc_id",
        "weight",
    )


def _select_anchors(members: DataFrame, bucket_key: SkewedKey) -> DataFrame:
    """Select each ``doc_id``'s ``anchor``: its most frequent bucket head other than itself, or null."""
    collision_counts = stage(aggregate(members, ["doc_id"], standing="sum(company)"))
    ranked = members.select("bucket", "doc_id").join(
        broadcast_if_small(collision_counts), "doc_id"
    )
    heads = stage(
        aggregate(ranked, ["bucket"], head="min(struct(-standing, doc_id)).doc_id")
    )
    with_heads = bucket_key.join(members.select("bucket", "doc_id"), heads)
    return aggregate(with_heads, ["doc_id"], anchor="mode(nullif(head, doc_id), true)")


def _compare_with_anchors(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Flag whether each ``doc_id`` matches its ``anchor`` (``is_linked``) and has the same shingles (``is_twin``)."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_linked, is_identical = np.ones((2, len(batch)), bool)
            for i, (text, anchor_text) in enumerate(
                zip(batch["text"], batch["anchor_text"])
            ):
                if text != anchor_text:
                    shingles = similarity.shingles(text.as_py())
                    anchor_shingles = similarity.shingles(anchor_text.as_py())
                    is_linked[i], is_identical[i] = (
                        similarity.links(shingles, anchor_shingles),
                        shingles == anchor_shingles,
                    )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "anchor": batch["anchor"],
                    "is_linked": is_linked,
                    "is_twin": is_identical,
                }
            )

    anchored = candidates.filter("anchor IS NOT NULL")
    anchor_ids = stage(anchored.selectExpr("anchor AS doc_id").distinct())
    anchor_texts = join_texts(anchor_ids, candidates).selectExpr(
        "doc_id AS anchor", "text AS anchor_text"
    )
    pairs = SkewedKey(anchored, "anchor").salted_join(anchored, anchor_texts)
    return pairs.mapInArrow(
        compare_batches, "doc_id long, anchor long, is_linked boolean, is_twin boolean"
    )


def _with_component_label(df: DataFrame, components: StagedResult) -> DataFrame:
    """Add a ``label`` column with the root of the row's component, defaulting to its own id."""
    roots = broadcast_if_small(rename_staged_columns(components, "doc_id", "label"))
    return df.join(roots, "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )
