"""Find the remaining edges in MinHash buckets that span more than one connected component.

Each such bucket is split into blocks, and a pair of blocks forms a tile, the unit of work for a task.
No tile lies entirely within the bucket's largest component. Tiles are filtered by signature first,
texts are joined only for the members that pass, and only a spanning forest of the verified edges
is returned.

A shared passage, or many heavy edits of one text, can leave many unconnected documents in a bucket.
Counting shingles up front prunes most of them, as they have too much unique text to match anything.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.batches import map_text_batches, offsets_to_segment_ids, unpack_binary
from rowferry.llm.minhash import COORDINATE_TYPE, SimilarityConfig, Tile
from rowferry.llm.selection import join_texts
from rowferry.llm.skew import SkewedKey
from rowferry.operators.grouping import aggregate
from rowferry.operators.joins import lookup
from rowferry.sources.scratch import StagedResult, stage

# Above this many mixed blocks, counting a bucket's shingles is cheaper than filtering its tiles by signature.
LARGE_BUCKET_BLOCKS = 8

_TILE_COLUMNS = ["bucket", "low", "high"]


@dataclass(frozen=True)
class UnresolvedBuckets:
    """Finds edges between components that share an LSH bucket.

    ``signed`` holds ``n_shingles`` and ``signature`` per ``doc_id``; ``texts`` holds the binary ``text``.
    """

    signed: DataFrame
    texts: DataFrame
    by_bucket: SkewedKey
    similarity: SimilarityConfig
    block_size: int

    def missing_links(self, labelled_members: DataFrame) -> DataFrame:
        """Return edges (``node``, ``root``) between labels, given rows of ``bucket``, ``doc_id``, ``weight``, ``label``."""
        members = stage(labelled_members).rows
        layouts = self._layouts(members)
        if layouts.metrics["crowded"]:
            large_buckets = stage(
                layouts.rows.filter(f"mixed > {LARGE_BUCKET_BLOCKS}").select("bucket")
            )
            members = stage(self._thinned(members, large_buckets)).rows
            layouts = self._layouts(members)
        return self._confirmed(
            stage(self._screened(self._blocks(members, layouts))).rows
        )

    def _layouts(self, members: DataFrame) -> StagedResult:
        """Compute the block layout of each bucket that has more than one label.

        In a bucket that exceeds ``block_size``, ``pure`` blocks hold the label with the highest total
        weight and ``mixed`` blocks hold all others. Any other bucket is a single mixed block.
        """
        label_weights = aggregate(members, ["bucket", "label"], weight="sum(weight)")
        buckets = aggregate(
            label_weights,
            ["bucket"],
            total="sum(weight)",
            main="max(struct(weight, label))",
        )
        is_small = f"total <= {self.block_size}"
        layouts = buckets.filter("main.weight < total").selectExpr(
            "bucket",
            f"IF({is_small}, NULL, main.label) AS main_label",
            f"IF({is_small}, 1, ceil((total - main.weight) / {self.block_size})) AS mixed",
            f"IF({is_small}, 0, ceil(main.weight / {self.block_size})) AS pure",
        )
        return stage(layouts, crowded=f"count_if(mixed > {LARGE_BUCKET_BLOCKS})")

    def _thinned(self, members: DataFrame, large_buckets: StagedResult) -> DataFrame:
        """Prune the members of large buckets that provably cannot add an edge.

        At threshold t, sets of sizes a and b must share at least t * a and t * (a + b) / (1 + t) shingles.
        A label is dropped from a bucket if fewer of its shingles than that occur under other labels.
        """
        threshold = self.similarity.threshold
        large_bucket_members, other_members = (
            self.by_bucket.join(members, large_buckets, how) for how in ("semi", "anti")
        )
        bounds = stage(
            self._overlap_bounds(
                stage(large_bucket_members.select("doc_id", "label").distinct())
            )
        )
        with_bounds = stage(
            SkewedKey(large_bucket_members, "label").join(large_bucket_members, bounds)
        ).rows
        with_min_size = self.by_bucket.join(
            with_bounds,
            stage(aggregate(with_bounds, ["bucket"], smallest="min(least)")),
        )
        candidates = with_min_size.filter(
            f"shared + 1 >= {threshold} * greatest(least, (least + smallest) / {1 + threshold})"
        )
        return other_members.unionByName(candidates.select(*members.columns))

    def _overlap_bounds(self, doc_labels: StagedResult) -> DataFrame:
        """Compute each ``label``'s count of shingles ``shared`` with other labels and minimum set size (``least``)."""
        text = F.col("text").cast("string")
        hashes = map_text_batches(
            self.texts.sparkSession, self.similarity.hashed_sets, "array<long>", text
        )
        shingles = join_texts(doc_labels, self.texts).select(
            "label", F.explode(hashes).alias("shingle")
        )
        label_shingles = shingles.distinct()
        exclusive_shingles = aggregate(
            label_shingles, ["shingle"], label="min(label)", holders="count(1)"
        ).filter("holders = 1")
        count_deltas = label_shingles.selectExpr("label", "1 AS shared").union(
            exclusive_shingles.selectExpr("label", "-1 AS shared")
        )
        sizes = self.signed.join(doc_labels.rows, "doc_id").select(
            "label", "n_shingles"
        )
        combined = count_deltas.unionByName(sizes, allowMissingColumns=True)
        return aggregate(
            combined, ["label"], shared="sum(shared)", least="min(n_shingles)"
        )

    def _blocks(self, members: DataFrame, layouts: StagedResult) -> DataFrame:
        """Assign each member to a ``block`` and join its signature. Mixed blocks are numbered first."""
        hash_expr = "xxhash64(doc_id, bucket)"
        assigned = self.by_bucket.join(members, layouts).selectExpr(
            "*",
            f"IF(label = main_label, mixed + pmod({hash_expr}, pure), pmod({hash_expr}, mixed)) AS block",
        )
        return lookup(
            assigned,
            self.signed.select("doc_id", "n_shingles", "signature"),
            ["doc_id"],
            "inner",
        )

    def _screened(self, blocks: DataFrame) -> DataFrame:
        """Return each ``member`` that has a candidate match within a tile (blocks ``low`` and ``high``)."""
        similarity = self.similarity

        def filter_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offsets = batch["members"].offsets.to_numpy()
                has_candidate = np.zeros(offsets[-1], bool)
                for tile, member_slice in _iter_tiles(batch, similarity):
                    for member, matches in tile.candidates(similarity):
                        has_candidate[member_slice][member] = has_candidate[
                            member_slice
                        ][matches] = True
                tile_keys = batch.select(_TILE_COLUMNS).take(
                    offsets_to_segment_ids(offsets)[has_candidate]
                )
                yield tile_keys.append_column(
                    "member", batch["members"].values.filter(has_candidate)
                )

        replicated = blocks.selectExpr(
            "*",
            "explode(sequence(0, IF(block < mixed, mixed + pure, mixed) - 1)) AS partner",
        )
        tiles = replicated.groupBy(
            "bucket",
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        ).agg(
            F.collect_list(
                F.struct("doc_id", "block", "label", "n_shingles", "signature")
            ).alias("members")
        )
        return tiles.mapInArrow(
            filter_candidates,
            tiles.select(
                *_TILE_COLUMNS, F.explode("members").alias("member")
            ).schema.toNullable(),
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        similarity = self.similarity

        def verify_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["members"].values.field("text")
                edges = [
                    edge
                    for tile, member_slice in _iter_tiles(batch, similarity)
                    for edge in tile.spanning_links(
                        similarity, texts[member_slice].to_pylist()
                    )
                ]
                yield pa.record_batch(
                    list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
                )

        flattened = candidates.select(*_TILE_COLUMNS, "member.*")
        texts = join_texts(
            stage(flattened.select("doc_id").distinct()),
            self.texts.select("doc_id", "text"),
        )
        members = lookup(flattened, texts, ["doc_id"], "inner")
        fields = [name for name in members.columns if name not in _TILE_COLUMNS]
        tiles = members.groupBy(*_TILE_COLUMNS).agg(
            F.collect_list(F.struct(*fields)).alias("members")
        )
        return tiles.mapInArrow(verify_candidates, "node long, root long")


def _iter_tiles(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[Tile, slice]]:
    """Yield each row as a tile, along with its slice of the batch's flattened members."""
    members = batch["members"].values
    blocks, labels, sizes = (
        members.field(name).to_numpy() for name in ("block", "label", "n_shingles")
    )
    signatures = unpack_binary(members.field("signature"), COORDINATE_TYPE)[0].reshape(
        -1, similarity.coordinates
    )
    bounds = pairwise(batch["members"].offsets.to_pylist())
    for bucket, low, high, (start, end) in zip(
        *(batch[name].to_pylist() for name in _TILE_COLUMNS), bounds
    ):
        rows = slice(start, end)
        band = bucket % similarity.bands
        yield Tile(
            band, low == high, blocks[rows], labels[rows], sizes[rows], signatures[rows]
        ), rows
