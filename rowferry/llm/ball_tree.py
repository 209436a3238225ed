"""Ball tree index over one shard of integer vectors, for exact maximum inner product search.

For a query q, the inner product with any point within radius r of a centre c is at most
dot(q, c) + r * norm(q) (Ram and Gray, 2012). Queries traverse the tree in batches, so every step is
a matrix product. A subtree is pruned for a query once that bound falls below its current kth score.
"""

import io
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Bounds are computed in floating point, so radii are padded by this relative tolerance to cover rounding error.
_BOUND_TOLERANCE = 1e-9


def narrowed(points: np.ndarray) -> np.ndarray:
    """Downcast an integer array to the smallest signed dtype that fits all its values."""
    return points.astype(
        np.min_scalar_type(min(int(points.min(initial=0)), ~int(points.max(initial=0))))
    )


class TopKHits:
    """Running top-k hits for each query, ordered by descending score with ties broken by lower id."""

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int):
        """Initialize with placeholders at each query's lower bound, which only better hits replace."""
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self.is_hit = np.zeros(self.ids.shape, bool)

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge the scores selected by ``mask`` into the top k. Rows are queries and columns are ids."""
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        rows, columns = np.nonzero(
            mask & ((scores > kth_score) | (scores == kth_score) & (ids <= kth_id))
        )
        updated = np.unique(query_indices[rows])
        k = self.ids.shape[1]
        hit_queries = np.concatenate([query_indices[rows], np.repeat(updated, k)])
        hit_scores = np.concatenate(
            [scores[rows, columns], self.scores[updated].ravel()]
        )
        hit_ids = np.concatenate([ids[columns], self.ids[updated].ravel()])
        is_hit = np.concatenate(
            [np.ones(len(rows), bool), self.is_hit[updated].ravel()]
        )
        order = np.lexsort((hit_ids, ~hit_scores, hit_queries))
        best = order[
            np.searchsorted(hit_queries[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated], self.is_hit[updated] = (
            hit_scores[best],
            hit_ids[best],
            is_hit[best],
        )


@dataclass(frozen=True)
class BallTree:
    """A complete binary tree. Node n has children 2n + 1 and 2n + 2 and covers a contiguous range of points."""

    ids: np.ndarray
    points: np.ndarray
    runs: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "BallTree":
        """Build the tree by splitting each node at the median along the axis between two distant points.

        Nodes whose points are all identical are split in half too.
        """
        num_internal_nodes = (
            1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        ) - 1
        order = np.arange(len(ids))
        ranges = [(0, len(ids))]
        centres = []
        radii = []
        for node in range(2 * num_internal_nodes + 1):
            start, end = ranges[node]
            node_points = points[order[start:end]].astype(float)
            centre = node_points.mean(axis=0)
            distances = np.linalg.norm(node_points - centre, axis=1)
            centres.append(centre)
            radii.append(
                distances.max()
                + _BOUND_TOLERANCE * (distances.max() + np.linalg.norm(centre))
            )
            if node < num_internal_nodes:
                from_farthest = node_points - node_points[distances.argmax()]
                split_axis = from_farthest[
                    np.linalg.norm(from_farthest, axis=1).argmax()
                ]
                order[start:end] = order[start:end][
                    np.argsort(node_points @ split_axis, kind="stable")
                ]
                ranges += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order],
            narrowed(points[order]),
            np.array(ranges),
            np.array(centres),
            np.array(radii),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree to a single binary value."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKHits
    ) -> int:
        """Update ``top_k`` in place by best-first search, excluding each query's own id.

        Returns the number of query-point inner products computed.
        """
        # The shorter vectors are implicitly zero-padded, so the extra dimensions contribute nothing.
        dimensions = min(queries.shape[1], self.points.shape[1])
        queries = queries[:, :dimensions]
        points = self.points[:, :dimensions]
        centres = self.centres[:, :dimensions]
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        max_abs_score = norms.max() * (np.linalg.norm(self.centres[0]) + self.radii[0])
        # Use the fastest dtype that avoids both rounding and overflow.
        exact_dtype = (
            float
            if max_abs_score < 2.0**52
            else np.int64 if max_abs_score < 2.0**62 else object
        )
        exact_queries = queries.astype(exact_dtype)

        num_products = 0
        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while heap:
            _, node, active, bounds = heappop(heap)
            active = active[np.maximum(bounds, LOWEST) >= top_k.scores[active, -1]]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.runs):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = (
                        float_queries[active] @ centres[child]
                        + norms[active] * self.radii[child]
                    )
                    heappush(heap, (-bounds.max(), child, active, bounds))
                continue
            leaf_slice = slice(*self.runs[node])
            scores = exact_queries[active] @ points[leaf_slice].astype(exact_dtype).T
            scores = (
                scores.clip(LOWEST, HIGHEST) if exact_dtype is object else scores
            ).astype(np.int64)
            top_k.offer(
                active,
                self.ids[leaf_slice],
                scores,
                self.ids[leaf_slice] != query_ids[active, None],
            )
            num_products += scores.size
        return num_products
