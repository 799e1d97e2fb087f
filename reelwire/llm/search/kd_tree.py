"""A balanced KD-tree with tight bounding boxes and batched best-first search.

The tree is implicit in the order of its points: each node's range is split at the median of its
widest dimension. Nodes use 1-based heap indexing, so leaves occupy the upper half of the indices.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

NO_ID = np.iinfo(np.int64).max


class InnerProduct:
    """Inner product similarity."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return each query's maximum score over its bounding box, attained at a corner."""
        return np.maximum(queries * lows, queries * highs).sum(axis=1)


class Euclidean:
    """Negative squared Euclidean distance, so the nearest point scores highest."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.stack([-np.square(points - query).sum(axis=1) for query in queries])

    @staticmethod
    def bounds(queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return each query's maximum score over its bounding box, at the box's nearest point."""
        return -np.square(queries.clip(lows, highs) - queries).sum(axis=1)


Metric = type[InnerProduct] | type[Euclidean]


def _leaf_edges(num_points: int, leaf_size: int) -> np.ndarray:
    num_leaves = 1 << (max(num_points - 1, 0) // leaf_size).bit_length()
    return np.arange(num_leaves + 1) * num_points // num_leaves


def tree_order(points: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return the permutation that arranges the points as an implicit KD-tree."""
    order = np.arange(len(points))
    edges = _leaf_edges(len(points), leaf_size)
    stride = len(edges) - 1
    while stride > 1:
        for (start, end), middle in zip(
            pairwise(edges[::stride]), edges[stride // 2 :: stride]
        ):
            node_points = points[order[start:end]]
            split_values = node_points[:, np.ptp(node_points, axis=0).argmax()]
            order[start:end] = order[start:end][
                split_values.argpartition(middle - start)
            ]
        stride //= 2
    return order


@dataclass
class TopK:
    """Running top-k matches per query, ordered by descending score, then ascending id."""

    scores: np.ndarray
    ids: np.ndarray
    leaves_scanned: int = 0

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.ids.shape[1]
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[rows], scores])
        top_indices = np.lexsort((ids, -scores))[:, :k]
        self.scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[rows] = np.take_along_axis(ids, top_indices, axis=1)


class KdTree:
    """A KD-tree over one or more points, which must already be in ``tree_order``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self._ids, self._points = ids, points
        self._edges = _leaf_edges(len(points), leaf_size)
        self._leaves = len(self._edges) - 1
        self._lows, self._highs = self._corners(np.minimum), self._corners(np.maximum)

    def _corners(self, reducer: np.ufunc) -> np.ndarray:
        levels = [reducer.reduceat(self._points, self._edges[:-1])]
        while len(levels[-1]) > 1:
            levels.append(reducer(levels[-1][::2], levels[-1][1::2]))
        return np.vstack([levels[-1], *reversed(levels)])

    def search(
        self,
        queries: np.ndarray,
        k: int,
        metric: Metric,
        min_scores: np.ndarray,
        exclude_ids: np.ndarray | None = None,
        tolerance: float = 0.0,
    ) -> TopK:
        """Return each query's top ``k`` points among those that meet its minimum score.

        In each iteration, every active query expands the node with the highest upper bound. A query
        stops once that bound plus ``tolerance`` is below its minimum score or its k-th best score.
        """
        shape = len(queries), k
        top_k = TopK(np.full(shape, -np.inf, queries.dtype), np.full(shape, NO_ID))
        frontier = np.full((len(queries), 2 * self._leaves), -np.inf, queries.dtype)
        frontier[:, 1] = metric.bounds(queries, self._lows[1], self._highs[1])
        rows = np.arange(len(queries))
        while len(rows):
            thresholds = np.maximum(min_scores, top_k.scores[:, -1]) - tolerance
            nodes = frontier[rows].argmax(axis=1)
            bounds = frontier[rows, nodes]
            is_active = (bounds > -np.inf) & (bounds >= thresholds[rows])
            rows, nodes = rows[is_active], nodes[is_active]
            frontier[rows, nodes] = -np.inf

            is_inner = nodes < self._leaves
            for children in (2 * nodes[is_inner], 2 * nodes[is_inner] + 1):
                box = self._lows[children], self._highs[children]
                frontier[rows[is_inner], children] = metric.bounds(
                    queries[rows[is_inner]], *box
                )
            for leaf in np.unique(nodes[~is_inner]):
                query_rows = rows[nodes == leaf]
                leaf_slice = slice(*self._edges[leaf - self._leaves :][:2])
                scores = metric.scores(queries[query_rows], self._points[leaf_slice])
                if exclude_ids is not None:
                    scores[exclude_ids[query_rows, None] == self._ids[leaf_slice]] = (
                        -np.inf
                    )
                scores[scores < thresholds[query_rows, None]] = -np.inf
                has_match = scores.max(axis=1) > -np.inf
                if has_match.any():
                    top_k.offer(
                        query_rows[has_match], scores[has_match], self._ids[leaf_slice]
                    )
                top_k.leaves_scanned += len(query_rows)
        return top_k
