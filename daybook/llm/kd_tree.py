"""A KD-tree over integer vectors, with batched best-first search.

Higher scores rank first, and ties go to the smaller id. A node is expanded only for the queries
whose current k-th best result could be outranked by a point in its bounding box.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from daybook.llm.arrays import find_runs

MAX_SCORE = 2**63 - 1
NO_SCORE = -MAX_SCORE - 1


class Metric(NamedTuple):
    """Pairwise ``scores(queries, points)`` and their upper ``bound(queries, low, high)`` in a box."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bound: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return queries @ points.T


def _inner_product_bound(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low


def _negative_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return 2 * (queries @ points.T) - (queries**2).sum(1)[:, None] - (points**2).sum(1)


def _negative_squared_distance_bound(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return -((queries - np.clip(queries, low, high)) ** 2).sum(1)


INNER_PRODUCT = Metric(_inner_products, _inner_product_bound)
NEGATIVE_SQUARED_DISTANCE = Metric(
    _negative_squared_distances, _negative_squared_distance_bound
)


class TopKBuffer:
    """The top k ``(score, id)`` per query. Empty slots hold the floor that results must outrank."""

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int) -> None:
        self._floor = floor_scores[:, None], floor_ids[:, None]
        self._scores, self._ids = (np.repeat(floor, k, axis=1) for floor in self._floor)

    def would_admit(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Check whether ``(scores, ids)`` outrank each query's k-th result, with broadcasting."""
        return _outranks(scores, ids, self._scores[queries, -1], self._ids[queries, -1])

    def admit(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Insert one result for each entry of ``queries`` and keep the top k per query."""
        k = self._scores.shape[1]
        updated_queries = np.unique(queries)
        queries = np.concatenate([np.repeat(updated_queries, k), queries])
        scores = np.concatenate([self._scores[updated_queries].ravel(), scores])
        ids = np.concatenate([self._ids[updated_queries].ravel(), ids])
        order = np.lexsort((ids, ~scores, queries))
        top_indices = order[find_runs(queries[order])[0][:, None] + np.arange(k)]
        self._scores[updated_queries], self._ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every result that outranks its floor."""
        is_filled = _outranks(self._scores, self._ids, *self._floor)
        return np.nonzero(is_filled)[0], self._ids[is_filled], self._scores[is_filled]


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree. Node n covers points in ``ranges[n]`` and has children 2n+1, 2n+2."""

    ids: np.ndarray
    points: np.ndarray
    ranges: np.ndarray
    low: np.ndarray
    high: np.ndarray
    smallest_id: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KdTree:
        """Build a tree from one or more points, splitting nodes at their widest axis's median."""
        n_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.argsort(ids, kind="stable")
        ranges = [(0, len(ids))]
        low = []
        high = []
        smallest_id = []
        for node in range(2 * n_leaves - 1):
            start, stop = ranges[node]
            indices = order[start:stop]
            node_points = points[indices]
            low.append(node_points.min(0))
            high.append(node_points.max(0))
            smallest_id.append(ids[indices].min())
            if node < n_leaves - 1:
                axis = np.argmax(high[-1] - low[-1])
                mid = len(indices) // 2
                order[start:stop] = indices[np.argpartition(node_points[:, axis], mid)]
                ranges += [(start, start + mid), (start + mid, stop)]
        return cls(
            ids[order], points[order], *map(np.array, (ranges, low, high, smallest_id))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> KdTree:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        min_dtype = np.min_scalar_type(max(-_max_abs(self.points) - 1, NO_SCORE))
        buffer = io.BytesIO()
        np.savez(buffer, **{**vars(self), "points": self.points.astype(min_dtype)})
        return buffer.getvalue()

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        top_k: TopKBuffer,
        metric: Metric,
    ) -> int:
        """Update ``top_k``, excluding self-matches, and return the number of scores computed."""
        exact_dtype = _select_exact_dtype(queries, self.points)
        queries, low, high = (
            array.astype(exact_dtype) for array in (queries, self.low, self.high)
        )

        def make_heap_entry(node: int, active: np.ndarray) -> tuple:
            bounds = _to_int64_scores(
                metric.bound(queries[active], low[node], high[node])
            )
            return -int(bounds.max()), node, active, bounds

        frontier = [make_heap_entry(0, np.arange(len(queries)))]
        n_scored = 0
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[top_k.would_admit(active, bounds, self.smallest_id[node])]
            if len(active) == 0:
                continue
            if 2 * node + 1 < len(self.ranges):
                heapq.heappush(frontier, make_heap_entry(2 * node + 1, active))
                heapq.heappush(frontier, make_heap_entry(2 * node + 2, active))
                continue
            leaf = slice(*self.ranges[node])
            ids = self.ids[leaf]
            points = self.points[leaf].astype(exact_dtype)
            scores = _to_int64_scores(metric.scores(queries[active], points))
            is_not_self = ids != query_ids[active, None]
            row, column = np.nonzero(
                top_k.would_admit(active[:, None], scores, ids) & is_not_self
            )
            top_k.admit(active[row], scores[row, column], ids[column])
            n_scored += scores.size
        return n_scored


def _outranks(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def _select_exact_dtype(queries: np.ndarray, points: np.ndarray) -> type:
    """Return the fastest exact dtype: float64 below 2**53, then int64, then Python integers."""
    max_sum = (_max_abs(queries) + _max_abs(points)) ** 2 * points.shape[1]
    if max_sum < 2**53:
        return np.float64
    return np.int64 if max_sum <= MAX_SCORE else object


def _max_abs(values: np.ndarray) -> int:
    return max(-int(values.min()), int(values.max()))


def _to_int64_scores(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(-MAX_SCORE, MAX_SCORE) if scores.dtype == object else scores
    ).astype(np.int64)
