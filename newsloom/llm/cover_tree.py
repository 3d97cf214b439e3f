"""Exact maximum inner product search between two blocks of integer vectors, using a dual cover tree traversal.

Node pairs are pruned with the bound from dual-tree max-kernel search (Curtin and Ram, 2014).
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field
from itertools import count

import numpy as np

SCORE_SENTINEL = np.iinfo(np.int64).min
# The covering radius shrinks by this factor from one level to the next.
_EXPANSION_BASE = 1.3
# Bounds are floats, so pad them by this fraction of the largest squared norm to avoid pruning on rounding errors.
_TOLERANCE = 1e-9


@dataclass(eq=False)
class Node:
    """A ball containing the vectors ``rows``, all within ``radius`` of ``centre``. Its children partition the rows."""

    centre: int
    rows: np.ndarray
    radius: float
    largest_norm: float
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """A batch-built cover tree. Each leaf contains up to ``leaf_size`` vectors, which are scored as one matrix."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self.ids = ids
        self.vectors = vectors
        self.points = vectors.astype(float)
        self.norms = np.linalg.norm(self.points, axis=1)
        self._leaf_size = leaf_size
        self.root = self._node(0, np.arange(len(ids)))
        stack = [self.root]
        while stack:
            node = stack.pop()
            if len(node.rows) > leaf_size:
                node.children = self._cover(node)
                stack += node.children

    def _node(self, centre: int, rows: np.ndarray) -> Node:
        radius = np.linalg.norm(self.points[rows] - self.points[centre], axis=1).max()
        return Node(centre, rows, float(radius), float(self.norms[rows].max()))

    def _cover(self, node: Node) -> list[Node]:
        """Split a node into balls of the next scale around separated centres, starting with its own centre.

        A ball with very few vectors is cheaper to score than to bound, so such balls are merged into shared leaves.
        """
        offsets = self.points[node.rows] - self.points[node.centre]
        sq_dists = np.einsum("ij,ij->i", offsets, offsets)
        uncovered = np.ones(len(node.rows), bool)
        balls = []
        small_balls = []
        centre = int(sq_dists.argmin())
        while node.radius and uncovered[centre]:
            in_ball = (
                sq_dists - 2 * (offsets @ offsets[centre]) + sq_dists[centre]
                <= (node.radius / _EXPANSION_BASE) ** 2
            )
            rows = node.rows[in_ball & uncovered]
            if len(rows) * 8 >= self._leaf_size:
                balls.append(self._node(node.rows[centre], rows))
            else:
                small_balls.append(rows)
            uncovered &= ~in_ball
            centre = int(uncovered.argmax())
        remaining = np.concatenate([*small_balls, node.rows[uncovered]])
        starts = range(0, len(remaining), self._leaf_size)
        return balls + [
            self._node(node.centre, remaining[start : start + self._leaf_size])
            for start in starts
        ]


def _split_larger_node(query_node: Node, data_node: Node) -> list[tuple[Node, Node]]:
    if query_node.children and (
        query_node.radius >= data_node.radius or not data_node.children
    ):
        return [(child, data_node) for child in query_node.children]
    return [(query_node, child) for child in data_node.children]


class DualTreeSearch:
    """Finds the top ``k`` ``scores`` and their ``ids`` per query. Short results are padded with ``SCORE_SENTINEL``."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int, skip_own_id: bool):
        self._queries = queries
        self._data = data
        self._skip_own_id = skip_own_id
        self._largest_score = queries.root.largest_norm * data.root.largest_norm
        self._slack = (
            _TOLERANCE * max(queries.root.largest_norm, data.root.largest_norm) ** 2
        )
        self.scores = np.full((len(queries.ids), k), SCORE_SENTINEL)
        self.ids = np.zeros_like(self.scores)
        self.n_scored = 0
        self._walk()

    def _walk(self) -> None:
        """Traverse node pairs best-first, pruning a pair if its bound is below the k-th score of all its queries."""
        tiebreaker = count()
        heap = [(-math.inf, next(tiebreaker), self._queries.root, self._data.root)]
        while heap:
            negated_bound, _, query_node, data_node = heapq.heappop(heap)
            if -negated_bound < self.scores[query_node.rows, -1].min():
                continue
            if not (query_node.children or data_node.children):
                self._score(query_node.rows, data_node.rows)
            for pair in _split_larger_node(query_node, data_node):
                heapq.heappush(heap, (-self._bound(*pair), next(tiebreaker), *pair))

    def _bound(self, query_node: Node, data_node: Node) -> float:
        """Return an upper bound on the inner product of any vector in ``query_node`` with any in ``data_node``.

        This is the minimum of two bounds. The first is the inner product of the centres plus a margin for the radii.
        The second uses ``q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2``, where the distance is at least the gap between the
        balls, and is tighter for unit vectors.
        """
        query_norm = self._queries.norms[query_node.centre]
        data_norm = self._data.norms[data_node.centre]
        query_centre = self._queries.points[query_node.centre]
        data_centre = self._data.points[data_node.centre]
        centre_bound = (
            query_centre @ data_centre
            + query_node.radius * data_norm
            + data_node.radius * query_norm
            + query_node.radius * data_node.radius
        )
        gap = max(
            np.linalg.norm(query_centre - data_centre)
            - query_node.radius
            - data_node.radius,
            0,
        )
        gap_bound = (
            query_node.largest_norm**2 + data_node.largest_norm**2 - gap**2
        ) / 2
        return min(centre_bound, gap_bound) + self._slack

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        self.n_scored += len(query_rows) * len(data_rows)
        if self._largest_score < 2**52:
            scores = (
                self._queries.points[query_rows] @ self._data.points[data_rows].T
            ).astype(np.int64)
        else:
            scores = self._queries.vectors[query_rows] @ self._data.vectors[data_rows].T
        ids = np.broadcast_to(self._data.ids[data_rows], scores.shape)
        if self._skip_own_id:
            scores[ids == self._queries.ids[query_rows, None]] = SCORE_SENTINEL
        can_improve = scores.max(axis=1) >= self.scores[query_rows, -1]
        query_rows = query_rows[can_improve]
        scores = np.hstack([self.scores[query_rows], scores[can_improve]])
        ids = np.hstack([self.ids[query_rows], ids[can_improve]])
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_rows], self.ids[query_rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
