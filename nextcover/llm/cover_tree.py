"""Cover trees over a block of vectors, and dual-tree maximum inner product search between two such trees.

The search follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014), vectorized to process an array of
nodes at each step.
"""

import io
from dataclasses import dataclass
from typing import Self

import numpy as np

BASE = 1.3
"""Covering radii shrink by at least this factor from one level to the next."""

LEAF_SIZE = 16
_SCORING_BATCH_SIZE = 1024
_EPSILON = 1e-9


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree, rooted at node 0.

    Node ``n`` covers ``points[start[n]:stop[n]]``, all within ``radius[n]`` of the first point, which is its centre.
    Its children are the nodes in ``range(first_child[n], first_child[n + 1])``, and the first child shares its centre.
    Child centres are more than ``radius[n] / BASE`` apart and cover the node within that distance. A leaf, which has
    few points or only identical ones, instead has one child per point.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> Self:
        """Build a tree from a non-empty array of points."""
        float_points = points.astype(np.float64)
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        radii = []
        first_child = []
        while len(radii) < len(spans):
            start, stop = spans[len(radii)]
            first_child.append(len(spans))
            if stop - start == 1:
                radii.append(0.0)
                continue
            offsets = float_points[order[start:stop]] - float_points[order[start]]
            sq_norms = np.einsum("ij,ij->i", offsets, offsets)
            radii.append(np.sqrt(sq_norms.max()))
            is_leaf = stop - start <= LEAF_SIZE or radii[-1] == 0
            assignments = (
                np.arange(stop - start)
                if is_leaf
                else _assign_to_net_centres(offsets, sq_norms, radii[-1] / BASE)
            )
            sort_idx = np.lexsort((assignments != np.arange(stop - start), assignments))
            order[start:stop] = order[start:stop][sort_idx]
            boundaries = (
                start
                + np.flatnonzero(np.diff(assignments[sort_idx], prepend=-1, append=-1))
            ).tolist()
            spans.extend(zip(boundaries, boundaries[1:]))
        return cls(
            ids[order],
            points[order],
            *np.array(spans).T,
            np.array(radii),
            np.array([*first_child, len(spans)]),
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Self:
        """Deserialize a tree produced by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(serialized)))

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all children of ``nodes``, and a mask of those that do not share their parent's centre."""
        counts = self.first_child[nodes + 1] - self.first_child[nodes]
        sibling_idx = np.arange(counts.sum()) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        return np.repeat(self.first_child[nodes], counts) + sibling_idx, sibling_idx > 0


def farthest_first_traversal(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Select up to ``max_centres`` points forming a cover tree level: they cover all within their minimum separation."""
    centre_idx = [0]
    sq_distances = np.square(points - points[0]).sum(axis=1)
    while len(centre_idx) < max_centres and sq_distances.max() > 0:
        centre_idx.append(sq_distances.argmax())
        np.minimum(
            sq_distances,
            np.square(points - points[centre_idx[-1]]).sum(axis=1),
            out=sq_distances,
        )
    return points[centre_idx]


def find_candidate_balls(
    queries: CoverTree, min_scores: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return the indices of the balls in which at least one query could reach its minimum score.

    Each query node first prunes against the lowest minimum score among its queries.
    """
    n_dims = min(queries.points.shape[1], centres.shape[1])
    norms = np.linalg.norm(centres, axis=1)
    is_candidate = np.zeros(len(centres), bool)
    pending = [(0, np.arange(len(centres)))]
    while pending and not is_candidate.all():
        query_node, balls = pending.pop()
        start = queries.start[query_node]
        stop = queries.stop[query_node]
        query, balls = (
            queries.points[start].astype(np.float64),
            balls[~is_candidate[balls]],
        )
        max_gain = _max_score_gain(
            np.linalg.norm(query),
            queries.radius[query_node],
            norms[balls],
            radii[balls],
        )
        balls = balls[
            centres[balls, :n_dims] @ query[:n_dims] + max_gain
            >= min_scores[start:stop].min()
        ]
        if stop - start == 1:
            is_candidate[balls] = True
        elif len(balls):
            pending += [
                (child, balls)
                for child in range(
                    queries.first_child[query_node], queries.first_child[query_node + 1]
                )
            ]
    return np.flatnonzero(is_candidate)


def _max_score_gain(
    query_norm: float, query_radius: float, norms: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Bound how far the score of any pair from a query ball and a data ball can exceed the score of their centres."""
    max_query_norm = query_norm + query_radius
    return (
        query_radius * norms
        + radii * max_query_norm
        + _EPSILON * max_query_norm * (norms + radii)
    )


def _assign_to_net_centres(
    offsets: np.ndarray, sq_norms: np.ndarray, radius: float
) -> np.ndarray:
    """Add centres farthest-first until all points are within ``radius`` of one; return each point's nearest centre."""
    nearest = np.zeros(len(offsets), np.int64)
    sq_distances = sq_norms.copy()
    while sq_distances[centre := sq_distances.argmax()] > radius**2:
        sq_to_centre = sq_norms + sq_norms[centre] - 2 * (offsets @ offsets[centre])
        sq_to_centre[centre] = 0
        nearest[sq_to_centre < sq_distances] = centre
        np.minimum(sq_distances, sq_to_centre, out=sq_distances)
    return nearest


class DualTreeSearch:
    """Find the ``k`` data points with the largest inner product for each query, breaking ties by the smaller id.

    ``min_scores`` are known lower bounds on each query's ``k``-th best score; anything below them is pruned from the
    start. ``scored`` counts the query-point inner products that could not be pruned.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        exclude_self: bool,
        min_scores: np.ndarray | None = None,
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._exclude_self = exclude_self
        self._floors = (
            np.full(len(queries.ids), -np.inf) if min_scores is None else min_scores
        )
        n_dims = min(queries.points.shape[1], data.points.shape[1])
        self._query_points, self._data_points = (
            tree.points[:, :n_dims].astype(np.float64) for tree in (queries, data)
        )
        self._query_norms = np.linalg.norm(self._query_points, axis=1)
        self._data_norms = np.linalg.norm(self._data_points, axis=1)
        self._width = n_dims
        self._kind = np.result_type(queries.points, data.points)
        self._doubles_are_exact = (
            self._kind.kind == "f"
            or self._query_norms.max() * self._data_norms.max() < 2**52
        )
        self._nothing = -np.inf if self._kind.kind == "f" else np.iinfo(np.int64).min
        self._scores = np.full((len(queries.ids), k), self._nothing, self._kind)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self.scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query ids, data ids and scores of the top-k pairs."""
        root = np.array([0])
        self._score(0, root)
        self._descend(0, root)
        rows, ranks = np.nonzero(
            (self._scores > self._nothing) & (self._scores >= self._floors[:, None])
        )
        return (
            self._queries.ids[rows],
            self._ids[rows, ranks],
            self._scores[rows, ranks],
        )

    def floors(self) -> np.ndarray:
        """Return each query's ``k``-th score minus a rounding margin, or ``-inf`` if none. Call after :meth:`run`."""
        kth_scores = self._scores[:, -1]
        return np.where(
            kth_scores > self._nothing,
            kth_scores - _EPSILON * self._query_norms * self._data_norms.max(),
            -np.inf,
        )

    def _descend(self, query_node: int, data_nodes: np.ndarray) -> None:
        """Recursively search ``data_nodes`` for a query node that has already been scored against their centres."""
        queries, data = self._queries, self._data
        is_leaf = queries.stop[query_node] - queries.start[query_node] <= LEAF_SIZE
        min_radius = 0 if is_leaf else queries.radius[query_node] / BASE
        while len(data_nodes := self._promising(query_node, data_nodes)):
            should_expand = data.radius[data_nodes] >= min_radius
            if not should_expand.any():
                for child in range(
                    queries.first_child[query_node], queries.first_child[query_node + 1]
                ):
                    self._descend(child, data_nodes)
                return
            children, has_new_centre = data.children(data_nodes[should_expand])
            self._score(query_node, data.start[children[has_new_centre]])
            data_nodes = np.concatenate([data_nodes[~should_expand], children])

    def _promising(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes with unscored points that could reach the lowest ``k``-th score in the query node."""
        queries, data = self._queries, self._data
        data_nodes = data_nodes[data.stop[data_nodes] - data.start[data_nodes] > 1]
        query_idx = queries.start[query_node]
        centre_idx = data.start[data_nodes]
        rows = slice(query_idx, queries.stop[query_node])
        query_radius = queries.radius[query_node]
        max_gain = _max_score_gain(
            self._query_norms[query_idx],
            query_radius,
            self._data_norms[centre_idx],
            data.radius[data_nodes],
        )
        threshold = np.maximum(self._scores[rows, -1], self._floors[rows]).min()
        return data_nodes[
            self._data_points[centre_idx] @ self._query_points[query_idx] + max_gain
            >= threshold
        ]

    def _score(self, query_node: int, point_idx: np.ndarray) -> None:
        rows = slice(self._queries.start[query_node], self._queries.stop[query_node])
        for batch_start in range(0, len(point_idx), _SCORING_BATCH_SIZE):
            batch = point_idx[batch_start : batch_start + _SCORING_BATCH_SIZE]
            if self._doubles_are_exact:
                scores = (self._query_points[rows] @ self._data_points[batch].T).astype(
                    self._kind
                )
            else:
                scores = (
                    self._queries.points[rows, : self._width]
                    @ self._data.points[batch, : self._width].T
                )
            if self._exclude_self:
                scores[self._queries.ids[rows, None] == self._data.ids[batch]] = (
                    self._nothing
                )
            self.scored += scores.size
            self._keep_best(rows, scores, self._data.ids[batch])

    def _keep_best(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        ids = np.hstack([self._ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[rows], scores])
        row, column = np.nonzero(
            scores >= np.partition(scores, -self._k, axis=1)[:, [-self._k]]
        )
        # Bitwise NOT reverses the id order, so each row's best pairs sort last.
        ranked = column[np.lexsort((~ids[row, column], scores[row, column], row))]
        top_k = ranked[np.cumsum(np.bincount(row))[:, None] - 1 - np.arange(self._k)]
        self._scores[rows], self._ids[rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
