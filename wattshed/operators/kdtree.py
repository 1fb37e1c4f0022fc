"""A k-d tree partitioner that assigns points to cells and finds the cells to probe for neighbours of other labels."""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

# Parallel arrays of query point indices and the cells they must probe.
CellProbes = tuple[np.ndarray, np.ndarray]


class CellSummary(NamedTuple):
    """A cell's bounding box and label statistics.

    ``label`` is one of the cell's labels. ``others`` is a lower bound on the number of points that differ from any
    given label, and is zero only if all points share one label.
    """

    number: int
    low: list[float]
    high: list[float]
    label: int
    others: int


def required_depth(num_points: int, points_per_cell: float) -> int:
    """Return the tree depth needed to leave at most ``points_per_cell`` points in each cell."""
    return math.ceil(math.log2(max(1.0, num_points / points_per_cell)))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return squared norms, summed in a fixed order so rounding never puts a box farther than a point inside it."""
    return sum(coordinate * coordinate for coordinate in vectors.T)


def index_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run of equal keys. The keys must be sorted."""
    indices = np.arange(len(sorted_keys))
    return indices - np.maximum.accumulate(
        indices * (sorted_keys != np.roll(sorted_keys, 1))
    )


class KdTree:
    """A median-split tree with ``2 ** depth`` cells. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.cells = depth, 2**depth
        self.axis, self.cut = np.zeros(self.cells, int), np.full(self.cells, np.inf)
        points_by_node = {1: sample}
        for node in range(1, self.cells):
            points = points_by_node.pop(node)
            if len(points):
                self.axis[node] = points.var(axis=0).argmax()
                values = points[:, self.axis[node]]
                median = np.median(values)
                self.cut[node] = median if median < values.max() else values.mean()
            is_right = points[:, self.axis[node]] > self.cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )

        shape = (2 * self.cells, sample.shape[1])
        self.low = np.full(shape, np.inf)
        self.high = np.full(shape, -np.inf)
        self.label, self.others = np.zeros(2 * self.cells, np.int64), np.zeros(
            2 * self.cells, np.int64
        )
        self.mixed = np.zeros(2 * self.cells, bool)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            )
        return node - self.cells

    def record(self, summaries: Iterable[CellSummary]) -> None:
        """Store the cell summaries and propagate their bounding boxes and labels to all ancestor nodes."""
        for summary in summaries:
            node = self.cells + summary.number
            self.others[node] = summary.others
            while node:
                has_points = np.isfinite(self.low[node, 0])
                self.mixed[node] |= summary.others > 0 or (
                    has_points and self.label[node] != summary.label
                )
                self.label[node] = summary.label
                self.low[node] = np.minimum(self.low[node], summary.low)
                self.high[node] = np.maximum(self.high[node], summary.high)
                node //= 2

    def _descend(
        self,
        points: np.ndarray,
        labels: np.ndarray,
        select_nodes: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> CellProbes:
        """Traverse the nodes that contain a different label and are kept by ``select_nodes``.

        ``select_nodes`` receives the query indices and their squared distances to the nodes' bounding boxes.
        """
        query_idx = np.arange(len(points))
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            query_idx = np.repeat(query_idx, 2)
            node = np.repeat(2 * node, 2)
            node[1::2] += 1
            if not self.mixed[node].all():
                eligible = np.isfinite(self.low[node, 0]) & (
                    self.mixed[node] | (self.label[node] != labels[query_idx])
                )
                query_idx = query_idx[eligible]
                node = node[eligible]
            offsets = points.take(query_idx, axis=0)
            closest = self.low.take(node, axis=0)
            np.maximum(closest, offsets, out=closest)
            offsets -= np.minimum(closest, self.high.take(node, axis=0), out=closest)
            selected = select_nodes(query_idx, squared_norms(offsets))
            query_idx = query_idx[selected]
            node = node[selected]
        return query_idx, node - self.cells

    def first_visits(
        self, points: np.ndarray, labels: np.ndarray, k: int
    ) -> CellProbes:
        """Return the initial probes for each point: its own cell, or else ``k`` nearby cells.

        These cells are guaranteed to contain ``k`` points with a different label, if that many exist.
        """

        def select_nearest(query_idx: np.ndarray, sq_dists: np.ndarray) -> np.ndarray:
            order = np.lexsort((sq_dists, query_idx))
            return order[index_within_group(query_idx[order]) < k]

        own_cell = self.locate(points)
        has_k_candidates = self.others[self.cells + own_cell] >= k
        local_idx = np.flatnonzero(has_k_candidates)
        fallback_idx = np.flatnonzero(~has_k_candidates)
        query_idx, cell = self._descend(
            points[fallback_idx], labels[fallback_idx], select_nearest
        )
        return np.concatenate([local_idx, fallback_idx[query_idx]]), np.concatenate(
            [own_cell[local_idx], cell]
        )

    def within(
        self, points: np.ndarray, labels: np.ndarray, sq_radius: np.ndarray
    ) -> CellProbes:
        """Return probes for the cells that may contain a different label within each point's squared radius."""
        return self._descend(
            points, labels, lambda query_idx, sq_dists: sq_dists <= sq_radius[query_idx]
        )

    def further_visits(
        self, points: np.ndarray, labels: np.ndarray, k: int, sq_radius: np.ndarray
    ) -> CellProbes:
        """Return probes for the cells within the search radius, excluding the initial probes."""
        query_idx, cell = self.within(points, labels, sq_radius)
        seen_query_idx, seen_cell = self.first_visits(points, labels, k)
        is_new = ~np.isin(
            query_idx * self.cells + cell, seen_query_idx * self.cells + seen_cell
        )
        return query_idx[is_new], cell[is_new]
