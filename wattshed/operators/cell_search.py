"""Per-task search for the nearest-neighbour join: match query points against the candidate points of one cell."""

import numpy as np
import pandas as pd

from wattshed.operators.kdtree import (
    CellSummary,
    KdTree,
    CellProbes,
    required_depth,
    index_within_group,
    squared_norms,
)
from wattshed.operators.point_blocks import result_dtype

_POINTS_PER_LEAF = 512
_SAMPLING_INTERVAL = 6
_QUERIES_PER_BATCH = 8_192
_SCORES_PER_BATCH = 2**17
_TOLERANCE = 1e-12


def _indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(values).groupby(values).indices


def summarize_cell(cell_id: int, points: np.ndarray) -> CellSummary:
    """Return the cell's bounding box, most frequent label and number of points with other labels."""
    labels, counts = np.unique(points["label"], return_counts=True)
    low = points["spot"].min(axis=0).tolist()
    high = points["spot"].max(axis=0).tolist()
    return CellSummary(
        cell_id,
        low,
        high,
        int(labels[counts.argmax()]),
        len(points) - int(counts.max()),
    )


def candidate_mask(points: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the neighbour candidates, excluding redundant points with duplicate coordinates.

    Keeping k points per label and 2k in total at each location is enough for any query to find the k smallest keys
    with a different label.
    """
    hashes = pd.util.hash_pandas_object(pd.DataFrame(points["spot"]), index=False)
    location_ids = pd.factorize(hashes)[0]
    is_candidate = np.bincount(location_ids)[location_ids] <= k
    duplicate_idx = np.flatnonzero(~is_candidate)
    duplicate_idx = duplicate_idx[points["id"][duplicate_idx].argsort()]
    duplicates = pd.DataFrame(points["spot"][duplicate_idx], duplicate_idx)
    axes = list(duplicates.columns)
    duplicates = (
        duplicates.assign(label=points["label"][duplicate_idx])
        .groupby([*axes, "label"], sort=False)
        .head(k)
    )
    is_candidate[duplicates.groupby(axes, sort=False).head(2 * k).index] = True
    return is_candidate


class _Leaf:
    """A small set of candidates with precomputed weights, so one matrix product gives all distances to them."""

    def __init__(self, members: np.ndarray, candidates: np.ndarray):
        self.members = members
        self.labels = candidates["label"][members]
        self.origin = candidates["spot"][members[0]]
        offsets = candidates["spot"][members] - self.origin
        norms = squared_norms(offsets)
        self.weights = np.ascontiguousarray(
            np.vstack([-2 * offsets.T, norms, np.ones(len(members))])
        )
        self.extent = norms.max()

    def shortlist(
        self, points: np.ndarray, labels: np.ndarray, sq_radius: np.ndarray, k: int
    ) -> CellProbes:
        """Return (query, candidate) index pairs for the members that may be among each point's ``k`` nearest.

        The matrix product gives each squared distance minus the squared search radius. It is subject to rounding
        error, so the thresholds include a small tolerance.
        """
        offsets = points - self.origin
        norms = np.einsum("ij,ij->i", offsets, offsets)
        upper_bound = 2 * (norms + self.extent)
        tolerance = _TOLERANCE * upper_bound
        terms = np.column_stack(
            [
                offsets,
                np.ones(len(points)),
                norms - np.minimum(sq_radius, upper_bound) - tolerance,
            ]
        )
        scores = terms @ self.weights
        in_range = scores <= 0
        if np.count_nonzero(in_range) > 2 * k * len(points):
            np.putmask(scores, labels[:, None] == self.labels, np.inf)
            in_range &= (
                scores <= (np.partition(scores, k - 1)[:, k - 1] + tolerance)[:, None]
            )
        row, column = np.divmod(np.flatnonzero(in_range), len(self.members))
        labels_differ = labels[row] != self.labels[column]
        return row[labels_differ], self.members[column[labels_differ]]


class _CellIndex:
    """A local k-d tree over one cell's points. Its leaves are searched in the same two passes as the cells."""

    def __init__(self, candidates: np.ndarray):
        candidates = candidates.take(candidates["id"].argsort())
        self.points = candidates["spot"].copy()
        self.ids = candidates["id"].copy()
        self.tree = KdTree(
            self._sample(), required_depth(len(candidates), _POINTS_PER_LEAF)
        )
        members = _indices_by_value(self.tree.locate(self.points))
        self.leaves = {
            leaf_id: _Leaf(indices, candidates) for leaf_id, indices in members.items()
        }
        self.tree.record(
            summarize_cell(leaf_id, candidates.take(indices))
            for leaf_id, indices in members.items()
        )

    def _sample(self) -> np.ndarray:
        return np.random.default_rng(0).choice(
            self.points, len(self.points) // _SAMPLING_INTERVAL
        )

    def _ranked(
        self, query_idx: np.ndarray, sq_dists: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Argsort the pairs by query, distance and key. One composite-key sort is much faster than three sorts."""
        rank = np.unique(sq_dists, return_inverse=True)[1]
        shape = _QUERIES_PER_BATCH, len(rank) + 1, len(self.ids)
        return np.ravel_multi_index((query_idx, rank, candidate_idx), shape).argsort()

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Find each query's ``k`` nearest candidates with a different label within its squared radius, ``reach``.

        Queries with no match are omitted.
        """
        points, labels, sq_radius = (
            queries[name].copy() for name in ("spot", "label", "reach")
        )

        def squared_distances(
            query_idx: np.ndarray, candidate_idx: np.ndarray
        ) -> np.ndarray:
            return squared_norms(
                points.take(query_idx, axis=0) - self.points.take(candidate_idx, axis=0)
            )

        def update_top_k(top_k: CellProbes, probes: CellProbes) -> CellProbes:
            pairs = [top_k]
            for leaf_id, probe_idx in _indices_by_value(probes[1]).items():
                leaf = self.leaves[leaf_id]
                batch_size = max(1, _SCORES_PER_BATCH // len(leaf.members))
                for start in range(0, len(probe_idx), batch_size):
                    batch = probes[0][probe_idx[start : start + batch_size]]
                    row, candidate_idx = leaf.shortlist(
                        points.take(batch, axis=0), labels[batch], sq_radius[batch], k
                    )
                    pairs.append((batch[row], candidate_idx))
            query_idx, candidate_idx = map(np.concatenate, zip(*pairs))
            sq_dists = squared_distances(query_idx, candidate_idx)
            order = self._ranked(query_idx, sq_dists, candidate_idx)
            rank = index_within_group(query_idx[order])
            top_k_idx = order[rank < k]
            kth_idx = order[rank == k - 1]
            sq_radius[query_idx[kth_idx]] = sq_dists[kth_idx]
            return query_idx[top_k_idx], candidate_idx[top_k_idx]

        top_k = np.empty(0, int), np.empty(0, int)
        if np.isfinite(sq_radius).all():
            query_idx, candidate_idx = update_top_k(
                top_k, self.tree.within(points, labels, sq_radius)
            )
        else:
            top_k = update_top_k(top_k, self.tree.first_visits(points, labels, k))
            query_idx, candidate_idx = update_top_k(
                top_k, self.tree.further_visits(points, labels, k, sq_radius)
            )
        results = np.zeros(len(queries), result_dtype(queries.dtype, k))
        rank = index_within_group(query_idx)
        results["point"], results["squared"] = queries, np.inf
        results["squared"][query_idx, rank] = squared_distances(
            query_idx, candidate_idx
        )
        results["neighbour"][query_idx, rank] = self.ids[candidate_idx]
        return results.take(query_idx[rank == 0])

    def search(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """Run ``nearest`` on batches of spatially close queries to bound memory usage."""
        order = self.tree.locate(queries["spot"]).argsort()
        starts = range(0, len(queries), _QUERIES_PER_BATCH)
        return [
            self.nearest(queries.take(order[start : start + _QUERIES_PER_BATCH]), k)
            for start in starts
        ]


def search_cell(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return each matched query with the ``squared`` distances and ``neighbour`` keys of its nearest candidates."""
    candidates = candidates.compress(candidate_mask(candidates, k))
    subsets = [(queries, candidates)]
    label_counts = pd.Series(candidates["label"]).value_counts()
    if 2 * label_counts.max() > len(candidates):
        # Majority-label queries would mostly scan their own label, so give them an index of only the other labels.
        is_majority = queries["label"] == label_counts.idxmax()
        minority_candidates = candidates.compress(
            candidates["label"] != label_counts.idxmax()
        )
        subsets = [
            (queries.compress(is_majority), minority_candidates),
            (queries.compress(~is_majority), candidates),
        ]
    results = [np.empty(0, result_dtype(queries.dtype, k))]
    for query_subset, candidate_subset in subsets:
        if len(query_subset) and len(candidate_subset):
            results += _CellIndex(candidate_subset).search(query_subset, k)
    return np.concatenate(results)
