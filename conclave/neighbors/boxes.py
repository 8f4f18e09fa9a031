"""Radius search over one size-limited block using a k-d tree (Bentley 1975).

Applies to additive metrics whose per-feature terms never decrease as the two values move apart. The distance from a
query to a bounding box is then a lower bound for every row inside, which prunes far more than the triangle inequality.
"""

from collections.abc import Iterator

import numpy as np

from conclave.functions.distances import Metric, canberra, canberra_terms

LEAF_ROWS = 96
MEASURED_QUERIES = 768
# Sums overflow near the float64 maximum, which can make a distance term non-monotonic.
MAX_ABS_VALUE = 1e300
# Above this many features, a Manhattan k-d tree prunes too little to beat a full scan.
MANHATTAN_FEATURE_LIMIT = 16


def supports_kd_tree(metric: Metric, *point_sets: np.ndarray) -> bool:
    is_supported_metric = metric.function is canberra or (
        metric.power == 1 and point_sets[0].shape[1] <= MANHATTAN_FEATURE_LIMIT
    )
    return is_supported_metric and all(
        max(points.max(), -points.min()) < MAX_ABS_VALUE for points in point_sets
    )


class KDTree:
    """A k-d tree whose nodes are contiguous ranges of ``order``. ``splits`` maps each internal node to its split."""

    def __init__(self, points: np.ndarray, metric: Metric):
        self.metric = metric
        self.order = np.arange(len(points))
        self.splits = {}
        stack = [(0, len(points))]
        while stack:
            start, end = stack.pop()
            if end - start > LEAF_ROWS:
                row_idx = self.order[start:end]
                feature = self._widest(points[row_idx[:: max(1, len(row_idx) // 64)]])
                sort_order = np.argsort(points[row_idx, feature], kind="stable")
                values, row_idx[:] = (
                    points[row_idx[sort_order], feature],
                    row_idx[sort_order],
                )
                split_idx = self._cut(values)
                self.splits[start, end] = (
                    feature,
                    start + split_idx,
                    values[split_idx - 1],
                    values[split_idx],
                )
                stack += (start, start + split_idx), (start + split_idx, end)
        self.points = points[self.order]

    def _terms(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return canberra_terms(a, b) if self.metric.function else np.abs(a - b)

    def _widest(self, sample: np.ndarray) -> int:
        return int(self._terms(sample, sample[::-1]).sum(axis=0).argmax())

    def _cut(self, sorted_values: np.ndarray) -> int:
        """Return the split index: the median, or for Canberra the sign change, since opposite signs maximize a term."""
        n_negative = (
            int(np.searchsorted(sorted_values, 0)) if self.metric.function else 0
        )
        return (
            n_negative
            if len(sorted_values) // 8 <= n_negative <= len(sorted_values) * 7 // 8
            else len(sorted_values) // 2
        )

    def _rough(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Return the points and queries (as float32 if safe), each query's scale, and the relative error bound."""
        centre = (
            0.0
            if self.metric.function
            else np.median(self.points[:: max(1, len(self.points) // 64)], axis=0)
        )
        points, queries = self.points - centre, queries - centre
        fits_float32 = all(
            ((arr == 0) | (1e-15 < arr) & (arr < 1e15)).all()
            for arr in map(np.abs, (points, queries))
        )
        precision = np.float32 if fits_float32 else np.float64
        # Canberra terms are normalized by the values' magnitude, so their rounding error does not grow with it.
        scales = (
            np.ones(len(queries))
            if self.metric.function
            else np.abs(queries).sum(axis=1)
        )
        rel_error = 4 * (points.shape[1] + 8) * float(np.finfo(precision).eps)
        return points.astype(precision), queries.astype(precision), scales, rel_error

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``query_idx, point_idx`` for pairs that may be in range. Callers may shrink ``radii`` mid-iteration."""
        points, approx_queries, scales, rel_error = self._rough(queries)
        for start, end, active_idx in self._leaves(queries, radii):
            leaf = points[start:end]
            leaf_queries = approx_queries.take(active_idx, axis=0)
            cutoffs = radii.take(active_idx)
            cutoffs = cutoffs + rel_error * (cutoffs + 4 * scales.take(active_idx))
            # The bounding box of the leaf's points is tighter than the one defined by the splits.
            clipped = np.clip(leaf_queries, leaf.min(axis=0), leaf.max(axis=0))
            in_range = np.flatnonzero(
                ~(np.einsum("ij->i", self._terms(leaf_queries, clipped)) > cutoffs)
            )
            for batch in (
                in_range[i : i + MEASURED_QUERIES]
                for i in range(0, len(in_range), MEASURED_QUERIES)
            ):
                spans = self.metric.spans(leaf, leaf_queries.take(batch, axis=0))
                point_idx, query_idx = np.divmod(
                    np.flatnonzero(~(spans > cutoffs.take(batch).astype(spans.dtype))),
                    len(batch),
                )
                yield active_idx[batch[query_idx]], self.order[start + point_idx]

    def _leaves(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each leaf's row range and the indices of the queries whose search radius intersects it."""
        columns = np.ascontiguousarray(queries.T)
        low = self.points.min(axis=0)
        high = self.points.max(axis=0)
        lower_bounds = self._terms(queries, np.clip(queries, low, high)).sum(axis=1)
        stack = [
            (0, len(self.points), low, high, np.arange(len(queries)), lower_bounds)
        ]
        while stack:
            start, end, low, high, active_idx, lower_bounds = stack.pop()
            in_range = np.flatnonzero(~(lower_bounds > radii.take(active_idx)))
            if not len(in_range):
                continue
            active_idx = active_idx.take(in_range)
            lower_bounds = lower_bounds.take(in_range)
            if (start, end) not in self.splits:
                yield start, end, active_idx
                continue
            feature, split_idx, left_max, right_min = self.splits[start, end]
            values = columns[feature].take(active_idx)
            left_high = high.copy()
            right_low = low.copy()
            left_high[feature], right_low[feature] = left_max, right_min
            other_terms = lower_bounds - self._terms(
                values, np.clip(values, low[feature], high[feature])
            )
            for child in (start, split_idx, low, left_high), (
                split_idx,
                end,
                right_low,
                high,
            ):
                clipped = np.clip(values, child[2][feature], child[3][feature])
                stack.append(
                    (*child, active_idx, other_terms + self._terms(values, clipped))
                )
