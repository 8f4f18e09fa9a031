"""The work of one task: the nearest rows of one bounded block for a batch of queries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from conclave.functions.distances import Metric, braycurtis, canberra
from conclave.neighbors.boxes import KDTree
from conclave.runtime.tasks import to_matrix

QUERY_BATCH_ROWS = 256
TILE_ROWS = 512
EXACT_PAIRS = 1024
HELD_PAIRS = 1 << 18

NEIGHBOR_FIELDS = "neighbor_id bigint, distance double, target double, weight double"
# These spans are made of shares of the points' size, and so is their rounding.
_RATIO_METRICS = braycurtis, canberra


def _rank_in_run(starts: np.ndarray) -> np.ndarray:
    """Each position's offset from the start of its run, given flags for the positions that start one."""
    positions = np.arange(len(starts))
    return positions - np.maximum.accumulate(np.where(starts, positions, 0))


def first_n_per_group_mask(groups: np.ndarray, count: int) -> np.ndarray:
    return _rank_in_run(np.diff(groups, prepend=-1) != 0) < count


def limit_duplicate_points(points: np.ndarray, k: int) -> np.ndarray:
    """Positions of the points that can be among the nearest k: of equal points, only the first k."""
    signature = np.einsum("ij,j->i", points, np.cos(np.arange(points.shape[1])))
    order = np.argsort(signature, kind="stable")
    starts = np.ones(len(points), bool)
    alike = np.flatnonzero(np.diff(signature[order]) == 0)
    starts[alike + 1] = (points[order[alike]] != points[order[alike + 1]]).any(axis=1)
    return np.sort(order[_rank_in_run(starts) < k])


class _ApproxDistanceFilter:
    """Narrows the points down to a few small bundles per query, by fast arithmetic with a known error."""

    def __init__(
        self, points: np.ndarray, kept: np.ndarray, metric: Metric, precision: type
    ):
        self.metric = metric
        self.kept = kept
        self.precision = precision
        width = points.shape[1]
        self.bundle = 1 << int(np.clip(np.log2(np.sqrt(len(kept)) / 14), 0, 5))
        self.tile = min(
            TILE_ROWS if metric.power == 2 else TILE_ROWS // 4,
            -(-len(kept) // self.bundle) * self.bundle,
        )
        self.error = 4 * (width + 8) * float(np.finfo(precision).eps)
        self.centre = (
            0.0
            if metric.function
            else np.median(points[:: max(1, len(points) // 64)], axis=0)
        )

        centred = np.empty((len(points), width + (metric.power == 2)), precision)
        np.subtract(points, self.centre, out=centred[:, :width])
        if metric.power == 2:
            centred[:, -1] = np.einsum("ij,ij->i", centred[:, :-1], centred[:, :-1])
        self.points = centred[np.pad(kept, (0, -len(kept) % self.tile))]

    def _least_by_bundle(self, measure) -> np.ndarray:
        least = []
        for start in range(0, len(self.points), self.tile):
            values = measure(self.points[start : start + self.tile])
            values[len(self.kept) - start :] = np.inf
            least.append(values.reshape(self.bundle, -1, values.shape[1]).min(axis=0))
        return np.vstack(least)

    def candidates(
        self, queries: np.ndarray, k: int, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        centred = (queries - self.centre).astype(self.precision)
        squared = self.metric.power == 2
        if squared:
            size = np.square(centred).sum(axis=1)
            lifted = np.vstack([-2 * centred.T, np.ones(len(queries), self.precision)])
            least = self._least_by_bundle(lambda tile: tile @ lifted) + size
        else:
            size = (
                int(self.metric.function in _RATIO_METRICS)
                if self.metric.function
                else np.abs(centred).sum(axis=1)
            )
            least = self._least_by_bundle(lambda tile: self.metric.spans(tile, centred))

        # Any k groups of bundles hold k points, so the k-th smallest of their minima bounds the k-th span.
        groups = len(least) // max(1, len(least) // (32 * k))
        by_group = (
            least[: len(least) // groups * groups]
            .reshape(-1, groups, len(queries))
            .min(axis=0)
        )
        limit = np.partition(by_group, k - 1, axis=0)[k - 1] if groups >= k else np.inf
        limit = np.minimum(limit, np.square(bounds) if squared else bounds)
        underflow = np.finfo(self.precision).tiny ** (
            1 if squared else 1 / (self.metric.power or 1)
        )
        limit = (
            limit
            + self.error * (np.abs(limit) + 4 * size)
            + underflow
            + self.metric.reach(0.0) ** 2
        )
        bundle, query = np.divmod(np.flatnonzero(~(least > limit)), len(queries))
        tile, first = np.divmod(bundle, self.tile // self.bundle)
        at = (
            (tile * self.tile + first)[:, None]
            + np.arange(0, self.tile, self.tile // self.bundle)
        ).ravel()
        return (
            np.repeat(query, self.bundle)[at < len(self.kept)],
            self.kept[at[at < len(self.kept)]],
        )


class _LowerBoundFilter:
    """Keeps the points that a metric's lower bound can't prove to be beyond the k that are nearest by its guide."""

    precision = np.float64

    def __init__(self, points: np.ndarray, kept: np.ndarray, metric: Metric):
        self.points = points[kept]
        self.kept = kept
        self.metric = metric

    def candidates(
        self, queries: np.ndarray, k: int, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        metric, found = self.metric, []
        query, point, _ = nearest(queries, self.points, k, metric.guide)
        limits = metric.reach(
            metric.span(queries[query], self.points[point])
            .reshape(len(queries), -1)
            .max(axis=1)
        )
        limits = np.minimum(limits, bounds)
        for start in range(0, len(self.points), TILE_ROWS // 4):
            floors = metric.at_least(
                queries,
                metric.guide.spans(
                    queries, self.points[start : start + TILE_ROWS // 4]
                ),
            )
            query, point = np.nonzero(~(floors > limits[:, None]))
            found.append((query, self.kept[start + point]))
        return tuple(map(np.concatenate, zip(*found)))


def _create_candidate_filter(
    queries: np.ndarray, points: np.ndarray, kept: np.ndarray, metric: Metric
) -> _ApproxDistanceFilter | _LowerBoundFilter:
    moderate = max(points.max(), queries.max(), -points.min(), -queries.min()) < 1e15
    if metric.function in _RATIO_METRICS:
        # They cost little more than the Manhattan distance, so a lower bound would save nothing here.
        moderate &= all(
            np.abs(own).min(where=own != 0, initial=1) > 1e-15
            for own in (points, queries)
        )
        return _ApproxDistanceFilter(
            points, kept, metric, np.float32 if moderate else np.float64
        )
    if metric.lower_bound:
        return _LowerBoundFilter(points, kept, metric)
    return _ApproxDistanceFilter(
        points,
        kept,
        metric,
        np.float32 if moderate and not metric.function else np.float64,
    )


def nearest(
    queries: np.ndarray, points: np.ndarray, k: int, metric: Metric, bounds=np.inf
) -> tuple[np.ndarray, ...]:
    """``query, point, span`` for each query's k nearest points, in order. Ties go to the earlier point.

    Beyond the span that ``bounds`` gives a query, points may be left out, which saves measuring them.
    """
    if not (len(queries) and len(points)):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    with np.errstate(over="ignore", invalid="ignore"):
        kept = limit_duplicate_points(points, k)
        found = []
        screen, bounds = _create_candidate_filter(
            queries, points, kept, metric
        ), np.broadcast_to(bounds, len(queries))
        for start in range(0, len(queries), QUERY_BATCH_ROWS):
            chunk, reach = (
                queries[start : start + QUERY_BATCH_ROWS],
                bounds[start : start + QUERY_BATCH_ROWS],
            )
            query, point = screen.candidates(chunk, k, reach)
            if screen.precision is np.float32 and len(
                query
            ) > 4 * k * screen.bundle * len(chunk):
                screen = _ApproxDistanceFilter(points, kept, metric, np.float64)
                query, point = screen.candidates(chunk, k, reach)
            slices = (
                slice(at, at + EXACT_PAIRS) for at in range(0, len(query), EXACT_PAIRS)
            )
            span = np.concatenate(
                [
                    [],
                    *(
                        metric.span(chunk[query[some]], points[point[some]])
                        for some in slices
                    ),
                ]
            )
            order = np.lexsort((point, metric.distance(span), query))
            order = order[first_n_per_group_mask(query[order], k)]
            found.append((start + query[order], point[order], span[order]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest_within(
    queries: np.ndarray, points: np.ndarray, k: int, boxes: KDTree, bounds: np.ndarray
) -> tuple:
    """Like ``nearest``, for points that have been sorted into boxes, and finite bounds."""
    metric = boxes.metric
    limits = boxes.metric.reach(bounds)
    found, held = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], 0

    def best():
        query, point, span = map(np.concatenate, zip(*found))
        order = np.lexsort((point, span, query))
        order = order[first_n_per_group_mask(query[order], k)]
        return query[order], point[order], span[order]

    with np.errstate(over="ignore", invalid="ignore"):
        for query, point in boxes.within(queries, limits):
            if len(query):
                found.append((query, point, metric.span(queries[query], points[point])))
            if (held := held + len(query)) > max(HELD_PAIRS, k * len(queries)):
                found, held = [best()], 0
                query, _, span = found[0]
                last = ~first_n_per_group_mask(query, k - 1)
                limits[query[last]] = np.fmin(
                    limits[query[last]], metric.reach(span[last])
                )
    return best()


@dataclass(eq=False)
class Block:
    """Stored rows in ascending order of id. A row with several ``copies`` fills as many places."""

    ids: np.ndarray
    points: np.ndarray
    targets: np.ndarray
    copies: np.ndarray
    weights: np.ndarray
    boxes: KDTree | None = None

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "Block":
        rows = rows.sort_by("row_id")
        others = (rows[name].to_numpy() for name in ("target", "copies", "weight"))
        return cls(rows["row_id"].to_numpy(), to_matrix(rows["point"]), *others)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        metric: Metric,
        own_ids: np.ndarray | None = None,
        bounds=np.inf,
    ):
        """``query, span`` and the neighbour columns. No query finds the row with its entry of ``own_ids``."""
        count = k + (own_ids is not None)
        if self.boxes:
            query, row, span = nearest_within(
                queries, self.points, count, self.boxes, bounds
            )
        else:
            query, row, span = nearest(queries, self.points, count, metric, bounds)
        places = np.minimum(self.copies[row], k)
        if own_ids is not None:
            places[self.ids[row] == own_ids[query]] = 0
        filled = np.repeat(np.arange(len(row)), places)
        filled = filled[first_n_per_group_mask(query[filled], k)]
        row, span = row[filled], span[filled]
        columns = {"neighbor_id": self.ids[row], "distance": metric.distance(span)}
        return (
            query[filled],
            span,
            columns | {"target": self.targets[row], "weight": self.weights[row]},
        )
