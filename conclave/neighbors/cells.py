"""Nearest-neighbour search over a table too large to broadcast (based on Lu, Shen, Chen and Ooi 2012).

Stored rows are partitioned into Voronoi cells around pivots, and adjacent cells are packed into large, size-limited
blocks. A query first probes one nearby cell to get an upper bound on its k-th distance. It is then sent once to each
block with cells that the triangle inequality can't prune, and the task searches only those cells. Candidate pairs are
never materialised: a task returns at most k rows per query.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, row_number

from conclave.functions.distances import Metric
from conclave.functions.draws import random_key, splitmix64, uniform
from conclave.neighbors.block import (
    NEIGHBOR_FIELDS,
    Block,
    first_n_per_group_mask,
    nearest,
    limit_duplicate_points,
)
from conclave.neighbors.boxes import KDTree, supports_kd_tree
from conclave.operators.scaling import FeatureView
from conclave.runtime.joins import BROADCAST_BYTES, visit_blocks
from conclave.runtime.tasks import (
    flatten_with_parent_indices,
    to_validated_matrix,
    map_batches,
    to_matrix,
    to_list_array,
    group_indices_by_value,
    to_record_batch,
)
from conclave.runtime.workspace import checkpoint

CELL_ROWS = 4096
BLOCK_ROWS = 262_144
BLOCK_BYTES = 96 << 20
# A probe selects cells within a block using a single bigint bitmask.
BLOCK_CELLS = 63
VISITOR_ROWS = 262_144
# Maximum number of queries whose candidates a task holds in memory at once.
SERVED_ROWS = 32_768
# With fewer queries than this, building a k-d tree for a block isn't worth the cost.
KD_TREE_MIN_QUERIES = 256
# Approximate cap on the probe targets emitted by a task planning follow-up probes, regardless of the block count.
LISTED_STOPS = 1 << 22
PIVOT_PAIRS = 1 << 17
KMEANS_ITERATIONS = 3
KMEANS_ROWS_PER_PIVOT = 64

_STORED_SCHEMA = "row_id bigint, target double, copies int, weight double, cell bigint, radius double, point array<double>"
_PROBE_TARGETS_TYPE = "array<struct<block: bigint, cells: bigint>>"
_PROBES_SCHEMA = f"row_id bigint, member int, point array<double>, bound double, stops {_PROBE_TARGETS_TYPE}"


@dataclass(eq=False)
class Geometry:
    """Each ensemble member's mapping from features to points, plus the pivots, which are stored in feature space."""

    width: int
    views: Sequence[FeatureView]
    metric: Metric
    pivots: np.ndarray | None = None

    def points(self, member: int, features: np.ndarray) -> np.ndarray:
        return self.metric.embed(self.views[member](features))

    def nearest_cell(
        self, member: int, points: np.ndarray, cell_filter=slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        metric = Metric() if self.metric.guide.power == 2 else self.metric.guide
        _, pivot_idx, span = nearest(
            points, self.points(member, self.pivots[cell_filter]), 1, metric
        )
        return np.arange(len(self.pivots))[cell_filter][pivot_idx], span


def _pack_cells(
    pivots: np.ndarray, sizes: np.ndarray, block_rows: int
) -> Iterator[np.ndarray]:
    """Bisect along the widest axis to yield groups of adjacent cells that fit a block, or single oversized cells."""
    pending = [np.flatnonzero(sizes)]
    while pending:
        cells = pending.pop()
        num_groups = min(
            len(cells),
            math.ceil(max(sizes[cells].sum() / block_rows, len(cells) / BLOCK_CELLS)),
        )
        if num_groups > 1:
            cells = cells[
                np.argsort(
                    pivots[cells, np.ptp(pivots[cells], axis=0).argmax()], kind="stable"
                )
            ]
            pending.extend(
                np.split(cells, [len(cells) * (num_groups // 2) // num_groups])
            )
        elif num_groups:
            yield cells


@dataclass(eq=False)
class Layout:
    """Per-cell row count, radius, first block, bit position and block count, as arrays of shape (members, cells).

    A cell has multiple blocks only if it is too large for one, and it doesn't share them with other cells.
    """

    geometry: Geometry
    sizes: np.ndarray
    radii: np.ndarray
    first_blocks: np.ndarray
    bits: np.ndarray
    block_counts: np.ndarray

    @classmethod
    def of(
        cls, geometry: Geometry, sizes: np.ndarray, radii: np.ndarray, block_rows: int
    ) -> "Layout":
        (first_blocks, bits, block_counts), next_block = (
            np.zeros((3, *sizes.shape), np.int64),
            0,
        )
        for member, cell_sizes in enumerate(sizes):
            for cells in _pack_cells(
                geometry.points(member, geometry.pivots), cell_sizes, block_rows
            ):
                first_blocks[member, cells], bits[member, cells] = (
                    next_block,
                    np.arange(len(cells)),
                )
                block_counts[member, cells] = num_blocks = math.ceil(
                    cell_sizes[cells].sum() / block_rows
                )
                next_block += num_blocks
        return cls(geometry, sizes, radii, first_blocks, bits, block_counts)

    @property
    def most_stops(self) -> int:
        """The largest block count of any member. In the worst case, a query probes all of its member's blocks."""
        ends = np.maximum.accumulate(
            (self.first_blocks + self.block_counts).max(axis=1)
        )
        return max(1, int(np.diff(ends, prepend=0).max()))

    def stops(
        self,
        member: int,
        query_idx: np.ndarray,
        cell: np.ndarray,
        query_count: int,
        whole=True,
    ) -> pa.Array:
        """Return each query's distinct blocks and cell bitmasks. If not ``whole``, use only each cell's first block."""
        counts = self.block_counts[member, cell] if whole else np.ones(len(cell), int)
        first_block = self.first_blocks[member, cell]
        block = np.repeat(
            first_block - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        probe_keys, probe_idx = np.unique(
            np.repeat(query_idx, counts) << 32 | block, return_inverse=True
        )
        cell_masks = np.zeros(len(probe_keys), np.int64)
        np.add.at(
            cell_masks, probe_idx, 1 << np.repeat(self.bits[member, cell], counts)
        )
        targets = pa.StructArray.from_arrays(
            [probe_keys & 0xFFFFFFFF, cell_masks], ["block", "cells"]
        )
        return to_list_array(
            targets, np.bincount(probe_keys >> 32, minlength=query_count)
        )

    def select(
        self, member: int, points: np.ndarray, select_cells: Callable
    ) -> pa.Array:
        """Return each point's probe targets for the cells selected by ``select_cells(rows, spans, pivots)``."""
        pivots = self.geometry.points(member, self.geometry.pivots)
        batch_size = max(1, PIVOT_PAIRS // len(pivots))
        targets = []
        for start in range(0, len(points), batch_size):
            rows = slice(start, start + batch_size)
            with np.errstate(all="ignore"):
                spans = self.geometry.metric.guide.spans(pivots, points[rows]).T
                selected = select_cells(rows, spans, pivots) & (self.sizes[member] > 0)
            targets.append(self.stops(member, *np.nonzero(selected), len(spans)))
        return pa.concat_arrays(targets)

    def within_reach(
        self, member: int, points: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        """Return probe targets for the cells that may contain a row within each point's distance bound."""
        metric = self.geometry.metric.guide
        at_least = self.geometry.metric.at_least

        def select_cells(rows, spans, pivots):
            if not metric.prunable:
                return np.ones(spans.shape, bool)
            nearest_span = spans.min(axis=1, keepdims=True)
            spans = spans * (1 - 1e-12)
            lower_bound = np.maximum(
                spans - self.radii[member], (spans - nearest_span) / 2
            )
            if metric.power == 2:
                # A cell lies entirely beyond the bisecting hyperplane between its pivot and the query's nearest pivot.
                nearest_cells, inverse = np.unique(
                    spans.argmin(axis=1), return_inverse=True
                )
                lower_bound = np.fmax(
                    lower_bound,
                    (spans**2 - nearest_span**2)
                    / (2 * metric.spans(pivots[nearest_cells], pivots)[inverse]),
                )
            return ~(
                at_least(points[rows], lower_bound) > bounds[rows, None]
            ) | np.isinf(spans)

        return self.select(member, points, select_cells)


def fit_pivots(
    stored: DataFrame, row_count: int, geometry: Geometry, cell_rows: int | None = None
) -> Geometry:
    """Initialise pivots from random rows and refine them with k-means on a sample to get compact, balanced cells."""
    max_pivots = BROADCAST_BYTES // (8 * geometry.width + 40 * len(geometry.views))
    num_pivots = max(
        1,
        min(
            -(-row_count // (cell_rows or CELL_ROWS)),
            4 * math.isqrt(row_count),
            max_pivots,
        ),
    )
    seed_rows = (
        stored.select("features", random_key(0, "pivot").alias("turn"))
        .orderBy("turn")
        .limit(num_pivots)
    )
    geometry = replace(
        geometry,
        pivots=np.unique(
            to_matrix(seed_rows.toArrow()["features"], geometry.width), axis=0
        ),
    )
    if geometry.metric.guide.function or geometry.metric.name == "cosine":
        return geometry

    def assign_cells(batch):
        cell, _ = geometry.nearest_cell(
            0, geometry.points(0, to_matrix(batch["features"]))
        )
        yield to_record_batch(cell=cell, features=batch["features"])

    sample = stored.filter(
        uniform(0, "refine") < KMEANS_ROWS_PER_PIVOT * num_pivots / row_count
    ).select("features")
    centroid = expr(
        f"array({', '.join(f'avg(features[{i}])' for i in range(geometry.width))})"
    )
    for _ in range(KMEANS_ITERATIONS):
        centroids = (
            map_batches(sample, assign_cells, "cell bigint, features array<double>")
            .groupBy("cell")
            .agg(centroid)
        )
        geometry.pivots = to_matrix(
            centroids.toArrow().sort_by("cell").column(1), geometry.width
        )
    return geometry


def _search_block(
    queries: pa.RecordBatch,
    stored: pa.RecordBatch,
    k: int,
    metric: Metric,
    exclude_self: bool,
    tree_block=None,
):
    """Return query indices, spans and neighbour columns for each query's k nearest rows within its bound and cells.

    A query with a finite bound selects every cell within that bound, so it can search all of ``tree_block`` instead.
    """
    ids, bounds, cell_masks = (
        queries[name].to_numpy() for name in ("row_id", "bound", "cells")
    )
    points = to_matrix(queries["point"])
    results = []
    use_tree = np.isfinite(bounds) & bool(tree_block)

    def iter_searches() -> Iterator[tuple[np.ndarray, Block]]:
        if tree_block:
            yield np.flatnonzero(use_tree), tree_block
        for bit, rows in (
            () if use_tree.all() else group_indices_by_value(stored["bit"].to_numpy())
        ):
            yield np.flatnonzero(cell_masks >> bit & ~use_tree), Block.of(
                stored.take(rows)
            )

    for query_rows, cell in iter_searches():
        excluded_ids = ids[query_rows] if exclude_self else None
        query_idx, span, columns = cell.search(
            points[query_rows], k, metric, excluded_ids, bounds[query_rows]
        )
        within_bound = ~(span > bounds[query_rows[query_idx]])
        results.append(
            [
                values[within_bound]
                for values in (query_rows[query_idx], span, *columns.values())
            ]
        )
    query_idx, span, *values = map(np.concatenate, zip(*results))
    columns = dict(zip(columns, values))
    order = np.lexsort((columns["neighbor_id"], columns["distance"], query_idx))
    order = order[first_n_per_group_mask(query_idx[order], k)]
    return (
        query_idx[order],
        span[order],
        {name: values[order] for name, values in columns.items()},
    )


def _maybe_build_kd_tree(
    queries: pa.RecordBatch, stored: pa.RecordBatch, metric: Metric
) -> Block | None:
    """Return the block indexed with a k-d tree, or None if a tree is unsupported or not worth building."""
    if np.count_nonzero(np.isfinite(queries["bound"].to_numpy())) < KD_TREE_MIN_QUERIES:
        return None
    if not supports_kd_tree(
        metric, to_matrix(queries["point"]), to_matrix(stored["point"])
    ):
        return None
    block = Block.of(stored)
    return replace(block, boxes=KDTree(block.points, metric))


def keep_nearest(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the k nearest candidates per query and member, adding a 1-based ``neighbor_rank``."""
    window = Window.partitionBy("row_id", "member").orderBy("distance", "neighbor_id")
    return candidates.withColumn("neighbor_rank", row_number().over(window)).filter(
        col("neighbor_rank") <= k
    )


class CellIndex:
    """Stored rows (``row_id, features, target, slots``) partitioned into cells for searches of up to k neighbours.

    Pivots are fitted unless the geometry already has them. ``store`` materialises the cell assignments and the probes.
    """

    def __init__(
        self,
        stored: DataFrame,
        row_count: int,
        geometry: Geometry,
        k: int,
        cell_rows=None,
        store=checkpoint,
    ):
        if geometry.pivots is None:
            geometry = fit_pivots(stored, row_count, geometry, cell_rows)

        def assign_cells(batch):
            batch = batch.sort_by("row_id")
            features = to_matrix(batch["features"])
            slots = pa.RecordBatch.from_struct_array(batch["slots"].flatten())
            row_idx = batch["slots"].value_parent_indices().to_numpy()
            for member, indices in group_indices_by_value(slots["member"].to_numpy()):
                points = geometry.points(member, features[row_idx[indices]])
                keep = limit_duplicate_points(points, k + 1)
                indices, points = indices[keep], points[keep]
                cell, radius = geometry.nearest_cell(member, points)
                columns = {
                    name: batch[name].take(row_idx[indices])
                    for name in ("row_id", "target")
                }
                columns |= {
                    name: slots[name].take(indices) for name in ("copies", "weight")
                }
                yield to_record_batch(
                    **columns,
                    cell=member * len(geometry.pivots) + cell,
                    radius=radius,
                    point=points,
                )

        # Among duplicate points, only the first k other than the query itself can be neighbours. Each batch also
        # applies this limit before the shuffle, so a vector making up a third of the table doesn't cause task skew.
        duplicate_rank = row_number().over(
            Window.partitionBy("radius", "cell", "point").orderBy("row_id")
        )
        assigned = map_batches(stored, assign_cells, _STORED_SCHEMA).withColumn(
            "_copy", duplicate_rank
        )
        assigned = store(assigned.filter(col("_copy") <= k + 1).drop("_copy"))

        cell_stats = assigned.groupBy("cell").agg(count("*"), F.max("radius")).toArrow()
        dense_stats = np.zeros((2, len(geometry.views) * len(geometry.pivots)))
        dense_stats[:, cell_stats["cell"].to_numpy()] = [
            column.to_numpy() for column in cell_stats.columns[1:]
        ]
        sizes, radii = dense_stats.reshape(2, len(geometry.views), -1)
        # Size blocks so that pairing them with equally sized query slices still gives a few tasks per core.
        target_rows = int(
            sizes.sum()
            / math.sqrt(2 * stored.sparkSession.sparkContext.defaultParallelism)
        )
        self.block_rows = min(
            BLOCK_ROWS,
            BLOCK_BYTES // (8 * geometry.width + 32),
            max(CELL_ROWS, target_rows),
        )
        self.layout = layout = Layout.of(geometry, sizes, radii, self.block_rows)

        def assign_blocks(batch):
            cell = batch["cell"].to_numpy()
            ids = batch["row_id"].to_numpy()
            block = layout.first_blocks.take(cell) + splitmix64(ids).view(
                np.int64
            ) % layout.block_counts.take(cell)
            yield batch.append_column("block", pa.array(block)).append_column(
                "bit", pa.array(layout.bits.take(cell))
            )

        self.blocks = map_batches(
            assigned, assign_blocks, f"{_STORED_SCHEMA}, block bigint, bit bigint"
        ).drop("radius")
        self.k, self.store = k, store

    def plan_visits(
        self, queries: DataFrame, select_targets: Callable[[int, np.ndarray], pa.Array]
    ) -> DataFrame:
        """Return one row per query (``row_id, features, members``) and member, with its probe targets in ``stops``."""
        layout = self.layout

        def plan_probes(batch):
            features = to_validated_matrix(batch["features"], layout.geometry.width)
            row_idx, members = flatten_with_parent_indices(batch["members"])
            for member, indices in group_indices_by_value(members):
                if layout.sizes[member].any():
                    points = layout.geometry.points(member, features[row_idx[indices]])
                    yield to_record_batch(
                        row_id=batch["row_id"].take(row_idx[indices]),
                        member=members[indices],
                        point=points,
                        bound=np.full(len(indices), np.inf),
                        stops=select_targets(member, points),
                    )

        return map_batches(queries, plan_probes, _PROBES_SCHEMA)

    def _visit(
        self, probes: DataFrame, exclude_self: bool, build_output: Callable, schema: str
    ) -> DataFrame:
        k = self.k
        metric = self.layout.geometry.metric
        batch_size = SERVED_ROWS

        def probe_block(queries, stored):
            batches = (
                queries.slice(start, batch_size)
                for start in range(0, len(queries), batch_size)
            )
            tree_block = _maybe_build_kd_tree(queries, stored, metric)
            outputs = [
                build_output(
                    batch,
                    *_search_block(batch, stored, k, metric, exclude_self, tree_block),
                )
                for batch in batches
            ]
            return pa.concat_batches(outputs)

        block_probes = self.store(probes).select("*", inline("stops")).drop("stops")
        max_queries = (
            max(1, LISTED_STOPS // self.layout.most_stops)
            if schema == _PROBES_SCHEMA
            else VISITOR_ROWS
        )
        return visit_blocks(
            block_probes,
            self.blocks,
            "block",
            probe_block,
            schema,
            min(max_queries, VISITOR_ROWS, self.block_rows),
        )

    def gather(self, probes: DataFrame, exclude_self: bool = False) -> DataFrame:
        """Return the k nearest rows per query and member across all probed blocks."""

        def to_neighbors(queries, query_idx, _, columns):
            return to_record_batch(
                **{
                    name: queries[name].take(query_idx) for name in ("row_id", "member")
                },
                **columns,
            )

        schema = f"row_id bigint, member int, {NEIGHBOR_FIELDS}"
        return keep_nearest(
            self._visit(probes, exclude_self, to_neighbors, schema), self.k
        )

    def spans(self, probes: DataFrame) -> DataFrame:
        """Return ``row_id, other_id, span`` for the k nearest rows in each probed block."""

        def to_edges(queries, query_idx, span, columns):
            return to_record_batch(
                row_id=queries["row_id"].take(query_idx),
                other_id=columns["neighbor_id"],
                span=span,
            )

        return self._visit(
            probes, False, to_edges, "row_id bigint, other_id bigint, span double"
        )

    def search(self, queries: DataFrame, exclude_self: bool) -> DataFrame:
        """Return the exact k nearest rows per query and member."""
        layout, k = self.layout, self.k

        def select_initial_targets(member, points):
            sizes = layout.sizes[member]
            cell, _ = layout.geometry.nearest_cell(
                member, points, sizes >= min(k + 1, sizes.max())
            )
            return layout.stops(
                member, np.arange(len(points)), cell, len(points), whole=False
            )

        def plan_bounded_probes(batch, query_idx, span, _):
            counts = np.bincount(query_idx, minlength=batch.num_rows)
            bounds = np.full(len(counts), np.inf)
            bounds[counts == k] = layout.geometry.metric.reach(
                span[np.cumsum(counts)[counts == k] - 1]
            )
            targets = layout.within_reach(
                batch["member"][0].as_py(), to_matrix(batch["point"]), bounds
            )
            return to_record_batch(
                **{n: batch[n] for n in ("row_id", "member", "point")},
                bound=bounds,
                stops=targets,
            )

        initial_probes = self.plan_visits(queries, select_initial_targets)
        return self.gather(
            self._visit(
                initial_probes, exclude_self, plan_bounded_probes, _PROBES_SCHEMA
            ),
            exclude_self,
        )
