"""Top-k similarity joins between DataFrames with ``row_id`` and ``features`` columns.

Each join returns ``query_id, neighbor_rank, neighbor_id, distance``. Ranks start at 1 and ties are broken by
the smaller id. Duplicate vectors have a distance of exactly 0 and each counts as a separate neighbor.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, lit

from conclave.errors import require_positive
from conclave.functions.distances import Metric
from conclave.functions.draws import random_key
from conclave.learners.training import Sample, TrainingSet
from conclave.neighbors.block import nearest
from conclave.neighbors.cells import CELL_ROWS, CellIndex, keep_nearest
from conclave.neighbors.index import NeighborIndex
from conclave.runtime.tasks import (
    to_validated_matrix,
    map_batches,
    to_matrix,
    to_record_batch,
)
from conclave.runtime.workspace import spread

MetricLike = Metric | str | Callable


def build_index(
    stored: DataFrame, metric: MetricLike = "euclidean", standardize: bool = False
) -> NeighborIndex:
    """Validate and index the stored rows. With ``standardize``, their statistics are also used to scale queries."""
    metric = Metric.of(metric)
    with TrainingSet.open(
        stored.withColumn("label", lit(0.0)), regression=True, cache=False
    ) as training:
        return NeighborIndex.build(training, [Sample()], metric, standardize)


def search(
    index: NeighborIndex, queries: DataFrame | None, k: int, member: int = 0
) -> DataFrame:
    """Return the k nearest neighbors in one ensemble member's sample. Runs a self-join if ``queries`` is None."""
    require_positive(k=k)
    query_df = (
        index.rows.filter(array_contains("slots.member", member))
        if queries is None
        else spread(queries)
    )
    return _to_join_result(
        index.pairs(query_df, array(lit(member)), k, exclude_self=queries is None)
    )


def _to_join_result(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        col("row_id").alias("query_id"), "neighbor_rank", "neighbor_id", "distance"
    )


def knn_join(
    queries: DataFrame,
    stored: DataFrame,
    k=5,
    metric: MetricLike = "euclidean",
    standardize=False,
):
    """Return the exact k nearest stored rows for each query. The two DataFrames have independent row ids."""
    return search(build_index(stored, metric, standardize), queries, k)


def knn_self_join(
    df: DataFrame, k: int = 5, metric: MetricLike = "euclidean", standardize=False
) -> DataFrame:
    """Return the exact k nearest neighbors of each row, excluding the row itself."""
    return search(build_index(df, metric, standardize), None, k)


def to_graph(neighbors: DataFrame) -> DataFrame:
    """Convert a join result to directed edges ``src, dst`` with ``connectivity`` (1) and ``distance`` weights."""
    return neighbors.selectExpr(
        "query_id AS src", "neighbor_id AS dst", "1 AS connectivity", "distance"
    )


def approximate_knn_join(
    queries: DataFrame,
    stored: DataFrame,
    k: int = 5,
    metric: MetricLike = "euclidean",
    standardize: bool = False,
    recall: float = 0.97,
    trial_queries: int = 256,
) -> DataFrame:
    """Return the approximate k nearest stored rows, probing only the cells whose pivots are closest to each query.

    The probe count is calibrated by running an exact search on a random sample of ``trial_queries`` queries.
    All queries then probe as many cells as that sample needs to reach the target ``recall``.
    Distances are exact, every query gets k rows, and a stored duplicate of a query is always found.
    """
    require_positive(k=k, trial_queries=trial_queries)
    if not 0 < recall <= 1:
        raise ValueError(f"recall must lie above 0 and up to 1, got {recall}")
    index = build_index(stored, metric, standardize)
    cells = CellIndex(
        index.rows,
        index.row_count,
        index.geometry(),
        k,
        probed_cell_rows(index.row_count),
    )
    return _to_join_result(
        cells.gather(plan_cell_probes(cells, spread(queries), recall, trial_queries))
    )


def probed_cell_rows(row_count: int) -> int:
    return min(CELL_ROWS, 4 * math.isqrt(row_count))


def plan_cell_probes(
    cells: CellIndex, queries: DataFrame, recall: float, trial_queries: int
) -> DataFrame:
    """Assign each query to its closest cells, using the probe count estimated for the target recall."""
    queries = queries.select(
        col("row_id").cast("bigint"), "features", array(lit(0)).alias("members")
    )
    layout = cells.layout
    k = cells.k
    probe_count = _estimate_probe_count(cells, queries, recall, trial_queries)

    def select_closest_cells(rows, distances, pivots):
        order = np.argsort(distances, axis=1)
        min_cutoff_rank = (np.cumsum(layout.sizes[0][order], axis=1) < k).sum(
            axis=1, keepdims=True
        )
        cutoff_cell = np.take_along_axis(
            order, np.clip(min_cutoff_rank, probe_count - 1, len(pivots) - 1), axis=1
        )
        return distances <= layout.geometry.metric.reach(
            np.take_along_axis(distances, cutoff_cell, axis=1)
        )

    return cells.plan_visits(
        queries, lambda _, points: layout.select(0, points, select_closest_cells)
    )


def _estimate_probe_count(
    cells: CellIndex, queries: DataFrame, recall: float, trial_queries: int
) -> int:
    geometry, k = cells.layout.geometry, cells.k
    sample_df = (
        queries.select("features", random_key(0, "trial").alias("turn"))
        .orderBy("turn")
        .limit(trial_queries)
    )
    points = geometry.points(
        0,
        to_validated_matrix(
            sample_df.toArrow()["features"].combine_chunks(), geometry.width
        ),
    )
    if not len(points):
        return 1

    def search_batch(batch):
        query_indices, row_indices, distances = nearest(
            points, to_matrix(batch["point"]), k, geometry.metric
        )
        matches = batch.select(["row_id", "cell"]).take(row_indices)
        yield to_record_batch(
            row_id=query_indices,
            neighbor_id=matches["row_id"],
            distance=distances,
            cell=matches["cell"],
        )

    candidates = map_batches(
        cells.blocks,
        search_batch,
        "row_id bigint, neighbor_id bigint, distance double, cell bigint",
    )
    neighbors = (
        keep_nearest(candidates.withColumn("member", lit(0)), k)
        .select("row_id", "cell")
        .toArrow()
    )
    pivots = geometry.points(0, geometry.pivots)
    query_ids = neighbors["row_id"].to_numpy()
    cell_ids = neighbors["cell"].to_numpy()
    probe_counts = []
    for query_id, point in enumerate(points):
        distances = geometry.metric.guide.span(point, pivots)
        probe_counts.extend(
            np.searchsorted(
                np.sort(distances),
                distances[cell_ids[query_ids == query_id]],
                side="right",
            )
        )
    return int(np.quantile(probe_counts, recall, method="higher"))
