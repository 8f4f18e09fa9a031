"""Approximate k-nearest-neighbour graph of a large table, using NN-Descent (Dong, Charikar and Li 2011).

1. Identical vectors are deduplicated into one *node*, so duplicates add no cost and don't displace other neighbours.
2. Random hyperplanes hash the nodes into size-limited buckets in several hash tables. Each node is initialised with
   its nearest neighbours from its buckets. With very many nodes those are rarely close, and the extra iterations cost
   far more than a better initialisation, so each node probes its closest cells instead, as in ``approximate_knn_join``.
3. A neighbour's neighbour is likely a neighbour. Each iteration joins a node's *neighbourhood* of nearest out- and
   in-neighbours with their points, and emits pairs of them as candidate edges where that improves their lists.
4. Iteration continues until the recall, measured against an exact search for a sample of nodes, reaches the target.

An iteration shuffles a bounded number of points per node at any table size. Only the sample and pivots are broadcast.
"""

import math
import warnings
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from conclave.errors import ConvergenceWarning, require_positive
from conclave.functions.distances import Metric
from conclave.functions.draws import derive_seed, random_key, splitmix64
from conclave.neighbors.block import first_n_per_group_mask, nearest
from conclave.neighbors.cells import CellIndex, Geometry
from conclave.neighbors.index import NeighborIndex
from conclave.neighbors.joins import (
    MetricLike,
    build_index,
    plan_cell_probes,
    probed_cell_rows,
)
from conclave.runtime.joins import HotKeys
from conclave.runtime.scratch import Scratch
from conclave.runtime.tasks import (
    from_bytes,
    map_batches,
    map_groups,
    to_matrix,
    group_indices_by_value,
    to_record_batch,
    to_bytes,
)
from conclave.runtime.workspace import create_small_dataframe

PAIR_BATCH_SIZE = 1024
NEIGHBORHOOD_BATCH_SIZE = 2048
# If an iteration improves recall by less than this, the next one adds candidates from new buckets.
CONVERGENCE_THRESHOLD = 0.01
# Above this node count, the graph is initialised from cells instead of buckets.
BUCKETED_NODES = 100_000

_EDGES_SCHEMA = "row_id bigint, other_id bigint, span double"


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for NN-Descent.

    ``recall``       target fraction of the sampled nodes' edges that are within their true k-th distance
    ``breadth``      neighbours kept per node during the search, as a multiple of k; more means fewer, costlier iterations
    ``bucket_rows``  target bucket size; ``deals`` is the number of hash tables the nodes are bucketed into
    """

    recall: float = 0.97
    breadth: int = 3
    bucket_rows: int = 512
    deals: int = 4
    trial_rows: int = 1000
    max_rounds: int = 30
    seed: int = 42

    def __post_init__(self):
        require_positive(
            breadth=self.breadth,
            bucket_rows=self.bucket_rows,
            deals=self.deals,
            trials=self.trial_rows,
        )
        if not 0 < self.recall <= 1:
            raise ValueError(f"recall must lie above 0 and up to 1, got {self.recall}")


class NeighborGraph(NamedTuple):
    """``edges`` has ``src, neighbor_rank, dst, distance``. ``recalls`` holds the initial and per-iteration recall."""

    edges: DataFrame
    recalls: list[float]


def _decode_points(column: pa.Array) -> np.ndarray:
    return from_bytes(column).view(np.float64)


def _build_nodes(index: NeighborIndex, k: int) -> DataFrame:
    """Return one row per distinct vector, with its first k + 1 ``ids``, the smallest as ``row_id``, and its ``point``."""
    geometry = index.geometry()
    duplicate_rank = row_number().over(Window.partitionBy("features").orderBy("row_id"))
    capped_rows = index.rows.select(
        "row_id", "features", duplicate_rank.alias("copy")
    ).filter(col("copy") <= k + 1)
    groups = capped_rows.groupBy("features").agg(
        F.min("row_id").alias("row_id"), collect_list("row_id").alias("ids")
    )

    def encode_points(batch: pa.RecordBatch):
        points = np.ascontiguousarray(geometry.points(0, to_matrix(batch["features"])))
        yield batch.append_column("point", to_bytes(points.view(np.uint8)))

    return map_batches(
        groups,
        encode_points,
        "features array<double>, row_id bigint, ids array<bigint>, point binary",
    )


def _find_nearest_excluding_self(
    ids: np.ndarray,
    points: np.ndarray,
    candidates: pa.RecordBatch,
    count: int,
    metric: Metric,
):
    candidates = candidates.sort_by("row_id")
    query_idx, neighbor_idx, span = nearest(
        points, _decode_points(candidates["point"]), count + 1, metric
    )
    neighbor_ids = candidates["row_id"].to_numpy()[neighbor_idx]
    return to_record_batch(
        row_id=ids[query_idx], other_id=neighbor_ids, span=span
    ).filter(ids[query_idx] != neighbor_ids)


def _keep_shortest_edges(edges: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("row_id").orderBy("span", "other_id"))
    return edges.withColumn("place", rank).filter(col("place") <= count)


def _generate_candidate_edges(
    neighborhoods: pa.ListArray, count: int, metric: Metric
) -> pa.RecordBatch:
    """Self-join each neighbourhood and keep each node's shortest edges within ``reach``. Skip pairs already compared."""
    members = pa.RecordBatch.from_struct_array(neighborhoods.flatten())
    sizes = np.diff(neighborhoods.offsets)
    ids, first_idx, node_idx = np.unique(
        members["row_id"].to_numpy(), return_index=True, return_inverse=True
    )
    points = _decode_points(members["point"])[first_idx]
    bounds = members["reach"].to_numpy()[first_idx]
    is_new = members["is_new"].to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    pairs = []
    for size, indices in group_indices_by_value(sizes):
        src, dst = (
            (starts[indices, None] + side).ravel() for side in np.triu_indices(size, 1)
        )
        src, dst = (node_idx[side[is_new[src] | is_new[dst]]] for side in (src, dst))
        pairs.append(np.minimum(src, dst) * len(ids) + np.maximum(src, dst))
    pairs = np.sort(np.concatenate(pairs))
    src, dst = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(ids))

    spans = np.empty(len(src))
    for chunk in (
        slice(start, start + PAIR_BATCH_SIZE)
        for start in range(0, len(src), PAIR_BATCH_SIZE)
    ):
        spans[chunk] = metric.span(points[src[chunk]], points[dst[chunk]])
    src, dst, spans = np.append(src, dst), np.append(dst, src), np.tile(spans, 2)
    selected = np.flatnonzero(spans <= bounds[src])
    selected = selected[np.lexsort((dst[selected], spans[selected], src[selected]))]
    selected = selected[first_n_per_group_mask(src[selected], count)]
    return to_record_batch(
        row_id=ids[src[selected]], other_id=ids[dst[selected]], span=spans[selected]
    )


class _NNDescentSearch:
    """The NN-Descent steps for one node table. Edges have the columns ``row_id, other_id, span, born, place``."""

    def __init__(
        self,
        nodes: DataFrame,
        k: int,
        metric: Metric,
        settings: NNDescentConfig,
        scratch: Scratch,
    ):
        self.points = nodes.select("row_id", "point")
        self.node_count = nodes.count()
        self.store = scratch.table
        self.k = k
        self.kept = settings.breadth * k
        self.metric = metric
        self.settings = settings
        spark = nodes.sparkSession
        self.tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        self.tasks = min(self.tasks, -(-self.node_count // settings.bucket_rows))

        sample = (
            self.points.orderBy(random_key(settings.seed, "trial"))
            .limit(settings.trial_rows)
            .toArrow()
        )
        ids = sample["row_id"].to_numpy()
        sample_points = _decode_points(sample["point"].combine_chunks())
        exact_edges = map_batches(
            self.points,
            lambda batch: [
                _find_nearest_excluding_self(ids, sample_points, batch, k, metric)
            ],
            _EDGES_SCHEMA,
        )
        kth_spans = (
            _keep_shortest_edges(exact_edges, k)
            .groupBy("row_id")
            .agg(F.max("span"))
            .collect()
        )
        self.trials = sample_points
        self.limits = broadcast(
            create_small_dataframe("row_id bigint, true_reach double", kth_spans)
        )

    def recall(self, edges: DataFrame) -> float:
        sample_edges = edges.filter(col("place") <= self.k).join(self.limits, "row_id")
        return sample_edges.selectExpr(
            "ifnull(avg(double(span <= true_reach)), 1D)"
        ).first()[0]

    def bucket_mates(self, iteration: int) -> DataFrame:
        """Return candidate edges between nodes in the same bucket, using hyperplanes derived from the sampled nodes.

        The first hash table uses the id alone, so that no node ends up only in undersized buckets.
        """
        num_tables = self.settings.deals
        count = self.kept
        metric = self.metric
        bucket_size = max(self.settings.bucket_rows, 16 * (self.k + 1))
        num_bits = max(0, round(math.log2(self.node_count / bucket_size)))
        rng = np.random.default_rng(
            derive_seed(self.settings.seed, "planes", iteration)
        )
        planes = np.subtract(*rng.choice(self.trials, (2, num_tables * num_bits))).T
        medians = np.median(self.trials @ planes, axis=0)
        salt = rng.integers(2**62)

        def assign_buckets(batch: pa.RecordBatch):
            sides = (
                np.einsum("ij,jk->ik", _decode_points(batch["point"]), planes) > medians
            ).reshape(len(batch), num_tables, num_bits)
            codes = sides @ (1 << np.arange(num_bits))
            codes[:, 0] = splitmix64(batch["row_id"].to_numpy() ^ salt) % (
                1 << num_bits
            )
            for table_idx, code in enumerate(codes.T):
                yield batch.append_column(
                    "bucket", pa.array(code * num_tables + table_idx)
                )

        def search_bucket(bucket: pa.RecordBatch) -> pa.RecordBatch:
            return _find_nearest_excluding_self(
                bucket["row_id"].to_numpy(),
                _decode_points(bucket["point"]),
                bucket,
                count,
                metric,
            )

        bucketed = map_batches(
            self.points, assign_buckets, "row_id bigint, point binary, bucket bigint"
        )
        keys = ["bucket", "_slice"]
        salted = HotKeys(bucketed, ["bucket"], "row_id", 4 * bucket_size).deal(bucketed)
        return map_groups(
            salted.repartition(self.tasks, *keys), keys, search_bucket, _EDGES_SCHEMA
        )

    def cell_mates(
        self, nodes: DataFrame, geometry: Geometry, scratch: Scratch
    ) -> DataFrame:
        """Return candidate edges from each node's closest cells.

        The probes aim above the target recall, so that sampling noise rarely triggers an extra iteration.
        """
        slots = "array(named_struct('member', 0, 'copies', 1, 'weight', 1D)) AS slots"
        stored = nodes.selectExpr("row_id", "features", "0D AS target", slots)
        cell_index = CellIndex(
            stored,
            self.node_count,
            geometry,
            self.k + 1,
            probed_cell_rows(self.node_count),
            scratch.table,
        )
        probes = plan_cell_probes(
            cell_index, nodes, (1 + self.settings.recall) / 2, self.settings.trial_rows
        )
        return cell_index.spans(probes).filter("row_id != other_id")

    def circle_mates(self, edges: DataFrame, last_iteration: int) -> DataFrame:
        """Return candidate edges between nodes that share a neighbourhood.

        A hub is in many neighbourhoods, so its join key is salted. Its own includes only its nearest in-neighbours.
        """
        count, metric = self.kept, self.metric
        out_edges = edges.select(
            "row_id",
            "other_id",
            "span",
            (col("born") == last_iteration).alias("is_new"),
        )
        in_edges = _keep_shortest_edges(
            out_edges.toDF("other_id", "row_id", "span", "is_new"), count
        ).drop("place")
        adjacency = (
            out_edges.unionByName(in_edges)
            .groupBy("row_id", "other_id")
            .agg(F.max("is_new"))
        )
        adjacency = self.store(adjacency.toDF("centre", "row_id", "is_new"))

        bounds = edges.filter(col("place") == count).select(
            "row_id", col("span").alias("reach")
        )
        node_attrs = self.points.join(bounds, "row_id", "left").fillna(
            {"reach": math.inf}
        )
        joined = (
            HotKeys(adjacency, ["row_id"], "centre")
            .join(adjacency, node_attrs)
            .repartition(self.tasks, "centre")
        )
        members = collect_list(struct("row_id", "is_new", "reach", "point")).alias(
            "members"
        )
        neighborhoods = (
            joined.groupBy("centre")
            .agg(members)
            .filter(array_contains("members.is_new", True))
        )

        def generate_candidates(batch: pa.RecordBatch):
            for start in range(0, batch.num_rows, NEIGHBORHOOD_BATCH_SIZE):
                yield _generate_candidate_edges(
                    batch["members"].slice(start, NEIGHBORHOOD_BATCH_SIZE),
                    count,
                    metric,
                )

        return map_batches(
            neighborhoods.select("members"), generate_candidates, _EDGES_SCHEMA
        )

    def improved(
        self, edges: DataFrame | None, candidates: DataFrame, number: int
    ) -> DataFrame:
        """Merge in the candidates and keep each node's shortest edges, with the iteration that first found each."""
        combined = candidates.withColumn("born", lit(number))
        combined = (
            combined if edges is None else combined.unionByName(edges.drop("place"))
        )
        deduplicated = (
            combined.repartition(self.tasks, "row_id")
            .groupBy("row_id", "other_id")
            .min("span", "born")
        )
        return self.store(
            _keep_shortest_edges(deduplicated.toDF(*combined.columns), self.kept)
        )


def _expand_edges_to_rows(
    rows: DataFrame, nodes: DataFrame, edges: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """Expand node edges to row edges, ranking each row's duplicates before the rows of its node's neighbours."""

    def span_to_distance(batch: pa.RecordBatch):
        yield batch.set_column(
            2, "distance", pa.array(metric.distance(batch["span"].to_numpy()))
        )

    neighbors = edges.filter(col("place") <= k).select("row_id", "other_id", "span")
    neighbors = map_batches(
        neighbors, span_to_distance, "row_id bigint, other_id bigint, distance double"
    )
    neighbors = neighbors.union(nodes.selectExpr("row_id", "row_id", "0D"))
    neighbors = HotKeys(edges, ["other_id"], "row_id").join(
        neighbors, nodes.selectExpr("row_id AS other_id", "explode(ids) dst")
    )
    neighbor_list = F.slice(
        sort_array(collect_list(struct("distance", "dst"))), 1, k + 1
    ).alias("listed")
    by_vector = nodes.join(
        neighbors.groupBy("row_id").agg(neighbor_list), "row_id"
    ).select("features", "listed")

    joined = HotKeys(rows, ["features"], "row_id").join(
        rows.select("row_id", "features"), by_vector
    )
    top_k = F.slice(F.filter("listed", lambda edge: edge.dst != col("row_id")), 1, k)
    ranked = joined.select("row_id", posexplode(top_k))
    return ranked.selectExpr(
        "row_id AS src", "pos + 1 AS neighbor_rank", "col.dst", "col.distance"
    )


def approximate_knn_graph(
    rows: DataFrame,
    k: int = 5,
    metric: MetricLike = "euclidean",
    standardize=False,
    settings: NNDescentConfig = NNDescentConfig(),
) -> NeighborGraph:
    """Build directed edges from each row of ``row_id, features`` to k distinct other rows, or all if there are fewer.

    The metric must be symmetric. Distances are exact, a row's duplicates come first, and neighbours are ranked by
    distance, then id. The graph is deterministic for the same rows and settings. Emits a ``ConvergenceWarning`` if
    ``max_rounds`` is reached before the target recall.
    """
    require_positive(k=k)
    index = build_index(rows, metric, standardize)
    with Scratch(rows.sparkSession, "descent") as scratch:
        nodes = scratch.table(_build_nodes(index, k))
        search = _NNDescentSearch(nodes, k, index.metric, settings, scratch)
        with Scratch(rows.sparkSession, "cells") as cell_scratch:
            use_buckets = search.node_count <= BUCKETED_NODES
            initial_edges = (
                search.bucket_mates(0)
                if use_buckets
                else search.cell_mates(nodes, index.geometry(), cell_scratch)
            )
            edges = search.improved(None, initial_edges, 0)
        recalls = [search.recall(edges)]
        while (
            recalls[-1] < settings.recall
            and (iteration := len(recalls)) <= settings.max_rounds
        ):
            candidates = search.circle_mates(edges, iteration - 1)
            if iteration > 1 and recalls[-1] - recalls[-2] < CONVERGENCE_THRESHOLD:
                candidates = candidates.union(search.bucket_mates(iteration))
            edges = search.improved(edges, candidates, iteration)
            recalls.append(search.recall(edges))
        if recalls[-1] < settings.recall:
            warnings.warn(
                f"the graph's recall is {recalls[-1]:.3f}, not {settings.recall}",
                ConvergenceWarning,
                2,
            )
        return NeighborGraph(
            scratch.result(
                _expand_edges_to_rows(index.rows, nodes, edges, k, index.metric)
            ),
            recalls,
        )
