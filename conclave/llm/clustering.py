"""K-means clustering of embeddings (Lloyd 1982) using a vector-approximation file (Weber, Schek and Blott 1998).

Components are quantized to integers, so sums are exact and the result is independent of partitioning. Each vector is
stored once with a *code* that identifies one of a few grid cells per dimension. Assignment has two phases:

1. Filter: read only the codes. Lookup tables indexed by dimension and cell bound the distance to each centroid, and a
   centroid remains a candidate if its lower bound is below every other centroid's upper bound.
2. Refine: fetch the full vector only if it has multiple candidates, and compute exact distances to just those.

Each iteration is one such map followed by a sum per cluster and dimension with map-side partial aggregation. Vectors
are never shuffled, so skewed cluster sizes are not a problem.

Input columns are ``vec_id, embedding``; other columns are ignored. Vectors that are null, have the wrong length, or
contain a null or non-finite component are dropped. Ids may be null or duplicated, and every row counts. Ties go to the
lowest cluster id, and the centroid of an empty cluster is left unchanged. If there are fewer vectors than clusters,
there is one centroid per vector. Empty input produces no rows.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    col,
    concat,
    count,
    lit,
    posexplode,
    sha2,
    try_sum,
    when,
    zip_with,
)

from conclave.errors import require_positive
from conclave.operators.moments import measure
from conclave.operators.validation import is_valid_vector
from conclave.runtime.joins import BROADCAST_BYTES
from conclave.runtime.scratch import Scratch
from conclave.runtime.tasks import (
    batch_function,
    flatten_with_parent_indices,
    from_bytes,
    map_batches,
    to_matrix,
    to_list_array,
    to_record_batch,
    to_bytes,
)
from conclave.runtime.workspace import create_small_dataframe, spread

BATCH_CELLS = 1 << 16

_CENTROID_SCHEMA = "cluster int, centroid array<long>, size long, inertia long"


@dataclass(frozen=True)
class Clustering:
    """K-means configuration.

    A component x is quantized to ``floor(scale * x)`` and clipped to ``limit`` so that squared distances fit in 64
    bits. The initial centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``, null ids last.
    ``cell_bits`` trades code size against the fraction of vectors fetched in full, and does not affect the clustering.
    """

    width: int = 64
    clusters: int = 16
    rounds: int = 3
    scale: float = 64.0
    seed: int = 1
    cell_bits: int = 5

    def __post_init__(self):
        require_positive(width=self.width, clusters=self.clusters, scale=self.scale)
        if not 1 <= self.cell_bits <= 8:
            raise ValueError(f"cell_bits must lie from 1 to 8, got {self.cell_bits}")
        if 8 * self.width * self.clusters > BROADCAST_BYTES:
            raise ValueError(
                f"{self.clusters} centroids of {self.width} components are too many to broadcast"
            )

    @property
    def limit(self) -> int:
        return math.isqrt(2**62 // self.width) // 2

    def integers(self, components: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (
                np.floor(np.nan_to_num(components) * self.scale)
                .clip(-self.limit, self.limit)
                .astype(np.int64)
            )


class Grid(NamedTuple):
    """A quantization grid with the inclusive integer bounds of each cell in each dimension."""

    lows: np.ndarray
    highs: np.ndarray
    bits: int

    @classmethod
    def around(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        bits: int,
    ) -> "Grid":
        """Build a grid with narrower cells near the mean. Cell density follows the square root of a normal PDF."""
        n_cells = 1 << bits
        steps = np.arange(1, n_cells) - n_cells // 2
        quantiles = np.abs(
            [
                NormalDist(0, math.sqrt(2)).inv_cdf(cell / n_cells)
                for cell in range(1, n_cells)
            ]
        )
        offsets = np.maximum(
            np.abs(steps), np.rint(np.outer(stddev, quantiles)).astype(np.int64)
        )
        boundaries = (mean[:, None] + np.sign(steps) * offsets).clip(
            low[:, None], high[:, None] + 1
        )
        return cls(
            np.column_stack([low, boundaries]),
            np.column_stack([boundaries - 1, high]),
            bits,
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        cells = np.column_stack(
            [
                np.searchsorted(highs[:-1], values)
                for highs, values in zip(self.highs, vectors.T)
            ]
        )
        unpacked_bits = np.unpackbits(
            cells.astype(np.uint8)[:, :, None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        return np.packbits(unpacked_bits.reshape(len(vectors), -1), axis=1)

    def cells(self, codes: np.ndarray) -> np.ndarray:
        unpacked_bits = np.unpackbits(
            codes, axis=1, count=len(self.lows) * self.bits
        ).reshape(len(codes), -1, self.bits)
        return sum(unpacked_bits[:, :, bit] << bit for bit in range(self.bits))

    def intervals(
        self, codes: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector, centroid) matrices of bounds on the squared distance minus the vector's squared norm.

        The norm is the same for every centroid, and omitting it gives much tighter bounds.
        """
        bounds = np.zeros((len(codes), 2, len(centroids)), np.int64)
        for lows, highs, coords, cells in zip(
            self.lows, self.highs, centroids.T, self.cells(codes).T
        ):
            lookup_table = np.sort(
                coords * (coords - 2 * np.stack([lows, highs], axis=1)[:, :, None]),
                axis=1,
            )
            bounds += lookup_table[cells]
        return bounds[:, 0], bounds[:, 1]

    def candidates(self, codes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Return a (vector, centroid) mask of possible nearest centroids.

        A centroid that could at best tie with a lower-numbered one is pruned.
        """
        lower, upper = self.intervals(codes, centroids)
        best_index = upper.argmin(axis=1, keepdims=True)
        min_upper = upper.min(axis=1, keepdims=True)
        return (lower < min_upper) | (
            (lower == min_upper) & (np.arange(len(centroids)) <= best_index)
        )


class ClusteringResult(NamedTuple):
    """``members`` has ``vec_id, cluster, distance`` (squared) and ``candidates``, the number left after filtering.

    ``centroids`` has ``cluster, centroid, size`` and ``inertia``, the sum of squared distances (null on 64-bit overflow).
    """

    members: DataFrame
    centroids: DataFrame


def _filter_valid_embeddings(embeddings: DataFrame, width: int) -> DataFrame:
    df = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("features"),
    )
    return spread(df.filter(is_valid_vector("features", width)))


def _fit_grid(df: DataFrame, config: Clustering) -> Grid:
    with np.errstate(all="ignore"):
        (stats,) = measure(df, ["true"], config.width)
    quantized_stats = (
        config.integers(values[0])
        for values in (stats.mean, np.sqrt(stats.variance), stats.low, stats.high)
    )
    return Grid.around(*quantized_stats, config.cell_bits)


def _build_approximation_file(
    df: DataFrame, grid: Grid, config: Clustering
) -> DataFrame:
    def encode(batch: pa.RecordBatch):
        vectors = config.integers(to_matrix(batch["features"]))
        yield to_record_batch(
            vec_id=batch["vec_id"],
            code=to_bytes(grid.encode(vectors)),
            vector=vectors.astype(np.int32),
        )

    return map_batches(df, encode, "vec_id long, code binary, vector array<int>")


def _init_centroids(encoded_df: DataFrame, config: Clustering) -> np.ndarray:
    sample_key = sha2(concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256)
    sorted_df = encoded_df.select(sample_key.alias("lot"), "vector").orderBy(
        asc_nulls_last("lot"), "vector"
    )
    sampled_vectors = [row.vector for row in sorted_df.limit(config.clusters).collect()]
    return np.array(sampled_vectors, np.int64).reshape(-1, config.width)


def assign(encoded_df: DataFrame, grid: Grid, centroids: np.ndarray) -> DataFrame:
    """Add ``candidates`` and ``cluster`` (the nearest candidate) to a DataFrame with ``code`` and ``vector`` columns."""
    spark = encoded_df.sparkSession
    chunk_size = max(1, BATCH_CELLS // max(1, *centroids.shape))
    broadcast_centroids = spark.sparkContext.broadcast(centroids)

    def find_candidates(codes: pa.Array) -> pa.Array:
        packed, chunks = from_bytes(codes), []
        for start in range(0, len(packed), chunk_size):
            is_candidate = grid.candidates(
                packed[start : start + chunk_size], broadcast_centroids.value
            )
            chunks.append(
                to_list_array(
                    np.nonzero(is_candidate)[1].astype(np.int32),
                    is_candidate.sum(axis=1),
                )
            )
        return pa.concat_arrays(chunks)

    def select_nearest(candidates: pa.Array, fetched: pa.Array) -> pa.Array:
        (row, cluster), is_fetched = flatten_with_parent_indices(
            candidates
        ), fetched.is_valid().to_numpy(zero_copy_only=False)
        vectors = to_matrix(fetched.drop_null(), broadcast_centroids.value.shape[1])
        vector_index = np.cumsum(is_fetched) - 1
        distances = np.zeros(len(row), np.int64)
        pairs_to_refine = np.flatnonzero(is_fetched[row])
        for pairs in (
            pairs_to_refine[start : start + chunk_size]
            for start in range(0, len(pairs_to_refine), chunk_size)
        ):
            distances[pairs] = np.square(
                vectors[vector_index[row[pairs]]]
                - broadcast_centroids.value[cluster[pairs]]
            ).sum(axis=1)
        order = np.lexsort((cluster, distances, row))
        return pa.array(cluster[order[np.diff(row[order], prepend=-1) > 0]])

    candidates_df = encoded_df.withColumn(
        "candidates", batch_function(spark, find_candidates, "array<int>")("code")
    )
    fetched = when(F.size("candidates") > 1, col("vector"))
    return candidates_df.withColumn(
        "cluster", batch_function(spark, select_nearest, "int")("candidates", fetched)
    )


def _update_centroids(assigned_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its assigned vectors, rounded down."""
    exploded_df = assigned_df.select(
        "cluster", posexplode("vector").alias("dimension", "value")
    )
    totals = (
        exploded_df.groupBy("cluster", "dimension")
        .agg(F.sum("value"), count("*"))
        .toArrow()
    )
    cluster, dimension, sums, counts = (column.to_numpy() for column in totals.columns)
    updated = centroids.copy()
    updated[cluster, dimension] = sums // counts
    return updated


def _squared_distance(left_col: str, right_col: str) -> Column:
    squares = zip_with(left_col, right_col, lambda a, b: (a - b) * (a - b))
    return aggregate(squares, lit(0).cast("long"), lambda acc, x: acc + x)


def _members(encoded_df: DataFrame, grid: Grid, centroids: np.ndarray) -> DataFrame:
    centroids_df = broadcast(
        create_small_dataframe(
            "cluster int, centroid array<long>", enumerate(centroids)
        )
    )
    metrics = _squared_distance("vector", "centroid").alias("distance"), F.size(
        "candidates"
    ).alias("candidates")
    return (
        assign(encoded_df, grid, centroids)
        .join(centroids_df, "cluster", "left")
        .select("vec_id", "cluster", *metrics)
    )


def cluster_embeddings(
    embeddings: DataFrame, config: Clustering = Clustering()
) -> ClusteringResult:
    """Run ``rounds`` k-means iterations, then assign each vector to its nearest final centroid."""
    valid_df = _filter_valid_embeddings(embeddings, config.width)
    grid = _fit_grid(valid_df, config)
    with Scratch(embeddings.sparkSession, "clustering") as scratch:
        encoded_df = scratch.table(_build_approximation_file(valid_df, grid, config))
        centroids = _init_centroids(encoded_df, config)
        for _ in range(config.rounds):
            centroids = _update_centroids(
                assign(encoded_df, grid, centroids), centroids
            )
        members = scratch.result(_members(encoded_df, grid, centroids))

    cluster_stats = (
        members.groupBy("cluster").agg(count("*"), try_sum("distance")).collect()
    )
    totals = {cluster: (size, inertia) for cluster, size, inertia in cluster_stats}
    centroid_rows = (
        (cluster_id, centroid, *totals.get(cluster_id, (0, 0)))
        for cluster_id, centroid in enumerate(centroids)
    )
    return ClusteringResult(
        members, create_small_dataframe(_CENTROID_SCHEMA, centroid_rows)
    )


def nearest_centroids(
    embeddings: DataFrame, centroids: DataFrame, config: Clustering = Clustering()
) -> DataFrame:
    """Return ``members`` rows for new vectors, using the fixed ``centroids`` and config of a previous clustering run.

    The grid is fitted to the new vectors, so the result is exact however far they are from the training data.
    """
    centroid_rows = (
        centroids.select("cluster", "centroid")
        .orderBy("cluster")
        .limit(config.clusters + 1)
        .collect()
    )
    shapes = [(cluster, len(centroid or ())) for cluster, centroid in centroid_rows]
    if not centroid_rows or shapes != [
        (cluster_id, config.width)
        for cluster_id in range(min(len(centroid_rows), config.clusters))
    ]:
        raise ValueError(
            f"expected 1 to {config.clusters} centroids of {config.width} components, numbered from 0"
        )
    valid_df = _filter_valid_embeddings(embeddings, config.width)
    grid = _fit_grid(valid_df, config)
    centroid_matrix = np.array([row.centroid for row in centroid_rows], np.int64)
    return _members(
        _build_approximation_file(valid_df, grid, config), grid, centroid_matrix
    )
