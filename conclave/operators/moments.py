"""Per-class, per-feature statistics for multiple row subsets, computed in a single Spark aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from conclave.runtime.tasks import map_batches, to_matrix, to_record_batch


@dataclass(eq=False)
class Moments:
    """Summary statistics as arrays of shape (classes, features). An empty class has weight, mean and variance 0."""

    weight: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __post_init__(self):
        # Use a constant feature's exact value as its mean to avoid accumulated rounding error.
        is_constant = self.low == self.high
        self.mean = np.where(is_constant, self.low, self.mean)
        self.variance = np.where(is_constant, 0.0, np.maximum(self.variance, 0.0))

    @classmethod
    def of(
        cls, features: np.ndarray, target: np.ndarray, class_count: int, weights=1.0
    ) -> "Moments":
        """Compute the statistics from in-memory arrays within a single task."""
        stats = np.zeros((5, class_count, features.shape[1]))
        weights = np.broadcast_to(weights, len(target))
        for index in np.unique(target[weights > 0]):
            mask = (target == index) & (weights > 0)
            rows, row_weights = features[mask], weights[mask]
            mean = np.average(rows, axis=0, weights=row_weights)
            variance = np.average(np.square(rows - mean), axis=0, weights=row_weights)
            stats[0, index], stats[1:, index] = row_weights.sum(), (
                mean,
                variance,
                rows.min(axis=0),
                rows.max(axis=0),
            )
        return cls(*stats)

    def pooled(self) -> "Moments":
        """Combine the statistics of all classes into arrays with one value per feature."""
        weight = self.weight.sum(axis=0)
        has_rows = self.weight > 0
        proportions = self.weight / np.where(weight > 0, weight, 1)
        mean = (proportions * self.mean).sum(axis=0)
        variance = (proportions * (self.variance + np.square(self.mean - mean))).sum(
            axis=0
        )
        low = self.low.min(0, where=has_rows, initial=np.inf)
        high = self.high.max(0, where=has_rows, initial=-np.inf)
        return Moments(weight, mean, variance, low, high)

    def deviation(self, if_constant: float) -> np.ndarray:
        """Return the population standard deviation, or ``if_constant`` where the variance is 0."""
        return np.where(self.variance > 0, np.sqrt(self.variance), if_constant)


@cache
def _build_aggregates(*metrics: str) -> list[Column]:
    summary = Summarizer.metrics(*metrics).summary(
        col("entry.vector"), col("entry.weight")
    )
    return [
        F.sum("entry.weight"),
        *(vector_to_array(summary[metric]).alias(metric) for metric in metrics),
    ]


def summarize(
    df: DataFrame,
    subsets: Sequence[tuple[str, str]],
    metrics: Sequence[str],
    width: int,
    target="0",
    class_count=1,
) -> np.ndarray:
    """Compute weighted per-class vector statistics for multiple row subsets in one pass.

    Each subset is given as an array column name and a SQL weight expression, and contains the rows with positive
    weight. The result has shape (subsets, 1 + metrics, classes, features), with the total weight as the first metric.
    """
    vector_cols = {name: f"_vector{i}" for i, name in enumerate(dict(subsets))}
    entries = ", ".join(
        f"({vector_cols[name]} AS vector, double({weight}) AS weight)"
        for name, weight in subsets
    )
    df = df.withColumns(
        {vector_col: array_to_vector(name) for name, vector_col in vector_cols.items()}
    )
    exploded_df = df.selectExpr(
        f"{target} AS target", f"posexplode(array({entries})) AS (part, entry)"
    )
    table = (
        exploded_df.filter("entry.weight > 0")
        .groupBy("part", "target")
        .agg(*_build_aggregates(*metrics))
        .toArrow()
    )

    result = np.zeros((len(subsets), 1 + len(metrics), class_count, width))
    for i, column in enumerate(table.columns[2:]):
        values = to_matrix(column, width) if i else column.to_numpy()[:, None]
        result[table["part"].to_numpy(), i, table["target"].to_numpy()] = values
    return result


def measure(
    df: DataFrame, predicates: Sequence[str], width: int, target="0", class_count=1
) -> list[Moments]:
    """Compute unweighted statistics for the rows matching each SQL predicate."""
    subsets = [("features", f"int({predicate})") for predicate in predicates]
    stats = summarize(
        df, subsets, ["mean", "variance", "min", "max"], width, target, class_count
    )
    # Convert MLlib's sample variance (n - 1 denominator) to population variance.
    stats[:, 2] *= 1 - 1 / np.maximum(stats[:, 0], 1)
    return [Moments(*subset_stats) for subset_stats in stats]


def covariance_matrix(df: DataFrame, width: int) -> np.ndarray:
    """Compute the population covariance matrix of ``features`` in two passes: means, then centered products."""
    (moments,) = measure(df, ["true"], width)

    def compute_products(batch):
        centered = to_matrix(batch["features"], width) - moments.mean
        yield to_record_batch(
            cell=np.arange(width * width), product=(centered.T @ centered).ravel()
        )

    partial_sums = map_batches(
        df.select("features"), compute_products, "cell bigint, product double"
    )
    sums = partial_sums.groupBy("cell").sum("product").toArrow()
    flat_sums = np.bincount(
        sums["cell"].to_numpy(), sums.column(1).to_numpy(), width * width
    )
    return flat_sums.reshape(width, width) / np.maximum(moments.weight, 1)
