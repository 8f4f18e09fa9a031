"""Distances between feature vectors."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

from conclave.errors import InvalidData, require_choice

MINKOWSKI_POWERS = {
    "euclidean": 2.0,
    "manhattan": 1.0,
    "chebyshev": np.inf,
    "cosine": 2.0,
    "seuclidean": 2.0,
    "mahalanobis": 2.0,
}
COSINE_EPSILON = 1e-12
CELLS_PER_CALL = 32_768


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.where(denominators > 0, denominators, 1)


def canberra_terms(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _safe_divide(np.abs(a - b), np.abs(a) + np.abs(b))


def canberra(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the sum of relative differences, so that small features contribute as much as large ones."""
    return canberra_terms(a, b).sum(axis=-1)


def braycurtis(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _safe_divide(
        np.abs(a - b).sum(axis=-1), (np.abs(a) + np.abs(b)).sum(axis=-1)
    )


def _pairwise_canberra(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute pairwise ``canberra`` distances one feature at a time, to avoid allocating a pairs-by-features array."""
    result, diffs, magnitudes = np.zeros(
        (3, len(rows), len(columns)), np.result_type(rows, columns, np.float32)
    )
    for left, right, may_divide_by_zero in zip(
        rows.T, columns.T, ~(rows.all(axis=0) | columns.all(axis=0))
    ):
        np.abs(np.subtract(left[:, None], right, out=diffs), out=diffs)
        np.add(np.abs(left)[:, None], np.abs(right), out=magnitudes)
        result += (
            _safe_divide(diffs, magnitudes)
            if may_divide_by_zero
            else np.divide(diffs, magnitudes, out=diffs)
        )
    return result


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).mean(axis=-1)


def jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _safe_divide(
        ((a != 0) ^ (b != 0)).sum(axis=-1), ((a != 0) | (b != 0)).sum(axis=-1)
    )


def least_braycurtis(queries: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Return a Bray-Curtis lower bound: a row's L1 norm exceeds the query's by at most their Manhattan distance."""
    return _safe_divide(gaps, 2 * np.abs(queries).sum(axis=1, keepdims=True) + gaps)


@dataclass(frozen=True)
class LowerBound:
    """A cheap lower bound on a distance that is expensive or violates the triangle inequality.

    ``guide`` is a parameter-free metric that satisfies the inequality. ``function(queries, gaps)`` takes query points as
    rows, and a row of guide distances for each. It returns a lower bound on the true distance for each guide distance,
    and must be non-decreasing in ``gaps``. If it is omitted, the guide distance itself is the bound.

    A search uses the bound to prune cells and rows, and computes exact distances only for the rest (Seidl and Kriegel 1998).
    """

    guide: "Metric | str" = "euclidean"
    function: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None


# Distances not induced by a norm, as (function, whether the triangle inequality holds, lower bound if it does not).
DISTANCE_FUNCTIONS = {
    "canberra": (canberra, True),
    "braycurtis": (braycurtis, False, LowerBound("manhattan", least_braycurtis)),
    "hamming": (hamming, True),
    "jaccard": (jaccard, True),
}
METRIC_PARAMETERS = {
    "minkowski": "weights",
    "seuclidean": "variances",
    "mahalanobis": "covariance",
}


@dataclass(frozen=True)
class Metric:
    """A built-in or user-defined distance metric.

    ``minkowski`` takes a power ``p`` and optional per-feature ``weights``. ``seuclidean`` requires the
    features' ``variances``, and ``mahalanobis`` their ``covariance`` matrix.

    ``function(a, b)`` takes two broadcast-compatible NumPy arrays and returns the distances
    along their last axis. Set ``triangle`` if it is symmetric and satisfies the triangle inequality, or provide a
    ``lower_bound``. A search on a large table needs one of the two to prune regions far from a query.
    """

    name: str = "euclidean"
    p: float = 2.0
    function: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    triangle: bool = False
    lower_bound: LowerBound | None = field(default=None, kw_only=True)
    weights: tuple[float, ...] | None = field(default=None, kw_only=True)
    variances: tuple[float, ...] | None = field(default=None, kw_only=True)
    covariance: tuple[tuple[float, ...], ...] | None = field(default=None, kw_only=True)

    def __post_init__(self):
        if self.function is None:
            require_choice(
                "metric",
                self.name,
                [*MINKOWSKI_POWERS, "minkowski", *DISTANCE_FUNCTIONS],
            )
            for setting, value in zip(
                ("function", "triangle", "lower_bound"),
                DISTANCE_FUNCTIONS.get(self.name, ()),
            ):
                object.__setattr__(self, setting, value)
        if not self.p >= 1:
            raise ValueError(f"the Minkowski power must be at least 1, got {self.p}")
        for name, parameter in METRIC_PARAMETERS.items():
            if (values := getattr(self, parameter)) is not None and name != self.name:
                raise ValueError(f"only the {name} distance takes {parameter}")
            if values is None and name == self.name != "minkowski":
                raise ValueError(f"the {name} distance needs {parameter}")
            if values is not None:
                items = np.asarray(values, float).tolist()
                object.__setattr__(
                    self,
                    parameter,
                    tuple(map(tuple, items) if np.ndim(values) > 1 else items),
                )
        self.check_width(None)
        if self.lower_bound:
            guide = self.guide
            if (
                not (self.function and guide.prunable)
                or guide.name == "cosine"
                or guide._stretch is not None
            ):
                raise ValueError(
                    "a lower bound is for a distance function, and its guide must be a plain metric"
                )

    @cached_property
    def _stretch(self) -> np.ndarray | None:
        """Per-feature scale factors, or a whitening matrix, that reduce the metric to its unweighted form."""
        raw_values = getattr(self, METRIC_PARAMETERS.get(self.name, "weights"))
        if raw_values is None:
            return None
        values = np.array(raw_values)
        if (
            values.shape != (len(values),) * (1 + (self.name == "mahalanobis"))
            or not np.isfinite(values).all()
        ):
            raise ValueError(
                f"{METRIC_PARAMETERS[self.name]} must be finite, with an entry per feature along each axis"
            )
        if self.name == "minkowski":
            if values.min() < 0:
                raise ValueError("weights must not be negative")
            return np.where(values > 0, values ** (1 / self.p), 0.0)
        variances = values if self.name == "seuclidean" else values.diagonal()
        if variances.min() <= 0:
            raise ValueError("a feature without variance makes the covariance singular")
        if self.name == "seuclidean":
            return variances**-0.5
        # Use the correlation matrix so that the singularity check is independent of feature scale.
        correlations = values / np.sqrt(np.outer(variances, variances))
        eigenvalues, eigenvectors = np.linalg.eigh(correlations)
        if eigenvalues[0] <= 1e-12 * eigenvalues[-1] or not np.allclose(
            correlations, correlations.T
        ):
            raise ValueError(
                "the covariance matrix is singular, indefinite or not symmetric"
            )
        return eigenvectors / np.sqrt(np.outer(variances, eigenvalues))

    def check_width(self, width: int | None) -> None:
        if self._stretch is not None and width not in (None, len(self._stretch)):
            raise InvalidData(
                f"the distance has parameters for {len(self._stretch)} features, not {width}"
            )

    @classmethod
    def of(cls, metric: "Metric | str | Callable") -> "Metric":
        if isinstance(metric, Metric):
            return metric
        return cls("custom", function=metric) if callable(metric) else cls(metric)

    @property
    def power(self) -> float | None:
        return None if self.function else MINKOWSKI_POWERS.get(self.name, self.p)

    @property
    def prunable(self) -> bool:
        return self.triangle or self.function is None

    @property
    def guide(self) -> "Metric":
        """The metric used to partition rows into cells."""
        return Metric.of(self.lower_bound.guide) if self.lower_bound else self

    def at_least(self, queries: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Return a lower bound on the true distance from each query, given guide distances of at least ``gaps``."""
        if self.lower_bound and self.lower_bound.function:
            return self.lower_bound.function(queries, np.maximum(gaps, 0))
        return gaps

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """Transform vectors for ``span``: scale them by any metric parameters, or L2-normalize them for cosine."""
        if self._stretch is not None and self._stretch.ndim == 1:
            return vectors * self._stretch
        if self._stretch is not None:
            # Unlike a matrix product, rounding here is independent of row position, so duplicate rows stay identical.
            return sum(
                values[:, None] * weights
                for values, weights in zip(vectors.T, self._stretch)
            )
        if self.name != "cosine":
            return vectors
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        if not max_abs.all():
            raise InvalidData("a vector of zeros has no cosine distance")
        return (
            vectors / max_abs / np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
        )

    def span(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the distance between embedded points, computed from differences so that equal points give exactly 0."""
        if self.function:
            return self.function(a, b)
        diffs = a - b
        if self.power == 2:
            return np.sqrt(np.square(diffs, out=diffs).sum(axis=-1))
        return np.linalg.norm(diffs, self.power, axis=-1)

    def distance(self, span: np.ndarray) -> np.ndarray:
        """Convert a distance between embedded points to this metric's distance."""
        if self.name != "cosine":
            return span
        distance = span * span / 2
        return np.where(distance < COSINE_EPSILON, 0.0, distance)

    def reach(self, span: np.ndarray) -> np.ndarray:
        """Return the search radius that covers all ties with ``span``, allowing for floating-point error."""
        min_radius = np.sqrt(2 * COSINE_EPSILON) if self.name == "cosine" else 0.0
        return np.maximum(span, min_radius) * (1 + 1e-9)

    def spans(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the pairwise distance matrix for two small sets of embedded points, in the input precision."""
        rows, columns = np.asfortranarray(rows), np.asfortranarray(columns)
        if self.function is braycurtis:
            magnitudes = np.abs(rows).sum(axis=1)[:, None] + np.abs(columns).sum(axis=1)
            return _safe_divide(Metric("manhattan").spans(rows, columns), magnitudes)
        if self.function is canberra:
            return _pairwise_canberra(rows, columns)
        if self.function:
            batches = np.array_split(
                rows[:, None, :],
                min(len(rows), len(rows) * columns.size // CELLS_PER_CALL + 1),
            )
            return np.vstack(
                [self.function(columns[None], batch) for batch in batches], dtype=float
            )
        result, diffs = np.zeros((2, len(rows), len(columns)), rows.dtype)
        combine = np.maximum if self.power == np.inf else np.add
        for left, right in zip(rows.T, columns.T):
            np.abs(np.subtract(left[:, None], right, out=diffs), out=diffs)
            combine(
                result,
                diffs if self.power in (1, np.inf) else diffs**self.power,
                out=result,
            )
        return result if self.power == np.inf else result ** (1 / self.power)
