"""Feature scaling and shifting based on training set statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, transform, when

from conclave.errors import InvalidData, require_choice
from conclave.functions.arrays import array_literal
from conclave.operators.moments import Moments, measure

SHIFTS = (None, "global", "feature")
SHIFT_MARGIN = 1e-8


@dataclass(eq=False)
class FeatureView:
    """A per-model transform that selects and standardizes features and, if ``floor`` is set, makes them non-negative."""

    columns: np.ndarray
    offset: np.ndarray
    scale: np.ndarray
    floor: np.ndarray | None = None

    @classmethod
    def unscaled(cls, width: int) -> "FeatureView":
        return cls(np.arange(width), np.zeros(width), np.ones(width))

    @classmethod
    def fitted(
        cls, pooled_stats: Moments, standardize: bool, shift: str | None = None
    ) -> "FeatureView":
        """Build a view from the pooled statistics of the training set.

        A shift applies only if a training value is negative after scaling. It subtracts either the
        overall minimum (``global``) or each feature's own minimum (``feature``).
        """
        require_choice("shift", shift, SHIFTS)
        view = cls.unscaled(len(pooled_stats.mean))
        if standardize:
            view.offset, view.scale = pooled_stats.mean, pooled_stats.deviation(
                if_constant=1.0
            )
        scaled_min = (pooled_stats.low - view.offset) / view.scale
        if shift and scaled_min.min() < 0:
            view.floor = (
                scaled_min
                if shift == "feature"
                else np.full_like(scaled_min, scaled_min.min())
            )
        return view

    def only(self, columns: Sequence[int] | None) -> "FeatureView":
        if columns is None:
            return self
        indices = list(columns)
        floor = None if self.floor is None else self.floor[indices]
        return FeatureView(
            self.columns[indices], self.offset[indices], self.scale[indices], floor
        )

    def __call__(
        self, features: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        selected = (
            features.take(self.columns, axis=1)
            if rows is None
            else features[np.ix_(rows, self.columns)]
        )
        values = (selected - self.offset) / self.scale
        return (
            values
            if self.floor is None
            else np.maximum(values - self.floor + SHIFT_MARGIN, 0.0)
        )

    def column(self, features: str = "features") -> Column:
        """Return a Spark expression that applies this transform to an array column."""
        is_unscaled = (
            self.floor is None and not self.offset.any() and np.all(self.scale == 1)
        )
        if is_unscaled and np.array_equal(self.columns, range(len(self.columns))):
            return F.slice(features, 1, len(self.columns))

        def scale_feature(source_index, i):
            value = (
                col(features)[source_index] - array_literal(self.offset)[i]
            ) / array_literal(self.scale)[i]
            if self.floor is None:
                return value
            return greatest(
                value - array_literal(self.floor)[i] + SHIFT_MARGIN, lit(0.0)
            )

        # Reference the column twice so the optimizer does not inline it and rebuild the array for every element.
        return when(
            col(features).isNotNull(),
            transform(array_literal(self.columns, "array<int>"), scale_feature),
        )


def compute_feature_statistics(rows: DataFrame, width: int) -> Moments:
    """Compute the mean, variance and range of each feature over valid rows."""
    pooled_stats = measure(rows, ["true"], width)[0].pooled()
    if not pooled_stats.weight.any():
        raise InvalidData("there are no rows to take statistics from")
    return pooled_stats


def fit_standardizer(rows: DataFrame, width: int) -> FeatureView:
    """Fit a view that scales to zero mean and unit population standard deviation. Constant features are only centered."""
    return FeatureView.fitted(compute_feature_statistics(rows, width), standardize=True)
