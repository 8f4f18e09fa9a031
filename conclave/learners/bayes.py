"""Naive Bayes, fitted with an aggregation grouped by sample and class."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, transform

from conclave.errors import FitError, require_choice
from conclave.functions.arrays import array_literal_sql
from conclave.learners.base import Learner
from conclave.learners.panel import CompactPanel, Outputs, outputs_from_log_scores
from conclave.learners.training import Sample, TrainingSet, distinct
from conclave.operators.moments import Moments, summarize
from conclave.operators.scaling import SHIFTS, FeatureView

CONSTANT_FEATURE_STD = 1e-6
MIN_ALPHA = 1e-10
MAX_DISTANCE = 1e150


@dataclass(eq=False)
class GaussianMember:
    view: FeatureView
    log_prior: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def predict(self, features: np.ndarray) -> Outputs:
        seen = np.isfinite(self.log_prior)
        with np.errstate(over="ignore"):
            dists = (self.view(features) - self.mean[seen, None]) / self.deviation[
                seen, None
            ]
        np.square(np.clip(dists, -MAX_DISTANCE, MAX_DISTANCE, out=dists), out=dists)
        # Subtract the penalty common to all classes. It cancels out anyway, but summing it first would
        # lose the precision of the other features' terms.
        dists -= dists.min(axis=0)
        scores = np.full((len(features), len(seen)), -np.inf)
        scores[:, seen] = (
            self.log_prior[seen]
            - np.log(self.deviation[seen]).sum(axis=1)
            - dists.sum(axis=2).T / 2
        )
        return outputs_from_log_scores(scores)

    def tightness(self) -> np.ndarray:
        """Return the prior-weighted sum of inverse standard deviations for each feature.

        High values indicate low within-class variance.
        """
        return np.exp(self.log_prior) @ (1 / (self.deviation + CONSTANT_FEATURE_STD))


@dataclass(eq=False)
class CountMember:
    """A multinomial model, or a Bernoulli model if ``log_absence`` is set."""

    view: FeatureView
    log_prior: np.ndarray
    log_rate: np.ndarray
    log_absence: np.ndarray | None = None

    def predict(self, features: np.ndarray) -> Outputs:
        values = self.view(features)[:, None, :]
        if self.log_absence is None:
            log_likelihoods = np.clip(values, 0, MAX_DISTANCE) * self.log_rate
        else:
            log_likelihoods = np.where(values > 0, self.log_rate, self.log_absence)
        return outputs_from_log_scores(self.log_prior + log_likelihoods.sum(axis=2))


@dataclass(eq=False)
class BayesPanel(CompactPanel):
    outputs = ("choice", "probabilities", "log_probabilities")


@dataclass(eq=False)
class NaiveBayes(Learner):
    """Gaussian, multinomial or Bernoulli naive Bayes.

    ``var_smoothing``  Gaussian: fraction of the largest unweighted feature variance added to every variance.
                       If a variance is still 0, a standard deviation of 1e-6 is used.
    ``alpha``          multinomial and Bernoulli: additive (Laplace) smoothing parameter
    ``fit_prior``      use weighted class frequencies as priors; otherwise use uniform priors
    ``shift``          multinomial: how to shift features to be non-negative, ``global`` or ``feature``;
                       if unset, negative features raise ``FitError``
    """

    variant: str = "gaussian"
    var_smoothing: float = 0.0
    alpha: float = 1.0
    fit_prior: bool = True
    standardize: bool = False
    shift: str | None = None

    iterative = False

    def check_settings(self):
        require_choice(
            "variant", self.variant, ("gaussian", "multinomial", "bernoulli")
        )
        require_choice(
            "shift", self.shift, SHIFTS if self.variant == "multinomial" else (None,)
        )
        if self.alpha < 0 or self.var_smoothing < 0:
            raise ValueError("alpha and var_smoothing must not be negative")

    def fit_samples(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> BayesPanel:
        views = training.views(samples, self.standardize, self.shift)
        fit = self._fit_gaussian if self.variant == "gaussian" else self._fit_counts
        members = list(fit(training, samples, views))
        if not self.fit_prior:
            for member, counts in zip(members, training.class_counts(samples)):
                member.log_prior = _log_proportions(counts > 0)
        return BayesPanel(training.width, members)

    def fits_in_task(self, feature_count: int, class_count: int) -> bool:
        return self.variant == "gaussian"

    def fit_arrays(self, features, target, weights, classes) -> BayesPanel:
        unweighted, weighted = (
            Moments.of(features, target, len(classes), weight)
            for weight in (1.0, weights)
        )
        member = self._gaussian_member(
            FeatureView.fitted(unweighted.pooled(), self.standardize),
            unweighted,
            weighted,
        )
        if not self.fit_prior:
            member.log_prior = _log_proportions(unweighted.weight[:, 0] > 0)
        return BayesPanel(features.shape[1], [member])

    def _fit_gaussian(self, training, samples, views):
        unweighted = weighted = training.moments(samples)
        if any(sample.mass != Sample(sample.scope).mass for sample in samples):
            # Center on the unweighted class means so that sums stay numerically stable for any feature offset.
            class_means = {
                sample.scope: moments.mean
                for sample, moments in zip(samples, unweighted)
            }
            centered = {
                scope: _center_by_class(means) for scope, means in class_means.items()
            }
            summaries = _summarize_samples(
                training, samples, centered, ["mean", "normL2", "min", "max"]
            )
            weighted = [
                _uncenter_moments(class_means[s.scope], *stats)
                for s, stats in zip(samples, summaries)
            ]
        return map(self._gaussian_member, views, unweighted, weighted)

    def _gaussian_member(
        self, view: FeatureView, unweighted: Moments, weighted: Moments
    ) -> GaussianMember:
        feature_indices = view.columns
        squared_scale = np.square(view.scale)
        smoothing = (
            self.var_smoothing
            * (unweighted.pooled().variance[feature_indices] / squared_scale).max()
        )
        variance = weighted.variance[:, feature_indices] / squared_scale + smoothing
        std = np.where(variance > 0, np.sqrt(variance), CONSTANT_FEATURE_STD)
        return GaussianMember(
            view, _log_proportions(weighted.weight[:, 0]), view(weighted.mean), std
        )

    def _fit_counts(self, training, samples, views):
        scope_samples = [
            Sample(scope) for scope in dict.fromkeys(sample.scope for sample in samples)
        ]
        scope_views = training.views(scope_samples, self.standardize, self.shift)
        vectors = {
            sample.scope: view.column()
            for sample, view in zip(scope_samples, scope_views)
        }
        if self.variant == "bernoulli":
            vectors = {
                scope: transform(col, lambda x: (x > 0).cast("double"))
                for scope, col in vectors.items()
            }
        alpha = max(self.alpha, MIN_ALPHA)
        for view, stats in zip(
            views, _summarize_samples(training, samples, vectors, ["normL1", "min"])
        ):
            weight, counts, min_values = stats[:, :, view.columns]
            if min_values.min() < 0:
                raise FitError(
                    "multinomial naive Bayes takes no negative features; set shift to lift them"
                )
            if self.variant == "bernoulli":
                rates = (np.stack([counts, np.maximum(weight - counts, 0)]) + alpha) / (
                    weight + 2 * alpha
                )
            else:
                rates = [(counts + alpha) / (counts + alpha).sum(axis=1, keepdims=True)]
            yield CountMember(view, _log_proportions(weight[:, 0]), *np.log(rates))


def _summarize_samples(
    training: TrainingSet, samples, vectors: dict[str, Column], metrics
) -> np.ndarray:
    """Run ``summarize`` for each sample on its scope's vector column. Equivalent samples are computed only once."""
    col_names = {scope: f"_values{index}" for index, scope in enumerate(vectors)}
    df = training.rows.withColumns(
        {col_names[scope]: vector for scope, vector in vectors.items()}
    )
    unique_inputs, positions = distinct(
        [(col_names[sample.scope], sample.mass) for sample in samples]
    )
    return summarize(
        df, unique_inputs, metrics, training.width, "target", training.class_count
    )[positions]


def _center_by_class(means: np.ndarray) -> Column:
    return expr(
        f"zip_with(features, {array_literal_sql(means, 'array<array<double>>')}[target], (x, c) -> x - c)"
    )


def _uncenter_moments(center, weight, mean, l2_norm, min_values, max_values) -> Moments:
    variance = np.square(l2_norm) / np.where(weight > 0, weight, 1) - np.square(mean)
    return Moments(
        weight, center + mean, variance, center + min_values, center + max_values
    )


def _log_proportions(weights: np.ndarray) -> np.ndarray:
    if not weights.sum() > 0:
        raise FitError("no row has a positive weight")
    with np.errstate(divide="ignore"):
        return np.log(weights / weights.sum())
