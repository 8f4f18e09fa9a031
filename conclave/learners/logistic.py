"""Logistic regression: binomial, multinomial and one-vs-rest."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from conclave.errors import FitError, require_choice, require_positive, warn_unconverged
from conclave.functions.arrays import array_literal
from conclave.learners.base import Learner
from conclave.learners.newton import (
    Arrays,
    LogisticProblem,
    Optimum,
    maximize_likelihood,
)
from conclave.learners.panel import CompactPanel, Outputs, outputs_from_log_scores
from conclave.learners.training import Sample, TrainingSet
from conclave.operators.labels import Classes, ClassWeight
from conclave.operators.moments import Moments
from conclave.operators.scaling import FeatureView
from conclave.runtime.workspace import run_concurrently

MAX_NEWTON_COEFFICIENTS = 2500


@dataclass(eq=False)
class LogisticMember:
    """A fitted model with one coefficient row per class. Binary models have a single row, for the second class."""

    view: FeatureView
    known: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray
    against_rest: bool
    objective: float
    iterations: int
    converged: bool = True

    def predict(self, features: np.ndarray) -> Outputs:
        # Unlike a matrix product, ``einsum`` gives the same rounding regardless of a row's position in the batch.
        scores = decisions = (
            np.einsum("ij,kj->ik", self.view(features), self.coefficients)
            + self.intercepts
        )
        if len(self.known) == 2:
            scores = np.column_stack([np.zeros(len(features)), decisions])
        elif self.against_rest:
            scores = -np.logaddexp(0, -decisions)
        return outputs_from_log_scores(np.where(self.known, scores, -np.inf)) | {
            "decisions": decisions
        }


@dataclass(eq=False)
class LogisticPanel(CompactPanel):
    outputs = ("choice", "probabilities", "log_probabilities", "decisions")

    def feature_weights(self) -> np.ndarray:
        """Return absolute coefficients, averaged over classes and summed over duplicates of each feature."""
        magnitudes = (
            (member.view.columns, np.abs(member.coefficients).mean(axis=0))
            for member in self.members
        )
        return np.array(
            [
                np.bincount(columns, magnitude, self.width)
                for columns, magnitude in magnitudes
            ]
        )


@dataclass(eq=False)
class LogisticRegression(Learner):
    """Minimises ``c`` times the summed weighted log loss plus a penalty; intercepts are not penalised.

    ``penalty``      ``l2`` (half the squared coefficients), ``l1``, ``elasticnet`` (mixed by ``l1_ratio``)
                     or ``none``
    ``multi_class``  ``multinomial``, or ``ovr`` for a one-vs-rest model per class
    ``solver``       ``newton`` shares about ten passes among all folds and members. ``lbfgs`` uses MLlib, for models
                     above ``MAX_NEWTON_COEFFICIENTS``, whose Hessian is too large. ``auto`` chooses by that limit.
    ``tol``          stop once a step's expected (``newton``) or actual (``lbfgs``) relative improvement is below this
    ``max_iter``     iteration limit. A fit stopped by it emits a warning, and its member is not marked ``converged``.
    """

    c: float = 1.0
    penalty: str = "l2"
    l1_ratio: float = 0.5
    multi_class: str = "multinomial"
    fit_intercept: bool = True
    class_weight: ClassWeight = None
    standardize: bool = False
    solver: str = "auto"
    tol: float = 1e-9
    max_iter: int = 1000

    def check_settings(self):
        require_choice("penalty", self.penalty, ("l2", "l1", "elasticnet", "none"))
        require_choice("multi_class", self.multi_class, ("multinomial", "ovr"))
        require_choice("solver", self.solver, ("auto", "newton", "lbfgs"))
        require_positive(c=self.c, tol=self.tol, max_iter=self.max_iter)
        if not 0 <= self.l1_ratio <= 1:
            raise ValueError(f"l1_ratio must lie from 0 to 1, got {self.l1_ratio}")

    @property
    def _mix(self) -> tuple[float, float]:
        """The weights of the L2 and L1 penalties."""
        elastic = (1 - self.l1_ratio, self.l1_ratio)
        return {
            "l2": (1.0, 0.0),
            "l1": (0.0, 1.0),
            "elasticnet": elastic,
            "none": (0.0, 0.0),
        }[self.penalty]

    def fit_samples(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> LogisticPanel:
        rows, weight_indices = training.weighted(samples)
        views = training.views(samples, self.standardize)
        counts = training.class_counts(samples)
        problems = [
            self._problems(training.classes, *args)
            for args in zip(views, weight_indices, counts)
        ]
        all_problems = [problem for group in problems for problem in group]
        if self._takes_newton(
            max((np.prod(problem.shape) for problem in all_problems), default=0)
        ):
            problem_samples = [
                sample for sample, group in zip(samples, problems) for _ in group
            ]
            optima = self._by_newton(
                rows, all_problems, training.views(problem_samples, standardize=True)
            )
        else:
            optima = run_concurrently(
                training.spark,
                lambda problem: self._by_mllib(rows, problem),
                all_problems,
            )
        return self._panel(training.width, views, counts, problems, optima)

    def fits_in_task(self, width: int, class_count: int) -> bool:
        return (
            self.solver != "lbfgs"
            and class_count * (width + 1) <= MAX_NEWTON_COEFFICIENTS
        )

    def fit_arrays(self, features, target, weights, classes: Classes) -> LogisticPanel:
        moments = Moments.of(features, target, len(classes)).pooled()
        counts = np.bincount(target, None, len(classes))
        view, standardized = (
            FeatureView.fitted(moments, standardize)
            for standardize in (self.standardize, True)
        )
        problems = self._problems(classes, view, 0, counts)
        optima = self._by_newton(
            (features, target, weights[:, None]),
            problems,
            [standardized] * len(problems),
        )
        return self._panel(features.shape[1], [view], [counts], [problems], optima)

    def _takes_newton(self, coefficient_count: int) -> bool:
        if self.solver == "newton" and coefficient_count > MAX_NEWTON_COEFFICIENTS:
            raise FitError(
                f"the model has over {MAX_NEWTON_COEFFICIENTS} coefficients; use solver='auto'"
            )
        return self.solver != "lbfgs" and coefficient_count <= MAX_NEWTON_COEFFICIENTS

    def _panel(
        self, width: int, views, counts, problems, optima: list[Optimum]
    ) -> LogisticPanel:
        optima_iter = iter(optima)
        members = [
            _build_member(
                view,
                count > 0,
                [next(optima_iter) for _ in group],
                sparse=self._mix[1] > 0,
            )
            for view, count, group in zip(views, counts, problems)
        ]
        warn_unconverged(
            "logistic regressions", [member.converged for member in members]
        )
        return LogisticPanel(width, members)

    def _problems(
        self, classes: Classes, view: FeatureView, weight_index: int, counts: np.ndarray
    ) -> list[LogisticProblem]:
        indicators = np.eye(len(counts))[:, counts > 0]
        n_present = indicators.shape[1]
        if not n_present:
            raise FitError("a sample has no rows")
        if n_present <= 2:
            targets = [indicators[:, 1:]] * (n_present - 1)
        else:
            targets = (
                np.hsplit(indicators, n_present)
                if self.multi_class == "ovr"
                else [indicators]
            )
        weights = self.c * classes.weights(self.class_weight, counts)
        ridge, lasso = (np.full(len(view.columns), factor) for factor in self._mix)
        return [
            LogisticProblem(view, weight_index, target, weights, ridge, lasso)
            for target in targets
        ]

    def _by_newton(
        self, rows: DataFrame | Arrays, problems, standardized: Sequence[FeatureView]
    ) -> list[Optimum]:
        """Solve on standardized features regardless of the model's own scaling, rescaling the penalty to match."""
        scaled_problems = []
        for problem, view in zip(problems, standardized):
            view = (
                view
                if self.fit_intercept
                else replace(view, offset=problem.view.offset)
            )
            ratio = problem.view.scale / view.scale
            scaled_problems.append(
                replace(
                    problem,
                    view=view,
                    ridge=problem.ridge * ratio**2,
                    lasso=problem.lasso * ratio,
                )
            )
        optima = maximize_likelihood(
            rows, scaled_problems, self.fit_intercept, self.tol, self.max_iter
        )
        for original, scaled, optimum in zip(problems, scaled_problems, optima):
            raw_coefficients = optimum.coefficients / scaled.view.scale
            optimum.intercepts = optimum.intercepts + raw_coefficients @ (
                original.view.offset - scaled.view.offset
            )
            optimum.coefficients = raw_coefficients * original.view.scale
        return optima

    def _by_mllib(self, rows: DataFrame, problem: LogisticProblem) -> Optimum:
        is_binomial = problem.shape[0] == 1
        labels = (
            problem.targets[:, 0] if is_binomial else problem.targets.argmax(axis=1)
        )
        train_df = rows.select(
            array_to_vector(problem.view.column()).alias("features"),
            array_literal(labels)[col("target")].alias("label"),
            (
                col("masses")[problem.mass]
                * array_literal(problem.class_weights)[col("target")]
            ).alias("weight"),
        ).filter("weight > 0")
        # MLlib uses the weighted mean loss, so divide the penalty by the total weight.
        total_weight = train_df.agg(F.sum("weight")).first()[0]
        model = classification.LogisticRegression(
            family="binomial" if is_binomial else "multinomial",
            regParam=sum(self._mix) / total_weight,
            elasticNetParam=self._mix[1],
            fitIntercept=self.fit_intercept,
            standardization=False,
            weightCol="weight",
            maxIter=self.max_iter,
            tol=self.tol,
        ).fit(train_df)
        objective = model.summary.objectiveHistory[-1] * total_weight
        iterations = model.summary.totalIterations
        params = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        return Optimum(*params, objective, iterations, iterations < self.max_iter)


def _build_member(
    view: FeatureView, class_mask: np.ndarray, optima: list[Optimum], sparse: bool
) -> LogisticMember:
    """Build a member by expanding a sample's solutions to all classes, including those absent from the sample."""
    params = np.zeros((len(class_mask), len(view.columns) + 1))
    if optima:
        fitted = np.vstack(
            [
                np.column_stack([optimum.coefficients, optimum.intercepts])
                for optimum in optima
            ]
        )
        if len(optima) == 1 and len(fitted) > 1:
            # Centring across classes preserves probabilities but not sparsity, so sparse models centre only intercepts.
            center_cols = slice(-1, None) if sparse else slice(None)
            fitted[:, center_cols] -= fitted[:, center_cols].mean(axis=0)
        params[class_mask] = (
            fitted if len(fitted) > 1 else np.vstack([-fitted, fitted]) / 2
        )
    if len(class_mask) == 2:
        params = params[1:] - params[:1]
    objective = sum(o.objective for o in optima)
    iterations = max((o.iterations for o in optima), default=0)
    coefficients = params[:, :-1].copy()
    intercepts = params[:, -1].copy()
    fit_summary = (
        float(objective),
        iterations,
        all(optimum.converged for optimum in optima),
    )
    return LogisticMember(
        view, class_mask, coefficients, intercepts, len(optima) > 1, *fit_summary
    )
