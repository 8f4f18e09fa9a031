"""Newton solver for penalised logistic regression, using statistics aggregated by Spark.

Newton's method needs about ten passes over the data where L-BFGS needs hundreds on unscaled features, and
each pass is shared by all folds, ensemble members and regularisation strengths.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from conclave.learners.lockstep import run_in_lockstep, backtrack_step
from conclave.learners.panel import log_softmax
from conclave.operators.scaling import FeatureView
from conclave.runtime.tasks import aggregate, cached_blocks, to_matrix

HESSIAN_BATCH_ROWS = 1024

Arrays = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(eq=False)
class LogisticProblem:
    """One logistic model to fit, with one logit per column of ``targets``.

    ``mass``           index of the row weight in the ``masses`` column
    ``targets``        target probabilities for each class; a single column means binomial
    ``class_weights``  per-class multipliers for the row weight
    ``ridge, lasso``   per-feature weights of the L2 (half squared coefficients) and L1 penalties
    """

    view: FeatureView
    mass: int
    targets: np.ndarray
    class_weights: np.ndarray
    ridge: np.ndarray
    lasso: np.ndarray

    @property
    def shape(self) -> tuple[int, int]:
        return self.targets.shape[1], len(self.view.columns) + 1

    def sums(
        self,
        point: np.ndarray,
        features: np.ndarray,
        target: np.ndarray,
        row_weights: np.ndarray,
    ) -> np.ndarray:
        """Return the loss, gradient and Hessian of a batch as one flat array. Intercepts come last in ``point``."""
        weights = row_weights[:, self.mass] * self.class_weights[target]
        active_rows, (n_logits, n_terms) = np.flatnonzero(weights), self.shape
        loss = 0.0
        gradient = np.zeros(self.shape)
        hessian = np.zeros((n_logits, n_terms, n_logits, n_terms))
        for start in range(0, len(active_rows), HESSIAN_BATCH_ROWS):
            rows = active_rows[start : start + HESSIAN_BATCH_ROWS]
            weight = weights[rows, None]
            target_probs = self.targets[target[rows]]
            design = np.column_stack([self.view(features, rows), np.ones(len(rows))])
            logits = design @ point.reshape(self.shape).T
            log_probs = (
                log_softmax(logits) if n_logits > 1 else -np.logaddexp(0, -logits)
            )
            loss -= np.sum(
                weight
                * (
                    target_probs * log_probs
                    if n_logits > 1
                    else log_probs - (1 - target_probs) * logits
                )
            )
            probs = np.exp(log_probs)
            gradient += (weight * (probs - target_probs)).T @ design
            design *= np.sqrt(weight)
            scaled_design = (
                np.maximum(probs, 1e-100)[:, :, None] * design[:, None, :]
            ).reshape(len(rows), -1)
            hessian -= (scaled_design.T @ scaled_design).reshape(hessian.shape)
            hessian[range(n_logits), :, range(n_logits), :] += (
                scaled_design.T @ design
            ).reshape(n_logits, n_terms, n_terms)
        return np.concatenate([[loss], gradient.ravel(), hessian.ravel()])


@dataclass(eq=False)
class Optimum:
    coefficients: np.ndarray
    intercepts: np.ndarray
    objective: float
    iterations: int
    converged: bool


def maximize_likelihood(
    rows: DataFrame | Arrays,
    problems: Sequence[LogisticProblem],
    fit_intercept=True,
    tol=1e-9,
    max_iter=1000,
) -> list[Optimum]:
    """Fit all problems on ``features, target, masses``, given as DataFrame columns or as arrays inside a task."""
    if not problems:
        return []
    nbytes = 8 * int(max(np.prod(problem.shape) for problem in problems) + 1) ** 2
    solvers = [
        _newton_search(problem, fit_intercept, tol, max_iter) for problem in problems
    ]

    def make_mapper(points: dict[int, np.ndarray]):
        active = {i: (problems[i], point) for i, point in points.items()}
        return lambda arrays: (
            (i, problem.sums(point, *arrays)) for i, (problem, point) in active.items()
        )

    def to_arrays(batch):
        yield to_matrix(batch["features"]), batch["target"].to_numpy(), to_matrix(
            batch["masses"]
        )

    if not isinstance(rows, DataFrame):
        return run_in_lockstep(
            solvers, lambda points: dict(make_mapper(points)(rows)), lambda _: nbytes
        )
    with cached_blocks(rows, to_arrays) as blocks:
        return run_in_lockstep(
            solvers,
            lambda points: aggregate(blocks, make_mapper(points), nbytes * len(points)),
            lambda _: nbytes,
        )


def _newton_search(
    problem: LogisticProblem, fit_intercept: bool, tol: float, max_iter: int
):
    n_logits, n_terms = problem.shape
    ridge, lasso = (
        np.tile(np.append(factors, 0.0), n_logits)
        for factors in (problem.ridge, problem.lasso)
    )
    trainable = np.tile(np.append(np.ones(n_terms - 1, bool), fit_intercept), n_logits)

    def compute_objective(sums, point):
        return sums[0] + ridge @ np.square(point) / 2 + lasso @ np.abs(point)

    point, iterations = np.zeros(n_logits * n_terms), 0
    sums = yield point
    objective = initial_objective = compute_objective(sums, point)
    while True:
        gradient = sums[1 : len(point) + 1] + ridge * point
        hessian = sums[len(point) + 1 :].reshape(len(point), -1)
        # Slight damping keeps the Hessian invertible despite duplicate features and softmax shift invariance.
        hessian = hessian + np.diag(ridge + 1e-12 * hessian.diagonal().max() + 1e-100)
        candidate = _solve_l1_quadratic(point, gradient, hessian, lasso, trainable)
        expected_decrease = gradient @ (point - candidate) + lasso @ (
            np.abs(point) - np.abs(candidate)
        )
        converged = bool(
            expected_decrease <= tol * (objective + 1e-4 * initial_objective)
        )
        if converged or iterations >= max_iter:
            break
        step, trial = 1.0, candidate
        while step > 1e-12:
            sums = yield trial
            change = compute_objective(sums, trial) - objective
            if change <= -1e-4 * step * expected_decrease:
                break
            step = backtrack_step(step, expected_decrease, change)
            trial = point + step * (candidate - point)
        else:
            break
        point, objective, iterations = trial, objective + change, iterations + 1
    params = point.reshape(n_logits, n_terms)
    return Optimum(
        params[:, :-1], params[:, -1], float(objective), iterations, converged
    )


def _solve_l1_quadratic(start, gradient, hessian, lasso, trainable) -> np.ndarray:
    """Minimise the local quadratic plus the L1 penalty with an active-set method, which yields exact zeros."""
    point, took_full_step = start.copy(), False
    for _ in range(10 * len(point)):
        local_gradient = gradient + hessian @ (point - start)
        entering = (
            trainable
            & (point == 0)
            & (lasso > 0)
            & (np.abs(local_gradient) > lasso * (1 + 1e-7))
        )
        if took_full_step and not entering.any():
            break
        while True:
            signs = np.where(entering, -np.sign(local_gradient), np.sign(point))
            active = trainable & ((signs != 0) | (lasso == 0))
            direction = np.zeros(len(point))
            direction[active] = -np.linalg.solve(
                hessian[np.ix_(active, active)],
                (local_gradient + lasso * signs)[active],
            )
            wrong_sign = entering & (direction * signs <= 0)
            if not wrong_sign.any():
                break
            entering &= ~wrong_sign
        zero_crossings = np.flatnonzero((lasso > 0) & (point * (point + direction) < 0))
        if took_full_step := not len(zero_crossings):
            point += direction
        else:
            first_crossing = zero_crossings[
                np.argmax(point[zero_crossings] / direction[zero_crossings])
            ]
            point -= direction * point[first_crossing] / direction[first_crossing]
            point[first_crossing] = 0.0
    return point
