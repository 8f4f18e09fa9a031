"""Soft-margin SVMs, trained in the primal from statistics aggregated by Spark.

The hinge loss is smoothed with a hyperbola whose width shrinks during training. Its curvature comes from
the primal-dual linearisation of Chan, Golub and Mulet (1999), which allows full Newton steps even when
rows cross the margin. Training takes ten to twenty passes, shared by all class pairs, folds and ensemble members.

Nearly all curvature comes from the few rows near the margin. These contribute to the Hessian exactly, and are stored as
rows while there are fewer of them than the Hessian has dimensions. The other rows contribute a dense block for the
leading dimensions and only a diagonal for the rest. Each rejected step lowers the near-margin threshold, and slow
convergence drops it to zero. The threshold depends only on an SVM's own optimisation history, so the result is
independent of the other SVMs trained with it.

A kernel-mapped row is many times larger than its features. If the mapped rows fit in ``CACHED_BYTES`` per core, they are
computed once and cached; otherwise each pass recomputes them one tile at a time. If all mapped rows fit in
``TASK_BYTES``, there is more parallelism across SVMs than across rows, so each task runs all the passes for a subset
of the SVMs.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession

from conclave.functions.arrays import array_literal_sql
from conclave.functions.kernels import KernelMap
from conclave.learners.lockstep import PASS_BYTES, run_in_lockstep, backtrack_step
from conclave.operators.scaling import FeatureView
from conclave.runtime.tasks import (
    aggregate,
    batch_function,
    cached_blocks,
    from_bytes,
    map_groups,
    to_matrix,
    merge_by_key,
    group_indices_by_value,
    to_record_batch,
    to_bytes,
)

LEADING_DIMENSIONS = 48
# A row is near the margin if its curvature in the trailing dimensions exceeds this fraction of the penalty's.
NEAR_MARGIN_THRESHOLD = 0.05
CHEAP_PASSES = 30
CELLS_PER_STEP = 32_768
NUM_TOTALS = 4
TASK_BYTES = 32 << 20
MACHINES_PER_TASK = 64
# Per-row budget for cached kernel-mapped features. Feature spaces that exceed it go into a later batch.
MAPPED_ROW_BYTES = 24 << 10
CACHED_BYTES = 96 << 20
TILE_ROWS = 2048


@dataclass(eq=False)
class FeatureSpace:
    """The space in which the SVMs are linear: an intercept term followed by the kernel map of a feature view."""

    view: FeatureView
    kernel_map: KernelMap

    @property
    def size(self) -> int:
        return self.kernel_map.size + 1

    def design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(features)), self.kernel_map(self.view(features))]
        )

    def stored_design(self, spark: SparkSession, features: Column) -> Column:
        """Return each row's design vector serialised as bytes, or null if its features are null."""

        def serialize_designs(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            if not is_valid.any():
                return pa.nulls(len(is_valid), pa.binary())
            designs = to_bytes(
                self.design(to_matrix(vectors.drop_null())).view(np.uint8)
            )
            return designs.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        return batch_function(spark, serialize_designs, "binary")(features)

    def margins(self, features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        return (
            self.kernel_map.products(self.view(features), coefficients[:, 1:].T)
            + coefficients[:, 0]
        )


class PairProblem(NamedTuple):
    """A one-vs-one SVM problem: class ``upper`` against class ``lower``, with row weights ``masses[mass]``."""

    space: int
    mass: int
    lower: int
    upper: int


class BinarySvm(NamedTuple):
    """A fitted binary SVM. The first coefficient is the intercept."""

    coefficients: np.ndarray
    objective: float
    converged: bool


class _TrialPoint(NamedTuple):
    point: np.ndarray
    width: float
    last_point: np.ndarray
    last_width: float
    steps: int
    close: float


class _PassResult(NamedTuple):
    """One SVM's result for a full pass: the ``NUM_TOTALS`` loss totals, penalised gradient and Newton direction."""

    totals: np.ndarray
    gradient: np.ndarray
    move: np.ndarray


def _l2_penalty_mask(size: int) -> np.ndarray:
    return np.append(0.0, np.ones(size - 1))


@dataclass(eq=False)
class _Sums:
    """Partial aggregates over a subset of rows for one SVM, evaluated at ``point``.

    ``line`` holds the smoothed loss at the current and previous widths, the exact hinge loss and its linearisation, then
    the gradient and the Hessian diagonal of the far-from-margin rows outside their leading ``block``. ``close`` holds
    the near-margin rows scaled by the square roots of their curvatures or, if square, their Hessian contribution.
    """

    point: np.ndarray
    line: np.ndarray
    block: np.ndarray
    close: np.ndarray

    @staticmethod
    def most_bytes(size: int) -> int:
        return 8 * (size**2 + LEADING_DIMENSIONS**2)

    @classmethod
    def of_nothing(cls, point: np.ndarray) -> "_Sums":
        size = len(point)
        n_leading = min(LEADING_DIMENSIONS, len(point))
        return cls(
            point,
            np.zeros(NUM_TOTALS + 2 * size - n_leading),
            np.zeros((n_leading, n_leading)),
            np.zeros((0, size)),
        )

    def _close_hessian(self) -> np.ndarray:
        return (
            self.close
            if len(self.close) == self.close.shape[1]
            else self.close.T @ self.close
        )

    def __add__(self, other: "_Sums") -> "_Sums":
        low_rank = len(self.close) + len(other.close) < self.close.shape[1]
        near = (
            np.vstack([self.close, other.close])
            if low_rank
            else self._close_hessian() + other._close_hessian()
        )
        return _Sums(self.point, self.line + other.line, self.block + other.block, near)

    def outcome(self) -> _PassResult:
        """Reduce the sums to the small result the optimiser needs, so the Hessian does not have to be transferred."""
        ridge = _l2_penalty_mask(len(self.point))
        gradient = self.line[NUM_TOTALS : NUM_TOTALS + len(ridge)] + ridge * self.point
        return _PassResult(
            self.line[:NUM_TOTALS], gradient, self.newton_move(gradient, ridge)
        )

    def newton_move(self, gradient: np.ndarray, ridge: np.ndarray) -> np.ndarray:
        size, n_lead = len(gradient), len(self.block)
        block = self.block + np.diag(ridge[:n_lead] + 1e-9)
        diagonal = self.line[NUM_TOTALS + size :] + ridge[n_lead:]
        if len(self.close) == size:
            hessian = self.close.copy()
            hessian[:n_lead, :n_lead] += block
            hessian[range(n_lead, size), range(n_lead, size)] += diagonal
            return -np.linalg.solve(hessian, gradient)
        # Eliminate the trailing dimensions using a system with one unknown per near-margin row (Woodbury 1950).
        heads = self.close[:, :n_lead]
        tails = self.close[:, n_lead:] / np.sqrt(diagonal)
        tail_gradient = gradient[n_lead:] / np.sqrt(diagonal)
        solved = np.linalg.solve(
            tails @ tails.T + np.eye(len(tails)),
            np.column_stack([heads, tails @ tail_gradient]),
        )
        leading = np.linalg.solve(
            block + heads.T @ solved[:, :-1],
            gradient[:n_lead] - heads.T @ solved[:, -1],
        )
        return -np.append(
            leading,
            (tail_gradient - solved @ np.append(leading, 1) @ tails)
            / np.sqrt(diagonal),
        )


def _class_sums(design, weights, signs, trial: _TrialPoint) -> Iterator[_Sums]:
    """Yield partial aggregates over the rows of one class, for each SVM that involves the class."""
    slack = 1 - signs * (trial.point @ design.T)
    last_slack = 1 - signs * (trial.last_point @ design.T)
    radius = np.sqrt(slack**2 + trial.width**2)
    last_radius = np.sqrt(last_slack**2 + trial.last_width**2)
    slope = slack / radius
    last_slope = last_slack / last_radius

    last_dual = last_slope * (trial.steps > 1)
    dual = (
        last_slope + (1 - last_dual * last_slope) * (slack - last_slack) / last_radius
    )
    dual = np.clip(dual, 0.2 * last_dual - 0.8, 0.2 * last_dual + 0.8) * (
        trial.steps > 0
    )
    curvature = weights * np.maximum(1 - dual * slope, 0) / (2 * radius)
    slack_grad = weights * (1 + slope) / 2

    losses = (
        slack + radius,
        slack + np.sqrt(slack**2 + trial.last_width**2),
        2 * np.maximum(slack, 0),
    )
    totals = [np.einsum("ij,ij->i", weights, loss) / 2 for loss in losses] + [
        np.einsum("ij,ij->i", slack_grad, slack)
    ]
    heads = np.ascontiguousarray(design[:, :LEADING_DIMENSIONS].T)
    squares = np.square(design[:, LEADING_DIMENSIONS:])
    is_near_margin = curvature * squares.sum(axis=1) > trial.close
    packed_stats = np.column_stack(
        [
            *totals,
            -signs * (slack_grad @ design),
            (curvature * ~is_near_margin) @ squares,
        ]
    )
    for point, stats, scale, is_near in zip(
        trial.point, packed_stats, np.sqrt(curvature), is_near_margin
    ):
        far = heads * (scale * ~is_near)
        near = design[is_near] * scale[is_near, None]
        yield _Sums(
            point,
            stats,
            far @ far.T,
            near if len(near) < design.shape[1] else near.T @ near,
        )


class _MachineBatch(NamedTuple):
    """A batch of SVMs that share a feature space. Each array has one entry per SVM."""

    keys: np.ndarray
    mass: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    trial: _TrialPoint

    def sums(
        self, classes: Iterable[tuple[int, np.ndarray, np.ndarray]]
    ) -> Iterator[tuple[int, _Sums]]:
        """Yield (SVM key, partial aggregates) pairs for each (class index, design matrix, row weights) tuple."""
        for target, design, weights in classes:
            indices = np.flatnonzero((self.lower == target) | (self.upper == target))
            chunk_size = max(1, CELLS_PER_STEP // len(design))
            for chunk in (
                indices[start : start + chunk_size]
                for start in range(0, len(indices), chunk_size)
            ):
                signs = np.where(self.upper[chunk, None] == target, 1.0, -1.0)
                trial = _TrialPoint(*(values[chunk] for values in self.trial))
                yield from zip(
                    self.keys[chunk].tolist(),
                    _class_sums(design, weights[self.mass[chunk]], signs, trial),
                )


def _minimize_hinge_loss(size: int, tol: float, max_iter: int):
    ridge = _l2_penalty_mask(size)
    trial = _TrialPoint(
        np.zeros(size), 1.0, np.zeros(size), 1.0, 0, NEAR_MARGIN_THRESHOLD
    )
    result = yield trial
    best = BinarySvm(trial.point, np.inf, False)
    passes = 1
    while True:
        point = trial.point
        width = trial.width
        threshold = trial.close
        penalty = ridge @ np.square(point) / 2
        (smoothed, _, hinge, linearised), gradient, direction = result
        best = min(
            best,
            BinarySvm(point, hinge + penalty, False),
            key=lambda svm: svm.objective,
        )

        # The smoothing error plus the expected decrease from a step estimates the duality gap.
        smoothing_error = hinge - linearised
        expected_decrease = -gradient @ direction
        gap_tol = tol * (hinge + penalty) + 1e-9
        if smoothing_error + expected_decrease <= gap_tol:
            return best._replace(converged=True)
        next_width = (
            width / 2
            if smoothing_error > gap_tol / 2 and expected_decrease < 2 * smoothing_error
            else width
        )
        step, steps = 1.0, trial.steps + 1
        while True:
            if passes >= max_iter:
                return best
            trial = _TrialPoint(
                point + step * direction,
                next_width,
                point,
                width,
                steps,
                threshold * (passes < CHEAP_PASSES),
            )
            result = yield trial
            passes += 1
            penalty_change = ridge @ np.square(trial.point) / 2 - penalty
            change = result.totals[1] + penalty_change - smoothed
            if (
                result.totals[2] + penalty_change < hinge
                or change <= -1e-4 * step * expected_decrease
            ):
                break
            step = backtrack_step(step, expected_decrease, change)
            threshold = threshold / 3


class _Workload:
    """SVM problems in one feature space, by key. Each ``mass`` indexes ``masses``, the weight columns they use."""

    def __init__(self, problems: Sequence[PairProblem], keys: np.ndarray):
        self.space = problems[keys[0]].space
        self.masses = sorted({problems[key].mass for key in keys})
        self.problems = {
            int(key): problems[key]._replace(mass=self.masses.index(problems[key].mass))
            for key in keys
        }

    def block(
        self, target: np.ndarray, weights: np.ndarray, get_design: Callable
    ) -> tuple[int, Iterator]:
        """Return the feature space index and single-class tiles of (class index, design matrix, row weights).

        Rows with all-zero weights or an unused class are skipped. Each tile is kernel-mapped lazily.
        """
        active_classes = [
            label
            for problem in self.problems.values()
            for label in (problem.lower, problem.upper)
        ]
        active_rows = np.flatnonzero(
            weights.any(axis=1) & np.isin(target, active_classes)
        )
        by_class = (
            (label, active_rows[indices])
            for label, indices in group_indices_by_value(target[active_rows])
        )
        tiles = (
            (label, tile)
            for label, rows in by_class
            for tile in np.array_split(rows, -(-len(rows) // TILE_ROWS))
        )
        return self.space, (
            (label, get_design(rows), weights[rows].T) for label, rows in tiles
        )


def _solve(
    problems: dict[int, PairProblem],
    spaces: Sequence[FeatureSpace],
    aggregate_fn: Callable,
    tol,
    max_iter,
) -> dict:
    """Return the fitted SVMs by key. ``aggregate_fn(partials_fn, num_bytes)`` reduces all blocks to pass results by key."""
    keys = list(problems)
    problem_table = np.array(list(problems.values()))

    def estimate_bytes(trial: _TrialPoint) -> int:
        return _Sums.most_bytes(len(trial.point))

    def run_pass(trials: dict[int, _TrialPoint]):
        active, batches = np.array(list(trials)), {}
        for space, indices in group_indices_by_value(problem_table[active, 0]):
            stacked = (
                np.reshape(values, (len(indices), -1))
                for values in zip(*(trials[i] for i in active[indices]))
            )
            batches[space] = _MachineBatch(
                active[indices],
                *problem_table[active[indices], 1:].T,
                _TrialPoint(*stacked),
            )

        def compute_partials(block):
            space, classes = block
            return batches[space].sums(classes) if space in batches else ()

        results = aggregate_fn(
            compute_partials, sum(map(estimate_bytes, trials.values()))
        )
        return {
            i: results.get(i) or _Sums.of_nothing(trial.point).outcome()
            for i, trial in trials.items()
        }

    solvers = [
        _minimize_hinge_loss(spaces[problem.space].size, tol, max_iter)
        for problem in problems.values()
    ]
    return dict(zip(keys, run_in_lockstep(solvers, run_pass, estimate_bytes)))


def _fit_data_parallel(
    rows: DataFrame,
    spaces: Broadcast,
    workloads: Sequence[_Workload],
    cache_mapped: bool,
    c,
    tol,
    max_iter,
) -> dict[int, BinarySvm]:
    def build_blocks(batch: pa.RecordBatch):
        features = to_matrix(batch["features"])
        target = batch["target"].to_numpy()
        weights = c * to_matrix(batch["masses"])

        def get_design(space: int, indices: np.ndarray) -> np.ndarray:
            if (design_col := f"design{space}") in batch.schema.names:
                return from_bytes(batch[design_col].take(indices)).view(np.float64)
            return spaces.value[space].design(features[indices])

        return (
            w.block(target, weights[:, w.masses], partial(get_design, w.space))
            for w in workloads
        )

    def to_cache_entries(batch: pa.RecordBatch):
        return (
            ((space, [tile]) for space, tiles in build_blocks(batch) for tile in tiles)
            if cache_mapped
            else [batch]
        )

    def aggregate_partials(partials_fn: Callable, size: int) -> dict:
        def compute_batch_partials(batch: pa.RecordBatch):
            return (
                pair for block in build_blocks(batch) for pair in partials_fn(block)
            )

        return aggregate(
            blocks,
            partials_fn if cache_mapped else compute_batch_partials,
            size,
            finish=_Sums.outcome,
        )

    design_cols = [
        name
        for name in (f"design{workload.space}" for workload in workloads)
        if name in rows.columns
    ]
    with cached_blocks(
        rows.select("features", "target", "masses", *design_cols), to_cache_entries
    ) as blocks:
        problems = {
            key: problem
            for workload in workloads
            for key, problem in workload.problems.items()
        }
        return _solve(problems, spaces.value, aggregate_partials, tol, max_iter)


def _fit_task_parallel(
    rows: DataFrame, spaces: Broadcast, workloads: list[_Workload], c, tol, max_iter
) -> dict[int, BinarySvm]:
    def fit_workload(group: pa.RecordBatch) -> pa.RecordBatch:
        group, workload = group.sort_by("row_id"), workloads[group["load"][0].as_py()]
        features = to_matrix(group["features"])
        weights = c * to_matrix(group["masses"])
        space = spaces.value[workload.space]
        _, tiles = workload.block(
            group["target"].to_numpy(),
            weights,
            lambda indices: space.design(features[indices]),
        )
        block = workload.space, list(tiles)

        def aggregate_partials(partials_fn: Callable, _) -> dict:
            return {
                key: sums.outcome()
                for key, sums in merge_by_key({}, partials_fn(block)).items()
            }

        svms = _solve(
            workload.problems, spaces.value, aggregate_partials, tol, max_iter
        )
        svm_columns = dict(zip(BinarySvm._fields, map(np.array, zip(*svms.values()))))
        return to_record_batch(key=np.array(list(svms)), **svm_columns)

    indices_sql = array_literal_sql(
        [workload.masses for workload in workloads], "array<array<int>>"
    )
    weights_sql = f"posexplode_outer(transform({indices_sql}, own -> transform(own, at -> masses[at]))) AS (load, masses)"
    exploded_df = rows.selectExpr("row_id", "features", "target", weights_sql)
    schema = (
        "key bigint, coefficients array<double>, objective double, converged boolean"
    )
    results = map_groups(
        exploded_df.repartitionById(len(workloads), "load"),
        ["load"],
        fit_workload,
        schema,
    ).toArrow()
    keys, *svm_columns = (column.to_numpy() for column in results.columns)
    return dict(zip(keys.tolist(), map(BinarySvm, *svm_columns)))


def fits_one_task(row_count: int, spaces: Sequence[FeatureSpace]) -> bool:
    max_width = max(space.size + len(space.view.columns) for space in spaces)
    return 8 * row_count * (max_width + MACHINES_PER_TASK) <= TASK_BYTES


def count_cacheable_spaces(
    spark: SparkSession, row_count: int, spaces: Sequence[FeatureSpace]
) -> int:
    """Return how many feature spaces can have their kernel-mapped rows cached at once, which may be zero."""
    row_bytes = 8 * max(space.size for space in spaces)
    cache_budget = CACHED_BYTES * spark.sparkContext.defaultParallelism
    return min(
        max(1, MAPPED_ROW_BYTES // row_bytes), cache_budget // (row_bytes * row_count)
    )


def fit_machines(
    rows: DataFrame,
    row_count: int,
    spaces: Sequence[FeatureSpace],
    problems: Sequence[PairProblem],
    c,
    tol,
    max_iter,
) -> list[BinarySvm]:
    """Fit one SVM per problem on a DataFrame with columns ``row_id, features, target, masses``.

    A precomputed ``stored_design`` for feature space i can be supplied in a column named ``design<i>``.
    """
    if not problems:
        return []
    sc, svms = rows.sparkSession.sparkContext, {}
    keys_by_space = [
        keys
        for _, keys in group_indices_by_value(
            np.array([problem.space for problem in problems])
        )
    ]
    broadcast_spaces = sc.broadcast(spaces)
    try:
        if fits_one_task(row_count, spaces):
            svms_per_task = min(
                MACHINES_PER_TASK, -(-len(problems) // (2 * sc.defaultParallelism))
            )
            task_counts = [
                (keys, -(-len(keys) // svms_per_task)) for keys in keys_by_space
            ]
            workloads = [
                _Workload(problems, keys[task::count])
                for keys, count in task_counts
                for task in range(count)
            ]
            svms = _fit_task_parallel(
                rows, broadcast_spaces, workloads, c, tol, max_iter
            )
        else:
            # Batch the feature spaces so that a pass does not scan spaces whose SVMs would not fit in it.
            bytes_per_space = max(map(len, keys_by_space)) * _Sums.most_bytes(
                max(space.size for space in spaces)
            )
            n_cacheable = count_cacheable_spaces(rows.sparkSession, row_count, spaces)
            for batch in batched(
                keys_by_space,
                min(
                    n_cacheable or len(keys_by_space),
                    max(1, PASS_BYTES // bytes_per_space),
                ),
            ):
                workloads = [_Workload(problems, keys) for keys in batch]
                svms |= _fit_data_parallel(
                    rows, broadcast_spaces, workloads, n_cacheable > 0, c, tol, max_iter
                )
    finally:
        broadcast_spaces.destroy()
    return [svms[key] for key in range(len(problems))]
