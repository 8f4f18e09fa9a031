"""Run many iterative solvers using shared passes over the data."""

from collections.abc import Callable, Generator, Sequence

import numpy as np

PASS_BYTES = 56 << 20


def run_in_lockstep(
    solvers: Sequence[Generator],
    run_pass: Callable[[dict], dict],
    estimate_bytes: Callable,
) -> list:
    """Run all solvers to completion and return their results.

    Each solver yields a point to evaluate and is sent the aggregates computed at that point. ``run_pass`` takes a
    batch of points keyed by solver index, with up to ``PASS_BYTES`` of aggregates, and evaluates them in one Spark
    job. Each solver's aggregates are independent of the other solvers.
    """
    pending = {i: next(solver) for i, solver in enumerate(solvers)}
    results = [None] * len(solvers)
    while pending:
        batch_size = np.searchsorted(
            np.cumsum([estimate_bytes(point) for point in pending.values()]), PASS_BYTES
        )
        points = dict(list(pending.items())[: max(1, batch_size)])
        sums = run_pass(points)
        for i in points:
            try:
                pending[i] = solvers[i].send(sums[i])
            except StopIteration as stop:
                results[i] = stop.value
                del pending[i]
    return results


def backtrack_step(step: float, expected_decrease: float, change: float) -> float:
    """Shrink the line search step by quadratic interpolation of the last trial, clamped to 10-50% of its size."""
    fraction = (
        step * expected_decrease / (2 * (change + step * expected_decrease))
        if np.isfinite(change)
        else 0.0
    )
    return step * min(max(fraction, 0.1), 0.5)
