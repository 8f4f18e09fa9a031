import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from conclave.functions.distances import LowerBound, Metric, canberra
from conclave.neighbors.block import nearest
from tests import brute_force

VALUES = st.sampled_from([0.0, -0.0, 1.0, -1.0, 2.5, 250_000.0, 250_000.5, 1e-9, 1e12])
METRICS = [
    *map(Metric, ["euclidean", "manhattan", "chebyshev", "braycurtis"]),
    Metric("own", function=canberra, triangle=True),
    Metric(
        "own",
        function=lambda a, b: np.abs(a - b).sum(axis=-1),
        lower_bound=LowerBound("chebyshev"),
    ),
]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    arrays(float, st.tuples(st.integers(6, 700), st.just(3)), elements=VALUES),
    arrays(float, (4, 3), elements=VALUES),
    st.integers(0, 5),
    st.sampled_from(METRICS),
)
def test_search_finds_all_neighbors_within_bound(points, queries, bound_rank, metric):
    expected, expected_distances = brute_force.neighbors(
        queries, points, 6, metric.span
    )
    bounds = metric.reach(expected_distances[:, bound_rank])
    query_indices, actual, distances = nearest(queries, points, 6, metric, bounds)
    np.testing.assert_array_equal(
        actual[distances <= bounds[query_indices]],
        expected[expected_distances <= bounds[:, None]],
    )


@pytest.mark.parametrize("name", ["euclidean", "manhattan"])
def test_skips_distance_computation_for_points_beyond_bound(monkeypatch, name):
    points = np.random.default_rng(0).normal(size=(3000, 8))
    pair_counts = []
    original_span = Metric.span
    monkeypatch.setattr(
        Metric,
        "span",
        lambda self, a, b: pair_counts.append(len(a)) or original_span(self, a, b),
    )
    query_indices, _, _ = nearest(points[:50] + 9, points, 5, Metric(name), np.ones(50))
    assert not len(query_indices) and not pair_counts
