import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from conclave.functions.distances import Metric, canberra
from conclave.neighbors import block, cells, index
from conclave.neighbors.block import nearest_within
from conclave.neighbors.boxes import KDTree, supports_kd_tree
from conclave.neighbors.joins import knn_join, knn_self_join
from conclave.runtime.tasks import to_record_batch
from tests import brute_force
from tests.support import ID_STEP, make_features_df, to_sorted_pandas

VALUES = st.sampled_from(
    [0.0, -0.0, 1.0, -1.0, 2.5, 250_000.0, 250_000.5, 1e-9, 1e12, 5e-324, -1e-310]
)
METRICS = [Metric("own", function=canberra, triangle=True), Metric("manhattan")]


def make_single_cell_block(points, queries, bounds):
    """Build the query and index record batches for a task whose block contains a single cell."""
    num_points = len(points)
    columns = {
        "target": np.zeros(num_points),
        "copies": np.ones(num_points, int),
        "weight": np.ones(num_points),
    }
    index_batch = to_record_batch(
        row_id=np.arange(num_points),
        point=points,
        bit=np.zeros(num_points, int),
        **columns,
    )
    cell_masks = np.ones(len(queries), int)
    return (
        to_record_batch(
            row_id=np.arange(len(queries)),
            point=queries,
            bound=bounds,
            cells=cell_masks,
        ),
        index_batch,
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    arrays(float, st.tuples(st.integers(6, 700), st.just(3)), elements=VALUES),
    arrays(float, (4, 3), elements=VALUES),
    st.integers(0, 5),
    st.sampled_from(METRICS),
)
def test_kd_tree_finds_all_neighbors_within_bound(points, queries, bound_rank, metric):
    expected, expected_distances = brute_force.neighbors(
        queries, points, 6, metric.span
    )
    bounds = metric.reach(expected_distances[:, bound_rank])
    query_indices, actual, distances = nearest_within(
        queries, points, 6, KDTree(points, metric), bounds
    )
    np.testing.assert_array_equal(
        actual[distances <= bounds[query_indices]],
        expected[expected_distances <= bounds[:, None]],
    )


@pytest.mark.parametrize("metric", METRICS)
def test_tightening_loose_bounds_preserves_neighbors(monkeypatch, metric):
    points, queries = np.split(
        np.random.default_rng(0).normal(size=(3040, 4)).round(1), [3000]
    )
    monkeypatch.setattr(block, "HELD_PAIRS", 0)
    _, actual, _ = nearest_within(
        queries, points, 5, KDTree(points, metric), np.full(40, 1e6)
    )
    np.testing.assert_array_equal(
        actual, brute_force.neighbors(queries, points, 5, metric.span)[0].ravel()
    )


@pytest.mark.parametrize("metric", METRICS)
def test_block_search_prunes_most_pairs_and_handles_unbounded_queries(
    monkeypatch, metric
):
    points, queries = np.split(
        np.random.default_rng(0).normal(size=(20_300, 4)), [20_000]
    )
    expected, expected_distances = brute_force.neighbors(
        queries, points, 3, metric.span
    )
    query_batch, index_batch = make_single_cell_block(
        points,
        queries,
        np.append(metric.reach(expected_distances[:-2, -1]), [np.inf, np.inf]),
    )
    pair_counts, original_spans = [], Metric.spans
    monkeypatch.setattr(
        Metric,
        "spans",
        lambda self, a, b: pair_counts.append(len(a) * len(b))
        or original_spans(self, a, b),
    )
    _, _, actual = cells._search_block(
        query_batch,
        index_batch,
        3,
        metric,
        False,
        cells._maybe_build_kd_tree(query_batch, index_batch, metric),
    )
    np.testing.assert_array_equal(actual["neighbor_id"], expected.ravel())
    assert sum(pair_counts) < len(points) * len(queries) / 10


def test_kd_tree_is_unsupported_when_value_sums_overflow():
    assert supports_kd_tree(METRICS[0], np.ones((2, 2))) and not supports_kd_tree(
        METRICS[0], np.full((2, 2), -1e308)
    )


@pytest.mark.parametrize("metric", METRICS)
def test_kd_tree_joins_match_brute_force(monkeypatch, metric):
    points, queries = np.split(
        np.random.default_rng(0).normal(size=(2400, 3)).round(1), [1600]
    )
    monkeypatch.setattr(index, "BROADCAST_ROWS", 0)
    joined = to_sorted_pandas(
        knn_join(make_features_df(queries), make_features_df(points), 3, metric),
        "query_id",
        "neighbor_rank",
    )
    expected = brute_force.neighbors(queries, points, 3, metric.span)[0]
    np.testing.assert_array_equal(joined.neighbor_id // ID_STEP, expected.ravel())

    distances = metric.span(points[:, None], points) + np.diag(
        np.full(len(points), np.inf)
    )
    self_joined = to_sorted_pandas(
        knn_self_join(make_features_df(points), 3, metric), "query_id", "neighbor_rank"
    )
    np.testing.assert_array_equal(
        self_joined.neighbor_id // ID_STEP,
        np.argsort(distances, kind="stable")[:, :3].ravel(),
    )
