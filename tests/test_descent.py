import numpy as np
import pandas as pd
import pytest

from conclave import ConvergenceWarning, Metric, approximate_knn_graph
from conclave.neighbors import descent
from conclave.neighbors.descent import NNDescentConfig
from tests import brute_force
from tests.support import ID_STEP, make_features_df, to_sorted_pandas, session_settings

SMALL_BUCKETS = NNDescentConfig(bucket_rows=64, deals=2, trial_rows=300)


def compute_recall(
    edges: pd.DataFrame, ids: np.ndarray, points: np.ndarray, k: int, metric=Metric()
) -> float:
    """Assert that each node has k correctly ranked edges, then return the fraction within the exact k-th distance."""
    edges = edges.sort_values(["src", "distance", "dst"])
    assert edges.src.tolist() == np.repeat(ids, k).tolist()
    assert edges.neighbor_rank.tolist() == [*range(1, k + 1)] * len(ids)
    assert not edges.duplicated(["src", "dst"]).any() and (edges.src != edges.dst).all()
    distances = edges.distance.to_numpy().reshape(-1, k)
    neighbor_indices = np.searchsorted(ids, edges.dst).reshape(-1, k)
    np.testing.assert_allclose(
        distances, metric.span(points[neighbor_indices], points[:, None]), rtol=1e-7
    )
    exact_distances = brute_force.neighbors(
        points, points, k, metric.span, exclude_self=True
    )[1]
    np.testing.assert_array_equal(distances == 0, exact_distances == 0)
    return np.mean(distances <= exact_distances[:, -1:] * (1 + 1e-9))


def test_nn_descent_improves_recall_despite_duplicates_and_hub_and_is_partition_invariant():
    points = np.random.default_rng(0).normal(size=(3000, 12))
    points[::3], points[3], points[1:300:3] = 0.0, -0.0, points[2:300:3]
    edges_df, recalls = approximate_knn_graph(
        make_features_df(points), settings=SMALL_BUCKETS
    )
    edges_pdf = to_sorted_pandas(edges_df, "src", "neighbor_rank")
    assert (
        recalls[0] < 0.5
        and recalls[-1] >= 0.97
        and compute_recall(edges_pdf, np.arange(3000) * ID_STEP, points, 5) > 0.95
    )

    with session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "170"}):
        repartitioned_edges_df = approximate_knn_graph(
            make_features_df(points).repartition(7), settings=SMALL_BUCKETS
        ).edges
    pd.testing.assert_frame_equal(
        to_sorted_pandas(repartitioned_edges_df, "src", "neighbor_rank"), edges_pdf
    )


def test_unconverged_nn_descent_warns_and_returns_k_edges_per_row():
    points = np.random.default_rng(1).normal(size=(800, 8))
    metric = Metric("manhattan")
    with pytest.warns(ConvergenceWarning, match="recall"):
        graph = approximate_knn_graph(
            make_features_df(points),
            2,
            metric,
            settings=NNDescentConfig(bucket_rows=8, deals=1, max_rounds=0),
        )
    recall = compute_recall(
        graph.edges.toPandas(), np.arange(800) * ID_STEP, points, 2, metric
    )
    assert graph.recalls == [pytest.approx(recall)]


@pytest.mark.parametrize(
    "points, expected", [([[7.0]], []), ([[1.0], [4.0], [1.0]], [2, 1, 0, 2, 0, 1])]
)
def test_fewer_rows_than_neighbors(points, expected):
    actual = to_sorted_pandas(
        approximate_knn_graph(make_features_df(points)).edges, "src", "neighbor_rank"
    )
    assert (actual.dst // ID_STEP).tolist() == expected


def test_large_graph_initializes_from_cells_and_needs_no_refinement(monkeypatch):
    points = np.random.default_rng(0).normal(size=(3000, 12))
    points[::3], points[1:300:3] = 0.0, points[2:300:3]
    monkeypatch.setattr(descent, "BUCKETED_NODES", 1000)
    edges_df, recalls = approximate_knn_graph(
        make_features_df(points), settings=SMALL_BUCKETS
    )
    assert (
        len(recalls) == 1
        and compute_recall(edges_df.toPandas(), np.arange(3000) * ID_STEP, points, 5)
        >= 0.97
    )
