import numpy as np
import pandas as pd

from conclave.queries import neighbors
from conclave.queries.tables import MEASUREMENT_COLUMNS
from tests import brute_force
from tests.support import uses_query
from tests.test_descent import compute_recall


@uses_query(neighbors.knn_join_approximate)
def test_approximate_join_has_high_recall(result, wide):
    actual = result.sort_values(["query_id", "neighbor_rank"])
    np.testing.assert_array_equal(actual.query_id, np.repeat(wide.scored.row_id, 5))
    neighbor_indices = np.searchsorted(wide.fitted.row_id, actual.neighbor_id).reshape(
        -1, 5
    )
    distances = actual.distance.to_numpy().reshape(-1, 5)
    exact_distances = brute_force.neighbors(wide.new, wide.x, 5)[1]
    np.testing.assert_allclose(
        distances, np.linalg.norm(wide.x[neighbor_indices] - wide.new[:, None], axis=2)
    )
    assert (np.diff(distances) >= 0).all() and (
        np.diff(np.sort(neighbor_indices)) > 0
    ).all()
    np.testing.assert_array_equal(distances[:, 0] == 0, exact_distances[:, 0] == 0)
    assert np.mean(distances <= exact_distances[:, -1:] * (1 + 1e-12)) >= 0.9


@uses_query(neighbors.knn_resampled)
def test_resampled_knn_respects_sample_weights(result, binary):
    binary.likeliest(result)
    binary.assert_keeps_up(result.prediction, 0.08)
    weights = binary.fitted.set_index("row_id").sample_weight
    assert (weights[np.concatenate(result.neighbor_ids)] > 0).all()
    assert any(len(set(ids)) < 3 for ids in result.neighbor_ids)


@uses_query(neighbors.knn_metric_params)
def test_parameterized_distance_metrics(result, binary):
    covariance = np.cov(binary.x.T, bias=True)
    inv_covariance = np.linalg.inv(covariance)
    distance_fns = {
        "mahalanobis": lambda a, b: np.sqrt(
            np.einsum("ij,jk,ik->i", a - b, inv_covariance, a - b)
        ),
        "seuclidean": lambda a, b: np.sqrt(
            (np.square(a - b) / covariance.diagonal()).sum(axis=1)
        ),
        "weighted_minkowski": lambda a, b: np.sqrt(
            (np.square(a - b) * np.arange(1, 13)).sum(axis=1)
        ),
        "canberra": lambda a, b: (
            np.abs(a - b) / np.where(a == b, 1, np.abs(a) + np.abs(b))
        ).sum(axis=1),
    }
    for name, distance_fn in distance_fns.items():
        expected_indices, expected_distances = brute_force.neighbors(
            binary.new, binary.x, 5, distance_fn
        )
        actual = result[result.metric == name].sort_values(
            ["query_id", "neighbor_rank"]
        )
        np.testing.assert_array_equal(
            actual.neighbor_id,
            binary.fitted.row_id.to_numpy()[expected_indices].ravel(),
        )
        np.testing.assert_allclose(actual.distance, expected_distances.ravel())


@uses_query(neighbors.knn_graph_approximate)
def test_approximate_graph_has_high_recall(result, folder):
    pdf = (
        pd.read_parquet(f"{folder}/train_rows.parquet")
        .set_index("row_id")
        .sort_index()[list(MEASUREMENT_COLUMNS)]
    )
    pdf = pdf[np.isfinite(pdf).all(axis=1)]
    assert (
        compute_recall(
            result, pdf.index.to_numpy(), *brute_force.standardize(pdf.to_numpy()), 5
        )
        >= 0.95
    )


@uses_query(neighbors.knn_braycurtis_neighbors)
def test_bray_curtis_neighbors(result, counts):
    def dissimilarity(a, b):
        return np.abs(a - b).sum(axis=1) / np.maximum((a + b).sum(axis=1), 1)

    expected_indices, expected_distances = brute_force.neighbors(
        counts.new, counts.x, 5, dissimilarity
    )
    actual = result.sort_values(["query_id", "neighbor_rank"])
    np.testing.assert_array_equal(
        actual.neighbor_id, counts.fitted.row_id.to_numpy()[expected_indices].ravel()
    )
    np.testing.assert_allclose(actual.distance, expected_distances.ravel())
