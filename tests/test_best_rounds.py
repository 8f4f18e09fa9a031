import numpy as np
import pytest

from conclave import AdaBoost, BestRounds, Model, NaiveBayes, preset
from tests import brute_force

ROUNDS = 4
POINTS = np.random.default_rng(0).normal(size=(400, 3))
X = POINTS[:, :2]
Y = (POINTS[:, 0] * (POINTS[:, 1] + 0.7) + POINTS[:, 2] / 2 > 0).astype(int)


def compute_staged_predictions(train_mask: np.ndarray) -> np.ndarray:
    """Train on the selected rows and return predictions for all rows after each boosting round."""

    def fit_predict(weights):
        predictions = brute_force.gaussian_posteriors(
            X[train_mask], Y[train_mask], X, weights, 1e-9
        ).argmax(axis=1)
        return predictions[train_mask], predictions

    _, alphas, votes = brute_force.samme(fit_predict, Y[train_mask])
    return np.cumsum(
        alphas[:, None, None] * brute_force.one_hot(votes, np.arange(2)), axis=0
    ).argmax(axis=2)[:ROUNDS]


@pytest.mark.parametrize(
    "base, share",
    [(NaiveBayes(), 0.2), (AdaBoost(NaiveBayes()), 0), (AdaBoost(NaiveBayes()), 1)],
)
def test_rejects_invalid_parameters(base, share):
    with pytest.raises(ValueError):
        BestRounds(base, share)
