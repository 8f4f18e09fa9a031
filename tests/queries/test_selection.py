import numpy as np
import pandas as pd
import pytest

from conclave import Model
from conclave.queries import evaluation
from tests import brute_force
from tests.support import uses_query

METHODS = {
    "KNN": brute_force.neighbor_shares,
    "LR": brute_force.logistic_probabilities,
    "NB": brute_force.gaussian_posteriors,
}


def mean_f1(predict_proba, data) -> float:
    """Return the mean macro-F1 over five stratified folds, assigned independently of the code under test."""
    fold_ids, scores = np.empty(len(data.y), int), []
    fold_ids[np.lexsort((np.random.default_rng(0).random(len(fold_ids)), data.y))] = (
        np.arange(len(fold_ids)) % 5
    )
    for test_mask in (fold_ids == fold for fold in range(5)):
        predictions = data.classes[
            predict_proba(
                data.x[~test_mask], data.y[~test_mask], data.x[test_mask]
            ).argmax(axis=1)
        ]
        scores.append(brute_force.macro_f1(data.y[test_mask], predictions))
    return np.mean(scores)


@uses_query(evaluation.cross_validate)
def test_cross_validation(result, wide):
    assert sorted(result.fold) == list(range(5)) and np.ptp(result.row_count) <= 1
    assert set(result.total_count) == {len(wide.y)} == {result.row_count.sum()}
    np.testing.assert_allclose(result.mean_f1, result.macro_f1.mean())
    assert result.mean_f1[0] == pytest.approx(
        mean_f1(METHODS["NB"], wide), abs=0.01 + 3 / np.sqrt(len(wide.y))
    )


@uses_query(evaluation.probability_scores)
def test_log_loss_roc_auc_and_brier_score(result, wide):
    y_true = brute_force.one_hot(wide.truth, wide.classes)
    x_test = wide.new[wide.labelled][y_true.any(axis=1)]
    y_true = y_true[y_true.any(axis=1)]
    assert sorted(result.model) == ["KNN", "NB"]
    for model, *actual in result.itertuples(index=False):
        probs = METHODS[model](wide.x, wide.y, x_test)
        log_loss = -np.log(np.maximum((probs * y_true).sum(axis=1), 2.0**-52)).mean()
        brier = np.square(probs - y_true).sum(axis=1).mean()
        assert actual == pytest.approx(
            [len(y_true), log_loss, brute_force.roc_auc(y_true, probs), brier]
        )
