from dataclasses import replace

import numpy as np
import pytest

from conclave import preset
from conclave.queries import tables
from tests import brute_force
from tests.brute_force import gaussian_posteriors, one_hot, softmax
from tests.support import to_sorted_pandas, stack


def assert_predictions_match_votes(result, data):
    errors = result.errors[0]
    num_classes = len(data.classes)
    assert 1 <= len(errors) <= 50 and errors.max() < 1 - 1 / num_classes
    alphas = np.array(
        [
            np.log((num_classes - 1) * (1 - error) / error) if error else 1.0
            for error in errors
        ]
    )
    class_scores = np.einsum(
        "irk,r->ik", one_hot(stack(result.votes), data.classes), alphas
    )
    assert (
        result.prediction.tolist() == data.classes[class_scores.argmax(axis=1)].tolist()
    )


def fit_boosted_naive_bayes(data):
    def fit_predict(weights):
        probs = gaussian_posteriors(
            data.x, data.y, np.vstack([data.x, data.new]), weights, 1e-9
        )
        return np.split(data.classes[probs.argmax(axis=1)], [len(data.x)])

    errors, alphas, votes = brute_force.samme(fit_predict, data.y)
    return (
        errors,
        alphas,
        np.cumsum(alphas[:, None, None] * one_hot(votes, data.classes), axis=0),
    )


@pytest.mark.parametrize("variant", ["gaussian", "multinomial", "bernoulli"])
def test_boosted_naive_bayes_presets_match_reference_in_early_rounds(
    spark, folder, binary, counts, variant
):
    data, load_problem = (
        (binary, tables.binary) if variant == "gaussian" else (counts, tables.counts)
    )
    x_train, x_all = data.x, np.vstack([data.x, data.new])
    x_train, x_all = (
        (x_train > 0, x_all > 0)
        if variant == "bernoulli"
        else brute_force.standardize(x_train, x_all)
    )

    def compute_posteriors(weights):
        if variant == "gaussian":
            return gaussian_posteriors(x_train, data.y, x_all, weights, 1e-9)
        weights_by_class = one_hot(data.y, data.classes).T * weights
        if variant == "bernoulli":
            rates = (weights_by_class @ x_train + 1) / (
                weights_by_class.sum(axis=1, keepdims=True) + 2
            )
            return softmax(
                np.log(weights_by_class.sum(axis=1))
                + x_all @ np.log(rates).T
                + ~x_all @ np.log1p(-rates).T
            )
        sums = weights_by_class @ (x_train - x_train.min() + 1e-8) + 1
        x_shifted = np.maximum(x_all - x_train.min() + 1e-8, 0)
        return softmax(
            np.log(weights_by_class.sum(axis=1))
            + x_shifted @ np.log(sums / sums.sum(axis=1, keepdims=True)).T
        )

    actual = to_sorted_pandas(
        load_problem(spark, folder)
        .solve(preset(f"adaboost_{variant}_nb", rounds=4))
        .drop("members")
    )
    np.testing.assert_allclose(
        stack(actual.probabilities),
        brute_force.samme_r(compute_posteriors, data.y, 4),
        atol=1e-5,
    )
