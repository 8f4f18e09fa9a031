import numpy as np
import pytest

from conclave.queries import logistic
from tests import brute_force
from tests.brute_force import (
    fit_logistic,
    logistic_objective,
    logistic_probabilities,
    one_hot,
    standardize,
)
from tests.support import uses_query, stack


@uses_query(logistic.logreg_classify)
def test_multinomial_probabilities(result, wide):
    probs = wide.likeliest(result)
    np.testing.assert_allclose(
        probs, logistic_probabilities(wide.x, wide.y, wide.new), atol=2e-3
    )
    np.testing.assert_allclose(
        brute_force.softmax(stack(result.decisions)), probs, atol=1e-12
    )
    np.testing.assert_allclose(stack(result.decisions).sum(axis=1), 0, atol=1e-8)
    np.testing.assert_array_equal(result.confidence, probs.max(axis=1))


@uses_query(logistic.logreg_balanced)
def test_balanced_probabilities(result, wide):
    targets = one_hot(wide.y, wide.classes)
    weights = targets @ (1 / targets.mean(axis=0)) / len(wide.classes)
    expected = logistic_probabilities(wide.x, wide.y, wide.new, weights)
    np.testing.assert_allclose(wide.likeliest(result), expected, atol=2e-3)


@uses_query(logistic.logreg_l1_one_vs_rest)
def test_l1_one_vs_rest_probabilities(result, wide):
    x_train, x_test = standardize(wide.x, wide.new)
    coefs = np.vstack(
        [
            fit_logistic(x_train, one_hot(wide.y, [label]), ridge=0, lasso=1)
            for label in wide.classes
        ]
    )
    ovr_probs = brute_force.sigmoid(brute_force.add_intercept_column(x_test) @ coefs.T)
    np.testing.assert_allclose(
        wide.likeliest(result),
        ovr_probs / ovr_probs.sum(axis=1, keepdims=True),
        atol=2e-3,
    )


@uses_query(logistic.logreg_coefficients)
def test_coefficient_table(result, wide):
    (x,), targets = standardize(wide.x), one_hot(wide.y, wide.classes)
    coefs = np.roll(
        result.pivot(
            index="label_num", columns="feature_index", values="coefficient"
        ).to_numpy(),
        -1,
        1,
    )
    expected_coefs = fit_logistic(x, targets)
    assert logistic_objective(coefs, x, targets)[0] == pytest.approx(
        logistic_objective(expected_coefs, x, targets)[0], rel=1e-6
    )
    assert coefs[:, -1].sum() == pytest.approx(0, abs=1e-9)
    importances = result.groupby("feature_index").importance.max()
    magnitudes = np.abs(expected_coefs[:, :-1]).mean(axis=0)
    assert np.isnan(importances[-1])
    np.testing.assert_allclose(
        importances.drop(-1), magnitudes / magnitudes.sum(), rtol=5e-3
    )


@uses_query(logistic.logreg_penalties)
def test_each_penalty_converges_to_optimum(result, binary):
    (x,), targets = standardize(binary.x), one_hot(binary.y, [True])
    penalties = {"none": (0, 0), "l2": (1, 0), "l1": (0, 1), "elasticnet": (0.5, 0.5)}
    assert set(result.penalty) == set(penalties)
    for row in result.itertuples():
        actual_coefs = np.append(row.coefficients, row.intercept)[None]
        expected_coefs = fit_logistic(x, targets, 1, *penalties[row.penalty])
        for coefs in actual_coefs, expected_coefs:
            assert row.objective == pytest.approx(
                logistic_objective(coefs, x, targets, 1, *penalties[row.penalty])[0]
            )
        np.testing.assert_array_equal(actual_coefs == 0, expected_coefs == 0)


@uses_query(logistic.regularization_path)
def test_regularization_path(result, binary):
    by_class = binary.fitted.groupby("label").row_id
    fold_ids = (5 * by_class.cumcount() // by_class.transform("size")).to_numpy()
    assert len(result) == 50
    for row in result.itertuples():
        fit_args = (
            binary.x[fold_ids != row.fold],
            one_hot(binary.y[fold_ids != row.fold], [True]),
            row.c,
        )
        assert row.c == pytest.approx(
            10 ** (-4 + 8 * row.c_index / 9)
        ) and row.row_count == np.sum(fold_ids == row.fold)
        for coefs in np.append(row.coefficients, row.intercept)[None], fit_logistic(
            *fit_args
        ):
            assert row.objective == pytest.approx(
                logistic_objective(coefs, *fit_args)[0]
            )
        is_correct = (binary.x @ row.coefficients + row.intercept > 0) == binary.y
        assert row.accuracy == pytest.approx(is_correct[fold_ids == row.fold].mean())
    assert set(result.c_index[result.is_best]) == {
        result.groupby("c_index").accuracy.mean().round(12).idxmax()
    }


def compute_agreement_rate(kernel, data, predictions) -> float:
    """Return the fraction of predictions that match the exact SVM solution, plus a small-sample tolerance."""
    x_train, x_test = standardize(data.x, data.new)
    return np.mean(
        predictions == brute_force.svm_labels(kernel, x_train, data.y, x_test)
    ) + 0.5 / np.sqrt(len(x_test))
