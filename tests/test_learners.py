import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import Pipeline

from conclave import InvalidData, LogisticRegression, NaiveBayes, SupportVectorMachine
from conclave.errors import ConvergenceWarning
from conclave.learners import lockstep
from conclave.learners.base import open_training_set
from conclave.learners.training import Sample
from tests import brute_force
from tests.support import (
    make_blobs,
    make_features_df,
    to_sorted_pandas,
    physical_plan,
    session_settings,
    stack,
)


@pytest.mark.parametrize(
    ("features", "labels", "complaint"),
    [
        ([[1.0], [None]], [0, 1], "null, NaN or infinite"),
        ([[1.0], [1.0, 2.0]], [0, 1], "differ in length"),
        ([[1.0], [2.0]], [0, None], "must not be null"),
        ([[1.0], [2.0]], [0.5, 1.0], "must hold classes"),
    ],
)
def test_fit_rejects_invalid_training_data(features, labels, complaint):
    with pytest.raises(InvalidData, match=complaint):
        NaiveBayes().fit(make_features_df(features, labels))


def test_gaussian_naive_bayes_handles_constant_feature_and_outliers():
    model = NaiveBayes().fit(
        make_features_df([[1, 5], [3, 5], [6, 1], [8, 3], [10, 5]], list("aabbb"))
    )
    scored_df = model.transform(make_features_df([[7, 5], [2, 4], [1e300, -1e300]]))
    assert "Exchange" not in physical_plan(scored_df)
    result = to_sorted_pandas(scored_df)
    assert result.prediction.tolist()[:2] == ["a", "b"] and result.probabilities[0][
        0
    ] == pytest.approx(0.944190)
    assert result.probabilities[2].sum() == pytest.approx(1)
    with pytest.raises(PythonException, match="exactly 2 features"):
        model.transform(make_features_df([[1.0]])).collect()


def test_multinomial_shift_matches_fit_on_shifted_features():
    points, labels = make_blobs(60)
    (scaled,) = brute_force.standardize(points)
    model = NaiveBayes("multinomial", standardize=True, shift="feature").fit(
        make_features_df(points, labels)
    )
    counts = (
        brute_force.one_hot(labels, range(3)).T @ (scaled - scaled.min(axis=0) + 1e-8)
        + 1
    )
    np.testing.assert_allclose(
        np.exp(model.panel.members[0].log_rate),
        counts / counts.sum(axis=1, keepdims=True),
    )


@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_elastic_net_converges_to_minimum_with_both_solvers(solver):
    (points, labels), weights = make_blobs(150, spread=3), np.arange(150) % 3 * 1.0
    learner = LogisticRegression(
        c=0.1, penalty="elasticnet", weight_col="weight", solver=solver, tol=1e-7
    )
    (member,) = learner.fit(
        make_features_df(points, labels, weight=weights)
    ).panel.members
    problem = points, brute_force.one_hot(labels, range(3)), 0.1 * weights, 0.5, 0.5
    for params in np.column_stack(
        [member.coefficients, member.intercepts]
    ), brute_force.fit_logistic(*problem):
        assert member.objective == pytest.approx(
            brute_force.logistic_objective(params, *problem)[0], rel=1e-4
        )


def test_logistic_regression_handles_offset_collinear_and_constant_features():
    points, labels = make_blobs(120, classes=2, spread=3)
    features = np.column_stack([points + 250_000, points[:, 0], np.full(120, 0.1)])
    actual = to_sorted_pandas(
        LogisticRegression()
        .fit(make_features_df(features, labels))
        .transform(make_features_df(features))
    )
    expected = brute_force.logistic_probabilities(features, labels, features)
    np.testing.assert_allclose(stack(actual.probabilities), expected, atol=1e-4)


@pytest.mark.parametrize(
    "learner",
    [
        NaiveBayes(standardize=True),
        LogisticRegression(standardize=True),
        SupportVectorMachine(tol=0.05),
    ],
    ids=lambda learner: type(learner).__name__,
)
def test_fit_ignores_rows_outside_sample_scope(learner):
    """The excluded rows are outliers and belong to a separate class."""
    points, labels = make_blobs(90, classes=2)
    is_excluded = np.arange(90) >= 70
    df = make_features_df(
        points + 50 * is_excluded[:, None],
        np.where(is_excluded, 2, labels),
        outside=is_excluded,
    )
    expected = to_sorted_pandas(learner.fit(df.where("NOT outside")).transform(df))
    with open_training_set([learner], df, ["outside"]) as training:
        panel = learner.fit_panel(training, [Sample("NOT outside"), Sample()])
    ((_, actual),) = panel.predict(
        stack(expected.features), np.arange(90), np.zeros(90, int)
    )
    np.testing.assert_array_equal(actual["choice"], expected.prediction)
    output_col = "margins" if "margins" in actual else "probabilities"
    np.testing.assert_allclose(
        actual[output_col][:, 0], stack(expected[output_col])[:, 0], atol=1e-6
    )


def test_batched_svm_fit_matches_standalone_fit(monkeypatch):
    monkeypatch.setattr(lockstep, "PASS_BYTES", 5 << 20)
    df = make_features_df(*make_blobs(90, classes=2, spread=2))
    learner = SupportVectorMachine()
    other_samples = [Sample(weight=f"{1 + i % 7}D") for i in range(300)]
    with open_training_set([learner], df) as training:
        standalone, batched = (
            learner.fit_panel(training, [*samples, Sample()]).members[-1]
            for samples in ([], other_samples)
        )
    np.testing.assert_allclose(batched.machines, standalone.machines, atol=1e-8)


@pytest.mark.parametrize("kind", [LogisticRegression, SupportVectorMachine])
def test_fit_warns_when_max_iter_is_reached(kind):
    with pytest.warns(ConvergenceWarning):
        assert (
            not kind(max_iter=2)
            .fit(make_features_df(*make_blobs(60)))
            .panel.members[0]
            .converged
        )


def test_learners_work_in_pipelines_and_parameter_grids():
    df = make_features_df(*make_blobs(50))
    learner = NaiveBayes()
    model = Pipeline(stages=[learner]).fit(df, {learner.param("fit_prior"): False})
    np.testing.assert_allclose(
        np.exp(model.stages[0].panel.members[0].log_prior), 1 / 3
    )
    assert learner.fit_prior and model.stages[0].score(df) > 0.7


def test_fit_works_with_aqe_disabled_and_small_arrow_batches():
    points, labels = make_blobs(50)
    with session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    ):
        actual = to_sorted_pandas(
            LogisticRegression()
            .fit(make_features_df(points, labels))
            .transform(make_features_df(points))
        )
    expected = brute_force.logistic_probabilities(points, labels, points)
    np.testing.assert_allclose(stack(actual.probabilities), expected, atol=1e-4)
