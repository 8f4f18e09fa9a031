import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from conclave import (
    AdaBoost,
    Bagging,
    DecisionTree,
    FitError,
    LogisticRegression,
    Model,
    NaiveBayes,
    NearestNeighbors,
    NeighborBoost,
    RandomForest,
    Redrawn,
    Stacking,
    SupportVectorMachine,
)
from conclave.ensembles.boosting import BoostingHistory
from conclave.functions.arrays import argmax, array_literal, settle_ties
from conclave.inspection.structure import summary
from conclave.queries.neighbors import canberra
from tests import brute_force
from tests.support import make_blobs, make_features_df, to_sorted_pandas, stack


def test_vote_weights_and_stopping_rules():
    binary = BoostingHistory("binary", 1.0, 2)
    multiclass = BoostingHistory("samme", 1.0, 3)
    assert binary.record(0, 0.2) == pytest.approx((5 * 0.125, 5 * 0.5))
    assert multiclass.record(0, 1 / 3) == pytest.approx((6 / 12, 6 / 3))
    assert binary.record(1, 0.5) is None and binary.alphas == pytest.approx(
        [math.log(2)]
    )
    assert multiclass.record(1, 0.0) is None and multiclass.alphas == pytest.approx(
        [math.log(4), 1]
    )

    chance_level_history = BoostingHistory("binary", 1.0, 2)
    assert chance_level_history.record(0, 0.5) and chance_level_history.alphas == [0.1]
    with pytest.raises(FitError, match="no better than chance"):
        BoostingHistory("samme", 1.0, 3).record(0, 2 / 3)


def test_binary_boosting_rejects_multiclass_labels():
    with pytest.raises(FitError, match="exactly two classes"):
        AdaBoost(LogisticRegression(), algorithm="binary").fit(
            make_features_df(*make_blobs(30))
        )


def test_argmax_treats_rounding_differences_as_ties(spark):
    assert (
        spark.range(1)
        .select(argmax(settle_ties(array_literal([0.3, 0.1 + 0.2, 0.2]))))
        .first()[0]
        == 0
    )


@pytest.mark.parametrize(
    "base",
    [
        NaiveBayes(),
        LogisticRegression(),
        SupportVectorMachine(probability=True, tol=0.1),
    ],
    ids=lambda base: type(base).__name__,
)
def test_class_missing_from_bootstrap_sample_has_zero_probability(base):
    points, labels = make_blobs(40, classes=2)
    labels[0] = 2
    df = make_features_df(points, labels)
    model = Bagging(base, members=6).fit(df)
    rare_class_row = (
        model.transform(df.where("label = 2"))
        .select(model.learner.draws(df), "members.probabilities")
        .first()
    )
    draws, probabilities = map(np.array, rare_class_row)
    assert 0 in draws and draws.any()
    np.testing.assert_array_equal(probabilities[:, 2] > 0, draws > 0)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)


def test_out_of_fold_predictions_do_not_leak_labels():
    """A 1-NN model would reproduce every random label if the scored row were in its training set."""
    points = make_blobs(90)[0]
    labels = np.random.default_rng(5).integers(0, 3, 90)
    site = np.arange(90) % 3
    stacker = Stacking({"knn": NearestNeighbors(k=1)}, folds="site", method="choice")
    meta_features = stack(
        to_sorted_pandas(
            stacker.out_of_fold(make_features_df(points, labels, site=site))
        ).meta_features
    )
    for holdout_mask in (site == fold for fold in range(3)):
        neighbor_indices, _ = brute_force.neighbors(
            points[holdout_mask], points[~holdout_mask], 1
        )
        np.testing.assert_array_equal(
            meta_features[holdout_mask], labels[~holdout_mask][neighbor_indices]
        )


EDGE_CASE_ENSEMBLES = {
    "shallow forests": lambda: AdaBoost(
        RandomForest(trees=2, max_depth=2), rounds=2, algorithm="samme.r"
    ),
    "own metric": lambda: AdaBoost(
        Redrawn(NearestNeighbors(metric=canberra)), rounds=2
    ),
    "nested": lambda: Bagging(
        AdaBoost(DecisionTree(max_depth=5, min_samples_leaf=9), rounds=2), members=2
    ),
    "mllib": lambda: Bagging(DecisionTreeClassifier(maxDepth=2), members=2),
    "neighbor weights": lambda: NeighborBoost(rounds=2),
}


@pytest.mark.parametrize("kind", EDGE_CASE_ENSEMBLES)
def test_save_load_round_trip(tmp_path, kind):
    points, labels = make_blobs(70, spread=2)
    df = make_features_df(points, np.array(["10", "2", "é'\\"])[labels])
    model = EDGE_CASE_ENSEMBLES[kind]().fit(df)
    model.save(str(tmp_path))
    loaded = Model.load(str(tmp_path))
    before, after = (
        to_sorted_pandas(m.transform(df).drop("members")) for m in (model, loaded)
    )
    pd.testing.assert_frame_equal(after, before)
    assert np.mean(after.prediction == after.label) > 0.6
    assert summary(loaded).collect() == summary(model).collect()


def test_save_rejects_unserializable_model(tmp_path):
    model = NearestNeighbors(weighting=lambda distance: distance).fit(
        make_features_df(*make_blobs(10))
    )
    with pytest.raises(ValueError, match="top-level"):
        model.save(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Model.load(str(tmp_path))
