import pickle
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from conclave import DecisionTree, Model, RandomForest, RandomForestRegressor
from conclave.learners.base import open_training_set
from conclave.runtime.workspace import get_shared_dir
from conclave.trees import cuts, panel
from tests import brute_force
from tests.support import (
    make_blobs,
    make_features_df,
    to_sorted_pandas,
    session_settings,
    stack,
)


def cost(criterion, labels, weights):
    if criterion == "squared_error":
        return weights @ np.square(labels - np.average(labels, weights=weights))
    proportions = np.average(
        brute_force.one_hot(labels, np.unique(labels)), axis=0, weights=weights
    )
    return weights.sum() * (
        1 - proportions @ proportions
        if criterion == "gini"
        else -proportions @ np.log2(proportions)
    )


def test_scoring_in_tree_groups_matches_broadcast_forest(monkeypatch):
    df = make_features_df(*make_blobs(120))
    model = RandomForest(trees=5, max_depth=3).fit(df)
    expected = to_sorted_pandas(model.transform(df))
    monkeypatch.setattr(panel, "BROADCAST_BYTES", 30 * 60)
    assert not model.panel.map_only
    pd.testing.assert_frame_equal(to_sorted_pandas(model.transform(df)), expected)


def test_storage_size_per_node_is_bounded(spark):
    points = np.random.default_rng(0).normal(size=(3000, 3))
    existing_files = set(Path(get_shared_dir(spark)).rglob("part-*"))
    model = RandomForestRegressor(trees=20).fit(
        make_features_df(points, points.sum(axis=1))
    )
    new_files = set(Path(get_shared_dir(spark)).rglob("part-*")) - existing_files
    assert (
        0
        < sum(path.stat().st_size for path in new_files if path.exists())
        < 25 * model.panel.node_count
    )


def test_row_per_node_format_gives_same_predictions(monkeypatch):
    df = make_features_df(*make_blobs(120, spread=3))
    model = RandomForest(trees=3).fit(df)
    expected = to_sorted_pandas(model.transform(df))
    row_per_node_panel = replace(model.panel, nodes=model.panel.node_table(), cuts=None)
    monkeypatch.setattr(panel, "BROADCAST_BYTES", 0)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(replace(model, panel=row_per_node_panel).transform(df)),
        expected,
    )


def test_tree_learns_rare_classes_in_large_dataset(spark):
    """Five 20-row classes each have a binary flag set to 0; a sixth is a low outlier on a continuous feature."""
    flags = ", ".join(f"double(id div 20 != {label})" for label in range(5))
    df = spark.range(500_000).selectExpr(
        "id AS row_id",
        f"array({flags}, sin(id) - 9 * int(id div 20 = 5)) AS features",
        "least(id div 20, 6) AS label",
    )
    assert DecisionTree().fit(df).score(df.where("row_id < 2000")) == 1


@pytest.mark.parametrize("size", [2000, 100_000])
def test_binning_separates_frequent_values_despite_long_tail(size):
    rng = np.random.default_rng(0)
    x = np.where(
        rng.random(size) < 0.97,
        rng.integers(0, 2, size),
        2 + rng.lognormal(3, 1.5, size),
    )
    df = make_features_df(x[:, None], (x > 0) * 1.0)
    for learner in (
        DecisionTree(),
        RandomForest(trees=3),
        RandomForestRegressor(trees=3),
    ):
        assert learner.fit(df).score(df) == 1


def test_frequent_values_get_dedicated_bins_and_other_bins_are_balanced():
    rng = np.random.default_rng(0)
    x = np.concatenate(
        [rng.lognormal(0, 3, 30_000), np.repeat([0.5, 1.0, 7.0], [40_000, 5000, 1500])]
    )
    with open_training_set(
        [DecisionTree()], make_features_df(x[:, None], np.zeros(len(x), int))
    ) as training:
        bins = np.searchsorted(
            cuts.compute_bin_thresholds(training, ["true"], 64)[0, 0], x
        )
    assert not set(bins[:30_000]) & set(bins[30_000:]) and len(set(bins[30_000:])) == 3
    assert np.bincount(bins[:30_000]).max() < 2 * 30_000 / 64


def assert_splits_near_optimal(splits, x, y):
    """Assert that node counts, impurities and gains are correct and that splits are near optimal.

    In nodes with at least 10% of the rows, no threshold may improve the gain by more than 0.01.
    """
    nodes = to_sorted_pandas(splits, "node").set_index("node")
    one_hot_labels = brute_force.one_hot(y, np.unique(y))
    queue = [(0, np.arange(len(y)))]
    for node_id, indices in queue:
        node, gain = nodes.loc[node_id], 0
        assert node.row_count == len(indices)
        assert node.impurity == pytest.approx(
            1 - np.square(one_hot_labels[indices].mean(axis=0)).sum()
        )
        if not np.isnan(node.threshold):
            left_mask = x[indices, int(node.feature_index)] <= node.threshold
            queue += [
                (int(node.left_node), indices[left_mask]),
                (int(node.right_node), indices[~left_mask]),
            ]
            gain = node.impurity - sum(
                len(child_indices) * nodes.impurity[child]
                for child, child_indices in queue[-2:]
            ) / len(indices)
        assert node.gain == pytest.approx(gain, abs=1e-9)
        for values in x[indices].T if len(indices) >= len(y) / 10 else ():
            order = np.argsort(values)
            left_sizes = np.arange(1, len(indices))
            residual_sums = np.cumsum(
                one_hot_labels[indices[order]] - one_hot_labels[indices].mean(axis=0),
                axis=0,
            )[:-1]
            gains = np.square(residual_sums).sum(axis=1) / left_sizes / left_sizes[::-1]
            assert gains.max(where=np.diff(values[order]) > 0, initial=0) <= gain + 0.01
    assert len(queue) == len(nodes)


def test_bin_thresholds_are_independent_of_batch_size():
    df = make_features_df(*make_blobs(3000, width=2))
    thresholds = []
    for batch_size in "97", "10000":
        settings = session_settings(
            {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        )
        with settings, open_training_set([DecisionTree()], df) as training:
            thresholds.append(
                cuts.compute_bin_thresholds(training, ["true", "target = 1"], 16)
            )
    np.testing.assert_array_equal(*thresholds)


def test_small_forest_broadcast_is_compressed():
    forest = (
        RandomForest(trees=20).fit(make_features_df(*make_blobs(3000, spread=4))).panel
    )
    assert (
        forest.map_only
        and len(pickle.dumps(forest._whole.value)) < 12 * forest.node_count
    )
