import pickle
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from conclave import AdaBoost, SupportVectorMachine
from conclave.functions.kernels import Kernel, KernelMap
from conclave.learners import hinge, svm
from conclave.runtime.tasks import to_batch_rdd, batch_function, cached_blocks
from conclave.runtime.workspace import get_shared_dir
from tests import brute_force
from tests.support import make_blobs, make_features_df, to_sorted_pandas, stack


def test_caching_raw_features_over_memory_limit_gives_same_model(monkeypatch):
    df = make_features_df(*make_blobs(600, classes=2, spread=2))
    learner = SupportVectorMachine(landmarks=100)
    cached_sizes = []
    expected = learner.fit(df).panel.members[0].machines

    def cached_blocks_spy(input_df, prepare):
        cached_sizes.append(
            to_batch_rdd(input_df).flatMap(prepare).map(pickle.dumps).map(len).sum()
        )
        return cached_blocks(input_df, prepare)

    for name, value in {
        "TASK_BYTES": 0,
        "CACHED_BYTES": 100,
        "TILE_ROWS": 64,
        "cached_blocks": cached_blocks_spy,
    }.items():
        monkeypatch.setattr(hinge, name, value)
    np.testing.assert_allclose(
        learner.fit(df).panel.members[0].machines, expected, atol=1e-7
    )
    assert 0 < max(cached_sizes) < 100 * 600


def test_boosting_applies_kernel_map_once_per_row_and_preserves_votes(
    spark, monkeypatch
):
    df = make_features_df(*make_blobs(200, spread=2))
    learner = AdaBoost(SupportVectorMachine(landmarks=40), rounds=3)
    expected = learner.fit(df)
    mapped_row_count = spark.sparkContext.accumulator(0)

    def batch_function_spy(spark, func, return_type):
        return batch_function(
            spark,
            lambda vectors: mapped_row_count.add(len(vectors)) or func(vectors),
            return_type,
        )

    def fit_with_nan_features(input_df, *args):
        return hinge.fit_machines(
            input_df.withColumn("features", array(lit(np.nan))), *args
        )

    monkeypatch.setattr(hinge, "TASK_BYTES", 0)
    monkeypatch.setattr(hinge, "batch_function", batch_function_spy)
    monkeypatch.setattr(svm, "fit_machines", fit_with_nan_features)
    actual = learner.fit(df)
    assert mapped_row_count.value == 200 and len(actual.panel.histories[0].errors) == 3
    assert actual.panel.histories[0].errors == pytest.approx(
        expected.panel.histories[0].errors
    )
    votes = [
        to_sorted_pandas(model.transform(df).select("row_id", "members.choice")).choice
        for model in (actual, expected)
    ]
    np.testing.assert_array_equal(*map(stack, votes))


def test_solver_pass_returns_updates_without_hessians(monkeypatch):
    pass_results = []
    original_aggregate = hinge.aggregate

    def aggregate_spy(*args, **kwargs):
        pass_results.append(original_aggregate(*args, **kwargs))
        return pass_results[-1]

    monkeypatch.setattr(hinge, "TASK_BYTES", 0)
    monkeypatch.setattr(hinge, "aggregate", aggregate_spy)
    model = SupportVectorMachine(landmarks=60).fit(
        make_features_df(*make_blobs(200, classes=2, spread=2))
    )
    assert (
        model.panel.members[0].converged
        and max(len(pickle.dumps(result)) for result in pass_results) < 4 * 8 * 61
    )


def test_signed_kernel_map_approximates_full_sigmoid_kernel():
    landmarks, points = np.split(np.random.default_rng(0).normal(size=(700, 6)), [256])
    exact_kernel = brute_force.kernel_matrix("sigmoid", points, points, 1 / 6)
    kernel_map = KernelMap.around(Kernel("sigmoid", 1 / 6, 3), landmarks)

    def relative_error(signs) -> float:
        return np.linalg.norm(
            kernel_map(points) * signs @ kernel_map(points).T - exact_kernel
        ) / np.linalg.norm(exact_kernel)

    assert (
        relative_error(kernel_map.signs) < 0.03
        and relative_error(np.maximum(kernel_map.signs, 0)) > 0.1
    )
