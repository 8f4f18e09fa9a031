"""Test that fits and searches return the same rows when all executors are lost between any two steps."""

import numpy as np
import pytest

from conclave import (
    approximate_knn_graph,
)
from conclave.runtime.tasks import map_batches
from conclave.runtime.workspace import cached, checkpoint
from tests.support import (
    assert_same_rows,
    make_blobs,
    make_features_df,
    losing_executors,
)


@pytest.fixture(scope="module")
def rows():
    return make_features_df(*make_blobs(120, classes=2, spread=3))


def test_executor_loss_recomputes_cached_but_not_checkpointed_data(spark):
    processed_count = spark.sparkContext.accumulator(0)
    instrumented_df = map_batches(
        spark.range(10),
        lambda batch: processed_count.add(len(batch)) or [batch],
        "id long",
    )
    with losing_executors(), cached(instrumented_df.repartition(2, "id")) as cached_df:
        assert cached_df.count() == 10 and processed_count.value == 10
        checkpointed_df = checkpoint(cached_df)
        assert (
            np.sum(checkpointed_df.toArrow()["id"]) == 45
            and checkpointed_df.count() == 10
            and processed_count.value == 20
        )


def test_nn_descent_recovers_from_executor_loss(rows):
    with losing_executors():
        actual = approximate_knn_graph(rows).edges.toArrow()
    assert_same_rows(actual, approximate_knn_graph(rows).edges.toArrow())
