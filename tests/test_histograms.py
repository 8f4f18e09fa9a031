import numpy as np
import pytest

from conclave import RandomForest
from conclave.trees import growth, splits
from tests.support import make_blobs, make_features_df, session_settings


@pytest.mark.parametrize("class_count", [0, 3])
@pytest.mark.parametrize("node_count", [1, 4])
def test_dense_histogram_skips_compaction_and_matches_sparse_path(
    monkeypatch, class_count, node_count
):
    rng = np.random.default_rng(0)
    criteria = splits.SplitCriteria(
        "gini", class_count, 16, 30, 1, (2,), (1,), 0.0, 0.0, 0.0, None
    )
    candidates = rng.integers(0, 5, (9, 3))
    binned = (rng.integers(0, 8, (900, 5)) * 2).astype(np.uint8)
    target = rng.integers(0, 3, 900) if class_count else rng.normal(size=900)
    entries = (
        rng.integers(0, 900, 2000),
        2 + rng.integers(0, node_count, 2000),
        rng.random(2000),
    )
    with monkeypatch.context() as patch:
        patch.setattr(splits, "DENSE_STATISTICS", 0, raising=False)
        expected = splits.build_histogram(
            criteria, candidates, binned, target, *entries
        )
    monkeypatch.delattr(splits, "_compact")
    np.testing.assert_array_equal(
        splits.build_histogram(criteria, candidates, binned, target, *entries), expected
    )


def test_small_batches_are_coalesced_before_merging_histograms(spark, monkeypatch):
    df = make_features_df(*make_blobs(600))
    merge_count = spark.sparkContext.accumulator(0)
    original_merge = growth.merge_histograms
    expected = RandomForest(trees=3, max_depth=2).fit(df).panel.nodes
    monkeypatch.setattr(
        growth,
        "merge_histograms",
        lambda left, right: merge_count.add(1) or original_merge(left, right),
    )
    with session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = RandomForest(trees=3, max_depth=2).fit(df).panel.nodes
    assert actual["row_count"] == expected["row_count"] and merge_count.value <= 4
