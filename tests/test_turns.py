from pathlib import Path

import numpy as np
import pytest

from conclave import Model, NaiveBayes, RandomForest, RandomSubspace, Stacking
from conclave.learners import turns
from conclave.runtime.workspace import get_shared_dir
from conclave.trees import panel
from tests.support import make_blobs, make_features_df


@pytest.fixture
def stored_forests(spark, monkeypatch) -> list[tuple[int, int]]:
    """Treat all forests as large and record (forest count, temporary member directory count) per scoring call."""
    shared_dir = Path(get_shared_dir(spark))
    original_score = panel.ForestPanel.score
    calls = []

    def spy_score(forest_panel, *args, **kwargs):
        calls.append((forest_panel.size, len(list(shared_dir.glob("member-*")))))
        return original_score(forest_panel, *args, **kwargs)

    monkeypatch.setattr(turns, "NODES_AT_ONCE", 0)
    monkeypatch.setattr(panel.ForestPanel, "score", spy_score)
    yield calls
    assert not list(shared_dir.glob("member-*"))


def _collect_column(df, column: str) -> np.ndarray:
    return np.array(
        [row[0] for row in df.orderBy("row_id", "features").select(column).collect()]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, panel.BROADCAST_BYTES])
def test_temporary_ensemble_stores_one_forest_at_a_time_and_matches_regular_fit(
    stored_forests, monkeypatch, broadcast_bytes
):
    train_df = make_features_df(*make_blobs(200, spread=3))
    learner = RandomSubspace(RandomForest(trees=3), members=2)
    query_df = train_df.withColumn("row_id", train_df.row_id % 150)
    expected = _collect_column(
        learner.fit(train_df).transform(query_df), "members.probabilities"
    )

    monkeypatch.setattr(panel, "BROADCAST_BYTES", broadcast_bytes)
    with learner.brief_model(train_df) as model:
        scored_df = model.transform(query_df)
    assert stored_forests == [(2, 0), (1, 1), (1, 1)]
    np.testing.assert_allclose(
        _collect_column(scored_df, "members.probabilities"), expected, atol=1e-12
    )


def test_stacking_stores_forests_one_fold_at_a_time(stored_forests, monkeypatch):
    train_df = make_features_df(*make_blobs(200, spread=3))
    learner = Stacking({"forest": RandomForest(trees=3), "nb": NaiveBayes()}, folds=2)
    actual = learner.out_of_fold(train_df).orderBy("row_id").collect()
    assert stored_forests == [(1, 1), (1, 1)]

    monkeypatch.setattr(turns, "NODES_AT_ONCE", np.inf)
    expected = learner.out_of_fold(train_df).orderBy("row_id").collect()
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [row[3] for row in expected], atol=1e-12
    )
