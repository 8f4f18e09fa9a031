from pathlib import Path

import pytest

from conclave import AdaBoost, NaiveBayes, NearestNeighbors, Redrawn
from conclave.ensembles import boosting
from conclave.neighbors import index, shortlists
from conclave.runtime.workspace import get_shared_dir
from tests.support import make_blobs, make_features_df


def test_each_round_replaces_stored_weights_without_changing_errors(spark, monkeypatch):
    df = make_features_df(*make_blobs(300, spread=3))
    learner = AdaBoost(NaiveBayes(), rounds=4, algorithm="samme.r")
    expected = learner.fit(df).panel.histories[0].errors
    original_assess = boosting._RowWeights.assess
    paths_by_round = []
    shared_dir = Path(get_shared_dir(spark))

    def spy_assess(weights, *args):
        result = original_assess(weights, *args)
        paths_by_round.append(
            set(shared_dir.glob("weights-*")) | set(shared_dir.glob("*/rdd-*"))
        )
        return result

    monkeypatch.setattr(boosting, "CHECKPOINT_WEIGHTS", 0)
    monkeypatch.setattr(boosting._RowWeights, "assess", spy_assess)
    assert learner.fit(df).panel.histories[0].errors == expected and len(expected) == 4
    assert [len(paths - paths_by_round[0]) for paths in paths_by_round] == [
        0,
        1,
        1,
        1,
    ] and not list(shared_dir.glob("weights-*"))


@pytest.mark.parametrize("broadcast_rows", [0, index.BROADCAST_ROWS])
def test_boosted_knn_releases_per_round_search_state(
    spark, monkeypatch, broadcast_rows
):
    df = make_features_df(*make_blobs(150, width=3, spread=2))
    learner = AdaBoost(Redrawn(NearestNeighbors(3, "distance")), rounds=2)
    original_combine = index.NeighborIndex.combine
    cached_states = []

    def spy_combine(indexes):
        cached_states.extend(
            vars(knn_index).get("_cells") or vars(knn_index).get("_whole")
            for knn_index in indexes
        )
        return original_combine(indexes)

    monkeypatch.setattr(index, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(shortlists, "PLACES_PER_NEIGHBOR", 1)
    monkeypatch.setattr(index.NeighborIndex, "combine", spy_combine)
    learner.fit(df)
    assert cached_states == [None, None] and not list(
        Path(get_shared_dir(spark)).glob("neighbors-*")
    )
