import numpy as np
import pytest
from pyspark.sql.functions import col

from conclave import Bagging, NearestNeighbors
from conclave.neighbors import cells, index
from tests.support import make_blobs, make_features_df


@pytest.mark.parametrize("shared_places", [4, 1])
def test_bagged_members_share_layouts_and_find_same_neighbors(
    monkeypatch, shared_places
):
    features, labels = make_blobs(160, width=3, spread=2)
    df = make_features_df(np.round(features), labels).withColumn(
        "w", 1 + col("row_id") % 3
    )
    # Rounding creates distance ties and duplicate vectors, and the union adds duplicate row IDs.
    learner = Bagging(NearestNeighbors(3, standardize=True, weight_col="w"))
    model = learner.fit(df.union(df.filter("row_id < 20")))
    layout_row_counts = []
    original_layout_of = cells.Layout.of

    def collect_neighbors():
        return (
            model.transform(df)
            .orderBy("row_id")
            .select("members.neighbors", "probabilities")
            .collect()
        )

    def spy_layout_of(geometry, sizes, *args):
        layout_row_counts.append(sizes.sum())
        return original_layout_of(geometry, sizes, *args)

    expected = collect_neighbors()
    monkeypatch.setattr(index, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(index, "SHARED_PLACES", shared_places)
    monkeypatch.setattr(cells, "CELL_ROWS", 50)
    monkeypatch.setattr(cells.Layout, "of", spy_layout_of)
    model.panel.inner.index._written()
    assert collect_neighbors() == expected
    # With at most k shared candidates per query, most queries fall back to the per-member search.
    assert (
        max(layout_row_counts) <= 180
        if shared_places > 1
        else len(layout_row_counts) == 3
    )
