import numpy as np
import pyarrow.compute as pc

from conclave.neighbors import cells, index
from conclave.neighbors.joins import knn_join
from tests import brute_force
from tests.support import ID_STEP, make_features_df, to_sorted_pandas


def squared_gap(a, b):
    """Return the squared Euclidean distance. It violates the triangle inequality, so no block can be pruned."""
    return np.square(a - b).sum(axis=-1)


def test_candidate_blocks_per_task_are_bounded_regardless_of_block_count(monkeypatch):
    rng = np.random.default_rng(0)
    original_visit_blocks = cells.visit_blocks
    points = rng.random((2000, 2))
    queries = 0.5 + rng.random((90, 2)) / 1000

    def bounded_visit_blocks(queries_df, blocks, key, search_fn, *args):
        def checked_search(*groups):
            result = search_fn(*groups)
            if (
                "stops" in result.schema.names
                and len(pc.list_flatten(result["stops"])) > 600
            ):
                raise MemoryError
            return result

        return original_visit_blocks(queries_df, blocks, key, checked_search, *args)

    monkeypatch.setattr(index, "BROADCAST_ROWS", 0)
    for name, value in {
        "CELL_ROWS": 50,
        "BLOCK_ROWS": 100,
        "LISTED_STOPS": 200,
        "visit_blocks": bounded_visit_blocks,
    }.items():
        monkeypatch.setattr(cells, name, value, raising=False)
    actual = to_sorted_pandas(
        knn_join(make_features_df(queries), make_features_df(points), 3, squared_gap),
        "query_id",
        "neighbor_rank",
    )
    expected, _ = brute_force.neighbors(queries, points, 3, squared_gap)
    np.testing.assert_array_equal(actual.neighbor_id // ID_STEP, expected.ravel())
