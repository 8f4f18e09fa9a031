import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from conclave import (
    AdaBoost,
    Bagging,
    Metric,
    Model,
    NearestNeighbors,
    NearestNeighborsRegressor,
    Redrawn,
)
from conclave.functions.distances import LowerBound
from conclave.inspection.structure import add_member_draws, member_features
from conclave.neighbors import cells, index, shortlists
from conclave.neighbors.block import nearest
from conclave.neighbors.joins import approximate_knn_join, knn_join, knn_self_join
from conclave.runtime import files
from conclave.runtime.workspace import get_shared_dir
from tests import brute_force
from tests.support import (
    ID_STEP,
    make_blobs,
    make_features_df,
    to_sorted_pandas,
    physical_plan,
    count_shuffles_with_column,
    stack,
)

VALUES = st.sampled_from([0.0, -0.0, 1.0, -1.0, 2.5, 250_000.0, 250_000.5, 1e-9, 1e12])


def squared_gap(a, b):
    """Return the squared Euclidean distance. It violates the triangle inequality, so no cell can be pruned."""
    return np.square(a - b).sum(axis=-1)


@pytest.fixture
def in_cells(monkeypatch):
    """Force the cell-partitioned search used for large tables, with limits low enough to split the test data."""
    monkeypatch.setattr(index, "BROADCAST_ROWS", 0)
    for name, value in {"CELL_ROWS": 20, "BLOCK_ROWS": 30, "VISITOR_ROWS": 100}.items():
        monkeypatch.setattr(cells, name, value)


@pytest.fixture
def crowded():
    """Return skewed data in which a third of the rows are duplicates of one vector and one row is an outlier."""
    points, labels = make_blobs(450, width=3)
    points[::3], points[1] = points[0], 1e9
    return points.round(1), labels


def assert_neighbors_match(joined_df, expected):
    actual = to_sorted_pandas(joined_df, "query_id", "neighbor_rank")
    np.testing.assert_array_equal(actual.neighbor_id // ID_STEP, expected[0].ravel())
    np.testing.assert_allclose(actual.distance, expected[1].ravel())


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    arrays(float, st.tuples(st.integers(1, 700), st.just(3)), elements=VALUES),
    arrays(float, (4, 3), elements=VALUES),
    st.integers(1, 6),
    st.sampled_from(
        [Metric(), Metric("manhattan"), Metric("chebyshev"), Metric("minkowski", 3)]
    ),
)
def test_block_search_is_exact_despite_ties_and_offsets(points, queries, k, metric):
    expected_indices, expected_distances = brute_force.neighbors(
        queries, points, k, metric.span
    )
    _, indices, distances = nearest(queries, points, k, metric)
    np.testing.assert_array_equal(indices, expected_indices.ravel())
    np.testing.assert_array_equal(distances, expected_distances.ravel())


def test_partitioned_self_join_is_exact_on_skewed_data(in_cells, crowded):
    points, _ = crowded
    joined_df = knn_self_join(make_features_df(points), k=4)
    assert not any(
        operator in physical_plan(joined_df) for operator in ("Cartesian", "NestedLoop")
    )
    assert_neighbors_match(
        joined_df, brute_force.neighbors(points, points, 4, exclude_self=True)
    )


@pytest.mark.parametrize(
    "metric",
    [*map(Metric.of, ["chebyshev", "cosine", "braycurtis", squared_gap])],
    ids=lambda metric: metric.name,
)
def test_partitioned_join_supports_other_metrics(in_cells, crowded, metric):
    points = crowded[0]
    queries = np.vstack([make_blobs(40, width=3, seed=1)[0], crowded[0][:3]])
    indices, raw_distances = brute_force.neighbors(
        metric.embed(queries), metric.embed(points), 3, metric.span
    )
    assert_neighbors_match(
        knn_join(make_features_df(queries), make_features_df(points), 3, metric),
        (indices, metric.distance(raw_distances)),
    )


def test_task_processes_queries_in_bounded_batches(in_cells, crowded, monkeypatch):
    points = crowded[0]
    queries = make_blobs(90, width=3, seed=1)[0]
    original_visit = cells.CellIndex._visit

    def visit_with_batch_limit(self, visits, exclude_self, report, schema):
        def report_with_size_check(query_batch, *results):
            if len(query_batch) > 7:
                raise MemoryError
            return report(query_batch, *results)

        return original_visit(
            self, visits, exclude_self, report_with_size_check, schema
        )

    monkeypatch.setattr(cells, "SERVED_ROWS", 7)
    monkeypatch.setattr(cells.CellIndex, "_visit", visit_with_batch_limit)
    assert_neighbors_match(
        knn_join(make_features_df(queries), make_features_df(points), 3),
        brute_force.neighbors(queries, points, 3),
    )


def test_lower_bound_prunes_search_without_changing_neighbors(
    spark, in_cells, monkeypatch
):
    points, queries = np.split(np.random.default_rng(0).random((650, 2)), [600])
    visit_counts = []
    original_visit = cells.visit_blocks
    monkeypatch.setattr(
        cells,
        "visit_blocks",
        lambda df, *args: visit_counts.append(df.count()) or original_visit(df, *args),
    )

    def measure_search_cost(lower_bound):
        distance_count = spark.sparkContext.accumulator(0)

        def distance_spy(a, b):
            distances = np.square(a - b).sum(axis=-1)
            distance_count.add(distances.size)
            return distances

        joined_df = knn_join(
            make_features_df(queries),
            make_features_df(points),
            3,
            Metric("own", function=distance_spy, lower_bound=lower_bound),
        )
        assert_neighbors_match(
            joined_df, brute_force.neighbors(queries, points, 3, squared_gap)
        )
        return np.array([visit_counts[-1], distance_count.value])

    assert np.all(
        5
        * measure_search_cost(
            LowerBound("manhattan", lambda _, distances: distances**2 / 2)
        )
        < measure_search_cost(None)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(arrays(float, (200, 3), elements=VALUES), arrays(float, (4, 3), elements=VALUES))
def test_bray_curtis_lower_bound_pruning_is_exact(points, queries):
    metric = Metric("braycurtis")
    expected, _ = brute_force.neighbors(queries, points, 4, metric.span)
    np.testing.assert_array_equal(
        nearest(queries, points, 4, metric)[1], expected.ravel()
    )


@pytest.mark.parametrize("unit", [1.0, 1e-60, 1e60])
def test_bray_curtis_search_on_count_data_computes_few_exact_distances(
    monkeypatch, unit
):
    points, queries = np.split(
        unit * np.random.default_rng(0).poisson(1.0, (3050, 32)), [3000]
    )
    metric = Metric("braycurtis")
    pair_counts = []
    original_span = Metric.span
    expected, _ = brute_force.neighbors(queries, points, 5, metric.span)
    monkeypatch.setattr(
        Metric,
        "span",
        lambda self, a, b: pair_counts.append(len(a)) or original_span(self, a, b),
    )
    np.testing.assert_array_equal(
        nearest(queries, points, 5, metric)[1], expected.ravel()
    )
    assert sum(pair_counts) < 20 * len(queries)


def test_boosting_partitions_features_once_then_shuffles_only_weights():
    df = make_features_df(*make_blobs(300, spread=3))
    base = Redrawn(NearestNeighbors(3, "distance"))
    models = []
    one_round_shuffles, three_round_shuffles = (
        count_shuffles_with_column(
            "features", lambda: models.append(AdaBoost(base, rounds).fit(df))
        )
        for rounds in (1, 3)
    )
    assert one_round_shuffles == three_round_shuffles > 0
    assert (
        models[1].panel.voter_count == 3
        and "features" not in models[1].panel.inner.index.stored.columns
    )


def test_query_probes_each_block_once_and_prunes_distant_cells():
    pivots = np.arange(0.0, 100, 10)[:, None]
    geometry = cells.Geometry(1, [index.FeatureView.unscaled(1)], Metric(), pivots)
    layout = cells.Layout.of(
        geometry, np.ones((1, 10)), np.full((1, 10), 5.0), block_rows=5
    )

    def get_cell_ids(probe):
        return np.flatnonzero(
            (layout.first_blocks[0] == probe["block"])
            & (probe["cells"] >> layout.bits[0])
        ).tolist()

    probes_by_query = layout.within_reach(
        0, np.array([[31.0], [34.0], [44.0]]), np.full(3, 2.0)
    ).to_pylist()
    assert [sorted(map(get_cell_ids, probes)) for probes in probes_by_query] == [
        [[3]],
        [[3, 4]],
        [[4], [5]],
    ]


def test_boosting_with_shortlists_matches_full_search(request, monkeypatch):
    df = make_features_df(*make_blobs(150, width=3, spread=2))
    learner = AdaBoost(Redrawn(NearestNeighbors(3, "distance")), rounds=2)
    expected = learner.fit(df).panel.histories[0].errors
    request.getfixturevalue("in_cells")
    monkeypatch.setattr(shortlists, "PLACES_PER_NEIGHBOR", 2)
    assert (
        learner.fit(df).panel.histories[0].errors == pytest.approx(expected)
        and len(expected) == 2
    )


def test_parameterized_metrics_round_trip_and_validate_feature_count(tmp_path):
    train_df = make_features_df([[0.0, 1.0], [2.0, 0.0]], [10.0, 20.0])
    query_df = make_features_df([[0.0, 0.0]])
    metric = Metric("mahalanobis", covariance=[[9, 1], [1, 1]])
    NearestNeighborsRegressor(1, metric=metric).fit(train_df).save(str(tmp_path))
    assert Model.load(str(tmp_path)).transform(query_df).first().prediction == 20
    with pytest.raises(ValueError, match="for 3 features, not 2"):
        knn_join(query_df, train_df, metric=Metric("minkowski", 1, weights=[1, 2, 3]))


@pytest.mark.parametrize(
    "name, parameters",
    [
        ("mahalanobis", {"covariance": [[1, 2], [2, 4]]}),
        ("mahalanobis", {"covariance": [1, 2]}),
        ("mahalanobis", {}),
        ("seuclidean", {"variances": [1, 0]}),
        ("minkowski", {"weights": [1, -1]}),
        ("euclidean", {"weights": [1, 1]}),
        ("euclidean", {"lower_bound": LowerBound()}),
        ("own", {"function": squared_gap, "lower_bound": LowerBound("braycurtis")}),
    ],
)
def test_metric_rejects_invalid_parameters(name, parameters):
    with pytest.raises(ValueError):
        Metric(name, **parameters)


def test_named_metrics_return_expected_distances():
    a = np.array([1.0, 0, 3, 0])
    b = np.array([1.0, 2, 1, 0])
    distances = [
        Metric(name).span(a, b)
        for name in ("canberra", "braycurtis", "hamming", "jaccard")
    ]
    assert distances == pytest.approx([1.5, 0.5, 0.5, 1 / 3])


@pytest.mark.parametrize("route", ["broadcast", "in_cells"])
def test_bagged_members_search_their_bootstrap_sample_and_feature_subset(
    request, crowded, route
):
    if route == "in_cells":
        request.getfixturevalue(route)
    (points, labels), queries = crowded, make_blobs(30, width=3, seed=2)[0]
    model = Bagging(NearestNeighbors(), members=3, max_features=2).fit(
        make_features_df(points, labels)
    )
    actual = stack(
        to_sorted_pandas(
            model.transform(make_features_df(queries)).select(
                "row_id", "members.probabilities"
            )
        ).probabilities
    )
    draws = stack(
        to_sorted_pandas(add_member_draws(model, make_features_df(points))).draws
    )
    for member, columns in enumerate(member_features(model)):
        sample_indices = np.repeat(np.arange(len(points)), draws[:, member])
        expected = brute_force.neighbor_shares(
            points[sample_indices][:, columns],
            labels[sample_indices],
            queries[:, columns],
        )
        np.testing.assert_allclose(actual[:, member], expected)


def test_large_index_searches_members_sequentially_and_removes_temp_files(
    spark, request, crowded, monkeypatch
):
    query_df = make_features_df(make_blobs(30, width=3, seed=2)[0])
    model = Bagging(NearestNeighbors(), members=2, max_features=2).fit(
        make_features_df(*crowded)
    )
    expected = model.transform(query_df).orderBy("row_id").collect()
    members_per_layout = []
    original_layout_of = cells.Layout.of

    def layout_spy(geometry, sizes, *args):
        members_per_layout.append(np.flatnonzero(sizes.any(axis=1)).tolist())
        return original_layout_of(geometry, sizes, *args)

    request.getfixturevalue("in_cells")
    monkeypatch.setattr(index, "LAYOUT_BYTES", 0)
    monkeypatch.setattr(cells.Layout, "of", layout_spy)
    assert model.transform(query_df).orderBy(
        "row_id"
    ).collect() == expected and members_per_layout == [[0], [1]]
    assert not any(
        name.startswith(("cells", "queries"))
        for name in files.names(spark, get_shared_dir(spark))
    )


@pytest.mark.parametrize("join", [knn_join, approximate_knn_join])
def test_fewer_rows_than_neighbors(join):
    assert_neighbors_match(
        join(make_features_df([[0.0]]), make_features_df([[2.0], [-1.0]])),
        (np.array([1, 0]), np.array([1, 2])),
    )


def test_distance_weighting_uses_only_exact_matches_when_present():
    points = [[0.0], [3.0], [5.0]]
    query_df = make_features_df([[1.0], [0.0]])
    classification_df = (
        NearestNeighbors(3, "distance")
        .fit(make_features_df(points, ["a", "b", "b"]))
        .transform(query_df)
    )
    np.testing.assert_allclose(
        stack(to_sorted_pandas(classification_df).probabilities),
        [[4 / 7, 3 / 7], [1, 0]],
    )
    regression_df = (
        NearestNeighborsRegressor(3, "distance")
        .fit(make_features_df(points, [10.0, 20.0, 60.0]))
        .transform(query_df)
    )
    np.testing.assert_allclose(to_sorted_pandas(regression_df).prediction, [20, 10])


def test_rejects_unknown_metric_and_weighting():
    for param_name in "metric", "weighting":
        with pytest.raises(ValueError, match="unknown"):
            NearestNeighbors(**{param_name: "nearby"})
