import hashlib

import numpy as np
import pytest

from conclave.llm.clustering import (
    Clustering,
    Grid,
    cluster_embeddings,
    nearest_centroids,
)
from conclave.runtime.workspace import create_small_dataframe
from tests.llm.samples import with_conflicting_columns
from tests.support import make_blobs


def embeddings(rows):
    df = create_small_dataframe("vec_id long, embedding array<double>", rows).coalesce(
        3
    )
    return with_conflicting_columns(df).selectExpr(
        "*", "1 AS cluster", "2 AS vector", "3 AS features", "4 AS code"
    )


def run_lloyd_kmeans(ids, vectors: np.ndarray, config: Clustering = Clustering()):
    """Run brute-force Lloyd's k-means and return the assignments, squared distances and centroids."""
    sample_keys = [
        (
            "~"
            if vec_id is None
            else hashlib.sha256(f"{config.seed}:{vec_id}".encode()).hexdigest()
        )
        for vec_id in ids
    ]
    centroids = np.array(
        [
            vector
            for _, vector in sorted(zip(sample_keys, vectors.tolist()))[
                : config.clusters
            ]
        ]
    )
    for iteration in range(config.rounds + 1):
        distances = np.square(vectors[:, None] - centroids).sum(axis=2)
        labels = distances.argmin(axis=1)
        for cluster_id in set(labels) if iteration < config.rounds else ():
            centroids[cluster_id] = vectors[labels == cluster_id].sum(axis=0) // np.sum(
                labels == cluster_id
            )
    return labels, distances.min(axis=1), centroids


def assert_equals_lloyd(rows, config, invalid_rows=()):
    assignments_df, centroids_df = cluster_embeddings(
        embeddings([*rows, *invalid_rows]), config
    )
    ids, vectors = zip(*rows)
    labels, distances, centroids = run_lloyd_kmeans(
        ids, config.integers(np.array(vectors)), config
    )
    assignments = assignments_df.collect()
    assert sorted((row[:3] for row in assignments), key=str) == sorted(
        zip(ids, labels.tolist(), distances.tolist()), key=str
    )
    expected_stats = [
        (i, row.tolist(), sum(labels == i), distances[labels == i].sum())
        for i, row in enumerate(centroids)
    ]
    assert list(map(tuple, centroids_df.collect())) == expected_stats
    return np.mean([row.candidates > 1 for row in assignments])


@pytest.mark.parametrize("bits", range(1, 9))
def test_intervals_bound_distances_and_candidates_include_nearest_centroid(bits):
    rng = np.random.default_rng(bits)
    vectors = np.rint(rng.standard_t(2, (400, 7)) * [0, 1, 3, 10, 100, 1e4, 1]).astype(
        np.int64
    )
    grid = Grid.around(
        vectors[0], vectors.std(axis=0), vectors.min(axis=0), vectors.max(axis=0), bits
    )
    codes = grid.encode(vectors)
    centroids = vectors[[0, 1, 1, 2, 3]]
    lower, upper = grid.intervals(codes, centroids)
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    squared_norms = np.square(vectors).sum(axis=1)[:, None]
    assert codes.shape == (400, -(-7 * bits // 8))
    assert np.all(
        (lower <= distances - squared_norms) & (distances - squared_norms <= upper)
    )
    assert grid.candidates(codes, centroids)[
        np.arange(400), distances.argmin(axis=1)
    ].all()


def test_finer_quantization_fetches_fewer_vectors_with_same_result():
    rows = list(enumerate(make_blobs(1500, classes=6, width=12)[0].tolist()))
    coarse_fetch_rate, fine_fetch_rate = (
        assert_equals_lloyd(rows, Clustering(width=12, clusters=6, cell_bits=bits))
        for bits in (1, 5)
    )
    assert fine_fetch_rate < 0.4 < coarse_fetch_rate


def test_handles_ties_duplicates_null_ids_and_invalid_vectors():
    lattice = [[x / 64, y / 64] for x in range(-3, 4) for y in range(-3, 4)]
    rows = [
        *enumerate(lattice + [[0.0, -0.0]] * 60),
        (3, [1.0, 1.0]),
        (None, [0.5, -0.5]),
        (200, [1e308, -1e300]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [float("nan"), 0.0],
        [0.0, float("-inf")],
    ]
    assert_equals_lloyd(
        rows, Clustering(width=2, clusters=8), list(enumerate(invalid_vectors, 300))
    )


def test_fewer_vectors_than_clusters_and_empty_input():
    assert_equals_lloyd(
        [(1, [0.1, -0.1]), (2, [0.3, 0.2])], Clustering(width=2, rounds=1)
    )
    assert [
        df.count() for df in cluster_embeddings(embeddings([]), Clustering(rounds=1))
    ] == [0, 0]


def test_assigns_new_vectors_to_nearest_saved_centroid():
    config = Clustering(width=4, clusters=4)
    centroids = np.array([[9, 0, 0, 0], [-9, 0, 0, 0], [9, 0, 0, 0], [900] * 4])
    centroids_df = create_small_dataframe(
        "cluster int, centroid array<long>", reversed(list(enumerate(centroids)))
    )
    vectors = np.vstack([make_blobs(200)[0], 20 + make_blobs(50)[0], np.zeros((1, 4))])
    assignments_df = nearest_centroids(
        embeddings([*enumerate(vectors.tolist()), (999, None)]), centroids_df, config
    )
    distances = np.square(config.integers(vectors)[:, None] - centroids).sum(axis=2)
    expected = list(
        zip(range(len(vectors)), distances.argmin(axis=1), distances.min(axis=1))
    )
    assert sorted(row[:3] for row in assignments_df.collect()) == expected
    assert nearest_centroids(embeddings([]), centroids_df, config).isEmpty()
    for invalid_df, case_config in (centroids_df.filter("cluster != 1"), config), (
        centroids_df,
        Clustering(width=4, clusters=3),
    ):
        with pytest.raises(ValueError, match="numbered from 0"):
            nearest_centroids(embeddings([]), invalid_df, case_config)
