"""K-nearest-neighbour (KNN) joins, classification and regression."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col, exp, inline, lit, struct

from conclave.ensembles.redrawing import Redrawn
from conclave.functions.distances import Metric, canberra
from conclave.learners.knn import (
    NearestNeighbors,
    NearestNeighborsRegressor,
    mean_target,
)
from conclave.neighbors import joins
from conclave.neighbors.descent import approximate_knn_graph
from conclave.operators.metrics import regression_scores
from conclave.operators.moments import covariance_matrix
from conclave.operators.validation import is_valid_vector
from conclave.plans.presets import preset
from conclave.queries import tables


def knn_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest training rows for each test row."""
    train_df, test_df = tables.load_measurements(spark, sf_dir)
    return joins.knn_join(test_df, train_df)


def knn_join_approximate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five approximate nearest training rows per test row, using far fewer comparisons than an exact join."""
    train_df, test_df = tables.load_measurements(spark, sf_dir)
    return joins.approximate_knn_join(test_df, train_df)


def knn_self_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each training row's five nearest neighbours on standardized features, excluding self-matches."""
    return joins.knn_self_join(
        tables.read_training_rows(spark, sf_dir), standardize=True
    )


def knn_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return directed edges from each 2D point to its five nearest neighbours."""
    return joins.to_graph(joins.knn_self_join(tables.plane_points(spark, sf_dir)))


def knn_graph_approximate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an approximate 5-NN graph of all valid training rows, labelled or not, on standardized features."""
    valid_df = tables.to_feature_vectors(
        tables.read(spark, sf_dir, "train_rows")
    ).filter(is_valid_vector("features"))
    return approximate_knn_graph(valid_df, standardize=True).edges


def knn_braycurtis_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest training rows by Bray-Curtis dissimilarity on counts, which is not a true metric."""
    train_df, test_df = tables.counts(spark, sf_dir)
    return joins.knn_join(test_df, train_df, metric="braycurtis")


def knn_cosine_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each embedding's five nearest neighbours by cosine distance."""
    return joins.knn_self_join(tables.embeddings(spark, sf_dir), metric="cosine")


def knn_join_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest training rows by Manhattan, Chebyshev and Minkowski (p=3) distance."""
    train_df, test_df = tables.binary(spark, sf_dir)
    metrics = {
        "manhattan": Metric("manhattan"),
        "chebyshev": Metric("chebyshev"),
        "minkowski3": Metric("minkowski", 3),
    }
    index = joins.build_index(train_df)
    neighbors = {
        name: joins.search(replace(index, metric=metric), test_df, k=5)
        for name, metric in metrics.items()
    }
    return tables.union_with_source("metric", neighbors)


def knn_metric_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest training rows using metrics that account for feature scale, correlation or weight."""
    train_df, test_df = tables.binary(spark, sf_dir)
    index = joins.build_index(train_df)
    covariance = covariance_matrix(index.rows, index.width)
    metrics = {
        "mahalanobis": Metric("mahalanobis", covariance=covariance),
        "seuclidean": Metric("seuclidean", variances=covariance.diagonal()),
        "weighted_minkowski": Metric("minkowski", 2, weights=range(1, index.width + 1)),
        "canberra": Metric("canberra"),
    }
    neighbors = {
        name: joins.search(replace(index, metric=metric), test_df, k=5)
        for name, metric in metrics.items()
    }
    return tables.union_with_source("metric", neighbors)


def knn_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify test rows by an unweighted vote of their five nearest neighbours."""
    return (
        tables.load_measurements(spark, sf_dir)
        .solve(NearestNeighbors())
        .select("row_id", "prediction", "probabilities")
    )


def knn_distance_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify test rows with distance-weighted KNN on standardized features."""
    predictions = tables.load_measurements(spark, sf_dir).solve(
        preset("distance_weighted_knn")
    )
    return predictions.select("row_id", "prediction", "probabilities")


def knn_row_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify test rows with 3-NN, weighting each vote by sample weight divided by distance."""
    learner = NearestNeighbors(
        k=3, weighting="guarded", ties="nearest", weight_col="sample_weight"
    )
    predictions = tables.binary(spark, sf_dir).weighted().solve(learner)
    return predictions.select(
        "row_id", "prediction", array_max("tallies").alias("vote")
    )


def exponential_decay(distance: Column) -> Column:
    return exp(-distance)


def knn_custom_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify test rows using custom distance and vote-weighting functions."""
    learner = NearestNeighbors(
        metric=Metric("own", function=canberra, triangle=True),
        weighting=exponential_decay,
    )
    predictions = tables.binary(spark, sf_dir).solve(learner)
    return predictions.selectExpr(
        "row_id", "prediction", "probabilities[1] AS probability"
    )


def knn_regress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return uniform and distance-weighted 5-NN regression predictions from a single neighbour search."""
    predictions = tables.regression(spark, sf_dir).solve(NearestNeighborsRegressor())
    weighted_mean = mean_target(col("neighbors"), "distance")
    return predictions.select(
        "row_id", "prediction", weighted_mean.alias("weighted_prediction")
    )


def regression_r2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute R-squared for uniform and distance-weighted KNN regression on standardized features."""
    predictions = tables.regression(spark, sf_dir).solve(
        NearestNeighborsRegressor(standardize=True)
    )
    prediction_structs = (
        struct(lit(name), mean_target(col("neighbors"), name))
        for name in ("uniform", "distance")
    )
    long_df = predictions.select(
        "label", inline(array(*prediction_structs)).alias("weighting", "prediction")
    )
    return regression_scores(long_df, ["weighting"])


def knn_resampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 3-NN predictions and neighbour IDs for test rows, using a weighted resample of the training set."""
    learner = Redrawn(
        NearestNeighbors(k=3, weighting="distance"), weight_col="sample_weight"
    )
    predictions = tables.binary(spark, sf_dir).weighted().solve(learner)
    return predictions.selectExpr(
        "row_id", "prediction", "probabilities", "neighbors.neighbor_id AS neighbor_ids"
    )
