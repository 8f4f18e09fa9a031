"""Load input tables with the schema learners expect: ``row_id, features, label``.

Rows with invalid feature vectors are filtered out. Rows are not deduplicated.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, exists, isnotnull, lit, when

from conclave.learners.base import Learner
from conclave.operators.validation import (
    FEATURE_COUNT,
    assemble_features,
    is_finite,
    is_valid_vector,
    is_valid_weight,
)

MEASUREMENT_COLUMNS = tuple(f"f{i:02d}" for i in range(FEATURE_COUNT))
BINARY_WIDTH = 12
COUNT_WIDTH = 32
REGRESSION_WIDTH = 8
EMBEDDING_WIDTH = 64


class Problem(NamedTuple):
    """A labelled training set (``fitted``) and a possibly unlabelled test set (``scored``)."""

    fitted: DataFrame
    scored: DataFrame

    def weighted(self) -> "Problem":
        """Filter the training set to rows with a valid ``sample_weight``."""
        return Problem(
            self.fitted.filter(is_valid_weight("sample_weight")), self.scored
        )

    def solve(self, learner: Learner) -> DataFrame:
        return learner.fit(self.fitted).transform(self.scored)


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def union_with_source(source_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column with each source's name."""
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()),
    )


def to_feature_vectors(df: DataFrame, feature_cols=MEASUREMENT_COLUMNS) -> DataFrame:
    """Assemble a wide table's feature columns into an array and use ``label_num`` as the label."""
    other_cols = [
        name for name in df.columns if name not in (*feature_cols, "label", "label_num")
    ]
    return df.select(
        *other_cols,
        assemble_features(df, feature_cols).alias("features"),
        col("label_num").alias("label"),
    )


def read_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return to_feature_vectors(read(spark, folder, "train_rows")).filter(
        is_valid_vector("features") & isnotnull("label")
    )


def read_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return to_feature_vectors(read(spark, folder, "test_rows")).filter(
        is_valid_vector("features")
    )


def load_measurements(spark: SparkSession, folder: str) -> Problem:
    """Load the multiclass dataset of device readings."""
    return Problem(read_training_rows(spark, folder), read_test_rows(spark, folder))


def _split_by_holdout(df: DataFrame) -> Problem:
    return Problem(
        df.filter("NOT held_out AND label IS NOT NULL"), df.filter("held_out")
    )


def binary_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "binary_rows").filter(
        is_valid_vector("features", BINARY_WIDTH)
    )


def binary(spark: SparkSession, folder: str) -> Problem:
    """Load the binary classification dataset, which is not linearly separable."""
    return _split_by_holdout(binary_rows(spark, folder))


def counts(spark: SparkSession, folder: str) -> Problem:
    """Load the dataset of event counts with text labels."""
    df = read(spark, folder, "count_rows").withColumn(
        "features", col("counts").cast("array<double>")
    )
    return _split_by_holdout(
        df.filter(
            is_valid_vector("features", COUNT_WIDTH) & (array_min("counts") >= 0)
        ).drop("counts")
    )


def regression_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = read(spark, folder, "regression_rows").filter(
        is_valid_vector("features", REGRESSION_WIDTH)
    )
    return df.withColumn("label", when(is_finite("target_value"), col("target_value")))


def regression(spark: SparkSession, folder: str) -> Problem:
    """Load the regression dataset, treating non-finite targets as null."""
    return _split_by_holdout(regression_rows(spark, folder))


def plane_points(spark: SparkSession, folder: str) -> DataFrame:
    return to_feature_vectors(read(spark, folder, "plane_points"), ("x1", "x2")).filter(
        is_valid_vector("features")
    )


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid embeddings, excluding zero vectors because they have no direction."""
    raw_df = read(spark, folder, "embeddings")
    vectors_df = raw_df.select(
        col("vec_id").alias("row_id"),
        col("embedding").cast("array<double>").alias("features"),
    )
    return vectors_df.filter(
        is_valid_vector("features", EMBEDDING_WIDTH)
        & exists("features", lambda value: value != 0)
    )
