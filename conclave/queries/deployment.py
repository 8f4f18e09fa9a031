"""Queries that train in one job and score in another, using only the saved model artifacts."""

from pyspark.sql import DataFrame, SparkSession

from conclave.learners.knn import NearestNeighbors
from conclave.learners.logistic import LogisticRegression
from conclave.plans.per_group import GroupModels, train_per_group
from conclave.plans.workflow import (
    build_impute_and_scale_stages,
    score_workflow,
    train_workflow,
)
from conclave.queries import tables
from conclave.runtime.workspace import new_shared_path


def workflow_save_and_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify all test rows, including those with missing values, using a saved imputation, scaling and k-NN pipeline."""
    output_dir = new_shared_path(spark, "workflow")
    stages = [
        *build_impute_and_scale_stages(tables.MEASUREMENT_COLUMNS),
        NearestNeighbors(),
    ]
    train_workflow(
        stages,
        tables.read(spark, sf_dir, "train_rows"),
        f"{output_dir}/model",
        label="label_num",
    )
    test_df = tables.read(spark, sf_dir, "test_rows")
    return score_workflow(
        f"{output_dir}/model",
        test_df,
        f"{output_dir}/predictions",
        keep=["filled_count"],
    )


def models_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify test rows with per-device logistic regression, using the shared model for devices with too few rows."""
    (train_df, test_df), model_dir = tables.load_measurements(
        spark, sf_dir
    ), new_shared_path(spark, "devices")
    train_per_group(
        train_df, "source_id", LogisticRegression(), model_dir, least_rows=50
    )
    return GroupModels(spark, model_dir).transform(test_df)
