"""Splits and samples of the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from conclave.operators import sampling, splits
from conclave.operators.validation import FEATURE_COUNT, is_valid_weight
from conclave.queries import tables

NUM_MEMBERS = 10


def _read_labelled_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.read(spark, sf_dir, "train_rows").filter("label_num IS NOT NULL")


def stratified_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign labelled rows to a random, stratified 80/20 holdout split."""
    return splits.with_holdout_split(
        _read_labelled_rows(spark, sf_dir), label="label_num"
    ).select("row_id", "label_num", "side")


def stratified_kfold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly assign each labelled row to one of five stratified folds."""
    return splits.with_folds(
        _read_labelled_rows(spark, sf_dir), label="label_num"
    ).select("row_id", "label_num", "fold")


def bootstrap_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each labelled row's occurrences in each of ten bootstrap samples."""
    labelled_df = _read_labelled_rows(spark, sf_dir)
    return labelled_df.select(
        "row_id", sampling.bootstrap_draws(labelled_df, NUM_MEMBERS).alias("draws")
    )


def subsample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw an exact 50% subsample for each of ten ensemble members and list the members that sampled each row."""
    labelled_df = _read_labelled_rows(spark, sf_dir)
    draws = sampling.subsample_draws(labelled_df, NUM_MEMBERS, 0.5)
    return labelled_df.select(
        "row_id", sampling.filter_members_by_draw(draws, drawn=True).alias("members")
    )


def weighted_resample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample in proportion to sample weight and return each row's sampling probability and draw count."""
    weights_df = (
        _read_labelled_rows(spark, sf_dir)
        .filter(is_valid_weight("sample_weight"))
        .select("row_id", "sample_weight")
    )
    return sampling.resample_by_weight(weights_df, "sample_weight").select(
        "row_id", "chance", "draws"
    )


def member_feature_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project test rows onto the features sampled for each of ten ensemble members, with and without replacement."""
    test_df = tables.read_test_rows(spark, sf_dir)

    def project_features(mode, replace):
        projected_df = sampling.project_members(
            test_df, sampling.sample_features(FEATURE_COUNT, NUM_MEMBERS, 0.8, replace)
        )
        return projected_df.select(
            lit(mode).alias("mode"), "member", "row_id", "feature_indexes", "projected"
        )

    return project_features("subspace", replace=False).union(
        project_features("bootstrap", replace=True)
    )
