"""Separate jobs for training a model from raw files and scoring new rows with the saved model."""

from collections.abc import Sequence

from pyspark import ml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from conclave.learners.base import Model
from conclave.learners.bayes import NaiveBayes
from conclave.learners.external import as_learner
from conclave.operators.validation import FEATURE_COUNT, is_valid_vector
from conclave.plans.loading import LINE_KEY, Loaded
from conclave.runtime.workspace import checkpoint
from conclave.sources.csv_lines import INTEGER, parse_lines, shared_feature_names
from conclave.sources.csv_records import read_records
from conclave.sources.keyed_table import MANY_BUCKETS, KeyedTable


def train_from_csv(
    spark: SparkSession,
    input_dir: str,
    output: str,
    estimator: ml.Estimator | None = None,
    feature_count: int = FEATURE_COUNT,
    multiline: bool | None = None,
) -> str:
    """Incrementally load CSV records into ``output``, train on all loaded records, and return the saved model's path.

    Only integers in ``label_num`` are used as labels, because label names vary between files. The model stores the
    feature names if they match across all files. ``multiline`` is passed to ``read_records``.
    """
    parse_args = read_records(spark, input_dir, multiline), feature_count, ["label_num"]
    parsed_df = parse_lines(*parse_args)
    feature_names = shared_feature_names(*parse_args)
    typed_df = parsed_df.withColumn(
        "label", when(col("label").rlike(INTEGER), col("label").try_cast("int"))
    )
    validated_df = typed_df.withColumn(
        "status", expr("if(status = 'ok' AND label IS NULL, 'bad_label', status)")
    )
    loaded_df = Loaded.at(spark, output, LINE_KEY).add(validated_df).training.read()
    # Generated IDs depend on partitioning, so checkpoint them before they are used for random sampling.
    train_df = checkpoint(
        loaded_df.select(
            monotonically_increasing_id().alias("row_id"), "features", "label"
        )
    )
    as_learner(estimator or NaiveBayes()).fit(train_df).named(feature_names).save(
        f"{output}/model"
    )
    return f"{output}/model"


def score_or_reject(
    model: Model, df: DataFrame, key: str = "row_id", keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``status`` (``scored`` or ``rejected``), ``prediction`` and ``confidence`` for each key."""
    df = model.with_features(df).select(col(key).alias("row_id"), *keep, "features")
    is_valid = is_valid_vector("features", model.width)
    confidence = (
        array_max("probabilities")
        if "probabilities" in model.panel.outputs
        else lit(None)
    )
    scored_df = model.transform(df.filter(is_valid)).select(
        "row_id",
        *keep,
        lit("scored").alias("status"),
        "prediction",
        confidence.cast("double").alias("confidence"),
    )
    rejected_df = df.filter(~is_valid).select(
        "row_id", *keep, lit("rejected").alias("status")
    )
    return scored_df.unionByName(
        rejected_df, allowMissingColumns=True
    ).withColumnRenamed("row_id", key)


def score_to_table(model_path: str, df: DataFrame, output: str) -> DataFrame:
    """Score rows with a saved model and upsert the results by ``row_id``, so reruns are idempotent."""
    predictions = KeyedTable(df.sparkSession, output, ["row_id"], MANY_BUCKETS)
    predictions.upsert(score_or_reject(Model.load(model_path), df))
    return predictions.read()
