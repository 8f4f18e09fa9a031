"""Preprocessing stages and a learner saved as one pipeline, trained in one job and used to score raw rows in another.

The pipeline is a standard ``PipelineModel``. It can contain built-in Spark stages, custom stages, and any learner or
ensemble from this library. Its directory contains everything needed for scoring.
"""

from collections.abc import Sequence

from pyspark import ml
from pyspark.ml.feature import MinMaxScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit

from conclave.operators.imputation import MeanFiller
from conclave.operators.validation import quote_identifier
from conclave.sources.keyed_table import MANY_BUCKETS, KeyedTable

Stages = Sequence[ml.Estimator | ml.Transformer]


def build_impute_and_scale_stages(columns: Sequence[str]) -> Stages:
    """Build stages that mean-impute missing or invalid values, then min-max scale each column's fitted range to [0, 1]."""
    return [
        MeanFiller(columns, "filled"),
        MinMaxScaler(inputCol="filled", outputCol="features"),
    ]


def train_workflow(
    stages: Stages, df: DataFrame, model_path: str, label: str = "label"
) -> ml.PipelineModel:
    """Fit a pipeline on the rows with a non-null ``label`` and save it to a new directory."""
    labelled_df = df.withColumn("label", col(quote_identifier(label))).filter(
        "label IS NOT NULL"
    )
    model = ml.Pipeline(stages=list(stages)).fit(labelled_df)
    model.write().save(model_path)
    return model


def score_workflow(
    model_path: str, df: DataFrame, output: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Score raw rows with a saved pipeline and upsert the results by ``row_id``, so reruns are idempotent.

    The output includes the ``keep`` columns, ``prediction`` and ``confidence`` (null if the model has no probabilities).
    """
    scored_df = ml.PipelineModel.load(model_path).transform(df)
    confidence = (
        array_max("probabilities")
        if "probabilities" in scored_df.columns
        else lit(None).cast("double")
    )
    predictions = KeyedTable(df.sparkSession, output, ["row_id"], MANY_BUCKETS)
    predictions.upsert(
        scored_df.select("row_id", *keep, "prediction", confidence.alias("confidence"))
    )
    return predictions.read()
