"""Adapter for using any ``pyspark.ml`` estimator as a base learner or meta-learner."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    expr,
    lit,
    raise_error,
    struct,
    when,
    zip_with,
)

from conclave.errors import FitError
from conclave.functions.arrays import index_range
from conclave.learners.base import Learner
from conclave.learners.panel import ChainedPanel, Panel, build_result_struct
from conclave.learners.training import Sample, TrainingSet
from conclave.operators.scaling import FeatureView

# Maps optional MLlib output columns to panel output names.
OPTIONAL_COLUMNS = {"probability": "probabilities", "rawPrediction": "decisions"}


def _features_column(view: FeatureView, as_vector: bool) -> Column:
    return (array_to_vector(view.column()) if as_vector else view.column()).alias(
        "features"
    )


@dataclass(eq=False)
class ExternalPanel(Panel):
    model: ml.Transformer
    view: FeatureView
    vectors: bool
    class_count: int
    width: int
    columns: list[str]

    size = 1
    costly = False

    @property
    def outputs(self):
        return (
            ("choice", *(OPTIONAL_COLUMNS[name] for name in self.columns))
            if self.class_count
            else ("estimate",)
        )

    def feature_weights(self):
        if not hasattr(self.model, "featureImportances"):
            return None
        return np.bincount(
            self.view.columns, self.model.featureImportances.toArray(), self.width
        )[None]

    def score(self, rows: DataFrame, members: Column, output: str) -> DataFrame:
        # Pack the input columns into a struct to avoid name collisions with the model's columns.
        size_error = raise_error(
            lit(f"the model takes vectors of exactly {self.width} features")
        )
        validated = when(F.size("features") == self.width, col("features")).otherwise(
            size_error
        )
        packed_df = rows.select(
            struct("*").alias("_row"),
            members.alias("_members"),
            validated.alias("features"),
        )
        scored_df = self.model.transform(
            packed_df.withColumn("features", _features_column(self.view, self.vectors))
        )

        def to_class_array(name):
            values = (
                vector_to_array(name)
                if isinstance(scored_df.schema[name].dataType, VectorUDT)
                else col(name)
            )
            # Pad with zeros, as the model omits trailing classes that were absent from its training data.
            return zip_with(
                index_range(self.class_count),
                values,
                lambda _, value: coalesce(value, lit(0.0)),
            )

        fields = [
            col("prediction").cast("int" if self.class_count else "double"),
            *map(to_class_array, self.columns),
        ]
        result = build_result_struct(**dict(zip(self.outputs, fields)))
        return scored_df.select(
            "_row.*", array_repeat(result, F.size("_members")).alias(output)
        )


@dataclass(eq=False)
class External(Learner):
    """Wraps an estimator that reads ``features`` and ``label`` and whose model adds ``prediction``.

    The estimator receives class indices as labels, and MLlib vectors unless ``vectors`` is False. Any
    ``probability`` or ``rawPrediction`` column is included in the outputs. Each sample is fitted separately.
    """

    estimator: ml.Estimator
    vectors: bool = True
    regression: bool = False

    def fit_samples(self, training: TrainingSet, samples: Sequence[Sample]) -> Panel:
        panels = [
            self._fit_one(training, *pair)
            for pair in zip(samples, training.views(samples, standardize=False))
        ]
        return panels[0] if len(panels) == 1 else ChainedPanel(panels)

    def _fit_one(
        self, training: TrainingSet, sample: Sample, view: FeatureView
    ) -> ExternalPanel:
        params = {}
        if sample.weight != Sample().weight:
            if not self.estimator.hasParam("weightCol"):
                raise FitError(
                    f"{type(self.estimator).__name__} takes no row weights; wrap it in Redrawn"
                )
            params[self.estimator.getParam("weightCol")] = "weight"
        sampled_df = training.rows.select(
            "*", expr(f"explode(array_repeat(0, int({sample.count})))").alias("_copy")
        )
        training_df = sampled_df.select(
            _features_column(view, self.vectors),
            col("target").cast("double").alias("label"),
            expr(sample.weight).alias("weight"),
        )
        model = self.estimator.fit(training_df, params)
        available_cols = (
            model.transform(training_df).columns if training.classes else []
        )
        optional_cols = [name for name in OPTIONAL_COLUMNS if name in available_cols]
        return ExternalPanel(
            model,
            view,
            self.vectors,
            training.class_count,
            training.width,
            optional_cols,
        )


def as_learner(estimator: ml.Estimator) -> Learner:
    return estimator if isinstance(estimator, Learner) else External(estimator)
