"""A ``pyspark.ml`` pipeline stage that imputes missing and non-finite feature values.

Spark's built-in ``Imputer`` keeps infinite values, fails on all-null columns, and does not report imputation counts.
"""

from collections.abc import Sequence

from pyspark import ml
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    greatest,
    least,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from conclave.functions.arrays import array_literal, prevent_inlining
from conclave.operators.validation import assemble_features, is_finite


class _ImputerColumnsMixin(
    HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    countCol = Param(
        Params._dummy(),
        "countCol",
        "the column that counts filled values",
        TypeConverters.toString,
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        outputCol: str = "features",
        countCol: str = "filled_count",
    ):
        super().__init__()
        self._set(inputCols=list(inputCols), outputCol=outputCol, countCol=countCol)

    def _finite(self, df: DataFrame) -> Column:
        """Assemble the input columns into an array, replacing non-finite values with null."""
        return transform(
            assemble_features(df, self.getInputCols()),
            lambda value: when(is_finite(value), value),
        )


class MeanFiller(_ImputerColumnsMixin, ml.Estimator):
    """Assembles ``inputCols`` into the vector ``outputCol``, imputing null, NaN and infinite values.

    The fill value is the mean of the column's finite values in the training data, or 0 if it has none. ``countCol``
    holds the number of imputed values in each row.
    """

    def _fit(self, dataset: DataFrame) -> "MeanFillerModel":
        exploded_df = dataset.select(
            posexplode(self._finite(dataset)).alias("position", "value")
        ).dropna()
        # Clamp the mean to [min, max] so that rounding error cannot make a constant column non-constant.
        mean = greatest(F.min("value"), least(F.max("value"), avg("value")))
        means = dict(exploded_df.groupBy("position").agg(mean).collect())
        model = self._copyValues(MeanFillerModel())
        return model._set(
            means=[
                means.get(position, 0.0) for position in range(len(self.getInputCols()))
            ]
        )


class MeanFillerModel(_ImputerColumnsMixin, ml.Model):
    means = Param(
        Params._dummy(),
        "means",
        "the replacement for each input column",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = self._finite(dataset)
        imputed = zip_with(
            values,
            array_literal(self.getOrDefault(self.means)),
            lambda x, mean: coalesce(x, mean),
        )
        count = len(self.getInputCols()) - size(array_compact(values))
        return dataset.withColumns(
            {
                self.getOutputCol(): array_to_vector(prevent_inlining(imputed)),
                self.getOrDefault(self.countCol): count,
            }
        )
