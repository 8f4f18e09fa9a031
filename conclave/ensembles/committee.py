"""Shared scoring logic for bagged and boosted panels, where each member is an ensemble of base models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, flatten, size, transform

from conclave.functions.arrays import let
from conclave.learners.panel import Panel


@dataclass(eq=False)
class EnsembleScorer(Panel):
    inner: Panel
    class_count: int

    @property
    def map_only(self) -> bool:
        return self.inner.map_only

    @property
    def tree_count(self) -> int:
        return self.inner.tree_count

    def consult(
        self,
        rows: DataFrame,
        model_ids: Column,
        combine: Callable[[Column, Column], Column],
        output: str,
    ) -> DataFrame:
        """Score with the base models in ``model_ids`` (one list per ensemble) and combine each ensemble's results.

        ``combine`` receives one ensemble's results and its position in ``model_ids``.
        """

        def combine_per_ensemble(results):
            def combine_slice(ids, i):
                ensemble_results = F.slice(
                    results, size(flatten(F.slice(model_ids, 1, i))) + 1, size(ids)
                )
                return let(
                    ensemble_results, lambda bound_results: combine(bound_results, i)
                )

            return transform(model_ids, combine_slice)

        return self.inner.score(rows, flatten(model_ids), output).withColumn(
            output, let(col(output), combine_per_ensemble)
        )
