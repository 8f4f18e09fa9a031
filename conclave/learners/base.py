"""``Learner`` and ``Model``: the ``pyspark.ml`` estimator and transformer behind every algorithm."""

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace

import numpy as np
from pyspark import ml
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from conclave.functions.arrays import log_elements
from conclave.learners.panel import CompactPanel, Panel
from conclave.learners.training import Sample, TrainingSet, members_in_scope
from conclave.operators.labels import Classes
from conclave.operators.metrics import Scorer, evaluate
from conclave.operators.validation import (
    assemble_features,
    feature_array,
    quote_identifier,
)
from conclave.runtime.workspace import fresh_name, spread
from conclave.sources.model_store import Storable


@dataclass(eq=False, kw_only=True)
class Learner(ml.Estimator, Storable):
    """Fits a table of ``row_id`` (unique), ``features`` (finite, equally long arrays or vectors) and ``label``.

    ``weight_col`` names an optional column of row weights. Settings are dataclass fields; ``param`` turns
    one into a ``pyspark.ml`` parameter for use in a tuning grid.
    """

    weight_col: str | None = None

    regression = False
    iterative = True

    def __post_init__(self):
        ml.Estimator.__init__(self)
        self.check_settings()

    def check_settings(self) -> None:
        """Raise ``ValueError`` for settings that make no sense."""

    @abstractmethod
    def fit_samples(self, training: TrainingSet, samples: Sequence[Sample]) -> Panel:
        """Fit one member per sample, sharing the passes over the rows."""

    def prepared(self, training: TrainingSet, samples: Sequence[Sample]) -> TrainingSet:
        """The rows with any columns that fits in these samples' scopes can share, however they weigh the rows."""
        return training

    @contextmanager
    def score_fitted(
        self,
        training: TrainingSet,
        samples: Sequence[Sample],
        panel: Panel,
        output: str,
    ) -> Iterator[DataFrame]:
        """Score the training rows by the members whose scope holds them, as boosting does in every round.

        The rows can be read only inside the block. What was written down for them goes with it.
        """
        yield panel.score(training.rows, members_in_scope(samples), output)

    def parts(self) -> list["Learner"]:
        """The learners that this one is built from."""
        return []

    @property
    def chain_length(self) -> int:
        """How many fits must follow one another. Long chains start first, and other work fills their pauses."""
        return max((part.chain_length for part in self.parts()), default=1)

    def most_nodes(self, row_count: int) -> int:
        """A bound on the tree nodes of a model that grows with the rows and is fitted in one go; else 0."""
        return 0

    def weight_columns(self) -> list[str]:
        own = [self.weight_col] if self.weight_col else []
        return [
            *own,
            *(name for part in self.parts() for name in part.weight_columns()),
        ]

    def other_columns(self) -> list[str]:
        """Further columns of the input that fitting needs."""
        return [name for part in self.parts() for name in part.other_columns()]

    def weigh(self, sample: Sample) -> Sample:
        if not self.weight_col:
            return sample
        return replace(
            sample,
            weight=f"{sample.weight} * double({quote_identifier(self.weight_col)})",
        )

    def fit_panel(self, training: TrainingSet, samples: Sequence[Sample]) -> Panel:
        """``fit_samples`` under this learner's own row weights."""
        return self.fit_samples(training, [self.weigh(sample) for sample in samples])

    def fit_briefly(self, training: TrainingSet, samples: Sequence[Sample]) -> Panel:
        """``fit_panel`` for a panel that is used once, while the training set is open. It need not keep its members."""
        return self.fit_panel(training, samples)

    def fit_resumably(
        self, training: TrainingSet, samples: Sequence[Sample], folder: str
    ) -> Panel:
        """``fit_panel``. A learner of many rounds keeps each in the folder, and goes on from those that it finds."""
        return self.fit_panel(training, samples)

    def fits_in_task(self, width: int, class_count: int) -> bool:
        """Whether ``fit_arrays`` can fit such a model."""
        return False

    def fit_arrays(
        self, features: np.ndarray, target: np.ndarray, weights: np.ndarray, classes
    ) -> CompactPanel:
        """Fit one member on a bounded group of rows inside a task, so that very many groups take one job."""
        raise NotImplementedError

    def fit_on(self, training: TrainingSet, briefly: bool = False) -> "Model":
        """Fit on an open training set, which several learners can share."""
        fit = self.fit_briefly if briefly else self.fit_panel
        return Model(self, fit(training, [Sample()]), training.classes, training.width)

    @contextmanager
    def brief_model(self, table: DataFrame) -> Iterator["Model"]:
        """A model for one ``transform`` inside the block, whose result stays valid afterwards.

        An ensemble of large forests then has only one forest on disk at a time. It can't be saved or inspected.
        """
        with open_training_set([self], table) as training:
            yield self.fit_on(training, briefly=True)

    def _fit(self, dataset: DataFrame) -> "Model":
        with open_training_set([self], dataset) as training:
            return self.fit_on(training)

    def param(self, name: str) -> Param:
        if name not in {setting.name for setting in fields(self)}:
            raise ValueError(f"{type(self).__name__} has no setting {name!r}")
        return Param(self, name, name)

    def copy(self, extra=None):
        copied = replace(
            self,
            **{
                p.name: value
                for p, value in (extra or {}).items()
                if p.parent == self.uid
            },
        )
        copied.uid = self.uid
        return copied


def open_training_set(
    learners: Sequence[Learner], table: DataFrame, keep: Sequence[str] = ()
):
    """Open a table as the training set of some learners, with the columns that they need."""
    if len({learner.regression for learner in learners}) > 1:
        raise ValueError("classifiers and regressors can't share a training set")
    weights = [name for learner in learners for name in learner.weight_columns()]
    others = [name for learner in learners for name in learner.other_columns()]
    reread = len(learners) > 1 or learners[0].iterative or bool(keep)
    return TrainingSet.open(
        table, learners[0].regression, weights, [*others, *keep], cache=reread
    )


def prediction(result: Column, classes: Classes | None) -> Column:
    """The label or number that a member's result stands for."""
    return classes.label_at(result["choice"]) if classes else result["estimate"]


@dataclass(eq=False, repr=False)
class Model(ml.Model, Storable):
    """A fitted learner. ``transform`` adds ``prediction`` and the learner's other outputs to the rows.

    Lists by class, such as ``probabilities``, follow the ascending order of ``classes.labels``. A model that knows
    its ``feature_names`` also takes a table with those columns, in any order, in place of ``features``.
    """

    learner: Learner
    panel: Panel
    classes: Classes | None
    width: int
    feature_names: tuple[str, ...] | None = None

    def __post_init__(self):
        ml.Model.__init__(self)

    def named(self, feature_names: Sequence[str] | None) -> "Model":
        """The same model, knowing which columns its features came from."""
        if feature_names and len(feature_names) != self.width:
            raise ValueError(
                f"the model has {self.width} features, not {len(feature_names)}"
            )
        return replace(
            self, feature_names=tuple(feature_names) if feature_names else None
        )

    def with_features(self, table: DataFrame) -> DataFrame:
        if "features" in table.columns or not self.feature_names:
            return table
        return table.withColumn(
            "features", assemble_features(table, self.feature_names)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dataset = self.with_features(dataset)
        if "features" in dataset.columns and isinstance(
            dataset.schema["features"].dataType, VectorUDT
        ):
            given = fresh_name("features")
            as_arrays = dataset.withColumns(
                {given: col("features"), "features": feature_array(dataset)}
            )
            return (
                self._transform(as_arrays)
                .withColumn("features", col(given))
                .drop(given)
            )
        rows = (
            spread(dataset)
            if self.panel.costly and not dataset.isStreaming
            else dataset
        )
        results = fresh_name("results")
        result = col(results)[0]
        added = {"prediction": prediction(result, self.classes)}
        added |= {
            name: result[name]
            for name in self.panel.outputs
            if name not in ("choice", "estimate")
        }
        if "probabilities" in added:
            added.setdefault("log_probabilities", log_elements(added["probabilities"]))
        return (
            self.panel.score(rows, array(lit(0)), results)
            .withColumns(added)
            .drop(results)
        )

    def score(self, labelled: DataFrame, scorer: Scorer | None = None) -> float | None:
        """Accuracy of a classifier or R² of a regressor, unless another score is named."""
        scorer = scorer or ("accuracy" if self.classes else "r2")
        return (
            evaluate(self.transform(labelled), scorer, classes=self.classes)
            .first()
            .score
        )
