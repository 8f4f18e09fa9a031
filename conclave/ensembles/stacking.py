"""Stacking (Wolpert 1992): a meta-learner trained on the base learners' out-of-fold predictions."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark import ml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit

from conclave.errors import FitError, require_choice
from conclave.functions.arrays import prevent_inlining
from conclave.learners.base import Learner, Model, open_training_set
from conclave.learners.bayes import NaiveBayes
from conclave.learners.external import as_learner
from conclave.learners.forest import DecisionTree, RandomForest
from conclave.learners.knn import NearestNeighbors
from conclave.learners.logistic import LogisticRegression
from conclave.learners.panel import ChainedPanel, Panel, build_result_struct
from conclave.learners.svm import SupportVectorMachine
from conclave.learners.training import Sample, TrainingSet
from conclave.operators.labels import Classes
from conclave.operators.scaling import FeatureView
from conclave.operators.splits import Folds, stratified_fold
from conclave.runtime.scratch import settled
from conclave.runtime.workspace import cached, run_concurrently, fresh_name, spread

STACK_METHODS = ("probabilities", "decisions", "choice")


def default_bases() -> dict[str, Learner]:
    return {
        "forest": RandomForest(),
        "svm": SupportVectorMachine(standardize=False, probability=True),
        "knn": NearestNeighbors(),
        "nb": NaiveBayes(var_smoothing=1e-9),
        "tree": DecisionTree(),
    }


@dataclass(eq=False)
class BaseModels:
    """The fitted base models. ``passthrough`` selects the original features also passed to the meta-learner."""

    panels: dict[str, Panel]
    method: str
    classes: Classes
    passthrough: FeatureView | None

    def _method(self, name: str) -> str:
        supported = [
            method for method in STACK_METHODS if method in self.panels[name].outputs
        ]
        if self.method not in ("auto", *supported):
            raise FitError(f"base {name} gives no {self.method}")
        return supported[0] if self.method == "auto" else self.method

    @property
    def width(self) -> int:
        score_width = 1 if len(self.classes) == 2 else len(self.classes)
        base_width = sum(
            1 if self._method(name) == "choice" else score_width for name in self.panels
        )
        return base_width + (len(self.passthrough.columns) if self.passthrough else 0)

    def _consult(
        self, rows: DataFrame, member: Column
    ) -> tuple[DataFrame, dict[str, str]]:
        columns = {name: fresh_name("base") for name in self.panels}
        for name, panel in self.panels.items():
            rows = panel.score(rows, array(member), columns[name])
        return rows, columns

    def with_meta_features(
        self, rows: DataFrame, member: Column, output: str
    ) -> DataFrame:
        rows, columns = self._consult(rows, member)
        feature_arrays = []
        for name, column in columns.items():
            values = col(column)[0][self._method(name)]
            if self._method(name) == "choice":
                values = array(values.cast("double"))
            # For binary classification, keep only the last value; the other is redundant.
            feature_arrays.append(
                F.slice(values, -1, 1) if len(self.classes) == 2 else values
            )
        if self.passthrough:
            feature_arrays.append(self.passthrough.column())
        return rows.withColumn(output, prevent_inlining(concat(*feature_arrays))).drop(
            *columns.values()
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``meta_features`` column, the input to the meta-learner."""
        return self.with_meta_features(spread(rows), lit(0), "meta_features")

    def predictions(self, rows: DataFrame) -> DataFrame:
        """Return ``row_id, base, prediction, probabilities``, with null probabilities where a base model has none."""
        rows, columns = self._consult(spread(rows), lit(0))

        def build_prediction(name):
            result = col(columns[name])[0]
            has_probabilities = "probabilities" in self.panels[name].outputs
            probabilities = (
                result.probabilities if has_probabilities else lit(None)
            ).cast("array<double>")
            label = self.classes.label_at(result.choice)
            return build_result_struct(
                base=lit(name), prediction=label, probabilities=probabilities
            )

        return rows.select("row_id", inline(array(*map(build_prediction, self.panels))))


@dataclass(eq=False)
class StackPanel(Panel):
    bases: BaseModels
    second: Panel

    size = 1

    @property
    def outputs(self):
        return tuple(dict.fromkeys([*self.second.outputs, "meta_features"]))

    @property
    def map_only(self) -> bool:
        return all(
            panel.map_only for panel in (*self.bases.panels.values(), self.second)
        )

    @property
    def tree_count(self) -> int:
        return sum(
            panel.tree_count for panel in (*self.bases.panels.values(), self.second)
        )

    @property
    def voter_count(self) -> int:
        return len(self.bases.panels)

    def score(self, rows: DataFrame, members: Column, output: str) -> DataFrame:
        original_col = fresh_name("features")
        meta_df = self.bases.with_meta_features(
            rows.withColumn(original_col, col("features")), lit(0), "features"
        )
        results = F.transform(
            output, lambda result: result.withField("meta_features", col("features"))
        )
        scored_df = self.second.score(meta_df, members, output).withColumn(
            output, results
        )
        return scored_df.withColumn("features", col(original_col)).drop(original_col)


@dataclass(eq=False)
class Stacking(Learner):
    """Fits ``meta`` on the out-of-fold outputs of the named ``bases``, then refits the base learners on all rows.

    The base learners and meta-learner may be learners from this library or any ``pyspark.ml`` estimators.

    ``folds``        the number of stratified folds, assigned in ``row_id`` order, or the name of a fold column
    ``method``       which base learner output to use: ``probabilities``, ``decisions``, ``choice``, or ``auto``
                     for the first of these that the learner supports
    ``passthrough``  whether to also pass the original features to the meta-learner
    """

    bases: dict[str, ml.Estimator] = field(default_factory=default_bases)
    meta: ml.Estimator = field(default_factory=LogisticRegression)
    folds: int | str = 5
    method: str = "auto"
    passthrough: bool = False

    def parts(self):
        return [
            as_learner(estimator) for estimator in (*self.bases.values(), self.meta)
        ]

    def other_columns(self):
        return super().other_columns() + (
            [self.folds] if isinstance(self.folds, str) else []
        )

    def check_settings(self):
        require_choice("method", self.method, ("auto", *STACK_METHODS))
        if not self.bases or any(learner.regression for learner in self.parts()):
            raise ValueError("a stack takes at least one base, and only classifiers")

    def fit_samples(self, training: TrainingSet, samples: Sequence[Sample]) -> Panel:
        stacks = [
            self._fit_stacks(training, sample, [self.meta])[0] for sample in samples
        ]
        return stacks[0] if len(stacks) == 1 else ChainedPanel(stacks)

    def fit_each(
        self, df: DataFrame, meta_learners: Sequence[ml.Estimator]
    ) -> list[Model]:
        """Fit one model per meta-learner, sharing a single fit of the base learners."""
        variants = [replace(self, meta=meta) for meta in meta_learners]
        with open_training_set(variants, df) as training:
            stacks = self._fit_stacks(training, self.weigh(Sample()), meta_learners)
            return [
                Model(*fitted, training.classes, training.width)
                for fitted in zip(variants, stacks)
            ]

    def fit_bases(self, df: DataFrame) -> BaseModels:
        """Fit only the base learners, using all rows."""
        with open_training_set([self], df) as training:
            return self._fit_bases(training, [self.weigh(Sample())])

    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Return the meta-learner's training data: ``row_id, label, fold, meta_features``."""
        with open_training_set([self], df) as training:
            oof_df, fold_col = self._out_of_fold(training, self.weigh(Sample()))
            meta_features = col("features").alias("meta_features")
            return oof_df.select(
                "row_id", training.label(), col(fold_col).alias("fold"), meta_features
            )

    def _fit_bases(
        self, training: TrainingSet, samples: Sequence[Sample], briefly: bool = False
    ) -> BaseModels:
        fit_methods = [
            base.fit_briefly if briefly else base.fit_panel
            for base in map(as_learner, self.bases.values())
        ]
        panels = run_concurrently(
            training.spark, lambda fit: fit(training, samples), fit_methods
        )
        passthrough = (
            training.views(samples, standardize=False)[0] if self.passthrough else None
        )
        return BaseModels(
            dict(zip(self.bases, panels)), self.method, training.classes, passthrough
        )

    def _out_of_fold(
        self, training: TrainingSet, sample: Sample
    ) -> tuple[DataFrame, str]:
        """Return the sample's rows with out-of-fold base outputs as features, and the fold column name."""
        fold_col = fresh_name("fold")
        has_fold_col = isinstance(self.folds, str)
        sample_df = training.rows.filter(sample.scope)
        fold_expr = (
            col(self.folds)
            if has_fold_col
            else stratified_fold(sample_df, self.folds, seed=None, label="target")
        )
        training = training.with_rows(training.rows.withColumn(fold_col, fold_expr))
        sample_df = training.rows.filter(sample.scope)
        folds = Folds.of(sample_df, fold_col)
        bases = self._fit_bases(
            training,
            [sample.within(split) for split in folds.training_sides()],
            briefly=True,
        )
        return (
            settled(bases.with_meta_features(sample_df, folds.position(), "features")),
            fold_col,
        )

    def _fit_stacks(
        self,
        training: TrainingSet,
        sample: Sample,
        meta_learners: Sequence[ml.Estimator],
    ) -> list[StackPanel]:
        steps = lambda: self._out_of_fold(training, sample), lambda: self._fit_bases(
            training, [sample]
        )
        (oof_df, _), bases = run_concurrently(
            training.spark, lambda step: step(), steps
        )
        with cached(oof_df):
            meta_training = TrainingSet(
                oof_df,
                training.classes,
                training.row_count,
                bases.width,
                training.partitions,
            )
            meta_samples = [replace(sample, columns=None)]
            meta_panels = run_concurrently(
                training.spark,
                lambda meta: as_learner(meta).fit_panel(meta_training, meta_samples),
                meta_learners,
            )
        return [StackPanel(bases, meta_panel) for meta_panel in meta_panels]
