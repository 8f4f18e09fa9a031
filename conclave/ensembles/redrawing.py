"""Weighted resampling for learners that do not support sample weights."""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark import ml

from conclave.functions.draws import derive_seed
from conclave.learners.base import Learner
from conclave.learners.external import as_learner
from conclave.learners.panel import Panel
from conclave.learners.training import Sample, TrainingSet
from conclave.operators.sampling import with_multinomial_samples
from conclave.runtime.workspace import cached, fresh_name


@dataclass(eq=False)
class Redrawn(Learner):
    """Fits ``base`` on a full-size bootstrap sample, with rows drawn in proportion to their weights.

    Sampling shuffles only ids and weights. The counts are then joined back to the feature rows.
    """

    base: ml.Estimator
    seed: int = 42

    @property
    def regression(self) -> bool:
        return as_learner(self.base).regression

    def parts(self):
        return [as_learner(self.base)]

    def prepared(self, training, samples):
        return as_learner(self.base).prepared(training, samples)

    def score_fitted(self, training, samples, panel, output):
        return as_learner(self.base).score_fitted(training, samples, panel, output)

    def fit_samples(self, training: TrainingSet, samples: Sequence[Sample]) -> Panel:
        if training.vectors is None:
            with training.anchored(
                lambda dataset: self.prepared(dataset, samples)
            ) as anchored:
                return self.fit_samples(anchored, samples)
        base = as_learner(self.base)
        counts_col = fresh_name("redrawn")
        weight_exprs = (
            f"if({sample.count} > 0, {sample.mass}, NULL) AS chance{i}"
            for i, sample in enumerate(samples)
        )
        weights_df = training.rows.selectExpr("row_id", *weight_exprs)
        seeds = [derive_seed(self.seed, s.seed) for s in samples]
        counts_df = with_multinomial_samples(
            weights_df, weights_df.columns[1:], seeds, training.row_count, counts_col
        ).select("row_id", counts_col)
        resampled = [
            replace(sample, copies=f"{counts_col}[{i}]", weight="1D")
            for i, sample in enumerate(samples)
        ]
        with cached(counts_df) if base.iterative else nullcontext():
            return base.fit_panel(training.joined(counts_df), resampled)
