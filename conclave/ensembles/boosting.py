"""AdaBoost (Freund and Schapire 1997) and its multi-class variants SAMME and SAMME.R (Zhu et al. 2009).

Features are stored once, and row weights are kept in a narrow, co-partitioned table. Each round runs one distributed
fit and one pass that scores the rows and aggregates the error; only the aggregate is collected to the driver.
Cross-validation folds are boosted together. With a ``Journal``, an interrupted fit resumes after its last completed
round.
"""

import math
from collections.abc import Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import ml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    expr,
    greatest,
    lit,
    log,
    map_from_arrays,
    transform,
    when,
    zip_with,
)

from conclave.ensembles.committee import EnsembleScorer
from conclave.ensembles.journal import Journal, BoostingRound
from conclave.errors import FitError, require_choice, require_positive
from conclave.functions.arrays import (
    argmax,
    array_literal,
    array_literal_sql,
    divide_elements,
    index_range,
    let,
    settle_ties,
    softmax,
    total,
    vector_sum,
)
from conclave.functions.draws import derive_seed
from conclave.learners.base import Learner
from conclave.learners.external import as_learner
from conclave.learners.panel import Panel, build_result_struct
from conclave.learners.training import Sample, TrainingSet, members_in_scope
from conclave.operators.metrics import MIN_PROBABILITY
from conclave.runtime.scratch import Scratch
from conclave.runtime.workspace import checkpoint, fresh_name

CHANCE_MARGIN = 1e-9
WEAK_FIRST_ROUND_ALPHA = 0.1
# Up to this many row weights per round, checkpoints are faster than tables and too small to need cleanup.
CHECKPOINT_WEIGHTS = 50_000


@dataclass(eq=False)
class BoostingHistory:
    """The base model ID, vote weight and error of each accepted round of one boosted model."""

    algorithm: str
    learning_rate: float
    class_count: int
    members: list[int] = field(default_factory=list)
    alphas: list[float] = field(default_factory=list)
    errors: list[float] = field(default_factory=list)

    def record(self, member: int, error: float) -> tuple[float, float] | None:
        """Evaluate a round. Return the weight multipliers for correct and misclassified rows, or None to stop."""
        if error <= 0 or self.algorithm == "samme.r":
            alpha = 1.0
        elif error < 1 - 1 / self.class_count - CHANCE_MARGIN:
            log_odds = (
                math.log(self.class_count - 1) + math.log1p(-error) - math.log(error)
            )
            alpha = self.learning_rate * (
                log_odds / 2 if self.algorithm == "binary" else log_odds
            )
        elif self.members:
            return None
        elif self.algorithm == "binary":
            alpha = WEAK_FIRST_ROUND_ALPHA
        else:
            raise FitError(
                f"the first round is no better than chance: its error is {error:.4f}"
            )
        self.members.append(member)
        self.alphas.append(alpha)
        self.errors.append(error)
        if error <= 0:
            return None
        # Only the ratio of the multipliers matters, so down-weight the correct rows to avoid overflow.
        correct_factor = {
            "samme": math.exp(-alpha),
            "binary": math.exp(-2 * alpha),
            "samme.r": 1.0,
        }[self.algorithm]
        normalizer = (1 - error) * correct_factor + error
        return correct_factor / normalizer, 1 / normalizer


@dataclass(eq=False)
class BoostedPanel(EnsembleScorer):
    """Boosted ensembles. With ``sharp``, probabilities use the raw sums of vote weights instead of normalised sums."""

    histories: list[BoostingHistory]
    sharp: bool = False

    outputs = ("choice", "probabilities", "decisions", "members")

    @property
    def size(self) -> int:
        return len(self.histories)

    @property
    def voter_count(self) -> int:
        return len(self.histories[0].members)

    def score(self, rows: DataFrame, members: Column, output: str) -> DataFrame:
        model_ids = array_literal(
            [history.members for history in self.histories], "array<array<int>>"
        )
        alphas = array_literal(
            [history.alphas for history in self.histories], "array<array<double>>"
        )

        def combine(results, i):
            member_alphas = alphas[members[i]]
            score_sums = vector_sum(zip_with(results, member_alphas, self._support))
            return let(
                score_sums,
                lambda raw_scores: self._conclude(
                    raw_scores, total(member_alphas), members=results
                ),
            )

        return self.consult(
            rows, transform(members, lambda member: model_ids[member]), combine, output
        )

    def stages(
        self, results: Column, rounds: int | None = None, member: Column | int = 0
    ) -> Column:
        """Compute an ensemble's result after each round from its ``members`` output, optionally up to ``rounds``."""
        alpha_lists = [history.alphas[:rounds] for history in self.histories]
        alphas = array_literal(alpha_lists, "array<array<double>>")[member]
        alpha_sums = array_literal(
            [np.cumsum(values).tolist() for values in alpha_lists],
            "array<array<double>>",
        )[member]
        results = F.slice(results, 1, F.size(alphas))

        def append_running_sum(acc, round_scores):
            return array_append(
                acc, zip_with(element_at(acc, -1), round_scores, lambda a, b: a + b)
            )

        zeros = array_literal([[0.0] * self.class_count], "array<array<double>>")
        running_sums = aggregate(
            zip_with(results, alphas, self._support), zeros, append_running_sum
        )
        return zip_with(
            F.slice(running_sums, 2, F.size(alphas)),
            alpha_sums,
            lambda raw_scores, alpha_sum: self._conclude(raw_scores, alpha_sum),
        )

    def _support(self, result: Column, alpha: Column) -> Column:
        """Return one round's contribution to each class score."""
        if self.histories[0].algorithm == "samme.r":
            return transform(
                result.probabilities, lambda p: log(greatest(p, lit(MIN_PROBABILITY)))
            )
        return transform(
            index_range(self.class_count),
            lambda c: when(c == result.choice, alpha).otherwise(0.0),
        )

    def _conclude(
        self, raw_scores: Column, alpha_sum: Column, **extra_fields: Column
    ) -> Column:
        algorithm = self.histories[0].algorithm
        other_class_count = max(self.class_count - 1, 1)
        if algorithm == "binary":
            margin = raw_scores[1] - raw_scores[0]
            probabilities = softmax(array(-margin, margin))
            predicted_class = (margin >= 0).cast("int")
            return build_result_struct(
                choice=predicted_class,
                probabilities=probabilities,
                decisions=array(margin),
                **extra_fields,
            )

        scores = divide_elements(raw_scores, alpha_sum)
        if algorithm == "samme.r":
            raw_probs = softmax(scores)
            scores = let(
                scores,
                lambda s: transform(
                    s, lambda x: other_class_count * (x - total(s) / self.class_count)
                ),
            )
        else:
            raw_probs = softmax(
                raw_scores
                if self.sharp
                else divide_elements(raw_scores, alpha_sum * other_class_count)
            )
        decisions = (
            let(scores, lambda s: array(s[1] - s[0]))
            if self.class_count == 2
            else scores
        )
        return let(
            settle_ties(raw_probs),
            lambda p: build_result_struct(
                choice=argmax(p), probabilities=p, decisions=decisions, **extra_fields
            ),
        )


@dataclass(eq=False)
class AdaBoost(Learner):
    """Fits up to ``rounds`` copies of ``base``, each with more weight on the rows the previous one misclassified.

    ``algorithm``     ``samme`` boosts class votes and ``samme.r`` boosts probabilities. ``binary`` is classic
                      two-class AdaBoost, where ties go to the second class.
    ``weight_scale``  normalises the base learner's row weights to ``mean`` 1 or ``sum`` 1. The latter multiplies
                      a penalised base learner's effective regularisation strength by the row count.

    Wrap a base learner that doesn't support row weights in ``Redrawn``. With an overconfident base learner such as
    naive Bayes, ``samme.r`` often degrades after a few rounds; use ``staged_scores`` to choose how many to keep.
    """

    base: ml.Estimator
    rounds: int = 50
    learning_rate: float = 1.0
    algorithm: str = "samme"
    weight_scale: str = "mean"
    seed: int = 42

    @property
    def chain_length(self) -> int:
        return self.rounds * super().chain_length

    def parts(self):
        return [as_learner(self.base)]

    def check_settings(self):
        require_positive(rounds=self.rounds, learning_rate=self.learning_rate)
        require_choice("algorithm", self.algorithm, ("samme", "samme.r", "binary"))
        require_choice("weight scale", self.weight_scale, ("mean", "sum"))
        if as_learner(self.base).regression:
            raise ValueError("only classifiers can be boosted")

    def fit_samples(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> BoostedPanel:
        return self._boost(training, samples, Journal(), self.rounds)

    def fit_resumably(
        self, training, samples, checkpoint_dir: str, stop_after: int | None = None
    ) -> BoostedPanel:
        """Fit with checkpointing. ``stop_after`` ends this run after that round, for jobs with a time limit."""
        max_rounds = min(self.rounds, stop_after or self.rounds)
        return self._boost(
            training,
            list(map(self.weigh, samples)),
            Journal.at(training.spark, checkpoint_dir),
            max_rounds,
        )

    def _boost(
        self,
        training: TrainingSet,
        samples: Sequence[Sample],
        journal: Journal,
        max_rounds: int,
    ) -> BoostedPanel:
        counts = training.class_counts(samples)
        progress = self._progress(counts, journal.rounds)
        if not progress.running or len(progress.panels) >= max_rounds:
            return progress.panel(training.class_count)

        # Rounds completed since the last weights checkpoint are rescored but not refitted.
        base, progress = as_learner(self.base), self._progress(
            counts, journal.rounds[: journal.weighed_rounds]
        )
        with (
            training.anchored(lambda rows: base.prepared(rows, samples)) as partitioned,
            closing(
                _RowWeights(
                    partitioned, self._first_weights(partitioned, samples, counts)
                )
            ) as weights,
        ):
            if journal.weighed_rounds:
                weights.restore(journal.weights)
            while progress.running and (round_idx := len(progress.panels)) < max_rounds:
                active_samples = [samples[i] for i in progress.running]
                seeded_samples = [
                    replace(sample, seed=derive_seed(self.seed, sample.seed, round_idx))
                    for sample in active_samples
                ]
                round_training, weighted_samples = weights.applied_to(
                    seeded_samples, progress.factors
                )
                is_new = round_idx == len(journal.rounds)
                panel = (
                    base.fit_panel(round_training, weighted_samples)
                    if is_new
                    else journal.rounds[round_idx].panel
                )
                with base.score_fitted(
                    round_training, weighted_samples, panel, "_outcome"
                ) as scored_df:
                    errors, growth_factors = weights.assess(
                        scored_df, weighted_samples, self._stress(panel)
                    )
                if is_new:
                    journal.add(
                        BoostingRound(panel, errors, growth_factors), weights.outcomes
                    )
                progress.record(journal.rounds[round_idx])
            return progress.panel(training.class_count)

    def _progress(
        self, counts: Sequence[np.ndarray], finished: Sequence[BoostingRound]
    ) -> "_Progress":
        histories = [
            BoostingHistory(
                self.algorithm, self.learning_rate, int(np.count_nonzero(c))
            )
            for c in counts
        ]
        if self.algorithm == "binary" and {
            len(counts[0]),
            *(h.class_count for h in histories),
        } != {2}:
            raise FitError(
                f"binary boosting takes exactly two classes, not {histories[0].class_count}"
            )
        progress = _Progress(histories)
        for boosting_round in finished:
            progress.record(boosting_round)
        return progress

    def _first_weights(
        self, training: TrainingSet, samples: Sequence[Sample], counts
    ) -> np.ndarray:
        weight_sums = np.array(
            training.rows.selectExpr(
                *(f"sum({sample.mass})" for sample in samples)
            ).collect()[0]
        )
        if not weight_sums.all():
            raise FitError("no row has a positive weight")
        return (
            np.sum(counts, axis=1) if self.weight_scale == "mean" else 1
        ) / weight_sums

    def _stress(self, panel: Panel) -> str:
        """Build SQL for the SAMME.R weight multiplier from result ``r``. It applies to correct rows as well."""
        if self.algorithm != "samme.r":
            return "1D"
        if "probabilities" not in panel.outputs:
            raise FitError("samme.r needs a base that gives probabilities")
        # -(K - 1) / K * (true-class log - mean of the other logs) = mean of all logs - true-class log.
        clipped_log = f"ln(greatest({{}}, {MIN_PROBABILITY!r}D))".format
        mean_log = f"aggregate(r.probabilities, 0D, (s, p) -> s + {clipped_log('p')}) / size(r.probabilities)"
        return f"exp({float(self.learning_rate)!r}D * ({mean_log} - {clipped_log('r.probabilities[target]')}))"


class _Progress:
    """Tracks boosting state across multiple samples.

    ``running`` lists the indices of the active samples. ``factors`` maps each one's position in the last round to its
    weight multipliers for correct and misclassified rows.
    """

    def __init__(self, histories: list[BoostingHistory]):
        self.histories = histories
        self.running = list(range(len(histories)))
        self.factors = {}
        self.panels = []

    def record(self, finished: BoostingRound) -> None:
        offset, self.factors = sum(panel.size for panel in self.panels), {}
        for i, (sample_idx, error, growth) in enumerate(
            zip(self.running, finished.errors, finished.growths, strict=True)
        ):
            if factors := self.histories[sample_idx].record(offset + i, error):
                self.factors[i] = [factor / growth for factor in factors]
        self.running = [self.running[i] for i in self.factors]
        self.panels.append(finished.panel)

    def panel(self, class_count: int) -> BoostedPanel:
        return BoostedPanel(
            type(self.panels[0]).combine(self.panels), class_count, self.histories
        )


class _RowWeights:
    """Manages the row weights of the samples being boosted.

    ``outcomes`` holds ``row_id`` and the last round's ``weights``, ``masses`` and ``outcome`` per sample, but no
    features. It is materialised every round, so losing an executor doesn't trigger rescoring. Unless it is small, each
    round's files replace the previous round's.
    """

    def __init__(self, partitioned: TrainingSet, initial_weights: np.ndarray):
        self.training = partitioned
        self.first = initial_weights
        self.name = fresh_name("boost")
        self.outcomes = None
        self.files = ExitStack()

    def applied_to(
        self, samples: Sequence[Sample], factors: dict[int, list]
    ) -> tuple[TrainingSet, list[Sample]]:
        """Return the reweighted training set and samples for the next round."""
        weighted_samples = [
            replace(s, weight=f"{s.weight} * {self.name}[{i}]")
            for i, s in enumerate(samples)
        ]
        if self.outcomes is None:
            return (
                self.training.with_rows(
                    self.training.rows.withColumn(self.name, array_literal(self.first))
                ),
                weighted_samples,
            )
        factor_structs = [
            {"at": i, "factors": sample_factors}
            for i, sample_factors in factors.items()
        ]
        factors_sql = array_literal_sql(
            factor_structs, "array<struct<at int, factors array<double>>>"
        )
        weight_sql = "weights[s.at] * outcome[s.at].stress * s.factors[int(outcome[s.at].missed)]"
        weights_df = self.outcomes.selectExpr(
            "row_id", f"transform({factors_sql}, s -> {weight_sql}) AS {self.name}"
        )
        return self.training.joined(weights_df), weighted_samples

    def assess(
        self, scored_df: DataFrame, samples: Sequence[Sample], multiplier_sql: str
    ) -> tuple[list[float], list[float]]:
        """Compute each sample's weighted error and weight growth under ``multiplier_sql`` from ``_outcome``."""
        results = expr(
            f"transform(_outcome, r -> named_struct('missed', r.choice != target, 'stress', {multiplier_sql}))"
        )
        outcome = map_from_arrays(members_in_scope(samples), results).alias("outcome")
        effective_weights = expr(
            f"array({', '.join(sample.mass for sample in samples)}) AS masses"
        )
        self._replace(
            scored_df.select(
                "row_id", col(self.name).alias("weights"), effective_weights, outcome
            )
        )

        factors = "1", "int(outcome[{}].missed)", "outcome[{}].stress"
        sum_exprs = (
            f"sum(masses[{i}] * {factor.format(i)})"
            for factor in factors
            for i in range(len(samples))
        )
        weight_sums, error_sums, scaled_sums = np.reshape(
            self.outcomes.selectExpr(*sum_exprs).collect()[0], (len(factors), -1)
        )
        return (error_sums / weight_sums).tolist(), (scaled_sums / weight_sums).tolist()

    def _replace(self, outcomes_df: DataFrame) -> None:
        if self.training.row_count * len(self.first) <= CHECKPOINT_WEIGHTS:
            return self.restore(checkpoint(outcomes_df))
        with ExitStack() as stack:
            self.restore(
                stack.enter_context(Scratch(self.training.spark, "weights")).table(
                    outcomes_df
                )
            )
            self.outcomes.count()
            # Once the rows are unpersisted, cleanup can reach the shuffle that partitioned them.
            stack.callback(self.outcomes.rdd.cleanShuffleDependencies)
            self.files = stack.pop_all()

    def restore(self, stored: DataFrame) -> None:
        self.close()
        self.outcomes = (
            self.training.by_id(stored).sortWithinPartitions("row_id").persist()
        )

    def close(self) -> None:
        if self.outcomes is not None:
            self.outcomes.unpersist()
        self.files.close()
