"""Bagging (Breiman 1996) and random subspaces (Ho 1998): fit members independently and average their predictions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark import ml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    lit,
    sequence,
    transform,
    try_divide,
    when,
)

from conclave.ensembles.committee import EnsembleScorer
from conclave.errors import require_choice, require_positive
from conclave.functions.arrays import (
    argmax,
    divide_elements,
    let,
    log_elements,
    prevent_inlining,
    settle_ties,
    weighted_vote_counts,
    total,
    vector_mean,
)
from conclave.functions.draws import derive_seed
from conclave.learners.base import Learner
from conclave.learners.external import as_learner
from conclave.learners.panel import build_result_struct
from conclave.learners.training import Sample, TrainingSet, members_in_scope
from conclave.operators.sampling import (
    Size,
    bootstrap_draws,
    validate_size,
    sample_features,
    filter_members_by_draw,
    subsample_draws,
)
from conclave.runtime.workspace import fresh_name

# Maps each member output that is averaged directly to the field name of its mean.
AVERAGED_OUTPUTS = {"decisions": "decisions", "log_probabilities": "mean_logs"}


@dataclass(eq=False)
class BaggedPanel(EnsembleScorer):
    """Bagged ensembles. Ensemble m has ``seats`` base models from index ``m * seats``, each with its ``features``."""

    seats: int
    features: list[tuple[int, ...]]
    voting: str
    log_offset: float

    @property
    def size(self) -> int:
        return self.inner.size // self.seats

    @property
    def voter_count(self) -> int:
        return self.seats

    @property
    def outputs(self):
        if not self.class_count:
            return "estimate", "voters", "members"
        means = (
            mean
            for name, mean in AVERAGED_OUTPUTS.items()
            if name in self.inner.outputs
        )
        return (
            "choice",
            "probabilities",
            "log_probabilities",
            "votes",
            *means,
            "voters",
            "members",
        )

    def score(self, rows: DataFrame, members: Column, output: str) -> DataFrame:
        model_ids = transform(
            members,
            lambda member: sequence(member * self.seats, (member + 1) * self.seats - 1),
        )
        return self.score_by(rows, model_ids, output)

    def score_by(self, rows: DataFrame, model_ids: Column, output: str) -> DataFrame:
        """Like ``score``, but with a list of base model IDs per ensemble. An empty list gives null outputs."""
        return self.consult(
            rows, model_ids, lambda results, _: self._average(results), output
        )

    def _average(self, results: Column) -> Column:
        voters = F.size(results)
        if not self.class_count:
            return build_result_struct(
                estimate=try_divide(total(results.estimate), voters),
                voters=voters,
                members=results,
            )

        def build_result(votes, probabilities):
            means = {
                mean: vector_mean(results[name])
                for name, mean in AVERAGED_OUTPUTS.items()
                if mean in self.outputs
            }
            return build_result_struct(
                choice=when(
                    voters > 0,
                    argmax(votes if self.voting == "hard" else probabilities),
                ),
                probabilities=probabilities,
                log_probabilities=log_elements(probabilities, self.log_offset),
                votes=votes.cast("array<int>"),
                **means,
                voters=voters,
                members=results,
            )

        def aggregate_votes(votes):
            has_probs = "probabilities" in self.inner.outputs
            raw_probs = (
                vector_mean(results.probabilities)
                if has_probs
                else when(voters > 0, divide_elements(votes, voters))
            )
            return let(
                settle_ties(raw_probs),
                lambda probabilities: build_result(votes, probabilities),
            )

        return let(
            weighted_vote_counts(
                results.choice, array_repeat(lit(1.0), voters), self.class_count
            ),
            aggregate_votes,
        )


@dataclass(eq=False)
class Bagging(Learner):
    """Fits ``members`` copies of ``base``, each on its own random sample of rows and features.

    ``max_samples``, ``max_features``      sample size per member, as a count or a fraction
    ``bootstrap``, ``bootstrap_features``  whether to sample with replacement
    ``voting``                             ``soft`` picks the class with the highest mean probability (or vote share
                                           if the base learner has no probabilities); ``hard`` uses majority voting
    ``oob``                                also compute out-of-bag predictions for every training row
    """

    base: ml.Estimator
    members: int = 10
    max_samples: Size = 1.0
    max_features: Size = 1.0
    bootstrap: bool = True
    bootstrap_features: bool = False
    voting: str = "soft"
    oob: bool = False
    seed: int = 42

    log_offset = 0.0

    @property
    def regression(self) -> bool:
        return as_learner(self.base).regression

    @property
    def takes_all_rows(self) -> bool:
        return (
            not self.bootstrap
            and isinstance(self.max_samples, float)
            and self.max_samples == 1
        )

    def parts(self):
        return [as_learner(self.base)]

    def most_nodes(self, row_count: int) -> int:
        return self.members * as_learner(self.base).most_nodes(row_count)

    def check_settings(self):
        require_positive(members=self.members)
        require_choice("voting", self.voting, ("soft", "hard"))
        validate_size(self.max_samples)
        validate_size(self.max_features)
        if self.oob and self.takes_all_rows:
            raise ValueError("every member takes every row, so none is out of bag")

    def draws(self, rows: DataFrame, sample_seed: int = 0) -> Column:
        """Return how many times each member samples a row. Counts derive from the seed, so models don't store them."""
        if self.takes_all_rows:
            return array_repeat(lit(1), self.members)
        sampler = bootstrap_draws if self.bootstrap else subsample_draws
        return sampler(
            rows, self.members, self.max_samples, derive_seed(self.seed, sample_seed)
        )

    def fit_samples(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> BaggedPanel:
        return self._bag(training, samples, as_learner(self.base).fit_panel)

    def fit_briefly(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> BaggedPanel:
        return self._bag(
            training, list(map(self.weigh, samples)), as_learner(self.base).fit_briefly
        )

    def _bag(
        self, training: TrainingSet, samples: Sequence[Sample], fit_members: Callable
    ) -> BaggedPanel:
        training, draw_cols = self._with_draws(training, samples)
        base_samples = []
        for sample, draw_col in zip(samples, draw_cols):
            feature_ids, seed = sample.columns or range(training.width), derive_seed(
                self.seed, sample.seed
            )
            features = sample_features(
                len(feature_ids),
                self.members,
                self.max_features,
                self.bootstrap_features,
                seed,
            )
            for model_idx, subset in enumerate(features):
                row_sample = (
                    sample
                    if self.takes_all_rows
                    else sample.drawn(f"{draw_col}[{model_idx}]")
                )
                base_samples.append(
                    replace(
                        row_sample,
                        columns=tuple(feature_ids[i] for i in subset),
                        seed=derive_seed(seed, model_idx),
                    )
                )

        base_panel = fit_members(training, base_samples)
        features = [sample.columns for sample in base_samples]
        panel = BaggedPanel(
            base_panel,
            training.class_count,
            self.members,
            features,
            self.voting,
            self.log_offset,
        )
        if self.oob:

            def get_oob_model_ids(member):
                oob_indices = filter_members_by_draw(
                    array(*draw_cols)[member], drawn=False
                )
                return transform(
                    oob_indices, lambda model_idx: member * self.members + model_idx
                )

            members = members_in_scope(samples)
            rows = training.rows.withColumn(
                "_seats", prevent_inlining(transform(members, get_oob_model_ids))
            )
            panel.keep_out_of_bag(
                panel.score_by(rows, col("_seats"), "results"), members
            )
        return panel

    def _with_draws(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> tuple[TrainingSet, list[str]]:
        """Add a column of draw counts per sample. Fixed-rate Poisson draws don't depend on the sample's scope."""
        if self.takes_all_rows:
            return training, [""] * len(samples)
        is_fixed_rate = self.bootstrap and isinstance(self.max_samples, float)
        keys = [
            ("true" if is_fixed_rate else sample.scope, sample.seed)
            for sample in samples
        ]
        col_names = {key: fresh_name("draws") for key in keys}
        columns = {
            name: self.draws(training.rows.filter(scope), seed)
            for (scope, seed), name in col_names.items()
        }
        return training.with_rows(training.rows.withColumns(columns)), [
            col_names[key] for key in keys
        ]


@dataclass(eq=False)
class RandomSubspace(Bagging):
    """Fits each member on all rows and a random subset of the features."""

    max_features: Size = 0.8
    bootstrap: bool = False

    log_offset = 1e-15
