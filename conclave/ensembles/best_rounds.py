"""Select the number of boosting rounds by validation score.

Later rounds can degrade a model, especially when boosting the probabilities of an overconfident base learner.
A round does not depend on later rounds, so a model can be truncated without refitting.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, inline_outer, posexplode_outer

from conclave.ensembles.boosting import AdaBoost, BoostedPanel
from conclave.ensembles.neighbor_boosting import NeighborBoost
from conclave.errors import require_positive
from conclave.functions.draws import derive_seed
from conclave.learners.base import Learner, Model, prediction
from conclave.learners.training import Sample, TrainingSet, members_in_scope
from conclave.operators.metrics import Scorer, evaluate, rank_scores

SPLIT_BUCKETS = 1_000_000


def _truncate_rounds(panel: BoostedPanel, round_counts: Sequence[int]) -> BoostedPanel:
    histories = [
        replace(
            history,
            members=history.members[:count],
            alphas=history.alphas[:count],
            errors=history.errors[:count],
        )
        for history, count in zip(panel.histories, round_counts, strict=True)
    ]
    return replace(panel, histories=histories)


def first_rounds(model: Model, rounds: int) -> Model:
    """Truncate a boosted model to ``rounds`` rounds. Later rounds are still saved, but are not used for scoring."""
    require_positive(rounds=rounds)
    if not isinstance(model.panel, BoostedPanel):
        raise ValueError(
            f"this needs a boosted model, not {type(model.learner).__name__}"
        )
    return replace(model, panel=_truncate_rounds(model.panel, [rounds]))


@dataclass(eq=False)
class BestRounds(Learner):
    """Fits a boosted model on a training split and truncates it at the round with the best validation score.

    Roughly a ``held_out`` fraction of the rows is held out by hashing the row ID. One pass scores them for every round,
    ignoring row weights. Each fold or ensemble member selects its own round count from its own rows. Ties go to the
    earliest round, and all rounds are kept if no row can be scored.
    """

    base: AdaBoost | NeighborBoost
    held_out: float = 0.2
    scorer: Scorer = "macro_f1"
    seed: int = 42

    def parts(self):
        return [self.base]

    def check_settings(self):
        if not isinstance(self.base, AdaBoost | NeighborBoost):
            raise ValueError(
                f"only a boosted learner has rounds to choose from, not {type(self.base).__name__}"
            )
        if not 0 < self.held_out < 1:
            raise ValueError(f"held_out must lie between 0 and 1, got {self.held_out}")

    @property
    def is_held_out(self) -> str:
        """SQL predicate that selects the validation rows."""
        return f"pmod(xxhash64({derive_seed(self.seed, 'rounds')}L, row_id), {SPLIT_BUCKETS}) < {round(self.held_out * SPLIT_BUCKETS)}"

    def fit_samples(
        self, training: TrainingSet, samples: Sequence[Sample]
    ) -> BoostedPanel:
        return self._best(
            self.base.fit_panel(training, self._fitted(samples)), training, samples
        )

    def fit_resumably(
        self, training: TrainingSet, samples: Sequence[Sample], checkpoint_dir: str
    ) -> BoostedPanel:
        train_samples = list(map(self.weigh, self._fitted(samples)))
        return self._best(
            self.base.fit_resumably(training, train_samples, checkpoint_dir),
            training,
            samples,
        )

    def _fitted(self, samples: Sequence[Sample]) -> list[Sample]:
        return [sample.within(f"NOT ({self.is_held_out})") for sample in samples]

    def _staged(
        self, panel: BoostedPanel, training: TrainingSet, samples: Sequence[Sample]
    ) -> DataFrame:
        """Return one prediction per validation row, ``member`` that sampled it, and number of ``rounds``."""
        members = members_in_scope(
            [Sample(f"{sample.count} > 0") for sample in samples]
        )
        scored_df = panel.score(
            training.rows.filter(self.is_held_out), members, "results"
        )
        pairs = arrays_zip(members.alias("member"), col("results").alias("result"))
        per_member_df = scored_df.select(
            "row_id", training.label(), inline_outer(pairs)
        ).dropna(subset="member")
        stages = posexplode_outer(
            panel.stages(col("result.members"), member=col("member"))
        ).alias("at", "stage")
        prediction_col = prediction(col("stage"), training.classes).alias("prediction")
        staged_df = per_member_df.select("row_id", "label", "member", stages)
        return staged_df.select(
            "row_id",
            "label",
            "member",
            expr("at + 1 AS rounds"),
            prediction_col,
            "stage.probabilities",
        )

    def _best(
        self, panel: BoostedPanel, training: TrainingSet, samples: Sequence[Sample]
    ) -> BoostedPanel:
        scores_df = evaluate(
            self._staged(panel, training, samples),
            self.scorer,
            ["member", "rounds"],
            training.classes,
        )
        scores = {(row.member, row.rounds): row.score for row in scores_df.collect()}
        round_counts = []
        for member, history in enumerate(panel.histories):
            round_scores = [
                scores.get((member, i + 1)) for i in range(len(history.members))
            ]
            round_counts.append(
                len(round_scores)
                if set(round_scores) == {None}
                else rank_scores(round_scores, self.scorer)[0] + 1
            )
        return _truncate_rounds(panel, round_counts)
