"""Per-round cross-validation of a boosted model. The job can be stopped and resumed between rounds.

pinned/   fingerprints of the rows, folds and settings; resuming fails if they have changed
rounds/   each completed round across all folds (see ``Journal``)
scores/   one row per fold and retained round
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, posexplode_outer

from conclave.ensembles.boosting import AdaBoost, BoostedPanel
from conclave.learners.base import open_training_set
from conclave.learners.training import Sample, TrainingSet
from conclave.operators.metrics import classification_scores
from conclave.operators.splits import Folds
from conclave.plans import fingerprints
from conclave.runtime.workspace import create_small_dataframe
from conclave.sources.keyed_table import KeyedTable

_KEY_COLUMNS = ["fold", "round_no"]


class RoundValidation:
    """Resumable per-round cross-validation for AdaBoost.

    ``scores`` holds ``fold, round_no, row_count, error, alpha`` and the ensemble's held-out ``macro_f1`` after each round.
    """

    def __init__(self, spark: SparkSession, output: str, learner: AdaBoost):
        if not isinstance(learner, AdaBoost):
            raise ValueError(
                f"only AdaBoost can be validated by rounds, not {type(learner).__name__}"
            )
        self.spark = spark
        self.output = output
        self.learner = learner
        self.scores = KeyedTable(spark, f"{output}/scores", _KEY_COLUMNS)

    def run(self, df: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Fit the remaining rounds, up to ``stop_after``, and return all scores. ``df`` must have a ``fold`` column."""
        input_cols = [
            "row_id",
            "features",
            "label",
            "fold",
            *self.learner.weight_columns(),
            *self.learner.other_columns(),
        ]
        data_fingerprint = fingerprints.fingerprint_rows(df.select(*input_cols))
        settings = fingerprints.describe(self.learner)
        fingerprints.record_or_verify(
            self.spark, self.output, rows=data_fingerprint, settings=settings
        )
        folds = Folds.of(df)
        existing_df = self.scores.read()
        with open_training_set([self.learner], df, ["fold"]) as training:
            samples = [Sample(predicate) for predicate in folds.training_sides()]
            panel = self.learner.fit_resumably(
                training, samples, f"{self.output}/rounds", stop_after
            )
            if existing_df is None or existing_df.count() < sum(
                len(history.errors) for history in panel.histories
            ):
                self.scores.insert_new(
                    _scores_by_round(panel, training, folds).coalesce(1)
                )
        return self.scores.read()


def _scores_by_round(
    panel: BoostedPanel, training: TrainingSet, folds: Folds
) -> DataFrame:
    """Compute metrics per fold and round. Each row is scored once, using all rounds of its fold's model."""
    scored_df = panel.score(training.rows, array(folds.position()), "results")
    staged_predictions = panel.stages(
        col("results")[0].members, member=folds.position()
    ).choice
    staged_df = scored_df.select(
        "fold",
        expr("target AS label"),
        posexplode_outer(staged_predictions).alias("at", "prediction"),
    )
    metric_rows = classification_scores(
        staged_df.withColumn("round_no", col("at") + 1), _KEY_COLUMNS
    ).collect()
    histories = dict(zip(folds.numbers, panel.histories))

    def build_score_row(row) -> tuple:
        error, alpha = (
            values[row.round_no - 1]
            for values in (histories[row.fold].errors, histories[row.fold].alphas)
        )
        return row.fold, row.round_no, row.row_count, error, alpha, row.macro_f1

    schema = "fold int, round_no int, row_count bigint, error double, alpha double, macro_f1 double"
    return create_small_dataframe(schema, map(build_score_row, metric_rows))
