"""Cross-validated tuning of the regularization strength for logistic regression."""

from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer, transform

from conclave.errors import require_positive
from conclave.functions.arrays import index_range
from conclave.learners.base import open_training_set, prediction
from conclave.learners.logistic import LogisticRegression
from conclave.learners.training import Sample
from conclave.operators.metrics import Scorer, evaluate, rank_scores
from conclave.operators.splits import Folds
from conclave.plans.cross_validation import assign_folds
from conclave.runtime.workspace import create_small_dataframe

_PATH_SCHEMA = (
    "c_index int, fold int, c double, row_count bigint, coefficients array<array<double>>, "
    "intercepts array<double>, objective double, score double, is_best boolean"
)


def regularization_path(
    df: DataFrame,
    learner: LogisticRegression | None = None,
    strengths: int | Sequence[float] = 10,
    folds: int | str = 5,
    scorer: Scorer = "accuracy",
) -> DataFrame:
    """Return one row per ``c`` value and fold, with the model fitted on the other folds and its validation ``score``.

    ``strengths`` is either a sequence of ``c`` values or the number of log-spaced values to try from 1e-4 to 1e4.
    ``folds`` is either the number of stratified folds, assigned in ``row_id`` order, or a column name. ``is_best`` marks
    the ``c`` with the best mean score, with ties going to the smallest. All fits share the same passes over the data.
    """
    learner = replace(learner or LogisticRegression(), c=1.0)
    strengths = [
        float(c)
        for c in (
            np.logspace(-4, 4, strengths) if isinstance(strengths, int) else strengths
        )
    ]
    require_positive(strengths=min(strengths, default=0))
    with open_training_set(
        [learner], assign_folds(df, folds, seed=None), ["fold"]
    ) as training:
        cv_folds = Folds.of(training.rows)
        # ``c`` scales the loss, which is equivalent to scaling every row's weight.
        samples = [
            Sample(predicate, weight=f"{c!r}D")
            for c in strengths
            for predicate in cv_folds.training_sides()
        ]
        panel = learner.fit_panel(training, samples)
        member_indices = transform(
            index_range(len(strengths)),
            lambda i: i * len(cv_folds.numbers) + cv_folds.position(),
        )
        results_df = panel.score(training.rows, member_indices, "results")
        scored_df = results_df.select(
            "fold",
            training.label(),
            posexplode_outer("results").alias("c_index", "result"),
        )
        scored_df = scored_df.select(
            "*",
            prediction(col("result"), training.classes).alias("prediction"),
            "result.*",
        )
        metric_rows = evaluate(
            scored_df, scorer, ["c_index", "fold"], training.classes
        ).collect()
        fold_sizes = dict(training.rows.groupBy("fold").count().collect())

    scores = {(row.c_index, row.fold): row.score for row in metric_rows}
    mean_scores = [
        fmean(scores[i, fold] for fold in cv_folds.numbers)
        for i in range(len(strengths))
    ]
    sorted_indices = sorted(range(len(strengths)), key=strengths.__getitem__)
    best_index = sorted_indices[
        rank_scores([mean_scores[i] for i in sorted_indices], scorer)[0]
    ]
    rows = []
    for member_index, member in enumerate(panel.members):
        c_index, fold = (
            member_index // len(cv_folds.numbers),
            cv_folds.numbers[member_index % len(cv_folds.numbers)],
        )
        model_fields = (
            member.coefficients.tolist(),
            member.intercepts.tolist(),
            member.objective,
        )
        rows.append(
            (
                c_index,
                fold,
                strengths[c_index],
                fold_sizes[fold],
                *model_fields,
                scores[c_index, fold],
                c_index == best_index,
            )
        )
    return create_small_dataframe(_PATH_SCHEMA, rows)
