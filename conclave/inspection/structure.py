"""Model inspection: summary, per-member row and feature samples, and boosting rounds."""

from dataclasses import fields

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from conclave.ensembles.bagging import BaggedPanel
from conclave.ensembles.boosting import BoostedPanel
from conclave.ensembles.committee import EnsembleScorer
from conclave.learners.base import Model
from conclave.learners.panel import Panel
from conclave.operators.metrics import Scorer, evaluate
from conclave.runtime.workspace import create_small_dataframe


def get_panel(
    model: Model,
    panel_type: type[Panel],
    description: str,
    inside_ensemble: bool = False,
):
    """Return the model's panel, raising ``ValueError`` if it is not a ``panel_type``.

    With ``inside_ensemble``, an ``EnsembleScorer`` is first unwrapped to its inner panel.
    """
    panel = (
        model.panel.inner
        if inside_ensemble and isinstance(model.panel, EnsembleScorer)
        else model.panel
    )
    if not isinstance(panel, panel_type):
        raise ValueError(
            f"this needs {description}, not {type(model.learner).__name__}"
        )
    return panel


def describe_model(model: Model) -> dict[str, object]:
    metadata = {
        "learner": type(model.learner).__name__,
        "feature_count": model.width,
        "feature_names": list(model.feature_names) if model.feature_names else None,
        "classes": list(model.classes.labels) if model.classes else None,
        "class_count": len(model.classes or ()),
        "member_count": model.panel.voter_count,
        "tree_count": model.panel.tree_count,
    }
    if isinstance(model.panel, BaggedPanel):
        metadata["features_per_member"] = len(model.panel.features[0])
    return metadata


def summary(model: Model) -> DataFrame:
    """Return ``key, value`` rows of model metadata followed by the learner's hyperparameters."""
    params = {
        field.name: getattr(model.learner, field.name)
        for field in fields(model.learner)
    }
    return create_small_dataframe(
        "key string, value string",
        ((k, str(v)) for k, v in (describe_model(model) | params).items()),
    )


def member_features(model: Model) -> list[tuple[int, ...]]:
    """Return the feature indices sampled by each member of a bagged or subspace model."""
    return get_panel(model, BaggedPanel, "a bagged or subspace model").features


def feature_draws(model: Model) -> np.ndarray:
    """Count how many times each member sampled each feature."""
    return np.array(
        [
            np.bincount(indices, minlength=model.width)
            for indices in member_features(model)
        ]
    )


def feature_masks(model: Model) -> list[int]:
    """Return one bitmask per member, with bit j set if the member uses feature j."""
    return [
        sum(1 << index for index in set(indices)) for indices in member_features(model)
    ]


def add_member_draws(model: Model, training_df: DataFrame) -> DataFrame:
    """Add a ``draws`` column to the model's training data, counting how many times each member sampled the row."""
    get_panel(model, BaggedPanel, "a bagged or subspace model")
    return training_df.withColumn("draws", model.learner.draws(training_df))


def boosting_history(model: Model) -> DataFrame:
    """Return the 1-based ``round_no``, weighted ``error`` and vote weight ``alpha`` of each retained round."""
    history = get_panel(model, BoostedPanel, "a boosted model").histories[0]
    rounds = zip(range(1, len(history.errors) + 1), history.errors, history.alphas)
    return create_small_dataframe("round_no int, error double, alpha double", rounds)


def staged_predictions(model: Model, df: DataFrame) -> DataFrame:
    """Return the cumulative ``prediction`` and ``probabilities``, one row per input row and retained ``round_no``."""
    panel = get_panel(model, BoostedPanel, "a boosted model")
    stages = posexplode_outer(panel.stages(col("members"))).alias("_at", "_stage")
    staged_df = model.transform(df).select(*df.columns, stages)
    output_columns = {
        "round_no": col("_at") + 1,
        "prediction": model.classes.label_at(col("_stage.choice")),
        "probabilities": col("_stage.probabilities"),
    }
    return staged_df.withColumns(output_columns).drop("_at", "_stage")


def staged_scores(
    model: Model, labelled_df: DataFrame, scorer: Scorer = "accuracy"
) -> DataFrame:
    """Return the boosting history with the ensemble's ``score`` after each round (null if no row has a label)."""
    scores_df = evaluate(
        staged_predictions(model, labelled_df), scorer, ["round_no"], model.classes
    )
    return boosting_history(model).join(
        scores_df.select("round_no", "score"), "round_no", "left"
    )
