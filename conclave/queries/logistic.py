"""Logistic regression with different regularization penalties and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from conclave.inspection.importances import feature_importances
from conclave.inspection.parameters import coefficients
from conclave.learners.logistic import LogisticRegression
from conclave.plans import regularization
from conclave.plans.presets import preset
from conclave.plans.trials import fit_all
from conclave.queries import tables
from conclave.runtime.workspace import create_small_dataframe

_PREDICTION_EXPRS = (
    "row_id",
    "prediction",
    "array_max(probabilities) AS confidence",
    "probabilities",
)


def logreg_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted class, probabilities and per-class decision scores for each test row."""
    decisions_expr = "if(size(decisions) < size(probabilities), array(-decisions[0] / 2, decisions[0] / 2), decisions)"
    predictions = tables.load_measurements(spark, sf_dir).solve(LogisticRegression())
    return predictions.selectExpr(*_PREDICTION_EXPRS, f"{decisions_expr} AS decisions")


def logreg_l1_one_vs_rest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify test rows with L1-regularized one-vs-rest models."""
    return (
        tables.load_measurements(spark, sf_dir)
        .solve(preset("l1_logistic_regression"))
        .selectExpr(*_PREDICTION_EXPRS)
    )


def logreg_balanced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify test rows with a model trained using balanced class weights."""
    return (
        tables.load_measurements(spark, sf_dir)
        .solve(preset("balanced_logistic_regression"))
        .selectExpr(*_PREDICTION_EXPRS)
    )


def logreg_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return coefficients on standardized features and the feature importances derived from them."""
    model = LogisticRegression(standardize=True).fit(
        tables.read_training_rows(spark, sf_dir)
    )
    coefficients_df = coefficients(model).join(
        feature_importances(model), "feature_index", "left"
    )
    return coefficients_df.selectExpr(
        "label AS label_num", "feature_index", "coefficient", "importance", "iterations"
    )


def logreg_penalties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare a binary classifier's coefficients across the four penalty settings."""
    learners = {
        p: LogisticRegression(penalty=p, standardize=True)
        for p in ("none", "l2", "l1", "elasticnet")
    }
    models = fit_all(learners, tables.binary(spark, sf_dir).fitted)
    fits = ((penalty, model.panel.members[0]) for penalty, model in models.items())
    rows = (
        (penalty, fit.coefficients[0].tolist(), fit.intercepts[0], fit.objective)
        for penalty, fit in fits
    )
    return create_small_dataframe(
        "penalty string, coefficients array<double>, intercept double, objective double",
        rows,
    )


def regularization_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return coefficients and accuracy for ten regularization strengths on five folds, flagging the best strength."""
    return regularization.regularization_path(
        tables.binary(spark, sf_dir).fitted
    ).select(
        "c_index",
        "fold",
        "c",
        "row_count",
        col("coefficients")[0].alias("coefficients"),
        col("intercepts")[0].alias("intercept"),
        "objective",
        col("score").alias("accuracy"),
        "is_best",
    )
