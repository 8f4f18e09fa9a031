"""Classifier evaluation on the test set and by cross-validation, using Gaussian naive Bayes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, pmod, transform

from conclave.functions.arrays import total
from conclave.learners.bayes import NaiveBayes
from conclave.operators import metrics
from conclave.plans import cross_validation
from conclave.plans.presets import roster
from conclave.plans.trials import fit_all
from conclave.queries import tables
from conclave.runtime.workspace import checkpoint, create_small_dataframe


def _predict_naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.load_measurements(spark, sf_dir).solve(NaiveBayes())


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count test rows for each pair of actual and predicted classes."""
    return metrics.confusion_matrix(_predict_naive_bayes(spark, sf_dir))


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-class precision, recall and F1, their averages, and overall accuracy."""
    return metrics.classification_report(_predict_naive_bayes(spark, sf_dir))


def scores_by_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and macro-F1 per device to identify where the model performs poorly."""
    scores = metrics.classification_scores(
        _predict_naive_bayes(spark, sf_dir).dropna(subset="source_id"), ["source_id"]
    )
    return scores.select(
        "source_id", "row_count", "label_count", "accuracy", "macro_f1"
    )


def cross_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-fold and mean macro-F1 from shuffled, stratified 5-fold cross-validation."""
    scores = cross_validation.cross_validate(
        NaiveBayes(), tables.read_training_rows(spark, sf_dir)
    )
    total_count = (
        lit(sum(fold.row_count for fold in scores.collect()))
        .cast("bigint")
        .alias("total_count")
    )
    return scores.select(
        "fold", "row_count", total_count, "macro_f1", col("mean_score").alias("mean_f1")
    )


def cross_validate_given_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate with folds grouped by device to estimate performance on unseen devices."""
    train_df = tables.read_training_rows(spark, sf_dir).dropna(subset="source_id")
    folds_df = train_df.withColumn("device_fold", pmod("source_id", lit(5)).cast("int"))
    scores = cross_validation.cross_validate(
        NaiveBayes(), folds_df, folds="device_fold", scorer="macro_f1"
    )
    return scores.selectExpr(
        "fold", "row_count", "accuracy", "macro_f1", "mean_score AS mean_f1"
    )


@metrics.Loss
def brier(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the Brier score as a custom loss: the mean squared distance from probabilities to one-hot labels."""
    squared_errors = transform(
        "probabilities",
        lambda p, i: (p - (i == col("class_index")).cast("double")) ** 2,
    )
    return (
        scored.filter("class_index >= 0")
        .groupBy(*by)
        .agg(avg(total(squared_errors)).alias("score"))
    )


def probability_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute log loss, ROC AUC and Brier score for KNN and naive Bayes on test rows with known classes."""
    (train_df, test_df), rows = tables.load_measurements(spark, sf_dir), []
    for name, model in fit_all(roster("KNN", "NB"), train_df).items():
        predictions = checkpoint(
            model.transform(test_df.dropna(subset="label")).select(
                "label", "probabilities"
            )
        )
        results = [
            metrics.evaluate(predictions, scorer, (), model.classes).first()
            for scorer in ("log_loss", "roc_auc", brier)
        ]
        rows.append((name, results[0].row_count, *(row.score for row in results)))
    return create_small_dataframe(
        "model string, row_count bigint, log_loss double, roc_auc double, brier double",
        rows,
    )
