"""Evaluation metrics for predictions, computed overall or grouped by the ``by`` columns.

Unlabeled rows are ignored. All metrics on predicted labels are derived from the confusion counts, so the
scored rows are scanned once and partially aggregated before the first shuffle. Metrics on ``probabilities`` require
the model's classes and exclude rows of any other class.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    lit,
    ln,
    posexplode,
    rint,
    shiftright,
    struct,
    try_divide,
    var_pop,
    when,
)

from conclave.errors import FitError, InvalidData, require_choice
from conclave.functions.arrays import TIE_MARGIN
from conclave.operators.labels import MAX_CLASSES, Classes
from conclave.operators.validation import is_finite
from conclave.runtime.workspace import cached, checkpoint, create_small_dataframe

CLASSIFICATION_SCORES = (
    "accuracy",
    "macro_f1",
    "weighted_f1",
    "macro_precision",
    "macro_recall",
)
MIN_PROBABILITY = 2.0**-52
# Probabilities are rounded to nine decimals for ranking, then split into about 2^15 buckets of 2^15 steps each.
RANK_STEPS = 10**9
RANK_BUCKET_BITS = 15
MAX_EVALUATED_GROUPS = 10_000

ScoreFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Loss:
    """Marks a custom score function as a loss, where lower is better."""

    function: ScoreFunction

    def __call__(self, scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return self.function(scored, by)


Scorer = str | ScoreFunction | Evaluator


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``actual, predicted, row_count`` for each observed pair of label and prediction."""
    pair = col("label").alias("actual"), col("prediction").alias("predicted")
    return (
        scored.filter("label IS NOT NULL")
        .groupBy(*by, *pair)
        .agg(F.count("*").alias("row_count"))
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the dense confusion matrix over all actual and predicted labels, including zero counts."""
    counts = checkpoint(confusion_counts(scored))
    if (
        counts.select(explode(array("actual", "predicted"))).distinct().count()
        > MAX_CLASSES
    ):
        raise InvalidData(
            f"there are more than {MAX_CLASSES} labels; use confusion_counts, which omits the zeros"
        )
    labels_df = counts.agg(
        array_union(collect_set("actual"), collect_set("predicted")).alias("labels")
    )
    exploded_df = labels_df.withColumn("actual", explode("labels"))
    zero_counts = exploded_df.selectExpr(
        "actual", "explode(labels) AS predicted", "0L AS row_count"
    )
    return (
        counts.union(zero_counts)
        .groupBy("actual", "predicted")
        .agg(F.sum("row_count").alias("row_count"))
    )


def compute_label_scores(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``hits, support, precision, recall, f1`` for each actual or predicted label. Undefined scores are 0."""
    contributions = counts.select(
        *by,
        expr(
            """inline(array(
                named_struct('label', actual, 'truth', row_count, 'claims', 0L,
                             'hits', if(actual = predicted, row_count, 0L)),
                named_struct('label', predicted, 'truth', 0L, 'claims', row_count, 'hits', 0L)))"""
        ),
    )
    totals = contributions.groupBy(*by, "label").agg(
        F.sum("hits").alias("hits"),
        F.sum("truth").alias("support"),
        F.sum("claims").alias("claims"),
    )
    return totals.withColumns(
        {
            "precision": expr("hits / greatest(claims, 1)"),
            "recall": expr("hits / greatest(support, 1)"),
            "f1": expr("2 * hits / (support + claims)"),
        }
    )


def scores_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        compute_label_scores(counts, by)
        .groupBy(*by)
        .agg(
            coalesce(F.sum("support"), lit(0)).alias("row_count"),
            F.count("*").cast("int").alias("label_count"),
            expr("sum(hits) / sum(support)").alias("accuracy"),
            avg("f1").alias("macro_f1"),
            expr("sum(f1 * support) / sum(support)").alias("weighted_f1"),
            avg("precision").alias("macro_precision"),
            avg("recall").alias("macro_recall"),
        )
    )


def classification_scores(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``label_count`` and every metric in ``CLASSIFICATION_SCORES``."""
    return scores_from_counts(confusion_counts(scored, by), by)


def classification_report(scored: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per label, plus ``macro``, ``weighted`` and ``accuracy`` summary rows."""

    def build_row(entry, weight, *score_cols):
        fields = (
            col(source).alias(name) for source, name in zip(score_cols, score_names)
        )
        return struct(entry.alias("entry"), weight.cast("double").alias("say"), *fields)

    score_names = ("precision", "recall", "f1")
    support = col("support")
    report_rows = array(
        build_row(col("label").cast("string"), lit(1), *score_names),
        build_row(lit("macro"), lit(1), *score_names),
        build_row(lit("weighted"), support, *score_names),
        build_row(lit("accuracy"), support, "recall", "recall", "recall"),
    )
    weighted_means = (
        expr(f"sum(line.{name} * line.say) / sum(line.say)").alias(name)
        for name in score_names
    )
    return (
        compute_label_scores(confusion_counts(scored))
        .select("support", posexplode(report_rows).alias("kind", "line"))
        .groupBy("kind", "line.entry")
        .agg(*weighted_means, F.sum("support").alias("support"))
        .drop("kind")
    )


def regression_scores(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``r2`` over finite labels. Constant labels score 1 if predicted perfectly, else 0."""
    label = when(is_finite("label"), col("label"))
    mse = avg(F.pow(label - col("prediction"), 2))
    count = F.count(label)
    r2 = (
        when(count < 2, None)
        .when(F.min(label) == F.max(label), (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop(label)))
    )
    return scored.groupBy(*by).agg(count.alias("row_count"), r2.alias("r2"))


def log_loss(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``log_loss`` from ``probabilities`` and the label's ``class_index``."""
    true_class_prob = get("probabilities", col("class_index"))
    loss = when(
        true_class_prob.isNotNull(),
        -ln(greatest(true_class_prob, lit(MIN_PROBABILITY))),
    )
    return scored.groupBy(*by).agg(
        F.count(loss).alias("row_count"), avg(loss).alias("log_loss")
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``roc_auc``, the macro-averaged one-vs-rest area under the ROC curve.

    AUC is the fraction of positive-negative pairs in which the positive ranks higher, with ties counting as half. Pairs
    are counted with cumulative sums, first within probability buckets and then across them, so no task sorts all rows.
    """

    def roll_up_counts(counts: DataFrame, keys: list, order_col: str) -> DataFrame:
        negatives_below = F.sum("others").over(
            Window.partitionBy(*keys).orderBy(order_col)
        ) - col("others")
        sums = (F.sum(name).alias(name) for name in ("own", "others", "wins"))
        return (
            counts.withColumn("wins", col("wins") + col("own") * negatives_below)
            .groupBy(*keys)
            .agg(*sums)
        )

    exploded_df = scored.filter("class_index >= 0").select(
        *by, "class_index", posexplode("probabilities").alias("of", "p")
    )
    is_positive = (col("class_index") == col("of")).cast("double")
    ties = exploded_df.groupBy(
        *by, "of", rint(col("p") * RANK_STEPS).cast("long").alias("step")
    )
    ties = ties.agg(
        F.sum(is_positive).alias("own"), F.sum(1 - is_positive).alias("others")
    )
    ties = ties.withColumns(
        {
            "wins": expr("own * others / 2"),
            "bucket": shiftright("step", RANK_BUCKET_BITS),
        }
    )
    class_totals = roll_up_counts(
        roll_up_counts(ties, [*by, "of", "bucket"], "step"), [*by, "of"], "bucket"
    )
    aggregates = (
        "bigint(ifnull(sum(own), 0)) AS row_count",
        "avg(try_divide(wins, own * others)) AS roc_auc",
    )
    return class_totals.groupBy(*by).agg(*map(expr, aggregates))


PROBABILITY_SCORES = {"log_loss": log_loss, "roc_auc": roc_auc}


def _to_mllib_columns(scored: DataFrame, classes: Classes | None) -> list[Column]:
    """Return columns in MLlib's prediction format: class indices instead of labels, and vectors instead of arrays."""
    if classes is None:
        return [col(name).cast("double") for name in ("label", "prediction")]
    columns = [
        classes.index_of(col(name)).cast("double").alias(name)
        for name in ("label", "prediction")
    ]
    if "probabilities" in scored.columns:
        return columns + [
            array_to_vector("probabilities").alias(name)
            for name in ("probability", "rawPrediction")
        ]
    class_scores = expr(
        "if(size(decisions) = 1, array(-decisions[0], decisions[0]), decisions)"
    )
    return columns + [array_to_vector(class_scores).alias("rawPrediction")] * (
        "decisions" in scored.columns
    )


def _score_with_evaluator(
    scored: DataFrame, evaluator: Evaluator, by: Sequence[str], classes: Classes | None
) -> DataFrame:
    """Run an MLlib evaluator per group. It takes one DataFrame at a time, so this only suits a few groups, e.g. folds."""
    valid_df = scored.filter("class_index >= 0" if classes else is_finite("label"))
    with cached(valid_df.select(*by, *_to_mllib_columns(scored, classes))) as mllib_df:
        group_counts = mllib_df.groupBy(*by).agg(F.count("*").alias("row_count"))
        if (
            len(groups := group_counts.limit(MAX_EVALUATED_GROUPS + 1).collect())
            > MAX_EVALUATED_GROUPS
        ):
            raise InvalidData(
                f"an evaluator can score up to {MAX_EVALUATED_GROUPS} groups; use a named score"
            )
        results = []
        for group in groups:
            group_df = mllib_df
            for name in by:
                group_df = group_df.filter(col(name).eqNullSafe(group[name]))
            results.append(
                (*group, evaluator.evaluate(group_df) if group.row_count else None)
            )
    return create_small_dataframe(
        f"{group_counts.schema.toDDL()}, score double", results
    )


def evaluate(
    scored: DataFrame,
    scorer: Scorer,
    by: Sequence[str] = (),
    classes: Classes | None = None,
) -> DataFrame:
    """Return a DataFrame with one ``score`` per group.

    ``scorer`` is a metric name, a ``pyspark.ml`` evaluator, or a function of ``scored`` and ``by``. If the model's
    ``classes`` are given, ``class_index`` is added before scoring: the label's index in ``probabilities``, or -1.
    """
    if classes is not None:
        scored = scored.withColumn("class_index", classes.index_of(col("label")))
    if isinstance(scorer, Evaluator):
        return _score_with_evaluator(scored, scorer, by, classes)
    if callable(scorer):
        return scorer(scored, by)
    scorers = (
        dict.fromkeys(CLASSIFICATION_SCORES, classification_scores)
        | PROBABILITY_SCORES
        | {"r2": regression_scores}
    )
    require_choice("score", scorer, scorers)
    if scorer in PROBABILITY_SCORES and not {"probabilities", "class_index"} <= set(
        scored.columns
    ):
        raise FitError(
            f"{scorer} needs a model that gives probabilities, and its classes"
        )
    return scorers[scorer](scored, by).withColumn("score", col(scorer))


def rank_scores(scores: Sequence[float | None], scorer: Scorer) -> list[int]:
    """Return indices from best to worst score, missing scores last. Ties within ``TIE_MARGIN`` keep their input order."""
    is_loss = (
        not scorer.isLargerBetter()
        if isinstance(scorer, Evaluator)
        else isinstance(scorer, Loss)
    )
    sign = -1 if is_loss or scorer == "log_loss" else 1
    remaining = {
        i: -math.inf if s is None or math.isnan(s) else sign * s
        for i, s in enumerate(scores)
    }
    order = []
    while remaining:
        best = max(remaining.values())
        order.append(
            next(i for i, score in remaining.items() if score >= best - TIE_MARGIN)
        )
        del remaining[order[-1]]
    return order
