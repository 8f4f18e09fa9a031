"""Incrementally update a Gaussian naive Bayes model from a stream, without reprocessing earlier data."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from conclave.errors import InvalidData
from conclave.learners.base import Model
from conclave.learners.bayes import (
    CONSTANT_FEATURE_STD,
    BayesPanel,
    GaussianMember,
    NaiveBayes,
)
from conclave.operators.labels import summarize_classes
from conclave.operators.scaling import FeatureView
from conclave.operators.validation import FEATURE_COUNT
from conclave.runtime.workspace import cached
from conclave.sources.keyed_table import KeyedTable
from conclave.streaming.feed import FeedJob, deduplicate_labelled_requests

# Statistics per class and feature, as (SQL to aggregate a batch, SQL to merge it with the stored value), following
# Chan, Golub and LeVeque (1979). ``spread`` is the sum of squared deviations from the mean.
_AGGREGATE_EXPRESSIONS = {
    "row_count": ("count(*)", "old.row_count + new.row_count"),
    "mean": (
        "avg(value)",
        "old.mean + (new.mean - old.mean) * (new.row_count / (old.row_count + new.row_count))",
    ),
    "spread": (
        "var_pop(value) * count(*)",
        "old.spread + new.spread + pow(new.mean - old.mean, 2) / (1 / old.row_count + 1 / new.row_count)",
    ),
    "low": ("min(value)", "least(old.low, new.low)"),
    "high": ("max(value)", "greatest(old.high, new.high)"),
}


class IncrementalNaiveBayesJob(FeedJob):
    """Merges each batch of labelled requests into the sufficient statistics in ``sums``, matching a full refit."""

    def __init__(self, spark: SparkSession, output: str, width: int = FEATURE_COUNT):
        super().__init__(output)
        self.width = width
        self.sums = KeyedTable(spark, f"{output}/sums", ["label_num", "feature_index"])

    def select(self, requests: DataFrame) -> DataFrame:
        return deduplicate_labelled_requests(requests, self.width).select(
            "label_num", "features"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self.sums.keys
        exploded_df = batch_df.select(
            "label_num", posexplode("features").alias("feature_index", "value")
        )
        batch_stats_df = exploded_df.groupBy(*keys).agg(
            *(
                expr(f"{agg_sql} AS {name}")
                for name, (agg_sql, _) in _AGGREGATE_EXPRESSIONS.items()
            )
        )
        with cached(batch_stats_df) as updates_df:
            # The state store only commits once the batch is consumed, so read it even if a replay skips the writes.
            updates_df.count()
            if (previous_df := self.sums.read(before=batch_id)) is not None:
                merge_exprs = (
                    f"coalesce({merge_sql}, new.{name}) AS {name}"
                    for name, (_, merge_sql) in _AGGREGATE_EXPRESSIONS.items()
                )
                updates_df = (
                    updates_df.alias("new")
                    .join(previous_df.alias("old"), keys, "left")
                    .selectExpr(*keys, *merge_exprs)
                )
            self.sums.upsert(updates_df, batch_id)

    def statistics(self) -> DataFrame:
        """Return ``label_num, feature_index, row_count, prior, mean, deviation`` as of the last committed batch."""
        sums_df = self.sums.read()
        if sums_df is None:
            raise InvalidData("no batch of the feed has been processed yet")
        return sums_df.select(
            *self.sums.keys,
            "row_count",
            (
                col("row_count")
                / F.sum("row_count").over(Window.partitionBy("feature_index"))
            ).alias("prior"),
            expr("if(low = high, low, mean) AS mean"),
            expr(
                f"if(low = high, {CONSTANT_FEATURE_STD}D, sqrt(spread / row_count)) AS deviation"
            ),
        )

    def model(self) -> Model:
        """Build a model from the current statistics, ready for scoring or saving."""
        stats_df = self.statistics()
        classes, _ = summarize_classes(stats_df, "label_num")
        table = stats_df.toArrow().sort_by(
            [(key, "ascending") for key in self.sums.keys]
        )
        prior, mean, std = (
            table[name].to_numpy().reshape(-1, self.width)
            for name in ("prior", "mean", "deviation")
        )
        member = GaussianMember(
            FeatureView.unscaled(self.width), np.log(prior[:, 0]), mean, std
        )
        return Model(
            NaiveBayes(), BayesPanel(self.width, [member]), classes, self.width
        )
