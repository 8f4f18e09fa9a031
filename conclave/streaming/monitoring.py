"""Track a deployed classifier's daily metrics from labelled requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conclave.learners.base import Model
from conclave.operators.metrics import confusion_counts, scores_from_counts
from conclave.runtime.workspace import cached
from conclave.sources.keyed_table import KeyedTable
from conclave.streaming.feed import FeedJob, deduplicate_labelled_requests, utc_date_sql


class DailyMetricsJob(FeedJob):
    """Maintains confusion ``counts`` and ``scores`` per UTC measurement date. Late requests update their own date."""

    def __init__(self, spark: SparkSession, model_path: str, output: str):
        super().__init__(output)
        self.model = Model.load(model_path)
        self.counts = KeyedTable(
            spark, f"{output}/counts", ["day", "actual", "predicted"]
        )
        self.scores = KeyedTable(spark, f"{output}/scores", ["day"])

    def select(self, requests: DataFrame) -> DataFrame:
        labelled_df = deduplicate_labelled_requests(
            requests.dropna(subset="measured_at"), self.model.width
        )
        day_expr = f"{utc_date_sql('measured_at')} AS day"
        return labelled_df.selectExpr(
            "request_id AS row_id", "features", "label_num AS label", day_expr
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # The state store only commits once the batch is consumed, so read it even if a replay skips the writes.
            batch_df.count()
            counts_df = confusion_counts(self.model.transform(batch_df), ["day"])
            if (previous_df := self.counts.read(before=batch_id)) is not None:
                combined_df = counts_df.unionByName(
                    previous_df.join(batch_df.select("day").distinct(), "day", "semi")
                )
                counts_df = combined_df.groupBy(*self.counts.keys).agg(
                    F.sum("row_count").alias("row_count")
                )
            with cached(counts_df):
                self.counts.upsert(counts_df, batch_id)
                self.scores.upsert(scores_from_counts(counts_df, ["day"]), batch_id)
