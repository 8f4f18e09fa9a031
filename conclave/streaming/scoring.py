"""Score a request stream with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from conclave.learners.base import Model
from conclave.operators.validation import is_valid_vector, vector_validation_status
from conclave.plans.deployment import score_or_reject
from conclave.runtime.workspace import cached
from conclave.sources.keyed_table import KeyedTable
from conclave.streaming.feed import FeedJob, utc_date_sql

DAY_BUCKETS = 4096


class StreamingScoringJob(FeedJob):
    """Upserts one row per request into ``predictions`` and also stores rejected requests in full in ``quarantine``.

    A redelivered request overwrites its own row, so the job is stateless. Both tables are bucketed by
    ``received_on``, the UTC date of first receipt, so a batch rewrites only the dates it contains.
    """

    def __init__(self, spark: SparkSession, model_path: str, output: str):
        super().__init__(output)
        self.model = Model.load(model_path)
        self.predictions = KeyedTable(
            spark, f"{output}/predictions", ["request_id"], DAY_BUCKETS, ["received_on"]
        )
        self.quarantine = KeyedTable(
            spark, f"{output}/quarantine", ["request_id"], DAY_BUCKETS, ["received_on"]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("received_on", expr(utc_date_sql("received_at")))
        with cached(dated_df.dropDuplicates(["request_id"])) as requests:
            invalid_df = requests.filter(~is_valid_vector("features", self.model.width))
            self.quarantine.upsert(
                invalid_df.withColumn(
                    "reason", vector_validation_status("features", self.model.width)
                ),
                batch_id,
            )
            self.predictions.upsert(
                score_or_reject(self.model, requests, "request_id", ["received_on"]),
                batch_id,
            )
