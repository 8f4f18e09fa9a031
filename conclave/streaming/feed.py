"""The request stream source and shared helpers for the jobs that consume it.

Delivery is at-least-once and data can arrive days late, so no job sets a watermark. Every table write is tagged
with its batch ID, so a batch replayed after a crash skips the writes it has already committed.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from conclave.operators.validation import is_valid_vector

REQUEST_SCHEMA = (
    "request_id bigint, source_id bigint, measured_at timestamp, received_at timestamp, "
    "features array<double>, label_num int"
)


def read_requests(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream requests from the Parquet files that arrive in a directory."""
    return (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def utc_date_sql(timestamp_col: str) -> str:
    """Return SQL for a timestamp's UTC date. Counting days from the epoch avoids the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"


def deduplicate_labelled_requests(requests: DataFrame, num_features: int) -> DataFrame:
    """Filter to valid labelled requests and deduplicate by ``request_id``. The state store keeps only the IDs."""
    return (
        requests.filter(is_valid_vector("features", num_features))
        .dropna(subset="label_num")
        .dropDuplicates(["request_id"])
    )


class FeedJob(ABC):
    """Base class for resumable jobs that keep their tables and checkpoint in one output directory."""

    def __init__(self, output: str):
        self.output = output

    def select(self, requests: DataFrame) -> DataFrame:
        return requests

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables. Implementations must be idempotent."""

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop or, given a trigger interval such as ``1 minute``, keep running."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.select(requests).writeStream.option(
            "checkpointLocation", f"{self.output}/progress"
        )
        return writer.foreachBatch(self.absorb).trigger(**trigger).start()

    def catch_up(self, requests: DataFrame) -> None:
        self.start(requests).awaitTermination()
