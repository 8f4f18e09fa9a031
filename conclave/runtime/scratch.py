"""Intermediate tables for multi-step jobs, stored in the shared directory to limit recomputation on executor loss."""

import itertools
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from conclave.runtime import files
from conclave.runtime.workspace import checkpoint, new_shared_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be several megabytes each, so the writer must check its buffer sizes early and keep row groups small.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}

_lock = threading.Lock()
_cleanup_ref_counts = Counter()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query finishes instead of waiting for garbage collection."""
    with _lock:
        manages_conf = (
            _cleanup_ref_counts[spark] or spark.conf.get(SHUFFLE_CLEANUP_CONF) != "true"
        )
        if manages_conf:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            _cleanup_ref_counts[spark] -= bool(manages_conf)
            if manages_conf and not _cleanup_ref_counts[spark]:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, "false")


def settled(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and clean up its shuffle files."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        # A DataFrame captures the setting at creation rather than at execution, so create a new one.
        return checkpoint(rows.select("*"))


class Scratch:
    """A temporary directory for intermediate tables. As a context manager, it deletes only that directory on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._folder = new_shared_path(spark, prefix)
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, path = files.get_filesystem_and_path(self.spark, self._folder)
        fs.delete(path, True)

    def _path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it to Parquet and reading it back."""
        path = self._path()
        with _eager_shuffle_cleanup(self.spark):
            rows.write.options(**PARQUET_OPTIONS).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def objects(self, rdd: RDD) -> RDD:
        """Materialize an RDD of large Python objects as pickle files."""
        rdd.saveAsPickleFile(path := self._path(), batchSize=1)
        return rdd.context.pickleFile(path, 1)

    def partitioned(self, rows: DataFrame, key: str) -> DataFrame:
        """Materialize a DataFrame partitioned by ``key``, so filters on it use partition pruning."""
        path = self._path()
        rows.write.options(**PARQUET_OPTIONS).partitionBy(key).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def bucketed(self, rows: DataFrame, key: str) -> DataFrame:
        """Materialize a DataFrame bucketed by ``key``, so joins on it don't shuffle this side."""
        conf = self.spark.conf
        table_name = f"scratch_{uuid.uuid4().hex}"
        num_buckets = min(
            int(conf.get(f"spark.sql.{setting}"))
            for setting in ("shuffle.partitions", "sources.bucketing.maxBuckets")
        )
        path = files.qualified(self.spark, self._path())
        with _eager_shuffle_cleanup(self.spark):
            rows.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, "parquet", path=path, **PARQUET_OPTIONS
            )
        bucketed_df = self.spark.table(table_name)
        # The resolved plan retains the bucket spec, so the catalog entry is no longer needed.
        # Dropping an external table leaves its files in place.
        self.spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df

    def result(self, rows: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame so it remains usable after the scratch directory is deleted."""
        with _eager_shuffle_cleanup(self.spark):
            return checkpoint(rows)
