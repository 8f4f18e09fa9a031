"""The shared directory for data that must survive executor loss, and other per-session helpers."""

import io
import itertools
import os
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from conclave.runtime import files

SPLIT_BYTES = 128 << 20
CONCURRENT_FITS = 8

_lock = threading.RLock()
_shipped_to = weakref.WeakSet()
_id_counter = itertools.count()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a single-machine session may go without one. It then works in the folder that the environment variable
    ``CONCLAVE_WORK_DIR`` names, or else in one inside its warehouse.
    """
    sc = spark.sparkContext
    with _lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/conclave-work"
            sc.setCheckpointDir(
                configured_dir or os.environ.get("CONCLAVE_WORK_DIR", default_dir)
            )
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from a few small files, so expensive per-row work uses every core."""
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    # A large table can have millions of files, so only fetch the paths from the JVM when there are few.
    input_files = rows._jdf.inputFiles()
    if (
        0 < len(input_files) < parallelism
        and sum(files.size(spark, path) for path in input_files)
        < parallelism * SPLIT_BYTES
    ):
        return rows.repartition(parallelism)
    return rows


def create_small_dataframe(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from model-sized results held on the driver."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return SparkSession.active().createDataFrame(table, spark_schema)


def fresh_name(stem: str) -> str:
    """Return a unique temporary column name."""
    return f"_{stem}_{next(_id_counter)}"


def run_concurrently(
    spark: SparkSession,
    function: Callable,
    items: Iterable,
    max_workers: int = CONCURRENT_FITS,
) -> list:
    """Run independent sequences of Spark jobs in a thread pool, so the cluster isn't idle between jobs."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        package_dir = Path(__file__).parents[1]
        if sc in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_shared_path(spark, package_dir.name)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc)
