"""Hadoop FileSystem helpers for small files and directories. This module performs no deletes."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI so it resolves consistently on every node."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI in the format returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = get_filesystem_and_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class Versions:
    """A directory of numbered versions in which only committed versions are visible to readers.

    Each write attempt uses a unique subdirectory and commits by writing a ``_SUCCESS`` marker, so readers never
    see partial output from a failed job and retries never overwrite existing data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def attempts(self) -> Iterator[tuple[int, str]]:
        """Yield ``(version, path)`` for each write attempt, committed or not, in descending version order."""
        for name in reversed(names(self.spark, self.folder)):
            if (version := name.partition("-")[0]).isdigit():
                yield int(version), f"{self.folder}/{name}"

    def is_finished(self, attempt_path: str) -> bool:
        return exists(self.spark, f"{attempt_path}/{SUCCESS_MARKER}")

    def finished(self) -> Iterator[tuple[int, str]]:
        return (
            (version, path)
            for version, path in self.attempts()
            if self.is_finished(path)
        )

    def latest(self) -> str | None:
        return next((path for _, path in self.finished()), None)

    def upcoming(self) -> int:
        return next((version + 1 for version, _ in self.finished()), 0)

    def begin(self, version: int | None = None) -> str:
        """Return a unique attempt path for the given version, defaulting to the next version."""
        version = self.upcoming() if version is None else version
        return f"{self.folder}/{version:010d}-{uuid.uuid4().hex[:12]}"

    def finish(self, attempt_path: str) -> None:
        if not self.is_finished(attempt_path):
            write_bytes(self.spark, f"{attempt_path}/{SUCCESS_MARKER}", b"")
