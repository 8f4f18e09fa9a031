"""Fingerprints for verifying that a resumed job has the same inputs and settings as the original run."""

from collections.abc import Mapping
from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from conclave.runtime import files


def describe(setting: object) -> str:
    """Return a canonical string that is stable across processes. ``repr`` can include memory addresses and random IDs."""
    if is_dataclass(setting) and not isinstance(setting, type):
        return type(setting).__name__ + describe(
            {field.name: getattr(setting, field.name) for field in fields(setting)}
        )
    if isinstance(setting, Params):
        explicit_params = {
            param.name: setting.getOrDefault(param)
            for param in setting.params
            if setting.isSet(param)
        }
        return type(setting).__name__ + describe(explicit_params)
    if isinstance(setting, Mapping):
        return f"({', '.join(sorted(f'{key}={describe(value)}' for key, value in setting.items()))})"
    if isinstance(setting, list | tuple | np.ndarray):
        return f"[{', '.join(map(describe, setting))}]"
    return (
        f"{setting.__module__}.{setting.__qualname__}"
        if hasattr(setting, "__qualname__")
        else repr(setting)
    )


def fingerprint_rows(df: DataFrame) -> str:
    """Return the row count and a checksum of all values, independent of row order and partitioning."""
    count, checksum = df.agg(
        F.count("*"), F.sum(xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{count} with checksum {int(checksum or 0) % 2**64:016x}"


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint the paths, sizes and modification times of the files under ``path`` without opening them."""
    return fingerprint_rows(
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )


def record_or_verify(spark: SparkSession, job_dir: str, **fingerprints: str) -> None:
    """Persist each fingerprint on the first run, and raise ``ValueError`` if it differs on a later run."""
    for name, fingerprint in fingerprints.items():
        versions = files.Versions(spark, f"{job_dir}/pinned/{name}")
        if (latest_dir := versions.latest()) is None:
            files.write_bytes(
                spark,
                f"{(version_dir := versions.begin())}/fact.txt",
                fingerprint.encode(),
            )
            versions.finish(version_dir)
        elif (
            stored := files.read_bytes(spark, f"{latest_dir}/fact.txt").decode()
        ) != fingerprint:
            raise ValueError(
                f"{job_dir} was begun with other {name} ({stored}, now {fingerprint}); use a new folder"
            )
