"""Persist models as directories: settings and structure in JSON, small arrays in one ``.npz``, tables in Parquet.

Nothing is pickled. User-defined functions and dataclasses are stored by import path, and ``pyspark.ml`` stages use
their own writers. Loading imports the modules that the saved model references, so only load models you trust.
"""

import importlib
import io
import json
from dataclasses import fields, is_dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from conclave.runtime import files

FORMAT_VERSION = 2


class NotStorable(ValueError):
    """The model contains an object that could not be restored on load, such as a lambda."""


def _get_import_path(obj) -> str:
    if not obj.__qualname__.isidentifier():
        raise NotStorable(
            f"can't save {obj.__qualname__}: only top-level functions and classes can be found again"
        )
    return f"{obj.__module__}:{obj.__qualname__}"


def _import_object(path: str):
    module, name = path.split(":")
    return getattr(importlib.import_module(module), name)


def _encode_model(
    model: object, spark: SparkSession | None, directory: str | None, memo: list
) -> tuple[str, dict]:
    """Encode a model as a JSON manifest and arrays, writing tables to ``directory`` and shared objects only once."""
    arrays = {}
    artifacts = []
    index_by_id = {id(value): index for index, value in enumerate(memo)}

    def write_artifact(kind: str, write_fn) -> dict:
        if directory is None:
            raise NotStorable(
                "a model that holds tables or Spark's own stages needs a folder"
            )
        artifacts.append(f"{kind}-{len(artifacts)}")
        write_fn(f"{directory}/{artifacts[-1]}")
        return {kind: artifacts[-1]}

    def write_table(table, path):
        buffer = io.BytesIO()
        pq.write_table(table, buffer)
        files.write_bytes(spark, path, buffer.getvalue())

    def memoize(value, encoded: dict) -> dict:
        index_by_id[id(value)] = len(memo)
        memo.append(value)
        return encoded

    def encode(value):
        if isinstance(value, np.generic):
            return value.item()
        if value is None or isinstance(value, int | float | str):
            return value
        if id(value) in index_by_id:
            return {"known": index_by_id[id(value)]}
        if isinstance(value, list):
            return [encode(item) for item in value]
        if isinstance(value, tuple):
            return {"tuple": encode(list(value))}
        if isinstance(value, dict):
            return {"mapping": [encode(list(item)) for item in value.items()]}
        if isinstance(value, np.ndarray):
            arrays[str(len(arrays))] = value
            return {"array": str(len(arrays) - 1)}
        if isinstance(value, DataFrame):
            return memoize(
                value,
                write_artifact("rows", value.write.parquet)
                | {"schema": value.schema.toDDL()},
            )
        if isinstance(value, pa.Table):
            return write_artifact("table", lambda path: write_table(value, path))
        if hasattr(value, "__qualname__"):
            return {"function": _get_import_path(value)}
        if is_dataclass(value):
            encoded_fields = {
                field.name: encode(getattr(value, field.name))
                for field in fields(value)
            }
            return memoize(
                value,
                {"class": _get_import_path(type(value)), "fields": encoded_fields},
            )
        if isinstance(value, MLWritable):
            return write_artifact("stage", value.write().save) | {
                "class": _get_import_path(type(value))
            }
        raise NotStorable(f"can't save a {type(value).__name__}; make it MLWritable")

    return json.dumps({"format": FORMAT_VERSION, "model": encode(model)}), arrays


def _decode_model(
    manifest_json: str | bytes,
    arrays,
    spark: SparkSession | None,
    directory: str | None,
    memo: list,
):
    manifest = json.loads(manifest_json)
    if manifest["format"] != FORMAT_VERSION:
        raise ValueError(
            f"the model has format {manifest['format']}; this release reads format {FORMAT_VERSION}"
        )

    def memoize(value):
        memo.append(value)
        return value

    def decode(value):
        match value:
            case list():
                return [decode(item) for item in value]
            case {"known": index}:
                return memo[index]
            case {"tuple": items}:
                return tuple(decode(items))
            case {"mapping": items}:
                return dict(decode(items))
            case {"array": name}:
                return arrays[name]
            case {"rows": name, "schema": schema}:
                return memoize(spark.read.schema(schema).parquet(f"{directory}/{name}"))
            case {"table": name}:
                return pq.read_table(
                    io.BytesIO(files.read_bytes(spark, f"{directory}/{name}"))
                )
            case {"stage": name, "class": class_path}:
                return _import_object(class_path).load(f"{directory}/{name}")
            case {"class": class_path, "fields": encoded_fields} if is_dataclass(
                _import_object(class_path)
            ):
                return memoize(
                    _import_object(class_path)(
                        **{name: decode(item) for name, item in encoded_fields.items()}
                    )
                )
            case {"function": name}:
                return _import_object(name)
            case dict():
                raise ValueError(
                    f"the description holds something that is not part of a model: {sorted(value)}"
                )
        return value

    return decode(manifest["model"])


def _serialize_arrays(arrays: dict) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def to_bytes(model: object) -> bytes:
    """Serialize a model that contains no tables, for storage in a binary column. Safe to call inside a task."""
    manifest_json, arrays = _encode_model(model, None, None, [])
    return _serialize_arrays(
        arrays | {"description": np.frombuffer(manifest_json.encode(), np.uint8)}
    )


def from_bytes(content: bytes):
    arrays = np.load(io.BytesIO(content))
    return _decode_model(arrays["description"].tobytes(), arrays, None, None, [])


def write(
    spark: SparkSession, model: object, directory: str, memo: list | None = None
) -> None:
    """Write a model to a new directory. ``memo`` tracks saved objects so later writes can store references to them."""
    manifest_json, arrays = _encode_model(
        model, spark, directory, [] if memo is None else memo
    )
    files.write_bytes(spark, f"{directory}/arrays.npz", _serialize_arrays(arrays))
    files.write_bytes(spark, f"{directory}/model.json", manifest_json.encode())


def read(spark: SparkSession, directory: str, memo: list | None = None):
    """Read a model saved by ``write``. Directories that shared a ``memo`` must be read in order, also sharing one."""
    arrays = np.load(io.BytesIO(files.read_bytes(spark, f"{directory}/arrays.npz")))
    manifest_json = files.read_bytes(spark, f"{directory}/model.json")
    return _decode_model(
        manifest_json, arrays, spark, directory, [] if memo is None else memo
    )


def save(spark: SparkSession, model: object, path: str) -> None:
    versions = files.Versions(spark, path)
    write(spark, model, version_dir := versions.begin())
    versions.finish(version_dir)


def load(spark: SparkSession, path: str):
    version_dir = files.Versions(spark, path).latest()
    if version_dir is None:
        raise FileNotFoundError(f"no saved model in {path}")
    return read(spark, version_dir)


class _ModelWriter(MLWriter):
    """Saves a stage with the metadata Spark uses to find its class. Overwriting adds a version and deletes nothing."""

    def __init__(self, stage: "Storable"):
        super().__init__()
        self.stage = stage

    def save(self, path: str) -> None:
        if not self.shouldOverwrite and files.exists(self.sparkSession, path):
            raise FileExistsError(
                f"{path} already exists; use write().overwrite().save(path) to supersede it"
            )
        self.saveImpl(path)

    def saveImpl(self, path: str) -> None:
        save(self.sparkSession, self.stage, path)
        if not files.exists(self.sparkSession, f"{path}/metadata"):
            DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)


class _ModelReader(MLReader):
    def load(self, path: str):
        return load(self.sparkSession, path)


class Storable(MLWritable, MLReadable):
    """Mixin that lets Spark save and load a dataclass, alone or as a stage of a ``Pipeline`` or ``PipelineModel``."""

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def save(self, path: str) -> None:
        """Save this object as the latest version under ``path``. Earlier versions are retained."""
        save(SparkSession.active(), self, path)
