"""Helpers for running NumPy on Arrow batches inside Spark tasks."""

import gc
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from conclave.errors import InvalidData
from conclave.runtime.workspace import distribute_package

COLLECT_BYTES = 256 << 20
MIN_RESULT_BYTES = 4 << 20
# Up to this size, collecting every task's partial aggregates is cheaper than merging them in an extra stage.
UNMERGED_BYTES = 16 << 20
FAN_IN = 64


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), width or -1)
    )


def to_validated_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Like ``to_matrix``, but raise ``InvalidData`` unless every vector has exactly ``width`` finite values."""
    if vectors.null_count or np.any(np.diff(vectors.offsets) != width):
        raise InvalidData(f"the model takes vectors of exactly {width} features")
    values = to_matrix(vectors, width).astype(np.float64, copy=False)
    if not np.isfinite(values).all():
        raise InvalidData("features must not be null, NaN or infinite")
    return values


def flatten_with_parent_indices(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten variable-length lists into (parent list indices, values)."""
    return (
        np.repeat(np.arange(len(lists)), np.diff(lists.offsets)),
        lists.flatten().to_numpy(),
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert a vector to an Arrow array, or a matrix to an Arrow list array."""
    if not isinstance(values, np.ndarray):
        return values
    if values.ndim == 1:
        return pa.array(values)
    return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))


def to_fixed_size_list(rows: np.ndarray) -> pa.FixedSizeListArray:
    """Convert a matrix to a fixed-size list array, which needs no offsets."""
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])


def to_bytes(rows: np.ndarray) -> pa.BinaryArray:
    """Convert a byte matrix to a binary array with one value per row."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows, np.uint8))]
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers).cast(
        pa.binary()
    )


def from_bytes(column: pa.BinaryArray) -> np.ndarray:
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data, np.uint8)[start:end].reshape(len(column), -1)


def to_record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch({name: to_arrow(values) for name, values in columns.items()})


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
        if len(indices):
            yield int(values[indices[0]]), indices


def restore_request_order(
    results: list[tuple[np.ndarray, pa.Array]], requests: pa.ListArray
) -> pa.Array:
    """Reassemble (indices, values) results into lists shaped like ``requests``. Indices refer to the flattened lists."""
    if not results:
        return pa.array([[]] * len(requests), pa.list_(pa.null()))
    indices, values = zip(*results)
    return to_list_array(
        pa.concat_arrays(values).take(np.argsort(np.concatenate(indices))),
        np.diff(requests.offsets),
    )


@cache
def _freeze_worker_gc() -> None:
    # A reused worker runs garbage collection after every task. Excluding the imported modules from collection
    # halves the cost of a short pass, and iterative fits run hundreds of passes.
    gc.freeze()


def batch_function(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``function`` as a vectorized Arrow UDF."""
    distribute_package(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        _freeze_worker_gc()
        return function(*columns)

    return arrow_udf(process_batch, return_type)


def chunked_batch_function(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    return_type: str,
    max_rows: int,
) -> Callable[..., Column]:
    """Create a multi-column Arrow UDF that computes and emits wide results in chunks of at most ``max_rows``."""
    distribute_package(spark)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        _freeze_worker_gc()
        for columns in batches:
            for offset in range(0, len(columns[0]), max_rows):
                yield function(*(column.slice(offset, max_rows) for column in columns))

    return arrow_udf(process_batches, return_type)


def map_partitions(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    distribute_package(rows.sparkSession)

    def process_partition(batches):
        _freeze_worker_gc()
        yield from function(batch for batch in batches if batch.num_rows)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, function: Callable[..., Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Flat-map ``function`` over the DataFrame's Arrow batches."""
    return map_partitions(
        rows,
        lambda batches: (out for batch in batches for out in function(batch)),
        schema,
    )


def _whole(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )


def map_groups(
    rows: DataFrame, keys: list[str], function: Callable[..., pa.RecordBatch], schema
) -> DataFrame:
    """Apply ``function`` to each group as a single batch. The caller must keep group sizes bounded."""
    distribute_package(rows.sparkSession)

    def process_group(table):
        _freeze_worker_gc()
        return pa.Table.from_batches([function(_whole(table))])

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame, right: DataFrame, keys: list[str], function: Callable, schema
) -> DataFrame:
    """Like ``map_groups`` for two cogrouped DataFrames. Keys present on only one side are skipped."""
    distribute_package(left.sparkSession)

    def process_cogroup(left_table, right_table):
        _freeze_worker_gc()
        if not (left_table.num_rows and right_table.num_rows):
            return pa.table({})
        return pa.Table.from_batches(
            [function(_whole(left_table), _whole(right_table))]
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def to_batch_rdd(rows: DataFrame) -> RDD:
    """Convert a DataFrame to an RDD of Arrow batches. The query is planned once and reused by every pass."""

    def deserialize(partition):
        _freeze_worker_gc()
        return (pickle.loads(content) for (content,) in partition)

    serialized_df = map_batches(
        rows,
        lambda batch: [to_record_batch(batch=pa.array([pickle.dumps(batch)]))],
        "batch binary",
    )
    return serialized_df.rdd.mapPartitions(deserialize)


def joined_batches(
    least_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Coalesce consecutive batches until each reaches ``least_bytes``. The last batch may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= least_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def from_batch_rdd(spark: SparkSession, batches: RDD, schema: str) -> DataFrame:
    serialized_df = spark.createDataFrame(
        batches.map(lambda batch: (pickle.dumps(batch),)), "batch binary"
    )
    return map_batches(
        serialized_df,
        lambda batch: map(pickle.loads, batch["batch"].to_pylist()),
        schema,
    )


@contextmanager
def cached_blocks(
    rows: DataFrame, prepare: Callable[[pa.RecordBatch], Iterable]
) -> Iterator[RDD]:
    """Persist the blocks that ``prepare`` yields for each batch, for reuse across the passes of one fit."""
    blocks = to_batch_rdd(rows).flatMap(prepare).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def merge_by_key(
    totals: dict, pairs: Iterable[tuple], merge: Callable = operator.add
) -> dict:
    for key, value in pairs:
        totals[key] = merge(totals[key], value) if key in totals else value
    return totals


def _merge_in_partition_order(pairs: RDD, merge: Callable) -> RDD:
    """Tree-reduce values by key in partition order, so floating-point rounding is deterministic."""

    def combine_partition(partition_id, partition):
        return (
            ((key, partition_id), total)
            for key, total in merge_by_key({}, partition, merge).items()
        )

    def key_by_parent(entry):
        (key, partition_id), total = entry
        return (key, partition_id // FAN_IN), (partition_id, total)

    def merge_in_order(indexed_totals):
        return reduce(
            merge,
            (total for _, total in sorted(indexed_totals, key=operator.itemgetter(0))),
        )

    totals = pairs.mapPartitionsWithIndex(combine_partition)
    num_partials = pairs.getNumPartitions()
    while num_partials > 1:
        num_tasks = min(
            num_partials, max(num_partials // 4, pairs.context.defaultParallelism)
        )
        num_partials = -(-num_partials // FAN_IN)
        totals = (
            totals.map(key_by_parent).groupByKey(num_tasks).mapValues(merge_in_order)
        )
    return totals.map(lambda entry: (entry[0][0], entry[1]))


def aggregate(
    blocks: RDD,
    partials: Callable[..., Iterable[tuple]],
    result_bytes: int,
    merge: Callable = operator.add,
    finish: Callable = lambda total: total,
) -> dict:
    """Reduce the pairs that ``partials`` yields per block to one model-sized total per key, e.g. a gradient per model.

    ``result_bytes`` is an upper bound on the combined size of all totals. Unless the partial aggregates from all tasks
    are small enough to collect, they are merged by key on the executors and only the output of ``finish`` reaches the
    driver, regardless of the number of tasks.
    """

    def compute_partials(partition):
        _freeze_worker_gc()
        return (pair for block in partition for pair in partials(block))

    pairs = blocks.mapPartitions(compute_partials)
    max_fan_in = COLLECT_BYTES // max(result_bytes, MIN_RESULT_BYTES)
    if blocks.getNumPartitions() * result_bytes > UNMERGED_BYTES:
        result_rdd = (
            pairs.reduceByKey(merge)
            if max_fan_in < 4
            else _merge_in_partition_order(pairs, merge)
        ).mapValues(finish)
        results = result_rdd.collectAsMap()
        if blocks.is_cached:
            # Cleanup stops at cached RDDs in the lineage, so only this pass's shuffle files are removed.
            result_rdd.cleanShuffleDependencies()
        return results
    totals = pairs.treeAggregate(
        {},
        lambda acc, pair: merge_by_key(acc, [pair], merge),
        lambda acc, other: merge_by_key(acc, other.items(), merge),
        depth=math.ceil(math.log(max(2, blocks.getNumPartitions()), max_fan_in)),
    )
    return {key: finish(total) for key, total in totals.items()}
