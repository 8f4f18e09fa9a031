"""Pack large numbers of narrow records into compressed, single-key Arrow batches for shuffling.

Spark then sorts and shuffles one row per batch, avoiding per-row overhead of several times the record's own cost.
"""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from conclave.runtime.tasks import map_partitions, group_indices_by_value

PACK_BUFFER_BYTES = 16 << 20

PACKED_BATCH_SCHEMA = "key bigint, size bigint, content binary"
_ARROW_SCHEMA = pa.schema(
    {"key": pa.int64(), "size": pa.int64(), "content": pa.binary()}
)


def pack(records: pa.RecordBatch) -> pa.RecordBatch:
    """Group records by the ``key`` column and serialize each group as one compressed batch."""
    payload = records.drop_columns("key")
    packed_rows = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for key, indices in group_indices_by_value(records["key"].to_numpy()):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, payload.schema, options=options) as writer:
            writer.write(payload.take(indices))
        packed_rows.append(
            {"key": key, "size": len(indices), "content": sink.getvalue().to_pybytes()}
        )
    return pa.RecordBatch.from_pylist(packed_rows, _ARROW_SCHEMA)


def unpack(packed_batches: pa.RecordBatch) -> pa.RecordBatch:
    """Deserialize and concatenate packed batches. The result has no ``key`` column."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(content.as_py(), options=options)
        for content in packed_batches["content"]
    )
    return pa.concat_batches([reader.read_next_batch() for reader in readers])


def map_to_packed_batches(
    rows: DataFrame, function: Callable[..., Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Apply ``function`` to each batch and pack the records it yields by ``key``."""

    def process_partition(batches):
        buffer, buffered_bytes = [], 0
        for records in (records for batch in batches for records in function(batch)):
            buffer.append(records)
            if (buffered_bytes := buffered_bytes + records.nbytes) > PACK_BUFFER_BYTES:
                yield pack(pa.concat_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pack(pa.concat_batches(buffer))

    return map_partitions(rows, process_partition, PACKED_BATCH_SCHEMA)
