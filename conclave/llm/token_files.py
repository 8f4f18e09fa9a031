"""Compact binary storage for token ids, which are ranked by corpus frequency and encoded with Stream VByte.

The 256 most frequent tokens take one byte and the next 65,280 take two, plus two control bits each. Directory layout:

- ``shards/*.svb``: the shard files, whose names sort in document order.
- ``ranks.u32``: the rank-to-token-id lookup table, as little-endian unsigned 32-bit integers.
- ``manifest``: a Parquet table of the shards, written last. The output is incomplete without it.

A shard contains ``HEADER``, the document ids (int64), their token counts (uint32), the control bytes and the data
bytes, all little-endian. It is moved to its final name only once fully written, and task retries are idempotent.
"""

import itertools
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from tokenizers import Tokenizer

from conclave.errors import InvalidData
from conclave.llm import stream_vbyte
from conclave.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Splitter,
    TokenizedBlocks,
    at_spaces,
    document_ids,
    store_blocks,
    tokenize,
)
from conclave.llm.corpus import deduplicate_by_id, texts
from conclave.llm.vocabulary import broadcast_file, load_tokenizer
from conclave.llm.words import (
    counts_to_offsets,
    strings_from_buffers,
    raw,
    slice_batches,
)
from conclave.runtime import files
from conclave.runtime.scratch import Scratch
from conclave.runtime.tasks import map_batches, to_list_array, to_record_batch

MAGIC = b"SVBTOK01"
# Magic bytes, document count, token count, and the CRC-32 of everything after the header.
HEADER = struct.Struct("<8sQQQ")
ENCODE_BATCH_BYTES = 64 << 10
SHARDS_PER_TASK = 8
# Hadoop URI schemes mapped to their PyArrow equivalents, where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}
SPACES, MARKS = " \t\n\v\f\r", ".,;:!?"


def encode_shard(
    doc_ids: np.ndarray, token_counts: np.ndarray, ranks: np.ndarray
) -> bytes:
    body = b"".join(
        [doc_ids.astype("<i8"), token_counts.astype("<u4"), *stream_vbyte.encode(ranks)]
    )
    return HEADER.pack(MAGIC, len(doc_ids), len(ranks), zlib.crc32(body)) + body


def decode_shard(
    content: bytes, rank_to_id: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a shard into document ids, token counts and flat token ids. Usable on its own in a data loader."""
    magic, n_docs, n_tokens, checksum = HEADER.unpack(
        content[: HEADER.size].ljust(HEADER.size)
    )
    body = np.frombuffer(content, np.uint8)[HEADER.size :]
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise InvalidData("not a token shard, or a damaged one")
    offsets = np.cumsum(
        [8 * n_docs, 4 * n_docs, stream_vbyte.count_control_bytes(n_tokens)]
    )
    doc_ids, counts, control, data = np.split(body, offsets)
    return (
        doc_ids.view("<i8"),
        counts.view("<u4"),
        rank_to_id.take(stream_vbyte.decode(control, data, n_tokens)),
    )


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent."""
    scheme, _, rest = hadoop_uri.partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def _resolve_shard_dir(spark: SparkSession, base_dir: str) -> str:
    uri = to_arrow_uri(files.qualified(spark, f"{base_dir}/shards"))
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(
            f"token files go through PyArrow, which cannot reach {base_dir}: {error}"
        ) from error
    return uri


def _whole(column: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    return column.cast(pa.string()), np.ones(len(column), np.int64)


def _split_on_spaces_and_punctuation(
    column: pa.Array,
) -> tuple[pa.StringArray, np.ndarray]:
    """Split like ``at_spaces``, and also split off a trailing ``MARKS`` character that follows an ASCII letter."""
    words, counts = at_spaces(column)
    data, offsets = raw(words)
    last_pos = offsets[1:] - 1
    should_split = np.isin(data[last_pos], list(MARKS.encode())) & (
        last_pos > offsets[:-1]
    )
    should_split &= (data[last_pos - 1] | 0x20) - np.uint8(ord("a")) < 26
    split_idx = np.flatnonzero(should_split)
    extra_counts = np.diff(np.searchsorted(split_idx, counts_to_offsets(counts)))
    return (
        strings_from_buffers(
            data, np.insert(offsets, split_idx + 1, last_pos[split_idx])
        ),
        counts + extra_counts,
    )


def _select_splitter(tokenizer: Tokenizer) -> Splitter:
    """Select the finest splitter for which encoding the parts gives the same token ids as encoding the full text."""

    def pre_tokenize(*parts: str) -> list[str]:
        parts = (
            map(tokenizer.normalizer.normalize_str, parts)
            if tokenizer.normalizer
            else parts
        )
        return [
            piece
            for part in parts
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(part)
        ]

    words = ["a", "b", "1", "2", ".", ","]
    added_token_chars = set(
        "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if tokenizer.pre_tokenizer is None or added_token_chars & set(SPACES):
        return _whole
    if any(
        pre_tokenize(sep + sep.join(words) + sep) != pre_tokenize(*words)
        for sep in [*SPACES, "  ", "\r\n"]
    ):
        return _whole
    if added_token_chars & set(MARKS) or any(
        pre_tokenize(f"a{mark}") != pre_tokenize("a", mark) for mark in MARKS
    ):
        return at_spaces
    return _split_on_spaces_and_punctuation


def _encode(tokenizer: Tokenizer, words: pa.StringArray) -> pa.ListArray:
    chunks = []
    for batch in slice_batches([to_record_batch(text=words)], ENCODE_BATCH_BYTES):
        ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
        ]
        chunks.append(
            to_list_array(
                np.fromiter(itertools.chain.from_iterable(ids), np.int32),
                list(map(len, ids)),
            )
        )
    return pa.concat_arrays(chunks)


def _rank_tokens_by_frequency(
    corpus: TokenizedBlocks, vocab_size: int, end_id: int
) -> np.ndarray:
    """Return all ``vocab_size`` token ids by descending frequency, breaking ties by ascending id."""

    def count_tokens(block: Block, word_token_ids: pa.ListArray) -> np.ndarray:
        weights = np.repeat(
            np.bincount(block.codes(), minlength=len(word_token_ids)),
            np.diff(word_token_ids.offsets),
        )
        counts = np.bincount(
            word_token_ids.flatten().to_numpy(), weights, vocab_size
        ).astype(np.int64)
        counts[end_id] += block.row["n_docs"]
        return counts

    return np.argsort(-corpus.total(count_tokens, vocab_size), kind="stable").astype(
        "<u4"
    )


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's token offset. A two-level prefix sum gives the global window one row per task, not per shard."""
    shards = shards.withColumn("task", shiftright("block", 33))
    totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offsets = totals.select(
        "task",
        (F.sum("total").over(Window.orderBy("task")) - col("total")).alias("earlier"),
    )
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("task").orderBy("block")
    ) - col("n_tokens")
    return (
        shards.join(task_offsets, "task")
        .withColumn("start", col("earlier") + local_offset)
        .drop("task", "earlier", "block")
    )


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Write each document's untruncated token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    ``tokenizer_file`` is in the ``tokenizers`` library's format. If the tokenizer ignores whitespace, distinct words
    are encoded instead of full texts (see ``blocks``). Each shard covers about ``block_bytes`` of text.

    Null or empty text produces only ``end_id``. Null and duplicate ids are handled by ``deduplicate_by_id``.
    Other columns are ignored, and each text must fit in a single task. Empty input produces an empty manifest. Raises
    before reading any text if ``output_dir`` already has a manifest or is not accessible through PyArrow.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    tokenizer_bc = broadcast_file(spark, tokenizer_file)
    uri = _resolve_shard_dir(spark, output_dir)
    tokenizer = load_tokenizer(tokenizer_bc.value)
    vocab_size = max(tokenizer.get_vocab().values()) + 2
    if not 0 <= end_id < vocab_size:
        raise ValueError(
            f"end_id must be an id of the tokenizer or the first free one, got {end_id}"
        )

    with Scratch(spark, "tokens") as scratch:
        sorted_docs = texts(deduplicate_by_id(docs), lit(0).alias("kind")).orderBy(
            "doc_id"
        )
        blocks = store_blocks(
            sorted_docs, scratch, _select_splitter(tokenizer), block_bytes
        )
        corpus = tokenize(
            blocks,
            scratch,
            lambda words: _encode(load_tokenizer(tokenizer_bc.value), words),
        )
        rank_to_id = _rank_tokens_by_frequency(corpus, vocab_size, end_id)
        id_to_rank = np.argsort(rank_to_id).astype(np.uint32)

        def write_shard(block: Block, word_token_ids: pa.ListArray):
            doc_ids = block.doc_ids()
            token_ids = document_ids(word_token_ids, block.codes(), block.counts())
            ranks = id_to_rank.take(
                np.insert(
                    token_ids.values.to_numpy(),
                    token_ids.offsets.to_numpy()[1:],
                    end_id,
                )
            )
            shard = encode_shard(doc_ids, np.diff(token_ids.offsets) + 1, ranks)
            name = f"{block.row['block']:019d}.svb"
            fs, path = FileSystem.from_uri(uri)
            fs.create_dir(path)
            with fs.open_output_stream(
                temp_path := f"{path}/.{uuid.uuid4().hex}"
            ) as stream:
                stream.write(shard)
            fs.move(temp_path, f"{path}/{name}")
            stats = {
                "n_docs": len(doc_ids),
                "n_tokens": len(ranks),
                "n_bytes": len(shard),
            }
            row = {
                "block": block.row["block"],
                "file": name,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
            }
            yield pa.RecordBatch.from_pylist([row | stats])

        schema = "block long, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, n_bytes long"
        shards = scratch.table(corpus.map(write_shard, schema))
        files.write_bytes(spark, f"{output_dir}/ranks.u32", rank_to_id.tobytes())
        _with_start_offsets(shards).write.parquet(f"{output_dir}/manifest")


def read_tokens(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Read token files as ``doc_id, start, n_tokens, ids_crc32``, plus ``ids`` if ``with_ids`` is true.

    ``start`` is the document's token offset in the corpus. ``ids_crc32`` is the CRC-32 of its token ids as
    little-endian unsigned 32-bit integers. A corrupt shard fails the job.
    """
    rank_to_id = np.frombuffer(files.read_bytes(spark, f"{input_dir}/ranks.u32"), "<u4")
    manifest = spark.read.parquet(f"{input_dir}/manifest")
    uri = _resolve_shard_dir(spark, input_dir)

    def read_shards(shards: pa.RecordBatch):
        fs, path = FileSystem.from_uri(uri)
        for shard in shards.to_pylist():
            with fs.open_input_file(f"{path}/{shard['file']}") as stream:
                doc_ids, counts, token_ids = decode_shard(stream.read(), rank_to_id)
            offsets = counts_to_offsets(counts)
            checksums = np.array(
                [
                    zlib.crc32(token_ids[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ],
                np.int64,
            )
            ids_column = (
                {"ids": to_list_array(token_ids.view(np.int32), counts)}
                if with_ids
                else {}
            )
            starts = shard["start"] + offsets[:-1]
            yield to_record_batch(
                doc_id=doc_ids,
                start=starts,
                n_tokens=np.diff(offsets),
                ids_crc32=checksums,
                **ids_column,
            )

    n_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // SHARDS_PER_TASK
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_batches(
        manifest.select("file", "start").repartition(n_partitions), read_shards, schema
    )
