"""Dictionary-encoded corpus blocks, for word-level lookups without exploding to one row per word.

A block stores a few megabytes of complete documents as a dictionary of distinct words plus one code per occurrence.
It sends each distinct key to the *shard* that owns it and receives the responses in request order. As a result:

- even a word that occurs in every document is shuffled only once per block, which avoids hot shards;
- nothing is broadcast or collected, regardless of vocabulary size;
- blocks and responses share the same bucketing, so joining them never shuffles the documents.

There is one row per (block, shard) pair. To keep these rows from becoming too small as the corpus grows, blocks are
hash-partitioned into *sections* of a few gigabytes, each with its own shards.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from conclave.llm.corpus import total
from conclave.llm.words import (
    SLICE_BYTES,
    Words,
    counts_to_offsets,
    strings_from_buffers,
    hash_strings,
    raw,
    slice_batches,
)
from conclave.runtime.scratch import Scratch
from conclave.runtime.tasks import (
    map_batches,
    map_groups,
    map_partitions,
    to_list_array,
    group_indices_by_value,
    to_record_batch,
)

BLOCK_BYTES = 8 << 20
DOCUMENT_BYTES = 16
SHARD_WORDS = 250_000
SECTION_BLOCKS = 1024
MAX_PARTITIONS = 1 << 17

Splitter = Callable[[pa.Array], tuple[pa.StringArray, np.ndarray]]
Encoder = Callable[[pa.StringArray], pa.ListArray]

_BLOCK_SCHEMA = pa.schema(
    {
        "kind": pa.int32(),
        "n_docs": pa.int64(),
        "n_words": pa.int64(),
        "n_distinct": pa.int64(),
    }
    | dict.fromkeys(["doc_ids", "counts", "codes", "lengths", "letters"], pa.binary())
)
_BLOCK_DDL = (
    "kind int, n_docs long, n_words long, n_distinct long, "
    "doc_ids binary, counts binary, codes binary, lengths binary, letters binary"
)
_TOKEN_RESPONSE_SCHEMA = "block long, shard int, lengths binary, ids binary"


def pack(values: np.ndarray, dtype=np.int32) -> bytes:
    """Compress integers with zstd, byte-shuffling them first so that small values compress well."""
    planes = (
        np.ascontiguousarray(values, dtype)
        .view(np.uint8)
        .reshape(len(values), np.dtype(dtype).itemsize)
        .T
    )
    return zstandard.compress(np.stack(planes).tobytes(), 1)


def unpack(packed: bytes, dtype=np.int32) -> np.ndarray:
    planes = np.split(
        np.frombuffer(zstandard.decompress(packed), np.uint8), np.dtype(dtype).itemsize
    )
    return np.stack(planes, axis=1).ravel().view(dtype)


def unpack_all(parts: Iterable[bytes], dtype=np.int32) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, dtype), *(unpack(part, dtype) for part in parts)]
    )


def at_spaces(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split on ASCII whitespace and return the words and the word count of each text."""
    words = Words.of(texts)
    return words.strings(), words.counts


def _pack_words(words: pa.Array) -> dict[str, bytes]:
    letters, offsets = raw(words)
    return {"lengths": pack(np.diff(offsets)), "letters": pack(letters, np.uint8)}


def _unpack_words(lengths: list[bytes], letters: list[bytes]) -> pa.StringArray:
    return strings_from_buffers(
        unpack_all(letters, np.uint8), counts_to_offsets(unpack_all(lengths))
    )


class Block(NamedTuple):
    """A task-side view of one block and any responses joined to it. Fields are decompressed on access."""

    row: dict

    def doc_ids(self) -> np.ndarray:
        return unpack(self.row["doc_ids"], np.int64)

    def counts(self) -> np.ndarray:
        """Return the number of words in each document."""
        return unpack(self.row["counts"])

    def words(self) -> pa.StringArray:
        """Return the block's dictionary of distinct words."""
        return _unpack_words([self.row["lengths"]], [self.row["letters"]])

    def codes(self) -> np.ndarray:
        """Return the index into ``words`` of every word occurrence."""
        return unpack(self.row["codes"])

    def answers(self, name: str, field: str, dtype=np.int32) -> np.ndarray:
        """Return ``field`` from all responses in column ``name``, concatenated in shard order."""
        return unpack_all((response[field] for response in self.row[name] or ()), dtype)


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.arange(len(order))
    return inverse


def _encode_block(
    kind: int, parts: list[tuple[np.ndarray, pa.StringArray, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, words, counts = zip(*parts)
    doc_ids = np.concatenate(doc_ids)
    encoded = pa.concat_arrays(words).dictionary_encode()
    # For the best compression, give frequent words small codes and sort the many equally rare words alphabetically.
    frequencies = pa.table(
        {"uses": np.bincount(encoded.indices.to_numpy()), "word": encoded.dictionary}
    )
    order = pc.sort_indices(
        frequencies, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    row = {
        "kind": kind,
        "n_docs": len(doc_ids),
        "n_words": len(encoded),
        "n_distinct": len(encoded.dictionary),
        "doc_ids": pack(doc_ids, np.int64),
        "counts": pack(np.concatenate(counts)),
        "codes": pack(_invert_permutation(order).take(encoded.indices.to_numpy())),
    }
    return pa.RecordBatch.from_pylist(
        [row | _pack_words(encoded.dictionary.take(order))], _BLOCK_SCHEMA
    )


def store_blocks(
    docs: DataFrame, scratch: Scratch, split: Splitter, block_bytes: int
) -> DataFrame:
    """Encode and store ``doc_id, text, kind`` rows as blocks of one kind each. ``block`` ids increase in row order."""

    def encode_partition(batches):
        buffers = defaultdict(list)
        buffer_bytes = defaultdict(int)
        for batch in slice_batches(batches, min(SLICE_BYTES, block_bytes)):
            for kind, indices in group_indices_by_value(batch["kind"].to_numpy()):
                part = batch.take(indices)
                buffers[kind].append((part["doc_id"].to_numpy(), *split(part["text"])))
                buffer_bytes[kind] += part["text"].nbytes + DOCUMENT_BYTES * len(
                    indices
                )
                if buffer_bytes[kind] >= block_bytes:
                    del buffer_bytes[kind]
                    yield _encode_block(kind, buffers.pop(kind))
        for kind, parts in buffers.items():
            yield _encode_block(kind, parts)
        buffers.clear()
        # The Python worker is reused, so memory left in Arrow's pool would stay unavailable to the co-located JVM.
        pa.default_memory_pool().release_unused()

    blocks = map_partitions(docs, encode_partition, _BLOCK_DDL)
    return scratch.bucketed(
        blocks.withColumn("block", monotonically_increasing_id()), "block"
    )


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    return (
        Block(batch.slice(position, 1).to_pylist()[0])
        for position in range(batch.num_rows)
    )


def map_blocks(
    blocks: DataFrame,
    function: Callable[[Block], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    return map_batches(
        blocks,
        lambda batch: (
            rows for block in _iter_blocks(batch) for rows in function(block)
        ),
        schema,
    )


class Shards(NamedTuple):
    """Shard layout: the number of sections and the number of shards per section."""

    sections: int
    per_section: int

    @classmethod
    def sized(
        cls, spark: SparkSession, blocks: int, keys: int, per_shard: int
    ) -> "Shards":
        sections = max(1, -(-blocks // SECTION_BLOCKS))
        return cls(
            sections,
            -(
                -max(spark.sparkContext.defaultParallelism, keys // per_shard)
                // sections
            ),
        )

    def first_for(self, block: Block) -> int:
        """Return the id of the first shard in the block's section."""
        return (
            xxhash.xxh3_64_intdigest(block.row["block"].to_bytes(8))
            % self.sections
            * self.per_section
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition to one or more whole shards per task. Spark would otherwise size tasks by compressed bytes."""
        return rows.repartitionById(
            min(self.sections * self.per_section, MAX_PARTITIONS), "shard"
        )


def attach_responses(
    blocks: DataFrame, responses: DataFrame, name: str, scratch: Scratch
) -> DataFrame:
    """Store ``block, shard, ...`` responses and left-join them to their blocks as an array sorted by shard."""
    response_array = sort_array(
        collect_list(struct("shard", *responses.drop("block", "shard").columns))
    )
    return blocks.join(
        scratch.bucketed(
            responses.groupBy("block").agg(response_array.alias(name)), "block"
        ),
        "block",
        "left",
    )


def _assign_shards(words: pa.StringArray, shards: int) -> np.ndarray:
    return (hash_strings(words) % np.uint64(shards)).astype(np.min_scalar_type(shards))


def _read_shard_requests(
    requests: pa.RecordBatch | pa.Table,
) -> tuple[pa.Table, pa.DictionaryArray]:
    """Return a shard's requests and their dictionary-encoded words, sorted by block for a deterministic order."""
    requests = requests.sort_by("block")
    words = _unpack_words(
        requests["lengths"].to_pylist(), requests["letters"].to_pylist()
    )
    return requests, words.dictionary_encode()


def _build_responses(
    requests: pa.RecordBatch | pa.Table, codes: pa.Array, ids: pa.ListArray
) -> pa.RecordBatch:
    offsets = counts_to_offsets(requests["n_words"].to_numpy())
    parts = [ids.take(codes[start:end]) for start, end in zip(offsets, offsets[1:])]
    return to_record_batch(
        block=requests["block"].to_numpy(),
        shard=requests["shard"].to_numpy(),
        lengths=pa.array([pack(np.diff(part.offsets)) for part in parts]),
        ids=pa.array([pack(part.flatten().to_numpy()) for part in parts]),
    )


class TokenizedBlocks(NamedTuple):
    """Blocks joined with the token ids of their words."""

    blocks: DataFrame
    shards: int

    def map(
        self,
        function: Callable[[Block, pa.ListArray], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``function`` to each block and the token ids of its distinct words."""
        shards = self.shards
        return map_blocks(
            self.blocks, lambda block: function(block, _word_ids(block, shards)), schema
        )

    def total(
        self, function: Callable[[Block, pa.ListArray], np.ndarray], size: int
    ) -> np.ndarray:
        """Apply ``function`` as in ``map`` and sum the resulting vectors of length ``size``."""
        shards = self.shards
        return total(
            self.blocks,
            lambda batch: sum(
                function(b, _word_ids(b, shards)) for b in _iter_blocks(batch)
            ),
            (size,),
        )


def _word_ids(block: Block, shards: int) -> pa.ListArray:
    request_order = np.argsort(_assign_shards(block.words(), shards), kind="stable")
    return to_list_array(
        block.answers("tokens", "ids"), block.answers("tokens", "lengths")
    ).take(_invert_permutation(request_order))


def document_ids(
    word_ids: pa.ListArray, codes: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Return each document's token ids, given the word codes and per-document word counts."""
    occurrences = word_ids.take(codes)
    return pa.ListArray.from_arrays(
        occurrences.offsets.take(counts_to_offsets(counts)), occurrences.values
    )


def tokenize(
    blocks: DataFrame,
    scratch: Scratch,
    encode: Encoder,
    lexicon: Callable[[DataFrame], DataFrame] | None = None,
    shard_words: int = SHARD_WORDS,
) -> TokenizedBlocks:
    """Tokenize each distinct word once per section and join the token ids back to the blocks that contain it.

    ``lexicon`` maps ``shard, entry, word`` rows to ``shard, entry, ids`` rows. ``encode`` runs inside a task and
    tokenizes any words missing from the lexicon. Each shard receives requests for about ``shard_words`` words.
    """
    n_blocks, n_keys = blocks.agg(count("*"), F.sum("n_distinct")).first()
    shards = Shards.sized(blocks.sparkSession, n_blocks, n_keys or 0, shard_words)

    def build_requests(block: Block):
        words = block.words()
        first_shard = shards.first_for(block)
        rows = []
        for shard_offset, indices in group_indices_by_value(
            _assign_shards(words, shards.per_section)
        ):
            header = {
                "block": block.row["block"],
                "shard": np.int32(first_shard + shard_offset),
                "n_words": len(indices),
            }
            rows.append(header | _pack_words(words.take(indices)))
        return [pa.RecordBatch.from_pylist(rows)] if rows else []

    def list_words(requests):
        words = _read_shard_requests(requests)[1].dictionary
        shard = np.full(len(words), requests["shard"][0].as_py(), np.int32)
        return to_record_batch(shard=shard, entry=np.arange(len(words)), word=words)

    def tokenize_shard(requests):
        requests, words = _read_shard_requests(requests)
        return _build_responses(requests, words.indices, encode(words.dictionary))

    def tokenize_shard_with_lexicon(requests, entries):
        requests, words = _read_shard_requests(requests)
        matched = entries["entry"].to_numpy()
        unmatched = np.setdiff1d(
            np.arange(len(words.dictionary)), matched, assume_unique=True
        )
        parts = [
            entries["ids"].combine_chunks(),
            encode(words.dictionary.take(unmatched)),
        ]
        ids = pa.concat_arrays([part.cast(pa.list_(pa.int32())) for part in parts])
        ids = ids.take(_invert_permutation(np.concatenate([matched, unmatched])))
        return pa.Table.from_batches([_build_responses(requests, words.indices, ids)])

    schema = "block long, shard int, n_words long, lengths binary, letters binary"
    requests = shards.deal(
        map_blocks(blocks.select("block", "lengths", "letters"), build_requests, schema)
    )
    if lexicon is None:
        responses = map_groups(
            requests, ["shard"], tokenize_shard, _TOKEN_RESPONSE_SCHEMA
        )
    else:
        words = map_groups(
            requests, ["shard"], list_words, "shard int, entry long, word string"
        )
        entries = lexicon(shards.deal(words))
        cogrouped = requests.groupBy("shard").cogroup(entries.groupBy("shard"))
        responses = cogrouped.applyInArrow(
            tokenize_shard_with_lexicon, _TOKEN_RESPONSE_SCHEMA
        )
    return TokenizedBlocks(
        attach_responses(blocks, responses, "tokens", scratch), shards.per_section
    )
